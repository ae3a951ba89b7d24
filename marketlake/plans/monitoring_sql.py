"""Reference SQL (DuckDB) for the load and conversion monitoring queries."""

from ..operators.merge_sql import PRICE_MERGE
from ..sources.landed_sql import NORMALIZED, PAYLOADS


def _q(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}\n"


# For each delivery, whether any later or equally late one of its bar differs.
DELIVERY_LAGS = _q(
    NORMALIZED + """,
deliveries AS (SELECT DISTINCT ticker, date, landed_at, (open, high, low, close, volume)::VARCHAR AS version FROM normalized WHERE landed_at IS NOT NULL AND date IS NOT NULL),
began AS (SELECT ticker, CAST(min(landed_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM deliveries GROUP BY ticker),
states AS (
    SELECT d.*, (SELECT count(DISTINCT version) FROM deliveries l WHERE l.ticker = d.ticker AND l.date = d.date AND l.landed_at >= d.landed_at) AS versions
    FROM deliveries d JOIN began b ON b.ticker = d.ticker AND d.date >= b.day
),
bars AS (
    SELECT date, min(landed_at) AS first, coalesce(min(landed_at) FILTER (WHERE versions = 1), max(landed_at)) AS settled
    FROM states GROUP BY ticker, date
),
lags AS (
    SELECT CAST(first AT TIME ZONE 'UTC' AS DATE) - date AS lag_days, 1 AS f, 0 AS s FROM bars
    UNION ALL SELECT CAST(settled AT TIME ZONE 'UTC' AS DATE) - date, 0, 1 FROM bars
)""",
    """SELECT lag_days, CAST(sum(f) AS BIGINT) AS first_delivered, CAST(sum(s) AS BIGINT) AS settled,
       sum(sum(s)) OVER (ORDER BY lag_days) / (SELECT count(*) FROM bars) AS settled_share
FROM lags GROUP BY lag_days""",
)

REFERENCE_SQL = {
    "delivery_lags": DELIVERY_LAGS,
    "ingestion_health": _q(
        NORMALIZED + "," + PAYLOADS + """,
input AS (
    SELECT 'prices' AS source, CAST(b.landed_at AT TIME ZONE 'UTC' AS DATE) AS day,
           i.ticker IS NULL OR length(i.ticker) > 20 OR length(coalesce(i.ticker_name, '')) > 100 AS refused
    FROM landed_bars b LEFT JOIN instruments i ON b.ticker = i.ticker
    UNION ALL
    SELECT 'fx', CAST(fetched_at AT TIME ZONE 'UTC' AS DATE), status <> 'ok' FROM checked
),
arrived AS (SELECT source, day, count(*) AS input_rows, count(*) FILTER (WHERE refused) AS rejected_rows FROM input GROUP BY source, day),
runs AS (
    SELECT source, CAST(started_at AS DATE) AS day, count(*) AS loads, count(*) FILTER (WHERE status = 'error') AS errors,
           CAST(sum(records_loaded) AS BIGINT) AS rows_inserted
    FROM ingestion_log GROUP BY source, day
)""",
        """SELECT source, day, coalesce(loads, 0) AS loads, coalesce(errors, 0) AS errors, coalesce(rows_inserted, 0) AS rows_inserted,
       coalesce(input_rows, 0) AS input_rows, coalesce(rejected_rows, 0) AS rejected_rows, rejected_rows / input_rows AS rejected_share
FROM runs FULL JOIN arrived USING (source, day)""",
    ),
    "late_fills": _q(
        PRICE_MERGE + """,
stored_range AS (SELECT ticker, min(date) AS since, max(date) AS until FROM price_history GROUP BY ticker),
flagged AS (
    SELECT m.ticker, m.date, coalesce(m.date BETWEEN s.since AND s.until, false) AS fill
    FROM merged m LEFT JOIN stored_range s ON m.ticker = s.ticker
)""",
        """SELECT ticker, count(*) FILTER (WHERE fill) AS gap_fills, count(*) FILTER (WHERE NOT fill) AS new_days,
       min(date) FILTER (WHERE fill) AS earliest_fill, max(date) FILTER (WHERE fill) AS latest_fill
FROM flagged GROUP BY ticker""",
    ),
    "revision_summary": _q(
        NORMALIZED + """,
pairs AS (
    SELECT n.ticker, n.date, p.close AS stored_close, n.close AS landed_close
    FROM normalized n JOIN price_history p ON n.ticker = p.ticker AND n.date = p.date
    WHERE n.open IS DISTINCT FROM p.open OR n.high IS DISTINCT FROM p.high OR n.low IS DISTINCT FROM p.low
       OR n.close IS DISTINCT FROM p.close OR n.volume IS DISTINCT FROM p.volume
)""",
        """SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS revisions,
       round(max(CASE WHEN stored_close <> 0 THEN abs((landed_close - stored_close) / stored_close) * 100.0 END) * 10000.0) / 10000.0
           AS max_close_move_pct
FROM pairs GROUP BY ticker, month""",
    ),
}
