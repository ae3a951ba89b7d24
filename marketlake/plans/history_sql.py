"""Reference SQL (DuckDB) for restated history and missing trading days."""

from ..operators.merge_sql import PRICE_MERGE
from ..sources.landed_sql import NORMALIZED


def _q(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}\n"


RESTATED = PRICE_MERGE + """,
latest_landed AS (
    SELECT *, 'landed' AS origin FROM conformed WHERE close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at DESC, close, open NULLS LAST,
        high NULLS LAST, low NULLS LAST, volume NULLS LAST, ticker_name NULLS LAST) = 1
),
latest_stored AS (
    SELECT *, 'stored' AS origin FROM price_history
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY ingested_at DESC NULLS LAST, close NULLS LAST,
        open NULLS LAST, high NULLS LAST, low NULLS LAST, volume NULLS LAST, ticker_name NULLS LAST) = 1
)"""

# Every active day of every ticker is listed and the missing ones are numbered,
# so that days in one run share the difference between two numbers.
GAPS = NORMALIZED + """,
keys AS (
    SELECT DISTINCT ticker, date, CASE WHEN contains(ticker, '.') THEN regexp_extract(ticker, '\\.[^.]*$')
                                       WHEN suffix(ticker, '-USD') THEN '-USD' ELSE '' END AS market
    FROM price_history
),
spans AS (SELECT ticker, market, min(date) AS first, max(date) AS last FROM keys GROUP BY ALL),
active AS (
    SELECT s.ticker, s.market, d.date, k.ticker IS NOT NULL AS held
    FROM spans s JOIN (SELECT DISTINCT market, date FROM keys) d ON s.market = d.market AND d.date BETWEEN s.first AND s.last
    LEFT JOIN keys k ON k.ticker = s.ticker AND k.date = d.date
),
trading AS (
    SELECT * FROM active QUALIFY 2 * count(*) FILTER (WHERE held) OVER (PARTITION BY market, date) >= count(*) OVER (PARTITION BY market, date)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE held) OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM (SELECT ticker, date, held FROM trading UNION SELECT ticker, date, true FROM keys)
)"""

REFERENCE_SQL = {
    "restate_price_history": _q(
        RESTATED,
        """SELECT ticker, ticker_name, date, open, high, low, close, volume, origin FROM latest_landed
UNION ALL
SELECT ticker, ticker_name, date, open, high, low, close, volume, origin FROM latest_stored s
WHERE NOT EXISTS (SELECT 1 FROM latest_landed l WHERE l.ticker = s.ticker AND l.date = s.date)""",
    ),
    "history_gaps": _q(
        GAPS,
        """SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
       count(*) FILTER (WHERE (ticker, date) IN (SELECT (ticker, date) FROM normalized)) AS landed_days
FROM numbered WHERE NOT held GROUP BY ticker, run""",
    ),
}
