"""Reference SQL (DuckDB) for the insert-only merges and their reports."""
from ..sources.landed_sql import NORMALIZED, PAYLOADS


def _q(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}\n"


PRICE_MERGE = NORMALIZED + """,
conformed AS (
    SELECT * FROM normalized
    WHERE ticker IS NOT NULL AND length(ticker) <= 20
      AND (ticker_name IS NULL OR length(ticker_name) <= 100) AND date IS NOT NULL
),
firsts AS (
    SELECT * FROM conformed
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY landed_at ASC NULLS LAST, close ASC NULLS LAST, open ASC NULLS LAST, high ASC NULLS LAST,
                 low ASC NULLS LAST, volume ASC NULLS LAST, ticker_name ASC NULLS LAST) = 1
),
merged AS (
    SELECT ticker, ticker_name, date, open, high, low, close, volume,
           TIMESTAMP '2025-01-01 00:00:00' AS ingested_at
    FROM firsts f
    WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE p.ticker = f.ticker AND p.date = f.date)
)"""

RATE_MERGE = PAYLOADS + """,
rate_firsts AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (
        PARTITION BY base_currency, quote_currency, rate_date ORDER BY fetched_at, rate) = 1
),
rate_merged AS (
    SELECT base_currency, quote_currency, rate, rate_date, TIMESTAMP '2025-01-01 00:00:00' AS ingested_at
    FROM rate_firsts f
    WHERE NOT EXISTS (
        SELECT 1 FROM exchange_rates e
        WHERE e.base_currency = f.base_currency AND e.quote_currency = f.quote_currency
          AND e.rate_date = f.rate_date)
)"""

REFERENCE_SQL = {
    "new_rows_only": _q(
        NORMALIZED,
        """SELECT * FROM normalized n
WHERE NOT EXISTS (SELECT 1 FROM price_history p WHERE p.ticker = n.ticker AND p.date = n.date)""",
    ),
    "conform_raw_table": _q(
        NORMALIZED,
        """SELECT ticker, date, ticker_name, rule FROM (
    SELECT ticker, date, ticker_name,
           unnest([CASE WHEN ticker IS NULL THEN 'ticker_not_null' END,
                   CASE WHEN length(ticker) > 20 THEN 'ticker_length' END,
                   CASE WHEN length(ticker_name) > 100 THEN 'ticker_name_length' END,
                   CASE WHEN date IS NULL THEN 'date_not_null' END]) AS rule
    FROM normalized)
WHERE rule IS NOT NULL""",
    ),
    "merge_price_history": _q(PRICE_MERGE, "SELECT * FROM merged"),
    "merge_exchange_rates": _q(RATE_MERGE, "SELECT * FROM rate_merged"),
    "load_counts": _q(
        PRICE_MERGE + """,
flags AS (
    SELECT n.ticker, EXISTS (SELECT 1 FROM price_history p WHERE p.ticker = n.ticker AND p.date = n.date) AS stored
    FROM normalized n
),
fetched AS (
    SELECT ticker, count(*) AS fetched_rows, count(*) FILTER (WHERE stored) AS existing_rows
    FROM flags GROUP BY ticker
),
inserted AS (SELECT ticker, count(*) AS inserted_rows FROM merged GROUP BY ticker),
per_ticker AS (
    SELECT f.ticker, f.fetched_rows, coalesce(i.inserted_rows, 0) AS inserted_rows, f.existing_rows
    FROM fetched f LEFT JOIN inserted i ON f.ticker = i.ticker
)""",
        """SELECT ticker, CAST(fetched_rows AS BIGINT) AS fetched_rows, CAST(inserted_rows AS BIGINT) AS inserted_rows,
       CAST(existing_rows AS BIGINT) AS existing_rows
FROM per_ticker
UNION ALL
SELECT NULL, CAST(sum(fetched_rows) AS BIGINT), CAST(sum(inserted_rows) AS BIGINT), CAST(sum(existing_rows) AS BIGINT)
FROM per_ticker""",
    ),
    "ignored_revisions": _q(
        NORMALIZED,
        """SELECT n.ticker, n.date, n.landed_at, p.close AS stored_close, n.close AS landed_close,
       p.volume AS stored_volume, n.volume AS landed_volume
FROM normalized n JOIN price_history p ON n.ticker = p.ticker AND n.date = p.date
WHERE n.open IS DISTINCT FROM p.open OR n.high IS DISTINCT FROM p.high OR n.low IS DISTINCT FROM p.low
   OR n.close IS DISTINCT FROM p.close OR n.volume IS DISTINCT FROM p.volume""",
    ),
}
