"""Reference SQL (DuckDB) for the landed-input parsing."""

# Landed bars of tracked tickers in the raw layout. NaN is tested with
# isfinite/isinf: DuckDB folds isnan() to false when Parquet statistics
# (which leave NaN out) say the column has none.
NORMALIZED = """
normalized AS (
    SELECT b.ticker, i.ticker_name, CAST(timezone(b.exchange_tz, b.ts) AS DATE) AS date,
           CASE WHEN isfinite(b.open) OR isinf(b.open) THEN b.open END AS open,
           CASE WHEN isfinite(b.high) OR isinf(b.high) THEN b.high END AS high,
           CASE WHEN isfinite(b.low) OR isinf(b.low) THEN b.low END AS low,
           CASE WHEN isfinite(b.close) OR isinf(b.close) THEN b.close END AS close,
           CASE WHEN isfinite(b.volume) THEN CAST(trunc(b.volume) AS BIGINT) END AS volume,
           b.landed_at
    FROM landed_bars b JOIN instruments i ON b.ticker = i.ticker
)"""

# Each landed payload with its parse outcome, and one entry per tracked code
# of the successful ones.
PAYLOADS = r"""
checked AS (
    SELECT fetched_at, fetch_date, payload,
           CASE WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
                WHEN json_extract_string(payload, '$.result') IS NOT DISTINCT FROM 'success' THEN 'ok'
                ELSE 'not_success' END AS status
    FROM landed_fx
),
entries AS (
    SELECT fetched_at, fetch_date, code, json_extract(payload, '$.rates.' || code) AS v
    FROM (SELECT *, unnest(['ZAR', 'EGP', 'NGN', 'KES', 'ETB', 'AED', 'SAR', 'QAR']) AS code
          FROM checked WHERE status = 'ok')
),
valued AS (
    SELECT fetched_at, fetch_date, code,
           CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v AS DOUBLE)
                WHEN json_type(v) = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(v, '$'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(json_extract_string(v, '$') AS DOUBLE)
           END AS rate
    FROM entries
),
parsed AS (
    SELECT 'USD' AS base_currency, code AS quote_currency, rate, fetch_date AS rate_date, fetched_at
    FROM valued WHERE rate IS NOT NULL AND NOT isnan(rate)
)"""


def _q(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}\n"


REFERENCE_SQL = {
    "normalize_price_bars": _q(NORMALIZED, "SELECT * FROM normalized"),
    "select_ingest_window": _q(
        NORMALIZED,
        "SELECT * FROM normalized WHERE date BETWEEN DATE '2024-12-31' - 7 AND DATE '2024-12-31'",
    ),
    "parse_fx_payloads": _q(PAYLOADS, "SELECT * FROM parsed"),
    "quarantine_bad_input": _q(
        PAYLOADS,
        """SELECT 'prices' AS source, ticker AS item, landed_at AS "at", 'untracked_ticker' AS reason
FROM landed_bars WHERE ticker NOT IN (SELECT ticker FROM instruments)
UNION ALL
SELECT 'prices', ticker, NULL, 'no_bars' FROM instruments WHERE ticker NOT IN (SELECT ticker FROM landed_bars)
UNION ALL
SELECT 'fx', NULL, fetched_at, CASE status WHEN 'malformed' THEN 'malformed_payload' ELSE 'not_success' END
FROM checked WHERE status <> 'ok'
UNION ALL
SELECT 'fx', code, fetched_at, 'missing_rate' FROM valued WHERE rate IS NULL OR isnan(rate)""",
    ),
}
