"""Reference SQL (DuckDB) for the dashboard reports."""

from .marts_sql import DAILY, STAGED_RATES, SUMMARY


def _q(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}\n"


LATEST_DAY = "(SELECT max(price_date) FROM mart_daily_performance)"

LABELLED_SUMMARY = """SELECT ticker_name AS asset, ticker, latest_close AS latest_price, return_1d_pct, return_7d_pct,
       return_30d_pct, volatility_30d, latest_price_date AS as_of
FROM mart_executive_summary"""

REBASED = DAILY + f""",
recent AS (SELECT * FROM mart_daily_performance WHERE price_date >= {LATEST_DAY} - 90),
first_close AS (
    SELECT ticker, arg_min(close_price, price_date) AS base FROM recent GROUP BY ticker
),
rebased AS (
    SELECT t.ticker, t.ticker_name, t.price_date, f.base,
           CASE WHEN f.base <> 0 THEN round(t.close_price / f.base * 100 * 100.0) / 100.0 END AS "index"
    FROM recent t JOIN first_close f ON t.ticker = f.ticker
)"""

INDEXED = DAILY + f""",
recent AS (
    SELECT * FROM mart_daily_performance
    WHERE price_date >= {LATEST_DAY} - 90
      AND ticker IN (SELECT ticker FROM watchlist WHERE list_name = 'core')
),
first_close AS (SELECT ticker, arg_min(close_price, price_date) AS base FROM recent GROUP BY ticker),
indexed AS (
    SELECT t.price_date, t.ticker_name AS asset,
           CASE WHEN f.base <> 0 THEN round(t.close_price / f.base * 100 * 100.0) / 100.0 END AS indexed_price
    FROM recent t JOIN first_close f ON t.ticker = f.ticker
)"""

PAIRS = DAILY + f""",
eligible AS (
    SELECT * FROM mart_daily_performance
    WHERE price_date >= {LATEST_DAY} - 90 AND daily_return_pct IS NOT NULL
),
bench AS (
    SELECT price_date, daily_return_pct AS benchmark_return FROM eligible
    WHERE ticker IN (SELECT ticker FROM watchlist WHERE list_name = 'core' AND role = 'benchmark')
),
pairs AS (
    SELECT e.ticker, e.ticker_name, e.price_date, e.daily_return_pct AS asset_return, b.benchmark_return
    FROM eligible e JOIN bench b ON e.price_date = b.price_date
    WHERE e.ticker NOT IN (SELECT ticker FROM watchlist WHERE list_name = 'core' AND role = 'benchmark')
),
grouped AS (
    SELECT ticker_name, count(*) AS pairs,
           CASE WHEN count(*) >= 2 AND stddev_samp(asset_return) > 0 AND stddev_samp(benchmark_return) > 0
                THEN round(greatest(-1.0, least(1.0, corr(asset_return, benchmark_return))) * 1000.0) / 1000.0
           END AS correlation
    FROM pairs GROUP BY ticker_name
)"""

REFERENCE_SQL = {
    "display_labels": _q(SUMMARY, LABELLED_SUMMARY),
    "market_overview": _q(SUMMARY, LABELLED_SUMMARY + "\nORDER BY return_1d_pct DESC NULLS LAST, ticker ASC"),
    "order_by_metric": _q(
        SUMMARY,
        """SELECT ticker, return_1d_pct,
       row_number() OVER (ORDER BY return_1d_pct DESC NULLS LAST, ticker ASC) AS position
FROM mart_executive_summary""",
    ),
    "return_ranking": _q(
        SUMMARY,
        """SELECT ticker_name AS asset, ticker, return_30d_pct FROM mart_executive_summary
ORDER BY return_30d_pct DESC NULLS LAST, ticker ASC""",
    ),
    "volatility_ranking": _q(
        SUMMARY,
        """SELECT ticker_name AS asset, round(volatility_30d * 10000.0) / 10000.0 AS volatility_30d,
       latest_price_date AS as_of
FROM mart_executive_summary WHERE volatility_30d IS NOT NULL
ORDER BY volatility_30d DESC, asset ASC NULLS LAST""",
    ),
    "rebase_to_100": _q(REBASED, 'SELECT ticker, price_date, base, "index" FROM rebased'),
    "indexed_performance": _q(
        INDEXED, "SELECT * FROM indexed ORDER BY price_date, asset ASC NULLS LAST, indexed_price ASC NULLS LAST"
    ),
    "order_series": _q(
        INDEXED,
        """SELECT *, row_number() OVER (ORDER BY price_date, asset ASC NULLS LAST, indexed_price ASC NULLS LAST) AS position
FROM indexed""",
    ),
    "fx_trend": _q(
        STAGED_RATES,
        """SELECT rate_date, quote_currency AS currency, rate AS usd_rate FROM stg_exchange_rates
WHERE rate_date >= (SELECT max(rate_date) FROM stg_exchange_rates) - 30
ORDER BY rate_date, currency, usd_rate""",
    ),
    "pair_with_benchmark": _q(PAIRS, "SELECT * FROM pairs"),
    "grouped_correlation": _q(PAIRS, "SELECT * FROM grouped"),
    "benchmark_correlation": _q(
        PAIRS,
        """SELECT ticker_name AS asset, correlation AS correlation_vs_benchmark FROM grouped
ORDER BY correlation_vs_benchmark DESC NULLS LAST, asset ASC NULLS LAST""",
    ),
}

# Every number of each report, with the report's header: (asset, ticker, date, {column: header}).
_NUMBERS = {
    "market_overview": ("asset", "ticker", "as_of", {
        "latest_price": "Latest Price", "return_1d_pct": "1D Return %", "return_7d_pct": "7D Return %",
        "return_30d_pct": "30D Return %", "volatility_30d": "30D Volatility"}),
    "indexed_performance": ("asset", "NULL", "price_date", {"indexed_price": "Indexed Price (Base=100)"}),
    "fx_trend": ("currency", "NULL", "rate_date", {"usd_rate": "USD Rate"}),
    "volatility_ranking": ("asset", "NULL", "as_of", {"volatility_30d": "30D Volatility (Daily Return Std Dev)"}),
    "benchmark_correlation": ("asset", "NULL", "NULL", {"correlation_vs_benchmark": "Correlation vs Benchmark"}),
    "return_ranking": ("asset", "ticker", "NULL", {"return_30d_pct": "30D Return %"}),
}
REFERENCE_SQL["published_reports"] = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, {asset} AS asset, {ticker} AS ticker, CAST({date} AS DATE) AS date, '{header}' AS measure, {column} AS value\n"
    f"FROM ({REFERENCE_SQL[name]})"
    for name, (asset, ticker, date, numbers) in _NUMBERS.items()
    for column, header in numbers.items()
)
