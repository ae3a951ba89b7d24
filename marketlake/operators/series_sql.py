"""Reference SQL (DuckDB) for staging, the daily series and their filters."""

from ..plans.marts_sql import DAILY, STAGED_PRICES, STAGED_RATES, SUMMARY


def _q(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}\n"


LATEST_DAY = "(SELECT max(price_date) FROM mart_daily_performance)"

REFERENCE_SQL = {
    "stg_price_history": _q(STAGED_PRICES, "SELECT * FROM stg_price_history"),
    "stg_exchange_rates": _q(STAGED_RATES, "SELECT * FROM stg_exchange_rates"),
    "filter_currency_pair": _q(
        STAGED_RATES,
        "SELECT * FROM stg_exchange_rates WHERE base_currency = 'USD' AND quote_currency = 'ZAR'",
    ),
    "distinct_price_dates": _q(STAGED_PRICES, "SELECT DISTINCT price_date FROM stg_price_history"),
    "previous_close": _q(DAILY, "SELECT ticker, price_date, close_price, prev_close_price FROM mart_daily_performance"),
    "percent_change": _q(
        DAILY,
        """SELECT ticker, price_date, prev_close_price AS "then", close_price AS "now",
       CASE WHEN prev_close_price <> 0
            THEN round((close_price - prev_close_price) / prev_close_price * 100 * 10000.0) / 10000.0 END AS pct
FROM mart_daily_performance""",
    ),
    "rolling_average": _q(DAILY, "SELECT ticker, price_date, rolling_7d_avg_price FROM mart_daily_performance"),
    "rolling_volatility": _q(DAILY, "SELECT ticker, price_date, rolling_30d_volatility FROM mart_daily_performance"),
    "latest_row_per_key": _q(
        DAILY,
        """SELECT * FROM mart_daily_performance
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price_date DESC) = 1""",
    ),
    "filter_trailing_days": _q(
        DAILY, f"SELECT * FROM mart_daily_performance WHERE price_date >= {LATEST_DAY} - 90"
    ),
    "filter_watchlist": _q(
        DAILY,
        """SELECT * FROM mart_daily_performance
WHERE ticker IN (SELECT ticker FROM watchlist WHERE list_name = 'core')""",
    ),
    "filter_defined_metric": _q(SUMMARY, "SELECT * FROM mart_executive_summary WHERE volatility_30d IS NOT NULL"),
}
