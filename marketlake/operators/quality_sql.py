"""Reference SQL (DuckDB) for the data-quality checks."""


def _q(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select}\n"


def _nulls(model: str, column: str) -> str:
    return f"SELECT '{model}' AS model, 'not_null' AS \"check\", '{column}' AS columns, count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {model}"


def _repeats(model: str, check: str, columns: str, where: str = "") -> str:
    return (
        f"SELECT '{model}', '{check}', '{columns.replace(' ', '')}', "
        f"(SELECT count(*) FROM (SELECT {columns} FROM {model} {where} GROUP BY {columns} HAVING count(*) > 1))"
    )


MODEL_REPORT = "\nUNION ALL\n".join(
    [
        _nulls("stg_price_history", "ticker"),
        _nulls("stg_price_history", "price_date"),
        _nulls("stg_price_history", "close_price"),
        _nulls("stg_price_history", "ticker_name"),
        _repeats("stg_price_history", "unique_combination", "ticker, price_date"),
        _nulls("stg_exchange_rates", "base_currency"),
        _nulls("stg_exchange_rates", "quote_currency"),
        _nulls("stg_exchange_rates", "rate"),
        _nulls("stg_exchange_rates", "rate_date"),
        _repeats("stg_exchange_rates", "unique_combination", "base_currency, quote_currency, rate_date"),
        _nulls("mart_daily_performance", "ticker"),
        _nulls("mart_daily_performance", "price_date"),
        _nulls("mart_daily_performance", "close_price"),
        _repeats("mart_daily_performance", "unique_combination", "ticker, price_date"),
        _nulls("mart_executive_summary", "ticker"),
        _nulls("mart_executive_summary", "ticker_name"),
        _nulls("mart_executive_summary", "latest_close"),
        _nulls("mart_executive_summary", "latest_price_date"),
        _repeats("mart_executive_summary", "unique", "ticker", "WHERE ticker IS NOT NULL"),
    ]
)


def _raw_nulls(table: str, column: str) -> str:
    return f"SELECT '{table}' AS \"table\", 'not_null' AS \"check\", '{column}' AS columns, count(*) FILTER (WHERE {column} IS NULL) AS failures FROM {table}"


def _raw_length(table: str, column: str, limit: int) -> str:
    return f"SELECT '{table}', 'max_length', '{column}', count(*) FILTER (WHERE length({column}) > {limit}) FROM {table}"


RAW_REPORT = "\nUNION ALL\n".join(
    [
        _raw_nulls("price_history", "ticker"),
        _raw_nulls("price_history", "date"),
        _repeats("price_history", "unique_combination", "ticker, date"),
        _raw_length("price_history", "ticker", 20),
        _raw_length("price_history", "ticker_name", 100),
        _raw_nulls("exchange_rates", "base_currency"),
        _raw_nulls("exchange_rates", "quote_currency"),
        _raw_nulls("exchange_rates", "rate"),
        _raw_nulls("exchange_rates", "rate_date"),
        _repeats("exchange_rates", "unique_combination", "base_currency, quote_currency, rate_date"),
        _raw_length("exchange_rates", "base_currency", 10),
        _raw_length("exchange_rates", "quote_currency", 10),
    ]
)

REFERENCE_SQL = {
    "check_unique": """SELECT ticker_name AS value, count(*) AS count FROM instruments
WHERE ticker_name IS NOT NULL GROUP BY ticker_name HAVING count(*) > 1
""",
    "raw_quality_report": f"SELECT \"table\", \"check\", columns, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (\n{RAW_REPORT}\n)\n",
}
