"""The declared checks pass on clean models and each one can be made to fail."""

import datetime as dt

from pyspark.sql import functions as F

from builders import exchange_rates, instruments, price_history
from marketlake.operators import quality, staging
from marketlake.plans import marts

NOW = dt.datetime(2025, 1, 1)


def _models(prices, rates, inst):
    staged = staging.stg_price_history(prices)
    daily = marts.mart_daily_performance(staged)
    return {
        "stg_price_history": staged,
        "stg_exchange_rates": staging.stg_exchange_rates(rates),
        "mart_daily_performance": daily,
        "mart_executive_summary": marts.mart_executive_summary(daily, inst, NOW),
    }


def _failures(report):
    return {(r["model"], r["check"], r["columns"]): r["failures"] for r in report.collect()}


def test_clean_models_pass(spark):
    report = quality.quality_report(_models(price_history(spark), exchange_rates(spark), instruments(spark)))
    rows = report.collect()
    assert len(rows) == 19
    assert all(r["passed"] for r in rows)
    assert quality.failed_checks(report) == []


def test_broken_models_fail(spark):
    prices = price_history(spark)
    # One NULL name and one repeated (ticker, date).
    broken = prices.withColumn(
        "ticker_name", F.when(F.col("ticker") == "NEW", F.lit(None)).otherwise(F.col("ticker_name"))
    ).unionByName(prices.where((F.col("ticker") == "IDX") & (F.col("date") == F.lit("2024-01-03").cast("date"))))
    rates = exchange_rates(spark)
    rates = rates.unionByName(rates.limit(1).withColumn("rate", F.lit(99.0)))
    failures = _failures(quality.quality_report(_models(broken, rates, instruments(spark))))
    assert failures[("stg_price_history", "not_null", "ticker_name")] == 1
    assert failures[("stg_price_history", "unique_combination", "ticker,price_date")] == 1
    assert failures[("stg_exchange_rates", "unique_combination", "base_currency,quote_currency,rate_date")] == 1
    assert failures[("mart_executive_summary", "not_null", "ticker_name")] == 1
    # The daily mart keeps one row per key, so its own key check still passes.
    assert failures[("mart_daily_performance", "unique_combination", "ticker,price_date")] == 0
    assert sum(failures.values()) == 4


def test_single_checks(spark):
    staged = staging.stg_price_history(price_history(spark))
    assert quality.check_not_null(staged, "ticker_name").count() == 0
    dup = staged.unionByName(staged.limit(1))
    repeated = quality.check_unique_combination(dup, ("ticker", "price_date")).collect()
    assert len(repeated) == 1 and repeated[0]["count"] == 2
    names = spark.createDataFrame(
        [("A", "Same Name"), ("B", "Same Name"), ("C", "Same Name "), ("D", None), ("E", None)],
        "ticker string, ticker_name string",
    )
    assert [tuple(r) for r in quality.check_unique(names, "ticker_name").collect()] == [("Same Name", 2)]


def test_raw_report_counts_long_values(spark):
    prices = price_history(spark).withColumn(
        "ticker_name", F.when(F.col("ticker") == "NEW", F.lit("x" * 101)).otherwise(F.col("ticker_name"))
    )
    failures = {
        (r["table"], r["check"], r["columns"]): r["failures"]
        for r in quality.raw_quality_report({"price_history": prices, "exchange_rates": exchange_rates(spark)}).collect()
    }
    assert len(failures) == 12
    assert failures[("price_history", "max_length", "ticker_name")] == 2
    assert sum(failures.values()) == 2
