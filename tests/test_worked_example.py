"""Hand-computed expectations on a small made-up market: rounding, dropped
rows, gaps, frame edges, zero denominators and short histories."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import d, exchange_rates, instruments, price_history, watchlist
from marketlake.operators import correlation, staging
from marketlake.plans import marts, reports

NOW = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def built(spark):
    staged = staging.stg_price_history(price_history(spark))
    rates = staging.stg_exchange_rates(exchange_rates(spark))
    daily = marts.mart_daily_performance(staged)
    return {
        "staged": staged,
        "rates": rates,
        "daily": daily,
        "impact": marts.mart_currency_impact(staged, rates, instruments(spark)),
        "summary": marts.mart_executive_summary(daily, instruments(spark), NOW),
    }


def _by(df, key="price_date", *cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_daily_mart_for_a_zar_ticker(built):
    rows = _by(
        built["daily"].where(F.col("ticker") == "AAA.JO"),
        "price_date",
        "close_price",
        "daily_return_pct",
        "rolling_7d_avg_price",
        "rolling_30d_volatility",
    )
    assert rows == {
        d("2024-01-02"): (100.0, None, 100.0, None),
        d("2024-01-03"): (110.0, 10.0, 105.0, None),
        d("2024-01-08"): (99.0, -10.0, 103.0, 14.1421),
        d("2024-01-26"): (105.0, 6.0606, 103.5, 10.5945),
        d("2024-02-02"): (126.0, 20.0, 108.0, 12.4759),
        d("2024-02-05"): (119.7, -5.0, 109.95, 11.9689),
    }


def test_currency_impact_uses_the_asof_rate(built):
    rows = _by(
        built["impact"].where(F.col("ticker") == "AAA.JO"),
        "price_date",
        "zar_rate",
        "fx_rate_date",
        "close_price_usd",
    )
    assert rows == {
        d("2024-01-02"): (None, None, None),
        d("2024-01-03"): (18.5, d("2024-01-03"), 5.9459),
        d("2024-01-08"): (18.5, d("2024-01-03"), 5.3514),
        d("2024-01-26"): (18.5, d("2024-01-03"), 5.6757),
        d("2024-02-02"): (19.0, d("2024-01-27"), 6.6316),
        d("2024-02-05"): (18.0, d("2024-02-05"), 6.65),
    }
    # USD instruments get the rate too, and keep their close.
    idx = built["impact"].where((F.col("ticker") == "IDX") & (F.col("price_date") == d("2024-02-02"))).first()
    assert idx["zar_rate"] == 19.0 and idx["close_price_usd"] == 420.0
    # A ticker with no currency is USD; every staged row is kept.
    assert built["impact"].count() == built["staged"].count()


def test_frame_edges_count_rows(built):
    rows = built["daily"].where(F.col("ticker") == "STEP").orderBy("price_date").collect()
    got = {i + 1: (r["rolling_7d_avg_price"], r["rolling_30d_volatility"]) for i, r in enumerate(rows)}
    assert got[2] == (150.0, None)
    assert got[3] == (166.6667, 70.7107)
    assert got[7] == (185.7143, 40.8248)
    assert got[8] == (200.0, 37.7964)
    assert got[30] == (200.0, 18.5695)
    assert got[31] == (200.0, 18.2574)
    assert got[32] == (200.0, 0.0)


def test_executive_summary(built):
    rows = _by(
        built["summary"],
        "ticker",
        "latest_price_date",
        "return_1d_pct",
        "return_7d_pct",
        "return_30d_pct",
        "rolling_7d_avg_price",
        "volatility_30d",
        "price_currency",
    )
    assert rows == {
        "AAA.JO": (d("2024-02-05"), -5.0, 14.0, 8.82, 109.95, 11.9689, "ZAR"),
        "IDX": (d("2024-02-05"), -1.0, 1.41, 2.92, 408.2933, 1.7415, "USD"),
        "FLAT": (d("2024-02-05"), 0.0, 0.0, None, 10.0, 0.0, "USD"),
        "ZERO": (d("2024-02-05"), 20.0, None, None, 3.6667, None, "USD"),
        "NEW": (d("2024-02-05"), None, None, None, 50.0, None, "USD"),
        "STEP": (d("2024-02-04"), 0.0, 0.0, 0.0, 200.0, 0.0, "USD"),
    }


def test_rebased_index_and_correlation(spark, built):
    rebased = reports.rebase_to_100(built["daily"], 90, d("2024-02-05"))
    last = {
        r["ticker"]: r["index"]
        for r in rebased.withColumn("_last", F.max("price_date").over(Window.partitionBy("ticker")))
        .where(F.col("price_date") == F.col("_last"))
        .collect()
    }
    assert last == {"AAA.JO": 119.7, "IDX": 103.95, "FLAT": 100.0, "ZERO": None, "NEW": 100.0, "STEP": 200.0}
    pairs = correlation.pair_with_benchmark(built["daily"], correlation.benchmark_tickers(watchlist(spark)), 90, d("2024-02-05"))
    corr = {r["ticker_name"]: r["correlation"] for r in correlation.grouped_correlation(pairs).collect()}
    assert corr == {"AAA.JO": 0.868, "FLAT": None, "ZERO": None, "STEP": None}


def test_indexed_chart_keeps_only_the_watchlist(spark, built):
    chart = reports.indexed_performance(built["daily"], watchlist(spark), "core", 90, d("2024-02-05"))
    assert {r["asset"] for r in chart.collect()} == {"AAA.JO", "IDX", "STEP"}
    first = chart.orderBy("price_date").first()
    assert first["indexed_price"] == 100.0
