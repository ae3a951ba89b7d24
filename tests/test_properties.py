"""Properties: rounding against plain Python, and results that do not depend
on input order or partitioning."""

import datetime as dt
import math
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import instruments, price_history
from frames import diff_rows
from marketlake.functions import percent_change, round_half_away
from marketlake.operators import staging
from marketlake.plans import marts

NOW = dt.datetime(2025, 1, 1)


def _python_round(x: float, places: int) -> float:
    scaled = x * float(10**places)
    return float(Decimal(repr(scaled)).quantize(Decimal(1), rounding=ROUND_HALF_UP)) / float(10**places)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=50, max_size=200))
def test_rounding_matches_python(spark, values):
    values += [2.5, -2.5, 0.00005, -0.00005, 1.005, 99.99995, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 4)).collect()]
    for v, g in zip(values, got):
        assert math.isclose(g, _python_round(v, 4), rel_tol=0, abs_tol=1e-12), (v, g)


def test_percent_change_guards(spark):
    df = spark.createDataFrame([(10.0, 8.0), (0.0, 5.0), (5.0, 0.0), (5.0, None), (None, 5.0)], "now double, then double")
    got = [r[0] for r in df.select(percent_change(F.col("now"), F.col("then"), 4)).collect()]
    assert got == [25.0, -100.0, None, None, None]


def test_daily_mart_ignores_input_order_and_partitioning(spark):
    prices = price_history(spark)
    base = marts.mart_daily_performance(staging.stg_price_history(prices))
    shuffled = marts.mart_daily_performance(
        staging.stg_price_history(prices.orderBy(F.rand(11)).repartition(5))
    )
    assert not diff_rows([tuple(r) for r in base.collect()], [tuple(r) for r in shuffled.collect()])


def test_summary_ignores_input_order(spark):
    prices = price_history(spark)
    a = marts.mart_executive_summary(marts.mart_daily_performance(staging.stg_price_history(prices)), instruments(spark), NOW)
    b = marts.mart_executive_summary(
        marts.mart_daily_performance(staging.stg_price_history(prices.repartition(3).orderBy(F.rand(5)))),
        instruments(spark),
        NOW,
    )
    assert not diff_rows([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])


def test_repeated_keys_keep_the_earliest_load(spark):
    prices = price_history(spark)
    late_copy = prices.where(F.col("ticker") == "IDX").withColumn("close", F.col("close") + 1).withColumn(
        "ingested_at", F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    )
    daily = marts.mart_daily_performance(staging.stg_price_history(prices.unionByName(late_copy)))
    idx = {r["price_date"]: r["close_price"] for r in daily.where(F.col("ticker") == "IDX").collect()}
    assert idx[dt.date(2024, 1, 2)] == 400.0 and len(idx) == 6


def test_asof_rates_never_come_from_the_future(spark, tables_odd):
    from marketlake import jobs

    impact = jobs.mart_currency_impact(spark, tables_odd)
    assert impact.where(F.col("fx_rate_date") > F.col("price_date")).count() == 0
    assert impact.count() == jobs.stg_price_history(spark, tables_odd).count()
    usd = jobs.usd_close_all_currencies(spark, tables_odd)
    assert usd.where(F.col("fx_rate_date") > F.col("price_date")).count() == 0
    assert usd.count() == jobs._daily(jobs._tables(spark, tables_odd)).count()


def test_cross_query_identities(spark, tables_small):
    from marketlake import config, jobs
    from marketlake.plans import marts as m
    from marketlake.sources import landed

    t = jobs._tables(spark, tables_small)
    daily = jobs._daily(t)
    summary = m.mart_executive_summary(daily, t.instruments, config.DEFAULT_NOW)
    rows = {r["ticker"]: tuple(r) for r in summary.collect()}

    # The summary as of the latest date is the summary itself.
    as_of_latest = m.mart_executive_summary(daily, t.instruments, config.DEFAULT_NOW, as_of=dt.date(2099, 1, 1))
    assert {r["ticker"]: tuple(r) for r in as_of_latest.collect()} == rows

    # Period returns on each ticker's latest row are the summary's returns.
    history = m.period_returns_history(daily)
    latest = history.join(
        summary.select("ticker", F.col("latest_price_date").alias("price_date")), ["ticker", "price_date"]
    )
    for r in latest.collect():
        s = rows[r["ticker"]]
        assert (r["return_7d_pct"], r["return_30d_pct"]) == (s[6], s[7])

    # USD instruments keep their native daily metrics in USD.
    usd = m.usd_daily_performance(daily, t.instruments, jobs._staged_rates(t)).where(F.col("currency") == "USD")
    native = daily.select(
        "ticker", "price_date", "close_price", "prev_close_price", "daily_return_pct", "rolling_7d_avg_price",
        "rolling_30d_volatility",
    )
    joined = usd.join(native, ["ticker", "price_date"])
    assert joined.count() == usd.count() > 0
    assert joined.where(
        ~F.col("close_usd").eqNullSafe(F.col("close_price"))
        | ~F.col("daily_return_usd_pct").eqNullSafe(F.col("daily_return_pct"))
        | ~F.col("rolling_7d_avg_usd").eqNullSafe(F.col("rolling_7d_avg_price"))
        | ~F.col("rolling_30d_volatility_usd").eqNullSafe(F.col("rolling_30d_volatility"))
    ).count() == 0

    # The backfill window holds every row of the daily window.
    week = landed.select_ingest_window(t.landed_bars, t.instruments, config.DEFAULT_LOAD_AS_OF, 7)
    year = landed.select_ingest_window(t.landed_bars, t.instruments, config.DEFAULT_LOAD_AS_OF, 365)
    assert week.exceptAll(year).count() == 0 and year.count() > week.count()


def test_accepted_and_rejected_input_partition_the_landing(spark, tables_odd):
    from marketlake import jobs
    from marketlake.sources import landed

    t = jobs._tables(spark, tables_odd)
    rejects = landed.quarantine_bad_input(t.landed_bars, t.landed_fx, t.instruments)
    by_reason = {r["reason"]: r["n"] for r in rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    normalized = landed.normalize_price_bars(t.landed_bars, t.instruments).count()
    assert normalized + by_reason.get("untracked_ticker", 0) == t.landed_bars.count()
    payloads = landed.parse_payloads(t.landed_fx)
    ok = payloads.where(F.col("_status") == "ok").count()
    parsed = landed.parse_fx_payloads(t.landed_fx).count()
    assert parsed + by_reason.get("missing_rate", 0) == 8 * ok
    assert ok + by_reason.get("malformed_payload", 0) + by_reason.get("not_success", 0) == t.landed_fx.count()
