"""Insert-only loads: idempotence, first-landed wins, stored rows never
change, each source fails on its own, and streams restart cleanly.

Every ticker, price and payload here is made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from builders import d
from marketlake import schemas
from marketlake.plans import layers
from marketlake.sources import landed
from marketlake.sources.warehouse import Warehouse

UTC = dt.timezone.utc
NOW = dt.datetime(2025, 1, 1)
NAN = float("nan")


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def bars(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_BARS)


def instruments(spark):
    return spark.createDataFrame(
        [("AAA.JO", "Alpha Holdings", "ZAR"), ("BBB", "Beta Fund", "USD"), ("EMPTY", "Never Traded", "USD")],
        schemas.INSTRUMENTS,
    )


def bar(ticker, day_utc, close, landed_at, tz="UTC", volume=100.0):
    return (ticker, ts(day_utc), tz, close, close, close, close, volume, ts(landed_at))


def payload(rates, result="success"):
    return json.dumps({"result": result, "base_code": "USD", "rates": rates})


def fx(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_FX)


def test_local_date_and_nan_volume(spark):
    # Midnight in Johannesburg on 01-10 is 22:00 UTC on 01-09.
    rows = [bar("AAA.JO", "2024-01-09T22:00:00", 10.0, "2024-01-11T00:00:00", "Africa/Johannesburg", NAN)]
    out = landed.normalize_price_bars(bars(spark, rows), instruments(spark)).collect()
    assert len(out) == 1
    assert out[0]["date"] == d("2024-01-10") and out[0]["volume"] is None
    assert out[0]["ticker_name"] == "Alpha Holdings"


def test_untracked_and_case_variant_tickers_drop(spark):
    rows = [
        bar("aaa.jo", "2024-01-09T00:00:00", 10.0, "2024-01-11T00:00:00"),
        bar("ZZZ", "2024-01-09T00:00:00", 10.0, "2024-01-11T00:00:00"),
        bar("BBB", "2024-01-09T00:00:00", 10.0, "2024-01-11T00:00:00", volume=-1.7),
    ]
    out = landed.normalize_price_bars(bars(spark, rows), instruments(spark)).collect()
    assert [(r["ticker"], r["volume"]) for r in out] == [("BBB", -1)]
    rejects = landed.price_rejects(bars(spark, rows), instruments(spark)).collect()
    assert sorted((r["item"], r["reason"]) for r in rejects) == [
        ("AAA.JO", "no_bars"),
        ("EMPTY", "no_bars"),
        ("ZZZ", "untracked_ticker"),
        ("aaa.jo", "untracked_ticker"),
    ]


def test_payload_parsing(spark):
    rows = [
        # Made-up payloads: a good one with a quoted rate and a zero rate.
        (ts("2024-09-01T02:00:00"), d("2024-09-01"), payload({"ZAR": "17.5", "KES": 0, "NGN": None, "egp": 30})),
        (ts("2024-09-01T03:00:00"), d("2024-09-01"), '{"result": "success", "rates": {"ZAR": 17.'),
        (ts("2024-09-01T04:00:00"), d("2024-09-01"), payload({}, result="error")),
        (ts("2024-09-01T05:00:00"), d("2024-09-01"), payload({"ZAR": "n/a", "AED": 3.67})),
    ]
    parsed = landed.parse_fx_payloads(fx(spark, rows)).collect()
    assert sorted((r["quote_currency"], r["rate"]) for r in parsed) == [("AED", 3.67), ("KES", 0.0), ("ZAR", 17.5)]
    assert all(r["base_currency"] == "USD" and r["rate_date"] == d("2024-09-01") for r in parsed)
    rejects = landed.fx_rejects(fx(spark, rows)).collect()
    reasons = sorted(r["reason"] for r in rejects)
    assert reasons.count("malformed_payload") == 1
    assert reasons.count("not_success") == 1
    # 8 tracked codes: 6 missing in the first payload, 7 in the last.
    assert reasons.count("missing_rate") == 6 + 7


def test_nightly_run_rebuilds_and_checks(spark, scratch, tables_small):
    from marketlake.sources.tables import TableFolder

    t = TableFolder(spark, tables_small)
    wh = Warehouse(spark, scratch, seed=tables_small)
    run = layers.nightly_run(wh, t.landed_bars, t.landed_fx, t.instruments, d("2024-12-31"), NOW)
    report = run.report.collect()
    assert len(report) == 19
    failed = {(r["model"], r["check"], r["columns"]) for r in report if not r["passed"]}
    assert failed == set(run.failed)
    # The stored snapshot has NULL names and repeated keys, so the run fails.
    assert ("stg_price_history", "not_null", "ticker_name") in failed
    assert not run.passed


def test_command_line_exit_status(spark, scratch, tables_odd):
    from marketlake import cli

    at = ["--tables", tables_odd, "--warehouse", scratch]
    with pytest.raises(FileNotFoundError):  # nothing is published yet
        cli.main(["check", *at])
    assert cli.main(["build", *at]) == 0
    status = cli.main(["check", *at])
    # The odd tables hold NULL names and repeated keys: the checks fail.
    assert status == 1
    assert spark.table("mart_daily_performance").count() > 0
    assert len(os.listdir(os.path.join(scratch, "marts", "mart_daily_performance"))) == 1  # a check builds nothing


def test_reports_of_the_published_marts(spark, scratch, tables_small, capsys):
    from marketlake import cli

    at = ["--tables", tables_small, "--warehouse", scratch, "--as-of", "2024-08-31"]
    cli.main(["build", *at])
    for name in cli.REPORTS:
        capsys.readouterr()
        assert cli.main(["report", *at, "--name", name, "--rows", "5"]) == 0
        assert len(capsys.readouterr().out.splitlines()) > 5, name


def test_rates_that_are_not_an_object(spark):
    # Made-up payloads: "rates" holds a string, a list, or is missing.
    rows = [
        (ts("2024-09-01T02:00:00"), d("2024-09-01"), '{"result": "success", "rates": "17.5"}'),
        (ts("2024-09-01T03:00:00"), d("2024-09-01"), '{"result": "success", "rates": [1, 2]}'),
        (ts("2024-09-01T04:00:00"), d("2024-09-01"), '{"result": "success"}'),
        (ts("2024-09-01T05:00:00"), d("2024-09-01"), '{"rates": {"ZAR": 17.5}, "result": "success", "base_code": "EUR"}'),
    ]
    assert [(r["quote_currency"], r["rate"], r["base_currency"]) for r in landed.parse_fx_payloads(fx(spark, rows)).collect()] == [
        ("ZAR", 17.5, "USD")
    ]
    reasons = [r["reason"] for r in landed.fx_rejects(fx(spark, rows)).collect()]
    assert reasons.count("missing_rate") == 8 * 3 + 7 and "malformed_payload" not in reasons


def test_rebuilding_replaces_marts_without_deleting(spark, scratch, tables_small):
    import glob

    from marketlake.sources.tables import TableFolder

    t = TableFolder(spark, tables_small)
    wh = Warehouse(spark, scratch, seed=tables_small, database="marketlake_rebuild_test")
    first = {r["model"]: r["row_count"] for r in layers.materialize_layers(wh, t.instruments, NOW).summary.collect()}
    second = {r["model"]: r["row_count"] for r in layers.materialize_layers(wh, t.instruments, NOW).summary.collect()}
    assert first == second
    builds = glob.glob(os.path.join(scratch, "marts", "mart_executive_summary", "build=*"))
    assert len(builds) == 2
    # A reader that did not build the marts finds the latest build.
    fresh = Warehouse(spark, scratch)
    assert fresh.mart("mart_executive_summary").count() == second["mart_executive_summary"]
    assert spark.table("marketlake_rebuild_test.mart_daily_performance").count() == second["mart_daily_performance"]


def test_a_failed_rebuild_leaves_the_mart_in_place(spark, scratch):
    wh = Warehouse(spark, scratch, database="marketlake_failed_build_test")
    good = spark.range(5).withColumnRenamed("id", "ticker")
    bad = good.select(F.raise_error(F.lit("made-up failure")).cast("long").alias("ticker"))
    wh.write_mart("mart_daily_performance", good, bucket_by=("ticker",), buckets=2)
    with pytest.raises(Exception, match="made-up failure"):
        wh.write_mart("mart_daily_performance", bad, bucket_by=("ticker",), buckets=2)
    assert spark.table("marketlake_failed_build_test.mart_daily_performance").count() == 5
    assert Warehouse(spark, scratch).mart("mart_daily_performance").count() == 5
