"""Writers that die or come too late, and compaction beside running loads.

All rows are made up for the tests."""

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from builders import d
from marketlake import schemas
from marketlake.sources import warehouse
from marketlake.sources.warehouse import CompactionError, Warehouse


def prices(spark, *keys):
    rows = [(ticker, None, d(day), 1.0, 2.0, float("nan"), 1.5, 3, None) for ticker, day in keys]
    return spark.createDataFrame(rows, schemas.PRICE_HISTORY)


def held(wh):
    return sorted((r.ticker, r.date.isoformat()) for r in wh.raw("price_history").collect())


def test_rows_of_a_writer_that_died_while_moving_them_are_not_lost(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch, lease_seconds=1.0)
    wh.ensure_raw_tables()
    hold = wh.single_writer("price_history")
    old = hold.__enter__()
    old.refresh = lambda: time.sleep(60)
    with monkeypatch.context() as patch:
        patch.setattr(wh, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.append_raw("price_history", prices(spark, ("A", "2024-01-02"), ("A", "2024-02-02")), "first", old)
    time.sleep(1.5)
    with wh.single_writer("price_history"):
        assert held(wh) == [("A", "2024-01-02"), ("A", "2024-02-02")]


def test_compaction_keeps_every_row_and_loads_that_run_meanwhile(spark, scratch, monkeypatch):
    seed = os.path.join(scratch, "seed")
    twice = ("A", "2024-01-02")
    prices(spark, twice, twice, ("A", "2024-02-01")).coalesce(1).write.parquet(f"{seed}/price_history.parquet")
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed=seed)
    for i in range(3):
        wh.append_raw("price_history", prices(spark, (f"B{i}", "2024-01-03")), f"load-{i}")
    before, reader = held(wh), wh.raw("price_history")

    with monkeypatch.context() as patch:  # a rewrite that loses a row is not taken
        patch.setattr(warehouse.F, "pmod", lambda *_: warehouse.F.when(warehouse.F.col("ticker") != "A", 1 / warehouse.F.lit(0)))
        with pytest.raises(Exception):
            wh.compact("price_history")
    assert held(wh) == before

    compare = Warehouse._by_month
    def meanwhile(name, rows):
        if not glob.glob(f"{wh.raw_path(name)}*/month=2024-03-01"):
            wh.append_raw(name, prices(spark, ("LATE", "2024-03-01")), "meanwhile")
        return compare(name, rows)
    monkeypatch.setattr(wh, "_by_month", meanwhile)
    rows = [tuple(r)[1:] for r in wh.compact("price_history").collect()]
    assert [(month.month, *rest) for month, *rest in rows] == [(1, 5, 4, 1), (2, 1, 1, 1)]
    assert held(wh) == sorted([*before, ("LATE", "2024-03-01")]) and reader.count() == len(before)
    assert wh.load_rows("price_history", "load-1").count() == 1 and wh.appended("price_history").count() == 4
    again = [tuple(r)[2:] for r in wh.compact("price_history").collect()]
    assert again == [(5, 1, 1), (1, 1, 1), (1, 1, 1)] and len(held(wh)) == 7


def test_a_rewrite_with_other_rows_is_refused(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    wh.append_raw("price_history", prices(spark, ("A", "2024-01-02"), ("B", "2024-01-02")), "one")
    compare, calls = Warehouse._by_month, []
    def short(name, rows):
        calls.append(name)
        return compare(name, rows.limit(1) if len(calls) == 2 else rows)
    monkeypatch.setattr(wh, "_by_month", short)
    with pytest.raises(CompactionError):
        wh.compact("price_history")
    assert len(held(wh)) == 2 and not glob.glob(f"{scratch}/compacted/*/*/*/_complete")


def test_reports_are_written_under_their_headers_in_order(spark, scratch, tables_small):
    from marketlake.config import DEFAULT_NOW
    from marketlake.plans import layers, publishing
    from marketlake.sources.tables import TableFolder

    t = TableFolder(spark, tables_small)
    wh = Warehouse(spark, scratch, seed=tables_small)
    models = layers.materialize_layers(wh, t.instruments, DEFAULT_NOW).models
    numbers = publishing.publish_reports(wh, models, t.watchlist)
    # Prices that arrive later change no report of this build.
    wh.append_raw("price_history", t.price_history.withColumn("volume", F.lit(7)), "later")
    assert numbers.where("report = 'return_ranking'").count() == models["mart_executive_summary"].count()
    path = glob.glob(f"{scratch}/marts/report_market_overview/build=*")[0]
    values = [row["1D Return %"] for file in sorted(glob.glob(f"{path}/part-*")) for row in spark.read.parquet(file).collect()]
    known = [x for x in values if x is not None]
    assert len(known) > 5 and known == sorted(known, reverse=True) and values[: len(known)] == known
