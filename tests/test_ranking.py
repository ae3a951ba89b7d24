"""Distributed positions agree with a brute-force sort."""

import random

from pyspark.sql import functions as F

from marketlake.operators.ranking import with_positions


def test_positions_match_a_sort(spark):
    rng = random.Random(7)
    rows = [(f"T{i:04d}", rng.choice([None, rng.uniform(-5, 5), 0.0, 1.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "ticker string, ret double").repartition(7)
    ranked = with_positions(df, [F.col("ret").desc_nulls_last(), F.col("ticker").asc()])
    got = [(r["ticker"], r["position"]) for r in ranked.collect()]
    expected_order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    assert got == [(t, i + 1) for i, (t, _) in enumerate(expected_order)]


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "ticker string, ret double")
    assert with_positions(df, [F.col("ret").desc()]).count() == 0


def test_positions_with_heavy_ties_and_empty_partitions(spark):
    rng = random.Random(3)
    # Made-up rows: few distinct values, so most sort keys tie.
    rows = [(rng.choice(["a", "b", None]), rng.choice([1.0, 2.0, None]), i) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, value double, id long").repartition(40)
    order = [F.col("name").asc_nulls_last(), F.col("value").asc_nulls_last()]
    got = with_positions(df, order).collect()
    assert sorted(r["position"] for r in got) == list(range(1, 301))
    keyed = [((r["name"] is None, r["name"] or ""), (r["value"] is None, r["value"] or 0.0)) for r in sorted(got, key=lambda r: r["position"])]
    assert keyed == sorted(keyed)
    assert sorted(r["id"] for r in got) == list(range(300))
