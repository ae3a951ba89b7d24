"""Consecutive 1-based positions in a total order, computed without
gathering the rows into one task.

A global ``row_number()`` needs every row in a single partition. Instead the
rows are range-partitioned and sorted, each partition numbers its own rows,
and a per-partition offset (one small row per partition) is added. The sorted
and numbered rows are checkpointed first so that both passes see exactly the
same partitioning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_positions(df: DataFrame, order, name: str = "position") -> DataFrame:
    """``df`` with ``name`` = place of each row in ``order`` (1..row count).

    ``order`` is a list of sort Columns; it should be total, or rows that tie
    on it get consecutive positions in an unspecified order. The result is
    returned in position order.
    """
    ordered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_seq").alias("_first"))
    # One row per partition: the window over them is tiny.
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    numbered = ordered.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    position = (F.col("_offset") + (F.col("_seq") - F.col("_first")) + F.lit(1)).cast("long")
    return numbered.withColumn(name, position).drop("_part", "_seq", "_first", "_offset").orderBy(name)
