"""Connected components, tables kept in the shared folder, batches fit for texts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_run_folder


#: Texts that go to Python at once; Spark's default suits rows of a few numbers.
TEXT_ROWS = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prepare(spark: SparkSession) -> None:
    """Sets the session's Arrow batches to a size fit for texts, unless the user
    has chosen one."""
    if spark.conf.get(_BATCH) == "10000":
        spark.conf.set(_BATCH, str(TEXT_ROWS))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither compute it again nor depend on an executor's disk.
    """
    path = new_run_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); component is the
    smallest id that links reach.

    Each round hooks every id and its current root to the smallest root next
    to it and then halves the paths, so that rounds grow with the logarithm of
    the longest path. No task holds more than its share of the links.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    roots = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root")).select("id", F.least("id", "root").alias("root")))
    while True:
        near = (
            both.join(roots.select(F.col("id").alias("a"), F.col("root").alias("own")), "a")
            .join(roots.select(F.col("id").alias("b"), F.col("root").alias("other")), "b")
            .where("own != other")
        )
        hooks = near.select(F.explode(F.array("a", "own")).alias("id"), "other").groupBy("id").agg(F.min("other").alias("other"))
        hooked = roots.join(hooks, "id", "left").select("id", F.least("root", "other").alias("next"), "root")
        above = hooked.select(F.col("id").alias("next"), F.col("next").alias("top"))
        jumped = stored(hooked.join(above, "next").select("id", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")))
        roots = jumped.select("id", "root")
        if jumped.where("moved").isEmpty():
            return roots.withColumnRenamed("root", "component")
