"""Scan stored tables by name with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a tables folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    Only the columns a plan uses are read: Parquet column pruning and filter
    pushdown apply because the scan is declared, not inferred.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


class TableFolder:
    """A folder of stored tables, one Parquet dataset per table name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
