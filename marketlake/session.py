"""Session-level helpers: where jobs may write, and run identifiers."""

import uuid

from pyspark.sql import SparkSession


class WorkFolderMissing(RuntimeError):
    """Raised when the session names no shared folder for job output."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their tables and stream progress below it, so that a lost
    executor or a restarted driver finds them again.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext
            folder = None
    if not folder:
        raise WorkFolderMissing(
            "set spark.checkpoint.dir to a folder on shared storage before running write jobs"
        )
    return folder.rstrip("/")


def new_run_id() -> str:
    """A fresh identifier for one run of a job."""
    return str(uuid.uuid4())


def new_run_folder(spark: SparkSession, prefix: str = "marketlake") -> str:
    """A folder no earlier run has used, below the shared folder."""
    return f"{shared_folder(spark)}/{prefix}/{new_run_id()}"


def run_database(run_folder: str) -> str:
    """A catalog database name for the tables of one run folder."""
    return "marketlake_" + run_folder.rstrip("/").rsplit("/", 1)[-1].replace("-", "")[:20]
