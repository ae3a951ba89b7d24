"""The warehouse layout: raw tables, staging views, mart tables, quarantine.

Raw tables are append-only. Price and rate rows are partitioned by the
month of their date and then by ``load_id=<run id>``: a load's rows can be
read back exactly (they are what it inserted) and tie to its audit log row,
no load ever rewrites stored files, and a merge reads only the months its
batch touches (Spark prunes the other partitions at run time). A warehouse
may start from a folder of stored snapshots (``seed``); those files are only
read.

Many small loads leave many small files. ``compact`` rewrites what a raw table
holds into a few files a month, beside it: loads go on into a new segment of the
table meanwhile, and readers switch to the rewritten files once these are complete
and compared. Nothing is deleted, so readers of the old files finish undisturbed.

Mart tables are replaced in full on each build: every build goes to a
folder of its own and the mart then points at it, so nothing is deleted.
"""

import datetime as _dt
import logging
import math
import uuid
from contextlib import nullcontext
from functools import reduce

from pyspark.errors import AnalysisException, PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schemas import EXCHANGE_RATES, INGESTION_LOG, PRICE_HISTORY, QUARANTINE
from .tables import read_table, table_path
from .turns import LEASE_SECONDS, Files, Turn, Turns

RAW_TABLES = {
    "price_history": PRICE_HISTORY,
    "exchange_rates": EXCHANGE_RATES,
    "ingestion_log": INGESTION_LOG,
}
LOAD_COLUMN = "load_id"
MONTH_COLUMN = "month"
# The date column whose month partitions each raw table.
MONTH_OF = {"price_history": "date", "exchange_rates": "rate_date"}


BUILD_COLUMN = "build"
# Rows of a compacted file, some 100 MB.
ROWS_PER_FILE = 4_000_000
# Mart buckets hold between a small task's and a large task's worth of input.
SMALL_BUCKET_BYTES, LARGE_BUCKET_BYTES, MOST_BUCKETS = 1 << 20, 128 << 20, 50_000
log = logging.getLogger(__name__)


def _build_id() -> str:
    """A build id that sorts by creation time and is unique across writers."""
    now = _dt.datetime.now(_dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def month_of(column: str):
    """The first day of the month of a date column: the partition value."""
    return F.trunc(F.col(column), "month")

def _bucket_count(rows: DataFrame, session_partitions: int) -> int:
    """Buckets that suit the size of the tables that ``rows`` is made from.

    Small data gets no more than the session's shuffle partitions; large data gets
    more of them, so that its readers are not held to a fixed number of tasks.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())]
    if any(x >= 1 << 62 for x in sizes):  # Spark cannot tell
        return session_partitions
    small = min(session_partitions, math.ceil(sum(sizes) / SMALL_BUCKET_BYTES))
    return min(MOST_BUCKETS, max(1, small, math.ceil(sum(sizes) / LARGE_BUCKET_BYTES)))


class CompactionError(RuntimeError):
    """A compacted table does not hold the rows it was made from."""


class Warehouse:
    """Tables of one warehouse folder.

    With ``database`` set, marts written with a bucketing key are also
    registered as bucketed tables of that catalog database, so jobs reading
    them by that key (the summary, the checks) need no shuffle.
    """

    def __init__(
        self, spark: SparkSession, root: str, seed: str | None = None, database: str | None = None, lease_seconds: float = LEASE_SECONDS
    ):
        self.spark = spark
        self.lease_seconds = lease_seconds
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None
        self.database = database
        self._builds = {}
        # The database lives in the warehouse folder, on shared storage, not
        # in the session's default (machine-local) warehouse directory.
        self._catalog_ok = None

    # -- locations -------------------------------------------------------
    def raw_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    # -- raw layer -------------------------------------------------------
    def _exists(self, path: str, schema) -> bool:
        try:
            self.spark.read.schema(schema).parquet(path)
            return True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # a table that cannot be read is not an empty one
            return False

    def _finished(self, pattern: str) -> list[str]:
        """The folders matching ``pattern`` whose write was committed, in order of name."""
        spark = self.spark.sparkContext
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
        found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
        return sorted(x.getPath().getParent().toString() for x in found or [])

    def ensure_raw_tables(self) -> None:
        """Create the raw tables that do not exist yet, empty and typed."""
        for name in RAW_TABLES:
            self.ensure_raw_table(name)

    def _partitioning(self, name: str) -> list:
        return [MONTH_COLUMN, LOAD_COLUMN] if name in MONTH_OF else [LOAD_COLUMN]

    def ensure_raw_table(self, name: str) -> None:
        schema, path = RAW_TABLES[name], self.raw_path(name)
        if self._exists(path, schema):
            return
        with self.single_writer(name):
            if not self._exists(path, schema):
                empty = self.spark.createDataFrame([], schema).withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
                if name in MONTH_OF:
                    empty = empty.withColumn(MONTH_COLUMN, month_of(MONTH_OF[name]))
                empty.write.mode("append").partitionBy(*self._partitioning(name)).parquet(path)

    # A raw table is one or more segments, numbered from 0. Loads go to the last.
    def _segment_path(self, name: str, number: int) -> str:
        return f"{self.raw_path(name)}.{number}" if number else self.raw_path(name)

    def _segments(self, name: str) -> list[int]:
        later = Files(self.spark, self.root).matching(f"{self.raw_path(name)}.*")
        return [0, *sorted(int(path.rsplit(".", 1)[1]) for path in later)]

    def _compacted(self, name: str) -> tuple[int, str | None]:
        """The latest complete rewrite of ``name`` and the first segment it lacks."""
        found = Files(self.spark, self.root).matching(f"{self.root}/compacted/{name}/before=*/{BUILD_COLUMN}=*/_complete")
        if not found:
            return 0, None
        path = max(found).rsplit("/", 1)[0]
        return int(path.rsplit("before=", 1)[1].split("/")[0]), path

    def _pieces(self, name: str, before: int | None = None) -> list[DataFrame]:
        """The parts of raw table ``name``, with load, month and ``_file``, up to segment ``before``.

        Rows of the stored snapshot belong to no load.
        """
        schema, pieces = RAW_TABLES[name], []
        start, compacted = self._compacted(name)
        if compacted:
            pieces.append(self.spark.read.schema(StructType([*schema.fields, StructField(LOAD_COLUMN, StringType())])).parquet(compacted))
        elif self.seed is not None and self._exists(table_path(self.seed, name), schema):
            pieces.append(read_table(self.spark, self.seed, name))
        for number in self._segments(name):
            path = self._segment_path(name, number)
            if number >= start and (before is None or number < before) and self._exists(path, schema):
                pieces.append(self.spark.read.schema(schema).parquet(path))
        return [self._complete(name, x) for x in pieces]

    @staticmethod
    def _complete(name: str, piece: DataFrame) -> DataFrame:
        columns = [*RAW_TABLES[name].names, F.col("_metadata.file_path").alias("_file")]
        load = F.col(LOAD_COLUMN).cast("string") if LOAD_COLUMN in piece.columns else F.lit(None).cast("string")
        if name not in MONTH_OF:
            return piece.select(*columns, load.alias(LOAD_COLUMN))
        month = F.col(MONTH_COLUMN).cast("date") if MONTH_COLUMN in piece.columns else month_of(MONTH_OF[name])
        return piece.select(*columns, load.alias(LOAD_COLUMN), month.alias(MONTH_COLUMN))

    def _scan(self, name: str) -> DataFrame:
        """Raw table ``name`` with its load and month; empty when nothing was stored yet."""
        pieces = self._pieces(name)
        if pieces:
            return reduce(DataFrame.unionByName, pieces).drop("_file")
        empty = self.spark.createDataFrame([], RAW_TABLES[name]).withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
        return empty.withColumn(MONTH_COLUMN, month_of(MONTH_OF[name])) if name in MONTH_OF else empty

    def appended(self, name: str) -> DataFrame:
        """Rows appended to raw table ``name`` by this warehouse's loads."""
        return self._scan(name).where(F.col(LOAD_COLUMN).isNotNull()).select(*RAW_TABLES[name].names)

    def raw_in_months_of(self, name: str, batch: DataFrame) -> DataFrame:
        """Raw table ``name`` limited to the months the ``batch`` rows fall in.

        The batch's distinct months (bounded by the calendar) are broadcast to
        a semi join on the month partition column, so Spark skips the stored
        partitions of every other month. Stored snapshots outside the
        warehouse are filtered by the same months row by row.
        """
        months = F.broadcast(batch.select(month_of(MONTH_OF[name]).alias(MONTH_COLUMN)).distinct())
        return self._scan(name).join(months, MONTH_COLUMN, "left_semi").select(*RAW_TABLES[name].names)

    def raw(self, name: str) -> DataFrame:
        """Raw table ``name``: the stored snapshot, if any, plus appended loads."""
        return self._scan(name).select(*RAW_TABLES[name].names)

    def load_rows(self, name: str, load_id: str) -> DataFrame:
        """The rows one load appended to raw table ``name``."""
        return self._scan(name).where(F.col(LOAD_COLUMN) == F.lit(load_id)).select(*RAW_TABLES[name].names)

    def loads_named(self, name: str, prefix: str) -> DataFrame:
        """The rows of every load of raw table ``name`` whose id starts with ``prefix``."""
        return self._scan(name).where(F.col(LOAD_COLUMN).startswith(prefix)).select(*RAW_TABLES[name].names)

    def append_raw(self, name: str, rows: DataFrame, load_id: str, turn: Turn | None = None) -> int:
        """Append ``rows`` to raw table ``name`` as load ``load_id``; returns the count.

        The input is evaluated once, by the write. The count is read back from
        the load's own partition (Parquet footers only), so it is exactly what
        was written and never re-evaluates an anti join against the grown table.
        ``turn`` is the table's turn of writing, if the caller holds it already.
        Rows of a writer whose turn was taken over are not added.
        """
        self.ensure_raw_table(name)
        typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in RAW_TABLES[name].fields]).withColumn(LOAD_COLUMN, F.lit(load_id))
        if name in MONTH_OF:
            # The rebalance groups each month's rows into few, well-sized files
            # (a large month is split, small ones are merged).
            typed = typed.withColumn(MONTH_COLUMN, month_of(MONTH_OF[name])).hint("rebalance", MONTH_COLUMN)
        with nullcontext(turn) if turn else self.single_writer(name) as turn:
            typed.write.partitionBy(*self._partitioning(name)).parquet(turn.staged)
            turn.seal()
            self._publish(name, turn)
        return self.load_rows(name, load_id).count()

    def _publish(self, name: str, turn: Turn) -> None:
        turn.files.move_into(turn.staged, self._segment_path(name, self._segments(name)[-1]))

    @staticmethod
    def _load_path(table: str, load_id: str) -> str:
        return f"{table}/{LOAD_COLUMN}={load_id}"

    def single_writer(self, name: str, wait_seconds: float = 300.0):
        """Hold raw table ``name`` for writing: one writer at a time.

        A second writer waits up to ``wait_seconds``, then fails instead of racing
        the insert-only merge. A writer that died is replaced once its lease is
        over (see ``turns``). Sessions without a local JVM (Spark Connect) are
        refused.
        """
        return Turns(self.spark, f"{self.root}/turns/{name}", lambda old: self._publish(name, old), self.lease_seconds).take(wait_seconds)

    def compact(self, name: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Rewrite raw table ``name`` into few files a month; no row changes.

        Returns (table, month, row_count, files_before, files_after). Loads that
        run meanwhile go to a new segment, which the rewrite leaves alone. Readers
        use the old files until the new ones are complete and hold the same rows,
        by number and checksum; if anything fails before that, they go on using
        them.
        """
        files, build = Files(self.spark, self.root), _build_id()
        with self.single_writer(name):
            segment = self._segments(name)[-1] + 1
            files.fs.mkdirs(files.path(self._segment_path(name, segment)))
        old = reduce(DataFrame.unionByName, self._pieces(name, before=segment))
        before = self._by_month(name, old)
        counts = [(month, min(x.files, math.ceil(x.rows / rows_per_file))) for month, x in before.items()]
        # One small row for each month of the calendar.
        counts = F.broadcast(self.spark.createDataFrame(counts, f"{MONTH_COLUMN} date, _files int"))
        key = [x for x in ("ticker", "base_currency", "quote_currency") if x in old.columns]
        dealt = old.join(counts, MONTH_COLUMN).withColumn("_part", F.pmod(F.xxhash64(*key), F.col("_files")))
        path = f"{self.root}/compacted/{name}/before={segment:06d}/{BUILD_COLUMN}={build}"
        sorted_rows = dealt.repartition(MONTH_COLUMN, "_part").sortWithinPartitions(MONTH_COLUMN, *key, MONTH_OF[name])
        sorted_rows.drop("_file", "_files", "_part").write.partitionBy(MONTH_COLUMN).parquet(path)
        new = self.spark.read.schema(old.drop("_file", MONTH_COLUMN).schema).parquet(path)
        after = self._by_month(name, self._complete(name, new))
        if {k: (x.rows, x.checksum) for k, x in before.items()} != {k: (x.rows, x.checksum) for k, x in after.items()}:
            raise CompactionError(f"{path} does not hold the rows of {self.raw_path(name)}")
        files.create(f"{path}/_complete")
        result = [(name, month, x.rows, x.files, after[month].files) for month, x in sorted(before.items())]
        return self.spark.createDataFrame(result, "table string, month date, row_count bigint, files_before bigint, files_after bigint")

    @staticmethod
    def _by_month(name: str, rows: DataFrame) -> dict:
        """Each month's rows, data files and checksum: as many entries as the calendar has months."""
        checksum = F.sum(F.xxhash64(*RAW_TABLES[name].names, LOAD_COLUMN).cast("decimal(38,0)")).alias("checksum")
        found = rows.groupBy(MONTH_COLUMN).agg(F.count("*").alias("rows"), F.count_distinct("_file").alias("files"), checksum)
        return {x[MONTH_COLUMN]: x for x in found.collect()}

    # -- marts, views and quarantine ------------------------------------------
    def write_mart(self, name: str, rows: DataFrame, bucket_by=None, sort_by=None, buckets: int | None = None) -> DataFrame:
        """Publish a new build of mart ``name``, replacing it in full; returns it.

        Each build is written to a folder of its own (``build=<id>`` below the
        mart's folder) and the mart then points at it: readers never see a
        half-written table, a failed build leaves the one before in place, and
        no earlier file is deleted. ``bucket_by``
        hash-buckets the files on those columns (``buckets`` defaults to a
        number that suits the input's size) and keeps each bucket sorted by
        ``sort_by``; the bucketed build is registered in ``database`` as a
        table of its own, and the view ``name`` then selects from it.
        """
        build = _build_id()
        path = f"{self.mart_path(name)}/{BUILD_COLUMN}={build}"
        if bucket_by and self.database and self._catalog_usable():
            n = buckets or _bucket_count(rows, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            view = f"`{self.database}`.`{name}`"
            table = f"`{self.database}`.`{name}_{build.lower().replace('-', '_')}`"
            writer = rows.write.format("parquet").option("path", path).bucketBy(n, *bucket_by)
            if sort_by:
                writer = writer.sortBy(*sort_by)
            writer.saveAsTable(table)
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
            built = self.spark.table(table)
        else:
            rows.write.parquet(path)
            built = self.spark.read.schema(rows.schema).parquet(path)
        self._builds[name] = path
        return built

    def _catalog_usable(self) -> bool:
        """Whether the session catalog can hold this warehouse's database.

        Creating it also makes Spark set up its default database; when that
        fails (an unwritable default warehouse directory, say), marts are
        written as plain Parquet builds instead, unbucketed but the same.
        """
        if self._catalog_ok is None:
            try:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/catalog'")
                self._catalog_ok = True
            except (PySparkException, Py4JJavaError) as error:
                log.warning("marts are written without buckets: database %s cannot be used (%s)", self.database, error)
                self._catalog_ok = False
        return self._catalog_ok

    def mart(self, name: str, schema=None) -> DataFrame:
        """The latest finished build of mart ``name``."""
        path = self._builds.get(name) or next(reversed(self._finished(f"{self.mart_path(name)}/{BUILD_COLUMN}=*")), None)
        if path is None:
            raise FileNotFoundError(f"{self.mart_path(name)} has no finished build")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def write_quarantine(self, rejects: DataFrame, load_id: str) -> None:
        """Set rejected input aside with its reason, one partition per load.

        A load that is tried again finds its rejects in place and adds none.
        """
        if self._finished(self._load_path(self.quarantine_path(), load_id)):
            return
        rejects.select(*[F.col(f.name).cast(f.dataType) for f in QUARANTINE.fields]).write.mode("append").parquet(
            self._load_path(self.quarantine_path(), load_id)
        )

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINE).parquet(self.quarantine_path()).select(*QUARANTINE.names)
