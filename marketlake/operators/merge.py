"""Insert-only merges into the raw tables.

A merge keeps one batch row per key (the first landed), drops the keys the
target already stores (an anti join), and appends the rest. Stored rows are
never updated, so running a merge twice, or over overlapping batches, adds
nothing the second time.

Hot keys are cheap: choosing one row per key is a ``row_number() == 1``
filter that Spark limits on the map side before the shuffle, so a ticker
polled all day sends one row per key and map task, not every delivery.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import as_timestamp_ntz
from ..schemas import EXCHANGE_RATES, PRICE_HISTORY, PRICE_HISTORY_LENGTHS

PRICE_KEY = ("ticker", "date")
RATE_KEY = ("base_currency", "quote_currency", "rate_date")

# Which batch row wins a price key: the first landed, then the smallest values.
PRICE_PREFERENCE = ("landed_at", "close", "open", "high", "low", "volume", "ticker_name")
# Which batch row wins a rate key: the first fetched, then the smallest rate.
RATE_PREFERENCE = ("fetched_at", "rate")



def first_per_key(batch: DataFrame, key, preference) -> DataFrame:
    """One batch row per key: the first in ``preference`` order, NULLs last."""
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in preference])
    return batch.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def new_rows_only(batch: DataFrame, stored: DataFrame, key=PRICE_KEY) -> DataFrame:
    """Batch rows, repeats included, whose key the target does not store.

    Matching is exact; NULL keys never match. Stored values play no part.
    """
    return batch.join(stored.select(*key), list(key), "left_anti").select(*batch.columns)


def _stored_on_batch_dates(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """The stored rows dated on a day the batch touches.

    A daily load covers a week of dates; filtering the target to them before
    the anti join keeps its shuffle to those days instead of the whole
    history. The batch's distinct dates are bounded by the calendar (366 a
    year), so they are broadcast and the stored rows are filtered where they
    are read.
    """
    days = batch.select(column).distinct()
    return stored.join(F.broadcast(days), column, "left_semi")


def price_rule_violations(rows: DataFrame) -> DataFrame:
    """One row per (candidate row, broken rule) of the raw price table."""
    return rows.select("ticker", "date", "ticker_name", F.explode(broken_rules()).alias("rule"))


def broken_rules() -> Column:
    """The names of the raw price table's rules that a candidate row breaks."""
    limits = PRICE_HISTORY_LENGTHS
    checks = F.array(
        F.when(F.col("ticker").isNull(), F.lit("ticker_not_null")),
        F.when(F.length("ticker") > limits["ticker"], F.lit("ticker_length")),
        F.when(F.length("ticker_name") > limits["ticker_name"], F.lit("ticker_name_length")),
        F.when(F.col("date").isNull(), F.lit("date_not_null")),
    )
    return F.filter(checks, lambda rule: rule.isNotNull())


def conforming(limits=PRICE_HISTORY_LENGTHS):
    """True for a candidate row that breaks none of the raw price table's rules."""
    return (
        F.col("ticker").isNotNull()
        & (F.length("ticker") <= limits["ticker"])
        & (F.col("ticker_name").isNull() | (F.length("ticker_name") <= limits["ticker_name"]))
        & F.col("date").isNotNull()
    )


def conforms(rows: DataFrame) -> DataFrame:
    """Candidate rows that break none of the raw price table's rules."""
    return rows.where(conforming())


def price_inserts(batch: DataFrame, stored: DataFrame, now) -> DataFrame:
    """Rows an insert-only merge of ``batch`` adds to the stored prices.

    ``batch`` holds normalised bars (with ``landed_at``); the result is in
    the raw price layout with ``ingested_at = now``.
    """
    candidates = conforms(batch)
    first = first_per_key(candidates, PRICE_KEY, PRICE_PREFERENCE)
    target = _stored_on_batch_dates(stored, candidates, "date")
    fresh = new_rows_only(first, target, PRICE_KEY)
    return fresh.select(
        *[c for c in PRICE_HISTORY.names if c != "ingested_at"],
        as_timestamp_ntz(now).alias("ingested_at"),
    )


def rate_inserts(batch: DataFrame, stored: DataFrame, now) -> DataFrame:
    """Rows an insert-only merge of parsed rates adds to the stored rates."""
    first = first_per_key(batch, RATE_KEY, RATE_PREFERENCE)
    target = _stored_on_batch_dates(stored, batch, "rate_date")
    fresh = new_rows_only(first, target, RATE_KEY)
    return fresh.select(
        *[c for c in EXCHANGE_RATES.names if c != "ingested_at"],
        as_timestamp_ntz(now).alias("ingested_at"),
    )


@dataclass
class MergeResult:
    """What one merge appended: the load's id, its rows and their number."""

    load_id: str
    inserted: DataFrame
    count: int


def load_counts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ticker and in total: rows fetched, keys inserted, rows already stored.

    One aggregate per key first (so hot keys combine map-side), then one per
    ticker, whose sum is the total row (ticker NULL), all 0 for an empty batch.
    """
    stored_keys = (
        _stored_on_batch_dates(stored, batch, "date").select(*PRICE_KEY).distinct().withColumn("_stored", F.lit(True))
    )
    per_key = (
        batch.groupBy(*PRICE_KEY)
        .agg(F.count(F.lit(1)).alias("_rows"), F.bool_or(F.coalesce(conforming(), F.lit(False))).alias("_valid"))
        .join(stored_keys, list(PRICE_KEY), "left")
    )
    stored_flag = F.coalesce(F.col("_stored"), F.lit(False))
    inserted = (~stored_flag) & F.coalesce(F.col("_valid"), F.lit(False))
    per_ticker = per_key.groupBy("ticker").agg(
        F.sum("_rows").cast("long").alias("fetched_rows"),
        F.count_if(inserted).cast("long").alias("inserted_rows"),
        F.sum(F.when(stored_flag, F.col("_rows")).otherwise(F.lit(0))).cast("long").alias("existing_rows"),
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    totals = per_ticker.agg(*map(total, ("fetched_rows", "inserted_rows", "existing_rows")))
    return per_ticker.unionByName(totals.withColumn("ticker", F.lit(None).cast("string")))


def ignored_revisions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed rows that differ from a stored row of the same key.

    One row per (landed row, stored row) pair with any of open, high, low,
    close or volume different; NULL against a value counts as different.
    A key holds at most a couple of stored rows, so the pairs stay linear in
    the landed rows.
    """
    s = _stored_on_batch_dates(stored, batch, "date").select(
        *PRICE_KEY,
        *[F.col(c).alias(f"_s_{c}") for c in ("open", "high", "low", "close", "volume")],
    )
    pairs = batch.join(s, list(PRICE_KEY), "inner")
    differs = None
    for c in ("open", "high", "low", "close", "volume"):
        d = ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
        differs = d if differs is None else differs | d
    return pairs.where(differs).select(
        "ticker",
        "date",
        "landed_at",
        F.col("_s_close").alias("stored_close"),
        F.col("close").alias("landed_close"),
        F.col("_s_volume").alias("stored_volume"),
        F.col("volume").alias("landed_volume"),
    )
