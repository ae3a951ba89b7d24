"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words. Within a source every document gets
a rate, the number of times the mix takes it, such that the expected words meet
the target while the rates stay as close to one as they can in the sense of
entropy. The solution of that convex problem is an exponential tilt: the rate
is exp(tilt * size), cut off at ``MOST``, with one tilt for each source, found
by Newton's method on the dual. The sums it needs are taken over all documents
at once, from counts by source and size. Rates are then rounded to whole copies.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.graph import stored
from marketlake.operators.ranking import with_positions

#: No document is taken more often, and no target is higher than this times its source.
MOST = 3
WEIGHTS = (1, 2, 3)
#: Newton steps between two tables written; and how near the target is near enough.
STEPS = 4
TOLERANCE = 1e-5
#: A source's copies are dealt out in streams of about this many documents.
STREAM_ROWS = 50_000
#: How often a stream's copies are mended after rounding; each time at least halves what is missing.
MENDS = 3


def word_count(text: Column) -> Column:
    """The number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """``sources`` (key, source_size) with the target of each.

    In the order of their keys the sources weigh 1, 2, 3, 1, 2, ... and share
    the sum of all sizes by weight. No target exceeds ``MOST`` times its source;
    what is left over is shared again among the others.
    """
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("position") - 1) % len(WEIGHTS) + 1).cast("int"))
    sources = stored(with_positions(sources, [F.col("key")]).withColumn("weight", weight.cast("double")))
    limit, share, full = F.col("source_size") * MOST, 0.0, None
    while True:
        above = limit < F.col("weight") * share
        sums = sources.agg(
            F.sum("source_size").alias("total"), F.sum(F.when(above, limit)).alias("fixed"),
            F.sum(F.when(~above, F.col("weight"))).alias("weight"), F.count_if(above).alias("full"),
        ).first()
        if sums["full"] == full or not sums["weight"]:
            return sources.select("key", "source_size", F.least(limit.cast("double"), F.col("weight") * share).alias("target"))
        full, share = sums["full"], (sums["total"] - (sums["fixed"] or 0)) / sums["weight"]


def _rate(power: Column) -> Column:
    """exp(power), and exactly ``MOST`` where it would be more."""
    return F.when(power >= math.log(MOST), F.lit(float(MOST))).otherwise(F.exp(power))


def _tilts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """(key, source_size, target, mean, tilt): the rate is exp(tilt * size / mean)."""
    means = counts.groupBy("key").agg((F.sum(F.col("size") * F.col("rows")) / F.sum("rows")).alias("mean"))
    highest = F.log(F.lit(float(MOST))) * F.col("mean")  # there even a text of one word is taken MOST times
    full = F.col("target") >= F.col("source_size") * MOST
    state = stored(
        targets.join(means, "key").withColumns(
            {"low": F.lit(float("-inf")), "high": highest, "tilt": F.when(full, highest).otherwise(0.0), "done": full | (F.col("source_size") == 0)}
        )
    )
    while not state.where("not done").isEmpty():
        for _ in range(STEPS):
            x = F.col("size") / F.col("mean")
            rate = _rate(F.col("tilt") * x)
            words = F.col("rows") * F.col("size") * rate
            # One join a step: the state goes along with the sums, so that plans grow by the step only.
            sums = counts.join(state, "key").groupBy(*state.columns).agg(
                F.sum(words).alias("words"), F.sum(F.when(rate < MOST, words * x).otherwise(0.0)).alias("slope")
            )
            excess = F.col("words") - F.col("target")
            low, high = F.when(excess < 0, F.col("tilt")).otherwise(F.col("low")), F.when(excess > 0, F.col("tilt")).otherwise(F.col("high"))
            # On the logarithm of the sums, which is closer to a straight line.
            step = F.col("tilt") - F.log(F.col("words") / F.col("target")) * F.try_divide("words", "slope")
            inside = F.coalesce((step > low) & (step < high), F.lit(False))
            far = 2 * F.greatest(F.lit(1.0), F.abs("tilt"))
            between = (F.greatest(low, F.col("tilt") - far) + F.least(high, F.col("tilt") + far)) / 2
            done = F.abs(excess) <= TOLERANCE * F.col("target")
            moved = sums.withColumns({"low_": low, "high_": high, "next": F.when(inside, step).otherwise(between), "done_": done | (high - low < 1e-12)})
            state = moved.select(
                "key", "source_size", "target", "mean",
                *(F.when(F.col("done"), F.col(a)).otherwise(F.col(b)).alias(a) for a, b in (("low", "low_"), ("high", "high_"))),
                F.when(F.col("done") | F.col("done_"), F.col("tilt")).otherwise(F.col("next")).alias("tilt"),
                (F.col("done") | F.col("done_")).alias("done"),
            )
        state = stored(state)
    return state.select("key", "source_size", "target", "mean", "tilt")


def mix_sources(docs: DataFrame) -> DataFrame:
    """(doc_id, version, size, source_size, target, copies) for each row of ``docs``.

    ``docs`` has doc_id, text and source; ``version`` is xxhash64 of the text.
    ``size`` counts words, ``target`` is the source's. Rows without a source are
    a source of their own, the last in order. Texts without words are taken
    once, or ``MOST`` times if all of their source is. Documents are dealt out
    in the order of their size, so that what rounding adds to one it takes from
    the next of like size. What a stream still lacks, or has too much, is made up
    with single copies, the largest that fit first. The result is the same on
    each run.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("~"))
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), key.alias("key"), word_count(F.col("text")).alias("size"))
    sizes = stored(sizes)
    counts = stored(sizes.groupBy("key", "size").agg(F.count("*").alias("rows")))
    targets = source_targets(counts.groupBy("key").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size")))
    tilts = _tilts(counts, targets)

    # By the source's own documents: the streams of a small source would be too short to mend.
    streams = counts.groupBy("key").agg((1 + F.floor(F.sum("rows") / STREAM_ROWS)).alias("streams"))
    tilts = stored(tilts.join(streams, "key"))  # known to be small, so that no join deals a source to one task
    stream = F.pmod(F.xxhash64("doc_id", "version"), F.col("streams"))
    rate = _rate(F.coalesce(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(0.0)))
    rate = F.when(F.col("target") >= F.col("source_size") * MOST, F.lit(float(MOST))).otherwise(rate)
    placed = sizes.join(tilts, "key").withColumns({"stream": stream, "rate": rate})
    order = Window.partitionBy("key", "stream").orderBy(F.desc("size"), "doc_id", "version").rowsBetween(Window.unboundedPreceding, 0)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = placed.withColumn("upto", F.sum("rate").over(order))
    copies = F.floor(F.col("upto") + 0.5) - F.floor(F.col("upto") - F.col("rate") + 0.5)
    placed = placed.withColumn("copies", F.when(F.col("rate") >= MOST, F.lit(MOST)).otherwise(F.least(copies, F.lit(MOST))))
    for _ in range(MENDS):
        placed = placed.withColumn("missing", F.sum(F.col("size") * (F.col("rate") - F.col("copies"))).over(whole))
        room = F.when(F.col("missing") > 0, F.col("copies") < MOST).otherwise(F.col("copies") > 0)
        fits = room & (F.col("size") > 0) & (F.col("size") <= F.abs("missing"))
        placed = placed.withColumn("fits", fits).withColumn("reach", F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(order))
        change = F.when(F.col("fits") & (F.col("reach") <= F.abs("missing")), F.signum("missing")).otherwise(0)
        placed = placed.withColumn("copies", (F.col("copies") + change).cast("long"))
    copies = F.col("copies")
    return placed.select("doc_id", "version", "size", "source_size", "target", copies.cast("long").alias("copies"))
