"""A Merkle manifest of a dataset: one root digest vouches for every row.

Rows are leaves in their group's order. Every ``FAN`` neighbouring nodes are
hashed into one, level by level, until each group has one node, its subroot; the
subroots, in the groups' order, are hashed the same way into the root. A row is
proved by the digests of its siblings on the way up.

No node points to another. A node's label is the interval of leaf positions
that it covers: its ancestors are the nodes whose intervals contain its own, and
its siblings are what its parent's interval covers besides. Ancestors are
attached from the top down by one join for each level, on the bucket of
positions that a node of that level spans, so that no task gets more than its
share however large a group is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.graph import stored

FAN = 8


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row's values. Each counts with its length in bytes, and
    null differs from every value, so other rows have other digests."""
    text = [x.cast("string") for x in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text])


def _positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, digest, ...) as leaves (tree, low, high, size, digest, ...).

    ``low`` is the row's position in its tree and ``size`` the tree's rows.
    Ranges of rows are sorted and numbered apart, and one small row for each tree
    and range tells how many come before.
    """
    ranges = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = stored(ranges.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("number")))
    parts = ranges.groupBy("tree", "range").agg(F.count("*").alias("rows"), F.min("number").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range")) - F.col("rows")
    parts = parts.select("tree", "range", (F.col("first") - before).alias("shift"), F.sum("rows").over(tree).alias("size"))
    placed = ranges.join(parts, ["tree", "range"]).withColumn("low", F.col("number") - F.col("shift"))
    return placed.withColumn("high", F.col("low") + 1).drop("range", "number", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes above ``leaves``, the lowest first: (tree, size, low, high,
    digest, parts), parts being the nodes that each one is made of."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, below, width = [], leaves, 1
    while width < largest:
        parts = F.array_sort(F.collect_list(F.struct("low", "high", "digest")))
        runs = below.where(F.col("size") > width).groupBy("tree", "size", F.floor(F.col("low") / (width * FAN)).alias("bucket"))
        nodes = runs.agg(F.min("low").alias("low"), F.max("high").alias("high"), parts.alias("parts"))
        below = stored(nodes.withColumn("digest", digest(F.array_join("parts.digest", ""))).drop("bucket"))
        levels.append(below)
        width *= FAN
    return levels


def _with_siblings(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with the ``top`` of the parent that contains them and with
    ``sides``: the digests left and right of the way up, from here on.

    ``width`` is the number of positions that a parent spans.
    """
    bucket = F.floor(F.col("low") / width)
    above = parents.select("tree", bucket.alias("bucket"), F.struct("low", "high", "parts", "sides", "top").alias("parent"))
    met = nodes.withColumn("bucket", bucket).join(above, ["tree", "bucket"])
    met = met.where((F.col("parent.low") <= F.col("low")) & (F.col("high") <= F.col("parent.high")))
    joined = lambda test: F.array_join(F.transform(F.filter("parent.parts", test), lambda x: x["digest"]), "")
    own = F.struct(joined(lambda x: x["high"] <= F.col("low")).alias("left"), joined(lambda x: x["low"] >= F.col("high")).alias("right"))
    met = met.withColumn("sides", F.concat(F.array(own), "parent.sides")).withColumn("top", F.col("parent.top"))
    return met.drop("bucket", "parent")


_IS_ROOT = "low = 0 and high = size"


def _proved(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame | None = None) -> DataFrame:
    """``leaves`` with ``sides`` and ``top``. ``tops`` has both for each tree's
    root; without it there is one tree only, and its root is the top."""

    def roots(nodes: DataFrame) -> DataFrame:
        found, none = nodes.where(_IS_ROOT), F.array().cast("array<struct<left: string, right: string>>")
        return found.select("*", none.alias("sides"), F.struct("digest").alias("top")) if tops is None else found.join(tops, "tree")

    above = None
    for i, nodes in reversed(list(enumerate([leaves, *levels]))):
        known = roots(nodes)
        above = known if above is None else _with_siblings(nodes.where(f"not ({_IS_ROOT})"), above, FAN ** (i + 1)).unionByName(known)
    return above


def prove(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with a struct ``proof`` of subroot, root and sides.

    ``leaf`` names the column of the rows' digests. Groups are ordered by their
    text, null first, and the rows of a group by ``order``, null first; rows that
    tie are ordered by digest, so that equal rows may trade places but nothing
    else changes. ``sides`` leads from a leaf to the root (see ``fold``). A table
    without rows has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = F.struct(*[F.col(f"`{x}`") for x in rows.columns if x != "proof"])
    named = stored(rows.select(tree.alias("tree"), F.col(order).alias("place"), F.col(leaf).alias("digest"), kept.alias("row")))
    leaves = stored(_positions(named, ["place", "digest"]))
    levels = _levels(leaves)

    subroots = None
    for nodes in [leaves, *levels]:
        found = nodes.where(_IS_ROOT).select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
        subroots = found if subroots is None else subroots.unionByName(found)
    groups = stored(_positions(subroots, ["group"]))
    tops = _proved(groups, _levels(groups)).select(
        F.col("group").alias("tree"), "sides", F.struct(F.col("digest").alias("subroot"), F.col("top.digest").alias("root")).alias("top")
    )
    return _proved(leaves, levels, stored(tops)).select("row.*", F.struct("top.subroot", "top.root", "sides").alias("proof"))


def siblings_digest(sides: Column) -> Column:
    """One digest of all siblings on the way to the root, from left to right in
    each level."""
    return digest(F.array_join(F.transform(sides, lambda x: F.concat(x["left"], x["right"])), ""))


def fold(leaf: Column, sides: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to. It equals the
    manifest's root if and only if the row is unchanged."""
    return F.aggregate(sides, leaf, lambda node, x: digest(x["left"], node, x["right"]))
