"""Near-duplicate documents: an exact similarity join over word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``PERCENT`` per cent. The join is size-aware. All
shingles are put in one order, rare ones first, and a set is represented by
the few shingles at its front: two similar sets must share some of them.

* A small set enumerates the pairs of its front shingles (subsets of fixed
  size two); similar small sets share such a pair, unrelated ones hardly ever.
* A large set, for which pairs would be too many, enters the inverted lists of
  its front shingles, and the lists are scanned.

The boundary is the largest size at which the pairs cost less than the lists
they spare (``subset_boundary``); small sets close to it enter both.

Most lists are short. All pairs of a short list are taken at once, where the list is
read, and the list is done with: near copies share dozens of them, and hold each other
in every one. Sets that share a long list are first compared with two of its members.
One is the set with the least shingles of its own, such as the page that all others
were copied from, so a group of thousands of near copies costs about as many comparisons
as it has members. This is repeated while it finds links and the lists still hold many
pairs of sets that are not yet linked. Whatever it has not brought together is joined within the lists, but only with sets of the
sizes that its place in the list allows: the further back in a set's order its
first common shingle stands, the less can follow, and the smaller a similar set
must be (``reach``). Pages that share a template but are not similar so never meet
under the template's shingles, and still no link between two groups is missed.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from marketlake.llm.graph import components, stored
from marketlake.llm.words import mix, slices

SHINGLE_WORDS = 5
PERCENT = 80
#: Counters of the shingle frequency sketch: 16 MB in all, at any input size.
SKETCH_BITS = 22
SKETCH_PARTS = 16
#: Sets in a list of which all pairs are taken at once: some 4 pairs for each at most.
SHORT_LIST = 8
#: Times that each long list is compared with two of its sets before all else is, at
#: most, and the pairs for each row of the lists up to which all else can follow.
STAR_ROUNDS = 3
PAIRS_PER_ROW = 8
#: A list expected to be longer than this is dealt to several tasks.
LIST_ROWS = 200_000
#: Rows of lists that a task looks at together.
BLOCK_ROWS = 50_000
#: Keys that are broadcast at most, some 20 MB; more of them are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Sets in a list, as far as the choice between pairs and lists goes.
USUAL_LIST = 8
#: Counters of a set's profile, by which most unlike sets are told apart.
PROFILE = 1024


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingles) of each text that has words."""
    for part in slices(batch.column("text"), fold_case=True):
        runs = part.runs(SHINGLE_WORDS)
        for i in range(len(part)):
            first, last = part.bounds[i], part.bounds[i + 1]
            if last - first >= SHINGLE_WORDS:
                yield part.first + i, np.unique(runs[first : last - SHINGLE_WORDS + 1])
            elif last > first:
                yield part.first + i, part.sequence(i)


def _set_id(shingles: np.ndarray) -> int:
    """The same for equal sets only, as far as 64 bits go."""
    return int(mix(np.bitwise_xor.reduce(mix(shingles, 1), keepdims=True) + shingles.sum(keepdims=True)).view(np.int64)[0])


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its set's id and size; then the task's counts."""
    counts = np.zeros(1 << SKETCH_BITS, np.int32)
    for batch in batches:
        ids, sizes = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
        for row, shingles in _sets(batch):
            ids[row], sizes[row] = _set_id(shingles), len(shingles)
            np.add.at(counts, _slots(shingles), 1)
        none = pa.nulls(len(batch))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("version"), pa.array(ids, mask=sizes == 0), pa.array(sizes), none.cast(pa.int32()), none.cast(pa.binary())],
            ["doc_id", "version", "set_id", "n_shingles", "part", "counts"],
        )
    parts = [zlib.compress(x.tobytes(), 1) for x in np.split(counts, SKETCH_PARTS)]
    none = pa.nulls(SKETCH_PARTS, pa.int64())
    yield pa.RecordBatch.from_arrays(
        [none, none, none, none, pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts, pa.binary())],
        ["doc_id", "version", "set_id", "n_shingles", "part", "counts"],
    )


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            own = np.frombuffer(zlib.decompress(counts), np.int32)
            sums[part] = sums[part] + own if part in sums else own
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"]
    )


def frequency_sketch(described: DataFrame) -> np.ndarray:
    """How many sets hold the shingles of each slot, over all documents."""
    parts = described.where("part is not null").select("part", "counts").repartition(SKETCH_PARTS, "part")
    sketch = np.zeros(1 << SKETCH_BITS, np.int32)
    for row in parts.mapInArrow(_add_counts, "part int, counts binary").collect():
        np.split(sketch, SKETCH_PARTS)[row["part"]][:] = np.frombuffer(row["counts"], np.int32)
    return sketch


def _least_overlap(size: int) -> int:
    """Shingles that a set shares with any set similar to it."""
    return -(-PERCENT * size // 100)


def subset_boundary(sketch: np.ndarray) -> int:
    """The largest size of the sets that enumerate pairs.

    For a set with a front of p shingles the lists cost p rows and the
    comparisons they cause, which grow with the lists' length; the pairs of its
    front cost p (p + 1) / 2 rows. Fronts hold a set's rarest shingles, so a
    list that the sketch shows to be long counts as ``USUAL_LIST`` only.
    """
    counts = sketch.astype(float)
    if not counts.any():
        return 0
    length = (counts * np.clip(counts - 2 * counts.mean(), 0, USUAL_LIST)).sum() / counts.sum()
    size = 1
    while (size + 1 - _least_overlap(size + 1) + 2) / 2 <= 1 + length:
        size += 1
    return size


def _reach(size: int, common: np.ndarray) -> np.ndarray:
    """The size of the largest set similar to one of ``size`` shingles, if they
    have at most ``common`` in common."""
    return (100 + PERCENT) * common // PERCENT - size


def _levels(sketch: np.ndarray) -> np.ndarray:
    """The sketch in a quarter of its size: six steps for each doubling."""
    return np.rint(6 * np.log2(1.0 + sketch)).astype(np.uint8)


def _front(shingles: np.ndarray, levels: np.ndarray, extra: int) -> np.ndarray:
    order = np.lexsort((shingles, levels[_slots(shingles)]))
    return shingles[order[: len(shingles) - _least_overlap(len(shingles)) + extra]]


def _postings(sketch: np.ndarray, boundary: int, list_rows: int):
    """The keys under which each set meets the sets similar to it."""
    usual, levels = int(np.median(sketch)), _levels(sketch)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, reaches, owners = [], [], []
            for _, shingles in _sets(batch):
                size, set_id = len(shingles), _set_id(shingles)
                if not _similar(size, size, size + 1) or set_id in seen:
                    continue  # only equal sets are similar to so small a set
                seen.add(set_id)
                count, front = len(keys), _front(shingles, levels, 2)
                common = int(levels[_slots(front)].sum()) * 100 // len(front)
                if size <= boundary:
                    i, j = np.triu_indices(len(front), 1)
                    keys.append(mix(front[i] + mix(front[j], 2), 3))
                    reaches.append(_reach(size, size - j + 1))  # both, and all behind the second
                if 100 * size > PERCENT * boundary:
                    keys.append(front[: size - _least_overlap(size) + 1])
                    reaches.append(_reach(size, size - np.arange(len(keys[-1]))))
                owners += [(set_id, size, common)] * sum(map(len, keys[count:]))
            if not keys:
                continue
            keys, reaches, (owners, sizes, common) = np.concatenate(keys), np.concatenate(reaches), np.array(owners, np.int64).T
            lengths = 2 ** (levels[_slots(keys)] / 6)
            shares = np.maximum(1, np.ceil((lengths - usual) / list_rows)).astype(np.int64)
            share = np.where(shares > 1, 1 + owners % shares, 0)
            whole = lambda x: pa.array(x.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), whole(share), pa.array(owners), whole(sizes), whole(reaches), whole(common)],
                ["key", "share", "set_id", "size", "reach", "common"],
            )

    return emit


def _may_meet(rows: pa.Table) -> np.ndarray:
    """Of whole lists, sorted by key, share, size and set, the rows within whose
    reach another set of their list is.

    That is so if the next larger set is within a row's reach, or if the row is
    within the reach of any smaller one. Rows of split lists always stay, as the
    rest of their list may be elsewhere. Repeats of a set, which equal documents in
    several tasks cause, go.
    """
    key, share, owner, size, reach = (rows[x].to_numpy().astype(np.int64) for x in ("key", "share", "set_id", "size", "reach"))
    new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))
    at = np.flatnonzero(new)
    key, size, reach = key[at], size[at], np.clip(reach[at], 0, None)
    same = key[1:] == key[:-1]
    lists = np.cumsum(np.append(0, ~same)) * (1 + reach.max())
    furthest = np.maximum.accumulate(reach + lists)
    keep = np.zeros(len(new), bool)
    keep[at] = np.append(same & (size[1:] <= reach[:-1]), False) | np.append(False, same & (furthest[:-1] - lists[1:] >= size[1:])) | (share[at] > 0)
    return keep


def _met(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Of whole lists, sorted as for ``_may_meet``, the pairs of sets within each
    other's reach in short ones, as (set_id, other), and the rows of long ones."""
    rows = rows.filter(pa.array(_may_meet(rows)))
    if not len(rows):
        return
    key, share, size, reach = (rows[x].to_numpy() for x in ("key", "share", "size", "reach"))
    _, at, lengths = np.unique(key, return_inverse=True, return_counts=True)
    short = (lengths[at] <= SHORT_LIST) & (share == 0)
    near = lambda i, j: i[short[i] & (key[i] == key[j]) & (size[j] <= reach[i]) & (size[i] <= reach[j])]
    firsts = [near(np.arange(len(key) - step), np.arange(step, len(key))) for step in range(1, min(SHORT_LIST, len(key)))]
    if firsts:
        sets, left = rows["set_id"].to_numpy(), np.concatenate(firsts)
        right = left + np.repeat(np.arange(1, len(firsts) + 1), [len(x) for x in firsts])
        pairs = pa.table({"set_id": sets[left], "other": sets[right]}).group_by(["set_id", "other"]).aggregate([])
        blank = {x: pa.nulls(len(pairs), rows.schema.field(x).type) for x in rows.schema.names if x != "set_id"}
        yield from pa.table({**blank, "set_id": pairs["set_id"], "other": pairs["other"]}).select([*rows.schema.names, "other"]).combine_chunks().to_batches()
    rows = rows.filter(pa.array(~short))
    yield from rows.append_column("other", pa.nulls(len(rows), pa.int64())).combine_chunks().to_batches()


def _meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What ``_met`` finds; lists are taken whole."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        key = held["key"].to_numpy()
        last = int(np.flatnonzero(key != key[-1])[-1]) + 1 if key[0] != key[-1] else 0
        if last >= BLOCK_ROWS:
            yield from _met(held[:last])
            held = held[last:]
    if held is not None and len(held):
        yield from _met(held)


def _profiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted sets with their shingles and with counts of them by slot."""
    for batch in batches:
        wanted, out = batch.column("set_id").to_pylist(), []
        for row, shingles in _sets(batch):
            if _set_id(shingles) == wanted[row]:
                profile = np.bincount((shingles & np.uint64(PROFILE - 1)).astype(np.int64), minlength=PROFILE)
                out.append((wanted[row], len(shingles), np.minimum(profile, 255).astype(np.uint8).tobytes(), shingles.tobytes()))
        columns = list(zip(*out)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
            ["set_id", "size", "profile", "shingles"],
        )


def _similar(overlap: int, size_a: int, size_b: int) -> bool:
    return 100 * overlap >= PERCENT * (size_a + size_b - overlap)


@arrow_udf(BooleanType())
def _may_match(profile_a: pa.Array, size_a: pa.Array, profile_b: pa.Array, size_b: pa.Array) -> pa.Array:
    """False only if the slots' counts alone show that the sets differ too much."""
    out = []
    for a, m, b, n in zip(*(x.to_pylist() for x in (profile_a, size_a, profile_b, size_b))):
        apart = np.abs(np.frombuffer(a, np.uint8).astype(np.int16) - np.frombuffer(b, np.uint8)).sum()
        out.append(_similar((m + n - int(apart)) // 2, m, n))
    return pa.array(out, pa.bool_())


@arrow_udf(BooleanType())
def _match(a: pa.Array, b: pa.Array) -> pa.Array:
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        out.append(_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
    return pa.array(out, pa.bool_())


def _small(keys: DataFrame) -> DataFrame:
    """``keys``, to be broadcast if there are few of them."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar; ``pairs`` is stored."""

    def compared(pairs: DataFrame, *columns: str) -> DataFrame:
        """``pairs`` with the sets' columns; only sets that occur are moved."""
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())
        some = sets.select("set_id", *columns).join(_small(ids), "set_id", "left_semi")
        side = lambda name: some.select(F.col("set_id").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
        return pairs.join(side("a"), "a").join(side("b"), "b")

    near = compared(pairs, "profile", "size").where(_may_match("profile_a", "size_a", "profile_b", "size_b")).select("a", "b")
    return stored(compared(stored(near), "shingles").where(_match("shingles_a", "shingles_b")).select("a", "b"))


def _pair(x: Column, y: Column) -> tuple[Column, Column]:
    return F.least(x, y).alias("a"), F.greatest(x, y).alias("b")


def candidates(placed: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets in different components that may be similar.

    ``placed`` has key, set_id, size, reach and component. Similar sets are
    within each other's reach under the first key they share, so the smaller of
    the two reaches its own size at least. Only such sets are held against a
    list; those further back in it than that never meet each other, as in a list
    of pages that share a template and differ in all else.
    """
    columns = ("set_id", "size", "reach", "component")
    larger = placed.select("key", *(F.col(c).alias(f"{c}_2") for c in columns))
    fits = (F.col("size_2") <= F.col("reach")) & (F.col("size") <= F.col("reach_2")) & (F.col("component") != F.col("component_2"))
    ahead = F.struct("size", "set_id") < F.struct("size_2", "set_id_2")
    met = placed.where("reach >= size").join(larger, "key").where(fits & ahead)
    return met.select(*_pair(F.col("set_id"), F.col("set_id_2"))).distinct()


def near_duplicates(docs: DataFrame, list_rows: int = LIST_ROWS) -> DataFrame:
    """(doc_id, n_shingles, component_id, version, kept) for each row of ``docs``.

    ``docs`` has doc_id and text; other columns are ignored. ``component_id`` is
    the smallest doc_id that links reach, and ``kept`` marks one document of
    each such group (repeats of the whole row are all marked); ``version`` is
    xxhash64 of the text. Texts without words have 0 shingles and stand alone,
    as do null texts; texts of fewer than five words have one shingle, all
    their words. Rows without a doc_id link with nothing and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    described = stored(docs.mapInArrow(_describe, "doc_id long, version long, set_id long, n_shingles long, part int, counts binary"))
    sketch = frequency_sketch(described)
    rows = described.where("part is null").select("doc_id", "version", "set_id", "n_shingles")

    boundary = subset_boundary(sketch)
    emit = _postings(sketch, boundary, list_rows)
    schema = "key long, share int, set_id long, size int, reach int, common int"
    lists = docs.mapInArrow(emit, schema).repartition("key", "share").sortWithinPartitions("key", "share", "size", "set_id")
    lists = stored(lists.mapInArrow(_meeting, f"{schema}, other long").drop("share"))
    pairs = lists.where("other is not null").select(*_pair(F.col("set_id"), F.col("other")))

    own = rows.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min(F.struct("doc_id", "version")).alias("first"))
    owners = stored(own)
    wanted = stored(lists.select(F.explode(F.array("set_id", F.coalesce("other", "set_id"))).alias("set_id")).distinct().join(owners, "set_id").select("set_id", "first.*"))
    texts = docs.join(_small(wanted), ["doc_id", "version"]).dropDuplicates(["set_id"]).select("set_id", "text")
    sets = stored(texts.mapInArrow(_profiled, "set_id long, size int, profile binary, shingles binary"))

    lists = lists.where("other is null").drop("other")
    placed, links = lists.withColumns({"component": F.col("set_id"), "first_in": F.col("reach") >= F.col("size")}), None
    for turn in range(STAR_ROUNDS):
        order = F.xxhash64("set_id", F.lit(turn))
        member = lambda first: F.struct(first.alias("first"), order.alias("order"), "set_id", "size", "reach", "component")
        high = F.max(member(order if turn else F.col("common").cast("long"))).alias("high")
        ends = placed.groupBy("key").agg(F.min(member(order)).alias("low"), high, F.max("first_in").alias("first_in")).where("first_in")
        ends = ends.select("key", F.explode(F.array("low", "high")).alias("end"))
        near = (F.col("size") <= F.col("end.reach")) & (F.col("end.size") <= F.col("reach"))
        stars = placed.join(ends, "key").where((F.col("component") != F.col("end.component")) & near)
        stars = stars.select(*_pair(F.col("set_id"), F.col("end.set_id")))
        found = _links(stored((stars if turn else stars.unionByName(pairs)).distinct()), sets)
        links = found if links is None else links.unionByName(found)
        placed = placed.drop("component").join(components(links).withColumnRenamed("id", "set_id"), "set_id", "left")
        placed = stored(placed.withColumn("component", F.coalesce("component", "set_id")))
        groups = placed.groupBy("key", "component").agg(F.count_if("first_in").alias("firsts"), F.count("*").alias("rows"))
        apart = F.sum("firsts") * F.sum("rows") - F.sum(F.col("firsts") * F.col("rows"))
        lists = stored(groups.groupBy("key").agg(apart.alias("pairs"), F.sum("rows").alias("rows")).where("pairs > 0"))
        placed = placed.join(lists.select("key"), "key")
        work = lists.agg(F.sum("pairs").alias("pairs"), F.sum("rows").alias("rows")).first()
        if (work["pairs"] or 0) <= PAIRS_PER_ROW * (work["rows"] or 0) or (turn and found.isEmpty()):
            break
    more = _links(stored(candidates(placed)), sets)

    found = components(links.unionByName(more)).withColumnRenamed("id", "set_id")
    groups = owners.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = groups.groupBy("component").agg(F.min("first").alias("least"))
    named = groups.join(least, "component").select("set_id", "least")
    first = F.when(F.col("doc_id").isNotNull(), F.coalesce("least", F.struct("doc_id", "version")))
    placed = rows.join(named, "set_id", "left").withColumn("first", first)
    kept = F.coalesce(F.col("first") == F.struct("doc_id", "version"), F.lit(True))
    return placed.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "version", kept.alias("kept"))
