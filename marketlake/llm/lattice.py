"""Near-duplicate vectors by hashing to cells of the E8 lattice.

Each table projects the unit vectors to twice eight dimensions and takes the two
nearest E8 lattice points as the vector's home cell. A vector also visits the
``PROBES`` cells around its home that it lies closest to. Vectors that meet in a
cell are compared, by the cosine of the vectors themselves. The more vectors
there are, the finer the cells and the more tables, so that the share of all
pairs that is compared falls while links are found as surely. Links are counted
where two vectors meet first, so that they never have to be listed; what leaves
a cell are counts, and one link for each vector to keep the groups together.
"""

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.graph import components, stored
from marketlake.llm.topk import usable
from marketlake.llm.words import mix

COSINE = 0.93
PROBES = 4
#: Lattice points that make up a cell.
POINTS = 2
#: At most about this share of the pairs right at the bound meets in no table.
MISSED = 0.03
#: Cells with more vectors are compared in blocks of about this size.
CELL_ROWS = 4096
#: Linked pairs of one cell that are looked at together.
PAIRS = 1 << 18


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps from a cell to its neighbours."""
    whole = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            step = np.zeros(8)
            step[i], step[j] = a, b
            whole.append(step)
    half = [np.array(signs) / 2 for signs in product((1.0, -1.0), repeat=8) if np.prod(signs) > 0]
    return np.array(whole + half)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest point with whole coordinates of even sum."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return point


def nearest_cell(x: np.ndarray) -> np.ndarray:
    """The nearest E8 lattice point of each row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _places(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For projected vectors the home cell, and the cells next to it that each
    lies closest to, as points of ``POINTS`` times eight dimensions."""
    home = nearest_cell(x.reshape(-1, 8)).reshape(x.shape)
    steps = np.kron(np.eye(POINTS), _shortest())  # to a neighbour in one of the points
    close = np.argpartition(-((x - home) @ steps.T), PROBES, axis=1)[:, :PROBES]
    return home, home[:, None] + steps[close]


def _cell_id(points: np.ndarray, labels: np.ndarray, table: int) -> np.ndarray:
    """A hash of label, table and lattice points; the points' last axis goes."""
    h = mix(labels.view(np.uint64), table + 1).reshape(-1, *[1] * (points.ndim - 2))
    for column in np.moveaxis(np.rint(points * 2).astype(np.int64).view(np.uint64), -1, 0):
        h = mix(h * np.uint64(3) + column)
    return h.view(np.int64)


def spread_for(rows: int) -> float:
    """The distance in a table that a distance of 1 between unit vectors becomes,
    where up to ``rows`` vectors could meet. It grows with their logarithm."""
    return 1 + np.log10(max(rows, 1)) / 4


def tables_for(spread: float) -> int:
    """How many tables it takes to miss only ``MISSED`` of the pairs with a cosine
    of ``COSINE``, from how often invented ones meet in one table."""
    random = np.random.default_rng(0)
    a, b = random.normal(size=(2, 4000, 8 * POINTS)) * (spread / np.sqrt(8 * POINTS))
    b = COSINE * a + np.sqrt(1 - COSINE**2) * b
    none = np.zeros(len(a), np.int64)
    homes, visits = zip(*([_cell_id(points, none, 0) for points in _places(x)] for x in (a, b)))
    share = _met(homes[0], visits[0], homes[1], visits[1]).mean()
    return int(np.ceil(np.log(MISSED) / np.log1p(-min(share, 1 - MISSED))))


def _unit(vectors: pa.Array, width: int) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch], spread: float, tables: int) -> Iterator[pa.RecordBatch]:
    """Each vector with its home cells and, table by table, the cells it visits."""
    for batch in batches:
        widths = np.diff(batch.column("embedding").offsets.to_numpy()) if len(batch) else []
        for width in np.unique(widths).tolist():
            rows = batch.filter(pa.array(widths == width))
            x, labels = _unit(rows.column("embedding"), width), mix(rows.column("label").to_numpy().view(np.uint64), width)
            homes, visits = [], []
            for table in range(tables):
                turn = np.random.default_rng((table, width)).normal(size=(width, 8 * POINTS))
                home, near = _places(x @ turn * (spread / np.sqrt(8 * POINTS)))
                homes.append(_cell_id(home, labels, table))
                visits.append(_cell_id(near, labels, table))
            lists = lambda x: pa.array(list(x), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("vec_id"), rows.column("copies"), lists(np.stack(homes, 1)), lists(np.concatenate(visits, 1)), pa.array(list(x), pa.list_(pa.float64()))],
                ["vec_id", "copies", "homes", "visits", "unit"],
            )


def _columns(table: pa.Table) -> tuple[np.ndarray, ...]:
    grid = lambda name: np.stack([np.asarray(x) for x in table[name].to_numpy()])
    return table["vec_id"].to_numpy(), table["copies"].to_numpy(), grid("homes"), grid("visits").reshape(len(table), -1, PROBES), table["unit"]


def _met(homes_a, visits_a, homes_b, visits_b) -> np.ndarray:
    """For each pair and table, whether the two meet in one of their homes."""
    return (homes_a == homes_b) | (visits_b == homes_a[..., None]).any(-1) | (visits_a == homes_b[..., None]).any(-1)


def _compare(key: tuple, members: pa.Table, all_rows: pa.Table) -> pa.Table:
    """Links of the vectors at home in a cell with all that are in it: rows with
    a number of links, and rows (vec_id, other) that join linked vectors."""
    out = {"vec_id": [], "n_links": [], "other": []}
    if len(members) and len(all_rows):
        cell = key[0].as_py()
        ids, copies, homes, visits, unit = _columns(members)
        ids_2, copies_2, homes_2, visits_2, unit_2 = _columns(all_rows)
        x, y = (np.stack([np.asarray(v) for v in u.to_numpy()]) for u in (unit, unit_2))
        i, j = np.nonzero(x @ y.T >= COSINE)
        table = np.flatnonzero(homes[0] == cell)[0]
        both = homes_2[j, table] == cell
        keep = np.where(both, ids[i] < ids_2[j], ids[i] != ids_2[j])
        i, j, both = i[keep], j[keep], both[keep]
        first = np.zeros(len(i), bool)
        for start in range(0, len(i), PAIRS):
            part = slice(start, start + PAIRS)
            a, b = i[part], j[part]
            # Of two vectors that visit each other, the home of the smaller id counts.
            back = (visits[a, table] == homes_2[b, table][:, None]).any(-1)
            first[part] = both[part] | ~back | (ids[a] < ids_2[b])
            first[part] &= ~_met(homes[a, :table], visits[a, :table], homes_2[b, :table], visits_2[b, :table]).any(-1)
        names, at = np.unique(np.concatenate([ids[i], ids_2[j]]), return_inverse=True)
        a, b = at[: len(i)], at[len(i) :]
        counts = np.zeros(len(names), np.int64)
        np.add.at(counts, a[first], copies_2[j][first])
        np.add.at(counts, b[first], copies[i][first])
        root, last = np.arange(len(names)), None
        while last is None or (root != last).any():
            last = root.copy()
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            root = root[root]
        out = {"vec_id": names, "n_links": counts, "other": names[root]}
    return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})


def near_vectors(vectors: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors``.

    The input has vec_id, embedding and label. Rows with equal labels link when
    the cosine of their embeddings is at least ``COSINE``. ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest vec_id that
    links reach, and ``kept`` marks one row of each such group. Without a label,
    and with an embedding that is null, zero or not finite, a row stands alone.
    Equal embeddings are compared once and their copies counted; vectors of
    different lengths never link.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))
    part = usable() & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.withColumn("part", F.coalesce(part, F.lit(False)))
    plain = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))  # no negative zeros
    sound = vectors.where("part").withColumn("embedding", plain).drop("part")
    sound = stored(sound.withColumn("same", F.xxhash64("label", "embedding")))
    single = sound.groupBy("label", "same", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    rows = single.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    spread = spread_for(rows)
    tables = tables_for(spread)
    cells = stored(single.mapInArrow(lambda batches: _cells(batches, spread, tables), "vec_id long, copies long, homes array<long>, visits array<long>, unit array<double>"))

    placed = cells.select("vec_id", F.explode("homes").alias("cell"), F.lit(True).alias("home"))
    placed = placed.unionByName(cells.select("vec_id", F.explode("visits").alias("cell"), F.lit(False).alias("home")))
    sizes = placed.groupBy("cell").agg(F.count("*").alias("rows"), F.count_if("home").alias("members")).where("rows > 1 and members > 0")
    sizes = sizes.select("cell", F.ceil(F.col("rows") / cell_rows).cast("int").alias("blocks"))
    placed = stored(placed.join(sizes, "cell")).join(cells, "vec_id").withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = placed.where("home").select("*", each.alias("right")).withColumnRenamed("own", "left")
    # Columns of its own, so that Spark can tell the two sides apart.
    others = placed.select(*(F.col(c).alias(c) for c in placed.columns), each.alias("left")).withColumnRenamed("own", "right")
    keys = ("cell", "left", "right")
    found = stored(members.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(_compare, "vec_id long, n_links long, other long"))

    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.where("vec_id != other").select(F.col("vec_id").alias("a"), F.col("other").alias("b")).distinct())
    named = single.select("label", "same", "embedding", "vec_id", "copies").join(links, "vec_id", "left")
    named = named.join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left").select(
        "label", "same", "embedding",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    linked = sound.join(named, ["label", "same", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = vectors.where("not part").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
