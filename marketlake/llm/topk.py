"""Exact search for the vectors with the highest inner products.

Queries and candidates are dealt into tiles of bounded size. For each pair of
tiles one matrix product gives all scores, of which only the best few of each
query stay; these short lists are then merged in two steps.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE = 1024
SHARD_TILE = 8192
SCALE = 256

_FOUND = "query_id long, shard int, vec_id long, score long"


def _quantised(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order, and floor(SCALE * x) of each component.

    Shorter vectors are filled up with zeros.
    """
    table = table.sort_by("vec_id").combine_chunks()
    vectors = table["embedding"].chunk(0) if len(table) else pa.array([], pa.list_(pa.float64()))
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    return table["vec_id"].to_numpy(), out


def _scores(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    width = max(queries.shape[1], shard.shape[1])
    queries, shard = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, shard))
    if width * np.abs(queries).max(initial=0) * np.abs(shard).max(initial=0) < 2**53:
        return queries @ shard.T  # every sum is a whole number that a double holds exactly
    whole = lambda x: np.array([[int(y) for y in row] for row in x], object).reshape(x.shape)
    return np.clip(whole(queries) @ whole(shard).T, -(2**63), 2**63 - 1)


def _search(k: int):
    def tile(queries: pa.Table, shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py() if len(shard) else 0
        (ids, own), (others, theirs) = _quantised(queries), _quantised(shard)
        out = []
        if len(ids) and len(others):
            scores = _scores(own, theirs)
            for query, row in zip(ids.tolist(), scores):
                mine = others == query
                row, names = (row[~mine], others[~mine]) if mine.any() else (row, others)
                least = np.partition(row, -k)[-k] if len(row) > k else None
                some = np.flatnonzero(row >= least) if least is not None else np.arange(len(row))
                # The stable sort leaves ties in the order of their ids.
                best = some[np.argsort(-row[some], kind="stable")][:k]
                out += [(query, number, int(names[i]), int(row[i])) for i in best]
        columns = list(zip(*out)) or [[], [], [], []]
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
        return pa.table([pa.array(x, t) for x, t in zip(columns, types)], ["query_id", "shard", "vec_id", "score"])

    return tile


def _best(found: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable() -> Column:
    """Whether a row has an id and an embedding of finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col("vec_id").isNotNull() & finite


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` best matches of each query.

    Both inputs have vec_id and embedding. The score is the inner product of
    the vectors quantised to floor(256 x); ties go to the smaller vec_id, and a
    vector does not match its own id. Vectors that are null or hold null or
    non-finite components take no part. Of rows with the same vec_id the one
    with the least embedding counts. Scores beyond 64 bits stay at the limit.
    """
    single = lambda df: df.where(usable()).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    queries, vectors = single(queries), single(vectors)
    tiles = lambda df, size: max(1, -(-df.count() // size))
    n, m = tiles(queries, QUERY_TILE), tiles(vectors, SHARD_TILE)
    numbers = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    left = queries.withColumn("tile", own(n)).select("*", numbers(m).alias("shard"))
    right = vectors.withColumn("shard", own(m)).select("*", numbers(n).alias("tile"))
    found = left.groupBy("tile", "shard").cogroup(right.groupBy("tile", "shard")).applyInArrow(_search(k), _FOUND)
    middle = found.withColumn("part", F.pmod("shard", F.lit(int(m**0.5) + 1)))
    merged = _best(_best(middle, k, "query_id", "part").drop("rank"), k, "query_id")
    return merged.select("query_id", "rank", "vec_id", "score")
