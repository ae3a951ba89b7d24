"""Operators on vectors against brute force."""

import numpy as np
import pyarrow as pa

from marketlake.llm.lattice import COSINE, _cells, _met, near_vectors, spread_for, tables_for
from marketlake.llm.topk import top_matches


def vectors(spark, count=400, width=32):
    """Clusters whose members have cosines on both sides of the bound, and odd rows."""
    random = np.random.default_rng(5)
    centres = random.normal(size=(40, width))
    rows = [(i, (centres[i % 40] + random.normal(size=width) * random.choice([0.05, 0.25, 0.4])).tolist(), int(i % 40 % 3)) for i in range(count)]
    odd = [(count, None, 0), (count + 1, [0.0] * width, 0), (count + 2, [float("nan")] * width, 0), (count + 3, rows[0][1], None), (count + 4, rows[0][1], 0), (count + 5, [None, 1.0], 0)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_lattice_finds_the_links_and_no_others(spark):
    rows, df = vectors(spark)
    found = {x.vec_id: x for x in near_vectors(df).collect()}
    ids, labels = np.array([x[0] for x in rows] + [404]), np.array([x[2] for x in rows] + [0])
    unit = np.array([x[1] for x in rows] + [rows[0][1]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    want = ((unit @ unit.T >= COSINE) & (labels[:, None] == labels)).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in ids.tolist()])
    assert (got <= want).all() and got.sum() >= 0.9 * want.sum() > 0
    assert len(found) == 406 and all(found[i].n_links == 0 and found[i].component_id == i for i in (400, 401, 402, 403, 405))
    small = {x.vec_id: x for x in near_vectors(df, cell_rows=3).collect()}
    assert small == found


def test_components_are_those_of_brute_force(spark):
    centres = np.random.default_rng(6).normal(size=(30, 24))
    # In each chain neighbours are similar and the ends are not.
    rows = [(30 * k + c, (centres[c] + k * 0.25 * centres[c - 1]).tolist(), c % 2) for c in range(30) for k in range(6)]
    ids, unit = np.array([x[0] for x in rows]), np.array([x[1] for x in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= COSINE) & np.equal.outer(*[np.array([x[2] for x in rows])] * 2)
    least = ids.copy()
    for _ in ids:
        least = np.where(links, least, ids.max()).min(axis=1)
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {x.vec_id: x.component_id for x in found} == dict(zip(ids.tolist(), least.tolist()))
    assert all(x.kept == (x.vec_id == x.component_id) for x in found) and len(found) == len(rows)


def test_no_vectors_give_no_rows(spark):
    assert near_vectors(vectors(spark)[1].limit(0)).collect() == []


def test_more_vectors_share_fewer_cells_and_links_still_meet():
    random = np.random.default_rng(7)
    x, turn = random.normal(size=(2, 1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turn -= (turn * x).sum(axis=1, keepdims=True) * x
    y = COSINE * x + np.sqrt(1 - COSINE**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    shares = []
    for rows in (1_000, 100_000, 10_000_000):
        spread = spread_for(rows)
        both = pa.RecordBatch.from_pydict({"vec_id": range(3000), "copies": [1] * 3000, "label": [0] * 3000, "embedding": list(np.concatenate([x, y]))})
        (cells,) = _cells(iter([both]), spread, tables_for(spread))
        homes = np.stack(cells["homes"].to_numpy(zero_copy_only=False))
        visits = np.stack(cells["visits"].to_numpy(zero_copy_only=False)).reshape(*homes.shape, -1)
        met = lambda a, b: _met(homes[a], visits[a], homes[b], visits[b]).any(-1).mean()
        near, first = np.arange(1500), np.arange(1500)
        assert met(first, near + 1500) >= 0.93
        shares.append(np.mean([met(first, np.roll(near, k)) for k in range(1, 40)]))
    assert shares[0] < 0.05 and shares[1] < shares[0] / 5 and shares[2] < shares[1] / 3


def test_top_matches_are_exact(spark):
    rows, df = vectors(spark)
    found = top_matches(df.where("vec_id % 50 = 0"), df, k=5).collect()
    usable = [(i, x) for i, x, _ in rows] + [(403, rows[0][1]), (404, rows[0][1])]
    ids, grid = np.array([x[0] for x in usable]), np.floor(256 * np.array([x[1] for x in usable]))
    for query in range(0, 400, 50):
        scores = grid @ grid[query]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        own = sorted((x.rank, x.vec_id, x.score) for x in found if x.query_id == query)
        assert own == [(n + 1, ids[i], scores[i]) for n, i in enumerate(order)]
    assert top_matches(df.limit(0), df).collect() == []
