"""The manifest against the same tree built row by row."""

import hashlib

from pyspark.sql import functions as F

from marketlake.llm import manifest


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _build(digests):
    """(root, for each leaf the siblings left and right, level by level)."""
    sides, spans, nodes = [[] for _ in digests], [[i] for i in range(len(digests))], list(digests)
    while len(nodes) > 1:
        runs = [range(i, min(i + manifest.FAN, len(nodes))) for i in range(0, len(nodes), manifest.FAN)]
        for run in runs:
            for node in run:
                for leaf in spans[node]:
                    sides[leaf].append(("".join(nodes[x] for x in run if x < node), "".join(nodes[x] for x in run if x > node)))
        nodes, spans = [_hash(*(nodes[i] for i in run)) for run in runs], [sum((spans[i] for i in run), []) for run in runs]
    return nodes[0], sides


def _check(rows, found):
    groups = sorted({x[1] for x in rows}, key=lambda x: (x is not None, (x or "").encode()))
    built = {}
    for group in groups:
        own = sorted((x for x in rows if x[1] == group), key=lambda x: (x[0] is not None, x[0] or 0, x[2]))
        built[group] = own, *_build([x[2] for x in own])
    root, tops = _build([built[x][1] for x in groups])
    want = []
    for group, top in zip(groups, tops):
        own, subroot, sides = built[group]
        want += [(*row, subroot, root, side + top) for row, side in zip(own, sides)]
    got = [(x.id, x.kind, x.leaf, x.proof.subroot, x.proof.root, [(s.left, s.right) for s in x.proof.sides]) for x in found]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_proofs_equal_those_of_a_tree_built_row_by_row(spark):
    sizes = {"a": 1, "b": 8, "c": 9, None: 3, "": 65, "é": 513, "Z": 64, "z": 2, "k": 1, "l": 1}  # ten groups, so two levels above them
    rows = [(i * 7 % 1000 if i % 50 else None, kind, _hash(str(kind), str(i)), "x") for kind, size in sizes.items() for i in range(size)]
    rows += [(5, "b", _hash("twice"), "x")] * 2  # a repeated row
    table = spark.createDataFrame(rows, "id long, kind string, leaf string, low string").repartition(7)
    found = manifest.prove(table, "kind", "id").withColumn("back", manifest.fold(F.col("leaf"), F.col("proof.sides"))).collect()
    _check([x[:3] for x in rows], found)
    assert all(x.back == x.proof.root and x.low == "x" for x in found)
    one = manifest.prove(table.limit(1), "kind", "id").first()
    assert one.proof.root == one.leaf and one.proof.sides == []
    assert manifest.prove(table.where("false"), "kind", "id").count() == 0


def test_an_altered_row_does_not_fold_to_the_root(spark):
    table = spark.createDataFrame([(i, "a" if i % 3 else None, f"Text {i}" if i else None) for i in range(20)], "id long, kind string, text string")
    rows = manifest.prove(table.withColumn("leaf", manifest.leaf_digest(F.col("id"), F.col("text"))), "kind", "id")
    changed = manifest.leaf_digest(F.col("id"), F.lower("text"))
    found = rows.select("id", (manifest.fold(changed, F.col("proof.sides")) == F.col("proof.root")).alias("same")).collect()
    assert {x.id for x in found if x.same} == {0}


def test_leaf_digest_tells_null_from_text_and_keeps_values_apart(spark):
    rows = [(None, "a"), ("-", "a"), ("", "a"), ("1:a", None), ("é", "a"), ("a", "é"), ("é", "a")]
    found = spark.createDataFrame(rows, "a string, b string").select("a", "b", manifest.leaf_digest(F.col("a"), F.col("b")).alias("x")).collect()
    part = lambda x: "-" if x is None else f"{len(x.encode())}:{x}"
    assert [x.x for x in found] == [_hash(part(x.a), part(x.b)) for x in found] and len({x.x for x in found}) == 6
