"""Operators on documents against plain versions of what they compute."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import mixing, set_join
from marketlake.llm.mixing import MOST, mix_sources
from marketlake.llm.repeats import _PASSAGES, BLOCK_WINDOWS, WINDOW, ReferenceBlock, _passages, large_blocks, remove_repeats
from marketlake.llm.set_join import LIST_ROWS, SHORT_LIST, SKETCH_BITS, _meeting, _postings, _set_id, _sets, _slots, candidates, near_duplicates


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def linked(rows):
    """Smallest id that links reach, by comparing all pairs."""
    sets, root = [(i, shingles(text)) for i, text in rows if i is not None], {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 80 * len(a | b) and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_near_duplicates_match_all_pairs(documents):
    rows = [tuple(x)[:2] for x in documents.collect()]
    found = near_duplicates(documents).collect()
    assert len(found) == len(rows)
    want = linked(rows)
    assert {(x.doc_id, x.component_id) for x in found} == {(i, want[i]) for i, _ in rows}
    assert {x.doc_id: x.n_shingles for x in found if x.doc_id} == {i: len(shingles(text)) for i, text in rows if i}
    assert {x.doc_id for x in found if x.kept} == {None, *(x for x in want.values() if x)}


def test_short_texts_link_from_four_shared_shingles_on(spark):
    words = "a b c d e f g h i j".split()
    texts = [words[:8], words[:9], ["x", *words[1:9]], ["y", "z", *words[2:9]], words[3:10], words[3:9]]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {x.doc_id: x.component_id for x in found} == linked(rows)
    assert linked(rows)[1] == 0


@pytest.mark.parametrize("boundary", [0, 1000])
def test_candidates_hold_all_similar_pairs_but_no_pages_of_one_template(spark, boundary):
    random = np.random.default_rng(1)
    page = lambda i: [f"own{i}_{k}" for k in range(10)] + [f"line{k}" for k in range(44)]
    base = [f"w{k}" for k in range(90)]
    near = [base[a : 90 - b] + [f"x{i}_{k}" for k in range(c)] for i, (a, b, c) in enumerate(random.integers(0, 12, (60, 3)).tolist())]
    texts = pa.array([" ".join(x) for x in [*map(page, range(40)), *near]])
    sets = {_set_id(x): set(x.tolist()) for _, x in _sets(pa.record_batch({"text": texts}))}
    pages = {_set_id(x) for _, x in _sets(pa.record_batch({"text": texts[:40]}))}
    sketch = np.zeros(1 << SKETCH_BITS, np.int32)
    for x in sets.values():
        np.add.at(sketch, _slots(np.array(list(x), np.uint64)), 1)
    lists = pa.Table.from_batches(_postings(sketch, boundary, LIST_ROWS)([pa.record_batch({"text": texts})]))
    placed = spark.createDataFrame(lists.to_pandas()).withColumn("component", F.col("set_id"))
    found = {(x.a, x.b) for x in candidates(placed).collect()}
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(similar) > 100 and similar <= found
    assert not any(a in pages for pair in found for a in pair)


def test_pairs_grow_with_the_rows_of_a_template_and_of_near_copies(spark, monkeypatch):
    """Twice the pages and twice the copies make about twice the pairs to compare."""
    compared = []
    links = set_join._links
    monkeypatch.setattr(set_join, "_links", lambda pairs, sets: compared.append(pairs.count()) or links(pairs, sets))
    for rows in (150, 300):
        page = [" ".join([f"own{i}_{k}" for k in range(10)] + [f"line{k}" for k in range(44)]) for i in range(rows)]
        copy = [" ".join(f"x{i}" if k == 10 + i % 60 else f"w{k}" for k in range(90)) for i in range(rows)]
        copy[0] = " ".join(f"w{k}" for k in range(90))
        compared.append(0)
        found = near_duplicates(spark.createDataFrame(list(enumerate(page + copy)), "doc_id long, text string")).collect()
        assert {x.component_id for x in found if x.doc_id >= rows} == {rows} and all(x.kept for x in found if x.doc_id < rows)
    cut = len(compared) - compared[::-1].index(0) - 1
    assert sum(compared[:cut]) >= 149 and sum(compared[cut:]) <= 3 * sum(compared[:cut])


def test_two_copies_meet_once_however_many_short_lists_they_share():
    """Lists of up to SHORT_LIST sets are settled where they are read; only longer ones, and parts of split ones, go on."""
    row = lambda key, share, owner, size, reach: {"key": key, "share": share, "set_id": owner, "size": size, "reach": reach, "common": 0}
    copies = [row(key, 0, owner, 100 + owner, 120) for key in range(500) for owner in (1, 2)]
    apart = [row(600, 0, 3, 10, 12), row(600, 0, 4, 12, 15), row(600, 0, 5, 14, 17), row(600, 0, 6, 90, 99)]
    long = [row(700, 0, owner, 50, 60) for owner in range(SHORT_LIST + 1)]
    split = [row(800, 1, 7, 50, 60)]
    schema = pa.schema([(x, pa.int64() if x in ("key", "set_id") else pa.int32()) for x in copies[0]])
    found = pa.Table.from_batches(_meeting(pa.Table.from_pylist(copies + apart + long + split, schema).to_batches(max_chunksize=100))).to_pylist()
    assert sorted((x["set_id"], x["other"]) for x in found if x["other"] is not None) == [(1, 2), (3, 4), (4, 5)]
    assert [{k: v for k, v in x.items() if k != "other"} for x in found if x["other"] is None] == long + split


def test_split_lists_lose_no_link(documents):
    found = near_duplicates(documents, list_rows=1)
    assert sorted(found.select("doc_id", "component_id").collect(), key=str) == sorted(
        near_duplicates(documents).select("doc_id", "component_id").collect(), key=str
    )


def test_near_duplicates_of_nothing(documents):
    assert near_duplicates(documents.limit(0)).collect() == []


def test_windows_around_a_shared_passage_do_not_fill_one_block(spark):
    shared = " ".join(f"s{k}" for k in range(60))
    rows = [(i, " ".join(f"a{i}_{k}" for k in range(40)) + f" {shared} " + " ".join(f"b{i}_{k}" for k in range(40))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.xxhash64("text"))
    large = large_blocks(docs, 500, 1)
    assert large.any()
    held = docs.mapInArrow(lambda batches: _passages(batches, large), _PASSAGES).where("windows is not null").groupBy("block").agg(F.sum("length").alias("n"))
    assert held.agg(F.max("n")).first()[0] <= 500


@pytest.mark.parametrize("block_windows", [0, BLOCK_WINDOWS])
def test_repeats_match_a_plain_scan(documents, block_windows):
    rows = sorted((tuple(x)[:2] for x in documents.where("doc_id is not null").distinct().collect()))
    seen, want = {}, {}
    for i, text in rows:
        words, covered = (text or "").encode().split(), set()
        for k in range(len(words) - WINDOW + 1):
            if seen.setdefault(tuple(words[k : k + WINDOW]), i) < i:
                covered.update(range(k, k + WINDOW))
        kept = " ".join(x.decode() for k, x in enumerate(words) if k not in covered)
        want[i] = (len(words), len(covered), kept)
    found = remove_repeats(documents, block_windows, measured=1).collect()
    assert len(found) == documents.count()
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in found if x.doc_id} == want
    texts = {i: (text or "").encode().split() for i, text in rows}
    for x in found:
        for first, n_words, source in x.factors:
            assert source < x.doc_id and n_words >= WINDOW
            held = {tuple(texts[source][k : k + WINDOW]) for k in range(len(texts[source]))}
            assert all(tuple(texts[x.doc_id][k : k + WINDOW]) in held for k in range(first, first + n_words - WINDOW + 1))


def test_a_block_is_parsed_by_longest_matches():
    block = ReferenceBlock()
    assert block.parse([1, 2, 3, 4], 10) == []
    assert block.parse([3, 4, 5, 3, 4, 5], 11) == [(0, 2, 10), (3, 2, 10)]  # its own 5 is no match
    assert block.parse([9, 1, 2, 3, 4, 5, 2], 12) == [(1, 4, 10), (5, 1, 11), (6, 1, 10)]
    assert block.parse([], 13) == []


@pytest.mark.parametrize("block_windows", [0, BLOCK_WINDOWS])
@pytest.mark.parametrize("parts", [1, 8])
def test_a_long_copied_passage_is_one_factor(spark, parts, block_windows):
    passage, other = (" ".join(f"{x}{k}" for k in range(300)) for x in "po")
    rows = [(1, passage), (2, other), (3, " ".join(f"a{k}" for k in range(40)) + f" {passage} b"), (4, f"{other} {passage}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts, "doc_id")
    found = {x.doc_id: [tuple(f) for f in x.factors] for x in remove_repeats(docs, block_windows, measured=1).collect()}
    assert found == {1: [], 2: [], 3: [(40, 300, 1)], 4: [(0, 300, 2), (300, 300, 1)]}


def test_repeats_of_no_documents(documents):
    assert remove_repeats(documents.limit(0)).collect() == []


def test_mix_meets_its_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('word ', cast(5 + id % 97 as int))").alias("text"),
        F.expr("case when id % 3 = 0 then 'a' when id % 30 = 1 then null else 'b' end").alias("source"),
    )
    rows = mix_sources(docs).collect()
    assert len(rows) == 3000 and sum(x.size for x in rows) == sum({x.source_size: x.source_size for x in rows}.values())
    for source in {x.source_size for x in rows}:
        own = [x for x in rows if x.source_size == source]
        assert abs(sum(x.size * x.copies for x in own) - own[0].target) <= 5  # the shortest text
        assert max(x.copies for x in own) <= MOST and own[0].target <= MOST * source
    again = mix_sources(docs).collect()
    assert sorted(rows) == sorted(again)


def test_small_sources_among_many_documents_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "STREAM_ROWS", 200)
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.expr("repeat('word ', cast(5 + id * 7 % 97 as int))").alias("text"), F.expr("string(id % 50)").alias("source")
    )
    taken = {}
    for x in mix_sources(docs).collect():
        words, _ = taken.get(x.doc_id % 50, (0, 0))
        taken[x.doc_id % 50] = words + x.size * x.copies, x.target
    assert max(abs(words / target - 1) for words, target in taken.values()) < 0.01


def test_mix_of_odd_rows(documents):
    rows = mix_sources(documents.withColumn("source", F.lit(None).cast("string"))).collect()
    assert len(rows) == documents.count()
    assert mix_sources(documents.withColumn("source", F.lit("a")).limit(0)).collect() == []
