"""Every stage of the corpus pipeline on odd documents. All texts and the personal
data in them are made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "the quick brown fox jumps over the lazy dog and runs far away from here every single day of the year".split()


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame([(1, 1), (2, 1), (3, 0), (3, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.fixture()
def docs(spark):
    base = " ".join(WORDS * 4)
    texts = [(1, base), (2, base), (2, base), (3, "BUY NOW $$$ " * 30), (4, None), (5, ""), (6, "word " * 30_000), (None, base), (None, None), (7, f"Write to ann@example.org, {base[::-1]}")]
    rows = [(i, text, "en", None if i == 1 else "web", len(text or ""), "mine", "v", 9, "r") for i, text in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, id string, version string, copies int, row string")


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_odd_rows_and_none(spark, docs, tables, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    out = stage(spark, docs, tables)
    rows = out.collect()
    assert stage(spark, docs.where("false"), tables).count() == 0
    if name == "encoding":
        assert len(rows) == docs.count() and all(x.ids == [] for x in rows if x.doc_id in (4, 5))
        return
    assert out.schema.names == docs.schema.names and {(x.id, x.version, x.copies, x.row) for x in rows} == {("mine", "v", 9, "r")}
    if name == "near duplicates":
        assert sorted(x.doc_id or 0 for x in rows) == [0, 0, 1, 3, 4, 5, 6, 7]
    if name == "personal data":
        text = {x.doc_id: x for x in rows}
        assert len(rows) == docs.count() and text[7].text.startswith("Write to [EMAIL], ") and text[7].n_chars == len(text[7].text) and text[4].text is None
    if name == "mixing":
        assert {x.doc_id for x in rows} >= {1, 4, 5}
