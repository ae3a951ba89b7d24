"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, tables) and works on all that the one before it
kept. All but the last return documents with the columns they came with: doc_id,
text, lang, source, n_chars and any others, whatever their names.

Every stage takes null and empty texts, missing doc_ids, repeated rows and tables
without rows. Its docstring says what becomes of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import line_quality, personal_data, pieces
from marketlake.llm.graph import prepare, stored
from marketlake.llm.jobs import held_out, vocabulary
from marketlake.llm.mixing import mix_sources
from marketlake.llm.set_join import near_duplicates


def _named(docs: DataFrame) -> DataFrame:
    """Whole documents as ``row``, beside the id and the version of the text that
    tell them apart; so their own columns may have any name."""
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"))


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Without the documents that the quality model rejects.

    Null texts count as empty, and empty texts are judged like any other by the
    model; without usable labels all documents stay.
    """
    prepare(spark)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    return docs.where(line_quality.quality(F.col("text"), line_quality.fit_on(docs, labels)) >= 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest
    doc_id. Repeated rows count once. Texts without words are no duplicates of
    each other, and documents without a doc_id stay."""
    prepare(spark)
    kept = near_duplicates(docs).where("kept and doc_id is not null").select(F.col("doc_id").alias("id"), "version").distinct()
    named = _named(docs)
    one = named.where("id is not null").join(kept, ["id", "version"], "left_semi").dropDuplicates(["id", "version"])
    return one.unionByName(named.where("id is null")).select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """With personal data masked and characters counted anew. Null texts stay null."""
    prepare(spark)
    masked = docs.withColumn("text", personal_data.mask(F.col("text"), personal_data.fit_on(docs)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, maybe never.

    Documents without a source are one source, and texts without words are taken
    once. Rows that share doc_id and text are each taken as often as the one of
    them that the mix takes most.
    """
    prepare(spark)
    taken = mix_sources(docs).groupBy("doc_id", "version").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = stored(taken.select(F.col("doc_id").alias("own"), F.col("version").alias("text_version"), "copies"))
    found = _named(docs).join(taken, F.col("id").eqNullSafe(F.col("own")) & (F.col("version") == F.col("text_version")))
    return found.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """(doc_id, source, ids, begins, ends): token ids and their source bytes, none
    for null and empty texts."""
    prepare(spark)
    return docs.select("doc_id", "source", pieces.encode(F.col("text"), vocabulary("piece_bpe_32k.model")).alias("x")).select("doc_id", "source", "x.*")


STAGES = [
    ("quality", good_quality),
    ("near duplicates", without_copies),
    ("personal data", without_personal_data),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents; each stage's result is written and read back."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables)
        if i + 1 < len(STAGES):
            docs = stored(docs)
    return docs
