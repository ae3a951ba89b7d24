"""Runnable jobs over a folder of tables: each takes (spark, tables) and returns
a DataFrame. ``documents`` has doc_id, text, lang, source and n_chars;
``labels`` doc_id and quality; ``embeddings`` vec_id, embedding and label.

Vocabulary files are looked for in the folder that TOKENIZER_DIR names.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import byte_pairs, line_quality, manifest, personal_data, pieces, token_files
from marketlake.llm.graph import prepare
from marketlake.llm.lattice import near_vectors
from marketlake.llm.mixing import mix_sources
from marketlake.llm.repeats import remove_repeats
from marketlake.llm.set_join import near_duplicates
from marketlake.llm.topk import top_matches
from marketlake.llm.whitening import whiten
from marketlake.session import new_run_folder


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of all documents, by id, whose labels no model is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def encoded_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as digests.

    ``covered`` is the last source byte that the pieces' spans reach.
    """
    model = vocabulary("piece_bpe_32k.model")
    found = _read(spark, tables, "documents").select("doc_id", pieces.encode(F.col("text"), model).alias("x"))
    return found.select(
        "doc_id",
        F.size("x.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("x.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decode(F.col("x.ids"), model), 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("x.ends", F.lit(-1)), F.lit(0)).alias("covered"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality, by a model fitted on documents not held out."""
    docs, labels = _read(spark, tables, "documents"), _read(spark, tables, "labels")
    model = line_quality.fit_on(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), line_quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token ids, written to files and read back, as digests."""
    path = new_run_folder(spark)
    token_files.write_tokens(_read(spark, tables, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=2)
    rows = token_files.read_tokens(spark, path)
    return rows.select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the fixed
    patterns find, and all spans, the tagger's included."""
    docs = _read(spark, tables, "documents")
    found = docs.select("doc_id", personal_data.personal_data(F.col("text"), personal_data.fit_on(docs)).alias("found"))
    base = F.filter("found", lambda x: x["by_pattern"])
    count = lambda kind: F.size(F.filter(base, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(written(base), 256).alias("base_sha256"), written("found").alias("spans"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents, exact copies included."""
    return near_duplicates(_read(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_vectors(_read(spark, tables, "embeddings"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document a mix with the sources' weights takes."""
    mix = mix_sources(_read(spark, tables, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    rows = remove_repeats(_read(spark, tables, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = _read(spark, tables, "embeddings")
    return top_matches(vectors.where("vec_id % 50 = 0"), vectors)


def proved_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place under the root digest of the whole table, and a
    check of it.

    For the check a third of the documents, by id, are read with their capitals
    A to Z in lower case. ``verified`` must be false for those with such
    capitals and true for all others.
    """
    docs = _read(spark, tables, "documents")
    leaf = lambda text: manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    altered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    picked = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(picked, leaf(altered)).alias("altered"))
    proved = manifest.prove(leaves, group="lang", order="doc_id")
    folded = manifest.fold(F.coalesce("altered", "leaf"), F.col("proof.sides"))
    rows = proved.select("doc_id", "leaf", "proof.subroot", "proof.root", manifest.siblings_digest(F.col("proof.sides")).alias("proof_sha256"), folded.alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding along the leading 32 components, one row for each."""
    white = whiten(_read(spark, tables, "embeddings").select("vec_id", "embedding"))
    rows = white.select("vec_id", "white", F.posexplode("white.whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), "white.n", "white.deviation", "whitened",
        F.col("white.explained")[F.col("at")].alias("explained"), "white.identity_error",
    )


def encoded_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded by byte pairs and decoded again, as digests."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    ids = _read(spark, tables, "documents").select("doc_id", byte_pairs.encode(F.col("text"), ranks).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
