"""Token ids in ORC files that can be read in parallel and searched by document.

ORC fits token ids well: stripes are read independently of each other, ids are
run-length encoded, and the row indexes and Bloom filters on doc_id let a
reader skip the stripes that do not hold the documents it looks for.
"""

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import LongType

#: Words, and pieces of words, whose ids a task remembers; the rest are encoded anew.
REMEMBERED = 500_000
#: Rows whose texts are cut and looked up together.
ROWS = 2000
#: Letters and marks that Unicode's normal forms leave alone. Apostrophes and digits
#: are not among them, as vocabularies may cut words there by rules of their own.
_LETTERS, _MARKS = re.compile("[A-ZÀ-ÖØ-Þa-zß-öø-ÿ]"), re.compile(r"[!-&(-/:-@\[-`{-~]")
_SPACE, _LETTER, _MARK, _OTHER = range(4)
STRIPE_BYTES = 16 << 20

_ROW = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


class WordIds:
    """The ids of texts as 32-bit integers, by a tokenizer that treats words apart.

    Words are separated by spaces and line ends. Most new words of a text are known
    ones with other capitals or with a comma. If the tokenizer ignores case, keeps
    letters and marks apart and marks the ends of such pieces in its vocabulary, words
    are cut into pieces. Each distinct piece of a column is looked up once, and all new
    ones are encoded in one go. Words with other characters, or with one that starts a
    control string of the vocabulary, are encoded whole.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.pieces = tokenizer, {}
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        plain = [chr(x) for x in range(256)]
        letters, marks = ("".join(filter(x.fullmatch, plain)) for x in (_LETTERS, _MARKS))
        # What each character up to U+00FF is.
        self.kinds = np.full(256, _OTHER, np.uint8)
        self.kinds[[ord(" "), ord("\n")]] = _SPACE
        if suffix and tokenizer.normalizer is not None and tokenizer.pre_tokenizer is not None:
            cut = tokenizer.pre_tokenizer.pre_tokenize_str(letters.lower() + marks + letters.lower())
            if tokenizer.normalizer.normalize_str(letters + marks) == letters.lower() + marks and len(cut) == 3:
                control = {x.content[:1].lower() for x in tokenizer.get_added_tokens_decoder().values()}
                for kind, found in ((_LETTER, letters), (_MARK, marks)):
                    self.kinds[[ord(x) for x in found if x.lower() not in control]] = kind
            vocabulary = tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _whole(self, words: list[str]) -> Iterator[bytes]:
        for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False):
            yield np.array(found.ids, np.int32).tobytes()

    def _learn_pieces(self, pieces: list[str]) -> None:
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids, np.int32)
        ends = (4 * (np.flatnonzero(self.last[ids]) + 1)).tolist()
        if len(ends) == len(pieces):
            ids = ids.tobytes()
            self.pieces.update(zip(pieces, (ids[a:b] for a, b in zip([0, *ends], ends))))
        else:  # a piece without an end of its own
            self.pieces.update(zip(pieces, self._whole(pieces)))

    def _learn(self, names: list[str], whole: list[bool]) -> None:
        if pieces := list({x for x, y in zip(names, whole) if not y}):
            self._learn_pieces(pieces)
        if words := [x for x, y in zip(names, whole) if y]:
            self.pieces.update(zip(words, self._whole(words)))

    def _cut(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where pieces, whole words and gaps start in texts, and which are whole words.

        The texts are the UTF-8 bytes between ``bounds``.
        """
        kinds = np.where(data < 128, self.kinds[data], _OTHER)
        lead = np.flatnonzero(data == 0xC3)  # of the two bytes of U+00C0 to U+00FF
        kinds[lead] = kinds[lead + 1] = self.kinds[data[lead + 1] + 64]
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = kinds[1:] != kinds[:-1]
        edge[bounds] = True
        starts = np.flatnonzero(edge[:-1])
        kinds = kinds[starts]
        first = (kinds == _SPACE) | np.isin(starts, bounds)  # of a word or gap
        first[1:] |= kinds[:-1] == _SPACE
        word = np.cumsum(first) - 1
        whole = np.zeros(len(starts), bool)
        whole[word[kinds == _OTHER]] = True
        whole = whole[word]
        keep = first | ~whole
        return starts[keep], whole[keep]

    def column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text's ids; a null text has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not pc.sum(pc.binary_length(texts)).as_py():
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data, bounds = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        starts, is_whole = self._cut(data, bounds)
        runs = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        whole = np.zeros(len(runs.dictionary), bool)
        whole[runs.indices.to_numpy()[is_whole]] = True
        whole = whole.tolist()
        names = [x if y else x.lower() for x, y in zip(runs.dictionary.to_pylist(), whole)]
        ids = [*map(self.pieces.get, names)]
        if len(self.pieces) > REMEMBERED:  # keep what is in use
            self.pieces = {x: y for x, y in zip(names, ids) if y is not None}
        missing = [i for i, x in enumerate(ids) if x is None]
        new = [i for i in missing if names[i].strip(" \n")]
        self._learn([names[i] for i in new], [whole[i] for i in new])
        for i in missing:
            ids[i] = self.pieces.get(names[i], b"")  # gaps have no ids
        ends = np.cumsum([0, *map(len, ids)]) // 4
        found = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), np.int32)).take(runs.indices)
        return found.values.to_numpy(), found.offsets.to_numpy()[np.searchsorted(starts, bounds)]

    def __call__(self, text: str) -> bytes:
        return self.column(pa.array([text]))[0].tobytes()


@lru_cache(maxsize=2)
def _word_ids(path: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_file(path))


def _encode(tokenizer: str, end_id: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, encode = 0, _word_ids(tokenizer)
        for batch in (x.slice(at, ROWS) for x in batches for at in range(0, len(x), ROWS)):
            ids, bounds = encode.column(batch.column("text"))
            values = pa.array(np.insert(ids, bounds[1:], end_id))
            offsets = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)],
                ["doc_id", "part", "part_start", "n_tokens", "ids"],
            )
            start += int(offsets[-1])

    return rows


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Writes the ids of ``docs`` (doc_id, text) to ORC files below ``path``.

    Each document ends with ``end_id``; a null text has no other ids. The files
    follow each other in ascending doc_id order, rows without a doc_id first.
    ``tokenizer`` is the tokenizer file's path, readable on every executor.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    ranges = docs.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    rows = ranges.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(_encode(tokenizer, end_id), _ROW)
    options = {"orc.bloom.filter.columns": "doc_id", "orc.stripe.size": STRIPE_BYTES, "orc.create.index": "true", "compression": "zstd"}
    rows.write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the files below ``path``.

    ``start`` is the number of ids in all documents before it.
    """
    rows = spark.read.schema(_ROW).orc(path)
    # One row for each file's worth of documents, far fewer than documents.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    placed = rows.join(F.broadcast(parts), "part")
    return placed.select("doc_id", (F.col("part_start") + F.col("offset")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column) -> Column:
    """The unsigned CRC-32 of each list's ids as little-endian 32-bit integers."""

    @arrow_udf(LongType())
    def crc(lists: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(x.values.to_numpy().astype("<i4")) if x.is_valid else None for x in lists], pa.int64())

    return crc(ids)
