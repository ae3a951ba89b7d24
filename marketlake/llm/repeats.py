"""Passages that repeat an earlier document, found by relative Lempel-Ziv parsing.

Every run of ``WINDOW`` words that also starts in a document with a smaller
doc_id is removed. The documents are parsed against indexed reference blocks:
at each place the longest stretch that the block holds becomes one factor.

The parse reads a text as its windows, the ``WINDOW`` words from each word on. A
factor of n windows is thus a common stretch of n + ``WINDOW`` - 1 words, and
shorter ones, which don't count, never arise. The window after a factor's last
one shares all its words but one with it and is looked up next, so that no
repeated window is lost where two factors meet.

A block holds the passages around one anchor, the smallest hash among the
sixteen-word runs of a window. Equal windows have equal anchors, so each window
has to be looked up in one block only. Factors that end with their block and go
on in the next are joined. Before anything is shuffled, repeats within a slice
of the input are settled on the spot; a passage that a third of all documents
share so reaches its block once for each slice.

The windows around such a passage have its anchor too, but differ from document
to document. A block that would hold very many windows is therefore dissolved:
each of its windows is a block of its own, so that equal ones still meet, and
no task has to hold the others.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from marketlake.llm.words import mix, shared_rows, slices

WINDOW = 50
ANCHOR = 16
#: A block expected to hold more windows, some 40 MB of them, is dissolved.
BLOCK_WINDOWS = 200_000
#: Blocks are measured on one document in so many; what is found does not depend on it.
MEASURED = 8
#: Blocks to dissolve are marked in a table of this size. Others that share their
#: place are dissolved as well, which costs rows but changes no result.
PLACES = 1 << 20

_PASSAGES = "block long, doc_id long, version long, source long, first int, length int, windows binary"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])


def _first_holders(windows: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each window the smallest id of a document that has it, among those given."""
    out = doc.copy()
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    some = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])] if len(order) else order
    some = some[np.lexsort((doc[some], windows[some]))]
    if len(some):
        group = np.concatenate([[True], windows[some[1:]] != windows[some[:-1]]])
        out[some] = doc[some][np.flatnonzero(group)][np.cumsum(group) - 1]
    return out


def _passages(batches: Iterator[pa.RecordBatch], dissolved: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor; or, without windows, settled factors.

    Windows whose anchor is marked in ``dissolved`` stand alone.
    """
    for batch in batches:
        ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
        for part in slices(batch.column("text")):
            anchors = _sliding_least(part.runs(ANCHOR), WINDOW - ANCHOR + 1)
            row = np.repeat(np.arange(len(part)), np.diff(part.bounds))
            at = np.flatnonzero(np.arange(WINDOW, WINDOW + len(anchors)) <= part.bounds[1:][row[: len(anchors)]])
            if not len(at):
                continue
            windows, anchors, row = part.runs(WINDOW)[at], anchors[at], row[at]
            source = _first_holders(windows, ids[part.first + row])
            done = source < ids[part.first + row]
            anchors = np.where(dissolved[anchors % np.uint64(PLACES)], mix(windows, 1), anchors)
            new = (row[1:] != row[:-1]) | (source[1:] != source[:-1]) | (~done[1:] & (anchors[1:] != anchors[:-1]))
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            lengths = np.diff(np.append(starts, len(at)))
            owner, settled = row[starts], done[starts]
            # Windows lie side by side, so each passage is a range of one buffer.
            offsets = pa.py_buffer(np.append(starts, len(at)).astype(np.int32) * 8)
            valid = pa.py_buffer(np.packbits(~settled, bitorder="little"))
            held = pa.Array.from_buffers(pa.binary(), len(starts), [valid, offsets, pa.py_buffer(windows)])
            doc = ids[part.first + owner]
            block = np.where(settled, mix(doc.view(np.uint64)), anchors[starts]).view(np.int64)
            first = (at[starts] - part.bounds[owner]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (block, doc, versions[part.first + owner], source[starts], first, lengths.astype(np.int32))] + [held],
                ["block", "doc_id", "version", "source", "first", "length", "windows"],
            )


class ReferenceBlock:
    """Passages of one block, each stretch once, with an index of their windows."""

    def __init__(self):
        self.windows, self.owners, self.places = [], [], {}

    def parse(self, passage: list[int], doc: int) -> list[tuple[int, int, int]]:
        """The passage's factors: (first window, number of windows, source).

        Greedy: each factor is the longest match with a stretch of an earlier
        document. Windows that start no match are added to the block as ``doc``'s;
        a document is no source of its own.
        """
        windows, owners, places = self.windows, self.owners, self.places
        factors, i = [], 0
        while i < len(passage):
            at = places.setdefault(passage[i], len(windows))
            if at == len(windows) or owners[at] == doc:
                windows.append(passage[i])
                owners.append(doc)
                i += 1
                continue
            self._end_stretch()
            start = i
            while i < len(passage) and passage[i] == windows[at]:
                i, at = i + 1, at + 1
            factors.append((start, i - start, owners[at - 1]))
        self._end_stretch()
        return factors

    def _end_stretch(self) -> None:
        """No match goes on from one stretch into the next."""
        if self.windows and self.windows[-1] is not None:
            self.windows.append(None)
            self.owners.append(None)


def _factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors of the passages against their block, in which smaller ids come
    first: (doc_id, version, source, first window, number of windows)."""
    block, reference = None, ReferenceBlock()
    for batch in shared_rows(batches, "block", lambda rows: rows["windows"].is_null()):
        out = []
        for key, doc, version, source, first, length, windows in zip(*(x.to_pylist() for x in batch.columns)):
            if windows is None:
                out.append((doc, version, source, first, length))
                continue
            if key != block:
                block, reference = key, ReferenceBlock()
            for start, count, holder in reference.parse(np.frombuffer(windows, np.uint64).tolist(), doc):
                out.append((doc, version, holder, first + start, count))
        columns = list(zip(*out)) or [[]] * 5
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["doc_id", "version", "source", "first", "length"])


def _joined(factors: pa.Array) -> list[tuple[int, int, int]]:
    """One text's factors as (first word, number of words, source). Those of one
    source that the end of a block has parted become one."""
    joined = []  # source, first window, end
    for source, first, length in sorted(zip(*(factors.field(i).to_pylist() for i in range(3)))):
        if joined and joined[-1][0] == source and first <= joined[-1][2]:
            joined[-1][2] = max(joined[-1][2], first + length)
        else:
            joined.append([source, first, first + length])
    return sorted((first, end - first + WINDOW - 1, source) for source, first, end in joined)


_FACTORS = ArrayType(StructType([StructField("first", IntegerType()), StructField("n_words", IntegerType()), StructField("source", LongType())]))
_KEPT = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType()), StructField("factors", _FACTORS)])


@arrow_udf(_KEPT)
def _without(texts: pa.Array, found: pa.Array) -> pa.Array:
    """The words of each text that no factor covers, joined by spaces, and the factors."""
    total, removed, kept, factors = [], [], [], []
    for text, own in zip(texts, found):
        words = (text.as_py() or "").encode().split()  # bytes split at ASCII white space only
        total.append(len(words))
        factors.append(_joined(own.values) if own.is_valid and len(own) else [])
        if factors[-1]:
            cover = np.zeros(len(words) + 1, np.int64)
            for first, count, _ in factors[-1]:
                cover[first] += 1
                cover[first + count] -= 1
            left = np.flatnonzero(np.cumsum(cover)[:-1] == 0).tolist()
            words = [words[i] for i in left]
        removed.append(total[-1] - len(words))
        kept.append(b" ".join(words).decode())
    factor = pa.struct([("first", pa.int32()), ("n_words", pa.int32()), ("source", pa.int64())])
    columns = [pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()), pa.array(factors, pa.list_(factor))]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept", "factors"])


def large_blocks(docs: DataFrame, most: int, measured: int) -> np.ndarray:
    """A table of ``PLACES`` marks, set for blocks that hold more than about
    ``most`` windows. However many there are, only their places are fetched."""
    some = docs.where(F.pmod(F.xxhash64("doc_id", "version"), F.lit(measured)) == 0)
    passages = some.mapInArrow(lambda batches: _passages(batches, np.zeros(PLACES, bool)), _PASSAGES).where("windows is not null")
    large = passages.groupBy("block").agg(F.sum("length").alias("held")).where(F.col("held") * measured > most)
    marks = np.zeros(PLACES, bool)
    marks[large.select(F.pmod("block", F.lit(PLACES)).alias("place")).distinct().toArrow()["place"].to_numpy()] = True
    return marks


def remove_repeats(docs: DataFrame, block_windows: int = BLOCK_WINDOWS, measured: int = MEASURED) -> DataFrame:
    """(doc_id, n_words, n_removed, kept, factors) for each row of ``docs`` (doc_id, text).

    ``kept`` are the words left, joined by one space; of a null text, none.
    ``factors`` are the repeated passages: first word (from 0), number of words and
    the doc_id of an earlier document that holds all their windows; they may
    overlap. The
    windows are judged on the input, not on what is left of it. Rows with the
    same doc_id do not repeat each other, and rows without a doc_id neither
    lose words nor make others lose them. Other columns are ignored. Blocks of
    more than about ``block_windows`` windows, measured on one document in
    ``measured``, are dissolved.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    named = docs.where("doc_id is not null and text is not null")
    dissolved = large_blocks(named, block_windows, measured)
    passages = named.mapInArrow(lambda batches: _passages(batches, dissolved), _PASSAGES)
    blocks = passages.repartition("block").sortWithinPartitions("block", "doc_id")
    factors = blocks.mapInArrow(_factors, "doc_id long, version long, source long, first int, length int")
    found = factors.groupBy("doc_id", "version").agg(F.collect_list(F.struct("source", "first", "length")).alias("found"))
    kept = _without("text", "found").alias("_kept")
    return docs.join(found, ["doc_id", "version"], "left").select("doc_id", kept).select("doc_id", "_kept.*")
