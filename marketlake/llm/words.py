"""Words and word sequences of Arrow text columns as 64-bit hashes, in numpy.

A word is a run of bytes other than space and the control characters 9 to 13.
Texts are taken in slices of about a megabyte (a longer text is a slice of its
own), so that memory follows the longest text, not the Arrow batch.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; other salts give other scrambles."""
    h = h + np.uint64((salt * _BASE + 0x632BE59BD9B4E019) % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for 0 to size - 1."""
    out = []
    for base in (_BASE, _BASE_INVERSE):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.multiply.accumulate(factors))
    return out[0], out[1]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range, by prefix sums."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(1 << max(10, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


_BYTES = mix(np.arange(256, dtype=np.uint64))
_FOLDED = _BYTES.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_SOLID = np.ones(256, bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False


class Slice:
    """Consecutive texts of a column: their words' hashes and byte ranges.

    Text ``i`` of the slice (row ``first + i`` of the column) has the words
    ``bounds[i]`` to ``bounds[i + 1]``; byte positions count from ``data``.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, fold_case: bool):
        self.first, self.data, self.offsets = first, data, offsets
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        solid = np.zeros(len(data) + 2, bool)
        solid[1:-1] = _SOLID[data]
        inner = solid[1:-1]
        self.starts = np.flatnonzero(inner & (edge[:-1] | ~solid[:-2]))
        self.ends = np.flatnonzero(inner & (edge[1:] | ~solid[2:])) + 1
        self.hashes = _range_hashes((_FOLDED if fold_case else _BYTES)[data], self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, width: int) -> np.ndarray:
        """For each word, the hash of the ``width`` words that start with it.

        Runs that leave the slice are cut off; those that leave their text are
        for the caller to skip.
        """
        starts = np.arange(max(0, len(self.hashes) - width + 1))
        return _range_hashes(self.hashes, starts, starts + width)

    def sequence(self, i: int) -> np.ndarray:
        """The hash of all words of text ``i``, as one element."""
        return _range_hashes(self.hashes, self.bounds[i : i + 1], self.bounds[i + 1 : i + 2])


def slices(texts: pa.Array, fold_case: bool = False) -> Iterator[Slice]:
    """The column in slices; a null text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield Slice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], fold_case)
        first = last


def shared_rows(batches: Iterator[pa.RecordBatch], key: str, always=None) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``key``, those that are not alone with their key.

    Rows for which ``always(table)`` is true stay in any case.
    """
    held, joined = None, False  # the last row so far; whether the row before it has its key
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch])
        keys = rows[key].to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.concatenate([[joined], same]) | np.concatenate([same, [False]])
        if always is not None:
            keep |= np.asarray(always(rows))
        yield from rows[:-1].filter(pa.array(keep[:-1])).combine_chunks().to_batches()
        held, joined = rows[-1:].combine_chunks().to_batches()[0], bool(same[-1]) if len(same) else joined
    if held is not None and (joined or (always is not None and bool(np.asarray(always(pa.Table.from_batches([held])))[0]))):
        yield held
