"""Byte-level BPE encoding and decoding with a file of ranked tokens.

A text is cut by the vocabulary's split pattern, and each cut is encoded on its
own. No merges are replayed for that. An Aho-Corasick automaton over the tokens
(bytes written as Latin-1 characters) gives the longest token at every place.
Tokens are then taken from left to right, the longest first, as long as each one
can stand beside the one before it. A place from which nothing leads on is left
for good and the token before it is shortened, so the work grows with the length
of the cut.

That finds exactly what the merges make: a row of tokens is the encoding of its
bytes if and only if every two neighbours are the encoding of theirs, and each
prefix of a text has one encoding only.

Ids are kept as little-endian 32-bit integers one after the other, the layout
that loaders of training data map into memory.

Which characters are letters and numbers is up to the installed regex library;
others may know characters of the newest Unicode versions or not.
"""

import base64
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

#: The split pattern of the 50,000-token vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words, cuts and pairs of tokens that a task remembers before it starts afresh.
REMEMBERED = 1_000_000
REMEMBERED_PAIRS = 1_000_000
#: A cut always begins with a space that comes before a character other than white space.
_WORD_START = re.compile("(?= [^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])")


class _Remembered(dict):
    """A bounded memory of ``make``'s results."""

    def __init__(self, make, most: int):
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        self[key] = value = self.make(key)
        return value


class BytePairs:
    """The tokens of a rank file: a base64 token and its rank on each line.

    A token's rank is its id and the turn in which it is merged. Every single
    byte must be a token.
    """

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, file)))}
        if missing := [x for x in range(256) if bytes([x]) not in self.ranks]:
            raise ValueError(f"{path} lacks {len(missing)} single bytes")
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.by_id = pa.array([self.tokens.get(x) for x in range(1 + max(self.tokens))], pa.binary())
        self.find = regex.compile(pattern).findall
        # The two tokens whose merge makes a token. Merges never end in a token
        # without such parts; it only stands for a cut that equals it.
        self.parts = {rank: parts for token, rank in self.ranks.items() if len(parts := self._merged(token, rank)) == 2 or len(token) == 1}
        self.longest = ahocorasick.Automaton()
        for rank in self.parts:
            self.longest.add_word(self.tokens[rank].decode("latin-1"), rank)
        self.longest.make_automaton()
        self.shorter = {rank: self._prefix(self.tokens[rank]) for rank in self.parts}
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.joined = _Remembered(self._stand_together, REMEMBERED_PAIRS)
        self.cuts = _Remembered(self._cut, REMEMBERED)
        self.words = _Remembered(self._word, REMEMBERED)

    def _merged(self, data: bytes, below: int) -> list[int]:
        """``data`` after all merges that come before turn ``below``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            turn, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if turn >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[x] for x in parts]

    def _prefix(self, token: bytes) -> int | None:
        """The longest token that begins ``token`` and is shorter."""
        return next((rank for n in range(len(token) - 1, 0, -1) if (rank := self.ranks.get(token[:n])) in self.parts), None)

    def _stand_together(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens stay apart in an encoding.

        Their merges are undone from the last to the first. The parts that then
        face each other would have merged if that came before the merge undone
        last on either side; of equal merges the left one comes first.
        """
        left, right = pair
        left_until = right_until = len(self.ranks) + 1
        while True:
            turn = self.ranks.get(self.tokens[left] + self.tokens[right])
            if turn is not None and turn < left_until and turn <= right_until:
                return False
            can_left, can_right = len(self.tokens[left]) > 1, len(self.tokens[right]) > 1
            if not can_left and not can_right:
                return True
            if can_left and (not can_right or left > right):
                left_until, left = left, self.parts[left][1]
            else:
                right_until, right = right, self.parts[right][0]

    def encode_cut(self, data: bytes) -> list[int]:
        """The ids of one cut of the split pattern, which is not empty."""
        if (whole := self.ranks.get(data)) is not None:
            return [whole]
        sizes, shorter, joined = self.sizes, self.shorter, self.joined
        longest = [0] * len(data)
        for end, rank in self.longest.iter(data.decode("latin-1")):
            longest[end + 1 - sizes[rank]] = rank  # longer ones end later
        ids, at, token, dead = [], 0, longest[0], set()
        while True:
            last = ids[-1] if ids else None
            while token is not None and ((end := at + sizes[token]) in dead or (last is not None and not joined[last, token])):
                token = shorter[token]
            if token is None:  # nothing leads on from here
                dead.add(at)
                last = ids.pop()
                at -= sizes[last]
                token = shorter[last]
            elif end == len(data):
                return [*ids, token]
            else:
                ids.append(token)
                at, token = end, longest[end]

    def _cut(self, cut: str) -> bytes:
        ids = self.encode_cut(cut.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        return b"".join(map(self.cuts.__getitem__, self.find(word)))

    def encode(self, text: str) -> bytes:
        """The ids of a text; words, with their space, are encoded once and remembered."""
        return b"".join(map(self.words.__getitem__, _WORD_START.split(text)))

    def decode(self, rows: list[bytes | None]) -> pa.Array:
        """The bytes that each row of ids stands for."""
        ids = pa.array(np.frombuffer(b"".join(x or b"" for x in rows), "<u4"))
        ends = np.cumsum([0, *(len(x or b"") // 4 for x in rows)])
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.by_id.take(ids), mask=pa.array([x is None for x in rows], pa.bool_()))
        return pc.binary_join(lists, b"")


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> BytePairs:
    return BytePairs(path)


def encode(text: Column, ranks: str) -> Column:
    """Each text's ids as consecutive little-endian 32-bit integers.

    ``ranks`` is the rank file's path, readable on every executor. Strings that
    name special tokens are ordinary text. A null text counts as empty, and an
    empty one has no ids.
    """

    @arrow_udf(BinaryType())
    def ids(texts: pa.Array) -> pa.Array:
        codec = _vocabulary(ranks)
        return pa.array([codec.encode(x or "") for x in texts.to_pylist()], pa.binary())

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that each row of ids stands for; of a null row, null."""

    @arrow_udf(BinaryType())
    def data(rows: pa.Array) -> pa.Array:
        return _vocabulary(ranks).decode(rows.to_pylist())

    return data(ids)
