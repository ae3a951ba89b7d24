"""SentencePiece encoding that keeps track of the source, and decoding.

A text is normalised by the model's own compiled character map: at each place
the longest entry that matches is replaced, and every normalised character
remembers the source bytes it came from. The normalised text is then cut into
pieces by the model's merges, and each piece is projected back to the byte span
of the original text that it stands for.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"


class CharacterMap:
    """The compiled map: a double-array trie of source bytes, then the
    replacements, each ended by a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], np.uint32).tolist()
        self.replacements = compiled[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, str]:
        """Length and replacement of the longest entry at ``at``; without one,
        the character there stays as it is."""
        found, node = None, 0
        if self.units:
            step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
            node = step(self.units[0])
            for i in range(at, len(data)):
                node ^= data[i]
                unit = self.units[node]
                if unit & 0x800000FF != data[i]:
                    break
                node ^= step(unit)
                if unit >> 8 & 1:
                    found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if found:
            return found[0], self.replacements[found[1] : self.replacements.index(b"\0", found[1])].decode()
        width = 1 + (data[at] >= 0xC0) + (data[at] >= 0xE0) + (data[at] >= 0xF0)
        return width, data[at : at + width].decode()


class PieceModel:
    """A BPE model with byte fallback, as written by the sentencepiece library."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = {p.type for p in model.pieces}
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or 4 in kinds or model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("a BPE model with byte fallback, leading spaces and no user-defined symbols is needed")
        self.spec = model.normalizer_spec
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        plain = sentencepiece_model_pb2.ModelProto()
        plain.CopyFrom(model)
        plain.normalizer_spec.precompiled_charsmap = b""
        plain.normalizer_spec.add_dummy_prefix = plain.normalizer_spec.remove_extra_whitespaces = False
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())
        self.widths = np.array([len(p.piece) if p.type == 1 else 1 for p in model.pieces], np.int64)
        self.bytes = np.array([int(p.piece[1:-1], 16) if p.type == 6 else -1 for p in model.pieces])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters, and its end,
        the position in the source's UTF-8 bytes."""
        if not self.map.units and not self.spec.remove_extra_whitespaces:
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            widths = 1 + (points >= 0x80).astype(np.int32) + (points >= 0x800) + (points >= 0x10000)
            lead = bool(text) and self.spec.add_dummy_prefix
            align = np.zeros(len(text) + 1 + lead, np.int32)
            np.cumsum(widths, out=align[1 + lead :])
            return SPACE * lead + (text.replace(" ", SPACE) if self.spec.escape_whitespaces else text), align
        data, at = text.encode(), 0
        trim = self.spec.remove_extra_whitespaces
        out, align, spaced = [], [], trim
        while at < len(data):
            width, new = self.map.longest(data, at)
            if spaced:
                new = new.lstrip(" ")
            if new:
                if not out and self.spec.add_dummy_prefix:
                    out.append(" ")
                    align.append(at)
                out += new
                align += [at] * len(new)
                spaced = trim and new.endswith(" ")
            at += width
        end = at
        while trim and out and out[-1] == " ":
            out.pop()
            end = align.pop()
        text = "".join(out)
        return text.replace(" ", SPACE) if self.spec.escape_whitespaces else text, np.array([*align, end], np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where each piece begins and ends in the source's bytes.

        A character outside the vocabulary becomes one id for each byte; the
        last of them has the character's span and the others are empty.
        """
        normal, align = self.normalise(text)
        ids = np.array(self.cutter.encode(normal), np.int32)
        widths, value = self.widths[ids], self.bytes[ids]
        if (value >= 0x80).any():
            goes_on = np.append((value[1:] >= 0x80) & (value[1:] < 0xC0), False)
            widths[(value >= 0x80) & goes_on] = 0
        ends = np.cumsum(widths)
        begins, ends = align[ends - widths], align[ends]
        return ids, begins, np.where(widths > 0, ends, begins)


@lru_cache(maxsize=2)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


_PIECES = StructType([StructField(x, ArrayType(IntegerType())) for x in ("ids", "begins", "ends")])


def encode(text: Column, model: str) -> Column:
    """A struct of ids, begins and ends for each text, without begin or end ids.

    ``model`` is the model file's path, readable on every executor. The spans
    count bytes of the text in UTF-8. A null text counts as empty.
    """

    @arrow_udf(_PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        codec = _model(model)
        columns = list(zip(*(codec.encode(x or "") for x in texts.to_pylist())))
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in columns[0]])]) if columns else [0], pa.int32())
        join = lambda x: pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x) if columns else [], pa.int32()))
        return pa.StructArray.from_arrays([join(x) for x in columns or [[]] * 3], ["ids", "begins", "ends"])

    return pieces(text)


def decode(ids: Column, model: str) -> Column:
    """The text of each list of ids; of a null list, null."""

    @arrow_udf(StringType())
    def text(lists: pa.Array) -> pa.Array:
        decoder = _model(model).decoder
        return pa.array([None if x is None else decoder.decode(x) if x else "" for x in (y.as_py() if not y.is_valid else y.values.to_pylist() for y in lists)], pa.string())

    return text(ids)
