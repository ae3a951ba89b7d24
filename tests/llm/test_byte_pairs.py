"""Byte-pair encoding against the tiktoken library."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from marketlake.llm import byte_pairs

NAMES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
PARTS = ["a", "b", "e", "th", "ing", "word", "er", " ", "  ", "\n", "\t", "\x1c", "\x85", "　", "'s", "'re", "'", "!", "...", "1", "23", "é", "ß", "中", "文", "😀", "é", "<|endoftext|>", "​"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(codec):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


@pytest.mark.parametrize("name", NAMES)
def test_random_texts_equal_the_librarys(name):
    codec = byte_pairs.BytePairs(_path(name))
    library, rng = _library(codec), random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(5000)] + ["ab" * 50_000, "a" * 30_000, " " * 5000]
    rows = [codec.encode(text) for text in texts]
    for text, ids in zip(texts, rows):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
    assert codec.decode([*rows, None]).to_pylist() == [*(x.encode() for x in texts), None]
    assert codec.decode([]).to_pylist() == []


def test_a_token_that_merges_cannot_make_stands_for_a_whole_cut_only(tmp_path):
    # "abc" has no merge that leads to it, as "ab" and "bc" are no tokens.
    import base64

    tokens = [bytes([x]) for x in range(256)] + [b"abc", b"bd", b"abd"]
    path = tmp_path / "ranks"
    path.write_bytes(b"\n".join(base64.b64encode(x) + b" %d" % i for i, x in enumerate(tokens)))
    codec = byte_pairs.BytePairs(str(path))
    for text in ("abc", "abcd", "xabc", "abd", "ababd", "abdabc abc"):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == _library(codec).encode_ordinary(text)
    path.write_bytes(base64.b64encode(b"a") + b" 0")
    with pytest.raises(ValueError, match="255 single bytes"):
        byte_pairs.BytePairs(str(path))


def test_columns(documents):
    path = _path(NAMES[1])
    library = _library(byte_pairs.BytePairs(path))
    rows = documents.select("text", byte_pairs.encode(F.col("text"), path).alias("ids")).withColumn("back", byte_pairs.decode(F.col("ids"), path))
    for row in rows.collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "") and row.back == (row.text or "").encode()
    assert rows.where("false").count() == 0
