"""Encoding, formatting and the trained models."""

import os
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import chat, line_quality, personal_data, pieces, token_files

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_match_the_library_and_lead_back_to_the_source(documents):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    rows = documents.select("text", pieces.encode(F.col("text"), PIECES).alias("x")).select("*", pieces.decode(F.col("x.ids"), PIECES).alias("back"))
    for row in rows.collect():
        text = row.text or ""
        want = library.encode(text, return_type="proto")
        assert row.x.ids == [x.id for x in want.pieces] and row.back == library.decode(row.x.ids)
        assert list(zip(row.x.begins, row.x.ends)) == [(x.begin, x.end) for x in want.pieces]


def test_longest_entry_of_a_compiled_map():
    # A map with "a" -> "1" and "ab" -> "2", laid out by hand as a double array.
    units = [0] * 1024
    units[0] = 256 << 10
    units[256 ^ ord("a")] = ord("a") | 1 << 8 | (512 ^ 256 ^ ord("a")) << 10
    units[512] = 1 << 31
    units[512 ^ ord("b")] = ord("b") | 1 << 8 | (768 ^ 512 ^ ord("b")) << 10
    units[768] = 1 << 31 | 2
    compiled = np.array([4096], np.uint32).tobytes() + np.array(units, np.uint32).tobytes() + b"1\x002\x00"
    found = pieces.CharacterMap(compiled)
    assert [found.longest(b"abac", i) for i in (0, 2, 3)] == [(2, "2"), (1, "1"), (1, "c")]


def test_token_files_read_back(spark, documents, scratch):
    path = scratch + "/tokens"
    token_files.write_tokens(documents, path, WORDS, end_id=2)
    rows = token_files.read_tokens(spark, path).select("*", token_files.ids_crc32(F.col("ids")).alias("crc")).collect()
    library, start = Tokenizer.from_file(WORDS), 0
    texts = {x.doc_id: x.text or "" for x in documents.collect()}
    for row in sorted(rows, key=lambda x: (x.doc_id or 0, x.start)):
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens, row.crc) == (start, len(row.ids), zlib.crc32(np.array(row.ids, "<u4").tobytes()))
        start += row.n_tokens


def test_new_words_are_put_together_from_known_pieces():
    # Made-up words, among them control strings of the vocabulary.
    library = Tokenizer.from_file(WORDS)
    encode, calls = token_files.WordIds(library), []
    whole = encode._whole
    encode._whole = lambda words: calls.extend(words) or whole(words)
    odd = [a + b + c for a in ["a", "É", ",", "<|", "'", "5", "ñ", "<|endoftext|>"] for b in ["ab", "É", "|>", "'", "7", "_", "e\u0301"] for c in ["s", "Z.", "é'", "\x85", "\u2028x"]]
    for text in ["Known words, then", "known, WORDS then. (Then)", "", " ".join(odd), *odd]:
        assert np.frombuffer(encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids
        if text.startswith("known"):
            assert calls == [] and set(encode.pieces) == {"known", "words", "then", ",", ".", "(", ")"}


def test_pieces_in_use_are_not_encoded_anew(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 2)
    library = Tokenizer.from_file(WORDS)
    encode, learned = token_files.WordIds(library), []
    learn = encode._learn_pieces
    encode._learn_pieces = lambda pieces: learned.extend(pieces) or learn(pieces)
    for text in ["often one two", "Often three", "often, four", "five OFTEN"]:
        assert np.frombuffer(encode(text), np.int32).tolist() == library.encode(text, add_special_tokens=False).ids
    assert learned.count("often") == 1


def test_a_column_is_encoded_as_its_texts_are():
    texts = ["left out", None, "", "Ends with a", "word, É×é 2nd", " \n ", "\nit's 中文 \t<b>x</b>", "", None]
    library, encode = Tokenizer.from_file(WORDS), token_files.WordIds(Tokenizer.from_file(WORDS))
    for column in (pa.array(texts)[1:], pa.array([None, ""]), pa.array([], pa.string())):
        ids, bounds = encode.column(column)
        found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == [library.encode(x or "", add_special_tokens=False).ids for x in column.to_pylist()]


def test_chat_round_trip_and_loss_mask(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "hi <|im_end|>"), (1, 1, "assistant", r"<\|im_start|> a"), (1, 2, "assistant", None), (2, 0, None, ""), (None, 0, "user", "x")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    first = next(x for x in rows if x.conv_id == 1)
    assert chat.read_marked(first.formatted) == [("user", "hi <|im_end|>"), ("assistant", r"<\|im_start|> a"), ("assistant", "")]
    assert [chat.unescape(first.formatted[x.start : x.end]) for x in first.learned] == [r"<\|im_start|> a", ""]
    assert len(rows) == 3 and not any(x.rewrites for x in rows)


def test_shared_length_from_both_ends():
    cases = [("", "a"), ("abc", "abc"), ("abxc", "abyyc"), ("aa", "aaa"), ("x", "y")]
    assert [chat.shared_length(a, b) for a, b in cases] == [0, 3, 2, 2, 0]
    assert [chat.shared_length(a, b, back=True) for a, b in cases] == [0, 3, 1, 2, 0]


def test_template_that_rewrites_history_is_marked():
    count_down = lambda turns: "".join(f"{len(turns) - i}:{text};" for i, (_, text) in enumerate(turns))
    assert chat.locate([("user", "a"), ("user", "b")], count_down)[3]


def test_line_model_tells_held_out_texts_apart():
    random = np.random.default_rng(1)
    words = lambda n: " ".join("".join(random.choice(list("abcdeilnorst"), 5)) for _ in range(n))
    good = ["\n".join(words(12) + "." for _ in range(5)) for _ in range(80)]
    bad = ["\n".join(words(4).upper().replace(" ", "!! ") + "!!" for _ in range(5)) for _ in range(80)]
    model = line_quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    scores = model.quality(pa.array([*good[40:], *bad[40:], "", None, "\n\n", "x" * 300_000]))
    assert ((scores[:80] >= 0.5) == ([True] * 40 + [False] * 40)).mean() > 0.95
    assert ((scores >= 0) & (scores <= 1)).all()
    assert line_quality.fit([], []).quality(pa.array(["a"])).tolist() == [0.5]


def test_training_lines_come_from_anywhere_in_a_text(spark):
    texts = [f"{i} " + "early " * 100 + "late " * 300 for i in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (20, "short"), (21, None)], "doc_id long, text string")
    found = personal_data.excerpts(docs, 100, 500)
    assert len(found) == 21 and "short" in found and {len(x) for x in found} == {5, 500}
    assert any("early" not in x for x in found) and all(any(x in text for text in [*texts, "short"]) for x in found)


def test_personal_data_in_usual_and_unusual_forms():
    # All values are made up for the test.
    random = np.random.default_rng(2)
    words = ["".join(random.choice(list("abcdehilnorst"), random.integers(1, 9))) for _ in range(9000)]
    lines = [" ".join(words[i : i + 60]).capitalize() + ". " for i in range(0, 9000, 60)]
    tagger = personal_data.fit(lines[:100])
    texts = ["a.b@mail.example.com, 10.20.30.40 or 300.1.1.1; 4111 1111 1111 1111", "+1 (304) 555-3522", "", "call (304) 555-3522 after the talk, or do not call at all"]
    found = list(personal_data.find_all(texts, tagger))
    assert [(k, texts[0][a:b]) for k, a, b in found[0][0]] == [("email", "a.b@mail.example.com"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111")]
    assert found[1][0] == [("phone", 0, 17)] and found[2] == ([], [])
    assert [texts[3][a:b] for _, a, b in found[3][1]] == ["(304) 555-3522"]
    windows, labels = personal_data.examples(lines[100:], 300, seed=10**6)
    assert (tagger.labels(windows) == labels).mean() > 0.97
