import os
import random
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from outagelink.llm import tokens
from outagelink.llm.packing import BestFit, pack_documents, sequences
from outagelink.llm.token_files import read_token_files, write_token_files
from outagelink.llm.tokens import Encoder, read_tokenizer

# Invented texts with the white space, accents and marks that cut a text in unusual places.
ODD = ["", None, " ", "a  b", "a   b \n\n c\x1c d  ", " lead", "tail  ", "don't I'LL ’s", " x   y", "é́ ́a ΣΑΣ İ",
       "\n\n\n a\n b", " \t x", "<|endoftext|> a<|endoftext|>b", "c.  <|endoftext|>  d", "12 345 6.7", "日本語 テキスト", "x" * 5000, "word " * 9000]


@lru_cache
def library(name):
    return Tokenizer.from_str(read_tokenizer(name))


def plain_ids(name, text, end):
    return np.array([*library(name).encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_table_gives_the_library_ids(name):
    rng = random.Random(2)
    mixed = ["".join(rng.choice([" ", "\n", "ab", "É", "!", "'s", "7", "\t"]) for _ in range(60)) for _ in range(300)]
    texts = ODD + mixed
    assert [x + np.array([2], "<u4").tobytes() for x in Encoder(read_tokenizer(name)).encode(texts)] == [plain_ids(name, t, 2) for t in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_many_at_a_time(name, monkeypatch):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abdeéorstÜ", k=rng.randint(1, 12))) for _ in range(500)) for _ in range(20)]
    encoder, calls = Encoder(read_tokenizer(name)), []
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda parts: calls.append(len(parts)) or encode(parts))
    assert [x + np.array([2], "<u4").tobytes() for x in encoder.encode(texts)] == [plain_ids(name, t, 2) for t in texts]
    assert sum(calls) < 500


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_not_encoded_again_with_other_marks_after_them(name, monkeypatch):
    encoder, calls = Encoder(read_tokenizer(name)), []
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda parts: calls.extend(parts) or encode(parts))
    list(encoder.encode(["a zebra and été"]))
    calls.clear()
    texts = ["a zebra*** zebra?! and, été... zebra;"]
    assert [x + np.array([2], "<u4").tobytes() for x in encoder.encode(texts)] == [plain_ids(name, t, 2) for t in texts]
    assert calls and not any(re.search("zebra|and|été", c) for c in calls)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_white_space_and_text_ends_part_words_as_in_the_library(name, monkeypatch):
    monkeypatch.setattr(tokens, "_BYTES_AT_ONCE", 1000)
    rng = random.Random(4)
    # Invented texts of spaces, marks and letters whose UTF-8 bytes resemble each other.
    bits = [" ", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "“", "à", "か", "ab", "C", ".", "***", "'s", "7", "<|endoftext|>"]
    texts = pa.array([None, "", *("".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(5000))])[1:]
    got = [x + np.array([2], "<u4").tobytes() for x in Encoder(read_tokenizer(name)).encode(texts)]
    assert got == [plain_ids(name, t, 2) for t in texts.to_pylist()]


def test_packing_places_every_id_once(spark):
    rows = [(i, t, "x", 5) for i, t in enumerate(ODD + ["some more words here"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, length int")
    name = "byte_bpe_50k.json"
    placed = pack_documents(docs, read_tokenizer(name), 0, 256)
    whole = {i: plain_ids(name, t, 0) for i, t, *_ in rows}
    filled, got = {}, {i: b"" for i in whole}
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        part = whole[r.doc_id][4 * r.start : 4 * (r.start + r.length)]
        assert zlib.crc32(part) == r.ids_crc32 and r.start == len(got[r.doc_id]) // 4
        assert r.length == 256 or r.piece == 0
        got[r.doc_id] += part
        filled.setdefault(r.sequence_id, []).append((r.offset, part))
    assert got == whole
    tokens = sum(map(len, whole.values())) // 4
    assert len(filled) <= tokens / 256 * 1.05 + 1
    out = {r.sequence_id: bytes(r.ids) for r in sequences(docs, placed, read_tokenizer(name), 0, 256).collect()}
    for s, parts in filled.items():
        assert out[s] == b"".join(p for _, p in sorted(parts)) and len(out[s]) <= 4 * 256
        assert [o for o, _ in sorted(parts)] == [sum(len(p) for _, p in sorted(parts)[:k]) // 4 for k in range(len(parts))]


def test_best_fit_closes_the_fullest_sequence():
    bins = BestFit(10, most_open=2)
    assert [bins.put(n) for n in (6, 7, 3, 8)] == [(0, 0), (1, 0), (1, 7), (2, 0)]
    assert bins.put(9) == (3, 0)  # a third open one: its own sequence, the fullest, closes
    assert bins.put(1) == (2, 8) and bins.put(4) == (0, 6)


def test_no_documents(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(docs, read_tokenizer("byte_bpe_50k.json")).count() == 0
    write_token_files(docs, f"{scratch_dir}/t", read_tokenizer("word_bpe_49k.json"), 2)
    assert read_token_files(spark, f"{scratch_dir}/t").count() == 0


def test_token_files_round_trip(spark, scratch_dir, monkeypatch):
    from outagelink.llm import token_files

    monkeypatch.setattr(token_files, "DOCUMENTS_A_TASK", 100)
    name, folder = "word_bpe_49k.json", os.path.join(scratch_dir, "tokens")
    rows = [(3 * i, t) for i, t in enumerate(ODD + [f"text number {i}" for i in range(400)])] + [(9, "again"), (None, "no id")]
    random.Random(1).shuffle(rows)
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), folder, read_tokenizer(name), 2)
    out = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in out) == sorted((i or -1, plain_ids(name, t, 2)) for i, t in rows)
    assert [r.doc_id for r in out] == [None, *sorted(i for i, _ in rows if i is not None)]
    assert [r.start for r in out] == [sum(x.n_tokens for x in out[:k]) for k in range(len(out))]
    one = read_token_files(spark, folder, doc_id=30).collect()
    assert [(r.doc_id, bytes(r.ids)) for r in one] == [(30, plain_ids(name, dict(rows)[30], 2))]
    assert one[0].start == next(r.start for r in out if r.doc_id == 30)
