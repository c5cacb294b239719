import random
from array import array

import pytest
from tokenizers import Tokenizer

from outagelink.llm.merge_automaton import Codec, MergeAutomaton, decode_documents, encode_documents
from outagelink.llm.tokens import read_tokenizer


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer("byte_bpe_50k.json")


def merged(word, merges):
    """Each merge in turn, from left to right."""
    parts = [bytes([b]) for b in word]
    for u, v in merges:
        out = []
        for part in parts:
            if out and out[-1] == u and part == v:
                out[-1] = (u + v,)  # can't merge again in this turn
            else:
                out.append(part)
        parts = [p[0] if isinstance(p, tuple) else p for p in out]
    return parts


def test_random_merges_match_merging_step_by_step():
    rng = random.Random(2)
    for _ in range(300):
        tokens, merges = [b"a", b"b", b"c"], []
        for _ in range(rng.randint(1, 12)):
            u, v = rng.choice(tokens), rng.choice(tokens)
            if u + v not in tokens:
                tokens.append(u + v)
                merges.append((u, v))
        automaton = MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(40):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 14)))
            assert [tokens[i] for i in automaton.encode(word)] == merged(word, merges), (word, merges)


def test_ids_and_text_match_the_tokenizers_library(definition):
    codec, library, rng = Codec(definition), Tokenizer.from_str(definition), random.Random(3)
    letters = ["aab  ", "etaoinshrdlu 'stm.,\n", "0123 ²é世界🙂\x1c\x85 ǅ", "=-_*#\t "]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(0, 60))) for _ in range(4000)]
    texts += ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|>  x", "a" * 20_000, " " * 5000 + "x", "it's we'll I'D", ""]
    texts += [f"a1{chr(c)}1a {chr(c)}" for c in range(0x2100)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == array("I", ids).tobytes(), text[:100]
        assert codec.decode(codec.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_half_characters_decode_to_the_replacement_character(definition):
    codec, library = Codec(definition), Tokenizer.from_str(definition)
    ids = library.encode("世", add_special_tokens=False).ids[:1]
    assert codec.decode(array("I", ids).tobytes()) == library.decode(ids) == "�"


def test_tables_with_odd_rows(spark, definition):
    rows = [(1, "some text"), (1, "some text"), (2, None), (3, ""), (None, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'y' AS ids")
    back = decode_documents(encode_documents(docs, definition), definition)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in back.collect()) == sorted((i or 0, t or "") for i, t in rows)
    assert encode_documents(docs.limit(0), definition).count() == 0
