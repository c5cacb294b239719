"""Byte-pair encoding with a deterministic automaton instead of repeated merging.

The automaton reads tokens and accepts exactly the sequences that merging would
give.  It is built merge by merge.  At first there is one state, with an arc back to
itself for every byte.  Merge (u, v) may leave no u followed by v, so all arcs for u
are led to a copy of their target that lacks the arc for v, and every state with an
arc for u gets one for the new token uv, to where v led.  All arcs for one token thus
share their target, and a copy differs from its original in a single arc, so only the
arcs left out are stored, each with the merge that did it.

A word has just one accepted path, and the part of it up to any place is the only
path to that place.  So the path is found by taking the longest token first, and a
place from which the end can't be reached is never tried again.  Decoding puts the
bytes of the arcs together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import map_batches

MOST_WORDS = 500_000  # words kept with their ids in each Python worker
MOST_ARCS = 2_000_000  # arcs looked up before that are kept

# How byte-level tokenizers cut texts, for Latin letters and common punctuation; white space as in Unicode.
_SPACE = "\t-\r \x85\xa0"
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼-¾"
_PIECES = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_OTHER_CHARACTER = re.compile("[^\0-ɏ‐-‧‰-⁞€]")


def _alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones
    for themselves, the others for the rest in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """Compiled from a vocabulary (token bytes to id) and its merges in order of priority."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        most = max(vocabulary.values(), default=0) + 1
        self.labels: list[bytes] = [b""] * most
        for token, number in vocabulary.items():
            self.labels[number] = token
        self._tokens = {token: number for token, number in vocabulary.items() if len(token) == 1}
        self._size = most
        self._first, self._second = [0] * most, [0] * most  # the parts of a merged token
        self._made = [-1] * most  # the number of the merge that made it
        self._dropped: dict[int, int] = {}  # the merge by which the arc for v left the target of u
        self._merges = len(merges) + 1
        self._arcs: dict[int, bool] = {}
        for number, (u_bytes, v_bytes) in enumerate(merges, 1):
            u, v, merged = self._tokens.get(u_bytes), self._tokens.get(v_bytes), vocabulary[u_bytes + v_bytes]
            if u_bytes + v_bytes in self._tokens:
                raise ValueError("two merges give the same token")
            if u is not None and v is not None and self._has_arc(u, v, number):  # else u and v never meet, and no arc needs the new token
                self._dropped[u * most + v] = number
                self._first[merged], self._second[merged], self._made[merged] = u, v, number
                self._tokens[u_bytes + v_bytes] = merged
        sizes: dict[bytes, set[int]] = {}
        for token in self._tokens:
            if len(token) > 2:
                sizes.setdefault(token[:3], set()).add(len(token))
        self._sizes = {start: (*sorted(found, reverse=True), 2, 1) for start, found in sizes.items()}

    def _has_arc(self, u: int, v: int, merge: int) -> bool:
        """Whether v may follow u after merge number ``merge``."""
        made, first, dropped, size = self._made, self._first, self._dropped, self._size
        while True:
            if made[v] < merge:
                if dropped.get(u * size + v, merge + 1) <= merge:
                    return False
                if made[v] <= made[u]:
                    if made[u] < 0:
                        return True
                    # the target of u began as that of its second part just before the merge
                    u, merge = self._second[u], made[u] - 1
                    continue
                merge = made[v]
            v = first[v]  # a new token got an arc wherever its first part had one

    def _may_follow(self, u: int, v: int) -> bool:
        arc = self._arcs.get(u * self._size + v)
        if arc is None:
            if len(self._arcs) >= MOST_ARCS:
                self._arcs.clear()
            arc = self._arcs[u * self._size + v] = self._has_arc(u, v, self._merges)
        return arc

    def encode(self, word: bytes) -> list[int]:
        """The tokens on the only accepted path for ``word``."""
        tokens, sizes, may_follow = self._tokens, self._sizes, self._may_follow
        if word in tokens:
            return [tokens[word]]
        at, last, end, dead, path = 0, -1, len(word), set(), []
        left = iter(sizes.get(word[:3], (2, 1)))
        while at < end:
            for size in left:
                to = at + size
                if to > end or to in dead:
                    continue
                token = tokens.get(word[at:to])
                if token is not None and (last < 0 or may_follow(last, token)):
                    path.append((at, last, left, token))
                    at, last, left = to, token, iter(sizes.get(word[to : to + 3], (2, 1)))
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks some bytes")
                dead.add(at)
                at, last, left, _ = path.pop()
        return [step[3] for step in path]


class _KnownWords(dict):
    """Ids of words as little-endian unsigned 32-bit integers, found when first asked for."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        self._encode = automaton.encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = array("I", self._encode(word.encode())).tobytes()
        return ids


class Codec:
    """Encodes and decodes whole texts by a byte-level tokenizer definition (JSON)."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        model, cut, added = parts["model"], parts["pre_tokenizer"] or {}, parts.get("added_tokens", [])
        plain = cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
        if parts.get("normalizer") or not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only byte-level tokenizers without normalization are supported")
        byte = _alphabet()
        as_bytes = lambda token: bytes(byte[c] for c in token)
        special = {t["content"]: t["id"] for t in added}
        vocabulary = {as_bytes(t): n for t, n in model["vocab"].items() if t not in special}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        automaton = MergeAutomaton(vocabulary, [(as_bytes(u), as_bytes(v)) for u, v in merges])
        self._labels = automaton.labels + [b""] * (max(special.values(), default=0) + 1 - len(automaton.labels))
        for text, number in special.items():
            self._labels[number] = text.encode()
        self._special = {text: array("I", [number]).tobytes() for text, number in special.items()}
        longest_first = sorted(special, key=len, reverse=True)
        self._at_special = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if special else None
        self._cut_others = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        self._known = _KnownWords(automaton)

    def _pieces(self, text: str) -> list[str]:
        if _OTHER_CHARACTER.search(text):  # the tokenizer knows what is a letter in its version of Unicode
            return [text[a:b] for _, (a, b) in self._cut_others(text)]
        return _PIECES.findall(text)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; special tokens written in the text count as such."""
        if len(self._known) > MOST_WORDS:
            self._known.clear()
        parts = self._at_special.split(text) if self._at_special else [text]
        ids = [b"".join(map(self._known.__getitem__, self._pieces(part))) for part in parts[::2]]
        for i, token in enumerate(parts[1::2]):
            ids[i] += self._special[token]
        return b"".join(ids)

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included; broken characters become U+FFFD."""
        return b"".join(map(self._labels.__getitem__, array("I", ids))).decode("utf-8", "replace")


_codecs: dict[str, Codec] = {}


def codec(definition: str) -> Codec:
    """The codec of this definition, kept for the later tasks of the same Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(definition)
    return _codecs[key]


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ids of every text: (doc_id, ids), little-endian unsigned 32-bit integers.

    A null text is an empty one and has no ids.  Repeated rows and rows without an id are
    encoded like any others, and an empty table gives an empty result."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(definition).encode
        for batch in batches:
            ids = pa.array([encode(t or "") for t in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, task, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ids' text added; null ids give an empty text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(definition).decode
        for batch in batches:
            text = pa.array([decode(i or b"") for i in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], ["doc_id", "ids", "text"])

    return map_batches(encoded.select("doc_id", "ids"), task, "doc_id long, ids binary, text string")
