"""Token ids of whole texts with the ``tokenizers`` library, each distinct word encoded once.

Byte-level and word-end tokenizers first cut a text into pieces that never reach
across white space.  A text's ids are therefore the ids of its words (with the
space before them, where the tokenizer keeps it) put together, and as most
words return again and again, a table of words already seen saves nearly all
of the work.  Arrow numbers the words of many texts at once and puts their ids
together, so only distinct words are handled one by one.  Tokenizers of another
kind encode every text whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of UTF-8.  Those from 0xE1 to 0xE3 and 0xC2 may begin white space beyond ASCII, so no text is cut beside them.
_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_MARK_OR_LETTER = (_BYTES > 32) & (_BYTES < 127)
_BEGINS_WORD = _MARK_OR_LETTER | (_BYTES > 0xC2) & ~np.isin(_BYTES, [0xE1, 0xE2, 0xE3])

# Marks after letters are a piece of their own, so the word before them need not be learnt twice.
_LETTERS = "[a-zA-ZÀ-ÖØ-öø-ÿ]+"
_MARKS = r"[!-&(-/:-@\[-`{-~]"
_MARKED = re.compile(f"( ?{_LETTERS})({_MARKS}+)")
_MOST_WORDS = 250_000
_LONGEST_WORD = 100
_BYTES_AT_ONCE = 4 << 20
_WORDS_AT_ONCE = 100


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The definition of tokenizer file ``name``, from ``folder`` or else TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _keeps_space(definition: str) -> bool | None:
    """Whether words keep the space before them; None if the ids of a text's words need not add up to the text's."""
    parts = json.loads(definition)
    before, shape = parts.get("pre_tokenizer") or {}, parts.get("normalizer") or {}
    steps = before.get("pretokenizers", [before])
    if any(t.get("lstrip") or t.get("rstrip") for t in parts.get("added_tokens", [])) or parts["model"]["type"] != "BPE":
        return None
    if not shape and steps[0].get("type") == "ByteLevel" and steps[0].get("use_regex") and not steps[0].get("add_prefix_space"):
        return True
    safe = {"NFC", "Replace", "Lowercase"} >= {s.get("type") for s in shape.get("normalizers", [shape])}
    if safe and steps[0].get("type") == "Split" and steps[0].get("invert") and steps[0].get("behavior") == "Removed":
        return False if "\\s" in json.dumps(steps[0]["pattern"]) else None
    return None


def _word_starts(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Marks the bytes at which the texts, which begin ``at`` these places, may be cut.

    White space belongs together but for its last character before a word, which begins the
    word if it is a space and else stands alone."""
    space, begins = _SPACE[data], _BEGINS_WORD[data]
    start = np.zeros(len(data), bool)
    start[:-1] = space[:-1] & begins[1:]
    start[at[1:][at[1:] > 0] - 1] = False  # the next word is another text's
    start[1:] |= space[1:] & _MARK_OR_LETTER[data[:-1]]
    start[1:] |= space[:-1] & (data[:-1] != 32) & begins[1:]
    start[at[:-1][at[:-1] < len(data)]] = True
    return start


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids; special tokens count only where a text holds them."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        special = [t["content"] for t in parts.get("added_tokens", [])]
        self._special = "|".join(map(re.escape, special))
        self._spaced = _keeps_space(definition)
        self._joint, self._plain, self._edges = None, None, np.zeros(0, bool)
        if self._spaced is not None and not any(re.search(r"\s", t) for t in special):
            self._find_edges(parts["model"].get("end_of_word_suffix"))
        self._seen: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _find_edges(self, suffix: str | None) -> None:
        """Which ids part words, or end one of letters, so that words encoded as one text can be told apart."""
        vocab = self._encode.get_vocab()
        if self._spaced:
            self._joint, self._plain, edge = "\n", re.compile(r" ?[!-~À-ÖØ-öø-ÿ]+"), lambda token: token == "Ċ"
        elif suffix:
            self._joint, self._plain, edge = " ", re.compile(_LETTERS), lambda token: token.endswith(suffix)
        else:
            return
        self._edges = np.zeros(max(vocab.values()) + 1, bool)
        self._edges[[i for token, i in vocab.items() if edge(token)]] = True

    def _ids_of_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids.  Most are encoded many at a time, as a call for each takes longer than its merges."""
        plain = list(filter(self._plain.fullmatch, words)) if self._plain else []
        some = [plain[i : i + _WORDS_AT_ONCE] for i in range(0, len(plain), _WORDS_AT_ONCE)]
        alone = list(set(words).difference(plain)) if plain else words
        for part, ids in zip(some, self._ids([self._joint.join(p) for p in some])):
            at = np.flatnonzero(self._edges[np.frombuffer(ids, "<u4")]) * 4
            # A line break stands between two words, the end of a word within it.
            ends = [*at.tolist(), len(ids)] if self._spaced else (at + 4).tolist()
            if len(ends) != len(part):
                alone += part
                continue
            starts = [0, *((at + 4).tolist() if self._spaced else ends[:-1])]
            yield from zip(part, map(ids.__getitem__, map(slice, starts, ends)))
        yield from zip(alone, self._ids(alone))

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._encode.encode_batch_fast(texts, add_special_tokens=False)]

    def _look_up(self, words: list[str]) -> list[bytes]:
        """The ids of ``words``, new ones put into the table; words unused for long leave it."""
        if len(self._seen) > _MOST_WORDS:
            self._seen, self._older = {}, self._seen
        seen, older = self._seen, self._older
        new = {w for w in words if w not in seen}
        marked = {w: m.groups() for w in new if (m := _MARKED.fullmatch(w))}
        new = new.difference(marked).union(*zip(*marked.values())).difference(seen)
        known = new.intersection(older)
        seen.update((w, older[w]) for w in known)
        seen.update(self._ids_of_words(list(new.difference(known))))
        ids = [seen[w] if w in seen else b"".join(map(seen.get, marked[w])) for w in words]
        for w in new:
            if len(w) > _LONGEST_WORD:
                del seen[w]
        return ids

    def encode(self, texts: Iterable[str | None] | pa.Array) -> Iterator[bytes]:
        """The ids of each text in turn; a missing text is an empty one."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        portions = np.flatnonzero(np.diff((at[:-1] - at[0]) // _BYTES_AT_ONCE)) + 1
        for i, k in pairwise([0, *portions.tolist(), len(texts)]):
            if self._spaced is None or at[i] == at[k]:
                yield from self._ids(texts[i:k].to_pylist())
            else:
                yield from self._joined(texts[i:k], at[i : k + 1])

    def _joined(self, texts: pa.Array, at: np.ndarray) -> Iterator[bytes]:
        """The ids of texts that lie ``at`` these places of their buffer, put together from those of their words."""
        data, at = np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]
        start = _word_starts(data, at)
        if self._special:  # a special token written in a text also parts the white space around it
            for i in np.flatnonzero(pc.match_substring_regex(texts, self._special, ignore_case=True)).tolist():
                start[at[i] + 1 : at[i + 1]] = False
        starts = np.flatnonzero(start)
        places = pa.py_buffer(np.append(starts, len(data)))
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, places, pa.py_buffer(data)]).dictionary_encode()
        distinct = words.dictionary if self._spaced else pc.ascii_trim_whitespace(words.dictionary)
        ids = pa.array(self._look_up(distinct.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, at)]
        whole = memoryview(ids.buffers()[2] or b"")
        for i, k in pairwise(ends.tolist()):
            yield bytes(whole[i:k])


_encoders: dict[str, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """The encoder of this definition, kept for the later tasks of the same Python worker."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition)
    return _encoders[key]
