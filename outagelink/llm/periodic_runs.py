"""Stretches of text that repeat themselves: the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart are
equal) that is at least ``LEAST_REPEATS`` periods long and can't be made longer.
Generated pages, logs and scraped menus are full of them.

Runs are found with a suffix automaton of the text's words.  Its suffix links form
a tree in which the path from a prefix to the root holds all endings of that
prefix.  Words are taken in order, and each one accesses its path in a link-cut
tree, which colours the path with the word's place.  The colours found on the way
tell where each ending occurred last: an ending of n words that was last seen q
words ago, q <= n, is a square, and together with the words before and after it a
run.  Every run is reported once, at its last word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import map_batches

LEAST_REPEATS = 4
LEAST_WORDS = 6

Run = tuple[int, int, int]  # first word, number of words, period


def _suffix_tree(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's longest lengths and suffix links, and the state of every prefix.

    State 1 is the empty text; link 0 stands for none."""
    length, link, moves, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for n, word in enumerate(words, 1):
        state = len(length)
        length.append(n), link.append(1), moves.append({})
        at = last
        while at and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at:
            to = moves[at][word]
            if length[to] == length[at] + 1:
                link[state] = to
            else:
                copy = len(length)
                length.append(length[at] + 1), link.append(link[to]), moves.append(moves[to].copy())
                while at and moves[at].get(word) == to:
                    moves[at][word] = copy
                    at = link[at]
                link[to] = link[state] = copy
        last = state
        prefixes.append(state)
    return length, link, prefixes


class LastSeen:
    """A link-cut tree whose preferred paths have one colour each: the place of their last access."""

    def __init__(self, parents: list[int]):
        self._up = parents  # the parent in the splay tree, or of the whole path
        self._left, self._right = [0] * len(parents), [0] * len(parents)
        self._colour = [-1] * len(parents)  # valid at the root of each splay tree

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of the splay tree of its path."""
        up, left, right = self._up, self._left, self._right
        while True:
            y = up[x]
            if left[y] != x and right[y] != x or not y:
                return
            z = up[y]
            top = not z or left[z] != y and right[z] != y
            if top:
                self._colour[x] = self._colour[y]
                order = (x,)
            else:
                order = (y, x) if (left[z] == y) == (left[y] == x) else (x, x)
            for node in order:
                over = up[node]
                above = up[over]
                if above:
                    if left[above] == over:
                        left[above] = node
                    elif right[above] == over:
                        right[above] = node
                if left[over] == node:
                    inner = left[over] = right[node]
                    right[node] = over
                else:
                    inner = right[over] = left[node]
                    left[node] = over
                if inner:
                    up[inner] = over
                up[over], up[node] = node, above
            if not top:
                # z was the root if x has no splay parent now
                above = up[x]
                if not above or left[above] != x and right[above] != x:
                    self._colour[x] = self._colour[z]
                    return

    def access(self, node: int, place: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``node`` to the root with ``place``; yields (lowest node, old colour) of each part."""
        colour, up, right = self._colour, self._up, self._right
        x, below = node, 0
        while x:
            self._splay(x)
            old = colour[x]
            yield x, old
            if right[x]:
                colour[right[x]] = old
            right[x] = below
            x, below = up[x], x
        colour[below] = place
        self._splay(node)


def _runs_within(words: list[int], repeats: int, least: int) -> list[Run]:
    length, link, prefixes = _suffix_tree(words)
    seen, n, out = LastSeen(link), len(words), []
    for place, state in enumerate(prefixes):
        for node, last in seen.access(state, place):
            period, whole = place - last, length[node] + place - last
            if last >= 0 and whole >= repeats * period and whole >= least:
                if place + 1 == n or words[place + 1] != words[place + 1 - period]:
                    out.append((place + 1 - whole, whole, period))
    return out


def _stretches(words: np.ndarray, repeats: int, least: int) -> Iterator[tuple[int, int]]:
    """(start, end) of the stretches that may hold runs; none crosses their borders.

    In a run of ``repeats`` periods, every three neighbouring words come back
    ``repeats`` - 1 times or more (with a period of one word, if there are enough words)."""
    often = repeats - 1 if least > repeats else repeats - 2
    size = max(least, repeats)
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < size:
            continue
        part = words[start:end].astype(np.uint64)
        # equal hashes of different words only let more through
        triples = (part[:-2] * np.uint64(0x9E3779B97F4A7C15) + part[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + part[2:]
        _, which, counts = np.unique(triples, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[which] < often)
        if not len(rare):
            yield start, end
            continue
        # triples between two rare ones, and the two words after the last of them
        begins, ends = np.append(0, rare + 1), np.append(rare, len(triples))
        long = ends - begins + 2 >= size
        todo += [(start + int(b), start + int(e) + 2) for b, e in zip(begins[long], ends[long])]


def find_runs(words: list, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS) -> list[Run]:
    """All runs of at least ``repeats`` (2 or more) periods and ``least`` words, by start, then period."""
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    out = []
    for start, end in _stretches(ids, repeats, least):
        out += [(start + s, n, p) for s, n, p in _runs_within(ids[start:end].tolist(), repeats, least)]
    return sorted(out, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[Run]) -> list:
    """The words without those that a run repeats: of each run, its first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, n, period in runs:
        change[start + period] += 1
        change[start + n] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def _task(repeats: int, least: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = [], []
            for text in batch.column(1).to_pylist():
                words = (text or b"").split()
                found = find_runs(words, repeats, least) if len(words) >= max(repeats, least) else []
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(b" ".join(collapse(words, found)))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            columns = [batch.column(0), pa.array(runs, kind), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    return task


def periodic_runs(docs: DataFrame, repeats: int = LEAST_REPEATS, least: int = LEAST_WORDS,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The runs of every text and the text without repetitions: (doc_id, runs, collapsed).

    Words stand between spaces, tabs, line feeds, vertical tabs, form feeds and carriage
    returns and compare exactly.  ``runs`` lists (start, length, period) in words, by start,
    then period.  ``collapsed`` keeps the first period of each run and joins the words by
    single spaces.  A null text is an empty one and has no runs; repeated rows and rows
    without an id are treated like any others, and an empty table gives an empty result."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    return map_batches(rows, _task(repeats, least), schema).withColumn("collapsed", F.col("collapsed").cast("string"))


def strongest_run(runs: Column) -> Column:
    """The run with most repeats; ties go to the earliest, then to the shortest period."""
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def repetition_report(docs: DataFrame) -> DataFrame:
    """How far each document repeats itself: its number of runs, the strongest one (null without
    any; exponent_milli: thousandths of its length in periods), and digests of all runs and of
    the text without repetitions."""
    found = periodic_runs(docs).withColumn("best", strongest_run(F.col("runs")))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
