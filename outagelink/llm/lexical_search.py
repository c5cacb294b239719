"""The best documents for each of many queries, ranked by their common terms.

Every block of documents gets Bloom signatures stored by slices: one bitmap for
each signature bit, with one place for each document.  Where all slices of a term
have a document's bit, the document may hold the term; it surely doesn't otherwise.
Terms that a document repeats are entered again for two and four occurrences.  The
slices of a query's terms, each weighted with the most that the term can add to a
score, sum up to an upper bound for every document of the block.  Documents whose
bound can't reach the best ones so far are left out, and all others are scored
exactly.

Scores are integers.  With N documents that hold terms, L terms in them with repeats,
n terms in a document and df documents with a term, a term that occurs tf times adds

    w * (10**9 * tf // (1000 * tf + 20 * m))
    w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m = 50 + 50 * n * N // L
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import map_batches
from .words import mix

ENTRIES = (1, 2, 4)  # occurrences for which a term is entered in the signatures
BITS_A_TERM = 16
WORDS_AT_ONCE = 2_000_000
QUERY_BYTES_AT_ONCE = 8 << 20

# Terms are runs of digits, ASCII letters and all other characters from U+0080 on.
_TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, with A-Z lower-cased."""
    return (text or b"").translate(_TO_TERMS).split()


def _count(wanted: frozenset[bytes]):
    """Documents with each wanted term; documents and terms in all under the term null."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, docs, length = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(1).to_pylist():
                words = terms(text)
                docs, length = docs + bool(words), length + len(words)
                holding.update(wanted.intersection(words))
        columns = [[None, *holding], [docs, *holding.values()], [length] + [0] * len(holding)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["term", "docs", "length"])

    return task


def _factor(tf, m):
    return 10**9 * tf // (1000 * tf + 20 * m)


class Signatures:
    """The slices of one block of documents, given as counts of their terms."""

    def __init__(self, counts: list[Counter]):
        self.docs = len(counts)
        sizes = [len(c) for c in counts]
        self.bits = 1 << (BITS_A_TERM * max(sizes)).bit_length()
        hashes = np.fromiter(map(hash, chain.from_iterable(counts)), np.int64, sum(sizes)).astype(np.uint64)
        times = np.fromiter(chain.from_iterable(c.values() for c in counts), np.int64, sum(sizes))
        place = np.repeat(np.arange(self.docs), sizes)
        slices = np.zeros((self.bits, self.docs), bool)
        for number, least in enumerate(ENTRIES):
            held = times >= least
            for bit in self._bits_of(hashes[held], number):
                slices[bit, place[held]] = True
        self._slices = np.packbits(slices, axis=1)

    def _bits_of(self, hashes: np.ndarray, entry: int) -> tuple[np.ndarray, np.ndarray]:
        mixed, most = mix(hashes + np.uint64(entry)), np.uint64(self.bits - 1)
        return (mixed & most).astype(np.int64), (mixed >> np.uint64(32) & most).astype(np.int64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """0 or 1 for every entry, term and document; never 0 where the document has the entry."""
        found = []
        for number in range(len(ENTRIES)):
            one, two = self._bits_of(hashes, number)
            found.append(np.unpackbits(self._slices[one] & self._slices[two], axis=1, count=self.docs))
        return np.stack(found)


class Search:
    """Finds the ``best`` documents for each item among those passed to ``add``."""

    def __init__(self, items: list[list[bytes]], weights: dict[bytes, int], docs: int, length: int, best: int):
        self._docs, self._length, self._best = docs, max(length, 1), best
        self._weights = np.array(list(weights.values()), np.int64)
        self._hashes = np.fromiter(map(hash, weights), np.int64, len(weights)).astype(np.uint64)
        number = {term: i for i, term in enumerate(weights)}
        self._items = [[(t, weights[t]) for t in item if t in weights] for item in items]
        self._rows = [np.array([number[t] for t, _ in item], np.int64) for item in self._items]
        self.found: list[list[tuple]] = [[] for _ in items]  # (-score, no id, id), best first

    def _m(self, n: int) -> int:
        return 50 + 50 * n * self._docs // self._length

    def add(self, ids: list, texts: list[list[bytes]]) -> None:
        """Search a number of documents, given by the terms of each."""
        order = sorted((i for i, words in enumerate(texts) if words), key=lambda i: len(texts[i]))
        while order:  # documents of similar length together: the shortest gives the bound
            shortest = len(texts[order[0]])
            end = next((k for k, i in enumerate(order) if len(texts[i]) > 2 * shortest + 20), len(order))
            block, order = order[:end], order[end:]
            self._add_block([ids[i] for i in block], [len(texts[i]) for i in block], [Counter(texts[i]) for i in block])

    def _add_block(self, ids: list, lengths: list[int], counts: list[Counter]) -> None:
        # what a term adds at most with fewer occurrences than each next entry asks for
        least_m = self._m(lengths[0])
        most = [0, *(_factor(following - 1, least_m) for following in ENTRIES[1:]), 10**6]
        steps = np.diff(most).astype(float)[:, None] * self._weights
        held = Signatures(counts).may_hold(self._hashes)
        ms = [self._m(n) for n in lengths]
        for item, (with_weights, rows) in enumerate(zip(self._items, self._rows)):
            if not len(rows):
                continue
            bounds = np.tensordot(steps[:, rows], held[:, rows].astype(float), 2)
            found = self.found[item]
            todo = np.flatnonzero(bounds)
            todo = todo[np.argsort(-bounds[todo], kind="stable")]
            for start in range(0, len(todo), self._best):
                some = todo[start : start + self._best]
                if len(found) == self._best:
                    some = some[bounds[some] >= -found[-1][0]]
                    if not len(some):
                        break
                for i in some.tolist():
                    score, m, count = 0, ms[i], counts[i]
                    for term, weight in with_weights:
                        if tf := count.get(term):
                            score += weight * _factor(tf, m)
                    if score:
                        found.append((-score, ids[i] is None, ids[i] or 0))
                found.sort()
                del found[self._best :]


def _search(item_ids: list, items: list[list[bytes]], weights: dict[bytes, int], docs: int, length: int, best: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, ids, texts, size = Search(items, weights, docs, length, best), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id), texts.append(terms(text.as_py()))
                size += len(texts[-1])
                if size >= WORDS_AT_ONCE:
                    search.add(ids, texts)
                    ids, texts, size = [], [], 0
        search.add(ids, texts)
        rows = [(item, None if no_id else doc, -score) for item, found in zip(item_ids, search.found) for score, no_id, doc in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return task


def _best_of(rows: DataFrame, best: int, *groups: str) -> DataFrame:
    order = Window.partitionBy("item_id", *groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def ranked_documents(docs: DataFrame, queries: DataFrame, best: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``best`` documents for each query: (item_id, rank, doc_id, score), by score, then document id.

    Only documents with a score above 0 are listed.  A null text has no terms.  Queries with
    one id count as a single query with the terms of all.  Repeated documents are ranked one
    by one, and rows without an id come after others of the same score.  If either table is
    empty or without terms, so is the result.  Queries are handled in blocks of
    ``QUERY_BYTES_AT_ONCE``, and each block reads the documents twice."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id_col).cast("long").alias("item_id"), F.col(query_text_col).cast("binary").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // QUERY_BYTES_AT_ONCE + 1
    out = None
    for number in range(blocks):
        items: dict = {}
        for item, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).toLocalIterator():
            items.setdefault(item, {}).update(dict.fromkeys(terms(bytes(text or b""))))
        counted = map_batches(texts, _count(frozenset(chain.from_iterable(items.values()))), "term binary, docs long, length long")
        totals = {r["term"] and bytes(r["term"]): (r["docs"], r["length"])
                  for r in counted.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("length").alias("length")).collect()}
        n, length = totals.pop(None, (0, 0))
        weights = {term: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for term, (df, _) in sorted(totals.items())}
        task = _search(list(items), [list(t) for t in items.values()], weights, n, length, best)
        found = map_batches(texts, task, "item_id long, doc_id long, score long")
        out = found if out is None else out.union(found)
    # first among the results of some tasks each, so that no task sorts those of all
    some = out.withColumn("part", F.floor(F.spark_partition_id() / 256))
    return _best_of(_best_of(some, best, "part"), best).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
