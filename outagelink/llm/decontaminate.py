"""Benchmark passages in documents, also where their parts stand in another order.

Greedy string tiling: documents and benchmark items are joined on the hashes of
runs of five words.  Matches grow along these seeds, and the longest that does
not touch an earlier one is marked again and again.  The share of an item's
words that end up in such tiles tells whether a document holds it.

Benchmark items are taken in blocks of a bounded number of words, each sent to
all tasks, so documents are never shuffled and any number of items will do.
Items with the same text are compared once, and each gets the result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import same_key
from .storage import checkpointed, map_batches
from .words import shingle_hashes, word_hashes

SEED = 5
COVERAGE = 0.8
BLOCK_BYTES = 16 << 20

_FOUND = "doc_id long, mark string, coverage double, tiles int, longest int"


def tiles(doc_at: np.ndarray, item_at: np.ndarray, size: int = SEED) -> list[tuple[int, int, int]]:
    """(length, place in the document, place in the item) of each tile, given where equal runs of ``size`` words begin."""
    order = np.lexsort((doc_at, doc_at - item_at))
    x, y = doc_at[order], item_at[order]
    new = np.flatnonzero(np.diff(x - y, prepend=np.iinfo(np.int64).min) | (np.diff(x, prepend=-2) != 1))
    runs = zip((np.diff(new, append=len(x)) + size - 1).tolist(), x[new].tolist(), y[new].tolist())
    heap = [(-n, i, j) for n, i, j in runs]
    heapq.heapify(heap)
    in_doc, in_item, out = set(), set(), []
    while heap:
        n, i, j = heapq.heappop(heap)
        free = [k for k in range(-n) if i + k not in in_doc and j + k not in in_item]
        if len(free) == -n:
            out.append((-n, i, j))
            in_doc.update(range(i, i - n)), in_item.update(range(j, j - n))
            continue
        # Part of it was taken: what is left comes again as shorter matches.
        cuts = [0, *[k for k in range(1, len(free)) if free[k] != free[k - 1] + 1], len(free)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= size:
                heapq.heappush(heap, (a - b, i + free[a], j + free[a]))
    return out


def _seeds(items: list) -> tuple[np.ndarray, ...]:
    """Sorted seed hashes with their item and place, and the items' numbers of words."""
    hashes, item, place, lengths = [], [], [], np.zeros(len(items), np.int64)
    for first, words, starts in word_hashes(pa.array([r["text"] for r in items], pa.string())):
        for k in range(len(starts) - 1):
            own = words[starts[k] : starts[k + 1]]
            lengths[first + k] = len(own)
            if len(own) >= SEED:
                hashes.append(shingle_hashes(own, SEED))
                item.append(np.full(len(hashes[-1]), first + k)), place.append(np.arange(len(hashes[-1])))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), lengths
    h = np.concatenate(hashes)
    order = np.argsort(h, kind="stable")
    return h[order], np.concatenate(item)[order], np.concatenate(place)[order], lengths


def _matches(texts: pa.Array, seeds: tuple, least: float) -> list[tuple]:
    """(row, mark of the item's text, coverage, tiles, longest) for each text and item that match."""
    keys, key_item, key_place, lengths, marks = seeds
    out = []
    for first, words, starts in word_hashes(texts):
        if len(words) < SEED:
            continue
        runs = shingle_hashes(words, SEED)
        low, high = np.searchsorted(keys, runs, "left"), np.searchsorted(keys, runs, "right")
        at = np.flatnonzero(high > low)
        doc = np.searchsorted(starts, at, "right") - 1
        inside = at + SEED <= starts[doc + 1]  # a run must not reach into the next document
        at, doc = at[inside], doc[inside]
        for d in np.unique(doc).tolist():
            mine = at[doc == d]
            n = high[mine] - low[mine]
            key = np.repeat(low[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())
            doc_at = np.repeat(mine - starts[d], n)
            for item in np.unique(key_item[key]).tolist():
                own = key_item[key] == item
                places = key_place[key[own]]
                if len(np.unique((np.unique(places)[:, None] + np.arange(SEED)).ravel())) < least * lengths[item]:
                    continue  # even all seeds together cover too little
                found = tiles(doc_at[own], places)
                share = sum(t[0] for t in found) / lengths[item]
                if share >= least:
                    out.append((first + d, marks[item], share, len(found), found[0][0]))
    return out


def _find(shared, least: float):
    def task(batches):
        for batch in batches:
            found = _matches(batch.column(1), shared.value, least)
            row, mark, share, count, longest = zip(*found) if found else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(mark, pa.string()), pa.array(share, pa.float64()),
                 pa.array(count, pa.int32()), pa.array(longest, pa.int32())],
                ["doc_id", "mark", "coverage", "tiles", "longest"])

    return task


def _marked(benchmark: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return benchmark.select(F.col("item_id").cast("long").alias("item_id"), text.alias("text"), F.md5(text).alias("mark")).where("text IS NOT NULL")


def _blocks(benchmark: DataFrame) -> Iterator:
    """The seeds of the benchmark's different texts in blocks of about BLOCK_BYTES of text, each sent to all tasks."""
    items = checkpointed(_marked(benchmark).select("mark", "text").dropDuplicates(["mark"]))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast((*_seeds(held), [r["mark"] for r in held]))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, coverage, tiles, longest) for documents that hold ``coverage`` or more of an item's words.

    ``tiles`` counts the matched runs, ``longest`` the words of the longest.  Letter case and
    white space don't matter.  Null and empty texts match nothing, nor do items of fewer than
    five words, which occur in ordinary text.  Repeated rows give repeated results."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    found = reduce(DataFrame.union, [map_batches(rows, _find(shared, coverage), _FOUND) for shared in _blocks(benchmark)])
    items = _marked(benchmark).select("item_id", F.col("mark").alias("_mark"))
    return found.join(items, same_key((F.col("mark"), F.col("_mark")))).select("doc_id", "item_id", "coverage", "tiles", "longest")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold ``coverage`` or more of the words of a benchmark item."""

    def task(shared):
        def keep(batches):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[m[0] for m in _matches(batch.column(batch.schema.get_field_index(text_col)), shared.value, coverage)]] = False
                yield batch.filter(pa.array(clean))

        return keep

    for shared in _blocks(benchmark):
        docs = map_batches(docs, task(shared), docs.schema)
    return docs
