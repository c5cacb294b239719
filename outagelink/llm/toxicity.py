"""Toxicity of texts by their nearest labelled examples.

Texts are TF-IDF vectors over words and beginnings of words, kept where their
document frequency depends on the label.  The nearest examples by cosine are
found exactly with a block-max inverted index: examples lie in blocks, each term
knows its largest weight in every block, and a block is read only if the sum of
these could still beat the neighbours found so far.  Neighbours vote with their
similarity; a curve fitted to the examples' own votes, each without itself,
turns the vote into a probability.  The nearest examples are the evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed, map_batches

EXAMPLES = 6000
LEAST_CHI2 = 25.0
BEGINNINGS = (3, 4, 5, 6, 7)
NEIGHBOURS = 12
BLOCK = 64

_WORD = re.compile(r"\w+")


def parts(word: str) -> list[str]:
    """The terms of a word: itself, and its beginnings marked with a hyphen."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def count_terms(text: str | None) -> Counter:
    out: Counter = Counter()
    for word, n in Counter(_WORD.findall((text or "").lower())).items():
        for part in parts(word):
            out[part] += n
    return out


class NearestExamples:
    """Fitted on labelled texts; ``score`` gives a text's probability and its nearest examples."""

    def __init__(self, examples: Iterable[tuple[int, dict[str, int], int]], with_term: dict[str, int]):
        """``examples`` are (id, occurrences of each telling term, label); ``with_term`` has
        the telling terms, most telling first, and how many examples hold each."""
        rows = list(examples)
        self.ids, self.labels = [r[0] for r in rows], [r[2] for r in rows]
        n = len(rows)
        self.share = (sum(self.labels) + 0.5) / (n + 1)
        self.terms = {t: k for k, t in enumerate(with_term)}
        self.idf = np.array([math.log((n + 1) / (df + 1)) + 1 for df in with_term.values()])
        self._known: dict[str, tuple[int, ...]] = {}
        self._index([self._vector(counts) for _, counts, _ in rows])
        self._fit_curve()

    def _vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        at = np.fromiter((self.terms[t] for t in counts), np.int64, len(counts))
        weight = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[at]
        return at, weight / (math.sqrt(weight @ weight) or 1.0)

    def _index(self, vectors: list) -> None:
        """Postings by block and term, with each block's largest weights.  Alike examples
        share a block, as the order is that of their strongest terms."""
        told = [k for k, (at, _) in enumerate(vectors) if len(at)]
        order = sorted(told, key=lambda k: (int(vectors[k][0][vectors[k][1].argmax()]), k))
        self.examples = np.array(order, np.int64)
        blocks, t = -(-len(order) // BLOCK), len(self.terms)
        self.largest = np.zeros((t, blocks))
        place, slot, weight = [], [], []
        for k, example in enumerate(order):
            at, w = vectors[example]
            np.maximum.at(self.largest, (at, k // BLOCK), w)
            place.append((k // BLOCK) * t + at), slot.append(np.full(len(at), k % BLOCK)), weight.append(w)
        place, slot, weight = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (place, slot, weight))
        by_term = np.argsort(place, kind="stable")
        self.slot, self.weight = slot[by_term].astype(np.int64), weight[by_term].astype(float)
        self.begin = np.searchsorted(place[by_term], np.arange(blocks * t + 1))
        self.vectors = vectors

    def nearest(self, at: np.ndarray, weight: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """(examples, cosines) of the NEIGHBOURS nearest examples with a term in common, leaving out example ``but``."""
        if not len(at) or not len(self.examples):
            return np.zeros(0, np.int64), np.zeros(0)
        bound = weight @ self.largest[at]
        found, cosine = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= (cosine[-1] if len(cosine) == NEIGHBOURS else 0):
                break
            begin, end = self.begin[block * len(self.terms) + at], self.begin[block * len(self.terms) + at + 1]
            n = end - begin
            post = np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
            alike = np.bincount(self.slot[post], self.weight[post] * np.repeat(weight, n), BLOCK)
            own = np.flatnonzero(alike > 0)
            own = own[self.examples[block * BLOCK + own] != but]
            found, cosine = np.append(found, self.examples[block * BLOCK + own]), np.append(cosine, alike[own])
            best = np.lexsort((found, -cosine))[:NEIGHBOURS]
            found, cosine = found[best], cosine[best]
        return found, cosine

    def _vote(self, found: np.ndarray, cosine: np.ndarray) -> float:
        """Log odds of the neighbours' votes; one vote of weight 1 stands for the share of toxic examples."""
        for_toxic = float(cosine @ self._toxic[found]) + self.share
        return math.log(for_toxic / (float(cosine.sum()) + 1 - for_toxic))

    def _fit_curve(self) -> None:
        self._toxic = np.array(self.labels, float)
        votes = np.array([self._vote(*self.nearest(*v, but=k)) for k, v in enumerate(self.vectors)])
        del self.vectors
        self.curve = np.array([0.0, 1.0])
        x = np.stack([np.ones(len(votes)), votes], axis=1)
        for _ in range(30 if len(set(self.labels)) == 2 else 0):
            p = 1 / (1 + np.exp(-x @ self.curve))
            slope = x.T @ (self._toxic - p) - 0.1 * (self.curve - [0, 1])
            self.curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)

    def score(self, text: str | None) -> tuple[float, list[int]]:
        counts: Counter = Counter()
        for word, n in Counter(_WORD.findall((text or "").lower())).items():
            own = self._known.get(word)
            if own is None:
                if len(self._known) > 500_000:
                    self._known.clear()
                own = self._known[word] = tuple(t for t in parts(word) if t in self.terms)
            for t in own:
                counts[t] += n
        found, cosine = self.nearest(*self._vector(counts))
        odds = self.curve @ [1.0, self._vote(found, cosine)]
        return 1 / (1 + math.exp(-odds)), [self.ids[k] for k in found[:3]]


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term, the examples and toxic examples that hold it; under the term null, all of them."""
    for batch in batches:
        held, toxic = Counter(), Counter()
        for text, label in zip(batch.column(1), batch.column(2).to_pylist()):
            own = [None, *count_terms(text.as_py())]
            held.update(own)
            if label:
                toxic.update(own)
        columns = [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64()), pa.array([toxic[t] for t in held], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["term", "held", "toxic"])


def _count_telling(terms: frozenset[str]):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [sorted((t, c) for t, c in count_terms(text.as_py()).items() if t in terms) for text in batch.column(1)]
            columns = [batch.column(0), batch.column(2), *[pa.array([[x[k] for x in own] for own in counts], pa.list_(kind)) for k, kind in ((0, pa.string()), (1, pa.int64()))]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "terms", "counts"])

    return task


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", examples: int = EXAMPLES) -> NearestExamples:
    """Learn from about ``examples`` rows of ``labels`` (doc_id, label), chosen by a hash of their ids.

    All rows serve if there are no more than that.  Rows without a label or text are left out.
    Terms are counted in tasks.  The driver gets those whose frequency depends on the label
    (chi-squared of ``LEAST_CHI2`` or more) and how often each example holds them, but no texts."""
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label")).where(
        "_id IS NOT NULL AND _label IN (0, 1)").groupBy("_id").agg(F.max("_label").alias("_label"))
    share = min(1.0, examples / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = checkpointed(ids.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "_label"))

    counted = map_batches(rows, _count_documents, "term string, held long, toxic long").groupBy("term").agg(
        F.sum("held").cast("double").alias("held"), F.sum("toxic").cast("double").alias("toxic"))
    n, toxic = (counted.where("term IS NULL").select("held", "toxic").first() or (0.0, 0.0))
    spread = F.col("held") * (n - F.col("held")) * toxic * (n - toxic)
    chi2 = F.when(spread > 0, n * (F.col("toxic") * n - F.col("held") * toxic) ** 2 / spread)
    told = counted.where("term IS NOT NULL AND held >= 3").withColumn("chi2", chi2).where(F.col("chi2") >= LEAST_CHI2).collect()
    with_term = {r["term"]: int(r["held"]) for r in sorted(told, key=lambda r: (-r["chi2"], r["term"]))}

    found = map_batches(rows, _count_telling(frozenset(with_term)), "doc_id long, label int, terms array<string>, counts array<long>").collect()
    return NearestExamples(((r[0], dict(zip(r[2], r[3])), r[1]) for r in sorted(found)), with_term)


def score_toxicity(docs: DataFrame, model: NearestExamples, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score, evidence) for each row: the probability of label 1 and the ids of up to three nearest examples.

    A text without any telling term, null and empty ones included, has the score of such examples and no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches):
        for batch in batches:
            scores, evidence = zip(*map(shared.value.score, batch.column(1).to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, task, "doc_id long, score double, evidence array<long>")


def drop_toxic(docs: DataFrame, model: NearestExamples, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose probability of label 1 is ``least`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col)).to_pylist()
            yield batch.filter(pa.array([shared.value.score(t)[0] < least for t in texts], pa.bool_()))

    return map_batches(docs, task, docs.schema)
