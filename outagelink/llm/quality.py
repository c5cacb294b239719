"""Text quality by co-training two classifiers that see different things.

One sees only the text: shares of kinds of characters, word lengths, repetition.
The other sees only metadata: language, source and length.  Both start from the
labelled rows.  In each round, every document about which one view is sure
becomes a training example for the other view.  At the end a small model,
fitted on the labelled rows, weighs the two and gives a calibrated score.

Each fit is a few Newton steps whose sums Spark gathers over all documents, so
what reaches the driver has the size of the models, not of the corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed, map_batches
from .words import text_bytes, word_hashes

EXAMPLES = 20_000
ROUNDS = 2
STEPS = 3
SURE = 0.95
RIDGE = 1.0
ROWS_A_TASK = 100_000

_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_TEXT = len(_MARKS) + 10
_BUCKETS = 48
_META = _BUCKETS + 8 + 12


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of numbers of similar range for each text; zeros but for the constant for an empty one."""
    data, starts = text_bytes(texts)
    out = np.zeros((len(starts) - 1, _TEXT), np.float32)
    out[:, -1] = 1
    for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        if b > a:
            n = np.bincount(data[a:b], minlength=256) / (b - a)
            kinds = [n[48:58].sum(), n[65:91].sum(), n[97:123].sum(), n[128:].sum(), n[32], n[10]]
            out[i, : len(_MARKS) + 6] = np.sqrt([*n[_MARKS], *kinds])
    for first, words, ends in word_hashes(texts):
        for k in range(len(ends) - 1):
            own = words[ends[k] : ends[k + 1]]
            if len(own):
                size = starts[first + k + 1] - starts[first + k]
                out[first + k, -4:-1] = len(np.unique(own)) / len(own), min(size / len(own) / 10, 3), np.log1p(len(own)) / 10
    return out


def metadata_features(lang: list, source: list, n_chars: list) -> np.ndarray:
    """One place each for the language, the source and the order of magnitude of the length."""
    out = np.zeros((len(lang), _META), np.float32)
    out[:, -1] = 1
    rows = np.arange(len(lang))
    out[rows, [zlib.crc32(str(s).encode()) % _BUCKETS for s in source]] = 1
    out[rows, [_BUCKETS + zlib.crc32(str(s).encode()) % 8 for s in lang]] = 1
    out[rows, [_BUCKETS + 8 + min(10, int(np.log2(1 + max(n or 0, 0)) // 2)) for n in n_chars]] = 1
    return out


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, width)


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def _sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """What a Newton step needs of some rows: second derivatives, slope and number of rows."""
    x = x.astype(float)
    p = _probability(x, w)
    return np.concatenate([((x * (p * (1 - p))[:, None]).T @ x).ravel(), x.T @ (y - p), [len(x)]])


def _step(w: np.ndarray, sums: np.ndarray) -> np.ndarray:
    d = len(w)
    return w + np.linalg.solve(sums[: d * d].reshape(d, d) + RIDGE * np.eye(d), sums[d * d : -1] - RIDGE * w)


def fit_rows(x: np.ndarray, y: np.ndarray, steps: int = 8) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        w = _step(w, _sums(x, y, w))
    return w


def _features(batches):
    for batch in batches:
        lang, source, n_chars = (batch.column(i).to_pylist() for i in (2, 3, 4))
        both = text_features(batch.column(1)), metadata_features(lang, source, n_chars)
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([r.tobytes() for r in x], pa.binary()) for x in both]], ["doc_id", "text", "meta"])


def _lessons(teachers: list[np.ndarray], pupils: list[np.ndarray]):
    """Sums for each view over the documents about which the other view is sure."""

    def task(batches):
        totals = [np.zeros(len(w) ** 2 + len(w) + 1) for w in pupils]
        for batch in batches:
            views = _matrix(batch.column(1), _TEXT), _matrix(batch.column(2), _META)
            for pupil in (0, 1):
                p = _probability(views[1 - pupil], teachers[1 - pupil])
                sure = (p >= SURE) | (p <= 1 - SURE)
                totals[pupil] += _sums(views[pupil][sure], (p[sure] >= SURE).astype(float), pupils[pupil])
        flat = np.concatenate(totals)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "value"])

    return task


def score_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", examples: int = EXAMPLES) -> DataFrame:
    """(doc_id, text_score, metadata_score, score, keep) for each row of ``docs``.

    Scores are probabilities of label 1; ``keep`` is a score of one half or more.  About
    ``examples`` labelled rows are learnt from, chosen by a hash of their ids.  Nulls in any
    column count as a value of their own, a null text as an empty one."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"), F.col("source").cast("string"),
                       F.col("n_chars").cast("long"))
    table = checkpointed(map_batches(rows, _features, "doc_id long, text binary, meta binary"))
    table = table.coalesce(table.count() // ROWS_A_TASK + 1) if not table.isEmpty() else table
    known = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col(label_col).cast("int").alias("_label")).where(
        "_id IS NOT NULL AND _label IN (0, 1)").groupBy("_id").agg(F.max("_label").alias("_label"))
    share = min(1.0, examples / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    told = table.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "meta", "_label").toArrow()
    y = np.array(told.column(2).to_pylist(), float)
    views = [_matrix(told.column(0), _TEXT), _matrix(told.column(1), _META)]
    models = [fit_rows(x, y) for x in views]
    for _ in range(ROUNDS):
        teachers = list(models)
        for _ in range(STEPS):
            sums = map_batches(table, _lessons(teachers, models), "place long, value double").groupBy("place").agg(F.sum("value")).toArrow()
            flat = np.zeros(sum(len(w) ** 2 + len(w) + 1 for w in models))
            flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
            new = np.split(flat, [len(models[0]) ** 2 + len(models[0]) + 1])
            # What the other view teaches weighs as much as the labels, however many documents it is sure of.
            models = [_step(w, _sums(x, y, w) + s * min(1.0, len(y) / max(s[-1], 1))) for w, x, s in zip(models, views, new)]

    def odds(text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        return np.stack([np.clip(text @ models[0], -8, 8), np.clip(meta @ models[1], -8, 8), np.ones(len(text))], axis=1)

    weights = fit_rows(odds(*views), y)

    def score(batches):
        for batch in batches:
            both = odds(_matrix(batch.column(1), _TEXT), _matrix(batch.column(2), _META))
            p = _probability(both, weights)
            one, two = (1 / (1 + np.exp(-both[:, i])) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(one), pa.array(two), pa.array(p), pa.array(p >= 0.5)],
                                             ["doc_id", "text_score", "metadata_score", "score", "keep"])

    return map_batches(table, score, "doc_id long, text_score double, metadata_score double, score double, keep boolean")
