"""Near-duplicate vectors through product quantisation with inverted lists.

Vectors lie in the list of their nearest coarse centroid, and what remains after
taking the centroid away is stored as one code for each group of dimensions.  Where
the table needs more lists than MOST_LISTS, each is split by a second set of
centroids, so lists stay about as long as they are many.  A query visits all lists in which a near vector can be expected, adds up table
entries instead of multiplying vectors, and every pair that comes close to the
threshold is compared exactly.  Lists are dealt out in pieces of bounded size, so
one that holds a third of all vectors is shared by many tasks.

Centroids and codes are fitted on at most about SAMPLE vectors of each length; every
vector is indexed and every vector is a query.  Vectors of different lengths have no
cosine, so each length has lists of its own.  Equal vectors are indexed once and
counted as many.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import lookup_join, same_key
from ..session import ship_package
from .components import connected_components, join_links
from .storage import checkpointed, map_batches

SAMPLE = 20_000
MOST_LISTS = 1024
GROUP = 4
PIECE = 4096
SPREAD = 2.5

_CLASS = "id long, copies long, size int, vector binary"
_PLACED = _CLASS + ", home int, lists array<int>, codes binary"


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def k_means(x: np.ndarray, k: int, rounds: int = 6, seed: int = 0) -> np.ndarray:
    """Centroids of ``x``, begun at different rows; at most as many as there are rows."""
    rng = np.random.default_rng(seed)
    centers = x[rng.permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        near = (x @ centers.T - (centers**2).sum(axis=1) / 2).argmax(axis=1)
        order = np.argsort(near, kind="stable")
        filled, first = np.unique(near[order], return_index=True)
        centers[filled] = np.add.reduceat(x[order], first) / np.diff(first, append=len(x))[:, None]
    return centers


class Quantiser:
    """Centroids of two levels and codebooks for unit vectors of one length.

    List ``i * len(splits) + j`` belongs to the coarse centroid i and, of what remains, to the split j."""

    def __init__(self, sample: np.ndarray, lists: int, most: int, threshold: float):
        d = sample.shape[1]
        self.centers = _unit(k_means(sample, min(lists, most)))
        rest = sample - self.centers[(sample @ self.centers.T).argmax(axis=1)]
        self.splits = k_means(rest, -(-lists // most))
        self.apart = np.linalg.norm(self.splits[:, None] - self.splits, axis=2)
        self.parts = [slice(i, min(i + GROUP, d)) for i in range(0, d, GROUP)]
        rest = sample - self.middle(self.home(sample))
        self.books = [k_means(rest[:, p], 256, seed=i) for i, p in enumerate(self.parts)]
        home, codes = self.place(sample)
        lost = sample - self.middle(home) - np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], axis=1)
        apart = math.sqrt(1 - threshold**2)
        # How far table sums fall short for vectors at the threshold, and how much nearer
        # than a neighbour's centroid a vector's own can be, for centroids a distance of 1 apart.
        self.slack = np.quantile((sample * lost).sum(axis=1), 0.999) + 4 * apart * np.linalg.norm(lost, axis=1).max() / math.sqrt(d)
        self.gap = SPREAD * apart / threshold / math.sqrt(d)

    def middle(self, lists: np.ndarray) -> np.ndarray:
        return self.centers[lists // len(self.splits)] + self.splits[lists % len(self.splits)]

    def _to_splits(self, rest: np.ndarray) -> np.ndarray:
        return rest @ self.splits.T - (self.splits**2).sum(axis=1) / 2

    def home(self, x: np.ndarray) -> np.ndarray:
        coarse = (x @ self.centers.T).argmax(axis=1)
        return coarse * len(self.splits) + self._to_splits(x - self.centers[coarse]).argmax(axis=1)

    def place(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        home = self.home(x)
        rest = x - self.middle(home)
        near = [(rest[:, p] @ b.T - (b**2).sum(axis=1) / 2).argmax(axis=1) for p, b in zip(self.parts, self.books)]
        return home, np.stack(near, axis=1).astype(np.uint8)

    def visits(self, x: np.ndarray) -> list[np.ndarray]:
        """The lists that each vector searches, its own among them."""
        out = []
        for i in range(0, len(x), 256):
            part = x[i : i + 256]
            near = part @ self.centers.T
            row, coarse = np.nonzero(near >= near.max(axis=1, keepdims=True) - self.gap * math.sqrt(2))
            near = self._to_splits(part[row] - self.centers[coarse])
            best = near.argmax(axis=1)
            pair, split = np.nonzero(near >= near.max(axis=1, keepdims=True) - self.gap * self.apart[best])
            lists = coarse[pair] * len(self.splits) + split
            out += np.split(lists, np.searchsorted(row[pair], np.arange(1, len(part))))
        return out

    def close(self, queries: np.ndarray, place: int, codes: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, member) of list ``place`` whose estimated cosine may reach the threshold."""
        total = np.repeat((queries @ self.middle(np.array([place]))[0])[:, None], len(codes), axis=1)
        for i, (p, book) in enumerate(zip(self.parts, self.books)):
            total += (queries[:, p] @ book.T)[:, codes[:, i]]
        return np.nonzero(total >= threshold - self.slack)


def _read(kind: str):
    def task(batches):
        for batch in batches:
            out = []
            for v in batch.column(1).to_pylist():
                x = np.array(v, kind) if v and None not in v else None
                out.append(x.tobytes() if x is not None and np.isfinite(x).all() and x.any() else None)
            marks = [None if v is None else xxhash.xxh3_128_digest(v) for v in out]
            sizes = [None if v is None else len(v) // np.dtype(kind).itemsize for v in out]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks, pa.binary()), pa.array(sizes, pa.int32()), pa.array(out, pa.binary())], ["id", "mark", "size", "vector"])

    return task


def _vectors(column, kind: str, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, size).astype(np.float64)


def _fit(kind: str, most: int, threshold: float):
    """A quantiser for the sampled vectors (size, n, mark, vector) of one length, of which there are n in all."""

    def task(table: pa.Table) -> pa.Table:
        size, n = table.column("size")[0].as_py(), table.column("n")[0].as_py()
        x = _unit(_vectors(table.sort_by("mark").column("vector"), kind, size)).astype(np.float32)
        return pa.table({"size": pa.array([size], pa.int32()), "fitted": [pickle.dumps(Quantiser(x, max(1, round(math.sqrt(n))), most, threshold))]})

    return task


def _place(shared, kind: str):
    def task(batches):
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                x = _unit(_vectors(rows.column(3), kind, size)).astype(np.float32)
                home, codes = shared.value[size].place(x)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(home.astype(np.int32)),
                     pa.array([v.astype(np.int32) for v in shared.value[size].visits(x)], pa.list_(pa.int32())), pa.array([c.tobytes() for c in codes], pa.binary())],
                    [c.split()[0] for c in _PLACED.split(", ")])

    return task


def _compare(shared, kind: str, threshold: float):
    """Links within one piece of a list: a count for each vector, and the links that hold groups together."""

    def task(table: pa.Table) -> pa.Table:
        member = table.column("member").to_numpy(zero_copy_only=False)
        place, size = table.column("list")[0].as_py(), table.column("size")[0].as_py()
        quantiser = shared.value[size]
        split = [table.filter(pa.array(m)).combine_chunks() for m in (~member, member)]
        (ids, copies, x, home), (own_ids, own_copies, own_x, _) = [
            (t.column("id").to_numpy(), t.column("copies").to_numpy(), _unit(_vectors(t.column("vector"), kind, size)), t.column("home").to_numpy())
            for t in split]
        codes = np.frombuffer(b"".join(split[1].column("codes").to_pylist()), np.uint8).reshape(len(own_ids), len(quantiser.parts))
        visited = split[1].column("lists").to_pylist()
        count, own_count, a, b = np.zeros(len(ids), np.int64), np.zeros(len(own_ids), np.int64), [], []
        for i in range(0, len(ids) if len(own_ids) else 0, 256):
            q, m = quantiser.close(x[i : i + 256].astype(np.float32), place, codes, threshold)
            good = (np.einsum("ij,ij->i", x[i + q], own_x[m]) >= threshold) & (ids[i + q] != own_ids[m])
            q, m = i + q[good], m[good]
            np.add.at(count, q, own_copies[m])
            for k in np.flatnonzero(home[q] != place).tolist():
                if home[q[k]] not in visited[m[k]]:  # the member doesn't search the query's own list
                    own_count[m[k]] += copies[q[k]]
            left, right = join_links(ids[q], own_ids[m])
            a.append(left), b.append(right)
        left, right = join_links(np.concatenate(a), np.concatenate(b)) if a else (ids[:0], ids[:0])
        nothing = np.zeros(len(left), np.int64)
        told = np.concatenate([ids, own_ids]), np.concatenate([count, own_count])
        some = told[1] > 0
        return pa.table({"id": np.concatenate([told[0][some], left]), "links": np.concatenate([told[1][some], nothing]),
                         "other": pa.array(np.concatenate([np.zeros(some.sum(), np.int64), right]), mask=np.arange(some.sum() + len(left)) < some.sum())})

    return task


def near_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more and group what is linked.

    Returns a row for each row of ``vectors``: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable, itself included) and ``kept``
    (whether that is the row's own id).  Vectors that are null, empty or zero, or hold a
    null or a value that isn't finite, are linked with nothing.  Vectors of different
    lengths are never linked with each other."""
    kind = "<f8" if "double" in vectors.schema[vector_col].dataType.simpleString() else "<f4"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    spark = vectors.sparkSession
    ship_package(spark)
    table = checkpointed(map_batches(rows, _read(kind), "id long, mark binary, size int, vector binary"))
    classes = checkpointed(table.where("mark IS NOT NULL AND id IS NOT NULL").groupBy("mark").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("vector").alias("vector")))
    sizes = classes.groupBy(F.col("size").alias("_size")).agg(F.count("*").alias("n"))
    drawn = F.pmod(F.xxhash64("mark"), F.lit(1 << 20)) < SAMPLE / F.col("n") * (1 << 20)
    sample = classes.join(sizes, same_key((F.col("size"), F.col("_size")))).where(drawn).select("size", "n", "mark", "vector")
    fitted = sample.groupBy("size").applyInArrow(_fit(kind, MOST_LISTS, threshold), "size int, fitted binary").collect()
    names = classes.select(F.col("mark").alias("_mark"), F.col("id").alias("class"), "copies")
    if not fitted:
        names = names.withColumns({"links": F.lit(0), "component": F.col("class")})
    else:
        shared = spark.sparkContext.broadcast({r["size"]: pickle.loads(r["fitted"]) for r in fitted})
        placed = checkpointed(map_batches(classes.select("id", "copies", "size", "vector"), _place(shared, kind), _PLACED))
        indexed, asking = placed.withColumn("list", F.col("home")), placed.withColumn("list", F.explode("lists"))
        pieces = F.ceil(F.count("*") / PIECE).cast("int")
        # One row for each list that holds vectors, about the square root of the number of vectors.
        dealt = F.broadcast(indexed.groupBy("size", "list").agg(pieces.alias("members")).join(asking.groupBy("size", "list").agg(pieces.alias("queries")), ["size", "list"]))
        own, every = lambda n: F.pmod(F.xxhash64("id"), n).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
        indexed = indexed.join(dealt, ["size", "list"]).withColumn("m", own("members")).withColumn("q", every("queries"))
        asking = asking.join(dealt, ["size", "list"]).withColumn("q", own("queries")).withColumn("m", every("members"))
        held = ["size", "list", "id", "copies", "vector", "home"]
        both = indexed.select(*held, "lists", "codes", "m", "q", F.lit(True).alias("member")).union(
            asking.select(*held, F.lit(None).cast("array<int>"), F.lit(None).cast("binary"), "m", "q", F.lit(False)))
        found = checkpointed(both.groupBy("size", "list", "m", "q").applyInArrow(_compare(shared, kind, threshold), "id long, links long, other long"))
        groups = connected_components(found.where("other IS NOT NULL").select("id", "other"))
        counts = found.where("other IS NULL").groupBy(F.col("id").alias("_id")).agg(F.sum("links").alias("links"))
        names = names.join(counts, F.col("class") == F.col("_id"), "left").join(groups, F.col("class") == F.col("node"), "left")
    out = lookup_join(table.select("id", "mark"), names, "mark", "_mark")
    group = F.coalesce("component", "class", "id")
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        group.alias("component_id"),
        F.coalesce(F.col("id") == group, F.lit(False)).alias("kept"),
    )
