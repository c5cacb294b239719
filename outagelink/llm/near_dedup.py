"""Near-duplicate documents with an LSH forest of MinHash signatures.

A document is the set of its distinct word shingles.  Documents with equal sets
are one class from the start.  Each class has a MinHash signature, which is
sorted in several orders, every order beginning at another part of the
signature.  Neighbours in an order share the longest common prefixes, so a
class meets its likeliest partners however crowded its region is: the depth at
which they agree is small where texts are few and grows where many are alike.
A run of neighbours is followed further as long as it leads to new classes.

Candidates are confirmed on the full shingle sets.  The first search keeps only
the likeliest pairs that hold each region's candidates together.  With the groups
that these give, the second search takes every candidate between classes that
are still apart, as no other can change the result.  So a group of any size
costs a few pairs for each member.

Where more rows agree in the beginning of an order than this search looks at,
such as thousands of edited copies of one text or pages filled into one template,
the region is settled exactly.  Its rows first meet the text with the most links
there.  For rows of groups that are then still apart, each set is put in order
from rare to common shingles.  Similar sets share a shingle near the beginning of
that order, so only rows that do are compared, on their full sets and in blocks
spread over the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import lookup_join, same_key
from .components import connected_components, join_links
from .storage import checkpointed, map_batches, unused_name
from .words import mix, shingle_hashes, word_hashes

HASHES = 96
ORDERS = 12
NEIGHBOURS = 24
MIN_PREFIX = 2
# Unrelated texts seldom agree in so many hashes, and similar ones do in one order at least.
REGION_PREFIX = 3
BLOCK = 256
_COLUMNS = 4096
_SLOTS = 1 << 20
_SETS_A_TASK = 50_000

_rng = np.random.default_rng(96)
_TIMES = _rng.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLUS = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64)


def signature(shingles: np.ndarray) -> bytes:
    """A byte for each hash function, taken from its least value."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[i : i + 4096, None] * _TIMES + _PLUS).min(axis=0))
    return (mix(least) >> np.uint64(56)).astype(np.uint8).tobytes()


def packed(shingles: np.ndarray) -> bytes:
    """Sorted hashes in five bytes each."""
    return np.unique(shingles >> np.uint64(24)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for _, words, starts in word_hashes(batch.column(1)):
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
            yield np.unique(shingle_hashes(words[a:b], size))


def _profiles(size: int):
    def task(batches):
        for batch in batches:
            n, mark, sign = [], [], []
            for s in _sets(batch, size):
                n.append(len(s))
                mark.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                sign.append(signature(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(mark, pa.binary()), pa.array(sign, pa.binary())],
                ["id", "n", "mark", "sign"],
            )

    return task


def _full_sets(size: int):
    def task(batches):
        for batch in batches:
            sets = pa.array([packed(s) if len(s) else None for s in _sets(batch, size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])

    return task


def _neighbours(ids: np.ndarray, groups: np.ndarray, signs: np.ndarray, sizes: np.ndarray, percent: int) -> list[np.ndarray]:
    """Pairs (a, b, hashes in common) of one sorted order whose groups differ and whose
    signatures and set sizes allow the similarity.  Beyond the NEIGHBOURS nearest, pairs
    count only if they bring groups together that nearer ones did not, and the search
    ends when a round of them finds none."""
    t = percent / 100
    # A pair at the threshold agrees in fewer hashes in one case of 4,000.
    least = HASHES * t - 3.5 * (HASHES * t * (1 - t)) ** 0.5
    found = []
    for first in range(1, len(ids), NEIGHBOURS):
        apart = [np.zeros((2, 0), np.int64)]
        for step in range(first, min(first + NEIGHBOURS, len(ids))):
            at = np.flatnonzero(groups[step:] != groups[:-step])
            at = at[(signs[at, :MIN_PREFIX] == signs[at + step, :MIN_PREFIX]).all(axis=1)]
            alike = (signs[at] == signs[at + step]).sum(axis=1)
            low, high = np.minimum(sizes[at], sizes[at + step]), np.maximum(sizes[at], sizes[at + step])
            good = (alike >= least) & (100 * low >= percent * high)
            at, alike = at[good], alike[good]
            found.append(np.stack([np.minimum(ids[at], ids[at + step]), np.maximum(ids[at], ids[at + step]), alike]))
            apart.append(np.stack([groups[at], groups[at + step]]))
        moved, to = join_links(*np.concatenate(apart, axis=1))
        if not len(moved):
            break
        place = np.minimum(np.searchsorted(moved, groups), len(moved) - 1)
        groups = np.where(moved[place] == groups, to[place], groups)
    return list(np.concatenate(found, axis=1)) if found else [np.zeros(0, np.int64)] * 3


def _spanning(a: np.ndarray, b: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """Marks the pairs of a spanning forest that prefers the likeliest pairs."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.get(x, x)) != x:
            root[x] = x = root.get(up, up)
        return x

    chosen = np.zeros(len(a), bool)
    for i in np.argsort(-alike, kind="stable").tolist():
        x, y = top(int(a[i])), top(int(b[i]))
        if x != y:
            root[x], chosen[i] = y, True
    return chosen


_FOUND = "turn int, a long, b long, group long, n long, sign binary"
_NAMES = ["turn", "a", "b", "group", "n", "sign"]


def _search(percent: int, spanning: bool, inner: bool):
    """Candidates of sorted rows (turn, id, group, n, sign).  With ``inner``, also the rows
    at both ends of the task, whose neighbours may be in another one."""

    def task(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        turns, ids, groups, sizes = (rows.column(i).to_numpy() for i in range(4))
        signs = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint8).reshape(-1, HASHES)
        cuts = [0, *(np.flatnonzero(np.diff(turns)) + 1).tolist(), len(turns)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            a, b, alike = _neighbours(ids[i:j], groups[i:j], signs[i:j], sizes[i:j], percent)
            if spanning:
                chosen = _spanning(a, b, alike)
                a, b = a[chosen], b[chosen]
            none = pa.nulls(len(a), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(a), turns[i], np.int32)), pa.array(a), pa.array(b), none, none, pa.nulls(len(a), pa.binary())], _NAMES)
        if inner:
            ends = np.unique(np.concatenate([np.arange(len(ids))[: 2 * NEIGHBOURS], np.arange(len(ids))[-2 * NEIGHBOURS :]]))
            turn, one, group, n, sign = (c.combine_chunks() for c in rows.take(pa.array(ends)).columns)
            yield pa.RecordBatch.from_arrays([turn, one, pa.nulls(len(ends), pa.int64()), group, n, sign], _NAMES)

    return task


def _in_orders(classes: DataFrame) -> DataFrame:
    return classes.select(F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("turn"), "id", "group", "n", "sign")


def _candidates(classes: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """(a, b, first): candidate pairs of ``classes`` (id, group, n, sign) from all sorted orders;
    ``first`` marks those from two orders that have no part of the signature in common."""
    step = HASHES // ORDERS
    turned = F.expr(f"concat(substring(sign, turn * {step} + 1), substring(sign, 1, turn * {step}))")
    rows = _in_orders(classes).withColumn("sign", turned).repartitionByRange("turn", "sign", "id").sortWithinPartitions("turn", "sign", "id")
    found = checkpointed(map_batches(rows, _search(percent, spanning, inner=True), _FOUND))
    ends = found.where("b IS NULL").select("turn", F.col("a").alias("id"), "group", "n", "sign")
    ends = ends.repartition(ORDERS, "turn").sortWithinPartitions("turn", "sign", "id")
    across = map_batches(ends, _search(percent, spanning, inner=False), _FOUND)
    first = F.max(F.col("turn").isin(0, ORDERS // 2)).alias("first")
    return checkpointed(found.where("b IS NOT NULL").union(across).groupBy("a", "b").agg(first))


def _confirm(percent: int):
    def task(batches):
        for batch in batches:
            sets = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            good = []
            for one, two in sets:
                x, y = unpacked(one), unpacked(two)
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                good.append(100 * common >= percent * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    return task


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("two"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two")
    spark, rows = pairs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(rows)
    spark.conf.set(rows, "500")  # two whole sets a row
    try:
        return checkpointed(map_batches(both, _confirm(percent), "a long, b long"))
    finally:
        spark.conf.set(rows, usual)


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the group of each id."""
    return rows.join(groups, same_key((rows["id"], groups["node"])), "left").withColumn("group", F.coalesce("component", "id")).drop("node", "component")


def _unsettled(rows: DataFrame) -> DataFrame:
    """The rows (region, id, group, n) of regions that hold several groups and more rows than the search looks at."""
    regions = rows.groupBy("region").agg(F.count("*").alias("rows"), F.min("group").alias("low"), F.max("group").alias("high"))
    open_ones = regions.where((F.col("rows") > NEIGHBOURS + 1) & (F.col("low") < F.col("high"))).select(F.col("region").alias("_region"))
    return checkpointed(rows.join(open_ones, same_key((F.col("region"), F.col("_region"))), "left_semi"))


def _with_centres(rows: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """(a, b): each row with the text of its region that has the most links, if they are in different groups."""
    ends = links.select(F.explode(F.array("a", "b")).alias("_id")).groupBy("_id").agg(F.count("*").alias("links"))
    linked = rows.join(ends, same_key((F.col("id"), F.col("_id"))))
    centres = linked.groupBy("region").agg(F.max(F.struct("links", "id", "group", "n")).alias("centre")).withColumnRenamed("region", "_region")
    both = rows.join(centres, same_key((F.col("region"), F.col("_region")))).where("group != centre.group")
    size = 100 * F.least("n", "centre.n") >= percent * F.greatest("n", "centre.n")
    return both.where(size).select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct()


def _in_common(one: list[np.ndarray], two: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each set of ``one`` shares with each of ``two``."""
    sides = [(np.repeat(np.arange(len(x)), [len(s) for s in x]), np.concatenate(x)) for x in (one, two)]
    shared = np.intersect1d(sides[0][1], sides[1][1])
    total = np.zeros((len(one), len(two)), np.int64)
    for i in range(0, len(shared), _COLUMNS):
        part, held = shared[i : i + _COLUMNS], []
        for (row, value), n in zip(sides, total.shape):
            at = np.minimum(np.searchsorted(part, value), len(part) - 1)
            good = part[at] == value
            held.append(np.zeros((n, len(part)), np.float32))
            held[-1][row[good], at[good]] = 1
        total += (held[0] @ held[1].T).astype(np.int64)
    return total


def _compare_blocks(percent: int):
    """Links between the groups of two blocks of rows (block, id, group, shingles), joined as far as they go."""

    def task(table: pa.Table) -> pa.Table:
        block, ids, groups = (table.column(k).to_numpy() for k in ("block", "id", "group"))
        sets = [unpacked(s) for s in table.column("shingles").to_pylist()]
        x, y = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        common = _in_common([sets[i] for i in x], [sets[i] for i in y])
        n = np.array([len(s) for s in sets])
        alike = 100 * common >= percent * (n[x][:, None] + n[y] - common)
        i, j = np.nonzero(alike & (groups[x][:, None] != groups[y]))
        a, b = join_links(ids[x[i]], ids[y[j]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return task


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often shingles fall into each slot.  Slots with just one count as empty: most are, and both are rare."""
    total = np.zeros(_SLOTS, np.int64)
    for batch in batches:
        for data in batch.column(0).to_pylist():
            np.add.at(total, unpacked(data) & np.uint64(_SLOTS - 1), 1)
    slots = np.flatnonzero(total > 1)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])


def _beginnings(shared, percent: int):
    """The rarest shingles of each set (id, group, shingles) as rows (region, id, group, early).

    Of two sets that are similar enough, the first shingle in common is among these for both
    and ``early`` for the smaller one, or for both if they are equally large."""

    def task(batches):
        for batch in batches:
            held = []
            for data in batch.column(2).to_pylist():
                s = unpacked(data)
                n, slots = len(s), shared.value[s & np.uint64(_SLOTS - 1)]
                rare = s[np.lexsort((s, slots))[: n + 1 + -percent * n // 100]].astype(np.int64)
                held.append((rare, np.arange(len(rare)) < n + 1 + -2 * percent * n // (100 + percent)))
            sizes = [len(h[0]) for h in held]
            columns = [np.concatenate([h[0] for h in held]), *(np.repeat(batch.column(i).to_numpy(), sizes) for i in (0, 1)), np.concatenate([h[1] for h in held])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["region", "id", "group", "early"])

    return task


def _sharing(sets: DataFrame, percent: int) -> DataFrame:
    """(region, id, group, block, other): which blocks of rows ``sets`` (id, group, shingles) must meet.

    A region is a rare shingle.  Neither two rows of its largest group nor two rows that are
    both not ``early`` have to meet.  Of regions with the same rows one stays."""
    spark = sets.sparkSession
    held = sets.select("shingles").coalesce(sets.count() // _SETS_A_TASK + 1)
    counts = map_batches(held, _count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    rarity = np.zeros(_SLOTS, np.uint16)
    rarity[counts.column("slot").to_numpy()] = np.minimum(counts.column("n").to_numpy(), np.iinfo(np.uint16).max)
    begun = map_batches(sets.select("id", "group", "shingles"), _beginnings(spark.sparkContext.broadcast(rarity), percent), "region long, id long, group long, early boolean")
    rows = checkpointed(begun)
    marks = [F.bit_xor(F.xxhash64("id", "early", F.lit(i))).alias(f"mark{i}") for i in range(2)]
    parts = rows.groupBy("region", "group").agg(F.count("*").alias("rows"), F.count_if("early").alias("early"), *marks)
    regions = parts.groupBy("region").agg(F.max(F.struct("rows", "group", "early")).alias("main"), F.sum("rows").alias("rows"), F.sum("early").alias("early"),
                                          F.bit_xor("mark0").alias("mark0"), F.bit_xor("mark1").alias("mark1"))
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    others, early = F.col("rows") - F.col("main.rows"), F.col("early") - F.col("main.early")
    regions = regions.where((others > 0) & (F.col("early") > 0)).groupBy("mark0", "mark1", "rows").agg(
        F.min("region").alias("_region"), F.first("main.group").alias("main"),
        *(F.first(blocks(n)).alias(k) for k, n in
          [("a", early), ("b", others - early), ("c", F.col("main.early")), ("d", F.col("main.rows") - F.col("main.early"))]))
    placed = rows.join(regions.drop("rows", "mark0", "mark1"), same_key((F.col("region"), F.col("_region"))))
    # Blocks are numbered through: early and late rows of other groups, then those of the largest.
    is_main, spread = F.col("group") == F.col("main"), F.xxhash64("id")
    within = lambda first, n: (first + F.pmod(spread, F.col(n))).cast("int")
    a, b, c, d = (F.col(k) for k in "abcd")
    block = F.when(~is_main & F.col("early"), within(F.lit(0), "a")).when(~is_main, within(a, "b")).when(F.col("early"), within(a + b, "c")).otherwise(within(a + b + c, "d"))
    span = lambda first, n: F.when(n > 0, F.sequence(first, first + n - 1)).otherwise(F.array().cast("array<int>"))
    zero = F.lit(0)
    meets = (F.when(~is_main & F.col("early"), span(zero, a + b + c + d)).when(~is_main, F.concat(span(zero, a), span(a + b, c)))
             .when(F.col("early"), span(zero, a + b)).otherwise(span(zero, a)))
    return placed.select("region", "id", "group", block.alias("block"), F.explode(meets).alias("other"))


def _between_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups of ``sets`` (id, group, shingles)."""
    met = _sharing(sets, percent).select("region", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"), "block", "id", "group")
    full = sets.select(F.col("id").alias("_id"), "shingles")
    both = met.join(full, same_key((F.col("id"), F.col("_id")))).drop("_id")
    return checkpointed(both.groupBy("region", "p", "q").applyInArrow(_compare_blocks(percent), "a long, b long"))


def _crowded(texts: DataFrame, classes: DataFrame, links: DataFrame, groups: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``groups`` after the comparison of all regions that the search for neighbours leaves open."""
    step = HASHES // ORDERS
    region = F.expr(f"concat(cast(cast(turn AS string) AS binary), substring(sign, turn * {step} + 1, {REGION_PREFIX}))")
    rows = _unsettled(_in_orders(_grouped(classes, groups)).select(region.alias("region"), "id", "group", "n"))
    if rows.isEmpty():
        return groups
    wanted = rows.select("id").distinct()
    sets = checkpointed(map_batches(texts.join(wanted, "id", "left_semi"), _full_sets(shingle), "id long, shingles binary").where("shingles IS NOT NULL"))
    near = _confirmed(_with_centres(rows, links, percent), sets, percent)
    if not near.isEmpty():
        links = links.union(near)
        groups = connected_components(links)
        rows = _unsettled(_grouped(rows.drop("group"), groups))
    open_ones = rows.select(F.col("id").alias("_open")).distinct()
    left = _grouped(sets.join(open_ones, same_key((F.col("id"), F.col("_open"))), "left_semi"), groups)
    more = _between_groups(checkpointed(left), percent)
    return groups if more.isEmpty() else connected_components(links.union(more))


def near_duplicates(
    docs: DataFrame, shingle: int = 3, percent: int = 85, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns a row for each row of ``docs``: the id, ``n_shingles``, ``component_id``
    (the smallest id reachable over such links, itself included) and ``kept``
    (whether that is the row's own id).  A text shorter than ``shingle`` words is one
    shingle.  Null and empty texts and texts of white space have no shingle and are
    linked with nothing.  Rows without an id never name a group; ``kept`` is false for
    them.  Rows that repeat an id are judged by their own texts.  Other columns are
    ignored, and an empty table gives an empty result."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    profile = checkpointed(map_batches(texts, _profiles(shingle), "id long, n long, mark binary, sign binary"))
    classes = checkpointed(
        profile.where("mark IS NOT NULL AND id IS NOT NULL")
        .groupBy("mark")
        .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("sign").alias("sign"))
    )
    pairs = _candidates(classes.withColumn("group", F.col("id")), percent, spanning=True)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = map_batches(texts, _full_sets(shingle), "id long, shingles binary")
    sets = checkpointed(full.where("shingles IS NOT NULL").join(wanted, "id"))
    links = _confirmed(pairs.where("first"), sets, percent)
    groups = connected_components(links)
    rest = _candidates(_grouped(classes, groups), percent, spanning=False)
    links = links.union(_confirmed(rest, sets, percent))
    groups = _crowded(texts, classes, links, connected_components(links), shingle, percent)
    named = classes.join(groups, classes["id"] == groups["node"], "left").select(
        F.col("mark").alias("_mark"), F.coalesce("component", "id").alias("component_id")
    )
    out = lookup_join(profile, named, "mark", "_mark")
    group = F.coalesce("component_id", "id")
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        group.alias("component_id"),
        F.coalesce(F.col("id") == group, F.lit(False)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that with the smallest id.

    Of repeated rows one stays.  Rows without an id stay, as no group can name them."""
    groups = near_duplicates(docs, shingle, percent, id_col, text_col)
    name, text = unused_name(docs, "kept_id"), unused_name(docs, "text_hash")
    kept = groups.where("kept").select(F.col(id_col).alias(name)).distinct()
    named = docs.join(kept, docs[id_col] == kept[name], "left_semi").withColumn(text, F.xxhash64(text_col))
    return named.dropDuplicates([id_col, text]).drop(text).union(docs.where(F.col(id_col).isNull()))
