"""Token ids in compact files that give access to single documents.

A folder holds ``segments`` and ``dictionary``, both written and read by Spark, so
it can lie in any store.  Every document's ids are a zstandard frame of their
own, compressed with one dictionary that was trained on serialized ids, which is
what makes short frames small.  A segment holds the frames of about a megabyte
of consecutive documents with an index of their ids, lengths and offsets, and
the dictionary's hash.  Segments are in ascending order of document id, with
the smallest and largest as columns, so one document is found by reading one
segment and unpacking one frame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import map_batches
from .tokens import encoder

SAMPLE_DOCUMENTS = 1000
SAMPLE_IDS = 2048
DICTIONARY_BYTES = 64 << 10
LEVEL = 3
DOCUMENTS_A_TASK = 20_000
SEGMENT_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).min

_SEGMENTS = ("shard int, first_id long, last_id long, documents long, tokens long, tokens_before long, "
             "dictionary string, index binary, frames binary")
_ENTRY = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("offset", "<u4")])


def _encoded(definition: str, end_id: int, width: str):
    end = np.array([end_id], "<u4").tobytes()

    def ids(batch: pa.RecordBatch) -> Iterator[bytes]:
        for doc in encoder(definition).encode(batch.column(1)):
            yield np.frombuffer(doc + end, "<u4").astype(width).tobytes()

    return ids


def train_dictionary(rows: DataFrame, ids) -> bytes:
    """A dictionary from the first SAMPLE_IDS ids of about SAMPLE_DOCUMENTS documents, chosen by a hash of their ids."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(rows.count(), 1))
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def task(batches):
        for batch in batches:
            size = 2 * SAMPLE_IDS
            yield pa.RecordBatch.from_arrays([pa.array([x[:size] for x in ids(batch)], pa.binary())], ["ids"])

    samples = sorted(bytes(r[0]) for r in map_batches(chosen, task, "ids binary").toLocalIterator())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they serve as they are
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _compress(ids, bounds: list[int], dictionary: bytes):
    def task(batches):
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if shared:
            shared.precompute_compress(level=LEVEL)  # else every document would digest it again
        pack = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        for batch in batches:
            doc_id = batch.column(0).to_numpy()
            frames, n = [], []
            for x in ids(batch):
                n.append(len(x)), frames.append(pack.compress(x))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.searchsorted(bounds, doc_id, "left").astype(np.int32)), batch.column(0), pa.array(n, pa.int64()),
                 pa.array(frames, pa.binary())],
                ["shard", "doc_id", "n", "frame"],
            )

    return task


def _gather(mark: str, width: int):
    """Frames in order of document id to segments."""

    def task(batches):
        held, size, before = [], 0, 0

        def segment():
            index = np.zeros(len(held), _ENTRY)
            index["doc_id"] = [h[1] for h in held]
            index["tokens"] = [h[2] // width for h in held]
            index["offset"] = [0, *accumulate(len(h[3]) for h in held[:-1])]
            values = [held[0][0], held[0][1], held[-1][1], len(held), int(index["tokens"].sum(dtype=np.int64)), before, mark,
                      index.tobytes(), b"".join(h[3] for h in held)]
            kinds = [pa.int32(), *[pa.int64()] * 5, pa.string(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)],
                                              [c.split()[0] for c in _SEGMENTS.split(", ")])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(row)
                size += len(row[3])
                if size >= SEGMENT_BYTES:
                    yield (out := segment())
                    before += out.column(4)[0].as_py()
                    held, size = [], 0
        if held:
            yield segment()

    return task


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenize every text, end it with ``end_id`` and write all to ``folder``, which must not exist.

    A null text is an empty one.  Rows without an id come first, repeated ids are kept side by
    side, and an empty table gives a folder without documents."""
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    most = max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1)
    width = "<u2" if most < 1 << 16 else "<u4"
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ids = _encoded(definition, end_id, width)
    dictionary = train_dictionary(rows, ids)
    mark = hashlib.sha256(dictionary).hexdigest()
    shards = rows.count() // DOCUMENTS_A_TASK + 1
    bounds = rows.select("doc_id").approxQuantile("doc_id", [i / shards for i in range(1, shards)], 0.1 / shards) if shards > 1 else []
    bounds = [int(b) for b in bounds]
    frames = map_batches(rows, _compress(ids, bounds, dictionary), "shard int, doc_id long, n long, frame binary")
    ordered = frames.repartitionById(shards, F.col("shard")).sortWithinPartitions("doc_id", "n", "frame")
    segments = map_batches(ordered, _gather(mark, int(width[2])), _SEGMENTS)
    segments.write.option("compression", "none").option("parquet.block.size", 16 << 20).parquet(f"{folder}/segments")
    about = spark.createDataFrame([(mark, dictionary, int(width[2]))], "dictionary string, content binary, width int")
    about.coalesce(1).write.parquet(f"{folder}/dictionary")


def _unpack(offsets: dict[int, int], dictionary: bytes, mark: str, width: int, wanted: int | None):
    def task(batches):
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != mark:
                    raise ValueError(f"segment needs dictionary {row['dictionary']}, the folder has {mark}")
                index = np.frombuffer(row["index"], _ENTRY)
                start = offsets[row["shard"]] + row["tokens_before"] + np.concatenate([[0], np.cumsum(index["tokens"], dtype=np.int64)])
                ends = [*index["offset"][1:].tolist(), len(row["frames"])]
                chosen = range(len(index)) if wanted is None else np.flatnonzero(index["doc_id"] == wanted).tolist()
                for i in range(0, len(chosen), 500):
                    some = list(chosen[i : i + 500])
                    ids = [np.frombuffer(unpack.decompress(row["frames"][index["offset"][k] : ends[k]]), f"<u{width}").astype("<u4").tobytes() for k in some]
                    doc_id = index["doc_id"][some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_id, mask=doc_id == NO_ID), pa.array(start[some]), pa.array(index["tokens"][some].astype(np.int64)),
                         pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    return task


def read_token_files(spark: SparkSession, folder: str, doc_id: int | None = None) -> DataFrame:
    """The documents of ``folder``, or just one: (doc_id, start, n_tokens, ids).

    ``start`` counts the ids of all documents before; ``ids`` are little-endian unsigned 32-bit integers."""
    about = spark.read.parquet(f"{folder}/dictionary").first()
    segments = spark.read.schema(_SEGMENTS).parquet(f"{folder}/segments")
    totals = {r[0]: r[1] for r in segments.groupBy("shard").agg(F.sum("tokens")).collect()}  # a number for each writing task
    shards = sorted(totals)
    offsets = dict(zip(shards, [0, *accumulate(totals[s] for s in shards)]))
    if doc_id is not None:
        segments = segments.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    task = _unpack(offsets, bytes(about["content"]), about["dictionary"], about["width"], doc_id)
    return map_batches(segments, task, "doc_id long, start long, n_tokens long, ids binary")
