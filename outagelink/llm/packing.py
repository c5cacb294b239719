"""Packing tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: pieces go one after another into the open
sequence that they fill best, found with a set of bits keyed by free space.  At
most ``OPEN`` sequences are open; when one more is needed, the fullest closes.
Pieces are handed over longest first within runs of ``RUN`` pieces, so the short
ones at a run's end fill the gaps that the long ones left.

Only lengths are packed, never token ids, so what is shuffled is a few dozen
bytes a piece.  ``sequences`` puts the ids in place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import checkpointed, map_batches
from .tokens import encoder

OPEN = 1024
RUN = 2000
PIECES_A_TASK = 100_000


class BestFit:
    """Sequences of ``size`` places; ``put`` says where a piece goes."""

    def __init__(self, size: int, most_open: int = OPEN):
        self.size, self.most_open, self.begun, self.open = size, most_open, 0, 0
        self._free = 0  # bit n: some open sequence has n free places
        self._with: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, free: int) -> int:
        number = self._with[free].pop()
        if not self._with[free]:
            self._free &= ~(1 << free)
        self.open -= 1
        return number

    def put(self, length: int) -> tuple[int, int]:
        """(sequence, offset) for a piece of 1 to ``size`` tokens."""
        fits = self._free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.size, self.begun
            self.begun += 1
        left = free - length
        if left:
            self._with[left].append(number)
            self._free |= 1 << left
            self.open += 1
            if self.open > self.most_open:
                self._take((self._free & -self._free).bit_length() - 1)
        return number, self.size - free


def _cut(definition: str, end_id: int, size: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, doc in enumerate(encoder(definition).encode(batch.column(1))):
                doc += end
                n = len(doc) // 4
                ends = range((n - 1) % size + 1, n + 1, size)
                for k, stop in enumerate(ends):
                    begin = ends[k - 1] if k else 0
                    part = doc[4 * begin : 4 * stop]
                    row.append(i), piece.append(k), start.append(begin), length.append(stop - begin)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.binary())), names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return task


_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, definition: str, end_id: int, size: int, with_ids: bool = False,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and cut those longer than ``size``.

    All pieces of a cut document are full but the first.  A null text is an empty one and
    has just its end.  ``ids`` (optional) are little-endian unsigned 32-bit integers."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_batches(rows, _cut(definition, end_id, size, with_ids), _PIECES + ", ids binary" * with_ids)


def _pack(size: int):
    def task(batches):
        bins, base = BestFit(size), TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def placed():
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            lengths = table.column("length").to_numpy()
            number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            for i in np.argsort(-lengths, kind="stable").tolist():
                number[i], offset[i] = bins.put(int(lengths[i]))
            table = table.append_column("sequence_id", pa.array(number + base)).append_column("offset", pa.array(offset))
            return table.to_batches()

        for batch in batches:
            for i in range(0, batch.num_rows, RUN):
                held.append(batch.slice(i, RUN))
                if sum(h.num_rows for h in held) >= RUN:
                    yield from placed()
        if held:
            yield from placed()

    return task


def pack_documents(docs: DataFrame, definition: str, end_id: int = 0, size: int = 2048, **columns: str) -> DataFrame:
    """Where every piece of every document goes: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    ``start`` counts the document's ids before the piece, ``offset`` the places before it in its
    sequence.  Sequences have no gaps and at most ``size`` tokens.  Repeated rows and rows
    without an id are packed like any others, and an empty table gives an empty result."""
    pieces = checkpointed(cut_documents(docs, definition, end_id, size, **columns))
    tasks = pieces.count() // PIECES_A_TASK + 1
    spread = pieces.repartition(tasks, "doc_id", "piece", "ids_crc32").sortWithinPartitions("doc_id", "piece", "ids_crc32")
    return map_batches(spread, _pack(size), _PIECES + ", sequence_id long, offset long")


def sequences(docs: DataFrame, placed: DataFrame, definition: str, end_id: int = 0, size: int = 2048) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids), ids as little-endian unsigned 32-bit integers.

    ``placed`` is the result of ``pack_documents`` for the same documents, whose ids must be unique."""
    pieces = cut_documents(docs, definition, end_id, size, with_ids=True).select("doc_id", "piece", "ids")
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(ordered, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return parts.groupBy("sequence_id").agg(whole.alias("ids"))
