"""Packing tokenized documents into sequences of fixed length by bounded-space best fit.

A task keeps a fixed number of sequences open.  A bitset holds which amounts of free space occur
among them, so the fullest sequence that still has room for a piece is found with a shift.  When
a new sequence is needed and all places are taken, the fullest one closes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.llm.tokens import TextEncoder, tokenizer_json

TEXT_AT_ONCE = 4_000_000  # bytes; the ids of a whole batch are held besides


class OpenSequences:
    """At most ``most`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, most: int, first_id: int = 0) -> None:
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free, self.count = 0, 0

    def _take(self, room: int) -> int:
        found = self.by_free[room].pop()
        if not self.by_free[room]:
            self.free &= ~(1 << room)
        self.count -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``size`` tokens."""
        fits = self.free >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.count >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, room = self.next_id, self.capacity
            self.next_id += 1
        left = room - size
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - room


def cut_pieces(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document number, piece number and length of all pieces; a long document's first piece is its remainder."""
    pieces = -(-sizes // capacity)
    owner = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    length = np.where(number == 0, (sizes - (pieces - 1) * capacity)[owner], capacity)
    return owner, number, length


def _pack_task(content: str, capacity: int, end_id: int, most: int):
    def run(batches):
        encoder = TextEncoder(content)
        bins = OpenSequences(capacity, most, TaskContext.get().partitionId() << 40)
        for batch in batches:
            blocks = list(encoder.encode(batch.column(1), end_id, TEXT_AT_ONCE))
            if not blocks:
                continue
            sizes = np.concatenate([np.diff(ends) for _, _, _, ends in blocks])
            owner, number, length = cut_pieces(sizes, capacity)
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for i in np.argsort(-length, kind="stable").tolist():
                sequence[i], offset[i] = bins.place(int(length[i]))
            doc = batch.column(0).take(pa.array(owner))
            done = 0
            for lo, hi, ids, _ in blocks:
                a, b = np.searchsorted(owner, (lo, hi))
                bounds = np.concatenate(([0], np.cumsum(length[a:b])))
                assert bounds[-1] == len(ids)
                before = np.concatenate(([0], np.cumsum(sizes[lo:hi])))[owner[a:b] - lo]
                yield pa.RecordBatch.from_arrays(
                    [doc[a:b], pa.array(number[a:b].astype(np.int32)), pa.array(bounds[:-1] - before), pa.array(length[a:b]),
                     pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]),
                     pa.array(sequence[a:b]), pa.array(offset[a:b])],
                    ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])
                done = b
            assert done == len(length)
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2, open_sequences: int = 16_384) -> DataFrame:
    """Tokenize every whole text, close it with ``end_id``, and place all its ids in sequences of ``capacity``.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``.  Only a
    document longer than ``capacity`` is cut; its first piece may be shorter.  Within a batch the
    longest pieces are placed first.  NULL and empty texts consist of ``end_id`` alone.  Repeated
    rows are packed one by one, and other columns are ignored.  ``tokenizer`` is the path of a
    byte-level BPE file.  Documents are packed where they are read; nothing is shuffled.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pack_task(tokenizer_json(tokenizer), capacity, end_id, open_sequences),
        "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies among sequences of 1024 tokens."""
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


ship_by_value(__name__)
