"""Token-id files: documents as ids in doc_id order, coded in independent, checksummed blocks.

A token table is a folder of Parquet files.  Each row is a block: the documents it holds, their
lengths, the CRC-32 of its ids, and the ids coded by the adaptive coder, which starts anew in
every block.  ``part`` and ``first`` place a block in the order of the corpus.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.llm.token_coder import decode_ids, encode_ids
from barlens.llm.tokens import TextEncoder, tokenizer_json
from barlens.session import fresh_dir

BLOCK_SCHEMA = "part int, first long, vocabulary int, doc_ids array<long>, lengths array<long>, ids_crc32 long, payload binary"


def _write_task(content: str, end_id: int, block_ids: int):
    def run(batches):
        encoder, part, first = TextEncoder(content), TaskContext.get().partitionId(), 0
        vocabulary = max(len(encoder.token_bytes), end_id + 1)
        docs, lengths, parts, held = [], [], [], 0

        def block():
            ids = np.concatenate(parts).astype("<u4")
            row = {"part": part, "first": first, "vocabulary": vocabulary, "doc_ids": np.concatenate(docs).tolist(), "lengths": np.concatenate(lengths).tolist(),
                   "ids_crc32": zlib.crc32(ids.tobytes()), "payload": encode_ids(ids, vocabulary)}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema([
                ("part", pa.int32()), ("first", pa.int64()), ("vocabulary", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("ids_crc32", pa.int64()), ("payload", pa.binary())]))

        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for lo, hi, ids, ends in encoder.encode(batch.column(1), end_id):
                docs.append(names[lo:hi])
                lengths.append(np.diff(ends))
                parts.append(ids)
                held += len(ids)
                if held >= block_ids:
                    yield block()
                    first += held
                    docs, lengths, parts, held = [], [], [], 0
        if held:
            yield block()
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2, block_ids: int = 1 << 20) -> None:
    """Tokenize every whole text, close it with ``end_id``, and write all ids to ``path`` in ascending doc_id order.

    A block closes once it has ``block_ids`` ids and never divides a document.  NULL and empty
    texts consist of ``end_id`` alone.  A NULL doc_id comes first, and repeated rows are all
    written.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write_task(tokenizer_json(tokenizer), end_id, block_ids), BLOCK_SCHEMA)
     .write.option("compression", "none").parquet(path))


def _read_task(batches):
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(i)[k] for i, name in enumerate(batch.schema.names)}
            lengths = np.array(row["lengths"].as_py(), np.int64)
            bounds = np.concatenate(([0], np.cumsum(lengths)))
            ids = decode_ids(row["payload"].as_py(), int(bounds[-1]), row["vocabulary"].as_py())
            if zlib.crc32(ids.tobytes()) != row["ids_crc32"].as_py():
                raise ValueError(f"block {row['part']}/{row['first']} does not match its checksum")
            n = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, row["part"].as_py(), np.int32)), row["doc_ids"].values, pa.array(bounds[:-1] + row["first"].as_py()),
                 pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])],
                ["part", "doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit).

    Raises if a block's ids don't match its checksum.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    before = sizes.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    return (blocks.mapInArrow(_read_task, "part int, doc_id long, start long, ids binary").join(before, "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document's ids."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


ship_by_value(__name__)
