"""Removal of passages that repeat word for word, by level-wise doubling of repeated windows.

The search starts with windows a quarter as long as asked for.  Of these it looks only at the
one with the smallest hash inside each full window, so equal full windows look at equal short
ones.  Short windows that occur once are dropped; the others are extended to twice their length
and counted again; full windows are compared only around what is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barlens.functions.shipping import ship_by_value
from barlens.llm.words import WordHasher, chunks, pair_hash, text_buffers
from barlens.session import fresh_dir


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each position; the last positions hold no full window."""
    if width == 1:
        return h
    half = width // 2
    a = window_hashes(h, half)
    out = a.copy()
    out[:len(h) - half] = pair_hash(a[:len(h) - half], a[half:])
    if width % 2:
        last = width - 1
        out[:len(h) - last] = pair_hash(out[:len(h) - last], h[last:])
    return out


def _smallest(h: np.ndarray, span: int) -> np.ndarray:
    """Position of the leftmost smallest hash among ``span`` positions from each position on."""
    best, value, have = np.arange(len(h)), h.copy(), 1
    while have < span:
        step = min(have, span - have)
        right, other = value[step:], best[step:]
        better = right < value[:len(right)]
        value = np.where(better, right, value[:len(right)])
        best = np.where(better, other, best[:len(other)])
        have += step
    return best


def anchors(h: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Full windows (start, text number), with their anchor's short and doubled hash and its position."""
    short = max(1, window // 4)
    starts = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(first[:-1].tolist(), first[1:].tolist())] or [np.zeros(0, np.int64)])
    if not len(starts):
        empty = np.zeros(0, np.uint64)
        return starts, starts, empty, empty, starts
    double = min(2 * short, window)
    one, two = window_hashes(h, short), window_hashes(h, double)
    at = _smallest(one, window - short + 1)[starts]
    ahead = at - starts <= window - double
    return starts, np.searchsorted(first, starts, "right") - 1, one[at], two[np.where(ahead, at, at - short)] ^ ahead, at


def _texts(batch: pa.RecordBatch, hasher: WordHasher):
    """Words of a batch's texts, a chunk of texts at a time, with the number of the first text."""
    data, offsets = text_buffers(batch.column(1))
    for lo, hi in chunks(offsets):
        yield lo, hi, hasher.words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])


def _sequence_task(batches):
    hasher = WordHasher()
    for batch in batches:
        size, key = [], []
        for _, _, w in _texts(batch, hasher):
            size.extend(np.diff(w.first).tolist())
            key.extend(hashlib.blake2b(w.hashes[a:b].tobytes(), digest_size=16).digest() for a, b in zip(w.first[:-1], w.first[1:]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(key, pa.binary())], ["doc_id", "n_words", "sequence"])


def _spread(h: np.ndarray, known: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Grouping keys: the hash, but a key of its own for each row whose answer is known already."""
    return np.where(known, pair_hash(doc.astype(np.uint64), start.astype(np.uint64)), h).astype(np.int64)


def _anchor_task(window: int):
    """Rows (short, double, doc_id, times): every text's anchors; those that repeat within the batch count twice."""
    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            found = []
            for lo, _, w in _texts(batch, hasher):
                _, text, one, two, at = anchors(w.hashes, w.first, window)
                if len(at):
                    new = np.concatenate(([True], (at[1:] != at[:-1]) | (two[1:] != two[:-1])))
                    found.append((one[new], two[new], text[new] + lo))
            if not found:
                continue
            one, two, text = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(two, kind="stable")
            one, two, text = one[order], two[order], text[order]
            same = two[1:] == two[:-1]
            again = np.concatenate(([False], same))
            repeats = again | np.concatenate((same, [False]))
            keep = np.flatnonzero(~again | np.concatenate(([True], text[1:] != text[:-1])))
            doc = ids[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(_spread(one, again, doc, two)[keep]), pa.array(two[keep].astype(np.int64)), pa.array(doc[keep]),
                 pa.array(repeats[keep].astype(np.int32) + np.int32(1))], ["short", "double", "doc_id", "times"])
    return run


def _window_task(window: int):
    """Rows (hash, doc_id, start, again) of full windows whose anchor repeats; ``again`` if the batch has the window earlier."""
    def run(batches):
        hasher = WordHasher()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            ends, values = batch.column(2).offsets.to_numpy(), batch.column(2).values.to_numpy(zero_copy_only=False).astype(np.uint64)
            found = []
            for lo, hi, w in _texts(batch, hasher):
                start, text, _, two, _ = anchors(w.hashes, w.first, window)
                live = np.isin(two, values[ends[lo]:ends[hi]])
                start, text = start[live], text[live]
                found.append((window_hashes(w.hashes, window)[start], ids[text + lo], start - w.first[text]))
            if not found:
                continue
            h, doc, start = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((start, doc, h))
            h, doc, start = h[order], doc[order], start[order]
            earliest = np.searchsorted(h, h)
            again = (doc != doc[earliest]) | (start != start[earliest])
            yield pa.RecordBatch.from_arrays([pa.array(_spread(h, again, doc, start)), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(again)],
                                             ["hash", "doc_id", "start", "again"])
    return run


def _cut_task(window: int, digest_only: bool):
    def run(batches):
        for batch in batches:
            size, gone, result = [], [], []
            for text, starts, whole in zip(batch.column(1), batch.column(2), batch.column(3)):
                text = text.as_py()
                words = (text or "").encode().split()
                drop = np.zeros(len(words), bool)
                if whole.as_py():
                    drop[:] = True
                elif starts.is_valid:
                    marks = np.zeros(len(words) + 1, np.int32)
                    at = starts.values.to_numpy()
                    at = at[at + window <= len(words)]
                    np.add.at(marks, at, 1)
                    np.add.at(marks, at + window, -1)
                    drop = np.cumsum(marks[:-1]) > 0
                n = int(drop.sum())
                size.append(len(words))
                gone.append(n)
                if digest_only:
                    result.append(hashlib.sha256(b" ".join(words if not n else [w for w, d in zip(words, drop.tolist()) if not d])).hexdigest())
                else:
                    result.append(cut_text(text, drop) if n else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(gone, pa.int64()), pa.array(result, pa.string()), *batch.columns[4:]],
                ["doc_id", "n_words", "n_removed", "result", *batch.schema.names[4:]])
    return run


def cut_text(text: str, drop: np.ndarray) -> str:
    """The text without the marked words and the white space after each."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    starts, _ = WordHasher().spans(data, np.array([0, len(data)]))
    keep = np.repeat(np.concatenate(([False], drop)), np.diff(np.concatenate(([0], starts, [len(data)]))))
    return data[~keep].tobytes().decode()


def _store(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the shared folder and read back: later steps neither recompute nor depend on executors."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_repeats(docs: DataFrame, window: int = 50, digest_only: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start; runs are judged on
    the input, not on what is left.  Reads ``doc_id`` and ``text``, and returns per document
    ``doc_id``, ``n_words``, ``n_removed`` and ``text``, what is left of it.  The columns named in
    ``keep`` follow unchanged, which spares a join of the texts with them; others are left out.
    With ``digest_only`` the last column is ``kept_sha256``, the digest of the kept words joined by
    one space.  NULL and empty texts have no words and stay as they are, as do texts shorter than
    ``window``.  A text whose words all repeat becomes empty.  ``doc_id`` names a document: rows
    that repeat one are the same document, not an earlier one, and lose the same words.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *keep)
    named = texts.where("doc_id is not null").select("doc_id", "text")
    sequences = _store(named.mapInArrow(_sequence_task, "doc_id long, n_words long, sequence binary").where(f"n_words >= {window}"), "sequences")
    firsts = sequences.groupBy("sequence").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = _store(sequences.join(firsts, "sequence").where("doc_id > first").select("doc_id").distinct(), "copies")
    by_short, by_double = W.partitionBy("short"), W.partitionBy("short", "double")
    hits = _store(named.mapInArrow(_anchor_task(window), "short long, double long, doc_id long, times int")
                  .withColumn("n", F.sum("times").over(by_short)).where("n > 1")
                  .withColumn("n", F.sum("times").over(by_double)).where("n > 1")
                  .join(copies, "doc_id", "left_anti")
                  .groupBy("doc_id").agg(F.collect_set("double").alias("anchors")), "anchors")
    order = W.partitionBy("hash").orderBy("doc_id", "start")
    starts = _store(named.join(hits, "doc_id").select("doc_id", "text", "anchors")
                    .mapInArrow(_window_task(window), "hash long, doc_id long, start int, again boolean")
                    .withColumn("place", F.rank().over(order)).where("again or place > 1")
                    .groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
                    .select("doc_id", "starts", F.lit(False).alias("whole"))
                    .unionByName(copies.select("doc_id", F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("whole"))), "starts")
    schema = StructType.fromDDL("doc_id long, n_words long, n_removed long, result string")
    out = (texts.join(starts, "doc_id", "left").select("doc_id", "text", "starts", "whole", *keep)
           .mapInArrow(_cut_task(window, digest_only), StructType([*schema, *(docs.schema[c] for c in keep)])))
    return out.withColumnRenamed("result", "kept_sha256" if digest_only else "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that runs of 20 repeated words take from each document, and the digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), window=20, digest_only=True)


ship_by_value(__name__)
