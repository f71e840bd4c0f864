"""Language identification with n-gram filters that answer for all languages at once.

The model is one bit-sliced Bloom filter: a slot holds a mask with a bit per language, in as many
words as the languages need, and
the masks at an n-gram's slots, combined with AND, name the languages that the n-gram marks.
A text's n-grams are looked up, the hits are counted per language, the hits expected from false
positives alone are taken off, and the language with the largest count wins.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.llm.words import chunks, mix, text_buffers
from barlens.session import fresh_dir

HASHES = 3
WORD = 64
UNKNOWN = "und"


class LanguageFilters(NamedTuple):
    """Languages by bit, the masks by slot (a row for every 64 languages), and each language's false positive rate."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of lower-cased texts, and where each text's begin; runs of other ASCII signs count as blanks."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] = fold[97:123]
    fold[:65] = fold[91:97] = fold[123:128] = 32
    n = len(offsets) - 1
    body = np.full(len(data) + 4 * n, 32, np.uint32)
    begin = offsets + 4 * np.arange(n + 1)
    body[np.arange(len(data)) + 1 + 4 * np.repeat(np.arange(n), np.diff(offsets))] = fold[data]
    keys = body[:-3] | body[1:-2] << 8 | body[2:-1] << 16 | body[3:] << 24
    live = (keys & 0xFFFF00) != 0x202000
    live[begin[1:-1] - 3] = live[begin[1:-1] - 2] = live[begin[1:-1] - 1] = False
    at = np.flatnonzero(live)
    return keys[at], np.searchsorted(at, begin)


def _count_task(batches):
    """Rows (lang, gram, n): how often each n-gram occurs in a batch's texts of a language."""
    for batch in batches:
        data, offsets = text_buffers(batch.column(0))
        codes = batch.column(1).dictionary_encode()
        lang, names = codes.indices.to_numpy(), codes.dictionary
        parts: dict[int, list] = {}
        for lo, hi in chunks(offsets):
            keys, first = grams(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
            owner = np.repeat(lang[lo:hi], np.diff(first))
            for c in np.unique(lang[lo:hi]).tolist():
                parts.setdefault(c, []).append(np.unique(keys[owner == c], return_counts=True))
        for c, found in parts.items():
            keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            n = np.bincount(at, np.concatenate([v for _, v in found]), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([names[c].as_py()] * len(keys), pa.string()), pa.array(keys.astype(np.int64)), pa.array(n)],
                                             ["lang", "gram", "n"])


def _slots(keys: np.ndarray, size: int) -> list[np.ndarray]:
    h = mix(keys.astype(np.uint64) + np.uint64(0x51ED270B))
    return [((h >> np.uint64(20 * k)) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]


def build_filters(counts: pd.DataFrame, totals: dict[str, int], least_share: float) -> LanguageFilters:
    """Filters from columns ``gram``, ``lang`` and ``n``: an n-gram marks the languages that hold ``least_share`` of its rate."""
    languages = sorted(totals)
    keys, row = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
    rate = np.zeros((len(keys), len(languages)))
    column = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(np.int64)
    np.add.at(rate, (row, column), counts["n"].to_numpy(float))
    rate /= np.array([max(totals[x], 1) for x in languages])
    marks = rate >= least_share * rate.sum(axis=1, keepdims=True)
    size = 1 << min(20, max(10, int(len(keys) * 8).bit_length()))
    masks = np.zeros((-(-len(languages) // WORD), size), np.uint64)
    for part, words in enumerate(masks):
        some = marks[:, part * WORD:(part + 1) * WORD]
        mask = (some.astype(np.uint64) << np.arange(some.shape[1], dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        for slot in _slots(keys, size):
            np.bitwise_or.at(words, slot, mask)
    filled = np.array([((masks[i // WORD] >> np.uint64(i % WORD)) & np.uint64(1)).mean() for i in range(len(languages))])
    return LanguageFilters(languages, masks, filled ** HASHES)


def train_language_filters(labelled: DataFrame, least_share: float = 0.5, max_grams: int = 60_000) -> LanguageFilters:
    """Learn from all rows of ``text`` and ``lang`` where neither is NULL.

    Of the n-grams that mark a language the filters keep the ``max_grams`` most frequent in that
    language.  This bounds the model's size, and a language keeps as many however few its texts are.
    Without any row the model knows no language.
    """
    path = fresh_dir(labelled.sparkSession, "grams")
    (labelled.where("text is not null and lang is not null").select("text", F.col("lang").cast("string").alias("lang"))
     .mapInArrow(_count_task, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).write.parquet(path))
    counts = labelled.sparkSession.read.schema("lang string, gram long, n long").parquet(path)
    sums = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    totals = {r["lang"]: r["total"] for r in sums.collect()}
    rates = counts.join(F.broadcast(sums), "lang").select("gram", F.struct("lang", "n", (F.col("n") / F.col("total")).alias("rate")).alias("one"))
    langs = rates.groupBy("gram").agg(F.array_sort(F.collect_list("one")).alias("langs"))
    every = F.aggregate("langs", F.lit(0.0), lambda total, x: total + x["rate"])
    marked = (langs.withColumn("least", every * least_share).select("gram", F.inline(F.filter("langs", lambda x: x["rate"] >= F.col("least")))))
    place = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    kept = marked.withColumn("place", place).where(F.col("place") <= max_grams).select("gram", "lang", "n").toPandas()
    return build_filters(kept, totals, least_share)


def _predict_task(shared):
    def run(batches):
        model = LanguageFilters(*shared.value)
        n = len(model.languages)
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            names, scores, known = [], [], []
            for lo, hi in chunks(offsets):
                part, begin = data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
                keys, first = grams(part, begin)
                latin = np.diff(np.concatenate(([0], np.cumsum((part | 32) - np.uint8(97) < 26)))[begin]) > 0
                found = np.full((len(model.masks), len(keys)), ~np.uint64(0))
                for slot in _slots(keys, model.masks.shape[1]):
                    for part, row in zip(found, model.masks):
                        part &= row[slot]
                hits = np.zeros((hi - lo, n))
                for i in range(n):
                    running = np.concatenate(([0], np.cumsum((found[i // WORD] >> np.uint64(i % WORD)) & np.uint64(1))))
                    hits[:, i] = running[first[1:]] - running[first[:-1]]
                hits = np.maximum(hits - np.diff(first)[:, None] * model.false_rate, 0) / (1 - np.minimum(model.false_rate, 0.99))
                share = (hits + 0.01) / (hits + 0.01).sum(axis=1, keepdims=True) if n else hits
                for k in range(hi - lo):
                    if not n or not (latin[k] or any(map(str.isalpha, batch.column(1)[lo + k].as_py() or ""))):
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        known.append(0.0)
                    else:
                        best = int(share[k].argmax())
                        names.append(model.languages[best])
                        scores.append(float(share[k, best]))
                        known.append(float(min(1.0, hits[k, best] / max(1, first[k + 1] - first[k]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(known, pa.float64())],
                                             ["doc_id", "lang_pred", "score", "known"])
    return run


def identify_languages(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (the winner's share of the corrected counts) and ``known`` of every text.

    ``known`` is the share of the text's n-grams that mark the winner, without those expected from false
    positives; it is near 0 for a text in a language that the model has not learnt.
    Reads ``doc_id`` and ``text``, whole, and ignores other columns.  A text that is NULL or has no
    letter is ``und`` with score 0.  Ties go to the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _predict_task(shared), "doc_id long, lang_pred string, score double, known double")


def remainder(doc_id: str, parts: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_filters(docs.where(remainder("doc_id", 4) != 2))
    return identify_languages(docs, model).select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


ship_by_value(__name__)
