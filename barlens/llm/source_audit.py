"""Audit of how far the sources of a language diverge in the terms they use.

Each task sorts pointers to the beginnings of terms instead of the terms: it reads eight bytes at
every pointer, sorts by them, and goes on with the next eight bytes only among pointers that are
still equal.  Runs of equal pointers give the number of documents and the occurrences per source.
Spark sums them over all tasks, keeps the terms that enough documents hold, and compares the
sources' smoothed rates in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.llm.words import WordHasher, chunks, text_buffers
from barlens.session import fresh_dir

SLICE_BYTES = 8_000_000
DEEPEST = 64
SCALE = 1_000_000_000
PARTS = 64

# Divergence of the sources within each language, over the table documents.
SOURCE_DIVERGENCE_SQL = """
WITH d AS (SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
g AS (SELECT DISTINCT lang, source FROM d),
t AS (SELECT doc_id, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10),
v AS (SELECT lang, count(*) AS v, sum(n) AS total FROM k GROUP BY ALL),
c AS (SELECT lang, source, term, count(*) AS n FROM t SEMI JOIN k USING (lang, term) GROUP BY ALL),
s AS (SELECT g.lang, g.source, coalesce(sum(n), 0) AS total FROM g LEFT JOIN c ON g.lang = c.lang AND g.source = c.source GROUP BY ALL),
p AS (SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n,
             1 + (1000000000::HUGEINT * (coalesce(c.n, 0) + 2)) // (s.total + 2 * v.v) AS p,
             1 + (1000000000::HUGEINT * (k.n + 2)) // (v.total + 2 * v.v) AS q
      FROM s JOIN v USING (lang) JOIN k USING (lang)
      LEFT JOIN c ON c.lang = s.lang AND c.source = s.source AND c.term = k.term),
f AS (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
      FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(f.value, 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
      LEFT JOIN f ON f.lang = a.lang AND f.source = a.source AND f.item = b.source
      UNION ALL
      SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM r QUALIFY part = 'pair' OR rank <= 10
"""


def equal_terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number per pointer, the same for equal terms; a multikey quicksort with characters of eight bytes.

    Terms hold no zero byte.  Those that are still equal after ``DEEPEST`` bytes are compared whole.
    """
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    length, number = ends - starts, np.zeros(len(starts), np.int64)
    live, used = np.arange(len(starts)), 0
    for depth in range(0, DEEPEST, 8):
        key = eight[starts[live] + depth] & masks[np.minimum(length[live] - depth, 8)]
        order = np.lexsort((key, number[live])) if depth else np.argsort(key)
        live, key = live[order], key[order]
        run = number[live]
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (run[1:] != run[:-1])))[:len(live)]
        run = np.cumsum(new) - 1
        number[live] = used + run
        used += int(new.sum())
        live = live[(np.bincount(run)[run] > 1) & (length[live] > depth + 8)]
        if not len(live):
            return number
    names: dict[tuple[int, bytes], int] = {}
    for i in live.tolist():
        number[i] = names.setdefault((int(number[i]), data[starts[i] + DEEPEST:ends[i]].tobytes()), used + len(names))
    return number


def strings_at(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as strings."""
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    at = np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data[at])])


def _count_task(batches):
    """Rows (lang, source, term, n, docs) of every slice; the empty term counts the documents of a group."""
    terms = WordHasher(fold_case=True)
    terms.values[:65] = terms.values[91:97] = terms.values[123:128] = 0
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    names = ["lang", "source", "term", "n", "docs"]
    for batch in batches:
        lang, source = (batch.column(i).dictionary_encode() for i in (0, 1))
        wide = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        pairs, group, members = np.unique(wide, return_inverse=True, return_counts=True)
        langs, sources = (d.take(pa.array(i)) for d, i in ((lang.dictionary, pairs // max(1, len(source.dictionary))),
                                                           (source.dictionary, pairs % max(1, len(source.dictionary)))))
        yield pa.RecordBatch.from_arrays([langs, sources, pa.array([""] * len(pairs), pa.string()), pa.array(np.zeros(len(pairs), np.int64)), pa.array(members)], names)
        data, offsets = text_buffers(batch.column(2))
        for lo, hi in chunks(offsets, SLICE_BYTES):
            part = fold[data[offsets[lo]:offsets[hi]]]
            starts, ends = terms.spans(part, offsets[lo:hi + 1] - offsets[lo])
            if not len(starts):
                continue
            number = equal_terms(part, starts, ends)
            some = np.zeros(number.max() + 1, np.int64)
            some[number] = np.arange(len(number))
            by_group = np.argsort(group[lo:hi], kind="stable")
            place = np.empty(hi - lo, np.int64)
            place[by_group] = np.arange(hi - lo)
            doc = np.repeat(place, np.diff(np.searchsorted(starts, offsets[lo:hi + 1] - offsets[lo])))
            runs = np.sort(number * (hi - lo) + doc)
            term, owner = runs // (hi - lo), group[lo:hi][by_group][runs % (hi - lo)]
            first = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (owner[1:] != owner[:-1]))))
            docs = np.add.reduceat(np.concatenate(([1], runs[1:] != runs[:-1])).astype(np.int64), first)
            at = some[term[first]]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(owner[first])), sources.take(pa.array(owner[first])), strings_at(part, starts[at], ends[at]),
                 pa.array(np.diff(np.append(first, len(runs)))), pa.array(docs)], names)


def _distance_task(batches):
    """Per language, the distances of all pairs of sources summed over a task's terms."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        lang, rates = batch.column(0).dictionary_encode(), batch.column(1)
        flat, bounds = rates.flatten().to_numpy(), np.concatenate(([0], np.cumsum(rates.value_lengths().to_numpy())))
        for code, name in enumerate(lang.dictionary.to_pylist()):
            rows = np.flatnonzero(lang.indices.to_numpy() == code)
            n = int(bounds[rows[0] + 1] - bounds[rows[0]])
            p = flat[bounds[rows][:, None] + np.arange(n)]
            total = sums.setdefault(name, np.zeros((n, n), np.int64))
            for i in range(n):
                total[i] += ((p - p[:, i:i + 1]) ** 2 // (p + p[:, i:i + 1])).sum(axis=0)
    for name, total in sums.items():
        a, b = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array([name] * total.size, pa.string()), pa.array(a.ravel()), pa.array(b.ravel()), pa.array(total.ravel())],
                                         ["lang", "a", "b", "value"])


def rate(n: str, total: str, terms: str) -> str:
    """A smoothed rate in parts of ``SCALE``, in whole numbers of any size."""
    return f"1 + (cast({SCALE} as decimal(18, 0)) * cast({n} + 2 as decimal(19, 0))) div cast({total} + 2 * {terms} as decimal(20, 0))"


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """How every source differs from the other sources of its language, and by which terms.

    Reads ``text``, ``lang`` and ``source`` (NULL counts as empty) and ignores other columns; each row
    is a document, repeated rows too.  A language keeps the terms (runs of letters, A-Z in lower case)
    that ``min_docs`` of its documents hold.  Returns ``lang``, ``source``, ``part``, ``item``,
    ``value`` and ``rank``:

    * part ``pair``: each other source of the language and its distance, farthest first;
    * part ``term``: the ``top`` terms that the source uses more often than its language does.

    Ties go to the smaller item.  The distance of two rates p and q is (p - q)² / (p + q), rounded
    down.  Without kept terms all distances are 0.  An empty table gives no rows.
    """
    text = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    path = fresh_dir(docs.sparkSession, "source-terms")
    (text.mapInArrow(_count_task, "lang string, source string, term string, n long, docs long")
     .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
     .groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("by_source"))
     .where((F.col("docs") >= min_docs) | (F.col("term") == "")).write.parquet(path))
    table = docs.sparkSession.read.schema("lang string, term string, n long, docs long, by_source array<struct<source: string, n: long>>").parquet(path)
    kept = table.where("term <> ''").drop("docs")
    sizes = table.select("lang", F.inline("by_source")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = (sizes.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
             .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total")), "lang", "left"))
    # every language's terms are dealt over several parts, so that a large language is not joined in one task
    dealt = langs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    rates = (kept.withColumn("counts", F.map_from_entries("by_source")).withColumn("part", F.pmod(F.hash("term"), F.lit(PARTS))).join(dealt, ["lang", "part"])
             .select("lang", "term", "sources", "counts", F.expr(rate("n", "total", "terms")).alias("q"),
                     F.expr(f"transform(sources, s -> {rate('coalesce(counts[s.source], 0)', 's.total', 'terms')})").alias("p")))
    sums = (rates.select("lang", "p").mapInArrow(_distance_task, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("a", "one")).select("lang", "a", "one", F.posexplode("sources").alias("b", "other"))
             .where("a <> b").join(sums, ["lang", "a", "b"], "left")
             .select("lang", F.col("one.source").alias("source"), F.lit("pair").alias("part"), F.col("other.source").alias("item"),
                     F.coalesce("value", F.lit(0)).cast("long").alias("value")))
    marks = (rates.select("lang", "term", "q", "counts", F.explode(F.arrays_zip("sources", "p")).alias("x"))
             .where("x.p > q and counts[x.sources.source] > 0")
             .select("lang", F.col("x.sources.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"),
                     F.expr("((x.p - q) * (x.p - q)) div (x.p + q)").alias("value")))
    rank = F.row_number().over(W.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(marks.withColumn("rank", rank).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of all sources of the documents table within their languages."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))


ship_by_value(__name__)
