"""Ranked lexical search of many texts at once by a dual tree.

Every document becomes a vector with the saturated frequency of each term that the searched items
use, and every item a vector with the weights of its terms.  Both are put into trees whose nodes
hold the largest value of each coordinate, so the product of two nodes bounds the score of every
item below one with every document below the other.  A pair of nodes is left as soon as this bound
is lower than the weakest of the best scores that each item has so far; scores are whole numbers,
so nothing is lost.  Tasks search their own documents, and Spark merges the best of all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.llm.words import WordHasher, chunks, text_buffers
from barlens.session import fresh_dir

BLOCK_ITEMS = 1024
BLOCK_TERMS = 8192
CELLS = 3_000_000
DOC_LEAF, FAN = 4, 16
TABLE_BITS = 18

# The twenty documents that rank highest for each benchmark item.
BENCHMARK_MATCHES_SQL = """
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM documents),
q AS (SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                '[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)),
n AS (SELECT doc_id, count(*) AS n FROM t GROUP BY ALL),
a AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM n),
m AS (SELECT doc_id, 75 + (25 * n * docs) // terms AS m FROM n, a),
f AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY ALL),
w AS (SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w FROM f, a GROUP BY ALL),
s AS (SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * m))) AS BIGINT) AS score
      FROM q JOIN w USING (term) JOIN f USING (term) JOIN m USING (doc_id) GROUP BY ALL HAVING score > 0)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM s QUALIFY rank <= 20
"""


def term_hasher() -> WordHasher:
    """A hasher whose terms are runs of ASCII letters and digits and all other signs beyond ASCII."""
    hasher = WordHasher(fold_case=True)
    hasher.values[:48] = hasher.values[58:65] = hasher.values[91:97] = hasher.values[123:128] = 0
    return hasher


def _lists(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))


def _term_task(vocabulary: np.ndarray | None):
    """Rows (id, n, terms, counts): a text's number of terms, and how often it has each; only those in a sorted ``vocabulary`` if given, by their places in it."""
    def run(batches):
        hasher, near = term_hasher(), np.zeros(1 << TABLE_BITS, bool)
        if vocabulary is not None:
            near[(vocabulary >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            for lo, hi in chunks(offsets):
                w = hasher.words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                n, h = np.diff(w.first), w.hashes
                owner = np.repeat(np.arange(hi - lo), n)
                if vocabulary is not None:
                    maybe = np.flatnonzero(near[(h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
                    at = np.minimum(np.searchsorted(vocabulary, h[maybe]), max(len(vocabulary) - 1, 0))
                    live = vocabulary[at] == h[maybe] if len(vocabulary) else np.zeros(0, bool)
                    h, owner = at[live].astype(np.uint64), owner[maybe[live]]
                order = np.lexsort((h, owner))
                h, owner = h[order], owner[order]
                first = np.flatnonzero(np.concatenate(([True], (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])))[:len(h)])
                bounds = np.searchsorted(owner[first], np.arange(hi - lo + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[lo:hi], pa.array(n), _lists(bounds, h[first].view(np.int64)), _lists(bounds, np.diff(np.append(first, len(h))))],
                    ["id", "n", "terms", "counts"])
    return run


TERMS_SCHEMA = "id long, n long, terms array<long>, counts array<long>"


def item_blocks(rows: Iterable) -> Iterator[list]:
    """Items in blocks of at most ``BLOCK_ITEMS`` items and ``BLOCK_TERMS`` terms; an item with more terms stands alone."""
    block, terms = [], 0
    for row in rows:
        if block and (len(block) == BLOCK_ITEMS or terms + len(row.terms) > BLOCK_TERMS):
            yield block
            block, terms = [], 0
        block.append(row)
        terms += len(row.terms)
    if block:
        yield block


def tree_order(x: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the rows that brings like ones together: halves lean towards one of two unlike rows, down to ``leaf`` rows."""
    if len(x) <= leaf:
        return np.arange(len(x))
    a = x[np.argmin(x @ x.sum(axis=0))]
    b = x[np.argmin(x @ a)]
    order = np.argsort(x @ (a - b), kind="stable")
    half = -(-len(x) // (2 * leaf)) * leaf
    return np.concatenate([part[tree_order(x[part], leaf)] for part in (order[:half], order[half:])])


def node_maxima(x: np.ndarray, size: int) -> np.ndarray:
    """The largest value of each coordinate among every ``size`` consecutive rows."""
    return np.maximum.reduceat(x, np.arange(0, len(x), size), axis=0)


class BestMatches:
    """The best ``k`` documents of every item so far; ``items`` holds a row of term weights per item, in tree order."""

    def __init__(self, items: np.ndarray, k: int) -> None:
        self.k, self.width, self.tops = k, items.shape[1], node_maxima(items, FAN)
        self.terms = [np.flatnonzero(x) for x in items]
        self.weights = [x[used] for x, used in zip(items, self.terms)]
        self.weakest = np.ones(len(items), np.int64)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]

    def search(self, ids: np.ndarray, bounds: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Meet the items' tree with one of documents, given by the saturated frequency ``value`` of each ``term``.

        Document i has the terms from ``bounds[i]`` to ``bounds[i + 1]``, at least one.  Those drawn to
        the same items come together in the tree.
        """
        pull = np.add.reduceat(self.tops.T[term] * value[:, None], bounds[:-1])
        order = tree_order(pull, DOC_LEAF)
        docs, ids = np.zeros((len(ids), self.width), self.tops.dtype), ids[order]
        docs[np.repeat(np.argsort(order), np.diff(bounds)), term] = value
        leaves = node_maxima(docs, DOC_LEAF)
        least = np.minimum.reduceat(self.weakest, np.arange(0, len(self.weakest), FAN))
        pairs = self.tops @ node_maxima(leaves, FAN).T >= least[:, None]
        docs, leaves = np.ascontiguousarray(docs.T), np.ascontiguousarray(leaves.T)
        for top in np.flatnonzero(pairs.any(axis=1)).tolist():
            below = np.repeat(pairs[top], FAN)[:leaves.shape[1]]
            for item in range(top * FAN, min((top + 1) * FAN, len(self.terms))):
                used, weight = self.terms[item], self.weights[item]
                near = below & (weight @ leaves[used] >= self.weakest[item])
                if near.any():
                    at = np.flatnonzero(np.repeat(near, DOC_LEAF)[:len(ids)])
                    self._keep(item, (weight @ docs[used][:, at]).astype(np.int64), ids[at])

    def _keep(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take up the documents that reach the item's weakest score."""
        good = scores >= self.weakest[item]
        s, d = (np.concatenate(x) for x in zip(self.found[item], (scores[good], ids[good])))
        best = np.lexsort((d, -s))[:self.k]
        self.found[item] = s[best], d[best]
        if len(best) == self.k:
            self.weakest[item] = s[best[-1]]


def _search_task(shared, docs: int, terms: int, k: int):
    def run(batches):
        names, items = shared.value
        best = BestMatches(items, k)
        for batch in batches:
            ids, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            bounds = np.concatenate(([0], np.cumsum(batch.column(2).value_lengths().to_numpy())))
            term, tf = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            m = np.array([75 + 25 * x * docs // terms for x in n.tolist()], np.int64)
            value = 1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(m, np.diff(bounds)))
            step = max(DOC_LEAF, CELLS // best.width)
            for lo in range(0, len(ids), step):
                hi = min(lo + step, len(ids))
                part = slice(bounds[lo], bounds[hi])
                best.search(ids[lo:hi], bounds[lo:hi + 1] - bounds[lo], term[part], value[part])
        for name, (score, doc) in zip(names, best.found):
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(doc), pa.int64()), pa.array(doc), pa.array(score)], ["item", "doc_id", "score"])
    return run


def _holders_task(width: int):
    """Rows (term, docs): how many of a task's documents hold each term."""
    def run(batches):
        held = np.zeros(width, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=width)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(held)), pa.array(held[held > 0])], ["term", "docs"])
    return run


def search_block(docs: DataFrame, block: list, k: int) -> DataFrame:
    """The best ``k`` documents of each item in a block: ``item``, ``doc_id`` and ``score``, with some that other tasks beat."""
    spark = docs.sparkSession
    vocabulary = np.unique(np.concatenate([np.array(r.terms, np.int64) for r in block]).view(np.uint64))
    path = fresh_dir(spark, "term-vectors")
    docs.mapInArrow(_term_task(vocabulary), TERMS_SCHEMA).write.parquet(path)
    vectors = spark.read.schema(TERMS_SCHEMA).parquet(path)
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    weight = np.zeros(len(vocabulary), np.int64)
    for r in vectors.select("terms").mapInArrow(_holders_task(len(vocabulary)), "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        weight[r.term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * r.docs + 1)))
    items = np.zeros((len(block), len(vocabulary)), np.int64)
    for i, r in enumerate(block):
        at = np.searchsorted(vocabulary, np.array(r.terms, np.int64).view(np.uint64))
        items[i, at] = np.array(r.counts, np.int64) * weight[at]
    # no saturated frequency exceeds a million; doubles are exact, and faster, up to 2**53
    if int(items.max(axis=0).sum()) * 1_000_000 < 1 << 53:
        items = items.astype(float)
    order = tree_order(items, FAN)
    shared = spark.sparkContext.broadcast(([block[i].id for i in order], items[order]))
    return (vectors.where("id is not null and size(terms) > 0")
            .mapInArrow(_search_task(shared, total.docs, total.terms or 1, k), "item long, doc_id long, score long"))


def lexical_matches(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Reads ``doc_id`` and ``text`` of all documents, and ``item_id`` and ``text`` of all items; other
    columns are ignored.  Terms are runs of letters and digits, A-Z in lower case.  Documents that share
    no term of weight with an item aren't returned for it, and equal scores rank by ascending
    doc_id.  NULL and empty texts have no terms and match nothing.  Repeated item rows count once, and
    different texts with the same item_id make one item.  Documents with repeated ids are ranked one
    by one; those with a NULL id only count in the statistics.
    Items pass through the driver in blocks of bounded size, and each block meets all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    asked = (items.select(F.col("item_id").cast("long").alias("id"), "text").distinct().mapInArrow(_term_task(None), TERMS_SCHEMA)
             .select("id", F.inline(F.arrays_zip("terms", "counts"))).groupBy("id", "terms").agg(F.sum("counts").alias("counts"))
             .groupBy("id").agg(F.collect_list(F.struct("terms", "counts")).alias("all")).select("id", "all.terms", "all.counts"))
    path = fresh_dir(spark, "matches")
    spark.createDataFrame([], "item long, doc_id long, score long").write.parquet(path)
    for block in item_blocks(asked.toLocalIterator()):
        search_block(texts, block, k).write.mode("append").parquet(path)
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (spark.read.schema("item long, doc_id long, score long").parquet(path).withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("item").alias("item_id"), "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item, to find training texts that give its answers away."""
    return lexical_matches(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


ship_by_value(__name__)
