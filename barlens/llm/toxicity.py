"""Toxicity scores from a factorization machine over hashed terms.

A text's features are its distinct terms (runs of letters, in lower case) and their beginnings,
each a 64-bit hash.  Besides a weight per feature the model learns a small vector per feature,
and the products of these vectors score pairs of terms that matter only together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.llm.language_id import remainder
from barlens.llm.words import WordHasher, chunks, mix, text_buffers

BEGINNINGS = (4, 5, 6)
TABLE_BITS = 18


class FactorizationMachine(NamedTuple):
    """Sorted feature hashes with their weights and vectors, and the constant term."""

    keys: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def term_features(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of all terms in order, and the text each belongs to."""
    starts, ends = hasher.spans(data, offsets)
    sums = hasher.prefix_sums(data)
    text = np.searchsorted(offsets, starts, "right") - 1
    hashes, owners = [mix((sums[ends] - sums[starts]) * hasher.down[starts])], [text]
    for n in BEGINNINGS:
        long = ends - starts > n
        s = starts[long]
        hashes.append(mix((sums[s + n] - sums[s]) * hasher.down[s] + np.uint64(n)))
        owners.append(text[long])
    return np.concatenate(hashes), np.concatenate(owners)


def letter_hasher() -> WordHasher:
    """A hasher whose terms end at every ASCII sign that is no letter."""
    hasher = WordHasher(fold_case=True)
    hasher.values[:65] = hasher.values[91:97] = hasher.values[123:128] = 0
    return hasher


def _distinct(h: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((h, owner))
    h, owner = h[order], owner[order]
    new = np.concatenate(([True], (h[1:] != h[:-1]) | (owner[1:] != owner[:-1])))[:len(h)]
    return h[new], owner[new]


def select_features(h: np.ndarray, toxic: np.ndarray, share: float, most: int) -> np.ndarray:
    """Features found in toxic texts clearly more, or less, often than chance would have it; the clearest ``most``."""
    keys, at = np.unique(h, return_inverse=True)
    total, bad = np.bincount(at, minlength=len(keys)), np.bincount(at, toxic, len(keys))
    z = (bad - total * share) / np.sqrt(np.maximum(total * share * (1 - share), 1e-9))
    clear = np.flatnonzero((np.abs(z) > 5) & (total >= 4))
    return np.sort(keys[clear[np.argsort(-np.abs(z[clear]), kind="stable")[:most]]])


def fit_machine(keys: np.ndarray, column: np.ndarray, row: np.ndarray, label: np.ndarray, rank: int, steps: int, seed: int) -> FactorizationMachine:
    """Fit by gradient steps on the logistic loss of all rows, each weight with its own step size."""
    rng = np.random.default_rng(seed)
    w, v = np.zeros(len(keys)), rng.normal(0, 0.05, (len(keys), rank))
    share = min(max(label.mean(), 1e-3), 1 - 1e-3)
    b, gw, gv, gb = float(np.log(share / (1 - share))), np.full(len(keys), 1e-8), np.full(v.shape, 1e-8), 1e-8
    n = len(label)

    def by_row(x: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(row, x[:, f], n) for f in range(x.shape[1])], axis=1)

    for _ in range(steps):
        used = v[column]
        total = by_row(used)
        score = b + np.bincount(row, w[column], n) + 0.5 * (total ** 2 - by_row(used ** 2)).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / n
        dw = np.bincount(column, error[row], len(keys)) + 1e-6 * w
        pull = error[row][:, None] * (total[row] - used)
        dv = np.stack([np.bincount(column, pull[:, f], len(keys)) for f in range(rank)], axis=1) + 1e-5 * v
        db = error.sum()
        gw, gv, gb = gw + dw ** 2, gv + dv ** 2, gb + db ** 2
        w, v, b = w - 0.5 * dw / np.sqrt(gw), v - 0.05 * dv / np.sqrt(gv), b - 0.1 * db / np.sqrt(gb)
    return FactorizationMachine(keys, w, v, float(b))


def _train_task(most: int, rank: int, steps: int, seed: int):
    def run(table: pa.Table) -> pa.Table:
        label = table["toxic"].to_numpy().astype(float)
        data, offsets = text_buffers(table["text"])
        hasher, found = letter_hasher(), []
        for lo, hi in chunks(offsets):
            h, owner = _distinct(*term_features(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], hasher))
            found.append((h, owner + lo))
        h, row = (np.concatenate(x) for x in zip(*found))
        keys = select_features(h, label[row], label.mean(), most)
        at = np.searchsorted(keys, h)
        live = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == h) if len(keys) else np.zeros(0, np.int64)
        m = fit_machine(keys, at[live], row[live], label, rank, steps, seed)
        return pa.table({"key": keys.astype(np.int64), "weight": m.weights, "vector": pa.array(list(m.vectors), pa.list_(pa.float64())),
                         "bias": np.full(len(keys), m.bias)})
    return run


def train_toxicity(labelled: DataFrame, max_rows: int = 12_000, max_features: int = 4_000, rank: int = 8, steps: int = 300, seed: int = 7) -> FactorizationMachine:
    """Learn from columns ``doc_id``, ``text`` and ``toxic`` (0 or 1); rows with a NULL label teach nothing.

    Fits on a sample of at most ``max_rows`` labelled rows, those whose seeded hashes of doc_id are
    smallest; it makes one task of bounded size.  Without rows or clear features every score is 0.
    """
    known = labelled.where("toxic in (0, 1)").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    cut = known.select(F.xxhash64("doc_id", F.lit(seed)).alias("h")).orderBy("h").limit(max_rows).agg(F.max("h")).first()[0]
    if cut is None:
        return FactorizationMachine(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, rank)), -30.0)
    sample = known.where(F.xxhash64("doc_id", F.lit(seed)) <= cut)
    rows = (sample.groupBy(F.lit(0).alias("all")).applyInArrow(_train_task(max_features, rank, steps, seed),
                                                              "key long, weight double, vector array<double>, bias double")).toPandas()
    if not len(rows):
        return FactorizationMachine(np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, rank)), -30.0)
    rows = rows.assign(key=rows["key"].to_numpy().astype(np.uint64)).sort_values("key")
    return FactorizationMachine(rows["key"].to_numpy(np.uint64), rows["weight"].to_numpy(), np.stack(rows["vector"].to_numpy()), float(rows["bias"].iloc[0]))


def machine_scores(m: FactorizationMachine, h: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Score of each of ``n`` texts from its feature hashes."""
    near = np.zeros(1 << TABLE_BITS, bool)
    near[(m.keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = True
    maybe = np.flatnonzero(near[(h >> np.uint64(64 - TABLE_BITS)).astype(np.int64)])
    h, owner = h[maybe], owner[maybe]
    at = np.minimum(np.searchsorted(m.keys, h), max(len(m.keys) - 1, 0))
    live = m.keys[at] == h if len(m.keys) else np.zeros(len(h), bool)
    at, owner = _distinct(at[live].astype(np.uint64), owner[live])
    at = at.astype(np.int64)
    score = m.bias + np.bincount(owner, m.weights[at], n)
    for f in range(m.vectors.shape[1]):
        x = m.vectors[at, f]
        score += 0.5 * (np.bincount(owner, x, n) ** 2 - np.bincount(owner, x ** 2, n))
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def _score_task(shared):
    def run(batches):
        model, hasher = FactorizationMachine(*shared.value), letter_hasher()
        for batch in batches:
            data, offsets = text_buffers(batch.column(1))
            scores = [machine_scores(model, *term_features(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], hasher), hi - lo)
                      for lo, hi in chunks(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))], ["doc_id", "score"])
    return run


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id`` and ``score`` (0 to 1) of every whole text; a NULL or empty text has the score of no features.

    Reads ``doc_id`` and ``text`` and ignores other columns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_score_task(shared), "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = train_toxicity(docs.select("doc_id", "text").join(labels, "doc_id").where(remainder("doc_id", 3) != 1))
    return (score_toxicity(docs, model)
            .select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


ship_by_value(__name__)
