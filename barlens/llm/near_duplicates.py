"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every document is a set of hashed word shingles.  Independent trees branch the documents by
their minwise tokens: a node holds the documents that agree on all tokens of its path, and a
node with too many documents branches again on a further token.  There are enough trees for two
near copies to meet even if all their nodes branch to the last depth.  Within the nodes documents are
compared and each link is confirmed on the full sets.  Sets that are equal are one node member,
however many documents share them, and a node first links its members to its smallest one, so a
large group of near copies costs a pair per member.  Nodes whose members are still apart after
that are compared exhaustively; a large one is cut into blocks, and each pair of blocks is a group
of its own, except where both belong to the main component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.llm.words import WordHasher, chunks, mix, pair_hash, text_buffers
from barlens.session import fresh_dir

RECALL = 0.9999
FIRST_DEPTH = 3
LAST_DEPTH = 6
NODE_LIMIT = 50


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer than ``width`` words make one shingle."""
    hasher = WordHasher(fold_case=True)
    data, offsets = text_buffers(texts)
    for lo, hi in chunks(offsets):
        w = hasher.words(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
        h = w.hashes
        rolled = h.copy()
        for k in range(1, width):
            rolled[:len(h) - k] = pair_hash(rolled[:len(h) - k], h[k:])
        for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
            if b - a >= width:
                s = np.sort(rolled[a:b - width + 1])
                yield s[np.concatenate(([True], s[1:] != s[:-1]))]
            elif b > a:
                one = h[a:a + 1]
                for k in range(a + 1, b):
                    one = pair_hash(one, h[k:k + 1])
                yield mix(one + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def trees_needed(percent: int, depth: int, recall: float) -> int:
    """Trees in which two sets with this similarity agree on a path of ``depth`` tokens at least once, with probability ``recall``."""
    apart = 1 - (percent / 100) ** depth
    return max(1, math.ceil(math.log(1 - recall) / math.log(apart))) if apart > 0 else 1


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x8CB92BA72F3D8DD7)) | np.uint64(1)


def _sketch_task(width: int, trees: int, depth: int):
    def run(batches):
        factors = _multipliers(trees * depth)
        for batch in batches:
            sizes, keys, sketches = [], [], []
            pending: list[np.ndarray] = []

            def flush():
                starts = np.cumsum([0] + [len(s) for s in pending[:-1]])
                flat = np.concatenate(pending)
                tokens = np.empty((len(pending), len(factors)), np.uint32)
                for j, f in enumerate(factors):
                    tokens[:, j] = np.minimum.reduceat(((flat * f) >> np.uint64(32)).astype(np.uint32), starts)
                sketches.extend(t.tobytes() for t in tokens)
                pending.clear()

            for s in shingle_sets(batch.column(1), width):
                sizes.append(len(s))
                keys.append(int(mix(s).sum(dtype=np.uint64)).to_bytes(8, "little") + int((s * s).sum(dtype=np.uint64)).to_bytes(8, "little"))
                pending.append(s if len(s) else np.zeros(1, np.uint64))
                if sum(map(len, pending[-1:])) > 100_000 or len(pending) >= 300:
                    flush()
            if pending:
                flush()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "sketch"])
    return run


def _path_task(trees: int, depth: int, first: int):
    """Per document and tree, the node keys from the first depth to the last."""
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, trees, depth).astype(np.uint64)
            key = np.broadcast_to(mix(np.arange(1, trees + 1, dtype=np.uint64)), tokens.shape[:2]).copy()
            levels = []
            for d in range(depth):
                key = pair_hash(key, tokens[:, :, d])
                if d + 1 >= first:
                    levels.append(key)
            flat = np.stack(levels, axis=2).astype(np.int64).reshape(-1)
            n, k = len(flat), len(levels)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(0).to_numpy(zero_copy_only=False), trees)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, n + 1, k, dtype=np.int32)), pa.array(flat))], ["doc_id", "path"])
    return run


def _set_task(width: int):
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), width)], pa.binary())], ["doc_id", "shingles"])
    return run


def _confirm_task(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def shared_counts(left: list[np.ndarray], right: list[np.ndarray], tile: int = 4096) -> np.ndarray:
    """Number of common elements of every left and right set, as products of 0/1 membership tiles."""
    values = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        both = np.isin(flat, values)
        column = np.searchsorted(values, flat[both])
        order = np.argsort(column, kind="stable")
        return row[both][order], column[order]

    def members(n: int, row: np.ndarray, column: np.ndarray, lo: int) -> np.ndarray:
        a, b = np.searchsorted(column, (lo, lo + tile))
        out = np.zeros((n, tile), np.float32)
        out[row[a:b], column[a:b] - lo] = 1
        return out

    x = entries(left)
    y = x if right is left else entries(right)
    out = np.zeros((len(left), len(right)), np.float32)
    for lo in range(0, len(values), tile):
        m = members(len(left), *x, lo)
        out += m @ (m if right is left else members(len(right), *y, lo)).T
    return out.astype(np.int64)


def _apart_task(percent: int):
    """Links between members of two blocks, or of one, in different components: one per member and component it touches."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, comp, block = (table[c].to_numpy() for c in ("doc_id", "component_id", "block"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
        if not len(a) or not len(b):
            return schema.empty_table()
        left = [sets[i] for i in a]
        shared = shared_counts(left, left if low == high else [sets[i] for i in b])
        n = np.array([len(s) for s in sets])
        apart = comp[a][:, None] < comp[b][None, :] if low == high else comp[a][:, None] != comp[b][None, :]
        i, j = np.nonzero((100 * shared >= percent * (n[a][:, None] + n[b][None, :] - shared)) & apart)
        _, first = np.unique(np.stack((i, comp[b][j])), axis=1, return_index=True)
        return pa.table({"a": ids[a[i[first]]], "b": ids[b[j[first]]]}, schema=schema)
    return run


def _block_pairs(labelled: DataFrame, limit: int) -> DataFrame:
    """Members of nodes with several components, dealt to pairs of blocks (node, low, high) of about ``limit`` members each.

    A node of up to ``limit`` members is one block.  In a larger one the main component has blocks of
    its own, which meet all others but not each other.
    """
    parts = labelled.groupBy("node", "component_id").agg(F.count("*").alias("n"))
    mixed = (parts.groupBy("node").agg(F.sum("n").alias("size"), F.count("*").alias("components"), F.max(F.struct("n", "component_id")).alias("main"))
             .where("components > 1 and size > 2")
             .select("node", F.col("main.component_id").alias("main"),
                     F.when(F.col("size") <= limit, 0).otherwise(F.ceil(F.col("main.n") / limit)).cast("int").alias("mains"),
                     F.when(F.col("size") <= limit, 1).otherwise(F.ceil((F.col("size") - F.col("main.n")) / limit)).cast("int").alias("others")))
    in_main = (F.col("component_id") == F.col("main")) & (F.col("mains") > 0)
    block = F.when(in_main, F.col("others") + F.pmod(F.hash("doc_id"), F.greatest("mains", F.lit(1)))).otherwise(F.pmod(F.hash("doc_id"), "others"))
    partners = F.sequence(F.lit(0), F.col("others") - 1 + F.when(in_main, 0).otherwise(F.col("mains")))
    return (labelled.join(mixed, "node").withColumn("block", block).withColumn("partner", F.explode(partners))
            .select("node", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"), "block", "doc_id", "component_id"))


def _store(df: DataFrame, purpose: str) -> DataFrame:
    """Write to the shared folder and read back: later steps neither recompute nor depend on executors."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every id in ``links`` (a, b): columns ``doc_id`` and ``component_id``, the smallest id reachable.

    Alternately links each id's larger and smaller neighbours to its smallest neighbour until the
    links form stars.  Each step is an aggregation and a join, and its result is written out.
    """
    edges = _store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        edges = _store(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("a").alias("doc_id")).agg(F.min("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component_id")).distinct())


def _nodes(sketches: DataFrame, trees: int, first: int, last: int, limit: int) -> DataFrame:
    """Members (node, doc_id) of every node with two documents or more; large nodes branch to the last depth."""
    rest = sketches.select("doc_id", "sketch").mapInArrow(_path_task(trees, last, first), "doc_id long, path array<long>")
    out = None
    for k in range(last - first + 1):
        here = rest.withColumn("node", F.col("path")[k])
        sizes = _store(here.groupBy("node").agg(F.count("*").alias("size")).where("size > 1"), "node-sizes")
        branches = k < last - first
        done = here.select("node", "doc_id").join(sizes.where(F.col("size") <= limit) if branches else sizes, "node", "left_semi")
        out = done if out is None else out.unionByName(done)
        if branches:
            crowded = _store(sizes.where(F.col("size") > limit).select("node"), "crowded")
            if crowded.isEmpty():
                break
            rest = _store(here.join(crowded, "node", "left_semi").select("doc_id", "path"), "paths")
    return out


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, recall: float = RECALL, first_depth: int = FIRST_DEPTH,
                    last_depth: int = LAST_DEPTH, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` or more.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id reachable over links) and ``kept`` for every row.  ASCII
    letters are compared in lower case.  A text without words, or NULL, has an empty set and stays
    alone.  Fewer words than ``width`` are one shingle.  Rows with a NULL ``doc_id`` are returned
    with a NULL component and ``kept`` true.  Repeated rows belong to one component.  Two documents
    with just this similarity are compared with a probability of ``recall`` or more.
    """
    trees = trees_needed(percent, last_depth, recall)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = _store(texts.mapInArrow(_sketch_task(width, trees, last_depth),
                                       "doc_id long, n_shingles long, set_key binary, sketch binary"), "sketches")
    reps = _store(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "n_shingles")
                  .agg(F.min_by(F.struct("doc_id", "sketch"), "doc_id").alias("r")).select("set_key", "n_shingles", "r.doc_id", "r.sketch"), "sets")
    nodes = _store(_nodes(reps, trees, first_depth, last_depth, node_limit), "nodes")
    heads = nodes.groupBy("node").agg(F.min("doc_id").alias("a"), F.count("*").alias("size")).where("size > 1").drop("size")
    members = _store(nodes.join(heads, "node").select("node", "a", F.col("doc_id").alias("b")), "members")
    pairs = members.where("a <> b").select("a", "b").distinct()
    near = members.select(F.col("b").alias("doc_id")).distinct()
    sets = _store(texts.join(near, "doc_id", "left_semi").mapInArrow(_set_task(width), "doc_id long, shingles binary")
                  .dropDuplicates(["doc_id"]), "shingles")

    def confirmed(candidates: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
        return (candidates.join(left, "a").join(right, "b").select("a", "b", "x", "y")
                .mapInArrow(_confirm_task(percent), "a long, b long"))

    links = _store(confirmed(pairs), "confirmed")
    found = _store(connected_components(links), "components")
    labelled = (members.select("node", F.col("b").alias("doc_id")).join(found, "doc_id", "left")
                .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    apart = (_block_pairs(labelled, 10 * node_limit).join(sets, "doc_id").select("node", "low", "high", "block", "doc_id", "component_id", "shingles")
             .groupBy("node", "low", "high").applyInArrow(_apart_task(percent), "a long, b long"))
    links = links.unionByName(apart)
    groups = connected_components(links)
    by_set = reps.join(groups, "doc_id", "left").select(
        "set_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_key").join(by_set, ["set_key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, similarity 0.85 or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=85)


ship_by_value(__name__)
