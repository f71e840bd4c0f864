"""Mixing sources to target weights by a min-cost flow over membership patterns.

Documents can belong to several sources.  Those with the same set of sources form a pattern, and
only patterns enter the flow: a pattern offers its words once for free, and again at a cost that
rises with each repetition; edges lead to the pattern's sources, and each source asks for its
target.  The cheapest flow says how many words each pattern gives.  Documents are then chosen in a
seeded order until their pattern's share is almost reached, and of some that were held back those
are added whose sizes close the gap best.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from barlens.functions.shipping import ship_by_value
from barlens.session import fresh_dir

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 4096
PASSES = 4
HELD_BACK = 256


def source_targets(sizes: dict[str | None, int], weights: list[float], share: float, most: float, least: float = 0) -> dict[str | None, float]:
    """Each source's words in the mix: ``share`` times all words, divided by weight.

    Weights repeat over the sources in code point order, NULL last.  No source gets less than ``least``
    or more than ``most`` times its words; the others share the difference by weight, until all are
    within these bounds.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-8")) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, rest, left = {}, names, share * sum(sizes.values())
    while rest:
        total = sum(weight[s] for s in rest)
        wanted = {s: left * weight[s] / total if total else 0.0 for s in rest}
        bound = {s: min(max(wanted[s], least * sizes[s]), most * sizes[s]) for s in rest}
        raised = sum(bound.values()) > sum(wanted.values())
        fixed = [s for s in rest if (bound[s] > wanted[s] if raised else bound[s] < wanted[s])]
        if not fixed:
            target |= bound
            break
        target |= {s: bound[s] for s in fixed}
        left = max(0.0, left - sum(bound[s] for s in fixed))
        rest = [s for s in rest if s not in target]
    return target


def route_patterns(patterns: dict[tuple, int], targets: dict, most: int) -> dict[tuple, float]:
    """Words each pattern gives in the cheapest flow that fills the sources' targets as far as possible.

    The k-th repetition of a pattern's words costs k, so repetitions are spread evenly.  Augments
    along cheapest paths, found with potentials.
    """
    nodes = ["from", "to", *(("p", p) for p in patterns), *(("s", s) for s in targets)]
    number = {n: i for i, n in enumerate(nodes)}
    edges: list[list[float]] = []
    out: list[list[int]] = [[] for _ in nodes]

    def edge(a, b, room, cost):
        for u, v, r, c in ((number[a], number[b], room, cost), (number[b], number[a], 0.0, -cost)):
            out[u].append(len(edges))
            edges.append([v, r, c])

    for p, size in patterns.items():
        for k in range(most):
            edge("from", ("p", p), float(size), k)
        for s in p:
            edge(("p", p), ("s", s), float("inf"), 0)
    for s, words in targets.items():
        edge(("s", s), "to", float(words), 0)
    potential = [0.0] * len(nodes)
    while True:
        far, via, queue = [float("inf")] * len(nodes), [-1] * len(nodes), [(0.0, 0)]
        far[0] = 0.0
        while queue:
            d, u = heapq.heappop(queue)
            if d > far[u]:
                continue
            for e in out[u]:
                v, room, cost = edges[e]
                if room > 1e-6 and (new := d + cost + potential[u] - potential[v]) < far[v] - 1e-9:
                    far[v], via[v] = new, e
                    heapq.heappush(queue, (new, v))
        if far[1] == float("inf"):
            break
        potential = [p + min(d, far[1]) for p, d in zip(potential, far)]
        path, u = [], 1
        while u:
            path.append(via[u])
            u = edges[via[u] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow
    return {p: sum(edges[e ^ 1][1] for e in out[number["from"]] if edges[e][0] == number[("p", p)]) for p in patterns}


def choose_up_to(items: DataFrame, quotas: DataFrame) -> DataFrame:
    """Items (``key``, ``item``, ``size``, ``rank``) in rank order while their sizes sum to the key's ``quota`` at most.

    Ranks are uniform in [0, 1).  Sizes are summed per slice of ranks first, so only the slice in
    which a quota ends is put in order, and no task sorts a whole key.  Items larger than the quota
    are passed over.  ``quotas`` has a row per key and is broadcast, so that a large key's items are
    not dealt to one task; it must fit the driver.
    """
    open_items = items.join(F.broadcast(quotas), "key").where("size <= quota").withColumn("slice", F.floor(F.col("rank") * BUCKETS))
    ahead = W.partitionBy("key").orderBy("slice")
    slices = (open_items.groupBy("key", "slice").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(ahead) - F.col("words")))
    within = W.partitionBy("key", "slice").orderBy("rank", "item").rowsBetween(W.unboundedPreceding, 0)
    placed = open_items.join(slices, ["key", "slice"]).where("before < quota")
    whole = placed.where("before + words <= quota")
    cut = placed.where("before + words > quota").withColumn("sum", F.sum("size").over(within)).where("before + sum <= quota")
    return whole.select("key", "item", "size").unionByName(cut.select("key", "item", "size"))


def closest_choice(sizes: np.ndarray, wanted: int) -> np.ndarray:
    """Which sizes to add up to come as near to ``wanted`` as possible; notes for every sum the size that reached it first."""
    last = min(int(sizes.sum()), 2 * wanted)
    reached, by = np.zeros(last + 1, bool), np.zeros(last + 1, np.int16)
    reached[0] = True
    for i, size in enumerate(sizes.tolist()):
        if size <= last:
            new = reached[:last + 1 - size] & ~reached[size:]
            by[size:][new] = i
            reached[size:] |= new
        if wanted <= last and reached[wanted]:
            break
    sums, chosen = np.flatnonzero(reached), np.zeros(len(sizes), bool)
    left = int(sums[np.abs(sums - wanted).argmin()])
    while left:
        chosen[by[left]] = True
        left -= int(sizes[by[left]])
    return chosen


def _close_gap(items: pd.DataFrame) -> pd.DataFrame:
    items = items.sort_values(["rank", "item"], ignore_index=True)
    return items.loc[closest_choice(items["size"].to_numpy(), round(items["gap"].iloc[0])), ["key", "item", "size"]]


def _store(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: int = 2, least: int = 0, seed: int = 11) -> DataFrame:
    """How often each document enters the mix.

    Reads ``doc_id``, ``text`` and ``source`` (a string, or an array of strings for documents of
    several sources) and returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of
    the document's source, summed over several) and ``taken``: a multiple of ``size``, at least
    ``least`` and at most ``most`` times it.  About ``HELD_BACK`` documents of every pattern are held back to
    close the gap to its share; a pattern with fewer comes as near as its documents allow.  Documents without words, NULL texts among them, take nothing.  A NULL source is
    a source of its own.  Rows that repeat a doc_id and source share one choice.  The number of distinct
    patterns must fit the driver; their documents never get there.
    """
    several = dict(docs.dtypes)["source"].startswith("array")
    pattern = F.when(F.size(F.coalesce("source", F.array())) > 0, F.array_sort(F.array_distinct("source"))).otherwise(F.array(F.lit(None).cast("string"))) \
        if several else F.array(F.col("source").cast("string"))
    words = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("long")
    items = _store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), pattern.alias("pattern"), words.alias("size")), "mix")
    sums = items.groupBy("pattern").agg(F.sum("size").alias("size"), F.count_if(F.col("size") > 0).alias("n")).collect()
    patterns, members = {tuple(r["pattern"]): r["size"] for r in sums}, {tuple(r["pattern"]): r["n"] for r in sums}
    sizes: dict = {}
    for p, n in patterns.items():
        for s in p:
            sizes[s] = sizes.get(s, 0) + n
    once = sum(patterns.values()) / max(1, sum(sizes.values()))
    targets = source_targets(sizes, weights, share * once, most, least * once)
    given = {p: max(words, least * patterns[p]) for p, words in route_patterns(patterns, targets, most).items()}
    plan = [(list(p), int(given[p] // n) if n else 0, float(given[p] % n) if n else 0.0, 1 - HELD_BACK / max(1, members[p]), sum(sizes[s] for s in p), float(sum(targets[s] for s in p)))
            for p, n in patterns.items()]
    plan = items.sparkSession.createDataFrame(plan, "key array<string>, times int, quota double, held double, source_size long, target double")
    keyed = (items.where("size > 0").select(F.col("pattern").alias("key"), F.col("doc_id").alias("item"), "size",
                                           (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)).alias("rank")).distinct())
    keyed = keyed.join(F.broadcast(plan.select("key", "held")), "key")
    held = _store(keyed.where("rank >= held").drop("held"), "held-back")
    free = keyed.where("rank < held").drop("held")
    spare = held.groupBy("key").agg((F.sum("size") / 2).alias("spare"))
    share = plan.select("key", "quota").join(spare, "key", "left").select("key", (F.col("quota") - F.coalesce("spare", F.lit(0.0))).alias("quota"))
    chosen, left = _store(free.select("key", "item", "size").limit(0), "chosen"), share.where("quota >= 1")
    for _ in range(PASSES):
        more = choose_up_to(free.join(chosen, ["key", "item"], "left_anti"), left)
        chosen = _store(chosen.unionByName(more), "chosen")
        used = _store(chosen.groupBy("key").agg(F.sum("size").alias("used")), "used")
        left = share.join(used, "key", "left").select("key", (F.col("quota") - F.coalesce("used", F.lit(0))).alias("quota")).where("quota >= 1")
    gaps = plan.select("key", "quota").join(used, "key", "left").select("key", (F.col("quota") - F.coalesce("used", F.lit(0))).alias("gap")).where("gap >= 0.5")
    closing = held.join(F.broadcast(gaps), "key").groupBy("key").applyInPandas(_close_gap, "key array<string>, item long, size long")
    chosen = chosen.unionByName(closing)
    extra = chosen.select(F.col("key").alias("pattern"), F.col("item").alias("doc_id"), F.lit(1).alias("extra"))
    return (items.join(F.broadcast(plan.withColumnRenamed("key", "pattern")), "pattern").join(extra, ["pattern", "doc_id"], "left")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("times") + F.coalesce("extra", F.lit(0)))).alias("taken")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix of all documents, one and a half times their words, with source weights 3, 1, 2 in turn."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), [3, 1, 2])


ship_by_value(__name__)
