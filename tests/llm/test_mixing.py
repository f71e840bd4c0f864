"""Source mixes against their targets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from made_up import frame
from pyspark.sql import functions as F

from barlens.llm.mixing import closest_choice, mix_sources, route_patterns, source_targets


def test_targets_stop_at_twice_a_source_and_are_shared_anew():
    got = source_targets({"a": 10, "b": 1000, None: 1000}, [3, 1, 2], share=1.5, most=2)
    assert got["a"] == 20 and got[None] == 2 * got["b"] and sum(got.values()) == pytest.approx(1.5 * 2010)
    assert source_targets({"b": 0, "a": 0}, [3, 1], 1.5, 2) == {"a": 0, "b": 0}


def test_targets_keep_to_the_least_share_of_each_source():
    sizes = {"a": 100, "b": 1000, "c": 400, "d": 0}
    got = source_targets(sizes, [3, 1, 2], share=1.5, most=2, least=1)
    assert got == {"a": 200, "b": pytest.approx(1250), "c": 800, "d": 0}
    assert source_targets({"a": 600, "b": 600, "c": 600}, [9, 1, 5], 1.5, 2, 1) == {"a": 1200, "b": 600, "c": pytest.approx(900)}


def test_patterns_serve_all_their_sources_before_any_repeats():
    got = route_patterns({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100.0, "b": 110.0}, most=2)
    assert got[("a",)] == pytest.approx(100) and got[("a", "b")] == pytest.approx(100) and got[("b",)] == pytest.approx(10)
    more = route_patterns({("a",): 100, ("b",): 10}, {"a": 150.0, "b": 30.0}, most=2)
    assert more == {("a",): pytest.approx(150), ("b",): pytest.approx(20)}


def sized(spark, seed=5, n=3000):
    rng = random.Random(seed)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 5), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(n)]
    return spark.createDataFrame(rows + [(n, None, "a"), (n + 1, "", None)], "doc_id long, text string, source string").withColumn("size", F.lit("x"))


def test_every_source_comes_near_its_target_and_reruns_agree(spark):
    docs = sized(spark)
    rows = mix_sources(docs, [3, 1, 2]).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == 3002
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target
    assert all(r.taken in (0, r.size, 2 * r.size) for r in rows)
    again = mix_sources(docs.repartition(7), [3, 1, 2]).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_documents_of_several_sources(spark):
    rows = [(i, "w " * 10, ["a"] if i % 2 else ["b", "a", "b"]) for i in range(200)] + [(900, "w", None), (901, "w", [])]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source array<string>"), [1]).collect()
    assert len(got) == 202 and sum(r.taken for r in got) == pytest.approx(1.5 * 2002, rel=0.02)


def test_empty_table_and_repeated_rows(spark):
    assert mix_sources(frame(spark, []).limit(0), [3, 1, 2]).count() == 0
    assert mix_sources(frame(spark, [(1, None), (2, "")]), [3]).agg(F.sum("taken")).first()[0] == 0
    rows = [(i, "a b c") for i in range(20)]
    got = mix_sources(frame(spark, rows, repeat=rows), [1]).collect()
    assert len(got) == 40 and all(r.taken in (0, 3, 6) for r in got)


def nearest_sum(sizes, wanted):
    """By all subsets: the least distance that any sum has."""
    return min(abs(sum(c) - wanted) for n in range(len(sizes) + 1) for c in combinations(sizes, n))


def test_small_sources_come_as_near_as_their_documents_allow(spark):
    rng = random.Random(8)
    rows = [(s * 100 + i, "w " * int(rng.paretovariate(0.8) * 20), f"s{s:02}") for s in range(12) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, [3, 1, 2]).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        sizes, target = [r.size for r in own], own[0].target
        assert abs(sum(r.taken for r in own) - target) <= nearest_sum(sizes, target % sum(sizes)) + 1


def test_closest_choice_equals_the_best_subset():
    rng = random.Random(3)
    for _ in range(200):
        sizes = [rng.randrange(1, 60) for _ in range(rng.randrange(1, 9))]
        wanted = rng.randrange(1, 150)
        chosen = closest_choice(np.array(sizes), wanted)
        assert abs(int(np.array(sizes)[chosen].sum()) - wanted) == nearest_sum(sizes, wanted)


def test_one_very_long_text_among_short_ones(spark):
    rows = [(i, "w " * (1 + i % 30), "a" if i % 2 else "b") for i in range(3000)] + [(9000, "w " * 300_000, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, [1, 3]).join(docs.select("doc_id", "source"), "doc_id").collect()
    for source in "ab":
        own = [r for r in got if r.source == source]
        rest = sum(r.size for r in own if r.doc_id != 9000)
        taken = sum(r.taken for r in own)
        assert abs(taken - own[0].target) <= 1 or source == "a" and taken % 300_000 in (0, rest, 2 * rest)
