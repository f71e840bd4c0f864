"""Stored classifiers against a plain walk through their trees."""

from __future__ import annotations

import math

import numpy as np
import pytest
from compare import assert_same_rows

from barlens.operators import stored_trees as TR
from barlens.plans import stored_models as P
from barlens.sources import tables as T


def test_scores_match_sql(spark, small_dir):
    assert assert_same_rows(P.stored_tree_scores(spark, small_dir), P.STORED_TREE_SCORES_SQL, small_dir) > 1000


def walk(tree, x) -> float:
    node = 0
    while tree.left_child[node] >= 0:
        node = tree.left_child[node] if x[tree.feature[node]] < np.float32(tree.value[node]) else tree.right_child[node]
    return tree.value[node]


def test_probabilities_equal_a_plain_walk_without_python_workers(spark, small_dir):
    stored = T.read_table(spark, small_dir, "stored_trees")
    rng = np.random.default_rng(5)
    edges = [v for r in stored.collect() for v, f in zip(r.value, r.feature) if f == 0]
    rows = [(float(z), float(a), int(h), int(d)) for z, a, h, d in zip(
        np.concatenate((rng.normal(0, 2, 300), edges[:200])), rng.exponential(0.01, 500), rng.integers(0, 24, 500), rng.integers(0, 7, 500))]
    bars = spark.createDataFrame(rows, "z double, atr double, hour int, day_of_week int")
    for timeframe in ("1min", "30min"):
        scored = TR.stored_scorer(stored, timeframe)(bars)
        assert "Python" not in scored._jdf.queryExecution().toString()
        trees = stored.where(f"timeframe = '{timeframe}'").collect()
        assert len(trees) == 101
        for r in scored.collect():
            x = [np.float32(v) for v in (r.z, r.atr, r.hour, r.day_of_week)]
            assert r.prob == pytest.approx(1 / (1 + math.exp(-sum(walk(t, x) for t in trees))), rel=1e-9)


def test_report_covers_every_series(spark, small_dir):
    rows = P.stored_model_report(spark, small_dir).collect()
    assert rows and all(r.trades <= r.scored_bars and (r.mean_prob is None or 0 < r.mean_prob < 1) for r in rows)


def test_unknown_timeframe(spark, small_dir):
    with pytest.raises(ValueError, match="no stored classifier"):
        TR.stored_scorer(T.read_table(spark, small_dir, "stored_trees"), "2min")
