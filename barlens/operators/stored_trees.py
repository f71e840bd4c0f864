"""Scoring with boosted-tree classifiers that were trained elsewhere and are stored as table rows.

A classifier has a row per tree: for each node its child nodes, the feature it tests and the value
it tests against, or what a leaf adds to the score.  Each tree becomes a nested condition on
columns, so scoring needs no model library and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barlens.operators.strategy import Scorer

# the order in which the stored trees number their features
FEATURE_ORDER = ["z", "atr", "hour", "day_of_week"]


def tree_value(tree: Row, features: Sequence[Column], node: int = 0) -> Column:
    """What a tree adds to the score: left where a feature, in single precision, is below the node's value."""
    if tree.left_child[node] < 0:
        return F.lit(tree.value[node]).cast("double")
    below = features[tree.feature[node]] < F.lit(tree.value[node]).cast("float")
    return F.when(below, tree_value(tree, features, tree.left_child[node])).otherwise(tree_value(tree, features, tree.right_child[node]))


def probability(trees: Sequence[Row], features: Sequence[Column]) -> Column:
    """The classifier's probability; the trees' values are added up in their order."""
    single = [f.cast("float") for f in features]
    values = [tree_value(t, single) for t in sorted(trees, key=lambda t: t.tree_no)]
    # an array keeps the trees apart, so that each compiles to a method of its own
    return 1 / (1 + F.exp(-F.aggregate(F.array(*values), F.lit(0.0), lambda total, v: total + v)))


def stored_scorer(stored: DataFrame, timeframe: str) -> Scorer:
    """A scorer for the strategy operators from the stored classifier of one timeframe (some hundred rows at most)."""
    trees = stored.where(F.col("timeframe") == timeframe).collect()
    if not trees:
        raise ValueError(f"no stored classifier for timeframe {timeframe}")
    return lambda df: df.withColumn("prob", probability(trees, [F.col(c) for c in FEATURE_ORDER]))
