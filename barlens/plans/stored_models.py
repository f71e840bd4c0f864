"""Scores and strategy results under the classifiers in the table ``stored_trees``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens import series as S
from barlens.operators import metrics as M
from barlens.operators import stored_trees as TR
from barlens.operators import strategy as ST
from barlens.operators.bars import TIMEFRAMES
from barlens.plans.bars import MULTI_TIMEFRAME_BARS_SQL, multi_timeframe_frame
from barlens.plans.cleaning import clean_bar_frame
from barlens.session import cut_lineage
from barlens.sources import tables as T

KEYS = list(S.BAR_KEYS)
_W = "PARTITION BY timeframe, feed_id, symbol ORDER BY ts"
_STEP = ("CASE WHEN left_child[{n} + 1] < 0 THEN {n} WHEN x[feature[{n} + 1] + 1] < value[{n} + 1] THEN left_child[{n} + 1] ELSE right_child[{n} + 1] END")

# stored_tree_scores: every tree walked from its root, three steps down.
STORED_TREE_SCORES_SQL = f"""
WITH f AS (SELECT *, avg(close::DOUBLE) OVER t AS rm, stddev_samp(close::DOUBLE) OVER t AS atr, count(*) OVER t AS n FROM ({MULTI_TIMEFRAME_BARS_SQL}) b
           WINDOW t AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
s AS (SELECT timeframe, feed_id, symbol, ts, (close::DOUBLE - rm) / atr AS z, atr, hour(ts) AS hour, isodow(ts) - 1 AS dow FROM f WHERE n = 20 AND atr <> 0),
a AS (SELECT s.*, t.*, [z::FLOAT, atr::FLOAT, hour::FLOAT, dow::FLOAT] AS x FROM s JOIN (SELECT * EXCLUDE (timeframe), timeframe AS tf FROM stored_trees) t ON tf = timeframe),
b AS (SELECT *, {_STEP.format(n=0)} AS n1 FROM a), c AS (SELECT *, {_STEP.format(n='n1')} AS n2 FROM b), d AS (SELECT *, {_STEP.format(n='n2')} AS n3 FROM c)
SELECT timeframe, feed_id, symbol, ts, 1 / (1 + exp(-sum(value[n3 + 1]::DOUBLE))) AS prob FROM d GROUP BY ALL
"""


def stored_tree_scores(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The stored classifiers' probability that price falls, for every scorable bar of every timeframe."""
    bars, stored = cut_lineage(multi_timeframe_frame(spark, data_dir)), T.read_table(spark, data_dir, "stored_trees")
    parts = [ST.scorable_bars(bars.where(F.col("timeframe") == tf), S.TF_KEYS, n, TR.stored_scorer(stored, tf)).select(*S.TF_KEYS, "ts", "prob")
             for tf in TIMEFRAMES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def stored_model_report(spark: SparkSession, data_dir: str, params: ST.StrategyParams = ST.DOCUMENTED_PRESET) -> DataFrame:
    """Performance per series with entries gated by the stored one-minute classifier under the documented preset.

    ``scored_bars`` and ``mean_prob`` describe the classifier's output, ``recovery_factor`` is net profit
    over the depth of the maximum drawdown.
    """
    clean = clean_bar_frame(spark, data_dir, keep_chunk=True, materialize=True)
    scorer = TR.stored_scorer(T.read_table(spark, data_dir, "stored_trees"), "1min")
    scored = cut_lineage(ST.score(clean, KEYS, params, scorer=scorer).select(*KEYS, "ts", "prob", "signal", "net_pnl"))
    summary = M.summarize(scored.where(F.col("signal") != 0), KEYS, universe=M.series_universe(clean))
    output = scored.groupBy(*KEYS).agg(F.count("*").alias("scored_bars"), F.avg("prob").alias("mean_prob"))
    return (summary.join(output, KEYS, "left")
            .select(*KEYS, F.coalesce("scored_bars", F.lit(0)).cast("long").alias("scored_bars"), "mean_prob", *M.SUMMARY_COLUMNS,
                    M.recovery_factor(summary).alias("recovery_factor")))
