"""Feature and label jobs over the four-timeframe bars, and the model training table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens import series as S
from barlens.operators import features as FE
from barlens.operators.bars import TIMEFRAMES
from barlens.plans.bars import MULTI_TIMEFRAME_BARS_SQL, multi_timeframe_frame
from barlens.session import fresh_dir
from barlens.sources.sinks import write_parquet

DEFAULT_CUTOFF = dt.datetime(2024, 3, 1)
KEY_COLS = [*S.TF_KEYS, "ts"]

_MTF = f"WITH m AS ({MULTI_TIMEFRAME_BARS_SQL})"
_PART = "PARTITION BY timeframe, feed_id, symbol ORDER BY ts"

# prior_mean_std (n = 20): mean and population deviation of the 20 closes before each bar.
PRIOR_MEAN_STD_SQL = f"""{_MTF}
SELECT timeframe, feed_id, symbol, ts,
       CASE WHEN count(close) OVER p = 20 THEN avg(close::DOUBLE) OVER p END AS prior_mean,
       CASE WHEN count(close) OVER p = 20 THEN stddev_pop(close::DOUBLE) OVER p END AS prior_std
FROM m WINDOW p AS ({_PART} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""

# zscore_prior (n = 20): (close - prior mean) / prior population deviation, NULL on flat windows.
ZSCORE_PRIOR_SQL = f"""
SELECT timeframe, feed_id, symbol, ts,
       CASE WHEN prior_std > 0 THEN (close::DOUBLE - prior_mean) / prior_std END AS zscore_prior
FROM (SELECT m.*, CASE WHEN count(close) OVER p = 20 THEN avg(close::DOUBLE) OVER p END AS prior_mean,
             CASE WHEN count(close) OVER p = 20 THEN stddev_pop(close::DOUBLE) OVER p END AS prior_std
      FROM ({MULTI_TIMEFRAME_BARS_SQL}) m WINDOW p AS ({_PART} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)) x
"""

_TRUE_RANGE = f"""
SELECT m.*, CASE WHEN pc IS NOT NULL THEN greatest(high::DOUBLE - low::DOUBLE, abs(high::DOUBLE - pc),
                                                  abs(low::DOUBLE - pc)) END AS true_range
FROM (SELECT *, lag(close::DOUBLE) OVER ({_PART}) AS pc FROM ({MULTI_TIMEFRAME_BARS_SQL}) b) m
"""

# true_range: greatest of high - low and the distances of high and low from the previous close.
TRUE_RANGE_SQL = f"SELECT timeframe, feed_id, symbol, ts, true_range FROM ({_TRUE_RANGE}) t"

# average_true_range (n = 20): mean true range of the 20 bars before each bar.
AVERAGE_TRUE_RANGE_SQL = f"""
SELECT timeframe, feed_id, symbol, ts,
       CASE WHEN count(true_range) OVER p = 20 THEN avg(true_range) OVER p END AS average_true_range
FROM ({_TRUE_RANGE}) t WINDOW p AS ({_PART} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
"""

_TRAILING = f"""
SELECT m.*, CASE WHEN count(close) OVER t = 20 THEN avg(close::DOUBLE) OVER t END AS rolling_mean,
       CASE WHEN count(close) OVER t = 20 THEN stddev_samp(close::DOUBLE) OVER t END AS rolling_volatility
FROM ({MULTI_TIMEFRAME_BARS_SQL}) m WINDOW t AS ({_PART} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

# rolling_mean (n = 20): mean of the current close and the 19 before it.
ROLLING_MEAN_SQL = f"SELECT timeframe, feed_id, symbol, ts, rolling_mean FROM ({_TRAILING}) x"
# rolling_volatility (n = 20): sample deviation of the same 20 closes.
ROLLING_VOLATILITY_SQL = f"SELECT timeframe, feed_id, symbol, ts, rolling_volatility FROM ({_TRAILING}) x"
# zscore_trailing (n = 20): (close - rolling mean) / rolling volatility, NULL when flat.
ZSCORE_TRAILING_SQL = f"""
SELECT timeframe, feed_id, symbol, ts,
       CASE WHEN rolling_volatility <> 0 THEN (close::DOUBLE - rolling_mean) / rolling_volatility END AS zscore_trailing
FROM ({_TRAILING}) x
"""

# forward_label (h = 10): 1 when the close 10 rows later is strictly lower.
FORWARD_LABEL_SQL = f"""{_MTF}
SELECT timeframe, feed_id, symbol, ts,
       CAST(CASE WHEN lead(close, 10) OVER ({_PART}) < close THEN 1 ELSE 0 END AS INTEGER) AS target
FROM m
"""

# calendar_features: hour of ts and weekday with Monday = 0.
CALENDAR_FEATURES_SQL = f"""{_MTF}
SELECT timeframe, feed_id, symbol, ts, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week
FROM m
"""

_TRAINING_TEMPLATE = """
SELECT timeframe, feed_id, symbol, ts, z_score, atr, hour, day_of_week, target FROM (
  SELECT timeframe, feed_id, symbol, ts,
         {z} AS z_score, {atr} AS atr,
         CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
         CAST(CASE WHEN lead(close, 10) OVER ({part}) < close THEN 1 ELSE 0 END AS INTEGER) AS target
  FROM (
    SELECT t.*,
           CASE WHEN count(close) OVER p = 20 THEN avg(close::DOUBLE) OVER p END AS prior_mean,
           CASE WHEN count(close) OVER p = 20 THEN stddev_pop(close::DOUBLE) OVER p END AS prior_std,
           CASE WHEN count(true_range) OVER p = 20 THEN avg(true_range) OVER p END AS mean_tr,
           CASE WHEN count(close) OVER q = 20 THEN avg(close::DOUBLE) OVER q END AS rolling_mean,
           CASE WHEN count(close) OVER q = 20 THEN stddev_samp(close::DOUBLE) OVER q END AS rolling_volatility
    FROM ({tr}) t
    WINDOW p AS ({part} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING),
           q AS ({part} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
  ) f
) x
WHERE z_score IS NOT NULL AND atr IS NOT NULL AND ts < TIMESTAMP '2024-03-01 00:00:00'
"""

# training_set: prior z-score, mean true range, calendar features and label before the cutoff.
TRAINING_SET_SQL = _TRAINING_TEMPLATE.format(
    z="CASE WHEN prior_std > 0 THEN (close::DOUBLE - prior_mean) / prior_std END", atr="mean_tr",
    part=_PART, tr=_TRUE_RANGE)
# training_set_scoring_features: the same table with the scoring definitions of z and atr.
TRAINING_SET_SCORING_FEATURES_SQL = _TRAINING_TEMPLATE.format(
    z="CASE WHEN rolling_volatility <> 0 THEN (close::DOUBLE - rolling_mean) / rolling_volatility END",
    atr="rolling_volatility", part=_PART, tr=_TRUE_RANGE)

# training_row_counts: rows, positives and series per timeframe, zero rows included.
TRAINING_ROW_COUNTS_SQL = f"""
SELECT tf.timeframe, count(t.ts) AS rows, CAST(coalesce(sum(t.target), 0) AS BIGINT) AS positives,
       count(DISTINCT CASE WHEN t.ts IS NOT NULL THEN t.feed_id::VARCHAR || '|' || t.symbol END) AS series,
       count(t.ts) > 0 AS trainable
FROM (VALUES ('1min'), ('5min'), ('15min'), ('30min')) tf(timeframe)
LEFT JOIN ({TRAINING_SET_SQL}) t ON t.timeframe = tf.timeframe
GROUP BY tf.timeframe
"""

# label_horizon_outcomes (h = 10): counts of down, up, flat and unknown outcomes per series.
LABEL_HORIZON_OUTCOMES_SQL = f"""{_MTF}
SELECT timeframe, feed_id, symbol, outcome, count(*) AS bars FROM (
  SELECT *, CASE WHEN nxt IS NULL THEN 'unknown' WHEN nxt < close THEN 'down'
                 WHEN nxt > close THEN 'up' ELSE 'flat' END AS outcome
  FROM (SELECT *, lead(close, 10) OVER ({_PART}) AS nxt FROM m) a
) b GROUP BY 1, 2, 3, 4
"""


def _features(spark: SparkSession, data_dir: str, names: set[str], n: int = 20, h: int = 10) -> DataFrame:
    return FE.add_features(multi_timeframe_frame(spark, data_dir), S.TF_KEYS, names, n, h)


def prior_mean_std(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return _features(spark, data_dir, {"prior_mean", "prior_std"}, n).select(*KEY_COLS, "prior_mean", "prior_std")


def zscore_prior(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return _features(spark, data_dir, {"zscore_prior"}, n).select(*KEY_COLS, "zscore_prior")


def true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, {"true_range"}).select(*KEY_COLS, "true_range")


def average_true_range(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return _features(spark, data_dir, {"average_true_range"}, n).select(*KEY_COLS, "average_true_range")


def rolling_mean(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return _features(spark, data_dir, {"rolling_mean"}, n).select(*KEY_COLS, "rolling_mean")


def rolling_volatility(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return _features(spark, data_dir, {"rolling_volatility"}, n).select(*KEY_COLS, "rolling_volatility")


def zscore_trailing(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return _features(spark, data_dir, {"zscore_trailing"}, n).select(*KEY_COLS, "zscore_trailing")


def forward_label(spark: SparkSession, data_dir: str, h: int = 10) -> DataFrame:
    return _features(spark, data_dir, {"target"}, h=h).select(*KEY_COLS, "target")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir, {"hour", "day_of_week"}).select(*KEY_COLS, "hour", "day_of_week")


def training_frame(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF, n: int = 20, h: int = 10,
                   feature_set: str = "prior") -> DataFrame:
    """Lazy training table over all four timeframes."""
    return FE.training_set(multi_timeframe_frame(spark, data_dir), S.TF_KEYS, cutoff, n, h, feature_set)


def write_training_table(df: DataFrame, path: str) -> str:
    """Store a training table partitioned by timeframe."""
    return write_parquet(df, path, partition_by=["timeframe"])


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, write it partitioned by timeframe, and return it as written."""
    path = write_training_table(training_frame(spark, data_dir), f"{fresh_dir(spark, 'training_set')}/training")
    return spark.read.parquet(path).select(*KEY_COLS, "z_score", "atr", "hour", "day_of_week", "target")


def training_set_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_frame(spark, data_dir, feature_set="trailing")


def row_counts(train: DataFrame, timeframes=tuple(TIMEFRAMES)) -> DataFrame:
    """Rows, positive labels and series per timeframe; timeframes without rows get zeros."""
    spark = train.sparkSession
    names = spark.createDataFrame([(t,) for t in timeframes], "timeframe string")
    counts = train.groupBy("timeframe").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("positives"),
        F.count_distinct("feed_id", "symbol").alias("series"))
    return (names.join(counts, "timeframe", "left")
            .select("timeframe", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                    F.coalesce("series", F.lit(0)).cast("long").alias("series"),
                    (F.coalesce("rows", F.lit(0)) > 0).alias("trainable")))


def training_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts(training_frame(spark, data_dir))


def label_horizon_outcomes(spark: SparkSession, data_dir: str, h: int = 10) -> DataFrame:
    d = FE.horizon_outcome(multi_timeframe_frame(spark, data_dir), S.TF_KEYS, h)
    return d.groupBy(*S.TF_KEYS, "outcome").agg(F.count(F.lit(1)).alias("bars"))
