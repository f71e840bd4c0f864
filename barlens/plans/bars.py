"""Resampling jobs: wider bars per series, the four training timeframes, and their log returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlens import series as S
from barlens.operators import bars as B
from barlens.operators import features as FE
from barlens.plans.cleaning import CLEAN_BARS_SQL, clean_bar_frame
from barlens.session import write_once

# resample_ohlcv (width 5): first open, max high, min low, last close, summed volume per bucket.
RESAMPLE_OHLCV_SQL = f"""
SELECT feed_id, symbol, ts - to_minutes(CAST(minute(ts) % 5 AS BIGINT)) AS ts,
       arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
       CAST(sum(volume) AS FLOAT) AS volume
FROM ({CLEAN_BARS_SQL}) c
GROUP BY 1, 2, 3
"""

# multi_timeframe_bars: the clean bars as '1min' plus their 5, 15 and 30 minute resamples.
MULTI_TIMEFRAME_BARS_SQL = f"""
WITH c AS ({CLEAN_BARS_SQL})
SELECT '1min' AS timeframe, feed_id, symbol, ts, open, high, low, close, volume FROM c
UNION ALL
SELECT tf AS timeframe, feed_id, symbol, bucket AS ts, arg_min(open, ts) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, ts) AS close, CAST(sum(volume) AS FLOAT) AS volume
FROM (SELECT c.*, w.tf, c.ts - to_minutes(CAST(minute(c.ts) % w.width AS BIGINT)) AS bucket
      FROM c CROSS JOIN (VALUES ('5min', 5), ('15min', 15), ('30min', 30)) w(tf, width)) x
GROUP BY tf, feed_id, symbol, bucket
"""

# log_returns: ln(close / previous close) per (timeframe, feed_id, symbol); NULL on the first bar.
LOG_RETURNS_SQL = f"""
SELECT timeframe, feed_id, symbol, ts,
       ln(close::DOUBLE / lag(close::DOUBLE) OVER (PARTITION BY timeframe, feed_id, symbol ORDER BY ts)) AS log_return
FROM ({MULTI_TIMEFRAME_BARS_SQL}) m
"""


def multi_timeframe_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-timeframe bars from the landing tables, built from clean bars that are written first.

    The bars themselves are written too: numbering them reads them twice.
    """
    return write_once(B.multi_timeframe_bars(write_once(clean_bar_frame(spark, data_dir), "clean_bars")), "timeframe_bars")


def resample_ohlcv(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    return B.resample_ohlcv(clean_bar_frame(spark, data_dir), width)


def multi_timeframe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_timeframe_frame(spark, data_dir)


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    d = FE.add_features(multi_timeframe_frame(spark, data_dir), S.TF_KEYS, {"log_return"})
    return d.select(*S.TF_KEYS, "ts", "log_return")
