"""Resampling clean one-minute bars to wider timeframes (A1, A2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlens import series as S

BAR_COLS = ["open", "high", "low", "close", "volume"]
# Timeframe names and their widths in minutes; each width divides an hour, so buckets
# counted from midnight and from the epoch agree.
TIMEFRAMES = {"1min": 1, "5min": 5, "15min": 15, "30min": 30}


def check_width(width: int) -> int:
    if width not in TIMEFRAMES.values():
        raise ValueError(f"unsupported bar width {width!r}; use one of {sorted(TIMEFRAMES.values())}")
    return width


def bucket_start(ts: Column, width: Column | int) -> Column:
    """Start of the ``width``-minute bucket holding a whole-minute ``ts`` (keeps TIMESTAMP_NTZ)."""
    w = width if isinstance(width, Column) else F.lit(width)
    return F.timestamp_add("MINUTE", -(F.minute(ts) % w), ts)


def _ohlcv_aggs() -> list[Column]:
    """Aggregates over rows that keep their own minute in ``_minute`` while ``ts`` names the bucket."""
    return [F.min_by("open", "_minute").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
            F.max_by("close", "_minute").alias("close"), F.sum("volume").cast("float").alias("volume")]


def resample_ohlcv(bars: DataFrame, width: int = 5, keys: Sequence[str] = S.BAR_KEYS) -> DataFrame:
    """One bar per series and non-empty bucket: first open, max high, min low, last close, summed volume."""
    keys = list(keys)
    check_width(width)
    if width == 1:
        return bars.select(*keys, "ts", *BAR_COLS)
    return (bars.select(*keys, bucket_start(F.col("ts"), width).alias("ts"), F.col("ts").alias("_minute"), *BAR_COLS)
            .groupBy(*keys, "ts").agg(*_ohlcv_aggs()))


def multi_timeframe_bars(bars: DataFrame, keys: Sequence[str] = S.BAR_KEYS,
                         timeframes: Sequence[str] = tuple(TIMEFRAMES)) -> DataFrame:
    """All requested timeframes in one long table keyed by ``timeframe``.

    One-minute rows pass through; the wider ones come from a single aggregation over the
    bars exploded once per width, so the input is read and shuffled once.
    """
    keys = list(keys)
    parts = []
    if "1min" in timeframes:
        parts.append(bars.select(F.lit("1min").alias("timeframe"), *keys, "ts", *BAR_COLS))
    wide = [(t, TIMEFRAMES[t]) for t in timeframes if TIMEFRAMES[t] > 1]
    if wide:
        choice = F.explode(F.array(*[F.struct(F.lit(t).alias("tf"), F.lit(w).alias("w")) for t, w in wide]))
        exploded = (bars.select(*keys, "ts", *BAR_COLS, choice.alias("_tf"))
                    .select(F.col("_tf.tf").alias("timeframe"), *keys,
                            bucket_start(F.col("ts"), F.col("_tf.w")).alias("ts"), F.col("ts").alias("_minute"),
                            *BAR_COLS))
        parts.append(exploded.groupBy("timeframe", *keys, "ts").agg(*_ohlcv_aggs()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
