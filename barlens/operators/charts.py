"""Equity charts at screen width: each series reduced to one row per pixel, and drawn from those rows.

A pixel keeps its first, lowest, highest and last value, so no peak or trough of the full history is
lost.  Charts are drawn from at most ``width`` rows per series, however long the history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlens import series as S

PANEL = 400
GAP = 40
MARGIN = 420


def seconds_between(later: str, earlier: str) -> Column:
    """Exact seconds from one local time to another."""
    return F.expr(f"cast(cast({later} - {earlier} as interval second) as decimal(20, 6))")


def reduce_to_pixels(curve: DataFrame, width: int, keys: Sequence[str] = S.BAR_KEYS) -> DataFrame:
    """One row per series and pixel with bars, from a curve of ``ts``, ``cum_pnl`` and ``drawdown``.

    Pixels divide a series' time from its first to its last bar evenly.  The last bar belongs to the
    last pixel, and a series of one bar to pixel 0.  Bars without ``cum_pnl`` take no part.
    """
    keys = list(keys)
    known = curve.where(F.col("cum_pnl").isNotNull())
    ends = known.groupBy(*keys).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    place = (F.when(F.col("_first") == F.col("_last"), 0).when(F.col("ts") == F.col("_last"), width - 1)
             .otherwise(F.call_function("div", F.lit(width) * seconds_between("ts", "_first"), seconds_between("_last", "_first"))))
    return known.join(ends, keys).groupBy(*keys, place.cast("int").alias("pixel")).agg(
        F.min("ts").alias("from_ts"), F.count(F.lit(1)).alias("bars"), F.min_by("cum_pnl", "ts").alias("first_pnl"),
        F.min("cum_pnl").alias("low_pnl"), F.max("cum_pnl").alias("high_pnl"), F.max_by("cum_pnl", "ts").alias("last_pnl"),
        F.min("drawdown").alias("drawdown"))


def _line(points: Column, values: Sequence[str], low: Column, high: Column, top: int) -> Column:
    """SVG coordinates of a line through the named values of every pixel, scaled to one panel."""
    def at(p: Column, name: str) -> Column:
        share = F.when(high > low, (high - p[name]) / (high - low)).otherwise(0.5)
        return F.concat_ws(",", p["pixel"], F.format_string("%.1f", share * PANEL + top))

    return F.array_join(F.transform(points, lambda p: F.concat_ws(" ", *(at(p, v) for v in values))), " ")


def draw_charts(pixels: DataFrame, summary: DataFrame, width: int, keys: Sequence[str] = S.BAR_KEYS) -> DataFrame:
    """One SVG ``chart`` per series: equity above drawdown on one time axis, and its results beside them.

    ``summary`` has the series' ``trades, net_profit, profit_factor, max_drawdown``.
    """
    keys = list(keys)
    columns = ["pixel", "first_pnl", "low_pnl", "high_pnl", "last_pnl", "drawdown"]
    d = (pixels.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("_points"), F.min("low_pnl").alias("_low"),
                                   F.max("high_pnl").alias("_high"), F.min("drawdown").alias("_deepest"), F.min("from_ts").alias("_from"))
         .join(summary, keys))
    below = PANEL + GAP
    equity = _line(F.col("_points"), columns[1:5], F.col("_low"), F.col("_high"), 0)
    drawdown = _line(F.col("_points"), ["drawdown"], F.col("_deepest"), F.lit(0.0), below)
    title = F.replace(F.replace(F.concat_ws(" ", *keys), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
    labels = [title, F.concat(F.lit("from "), F.col("_from").cast("string")), F.format_string("trades %d", "trades"),
              F.format_string("net profit %.6f", "net_profit"), F.format_string("profit factor %.3f", "profit_factor"),
              F.concat(F.lit("maximum drawdown "), F.coalesce(F.format_string("%.6f", F.col("max_drawdown")), F.lit("none")))]
    texts = [F.concat(F.lit(f'<text x="{width + 20}" y="{40 * (i + 1)}" font-size="24">'), label, F.lit("</text>")) for i, label in enumerate(labels)]
    return d.select(*keys, F.concat(
        F.lit(f'<svg xmlns="http://www.w3.org/2000/svg" width="{width + MARGIN}" height="{below + PANEL}">'),
        F.lit('<polyline fill="none" stroke="navy" points="'), equity, F.lit('"/><polyline fill="none" stroke="firebrick" points="'), drawdown,
        F.lit('"/>'), *texts, F.lit("</svg>")).alias("chart"))
