"""Trade and equity metrics (A4-A8, W12-W14, D1) without whole-series tasks.

Maximum drawdown over a series' trades uses per-day summaries.  For day ``b`` with running
sums ``p_i`` of its own trades, let ``O_b`` be the total of earlier days and ``P_b`` the
highest cumulative value reached before the day.  Each trade's drawdown is
``min(O_b + p_i - P_b, p_i - max_{j<=i} p_j)``, so a day reduces to its sum, highest and
lowest running sum and its own drawdown, and the series' answer is the minimum over days
of ``least(own, O_b + lowest - P_b)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlens import series as S

SUMMARY_COLUMNS = ["trades", "net_profit", "profit_factor", "max_drawdown"]


def _day_drawdowns(trades: DataFrame, keys: list[str], pnl: str, order: Sequence[str]) -> DataFrame:
    """Per (series, day): sum, extreme running sums and the day's own drawdown over non-NULL PnL."""
    d = trades.where(F.col(pnl).isNotNull()).withColumn(S.CHUNK, F.to_date(order[0]))
    inside = Window.partitionBy(*keys, S.CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_p", F.sum(pnl).over(inside))
    d = d.withColumn("_own", F.col("_p") - F.max("_p").over(inside))
    return d.groupBy(*keys, S.CHUNK).agg(
        F.sum(pnl).alias("_sum"), F.max("_p").alias("_hi"), F.min("_p").alias("_lo"), F.min("_own").alias("_own"))


def max_drawdown(trades: DataFrame, keys: Sequence[str], pnl: str = "net_pnl",
                 order: Sequence[str] = ("ts",)) -> DataFrame:
    """Per series: lowest ``cum - peak`` over its non-NULL trade PnL in order (peak starts at the first trade)."""
    keys = list(keys)
    return drawdown_of_chunks(_day_drawdowns(trades, keys, pnl, list(order)), keys)


def drawdown_of_chunks(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Maximum drawdown per series from its chunks' ``_sum``, ``_hi``, ``_lo`` and ``_own``, in the order of ``_chunk``."""
    keys = list(keys)
    earlier = Window.partitionBy(*keys).orderBy(S.CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_sum").over(earlier), F.lit(0.0))
    days = days.withColumn("_off", offset)
    days = days.withColumn("_peak_before", F.max(F.col("_off") + F.col("_hi")).over(earlier))
    day_dd = F.least(F.col("_own"), F.col("_off") + F.col("_lo") - F.col("_peak_before"))
    return days.groupBy(*keys).agg(F.min(day_dd).alias("max_drawdown"))


def trade_totals(trades: DataFrame, keys: Sequence[str], pnl: str = "net_pnl") -> DataFrame:
    """Trade count (NULL PnL included), net profit and profit factor per series."""
    keys = list(keys)
    x = F.col(pnl)
    gains = F.coalesce(F.sum(F.when(x > 0, x)), F.lit(0.0))
    losses = F.abs(F.coalesce(F.sum(F.when(x < 0, x)), F.lit(0.0)))
    return (trades.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum(x), F.lit(0.0)).alias("net_profit"),
                 gains.alias("_gains"), losses.alias("_losses"))
            .withColumn("profit_factor", F.when(F.col("_losses") > 0, F.col("_gains") / F.col("_losses"))
                        .otherwise(F.lit(0.0)))
            .drop("_gains", "_losses"))


def summarize(trades: DataFrame, keys: Sequence[str], pnl: str = "net_pnl", order: Sequence[str] = ("ts",),
              universe: DataFrame | None = None) -> DataFrame:
    """``trades, net_profit, profit_factor, max_drawdown`` per series.

    ``universe`` lists every series that must appear; those without trades get
    ``(0, 0.0, 0.0, NULL)``.
    """
    keys = list(keys)
    out = trade_totals(trades, keys, pnl).join(max_drawdown(trades, keys, pnl, order), keys, "left")
    if universe is not None:
        out = universe.select(*keys).join(out, keys, "left")
    return out.select(*keys, F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
                      F.coalesce("net_profit", F.lit(0.0)).alias("net_profit"),
                      F.coalesce("profit_factor", F.lit(0.0)).alias("profit_factor"),
                      F.col("max_drawdown"))


def series_universe(bars: DataFrame, keys: Sequence[str] = S.BAR_KEYS) -> DataFrame:
    """Distinct series of a bar table (a keyed aggregation)."""
    return bars.select(*keys).distinct()


def equity_curve(scored: DataFrame, keys: Sequence[str] = S.BAR_KEYS) -> DataFrame:
    """Bar-level running PnL, running peak and drawdown, NULL where a bar's PnL is NULL."""
    keys = list(keys)
    d = S.running_sum(scored, keys, "net_pnl", "cum_pnl")
    d = S.running_max(d, keys, "cum_pnl", "peak")
    return d.withColumn("drawdown", F.col("cum_pnl") - F.col("peak"))


def recovery_factor(summary: DataFrame) -> Column:
    """Net profit over the depth of the maximum drawdown; NULL without a drawdown."""
    dd = F.col("max_drawdown")
    return F.when(dd.isNotNull() & (dd != 0), F.col("net_profit") / F.abs(dd))


def daily_statement(trades: DataFrame, keys: Sequence[str] = S.BAR_KEYS) -> DataFrame:
    """Per series and entry day: trades, day PnL, running PnL, peak (from 0) and drawdown.

    The running columns come from a window over the per-day table, one row per day.
    """
    keys = list(keys)
    days = trades.groupBy(*keys, F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum("net_pnl"), F.lit(0.0)).alias("day_pnl"))
    run = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("cum_pnl", F.sum("day_pnl").over(run))
    days = days.withColumn("peak", F.greatest(F.max("cum_pnl").over(run), F.lit(0.0)))
    return days.withColumn("drawdown", F.col("cum_pnl") - F.col("peak"))


def drawdown_episodes(trades: DataFrame, keys: Sequence[str] = S.BAR_KEYS) -> DataFrame:
    """Every maximal run of trades below the running peak, with its peak, trough, depth and recovery."""
    keys = list(keys)
    d = trades.where(F.col("net_pnl").isNotNull()).select(*keys, "ts", "net_pnl")
    d = S.running_sum(d, keys, "net_pnl", "cum")
    d = S.running_max(d, keys, "cum", "peak")
    d = S.sequence(d, keys)

    def build(df: DataFrame, w: Window) -> DataFrame:
        return df.withColumn("_next_ts", F.lead("ts", 1).over(w))

    d = S.over_blocks(d, keys, 0, 1, build).drop(S.RN)
    d = d.withColumn("_under", F.col("cum") < F.col("peak"))
    d = d.withColumn("_at_peak_ts", F.when(~F.col("_under"), F.col("ts")))
    d = S.forward_fill(d, keys, ["_at_peak_ts"])
    under = d.where("_under")
    dd = F.col("cum") - F.col("peak")
    return under.groupBy(*keys, F.col("_at_peak_ts").alias("peak_ts")).agg(
        F.max("peak").alias("peak_value"),
        F.min_by("ts", F.struct(dd, F.col("ts"))).alias("trough_ts"),
        F.min(dd).alias("depth"),
        F.max_by("_next_ts", "ts").alias("recovery_ts"),
        F.count(F.lit(1)).alias("trades_under"))
