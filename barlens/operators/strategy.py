"""Mean-reversion scoring: features, entry signals, exits and per-trade PnL (P6, P7, W11, F2-F4, D2).

Every signal opens an independent unit trade at the signal bar's close.  Offsets count the
surviving rows of a series after rows without a z-score are dropped, so scoring stores the
survivors before it looks ahead among them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlens import series as S
from barlens.functions.calendar import standin_probability
from barlens.operators import crossings as CR
from barlens.operators import features as FE
from barlens.session import cut_lineage


@dataclass(frozen=True)
class StrategyParams:
    """Strategy settings; the defaults are the code defaults of the research scripts."""

    n: int = 20
    z_thr: float = 2.0
    p_min: float = 0.5
    tp_mult: float = 1.0
    sl_mult: float = 1.0
    hold: int = 5
    spread: float = 0.0001

    def with_(self, **changes) -> "StrategyParams":
        return replace(self, **changes)


# The documented preset of the strategy description, kept beside the code defaults.
DOCUMENTED_PRESET = StrategyParams(n=20, z_thr=2.2, p_min=0.70, tp_mult=3.5, sl_mult=1.5, hold=6, spread=0.0001)

Scorer = Callable[[DataFrame], DataFrame]


def standin_scorer(df: DataFrame) -> DataFrame:
    """Adds the fixed stand-in ``prob`` computed from the bar time."""
    return df.withColumn("prob", standin_probability(F.col("ts")))


def entry_signal(z: Column, prob: Column, z_thr, p_min, long_gate: bool = False) -> Column:
    """-1 (short) above ``z_thr``, +1 (long) below ``-z_thr``, each only when the gate passes; else 0.

    The gate is ``prob > p_min`` for both sides, or ``1 - prob > p_min`` for longs with ``long_gate``.
    """
    long_prob = (1 - prob) if long_gate else prob
    return (F.when((z > z_thr) & (prob > p_min), -1)
            .when((z < -z_thr) & (long_prob > p_min), 1).otherwise(0).cast("int"))


def clip_return(raw_ret: Column, sl_dist: Column, tp_dist: Column) -> Column:
    """Limit a return to ``[-sl_dist, tp_dist]``; a missing return stays missing (``least``/``greatest`` skip NULL)."""
    return F.when(raw_ret.isNotNull(), F.least(F.greatest(raw_ret, -sl_dist), tp_dist))


def net_pnl(clipped: Column, signal: Column, spread) -> Column:
    """One spread per trade after clipping; 0 on bars without a signal. ``+ 0.0`` folds -0 into 0."""
    return F.when(signal != 0, clipped - spread).otherwise(F.lit(0.0)) + F.lit(0.0)


def scorable_bars(bars: DataFrame, keys: Sequence[str], n: int, scorer: Scorer = standin_scorer) -> DataFrame:
    """Scoring features ``z, atr, hour, day_of_week`` and ``prob``; rows without z are dropped.

    The result carries ``_chunk``, by which its rows are partitioned.
    """
    keys = list(keys)
    d = FE.add_features(bars, keys, {"zscore_trailing", "rolling_volatility", "hour", "day_of_week"}, n,
                        keep_block=True)
    d = (d.withColumnRenamed("zscore_trailing", "z").withColumnRenamed("rolling_volatility", "atr")
         .drop("rolling_mean").where(F.col("z").isNotNull()))
    return scorer(d)


def with_exit_close(scorable: DataFrame, keys: Sequence[str], hold: int) -> DataFrame:
    """Add ``exit_close``, the close ``hold`` surviving rows later; it does not depend on any probability.

    The surviving rows are stored first, because they are read twice.
    """
    later = f"_later{hold}"
    d = S.with_later(cut_lineage(scorable), keys, ["close"], [hold])
    return d.withColumn("exit_close", F.col(later)["close"].cast("double")).drop(later)


def with_results(d: DataFrame, params: StrategyParams, long_gate: bool = False) -> DataFrame:
    """Signals of bars that have ``prob`` and ``exit_close``, and what each trade returns."""
    p = params
    d = d.withColumn("signal", entry_signal(F.col("z"), F.col("prob"), p.z_thr, p.p_min, long_gate))
    d = d.withColumns({"raw_ret": (F.col("exit_close") - F.col("close").cast("double")) * F.col("signal"),
                       "tp_dist": F.col("atr") * p.tp_mult, "sl_dist": F.col("atr") * p.sl_mult})
    d = d.withColumn("clipped", clip_return(F.col("raw_ret"), F.col("sl_dist"), F.col("tp_dist")))
    return d.withColumn("net_pnl", net_pnl(F.col("clipped"), F.col("signal"), p.spread)).drop("exit_close")


def score(bars: DataFrame, keys: Sequence[str] = S.BAR_KEYS, params: StrategyParams = StrategyParams(),
          scorer: Scorer = standin_scorer, long_gate: bool = False, keep_rn: bool = False, keep_chunk: bool = False) -> DataFrame:
    """Scored bars: features, ``prob``, ``signal``, time-exit ``raw_ret``, ``clipped`` and ``net_pnl``.

    ``keep_chunk`` keeps the column that the rows are partitioned by, ``keep_rn`` also adds the
    position among the surviving rows of the series.
    """
    keys = list(keys)
    d = with_results(with_exit_close(scorable_bars(bars, keys, params.n, scorer), keys, params.hold), params, long_gate)
    if keep_rn:
        return S.sequence(d, keys)
    return d if keep_chunk else d.drop(S.CHUNK)


def signal_trades(bars: DataFrame, keys: Sequence[str] = S.BAR_KEYS, params: StrategyParams = StrategyParams(),
                  scorer: Scorer = standin_scorer, long_gate: bool = False) -> DataFrame:
    """The rows of ``score`` that have a signal, stored.  Only bars beyond the z-score threshold need a probability and an exit."""
    keys = list(keys)
    d = CR.threshold_crossings(bars, keys, {None: {params.n: {params.hold: params.z_thr}}})
    d = FE.add_features(d.drop("window_bars", "hold_bars", "exit_ts"), keys, {"hour", "day_of_week"})
    return cut_lineage(with_results(scorer(d), params, long_gate).where(F.col("signal") != 0))


SCORED_COLUMNS = ["feed_id", "symbol", "ts", "close", "z", "atr", "hour", "day_of_week", "prob", "signal",
                  "raw_ret", "clipped", "net_pnl"]


def trade_log(scored: DataFrame, keys: Sequence[str] = S.BAR_KEYS) -> DataFrame:
    """One row per scored bar with a signal, numbered per series in time order.

    ``trade_no`` comes from per-day trade counts and a row number inside the day, so a
    busy series is not numbered in one task.
    """
    keys = list(keys)
    trades = scored.where(F.col("signal") != 0)
    numbered = S.sequence(trades, keys)
    return (numbered.withColumn("trade_no", (F.col(S.RN) + 1).cast("long"))
            .withColumn("side", F.when(F.col("signal") == 1, "long").otherwise("short"))
            .drop(S.RN, S.CHUNK))


def with_delayed_exits(scored_rn: DataFrame, keys: Sequence[str], delays: Sequence[int], hold: int) -> DataFrame:
    """Add ``entry_close_d`` and ``exit_close_d`` (rows ``i + d`` and ``i + d + hold``) for each delay ``d``."""
    keys = list(keys)
    reach = max(delays) + hold

    def build(df: DataFrame, w: Window) -> DataFrame:
        close = F.col("close").cast("double")
        cols = {}
        for d in delays:
            cols[f"entry_close_{d}"] = close if d == 0 else F.lead(close, d).over(w)
            cols[f"exit_close_{d}"] = F.lead(close, d + hold).over(w)
        return df.withColumns(cols)

    return S.over_blocks(scored_rn, keys, 0, reach, build)


def open_exposure(scored_rn: DataFrame, keys: Sequence[str], hold: int) -> DataFrame:
    """Per bar, the unit trades still open (entered within the last ``hold`` rows) and their net direction."""
    keys = list(keys)

    def build(df: DataFrame, w: Window) -> DataFrame:
        frame = w.rowsBetween(-(hold - 1), 0)
        return df.withColumns({
            "open_trades": F.count(F.when(F.col("signal") != 0, 1)).over(frame).cast("int"),
            "net_position": F.coalesce(F.sum("signal").over(frame), F.lit(0)).cast("int")})

    return S.over_blocks(scored_rn, keys, hold - 1, 0, build)


def first_touch(scored: DataFrame, keys: Sequence[str], params: StrategyParams = StrategyParams()) -> DataFrame:
    """Triple-barrier exit per trade: first later bar reaching take-profit or stop, else the time exit.

    ``exit_bars`` is the number of rows the trade is held (``hold`` while it is open), and
    ``passed_signals`` the number of signals strictly inside that time.

    The next ``hold`` surviving rows are gathered into an array and searched with higher-order
    functions, so no join and no per-row Python.
    """
    keys = list(keys)
    p = params
    places = range(1, p.hold + 1)
    d = S.with_later(scored, keys, ["ts", "signal", "high", "low", "close"], places).where(F.col("signal") != 0)
    row = {k: F.col(f"_later{k}") for k in places}
    later = F.array(*[F.struct(F.lit(k).alias("k"), row[k]["ts"].alias("ts"), row[k]["signal"].alias("signal"),
                               *(row[k][c].cast("double").alias(c) for c in ("high", "low", "close"))) for k in places])
    d = d.withColumn("_later", later).drop(*(f"_later{k}" for k in places))
    e = F.col("close").cast("double")
    is_long = F.col("signal") == 1
    tp_level = F.when(is_long, e + F.col("tp_dist")).otherwise(e - F.col("tp_dist"))
    sl_level = F.when(is_long, e - F.col("sl_dist")).otherwise(e + F.col("sl_dist"))
    d = d.withColumns({"_tp": tp_level, "_sl": sl_level})

    def hit_tp(r):
        return F.when(F.col("signal") == 1, r["high"] >= F.col("_tp")).otherwise(r["low"] <= F.col("_tp"))

    def hit_sl(r):
        return F.when(F.col("signal") == 1, r["low"] <= F.col("_sl")).otherwise(r["high"] >= F.col("_sl"))

    touched = F.filter("_later", lambda r: r["ts"].isNotNull() & (F.coalesce(hit_tp(r), F.lit(False))
                                                                    | F.coalesce(hit_sl(r), F.lit(False))))
    d = d.withColumn("_hit", F.get(touched, 0))
    last = F.get(F.col("_later"), p.hold - 1)
    hit = F.col("_hit")
    stop_hit = F.coalesce(hit_sl(hit), F.lit(False))
    reason = (F.when(hit.isNotNull() & stop_hit, "stop").when(hit.isNotNull(), "take_profit")
              .when(last["ts"].isNotNull(), "time").otherwise("open"))
    ret = (F.when(reason == "stop", -F.col("sl_dist")).when(reason == "take_profit", F.col("tp_dist"))
           .when(reason == "time", (last["close"] - e) * F.col("signal")))
    exit_ts = F.when(hit.isNotNull(), hit["ts"]).when(reason == "time", last["ts"])
    exit_bars = F.coalesce(hit["k"], F.lit(p.hold))
    inside = F.filter("_later", lambda r: (r["signal"] != 0) & (exit_ts.isNull() | (r["k"] < exit_bars)))
    return (d.withColumn("reason", reason).withColumn("ret", ret + F.lit(0.0)).withColumn("exit_ts", exit_ts)
            .withColumn("exit_bars", exit_bars).withColumn("passed_signals", F.size(inside).cast("long"))
            .withColumn("net", F.col("ret") - p.spread)
            .drop("_later", "_tp", "_sl", "_hit"))
