"""Trades found by their z-score, against scoring every bar."""

from __future__ import annotations

import datetime as dt
import math

from walks import random_walks

from barlens import series as S
from barlens.operators import crossings as CR
from barlens.operators import strategy as ST

KEYS = list(S.BAR_KEYS)


def test_trades_equal_the_scored_bars_with_a_signal(spark):
    bars = random_walks(spark, ("1min",), dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 6)).drop("timeframe")
    params = ST.StrategyParams(n=10, z_thr=1.5, p_min=0.3, hold=4)
    names = [*KEYS, "ts", "close", "z", "atr", "hour", "day_of_week", "prob", "signal", "raw_ret", "clipped", "net_pnl"]
    got, want = (sorted(map(tuple, d.select(*names).collect())) for d in (
        ST.signal_trades(bars, KEYS, params), ST.score(bars, KEYS, params).where("signal <> 0")))
    assert want and len(got) == len(want)
    assert all(a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for x, y in zip(got, want) for a, b in zip(x, y))


def test_only_bars_beyond_the_threshold_leave_the_search(spark):
    """A flat start has no z-score, and the last bar's exit is still to come."""
    start = dt.datetime(2024, 2, 1)
    price = [1.1] * 30 + [1.1 + 0.01 * (i % 2) for i in range(30)] + [2.0]
    bars = spark.createDataFrame([(1, "MADEUP", start + dt.timedelta(minutes=i), p) for i, p in enumerate(price)], "feed_id long, symbol string, ts timestamp_ntz, close float")
    found = CR.threshold_crossings(bars, KEYS, {None: {10: {3: 2.0}}}).orderBy("ts").collect()
    assert [(r.ts - start).seconds // 60 for r in found] == [31, 60]
    assert found[0].exit_ts == start + dt.timedelta(minutes=34) and found[1].exit_ts is None
