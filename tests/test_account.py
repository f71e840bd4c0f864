"""The one-position executor against a plain loop and SQL, and the account built on it."""

from __future__ import annotations

import random

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from barlens.operators import replay as R
from barlens.plans import account as A


@pytest.mark.parametrize("block_rows", [8192, 16, 7])
def test_positions_equal_a_plain_loop(spark, block_rows):
    rng, hold, trades = random.Random(block_rows), 6, []
    for series, density in ((1, 0.9), (2, 0.3), (3, 0.02), (4, 1.0)):
        trades += [(series, i, rng.randint(1, hold)) for i in range(400) if rng.random() < density]
    want, free = set(), {}
    for series, row, held in trades:
        if row >= free.get(series, 0):
            want.add((series, row))
            free[series] = row + held
    d = spark.createDataFrame(trades, "series long, _rn long, exit_bars int").repartition(5)
    got = R.one_position_at_a_time(d, ["series"], hold, block_rows).collect()
    assert {(r.series, r._rn) for r in got} == want and len(got) == len(want)


def test_replay_and_account_match_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(A.live_executor_replay(spark, data_dir), A.LIVE_EXECUTOR_REPLAY_SQL, data_dir) > 5
        assert_same_rows(A.account_equity(spark, data_dir), A.ACCOUNT_EQUITY_SQL, data_dir)


def test_positions_and_skipped_signals_cover_all_signals(spark, odd_dir):
    preset = A.PRESET
    signals = A.first_touch_frame(spark, odd_dir, preset).groupBy(*A.KEYS).count()
    rows = A.executor_positions(spark, odd_dir).groupBy(*A.KEYS).agg((F.count("*") + F.sum("skipped")).alias("n"))
    assert signals.join(rows, A.KEYS, "full").where("count is distinct from n").count() == 0


def test_daily_log_has_a_line_per_event(spark, small_dir, tmp_path):
    positions = A.executor_positions(spark, small_dir)
    A.write_daily_log(positions, f"{tmp_path}/log")
    log = spark.read.option("header", True).csv(f"{tmp_path}/log")
    assert log.where("event = 'open'").count() == positions.count()
    assert log.where("event = 'close'").count() == positions.where("exit_ts is not null").count()
    assert log.where("day <> to_date(time)").count() == 0
