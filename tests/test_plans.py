"""Costly steps run once: bars are sorted once, and later steps read stored bars instead of raw lines."""

from __future__ import annotations

import datetime as dt

import pytest
from barlens.operators import features as FE
from barlens.sources import tables as T

OPEN = dt.datetime(2024, 1, 3, 7, 30)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_calendar_features_need_no_shuffle(spark):
    bars = spark.createDataFrame([(1, "AAABBB", OPEN, 1.0)], "feed_id long, symbol string, ts timestamp_ntz, close double")
    out = FE.add_features(bars, ["feed_id", "symbol"], {"hour", "day_of_week"})
    assert "Exchange" not in physical_plan(out)
    assert [(r.hour, r.day_of_week) for r in out.collect()] == [(7, 2)]
