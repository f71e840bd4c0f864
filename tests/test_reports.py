"""Charts and regime results against SQL, and the laws that tie them to the reports they come from."""

from __future__ import annotations

import datetime as dt
import glob

from compare import assert_same_rows
from pyspark.sql import functions as F
from barlens.plans import reports as RP
from barlens.plans import strategy as ST


def test_reports_match_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert assert_same_rows(RP.performance_dashboard(spark, data_dir), RP.PERFORMANCE_DASHBOARD_SQL, data_dir) > 0
        assert assert_same_rows(RP.regime_performance(spark, data_dir), RP.REGIME_PERFORMANCE_SQL, data_dir) > 0


def test_regimes_add_up_to_the_summary(spark, odd_dir):
    parts = RP.regime_performance(spark, odd_dir).groupBy(*RP.KEYS).agg(F.sum("trades").alias("n"), F.sum("net_profit").alias("p"))
    whole = ST.strategy_summary_standin(spark, odd_dir)
    both = whole.join(parts, RP.KEYS, "full")
    assert both.where("n is distinct from trades or p is null or abs(p - net_profit) > 1e-9").count() == 0
