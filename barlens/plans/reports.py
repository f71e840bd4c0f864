"""Strategy reports for people: charts of every series, and results by market regime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlens import series as S
from barlens.operators import charts as CH
from barlens.operators import metrics as M
from barlens.operators import strategy as ST
from barlens.plans.cleaning import CLEAN_BARS_SQL, clean_bar_frame
from barlens.plans.strategy import EQUITY_CURVE_SQL, SCORED_BARS_STANDIN_SQL, _summary_sql, scored_frame
from barlens.session import cut_lineage, fresh_dir
from barlens.sources.sinks import write_charts

KEYS = list(S.BAR_KEYS)
CHART_WIDTH = 4500
REGIMES = ("calm", "normal", "turbulent")

# performance_dashboard: the equity curve with one row per series and chart pixel.
PERFORMANCE_DASHBOARD_SQL = f"""
WITH e AS MATERIALIZED (SELECT *, epoch_us(ts)::HUGEINT AS t FROM ({EQUITY_CURVE_SQL}) c WHERE cum_pnl IS NOT NULL),
b AS (SELECT feed_id, symbol, min(t) AS a, max(t) AS z FROM e GROUP BY 1, 2)
SELECT feed_id, symbol, CAST(CASE WHEN a = z THEN 0 WHEN t = z THEN {CHART_WIDTH - 1} ELSE {CHART_WIDTH} * (t - a) // (z - a) END AS INTEGER) AS pixel,
       min(ts) AS from_ts, count(*) AS bars, arg_min(cum_pnl, ts) AS first_pnl, min(cum_pnl) AS low_pnl, max(cum_pnl) AS high_pnl,
       arg_max(cum_pnl, ts) AS last_pnl, min(drawdown) AS drawdown
FROM e JOIN b USING (feed_id, symbol) GROUP BY 1, 2, 3
"""

_REGIME_DAYS_SQL = f"""
SELECT feed_id, symbol, day, volatility, CASE WHEN 3 * r < n THEN 'calm' WHEN 3 * r < 2 * n THEN 'normal' ELSE 'turbulent' END AS regime
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, symbol ORDER BY volatility, day) - 1 AS r, count(*) OVER (PARTITION BY feed_id, symbol) AS n
      FROM (SELECT feed_id, symbol, ts::DATE AS day, sqrt(avg(log_return * log_return)) AS volatility FROM ({CLEAN_BARS_SQL}) c GROUP BY 1, 2, 3) v) w
"""

# regime_performance: the strategy's results on each third of a series' days by volatility.
REGIME_PERFORMANCE_SQL = f"""
WITH g AS MATERIALIZED ({_REGIME_DAYS_SQL}),
s AS ({_summary_sql(f"SELECT x.*, g.regime FROM ({SCORED_BARS_STANDIN_SQL}) x JOIN g ON g.feed_id = x.feed_id AND g.symbol = x.symbol AND g.day = x.ts::DATE",
                    "SELECT * FROM g", keys="feed_id, symbol, regime")})
SELECT * FROM (SELECT feed_id, symbol, regime, count(*) AS days, avg(volatility) AS mean_volatility FROM g GROUP BY 1, 2, 3) d
JOIN s USING (feed_id, symbol, regime)
"""


def performance_dashboard(spark: SparkSession, data_dir: str, width: int = CHART_WIDTH) -> DataFrame:
    """Write one chart file per series, and return the rows that the charts are drawn from."""
    scored = scored_frame(spark, data_dir)
    pixels = cut_lineage(CH.reduce_to_pixels(M.equity_curve(scored.select(*KEYS, "ts", "net_pnl")), width))
    summary = M.summarize(scored.where(F.col("signal") != 0), KEYS, universe=M.series_universe(scored))
    write_charts(CH.draw_charts(pixels, summary, width), KEYS, fresh_dir(spark, "charts"))
    return pixels


def day_regimes(clean: DataFrame) -> DataFrame:
    """Each series' days with their ``volatility`` and ``regime``: its calmest third, the middle one, and the rest.

    Days rank by the root of their mean squared one-minute return; of equal days the earlier is calmer.
    The windows run over one row per day.
    """
    days = clean.groupBy(*KEYS, F.to_date("ts").alias("day")).agg(F.sqrt(F.avg(F.col("log_return") * F.col("log_return"))).alias("volatility"))
    series = Window.partitionBy(*KEYS)
    third = F.floor((F.row_number().over(series.orderBy("volatility", "day")) - 1) * 3 / F.count("*").over(series))
    return days.withColumn("regime", F.get(F.array(*map(F.lit, REGIMES)), third.cast("int")))


def regime_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strategy's results on each series' calm, normal and turbulent days; trades count on their entry day."""
    clean = clean_bar_frame(spark, data_dir, keep_chunk=True, materialize=True)
    days = cut_lineage(day_regimes(clean))
    trades = (ST.signal_trades(clean, KEYS).select(*KEYS, "ts", "net_pnl", F.to_date("ts").alias("day"))
              .join(days.select(*KEYS, "day", "regime"), [*KEYS, "day"]))
    keys = [*KEYS, "regime"]
    groups = days.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"), F.avg("volatility").alias("mean_volatility"))
    return groups.join(M.summarize(trades, keys, universe=groups), keys).select(*keys, "days", "mean_volatility", *M.SUMMARY_COLUMNS)
