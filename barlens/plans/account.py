"""The live executor replayed over history, and the account that trades all series with it.

The executor takes one position at a time per series, with the documented preset's barriers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens import series as S
from barlens.operators import replay as R
from barlens.operators import strategy as ST
from barlens.plans.strategy import _first_touch_sql, _scored_sql, first_touch_frame
from barlens.session import cut_lineage, fresh_dir

KEYS = list(S.BAR_KEYS)
PRESET = ST.DOCUMENTED_PRESET
POSITION_COLUMNS = [*KEYS, "ts", "side", "close", "exit_ts", "reason", "ret", "net", "skipped"]

# live_executor_replay: from each position to the first signal at or after its exit, beginning with the first signal.
LIVE_EXECUTOR_REPLAY_SQL = f"""
WITH RECURSIVE t AS MATERIALIZED ({_first_touch_sql(
    _scored_sql(n=PRESET.n, z_thr=PRESET.z_thr, p_min=PRESET.p_min, tp=PRESET.tp_mult, sl=PRESET.sl_mult, hold=PRESET.hold, ranges=True),
    PRESET.hold, PRESET.tp_mult, PRESET.sl_mult)}),
n AS MATERIALIZED (SELECT t.*, u.ts AS next_ts FROM t ASOF LEFT JOIN (SELECT feed_id, symbol, ts FROM t) u
      ON t.feed_id = u.feed_id AND t.symbol = u.symbol AND t.exit_ts <= u.ts),
p AS (SELECT * FROM n WHERE (feed_id, symbol, ts) IN (SELECT (feed_id, symbol, min(ts)) FROM t GROUP BY feed_id, symbol)
      UNION ALL SELECT n.* FROM p JOIN n ON n.feed_id = p.feed_id AND n.symbol = p.symbol AND n.ts = p.next_ts)
SELECT feed_id, symbol, ts, CASE WHEN signal = 1 THEN 'long' ELSE 'short' END AS side, close, exit_ts, reason, ret, net,
       (SELECT count(*) FROM t WHERE t.feed_id = p.feed_id AND t.symbol = p.symbol AND t.ts > p.ts AND (p.exit_ts IS NULL OR t.ts < p.exit_ts)) AS skipped
FROM p
"""

# account_equity: running result of all positions by closing time, each staking the same amount.
ACCOUNT_EQUITY_SQL = f"""
WITH p AS MATERIALIZED ({LIVE_EXECUTOR_REPLAY_SQL}),
c AS (SELECT exit_ts AS ts, count(*) AS closed, sum(net / close::DOUBLE) AS pnl FROM p WHERE exit_ts IS NOT NULL GROUP BY 1),
e AS (SELECT *, sum(pnl) OVER (ORDER BY ts) AS equity FROM c),
k AS (SELECT *, greatest(max(equity) OVER (ORDER BY ts), 0) AS peak FROM e)
SELECT ts, closed, pnl, equity, peak, equity - peak AS drawdown,
       (SELECT count(*) FROM p WHERE p.ts <= k.ts AND (p.exit_ts IS NULL OR p.exit_ts > k.ts)) AS open_positions
FROM k
"""


def executor_positions(spark: SparkSession, data_dir: str, params: ST.StrategyParams = PRESET) -> DataFrame:
    """Every position of the executor, materialised: side, exit, result and the signals it passed over meanwhile."""
    trades = cut_lineage(first_touch_frame(spark, data_dir, params, keep_rn=True))
    opened = R.one_position_at_a_time(trades, KEYS, params.hold)
    return cut_lineage(opened.withColumn("side", F.when(F.col("signal") == 1, "long").otherwise("short"))
                       .withColumnRenamed("passed_signals", "skipped").select(*POSITION_COLUMNS))


def write_daily_log(positions: DataFrame, path: str) -> None:
    """The executor's log, a folder per day: a line for each position opened and each one closed, in time order."""
    opened = positions.select(F.to_date("ts").alias("day"), F.col("ts").alias("time"), *KEYS, F.lit("open").alias("event"), "side",
                              F.col("close").alias("entry_price"), F.lit(None).cast("string").alias("reason"), F.lit(None).cast("double").alias("net"))
    closed = (positions.where(F.col("exit_ts").isNotNull())
              .select(F.to_date("exit_ts").alias("day"), F.col("exit_ts").alias("time"), *KEYS, F.lit("close").alias("event"), "side",
                      F.col("close").alias("entry_price"), "reason", "net"))
    (opened.unionByName(closed).repartitionByRange("day", "time").sortWithinPartitions("day", "time", *KEYS, "event")
     .write.mode("overwrite").partitionBy("day").option("header", True).csv(path))


def live_executor_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the executor, write its daily log, and return its positions."""
    positions = executor_positions(spark, data_dir)
    write_daily_log(positions, fresh_dir(spark, "executor_log"))
    return positions


def account_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity, peak and drawdown of one account over the executor's positions in all series."""
    positions = executor_positions(spark, data_dir)
    return R.account_curve(positions.withColumn("result", F.col("net") / F.col("close").cast("double")))
