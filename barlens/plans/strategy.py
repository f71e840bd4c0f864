"""Strategy jobs on clean one-minute bars under the fixed stand-in probability.

Scored bars, the trade log, per-series summaries, equity curves, barrier exits, stress
tests and calendar breakdowns.  The ``*_SQL`` constants state each result in plain SQL over
the landing tables for the test suite's DuckDB comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens import series as S
from barlens.operators import metrics as M
from barlens.operators import strategy as ST
from barlens.plans.cleaning import CLEAN_BARS_SQL, FIRST_VERSION_CLEAN_BARS_SQL, clean_bar_frame
from barlens.session import cut_lineage
from barlens.sources import tables as T

KEYS = list(S.BAR_KEYS)
DEFAULTS = ST.StrategyParams()
SPREAD_MULTIPLES = (1.0, 1.5, 2.0, 3.0)
LATENCY_DELAYS = (0, 1, 2)

_STANDIN_PROB = "CAST((hour(ts) * 7 + minute(ts) * 31) % 100 AS DOUBLE) / 100"


def _scored_sql(clean_sql: str = CLEAN_BARS_SQL, long_gate: bool = False, spread: str = "0.0001",
                n: int = 20, z_thr: float = 2.0, p_min: float = 0.5, tp: float = 1.0, sl: float = 1.0,
                hold: int = 5, ranges: bool = False) -> str:
    long_prob = "1 - prob" if long_gate else "prob"
    extra = "high, low, " if ranges else ""
    return f"""
SELECT feed_id, symbol, ts, {extra}close, z, atr, hour, day_of_week, prob, signal, raw_ret, clipped,
       CASE WHEN signal <> 0 THEN clipped - {spread} ELSE 0.0 END + 0.0 AS net_pnl
FROM (
  SELECT *, CASE WHEN raw_ret IS NOT NULL THEN least(greatest(raw_ret, -(atr * {sl})), atr * {tp}) END AS clipped
  FROM (
    SELECT *, (lead(close::DOUBLE, {hold}) OVER (PARTITION BY feed_id, symbol ORDER BY ts) - close::DOUBLE) * signal
              AS raw_ret
    FROM (
      SELECT *, CAST(CASE WHEN z > {z_thr} AND prob > {p_min} THEN -1
                          WHEN z < -{z_thr} AND {long_prob} > {p_min} THEN 1 ELSE 0 END AS INTEGER) AS signal
      FROM (
        SELECT feed_id, symbol, ts, {extra}close, z, atr, CAST(hour(ts) AS INTEGER) AS hour,
               CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, {_STANDIN_PROB} AS prob
        FROM (
          SELECT *, CASE WHEN atr <> 0 THEN (close::DOUBLE - rm) / atr END AS z
          FROM (
            SELECT c.*, CASE WHEN count(close) OVER t = {n} THEN avg(close::DOUBLE) OVER t END AS rm,
                   CASE WHEN count(close) OVER t = {n} THEN stddev_samp(close::DOUBLE) OVER t END AS atr
            FROM ({clean_sql}) c
            WINDOW t AS (PARTITION BY feed_id, symbol ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)
          ) f
        ) zz WHERE z IS NOT NULL
      ) s
    ) g
  ) r
) k
"""


def _summary_sql(scored_sql: str, clean_sql: str = CLEAN_BARS_SQL, keys: str = "feed_id, symbol",
                 order: str = "ts", universe: bool = True) -> str:
    base = f"""
WITH t AS (SELECT * FROM ({scored_sql}) s WHERE signal <> 0),
d AS (SELECT *, sum(net_pnl) OVER (PARTITION BY {keys} ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS cum
      FROM t WHERE net_pnl IS NOT NULL),
dd AS (SELECT {keys}, min(cum - pk) AS max_drawdown
       FROM (SELECT *, max(cum) OVER (PARTITION BY {keys} ORDER BY {order} ROWS UNBOUNDED PRECEDING) AS pk FROM d) x
       GROUP BY {keys}),
tot AS (SELECT {keys}, count(*) AS trades, coalesce(sum(net_pnl), 0.0) AS net_profit,
               coalesce(sum(CASE WHEN net_pnl > 0 THEN net_pnl END), 0.0) AS g,
               abs(coalesce(sum(CASE WHEN net_pnl < 0 THEN net_pnl END), 0.0)) AS l
        FROM t GROUP BY {keys}),
u AS ({f"SELECT DISTINCT {keys} FROM ({clean_sql}) c" if universe else f"SELECT {keys} FROM tot"})
SELECT {", ".join("u." + k.strip() for k in keys.split(","))}, CAST(coalesce(trades, 0) AS BIGINT) AS trades,
       coalesce(net_profit, 0.0) AS net_profit,
       coalesce(CASE WHEN l > 0 THEN g / l ELSE 0.0 END, 0.0) AS profit_factor, max_drawdown
FROM u LEFT JOIN tot USING ({keys}) LEFT JOIN dd USING ({keys})
"""
    return base


# scored_bars_standin: features, stand-in probability, signal, time exit, clipped return and PnL.
SCORED_BARS_STANDIN_SQL = _scored_sql()

# trade_log: every scored bar with a signal, numbered per series.
TRADE_LOG_SQL = f"""
SELECT feed_id, symbol, ts, row_number() OVER (PARTITION BY feed_id, symbol ORDER BY ts) AS trade_no,
       CASE WHEN signal = 1 THEN 'long' ELSE 'short' END AS side, close, atr * 1.0 AS tp_dist,
       atr * 1.0 AS sl_dist, raw_ret, net_pnl
FROM ({SCORED_BARS_STANDIN_SQL}) s WHERE signal <> 0
"""

# strategy_summary_standin: trades, net profit, profit factor and maximum drawdown per series.
STRATEGY_SUMMARY_STANDIN_SQL = _summary_sql(SCORED_BARS_STANDIN_SQL)

# equity_curve: bar-level running PnL, running peak and drawdown.
EQUITY_CURVE_SQL = f"""
SELECT feed_id, symbol, ts, net_pnl, cum_pnl, peak, cum_pnl - peak AS drawdown FROM (
  SELECT *, CASE WHEN cum_pnl IS NOT NULL THEN max(cum_pnl) OVER w END AS peak FROM (
    SELECT *, CASE WHEN net_pnl IS NOT NULL THEN sum(net_pnl) OVER w END AS cum_pnl
    FROM ({SCORED_BARS_STANDIN_SQL}) s
    WINDOW w AS (PARTITION BY feed_id, symbol ORDER BY ts ROWS UNBOUNDED PRECEDING)
  ) a WINDOW w AS (PARTITION BY feed_id, symbol ORDER BY ts ROWS UNBOUNDED PRECEDING)
) b
"""

# recovery_factor: net profit over the depth of the maximum drawdown.
RECOVERY_FACTOR_SQL = f"""
SELECT feed_id, symbol, net_profit, max_drawdown,
       CASE WHEN max_drawdown IS NOT NULL AND max_drawdown <> 0 THEN net_profit / abs(max_drawdown) END
         AS recovery_factor
FROM ({STRATEGY_SUMMARY_STANDIN_SQL}) s
"""

# monthly_pnl: trades, wins, losses, open trades and net PnL per series and entry month.
MONTHLY_PNL_SQL = f"""
SELECT feed_id, symbol, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS trades,
       count(*) FILTER (WHERE net_pnl > 0) AS wins, count(*) FILTER (WHERE net_pnl < 0) AS losses,
       count(*) FILTER (WHERE net_pnl IS NULL) AS open_trades, coalesce(sum(net_pnl), 0.0) AS net_profit
FROM ({TRADE_LOG_SQL}) t GROUP BY 1, 2, 3
"""

# signal_counts_by_hour: long and short trades and mean PnL by weekday and hour of entry.
SIGNAL_COUNTS_BY_HOUR_SQL = f"""
SELECT CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) FILTER (WHERE side = 'long') AS longs, count(*) FILTER (WHERE side = 'short') AS shorts,
       avg(net_pnl) AS avg_net_pnl
FROM ({TRADE_LOG_SQL}) t GROUP BY 1, 2
"""

# daily_equity: per series and entry day, PnL, running PnL, peak from 0 and drawdown.
DAILY_EQUITY_SQL = f"""
SELECT feed_id, symbol, day, trades, day_pnl, cum_pnl, peak, cum_pnl - peak AS drawdown FROM (
  SELECT *, greatest(max(cum_pnl) OVER w, 0.0) AS peak FROM (
    SELECT *, sum(day_pnl) OVER w AS cum_pnl FROM (
      SELECT feed_id, symbol, CAST(ts AS DATE) AS day, count(*) AS trades, coalesce(sum(net_pnl), 0.0) AS day_pnl
      FROM ({TRADE_LOG_SQL}) t GROUP BY 1, 2, 3
    ) d WINDOW w AS (PARTITION BY feed_id, symbol ORDER BY day ROWS UNBOUNDED PRECEDING)
  ) e WINDOW w AS (PARTITION BY feed_id, symbol ORDER BY day ROWS UNBOUNDED PRECEDING)
) f
"""

# symbol_strategy_rollup: each symbol's trades pooled over feeds, ordered by ts then feed_id.
SYMBOL_STRATEGY_ROLLUP_SQL = f"""
SELECT s.symbol, f.feeds, s.trades, s.net_profit, s.profit_factor, s.max_drawdown
FROM ({_summary_sql(SCORED_BARS_STANDIN_SQL, keys="symbol", order="ts, feed_id", universe=False)}) s
JOIN (SELECT symbol, count(DISTINCT feed_id) AS feeds FROM ({TRADE_LOG_SQL}) t GROUP BY 1) f USING (symbol)
"""

# strategy_summary_long_gate: longs gated on 1 - prob, plus long and short trade counts.
STRATEGY_SUMMARY_LONG_GATE_SQL = f"""
SELECT s.*, CAST(coalesce(c.long_trades, 0) AS BIGINT) AS long_trades,
       CAST(coalesce(c.short_trades, 0) AS BIGINT) AS short_trades
FROM ({_summary_sql(_scored_sql(long_gate=True))}) s
LEFT JOIN (SELECT feed_id, symbol, count(*) FILTER (WHERE signal = 1) AS long_trades,
                  count(*) FILTER (WHERE signal = -1) AS short_trades
           FROM ({_scored_sql(long_gate=True)}) x WHERE signal <> 0 GROUP BY 1, 2) c USING (feed_id, symbol)
"""

# spread_stress_test: the summary with the spread multiplied by 1, 1.5, 2 and 3.
SPREAD_STRESS_TEST_SQL = " UNION ALL ".join(
    f"SELECT feed_id, symbol, CAST({m} AS DOUBLE) AS spread_multiple, CAST(0.0001 * {m} AS DOUBLE) AS spread, trades, net_profit, profit_factor, "
    f"max_drawdown FROM ({_summary_sql(_scored_sql(spread=f'CAST(0.0001 * {m} AS DOUBLE)'))}) s{i}"
    for i, m in enumerate(SPREAD_MULTIPLES))

# instrument_spread_backtest: each trade charged its instrument's typical spread.
INSTRUMENT_SPREAD_BACKTEST_SQL = f"""
WITH s AS ({_summary_sql(_scored_sql(spread="(SELECT typical_spread FROM instruments i WHERE i.symbol = k.symbol)"))}),
c AS (SELECT x.feed_id, x.symbol, sum(i.typical_spread) AS cost_total
      FROM ({_scored_sql()}) x JOIN instruments i USING (symbol)
      WHERE x.signal <> 0 AND x.net_pnl IS NOT NULL GROUP BY 1, 2)
SELECT s.*, coalesce(c.cost_total, 0.0) AS cost_total FROM s LEFT JOIN c USING (feed_id, symbol)
"""

# correction_impact: summaries over first-delivered and final bar versions side by side.
CORRECTION_IMPACT_SQL = f"""
SELECT coalesce(a.feed_id, b.feed_id) AS feed_id, coalesce(a.symbol, b.symbol) AS symbol,
       b.trades AS trades_first, a.trades AS trades_final, b.net_profit AS net_profit_first,
       a.net_profit AS net_profit_final, a.net_profit - b.net_profit AS net_profit_change
FROM ({STRATEGY_SUMMARY_STANDIN_SQL}) a
FULL OUTER JOIN ({_summary_sql(_scored_sql(FIRST_VERSION_CLEAN_BARS_SQL), FIRST_VERSION_CLEAN_BARS_SQL)}) b
  ON a.feed_id = b.feed_id AND a.symbol = b.symbol
"""


def price_bars(spark: SparkSession, data_dir: str, latest: bool = True) -> DataFrame:
    """Clean bars with the columns that strategies use, materialised: numbering them reads them twice."""
    clean = clean_bar_frame(spark, data_dir, latest=latest, keep_chunk=True)
    return cut_lineage(clean.select(*KEYS, "ts", "high", "low", "close", S.CHUNK))


def scored_frame(spark: SparkSession, data_dir: str, params: ST.StrategyParams = DEFAULTS,
                 long_gate: bool = False, keep_rn: bool = False, keep_chunk: bool = False) -> DataFrame:
    """Scored one-minute bars, materialised once so the report steps branch from a short lineage."""
    bars = price_bars(spark, data_dir)
    return cut_lineage(ST.score(bars, KEYS, params, long_gate=long_gate, keep_rn=keep_rn, keep_chunk=keep_chunk))


def trades_frame(spark: SparkSession, data_dir: str, params: ST.StrategyParams = DEFAULTS) -> DataFrame:
    return cut_lineage(ST.trade_log(ST.signal_trades(price_bars(spark, data_dir), KEYS, params)))


def scored_bars_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_frame(spark, data_dir).select(*ST.SCORED_COLUMNS)


def trade_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return trades_frame(spark, data_dir).select(
        *KEYS, "ts", "trade_no", "side", "close", "tp_dist", "sl_dist", "raw_ret", "net_pnl")


def standin_summary(spark: SparkSession, data_dir: str, params: ST.StrategyParams = DEFAULTS,
                    latest: bool = True) -> DataFrame:
    clean = price_bars(spark, data_dir, latest)
    return M.summarize(ST.signal_trades(clean, KEYS, params), KEYS, universe=M.series_universe(clean))


def strategy_summary_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    return standin_summary(spark, data_dir)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.equity_curve(scored_frame(spark, data_dir), KEYS).select(
        *KEYS, "ts", "net_pnl", "cum_pnl", "peak", "drawdown")


def recovery_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    s = standin_summary(spark, data_dir)
    return s.select(*KEYS, "net_profit", "max_drawdown", M.recovery_factor(s).alias("recovery_factor"))


def monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trades_frame(spark, data_dir)
    x = F.col("net_pnl")
    return t.groupBy(*KEYS, F.trunc("ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("trades"), F.count(F.when(x > 0, 1)).alias("wins"),
        F.count(F.when(x < 0, 1)).alias("losses"), F.count(F.when(x.isNull(), 1)).alias("open_trades"),
        F.coalesce(F.sum(x), F.lit(0.0)).alias("net_profit"))


def signal_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trades_frame(spark, data_dir)
    return t.groupBy(F.weekday("ts").cast("int").alias("day_of_week"), F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.when(F.col("side") == "long", 1)).alias("longs"),
        F.count(F.when(F.col("side") == "short", 1)).alias("shorts"),
        F.avg("net_pnl").alias("avg_net_pnl"))


def daily_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.daily_statement(trades_frame(spark, data_dir), KEYS).select(
        *KEYS, "day", "trades", "day_pnl", "cum_pnl", "peak", "drawdown")


def symbol_strategy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    t = trades_frame(spark, data_dir)
    s = M.summarize(t, ["symbol"], order=("ts", "feed_id"))
    feeds = t.groupBy("symbol").agg(F.count_distinct("feed_id").alias("feeds"))
    return s.join(feeds, "symbol").select("symbol", "feeds", *M.SUMMARY_COLUMNS)


def strategy_summary_long_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = price_bars(spark, data_dir)
    trades = ST.signal_trades(clean, KEYS, DEFAULTS, long_gate=True)
    sides = trades.groupBy(*KEYS).agg(F.count(F.when(F.col("signal") == 1, 1)).alias("long_trades"),
                                      F.count(F.when(F.col("signal") == -1, 1)).alias("short_trades"))
    s = M.summarize(trades, KEYS, universe=M.series_universe(clean))
    return (s.join(sides, KEYS, "left")
            .select(*KEYS, *M.SUMMARY_COLUMNS, F.coalesce("long_trades", F.lit(0)).cast("long").alias("long_trades"),
                    F.coalesce("short_trades", F.lit(0)).cast("long").alias("short_trades")))


def spread_stress_test(spark: SparkSession, data_dir: str, multiples=SPREAD_MULTIPLES) -> DataFrame:
    """One scoring pass; each trade is repeated once per spread multiple before the per-series summary."""
    clean = price_bars(spark, data_dir)
    trades = ST.signal_trades(clean, KEYS, DEFAULTS)
    mult = F.explode(F.array(*[F.lit(float(m)) for m in multiples])).alias("spread_multiple")
    priced = (trades.select(*KEYS, "ts", "clipped", mult)
              .withColumn("spread", F.lit(DEFAULTS.spread) * F.col("spread_multiple"))
              .withColumn("net_pnl", F.col("clipped") - F.col("spread")))
    grid = M.series_universe(clean).select(*KEYS, F.explode(F.array(*[
        F.struct(F.lit(float(m)).alias("spread_multiple"), F.lit(DEFAULTS.spread * m).alias("spread"))
        for m in multiples])).alias("_m")).select(*KEYS, "_m.spread_multiple", "_m.spread")
    keys = [*KEYS, "spread_multiple"]
    s = M.summarize(priced, keys, universe=grid)
    return s.join(grid, keys).select(*KEYS, "spread_multiple", "spread", *M.SUMMARY_COLUMNS)


def instrument_spread_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = price_bars(spark, data_dir)
    costs = T.instruments(spark, data_dir).select("symbol", "typical_spread")
    trades = (ST.signal_trades(clean, KEYS, DEFAULTS).join(costs, "symbol")
              .withColumn("net_pnl", F.col("clipped") - F.col("typical_spread")))
    cost = trades.groupBy(*KEYS).agg(F.sum(F.when(F.col("net_pnl").isNotNull(), F.col("typical_spread"))).alias("cost_total"))
    s = M.summarize(trades, KEYS, universe=M.series_universe(clean))
    return s.join(cost, KEYS, "left").select(*KEYS, *M.SUMMARY_COLUMNS,
                                             F.coalesce("cost_total", F.lit(0.0)).alias("cost_total"))


def entry_latency_stress(spark: SparkSession, data_dir: str, delays=LATENCY_DELAYS) -> DataFrame:
    clean = price_bars(spark, data_dir)
    p = DEFAULTS
    scored = ST.score(clean, KEYS, p, keep_rn=True)
    wide = ST.with_delayed_exits(scored, KEYS, delays, p.hold).where(F.col("signal") != 0)
    per_delay = F.explode(F.array(*[F.struct(F.lit(d).alias("delay_bars"),
                                              F.col(f"entry_close_{d}").alias("entry"),
                                              F.col(f"exit_close_{d}").alias("exit")) for d in delays])).alias("_d")
    trades = wide.select(*KEYS, "ts", "signal", "tp_dist", "sl_dist", per_delay).select(
        *KEYS, "ts", F.col("_d.delay_bars").alias("delay_bars"),
        ST.net_pnl(ST.clip_return((F.col("_d.exit") - F.col("_d.entry")) * F.col("signal"),
                                  F.col("sl_dist"), F.col("tp_dist")), F.col("signal"), p.spread).alias("net_pnl"))
    grid = M.series_universe(clean).select(*KEYS, F.explode(F.array(*[F.lit(d) for d in delays])).alias("delay_bars"))
    keys = [*KEYS, "delay_bars"]
    return M.summarize(trades, keys, universe=grid).select(*KEYS, "delay_bars", *M.SUMMARY_COLUMNS)


def open_trade_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = scored_frame(spark, data_dir, keep_rn=True)
    return ST.open_exposure(scored, KEYS, DEFAULTS.hold).select(*KEYS, "ts", "open_trades", "net_position")


def first_touch_frame(spark: SparkSession, data_dir: str, params: ST.StrategyParams = DEFAULTS, keep_rn: bool = False) -> DataFrame:
    return ST.first_touch(scored_frame(spark, data_dir, params, keep_rn=keep_rn, keep_chunk=True), KEYS, params)


def first_touch_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_touch_frame(spark, data_dir).select(*KEYS, "ts", "exit_ts", "reason", "ret", "net")


def barrier_outcome_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    x = first_touch_frame(spark, data_dir)
    per = x.groupBy(*KEYS, "reason").agg(F.count(F.lit(1)).alias("trades"), F.avg("net").alias("avg_net"),
                                         F.sum("net").alias("total_net"))
    tot = x.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_all"))
    return per.join(tot, KEYS).select(*KEYS, "reason", "trades", "avg_net", "total_net",
                                      (F.col("trades") / F.col("_all")).alias("share"))


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.drawdown_episodes(trades_frame(spark, data_dir), KEYS).select(
        *KEYS, "peak_ts", "peak_value", "trough_ts", "depth", "recovery_ts", "trades_under")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    final = standin_summary(spark, data_dir, latest=True).alias("a")
    first = standin_summary(spark, data_dir, latest=False).alias("b")
    j = final.join(first, KEYS, "full")
    return j.select(*KEYS, F.col("b.trades").alias("trades_first"), F.col("a.trades").alias("trades_final"),
                    F.col("b.net_profit").alias("net_profit_first"), F.col("a.net_profit").alias("net_profit_final"),
                    (F.col("a.net_profit") - F.col("b.net_profit")).alias("net_profit_change"))


def _summary_of_trades_sql(trades_sql: str, universe_sql: str, keys: str) -> str:
    """Summary SQL over a trade table (``net_pnl``, ``ts``) and the list of rows that must appear."""
    return f"""
WITH t AS ({trades_sql}),
d AS (SELECT *, sum(net_pnl) OVER (PARTITION BY {keys} ORDER BY ts ROWS UNBOUNDED PRECEDING) AS cum
      FROM t WHERE net_pnl IS NOT NULL),
dd AS (SELECT {keys}, min(cum - pk) AS max_drawdown
       FROM (SELECT *, max(cum) OVER (PARTITION BY {keys} ORDER BY ts ROWS UNBOUNDED PRECEDING) AS pk FROM d) x
       GROUP BY {keys}),
tot AS (SELECT {keys}, count(*) AS trades, coalesce(sum(net_pnl), 0.0) AS net_profit,
               coalesce(sum(CASE WHEN net_pnl > 0 THEN net_pnl END), 0.0) AS g,
               abs(coalesce(sum(CASE WHEN net_pnl < 0 THEN net_pnl END), 0.0)) AS l
        FROM t GROUP BY {keys})
SELECT u.*, CAST(coalesce(trades, 0) AS BIGINT) AS trades, coalesce(net_profit, 0.0) AS net_profit,
       coalesce(CASE WHEN l > 0 THEN g / l ELSE 0.0 END, 0.0) AS profit_factor, max_drawdown
FROM ({universe_sql}) u LEFT JOIN tot USING ({keys}) LEFT JOIN dd USING ({keys})
"""


_SERIES_SQL = f"SELECT DISTINCT feed_id, symbol FROM ({CLEAN_BARS_SQL}) c"
_W = "PARTITION BY feed_id, symbol ORDER BY ts"

# entry_latency_stress (delays 0, 1, 2): entry and time exit moved d surviving rows later.
ENTRY_LATENCY_STRESS_SQL = _summary_of_trades_sql(
    " UNION ALL ".join(f"""
SELECT feed_id, symbol, {d} AS delay_bars, ts,
       CASE WHEN raw IS NOT NULL THEN least(greatest(raw, -atr), atr) END - 0.0001 AS net_pnl
FROM (SELECT feed_id, symbol, ts, atr, signal,
             (lead(close::DOUBLE, {d + 5}) OVER ({_W}) - lead(close::DOUBLE, {d}) OVER ({_W})) * signal AS raw
      FROM ({SCORED_BARS_STANDIN_SQL}) s) x WHERE signal <> 0""" for d in LATENCY_DELAYS),
    f"SELECT feed_id, symbol, CAST(d AS INTEGER) AS delay_bars FROM ({_SERIES_SQL}) s, "
    "(VALUES (0), (1), (2)) v(d)",
    "feed_id, symbol, delay_bars")

# open_trade_exposure (hold 5): unit trades still open on each scored bar and their net side.
OPEN_TRADE_EXPOSURE_SQL = f"""
SELECT feed_id, symbol, ts,
       CAST(count(CASE WHEN signal <> 0 THEN 1 END) OVER w AS INTEGER) AS open_trades,
       CAST(coalesce(sum(signal) OVER w, 0) AS INTEGER) AS net_position
FROM ({SCORED_BARS_STANDIN_SQL}) s
WINDOW w AS ({_W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""



def _first_touch_sql(scored_sql: str, hold: int = 5, tp: float = 1.0, sl: float = 1.0) -> str:
    """Exit of each signal of a scored table with highs and lows; ``tp`` and ``sl`` are multiples of ``atr``."""
    ks = range(1, hold + 1)
    leads = ", ".join(
        f"lead(ts, {k}) OVER ({_W}) AS ts{k}, lead(high::DOUBLE, {k}) OVER ({_W}) AS h{k}, "
        f"lead(low::DOUBLE, {k}) OVER ({_W}) AS l{k}, lead(close::DOUBLE, {k}) OVER ({_W}) AS c{k}" for k in ks)
    gain = {k: f"(ts{k} IS NOT NULL AND CASE WHEN signal = 1 THEN h{k} >= close::DOUBLE + atr * {tp} "
               f"ELSE l{k} <= close::DOUBLE - atr * {tp} END)" for k in ks}
    stop = {k: f"(ts{k} IS NOT NULL AND CASE WHEN signal = 1 THEN l{k} <= close::DOUBLE - atr * {sl} "
               f"ELSE h{k} >= close::DOUBLE + atr * {sl} END)" for k in ks}
    hit = "CASE " + " ".join(f"WHEN {gain[k]} OR {stop[k]} THEN {k}" for k in ks) + " END"
    return f"""
SELECT feed_id, symbol, ts, signal, close, exit_ts, reason, ret, ret - 0.0001 AS net FROM (
  SELECT feed_id, symbol, ts, signal, close,
         CASE {" ".join(f"WHEN hit = {k} THEN ts{k}" for k in ks)} WHEN ts{hold} IS NOT NULL THEN ts{hold} END AS exit_ts,
         CASE {" ".join(f"WHEN hit = {k} AND {stop[k]} THEN 'stop'" for k in ks)}
              WHEN hit IS NOT NULL THEN 'take_profit' WHEN ts{hold} IS NOT NULL THEN 'time' ELSE 'open' END AS reason,
         CASE {" ".join(f"WHEN hit = {k} AND {stop[k]} THEN -(atr * {sl})" for k in ks)}
              WHEN hit IS NOT NULL THEN atr * {tp} WHEN ts{hold} IS NOT NULL THEN (c{hold} - close::DOUBLE) * signal END + 0.0 AS ret
  FROM (SELECT *, {hit} AS hit FROM (SELECT s.*, {leads} FROM ({scored_sql}) s) a WHERE signal <> 0) b
) c
"""


# first_touch_exits (defaults): first of the next five rows reaching a barrier, else the time exit.
FIRST_TOUCH_EXITS_SQL = f"SELECT feed_id, symbol, ts, exit_ts, reason, ret, net FROM ({_first_touch_sql(_scored_sql(ranges=True))}) x"

# barrier_outcome_stats: trades, mean and total net per exit reason and series.
BARRIER_OUTCOME_STATS_SQL = f"""
SELECT feed_id, symbol, reason, count(*) AS trades, avg(net) AS avg_net, sum(net) AS total_net,
       count(*) / sum(count(*)) OVER (PARTITION BY feed_id, symbol) AS share
FROM ({FIRST_TOUCH_EXITS_SQL}) x GROUP BY 1, 2, 3
"""

# drawdown_episodes: maximal runs of trades below the running peak of trade equity.
DRAWDOWN_EPISODES_SQL = f"""
WITH t AS (SELECT feed_id, symbol, ts, net_pnl FROM ({TRADE_LOG_SQL}) x WHERE net_pnl IS NOT NULL),
c AS (SELECT *, sum(net_pnl) OVER w AS cum FROM t WINDOW w AS ({_W} ROWS UNBOUNDED PRECEDING)),
p AS (SELECT *, max(cum) OVER w AS peak, lead(ts) OVER ({_W}) AS next_ts FROM c
      WINDOW w AS ({_W} ROWS UNBOUNDED PRECEDING)),
u AS (SELECT *, last_value(CASE WHEN cum >= peak THEN ts END IGNORE NULLS) OVER (
                  {_W} ROWS UNBOUNDED PRECEDING) AS peak_ts FROM p)
SELECT feed_id, symbol, peak_ts, max(peak) AS peak_value, arg_min(ts, (cum - peak, ts)) AS trough_ts,
       min(cum - peak) AS depth, arg_max_null(next_ts, ts) AS recovery_ts, count(*) AS trades_under
FROM u WHERE cum < peak GROUP BY 1, 2, 3
"""
