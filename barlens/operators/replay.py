"""Replaying an executor that holds at most one position per series.

Whether a signal opens a position depends on the position before it, but only through the number
of rows that one is still held at a block's start, and that is at most the holding time.  So every
block of rows first works out, for each such number, until which row it would leave the executor
busy; these few numbers per block are followed through the series; and then each block knows where it starts
and picks its positions.  No task holds more than a block of a series' trades.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlens import series as S
from barlens.functions.shipping import ship_by_value

BLOCK_ROWS = 8192


def positions_from(rows: np.ndarray, free: np.ndarray, start: int) -> Iterator[int]:
    """Which trades (entry ``rows`` in order, executor ``free`` again at those) open when it is first free at ``start``."""
    at = int(np.searchsorted(rows, start))
    while at < len(rows):
        yield at
        at = int(np.searchsorted(rows, free[at]))


def busy_after(rows: np.ndarray, free: np.ndarray, first: int, hold: int) -> list[int]:
    """For each number of rows the executor may still be busy at row ``first``: the row at which the block leaves it free, or -1 if it opens nothing."""
    later, last = np.searchsorted(rows, free), free.copy()
    for i in range(len(rows) - 1, -1, -1):
        if later[i] < len(rows):
            last[i] = last[later[i]]
    begin = np.searchsorted(rows, first + np.arange(hold + 1))
    return [int(last[i]) if i < len(rows) else -1 for i in begin]


def one_position_at_a_time(trades: DataFrame, keys: Sequence[str], hold: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The trades that open a position when a series holds one at most; a position's last row may open the next.

    ``trades`` has the entry row ``_rn`` and ``exit_bars``, the rows each is held (``hold`` at most).
    """
    keys = list(keys)
    size = max(block_rows, hold)
    d = trades.withColumn("_free", F.col(S.RN) + F.col("exit_bars")).withColumn(S.BLOCK, F.floor(F.col(S.RN) / size))
    types = dict(trades.dtypes)
    key_schema = ", ".join(f"`{k}` {types[k]}" for k in keys)

    def outcomes(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(S.RN)
        number = int(block[S.BLOCK].iloc[0])
        out = block.iloc[:1][[*keys, S.BLOCK]].copy()
        out["_after"] = [busy_after(block[S.RN].to_numpy(), block["_free"].to_numpy(), number * size, hold)]
        return out

    def follow(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks, start, free = blocks.sort_values(S.BLOCK), [], 0
        for number, after in zip(blocks[S.BLOCK], blocks["_after"]):
            start.append(free)
            left = after[max(0, free - number * size)]
            free = left if left >= 0 else free
        return blocks[[*keys, S.BLOCK]].assign(_start=start)

    def choose(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(S.RN)
        return block.iloc[list(positions_from(block[S.RN].to_numpy(), block["_free"].to_numpy(), int(block["_start"].iloc[0])))][[*keys, S.RN]]

    entries = d.select(*keys, S.BLOCK, S.RN, "_free")
    starts = (entries.groupBy(*keys, S.BLOCK).applyInPandas(outcomes, f"{key_schema}, {S.BLOCK} long, _after array<long>")
              .groupBy(*keys).applyInPandas(follow, f"{key_schema}, {S.BLOCK} long, _start long"))
    opened = entries.join(starts, [*keys, S.BLOCK]).groupBy(*keys, S.BLOCK).applyInPandas(choose, f"{key_schema}, {S.RN} long")
    return trades.join(opened, [*keys, S.RN], "left_semi")


def account_curve(positions: DataFrame) -> DataFrame:
    """Equity of one account over all positions (``ts``, ``exit_ts``, ``result``), a row per time at which any closes.

    Entries and exits are first added up per time, so no more rows than there are minutes go through
    the running sums, and those run day by day.
    """
    opened = positions.select("ts", F.lit(1).alias("_in"), F.lit(0).alias("_out"), F.lit(0.0).alias("pnl"))
    closed = positions.where(F.col("exit_ts").isNotNull()).select(F.col("exit_ts").alias("ts"), F.lit(0).alias("_in"), F.lit(1).alias("_out"), F.col("result").alias("pnl"))
    d = opened.unionByName(closed).groupBy("ts").agg(F.sum("_in").alias("_in"), F.sum("_out").alias("closed"), F.sum("pnl").alias("pnl"))
    d = d.withColumn("_net", F.col("_in") - F.col("closed")).withColumn("account", F.lit(0))
    d = S.running_sum(d, ["account"], "_net", "open_positions")
    d = S.running_sum(d, ["account"], "pnl", "equity")
    d = S.running_max(d, ["account"], "equity", "peak", seed=0.0)
    return (d.where(F.col("closed") > 0).withColumn("drawdown", F.col("equity") - F.col("peak"))
            .select("ts", "closed", "pnl", "equity", "peak", "drawdown", F.col("open_positions").cast("long").alias("open_positions")))


ship_by_value(__name__)
