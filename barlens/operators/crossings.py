"""Bars whose z-score lies beyond a threshold, for many window lengths and holding times at once.

A window function goes through a whole frame again for every row and every window length.  Here each
block of a series is one array, and only the bars beyond a threshold leave it, with their exits.
An exit counts the bars that have a z-score; one that lies in a later block is taken from the first
such bars of the blocks after it, so no gap or flat stretch is too long.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlens import series as S
from barlens.functions.shipping import ship_by_value
from barlens.session import cut_lineage

BLOCK_ROWS = 16000
FOUND = "window_bars int, hold_bars int, z double, atr double, place int, exit_ts timestamp_ntz, exit_close double"

#: Per timeframe (None for bars without one): window length -> holding time -> lowest threshold.
Wanted = Mapping[str | None, Mapping[int, Mapping[int, float]]]


def trailing(close: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """z-score and sample deviation of the last ``n`` values, from the ``n``-th value on; the deviation is exactly 0 on equal values."""
    frames = np.lib.stride_tricks.sliding_window_view(close, n)
    moved = frames - frames[:, :1]
    away = moved - moved.mean(axis=1, keepdims=True)
    spread = np.sqrt(np.einsum("ij,ij->i", away, away) / (n - 1))
    return np.divide(away[:, -1], spread, out=np.full(len(spread), np.nan), where=spread != 0), spread


def _task(wanted: Wanted, keys: list[str], columns: list[str]) -> Callable[[pa.Table], pa.Table]:
    def find(block: pa.Table) -> pa.Table:
        block = block.sort_by(S.RN)
        close, own = block["close"].to_numpy().astype("float64"), block[S.OWN].to_numpy()
        missing = np.cumsum(np.concatenate([[0], block["close"].is_null().to_numpy()]))
        found = []  # window, hold, z, atr, place, row, exit row (-1: in a later block)
        timeframe = block["timeframe"][0].as_py() if "timeframe" in keys else None
        for n, holds in wanted.get(timeframe, {}).items():
            if len(close) < n:
                continue
            with np.errstate(invalid="ignore"):
                z, spread = trailing(close, n)
            scored = np.flatnonzero(own[n - 1:] & (missing[n:] == missing[:-n]) & (spread != 0))
            first = scored[:max(holds)]
            found.append((n, 0, z[first], spread[first], np.arange(1, len(first) + 1), first + n - 1, np.full(len(first), -1)))
            for hold, least in holds.items():
                entry = np.flatnonzero(~(np.abs(z[scored]) <= least))
                rows, beyond = scored[entry], entry + hold - len(scored) + 1
                leaves = np.where(beyond > 0, -1, scored[np.minimum(entry + hold, len(scored) - 1)] + n - 1)
                found.append((n, hold, z[rows], spread[rows], np.maximum(beyond, 0), rows + n - 1, leaves))
        column = lambda i, kind: np.concatenate([np.empty(0, kind), *(np.broadcast_to(f[i], len(f[2])) for f in found)]).astype(kind)
        rows, leaves = block.take(column(5, "int64")), column(6, "int64")
        exits = block.select(["ts", "close"]).take(pa.array(leaves, mask=leaves < 0))
        made = {"window_bars": column(0, "int32"), "hold_bars": column(1, "int32"), "z": column(2, "float64"), "atr": column(3, "float64"), "place": column(4, "int32"),
                "exit_ts": exits["ts"], "exit_close": exits["close"].cast("float64")}
        return pa.table({**{k: rows[k] for k in (*columns, S.BLOCK, S.OWN)}, **made})
    return find


def threshold_crossings(bars: DataFrame, keys: Sequence[str], wanted: Wanted, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per bar beyond the threshold, window length and holding time, with ``z, atr, exit_ts, exit_close``.

    ``bars`` needs ``ts`` and ``close``; its other columns are kept.  The exit is NULL while it is still to come.
    """
    keys = list(keys)
    longest, reach = max((n for w in wanted.values() for n in w), default=2), max((h for w in wanted.values() for x in w.values() for h in x), default=1)
    columns = [c for c in bars.columns if c != S.CHUNK]
    schema = ", ".join([*(f"{c} {bars.schema[c].dataType.simpleString()}" for c in columns), f"{S.BLOCK} long, {S.OWN} boolean", FOUND])
    find = _task(wanted, keys, columns)
    build = lambda df, w: df.groupBy(*keys, S.BLOCK).applyInArrow(find, schema)
    found = cut_lineage(S.over_blocks(S.sequence(bars, keys), keys, longest, 0, build, block_rows, keep_block=True))

    keys.append("window_bars")
    heads = (found.where("hold_bars = 0").groupBy(*keys, S.CHUNK)
             .agg(F.array_sort(F.collect_list(F.struct("place", "ts", F.col("close").cast("double").alias("close")))).alias("_head")))
    following = Window.partitionBy(*keys).orderBy(S.CHUNK).rowsBetween(1, reach)
    after = heads.select(*keys, S.CHUNK, F.flatten(F.collect_list("_head").over(following)).alias("_after"))
    crossed = found.where("hold_bars > 0")
    late = crossed.where("place > 0").join(after, [*keys, S.CHUNK])
    leaves = F.get("_after", F.col("place") - 1)
    late = late.withColumns({"exit_ts": leaves["ts"], "exit_close": leaves["close"]}).drop("_after")
    return crossed.where("place = 0").unionByName(late).drop("place", S.CHUNK)


ship_by_value(__name__)
