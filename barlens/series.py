"""Ordered per-series computation that never puts a whole series into one task.

A series is a set of key columns (``("feed_id", "symbol")`` by default, with ``timeframe`` in
front for multi-timeframe bars) ordered by ``ts``.  One series can hold a large share of all
rows, so a plain ``Window.partitionBy(*keys)`` would run it in a single task.  Three tools
replace that:

``sequence``
    Adds a dense 0-based row number ``_rn``.  Rows are counted per (series, chunk), where a
    chunk is a calendar day by default (at most 1,440 one-minute bars); a window over those
    small per-chunk counts gives each chunk's offset, and ``row_number`` inside the chunk
    finishes the number.

``over_blocks``
    Runs window functions whose frames are bounded in rows (lags, leads, rolling windows).
    Rows are cut into blocks of ``block_rows`` by ``_rn``; each block also receives the
    last ``lookback`` rows of the block before it and the first ``lookahead`` rows of the
    block after it, so every frame is complete inside its block.  Only a block's own rows
    are kept.

``attach_carry``
    Supports running values (forward fill, cumulative sums, running maxima).  Each (series,
    chunk) is summarised, a window over the summaries yields the value carried in from all
    earlier chunks, and the caller combines it with a window inside the chunk.

``with_later``
    Adds values of rows a few places later.  Only the last rows of a chunk need rows of later
    chunks, and get them from a summary of each chunk's first rows, so no row is moved or copied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RN = "_rn"
BLOCK = "_blk"
OWN = "_own"
CHUNK = "_chunk"

# with its copied neighbours a block stays below the 4,096 rows that a window keeps in memory by default
DEFAULT_BLOCK_ROWS = 4000
BAR_KEYS: tuple[str, ...] = ("feed_id", "symbol")
TF_KEYS: tuple[str, ...] = ("timeframe", "feed_id", "symbol")


def day_chunk(order: str = "ts") -> Column:
    """Default chunk: the calendar day of the order column."""
    return F.to_date(F.col(order))


def with_chunk(df: DataFrame, order: str = "ts", chunk: Column | None = None) -> DataFrame:
    """Ensure a ``_chunk`` column: an existing one is kept so its partitioning is reused."""
    if chunk is not None:
        return df.withColumn(CHUNK, chunk)
    return df if CHUNK in df.columns else df.withColumn(CHUNK, day_chunk(order))


def sequence(df: DataFrame, keys: Sequence[str], order: str = "ts", chunk: Column | None = None,
             tie_break: Sequence[str] = ()) -> DataFrame:
    """Add ``_rn``, the 0-based position of each row in its series ordered by ``order``.

    Rows are numbered inside each (series, chunk) and offset by the row counts of earlier
    chunks.  The chunk is ``chunk`` if given, else an existing ``_chunk`` column (kept, so
    data already partitioned by it is not shuffled again), else the calendar day of
    ``order``.  Chunks must not decrease along the order within a series.
    """
    keys = list(keys)
    kept = chunk is None and CHUNK in df.columns
    d = with_chunk(df, order, chunk)
    counts = d.groupBy(*keys, CHUNK).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, CHUNK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*keys, CHUNK).orderBy(order, *tie_break)
    out = (d.join(offsets.hint("shuffle_hash"), [*keys, CHUNK])
           .withColumn(RN, F.col("_off") + F.row_number().over(inside) - 1)
           .drop("_off"))
    return out if kept else out.drop(CHUNK)


def over_blocks(df: DataFrame, keys: Sequence[str], lookback: int, lookahead: int,
                build: Callable[[DataFrame, Window], DataFrame],
                block_rows: int = DEFAULT_BLOCK_ROWS, keep_block: bool = False) -> DataFrame:
    """Apply ``build(df, w)`` with ``w = Window.partitionBy(*keys, _blk).orderBy(_rn)``.

    ``df`` must carry ``_rn`` (see ``sequence``).  Any frame used by ``build`` may reach at
    most ``lookback`` rows back and ``lookahead`` rows ahead, counted across chained steps.
    With ``keep_block`` the row's block becomes its ``_chunk``, so a later ``sequence`` or
    running value over the output reuses the block partitioning instead of reshuffling.
    """
    keys = list(keys)
    df = df.drop(CHUNK)
    size = max(block_rows, 2 * max(lookback, lookahead, 1))
    blk = F.floor(F.col(RN) / size)
    pos = F.col(RN) - blk * size
    # no row is near both ends of its block, so it goes to two blocks at most
    blocks = F.array(blk)
    if lookback:
        blocks = F.when(pos >= size - lookback, F.array(blk, blk + 1)).otherwise(blocks)
    if lookahead:
        blocks = F.when((pos < lookahead) & (blk > 0), F.array(blk, blk - 1)).otherwise(blocks)
    spread = df.withColumn(BLOCK, F.explode(blocks)).withColumn(OWN, F.col(BLOCK) == blk)
    w = Window.partitionBy(*keys, BLOCK).orderBy(RN)
    out = build(spread, w).where(F.col(OWN)).drop(OWN)
    return out.withColumnRenamed(BLOCK, CHUNK) if keep_block else out.drop(BLOCK)


def block_window(keys: Sequence[str]) -> Window:
    """The window spec ``over_blocks`` hands to its builder."""
    return Window.partitionBy(*keys, BLOCK).orderBy(RN)


def full(agg: Callable[[Column], Column], x: Column, frame: Window, n: int) -> Column:
    """``agg(x)`` over ``frame`` only when all ``n`` frame rows exist and are non-NULL."""
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def attach_carry(df: DataFrame, keys: Sequence[str], order: str, carries: dict[str, tuple[str, str]],
                 chunk: Column | None = None) -> DataFrame:
    """Add ``_chunk`` and, per entry ``name: (kind, column)``, the value carried into the chunk.

    kind ``"last"``: last non-NULL value of ``column`` before the chunk; ``"sum"``: sum of
    ``column`` over earlier chunks (NULL when none); ``"max"``: maximum over earlier chunks.
    Combine with windows over ``Window.partitionBy(*keys, "_chunk").orderBy(order)``.
    The summaries are joined by hash, which keeps the rows in the order those windows need.
    """
    keys = list(keys)
    d = with_chunk(df, order, chunk)
    per_chunk = []
    for name, (kind, column) in carries.items():
        c = F.col(column)
        if kind == "last":
            per_chunk.append(F.max_by(c, F.when(c.isNotNull(), F.col(order))).alias(name))
        elif kind == "sum":
            per_chunk.append(F.sum(c).alias(name))
        elif kind == "max":
            per_chunk.append(F.max(c).alias(name))
        else:
            raise ValueError(f"unknown carry kind {kind!r}")
    summary = d.groupBy(*keys, CHUNK).agg(*per_chunk)
    earlier = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for name, (kind, _) in carries.items():
        if kind == "last":
            carried.append(F.last(name, ignorenulls=True).over(earlier).alias(name))
        elif kind == "sum":
            carried.append(F.sum(name).over(earlier).alias(name))
        else:
            carried.append(F.max(name).over(earlier).alias(name))
    carry = summary.select(*keys, CHUNK, *carried)
    return d.join(carry.hint("shuffle_hash"), [*keys, CHUNK])


def with_later(df: DataFrame, keys: Sequence[str], columns: Sequence[str], places: Sequence[int], order: str = "ts") -> DataFrame:
    """Add ``_later<p>``, the ``columns`` of the series' row ``p`` places later, for each of ``places``; NULL past the end.

    Rows are compared inside their ``_chunk``, which is added if missing.  ``df`` is read twice.
    """
    keys, reach = list(keys), max(places)
    d = with_chunk(df, order)
    row = F.struct(*columns)
    inside = Window.partitionBy(*keys, CHUNK).orderBy(order)
    first = d.select(*keys, CHUNK, row.alias("_row"), F.row_number().over(inside).alias("_place")).where(F.col("_place") <= reach)
    heads = first.groupBy(*keys, CHUNK).agg(F.array_sort(F.collect_list(F.struct("_place", "_row"))).alias("_head"))
    following = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(1, reach)
    after = heads.select(*keys, CHUNK, F.slice(F.flatten(F.collect_list("_head").over(following)), 1, reach).alias("_after"))
    every = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumns({"_rest": (F.count(F.lit(1)).over(every) - F.row_number().over(inside)).cast("int"),
                       **{f"_later{p}": F.lead(row, p).over(inside) for p in places}})
    d = d.join(after.hint("shuffle_hash"), [*keys, CHUNK])
    beyond = {p: F.get(F.col("_after"), F.lit(p - 1) - F.col("_rest"))["_row"] for p in places}
    d = d.withColumns({f"_later{p}": F.when(F.col("_rest") >= p, F.col(f"_later{p}")).otherwise(beyond[p]) for p in places})
    return _restore(df, d.drop("_rest", "_after"))


def chunk_window(keys: Sequence[str], order: str = "ts") -> Window:
    """Running frame inside a chunk, from its first row to the current one."""
    return (Window.partitionBy(*keys, CHUNK).orderBy(order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def running_sum(df: DataFrame, keys: Sequence[str], value: str, out: str, order: str = "ts",
                chunk: Column | None = None) -> DataFrame:
    """Running sum of ``value`` per series (NULLs skipped); NULL on rows where ``value`` is NULL."""
    d = attach_carry(df, keys, order, {"_carry_sum": ("sum", value)}, chunk)
    inside = F.coalesce(F.sum(value).over(chunk_window(keys, order)), F.lit(0.0))
    d = d.withColumn(out, F.when(F.col(value).isNotNull(), inside + F.coalesce(F.col("_carry_sum"), F.lit(0.0))))
    return _restore(df, d.drop("_carry_sum"))


def running_max(df: DataFrame, keys: Sequence[str], value: str, out: str, order: str = "ts",
                chunk: Column | None = None, seed: float | None = None) -> DataFrame:
    """Running maximum of ``value`` per series; NULL where ``value`` is NULL.

    ``seed`` starts the maximum at a constant (for a curve that starts at 0).
    """
    d = attach_carry(df, keys, order, {"_carry_max": ("max", value)}, chunk)
    best = F.greatest(F.max(value).over(chunk_window(keys, order)), F.col("_carry_max"))
    if seed is not None:
        best = F.greatest(best, F.lit(float(seed)))
    return _restore(df, d.withColumn(out, F.when(F.col(value).isNotNull(), best)).drop("_carry_max"))


def forward_fill(df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "ts",
                 chunk: Column | None = None) -> DataFrame:
    """Replace each NULL in ``columns`` with the series' last earlier non-NULL value; adds no rows."""
    d = attach_carry(df, keys, order, {f"_carry_{c}": ("last", c) for c in columns}, chunk)
    w = chunk_window(keys, order)
    filled = {c: F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(f"_carry_{c}")) for c in columns}
    return _restore(df, d.withColumns(filled).drop(*[f"_carry_{c}" for c in columns]))


def _restore(original: DataFrame, result: DataFrame) -> DataFrame:
    """Keep ``_chunk`` only when the input already had it."""
    return result if CHUNK in original.columns else result.drop(CHUNK)
