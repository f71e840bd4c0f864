"""Cleaning delivered bar lines into one clean bar per series and minute.

Order of work (each step a distributed DataFrame step):

1. Symbols are trimmed and upper-cased; rows outside the instrument catalogue are dropped.
2. NaN cells become NULL.
3. Per bar key ``(feed_id, symbol, ts)`` one version is kept: latest ``loaded_at``, then the
   largest ``file_id``; exact repeats count once.  This is a keyed aggregation, so a hot
   series spreads over many reducers by ``ts``.
4. The kept version is rejected when its ``ts`` is NULL, off the minute, before the
   instrument's listing or after its own landing time, or when a present value breaks the
   price rules.
5. Each series is forward-filled and gets its log return; rows still holding a NULL go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlens import series as S

PRICE_COLS = ["open", "high", "low", "close"]
BAR_COLS = PRICE_COLS + ["volume"]
KEY = ["feed_id", "symbol", "ts"]
CLEAN_COLUMNS = ["feed_id", "symbol", "ts", *BAR_COLS, "log_return"]

REASONS = ["unknown_symbol", "superseded", "null_ts", "off_minute", "out_of_range", "bad_value"]


def canonical_symbol(c: Column) -> Column:
    """Catalogue spelling of a delivered symbol: trimmed and upper-cased."""
    return F.upper(F.trim(c))


def nan_as_null(c: Column) -> Column:
    """NaN is not NULL in Spark (``NaN > 2`` is true); treat it as a missing cell."""
    return F.when(~F.isnan(c), c)


def with_canonical_symbol(raw: DataFrame) -> DataFrame:
    return raw.withColumn("symbol", canonical_symbol(F.col("symbol")))


def with_nulls_for_nan(df: DataFrame, cols=BAR_COLS) -> DataFrame:
    return df.withColumns({c: nan_as_null(F.col(c)) for c in cols})


def catalogue(instruments: DataFrame) -> DataFrame:
    """The listing time per catalogue symbol."""
    return instruments.select("symbol", "listed_at")


def pick_version(df: DataFrame, latest: bool = True, keys=KEY, extra_aggs=()) -> DataFrame:
    """One row per bar key: the latest (or earliest) delivered version.

    Latest is the greatest ``(loaded_at, file_id)``; earliest is the least.  A keyed
    aggregation with partial aggregation before the shuffle.
    """
    value_cols = [c for c in df.columns if c not in keys]
    payload = F.struct(*value_cols)
    order = F.struct("loaded_at", "file_id", *BAR_COLS)
    chosen = F.max_by(payload, order) if latest else F.min_by(payload, order)
    out = df.groupBy(*keys).agg(chosen.alias("_v"), *extra_aggs)
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols],
                      *[c for c in out.columns if c not in (*keys, "_v")])


def rejection_reason(values: dict[str, Column] | None = None, ts: Column | None = None) -> Column:
    """First broken rule of a kept version, or NULL when the version is valid.

    ``values`` maps each bar column to the expression to check (the columns themselves by
    default); the rules only fire on present values.
    """
    ts = F.col("ts") if ts is None else ts
    o, h, l, c, v = ((values or {}).get(x, F.col(x)) for x in BAR_COLS)

    def broken(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    bad = (broken(o <= 0) | broken(h <= 0) | broken(l <= 0) | broken(c <= 0) | broken(v < 0)
           | broken(h < o) | broken(h < c) | broken(h < l) | broken(l > o) | broken(l > c))
    return (F.when(ts.isNull(), F.lit("null_ts"))
            .when(F.date_part(F.lit("SECOND"), ts) != 0, F.lit("off_minute"))
            .when((ts < F.col("listed_at")) | (ts > F.col("loaded_at")), F.lit("out_of_range"))
            .when(bad, F.lit("bad_value")))


def kept_versions(raw: DataFrame, instruments: DataFrame, latest: bool = True) -> DataFrame:
    """Valid kept bar versions before filling: ``feed_id, symbol, ts``, the five bar columns and ``_chunk``.

    Lines are shuffled once by (feed_id, symbol, day of ts) and sorted once.  The version pick,
    the per-day carries, the fill and later row numbering all reuse that partitioning and order;
    a day holds at most 1,440 bars of a series, so even the busiest series spreads over many
    tasks.  Lines without a time have no day and can't be kept, so they go before the shuffle.
    Of each bar's versions the last in order is kept: the one that ``pick_version`` picks.
    """
    known = (with_nulls_for_nan(with_canonical_symbol(raw)).join(catalogue(instruments), "symbol")
             .withColumn(S.CHUNK, S.day_chunk("ts")).where(F.col(S.CHUNK).isNotNull()).repartition("feed_id", "symbol", S.CHUNK))
    order = [F.col(c).asc() if latest else F.col(c).desc() for c in ["loaded_at", "file_id", *BAR_COLS]]
    versions = Window.partitionBy("feed_id", "symbol", S.CHUNK).orderBy("ts", *order)
    picked = known.withColumn("_next", F.lead("ts").over(versions)).where(F.col("_next").isNull() | (F.col("_next") != F.col("ts")))
    return picked.where(rejection_reason().isNull()).select(*KEY, *BAR_COLS, S.CHUNK)


def fill_and_returns(versions: DataFrame, keys=S.BAR_KEYS, order: str = "ts") -> DataFrame:
    """Forward-fill the bar columns per series and add ``log_return`` against the previous row.

    Runs per (series, day): the value carried into a day is the last non-NULL value of each
    column before it, from a small per-day summary; the previous row of a day's first row
    has exactly that carried close.
    """
    keys = list(keys)
    carries = {f"_c_{c}": ("last", c) for c in BAR_COLS}
    d = S.attach_carry(versions, keys, order, carries)
    run = S.chunk_window(keys, order)
    d = d.withColumns({c: F.coalesce(F.last(c, ignorenulls=True).over(run), F.col(f"_c_{c}")) for c in BAR_COLS})
    step = Window.partitionBy(*keys, S.CHUNK).orderBy(order)
    prev_close = F.coalesce(F.lag("close").over(step), F.col("_c_close")).cast("double")
    close = F.col("close").cast("double")
    d = d.withColumn("log_return", F.when((close > 0) & (prev_close > 0), F.ln(close / prev_close)))
    return d.drop(*carries.keys())


def forward_filled(versions: DataFrame, keys=S.BAR_KEYS, order: str = "ts") -> DataFrame:
    """Forward fill only (no return, nothing dropped)."""
    return S.forward_fill(versions, keys, BAR_COLS, order).drop(S.CHUNK)


def drop_incomplete(df: DataFrame, cols) -> DataFrame:
    return df.na.drop("any", subset=list(cols))


def clean_bars(raw: DataFrame, instruments: DataFrame, latest: bool = True, keep_chunk: bool = False) -> DataFrame:
    """Clean one-minute bars: one row per (feed_id, symbol, ts) with no NULLs and a log return.

    ``keep_chunk`` keeps the day column the rows are partitioned by, for later ordered steps.
    """
    filled = fill_and_returns(kept_versions(raw, instruments, latest=latest))
    out = drop_incomplete(filled, [*BAR_COLS, "log_return"])
    return out.select(*CLEAN_COLUMNS, *([S.CHUNK] if keep_chunk else []))


def quarantine(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every raw line that does not become or feed a clean bar version, with its first broken rule."""
    cat = catalogue(instruments).withColumnRenamed("symbol", "_sym")
    d = (raw.withColumn("_sym", canonical_symbol(F.col("symbol")))
         .withColumns({f"_{c}": nan_as_null(F.col(c)) for c in BAR_COLS})
         .join(cat, "_sym", "left"))
    # exact repeats tie on everything; the copy spelled as in the catalogue stays unflagged
    rank_w = Window.partitionBy("feed_id", "_sym", "ts").orderBy(
        F.col("loaded_at").desc(), F.col("file_id").desc(), *[F.col(f"_{c}").desc() for c in BAR_COLS],
        (F.col("symbol") == F.col("_sym")).desc(), F.col("symbol"))
    known = F.col("listed_at").isNotNull()
    ranked = d.withColumn("_rank", F.when(known, F.row_number().over(rank_w)))
    rule = rejection_reason({c: F.col(f"_{c}") for c in BAR_COLS})
    reason = (F.when(~known, F.lit("unknown_symbol"))
              .when(F.col("_rank") > 1, F.lit("superseded"))
              .otherwise(rule))
    return (ranked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("feed_id", "symbol", "ts", *BAR_COLS, "file_id", "loaded_at", "reason"))
