"""Landing-area quality and bar profile operators.

File reconciliation, late deliveries, conflicting versions, unknown symbols, daily feed
quality, freshness, coverage, gaps, volume and volatility profiles, approximate distinct
counts and quantiles, cross-feed consensus and return correlations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlens import series as S
from barlens.functions.shipping import ship_by_value
from barlens.operators.clean import BAR_COLS, canonical_symbol, nan_as_null

ship_by_value(__name__)

KEYS = list(S.BAR_KEYS)


def file_line_counts(raw: DataFrame) -> DataFrame:
    """Raw lines per file_id, repeats included."""
    return raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


def reconcile_files(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Each delivered file against the lines that landed, with the orphan line count on every row."""
    counts = file_line_counts(raw)
    landed = files.join(counts, "file_id", "left").withColumn("landed_rows", F.coalesce("lines", F.lit(0)).cast("long"))
    orphans = counts.join(files.select("file_id"), "file_id", "left_anti").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("orphan_rows"))
    status = (F.when(F.col("declared_rows").isNull(), "unannounced")
              .when(F.col("declared_rows") == F.col("landed_rows"), "match")
              .when(F.col("landed_rows") < F.col("declared_rows"), "short").otherwise("over"))
    # the orphan total is a single aggregate row, attached to every file row
    return (landed.crossJoin(F.broadcast(orphans)).withColumn("status", status)
            .select("file_id", "feed_id", "kind", "declared_rows", "landed_rows", "status", "orphan_rows"))


def trading_day_end(day_col: str = "trading_day"):
    """Midnight after the trading day, as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.date_add(F.col(day_col), 1))


def late_files(files: DataFrame, raw: DataFrame, grace_hours: float = 24.0) -> DataFrame:
    """Files received more than ``grace_hours`` after the end of their trading day."""
    end = trading_day_end()
    delay_us = F.timestamp_diff("MICROSECOND", end, F.col("received_at"))
    d = files.withColumn("delay_hours", delay_us / 3.6e9)
    late = d.where(F.col("delay_hours") > grace_hours)
    return (late.join(file_line_counts(raw), "file_id", "left")
            .select("file_id", "feed_id", "symbol", "kind", "trading_day", "received_at", "delay_hours",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines")))


def conflicting_versions(raw: DataFrame) -> DataFrame:
    """Bar keys whose delivered versions disagree, with the first and final close.

    Versions are ordered by ``(loaded_at, file_id)`` and then by their values (NULL lowest),
    the same order the clean bars use, so repeated keys inside one file resolve the same way.
    """
    d = (raw.withColumn("symbol", canonical_symbol(F.col("symbol"))).where(F.col("ts").isNotNull())
         .withColumns({c: nan_as_null(F.col(c)) for c in BAR_COLS}))
    order = F.struct("loaded_at", "file_id", *BAR_COLS)
    key = ["feed_id", "symbol", "ts"]
    agg = d.groupBy(*key).agg(
        F.count_distinct(F.struct(*BAR_COLS)).alias("versions"),
        F.min_by("close", order).alias("first_close"), F.max_by("close", order).alias("final_close"))
    return (agg.where(F.col("versions") >= 2)
            .withColumn("close_change", F.col("final_close").cast("double") - F.col("first_close").cast("double")))


def unknown_symbols(raw: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw symbol spellings that are not exactly a catalogue symbol."""
    cat = instruments.select(F.col("symbol").alias("_cat"))
    per = raw.groupBy(F.col("symbol").alias("raw_symbol")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("feed_id").alias("feeds"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    odd = per.join(cat, per.raw_symbol == cat._cat, "left_anti")
    canon = odd.withColumn("canonical", canonical_symbol(F.col("raw_symbol")))
    known = canon.join(cat, canon.canonical == cat._cat, "left").withColumn("known", F.col("_cat").isNotNull())
    return known.select("raw_symbol", "canonical", "known", "rows", "feeds", "first_ts", "last_ts")


def feed_quality(files: DataFrame, raw: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Daily counts per feed: files by kind, late files, lines, rejected and superseded lines, NULL cells."""
    f = files.withColumn("_late", F.col("received_at") > F.timestamp_add("DAY", F.lit(1), trading_day_end()))
    per_file = f.select("file_id", "feed_id", "trading_day", "kind", "_late")
    daily_files = per_file.groupBy("feed_id", "trading_day").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("kind") == "correction", 1)).alias("correction_files"),
        F.count(F.when(F.col("kind") == "redelivery", 1)).alias("redelivery_files"),
        F.count(F.when(F.col("_late"), 1)).alias("late_files"))
    nulls = sum((F.col(c).isNull() | F.isnan(F.col(c))).cast("int") for c in BAR_COLS)
    lines = raw.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(nulls).alias("null_cells"))
    rejected = quarantined.groupBy("file_id").agg(
        F.count(F.when(F.col("reason") != "superseded", 1)).alias("rejected"),
        F.count(F.when(F.col("reason") == "superseded", 1)).alias("superseded"))
    per_file_lines = (per_file.join(lines, "file_id", "left").join(rejected, "file_id", "left")
                      .groupBy("feed_id", "trading_day").agg(
                          F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
                          F.coalesce(F.sum("rejected"), F.lit(0)).cast("long").alias("rejected"),
                          F.coalesce(F.sum("superseded"), F.lit(0)).cast("long").alias("superseded"),
                          F.coalesce(F.sum("null_cells"), F.lit(0)).cast("long").alias("null_cells")))
    return daily_files.join(per_file_lines, ["feed_id", "trading_day"]).select(
        "feed_id", "trading_day", "files", "correction_files", "redelivery_files", "late_files",
        "lines", "rejected", "superseded", "null_cells")


def freshness(feeds: DataFrame, files: DataFrame, clean: DataFrame) -> DataFrame:
    """Per feed: files, last landing, newest clean bar, series count and the lag between them."""
    f = files.groupBy("feed_id").agg(F.count(F.lit(1)).alias("files"), F.max("received_at").alias("last_received"))
    c = clean.groupBy("feed_id").agg(F.max("ts").alias("last_bar_ts"), F.count_distinct("symbol").alias("series"))
    lag = F.timestamp_diff("MINUTE", F.col("last_bar_ts"), F.col("last_received")).cast("long")
    return (feeds.join(f, "feed_id", "left").join(c, "feed_id", "left")
            .select("feed_id", "feed_code", F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                    "last_received", "last_bar_ts", F.coalesce("series", F.lit(0)).cast("long").alias("series"),
                    lag.alias("lag_minutes")))


def weekday_minutes_between(first, last):
    """Minutes from ``first`` to ``last`` inclusive that fall on Monday to Friday (whole-minute times).

    Walks the calendar days of the span (one small array per series row) and adds each
    weekday's minutes inside the span.
    """
    d0, d1 = F.to_date(first), F.to_date(last)
    start_min = F.hour(first) * 60 + F.minute(first)
    end_min = F.hour(last) * 60 + F.minute(last)

    def day_minutes(day):
        lo = F.when(day == d0, start_min).otherwise(0)
        hi = F.when(day == d1, end_min).otherwise(1439)
        return F.when(F.weekday(day) < 5, hi - lo + 1).otherwise(0)

    return F.aggregate(F.sequence(d0, d1), F.lit(0).cast("long"),
                       lambda acc, day: acc + day_minutes(day).cast("long"))


def coverage(clean: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per series: span, bar count, weekday minutes in the span and coverage, with the feed's vendor."""
    per = clean.groupBy(*KEYS).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                   F.count(F.lit(1)).alias("bars"))
    per = per.withColumn("weekday_minutes", weekday_minutes_between(F.col("first_ts"), F.col("last_ts")))
    vendors = feeds.select("feed_id", "vendor")
    return (per.join(vendors, "feed_id", "left")
            .withColumn("coverage", F.when(F.col("weekday_minutes") > 0, F.col("bars") / F.col("weekday_minutes")))
            .select(*KEYS, "vendor", "first_ts", "last_ts", "bars", "weekday_minutes", "coverage"))


def gaps(clean: DataFrame, min_gap: int = 5) -> DataFrame:
    """Consecutive bars of a series more than ``min_gap`` minutes apart."""
    d = S.sequence(clean.select(*KEYS, "ts", *([S.CHUNK] if S.CHUNK in clean.columns else [])), KEYS)

    def build(df, w):
        return df.withColumn("gap_start", F.lag("ts", 1).over(w))

    d = S.over_blocks(d, KEYS, 1, 0, build).where(F.col("gap_start").isNotNull())
    minutes = F.timestamp_diff("MINUTE", F.col("gap_start"), F.col("ts"))
    d = d.withColumn("_mins", minutes).where(F.col("_mins") > min_gap)
    a, b = F.to_date("gap_start"), F.to_date("ts")
    span = F.datediff(b, a)
    has_weekend = F.exists(F.sequence(F.lit(0), span), lambda k: F.weekday(F.date_add(a, k)) >= 5)
    return d.select(*KEYS, "gap_start", F.col("ts").alias("gap_end"),
                    (F.col("_mins") - 1).cast("long").alias("missing_minutes"), has_weekend.alias("spans_weekend"))


def latest_snapshot(clean: DataFrame) -> DataFrame:
    """The last bar of every series and its bar count (an aggregation, no window)."""
    cols = ["ts", *BAR_COLS, "log_return"]
    agg = clean.groupBy(*KEYS).agg(F.max_by(F.struct(*cols), "ts").alias("_l"), F.count(F.lit(1)).alias("bars"))
    return agg.select(*KEYS, *[F.col(f"_l.{c}").alias(c) for c in cols], "bars")


def volume_profile(clean: DataFrame) -> DataFrame:
    """Mean volume and volume share per symbol, weekday and hour, pooled over feeds."""
    cells = clean.groupBy("symbol", F.weekday("ts").cast("int").alias("day_of_week"),
                          F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("bars"), F.avg(F.col("volume").cast("double")).alias("avg_volume"),
        F.sum(F.col("volume").cast("double")).alias("_vol"))
    total = Window.partitionBy("symbol")
    share = F.col("_vol") / F.sum("_vol").over(total)
    return cells.withColumn("share", F.when(F.sum("_vol").over(total) != 0, share)).drop("_vol")


def volatility_profile(clean: DataFrame) -> DataFrame:
    """Typical one-minute move per symbol and hour of day."""
    r = F.col("log_return")
    return clean.groupBy("symbol", F.hour("ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("bars"), F.avg(F.abs(r)).alias("mean_abs_return"),
        F.stddev_samp(r).alias("return_std"),
        F.avg((F.col("high").cast("double") - F.col("low").cast("double")) / F.col("close").cast("double"))
        .alias("mean_range"))


def active_minutes(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct minutes and symbols per feed and day (HyperLogLog++ sketches), exact line counts."""
    d = raw.where(F.col("ts").isNotNull()).withColumn("symbol", canonical_symbol(F.col("symbol")))
    return d.groupBy("feed_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("ts", rsd).alias("minutes"),
        F.approx_count_distinct("symbol", rsd).alias("symbols"))


QUANTILE_LEVELS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def return_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate log-return quantiles per series (Greenwald-Khanna sketches, rank error 1/accuracy)."""
    q = F.percentile_approx("log_return", list(QUANTILE_LEVELS), accuracy)
    agg = clean.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    names = ["q01", "q05", "q25", "q50", "q75", "q95", "q99"]
    return agg.select(*KEYS, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def consensus(clean: DataFrame, instruments: DataFrame, tolerance_ticks: float = 10.0) -> DataFrame:
    """Each feed's close against the median close of all feeds quoting the same symbol and minute."""
    w = Window.partitionBy("symbol", "ts")
    d = (clean.select("symbol", "ts", "feed_id", "close")
         .withColumn("feeds", F.count(F.lit(1)).over(w))
         .withColumn("median_close", F.median(F.col("close").cast("double")).over(w))
         .where(F.col("feeds") >= 2))
    ticks = instruments.select("symbol", "tick_size")
    d = d.join(ticks, "symbol", "left").withColumn(
        "deviation_ticks", (F.col("close").cast("double") - F.col("median_close")) / F.col("tick_size"))
    return d.select("symbol", "ts", "feed_id", "close", "feeds", "median_close", "deviation_ticks",
                    (F.abs("deviation_ticks") > tolerance_ticks).alias("outlier"))


_MOMENT_SCHEMA = ("feed_id long, symbol_a string, symbol_b string, n long, sa double, sb double, "
                  "saa double, sbb double, sab double")


def _block_moments(pdf: pd.DataFrame) -> pd.DataFrame:
    """Pairwise co-moments over common minutes for one (feed, day) block, as matrix products."""
    wide = pdf.pivot_table(index="ts", columns="symbol", values="log_return", aggfunc="first")
    syms = np.array(sorted(wide.columns))
    wide = wide[syms]
    present = wide.notna().to_numpy(dtype=np.float64)
    x = wide.fillna(0.0).to_numpy(dtype=np.float64)
    n = present.T @ present
    sa = x.T @ present            # sum of a's values over minutes where b is present too
    saa = (x * x).T @ present
    sab = x.T @ x
    ia, ib = np.triu_indices(len(syms), k=1)
    keep = n[ia, ib] > 0
    ia, ib = ia[keep], ib[keep]
    return pd.DataFrame({
        "feed_id": np.full(len(ia), pdf["feed_id"].iloc[0], dtype=np.int64),
        "symbol_a": syms[ia], "symbol_b": syms[ib], "n": n[ia, ib].astype(np.int64),
        "sa": sa[ia, ib], "sb": sa[ib, ia], "saa": saa[ia, ib], "sbb": saa[ib, ia], "sab": sab[ia, ib]})


def return_correlations(clean: DataFrame, min_common: int = 30) -> DataFrame:
    """Pearson correlation of log returns for every symbol pair of a feed over their common minutes.

    Each (feed, day) block becomes a dense minutes-by-symbols matrix in one Arrow batch and
    yields its pairwise sums through matrix products; the per-block sums are then added
    up per pair.  No row-level self-join, so a busy minute never multiplies into pairs of rows.
    """
    blocks = clean.select("feed_id", "symbol", "ts", "log_return").withColumn("_day", F.to_date("ts"))
    moments = blocks.groupBy("feed_id", "_day").applyInPandas(_block_moments, _MOMENT_SCHEMA)
    tot = moments.groupBy("feed_id", "symbol_a", "symbol_b").agg(
        *[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]])
    n = F.col("n").cast("double")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    corr = F.least(F.greatest(cov / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0))
    eps = F.lit(1e-12)
    ok = (F.col("n") >= min_common) & (va > eps * F.col("saa") * n) & (vb > eps * F.col("sbb") * n)
    return tot.select("feed_id", "symbol_a", "symbol_b", F.col("n").alias("common"),
                      F.when(ok, corr).alias("correlation"))
