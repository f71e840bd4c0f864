"""Arrival-batch ingestion of landed bar files, restartable, keeping the clean table exact.

Files are consumed in batches by arrival time: batch ``k`` holds the files that arrived at or
before cut ``k`` and that no recorded batch consumed, so a file that turns up late, with an
arrival time before an earlier cut, goes into the next batch.  Each batch lands its raw lines, rebuilds only
the series it touched (see ``barlens.streaming.live``) and then records, as its commit
mark, which files it consumed.  A rerun reads that record and starts at the first batch
without one, so a stop at any point costs at most the redo of one batch, and redoing a
batch replaces what it wrote instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barlens.session import fresh_dir
from barlens.sources import tables as T
from barlens.streaming import live as L
from barlens.streaming.tables import LIVE_CLEAN_BARS

PROGRESS_SCHEMA = "batch_id BIGINT, cut TIMESTAMP_NTZ, file_id BIGINT"
CUT_QUANTILES = (0.25, 0.5, 0.75)


def progress_path(root: str) -> str:
    return f"{root}/progress"


def recorded_batches(spark: SparkSession, root: str) -> dict[int, dt.datetime]:
    """Committed batch ids and their cuts (one small row per batch reaches the driver)."""
    try:
        rows = (spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path(root))
                .groupBy("batch_id").agg(F.max("cut").alias("cut")).collect())
    except AnalysisException:
        return {}
    return {int(r.batch_id): r.cut for r in rows}


def consumed_files(spark: SparkSession, root: str) -> DataFrame:
    """Which files each committed batch consumed."""
    return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path(root))


def not_consumed(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Rows whose ``file_id`` no recorded batch consumed."""
    if not recorded_batches(spark, root):
        return rows
    return rows.join(consumed_files(spark, root).select("file_id").distinct(), "file_id", "left_anti")


def ntz(t: dt.datetime):
    """A wall-clock literal of type TIMESTAMP_NTZ, whatever the session time zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def lines_with_arrival(raw: DataFrame, bar_files: DataFrame) -> DataFrame:
    """Raw lines with the arrival time of their file; a line without a known file arrives when it loaded."""
    arrivals = bar_files.groupBy("file_id").agg(F.min("received_at").alias("_arrival"))
    return (raw.join(arrivals, "file_id", "left")
            .withColumn("_arrival", F.coalesce("_arrival", "loaded_at").cast("timestamp_ntz")))


def ingest_batches(spark: SparkSession, raw: DataFrame, bar_files: DataFrame, instruments: DataFrame,
                   cuts: Sequence[dt.datetime], root: str,
                   tables: Mapping[str, L.LiveTable] | None = None) -> DataFrame:
    """Consume arrival batches up to the last cut into the live tables under ``root``; returns the clean table.

    Batches already recorded under ``root`` are skipped, so calling this again after a stop,
    or with more cuts appended, resumes where the record ends.
    """
    tables = dict(tables or {"clean_bars": LIVE_CLEAN_BARS})
    cuts = list(cuts)
    if any(b <= a for a, b in zip(cuts, cuts[1:])):
        raise ValueError("cut times must be strictly increasing")
    done = recorded_batches(spark, root)
    for k, cut in done.items():
        if k >= len(cuts) or cuts[k] != cut:
            raise ValueError(f"batch {k} was recorded with cut {cut}, which the given cuts do not repeat")
    lines = lines_with_arrival(raw, bar_files)
    inst = instruments.cache()
    for k, cut in enumerate(cuts):
        if k in done:
            continue
        batch = not_consumed(spark, root, lines.where(F.col("_arrival") <= ntz(cut)))
        L.apply_batch(spark, batch.drop("_arrival"), k, root, inst, tables)
        listed = not_consumed(spark, root, bar_files.where(F.col("received_at").cast("timestamp_ntz") <= ntz(cut)))
        files = batch.select("file_id").unionByName(listed.select("file_id")).distinct()
        (files.select(F.lit(k).cast("bigint").alias("batch_id"), ntz(cut).alias("cut"), "file_id")
         .coalesce(1).write.mode("overwrite").parquet(f"{progress_path(root)}/batch_id={k}"))
    return L.read_table(spark, root, "clean_bars", tables["clean_bars"])


def arrival_cuts(bar_files: DataFrame, quantiles: Sequence[float] = CUT_QUANTILES) -> list[dt.datetime]:
    """Cut times at arrival quantiles plus the last arrival, so the final batch covers every file."""
    secs = bar_files.select(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                                   "CAST(received_at AS TIMESTAMP_NTZ))").cast("double").alias("us"))
    qs = secs.approxQuantile("us", list(quantiles), 0.0) if quantiles else []
    last = bar_files.agg(F.max(F.col("received_at").cast("timestamp_ntz")).alias("m")).first().m
    epoch = dt.datetime(1970, 1, 1)
    out = sorted({epoch + dt.timedelta(microseconds=int(q)) for q in qs if q is not None})
    out = [c for c in out if last is None or c < last]
    return out + ([last] if last is not None else [])


def incremental_bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing area in four arrival batches into a fresh folder; returns the clean table."""
    files = T.bar_files(spark, data_dir)
    return ingest_batches(spark, T.raw_bars(spark, data_dir), files, T.instruments(spark, data_dir),
                          arrival_cuts(files), fresh_dir(spark, "incremental_ingest"))
