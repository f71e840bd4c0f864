"""Versions of delivered bars: their full history, and a stored table with the current one per bar."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlens.operators import clean as C
from barlens.session import fresh_dir

VERSION_COLUMNS = [*C.KEY, "version", "known_from", "known_to", "file_id", *C.BAR_COLS]
CURRENT_COLUMNS = [*C.KEY, *C.BAR_COLS, "file_id", "loaded_at", "versions", "files"]
STORED_SCHEMA = ("feed_id BIGINT, symbol STRING, ts TIMESTAMP_NTZ, open FLOAT, high FLOAT, low FLOAT, close FLOAT, volume FLOAT, "
                 "file_id BIGINT, loaded_at TIMESTAMP_NTZ, versions BIGINT, file_ids ARRAY<BIGINT>, batch_id BIGINT, day DATE")


def version_history(raw: DataFrame) -> DataFrame:
    """Every version of every bar with the time span in which it was current.

    Deliveries of a bar are ordered by landing time and file; equal ones are one delivery with its
    greatest values.  A delivery makes a version if it is the first or changes any value.  Lines are
    dealt out by bar, so even the busiest series spreads over all tasks.
    """
    d = C.with_canonical_symbol(raw).where(F.col("ts").isNotNull())
    # + 0 turns -0 into 0
    d = d.withColumns({c: (C.nan_as_null(F.col(c)) + F.lit(0).cast("float")) for c in C.BAR_COLS})
    deliveries = (d.repartition(*C.KEY).groupBy(*C.KEY, "loaded_at", "file_id").agg(F.max(F.struct(*C.BAR_COLS)).alias("_now")))
    order = Window.partitionBy(*C.KEY).orderBy("loaded_at", "file_id")
    changes = (deliveries.withColumns({"_n": F.row_number().over(order), "_before": F.lag("_now").over(order)})
               .where((F.col("_n") == 1) | ~F.col("_now").eqNullSafe(F.col("_before"))))
    return (changes.withColumns({"version": F.row_number().over(order).cast("long"), "known_to": F.lead("loaded_at").over(order)})
            .select(*C.KEY, "version", F.col("loaded_at").alias("known_from"), "known_to", "file_id", "_now.*").select(*VERSION_COLUMNS))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_bars(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> None:
    """Merge a batch of raw lines into the keyed bar table at ``path``; the latest landing time wins.

    The table has a folder per trading day, and only the days in the batch are read and replaced.
    Every row of a folder names the last batch merged into it, so a batch that runs again, in whole or
    after a stop halfway, changes nothing in the folders it had finished.  Batches come one at a
    time, with rising ids.
    """
    day = F.to_date("ts").alias("day")
    new = C.with_canonical_symbol(batch).where(F.col("ts").isNotNull())
    new = new.select(*C.KEY, *C.BAR_COLS, "file_id", "loaded_at", F.lit(1).cast("long").alias("versions"), F.array("file_id").alias("file_ids"), day)
    days = [r.day for r in new.select("day").distinct().collect()]
    old = _stored(spark, path)
    if old is not None:
        old = old.where(F.col("day").isin(days))
        finished = [r.day for r in old.groupBy("day").agg(F.max("batch_id").alias("b")).where(F.col("b") >= batch_id).collect()]
        new, old = (x.where(~F.col("day").isin(finished)) for x in (new, old.drop("batch_id")))
        new = old.unionByName(new)
    values = F.struct(*C.BAR_COLS, "file_id", "loaded_at")
    merged = (new.groupBy("day", *C.KEY).agg(
        F.max_by(values, F.struct("loaded_at", "file_id", *C.BAR_COLS)).alias("_v"), F.sum("versions").alias("versions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("file_ids")))).alias("file_ids"))
        .select(*C.KEY, "_v.*", "versions", "file_ids", F.lit(batch_id).cast("long").alias("batch_id"), "day"))
    # written aside first: the days being replaced are also being read
    aside = fresh_dir(spark, "upsert")
    merged.write.parquet(aside)
    (spark.read.schema(STORED_SCHEMA).parquet(aside).repartitionByRange("day", *C.KEY).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def current_bars(spark: SparkSession, path: str) -> DataFrame:
    """The keyed bar table: current values of every bar, with the number of its lines and files."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).withColumn("files", F.size("file_ids").cast("long")).select(*CURRENT_COLUMNS)
