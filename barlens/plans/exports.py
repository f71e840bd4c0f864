"""Output jobs: the clean table stored for later jobs, and the strategy summary as CSV for people.

Both replace their output folder on every run, so a rerun never appends, and both return
the folder as read back, which is what a downstream reader sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.functions.formatting import plain_decimal
from barlens.operators import clean as C
from barlens.plans.cleaning import clean_bar_frame
from barlens.plans.strategy import standin_summary
from barlens.session import fresh_dir
from barlens.sources.sinks import write_csv_report, write_parquet

CLEAN_SCHEMA = ("feed_id BIGINT, symbol STRING, ts TIMESTAMP_NTZ, open FLOAT, high FLOAT, low FLOAT, "
                "close FLOAT, volume FLOAT, log_return DOUBLE")
SUMMARY_COLUMNS = ["feed_id", "symbol", "trades", "net_profit", "profit_factor", "max_drawdown"]
SUMMARY_SCHEMA = ("feed_id BIGINT, symbol STRING, trades BIGINT, net_profit DOUBLE, profit_factor DOUBLE, "
                  "max_drawdown DOUBLE")


def store_clean_bars(clean: DataFrame, path: str, by_month: bool = False) -> str:
    """Write clean bars as Snappy Parquet partitioned by symbol (and month of ``ts``), replacing the folder."""
    df = clean.select(*C.CLEAN_COLUMNS)
    parts = ["symbol"]
    if by_month:
        df = df.withColumn("month", F.date_format("ts", "yyyy-MM"))
        parts.append("month")
    return write_parquet(df, path, partition_by=parts)


def read_clean_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored clean table back with its own column types (partition values are not re-inferred)."""
    cols = [c.split()[0] for c in CLEAN_SCHEMA.split(", ")]
    df = spark.read.option("basePath", path).parquet(path)
    types = dict(c.split() for c in CLEAN_SCHEMA.split(", "))
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])


def write_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean bars in a fresh folder, partitioned by symbol and month, and read them back."""
    path = f"{fresh_dir(spark, 'stored_clean_bars')}/clean_bars"
    store_clean_bars(clean_bar_frame(spark, data_dir), path, by_month=True)
    return read_clean_bars(spark, path)


def summary_csv_frame(summary: DataFrame) -> DataFrame:
    """Summary rows as text cells: doubles in plain decimal that read back to the same value."""
    return summary.select(
        F.col("feed_id").cast("string").alias("feed_id"), "symbol", F.col("trades").cast("string").alias("trades"),
        *[plain_decimal(F.col(c)).alias(c) for c in ("net_profit", "profit_factor", "max_drawdown")])


def export_summary_csv(summary: DataFrame, path: str) -> str:
    """Write the summary as headed CSV files, replacing the folder; NULL is an empty cell."""
    return write_csv_report(summary_csv_frame(summary.select(*SUMMARY_COLUMNS)), path)


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported CSV folder back, binding columns by header and typing them."""
    return (spark.read.option("header", True).option("enforceSchema", False).option("nullValue", "")
            .schema(SUMMARY_SCHEMA).csv(path))


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the per-series stand-in summary as CSV into a fresh folder and read it back."""
    path = f"{fresh_dir(spark, 'report_csv')}/strategy_summary"
    export_summary_csv(standin_summary(spark, data_dir), path)
    return read_summary_csv(spark, path)
