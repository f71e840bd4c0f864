"""Parquet table access for the bar landing area (scan S2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ["symbol", "feed_id", "ts", "open", "high", "low", "close", "volume", "file_id", "loaded_at"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_bars").select(*RAW_COLUMNS)


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_files")


def feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feeds")


def strategy_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "strategy_params")
