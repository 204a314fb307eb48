"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PAYMENTS = "payments"
LANDED_FILES = "landed_files"
FEED_MESSAGES = "feed_messages"
MODEL_RELEASES = "model_releases"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Columnar read; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAYMENTS)


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LANDED_FILES)


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_MESSAGES)


def model_releases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MODEL_RELEASES)
