"""CSV and Parquet files: scans and sinks.

CSV is read with an explicit schema by default: inference reads the data twice
and guesses types (a time of day becomes a timestamp on today's date), and
``multiLine`` makes files unsplittable, so both are opt-in. Paths can be local
folders, HDFS or object-store URIs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.schema import PAYMENT_SCHEMA
from ledgerlens.sources import store

_CSV_WRITE = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = PAYMENT_SCHEMA,
             infer: bool = False, multiline: bool = False) -> DataFrame:
    """Headed CSV with an explicit schema (the payment columns by default), or
    inferred types when ``infer`` is set and no schema is given."""
    r = spark.read.options(header="true", multiLine=str(multiline).lower(), mode="PERMISSIVE")
    if schema is not None and not infer:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", "true")
    return r.csv(path)


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV with every column as a string."""
    return spark.read.options(header="true").csv(path)


def csv_to_store(spark: SparkSession, path: str, store_root: str,
                 schema: T.StructType | None = PAYMENT_SCHEMA) -> str | None:
    """Convert arrived CSV into a new version of a Parquet store; an empty input
    writes nothing and keeps the current version. Returns the current version."""
    df = read_csv(spark, path, schema)
    if not df.isEmpty():
        store.write_version(df, store_root)
    return store.current_version(spark, store_root)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parquet sink with an explicit save mode (errorifexists, append, overwrite)."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV sink; white space inside values is kept. Give each run its own
    path so outputs never overwrite one another."""
    df.write.options(**_CSV_WRITE).csv(path)
