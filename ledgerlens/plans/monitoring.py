"""Jobs that tell when a model's scores can no longer be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.drift import drift
from ledgerlens.schema import PAYMENT_COLUMNS
from ledgerlens.session import materialize
from ledgerlens.sources.landed import matches_transaction_file, parse_lines
from ledgerlens.sources.tables import landed_files, payments


def arrival_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each month's arrived payments with the payments that models are trained on."""
    arrived = parse_lines(landed_files(spark, tables_dir).filter(matches_transaction_file("file_name"))).filter("field_count_ok")
    month = F.date_format(F.call_function("convert_timezone", F.lit("UTC"), F.col("arrived_at").cast("timestamp_ntz")), "yyyy-MM")
    arrived = materialize(arrived.select(month.alias("period"), *PAYMENT_COLUMNS))
    return drift(arrived, payments(spark, tables_dir)).withColumnRenamed("period", "month")
