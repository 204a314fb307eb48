"""Payments in a SQL database, through Spark's JDBC data source.

Reading is split into ``num_partitions`` range queries over a numeric column, so
executors extract in parallel; ``fetchsize`` sets the rows per round trip. A
row cap, when wanted, is pushed into the database as a subquery instead of
reading everything and limiting in Spark. Loading strips text, coerces types and
appends in ``batchsize`` inserts; Spark creates the table when it is absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import clean_text
from ledgerlens.schema import PAYMENT_FIELDS
from ledgerlens.operators.columns import coerce_types


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               num_partitions: int = 1, fetchsize: int = 10_000, max_rows: int | None = None,
               order_by: str | None = None) -> DataFrame:
    """Read a table; with ``partition_column`` and bounds the read is split into
    ``num_partitions`` parallel range queries. ``max_rows`` pushes a cap (in the
    order of ``order_by`` when given) into the database."""
    source = table
    if max_rows is not None:
        order = order_by or "(SELECT NULL)"  # SQL Server accepts a cap only after an order and an offset
        source = f"(SELECT * FROM {table} ORDER BY {order} OFFSET 0 ROWS FETCH FIRST {int(max_rows)} ROWS ONLY) capped"
    props = {**properties, "fetchsize": str(fetchsize)}
    if partition_column is not None:
        return spark.read.jdbc(url, source, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, source, properties=props)


def prepare_for_load(df: DataFrame) -> DataFrame:
    """Strip text (empty as null) and coerce the payment columns to their types."""
    text = [f.name for f in PAYMENT_FIELDS if f.dataType.simpleString() == "string"]
    stripped = df.withColumns({c: clean_text(F.col(c).cast("string")) for c in text if c in df.columns})
    return coerce_types(stripped, {f.name: f.dataType for f in PAYMENT_FIELDS
                                   if f.name in df.columns and f.name not in text})


def append_table(df: DataFrame, url: str, table: str, properties: dict, batchsize: int = 5000) -> None:
    """Append rows in batches; the table is created when absent, with the
    database's own types for Spark's (text of any length). A rerun appends again (the table has no key)."""
    (prepare_for_load(df).write.mode("append")
     .option("batchsize", batchsize)
     .jdbc(url, table, properties=properties))
