"""Data-quality and profiling jobs over the payments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import distribution, quality
from ledgerlens.plans.oracle_prelude import DATE_SQL, TIME_SQL, WS, clean_sql, with_payments
from ledgerlens.schema import PAYMENTS_TABLE_SCHEMA, TEXT_COLUMNS
from ledgerlens.session import run_path
from ledgerlens.sources.tables import payments

_ALL_COLUMNS = [f.name for f in PAYMENTS_TABLE_SCHEMA.fields]


def _missing_sql(cols: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE \"{c}\" IS NULL) AS \"{c}\"" for c in cols)
    names = ", ".join(f'"{c}"' for c in cols)
    return f"""
WITH t AS (SELECT count(*) AS total_row, {counts} FROM payments),
u AS (UNPIVOT t ON {names} INTO NAME column_name VALUE missing_row)
SELECT column_name, total_row, missing_row,
       CASE WHEN total_row > 0 THEN 100.0 * missing_row / total_row END AS missing_percentage
FROM u
"""


def sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns to drop before modelling: over 20% nulls, plus Date and Time."""
    return quality.sparse_columns(payments(spark, tables_dir), threshold=0.2)


SPARSE_COLUMNS_SQL = f"""
WITH r AS ({_missing_sql(_ALL_COLUMNS)})
SELECT column_name, CAST(missing_percentage AS DOUBLE) AS missing_percentage,
       CASE WHEN coalesce(missing_percentage > 20, false) THEN 'high_missing' ELSE 'unwanted' END AS reason
FROM r WHERE coalesce(missing_percentage > 20, false) OR column_name IN ('Date', 'Time')
"""


def quarantine_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the columns named by sparse_columns to the rejected table (appended,
    with an error message) and return payments without them."""
    df = payments(spark, tables_dir)
    drop = [r["column_name"] for r in quality.sparse_columns(df).collect()]
    return quality.quarantine_columns(df, drop, run_path(spark, "rejected_columns"))


QUARANTINE_SPARSE_COLUMNS_SQL = """
SELECT txn_id, Sender_account, Receiver_account, Amount, Payment_currency, Received_currency,
       Sender_bank_location, Receiver_bank_location, Payment_type, Is_laundering, Laundering_type
FROM payments
"""


def rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any payments row has a null, and how many do."""
    return quality.rows_with_nulls(payments(spark, tables_dir))


ROWS_WITH_NULLS_SQL = (
    "SELECT count(*) AS row_count, count(*) FILTER (WHERE "
    + " OR ".join(f'"{c}" IS NULL' for c in _ALL_COLUMNS)
    + ") AS null_rows, count(*) FILTER (WHERE "
    + " OR ".join(f'"{c}" IS NULL' for c in _ALL_COLUMNS)
    + ") > 0 AS has_nulls FROM payments"
)


def max_string_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest value of each text column, to size storage columns."""
    return quality.max_string_lengths(payments(spark, tables_dir))


MAX_STRING_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(max(length(\"{c}\")) AS INTEGER) AS max_length FROM payments"
    for c in TEXT_COLUMNS
)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and each column's position, name and type."""
    return quality.table_profile(payments(spark, tables_dir))


TABLE_PROFILE_SQL = """
WITH c AS (SELECT count(*) AS row_count FROM payments),
d AS (SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
             CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                  WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END AS data_type
      FROM (DESCRIBE SELECT * FROM payments))
SELECT position, column_name, data_type, row_count,
       CAST((SELECT count(*) FROM d) AS INTEGER) AS column_count
FROM d, c
"""


def calendar_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date and Time texts that do not parse strictly, with their frequency."""
    return quality.calendar_parse_failures(payments(spark, tables_dir))


CALENDAR_PARSE_FAILURES_SQL = f"""
SELECT 'Date' AS column_name, trim(Date, {WS}) AS raw_value, count(*) AS row_count FROM payments
WHERE Date IS NOT NULL AND ({DATE_SQL}) IS NULL GROUP BY ALL
UNION ALL
SELECT 'Time', trim(Time, {WS}), count(*) FROM payments
WHERE Time IS NOT NULL AND ({TIME_SQL}) IS NULL GROUP BY ALL
"""


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payment currencies, received currencies and years."""
    return distribution.distinct_values(payments(spark, tables_dir),
                                        ["Payment_currency", "Received_currency"])


DISTINCT_VALUES_SQL = with_payments("""
SELECT DISTINCT 'Payment_currency' AS dimension, Payment_currency AS value FROM v
WHERE Payment_currency IS NOT NULL
UNION
SELECT DISTINCT 'Received_currency', Received_currency FROM v WHERE Received_currency IS NOT NULL
UNION
SELECT DISTINCT 'year', strftime(txn_date, '%Y') FROM v WHERE txn_date IS NOT NULL
""")


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per value of the label, laundering type, payment type and currency."""
    return distribution.value_counts(payments(spark, tables_dir),
                                     ["Is_laundering", "Laundering_type", "Payment_type",
                                      "Payment_currency"])


VALUE_COUNTS_SQL = f"""
WITH kv AS (
  SELECT 'Is_laundering' AS dimension, CAST(Is_laundering AS VARCHAR) AS value FROM payments
  UNION ALL SELECT 'Laundering_type', {clean_sql('Laundering_type')} FROM payments
  UNION ALL SELECT 'Payment_type', {clean_sql('Payment_type')} FROM payments
  UNION ALL SELECT 'Payment_currency', {clean_sql('Payment_currency')} FROM payments
)
SELECT dimension, value, count(*) AS row_count FROM kv WHERE value IS NOT NULL GROUP BY ALL
"""


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label class and its shortfall factor against the largest class."""
    return distribution.class_balance(payments(spark, tables_dir))


CLASS_BALANCE_SQL = """
WITH c AS (SELECT Is_laundering, count(*) AS row_count FROM payments
           WHERE Is_laundering IS NOT NULL GROUP BY ALL)
SELECT Is_laundering, row_count, CAST(max(row_count) OVER () AS DOUBLE) / row_count AS balance_ratio
FROM c
"""


def amount_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and totals below, at and above the 10,000 reporting threshold."""
    return distribution.amount_band_counts(payments(spark, tables_dir))


AMOUNT_BAND_COUNTS_SQL = """
SELECT CASE WHEN Amount IS NULL THEN 'missing' WHEN Amount < 10000 THEN 'below'
            WHEN Amount = 10000 THEN 'at' ELSE 'above' END AS band,
       count(*) AS row_count, CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount
FROM payments GROUP BY ALL
"""


def validate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check required columns, write every row unchanged as the accepted table,
    and return the missing-value report."""
    df = payments(spark, tables_dir)
    quality.check_required_columns(df)
    df.write.parquet(run_path(spark, "validated", unique=True))
    return quality.missing_report(df)


VALIDATE_PAYMENTS_SQL = _missing_sql(_ALL_COLUMNS)
