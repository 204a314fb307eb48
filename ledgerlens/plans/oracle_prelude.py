"""Shared DuckDB definitions for the reference SQL kept beside each job.

The jobs' tests run the same question in DuckDB over the same Parquet tables and
compare results. ``PAYMENTS_CTES`` defines, in SQL, the cleaned payment view the
Spark jobs use: stripped text (empty as null), strictly parsed calendar parts,
and ``b``, the view tagged with the 'all', 'low' and 'high' bands.
"""

from ledgerlens.functions.text import duckdb_white_space

WS = duckdb_white_space()


def clean_sql(c: str) -> str:
    return f"nullif(trim({c}, {WS}), '')"


DATE_SQL = (f"CASE WHEN regexp_full_match(trim(Date, {WS}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime(trim(Date, {WS}), '%Y-%m-%d') AS DATE) END")
TIME_SQL = (f"CASE WHEN regexp_full_match(trim(Time, {WS}), '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
            f"THEN trim(Time, {WS}) END")

PAYMENTS_CTES = f"""
p AS (
  SELECT txn_id, Sender_account, Receiver_account, Amount, Is_laundering,
         {clean_sql('Payment_currency')} AS Payment_currency,
         {clean_sql('Received_currency')} AS Received_currency,
         {clean_sql('Sender_bank_location')} AS Sender_bank_location,
         {clean_sql('Receiver_bank_location')} AS Receiver_bank_location,
         {clean_sql('Payment_type')} AS Payment_type,
         {clean_sql('Laundering_type')} AS Laundering_type,
         {DATE_SQL} AS txn_date,
         {TIME_SQL} AS txn_time
  FROM payments
), v AS (
  SELECT *,
         CAST(year(txn_date) AS INTEGER) AS year,
         CAST(month(txn_date) AS INTEGER) AS month,
         CAST(day(txn_date) AS INTEGER) AS day,
         CAST(substr(txn_time, 1, 2) AS INTEGER) AS hour,
         CAST(substr(txn_time, 4, 2) AS INTEGER) AS minute,
         CAST(substr(txn_time, 7, 2) AS INTEGER) AS second
  FROM p
), b AS (
  SELECT v.*, bands.band
  FROM v, (VALUES ('all'), ('low'), ('high')) AS bands(band)
  WHERE bands.band = 'all'
     OR (bands.band = 'low' AND v.Amount < 10000)
     OR (bands.band = 'high' AND v.Amount > 10000)
)
"""


def with_payments(select: str) -> str:
    """A full statement: the shared CTEs followed by ``select``."""
    return "WITH " + PAYMENTS_CTES + select
