"""Behaviour reports over the payments table.

Each job reads the ``payments`` table from a folder of Parquet tables and
returns one report. The reference SQL beside each job states the same result in
DuckDB; the test suite checks the two agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import behaviour
from ledgerlens.plans.oracle_prelude import with_payments
from ledgerlens.sources.tables import payments


def sender_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band, sender and month of year: payment count and total sent."""
    return behaviour.sender_monthly_volume(payments(spark, tables_dir))


SENDER_MONTHLY_VOLUME_SQL = with_payments("""
SELECT band, Sender_account, month, count(*) AS transaction_count,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount_sent
FROM b WHERE Sender_account IS NOT NULL AND month IS NOT NULL AND Amount IS NOT NULL
GROUP BY ALL
""")


def location_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount and count per sending bank location, per band."""
    return behaviour.location_totals(payments(spark, tables_dir))


LOCATION_TOTALS_SQL = with_payments("""
SELECT band, Sender_bank_location, CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) AS row_count
FROM b WHERE Sender_bank_location IS NOT NULL AND Amount IS NOT NULL
GROUP BY ALL
""")


def corridor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount and count per origin-destination corridor, per band."""
    return behaviour.corridor_totals(payments(spark, tables_dir))


CORRIDOR_TOTALS_SQL = with_payments("""
SELECT band, Sender_bank_location, Receiver_bank_location,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS row_count
FROM b WHERE Sender_bank_location IS NOT NULL AND Receiver_bank_location IS NOT NULL
  AND Amount IS NOT NULL
GROUP BY ALL
""")


def currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per currency, also by sending location and by corridor: amounts in different
    currencies are never added."""
    return behaviour.currency_totals(payments(spark, tables_dir))


CURRENCY_TOTALS_SQL = with_payments("""
, l AS (SELECT band, level, lower(Payment_currency) AS Payment_currency, Amount,
               CASE WHEN level = 'currency' THEN '' ELSE Sender_bank_location END AS Sender_bank_location,
               CASE WHEN level = 'corridor' THEN Receiver_bank_location ELSE '' END AS Receiver_bank_location
        FROM b, (VALUES ('currency'), ('origin'), ('corridor')) AS levels(level))
SELECT band, level, Payment_currency, Sender_bank_location, Receiver_bank_location,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS row_count
FROM l WHERE Amount IS NOT NULL AND Payment_currency IS NOT NULL
  AND Sender_bank_location IS NOT NULL AND Receiver_bank_location IS NOT NULL
GROUP BY ALL
""")


def cash_by_sender_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash deposited per band, year, sender and month."""
    return behaviour.cash_by_sender_month(payments(spark, tables_dir))


CASH_BY_SENDER_MONTH_SQL = with_payments("""
SELECT band, year, Sender_account, month, CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount,
       count(*) AS row_count
FROM b WHERE Payment_type = 'Cash Deposit' AND year IS NOT NULL AND Sender_account IS NOT NULL
  AND month IS NOT NULL AND Amount IS NOT NULL
GROUP BY ALL
""")


def cash_by_location_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash deposited per band, year, label class, sending location and month."""
    return behaviour.cash_by_location_month(payments(spark, tables_dir))


CASH_BY_LOCATION_MONTH_SQL = with_payments("""
SELECT band, year, Is_laundering, Sender_bank_location, month,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount
FROM b WHERE Payment_type = 'Cash Deposit' AND year IS NOT NULL AND Is_laundering IS NOT NULL
  AND Sender_bank_location IS NOT NULL AND month IS NOT NULL AND Amount IS NOT NULL
GROUP BY ALL
""")


def cash_deposit_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cash deposits per band by destination, origin and laundering type."""
    return behaviour.cash_deposit_mix(payments(spark, tables_dir))


CASH_DEPOSIT_MIX_SQL = with_payments("""
, kv AS (
  SELECT band, 'Receiver_bank_location' AS dimension, Receiver_bank_location AS value
  FROM b WHERE Payment_type = 'Cash Deposit'
  UNION ALL
  SELECT band, 'Sender_bank_location', Sender_bank_location FROM b WHERE Payment_type = 'Cash Deposit'
  UNION ALL
  SELECT band, 'Laundering_type', Laundering_type FROM b WHERE Payment_type = 'Cash Deposit'
)
SELECT band, dimension, value, count(*) AS row_count FROM kv WHERE value IS NOT NULL GROUP BY ALL
""")


def typology_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laundering types per band with their share of the band."""
    return behaviour.typology_prevalence(payments(spark, tables_dir))


TYPOLOGY_PREVALENCE_SQL = with_payments("""
, c AS (SELECT band, Laundering_type, count(*) AS row_count FROM b
        WHERE Laundering_type IS NOT NULL GROUP BY ALL)
SELECT band, Laundering_type, row_count,
       CAST(row_count AS DOUBLE) / sum(row_count) OVER (PARTITION BY band) AS share
FROM c
""")


def cash_deposits_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cash deposit with a valid year."""
    return behaviour.cash_deposits_listing(payments(spark, tables_dir))


CASH_DEPOSITS_IN_YEAR_SQL = with_payments("""
SELECT txn_id, year, Sender_account, Sender_bank_location, Receiver_bank_location, Amount,
       Is_laundering, Laundering_type
FROM v WHERE Payment_type = 'Cash Deposit' AND year IS NOT NULL
""")


def cross_border_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-border transfers by payment type."""
    return behaviour.cross_border_transfers(payments(spark, tables_dir))


CROSS_BORDER_TRANSFERS_SQL = with_payments("""
SELECT txn_id, Sender_account, Receiver_account, Sender_bank_location, Receiver_bank_location,
       Amount, Is_laundering
FROM v WHERE Payment_type = 'Cross-border'
""")


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per band and hour of day, busiest first."""
    return behaviour.hourly_activity(payments(spark, tables_dir))


HOURLY_ACTIVITY_SQL = with_payments("""
SELECT band, hour, count(*) AS row_count FROM b WHERE hour IS NOT NULL GROUP BY ALL
""")


def hourly_activity_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per band, label class and hour of day."""
    return behaviour.hourly_activity_by_label(payments(spark, tables_dir))


HOURLY_ACTIVITY_BY_LABEL_SQL = with_payments("""
SELECT band, Is_laundering, hour, count(*) AS row_count FROM b
WHERE hour IS NOT NULL AND Is_laundering IS NOT NULL GROUP BY ALL
""")


def hourly_laundering_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of laundering payments per hour of day."""
    return behaviour.hourly_laundering_ratio(payments(spark, tables_dir))


HOURLY_LAUNDERING_RATIO_SQL = with_payments("""
SELECT hour, count(*) AS row_count, count(*) FILTER (WHERE Is_laundering = 1) AS laundering_count,
       CAST(count(*) FILTER (WHERE Is_laundering = 1) AS DOUBLE) / count(*) AS laundering_share
FROM v WHERE hour IS NOT NULL AND Is_laundering IS NOT NULL GROUP BY ALL
""")


def monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per band and month of year, busiest first."""
    return behaviour.monthly_activity(payments(spark, tables_dir))


MONTHLY_ACTIVITY_SQL = with_payments("""
SELECT band, month, count(*) AS row_count FROM b WHERE month IS NOT NULL GROUP BY ALL
""")


def monthly_activity_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments per band, label class and month of year."""
    return behaviour.monthly_activity_by_label(payments(spark, tables_dir))


MONTHLY_ACTIVITY_BY_LABEL_SQL = with_payments("""
SELECT band, Is_laundering, month, count(*) AS row_count FROM b
WHERE month IS NOT NULL AND Is_laundering IS NOT NULL GROUP BY ALL
""")


def pair_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers per directed account pair and month of year."""
    return behaviour.pair_interactions(payments(spark, tables_dir))


PAIR_INTERACTIONS_SQL = with_payments("""
SELECT Sender_account, Receiver_account, month, count(*) AS row_count FROM v
WHERE Sender_account IS NOT NULL AND Receiver_account IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
""")


def pair_month_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed pair by month-of-year matrix of transfer counts."""
    return behaviour.pair_month_pivot(payments(spark, tables_dir))


PAIR_MONTH_PIVOT_SQL = with_payments(
    "SELECT Sender_account, Receiver_account, "
    + ", ".join(f"count(*) FILTER (WHERE month = {m}) AS m{m:02d}" for m in range(1, 13))
    + """
FROM v WHERE Sender_account IS NOT NULL AND Receiver_account IS NOT NULL AND month IS NOT NULL
GROUP BY ALL
""")


def top_pair_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five busiest directed pair-months."""
    return behaviour.top_pair_months(payments(spark, tables_dir), 5)


TOP_PAIR_MONTHS_SQL = with_payments("""
, c AS (SELECT Sender_account, Receiver_account, month, count(*) AS row_count FROM v
        WHERE Sender_account IS NOT NULL AND Receiver_account IS NOT NULL AND month IS NOT NULL
        GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, Sender_account, Receiver_account, month)
            AS INTEGER) AS rank,
       Sender_account, Receiver_account, month, row_count
FROM c ORDER BY rank LIMIT 5
""")


def sender_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers per sender and hour of day."""
    return behaviour.sender_hourly_counts(payments(spark, tables_dir))


SENDER_HOURLY_COUNTS_SQL = with_payments("""
SELECT Sender_account, hour, count(*) AS row_count FROM v
WHERE Sender_account IS NOT NULL AND hour IS NOT NULL GROUP BY ALL
""")


def sender_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers per sender and month of year."""
    return behaviour.sender_monthly_counts(payments(spark, tables_dir))


SENDER_MONTHLY_COUNTS_SQL = with_payments("""
SELECT Sender_account, month, count(*) AS row_count FROM v
WHERE Sender_account IS NOT NULL AND month IS NOT NULL GROUP BY ALL
""")


def structuring_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders with three or more payments of 9,000 to 9,999.99 on one day."""
    return behaviour.structuring_suspects(payments(spark, tables_dir))


STRUCTURING_SUSPECTS_SQL = with_payments("""
SELECT Sender_account, txn_date, count(*) AS payment_count,
       CAST(sum(Amount) AS DECIMAL(28,2)) AS total_amount, count(DISTINCT Receiver_account) AS receivers
FROM v WHERE Sender_account IS NOT NULL AND txn_date IS NOT NULL AND Amount >= 9000 AND Amount < 10000
GROUP BY ALL HAVING count(*) >= 3
""")


def account_fan_in_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct counterparties and amounts in and out per account and month."""
    return behaviour.account_fan_in_out(payments(spark, tables_dir))


ACCOUNT_FAN_IN_OUT_SQL = with_payments("""
, o AS (SELECT Sender_account AS account, month, count(DISTINCT Receiver_account) AS payees,
               count(*) AS payments_out, CAST(sum(Amount) AS DECIMAL(28,2)) AS amount_out
        FROM v WHERE Sender_account IS NOT NULL AND month IS NOT NULL AND Amount IS NOT NULL GROUP BY ALL),
i AS (SELECT Receiver_account AS account, month, count(DISTINCT Sender_account) AS payers,
             count(*) AS payments_in, CAST(sum(Amount) AS DECIMAL(28,2)) AS amount_in
      FROM v WHERE Receiver_account IS NOT NULL AND month IS NOT NULL AND Amount IS NOT NULL GROUP BY ALL)
SELECT coalesce(o.account, i.account) AS account, coalesce(o.month, i.month) AS month,
       coalesce(payees, 0) AS payees, coalesce(payers, 0) AS payers,
       coalesce(payments_out, 0) AS payments_out, coalesce(payments_in, 0) AS payments_in,
       coalesce(amount_out, CAST(0 AS DECIMAL(28,2))) AS amount_out,
       coalesce(amount_in, CAST(0 AS DECIMAL(28,2))) AS amount_in
FROM o FULL JOIN i ON o.account = i.account AND o.month = i.month
""")
