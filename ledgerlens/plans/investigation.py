"""Jobs that point investigators to accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import money_flow, tracing
from ledgerlens.sources.tables import payments, read_table


def all_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary and instant payments; copies of a payment count once. Instant payments have
    no laundering label."""
    columns = ["txn_id", "Date", "Time", "Sender_account", "Receiver_account", "Amount"]
    ordinary = payments(spark, tables_dir).select(*columns, "Is_laundering").dropDuplicates(["txn_id"])
    instant = read_table(spark, tables_dir, "instant_payments").select(columns).dropDuplicates(["txn_id"])
    return ordinary.unionByName(instant, allowMissingColumns=True)


def rapid_pass_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that send on more than half of what they receive within 24 hours, over
    ordinary and instant payments."""
    return money_flow.pass_through_accounts(all_payments(spark, tables_dir))


def trace_laundered_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that laundered money reached, also through payments without a laundering
    label, over ordinary and instant payments."""
    return tracing.trace_laundered_money(all_payments(spark, tables_dir))


def laundering_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Networks of accounts linked by laundering payments, one case for each. Copies of a
    payment count once."""
    columns = ["txn_id", "Sender_account", "Receiver_account", "Amount", "Is_laundering"]
    return money_flow.laundering_networks(payments(spark, tables_dir).select(columns).where("Is_laundering = 1").dropDuplicates(["txn_id"]))


LAUNDERING_NETWORKS_SQL = """
WITH RECURSIVE u AS (
  SELECT DISTINCT txn_id, Sender_account AS a, Receiver_account AS b, Amount FROM payments
  WHERE Is_laundering = 1 AND Sender_account IS NOT NULL AND Receiver_account IS NOT NULL),
e AS (SELECT a, b FROM u UNION SELECT b, a FROM u UNION SELECT a, a FROM u UNION SELECT b, b FROM u),
r AS (SELECT a AS account, b AS other FROM e UNION SELECT r.account, e.b FROM r JOIN e ON r.other = e.a),
m AS (SELECT account, min(other) AS network_id, count(*) AS network_accounts FROM r GROUP BY account),
t AS (SELECT network_id, count(*) AS network_payments, CAST(coalesce(sum(Amount), 0) AS DECIMAL(28,2)) AS network_amount
      FROM u JOIN m ON u.a = m.account GROUP BY network_id)
SELECT account, network_id, network_accounts, network_payments, network_amount FROM m JOIN t USING (network_id)
"""
