"""Transaction-behaviour reports: who pays whom, when, where and how much.

Every function takes raw payments, derives what it needs through
``payment_view`` and returns one aggregated DataFrame. Grouping is a hash
aggregation with map-side partial aggregation, so a payroll account that sends a
tenth of all rows is combined inside each task before the shuffle and never
becomes a hot reducer. Amounts are summed as exact decimals across currencies,
without conversion. Repeated rows count every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.cohorts import is_cash_deposit, payment_view, with_band
from ledgerlens.schema import MONEY_SUM_TYPE


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _money_sum(c: str = "Amount"):
    return F.sum(c).cast(MONEY_SUM_TYPE)


def banded_counts(df: DataFrame, keys: list[str], order: bool = True) -> DataFrame:
    """Rows per band and key; rows with a null key are left out."""
    v = payment_view(df).filter(_not_null(*keys))
    out = with_band(v).groupBy("band", *keys).agg(F.count(F.lit(1)).alias("row_count"))
    if order:
        out = out.orderBy(F.desc("row_count"), *keys, "band")
    return out


def banded_label_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per band, label class and key."""
    v = payment_view(df).filter(_not_null(key, "Is_laundering"))
    return (with_band(v).groupBy("band", "Is_laundering", key)
            .agg(F.count(F.lit(1)).alias("row_count")))


def hourly_activity(df: DataFrame) -> DataFrame:
    """Payments per hour of day, per band, busiest first."""
    return banded_counts(df, ["hour"])


def hourly_activity_by_label(df: DataFrame) -> DataFrame:
    return banded_label_counts(df, "hour")


def monthly_activity(df: DataFrame) -> DataFrame:
    """Payments per month of year (years merged), per band, busiest first."""
    return banded_counts(df, ["month"])


def monthly_activity_by_label(df: DataFrame) -> DataFrame:
    return banded_label_counts(df, "month")


def hourly_laundering_ratio(df: DataFrame) -> DataFrame:
    """Share of laundering rows in each hour of day."""
    v = payment_view(df).filter(_not_null("hour", "Is_laundering"))
    return (v.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("Is_laundering") == 1).alias("laundering_count"))
            .withColumn("laundering_share", F.col("laundering_count") / F.col("row_count"))
            .orderBy("hour"))


def sender_monthly_volume(df: DataFrame) -> DataFrame:
    """Per band, sender and month of year: payment count and exact total sent.
    On the low band this surfaces accounts making many small payments."""
    v = payment_view(df).filter(_not_null("Sender_account", "month", "Amount"))
    return (with_band(v).groupBy("band", "Sender_account", "month")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 _money_sum().alias("total_amount_sent"))
            .orderBy(F.desc("transaction_count"), "Sender_account", "month", "band"))


def location_totals(df: DataFrame) -> DataFrame:
    """Total amount and count per sending bank location, per band, largest first."""
    v = payment_view(df).filter(_not_null("Sender_bank_location", "Amount"))
    return (with_band(v).groupBy("band", "Sender_bank_location")
            .agg(_money_sum().alias("total_amount"), F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("total_amount"), "Sender_bank_location", "band"))


def corridor_totals(df: DataFrame) -> DataFrame:
    """Total amount and count per origin and destination location, domestic
    corridors included."""
    keys = ["Sender_bank_location", "Receiver_bank_location"]
    v = payment_view(df).filter(_not_null(*keys, "Amount"))
    return (with_band(v).groupBy("band", *keys)
            .agg(_money_sum().alias("total_amount"), F.count(F.lit(1)).alias("row_count"))
            .orderBy("band", F.desc("total_amount"), *keys))


def currency_totals(df: DataFrame) -> DataFrame:
    """Total amount and count per currency, per currency and sending location, and per
    currency and corridor; a location that a level does not use is empty."""
    origin, destination = "Sender_bank_location", "Receiver_bank_location"
    v = payment_view(df).filter(_not_null("Payment_currency", "Amount"))
    level = lambda name, a, b: F.struct(F.lit(name).alias("level"), a.alias(origin), b.alias(destination))
    levels = F.array(level("currency", F.lit(""), F.lit("")), level("origin", F.col(origin), F.lit("")),
                     level("corridor", F.col(origin), F.col(destination)))
    rows = with_band(v.select(F.lower("Payment_currency").alias("Payment_currency"), "Amount", levels.alias("levels")))
    return (rows.select("band", "Payment_currency", "Amount", F.inline("levels")).filter(_not_null(origin, destination))
            .groupBy("band", "level", "Payment_currency", origin, destination)
            .agg(_money_sum().alias("total_amount"), F.count(F.lit(1)).alias("row_count")))


def cash_by_sender_month(df: DataFrame) -> DataFrame:
    """Cash deposited per band, year, sender and month, largest first."""
    keys = ["year", "Sender_account", "month"]
    v = payment_view(df).filter(is_cash_deposit() & _not_null(*keys, "Amount"))
    return (with_band(v).groupBy("band", *keys)
            .agg(_money_sum().alias("total_amount"), F.count(F.lit(1)).alias("row_count"))
            .orderBy("band", F.desc("total_amount"), *keys))


def cash_by_location_month(df: DataFrame) -> DataFrame:
    """Cash deposited per band, year, label class, sending location and month."""
    keys = ["year", "Is_laundering", "Sender_bank_location", "month"]
    v = payment_view(df).filter(is_cash_deposit() & _not_null(*keys, "Amount"))
    return (with_band(v).groupBy("band", *keys)
            .agg(_money_sum().alias("total_amount"))
            .orderBy("band", *keys))


def cash_deposit_mix(df: DataFrame) -> DataFrame:
    """Cash deposits per band broken down by destination, origin and typology,
    in long form (dimension, value)."""
    dims = ["Receiver_bank_location", "Sender_bank_location", "Laundering_type"]
    v = with_band(payment_view(df).filter(is_cash_deposit()))
    stacked = v.select("band", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dims
    ])).alias("kv")).select("band", "kv.dimension", "kv.value")
    return (stacked.filter(F.col("value").isNotNull())
            .groupBy("band", "dimension", "value").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy("band", "dimension", F.desc("row_count"), "value"))


def typology_prevalence(df: DataFrame) -> DataFrame:
    """Laundering types per band with their share of the band's typed rows."""
    v = payment_view(df).filter(_not_null("Laundering_type"))
    counts = (with_band(v).groupBy("band", "Laundering_type")
              .agg(F.count(F.lit(1)).alias("row_count")))
    # The window runs over the aggregated rows (bands x typologies), not raw rows.
    per_band = Window.partitionBy("band")
    return (counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(per_band))
            .orderBy(F.desc("row_count"), "Laundering_type", "band"))


def pair_interactions(df: DataFrame) -> DataFrame:
    """Transfers per directed account pair and month of year."""
    keys = ["Sender_account", "Receiver_account", "month"]
    v = payment_view(df).filter(_not_null(*keys))
    return v.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def pair_month_pivot(df: DataFrame) -> DataFrame:
    """Directed pair by month-of-year matrix of transfer counts, columns m01..m12
    always present. One aggregation of twelve conditional counts (a pivot with
    fixed values), so there is no second pass to discover the months."""
    keys = ["Sender_account", "Receiver_account"]
    v = payment_view(df).filter(_not_null(*keys, "month"))
    return v.groupBy(*keys).agg(*[
        F.count_if(F.col("month") == m).alias(f"m{m:02d}") for m in range(1, 13)
    ])


def top_pair_months(df: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest directed pair-months; ties by the key ascending. The limit is
    the feature: Spark plans it as a per-task top-k followed by a final merge."""
    keys = ["Sender_account", "Receiver_account", "month"]
    top = (pair_interactions(df)
           .orderBy(F.desc("row_count"), *keys).limit(k))
    # The window sees at most k rows.
    w = Window.orderBy(F.desc("row_count"), *keys)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *keys, "row_count")


def sender_hourly_counts(df: DataFrame) -> DataFrame:
    keys = ["Sender_account", "hour"]
    v = payment_view(df).filter(_not_null(*keys))
    return v.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def sender_monthly_counts(df: DataFrame) -> DataFrame:
    keys = ["Sender_account", "month"]
    v = payment_view(df).filter(_not_null(*keys))
    return v.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def cash_deposits_listing(df: DataFrame) -> DataFrame:
    """Every cash deposit with a valid year, for review by account and location."""
    v = payment_view(df).filter(is_cash_deposit() & F.col("year").isNotNull())
    return v.select("txn_id", F.col("year").cast("int").alias("year"), "Sender_account",
                    "Sender_bank_location", "Receiver_bank_location", "Amount",
                    "Is_laundering", "Laundering_type")


def cross_border_transfers(df: DataFrame) -> DataFrame:
    """Cross-border transfers by payment type, with accounts, locations, amount and
    label; nulls stay null."""
    v = payment_view(df).filter(F.col("Payment_type") == "Cross-border")
    return v.select("txn_id", "Sender_account", "Receiver_account", "Sender_bank_location",
                    "Receiver_bank_location", "Amount", "Is_laundering")


def structuring_suspects(df: DataFrame, lower=9000, threshold=10000, min_count: int = 3) -> DataFrame:
    """Senders with at least ``min_count`` payments in [lower, threshold) on one
    calendar day: splitting a sum into payments just under the reporting
    threshold is the classic structuring pattern. Partial aggregation per
    (sender, day) keeps a busy payroll account from becoming one hot task."""
    a = F.col("Amount")
    v = payment_view(df).filter(_not_null("Sender_account", "txn_date", "Amount")
                                & (a >= F.lit(lower)) & (a < F.lit(threshold)))
    return (v.groupBy("Sender_account", "txn_date")
            .agg(F.count(F.lit(1)).alias("payment_count"), _money_sum().alias("total_amount"),
                 F.countDistinct("Receiver_account").alias("receivers"))
            .filter(F.col("payment_count") >= min_count)
            .orderBy(F.desc("payment_count"), "Sender_account", "txn_date"))


def account_fan_in_out(df: DataFrame) -> DataFrame:
    """Per account and month of year: distinct counterparties paid and paid by,
    payment counts and exact amounts out and in. Mule accounts fan in from many
    payers and out to few; collection accounts receive from very many.

    Each side is aggregated on its own account key and the two small results are
    joined; distinct counterparties are counted by Spark's two-level distinct
    aggregation (grouping by account, month and counterparty first), so even the
    busiest account is spread over many tasks."""
    v = payment_view(df).filter(_not_null("month", "Amount"))
    out_side = (v.filter(F.col("Sender_account").isNotNull())
                .groupBy(F.col("Sender_account").alias("account"), "month")
                .agg(F.countDistinct("Receiver_account").alias("payees"),
                     F.count(F.lit(1)).alias("payments_out"), _money_sum().alias("amount_out")))
    in_side = (v.filter(F.col("Receiver_account").isNotNull())
               .groupBy(F.col("Receiver_account").alias("account"), "month")
               .agg(F.countDistinct("Sender_account").alias("payers"),
                    F.count(F.lit(1)).alias("payments_in"), _money_sum().alias("amount_in")))
    both = out_side.join(in_side, ["account", "month"], "full")
    zero_money = F.lit(0).cast(MONEY_SUM_TYPE)
    return both.select(
        "account", "month",
        F.coalesce("payees", F.lit(0)).cast("long").alias("payees"),
        F.coalesce("payers", F.lit(0)).cast("long").alias("payers"),
        F.coalesce("payments_out", F.lit(0)).alias("payments_out"),
        F.coalesce("payments_in", F.lit(0)).alias("payments_in"),
        F.coalesce("amount_out", zero_money).alias("amount_out"),
        F.coalesce("amount_in", zero_money).alias("amount_in"))
