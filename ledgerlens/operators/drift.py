"""How far new payments have moved away from earlier ones, input by input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import parse_time, time_parts
from ledgerlens.functions.text import clean_text
from ledgerlens.operators.ranking import ranked_values, running_totals

CATEGORIES = ["Payment_currency", "Received_currency", "Sender_bank_location", "Receiver_bank_location", "Payment_type"]


def categories() -> Column:
    """Feature and value of every category of a payment, the hour of day among them."""
    pair = lambda name, value: F.struct(F.lit(name).alias("feature"), value.alias("value"))
    hour = time_parts(parse_time("Time"))["hour"].cast("string")
    return F.inline(F.array(*(pair(c, clean_text(c)) for c in CATEGORIES), pair("hour", hour)))


def category_drift(new: DataFrame, known: DataFrame) -> DataFrame:
    """Total variation distance of each period's categories from the known ones.

    Half the sum of all differences of shares equals half of: the differences over the
    values that the period has, plus the known share of all others. So only values that
    the period has are joined.
    """
    a = new.select("period", categories()).where("value is not null").groupBy("period", "feature", "value").agg(F.count("*").alias("n"))
    b = known.select(categories()).where("value is not null").groupBy("feature", "value").agg(F.count("*").alias("known"))
    totals = a.groupBy("period", "feature").agg(F.sum("n").alias("value_count"))
    known_totals = b.groupBy("feature").agg(F.sum("known").alias("known_count"))
    rows = a.join(b, ["feature", "value"], "left").join(totals, ["period", "feature"]).join(known_totals, "feature", "left")
    share, known_share = F.col("n") / F.col("value_count"), F.coalesce("known", F.lit(0)) / F.col("known_count")
    return rows.groupBy("period", "feature").agg(
        F.max("value_count").alias("value_count"),
        ((F.sum(F.abs(share - known_share)) + 1 - F.sum(known_share)) / 2).alias("distance"),
        (F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)) / F.max("value_count")).alias("unseen_share"))


def amount_drift(new: DataFrame, known: DataFrame, amount: str = "Amount") -> DataFrame:
    """Largest difference between the shares of payments at or below an amount, over all
    amounts (Kolmogorov-Smirnov).

    Between two amounts of a period its own share stands still while the known one only
    rises, so the largest difference lies at one of the period's amounts or right before it.
    """
    ranked = ranked_values(new.select("period", amount), amount, ["period"])
    # The period's amounts join the known ones with a count of 0, to find their rank there.
    counts = (known.where(F.col(amount).isNotNull()).groupBy(amount).agg(F.count("*").alias("known"))
              .unionByName(new.where(F.col(amount).isNotNull()).select(amount, F.lit(0).cast("long").alias("known")).distinct())
              .groupBy(amount).agg(F.sum("known").alias("known")))
    rows = ranked.join(running_totals(counts, amount, ["known"]), amount)
    apart = lambda count, known_count: F.abs(count / F.col("n") - known_count / F.nullif(F.col("total_known"), F.lit(0)))
    at, before = apart(F.col("cum_count"), F.col("cum_known")), apart(F.col("cum_before"), F.col("cum_known") - F.col("known"))
    return rows.groupBy("period").agg(F.max("n").alias("value_count"), F.max(F.greatest(at, before)).alias("distance")).select(
        "period", F.lit(amount).alias("feature"), "value_count", "distance", F.lit(None).cast("double").alias("unseen_share"))


def drift(new: DataFrame, known: DataFrame) -> DataFrame:
    """Distance of each period's payments from the known ones, by feature.

    ``new`` has a column period besides those of payments. Values that are missing or invalid
    are left out on both sides. Returns period, feature, value_count, distance (0 to 1, null
    if no known payment has a value) and unseen_share (share of values that no known payment
    has; null for amounts).
    """
    return category_drift(new, known).unionByName(amount_drift(new, known))
