"""Following laundered money from account to account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import parse_date, parse_time, time_parts
from ledgerlens.session import materialize

DAY = 86_400


def moment(second: Column) -> Column:
    """Date and time, without time zone, of a second counted from 1970."""
    day, rest = F.date_from_unix_date(F.floor(second / DAY).cast("int")), F.pmod(second, F.lit(DAY))
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.day(day), F.floor(rest / 3600), F.floor(rest % 3600 / 60), rest % 60)


def reached_departures(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Departures (account, second) up to 24 hours after an arrival at the same account.

    Both sides are split by day, and an arrival also counts for the day after. As seconds are
    distinct, the sorted group of one account and day stays small however busy the account.
    """
    day = F.floor(F.col("second") / DAY)
    came = arrivals.select("account", "second", F.explode(F.array(day, day + 1)).alias("day"), F.col("second").alias("arrived"))
    left = departures.select("account", "second", day.alias("day"), F.lit(None).cast("long").alias("arrived"))
    left = left.join(came.select("account", "day").distinct(), ["account", "day"], "left_semi").select(left.columns)
    before = Window.partitionBy("account", "day").orderBy("second").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = came.select(left.columns).union(left).withColumn("latest", F.max("arrived").over(before))
    return latest.where((F.col("arrived").isNull()) & (F.col("second") - F.col("latest") <= DAY)).select("account", "second")


def trace_laundered_money(payments: DataFrame) -> DataFrame:
    """Accounts that laundered money reached, directly or through payments without a label.

    A payment with ``Is_laundering`` 1 carries laundered money. Any other carries it on if it
    leaves an account in the second in which such money came in, or up to 24 hours later. All
    payments that leave an account in one second fare alike, so each round follows pairs of an
    account and a second that no earlier round has reached, one payment further than the last;
    there are as many rounds as the longest of the shortest ways.

    ``payments`` must hold each payment once. Returns account, step (fewest payments between
    the labelled one and that which reached the account), first_reached, payment_count and
    total_amount, over all carrying payments that reached it.
    """
    time = time_parts(parse_time("Time"))
    second = F.unix_date(parse_date("Date")).cast("long") * DAY + time["hour"] * 3600 + time["minute"] * 60 + time["second"]
    used = payments.where("Sender_account <> Receiver_account and Amount > 0").withColumns(
        {"second": second, "labelled": F.coalesce(F.col("Is_laundering") == 1, F.lit(False))})
    moves = materialize(used.where("second is not null").groupBy(F.col("Sender_account").alias("account"), F.col("Receiver_account").alias("receiver"), "second", "labelled")
                        .agg(F.count("*").alias("payments"), F.sum("Amount").alias("amount")))
    first, others = moves.where("labelled"), moves.where("not labelled")
    departures = materialize(others.select("account", "second").distinct())
    arrivals, reached = first, []
    while True:
        found = reached_departures(departures, arrivals.select(F.col("receiver").alias("account"), "second").distinct())
        for earlier in reached:
            found = found.join(earlier, ["account", "second"], "left_anti")
        found = materialize(found.withColumn("step", F.lit(len(reached) + 1)))
        if found.isEmpty():
            break
        reached.append(found)
        arrivals = others.join(found, ["account", "second"])
    carrying = first.withColumn("step", F.lit(0)).select("receiver", "second", "step", "payments", "amount")
    if reached:
        carrying = carrying.union(others.join(reduce(DataFrame.union, reached), ["account", "second"]).select(carrying.columns))
    return carrying.groupBy(F.col("receiver").alias("account")).agg(
        F.min("step").alias("step"), moment(F.min("second")).alias("first_reached"),
        F.sum("payments").alias("payment_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount"))
