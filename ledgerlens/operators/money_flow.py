"""Where money goes after it arrives: pass-through accounts and laundering networks."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import parse_date, parse_time, time_parts
from ledgerlens.operators.graph import components
from ledgerlens.session import materialize, ship_package

DAY = 86_400
MONEY = "decimal(28,2)"


def pass_on(events: list[tuple[int, int, int]], spent: int = 0) -> tuple[int, int, int]:
    """Match one day's payments out to money received up to 24 hours before, oldest first.

    ``events`` are (second of the day, received, sent) in order of time, at most one per
    second; those of the day before have negative seconds and count as received only. The
    first ``spent`` of the money is gone. Returns how much was passed on, that amount times
    its delay in seconds, and how much of it arrived on the day itself.
    """
    waiting, passed_on, delay, same_day = deque(), 0, 0, 0
    for second, received, sent in events:
        gone = min(spent, received)
        spent -= gone
        if received > gone:
            waiting.append((second, received - gone))
        while sent and waiting:
            arrived, amount = waiting.popleft()
            if arrived < second - DAY:
                continue
            used = min(amount, sent)
            sent -= used
            passed_on += used
            delay += used * (second - arrived)
            same_day += used if arrived >= 0 else 0
            if amount > used:
                waiting.appendleft((arrived, amount - used))
    return passed_on, delay, same_day


def day_events(batch: pa.RecordBatch) -> Iterator[list[tuple[int, int, int]]]:
    lists = batch["events"]
    fields = [lists.flatten().field(k).to_pylist() for k in range(3)]
    at = 0
    for size in lists.value_lengths().to_pylist():
        yield list(zip(*(f[at:at + size] for f in fields)))
        at += size


def account_days(payments: DataFrame) -> DataFrame:
    """One row per account and day: account, day (since 1970), received (cents, by day) and
    events as ``pass_on`` takes them, null on days without a payment out.

    Payments in one second are added up first, so that no list has more than two days'
    seconds, however busy the account.
    """
    day, time = parse_date("Date"), time_parts(parse_time("Time"))
    used = payments.where("Sender_account <> Receiver_account and Amount > 0").select(
        "Sender_account", "Receiver_account", (F.col("Amount") * 100).cast("long").alias("cents"),
        F.unix_date(day).alias("day"), (time["hour"] * 3600 + time["minute"] * 60 + time["second"]).alias("second"))
    sides = F.inline(F.array(F.struct(F.col("Receiver_account").alias("account"), F.col("cents").alias("received"), F.lit(0).cast("long").alias("sent")),
                             F.struct(F.col("Sender_account").alias("account"), F.lit(0).cast("long").alias("received"), F.col("cents").alias("sent"))))
    seconds = (used.where("day is not null and second is not null").select("day", "second", sides)
               .groupBy("account", "day", "second").agg(F.sum("received").alias("received"), F.sum("sent").alias("sent")))
    own = F.struct("day", "second", "received", "sent", F.col("received").alias("own"))
    next_day = F.struct((F.col("day") + 1).alias("day"), (F.col("second") - DAY).alias("second"), "received",
                        F.lit(0).cast("long").alias("sent"), F.lit(0).cast("long").alias("own"))
    rows = seconds.select("account", F.inline(F.array_compact(F.array(own, F.when(F.col("received") > 0, next_day)))))
    events = F.sort_array(F.collect_list(F.struct("second", "received", "sent")))
    return rows.groupBy("account", "day").agg(F.sum("own").alias("received"), F.when(F.max("sent") > 0, events).alias("events"))


def pass_through_accounts(payments: DataFrame) -> DataFrame:
    """Accounts that send on more than half of what they receive within a day.

    Each payment out uses up money received in the same second or in the 24 hours before,
    oldest first. An account's days are replayed apart from each other. What one day leaves
    of its money depends on what the day before had left, but only as a sum with a lower and
    an upper limit; so two replays of each day, with nothing and with everything spent, tell
    what remains on every day of a run of busy days.

    ``payments`` must hold each payment once. Returns account, received_amount,
    passed_on_amount, passed_on_share and mean_delay_seconds.
    """
    ship_package(payments.sparkSession)
    days = materialize(account_days(payments))
    busy = days.where("events is not null").select("account", "day", "events")

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for events in day_events(batch):
                before = sum(received for second, received, _ in events if second < 0)
                low = pass_on(events)[2]
                high = pass_on(events, before)[2] if before else low
                rows.append((low, high, sum(sent for _, _, sent in events) - before))
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch["account"], batch["day"], *columns], names=["account", "day", "low", "high", "more"])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for account, days in zip(batch["account"].to_pylist(), batch["days"].to_pylist()):
                last, spent = None, 0
                for d in days:
                    spent = spent if last == d["day"] - 1 else 0
                    if spent:
                        rows.append((account, d["day"], spent))
                    last, spent = d["day"], min(d["high"], max(d["low"], spent + d["more"]))
            yield pa.RecordBatch.from_pylist([dict(zip(("account", "day", "spent"), r)) for r in rows],
                                             pa.schema([("account", pa.int64()), ("day", pa.int32()), ("spent", pa.int64())]))

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pass_on(events, spent) for events, spent in zip(day_events(batch), batch["spent"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["account"], pa.array([r[0] for r in rows], pa.int64()), pa.array([float(r[1]) for r in rows], pa.float64())],
                                             names=["account", "passed_on", "delay"])

    limited = busy.mapInArrow(limits, "account long, day int, low long, high long, more long")
    runs = limited.groupBy("account").agg(F.sort_array(F.collect_list(F.struct("day", "low", "high", "more"))).alias("days"))
    spent = runs.mapInArrow(follow, "account long, day int, spent long")
    passed = busy.join(spent, ["account", "day"], "left").fillna(0, ["spent"]).mapInArrow(replay, "account long, passed_on long, delay double")

    amount = lambda cents: (F.sum(F.col(cents).cast("decimal(20,0)")) / 100).cast(MONEY)
    passed = passed.groupBy("account").agg(amount("passed_on").alias("passed_on_amount"), (F.sum("delay") / F.sum(F.col("passed_on").cast("double"))).alias("mean_delay_seconds"))
    received = days.groupBy("account").agg(amount("received").alias("received_amount"))
    share = F.col("passed_on_amount").cast("double") / F.col("received_amount").cast("double")
    return (received.join(passed.where("passed_on_amount > 0"), "account").where("2 * passed_on_amount > received_amount")
            .select("account", "received_amount", "passed_on_amount", share.alias("passed_on_share"), "mean_delay_seconds"))


def laundering_networks(payments: DataFrame) -> DataFrame:
    """Accounts joined by laundering payments, directly or through others.

    ``payments`` must hold each payment once. Returns account, network_id (the smallest
    account of the network), network_accounts, network_payments and network_amount.
    """
    used = payments.where("Is_laundering = 1 and Sender_account is not null and Receiver_account is not null")
    links = materialize(used.groupBy(F.least("Sender_account", "Receiver_account").alias("a"), F.greatest("Sender_account", "Receiver_account").alias("b"))
                        .agg(F.count("*").alias("payments"), F.sum("Amount").cast(MONEY).alias("amount")))
    named = components(links.select("a", "b"))
    accounts = links.select(F.explode(F.array("a", "b")).alias("account")).distinct()
    members = accounts.join(named, accounts["account"] == named["node"], "left").select("account", F.coalesce("component", "account").alias("network_id"))
    inside = links.join(members, links["a"] == members["account"]).groupBy("network_id").agg(
        F.sum("payments").alias("network_payments"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("network_amount"))
    sizes = members.groupBy("network_id").agg(F.count("*").alias("network_accounts"))
    return members.join(sizes.join(inside, "network_id"), "network_id").select(
        "account", "network_id", "network_accounts", "network_payments", "network_amount")
