"""Daily totals of every account, kept current from the payments topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import parse_date
from ledgerlens.functions.jsonio import decode_payment, json_object, message_text
from ledgerlens.functions.text import clean_text
from ledgerlens.sources import store
from ledgerlens.streaming.feeds import folder_sink, read_landed, run

KEY = ["Sender_account", "day", "currency"]
TOTALS = "Sender_account long, day date, currency string, payment_count long, total_amount decimal(28,2)"


def sender_totals(messages: DataFrame, root: str, checkpoint: str, every: str | None = None) -> None:
    """Add up what each account sends, by day of payment and currency, while messages arrive.

    Messages with equal values are one payment, however far apart they come, so the query
    remembers a digest of each payment for good; use Spark's RocksDB state store for long
    topics. Each micro-batch writes the totals that it changed to ``<root>/current``. Offsets of
    messages that do not decode go to ``<root>/quarantine``.
    """
    decoded = messages.withColumn("payment", json_object(message_text("value")))
    rejected = decoded.where("payment is null").select("partition", "offset")
    run(rejected, folder_sink(f"{root}/quarantine"), f"{checkpoint}/quarantine", every)

    fields = decoded.where("payment is not null").select(F.unhex(F.sha2("value", 256)).alias("digest"), *decode_payment(F.col("payment")))
    sent = fields.select("digest", "Sender_account", "Amount", parse_date("Date").alias("day"), F.lower(clean_text("Payment_currency")).alias("currency"))
    totals = (sent.dropna().dropDuplicates(["digest"]).groupBy(KEY)
              .agg(F.count("*").alias("payment_count"), F.sum("Amount").alias("total_amount")))

    def write(changed: DataFrame, batch_id: int) -> None:
        store.write_batch_once(changed.sparkSession, f"{root}/current", batch_id,
                               lambda out: changed.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{out}/totals"))

    run(totals, write, f"{checkpoint}/totals", every, "update")


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals as the last micro-batch left them."""
    changes = read_landed(spark, f"{root}/current/totals", f"{TOTALS}, batch long")
    last = F.max_by(F.struct("payment_count", "total_amount"), "batch").alias("last")
    return changes.groupBy(KEY).agg(last).select(*KEY, "last.*")
