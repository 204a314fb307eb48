"""A distributed radix sort that gives every row its rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

DIGIT_BITS, BLOCK_BITS = 16, 20


def with_positions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``position``: where each row stands, from 0, when sorted by the ``keys``.

    Keys are columns of type long without nulls, the most telling first. Rows are dealt out
    by one digit of 16 bits at a time, the least telling first. A row's next position is the
    number of rows with a smaller digit, plus those with the same digit in earlier blocks,
    plus those before it in its own block; so rows with equal digits keep their order. A
    block holds about a million rows at most, whatever their keys. Digits that are equal in
    all rows need no pass. Rows with equal keys follow each other in any order.
    """
    rows = materialize(rows.withColumn("position", F.monotonically_increasing_id()))
    bits = rows.agg(*(f(k) for k in keys for f in (F.bit_or, F.bit_and))).first()
    passes = [(k, shift) for i, k in reversed(list(enumerate(keys))) for shift in range(0, 64, DIGIT_BITS)
              if ((bits[2 * i] or 0) ^ (bits[2 * i + 1] or 0)) >> shift & (1 << DIGIT_BITS) - 1]
    for key, shift in passes or [(keys[-1], 0)]:
        unsigned = F.col(key).bitwiseXOR(F.lit(-1 << 63))
        digit = F.shiftrightunsigned(unsigned, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
        dealt = rows.withColumn("_digit", digit).withColumn("_block", F.shiftright("position", BLOCK_BITS))
        rows = materialize(_deal(dealt).select(rows.columns))
    return rows


def _deal(dealt: DataFrame) -> DataFrame:
    """One stable counting sort by ``_digit``."""
    counts = dealt.groupBy("_digit", "_block").agg(F.count("*").alias("n"))
    earlier = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("_digit").agg(F.sum("n").alias("n"))  # at most 65,536 rows
    digits = digits.select("_digit", F.coalesce(F.sum("n").over(earlier(Window.orderBy("_digit"))), F.lit(0)).alias("smaller"))
    before = F.coalesce(F.sum("n").over(earlier(Window.partitionBy("_digit").orderBy("_block"))), F.lit(0))
    starts = counts.withColumn("before", before).join(digits, "_digit").select("_digit", "_block", (F.col("smaller") + F.col("before")).alias("start"))
    inside = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("position")) - 1
    return dealt.withColumn("_inside", inside).join(starts, ["_digit", "_block"]).withColumn("position", F.col("start") + F.col("_inside"))
