"""Cohorts: the cleaned payment view, amount bands and row predicates.

The analytics repeat every report for three cohorts of one table: 'all' rows,
the 'low' band (Amount < 10,000, the structuring band) and the 'high' band
(Amount > 10,000). Exactly 10,000.00 and null amounts are in neither band.
Rather than scanning once per band, ``with_band`` tags each row with its bands
(every row is in 'all' and in at most one other), so one aggregation computes all
three cohorts; partial aggregation runs before the shuffle, so the shuffle only
carries per-band partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import parse_date, parse_time, time_parts
from ledgerlens.functions.text import clean_text
from ledgerlens.schema import (
    CASH_DEPOSIT,
    CROSS_BORDER,
    REPORTING_THRESHOLD,
    TEXT_COLUMNS,
)

BANDS = ("all", "low", "high")


def payment_view(df: DataFrame) -> DataFrame:
    """Typed, stripped view of raw payments: text columns stripped of Unicode white
    space with empty turned into null, plus parsed calendar columns (txn_date,
    year, month, day, txn_time, hour, minute, second). Catalyst prunes whatever a
    report does not use, so the view costs nothing for unused columns."""
    text = {c: clean_text(c) for c in TEXT_COLUMNS if c not in ("Date", "Time")}
    d = parse_date("Date")
    t = parse_time("Time")
    out = df.withColumns(text).withColumns({"txn_date": d, "txn_time": t})
    tp = time_parts(F.col("txn_time"))
    return out.withColumns({
        "year": F.year("txn_date"),
        "month": F.month("txn_date"),
        "day": F.dayofmonth("txn_date"),
        **tp,
    })


def low_band(amount: str | Column = "Amount", threshold=REPORTING_THRESHOLD) -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return a < F.lit(threshold)


def high_band(amount: str | Column = "Amount", threshold=REPORTING_THRESHOLD) -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return a > F.lit(threshold)


def with_band(df: DataFrame, amount: str = "Amount", threshold=REPORTING_THRESHOLD,
              include_all_nulls: bool = True) -> DataFrame:
    """One output row per (row, band the row belongs to), band in 'all', 'low',
    'high'. With ``include_all_nulls`` false, rows with a null amount are left out
    of 'all' as well."""
    a = F.col(amount)
    all_tag = F.lit("all") if include_all_nulls else F.when(a.isNotNull(), F.lit("all"))
    tags = F.array(all_tag,
                   F.when(low_band(a, threshold), F.lit("low")),
                   F.when(high_band(a, threshold), F.lit("high")))
    return df.withColumn("band", F.explode(F.array_compact(tags)))


def is_cash_deposit(payment_type: str = "Payment_type") -> Column:
    """Cash deposits: stripped Payment_type is exactly 'Cash Deposit'."""
    return F.coalesce(clean_text(payment_type) == F.lit(CASH_DEPOSIT), F.lit(False))


def is_cross_border(payment_type: str = "Payment_type") -> Column:
    """Cross-border by payment type; the two locations are not compared."""
    return F.coalesce(clean_text(payment_type) == F.lit(CROSS_BORDER), F.lit(False))


def label_cohort(df: DataFrame, label: int, label_col: str = "Is_laundering") -> DataFrame:
    return df.filter(F.col(label_col) == F.lit(label))


def below_threshold(df: DataFrame, amount: str = "Amount", threshold=REPORTING_THRESHOLD) -> DataFrame:
    return df.filter(low_band(amount, threshold))


def above_threshold(df: DataFrame, amount: str = "Amount", threshold=REPORTING_THRESHOLD) -> DataFrame:
    return df.filter(high_band(amount, threshold))


def cash_deposits_in_year(df: DataFrame, year: int | None = None) -> DataFrame:
    """Cash deposits with a valid Date, optionally of one calendar year."""
    v = payment_view(df).filter(is_cash_deposit() & F.col("year").isNotNull())
    if year is not None:
        v = v.filter(F.col("year") == year)
    return v
