"""Checks of arrived files before their rows are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import parse_date, parse_time
from ledgerlens.schema import PAYMENT_FIELDS
from ledgerlens.sources.landed import ARRIVAL, field_text, matches_transaction_file, split_csv_line, with_headers


def intake_report(lines: DataFrame) -> DataFrame:
    """One row per arrival: whether its name is accepted, which payment columns its header
    lacks, how many data lines it has, how many of them have a wrong number of fields, how many
    values in the others can't be used, and when the same lines first arrived.

    Without a line 1 all columns are missing and every data line is rejected. Arrivals are
    compared by the sum of 120-bit digests of their lines, so no file is put together in one task.
    """
    usable = {"Date": parse_date, "Time": parse_time}
    bad = F.lit(0)
    for f in PAYMENT_FIELDS:
        text = field_text(f.name, "fields")
        if f.name in usable or not isinstance(f.dataType, T.StringType):
            value = usable[f.name](text) if f.name in usable else text.try_cast(f.dataType)
            bad = bad + (text.isNotNull() & value.isNull()).cast("int")
    digest = F.md5(F.concat_ws(":", "line_no", "line"))
    halves = [F.sum(F.conv(F.substring(digest, at, 15), 16, 10).cast("decimal(20,0)")).alias(f"sum{at}") for at in (1, 16)]
    data = (F.col("line_no") > 1) & (F.col("body") != "")
    whole = F.coalesce(F.size("fields") == F.size("header"), F.lit(False)) & F.col("header").isNotNull()
    files = (with_headers(lines).withColumn("fields", split_csv_line(F.col("body"))).groupBy(*ARRIVAL).agg(
        F.first("header").alias("header"), F.count_if(data).alias("data_lines"), F.count_if(data & ~whole).alias("rejected_lines"),
        F.coalesce(F.sum(F.when(data & whole, bad)), F.lit(0)).cast("long").alias("bad_values"), F.count("*").alias("lines"), *halves))
    content = ["lines", "sum1", "sum16"]
    files = files.join(files.groupBy(content).agg(F.min("arrived_at").alias("first_arrival")), content)
    columns = F.array(*[F.lit(name) for name in sorted(f.name for f in PAYMENT_FIELDS)])
    return files.select(*ARRIVAL, matches_transaction_file("file_name").alias("name_ok"),
                        F.array_except(columns, F.coalesce("header", F.array().cast("array<string>"))).alias("missing_columns"),
                        "data_lines", "rejected_lines", "bad_values",
                        F.when(F.col("first_arrival") < F.col("arrived_at"), F.col("first_arrival")).alias("repeat_of"))
