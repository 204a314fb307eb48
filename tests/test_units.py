"""Small hand-built cases for edge behaviour. All rows here are made up for the
tests."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import MinMaxScaler, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import combine_timestamp, format_timestamp, parse_date, parse_time
from ledgerlens.functions.text import clean_text
from ledgerlens.operators import behaviour, columns, distribution, features, sampling
from ledgerlens.operators.cohorts import with_band
from ledgerlens.plans.evaluation import acceptance
from ledgerlens.schema import PAYMENTS_TABLE_SCHEMA
from ledgerlens.sources import files


def payments_rows(spark, rows):
    """Rows given as dicts of some payment columns; the rest are null."""
    names = [f.name for f in PAYMENTS_TABLE_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, PAYMENTS_TABLE_SCHEMA)


def test_bands_are_strict(spark):
    df = payments_rows(spark, [{"txn_id": i, "Amount": Decimal(a) if a else None}
                               for i, a in enumerate(["9999.99", "10000.00", "10000.01", None])])
    got = {(r["txn_id"], r["band"]) for r in with_band(df).collect()}
    assert got == {(0, "all"), (0, "low"), (1, "all"), (2, "all"), (2, "high"), (3, "all")}


def test_months_merge_years_and_pairs_are_directed(spark):
    df = payments_rows(spark, [
        {"txn_id": 1, "Date": "2022-01-05", "Sender_account": 1, "Receiver_account": 2},
        {"txn_id": 2, "Date": " 2023-01-07\t", "Sender_account": 2, "Receiver_account": 1},
    ])
    months = behaviour.monthly_activity(df).filter("band = 'all'").collect()
    assert [(r["month"], r["row_count"]) for r in months] == [(1, 2)]
    pairs = behaviour.pair_interactions(df).collect()
    assert len(pairs) == 2


def test_calendar_parsing_never_raises(spark):
    df = spark.createDataFrame([("2023-02-30", "10:00:00"), ("2023-02-28", "25:00:00"),
                                (None, "10:00:00"), ("2023-02-28", "12:30"), ("2022/11/05", "01:02:03"),
                                (" 2023-02-28 ", "\t23:59:59\n")], "Date string, Time string")
    rows = df.select(parse_date("Date").alias("d"), parse_time("Time").alias("t"),
                     combine_timestamp().alias("ts"), format_timestamp().alias("s")).collect()
    assert [r["ts"] for r in rows[:5]] == [None] * 5
    assert rows[5]["ts"] == dt.datetime(2023, 2, 28, 23, 59, 59)
    assert rows[5]["s"] == "2023-02-28 23:59:59"


def test_clean_text_strips_unicode_space(spark):
    df = spark.createDataFrame([(" Card\n",), ("\t",), ("Cash Deposit ",)], "s string")
    assert [r[0] for r in df.select(clean_text("s")).collect()] == ["Card", None, "Cash Deposit"]


def test_flatten_struct(spark):
    df = spark.createDataFrame([((1, [2]),)], "a struct<b:int, c:array<int>>")
    row = columns.flatten_struct(df).first()
    assert row.asDict() == {"a_b": 1, "a_c": [2]}


def test_header_only_csv_keeps_store(spark):
    work = tempfile.mkdtemp(prefix="ledgerlens-unit-")
    full = os.path.join(work, "full.csv")
    empty = os.path.join(work, "empty.csv")
    header = "Time,Date,Sender_account,Receiver_account,Amount,Payment_currency,Received_currency," \
             "Sender_bank_location,Receiver_bank_location,Payment_type,Is_laundering,Laundering_type\n"
    with open(full, "w") as f:
        f.write(header + "10:00:00,2023-01-01,1,2,5.50,A,A,X,Y,Card,0,Normal_Card\n")
    with open(empty, "w") as f:
        f.write(header)
    root = os.path.join(work, "store")
    first = files.csv_to_store(spark, full, root)
    assert files.csv_to_store(spark, empty, root) == first
    assert spark.read.parquet(first).count() == 1


def test_acceptance_gate():
    assert acceptance(None, 0.5) == (True, None)
    assert acceptance(0.5, 0.7)[0] is True
    assert acceptance(0.5, 0.69)[0] is False


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "a double, b double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in distribution.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "b")] is None and got[("a", "a")] == 1.0


def test_frequency_codes_and_indexer(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "Payment_type string")
    codes = {r["value"]: r["index"] for r in features.frequency_codes(fit, ["Payment_type"]).collect()}
    assert codes == {"c": 0, "a": 1, "b": 2}
    model = StringIndexer(inputCol="Payment_type", outputCol="i", handleInvalid="keep",
                          stringOrderType="frequencyDesc").fit(fit)
    apply = spark.createDataFrame([("a",), ("z",), (None,)], "Payment_type string")
    assert [r["i"] for r in model.transform(apply).collect()] == [1.0, 3.0, 3.0]
    alpha = features.alphabetical_codes(fit, ["Payment_type"])
    applied = features.apply_codes(apply, alpha, ["Payment_type"]).collect()
    assert [r["Payment_type_code"] for r in applied] == [0, -1, -1]


def test_scalers_on_constant_slot(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    v = VectorAssembler(inputCols=["a", "b"], outputCol="v").transform(df)
    std = StandardScaler(inputCol="v", outputCol="s", withMean=True, withStd=True).fit(v).transform(v)
    mm = MinMaxScaler(inputCol="v", outputCol="s").fit(v).transform(v)
    assert [r[0] for r in std.select(vector_to_array("s")).collect()] == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    assert [r[0] for r in mm.select(vector_to_array("s")).collect()] == [[0.0, 0.5], [0.5, 0.5], [1.0, 0.5]]


def test_working_columns_keep_user_columns(spark):
    df = spark.createDataFrame([(1, 2.0), (3, 4.0)], "num_items int, features_sold double")
    model = Pipeline(stages=[VectorAssembler(inputCols=df.columns, outputCol="v"), MinMaxScaler(inputCol="v", outputCol="s")]).fit(df)
    scored = model.transform(df)
    assert scored.columns == ["num_items", "features_sold", "v", "s"]
    assert columns.drop_working_columns(scored, model).columns == df.columns
    assert columns.drop_working_columns(scored, model, keep=("s",)).columns == [*df.columns, "s"]


def test_minute_is_utc_whatever_the_session_zone(spark):
    from ledgerlens.functions.calendar import utc_minute
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(0,)], "x int").select(
            utc_minute(F.lit("2022-10-07 08:06:59").cast("timestamp_ntz").cast("string")
                       .cast("timestamp")).alias("m"))
        local = df.first()["m"]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ts = spark.createDataFrame([(0,)], "x int").select(
            F.to_utc_timestamp(F.lit("2022-10-07 08:06:59"), "America/New_York").alias("t"))
        assert ts.select(utc_minute("t")).first()[0] == "20221007_1206"
        assert local == "20221007_1206"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_listings_start_with_the_largest_measure(spark):
    df = payments_rows(spark, [{"Amount": Decimal(a), "Time": t, "Date": d, "Sender_bank_location": p, "Laundering_type": p}
                               for a, t, d, p in [("5", "10:00:00", "2023-01-02", "UK"), ("20000", "11:00:00", "2023-02-02", "UK"),
                                                  ("30000", "11:00:00", "2023-02-03", "UAE"), ("7", "12:00:00", "2023-03-03", "UK")]])
    for report, measure in ((behaviour.hourly_activity, "row_count"), (behaviour.monthly_activity, "row_count"),
                            (behaviour.location_totals, "total_amount"), (behaviour.typology_prevalence, "row_count")):
        listed = [r[measure] for r in report(df).collect()]
        assert len(set(listed)) > 1 and listed == sorted(listed, reverse=True)


def test_histogram_of_huge_amounts(spark):
    top = Decimal("9999999999999999.99")
    df = payments_rows(spark, [{"Amount": x} for x in (Decimal(0), Decimal(1), top)])
    bins = {r["bin"]: r["row_count"] for r in distribution.amount_histogram(df).filter("band = 'all' and row_count > 0").collect()}
    assert bins == {1: 2, 30: 1}


def test_sample_takes_its_share_of_single_and_repeated_rows(spark):
    df = spark.range(1000).selectExpr("id", "if(id = 0, null, id) as v").union(spark.range(3001).selectExpr("7L", "7L"))
    kept = sampling.sample_fraction(df, 0.5, 43)
    assert abs(kept.count() - 2000) <= 5
    assert kept.filter("id = 7").count() in (1501, 1500)
    assert kept.filter("id <> 7").distinct().count() == kept.filter("id <> 7").count()
    assert sampling.sample_fraction(df.limit(0), 0.5, 43).count() == 0
