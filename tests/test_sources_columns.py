"""CSV and Parquet round trips and column steps. Rows are made up for the tests."""

import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import columns
from ledgerlens.schema import PAYMENT_COLUMNS, PAYMENTS_TABLE_SCHEMA
from ledgerlens.sources import files
from ledgerlens.sources.jdbc import prepare_for_load


def _payments(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "payments.parquet"))


def test_csv_round_trip_keeps_values(spark, small_dir):
    src = _payments(spark, small_dir).select(*PAYMENT_COLUMNS)
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-csv-"), "out")
    files.write_csv(src, path)
    back = files.read_csv(spark, path, multiline=True)
    key = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in PAYMENT_COLUMNS]
    a = sorted(tuple(r) for r in src.select(*key).collect())
    b = sorted(tuple(r) for r in back.select(*key).collect())
    # Empty strings and nulls both travel as empty fields in CSV.
    assert [tuple("<null>" if v == "" else v for v in r) for r in a] == \
           [tuple("<null>" if v == "" else v for v in r) for r in b]
    strings = files.read_csv_strings(spark, path)
    assert all(t == "string" for _, t in strings.dtypes)
    inferred = files.read_csv(spark, path, schema=None, infer=True, multiline=True)
    assert dict(inferred.dtypes)["Sender_account"] in ("bigint", "int")


def test_parquet_sink_modes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-pq-"), "t")
    files.write_parquet(spark.range(3), path)
    files.write_parquet(spark.range(2), path, mode="append")
    assert spark.read.parquet(path).count() == 5


def test_column_steps(spark):
    df = spark.createDataFrame([(1, "2.5", "x", 7), (2, "bad", "y", None)], "a int, b string, c string, d int")
    assert columns.select_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert columns.drop_columns(df, ["b", "absent"]).columns == ["a", "c", "d"]
    assert columns.select_numeric(df).columns == ["a", "d"]
    doubled = columns.cast_to_double(df, ["b"], ["b_num"]).collect()
    assert [r["b_num"] for r in doubled] == [2.5, None]
    typed = columns.coerce_types(df, {"b": "double", "a": "string"})
    assert dict(typed.dtypes) == {"a": "string", "b": "double", "c": "string", "d": "int"}


def test_prepare_for_load_strips_and_types(spark):
    names = [f.name for f in PAYMENTS_TABLE_SCHEMA.fields]
    row = {n: None for n in names}
    row.update({"Payment_type": " Card\t", "Amount": Decimal("12345678.91"), "Sender_account": 4100000001})
    df = spark.createDataFrame([tuple(row[n] for n in names)], PAYMENTS_TABLE_SCHEMA)
    out = prepare_for_load(df).first()
    assert out["Payment_type"] == "Card" and out["Amount"] == Decimal("12345678.91")
