"""Feature codes and scaling against SQL; sampling jobs against their laws."""

import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import DATE_SHAPE
from ledgerlens.operators import features as feat
from ledgerlens.operators import models
from ledgerlens.operators.sampling import COPIES, repeat_rows
from ledgerlens.schema import CATEGORICAL_COLUMNS


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _payments(spark):
    """Made-up payments: texts with white space around them, missing texts, dates that are none."""
    rows = spark.range(60).selectExpr(
        "id as txn_id", "if(id % 7 = 0, '2023-02-30', concat(' 2023-0', 1 + id % 3, '-1', id % 10, '\\t')) as Date", "'10:20:3' || id % 10 as Time",
        "id * 1000003 as Sender_account", "id % 5 as Receiver_account", "cast(id * 1.25 as decimal(18,2)) as Amount",
        "int(id % 10 = 1) as Is_laundering", "'Cash' as Laundering_type")
    texts = {c: F.expr(f"element_at(array('a', ' b', 'b\u00a0', '', null, 'c'), 1 + int((id + {i}) % {i + 2}))") for i, c in enumerate(CATEGORICAL_COLUMNS)}
    return rows.withColumn("id", F.col("txn_id")).withColumns(texts).drop("id")


@pytest.mark.parametrize("scaler,typology", [("standard", False), ("minmax", True)])
def test_stages_fitted_on_counted_rows_are_those_of_repeated_rows(spark, scaler, typology):
    parse, *others = feat.feature_pipeline(scaler, typology).getStages()
    drawn = parse.transform(_payments(spark).filter(feat.usable())).withColumn(COPIES, (F.col("txn_id") % 4).cast("int"))
    fitted, expected = feat.fit_stages(drawn, scaler, typology), Pipeline(stages=others).fit(repeat_rows(drawn))
    vectors = lambda model: np.array([r[0].toArray() for r in model.transform(drawn.orderBy("txn_id")).select("features").collect()])
    np.testing.assert_allclose(vectors(fitted), vectors(expected), rtol=1e-9, atol=1e-9)


def test_dates_are_parsed_once(spark, monkeypatch, capsys):
    df, parsed = _payments(spark), []
    monkeypatch.setattr(models, "materialize", lambda rows: parsed.append(rows) or rows)
    monkeypatch.setattr(models, "spread", lambda rows, total: rows)
    models.training_set(df)
    spark.conf.set("spark.sql.debug.maxToStringFields", 1000)
    parsed[0].explain()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert capsys.readouterr().out.count(DATE_SHAPE) == 1
    assert models.parsed_inputs(df, 60, []).count() == df.filter(feat.usable()).count() == 51
