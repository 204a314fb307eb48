"""Whole training runs, the choice between two models, and restored versions."""

import os

import pytest

from ledgerlens.operators import models
from ledgerlens.sources.tables import payments

NO_RELEASES = "version_dir string, model_name string, published_at timestamp, complete boolean"


def test_walk_forward(spark, small_dir):
    """Counts follow from the months; a first month without laundering gives no scores."""
    rows = payments(spark, small_dir).where("not (Is_laundering = 1 and trim(Date) < '2022-11')")
    got = models.walk_forward(rows.where("trim(Date) < '2023-02'")).orderBy("year", "month").collect()
    assert [(r.year, r.month) for r in got] == [(2022, 11), (2022, 12), (2023, 1)]
    assert all(b.train_rows == a.train_rows + a.test_rows for a, b in zip(got, got[1:]))
    assert (got[0].alerts, got[0].precision, got[0].recall, got[0].auc) == (None,) * 4
    for r in got[1:]:
        assert 0 <= r.alerts <= r.test_rows and 0 <= r.auc <= 1
        assert (r.precision or 0) * r.alerts == pytest.approx((r.recall or 0) * r.laundering_rows)
