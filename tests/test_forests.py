"""Forests of several sizes from one training."""

import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerlens import session
from ledgerlens.operators import models
from ledgerlens.sources.tables import payments


def test_cross_validation_trains_once_for_each_fold_and_bins(spark, small_dir, monkeypatch):
    made, forest = [], models.forest
    monkeypatch.setattr(models, "forest", lambda *setting: made.append(setting[:3]) or forest(*setting))
    grid = [{"num_trees": t, "max_depth": d, "max_bins": b} for t, d, b in itertools.product([2, 3], [2, 4], [16, 32])]
    got = models.cross_validate(payments(spark, small_dir), grid).collect()
    assert sorted(made) == [(3, 4, 16)] * 3 + [(3, 4, 32)] * 3
    assert sorted(r[:3] for r in got) == sorted(tuple(p.values()) for p in grid)
    assert all(0.5 < r.mean_auc <= 1 for r in got) and sum(r.best for r in got) == 1
    assert max(got, key=lambda r: r.mean_auc).mean_auc == pytest.approx(next(r.mean_auc for r in got if r.best))


def test_package_ships_once_for_jobs_side_by_side(spark, monkeypatch):
    shipped = []
    monkeypatch.setattr(spark.sparkContext, "_ledgerlens_shipped", False, raising=False)
    monkeypatch.setattr(spark.sparkContext, "addPyFile", shipped.append)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(session.ship_package, [spark] * 8))
    assert len(shipped) == 1
