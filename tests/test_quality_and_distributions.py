"""Quality, profile and distribution jobs agree with their reference SQL."""

import os

import pytest

from ledgerlens.plans import distributions, quality
from tests.oracle import assert_matches, duck


def test_density_within_tolerance(spark, sf_dir):
    got = distributions.amount_density(spark, sf_dir)
    assert_matches(got, duck(sf_dir), distributions.AMOUNT_DENSITY_SQL, rel=1e-3, abs_tol=1e-15)
