"""Behaviour reports agree with their reference SQL on the test tables."""

import os

import pytest

from ledgerlens.plans import reports
from tests.oracle import assert_matches, duck

CASES = [
    (reports.sender_monthly_volume, reports.SENDER_MONTHLY_VOLUME_SQL),
    (reports.location_totals, reports.LOCATION_TOTALS_SQL),
    (reports.corridor_totals, reports.CORRIDOR_TOTALS_SQL),
    (reports.currency_totals, reports.CURRENCY_TOTALS_SQL),
    (reports.cash_by_sender_month, reports.CASH_BY_SENDER_MONTH_SQL),
    (reports.cash_by_location_month, reports.CASH_BY_LOCATION_MONTH_SQL),
    (reports.cash_deposit_mix, reports.CASH_DEPOSIT_MIX_SQL),
    (reports.typology_prevalence, reports.TYPOLOGY_PREVALENCE_SQL),
    (reports.cash_deposits_in_year, reports.CASH_DEPOSITS_IN_YEAR_SQL),
    (reports.cross_border_transfers, reports.CROSS_BORDER_TRANSFERS_SQL),
    (reports.hourly_activity, reports.HOURLY_ACTIVITY_SQL),
    (reports.hourly_activity_by_label, reports.HOURLY_ACTIVITY_BY_LABEL_SQL),
    (reports.hourly_laundering_ratio, reports.HOURLY_LAUNDERING_RATIO_SQL),
    (reports.monthly_activity, reports.MONTHLY_ACTIVITY_SQL),
    (reports.monthly_activity_by_label, reports.MONTHLY_ACTIVITY_BY_LABEL_SQL),
    (reports.pair_interactions, reports.PAIR_INTERACTIONS_SQL),
    (reports.pair_month_pivot, reports.PAIR_MONTH_PIVOT_SQL),
    (reports.top_pair_months, reports.TOP_PAIR_MONTHS_SQL),
    (reports.sender_hourly_counts, reports.SENDER_HOURLY_COUNTS_SQL),
    (reports.sender_monthly_counts, reports.SENDER_MONTHLY_COUNTS_SQL),
    (reports.structuring_suspects, reports.STRUCTURING_SUSPECTS_SQL),
    (reports.account_fan_in_out, reports.ACCOUNT_FAN_IN_OUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert_matches(job(spark, tables), duck(tables), sql)
