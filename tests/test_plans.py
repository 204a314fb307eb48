"""Physical plans of the report jobs: no Python evaluation, pruned scans."""

import contextlib
import io
import re

import pytest

from ledgerlens.plans import quality, reports

JOBS = [reports.sender_monthly_volume, reports.location_totals, reports.corridor_totals,
        reports.hourly_activity, reports.monthly_activity_by_label, reports.pair_month_pivot,
        reports.top_pair_months, reports.cash_deposit_mix, reports.typology_prevalence,
        reports.account_fan_in_out, quality.value_counts, quality.calendar_parse_failures]


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_is_jvm_only_and_pruned(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not re.search(r"EvalPython|MapInPandas|FlatMapGroupsInPandas", plan)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas, plan
    for s in schemas:
        assert s.count(":") < 13, s
