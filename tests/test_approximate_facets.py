"""Approximate facets stay within their stated error against exact brute force."""

import math

import pytest

from reelwise.plans import facet_reports as R
from tests.conftest import duck, to_pandas


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_tolerance(spark, request, which):
    base = request.getfixturevalue(which)
    exact = duck(base, R.DISTINCT_COUNT_SQL).set_index("zone_id")["distinct_ips"].to_dict()
    got = to_pandas(R.approx_distinct_count(spark, base)).set_index("zone_id")["distinct_ips_est"].to_dict()
    assert set(got) == set(exact)
    for zone, n in exact.items():
        if n < 20:
            assert abs(got[zone] - n) <= 1
        else:
            assert abs(got[zone] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_percentiles_within_rank_error(spark, request, which):
    base = request.getfixturevalue(which)
    fees = duck(base, "SELECT zone_id, total_fee FROM pay_orders WHERE total_fee IS NOT NULL")
    by_zone = {z: sorted(g["total_fee"].tolist()) for z, g in fees.groupby("zone_id")}
    got = to_pandas(R.approx_percentiles(spark, base))
    assert len(got) == 7 * len(by_zone)
    for row in got.itertuples():
        xs = by_zone[row.zone_id]
        n = len(xs)
        a = max(0, math.floor((row.percent / 100 - 0.01) * (n - 1)))
        b = min(n - 1, math.ceil((row.percent / 100 + 0.01) * (n - 1)))
        assert xs[a] <= row.value <= xs[b]
