"""Faceted reports against their SQL statements, on sf0.01 and the odd tables."""

import pytest

from reelwise.plans import facet_reports as R
from tests.conftest import assert_same_rows, duck

CASES = [(n, getattr(R, n), getattr(R, n.upper() + "_SQL")) for n in [
    "metric_values", "distinct_count", "stats_summary", "extended_stats", "percentiles", "percentile_ranks",
    "top_terms", "terms_ordered", "date_range_buckets", "global_bucket", "histogram_buckets", "date_histogram",
    "ipv4_range_buckets", "filter_project", "match_quantifiers", "extreme_rows", "collect_values",
    "terms_min_count", "terms_by_expr", "terms_filtered", "terms_multi_field", "terms_with_missing",
    "co_actor_terms", "analyzed_terms", "filter_buckets", "range_buckets", "missing_bucket", "zone_trend_report"]]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))
