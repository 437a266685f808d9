"""Rolling reports from monthly sketches against exact values, and summaries that grow month by month."""

import math

import pytest
from pandas.api.types import is_list_like
from pyspark.sql import functions as F

from reelwise.operators import rollups
from reelwise.plans import facet_reports
from tests.conftest import duck

EXACT = """
WITH o AS (SELECT zone_id, CAST(date_trunc('month', created_at) AS DATE) AS month, client_ip, total_fee FROM pay_orders),
     m AS (SELECT DISTINCT zone_id, month FROM o), s AS (SELECT unnest([1, 3, 12]) AS span)
SELECT m.zone_id, m.month, s.span, count(*) AS orders, count(DISTINCT client_ip) AS ips, list(total_fee ORDER BY total_fee) FILTER (WHERE total_fee IS NOT NULL) AS fees
FROM m CROSS JOIN s JOIN o ON o.zone_id = m.zone_id AND o.month <= m.month AND o.month > m.month - to_months(s.span) GROUP BY ALL
"""


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_within_the_stated_error(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r.zone_id, r.month, r.span): r for r in facet_reports.rolling_zone_report(spark, base).collect()}
    exact = duck(base, EXACT)
    assert len(got) == len(exact)
    for e in exact.itertuples():
        r = got[e.zone_id, e.month.date(), e.span]
        assert r.orders == e.orders and abs(r.distinct_ips_est - e.ips) <= max(0.05 * e.ips, 1)
        fees = list(e.fees) if is_list_like(e.fees) else []
        for p, value in ((0.5, r.median_fee), (0.95, r.p95_fee)):
            if not fees:
                assert value is None
            else:
                last = len(fees) - 1
                assert fees[max(0, math.floor((p - 0.01) * last))] <= value <= fees[min(last, math.ceil((p + 0.01) * last))]


def test_new_months_are_added_without_older_rows(spark, tmp_path):
    rows = [("a", f"2024-0{m}-01", f"ip{i % (5 * m)}", i) for m in range(1, 7) for i in range(40 * m)] + [("b", "2024-03-01", None, None)]
    orders = spark.createDataFrame(rows, "zone string, day string, ip string, fee long").withColumn("day", F.to_date("day"))
    once, twice = str(tmp_path / "once"), str(tmp_path / "twice")
    add = lambda location, some: rollups.update_summaries(spark, location, some, ["zone"], F.col("day"), "ip", "fee", rollups.last_month(spark, location))
    add(once, orders)
    add(twice, orders.where("day < '2024-04-01' OR day = '2024-04-01' AND fee < 9"))
    add(twice, orders.where("day >= '2024-04-01'"))  # earlier rows are gone
    report = lambda location: sorted(map(tuple, rollups.rolling(spark.read.parquet(location), ["zone"], [1, 2, 5], {"median": 0.5}).collect()))
    found = report(once)
    assert found == report(twice) and len(found) == 3 * 7
    assert next(r for r in found if r[0] == "a" and r[2] == 5 and str(r[1]) == "2024-06-01")[3:5] == (40 * 20, 30)
    assert {r[3:] for r in found if r[0] == "b"} == {(1, 0, None)}
