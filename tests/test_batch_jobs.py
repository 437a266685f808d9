"""Batch jobs against their SQL statements, on sf0.01 and the odd tables."""

import pytest

from reelwise.operators import baskets
from reelwise.operators.baskets import basket_rules
from reelwise.plans import batch_jobs as B
from tests.conftest import assert_same_rows, duck

CASES = [
    ("word_count", B.word_count, B.WORD_COUNT_SQL),
    ("flow_totals", B.flow_totals, B.FLOW_TOTALS_SQL),
    ("flow_ranking", B.flow_ranking, B.FLOW_RANKING_SQL),
    ("flow_totals_by_prefix", B.flow_totals_by_prefix, B.FLOW_TOTALS_BY_PREFIX_SQL),
    ("threshold_partition", B.threshold_partition, B.THRESHOLD_PARTITION_SQL),
    ("route_reviews", B.route_reviews, B.ROUTE_REVIEWS_SQL),
    ("dearest_line_per_order", B.dearest_line_per_order, B.DEAREST_LINE_PER_ORDER_SQL),
    ("map_side_join", B.map_side_join, B.MAP_SIDE_JOIN_SQL),
    ("invert_adjacency", B.invert_adjacency, B.INVERT_ADJACENCY_SQL),
    ("common_friends", B.common_friends, B.COMMON_FRIENDS_SQL),
    ("sort_distinct_pairs", B.sort_distinct_pairs, B.SORT_DISTINCT_PAIRS_SQL),
    ("group_by_bands", B.group_by_bands, B.GROUP_BY_BANDS_SQL),
    ("basket_rules", B.basket_rules, B.BASKET_RULES_SQL),
    ("page_rows", B.page_rows, B.PAGE_ROWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    from reelwise.operators.joins import salted_join
    # one key holds most of the left rows
    left = spark.createDataFrame([(1, i) for i in range(3000)] + [(k, k) for k in range(2, 50)], "k int, a int")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (7, "z"), (99, "w")], "k int, b string")
    for how in ("inner", "left"):
        got = sorted(map(tuple, salted_join(left, right, ["k"], how).select("k", "a", "b").collect()),
                     key=lambda r: (r[0], r[1], str(r[2])))
        exp = sorted(map(tuple, left.join(right, "k", how).select("k", "a", "b").collect()),
                     key=lambda r: (r[0], r[1], str(r[2])))
        assert got == exp


def test_rules_of_small_baskets_and_of_none(spark):
    lines = [(o, p) for o in "abc" for p in ("p1", "p2", "p2")] + [("d", "p2")]
    table = spark.createDataFrame(lines, "order_id string, pid string")
    got = {(*r["antecedent"], r["consequent"], *r[2:]) for r in basket_rules(table, 3).collect()}
    assert got == {("p1", "p2", 3, 1.0, 1.0), ("p2", "p1", 3, 0.75, 1.0)}
    assert basket_rules(table, 4).collect() == basket_rules(table.where("order_id = 'd'"), 3).collect() == []
    assert basket_rules(table.limit(0), 3).collect() == []


def test_baskets_are_spread_over_trees_of_bounded_size(spark, monkeypatch):
    lines = spark.createDataFrame([(f"o{i}", f"p{(i + j) % 7}") for i in range(60) for j in range(3)], "order_id string, pid string")
    want = sorted(map(str, basket_rules(lines, 3).collect()))
    trees, fit = [], baskets.FPGrowth.fit
    monkeypatch.setattr(baskets, "BASKETS", 5)
    monkeypatch.setattr(baskets.FPGrowth, "fit", lambda self, rows: trees.append((self.getNumPartitions(), rows.rdd.getNumPartitions())) or fit(self, rows))
    assert sorted(map(str, basket_rules(lines, 3).collect())) == want != []
    assert trees == [(12, 12)]
