"""Faceted reports over payment orders and the film catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelwise.functions.times import utc_date, utc_hour
from reelwise.operators import facets, rollups
from reelwise.operators.batch import filter_project as _filter_project
from reelwise.operators.catalog import distinct_movies
from reelwise.session import run_dir
from reelwise.sources.documents import load_documents
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table

FEE = "total_fee"


def _fee_metrics(*names: str) -> dict:
    """Bucket metrics over the fee: its sum (64-bit) and its mean."""
    all_metrics = {"sum_fee": (lambda c: F.sum(c).cast("long"), F.col(FEE)),
                   "avg_fee": (F.avg, F.col(FEE))}
    return {n: all_metrics[n] for n in names}


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "pay_orders")


def metric_values(spark: SparkSession, base: str) -> DataFrame:
    """Sum, min, max, mean and count of the order fee per sales zone."""
    return facets.metric_values(_orders(spark, base), FEE, ["zone_id"]).select(
        "zone_id", "value_count", "sum_fee", "min_fee", "max_fee", "avg_fee")


METRIC_VALUES_SQL = """
SELECT zone_id, count(total_fee) AS value_count, sum(total_fee)::BIGINT AS sum_fee, min(total_fee) AS min_fee,
       max(total_fee) AS max_fee, avg(total_fee) AS avg_fee FROM pay_orders GROUP BY zone_id
"""


def distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct client addresses per zone."""
    return facets.cardinality(_orders(spark, base), "client_ip", ["zone_id"], name="distinct_ips")


DISTINCT_COUNT_SQL = "SELECT zone_id, count(DISTINCT client_ip) AS distinct_ips FROM pay_orders GROUP BY zone_id"


def approx_distinct_count(spark: SparkSession, base: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per zone (1% relative error)."""
    return facets.cardinality(_orders(spark, base), "client_ip", ["zone_id"], approx=True, name="distinct_ips_est")


def stats_summary(spark: SparkSession, base: str) -> DataFrame:
    """Fee count, min, max, mean and sum per zone plus the overall row, in one pass."""
    return facets.stats(_orders(spark, base), FEE, "zone_id", with_total=True)


STATS_SUMMARY_SQL = """
SELECT zone_id, count(total_fee) AS count, min(total_fee) AS min, max(total_fee) AS max, avg(total_fee) AS avg,
       sum(total_fee)::BIGINT AS sum FROM pay_orders GROUP BY ROLLUP (zone_id)
"""


def extended_stats(spark: SparkSession, base: str) -> DataFrame:
    """Fee statistics with sum of squares, population variance, deviation and 2-sigma bounds."""
    return facets.extended_stats(_orders(spark, base), FEE, ["zone_id"], sigma=2.0)


EXTENDED_STATS_SQL = """
SELECT zone_id, count(total_fee) AS count, min(total_fee) AS min, max(total_fee) AS max, avg(total_fee) AS avg,
       sum(total_fee)::BIGINT AS sum, sum(total_fee::DOUBLE * total_fee::DOUBLE) AS sum_of_squares,
       var_pop(total_fee::DOUBLE) AS variance, stddev_pop(total_fee::DOUBLE) AS std_deviation,
       avg(total_fee) + 2 * stddev_pop(total_fee::DOUBLE) AS upper, avg(total_fee) - 2 * stddev_pop(total_fee::DOUBLE) AS lower
FROM pay_orders GROUP BY zone_id
"""

PERCENTS = [1.0, 5.0, 25.0, 50.0, 75.0, 95.0, 99.0]


def percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact interpolated fee percentiles per zone."""
    return facets.percentiles(_orders(spark, base), FEE, ["zone_id"], PERCENTS)


PERCENTILES_SQL = f"""
SELECT zone_id, unnest([{', '.join(str(p) for p in PERCENTS)}]::DOUBLE[]) AS percent,
       unnest(quantile_cont(total_fee, [{', '.join(str(p / 100) for p in PERCENTS)}])) AS value
FROM pay_orders WHERE total_fee IS NOT NULL GROUP BY zone_id
"""


def approx_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate fee percentiles per zone, rank error well under 1%."""
    return facets.approx_percentiles(_orders(spark, base), FEE, ["zone_id"], PERCENTS)


RANK_VALUES = [1000, 5000, 20000]


def percentile_ranks(spark: SparkSession, base: str) -> DataFrame:
    """Share of each zone's fees at or below 1000, 5000 and 20000."""
    return facets.percentile_ranks(_orders(spark, base), FEE, ["zone_id"], RANK_VALUES)


PERCENTILE_RANKS_SQL = f"""
SELECT zone_id, v.value::BIGINT AS value,
       CASE WHEN count(total_fee) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE total_fee <= v.value) / count(total_fee) END AS rank
FROM pay_orders, (SELECT unnest([{', '.join(str(v) for v in RANK_VALUES)}]) AS value) v GROUP BY zone_id, v.value
"""


def top_terms(spark: SparkSession, base: str) -> DataFrame:
    """Ten busiest zones with order counts and the count of orders left out."""
    return facets.terms(_orders(spark, base), "zone_id", "zone_id", 10)


TOP_TERMS_SQL = """
WITH c AS (SELECT zone_id, count(*) AS doc_count FROM pay_orders GROUP BY zone_id),
     r AS (SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, zone_id) AS INTEGER) AS rank, * FROM c)
SELECT rank, zone_id, doc_count, coalesce((SELECT sum(doc_count) FROM r WHERE rank > 10), 0)::BIGINT AS sum_other_doc_count
FROM r WHERE rank <= 10
"""


def terms_ordered(spark: SparkSession, base: str) -> DataFrame:
    """Zone buckets ordered by mean fee (nulls last), then zone; the first ten."""
    return facets.terms_ordered(_orders(spark, base), "zone_id", F.avg(FEE), "avg_fee", 10)


TERMS_ORDERED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY avg_fee DESC NULLS LAST, zone_id) AS INTEGER) AS rank, zone_id, doc_count, avg_fee
FROM (SELECT zone_id, count(*) AS doc_count, avg(total_fee) AS avg_fee FROM pay_orders GROUP BY zone_id) QUALIFY rank <= 10
"""

DATE_RANGES = [(None, "2020-01-01"), ("2020-01-01", "2023-01-01"), ("2022-01-01", "2025-01-01"), ("2025-01-01", None)]


def date_range_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Order counts and fee sums in creation-date ranges that may overlap or be open."""
    orders = _orders(spark, base)
    day = utc_date("created_at", orders.schema["created_at"].dataType)
    keyed = orders.withColumn("_day", day)
    ranges = [(None if lo is None else F.to_date(F.lit(lo)), None if hi is None else F.to_date(F.lit(hi)))
              for lo, hi in DATE_RANGES]
    buckets = []
    for (lo_text, hi_text), (lo, hi) in zip(DATE_RANGES, ranges):
        pred = F.col("_day").isNotNull()
        if lo is not None:
            pred = pred & (F.col("_day") >= lo)
        if hi is not None:
            pred = pred & (F.col("_day") < hi)
        buckets.append((f"{lo_text or '*'}-{hi_text or '*'}", pred))
    return facets.conditional_buckets(keyed, buckets, "key", _fee_metrics("sum_fee"))


DATE_RANGE_BUCKETS_SQL = """
SELECT * FROM (VALUES ('*-2020-01-01', (SELECT count(*) FROM pay_orders WHERE created_at < DATE '2020-01-01'),
                       (SELECT sum(total_fee)::BIGINT FROM pay_orders WHERE created_at < DATE '2020-01-01')),
  ('2020-01-01-2023-01-01', (SELECT count(*) FROM pay_orders WHERE created_at >= DATE '2020-01-01' AND created_at < DATE '2023-01-01'),
   (SELECT sum(total_fee)::BIGINT FROM pay_orders WHERE created_at >= DATE '2020-01-01' AND created_at < DATE '2023-01-01')),
  ('2022-01-01-2025-01-01', (SELECT count(*) FROM pay_orders WHERE created_at >= DATE '2022-01-01' AND created_at < DATE '2025-01-01'),
   (SELECT sum(total_fee)::BIGINT FROM pay_orders WHERE created_at >= DATE '2022-01-01' AND created_at < DATE '2025-01-01')),
  ('2025-01-01-*', (SELECT count(*) FROM pay_orders WHERE created_at >= DATE '2025-01-01'),
   (SELECT sum(total_fee)::BIGINT FROM pay_orders WHERE created_at >= DATE '2025-01-01'))) t(key, doc_count, sum_fee)
"""


def global_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Count and mean fee of zone-01 beside the same over all orders."""
    return facets.global_bucket(_orders(spark, base), F.col("zone_id") == "zone-01", FEE)


GLOBAL_BUCKET_SQL = """
SELECT count(*) FILTER (WHERE zone_id = 'zone-01') AS query_count, avg(total_fee) FILTER (WHERE zone_id = 'zone-01') AS query_avg_fee,
       count(*) AS all_count, avg(total_fee) AS all_avg_fee FROM pay_orders
"""


def histogram_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Fee histogram of width 5000 with empty buckets as zero."""
    return facets.histogram(_orders(spark, base), FEE, 5000)


HISTOGRAM_BUCKETS_SQL = """
WITH k AS (SELECT (floor(total_fee / 5000) * 5000)::BIGINT AS key FROM pay_orders WHERE total_fee IS NOT NULL),
     c AS (SELECT key, count(*) AS doc_count FROM k GROUP BY key),
     s AS (SELECT unnest(range(min(key), max(key) + 1, 5000)) AS key FROM c HAVING count(*) > 0)
SELECT s.key::BIGINT AS key, coalesce(c.doc_count, 0) AS doc_count FROM s LEFT JOIN c USING (key)
"""


def date_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Orders and fee sums per UTC calendar month of creation, empty months filled."""
    orders = _orders(spark, base)
    day = utc_date("created_at", orders.schema["created_at"].dataType)
    return facets.date_histogram(orders, day, [F.sum(FEE).cast("long").alias("sum_fee")])


DATE_HISTOGRAM_SQL = """
WITH c AS (SELECT date_trunc('month', created_at)::DATE AS month, count(*) AS doc_count, sum(total_fee)::BIGINT AS sum_fee
           FROM pay_orders GROUP BY 1),
     s AS (SELECT unnest(range(min(month)::TIMESTAMP, max(month)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month FROM c)
SELECT s.month, coalesce(c.doc_count, 0) AS doc_count, c.sum_fee FROM s LEFT JOIN c USING (month)
"""

IP_BLOCKS = ["10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "10.0.0.0-10.128.0.0"]


def ipv4_range_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Orders per client address block or range."""
    return facets.ipv4_range_buckets(_orders(spark, base), "client_ip", IP_BLOCKS)


IPV4_RANGE_BUCKETS_SQL = """
WITH a AS (SELECT regexp_extract(client_ip, '^([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})\\.([0-9]{1,3})$', ['a','b','c','d']) AS o
           FROM pay_orders WHERE regexp_full_match(client_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')),
     n AS (SELECT o.a::BIGINT * 16777216 + o.b::BIGINT * 65536 + o.c::BIGINT * 256 + o.d::BIGINT AS ip FROM a
           WHERE o.a::INT <= 255 AND o.b::INT <= 255 AND o.c::INT <= 255 AND o.d::INT <= 255)
SELECT '10.0.0.0/8' AS key, count(*) FILTER (WHERE ip >= 167772160 AND ip < 184549376) AS doc_count FROM n
UNION ALL SELECT '172.16.0.0/12', count(*) FILTER (WHERE ip >= 2886729728 AND ip < 2887778304) FROM n
UNION ALL SELECT '192.168.0.0/16', count(*) FILTER (WHERE ip >= 3232235520 AND ip < 3232301056) FROM n
UNION ALL SELECT '10.0.0.0-10.128.0.0', count(*) FILTER (WHERE ip >= 167772160 AND ip < 176160768) FROM n
"""


def load_order_documents_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Order documents read from JSON lines with a fixed schema; other lines are set aside."""
    docs, rejected = load_documents(spark, folder)
    write_table(rejected, f"{run_dir(spark, 'load_order_documents')}/rejected")
    return docs


LOAD_ORDER_DOCUMENTS_SQL = """
SELECT order_no, zone_id, expires_in, total_fee, paid_at, debug_mode, gender, labels FROM pay_orders
"""


def filter_project(spark: SparkSession, base: str) -> DataFrame:
    """Orders over 100 yuan, not in debug mode, with a 7-character zone id."""
    orders = _orders(spark, base)
    keep = (F.col(FEE) > 10000) & (F.col("debug_mode") == F.lit(False)) & (F.length("zone_id") == 7)
    return _filter_project(orders, keep, ["order_no", "zone_id", (F.col(FEE) / 100).cast("double").alias("fee_yuan")])


FILTER_PROJECT_SQL = """
SELECT order_no, zone_id, total_fee / 100.0 AS fee_yuan FROM pay_orders
WHERE total_fee > 10000 AND debug_mode = false AND length(zone_id) = 7
"""


def match_quantifiers(spark: SparkSession, base: str) -> DataFrame:
    """Per zone: all orders paid, any in debug mode, none free."""
    return facets.match_quantifiers(_orders(spark, base), ["zone_id"], {
        "all_paid": ("all", F.col("paid_at").isNotNull()),
        "any_debug": ("any", F.col("debug_mode") == F.lit(True)),
        "none_free": ("none", F.col(FEE) == 0)})


MATCH_QUANTIFIERS_SQL = """
SELECT zone_id, bool_and(paid_at IS NOT NULL) AS all_paid, coalesce(bool_or(coalesce(debug_mode, false)), false) AS any_debug,
       NOT coalesce(bool_or(coalesce(total_fee = 0, false)), false) AS none_free FROM pay_orders GROUP BY zone_id
"""


def extreme_rows(spark: SparkSession, base: str) -> DataFrame:
    """Per zone the whole order with the lowest fee and the one with the highest."""
    return facets.extreme_rows(_orders(spark, base), FEE, ["zone_id"], "order_no",
                               ["order_no", FEE, "created_at", "gender"])


EXTREME_ROWS_SQL = """
SELECT zone_id, 'min' AS which, order_no, total_fee, created_at, gender FROM pay_orders WHERE total_fee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY total_fee, order_no) = 1
UNION ALL
SELECT zone_id, 'max', order_no, total_fee, created_at, gender FROM pay_orders WHERE total_fee IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY total_fee DESC, order_no) = 1
"""


def collect_values(spark: SparkSession, base: str) -> DataFrame:
    """Per zone its distinct labels as a sorted array and its genders as '[a,b]' text."""
    return facets.collect_values(_orders(spark, base), ["zone_id"], "labels", "gender")


COLLECT_VALUES_SQL = """
WITH l AS (SELECT zone_id, list(DISTINCT x ORDER BY x) FILTER (WHERE x IS NOT NULL) AS labels
           FROM (SELECT zone_id, unnest(CASE WHEN labels IS NULL OR len(labels) = 0 THEN [NULL] ELSE labels END) AS x FROM pay_orders)
           GROUP BY zone_id),
     g AS (SELECT zone_id, '[' || coalesce(string_agg(DISTINCT gender, ',' ORDER BY gender), '') || ']' AS genders
           FROM pay_orders GROUP BY zone_id)
SELECT zone_id, coalesce(l.labels, []) AS labels, g.genders FROM g LEFT JOIN l USING (zone_id)
"""


def _film_actors(spark: SparkSession, base: str) -> DataFrame:
    films = distinct_movies(read_table(spark, base, "movies"))
    return (films.select("mid", F.explode(F.split(F.coalesce("actors", F.lit("")), r"\|", -1)).alias("actor"))
            .where(F.col("actor") != "").distinct())


_FILM_ACTORS_SQL = """
SELECT DISTINCT mid, a AS actor FROM (SELECT mid, unnest(string_split(coalesce(actors, ''), '|')) AS a
FROM (SELECT DISTINCT mid, actors FROM movies)) WHERE a <> ''
"""


def terms_min_count(spark: SparkSession, base: str) -> DataFrame:
    """Actors with at least five films."""
    counts = _film_actors(spark, base).groupBy("actor").agg(F.count(F.lit(1)).alias("doc_count"))
    return facets.terms_min_count(counts, 5)


TERMS_MIN_COUNT_SQL = f"SELECT actor, count(*) AS doc_count FROM ({_FILM_ACTORS_SQL}) GROUP BY actor HAVING count(*) >= 5"


def terms_by_expr(spark: SparkSession, base: str) -> DataFrame:
    """Orders per UTC hour of creation."""
    orders = _orders(spark, base)
    hour = utc_hour("created_at", orders.schema["created_at"].dataType)
    return facets.terms_by_expr(orders, hour.cast("int"), "hour", [F.sum(FEE).cast("long").alias("sum_fee")])


TERMS_BY_EXPR_SQL = """
SELECT hour(created_at)::INTEGER AS hour, count(*) AS doc_count, sum(total_fee)::BIGINT AS sum_fee FROM pay_orders GROUP BY 1
"""


def terms_filtered(spark: SparkSession, base: str) -> DataFrame:
    """Label buckets of labels containing 'o', except 'promo'."""
    return facets.terms_filtered(_orders(spark, base), "labels", "label", include=".*o.*", exclude=["promo"])


TERMS_FILTERED_SQL = """
SELECT label, count(*) AS doc_count FROM (SELECT DISTINCT order_no, unnest(labels) AS label FROM pay_orders)
WHERE label IS NOT NULL AND regexp_full_match(label, '.*o.*') AND label <> 'promo' GROUP BY label
"""


def terms_multi_field(spark: SparkSession, base: str) -> DataFrame:
    """Orders per (zone, gender) among orders with a gender."""
    return facets.terms_multi_field(_orders(spark, base), ["zone_id", "gender"])


TERMS_MULTI_FIELD_SQL = """
SELECT zone_id, gender, count(*) AS doc_count FROM pay_orders WHERE gender IS NOT NULL GROUP BY ALL
"""


def terms_with_missing(spark: SparkSession, base: str) -> DataFrame:
    """Orders per gender, with missing genders in an 'N/A' bucket."""
    return facets.terms_with_missing(_orders(spark, base), "gender", "N/A")


TERMS_WITH_MISSING_SQL = "SELECT coalesce(gender, 'N/A') AS gender, count(*) AS doc_count FROM pay_orders GROUP BY 1"


def co_actor_terms(spark: SparkSession, base: str) -> DataFrame:
    """The ten actors in most films and, for each, the five actors most often beside them."""
    out = facets.nested_terms(_film_actors(spark, base), "mid", "actor", 10, 5)
    return out.select(F.col("outer_rank").cast("int"), F.col("_outer").alias("actor"),
                      F.col("member_items").alias("actor_films"), F.col("inner_rank").cast("int"),
                      F.col("_co").alias("co_actor"), F.col("co_items").alias("co_films"))


CO_ACTOR_TERMS_SQL = f"""
WITH fa AS ({_FILM_ACTORS_SQL}),
     o AS (SELECT actor, count(*) AS actor_films FROM fa GROUP BY actor
           QUALIFY row_number() OVER (ORDER BY count(*) DESC, actor) <= 10),
     r AS (SELECT CAST(row_number() OVER (ORDER BY actor_films DESC, actor) AS INTEGER) AS outer_rank, * FROM o),
     c AS (SELECT r.outer_rank, r.actor, r.actor_films, b.actor AS co_actor, count(*) AS co_films
           FROM r JOIN fa a ON a.actor = r.actor JOIN fa b ON b.mid = a.mid GROUP BY ALL)
SELECT outer_rank, actor, actor_films,
       CAST(row_number() OVER (PARTITION BY outer_rank ORDER BY co_films DESC, co_actor) AS INTEGER) AS inner_rank,
       co_actor, co_films FROM c QUALIFY inner_rank <= 5
"""


def analyzed_terms(spark: SparkSession, base: str) -> DataFrame:
    """Ten most common synopsis words, each film counted once per word."""
    films = distinct_movies(read_table(spark, base, "movies"))
    return facets.terms_analyzed(films, "mid", "descri", 10)


ANALYZED_TERMS_SQL = """
WITH w AS (SELECT DISTINCT mid, lower(t) AS token FROM (
             SELECT mid, unnest(regexp_extract_all(coalesce(descri, ''), '[\\p{L}\\p{Nd}]+')) AS t
             FROM (SELECT DISTINCT mid, descri FROM movies))),
     c AS (SELECT token, count(*) AS doc_count FROM w GROUP BY token),
     r AS (SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, token) AS INTEGER) AS rank, * FROM c)
SELECT rank, token, doc_count, coalesce((SELECT sum(doc_count) FROM r WHERE rank > 10), 0)::BIGINT AS sum_other_doc_count
FROM r WHERE rank <= 10
"""


def filter_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Fee metrics for paid, debug and big (>= 10000) orders in one pass."""
    return facets.filter_buckets(_orders(spark, base), [
        ("paid", F.col("paid_at").isNotNull()), ("debug", F.col("debug_mode") == F.lit(True)),
        ("big", F.col(FEE) >= 10000)], _fee_metrics("sum_fee", "avg_fee"))


FILTER_BUCKETS_SQL = """
SELECT 'paid' AS bucket, count(*) FILTER (WHERE paid_at IS NOT NULL) AS doc_count,
       sum(total_fee) FILTER (WHERE paid_at IS NOT NULL)::BIGINT AS sum_fee, avg(total_fee) FILTER (WHERE paid_at IS NOT NULL) AS avg_fee FROM pay_orders
UNION ALL SELECT 'debug', count(*) FILTER (WHERE debug_mode), sum(total_fee) FILTER (WHERE debug_mode)::BIGINT,
       avg(total_fee) FILTER (WHERE debug_mode) FROM pay_orders
UNION ALL SELECT 'big', count(*) FILTER (WHERE total_fee >= 10000), sum(total_fee) FILTER (WHERE total_fee >= 10000)::BIGINT,
       avg(total_fee) FILTER (WHERE total_fee >= 10000) FROM pay_orders
"""

FEE_RANGES = [(None, 1000), (1000, 5000), (2500, 10000), (10000, None)]


def range_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Order counts and mean fee per fee range; ranges may overlap or be open."""
    out = facets.range_buckets(_orders(spark, base), FEE, FEE_RANGES, _fee_metrics("avg_fee"),
                               with_bounds=("from_fee", "to_fee"))
    return out.select("key", "from_fee", "to_fee", "doc_count", "avg_fee")


RANGE_BUCKETS_SQL = """
SELECT '*-1000' AS key, NULL::BIGINT AS from_fee, 1000::BIGINT AS to_fee, count(*) FILTER (WHERE total_fee < 1000) AS doc_count,
       avg(total_fee) FILTER (WHERE total_fee < 1000) AS avg_fee FROM pay_orders
UNION ALL SELECT '1000-5000', 1000, 5000, count(*) FILTER (WHERE total_fee >= 1000 AND total_fee < 5000),
       avg(total_fee) FILTER (WHERE total_fee >= 1000 AND total_fee < 5000) FROM pay_orders
UNION ALL SELECT '2500-10000', 2500, 10000, count(*) FILTER (WHERE total_fee >= 2500 AND total_fee < 10000),
       avg(total_fee) FILTER (WHERE total_fee >= 2500 AND total_fee < 10000) FROM pay_orders
UNION ALL SELECT '10000-*', 10000, NULL, count(*) FILTER (WHERE total_fee >= 10000),
       avg(total_fee) FILTER (WHERE total_fee >= 10000) FROM pay_orders
"""


def missing_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Orders lacking client_ip, gender, labels or fee, with their mean fee."""
    return facets.missing_bucket(_orders(spark, base), ["client_ip", "gender", "labels", FEE],
                                 _fee_metrics("avg_fee"))


MISSING_BUCKET_SQL = """
SELECT 'client_ip' AS field, count(*) FILTER (WHERE client_ip IS NULL) AS doc_count, avg(total_fee) FILTER (WHERE client_ip IS NULL) AS avg_fee FROM pay_orders
UNION ALL SELECT 'gender', count(*) FILTER (WHERE gender IS NULL), avg(total_fee) FILTER (WHERE gender IS NULL) FROM pay_orders
UNION ALL SELECT 'labels', count(*) FILTER (WHERE labels IS NULL OR len(labels) = 0),
       avg(total_fee) FILTER (WHERE labels IS NULL OR len(labels) = 0) FROM pay_orders
UNION ALL SELECT 'total_fee', count(*) FILTER (WHERE total_fee IS NULL), NULL::DOUBLE FROM pay_orders
"""


def zone_trend_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten zones with the highest mean fee, month by month: orders, fee statistics, exact median
    and distinct client addresses, empty months included."""
    orders = _orders(spark, base)
    top = facets.top_buckets(orders, "zone_id", {"fee": facets.stats_metric(FEE)},
                             [F.desc_nulls_last("fee.avg"), F.asc("zone_id")], 10)
    top = F.broadcast(top.select("rank", "zone_id", F.col("fee.avg").alias("zone_avg_fee")))
    months = facets.date_histogram(
        orders.join(top, "zone_id", "left_semi"), utc_date("created_at", orders.schema["created_at"].dataType),
        [facets.stats_metric(FEE).alias("fee"), F.median(FEE).alias("median_fee"), F.count_distinct("client_ip").alias("ips")],
        by=("zone_id",))
    return months.join(top, "zone_id").select(
        "rank", "zone_id", "zone_avg_fee", "month", "doc_count", F.col("fee.min").alias("min_fee"), F.col("fee.max").alias("max_fee"),
        F.col("fee.avg").alias("avg_fee"), F.col("fee.sum").alias("sum_fee"), "median_fee",
        F.coalesce("ips", F.lit(0)).cast("long").alias("distinct_ips"))


ZONE_TREND_REPORT_SQL = """
WITH z AS (SELECT zone_id, avg(total_fee) AS zone_avg_fee FROM pay_orders GROUP BY zone_id),
     t AS (SELECT CAST(row_number() OVER (ORDER BY zone_avg_fee DESC NULLS LAST, zone_id) AS INTEGER) AS rank, * FROM z QUALIFY rank <= 10),
     c AS (SELECT zone_id, date_trunc('month', created_at)::DATE AS month, count(*) AS doc_count, min(total_fee) AS min_fee,
                  max(total_fee) AS max_fee, avg(total_fee) AS avg_fee, sum(total_fee)::BIGINT AS sum_fee,
                  median(total_fee)::DOUBLE AS median_fee, count(DISTINCT client_ip) AS distinct_ips
           FROM pay_orders SEMI JOIN t USING (zone_id) GROUP BY ALL),
     s AS (SELECT zone_id, unnest(generate_series(min(month)::TIMESTAMP, max(month)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month
           FROM c GROUP BY zone_id)
SELECT t.rank, zone_id, t.zone_avg_fee, month, coalesce(c.doc_count, 0) AS doc_count, c.min_fee, c.max_fee, c.avg_fee, c.sum_fee,
       c.median_fee, coalesce(c.distinct_ips, 0) AS distinct_ips
FROM s JOIN t USING (zone_id) LEFT JOIN c USING (zone_id, month)
"""


def rolling_zone_report(spark: SparkSession, base: str, stored: str | None = None, spans: tuple[int, ...] = (1, 3, 12)) -> DataFrame:
    """Orders, distinct clients and fee quantiles of each zone over the last 1, 3 and 12 months.

    Answered from the monthly summaries at ``stored`` (by default a new folder).  Orders are read from the last
    stored month on, as that may have been incomplete.
    """
    orders = _orders(spark, base)
    location = stored or f"{run_dir(spark, 'rolling_zone_report')}/months"
    month = F.trunc(utc_date("created_at", orders.schema["created_at"].dataType), "month")
    rollups.update_summaries(spark, location, orders, ["zone_id"], month, "client_ip", FEE, since=rollups.last_month(spark, location))
    found = rollups.rolling(spark.read.parquet(location), ["zone_id"], list(spans), {"median_fee": 0.5, "p95_fee": 0.95})
    return found.select("zone_id", "month", "span", F.col("n").alias("orders"), F.col("distinct_est").alias("distinct_ips_est"), "median_fee", "p95_fee")
