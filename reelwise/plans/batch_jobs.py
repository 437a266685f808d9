"""Line-oriented batch jobs: token counts, traffic totals and their ranking and routing, review
routing, order-line joins and top lines, friend graphs, sorted pairs, banding and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelwise.operators import baskets, batch, graph
from reelwise.operators.joins import map_side_join as _map_side_join, reduce_side_join as _reduce_side_join
from reelwise.session import run_dir
from reelwise.sources.files import pack_small_files, read_by_source
from reelwise.sources.lines import parse_friend_lines, parse_traffic
from reelwise.sources.sinks import write_delimited, write_parts, write_table
from reelwise.sources.tables import read_table
from reelwise.functions.times import epoch_seconds_utc


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Films per raw actor name: counts of '|'-separated tokens, written as tab-separated text."""
    counts = batch.word_count(read_table(spark, base, "movies"), "actors", sep="|")
    write_delimited(counts, run_dir(spark, "word_count"))
    return counts


WORD_COUNT_SQL = """
WITH t AS (SELECT CASE WHEN actors = '' THEN [''] WHEN rtrim(actors, '|') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(actors, '|'), '|') END AS toks FROM movies)
SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""


def _kept(rows: DataFrame, location: str) -> DataFrame:
    """``rows`` from a typed copy.  Text output can't give them back where a field holds a line feed."""
    write_table(rows, location)
    return rows.sparkSession.read.parquet(location)


def _traffic_totals(spark: SparkSession, base: str, job: str):
    valid, rejected = parse_traffic(read_table(spark, base, "traffic_log"))
    out = run_dir(spark, job)
    write_table(rejected, f"{out}/rejected")
    return batch.flow_totals(valid), out


def flow_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per phone, 64-bit packet and byte totals, also written as text; bad lines set aside."""
    totals, out = _traffic_totals(spark, base, "flow_totals")
    totals = _kept(totals, f"{out}/rows")
    write_delimited(totals, f"{out}/totals")
    return totals


FLOW_TOTALS_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM traffic_log),
     v AS (SELECT f[2] AS phone, TRY_CAST(f[7] AS BIGINT) a, TRY_CAST(f[8] AS BIGINT) b,
                  TRY_CAST(f[9] AS BIGINT) c, TRY_CAST(f[10] AS BIGINT) d FROM f
           WHERE len(f) >= 10 AND regexp_full_match(f[7], '[0-9]+') AND regexp_full_match(f[8], '[0-9]+')
             AND regexp_full_match(f[9], '[0-9]+') AND regexp_full_match(f[10], '[0-9]+'))
SELECT phone, sum(a)::BIGINT AS up_packets, sum(b)::BIGINT AS down_packets, sum(c)::BIGINT AS up_bytes,
       sum(d)::BIGINT AS down_bytes
FROM v WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL GROUP BY phone
"""


def flow_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Phone totals by upstream packets, largest first, every tie kept; written as text."""
    totals, out = _traffic_totals(spark, base, "flow_ranking")
    ranked = batch.flow_ranking(totals)
    write_delimited(ranked, f"{out}/ranking")
    return ranked


FLOW_RANKING_SQL = f"""
WITH t AS ({FLOW_TOTALS_SQL})
SELECT CAST(row_number() OVER (ORDER BY up_packets DESC, phone) AS INTEGER) AS position, * FROM t
"""

PHONE_PREFIXES = ["135", "136", "137"]


def flow_totals_by_prefix(spark: SparkSession, base: str) -> DataFrame:
    """Phone totals written to four folders by prefix 135, 136, 137 and others (part 0..3)."""
    totals, out = _traffic_totals(spark, base, "flow_totals_by_prefix")
    parted = totals.withColumn("part", batch.prefix_part("phone", PHONE_PREFIXES))
    write_parts(parted, "part", f"{out}/parts", fmt="text", all_parts=range(len(PHONE_PREFIXES) + 1))
    return parted.select("part", "phone", "up_packets", "down_packets", "up_bytes", "down_bytes")


FLOW_TOTALS_BY_PREFIX_SQL = f"""
WITH t AS ({FLOW_TOTALS_SQL})
SELECT CAST(CASE WHEN starts_with(phone, '135') THEN 0 WHEN starts_with(phone, '136') THEN 1
            WHEN starts_with(phone, '137') THEN 2 ELSE 3 END AS INTEGER) AS part, * FROM t
"""


def threshold_partition(spark: SparkSession, base: str) -> DataFrame:
    """Distinct review lines into part 1 (field 5 > 15) or part 0, each part stored sorted by
    code point; the rows_in and rows_out counters are stored beside the parts."""
    valid, rejected = batch.threshold_part(read_table(spark, base, "review_lines"))
    out = run_dir(spark, "threshold_partition")
    stored = _kept(valid.distinct(), f"{out}/rows")
    write_parts(stored, "part", f"{out}/parts", fmt="text", sort_by=["line"], all_parts=[0, 1])
    write_table(rejected, f"{out}/rejected")
    batch.record_counters(valid, stored).write.mode("overwrite").json(f"{out}/counters")
    return stored


THRESHOLD_PARTITION_SQL = """
WITH v AS (SELECT line, TRY_CAST(string_split(line, chr(9))[6] AS INTEGER) AS x FROM review_lines
           WHERE regexp_full_match(string_split(line, chr(9))[6], '[+-]?[0-9]+'))
SELECT DISTINCT CAST(CASE WHEN x > 15 THEN 1 ELSE 0 END AS INTEGER) AS part, line FROM v WHERE x IS NOT NULL
"""


def route_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Review lines routed to a 'good' (grade 0 or 1) and a 'bad' output, repeats kept."""
    valid, rejected = batch.route_by_grade(read_table(spark, base, "review_lines"))
    out = run_dir(spark, "route_reviews")
    routed = _kept(valid, f"{out}/rows")
    write_parts(routed, "route", f"{out}/routes", fmt="text", all_parts=["good", "bad"])
    write_table(rejected, f"{out}/rejected")
    return routed


ROUTE_REVIEWS_SQL = """
WITH v AS (SELECT line, TRY_CAST(string_split(line, chr(9))[10] AS INTEGER) AS g FROM review_lines
           WHERE regexp_full_match(string_split(line, chr(9))[10], '[+-]?[0-9]+'))
SELECT CASE WHEN g <= 1 THEN 'good' ELSE 'bad' END AS route, line FROM v WHERE g IS NOT NULL
"""


def dearest_line_per_order(spark: SparkSession, base: str) -> DataFrame:
    """Each order's single most expensive line, written as text."""
    top = batch.dearest_line_per_order(read_table(spark, base, "purchases"))
    write_delimited(top, run_dir(spark, "dearest_line_per_order"))
    return top


DEAREST_LINE_PER_ORDER_SQL = """
SELECT order_id, pid, price, quantity, day FROM purchases
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price DESC NULLS LAST, pid, quantity, day) = 1
"""


def basket_rules(spark: SparkSession, base: str, min_orders: int = 3) -> DataFrame:
    """Which products are bought together, for suggestions in a shop."""
    return baskets.basket_rules(read_table(spark, base, "purchases"), min_orders)


BASKET_RULES_SQL = """
WITH RECURSIVE line AS (SELECT DISTINCT order_id, pid FROM purchases),
part(order_id, items) AS (
    SELECT order_id, [pid] FROM line
    UNION ALL SELECT order_id, list_append(items, pid) FROM part JOIN line USING (order_id) WHERE pid > items[-1]),
n AS (SELECT items, count(*) AS orders FROM part GROUP BY items),
rule AS (SELECT list_filter(items, lambda x: x <> c) AS antecedent, c AS consequent, orders
         FROM (SELECT items, orders, unnest(items) AS c FROM n WHERE orders >= 3 AND len(items) > 1))
SELECT r.antecedent, r.consequent, r.orders, r.orders / a.orders AS confidence,
       r.orders / a.orders * (SELECT count(DISTINCT order_id) FROM purchases) / c.orders AS lift
FROM rule r JOIN n a ON a.items = r.antecedent JOIN n c ON c.items = [r.consequent]
"""


def map_side_join(spark: SparkSession, base: str) -> DataFrame:
    """Every order line with its latest product version; unknown products give nulls."""
    joined = _map_side_join(read_table(spark, base, "purchases"), read_table(spark, base, "products"))
    return joined.select("order_id", "day", "pid", "quantity", "price", "product_name", "category", "list_price")


_LATEST_PRODUCTS = "SELECT pid, arg_max(name, updated_at) AS product_name, arg_max(category, updated_at) AS category, arg_max(price, updated_at) AS list_price FROM products GROUP BY pid"

MAP_SIDE_JOIN_SQL = f"""
WITH p AS ({_LATEST_PRODUCTS})
SELECT o.order_id, o.day, o.pid, o.quantity, o.price, p.product_name, p.category, p.list_price
FROM purchases o LEFT JOIN p USING (pid)
"""

PURCHASE_SCHEMA = "order_id string, day string, pid string, quantity int, price double"


def reduce_side_join_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce-side join of one folder holding ``products*`` and ``purchases*`` JSON files: one
    row per product id of either side, with all its order lines sorted."""
    sides = read_by_source(spark, folder, {
        "products": "pid string, name string, category int, price int, updated_at timestamp",
        "purchases": PURCHASE_SCHEMA}, fmt="json")
    return _reduce_side_join(sides["products"].drop("_source"), sides["purchases"].drop("_source"))


REDUCE_SIDE_JOIN_SQL = f"""
WITH p AS ({_LATEST_PRODUCTS}),
     o AS (SELECT pid, list({{'order_id': order_id, 'day': day, 'quantity': quantity, 'price': price}}
                    ORDER BY order_id NULLS FIRST, day NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST) AS orders
           FROM purchases GROUP BY pid)
SELECT coalesce(p.pid, o.pid) AS pid, p.product_name, p.category, p.list_price,
       coalesce(o.orders, []) AS orders
FROM p FULL OUTER JOIN o ON p.pid = o.pid
"""


def _friend_edges(spark: SparkSession, base: str, out: str) -> DataFrame:
    edges, rejected = parse_friend_lines(read_table(spark, base, "friend_lists"))
    write_table(rejected, f"{out}/rejected")
    return edges


def invert_adjacency(spark: SparkSession, base: str) -> DataFrame:
    """Everyone who lists each person, stored as the intermediate table of the friend jobs."""
    out = run_dir(spark, "invert_adjacency")
    inverted = graph.invert_adjacency(_friend_edges(spark, base, out))
    write_table(inverted, f"{out}/inverted", cluster_by=["friend"])
    return spark.read.parquet(f"{out}/inverted")


_FRIEND_EDGES = """
SELECT DISTINCT split_part(line, ':', 1) AS "user", trim(f, ' ') AS friend
FROM (SELECT line, unnest(string_split(substr(line, strpos(line, ':') + 1), ',')) AS f
      FROM friend_lists WHERE strpos(line, ':') > 0) WHERE trim(f, ' ') <> ''
"""

INVERT_ADJACENCY_SQL = f"""
WITH e AS ({_FRIEND_EDGES})
SELECT friend, list("user" ORDER BY "user") AS users FROM e GROUP BY friend
"""


def common_friends(spark: SparkSession, base: str) -> DataFrame:
    """Two steps: the inverted lists are written, then read back and turned into the friends
    every pair of users shares; the pairs are written too."""
    out = run_dir(spark, "common_friends")
    inverted = graph.invert_adjacency(_friend_edges(spark, base, out))
    write_table(inverted, f"{out}/inverted", cluster_by=["friend"])
    pairs = graph.common_friends(graph.edges_from_inverted(spark.read.parquet(f"{out}/inverted")))
    write_table(pairs, f"{out}/pairs", cluster_by=["a", "b"])
    return spark.read.parquet(f"{out}/pairs")


COMMON_FRIENDS_SQL = f"""
WITH e AS ({_FRIEND_EDGES})
SELECT x."user" AS a, y."user" AS b, list(x.friend ORDER BY x.friend) AS friends
FROM e x JOIN e y ON x.friend = y.friend AND x."user" < y."user" GROUP BY 1, 2
"""


def friend_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """Ten people each person may know, by the number of friends they share."""
    return graph.friend_suggestions(_friend_edges(spark, base, run_dir(spark, "friend_suggestions")))


FRIEND_SUGGESTIONS_SQL = f"""
WITH e AS ({_FRIEND_EDGES}),
     c AS (SELECT x."user" AS person, y."user" AS suggestion, count(*) AS common
           FROM e x JOIN e y ON x.friend = y.friend AND x."user" <> y."user" GROUP BY 1, 2)
SELECT person, CAST(row_number() OVER (PARTITION BY person ORDER BY common DESC, suggestion) AS INTEGER) AS rank, suggestion, common
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e."user" = c.person AND e.friend = c.suggestion) QUALIFY rank <= 10
"""


def sort_distinct_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (pid, quantity) pairs sorted by word then number, written as text."""
    pairs = read_table(spark, base, "purchases").select(F.col("pid").alias("word"), F.col("quantity").alias("num"))
    ranked = batch.sort_distinct(pairs, ["word", "num"])
    write_delimited(ranked, run_dir(spark, "sort_distinct_pairs"))
    return ranked


SORT_DISTINCT_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY word, num) AS INTEGER) AS position, word, num
FROM (SELECT DISTINCT pid AS word, quantity AS num FROM purchases)
"""


def group_by_bands(spark: SparkSession, base: str) -> DataFrame:
    """Users per first-login flag and band of chosen genre count."""
    n = F.coalesce(F.when(F.col("genres").isNotNull(), F.size("genres")), F.lit(0))
    return batch.group_by_bands(
        read_table(spark, base, "users"), ["first"], batch.band_of(n, [("none", 0), ("few", 2), ("many", None)]),
        [F.count(F.lit(1)).alias("user_count"), F.min("uid").alias("min_uid")])


GROUP_BY_BANDS_SQL = """
SELECT first, CASE WHEN genres IS NULL OR len(genres) = 0 THEN 'none' WHEN len(genres) <= 2 THEN 'few' ELSE 'many' END AS band,
       count(*) AS user_count, min(uid) AS min_uid FROM users GROUP BY ALL
"""


def page_rows(spark: SparkSession, base: str) -> DataFrame:
    """Third page (rows 21..30) of paid orders by fee, with fee in yuan and seconds to pay."""
    orders = read_table(spark, base, "pay_orders")
    created = epoch_seconds_utc("created_at", orders.schema["created_at"].dataType)
    return batch.page_rows(
        orders, F.col("paid_at").isNotNull() & F.col("total_fee").isNotNull(),
        [F.col("order_no"), F.col("zone_id"), (F.col("total_fee") / 100).cast("double").alias("fee_yuan"),
         (F.floor(F.col("paid_at") / 1000) - created).cast("long").alias("pay_seconds")],
        [F.desc("total_fee"), F.asc("order_no")], 20, 10)


PAGE_ROWS_SQL = """
SELECT CAST(position AS INTEGER) AS position, order_no, zone_id, fee_yuan, pay_seconds FROM (
  SELECT row_number() OVER (ORDER BY total_fee DESC, order_no) AS position, order_no, zone_id,
         total_fee / 100.0 AS fee_yuan,
         CAST(floor(paid_at / 1000) - floor(epoch(created_at)) AS BIGINT) AS pay_seconds
  FROM pay_orders WHERE paid_at IS NOT NULL AND total_fee IS NOT NULL)
WHERE position BETWEEN 21 AND 30
"""


def pack_review_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pack a folder of small files into one name-to-bytes store and read the store back."""
    return pack_small_files(spark, folder, run_dir(spark, "pack_small_files"))
