"""Join strategies: salted joins for hot keys, map-side and reduce-side
joins of order lines with products."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A key is hot when it holds more than this share of the left side's rows.
HOT_KEY_SHARE = 0.001


def hot_keys(df: DataFrame, keys: list[str], share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys holding more than ``share`` of the rows, each with ``_salts``: how many sub-keys it
    needs so that each holds about one shuffle partition's fair share of rows.  There are at
    most ``1 / share`` hot keys, so the result is small enough to broadcast whatever the input."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total = df.count()
    fair = max(total / parts, 1.0)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    salts = F.greatest(F.lit(2), F.ceil(F.col("_n") / F.lit(fair))).cast("int")
    return counts.where(F.col("_n") > F.lit(total * share)).select(*keys, salts.alias("_salts"))


def salted_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
                share: float = HOT_KEY_SHARE, left_spread: list[str] | None = None) -> DataFrame:
    """Equi-join where each hot key of ``left`` is spread over its own number of sub-keys.

    Left rows of a hot key get a salt from a hash of ``left_spread`` columns (all non-key columns
    by default); right rows of that key are repeated once per salt.  Cold keys keep salt 0, so
    only the right rows of hot keys are copied.  Works for inner and left joins.
    """
    hot = F.broadcast(hot_keys(left, keys, share))
    spread = left_spread or [c for c in left.columns if c not in keys]
    hashed = F.xxhash64(*[F.col(c) for c in spread]) if spread else F.lit(0)
    lsalted = (left.join(hot, keys, "left")
               .withColumn("_salt", F.when(F.col("_salts").isNotNull(), F.pmod(hashed, F.col("_salts")))
                           .otherwise(F.lit(0)).cast("int"))
               .drop("_salts"))
    rsalted = (right.join(hot, keys, "left")
               .withColumn("_salt", F.explode(F.when(F.col("_salts").isNotNull(),
                                                     F.sequence(F.lit(0), F.col("_salts") - 1))
                                              .otherwise(F.array(F.lit(0)))))
               .drop("_salts"))
    return lsalted.join(rsalted, [*keys, "_salt"], how).drop("_salt")


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_col`` (later exports replace earlier)."""
    cols = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order_col)).alias("_row"))
    return picked.select(key, "_row.*")


def map_side_join(lines: DataFrame, products: DataFrame, key: str = "pid") -> DataFrame:
    """Every order line with its product (left outer, so unknown products give nulls).  The
    planner broadcasts the product list while its bytes allow it, so lines are not shuffled."""
    prod = latest_per_key(products, key, "updated_at").select(
        key, F.col("name").alias("product_name"), "category", F.col("price").alias("list_price"))
    return lines.join(prod, key, "left")


def reduce_side_join(products: DataFrame, lines: DataFrame, key: str = "pid") -> DataFrame:
    """One row per key of either side: the product (or nulls) and all its order lines, sorted.

    Lines are grouped per key first (one partial aggregate), then full-outer joined with the
    deduplicated products, so each key is shuffled once on each side.
    """
    prod = latest_per_key(products, key, "updated_at").select(
        key, F.col("name").alias("product_name"), "category", F.col("price").alias("list_price"))
    grouped = lines.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct("order_id", "day", "quantity", "price"))).alias("orders"))
    joined = prod.join(grouped, key, "full")
    empty = F.array().cast("array<struct<order_id:string,day:string,quantity:int,price:double>>")
    return joined.select(key, "product_name", "category", "list_price",
                         F.coalesce("orders", empty).alias("orders"))
