"""Products that are bought together, as rules with confidence and lift."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, functions as F

#: About how many baskets a task turns into a tree in memory.
BASKETS = 20_000


def basket_rules(lines: DataFrame, min_orders: int, order: str = "order_id", product: str = "pid") -> DataFrame:
    """``antecedent, consequent, orders, confidence, lift`` for every set of products and one more
    product that at least ``min_orders`` orders hold together.

    An order's basket is the set of its products, however many lines it has.  FP-growth finds the
    frequent sets, spread by product.  All parts of a frequent set are frequent too, so each rule gets
    its counts from two joins among these sets, and the orders are not read again.  No orders, no rules.
    """
    baskets = lines.groupBy(order).agg(F.collect_set(product).alias("items"))
    n_orders = baskets.count()
    # The threshold is a share; half an order less keeps rounding from raising it.
    share = min(1.0, (min_orders - 0.5) / max(n_orders, 1))
    # By default there are as many trees as partitions, and few of those, since baskets are small when shuffled.
    trees = max(lines.sparkSession.sparkContext.defaultParallelism, ceil(n_orders / BASKETS))
    found = FPGrowth(itemsCol="items", minSupport=share, numPartitions=trees).fit(baskets.repartition(trees)).freqItemsets
    sets = found.where(F.col("freq") >= min_orders).select(F.array_sort("items").alias("antecedent"), "freq")
    single = sets.where(F.size("antecedent") == 1).select(F.get("antecedent", F.lit(0)).alias("consequent"), F.col("freq").alias("n_consequent"))
    whole = (sets.where(F.size("antecedent") > 1).select("antecedent", F.explode("antecedent").alias("consequent"), F.col("freq").alias("orders"))
             .withColumn("antecedent", F.array_remove("antecedent", F.col("consequent"))))
    confidence = F.col("orders") / F.col("freq")
    return whole.join(sets, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "orders", confidence.alias("confidence"), (confidence * n_orders / F.col("n_consequent")).alias("lift"))
