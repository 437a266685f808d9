"""Reports over any span of months from stored monthly summaries.

A summary holds an exact count and two sketches that can be merged: one for distinct values and one for
quantiles.  Summaries of several months add up to that of the whole span, so a client seen in several
months counts once, and no report reads an order again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelwise.sources.sinks import path_exists

#: Size of the distinct-count sketch (2 ** 14 registers: a standard error of 0.8 %) and of the quantile sketch
#: (a rank error of about 0.2 %).  Small groups are counted exactly by both.
DISTINCT_LG, QUANTILE_K = 14, 1600


def summarise(rows: DataFrame, by: list[str], month: Column, distinct: str, value: str) -> DataFrame:
    """One row a group and ``month``: ``n`` rows, ``n_values`` non-null values, and sketches of both columns."""
    return rows.groupBy(*by, month.alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count(value).alias("n_values"), F.hll_sketch_agg(distinct, DISTINCT_LG).alias("distinct"),
        F.kll_sketch_agg_bigint(value, QUANTILE_K).alias("quantiles"))


def update_summaries(spark: SparkSession, location: str, rows: DataFrame, by: list[str], month: Column, distinct: str,
                     value: str, since: Column | None = None) -> None:
    """Write the summaries of ``rows``, a folder a month; months that are stored already are replaced if
    ``rows`` has them.  ``since`` limits ``rows`` to the months to add or to renew."""
    wanted = rows if since is None else rows.where(month >= since)
    made = summarise(wanted, by, month, distinct, value)
    made.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(location)


def last_month(spark: SparkSession, location: str) -> Column | None:
    """The latest month that is stored, which may have been incomplete; None if there are no summaries."""
    if not path_exists(spark, f"{location}/_SUCCESS"):
        return None
    latest = spark.read.parquet(location).agg(F.max("month")).first()[0]
    return None if latest is None else F.lit(latest)


def rolling(summaries: DataFrame, by: list[str], spans: list[int], fractions: dict[str, float]) -> DataFrame:
    """``by, month, span, n, distinct_est`` and a column for each of ``fractions``, for every month in which a group
    has rows and the ``span`` months that end with it."""
    # Each summary counts for its own month and for the later ones whose span reaches back to it.
    reach = F.explode(F.flatten(F.transform(F.array(*map(F.lit, spans)), lambda s: F.transform(
        F.sequence(F.lit(0), s - 1), lambda ahead: F.struct(s.alias("span"), F.add_months("month", ahead).alias("until"))))))
    parts = summaries.select("*", reach.alias("_r")).select(*by, F.col("_r.until").alias("month"), F.col("_r.span").alias("span"),
                                                            (F.col("_r.until") == F.col("month")).alias("own"), "n", "n_values", "distinct", "quantiles")
    merged = parts.groupBy(*by, "month", "span").agg(
        F.sum("n").alias("n"), F.sum("n_values").alias("n_values"), F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_est"),
        F.kll_merge_agg_bigint("quantiles").alias("quantiles"), F.max("own").alias("own")).where("own")
    return merged.select(*by, "month", "span", "n", "distinct_est", *[
        F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_bigint("quantiles", F.lit(f))).cast("double").alias(name) for name, f in fractions.items()])
