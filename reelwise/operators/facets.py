"""Faceted aggregations: bucketings (terms, ranges, histograms, filters) with metrics.

Only aggregate rows come back.  Fixed bucket lists (filters, ranges, address blocks) are
evaluated as conditional aggregates in a single pass with partial aggregation, then unfolded
into one row per bucket, so no bucket table is joined to the data.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelwise.functions.network import cidr_bounds, ipv4_to_long
from reelwise.operators.ranking import top_n, top_n_per_group
from reelwise.session import ensure_checkpoint_dir


# ---------------------------------------------------------------- metrics

def metric_values(df: DataFrame, col: str, by: list[str]) -> DataFrame:
    """value_count, sum, min, max and mean of the non-null values per group."""
    return df.groupBy(*by).agg(
        F.count(col).alias("value_count"), F.sum(col).cast("long").alias("sum_fee"),
        F.min(col).alias("min_fee"), F.max(col).alias("max_fee"), F.avg(col).alias("avg_fee"))


def cardinality(df: DataFrame, col: str, by: list[str], approx: bool = False, rsd: float = 0.01,
                name: str = "distinct") -> DataFrame:
    """Distinct non-null values per group; ``approx`` uses HyperLogLog++ with relative error ``rsd``."""
    if approx:
        return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("long").alias(name))
    # Exact: deduplicate (group, value) first so the final count is a plain count of rows.
    pairs = df.where(F.col(col).isNotNull()).select(*by, col).distinct()
    counted = pairs.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    groups = df.select(*by).distinct()
    return groups.join(counted, by, "left").select(*by, F.coalesce(name, F.lit(0)).cast("long").alias(name))


def _stats_cols(col: str) -> list[Column]:
    return [F.count(col).alias("count"), F.min(col).alias("min"), F.max(col).alias("max"),
            F.avg(col).alias("avg"), F.sum(col).cast("long").alias("sum")]


def stats(df: DataFrame, col: str, by: str, with_total: bool = True) -> DataFrame:
    """count, min, max, mean and sum per group in one pass; ``with_total`` adds the overall row
    (group key null) through a rollup, still one scan."""
    grouped = df.rollup(by) if with_total else df.groupBy(by)
    out = grouped.agg(*_stats_cols(col), F.grouping(by).alias("_g"))
    return out.select(F.when(F.col("_g") == 1, F.lit(None)).otherwise(F.col(by)).alias(by),
                      "count", "min", "max", "avg", "sum")


def extended_stats(df: DataFrame, col: str, by: list[str], sigma: float = 2.0) -> DataFrame:
    """stats plus sum of squares, population variance, deviation and mean ± sigma deviations."""
    x = F.col(col).cast("double")
    agg = df.groupBy(*by).agg(*_stats_cols(col), F.sum(x * x).alias("sum_of_squares"),
                              F.var_pop(x).alias("variance"), F.stddev_pop(x).alias("std_deviation"))
    return agg.select(*by, "count", "min", "max", "avg", "sum", "sum_of_squares", "variance",
                      "std_deviation",
                      (F.col("avg") + sigma * F.col("std_deviation")).alias("upper"),
                      (F.col("avg") - sigma * F.col("std_deviation")).alias("lower"))


def approx_percentiles(df: DataFrame, col: str, by: list[str], percents: list[float], accuracy: int = 10000) -> DataFrame:
    """Percentiles per group with a rank error of about 1/accuracy, one row per (group, percent); groups
    without a value have no rows."""
    found = F.percentile_approx(F.col(col).cast("double"), F.array(*[F.lit(p / 100.0) for p in percents]), accuracy)
    per = df.where(F.col(col).isNotNull()).groupBy(*by).agg(found.alias("_v"))
    pcts = F.array(*[F.lit(float(p)) for p in percents])
    return per.select(*by, F.explode(F.arrays_zip(pcts.alias("percent"), F.col("_v").alias("value"))).alias("_z")) \
        .select(*by, F.col("_z.percent").alias("percent"), F.col("_z.value").cast("double").alias("value"))


def percentiles(df: DataFrame, col: str, by: list[str], percents: list[float]) -> DataFrame:
    """Exact interpolated percentiles per group, one row per (group, percent); groups without a value have
    no rows.

    Equal values are counted first, and the counts dealt into ranges of values.  From how many rows each range
    holds it follows which one has a wanted rank, and only within that one are ranks counted, so no task
    needs all values of a group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
              .repartitionByRange(parts, *by, "_x").withColumn("_part", F.spark_partition_id()).checkpoint())
    group, so_far = Window.partitionBy(*by), Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*by, "_part").agg(F.sum("_n").alias("_held")).withColumns(
        {"_total": F.sum("_held").over(group), "_before": F.coalesce(F.sum("_held").over(so_far), F.lit(0))})
    place = lambda p: (F.col("_total") - 1) * (p / 100.0)
    ends = F.array(*[F.struct(F.lit(float(p)).alias("percent"), end(place(p)).alias("at"), place(p).alias("h"))
                     for p in percents for end in (F.floor, F.ceil)])
    wanted = ranges.withColumn("_w", F.filter(ends, lambda w: (w["at"] >= F.col("_before")) & (w["at"] < F.col("_before") + F.col("_held")))).where(F.size("_w") > 0)
    keys = [*by, "_part"]
    same = wanted.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_w", "_before")
    held = counts.join(same, [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)])
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*keys).orderBy("_x"))
    found = held.withColumn("_upto", upto).select(*by, "_x", F.explode(F.filter(
        "_w", lambda w: (w["at"] < F.col("_upto")) & (w["at"] >= F.col("_upto") - F.col("_n")))).alias("_w"))
    low, high = F.min("_x").cast("double"), F.max("_x").cast("double")
    return found.groupBy(*by, F.col("_w.percent").alias("percent")).agg(
        (low + (high - low) * F.first(F.col("_w.h") - F.floor("_w.h"))).alias("value"))


def percentile_ranks(df: DataFrame, col: str, by: list[str], values: list[int]) -> DataFrame:
    """Share (0..100) of each group's non-null values at or below each given value."""
    aggs = [F.count(col).alias("_n")] + [F.count_if(F.col(col) <= v).alias(f"_le{i}") for i, v in enumerate(values)]
    per = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(v).cast("long").alias("value"),
                              F.try_divide(F.col(f"_le{i}") * 100.0, F.col("_n")).alias("rank"))
                     for i, v in enumerate(values)])
    return per.select(*by, F.explode(rows).alias("_r")).select(*by, "_r.value", "_r.rank")


# ---------------------------------------------------------------- terms

def _with_others(top: DataFrame, counts: DataFrame, count_col: str = "doc_count") -> DataFrame:
    """Add sum_other_doc_count = total of all buckets minus the kept ones (one-row aggregates)."""
    total = counts.agg(F.sum(count_col).alias("_all")).withColumn("_one", F.lit(1))
    kept = top.agg(F.sum(count_col).alias("_kept")).withColumn("_one", F.lit(1))
    both = total.join(kept, "_one")
    return (top.withColumn("_one", F.lit(1)).join(F.broadcast(both), "_one")
            .withColumn("sum_other_doc_count", (F.col("_all") - F.col("_kept")).cast("long"))
            .drop("_one", "_all", "_kept"))


def terms(df: DataFrame, key: Column | str, name: str, size: int = 10) -> DataFrame:
    """The ``size`` most frequent keys with doc_count, ranked, plus the count left out."""
    key = F.col(key) if isinstance(key, str) else key
    counts = df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("doc_count"))
    top = top_n(counts, [F.desc("doc_count"), F.asc(name)], size)
    return _with_others(top, counts).select("rank", name, "doc_count", "sum_other_doc_count")


def stats_metric(col: str) -> Column:
    """count, min, max, avg and sum of a field as one metric, for use under any bucket."""
    return F.struct(*_stats_cols(col))


def top_buckets(df: DataFrame, key: str, metrics: dict[str, Column], order: list[Column], size: int = 10) -> DataFrame:
    """The first ``size`` buckets with doc_count and any ``metrics``, ranked by ``order``, which may
    name a metric or one value of it, such as ``fee.avg`` of a ``stats_metric`` called fee."""
    agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("doc_count"), *[m.alias(name) for name, m in metrics.items()])
    return top_n(agg, order, size).select("rank", key, "doc_count", *metrics)


def terms_ordered(df: DataFrame, key: str, metric: Column, metric_name: str, size: int = 10,
                  descending: bool = True) -> DataFrame:
    """Buckets ordered by a sub-metric (nulls last), then key; the first ``size``."""
    order = F.desc_nulls_last(metric_name) if descending else F.asc_nulls_last(metric_name)
    return top_buckets(df, key, {metric_name: metric}, [order, F.asc(key)], size)


def terms_min_count(buckets: DataFrame, min_doc_count: int) -> DataFrame:
    return buckets.where(F.col("doc_count") >= min_doc_count)


def terms_by_expr(df: DataFrame, key: Column, name: str, metrics: list[Column]) -> DataFrame:
    """Buckets keyed by a computed expression."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("doc_count"), *metrics)


def terms_filtered(df: DataFrame, array_col: str, name: str, include: str | None = None,
                   exclude: list[str] | None = None) -> DataFrame:
    """Buckets over the distinct elements of an array field; ``include`` must match the whole
    element, and ``exclude`` wins over it."""
    vals = df.select(F.explode(F.array_distinct(array_col)).alias(name)).where(F.col(name).isNotNull())
    if include is not None:
        vals = vals.where(F.col(name).rlike(rf"^(?:{include})\z"))
    if exclude:
        vals = vals.where(~F.col(name).isin(*exclude))
    return vals.groupBy(name).agg(F.count(F.lit(1)).alias("doc_count"))


def terms_multi_field(df: DataFrame, cols: list[str], mode: str = "combined") -> DataFrame:
    """Buckets on the combined key of several fields, or on their values pooled (``pooled``)."""
    if mode == "pooled":
        pooled = df.select(F.explode(F.array_distinct(F.array(*cols))).alias("key")).where("key is not null")
        return pooled.groupBy("key").agg(F.count(F.lit(1)).alias("doc_count"))
    kept = df
    for c in cols:
        kept = kept.where(F.col(c).isNotNull())
    return kept.groupBy(*cols).agg(F.count(F.lit(1)).alias("doc_count"))


def terms_with_missing(df: DataFrame, col: str, label: str = "N/A") -> DataFrame:
    """Buckets where rows without a value fall into the bucket ``label``."""
    return df.groupBy(F.coalesce(F.col(col), F.lit(label)).alias(col)).agg(F.count(F.lit(1)).alias("doc_count"))


def nested_terms(pairs: DataFrame, item: str, member: str, n: int = 10, m: int = 5) -> DataFrame:
    """Top ``n`` members by number of items and, for each, the top ``m`` members sharing items.

    ``pairs`` holds distinct (item, member) rows.  The outer top list is found first and its
    (at most ``n``) members are broadcast, so only the items of those members are joined back:
    the co-occurrence counts never cover all member pairs.
    """
    counts = pairs.groupBy(member).agg(F.count(F.lit(1)).alias("member_items"))
    outer = top_n(counts, [F.desc("member_items"), F.asc(member)], n, "outer_rank")
    outer_items = pairs.join(F.broadcast(outer), member).select(
        "outer_rank", F.col(member).alias("_outer"), "member_items", item)
    co = (outer_items.join(pairs.withColumnRenamed(member, "_co"), item)
          .groupBy("outer_rank", "_outer", "member_items", "_co").agg(F.count(F.lit(1)).alias("co_items")))
    inner = top_n_per_group(co, ["outer_rank"], [F.desc("co_items"), F.asc("_co")], m, "inner_rank")
    return inner.select("outer_rank", "_outer", "member_items", "inner_rank", "_co", "co_items")


# ---------------------------------------------------------------- fixed bucket lists

def conditional_buckets(df: DataFrame, buckets: list[tuple[str, Column]], key_name: str,
                        metrics: dict[str, tuple[Callable[[Column], Column], Column]],
                        extra: dict[str, list] | None = None) -> DataFrame:
    """One row per named bucket (all present) with doc_count and metrics over its rows.

    ``metrics`` maps an output name to (aggregate, value); a row falls in every bucket whose
    predicate is true (null counts as false).  All buckets come from a single aggregation.
    """
    aggs = []
    for i, (_, pred) in enumerate(buckets):
        aggs.append(F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_c{i}"))
        for j, (_, (fn, value)) in enumerate(metrics.items()):
            aggs.append(fn(F.when(F.coalesce(pred, F.lit(False)), value)).alias(f"_m{i}_{j}"))
    one = df.agg(*aggs)
    rows = []
    for i, (key, _) in enumerate(buckets):
        fields = [F.lit(key).alias(key_name)]
        for ename, evals in (extra or {}).items():
            fields.append(F.lit(evals[i]).alias(ename))
        fields.append(F.col(f"_c{i}").cast("long").alias("doc_count"))
        fields += [F.col(f"_m{i}_{j}").alias(name) for j, name in enumerate(metrics)]
        rows.append(F.struct(*fields))
    return one.select(F.explode(F.array(*rows)).alias("_b")).select("_b.*")


def _bound_key(v) -> str:
    return "*" if v is None else str(v)


def range_buckets(df: DataFrame, col: str, ranges: list[tuple], metrics: dict, key_name: str = "key",
                  with_bounds: tuple[str, str] | None = None, cast: str = "long") -> DataFrame:
    """Ranges [from, to) that may overlap or be open (None); empty ranges are kept."""
    buckets = []
    for lo, hi in ranges:
        pred = F.lit(True) & F.col(col).isNotNull()
        if lo is not None:
            pred = pred & (F.col(col) >= F.lit(lo))
        if hi is not None:
            pred = pred & (F.col(col) < F.lit(hi))
        buckets.append((f"{_bound_key(lo)}-{_bound_key(hi)}", pred))
    extra = None
    if with_bounds:
        extra = {with_bounds[0]: [None if lo is None else lo for lo, _ in ranges],
                 with_bounds[1]: [None if hi is None else hi for _, hi in ranges]}
    out = conditional_buckets(df, buckets, key_name, metrics, extra)
    if with_bounds:
        out = out.withColumn(with_bounds[0], F.col(with_bounds[0]).cast(cast)) \
                 .withColumn(with_bounds[1], F.col(with_bounds[1]).cast(cast))
    return out


def ipv4_range_buckets(df: DataFrame, col: str, blocks: list[str], key_name: str = "key") -> DataFrame:
    """Counts per address block ('a.b.c.d/n') or range ('a.b.c.d-e.f.g.h', [from, to))."""
    addr = ipv4_to_long(col)
    buckets = []
    for b in blocks:
        lo, hi = cidr_bounds(b)
        buckets.append((b, addr.isNotNull() & (addr >= lo) & (addr < hi)))
    return conditional_buckets(df, buckets, key_name, {})


def filter_buckets(df: DataFrame, named: list[tuple[str, Column]], metrics: dict) -> DataFrame:
    return conditional_buckets(df, named, "bucket", metrics)


def missing_bucket(df: DataFrame, fields: list[str], metrics: dict) -> DataFrame:
    """Rows lacking each field (null, or an empty array for array fields) and their metrics."""
    named = []
    for f in fields:
        dtype = df.schema[f].dataType.typeName()
        lacks = F.col(f).isNull() | (F.size(f) == 0) if dtype == "array" else F.col(f).isNull()
        named.append((f, lacks))
    return conditional_buckets(df, named, "field", metrics)


def global_bucket(df: DataFrame, predicate: Column, col: str) -> DataFrame:
    """Metrics of the query's rows beside the same metrics over all rows, in one pass."""
    p = F.coalesce(predicate, F.lit(False))
    return df.agg(F.count_if(p).alias("query_count"), F.avg(F.when(p, F.col(col))).alias("query_avg_fee"),
                  F.count(F.lit(1)).alias("all_count"), F.avg(col).alias("all_avg_fee"))


# ---------------------------------------------------------------- histograms

def histogram(df: DataFrame, col: str, width: int) -> DataFrame:
    """Fixed-width buckets from the least to the greatest occupied key, empty ones as 0."""
    keyed = df.where(F.col(col).isNotNull()).select((F.floor(F.col(col) / width) * width).cast("long").alias("key"))
    counts = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("doc_count"))
    span = counts.agg(F.min("key").alias("lo"), F.max("key").alias("hi")).where("lo is not null")
    keys = span.select(F.explode(F.sequence("lo", "hi", F.lit(width).cast("long"))).alias("key"))
    return keys.join(counts, "key", "left").select("key", F.coalesce("doc_count", F.lit(0)).cast("long").alias("doc_count"))


def date_histogram(df: DataFrame, day: Column, metrics: list[Column], unit: str = "month",
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Calendar buckets (first day of each ``unit``) with gaps filled by zero counts; with ``by``, a
    histogram inside each bucket of those fields, from its own first to its own last ``unit``."""
    keyed = df.withColumn("month", F.trunc(day, unit))
    counts = keyed.groupBy(*by, "month").agg(F.count(F.lit(1)).alias("doc_count"), *metrics)
    span = counts.groupBy(*by).agg(F.min("month").alias("lo"), F.max("month").alias("hi")).where("lo is not null")
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    months = span.select(*by, F.explode(F.sequence("lo", "hi", step)).alias("month"))
    metric_names = [c for c in counts.columns if c not in (*by, "month", "doc_count")]
    return months.join(counts, [*by, "month"], "left").select(
        *by, "month", F.coalesce("doc_count", F.lit(0)).cast("long").alias("doc_count"), *metric_names)


# ---------------------------------------------------------------- per-group reductions

def match_quantifiers(df: DataFrame, by: list[str], tests: dict[str, tuple[str, Column]]) -> DataFrame:
    """Per group, whether all / any / none of the rows pass each test (null counts as false);
    over no rows all is true and any false."""
    aggs = []
    for name, (kind, pred) in tests.items():
        p = F.coalesce(pred, F.lit(False))
        if kind == "all":
            aggs.append(F.coalesce(F.bool_and(p), F.lit(True)).alias(name))
        elif kind == "any":
            aggs.append(F.coalesce(F.bool_or(p), F.lit(False)).alias(name))
        else:
            aggs.append((~F.coalesce(F.bool_or(p), F.lit(False))).alias(name))
    return df.groupBy(*by).agg(*aggs)


def extreme_rows(df: DataFrame, col: str, by: list[str], tiebreak: str, keep: list[str]) -> DataFrame:
    """Per group the whole row with the least and with the greatest value, ties by ``tiebreak``
    ascending; min_by/max_by aggregate partially, so hot groups are combined map-side."""
    row = F.struct(*keep)
    vals = df.where(F.col(col).isNotNull())
    agg = vals.groupBy(*by).agg(
        F.min_by(row, F.struct(F.col(col), F.col(tiebreak))).alias("_min"),
        F.min_by(row, F.struct(-F.col(col), F.col(tiebreak))).alias("_max"))
    both = F.array(F.struct(F.lit("min").alias("which"), F.col("_min").alias("r")),
                   F.struct(F.lit("max").alias("which"), F.col("_max").alias("r")))
    return agg.select(*by, F.explode(both).alias("_e")).select(*by, "_e.which", "_e.r.*")


def collect_values(df: DataFrame, by: list[str], array_col: str, value_col: str, sep: str = ",",
                   prefix: str = "[", suffix: str = "]") -> DataFrame:
    """Per group the distinct elements of an array field as a sorted array, and the distinct
    values of a field as a delimited string.  Values are deduplicated per group before they are
    gathered, so a group never holds more than its distinct values."""
    labels = (df.select(*by, F.explode_outer(array_col).alias("_l")).distinct()
              .groupBy(*by).agg(F.sort_array(F.collect_list("_l")).alias(array_col)))
    values = (df.select(*by, F.col(value_col).alias("_v")).distinct()
              .groupBy(*by).agg(F.sort_array(F.collect_list("_v")).alias("_vs")))
    joined = labels.join(values, by)
    return joined.select(*by, array_col,
                         F.concat(F.lit(prefix), F.array_join("_vs", sep), F.lit(suffix)).alias(value_col + "s"))


def gather(df: DataFrame, by: list[str], col: str, into: str = "list", key_col: str | None = None,
           sep: str = ",", prefix: str = "", suffix: str = "", name: str | None = None) -> DataFrame:
    """Values of ``col`` per group as a sorted ``list``, a sorted distinct ``set``, a ``map`` from
    ``key_col`` (keys must be unique per group), or a ``string`` of sorted values joined by
    ``sep`` between ``prefix`` and ``suffix``.  Nulls are left out."""
    name = name or f"{col}_{into}"
    vals = df.where(F.col(col).isNotNull())
    if into == "list":
        agg = F.sort_array(F.collect_list(col))
    elif into == "set":
        agg = F.sort_array(F.collect_set(col))
    elif into == "map":
        agg = F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key_col), F.col(col)))))
    elif into == "string":
        agg = F.concat(F.lit(prefix), F.array_join(F.sort_array(F.collect_list(F.col(col).cast("string"))), sep),
                       F.lit(suffix))
    else:
        raise ValueError(f"unknown collection kind {into!r}")
    return vals.groupBy(*by).agg(agg.alias(name))


def terms_analyzed(df: DataFrame, id_col: str, text_col: str, size: int = 10) -> DataFrame:
    """Top ``size`` word tokens of a text field, each document counted once per token."""
    from reelwise.functions.text import word_tokens

    words = df.select(id_col, F.explode(F.array_distinct(word_tokens(text_col))).alias("token"))
    return terms(words, "token", "token", size)
