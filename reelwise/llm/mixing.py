"""Mixing sources to target weights by Pareto order sampling.

Every source has a target number of words.  Its longer documents are taken more often than its shorter
ones: how many copies of a document to expect grows with its length, up to a limit, so that the words add
up to the target.  The whole part of that number is taken for certain; the rest is the document's chance
in a sample without replacement.  For that, each document draws a uniform number from a hash of its id
and text, and documents are ranked by the odds of that number divided by their own odds of inclusion.
The lowest ranks whose words add up to what is missing are taken, so the size of the sample is fixed, in
words, and each document keeps its chance.

The cut of a source is found from word counts over ranges of ranks, and then exactly within the one
range that holds it, so a source with most of the corpus never meets in one task.  Documents
themselves aren't shuffled: they only look up the cut of their source.

Defined results: a null source is a source of its own, last in order; null and blank texts have size
zero and take nothing from a target; documents equal in id and text share a draw and are taken or
left together; an empty corpus gives an empty result; output columns replace input columns of the
same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelwise.llm.text import words
from reelwise.session import ensure_checkpoint_dir

#: The plan, a short row a source and class of length, is broadcast to the documents up to so many rows.
FEW_CLASSES = 100_000
#: Documents of twice the length are taken so many times as often.
LENGTH_GAIN = 1.25
#: Ranges of ranks in which the words of a source are added up before its cut is found exactly.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def share_out(sizes: DataFrame, weights: list[float], budget: float, max_repeats: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``: the budget (a multiple of all
    sizes) shared by weights that repeat in order of the sources, where no target exceeds
    ``max_repeats`` times its source and the excess goes to the others by weight."""
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.select(
        "*", F.get(cycle, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))).alias("weight"),
        (F.col("source_size") * max_repeats).alias("most"))
    # Sources fill up in order of their limit a weight; the first that doesn't fill sets the level.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = budget * F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    by = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = weighted.withColumns({"level": left / by, "nth": F.row_number().over(filling)})
    full = F.col("level") * F.col("weight") >= F.col("most")
    common = F.min_by("level", F.when(~full, F.col("nth"))).over(everyone)
    return level.withColumn("target", F.when(full, F.col("most")).otherwise(common * F.col("weight"))).select(
        "source", "source_size", "target")


def _draw(key: Column, text: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that reruns repeat."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, F.xxhash64(text)), 12) + 0.5) / float(1 << 52)


def _rank(draw: Column, chance: Column) -> Column:
    """Odds of the draw over odds of inclusion, as a number from 0 to 1 in the same order."""
    return draw * (1 - chance) / (draw * (1 - chance) + (1 - draw) * chance)


def _length_class(size: Column) -> Column:
    """Binary digits of a size; all documents of a source and class have the same chance."""
    return F.length(F.bin(size)).cast("int")


def expected_copies(classes: DataFrame, max_repeats: float) -> DataFrame:
    """``classes`` (``source, length_class, words, target``) with the ``copies`` to expect of each document.

    They grow by ``LENGTH_GAIN`` a class and stop at ``max_repeats``; those below share what the full classes
    leave of the target.
    """
    gain = F.pow(F.lit(LENGTH_GAIN), "length_class")
    order = Window.partitionBy("source").orderBy(F.desc("length_class"))
    earlier, later = (order.rowsBetween(*ends) for ends in ((Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)))
    level = F.try_divide(F.col("target") - F.coalesce(F.sum("words").over(earlier), F.lit(0)) * max_repeats, F.sum(F.col("words") * gain).over(later))
    levels = classes.withColumns({"_level": F.coalesce(level, F.lit(0.0)), "_nth": F.row_number().over(order)})
    # The longest class that doesn't fill up sets the level for all that are shorter.
    open_ = F.when(F.col("_level") * gain < max_repeats, F.col("_nth"))
    common = F.min_by("_level", open_).over(Window.partitionBy("source"))
    return levels.withColumn("copies", F.least(F.lit(float(max_repeats)), F.coalesce(common * gain, F.lit(float(max_repeats))))).drop("_level", "_nth")


def plan_mix(docs: DataFrame, weights: list[float], budget: float = 1.5, max_repeats: float = 2.0, seed: int = 0,
             key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row a source and class of length: ``source, length_class, source_size, target, whole`` (times its
    documents are taken for certain), ``chance`` of one more and ``cut``, the highest rank of the source that is
    still taken (null: none)."""
    ensure_checkpoint_dir(docs.sparkSession)
    thin = docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       _draw(F.col(key), F.col(text), seed).alias("draw")).withColumn("length_class", _length_class(F.col("size"))).checkpoint()
    words_in = thin.groupBy("source", "length_class").agg(F.sum("size").alias("words"))
    targets = share_out(words_in.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, max_repeats)
    targets = targets.withColumnRenamed("source", "_source")
    classes = words_in.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    plan = (expected_copies(classes, max_repeats).withColumn("whole", F.floor("copies").cast("int"))
            .withColumn("chance", F.col("copies") - F.col("whole")).checkpoint())
    missing = F.sum(F.col("chance") * F.col("words")).over(Window.partitionBy("source"))
    to = plan.select(F.col("source").alias("_source"), F.col("length_class").alias("_class"), "chance", missing.alias("missing"))
    ranked = (thin.join(to, F.col("source").eqNullSafe(F.col("_source")) & (F.col("length_class") == F.col("_class"))).where("chance > 0 AND size > 0")
              .withColumn("rank", _rank(F.col("draw"), F.col("chance")))
              .withColumn("range", F.floor(F.col("rank") * RANGES)))
    upto = Window.partitionBy("source").orderBy("range")
    ranges = (ranked.groupBy("source", "range").agg(F.sum("size").alias("n"), F.first("missing").alias("missing"))
              .withColumn("before", F.sum("n").over(upto) - F.col("n"))
              .where("before <= missing AND before + n > missing")
              .select(F.col("source").alias("_of"), F.col("range").alias("_range"), "before"))
    held = ranked.join(ranges, F.col("source").eqNullSafe(F.col("_of")) & (F.col("range") == F.col("_range")))
    so_far = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    # The document in which the target lies is taken if that ends nearer to the target.
    exact = (held.withColumn("so_far", so_far).where(F.col("before") + F.col("so_far") - F.col("size") / 2 <= F.col("missing"))
             .groupBy("source").agg(F.max("rank").alias("cut")))
    # If no document of the range fits, all earlier ranges are taken.
    cuts = (ranges.join(exact, F.col("_of").eqNullSafe(F.col("source")), "left")
            .select("_of", F.coalesce("cut", F.col("_range") / F.lit(float(RANGES))).alias("cut")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("_of")), "left").checkpoint()
            .select("source", "length_class", "source_size", "target", "whole", "chance", "cut"))


def mix(docs: DataFrame, weights: list[float], budget: float = 1.5, max_repeats: float = 2.0, seed: int = 0,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``, how many times the mix takes a row."""
    plan = plan_mix(docs, weights, budget, max_repeats, seed, key, text, source)
    plan = plan.withColumnsRenamed({c: f"_{c}" for c in plan.columns})
    if plan.count() <= FEW_CLASSES:
        plan = F.broadcast(plan)
    same = F.col(source).eqNullSafe(F.col("_source")) & (_length_class(word_count(F.col(text))) == F.col("_length_class"))
    more = (F.col("_chance") > 0) & (_rank(_draw(F.col(key), F.col(text), seed), F.col("_chance")) <= F.col("_cut"))
    return (docs.join(plan, same)
            .withColumns({"source_size": F.col("_source_size"), "target": F.col("_target"),
                          "copies": F.col("_whole") + F.when(more, 1).otherwise(0)})
            .drop(*plan.columns))


def mixed_rows(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its own columns."""
    taken = mix(docs.select(F.struct(*docs.columns).alias("_row"), *docs.columns), weights, **options)
    return taken.select("_row", F.explode(F.array_repeat("_row", F.col("copies"))).alias("_copy")).select("_copy.*")
