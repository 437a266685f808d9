"""Judging live recommendation lists on the log they were made from: every event is compared with the
list its user would have had just before it, made from nothing that came later."""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from reelwise.operators import serving
from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import top_n_per_group
from reelwise.session import ensure_checkpoint_dir

_RECENT = "timestamp", "log_offset", "mid", "score"


def _carried(placed: DataFrame, k: int) -> dict[int, tuple[int, list[tuple], int]]:
    """For each partition whose first user has events in earlier ones: the user, their ``k`` latest events
    there and the film of the last offset.  At most two users of a partition continue in others, so the
    driver gets about ``2 * k`` rows a partition."""
    heads = placed.groupBy("part").agg(F.min("uid").alias("uid"))
    within = Window.partitionBy("part", "uid")
    parts = (placed.join(heads.select("uid").distinct(), "uid", "left_semi")
             .withColumn("nth", F.row_number().over(within.orderBy(F.desc("timestamp"), F.desc("log_offset"))))
             .withColumn("last", F.row_number().over(within.orderBy(F.desc("log_offset"))) == 1)
             .where((F.col("nth") <= k) | F.col("last")).select("part", "uid", "nth", "last", *_RECENT).collect())
    by_user = {}
    for row in sorted(parts):
        by_user.setdefault(row.uid, {}).setdefault(row.part, []).append(row)
    carried = {}
    for part, uid in heads.collect():
        earlier = [rows for p, rows in sorted(by_user[uid].items()) if p < part]
        if earlier:
            events = sorted(tuple(r[c] for c in _RECENT) for rows in earlier for r in rows if r.nth <= k)
            carried[part] = uid, events[-k:], next(r.mid for r in earlier[-1] if r["last"])
    return carried


def states_before(events: DataFrame, k: int = 20) -> DataFrame:
    """``events`` (one row a ``log_offset``) with what their user's earlier offsets hold: ``last_mid``, the film
    of the last one (null: there is none), and ``recent``, the ``k`` latest by timestamp.

    Events are sorted by user and offset over all partitions, so that a user with very many of them is
    spread over several; each partition takes up the state in which the earlier ones leave its first user.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = (events.select("uid", "log_offset", "mid", "score", "timestamp", "logged_at")
              .repartitionByRange(parts, "uid", "log_offset").sortWithinPartitions("uid", "log_offset")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    carried = _carried(placed, k)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, recent, last = None, [], None
        for batch in batches:
            before = []
            for part, uid, *event in batch[["part", "uid", *_RECENT]].itertuples(index=False, name=None):
                if uid != user:
                    first, events_, film = carried.get(part, (None, [], None))
                    user, recent, last = uid, list(events_) if first == uid else [], film if first == uid else None
                before.append((last, [{"mid": mid, "score": score} for _, _, mid, score in recent]))
                insort(recent, tuple(event))
                del recent[:-k]
                last = event[2]
            batch["last_mid"] = pd.array([b[0] for b in before], dtype="Int64")
            batch["recent"] = [b[1] for b in before]
            yield batch.drop(columns="part")

    logged_at = placed.schema["logged_at"].dataType.simpleString()
    return placed.mapInPandas(replay, f"uid long, log_offset long, mid long, score double, timestamp long, logged_at {logged_at}, "
                                      "last_mid long, recent array<struct<mid: long, score: double>>")


def _first_seen(events: DataFrame, ratings: DataFrame) -> DataFrame:
    """``uid, seen, at_offset, at_time``: when each user of the log first had a film, in the log and in the history."""
    history = ratings.join(events.select("uid").distinct(), "uid", "left_semi")
    both = events.select("uid", "mid", F.col("log_offset").alias("o"), F.lit(None).cast("long").alias("t")).unionByName(
        history.select("uid", "mid", F.lit(None).cast("long").alias("o"), F.col("timestamp").alias("t")))
    return both.groupBy("uid", F.col("mid").alias("seen")).agg(F.min("o").alias("at_offset"), F.min("t").alias("at_time"))


def live_list_hits(events: DataFrame, ratings: DataFrame, sims: DataFrame, threshold: float, k: int = 20) -> DataFrame:
    """``log_offset, logged_at, with_list, rank`` of every event whose user has an earlier one.

    ``with_list`` tells whether the user's live list held anything just before the event, and ``rank`` where it
    held the event's film.  ``sims`` has the pairs above ``threshold`` either way round, for films of the log.
    """
    ensure_checkpoint_dir(events.sparkSession)
    events = events.checkpoint()  # else each of the steps below parses the log again
    judged = states_before(events, k).where("last_mid IS NOT NULL").checkpoint()
    seen = _first_seen(events, ratings).checkpoint()
    # A user who knows n films finds k unknown ones among the first n + k neighbours of any film.
    reach = seen.groupBy("uid").agg((F.count(F.lit(1)) + k).alias("reach"))
    asked = judged.join(reach, "uid").select(
        "log_offset", "uid", "timestamp", F.col("mid").alias("film"), F.col("last_mid").alias("mid"), "reach",
        F.array_contains("recent.mid", F.col("last_mid")).alias("fresh")).checkpoint()
    # Each film keeps as many neighbours as its users can need; from here on their order stands for the similarity.
    needed = asked.groupBy("mid").agg(F.max("reach").alias("needed"))
    near = (sims.withColumn("nth", F.row_number().over(Window.partitionBy("mid").orderBy(F.desc("sim"), F.asc("sim_mid"))))
            .join(needed, "mid").where(F.col("nth") <= F.col("needed")).select("mid", "sim_mid", "nth"))
    found = salted_join(asked, near, ["mid"], left_spread=["log_offset"]).where(F.col("nth") <= F.col("reach"))
    known = (found["uid"] == seen["uid"]) & (found["sim_mid"] == seen["seen"]) & (
        (seen["at_offset"] < found["log_offset"]) | (seen["at_time"] < found["timestamp"]))
    listed = top_n_per_group(found.join(seen, known, "left_anti"), ["log_offset"], [F.asc("nth")], k)
    # Scores only matter for lists that may hold the film.  No candidate drops out of a list if the film it was
    # found by is among the recent ratings, for it is similar to that one.
    holds = F.max(F.col("sim_mid") == F.col("film")).over(Window.partitionBy("log_offset"))
    listed = listed.withColumn("scored", holds | ~F.col("fresh")).select("log_offset", "film", "sim_mid", "scored").checkpoint()
    to_score = listed.where("scored").select(F.col("log_offset").alias("uid"), "sim_mid", "film")
    recent = (judged.join(to_score.select(F.col("uid").alias("log_offset")).distinct(), "log_offset", "left_semi")
              .select(F.col("log_offset").alias("uid"), F.inline("recent")))
    to_recent = sims.select(F.col("sim_mid").alias("mid"), F.col("mid").alias("sim_mid"), "sim")
    scores = serving.score_candidates(to_score, recent, to_recent, threshold)
    ranked = top_n_per_group(scores, ["uid"], [F.desc("score"), F.asc("mid")], None)
    films = to_score.select("uid", "film").distinct()
    lists = ranked.join(films, "uid").groupBy(F.col("uid").alias("log_offset")).agg(
        F.min(F.when(F.col("mid") == F.col("film"), F.col("rank"))).alias("rank"))
    others = listed.where("NOT scored").select("log_offset", F.lit(None).cast("int").alias("rank")).distinct()
    outcome = lists.unionByName(others).withColumn("with_list", F.lit(True))
    return judged.select("log_offset", "logged_at").join(outcome, "log_offset", "left").select(
        "log_offset", "logged_at", F.coalesce("with_list", F.lit(False)).alias("with_list"), "rank")


def hit_rates(outcomes: DataFrame, month) -> DataFrame:
    """``month, events, with_list, hits, hit_rate, mean_reciprocal_rank`` of the outcomes, by ``month``."""
    found = outcomes.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("with_list").alias("with_list"), F.count("rank").alias("hits"),
        F.sum(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("_sum"))
    return found.select("month", "events", "with_list", "hits", (F.col("hits") / F.col("events")).alias("hit_rate"),
                        (F.col("_sum") / F.col("events")).alias("mean_reciprocal_rank"))
