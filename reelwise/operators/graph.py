"""Friend graph jobs: inverted adjacency and common friends of every pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelwise.operators.joins import salted_join
from reelwise.operators.ranking import top_n_per_group


def invert_adjacency(edges: DataFrame) -> DataFrame:
    """(friend, users): everyone who lists each person, sorted.  Edges are already distinct."""
    return edges.groupBy("friend").agg(F.sort_array(F.collect_list("user")).alias("users"))


def edges_from_inverted(inverted: DataFrame) -> DataFrame:
    return inverted.select(F.explode("users").alias("user"), "friend")


def common_friends(edges: DataFrame) -> DataFrame:
    """(a, b, friends) for users a < b who both list each friend in ``friends``.

    A self-join on the friend: a person listed by d users yields d(d-1)/2 pairs, so a hot friend
    is split over many tasks by salting its rows on one side and copying the other side per salt.
    """
    left = edges.select(F.col("user").alias("a"), "friend")
    right = edges.select(F.col("user").alias("b"), "friend")
    pairs = salted_join(left, right, ["friend"], left_spread=["a"]).where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.sort_array(F.collect_list("friend")).alias("friends"))


def friend_suggestions(edges: DataFrame, n: int = 10) -> DataFrame:
    """(person, rank, suggestion, common): for each person, the ``n`` others who list most of the same friends and
    whom they don't list yet; ties by name.

    Shared friends are only counted, so a pair is one row from each task, however many friends it shares.
    """
    left = edges.select(F.col("user").alias("person"), "friend")
    right = edges.select(F.col("user").alias("suggestion"), "friend")
    shared = (salted_join(left, right, ["friend"], left_spread=["person"]).where(F.col("person") != F.col("suggestion"))
              .groupBy("person", "suggestion").agg(F.count(F.lit(1)).alias("common")))
    listed = edges.select(F.col("user").alias("person"), F.col("friend").alias("suggestion"))
    return top_n_per_group(shared.join(listed, ["person", "suggestion"], "left_anti"), ["person"], [F.desc("common"), F.asc("suggestion")], n).select(
        "person", F.col("rank").cast("int").alias("rank"), "suggestion", "common")
