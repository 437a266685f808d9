"""One row a user from what the live job stores batch by batch.

The job writes a folder of lists and a folder of rated films for each micro-batch.  Folding merges the
folders that came since the last snapshot into a new one; readers then need that snapshot and the batches
after it, however old the stream is.  An interrupted folding leaves the last snapshot as it was.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelwise.sources.versions import VersionedTable
from reelwise.streaming.state_table import user_bucket

LIST = "array<struct<mid: long, score: double>>"


def unpacked(recs: Column) -> Column:
    """'mid:score|...' as an array of structs, in the same order."""
    return F.transform(F.filter(F.split(recs, r"\|", -1), lambda e: e != ""), lambda e: F.struct(
        F.substring_index(e, ":", 1).cast("long").alias("mid"), F.substring_index(e, ":", -1).cast("double").alias("score")))


class ListSnapshots:
    """Snapshots of the lists under ``path``: ``recs/batch_id=N`` (``uid, recs``) and ``seen/source=batch-N``
    (``uid, mid``), where N may have leading zeros.  A snapshot's number is the last batch that it holds."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.table = VersionedTable(spark, path, f"uid long, recs {LIST}, seen array<long>, ubucket int")

    def _later(self, upto: int) -> tuple[list[int], DataFrame]:
        """Batches after ``upto``, and what they change: ``uid, new_recs`` (null: none) and ``new_seen``."""
        lists = {n: p for n, p in self.table.numbered("recs", "batch_id=").items() if n > upto}
        if not lists:
            return [], self.spark.createDataFrame([], f"uid long, new_recs {LIST}, new_seen array<long>")
        read = self.spark.read.option("basePath", f"{self.path}/recs").parquet(*lists.values())
        latest = read.groupBy("uid").agg(F.max_by("recs", "batch_id").alias("recs"))
        seen = [p for n, p in self.table.numbered("seen", "source=batch-").items() if n in lists]
        films = self.spark.read.schema("uid long, mid long").parquet(*seen).groupBy("uid").agg(F.collect_set("mid").alias("new_seen"))
        return sorted(lists), latest.join(films, "uid", "full").select("uid", unpacked(F.col("recs")).alias("new_recs"), "new_seen")

    @staticmethod
    def _merged(folded: DataFrame, changes: DataFrame) -> DataFrame:
        none = F.array().cast("array<long>")
        return folded.drop("ubucket").join(changes, "uid", "full").select(
            "uid", F.coalesce("new_recs", "recs", F.array().cast(LIST)).alias("recs"),
            F.array_sort(F.array_union(F.coalesce("seen", none), F.coalesce("new_seen", none))).alias("seen"), user_bucket().alias("ubucket"))

    def lists(self) -> DataFrame:
        """``uid, recs, seen, ubucket`` as of the last complete batch.  A later list replaces an earlier one
        whole; films only add up."""
        upto, folded = self.table.current()
        return self._merged(folded, self._later(upto)[1])

    def fold(self) -> int:
        """Write the next snapshot, if there are later batches, and return the last batch that it holds."""
        upto, folded = self.table.current()
        batches, changes = self._later(upto)
        if not batches:
            return upto
        rows = self._merged(folded, changes).repartition("ubucket").sortWithinPartitions("ubucket", "uid")
        self.table.publish(rows, batches[-1], ("ubucket",))
        return batches[-1]

    def seen_films(self, buckets: Iterable[int], before: int) -> DataFrame:
        """``uid, mid`` rated in the log up to batch ``before`` by users of ``buckets``: from the snapshot, and
        from the folders of later batches alone."""
        upto, folded = self.table.current()
        held = folded.where(F.col("ubucket").isin(*buckets)).select("uid", F.explode("seen").alias("mid"))
        later = [p for n, p in self.table.numbered("seen", "source=batch-").items() if upto < n <= before]
        if not later:
            return held
        rows = self.spark.read.option("basePath", f"{self.path}/seen").schema("uid long, mid long, ubucket int").parquet(*later)
        return held.unionByName(rows.where(F.col("ubucket").isin(*buckets)).select("uid", "mid"))
