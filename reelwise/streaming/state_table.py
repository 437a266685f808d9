"""Bounded per-user recent-ratings state kept as a table, merged once per micro-batch.

Each batch writes the full recent list of every user it touches to ``batch_id=N/ubucket=B``;
the state of a user is their rows in the latest batch folder.  The merge is plain DataFrame
work (a semi join on the touched users, a union and a group-limited window), so it stays in the
JVM, and it reads only the user buckets the batch touches.  Rewriting a batch folder on replay
gives the same rows, so a restarted query neither loses nor doubles events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelwise.operators.ranking import top_n_per_group

STATE_BUCKETS = 64
EVENT_COLS = ["uid", "log_offset", "mid", "score", "timestamp"]


def user_bucket(col: str = "uid"):
    return F.pmod(F.xxhash64(col), F.lit(STATE_BUCKETS)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def latest_rows(state: DataFrame) -> DataFrame:
    """Each user's rows from the latest batch that touched them."""
    latest = state.groupBy("uid").agg(F.max("batch_id").alias("batch_id"))
    return state.join(latest, ["uid", "batch_id"])


class RecentStateTable:
    """The latest ``k`` events per user by (timestamp, offset) and the event of the largest offset.

    ``compact_every`` batches, the current rows of all users are written once to
    ``{path}_snapshots/upto=N``; later merges read that snapshot plus the batches after it, so
    the work of a merge does not grow with the age of the stream.  Old batch folders are left in
    place for the owner's retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = 20, compact_every: int | None = 50):
        self.spark, self.path, self.k, self.compact_every = spark, path, k, compact_every
        self.snapshots = f"{path}_snapshots"

    def _latest_snapshot(self, before: int) -> int | None:
        """Largest snapshot id below ``before`` that was completely written."""
        if not _exists(self.spark, self.snapshots):
            return None
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.snapshots)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        ids = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                n = int(name[len("upto="):])
                if n < before:
                    ids.append(n)
        return max(ids) if ids else None

    def _state_before(self, batch_id: int) -> DataFrame | None:
        """All users' rows as of the end of batch ``batch_id - 1``."""
        if not _exists(self.spark, self.path):
            return None
        snap = self._latest_snapshot(batch_id)
        batches = self.spark.read.parquet(self.path).where(F.col("batch_id") < batch_id)
        if snap is None:
            return batches
        batches = batches.where(F.col("batch_id") > snap)
        snapshot = self.spark.read.parquet(f"{self.snapshots}/upto={snap}")
        return snapshot.unionByName(batches)

    def _prior(self, touched: DataFrame, batch_id: int) -> DataFrame | None:
        state = self._state_before(batch_id)
        if state is None:
            return None
        buckets = [r[0] for r in touched.select(user_bucket().alias("b")).distinct().collect()]
        state = state.where(F.col("ubucket").isin(buckets)).join(touched, "uid", "left_semi")
        return latest_rows(state)

    def compact(self, upto: int) -> None:
        """Write every user's rows as of batch ``upto`` into one snapshot."""
        state = self._state_before(upto + 1)
        if state is not None:
            latest_rows(state).write.mode("overwrite").partitionBy("ubucket").parquet(f"{self.snapshots}/upto={upto}")

    def merge(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Fold a batch of valid events into the state; returns the touched users' new rows
        (uid, rank, log_offset, mid, score, timestamp, last_offset, last_mid)."""
        new = events.select(*EVENT_COLS).dropDuplicates(["uid", "log_offset"])
        touched = new.select("uid").distinct()
        prior = self._prior(touched, batch_id)
        pool, lasts = new, new.select("uid", F.struct("log_offset", "mid").alias("_l"))
        if prior is not None:
            pool = pool.unionByName(prior.select(*EVENT_COLS))
            lasts = lasts.unionByName(prior.select("uid", F.struct(F.col("last_offset").alias("log_offset"),
                                                                    F.col("last_mid").alias("mid")).alias("_l")))
        last = lasts.groupBy("uid").agg(F.max_by("_l", "_l.log_offset").alias("_l"))
        top = top_n_per_group(pool.dropDuplicates(["uid", "log_offset"]), ["uid"],
                              [F.desc("timestamp"), F.desc("log_offset")], self.k)
        rows = top.join(last, "uid").select(
            "uid", F.col("rank").cast("int"), "log_offset", "mid", "score", "timestamp",
            F.col("_l.log_offset").alias("last_offset"), F.col("_l.mid").alias("last_mid"),
            user_bucket().alias("ubucket"))
        target = f"{self.path}/batch_id={batch_id}"
        rows.write.mode("overwrite").partitionBy("ubucket").parquet(target)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)
        return self.spark.read.parquet(target).withColumn("batch_id", F.lit(batch_id))

    def current(self) -> DataFrame:
        """Every user's current rows."""
        return latest_rows(self._state_before(2**62))
