"""Streaming jobs over the rating log: extraction, parsing, recent-ratings state and live
recommendations, each run to the end of the available input with a checkpoint, so a stopped
job resumes where it left off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelwise.operators import serving
from reelwise.operators.catalog import genre_top_movies
from reelwise.operators.ranking import top_n_per_group
from reelwise.functions.text import clean_text
from reelwise.functions.times import YEAR_9999, YEAR_ONE, epoch_seconds_utc, epoch_to_yearmonth
from reelwise.operators.similarity import Similarity
from reelwise.session import run_dir
from reelwise.sources.sinks import path_exists
from reelwise.sources.tables import read_table
from reelwise.streaming import ratings as R
from reelwise.streaming.snapshots import ListSnapshots
from reelwise.streaming.state_table import STATE_BUCKETS, RecentStateTable, latest_rows, user_bucket

# Cosine threshold of the similar-film lists and of the scoring step.
SIM_THRESHOLD = 0.2
CANDIDATES = 20


def _run(query_writer, checkpoint: str, every: str | None = None) -> None:
    """Run to the end of the input, or for good with a new batch ``every`` so often."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    q = query_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    q.awaitTermination()
    if q.exception():
        raise RuntimeError(str(q.exception()))


def _latest_batch(df: DataFrame, key: str = "uid") -> DataFrame:
    """Rows of each key's latest batch, for tables kept as one folder per batch."""
    latest = df.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return df.join(latest, [key, "batch_id"])


def _once_per_offset(payloads: DataFrame, dedup_within: str | None) -> DataFrame:
    """Drop repeated deliveries of a log offset.  Without ``dedup_within`` every offset seen is
    remembered (exact for any delivery order); with it, e.g. '2 days', offsets are forgotten once
    the watermark on ``logged_at`` passes them, which bounds the state when repeats are known to
    arrive within that delay."""
    if dedup_within is None:
        return payloads.dropDuplicates(["log_offset"])
    event_time = F.timestamp_seconds(epoch_seconds_utc("logged_at", payloads.schema["logged_at"].dataType))
    return (payloads.withColumn("_event_time", event_time).withWatermark("_event_time", dedup_within)
            .dropDuplicatesWithinWatermark(["log_offset"]).drop("_event_time"))


def extract_stream(spark: SparkSession, folder: str, glob: str, out: str, files_per_batch: int | None = None,
                   dedup_within: str | None = None) -> str:
    """Forward marked records once per log offset to a Parquet output stream."""
    stream = R.read_log_stream(spark, folder, glob, files_per_batch)
    forwarded = _once_per_offset(R.extract_payloads(stream), dedup_within).select("log_offset", "key", "payload")
    _run(forwarded.writeStream.format("parquet").option("path", f"{out}/forwarded"), f"{out}/_checkpoint")
    return f"{out}/forwarded"


def rating_log_extract(spark: SparkSession, base: str) -> DataFrame:
    """Rating records of the log stream, forwarded once each with their payload."""
    return spark.read.parquet(extract_stream(spark, base, "rating_log.parquet", run_dir(spark, "rating_log_extract")))


RATING_LOG_EXTRACT_SQL = """
SELECT DISTINCT log_offset, 'log' AS key, split_part(line, 'USER_RATING_LOG_PREFIX', 2) AS payload
FROM rating_log WHERE contains(line, 'USER_RATING_LOG_PREFIX')
"""


def parse_stream(spark: SparkSession, folder: str, glob: str, out: str, files_per_batch: int | None = None,
                 dedup_within: str | None = None) -> str:
    """Typed rating events to ``{out}/events``; malformed payloads to ``{out}/quarantine``."""
    stream = R.read_log_stream(spark, folder, glob, files_per_batch)
    payloads = _once_per_offset(R.extract_payloads(stream), dedup_within)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        valid, invalid = R.parse_events(df)
        valid.write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")
        invalid.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        df.unpersist()

    _run(payloads.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    return f"{out}/events"


def rating_stream_parse(spark: SparkSession, base: str) -> DataFrame:
    """Valid typed rating events of the log stream; malformed payloads are quarantined."""
    events = parse_stream(spark, base, "rating_log.parquet", run_dir(spark, "rating_stream_parse"))
    return spark.read.parquet(events).drop("batch_id")


VALID_EVENTS_SQL = """
WITH p AS (SELECT DISTINCT log_offset, logged_at, split_part(line, 'USER_RATING_LOG_PREFIX', 2) AS payload
           FROM rating_log WHERE contains(line, 'USER_RATING_LOG_PREFIX')),
     f AS (SELECT log_offset, logged_at, string_split(payload, '|') AS f FROM p)
SELECT log_offset, f[1]::BIGINT AS uid, f[2]::BIGINT AS mid, f[3]::DOUBLE AS score, f[4]::BIGINT AS timestamp, logged_at
FROM f WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
  AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

RATING_STREAM_PARSE_SQL = VALID_EVENTS_SQL


def recent_stream(spark: SparkSession, folder: str, glob: str, out: str, files_per_batch: int | None = None,
                  state: str = "table", compact_every: int | None = 50) -> str:
    """Per-user recent-ratings state over the stream.

    ``state='table'`` keeps the bounded state as a table merged per batch with DataFrame joins
    and a group-limited window; ``state='pandas'`` keeps it in the streaming state store with
    ``applyInPandasWithState``.  Both store each batch's touched users under ``{out}/recent``.
    """
    valid, _ = R.parse_events(R.extract_payloads(R.read_log_stream(spark, folder, glob, files_per_batch)))
    if state == "pandas":
        rows = R.with_recent_state(valid)

        def write_batch(df: DataFrame, batch_id: int) -> None:
            df.where(F.col("kind") == "recent").select("uid", "rank", "mid", "score", "timestamp") \
                .write.mode("overwrite").parquet(f"{out}/recent/batch_id={batch_id}")

        _run(rows.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
        return f"{out}/recent"

    table = RecentStateTable(spark, f"{out}/recent", R.RECENT_K, compact_every)
    _run(valid.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id)), f"{out}/_checkpoint")
    return f"{out}/recent"


def read_recent(spark: SparkSession, path: str) -> DataFrame:
    return latest_rows(spark.read.parquet(path)).select("uid", "rank", "mid", "score", "timestamp")


def stream_recent_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each user's 20 latest rating events after the whole stream, kept as streaming state."""
    return read_recent(spark, recent_stream(spark, base, "rating_log.parquet", run_dir(spark, "stream_recent_ratings")))


STREAM_RECENT_RATINGS_SQL = f"""
SELECT uid, CAST(rank AS INTEGER) AS rank, mid, score, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, log_offset DESC) AS rank
  FROM ({VALID_EVENTS_SQL})) WHERE rank <= 20
"""


def _sims(spark: SparkSession, base: str, threshold: float) -> Similarity:
    vectors = read_table(spark, base, "embeddings").select(F.col("vec_id").alias("mid"), F.col("embedding").alias("vec"))
    return Similarity(vectors, threshold)


def live_recommendations(spark: SparkSession, folder: str, glob: str, ratings: DataFrame, sims: Similarity,
                         out: str, threshold: float = SIM_THRESHOLD, k: int = CANDIDATES,
                         files_per_batch: int | None = None, fold_every: int = 50) -> str:
    """Live job: per batch, each touched user's list is rebuilt from the film of their latest
    event: its unseen neighbours, scored by the user's recent ratings.  Every touched user's
    row in ``{out}/recs/batch_id=N`` is replaced, even by an empty list; a replayed batch
    rewrites the same folder, so replays are harmless.  Users are spread over buckets, and a batch
    reads only the films of its users' buckets.  Similarities are computed from the films' factors, for
    the batch's own films only.  ``fold_every`` batches, the stored lists and films are folded into a
    snapshot, so no batch reads many old folders."""
    history = ratings.select("uid", "mid", user_bucket().alias("ubucket")).repartition(STATE_BUCKETS, "ubucket").distinct()
    history.sortWithinPartitions("ubucket", "uid").write.mode("overwrite").partitionBy("ubucket").parquet(f"{out}/history")
    valid, _ = R.parse_events(R.extract_payloads(R.read_log_stream(spark, folder, glob, files_per_batch)))
    table = RecentStateTable(spark, f"{out}/state", R.RECENT_K)
    stored = ListSnapshots(spark, out)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        df.select("uid", "mid").withColumn("ubucket", user_bucket()) \
            .write.mode("overwrite").partitionBy("ubucket").parquet(f"{out}/seen/source=batch-{batch_id:010d}")
        state = table.merge(df, batch_id)
        last = state.select("uid", F.col("last_mid").alias("mid")).distinct()
        recent = state.select("uid", "mid", "score")
        buckets = [r[0] for r in last.select(user_bucket().alias("b")).distinct().collect()]
        rated = spark.read.schema("uid long, mid long, ubucket int").parquet(f"{out}/history").where(F.col("ubucket").isin(buckets))
        seen = rated.select("uid", "mid").unionByName(stored.seen_films(buckets, batch_id)).join(last.select("uid"), "uid", "left_semi")
        cands = serving.unseen_candidates(last, sims, seen, k)
        scored = serving.score_by_factors(cands, recent, sims._replace(threshold=threshold))
        ranked = top_n_per_group(scored, ["uid"], [F.desc("score"), F.asc("mid")], None)
        touched = last.select("uid").join(serving.pack_lists(ranked, "uid"), "uid", "left").select(
            "uid", F.coalesce(serving.recs_text("recs"), F.lit("")).alias("recs"))
        touched.write.mode("overwrite").parquet(f"{out}/recs/batch_id={batch_id}")
        if (batch_id + 1) % fold_every == 0:
            stored.fold()
        df.unpersist()

    _run(valid.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint")
    return f"{out}/recs"


def read_stored_recs(spark: SparkSession, path: str) -> DataFrame:
    """The stored list table: each user's row from their latest batch."""
    return _latest_batch(spark.read.parquet(path)).select("uid", "recs")


def _live(spark: SparkSession, base: str, job: str) -> str:
    """Run the live job over the whole log; returns its output folder."""
    out = run_dir(spark, job)
    live_recommendations(spark, base, "rating_log.parquet", read_table(spark, base, "ratings"), _sims(spark, base, SIM_THRESHOLD), out)
    return out


def stream_recs_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The stored live-recommendation table: one packed 'mid:score|...' row per user."""
    return read_stored_recs(spark, f"{_live(spark, base, 'stream_recs_upsert')}/recs")


def streaming_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Each user's live list after the whole stream, as rows."""
    return serving.unpack_recs_text(read_stored_recs(spark, f"{_live(spark, base, 'streaming_recommendations')}/recs"))


def stored_list_compaction(spark: SparkSession, base: str) -> DataFrame:
    """One row a user with their live list and the films they rated in the log, folded from the live
    job's batches."""
    stored = ListSnapshots(spark, _live(spark, base, "stored_list_compaction"))
    stored.fold()
    return stored.table.current()[1].select("uid", "recs", "seen")


def unpack_stream_recs(spark: SparkSession, base: str) -> DataFrame:
    """The stored packed lists turned back into rows, the first 10 per user."""
    return serving.unpack_recs_text(read_stored_recs(spark, f"{_live(spark, base, 'unpack_stream_recs')}/recs"), n=10)


def live_recs_for_users(lists: DataFrame, users: DataFrame, movies: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """Every user's first ``n`` live recommendations from the stored ``lists``, or those of a preferred genre in
    ``top`` when the live list is empty, with film names.  Nothing is computed anew."""
    live = serving.stored_recs(lists, "uid", users, n).withColumn("source", F.lit("stream"))
    without = users.join(live.select("uid").distinct(), "uid", "left_anti")
    fallback = serving.genre_fallback(without, top, n).select("uid", "rank", "mid", "score").withColumn("source", F.lit("genre"))
    names = movies.dropDuplicates(["mid"]).select("mid", clean_text("name", null_as_empty=False).alias("name"))
    both = live.unionByName(fallback)
    return both.join(names, "mid", "left").select("uid", "rank", "mid", "score", "name", "source")


def stream_recs_for_users(spark: SparkSession, base: str) -> DataFrame:
    """The first ten live recommendations of every registered user after the whole stream."""
    users, movies, ratings = (read_table(spark, base, name) for name in ("users", "movies", "ratings"))
    lists = ListSnapshots(spark, _live(spark, base, "stream_recs_for_users")).lists()
    return live_recs_for_users(lists, users, movies, genre_top_movies(movies, ratings))


STREAMING_RECOMMENDATIONS_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}),
     v AS (SELECT vec_id AS mid, embedding::DOUBLE[] AS e, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS nrm
           FROM embeddings),
     sims AS (SELECT * FROM (SELECT a.mid, b.mid AS sim_mid, list_dot_product(a.e, b.e) / (a.nrm * b.nrm) AS sim
              FROM v a JOIN v b ON a.mid <> b.mid AND a.nrm > 0 AND b.nrm > 0) WHERE sim > 0.2),
     last AS (SELECT uid, arg_max(mid, log_offset) AS m FROM ev GROUP BY uid),
     seen AS (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM ev),
     cand AS (SELECT l.uid, s.sim_mid AS c FROM last l JOIN sims s ON s.mid = l.m
              WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.uid = l.uid AND x.mid = s.sim_mid)
              QUALIFY row_number() OVER (PARTITION BY l.uid ORDER BY s.sim DESC, s.sim_mid) <= 20),
     recent AS (SELECT uid, mid, score FROM ev
                QUALIFY row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, log_offset DESC) <= 20),
     u AS (SELECT c.uid, c.c, s.sim, r.score FROM cand c JOIN recent r ON r.uid = c.uid
           JOIN sims s ON s.mid = c.c AND s.sim_mid = r.mid),
     scored AS (SELECT uid, c AS mid,
                       avg(sim * score) + log2(greatest(count(*) FILTER (WHERE score > 3), 1))
                       - log2(greatest(count(*) FILTER (WHERE NOT score > 3), 1)) AS score FROM u GROUP BY uid, c)
SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS INTEGER) AS rank, mid, score FROM scored
"""

STORED_LIST_COMPACTION_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}), live AS ({STREAMING_RECOMMENDATIONS_SQL}),
     lists AS (SELECT uid, list(struct_pack(mid := mid, score := score) ORDER BY rank) AS recs FROM live GROUP BY uid)
SELECT uid, coalesce(any_value(recs), []) AS recs, list(DISTINCT mid ORDER BY mid) AS seen
FROM ev LEFT JOIN lists USING (uid) GROUP BY uid
"""

UNPACK_STREAM_RECS_SQL = f"SELECT * FROM ({STREAMING_RECOMMENDATIONS_SQL}) WHERE rank <= 10"


STREAM_RECS_FOR_USERS_SQL = f"""
WITH live AS ({STREAMING_RECOMMENDATIONS_SQL}),
     g(genre) AS (VALUES ('Action'), ('Adventure'), ('Animation'), ('Comedy'), ('Crime'), ('Documentary'), ('Drama'),
                         ('Family'), ('Fantasy'), ('Foreign'), ('History'), ('Horror'), ('Music'), ('Mystery'), ('Romance'),
                         ('Science'), ('Tv'), ('Thriller'), ('War'), ('Western')),
     f AS (SELECT DISTINCT mid, coalesce(genres, '') AS genres FROM movies),
     a AS (SELECT mid, avg(score) AS score FROM ratings WHERE score IS NOT NULL GROUP BY mid),
     s AS (SELECT g.genre, f.mid, a.score FROM f JOIN g ON contains(lower(f.genres), lower(g.genre)) JOIN a ON a.mid = f.mid),
     t AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, mid) AS INTEGER) AS rank, mid, score
           FROM s QUALIFY rank <= 10),
     lu AS (SELECT uid, rank, mid, score FROM live WHERE rank <= 10 AND uid IN (SELECT uid FROM users)),
     fb AS (SELECT u.uid, t.rank, t.mid, t.score FROM users u
            JOIN t ON lower(t.genre) = lower(u.genres[(u.uid % len(u.genres) + len(u.genres)) % len(u.genres) + 1])
            WHERE u.genres IS NOT NULL AND len(u.genres) > 0 AND u.uid NOT IN (SELECT uid FROM lu)),
     names AS (SELECT DISTINCT mid, regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS name FROM movies),
     x AS (SELECT uid, rank, mid, score, 'stream' AS source FROM lu UNION ALL SELECT uid, rank, mid, score, 'genre' FROM fb)
SELECT x.uid, x.rank, x.mid, x.score, names.name, x.source FROM x LEFT JOIN names USING (mid)
"""


def ingest_text_log(spark: SparkSession, folder: str, out: str, every: str | None = None,
                    files_per_batch: int | None = None) -> str:
    """Follow the plain-text log files of ``folder`` and append every rating in them to ``{out}/ratings``;
    malformed payloads go to ``{out}/quarantine``.

    Stops at the end of the files, or takes up new ones ``every`` so often, such as ``"2 seconds"``.  A
    restarted job goes on where it stopped; a batch that is repeated replaces its own folder, so no
    rating is lost or doubled.  Only a line feed ends a record.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    log = reader.text(folder).select(F.lit(None).cast("long").alias("log_offset"), F.lit(None).cast("timestamp").alias("logged_at"),
                                     F.col("value").alias("line"))

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        valid, invalid = R.parse_events(df)
        valid.select("uid", "mid", "score", "timestamp").write.mode("overwrite").parquet(f"{out}/ratings/batch_id={batch_id}")
        invalid.select("payload").write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        df.unpersist()

    _run(R.extract_payloads(log).writeStream.foreachBatch(write_batch), f"{out}/_checkpoint", every)
    return f"{out}/ratings"


def monthly_sums(ratings: DataFrame) -> DataFrame:
    """``mid, yearmonth, n, scored, total``: sums that can be added up over any parts of the ratings."""
    return ratings.groupBy("mid", epoch_to_yearmonth("timestamp").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.sum("score").alias("total"))


def film_statistics_stream(spark: SparkSession, folder: str, glob: str, ratings: DataFrame, out: str,
                           files_per_batch: int | None = None, every: str | None = None) -> str:
    """Keep rating statistics per film current while ratings stream in.

    The sums of ``ratings`` are stored once; each batch adds a small table of its own sums, which a
    repeated batch replaces.  A rating that ``ratings`` holds already is not counted again, so a
    restarted job must be given the same rows as at first.
    """
    sums = f"{out}/sums"
    if not path_exists(spark, f"{sums}/part=history/_SUCCESS"):
        monthly_sums(ratings).write.mode("overwrite").parquet(f"{sums}/part=history")
    valid, _ = R.parse_events(_once_per_offset(R.extract_payloads(R.read_log_stream(spark, folder, glob, files_per_batch)), None))
    rating = ["uid", "mid", "score", "timestamp"]

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = df.select(*rating).persist()
        first, last = df.agg(F.min("timestamp"), F.max("timestamp")).first()
        # The scan skips what lies outside the batch's time, and keeps only rows that the batch has too.
        counted = (ratings.select(*rating).where(F.col("timestamp").between(F.lit(first), F.lit(last)))
                   .join(df, rating, "left_semi").distinct())
        monthly_sums(df.join(counted, rating, "left_anti")).write.mode("overwrite").parquet(f"{sums}/part=batch-{batch_id}")
        df.unpersist()

    _run(valid.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint", every)
    return sums


def read_film_statistics(spark: SparkSession, path: str) -> DataFrame:
    """Ratings per film and month, and count and mean of all ratings of the film."""
    months = spark.read.parquet(path).groupBy("mid", "yearmonth").agg(*[F.sum(c).alias(c) for c in ("n", "scored", "total")])
    film = Window.partitionBy("mid")  # a row for each month at most
    return months.select("mid", "yearmonth", F.col("n").alias("month_count"), F.sum("n").over(film).alias("count"),
                         F.try_divide(F.sum("total").over(film), F.sum("scored").over(film)).alias("avg"))


def live_film_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Counts, monthly counts and averages per film after the whole log stream."""
    return read_film_statistics(spark, film_statistics_stream(
        spark, base, "rating_log.parquet", read_table(spark, base, "ratings"), run_dir(spark, "live_film_statistics")))


LIVE_FILM_STATISTICS_SQL = f"""
WITH e AS ({VALID_EVENTS_SQL}),
     a AS (SELECT uid, mid, score, timestamp FROM ratings UNION ALL
           SELECT uid, mid, score, timestamp FROM e ANTI JOIN ratings USING (uid, mid, score, timestamp)),
     m AS (SELECT mid, CASE WHEN timestamp BETWEEN {YEAR_ONE} AND {YEAR_9999} THEN
                  CAST(year(make_timestamp(timestamp * 1000000)) * 100 + month(make_timestamp(timestamp * 1000000)) AS INTEGER) END AS yearmonth,
                  count(*) AS month_count, count(score) AS scored, sum(score) AS total FROM a GROUP BY ALL)
SELECT mid, yearmonth, month_count, CAST(sum(month_count) OVER film AS BIGINT) AS count,
       sum(total) OVER film / nullif(sum(scored) OVER film, 0) AS avg
FROM m WINDOW film AS (PARTITION BY mid)
"""
