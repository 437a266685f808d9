"""Recommendation jobs: item similarity, candidate generation and scoring, factorisation
training and its outputs, and the stored-list serving queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from reelwise.functions.times import utc_date
from reelwise.operators import als as A
from reelwise.operators import backtest, fold_in, serving
from reelwise.operators.catalog import clean_movies, distinct_movies, genre_top_movies
from reelwise.operators.similarity import Similarity, item_similarity as _item_similarity
from reelwise.operators.similarity import item_similarity_lsh as _item_similarity_lsh
from reelwise.session import ensure_checkpoint_dir, run_dir
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table
from reelwise.sources.versions import VersionedTable
from reelwise.streaming.ratings import recent_from_events, valid_events
from reelwise.plans.stream_jobs import VALID_EVENTS_SQL

SIM_THRESHOLD = 0.2
OFFLINE_THRESHOLD = 0.6
#: Stored lists of recommendations, a row a user.
USER_LISTS = "uid long, recs array<struct<mid: long, score: double>>"


def factor_vectors(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "embeddings").select(F.col("vec_id").alias("mid"), F.col("embedding").alias("vec"))


def item_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Every ordered pair of different items with factor cosine above 0.2, exact."""
    return _item_similarity(factor_vectors(spark, base), SIM_THRESHOLD)


ITEM_SIMILARITY_SQL = """
WITH v AS (SELECT vec_id AS mid, embedding::DOUBLE[] AS e FROM embeddings),
     n AS (SELECT mid, e, sqrt(list_dot_product(e, e)) AS nrm FROM v)
SELECT * FROM (SELECT a.mid, b.mid AS sim_mid, list_dot_product(a.e, b.e) / (a.nrm * b.nrm) AS sim
               FROM n a JOIN n b ON a.mid <> b.mid AND a.nrm > 0 AND b.nrm > 0) WHERE sim > 0.2
"""


def item_similarity_lsh(spark: SparkSession, base: str) -> DataFrame:
    """Approximate item similarity above 0.2 by random-projection LSH: exact sims, no false pairs."""
    return _item_similarity_lsh(factor_vectors(spark, base), SIM_THRESHOLD)


def _seen(ratings: DataFrame, events: DataFrame) -> DataFrame:
    return ratings.select("uid", "mid").unionByName(events.select("uid", "mid"))


def _similar_to_logged(spark: SparkSession, base: str, events: DataFrame) -> DataFrame:
    """Films similar to those in the log, computed once: the pairs are kept in the checkpoint folder."""
    ensure_checkpoint_dir(spark)
    return _item_similarity(factor_vectors(spark, base), SIM_THRESHOLD, of=events).checkpoint()


def unseen_candidates(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """For each (user, film) rated in the log, the k most similar films the user never rated."""
    events = valid_events(read_table(spark, base, "rating_log"))
    sims = Similarity(factor_vectors(spark, base), SIM_THRESHOLD)
    return serving.unseen_candidates(events, sims, _seen(read_table(spark, base, "ratings"), events), k)


_SIMS_SQL = """
v AS (SELECT vec_id AS mid, embedding::DOUBLE[] AS e, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS nrm
      FROM embeddings),
sims AS (SELECT * FROM (SELECT a.mid, b.mid AS sim_mid, list_dot_product(a.e, b.e) / (a.nrm * b.nrm) AS sim
         FROM v a JOIN v b ON a.mid <> b.mid AND a.nrm > 0 AND b.nrm > 0) WHERE sim > 0.2)
"""

_CANDIDATES_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}), {_SIMS_SQL},
     trig AS (SELECT DISTINCT uid, mid FROM ev),
     seen AS (SELECT uid, mid FROM ratings UNION SELECT uid, mid FROM ev),
     cand AS (SELECT t.uid, t.mid, s.sim_mid, s.sim FROM trig t JOIN sims s ON s.mid = t.mid
              WHERE NOT EXISTS (SELECT 1 FROM seen x WHERE x.uid = t.uid AND x.mid = s.sim_mid)
              QUALIFY row_number() OVER (PARTITION BY t.uid, t.mid ORDER BY s.sim DESC, s.sim_mid) <= 20)
"""

UNSEEN_CANDIDATES_SQL = f"""{_CANDIDATES_SQL}
SELECT uid, mid, CAST(row_number() OVER (PARTITION BY uid, mid ORDER BY sim DESC, sim_mid) AS INTEGER) AS rank, sim_mid, sim
FROM cand
"""

SCORE_CANDIDATES_SQL = f"""{_CANDIDATES_SQL},
     recent AS (SELECT uid, mid, score FROM ev
                QUALIFY row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, log_offset DESC) <= 20),
     c AS (SELECT DISTINCT uid, sim_mid AS cand FROM cand),
     u AS (SELECT c.uid, c.cand, s.sim, r.score FROM c JOIN recent r ON r.uid = c.uid
           JOIN sims s ON s.mid = c.cand AND s.sim_mid = r.mid)
SELECT uid, cand AS mid, avg(sim * score) + log2(greatest(count(*) FILTER (WHERE score > 3), 1))
       - log2(greatest(count(*) FILTER (WHERE NOT score > 3), 1)) AS score, count(*) AS n_used
FROM u GROUP BY uid, cand
"""


def score_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Candidates scored by similarity-weighted recent ratings with log bonus and penalty."""
    events = valid_events(read_table(spark, base, "rating_log"))
    sims = Similarity(factor_vectors(spark, base), SIM_THRESHOLD)
    cands = serving.unseen_candidates(events, sims, _seen(read_table(spark, base, "ratings"), events), 20)
    return serving.score_by_factors(cands, recent_from_events(events), sims)


def live_recs_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How often the live recommendations already listed the film that a user rated next, by month."""
    log = read_table(spark, base, "rating_log")
    events = valid_events(log)
    outcomes = backtest.live_list_hits(events, read_table(spark, base, "ratings"), _similar_to_logged(spark, base, events), SIM_THRESHOLD)
    return backtest.hit_rates(outcomes, F.trunc(utc_date("logged_at", log.schema["logged_at"].dataType), "month"))


LIVE_RECS_BACKTEST_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}), {_SIMS_SQL},
     prior AS (SELECT e.log_offset AS o, e.uid, e.timestamp AS t, p.log_offset, p.mid, p.score, p.timestamp
               FROM ev e JOIN ev p ON p.uid = e.uid AND p.log_offset < e.log_offset),
     last AS (SELECT o, uid, t, arg_max(mid, log_offset) AS m FROM prior GROUP BY ALL),
     recent AS (SELECT o, mid, score FROM prior
                QUALIFY row_number() OVER (PARTITION BY o ORDER BY timestamp DESC, log_offset DESC) <= 20),
     cand AS (SELECT l.o, s.sim_mid AS c FROM last l JOIN sims s ON s.mid = l.m
              WHERE NOT EXISTS (SELECT 1 FROM prior p WHERE p.o = l.o AND p.mid = s.sim_mid)
                AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.uid = l.uid AND r.mid = s.sim_mid AND r.timestamp < l.t)
              QUALIFY row_number() OVER (PARTITION BY l.o ORDER BY s.sim DESC, s.sim_mid) <= 20),
     scored AS (SELECT c.o, c.c, avg(s.sim * r.score) + log2(greatest(count(*) FILTER (WHERE r.score > 3), 1))
                       - log2(greatest(count(*) FILTER (WHERE NOT r.score > 3), 1)) AS score
                FROM cand c JOIN recent r ON r.o = c.o JOIN sims s ON s.mid = c.c AND s.sim_mid = r.mid GROUP BY c.o, c.c),
     lists AS (SELECT o, c, row_number() OVER (PARTITION BY o ORDER BY score DESC, c) AS rank FROM scored),
     judged AS (SELECT e.logged_at, l.o IN (SELECT o FROM lists) AS with_list, x.rank
                FROM last l JOIN ev e ON e.log_offset = l.o LEFT JOIN lists x ON x.o = l.o AND x.c = e.mid)
SELECT CAST(date_trunc('month', logged_at) AS DATE) AS month, count(*) AS events, count(*) FILTER (WHERE with_list) AS with_list,
       count(rank) AS hits, count(rank) / count(*) AS hit_rate, sum(coalesce(1 / rank, 0)) / count(*) AS mean_reciprocal_rank
FROM judged GROUP BY 1
"""


# ---------------------------------------------------------------- factorisation

QUERY_RANK = 10
QUERY_ITERS = 10
QUERY_REG = 0.1


def _trained(spark: SparkSession, base: str, rank: int = QUERY_RANK, iters: int = QUERY_ITERS, reg: float = QUERY_REG):
    return A.als_train(read_table(spark, base, "ratings"), rank, iters, reg, seed=42)


def als_user_recs(spark: SparkSession, base: str) -> DataFrame:
    """Top 20 predicted films per user, rated films included."""
    model, maps = _trained(spark, base)
    return A.als_user_recs(model, maps, 20)


def als_predict(spark: SparkSession, base: str) -> DataFrame:
    """Predicted score for every rated (user, film) pair."""
    model, maps = _trained(spark, base)
    pairs = read_table(spark, base, "ratings").select("uid", "mid").distinct()
    return A.als_predict(model, maps, pairs)


def rating_error(spark: SparkSession, base: str) -> DataFrame:
    """Training MSE and RMSE, one term per rating row with a score."""
    model, maps = _trained(spark, base)
    ratings = A.rated(read_table(spark, base, "ratings"))
    return A.rating_error(A.with_predictions(model, maps, ratings.select("uid", "mid", "score")))


def als_holdout_error(spark: SparkSession, base: str) -> DataFrame:
    """How well the factorisation predicts ratings that it hasn't seen, for our own rating history and
    for the partner's."""
    errors = [A.holdout_error(read_table(spark, base, name)).select(F.lit(name).alias("source"), "*")
              for name in ("ratings", "partner_ratings")]
    return errors[0].unionByName(errors[1])


def offline_als_recommendations(spark: SparkSession, base: str, rank: int = 200, iters: int = 10,
                                reg: float = 0.01) -> DataFrame:
    """Offline job: rank-200 factorisation of all ratings; stores each user's top 20 films (a versioned
    table that ``refresh_lists`` can update), each film's factors and its similar films (factor
    cosine above 0.6); returns the user lists as rows."""
    model, maps = A.als_train(read_table(spark, base, "ratings"), rank, iters, reg, seed=42)
    out = run_dir(spark, "offline_als_recommendations")
    user_lists = VersionedTable(spark, f"{out}/user_recs", USER_LISTS)
    user_lists.publish(serving.pack_lists(A.als_user_recs(model, maps, 20), "uid").repartitionByRange("uid").sortWithinPartitions("uid"), 0)
    factors = A.item_factors(model, maps)
    write_table(factors, f"{out}/film_factors", cluster_by=["mid"])
    sims = _item_similarity(factors, OFFLINE_THRESHOLD)
    movie_recs = sims.select("mid", F.col("sim_mid").alias("rec"), "sim")
    ranked = movie_recs.withColumn("rank", F.row_number().over(
        Window.partitionBy("mid").orderBy(F.desc("sim"), F.asc("rec"))))
    write_table(serving.pack_lists(ranked, "mid", item="rec", score="sim"), f"{out}/movie_recs", cluster_by=["mid"])
    stored = user_lists.current()[1]
    return serving.stored_recs(stored, "uid", stored.select("uid"), 20)


def refresh_lists(lists: VersionedTable, ratings: DataFrame, users: DataFrame, factors: DataFrame, rank: int, reg: float,
                  k: int = 20) -> None:
    """Give every user of ``users`` a new list of ``k`` films in the stored ``lists``, from all their ``ratings`` and
    the stored film factors; other users keep theirs.  Nothing is trained."""
    ensure_checkpoint_dir(lists.spark)
    usable = fold_in.usable_factors(factors, rank)
    own = fold_in.user_factors(ratings.join(users.select("uid").distinct(), "uid", "left_semi"), usable, reg).checkpoint()
    fresh = serving.pack_lists(fold_in.best_films(own, usable, k), "uid")
    number, stored = lists.current()
    rows = fold_in.replace_lists(stored, fresh, users)
    lists.publish(rows.repartitionByRange("uid").sortWithinPartitions("uid"), number + 1)


def refresh_user_recs(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """New top-20 lists for everyone with a rating in the log, new users included, from the stored film
    factors; the lists are replaced in the table at ``stored``, by default a new one."""
    events = valid_events(read_table(spark, base, "rating_log"))
    rating = ["uid", "mid", "score", "timestamp"]
    ratings = read_table(spark, base, "ratings").select(*rating)
    # A rating is stored before it is logged, so equal events are counted already.
    counted = ratings.unionByName(events.select(*rating).join(ratings, rating, "left_anti"))
    lists = VersionedTable(spark, stored or f"{run_dir(spark, 'refresh_user_recs')}/user_recs", USER_LISTS)
    refresh_lists(lists, counted, events, factor_vectors(spark, base), rank=64, reg=0.01)
    return serving.stored_recs(lists.current()[1], "uid", events, 20)


def als_parameter_search(spark: SparkSession, base: str) -> DataFrame:
    """Error of every (rank 30..70, regularisation 1 / 0.1 / 0.01) model of 5 iterations; the
    least error is flagged."""
    return A.als_grid_search(read_table(spark, base, "ratings"))


# ---------------------------------------------------------------- serving

def user_cold_start_recs(spark: SparkSession, base: str) -> DataFrame:
    """For users with no rating at all, the genre top list of one of their preferred genres."""
    users = read_table(spark, base, "users")
    ratings = read_table(spark, base, "ratings")
    cold = users.join(ratings.select("uid").distinct(), "uid", "left_anti")
    top = genre_top_movies(read_table(spark, base, "movies"), ratings)
    return serving.genre_fallback(cold, top)


USER_COLD_START_RECS_SQL = """
WITH g(genre) AS (VALUES ('Action'), ('Adventure'), ('Animation'), ('Comedy'), ('Crime'), ('Documentary'), ('Drama'),
                         ('Family'), ('Fantasy'), ('Foreign'), ('History'), ('Horror'), ('Music'), ('Mystery'), ('Romance'),
                         ('Science'), ('Tv'), ('Thriller'), ('War'), ('Western')),
     f AS (SELECT DISTINCT mid, coalesce(genres, '') AS genres FROM movies),
     a AS (SELECT mid, avg(score) AS score FROM ratings WHERE score IS NOT NULL GROUP BY mid),
     s AS (SELECT g.genre, f.mid, a.score FROM f JOIN g ON contains(lower(f.genres), lower(g.genre)) JOIN a ON a.mid = f.mid),
     t AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, mid) AS INTEGER) AS rank, mid, score
           FROM s QUALIFY rank <= 10),
     c AS (SELECT uid, genres[(uid % len(genres) + len(genres)) % len(genres) + 1] AS pick FROM users
           WHERE uid NOT IN (SELECT uid FROM ratings) AND genres IS NOT NULL AND len(genres) > 0)
SELECT c.uid, t.genre, t.rank, t.mid, t.score FROM c JOIN t ON lower(t.genre) = lower(c.pick)
"""


def stored_genre_recs(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first five entries of the stored per-genre lists for every genre users prefer."""
    top = genre_top_movies(read_table(spark, base, "movies"), read_table(spark, base, "ratings"))
    stored = serving.pack_lists(top, "genre")
    keys = read_table(spark, base, "users").select(F.explode("genres").alias("genre")).where("genre IS NOT NULL")
    return serving.stored_recs(stored, "genre", keys, n)


STORED_GENRE_RECS_SQL = """
WITH g(genre) AS (VALUES ('Action'), ('Adventure'), ('Animation'), ('Comedy'), ('Crime'), ('Documentary'), ('Drama'),
                         ('Family'), ('Fantasy'), ('Foreign'), ('History'), ('Horror'), ('Music'), ('Mystery'), ('Romance'),
                         ('Science'), ('Tv'), ('Thriller'), ('War'), ('Western')),
     f AS (SELECT DISTINCT mid, coalesce(genres, '') AS genres FROM movies),
     a AS (SELECT mid, avg(score) AS score FROM ratings WHERE score IS NOT NULL GROUP BY mid),
     s AS (SELECT g.genre, f.mid, a.score FROM f JOIN g ON contains(lower(f.genres), lower(g.genre)) JOIN a ON a.mid = f.mid),
     t AS (SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, mid) AS INTEGER) AS rank, mid, score
           FROM s QUALIFY rank <= 10)
SELECT genre, rank, mid, score FROM t WHERE rank <= 5 AND genre IN (SELECT DISTINCT unnest(genres) FROM users)
"""


def stored_recs_for_users(lists: DataFrame, users: DataFrame, movies: DataFrame, top: DataFrame, n: int = 10) -> DataFrame:
    """Every user's first ``n`` recommendations from the stored ``lists`` with film details, or those of a
    preferred genre in ``top`` when the user has no list.  Nothing is computed anew."""
    recs = serving.stored_recs(lists, "uid", users, n).withColumn("source", F.lit("offline"))
    without = users.join(lists.select("uid"), "uid", "left_anti")
    fallback = serving.genre_fallback(without, top, n).select("uid", "rank", "mid", "score").withColumn("source", F.lit("genre"))
    details = clean_movies(distinct_movies(movies)).select("mid", "name", "genres", "issue")
    return recs.unionByName(fallback).join(details, "mid", "left").select(
        "uid", "rank", "mid", "score", "name", "genres", "issue", "source")


def offline_recs_for_users(spark: SparkSession, base: str) -> DataFrame:
    """Train, store every user's list, and look up the first ten films of every registered user."""
    users, movies, ratings = (read_table(spark, base, name) for name in ("users", "movies", "ratings"))
    model, maps = A.als_train(ratings, QUERY_RANK, QUERY_ITERS, QUERY_REG, seed=42)
    lists = VersionedTable(spark, f"{run_dir(spark, 'offline_recs_for_users')}/user_recs", USER_LISTS)
    lists.publish(serving.pack_lists(A.als_user_recs(model, maps, 20), "uid"), 0)
    return stored_recs_for_users(lists.current()[1], users, movies, genre_top_movies(movies, ratings))
