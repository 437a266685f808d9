"""Rating statistics, catalogue lookups and the statistics batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from reelwise.functions.text import clean_text
from reelwise.operators import catalog
from reelwise.operators.batch import distinct_keys as distinct_keys_of, latest_ratings
from reelwise.operators.ranking import top_n_per_group
from reelwise.session import run_dir
from reelwise.sources import raw
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table

_GENRE_VALUES = ", ".join(f"('{g}')" for g in catalog.GENRES)


def rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows per film over the whole history."""
    return catalog.rating_counts(read_table(spark, base, "ratings"))


RATING_COUNTS_SQL = "SELECT mid, count(*) AS count FROM ratings GROUP BY mid"


def monthly_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows per film and UTC calendar month, newest month first."""
    out = catalog.monthly_rating_counts(read_table(spark, base, "ratings"))
    return out.orderBy(F.desc("yearmonth"), F.desc("count"), F.asc("mid"))


MONTHLY_RATING_COUNTS_SQL = """
SELECT mid, count(*) AS count,
       CAST(year(make_timestamp(timestamp * 1000000)) * 100 + month(make_timestamp(timestamp * 1000000)) AS INTEGER) AS yearmonth
FROM ratings GROUP BY ALL
"""


def average_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Mean of non-null scores per film, no minimum number of votes."""
    return catalog.average_ratings(read_table(spark, base, "ratings"))


AVERAGE_RATINGS_SQL = "SELECT mid, avg(score) AS avg FROM ratings WHERE score IS NOT NULL GROUP BY mid"


def genre_membership(spark: SparkSession, base: str) -> DataFrame:
    """Every film paired with each fixed genre its genres text contains, ignoring case."""
    return catalog.genre_membership(read_table(spark, base, "movies"))


GENRE_MEMBERSHIP_SQL = f"""
WITH g(genre) AS (VALUES {_GENRE_VALUES}),
     f AS (SELECT DISTINCT mid, coalesce(genres, '') AS genres FROM movies)
SELECT g.genre, f.mid FROM f JOIN g ON contains(lower(f.genres), lower(g.genre))
"""


def genre_top_movies(spark: SparkSession, base: str) -> DataFrame:
    """Ten best-rated films in each fixed genre."""
    return catalog.genre_top_movies(read_table(spark, base, "movies"), read_table(spark, base, "ratings"))


GENRE_TOP_MOVIES_SQL = f"""
WITH g(genre) AS (VALUES {_GENRE_VALUES}),
     f AS (SELECT DISTINCT mid, coalesce(genres, '') AS genres FROM movies),
     a AS (SELECT mid, avg(score) AS score FROM ratings WHERE score IS NOT NULL GROUP BY mid),
     s AS (SELECT g.genre, f.mid, a.score FROM f JOIN g ON contains(lower(f.genres), lower(g.genre))
           JOIN a ON a.mid = f.mid)
SELECT genre, CAST(rank AS INTEGER) AS rank, mid, score FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC, mid) AS rank FROM s)
WHERE rank <= 10
"""


def most_rated_movies(spark: SparkSession, base: str) -> DataFrame:
    """The 20 films with the most rating rows."""
    return catalog.most_rated_movies(read_table(spark, base, "ratings"), 20)


MOST_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, mid) AS INTEGER) AS rank, mid, count
FROM (SELECT mid, count(*) AS count FROM ratings GROUP BY mid) QUALIFY rank <= 20
"""


def hot_movies(spark: SparkSession, base: str) -> DataFrame:
    """The 20 busiest film-months, latest month first."""
    return catalog.hot_movies(read_table(spark, base, "ratings"), 20)


HOT_MOVIES_SQL = """
WITH m AS (SELECT mid, count(*) AS count,
             CAST(year(make_timestamp(timestamp * 1000000)) * 100 + month(make_timestamp(timestamp * 1000000)) AS INTEGER) AS yearmonth
           FROM ratings GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY yearmonth DESC, count DESC, mid) AS INTEGER) AS rank, mid, yearmonth, count
FROM m QUALIFY rank <= 20
"""


def newest_movies(spark: SparkSession, base: str) -> DataFrame:
    """The 20 most recently released films by parsed release date."""
    return catalog.newest_movies(read_table(spark, base, "movies"), 20)


def movie_details(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned film rows with their average rating, 0.0 when unrated."""
    return catalog.movie_details(read_table(spark, base, "movies"), read_table(spark, base, "ratings"))


_CLEAN = "regexp_replace(coalesce({c}, ''), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

MOVIE_DETAILS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM movies),
     a AS (SELECT mid, avg(score) AS score FROM ratings WHERE score IS NOT NULL GROUP BY mid)
SELECT f.mid, {_CLEAN.format(c='name')} AS name, {_CLEAN.format(c='genres')} AS genres,
       {_CLEAN.format(c='issue')} AS issue, coalesce(a.score, 0.0) AS score
FROM f LEFT JOIN a USING (mid)
"""


def tag_rollup(spark: SparkSession, base: str) -> DataFrame:
    """Each tagged film's distinct trimmed tags joined by pipes."""
    return catalog.tag_rollup(read_table(spark, base, "tags"))


TAG_ROLLUP_SQL = f"""
WITH t AS (SELECT DISTINCT mid, regexp_replace(tag, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tag FROM tags)
SELECT mid, string_agg(tag, '|' ORDER BY tag COLLATE "C") AS tags FROM t WHERE tag <> '' GROUP BY mid
"""


def movie_tags_lookup(spark: SparkSession, base: str) -> DataFrame:
    """All tag rows of the films that users act on in the request log."""
    tags = read_table(spark, base, "tags")
    actions = read_table(spark, base, "user_actions")
    return catalog.lookup_rows(tags, "mid", actions.select("mid").distinct()).select("uid", "mid", "tag", "timestamp")


MOVIE_TAGS_LOOKUP_SQL = """
SELECT uid, mid, tag, timestamp FROM tags WHERE mid IN (SELECT mid FROM user_actions WHERE mid IS NOT NULL)
"""


def recent_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each user's 20 latest rating rows, newest first."""
    ratings = read_table(spark, base, "ratings")
    top = top_n_per_group(ratings, ["uid"], [F.desc("timestamp"), F.asc("mid"), F.asc_nulls_last("score")], 20)
    return top.select("uid", "rank", "mid", "score", "timestamp")


RECENT_RATINGS_SQL = """
SELECT uid, CAST(rank AS INTEGER) AS rank, mid, score, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY timestamp DESC, mid, score NULLS LAST) AS rank FROM ratings)
WHERE rank <= 20
"""


def distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (uid, mid) pairs of the rating history."""
    return distinct_keys_of(read_table(spark, base, "ratings"), ["uid", "mid"])


DISTINCT_KEYS_SQL = "SELECT DISTINCT uid, mid FROM ratings"


def latest_user_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Each user's current score per film and how many rows the pair has."""
    return latest_ratings(read_table(spark, base, "ratings"))


LATEST_USER_RATINGS_SQL = """
SELECT uid, mid, arg_max(score, (timestamp, score)) FILTER (WHERE score IS NOT NULL) AS score,
       max(timestamp) FILTER (WHERE score IS NOT NULL) AS timestamp, count(*) AS n_rows
FROM ratings GROUP BY uid, mid HAVING count(score) > 0
"""


def build_search_documents(spark: SparkSession, base: str) -> DataFrame:
    """Publish one search document per film (cleaned row plus its tag string)."""
    docs = catalog.search_documents(read_table(spark, base, "movies"), read_table(spark, base, "tags"))
    out = run_dir(spark, "search_documents")
    write_table(docs, out, cluster_by=["mid"])
    return spark.read.parquet(out)


BUILD_SEARCH_DOCUMENTS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM movies),
     t AS (SELECT DISTINCT mid, regexp_replace(tag, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS tag FROM tags),
     r AS (SELECT mid, string_agg(tag, '|' ORDER BY tag COLLATE "C") AS tags FROM t WHERE tag <> '' GROUP BY mid)
SELECT f.mid, {', '.join(_CLEAN.format(c=c) + ' AS ' + c for c in catalog.MOVIE_TEXT_FIELDS)}, r.tags
FROM f LEFT JOIN r USING (mid)
"""


def popularity_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Statistics job: writes rating counts, monthly counts, averages and the genre top lists as
    four tables and returns the genre table as stored."""
    movies = read_table(spark, base, "movies")
    ratings = read_table(spark, base, "ratings")
    out = run_dir(spark, "popularity_statistics")
    write_table(catalog.rating_counts(ratings), f"{out}/rate_more_movies", cluster_by=["mid"])
    write_table(catalog.monthly_rating_counts(ratings).orderBy(F.desc("yearmonth"), F.desc("count"), F.asc("mid")),
                f"{out}/rate_more_recently_movies")
    write_table(catalog.average_ratings(ratings), f"{out}/average_movies", cluster_by=["mid"])
    write_table(catalog.genre_top_movies(movies, ratings), f"{out}/genres_top_movies", cluster_by=["genre", "rank"])
    return spark.read.parquet(f"{out}/genres_top_movies")


POPULARITY_STATISTICS_SQL = GENRE_TOP_MOVIES_SQL


def load_movie_data(spark: SparkSession, base: str) -> DataFrame:
    """Load job: cleaned movies, ratings (null scores quarantined) and trimmed tags written as
    tables clustered for lookup; returns rows read, written and rejected per table."""
    movies = read_table(spark, base, "movies")
    ratings = read_table(spark, base, "ratings")
    tags = read_table(spark, base, "tags")
    out = run_dir(spark, "load_movie_data")
    write_table(catalog.clean_movies(movies), f"{out}/movies", cluster_by=["mid"])
    write_table(ratings.where(F.col("score").isNotNull()), f"{out}/ratings", cluster_by=["uid", "mid"])
    write_table(ratings.where(F.col("score").isNull()), f"{out}/ratings_quarantine")
    write_table(tags.withColumn("tag", clean_text("tag", null_as_empty=False)), f"{out}/tags", cluster_by=["uid", "mid"])

    def counts(name: str, source: DataFrame, written: str, rejected: str | None) -> DataFrame:
        rin = source.agg(F.count(F.lit(1)).alias("rows_in")).withColumn("_one", F.lit(1))
        wr = spark.read.parquet(written).agg(F.count(F.lit(1)).alias("rows_written")).withColumn("_one", F.lit(1))
        rej = (spark.read.parquet(rejected).agg(F.count(F.lit(1)).alias("rows_rejected")) if rejected
               else spark.range(1).select(F.lit(0).cast("long").alias("rows_rejected"))).withColumn("_one", F.lit(1))
        return rin.join(wr, "_one").join(rej, "_one").select(F.lit(name).alias("table"), "rows_in", "rows_written",
                                                             "rows_rejected")

    return (counts("movies", movies, f"{out}/movies", None)
            .unionByName(counts("ratings", ratings, f"{out}/ratings", f"{out}/ratings_quarantine"))
            .unionByName(counts("tags", tags, f"{out}/tags", None)))


LOAD_MOVIE_DATA_SQL = """
SELECT 'movies' AS "table", count(*) AS rows_in, count(*) AS rows_written, 0::BIGINT AS rows_rejected FROM movies
UNION ALL SELECT 'ratings', count(*), count(score), count(*) - count(score) FROM ratings
UNION ALL SELECT 'tags', count(*), count(*), 0 FROM tags
"""


def user_rating_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per user: how much and how well they rate, when, and their favourite fixed genre."""
    return catalog.user_rating_profile(read_table(spark, base, "ratings"), read_table(spark, base, "movies"))


USER_RATING_PROFILE_SQL = f"""
WITH g(genre) AS (VALUES {_GENRE_VALUES}),
     f AS (SELECT DISTINCT mid, coalesce(genres, '') AS genres FROM movies),
     m AS (SELECT g.genre, f.mid FROM f JOIN g ON contains(lower(f.genres), lower(g.genre))),
     pg AS (SELECT r.uid, m.genre, count(*) AS n FROM ratings r JOIN m ON m.mid = r.mid GROUP BY ALL),
     fav AS (SELECT uid, arg_min(genre, row(-n, genre)) AS favourite_genre FROM pg GROUP BY uid),
     b AS (SELECT uid, count(*) AS n_ratings, count(DISTINCT mid) AS n_films, avg(score) AS avg_score,
                  min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM ratings GROUP BY uid)
SELECT b.*, fav.favourite_genre FROM b LEFT JOIN fav USING (uid)
"""


def genre_monthly_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows and mean score per fixed genre and UTC month, for popularity trends."""
    return catalog.genre_monthly_ratings(read_table(spark, base, "ratings"), read_table(spark, base, "movies"))


GENRE_MONTHLY_RATINGS_SQL = f"""
WITH g(genre) AS (VALUES {_GENRE_VALUES}),
     f AS (SELECT DISTINCT mid, coalesce(genres, '') AS genres FROM movies),
     m AS (SELECT g.genre, f.mid FROM f JOIN g ON contains(lower(f.genres), lower(g.genre)))
SELECT m.genre, CAST(year(make_timestamp(r.timestamp * 1000000)) * 100 + month(make_timestamp(r.timestamp * 1000000)) AS INTEGER) AS yearmonth,
       count(*) AS n_ratings, avg(r.score) AS avg_score
FROM ratings r JOIN m ON m.mid = r.mid GROUP BY ALL
"""


def load_raw_exports(spark: SparkSession, movies: str, ratings: str, tags: str, out: str) -> DataFrame:
    """Load the three text exports into typed tables under ``out``, with the malformed lines of each in
    ``<table>_quarantine``; earlier outputs there are replaced.  Returns all loaded rows in one shape:
    ``source, uid, mid, score, timestamp, texts``."""
    loaded = []
    for name, load, path in (("movies", raw.load_movies, movies), ("ratings", raw.load_ratings, ratings), ("tags", raw.load_tags, tags)):
        good, bad, lines = load(spark, path, reject=True, keep=True)
        try:
            write_table(good, f"{out}/{name}", cluster_by=["mid"] if name == "movies" else ["uid", "mid"])
            write_table(bad, f"{out}/{name}_quarantine")
        finally:
            lines.unpersist()
        rows = spark.read.parquet(f"{out}/{name}")
        kinds = dict(rows.dtypes)
        numbers = [(F.col(c) if c in kinds else F.lit(None)).cast(t).alias(c)
                   for c, t in (("uid", "long"), ("mid", "long"), ("score", "double"), ("timestamp", "long"))]
        texts = F.array(*[c for c, t in kinds.items() if t == "string"]).cast("array<string>")
        loaded.append(rows.select(F.lit(name).alias("source"), *numbers, texts.alias("texts")))
    return loaded[0].unionByName(loaded[1]).unionByName(loaded[2])
