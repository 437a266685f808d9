"""Catalogue and popularity operators: cleaning, genre matching, rating statistics, top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelwise.functions.text import clean_text, parse_long_date
from reelwise.functions.times import epoch_to_yearmonth
from reelwise.operators.ranking import top_n, top_n_per_group

MOVIE_TEXT_FIELDS = ["name", "descri", "timelong", "issue", "shoot", "language", "genres", "actors", "directors"]

# The fixed genre list of the statistics job, matched by case-insensitive substring.
GENRES = ["Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family",
          "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery", "Romance", "Science", "Tv",
          "Thriller", "War", "Western"]


def clean_movies(movies: DataFrame) -> DataFrame:
    """Every text field stripped of outer U+0000..U+0020, null text as ''."""
    return movies.select("mid", *[clean_text(c).alias(c) for c in MOVIE_TEXT_FIELDS])


def distinct_movies(movies: DataFrame) -> DataFrame:
    """One row per mid; rows sharing a mid are copies, so any of them will do."""
    return movies.dropDuplicates(["mid"])


def genre_membership(movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """(genre, mid) for each listed genre whose lower-cased name occurs in the film's genres.

    The genre list is a literal array exploded beside each film and filtered, so there is no
    join: the work is one narrow pass over the films.
    """
    lit_genres = F.array(*[F.lit(g) for g in genres])
    films = distinct_movies(movies).select("mid", F.lower(F.coalesce("genres", F.lit(""))).alias("_g"))
    return (films.select("mid", "_g", F.explode(lit_genres).alias("genre"))
            .where(F.col("_g").contains(F.lower("genre"))).select("genre", "mid"))


def rating_counts(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """(mid, count, yearmonth) with yearmonth = UTC year * 100 + month of the rating time."""
    return (ratings.groupBy(epoch_to_yearmonth("timestamp").alias("yearmonth"), "mid")
            .agg(F.count(F.lit(1)).alias("count")).select("mid", "count", "yearmonth"))


def average_ratings(ratings: DataFrame) -> DataFrame:
    """Plain mean of non-null scores per film; films with none are absent."""
    return ratings.where(F.col("score").isNotNull()).groupBy("mid").agg(F.avg("score").alias("avg"))


def genre_top_movies(movies: DataFrame, ratings: DataFrame, n: int = 10, genres: list[str] = GENRES) -> DataFrame:
    """Best ``n`` films by average rating per genre, ties by mid (genre, rank, mid, score)."""
    members = genre_membership(movies, genres)
    scored = members.join(average_ratings(ratings), "mid").select("genre", "mid", F.col("avg").alias("score"))
    return top_n_per_group(scored, ["genre"], [F.desc("score"), F.asc("mid")], n).select("genre", "rank", "mid", "score")


def most_rated_movies(ratings: DataFrame, n: int = 20) -> DataFrame:
    return top_n(rating_counts(ratings), [F.desc("count"), F.asc("mid")], n).select("rank", "mid", "count")


def hot_movies(ratings: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` film-months, newest month first, then by count."""
    monthly = monthly_rating_counts(ratings)
    return top_n(monthly, [F.desc("yearmonth"), F.desc("count"), F.asc("mid")], n).select("rank", "mid", "yearmonth", "count")


def newest_movies(movies: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` films by parsed release date; unparsable dates after all dated ones."""
    films = distinct_movies(movies).select("mid", parse_long_date("issue").alias("issue_date"),
                                           clean_text("name").alias("name"))
    return top_n(films, [F.desc_nulls_last("issue_date"), F.asc("mid")], n).select("rank", "mid", "issue_date", "name")


def movie_details(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Cleaned film rows with the average rating, or 0.0 when the film has none."""
    films = clean_movies(distinct_movies(movies))
    return films.join(average_ratings(ratings), "mid", "left").select(
        "mid", "name", "genres", "issue", F.coalesce("avg", F.lit(0.0)).alias("score"))


def tag_rollup(tags: DataFrame, sep: str = "|") -> DataFrame:
    """Per film its distinct non-empty trimmed tags, sorted by code point, joined by ``sep``.
    (mid, tag) pairs are deduplicated before gathering, so a film holds only distinct tags."""
    t = tags.select("mid", clean_text("tag", null_as_empty=False).alias("tag")).where(F.col("tag") != "").distinct()
    return t.groupBy("mid").agg(F.array_join(F.sort_array(F.collect_list("tag")), sep).alias("tags"))


def search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """One document per film: cleaned catalogue row plus its tag string (null when untagged)."""
    films = clean_movies(distinct_movies(movies))
    return films.join(tag_rollup(tags), "mid", "left")


def lookup_rows(df: DataFrame, col: str, keys, key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among the keys: a list of literal keys becomes an IN filter
    that reaches the scan; a DataFrame of keys becomes a semi join (each row at most once)."""
    if isinstance(keys, (list, tuple, set)):
        return df.where(F.col(col).isin(list(keys)))
    k = keys.select(F.col(key_col or col).alias(col)).where(F.col(col).isNotNull())
    return df.join(k, col, "left_semi")


def user_rating_profile(ratings: DataFrame, movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """Per user: rating rows, distinct films, mean of non-null scores, first and last rating
    time, and the favourite genre (the listed genre most of the user's rating rows fall in,
    ties by name; null when none does).

    The genre membership table has at most (films x genres) rows, independent of the number of
    ratings, and the per-(user, genre) counts are aggregated partially before the shuffle.
    """
    base = ratings.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("mid").alias("n_films"),
        F.avg("score").alias("avg_score"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    per_genre = (ratings.select("uid", "mid").join(genre_membership(movies, genres), "mid")
                 .groupBy("uid", "genre").agg(F.count(F.lit(1)).alias("_n")))
    fav = per_genre.groupBy("uid").agg(F.min_by("genre", F.struct(-F.col("_n"), F.col("genre"))).alias("favourite_genre"))
    return base.join(fav, "uid", "left").select("uid", "n_ratings", "n_films", "avg_score", "first_ts", "last_ts",
                                                "favourite_genre")


def genre_monthly_ratings(ratings: DataFrame, movies: DataFrame, genres: list[str] = GENRES) -> DataFrame:
    """(genre, yearmonth, n_ratings, avg_score): rating rows per listed genre and UTC month.

    Ratings are first counted per (film, month) so that the join with the genre membership
    works on those partial counts rather than on every rating row."""
    per_film = ratings.groupBy("mid", epoch_to_yearmonth("timestamp").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("score").alias("_s"), F.count("score").alias("_c"))
    joined = per_film.join(genre_membership(movies, genres), "mid")
    return joined.groupBy("genre", "yearmonth").agg(
        F.sum("_n").alias("n_ratings"), F.try_divide(F.sum("_s"), F.sum("_c")).alias("avg_score"))
