"""Popularity and catalogue queries against their SQL statements, on sf0.01 and the odd tables."""

import pytest

from reelwise.plans import popularity as P
from tests.conftest import assert_same_rows, duck

CASES = [
    ("rating_counts", P.rating_counts, P.RATING_COUNTS_SQL),
    ("monthly_rating_counts", P.monthly_rating_counts, P.MONTHLY_RATING_COUNTS_SQL),
    ("average_ratings", P.average_ratings, P.AVERAGE_RATINGS_SQL),
    ("genre_membership", P.genre_membership, P.GENRE_MEMBERSHIP_SQL),
    ("genre_top_movies", P.genre_top_movies, P.GENRE_TOP_MOVIES_SQL),
    ("most_rated_movies", P.most_rated_movies, P.MOST_RATED_MOVIES_SQL),
    ("hot_movies", P.hot_movies, P.HOT_MOVIES_SQL),
    ("movie_details", P.movie_details, P.MOVIE_DETAILS_SQL),
    ("tag_rollup", P.tag_rollup, P.TAG_ROLLUP_SQL),
    ("movie_tags_lookup", P.movie_tags_lookup, P.MOVIE_TAGS_LOOKUP_SQL),
    ("recent_ratings", P.recent_ratings, P.RECENT_RATINGS_SQL),
    ("distinct_keys", P.distinct_keys, P.DISTINCT_KEYS_SQL),
    ("latest_user_ratings", P.latest_user_ratings, P.LATEST_USER_RATINGS_SQL),
    ("build_search_documents", P.build_search_documents, P.BUILD_SEARCH_DOCUMENTS_SQL),
    ("popularity_statistics", P.popularity_statistics, P.POPULARITY_STATISTICS_SQL),
    ("load_movie_data", P.load_movie_data, P.LOAD_MOVIE_DATA_SQL),
    ("user_rating_profile", P.user_rating_profile, P.USER_RATING_PROFILE_SQL),
    ("genre_monthly_ratings", P.genre_monthly_ratings, P.GENRE_MONTHLY_RATINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, job, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(job(spark, base), duck(base, sql))
