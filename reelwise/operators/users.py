"""User-request operators: new registrations, genre choices and rating/tag requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelwise.functions.text import clean_text, java_string_hash
from reelwise.functions.times import epoch_seconds_utc


def register_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Users for register requests whose username is not taken, with the 32-bit string hash of
    the name as uid, first-login set and no genres."""
    names = actions.where(F.col("action") == "register").select("username").distinct()
    new = names.join(users.select("username"), "username", "left_anti")
    return new.select(java_string_hash("username").alias("uid"), "username", F.lit(True).alias("first"),
                      F.array().cast("array<string>").alias("genres"))


def update_user_genres(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Every user row, with the genres of the user's latest 'genres' request (by time, then
    action id) and first-login cleared; users without a request are unchanged."""
    updates = (actions.where(F.col("action") == "genres")
               .groupBy("username")
               .agg(F.max_by(F.struct(F.col("genres").alias("new_genres")), F.struct("at", "action_id")).alias("_u")))
    joined = users.join(updates, "username", "left")
    has = F.col("_u").isNotNull()
    return joined.select("uid", "username",
                         F.when(has, F.lit(False)).otherwise(F.col("first")).alias("first"),
                         F.when(has, F.col("_u.new_genres")).otherwise(F.col("genres")).alias("genres"))


def user_events(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Rate and tag requests of known users as rating and tag rows (action_id, kind, uid, mid,
    score, tag, timestamp); the username must match exactly."""
    at_type = actions.schema["at"].dataType
    rate = (F.col("action") == "rate") & F.col("mid").isNotNull() & F.col("score").isNotNull()
    tag = (F.col("action") == "tag") & F.col("mid").isNotNull() & F.col("tag").isNotNull()
    kept = actions.where(rate | tag).join(users.select("username", "uid"), "username")
    return kept.select(
        "action_id",
        F.when(F.col("action") == "rate", "rating").otherwise("tag").alias("kind"),
        "uid", "mid",
        F.when(F.col("action") == "rate", F.col("score")).alias("score"),
        F.when(F.col("action") == "tag", clean_text("tag", null_as_empty=False)).alias("tag"),
        epoch_seconds_utc("at", at_type).alias("timestamp"))


def new_rows(events: DataFrame, stored: DataFrame | None, keys: tuple[str, ...] = ("action_id", "uid")) -> DataFrame:
    """Rows of ``events`` whose keys are not stored yet, so appending twice adds nothing.  A request
    gives one row for each account of its username, hence the second key."""
    fresh = events.dropDuplicates([*keys])
    return fresh if stored is None else fresh.join(stored.select(*keys), [*keys], "left_anti")


def accounts_in_log(actions: DataFrame, users: DataFrame) -> DataFrame:
    """All users, old and registered in the log, with ``since``: the time and id of the registration
    (null for old users)."""
    moment = F.struct("at", "action_id")
    first = actions.where("action = 'register'").groupBy("username").agg(F.min(moment).alias("since"))
    new = register_users(actions, users).join(first, "username")
    columns = ["uid", "username", "first", "genres"]
    return users.select(*columns, F.lit(None).cast(first.schema["since"].dataType).alias("since")).unionByName(new.select(*columns, "since"))


def effective_actions(actions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Requests made when their username was known already."""
    since = accounts.where("since IS NOT NULL").select("username", "since")
    known = actions.join(accounts.select("username"), "username", "left_semi").join(since, "username", "left")
    return known.where(F.col("since").isNull() | (F.struct("at", "action_id") > F.col("since"))).drop("since")


def replay_actions(effective: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each account after its requests: the latest genre choice, and how many ratings and tags it added."""
    choice = F.when(F.col("action") == "genres", F.struct("at", "action_id"))
    done = effective.groupBy("username").agg(
        F.max_by(F.struct("action", "genres"), choice).alias("_latest"),
        F.count_if((F.col("action") == "rate") & F.col("mid").isNotNull() & F.col("score").isNotNull()).alias("ratings_added"),
        F.count_if((F.col("action") == "tag") & F.col("mid").isNotNull() & F.col("tag").isNotNull()).alias("tags_added"))
    chose = F.coalesce(F.col("_latest.action") == "genres", F.lit(False))
    return accounts.join(done, "username", "left").select(
        "uid", "username", F.when(chose, False).otherwise(F.col("first")).alias("first"),
        F.when(chose, F.col("_latest.genres")).otherwise(F.col("genres")).alias("genres"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("ratings_added", "tags_added")])
