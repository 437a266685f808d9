"""Request-log jobs: SQL checks, the string hash, and idempotent appends."""

import pytest

from reelwise.functions.text import java_string_hash
from reelwise.operators import users as U


def _java_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_string_hash_matches_brute_force(spark):
    names = ["abc", "", "Zoë", "用户名", "a" * 40, "emoji 😀", "UPPER ", "tab\tname"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["h"] for r in df.select("name", java_string_hash("name").alias("h")).collect()}
    assert got == {n: _java_hash(n) for n in names}
    assert got["abc"] == 96354


def test_replay_ignores_requests_before_registration(spark):
    # Made-up requests: "new" rates once before and once after registering; "old" has two accounts.
    actions = spark.createDataFrame(
        [(4, "rate", "new", 1), (1, "register", "new", 2), (2, "rate", "new", 2), (3, "genres", "old", 1), (5, "rate", "nobody", 3)],
        "action_id long, action string, username string, second long").selectExpr(
        "*", "timestamp_seconds(second) AS at", "7L AS mid", "1.5D AS score", "'t' AS tag", "array('Drama') AS genres")
    users = spark.createDataFrame([(1, "old", True, None), (2, "old", True, ["War"])], "uid long, username string, first boolean, genres array<string>")
    accounts = U.accounts_in_log(actions, users)
    effective = U.effective_actions(actions, accounts)
    got = {r["uid"]: tuple(r)[1:] for r in U.replay_actions(effective, accounts).collect()}
    assert got == {1: ("old", False, ["Drama"], 0, 0), 2: ("old", False, ["Drama"], 0, 0), _java_hash("new"): ("new", True, [], 1, 0)}
    assert [r["action_id"] for r in U.user_events(effective, accounts).collect()] == [2]
