"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from reelwise.functions.text import (
    clean_text, split_keep_inner, word_tokens, java_string_hash, literal_regex, parse_long_date,
)
from reelwise.functions.times import epoch_seconds_utc, utc_date, utc_hour, epoch_to_yearmonth
from reelwise.functions.network import ipv4_to_long, cidr_bounds

__all__ = [
    "clean_text", "split_keep_inner", "word_tokens", "java_string_hash", "literal_regex",
    "parse_long_date", "epoch_seconds_utc", "utc_date", "utc_hour", "epoch_to_yearmonth",
    "ipv4_to_long", "cidr_bounds",
]
