"""Readers for stored tables, delimited log lines, whole files and JSON documents, and the sinks."""

from reelwise.sources.tables import read_table
from reelwise.sources.lines import (
    parse_friend_lines, parse_traffic, pick_fields, read_fields, split_fields, traffic_records,
)
from reelwise.sources.files import read_whole_files, pack_small_files, read_packed_store, read_by_source
from reelwise.sources.documents import load_documents, ORDER_DOCUMENT_SCHEMA
from reelwise.sources.raw import load_movies, load_ratings, load_tags
from reelwise.sources.sinks import (
    write_delimited, write_table, write_parts, publish_keyed, fill_missing_parts,
)

__all__ = [
    "read_table", "parse_traffic", "traffic_records", "parse_friend_lines", "pick_fields",
    "split_fields", "read_fields", "read_whole_files", "pack_small_files", "read_packed_store",
    "read_by_source", "load_documents", "ORDER_DOCUMENT_SCHEMA", "write_delimited", "write_table",
    "write_parts", "publish_keyed", "fill_missing_parts", "load_movies", "load_ratings", "load_tags",
]
