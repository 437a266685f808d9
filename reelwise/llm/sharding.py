"""Shards of near-equal bytes on a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of places a shard.  Every shard owns many virtual nodes on it, and a key
belongs to the next virtual node clockwise.  No shard may hold more than its fair share of bytes plus
a small slack: keys of a full shard go on clockwise to the next shard with room.  So balance is
guaranteed, and adding a shard or documents moves few keys.

The key is the text, which keeps equal texts in one shard.  Only a text whose copies don't fit into any
shard is spread by document id.

Bytes are added up a place in Spark; only those sums, a bounded number whatever the corpus holds,
reach the driver, where whole places are put into shards.  Rows of a text with very many copies are
numbered in several parts, so they needn't meet in one task.

Defined results: a null text counts one byte, an empty one too; repeated rows are all kept; an empty
corpus gives an empty result; output columns replace input columns of the same name.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import Counter
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window, functions as F

from reelwise.llm.text import utf8_size

#: Places on the ring and virtual nodes, for each shard.
PLACES, VIRTUAL_NODES = 2048, 128
#: How much more than its fair share a shard may hold.
SLACK = 0.002
#: A text with more than one in so many rows is numbered in so many parts.
COMMON, PARTS = 1024, 64


def row_size(text: Column) -> Column:
    return utf8_size(text) + 1


def fill_ring(sizes: dict[int, int], shards: int, places: int, slack: float = SLACK) -> dict[int, int]:
    """The shard of every place, given the bytes at each; heavy places choose first."""
    nodes = sorted((crc32(f"shard {s} node {v}".encode()) % places, s) for s in range(shards) for v in range(VIRTUAL_NODES))
    at = [place for place, _ in nodes]
    most = sum(sizes.values()) / shards * (1 + slack)
    load, shard = [0] * shards, {}
    for place in sorted(sizes, key=lambda p: (-sizes[p], p)):
        first = bisect_left(at, place)
        clockwise = (nodes[(first + i) % len(nodes)][1] for i in range(len(nodes)))
        room = (s for s in clockwise if load[s] + sizes[place] <= most)
        # A place too large for any shard's room goes to the emptiest.
        shard[place] = chosen = next(room, min(range(shards), key=lambda s: (load[s], s)))
        load[chosen] += sizes[place]
    return shard


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's position in its shard (from 0)."""
    places = PLACES * shards
    hashed = docs.select("*", row_size(F.col(text)).alias("_size"), F.xxhash64(F.col(text)).alias("_hash"))
    thin = hashed.select(F.col(key).alias("_id"), "_size", "_hash")
    by_text = thin.groupBy("_hash").agg(F.sum("_size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    total, rows = by_text.agg(F.sum("_bytes"), F.sum("_rows")).first()
    too_large, many = F.col("_bytes") > F.lit((total or 0) * (1 + SLACK) / shards), F.col("_rows") > F.lit((rows or 0) / COMMON)
    # Fewer than ``shards`` texts are too large for one, and fewer than ``COMMON`` have that many rows.
    special = F.broadcast(by_text.where(too_large | many).select("_hash", too_large.alias("_spread"), many.alias("_many")))

    def on_ring(rows: DataFrame, own: Column) -> DataFrame:
        ring_key = F.when(F.col("_spread"), F.xxhash64("_hash", own)).otherwise(F.col("_hash"))
        part = F.when(F.col("_many"), F.pmod(F.xxhash64(own, F.lit("part")), F.lit(PARTS))).otherwise(0)
        return rows.join(special, "_hash", "left").withColumns({"_place": F.pmod(ring_key, F.lit(places)).cast("int"), "_part": part.cast("int")})

    sums = on_ring(thin, F.col("_id")).groupBy("_place", "_part").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    sizes = Counter()
    for r in sums:
        sizes[r["_place"]] += r["bytes"]
    chosen = fill_ring(sizes, shards, places)
    held, starts = [0] * shards, []
    for r in sorted(sums, key=lambda r: (r["_place"], r["_part"])):
        shard = chosen[r["_place"]]
        starts.append({"_place": r["_place"], "_part": r["_part"], "_shard": shard, "_first": held[shard]})
        held[shard] += r["n"]
    # As one literal, which Spark unfolds without Python workers.
    to = F.broadcast(docs.sparkSession.range(1).select(F.inline(F.from_json(
        F.lit(json.dumps(starts)), "array<struct<_place: int, _part: int, _shard: int, _first: long>>"))))
    within = F.row_number().over(Window.partitionBy("_place", "_part").orderBy(F.col(key), "_hash"))
    return (on_ring(hashed, F.col(key)).withColumn("_nth", within).join(to, ["_place", "_part"])
            .withColumns({"shard": F.col("_shard"), "slot": F.col("_first") + F.col("_nth") - 1})
            .drop("_size", "_hash", "_spread", "_many", "_place", "_part", "_nth", "_shard", "_first"))
