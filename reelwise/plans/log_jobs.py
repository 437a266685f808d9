"""Jobs that load raw logs and captures into typed tables, setting malformed records aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import captures
from reelwise.session import run_dir
from reelwise.sources.lines import traffic_records
from reelwise.sources.sinks import write_table
from reelwise.sources.tables import read_table


def load_traffic_log(spark: SparkSession, base: str) -> DataFrame:
    """The mobile traffic log as a typed table; malformed lines are kept unchanged in a quarantine."""
    good, malformed = traffic_records(read_table(spark, base, "traffic_log"))
    out = run_dir(spark, "load_traffic_log")
    write_table(good, f"{out}/records")
    write_table(malformed, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/records")


LOAD_TRAFFIC_LOG_SQL = """
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM traffic_log),
     n AS (SELECT f, list_transform([f[1], f[7], f[8], f[9], f[10]], lambda x: CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN TRY_CAST(x AS BIGINT) END) AS n
           FROM f WHERE len(f) >= 10)
SELECT CASE WHEN n[1] BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(n[1] * 1000) END AS at, f[2] AS phone, f[3] AS mac, f[4] AS ip,
       f[5] AS host, f[6] AS category, n[2] AS up_packets, n[3] AS down_packets, n[4] AS up_bytes, n[5] AS down_bytes, f[11] AS status
FROM n WHERE len(list_filter(n, lambda x: x IS NOT NULL)) = 5
"""


def capture_records(spark: SparkSession, base: str) -> DataFrame:
    """All web-archive captures as clean records with their headers."""
    return captures.capture_records(read_table(spark, base, "web_captures"))
