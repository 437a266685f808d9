"""The stored outputs of the routing jobs: one folder per part, and sorted parts."""

import glob
import os

from reelwise.plans import batch_jobs
from reelwise.session import work_dir


def _latest_run(spark, job: str) -> str:
    root = work_dir(spark)
    root = root[len("file:"):] if root.startswith("file:") else root
    runs = glob.glob(os.path.join(root, job, "run-*"))
    return max(runs, key=os.path.getmtime)


def _lines(folder: str) -> list[str]:
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_threshold_parts_are_sorted_and_counted(spark, sf001):
    rows = batch_jobs.threshold_partition(spark, sf001).collect()
    run = _latest_run(spark, "threshold_partition")
    for part in (0, 1):
        lines = _lines(os.path.join(run, "parts", f"part={part}"))
        assert lines == sorted(lines, key=lambda s: s.encode("utf-8"))
        assert len(lines) == sum(1 for r in rows if r["part"] == part)
    counters = spark.read.json(os.path.join(run, "counters")).first()
    assert counters["rows_out"] == len(rows) and counters["rows_in"] >= counters["rows_out"]


def test_prefix_parts_all_present(spark, odd):
    batch_jobs.flow_totals_by_prefix(spark, odd).count()
    run = _latest_run(spark, "flow_totals_by_prefix")
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(run, "parts", "part=*"))) == \
        ["part=0", "part=1", "part=2", "part=3"]


def test_review_routes_written_apart(spark, sf001):
    rows = batch_jobs.route_reviews(spark, sf001).collect()
    run = _latest_run(spark, "route_reviews")
    for route in ("good", "bad"):
        assert len(_lines(os.path.join(run, "routes", f"route={route}"))) == sum(1 for r in rows if r["route"] == route)
