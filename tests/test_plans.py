"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from postlens.plans import jobs
from postlens.sources import csv_exports, tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_limits_before_the_shuffle(spark, data_root):
    plan = _plan(jobs.posts(spark, str(data_root / "sf0.01")))
    partial = plan.index("WindowGroupLimit [post_id")
    assert "Partial" in plan[partial:] and "Final" in plan
    # The partial limit sits below (after, in the printed tree) the shuffle on post_id.
    assert plan.index("Exchange hashpartitioning(post_id") < plan.rindex("Partial")


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(jobs.top_hashtags(spark, str(data_root / "sf0.01")))
    scan = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert sorted(c.split("#")[0] for c in scan.split(",")) == ["hashtags", "loaded_at", "post_id"]
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan


def test_pairs_are_generated_without_a_join(spark, data_root):
    plan = _plan(jobs.hashtag_pairs(spark, str(data_root / "sf0.01")))
    assert "Join" not in plan and "partial_count" in plan


def test_export_parse_splits_each_record_once(spark, data_root):
    accepted, _ = csv_exports.parse_exports(tables.post_csv_exports(spark, str(data_root / "sf0.01")))
    assert _plan(accepted).count("regexp_extract_all") <= 3
