"""Counting candidates per advice rule and code."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from postlens.operators import advice


def test_a_task_counts_a_bounded_number_of_candidates(spark, monkeypatch, capsys):
    """105 candidates in tasks of about ten; a repeated row of advice counts once."""
    monkeypatch.setattr(advice, "CANDIDATES_PER_TASK", 10)
    candidates = spark.range(105).withColumnRenamed("id", "candidate_id")
    rows = candidates.withColumns({"rule": F.lit("R1"), "code": F.when(F.col("candidate_id") < 21, "viral").otherwise("standard")})
    summary = advice.advice_code_summary(rows.unionByName(rows.limit(3)), candidates)
    assert {(r.rule, r.code, r.candidates, r.share) for r in summary.collect()} == {("R1", "viral", 21, 0.2), ("R1", "standard", 84, 0.8)}
    summary.explain()
    assert re.search(r"hashpartitioning\(candidate_id#\d+L?, 11\)", capsys.readouterr().out)
