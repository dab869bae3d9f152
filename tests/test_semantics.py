"""Edge cases of the post semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from postlens.functions.formatting import count_text, percent_text
from postlens.functions.labels import emotion_card, language_code, language_label
from postlens.operators import advice, baselines, forecast, ordering, prepare, profile, rankings
from postlens.schema import POST_SCHEMA
from postlens.sources.posts import latest_deliveries, normalize_rates

DAY = dt.datetime(2025, 3, 3, 12, 0)


def _posts(spark, rows: list[dict]):
    """Posts with every column, filled from the given dicts (missing keys are null)."""
    names = [f.name for f in POST_SCHEMA.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, POST_SCHEMA)


def test_rates_rescaled_once(spark):
    df = spark.createDataFrame([(1, x, x) for x in (0.5, 2.0, 2.5, 250.0, -5.0, None, float("nan"))],
                               "post_id long, engagement_rate double, toxicity_score double")
    got = [r.engagement_rate for r in normalize_rates(df).orderBy("post_id").collect()]
    assert got[:5] == [0.5, 2.0, 0.025, 2.5, -5.0]
    assert got[5] is None and got[6] is None


def test_tokens_cleaned_and_counted(spark):
    posts = _posts(spark, [
        {"post_id": 1, "hashtags": " #A,#a ,", "keywords": ",b"},
        {"post_id": 2, "hashtags": None, "keywords": "　Kw\t"},
        {"post_id": 3, "hashtags": "", "keywords": "x, X "},
    ])
    tags = {(r.post_id, r.position): r.hashtag for r in prepare.explode_hashtags(posts).collect()}
    assert tags == {(1, 1): "#a", (1, 2): "#a", (1, 3): "", (2, None): None, (3, 1): ""}
    prim = {r.post_id: (r.primary_keyword, r.primary_hashtag) for r in prepare.primary_tags(posts).collect()}
    assert prim == {1: ("", "#a"), 2: ("kw", None), 3: ("x", "")}
    top = {r.keyword: r.occurrences for r in rankings.top_keywords(posts).collect()}
    assert top == {"": 1, "b": 1, "kw": 1, "x": 2}


def test_newest_delivery_wins(spark):
    rows = spark.createDataFrame(
        [(1, DAY, 5), (1, DAY + dt.timedelta(hours=1), 9), (1, DAY + dt.timedelta(hours=1), 9), (2, DAY, 1)],
        "post_id long, loaded_at timestamp, likes_count long",
    )
    got = {r.post_id: r.likes_count for r in latest_deliveries(rows).collect()}
    assert got == {1: 9, 2: 1}


def test_quartiles_interpolate_and_deviation(spark):
    posts = _posts(spark, [{"post_id": i, "likes_count": i} for i in (1, 2, 3, 4)])
    row = [r for r in profile.numeric_summary(posts).collect() if r.column_name == "likes_count"][0]
    assert (row.p25, row.p50, row.p75) == (1.75, 2.5, 3.25)
    assert math.isclose(row.stddev, 1.290994, abs_tol=1e-6)
    assert row.non_null == 4


def test_positions_are_exact_under_a_hot_group(spark):
    random.seed(7)
    rows = [("hot" if i % 3 == 0 else f"g{i % 11}", random.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id long").repartition(8)
    got = {r.id: r.position for r in ordering.positions(df, [F.col("v").asc(), F.col("id").asc()], ["g"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_exact_quantiles_of_many_values(spark):
    """Half of one group's values are equal; sizes around the steps of the approximate percentiles."""
    draw = np.random.default_rng(3)
    groups = {"same": np.where(draw.random(30_000) < 0.5, 7.5, draw.normal(7, 3, 30_000)), "few": np.array([1.0, 2, 3, 4]), "one": np.array([5.0])}
    groups |= {f"n{n}": draw.random(n).round(2) for n in (2, 3, 7, 999, 5001, 10_001)}
    df = spark.createDataFrame(pd.DataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], columns=["g", "v"])).repartition(5)
    wanted = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99, "high": 1.0}
    rows = {r.g: r for r in ordering.exact_quantiles(df, "v", wanted, ["g"], also={"mean": F.avg}).collect()}
    assert set(rows) == set(groups)
    for g, vs in groups.items():
        assert rows[g].non_null == len(vs) and abs(rows[g].mean - vs.mean()) < 1e-9
        assert np.allclose([rows[g][name] for name in wanted], np.quantile(vs, list(wanted.values())), rtol=1e-12)
    whole = ordering.exact_quantiles(df, "v", {"p50": 0.5}).first()
    assert np.isclose(whole.p50, np.median(np.concatenate(list(groups.values()))))
    assert ordering.exact_quantiles(df.where("false"), "v", {"p50": 0.5}).count() == 0


def test_exact_quantiles_match_linear_rule(spark):
    random.seed(3)
    values = [random.random() for _ in range(1001)]
    df = spark.createDataFrame([("a", v) for v in values] + [("b", None)], "g string, v double")
    out = {r.g: r for r in ordering.exact_quantiles(df, "v", {"p90": 0.9}, ["g"]).collect()}
    s = sorted(values)
    pos = (len(s) - 1) * 0.9
    lo = math.floor(pos)
    expect = s[lo] + (pos - lo) * (s[min(lo + 1, len(s) - 1)] - s[lo])
    assert math.isclose(out["a"].p90, expect, rel_tol=1e-12)
    assert "b" not in out


def test_modes_and_ties(spark):
    posts = _posts(spark, [{"post_id": i, "platform": p, "day_of_week": d, "language": "en"}
                           for i, (p, d) in enumerate([("b", "Mon"), ("b", "Tue"), ("a", "Tue"), ("a", "Mon")])])
    kpis = profile.dataset_kpis(posts).first()
    assert kpis.top_platform == "a" and kpis.top_day == "Mon"
    likes = _posts(spark, [{"post_id": 100 - i, "likes_count": 7, "text_content": "t"} for i in range(11)])
    ids = [r.post_id for r in rankings.top_posts_by_likes(likes).orderBy("rank").collect()]
    assert ids == list(range(90, 100))


def test_short_inputs(spark):
    empty = _posts(spark, [{"post_id": 1}])
    assert rankings.golden_combo(empty).count() == 0
    one = _posts(spark, [{"post_id": i, "language": "en", "day_of_week": "Mon", "hashtags": "#x"} for i in range(3)])
    t = {"day_counts": profile.day_counts(one), "rate": rankings.top_posts_by_engagement(one),
         "likes": rankings.top_posts_by_likes(one), "lang": profile.language_counts(one),
         "tags": rankings.top_hashtags(one), "words": rankings.top_keywords(one)}
    names = {r.highlight for r in rankings.ranking_highlights(t["day_counts"], t["rate"], t["likes"], t["lang"],
                                                                 t["tags"], t["words"]).collect()}
    assert names == {"busiest_day", "quietest_day", "top_language", "top_hashtag"}


def test_labels_round_trip(spark):
    df = spark.createDataFrame([("es",), ("EN",), ("nl",), (None,), ("Spanish 🇪🇸",)], "language string")
    rows = df.select(language_label("language").alias("l"), language_code("language").alias("c")).collect()
    assert [r.l for r in rows] == ["Spanish 🇪🇸", "EN", "nl", None, "Spanish 🇪🇸"]
    assert [r.c for r in rows] == ["es", "EN", "nl", None, "es"]


def test_card_formatting(spark):
    df = spark.createDataFrame([(1234.9, 0.1234, "Angry"), (-1.5, 0.00125, "angry"), (1e6, 2.675, "Fear")],
                               "n double, r double, e string")
    rows = df.select(count_text("n").alias("c"), percent_text("r").alias("p"), emotion_card("e").alias("m")).collect()
    assert [r.c for r in rows] == ["1,234", "-1", "1,000,000"]
    assert [r.p for r in rows] == ["12.34%", f"{0.00125 * 100:.2f}%", f"{2.675 * 100:.2f}%"]
    assert [r.m for r in rows] == ["😠 Angry", "❓ angry", "😨 Fear"]


def _context(spark, preds: list[dict]):
    posts = _posts(spark, [
        {"post_id": 1, "platform": "P", "day_of_week": "Mon", "language": "en", "keywords": "k1", "engagement_rate": 0.1,
         "toxicity_score": 0.2, "shares_count": 10, "comments_count": 10, "impressions": 100},
        {"post_id": 2, "platform": "P", "day_of_week": "Mon", "language": "en", "keywords": "k2", "engagement_rate": 0.3,
         "toxicity_score": 0.4, "shares_count": 30, "comments_count": 30, "impressions": 300},
        {"post_id": 3, "platform": "P", "day_of_week": "Tue", "language": "en", "keywords": "k1", "engagement_rate": 0.5,
         "toxicity_score": 0.1, "shares_count": 20, "comments_count": 20, "impressions": 200},
    ])
    b = advice.Baselines(baselines.global_baselines(posts), baselines.platform_baselines(posts),
                         baselines.platform_day_engagement(posts), baselines.keyword_engagement(posts))
    base = {"platform": "P", "day_of_week": "Tue", "language": "en", "primary_keyword": "k1",
            "primary_hashtag": "#h", "campaign_name": "c", "pred_likes": 1.0, "pred_shares": 1.0,
            "pred_comments": 1.0, "pred_toxicity": 0.1, "pred_impressions": 1.0, "pred_engagement": 0.3,
            "pred_emotion": "Happy"}
    rows = [{**base, "candidate_id": i, **p} for i, p in enumerate(preds)]
    cols = ["candidate_id", *base]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               "candidate_id long, platform string, day_of_week string, language string, "
                               "primary_keyword string, primary_hashtag string, campaign_name string, "
                               "pred_likes double, pred_shares double, pred_comments double, pred_toxicity double, "
                               "pred_impressions double, pred_engagement double, pred_emotion string")
    return advice.attach_baselines(df, b), posts


def test_toxicity_gap_and_rule_order(spark):
    ctx, posts = _context(spark, [
        {"pred_toxicity": 0.6, "pred_emotion": "Angry"},
        {"pred_toxicity": 0.9, "pred_emotion": "Sad"},
        {"pred_engagement": 0.9, "pred_shares": 100.0, "pred_comments": 100.0},
        {"primary_keyword": "unseen"},
        {"platform": "Unseen"},
    ])
    goal = {r.candidate_id: r.code for r in advice.content_goal(ctx).collect()}
    tone = {r.candidate_id: r.code for r in advice.tone_warning(ctx).collect()}
    word = {r.candidate_id: r.code for r in advice.keyword_verdict(ctx).collect()}
    assert goal[0] != "provocative" and tone[0] is None
    assert goal[1] != "provocative" and tone[1] is None
    assert goal[2] == "viral"
    assert word[3] is None
    assert word[0] == "weak"  # k1's mean (0.1 + 0.5) / 2 equals the global mean 0.3
    unseen = [r for r in ctx.collect() if r.candidate_id == 4][0]
    glob = baselines.global_baselines(posts).first()
    assert unseen.platform_eng == pytest.approx(glob.avg_engagement)
    assert unseen.day_eng == 0.0 and unseen.top_day == glob.top_day
    report = advice.advice_report(ctx, rankings.golden_combo(posts)).where("candidate_id = 0").orderBy("seq")
    assert [r.rule for r in report.collect()][:2] == ["R1", "R2"]
    assert [r.rule for r in report.collect()][-1] == "R6"


def test_candidates_validated_and_encoded(spark):
    training = spark.createDataFrame(
        [(1, "Mon", "en", "P", "k", "#h", "c"), (2, "Tue", "es", "Q", "", "#g", "c")],
        "post_id long, day_of_week string, language string, platform string, primary_keyword string, "
        "primary_hashtag string, campaign_name string",
    )
    cands = spark.createDataFrame(
        [(10, "Mon", "Spanish 🇪🇸", "P", " K\t", "#H", "c"), (11, None, "en", "P", "k", "#h", "c"),
         (12, "Sun", "en", "Z", "", "#h", "c")],
        "candidate_id long, day_of_week string, language string, platform string, primary_keyword string, "
        "primary_hashtag string, campaign_name string",
    )
    checked = {r.candidate_id: r for r in forecast.validate_candidates(cands, training).collect()}
    assert checked[10].language == "es" and checked[10].primary_keyword == "k" and checked[10].is_valid
    assert checked[10].unseen_fields == [] and checked[10].missing_fields == []
    assert checked[11].missing_fields == ["day_of_week"] and not checked[11].is_valid
    assert checked[12].unseen_fields == ["day_of_week", "platform"] and checked[12].is_valid
    valid = forecast.validate_candidates(cands, training).where("is_valid")
    slots = {r.candidate_id: (r.slots, r.vector_size) for r in forecast.encode_slots(forecast.slot_dictionary(training), valid).collect()}
    # day: Mon 0, Tue 1 | language: en 2, es 3 | platform: P 4, Q 5 | keyword: '' 6, k 7 | hashtag: #g 8, #h 9 | c 10
    assert slots[10] == ([0, 3, 4, 7, 9, 10], 11)
    assert slots[12] == ([2, 6, 9, 10], 11)
