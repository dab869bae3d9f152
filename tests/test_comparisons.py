"""Campaigns against their peers, months against their reports, spellings, growth and companion tags, on small rows."""

import datetime as dt

import pytest

from postlens.operators import campaign_lift, harmonize, reach, restatement, tags

FEBRUARY = dt.datetime(2025, 2, 10, 12)


def by_key(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_own_rates_never_enter_the_expected_engagement(spark):
    schema = "campaign_name string, platform string, day_of_week string, language string, engagement_rate double"
    others = [("b", "x", "Monday", "en", 0.1), ("b", "x", "Monday", "en", 0.3), ("c", "x", "Monday", "en", 0.2), ("d", "y", "Monday", "en", 0.5),
              (None, "x", "Monday", "en", 9.0), ("b", None, "Monday", "en", 9.0), ("e", "x", "Monday", "en", None)]
    lift = lambda own: by_key(campaign_lift.campaign_lift(spark.createDataFrame([("a", "x", "Monday", "en", own), *others], schema)))
    small, great = lift(0.1), lift(1e17)
    assert small["a"] == pytest.approx((1, 1, 0.1, 0.2, 0.5)) and great["a"][3] == small["a"][3]
    assert small["d"] == (1, 0, None, None, None) and set(small) == {"a", "b", "c", "d"}


def test_late_deliveries_leave_a_months_report_alone(spark):
    schema = "post_id long, posted_at timestamp, loaded_at timestamp, impressions long, engagement_rate double, toxicity_score double"
    march = FEBRUARY + dt.timedelta(days=28)
    on_time = [(1, FEBRUARY, FEBRUARY, 10, 0.5, 0.0), (1, FEBRUARY, FEBRUARY, 10, 0.5, 0.0), (2, None, FEBRUARY, 7, 0.1, 0.0)]
    late = [(1, FEBRUARY, march, 30, 50.0, 0.0), (3, FEBRUARY, march, None, None, None), (4, FEBRUARY, FEBRUARY, 5, 0.1, 0.0), (4, march, march, 6, 0.2, 0.0)]
    table = lambda rows: by_key(restatement.monthly_restatement(spark.createDataFrame(rows, schema)))
    assert table(on_time) == {dt.date(2025, 2, 1): (1, 1, 0, 10, 10, 0.5, 0.5)}
    assert table(on_time + late) == {
        dt.date(2025, 2, 1): (2, 2, 1, 15, 30, 0.3, 0.5), dt.date(2025, 3, 1): (1, 1, 0, 6, 6, 0.2, 0.2)}
    assert table([]) == {}


def test_harmonizing_twice_changes_nothing(spark):
    schema = "post_id long, day_of_week string, platform string, language string, emotion_type string, campaign_name string"
    names = ["X", " x", "X", "é", "e", None, "", " ", "B", "b"]
    posts = spark.createDataFrame([(i, "Monday", p, None, "Joy" if i else "joy ", p) for i, p in enumerate(names)], schema)
    once = harmonize.harmonize(posts, harmonize.spelling_variants(posts))
    got = by_key(once)
    assert [got[i][1] for i in range(len(names))] == ["X", "X", "X", "é", "e", None, "", "", "B", "B"]
    assert got[0] == ("Monday", "X", None, "Joy", "X", ["emotion_type"]) and got[1][5] == ["platform", "campaign_name"]
    again = by_key(harmonize.harmonize(once, harmonize.spelling_variants(once)))
    assert again == {i: (*row[:5], []) for i, row in got.items()}


def test_growth_of_finished_posts_is_projected(spark):
    posts = spark.createDataFrame([(i, FEBRUARY, p) for i, p in enumerate(["x", "x", "y", None, "x", "z"])], "post_id long, posted_at timestamp, platform string")
    taken = [(0, 5, 10), (0, 170, 40), (0, 300, 99), (1, 5, 30), (1, 168, 60), (2, 5, 7), (3, 5, 2), (4, 5, 8), (4, 6, 9), (5, -1, 4), (5, 5, None)]
    rows = [(n, i, FEBRUARY + dt.timedelta(hours=h, minutes=30 * (h > 0)), v) for n, (i, h, v) in enumerate(taken)]
    snapshots = spark.createDataFrame(rows + rows[:5], "snapshot_id long, post_id long, captured_at timestamp, impressions long")
    # Posts 0 and 1 are finished; they grew from 40 to 100 impressions. Nobody finished was measured after six hours.
    assert by_key(reach.project_reach(snapshots, posts)) == {2: ("y", 5, 7, 2, 17.5), 3: (None, 5, 2, 2, 5.0), 4: ("x", 6, 9, 0, None)}


def test_companions_count_each_post_once(spark):
    posts = spark.createDataFrame(
        [(i, "#a,#A , #b,,#c" if i < 3 else "#a,#b", 0.1 * i) for i in range(5)] + [(9, "#a,#d", None)], "post_id long, hashtags string, engagement_rate double")
    candidates = spark.createDataFrame([(1, "#a"), (2, "#a"), (3, ""), (4, None), (5, "#d")], "candidate_id long, primary_hashtag string")
    got = sorted((r.candidate_id, r.rank, r.hashtag, r.shared_posts, round(r.avg_engagement, 9)) for r in tags.companion_hashtags(posts, candidates).collect())
    assert got == [(i, *row) for i in (1, 2) for row in ((1, "#b", 5, 0.2), (2, "#c", 3, 0.1))]
