"""Forecast models: the laws the forests and scoring must keep."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import forecast, forests, prepare
from postlens.plans import forecasting
from postlens.schema import FEATURES, PREDICTION_COLUMNS, TARGETS
from postlens.sources.posts import load_posts
from postlens.streaming import jobs as streams


@pytest.fixture(scope="module")
def small(spark, data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def models(spark, small):
    return forecasting.trained_models(spark, small)


def test_predictions_stay_in_training_range(spark, small, models):
    training = forecasting.training_rows(spark, small)
    bounds = training.agg(*[F.min(t).alias(f"lo_{t}") for t in TARGETS],
                          *[F.max(t).alias(f"hi_{t}") for t in TARGETS]).first()
    scored = forecasting.score_planned_posts(spark, small).collect()
    valid = forecasting.valid_candidates(spark, small).count()
    assert len(scored) == valid > 0
    labels = set(models.classes)
    for r in scored:
        for t in TARGETS:
            v = r[PREDICTION_COLUMNS[t]]
            assert bounds[f"lo_{t}"] - 1e-9 <= v <= bounds[f"hi_{t}"] + 1e-9
        assert r.pred_emotion in labels


def test_identical_candidates_score_identically(spark, small, models):
    cands = forecasting.valid_candidates(spark, small).limit(3)
    twice = cands.unionByName(cands.withColumn("candidate_id", F.col("candidate_id") + F.lit(1 << 40)))
    scored = {r.candidate_id: r for r in forecast.score_candidates(models, twice).collect()}
    for cid in [c for c in scored if c < (1 << 40)]:
        a, b = scored[cid], scored[cid + (1 << 40)]
        assert [a[c] for c in a.__fields__[1:]] == [b[c] for c in b.__fields__[1:]]


def test_unseen_values_still_score(spark, small, models):
    one = forecasting.valid_candidates(spark, small).limit(1).withColumn("platform", F.lit("Snapgram"))
    out = forecast.score_candidates(models, one).collect()
    assert len(out) == 1 and out[0].pred_emotion in models.classes


def test_seeded_refit_repeats_predictions(spark, small):
    training = prepare.training_set(load_posts(spark.read.parquet(f"{small}/post_records.parquet")))
    encoder = forecast.fit_encoder(training)
    encoded = forecast.encode(encoder, forecast.stable_order(training))
    first = forecast.fit_metric_forests(encoded, targets=("shares_count",))["shares_count"]
    second = forecast.fit_metric_forests(encoded, targets=("shares_count",))["shares_count"]
    probe = forecast.encode(encoder, training.limit(50))
    a = [r.pred_shares for r in first.transform(probe).orderBy("post_id").collect()]
    b = [r.pred_shares for r in second.transform(probe).orderBy("post_id").collect()]
    assert a == b


def test_forests_get_only_values_that_can_fill_a_leaf(spark):
    """A thousand posts with a hashtag each: no hashtag but the first fills a leaf."""
    tag = F.when(F.col("id") % 9 == 0, "#common").otherwise(F.concat(F.lit("#"), "id"))
    posts = spark.range(1000).select("id", *[(tag if f == "primary_hashtag" else F.concat(F.lit(f), F.col("id") % 3)).alias(f) for f in FEATURES])
    kept = forecast.splittable_values(posts)
    assert kept["primary_hashtag"] == ["#common"] and kept["platform"] == [f"platform{i}" for i in range(3)]
    rare = posts.where("id % 9 > 0")
    assert forecast.splittable_values(rare)["primary_hashtag"] == ["#998"]
    vector = forecast.encode(forecast.fit_encoder(rare), rare.limit(1)).first()[forecast.FEATURES_COL]
    assert vector.size == 16


def test_model_tables(spark, small, models):
    rows = forecasting.forecast_model_training(spark, small).collect()
    assert {r.model for r in rows} == {*TARGETS, "emotion_type"}
    assert {(r.trees, r.seed) for r in rows} == {(100, 42)}
    assert len({r.training_rows for r in rows}) == 1
    emo = forecasting.fit_emotion_forest(spark, small).first()
    assert emo.classes == sorted(emo.classes)


def test_feature_domains_order(spark, small):
    domains = forecasting.feature_domains(spark, small).collect()
    by_feature = {}
    for r in domains:
        by_feature.setdefault(r.feature, []).append(r)
    assert set(by_feature) == set(FEATURES)
    for feature, rows in by_feature.items():
        rows.sort(key=lambda r: r.position)
        key = [r.label if feature == "language" else r.value for r in rows]
        assert key == sorted(key)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.selectable == (r.label != r.value) for r in by_feature["language"])


def test_saved_models_are_found_again(spark, small, models, monkeypatch):
    fresh = forecasting.score_planned_posts(spark, small).collect()
    monkeypatch.setattr(forecasting, "_TRAINED", {})
    monkeypatch.setattr(forecast, "fit_forecast_models", None)  # a new session that must not train
    loaded = forecasting.forecast_with_saved_models(spark, small)
    assert loaded.columns[:2] == ["candidate_id", "unseen_fields"]
    assert sorted(map(tuple, loaded.drop("unseen_fields").collect())) == sorted(map(tuple, fresh))
    monkeypatch.setattr(forecasting, "table_version", lambda *_: "other posts")
    assert forecasting.saved_models(spark, small) is None


def test_options_of_planned_posts(spark, small, models):
    own = {r.candidate_id: r.pred_engagement for r in forecasting.score_planned_posts(spark, small).collect()}
    rows = forecasting.planned_post_options(spark, small).collect()
    listed = [d.value for d in forecasting.feature_domains(spark, small).where("feature = 'platform'").collect()]
    days = [d.value for d in forecasting.feature_domains(spark, small).where("feature = 'day_of_week'").collect()]
    assert {r.candidate_id: r.pred_engagement for r in rows} == own
    for r in rows:
        assert r.options == len(listed) * len(days) + (r.platform not in listed or r.day_of_week not in days)
        assert r.best_engagement > r.pred_engagement or (r.best_engagement, r.best_platform, r.best_day) == (r.pred_engagement, r.platform, r.day_of_week)
    one = next(r for r in rows if r.best_engagement > r.pred_engagement)
    moved = forecasting.valid_candidates(spark, small).where(F.col("candidate_id") == one.candidate_id).withColumns(
        {"platform": F.lit(one.best_platform), "day_of_week": F.lit(one.best_day)})
    assert forecast.score_candidates(models, moved).first().pred_engagement == one.best_engagement


def test_a_tree_takes_the_best_splits_of_its_sample(spark, monkeypatch):
    """One tree that may test every slot, against sums over all rows of each node."""
    posts = spark.range(3000).select("id", *[F.concat(F.lit(f), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(i + 2))).alias(f) for i, f in enumerate(FEATURES)]).withColumn(
        "score", F.when(F.col("platform") == "platform1", 5.0).otherwise(0.0) + F.when(F.col("language") == "language2", F.col("id") % 7).otherwise(1.0))
    encoded = forecast.encode(forecast.fit_encoder(posts), posts).withColumn("key", F.xxhash64("id", F.lit(42))).persist()
    monkeypatch.setitem(forests.SUBSETS, "every", lambda slots: slots)
    tree = forests.grow_forests(encoded, "id", {"score": "found"}, trees=1, depth=3, subset="every", leaf_share=0.01)[0]
    rows = encoded.select("key", "score", forecast.FEATURES_COL).toPandas()
    x, y = np.array([v.toArray() for v in rows[forecast.FEATURES_COL]]) > 0, rows["score"].to_numpy()
    weight, node = forests._draws(rows["key"].to_numpy(), 1)[0].astype(float), np.zeros(len(y), int)
    assert abs(weight.mean() - 1) < 0.1 and abs(weight.var() - 1) < 0.15
    error = lambda at: (weight[at] * (y[at] - np.average(y[at], weights=weight[at])) ** 2).sum() if weight[at].sum() else 0.0
    for level in tree.splits:
        for n in np.unique(node):
            slot, at = level[0, n], node == n
            if slot < x.shape[1]:
                after = [error(at & x[:, s]) + error(at & ~x[:, s]) for s in range(x.shape[1]) if min(weight[at & x[:, s]].sum(), weight[at & ~x[:, s]].sum()) >= 30]
                assert error(at & x[:, slot]) + error(at & ~x[:, slot]) == pytest.approx(min(after))
        node = 2 * node + np.array([s < x.shape[1] and x[i, s] for i, s in enumerate(level[0, node])])
    expected = [np.average(y[node == n], weights=weight[node == n]) for n in node]
    assert tree.transform(encoded).toPandas()["found"].tolist() == pytest.approx(expected)
    assert len(np.unique(node)) > 4


def test_forests_share_passes_over_the_rows(spark, small):
    """Six forests of depth six: jobs grow with the levels, not with forests or trees."""
    training = forecasting.training_rows(spark, small)
    encoded = forecast.encode(forecast.fit_encoder(training), training).persist()
    encoded.count()
    spark.sparkContext.setJobGroup("forests", "forests")
    forecast.fit_metric_forests(encoded)
    spark.sparkContext.setJobGroup("", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forests")) <= 8 * forecast.METRIC_FOREST["depth"]


@pytest.mark.parametrize("job", ["trained_models", "metric_forest_holdout", "emotion_forest_holdout"])
def test_fits_read_stored_training_rows(spark, small, monkeypatch, job):
    """A fit reads its rows several times; none of these passes goes back to the deliveries."""
    read = []

    def stop_at_fit(training):
        read.extend(training.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(forecasting, "_TRAINED", {})
    monkeypatch.setattr(forecast, "fit_encoder", stop_at_fit)
    with pytest.raises(InterruptedError):
        getattr(forecasting, job)(spark, small)
    assert read and all("/training_posts/" in f for f in read)


def test_best_options_join_each_candidate_once(spark):
    """The best listed option is found per set of other features; ties go to the own pair, then to the smallest one."""
    rest = ("en", "k", "h", "c")
    options = [("A", "Mon", True, 0.5), ("A", "Tue", True, 0.7), ("B", "Mon", True, 0.7), ("B", "Tue", True, 0.1), ("C", "Sun", False, 0.7), ("D", "Sun", False, 0.2)]
    names = ["platform", "day_of_week", "language", "primary_keyword", "primary_hashtag", "campaign_name"]
    scored = spark.createDataFrame([(p, d, *rest, listed, x) for p, d, listed, x in options], [*names, "listed", "pred_engagement"])
    own = [("A", "Mon"), ("B", "Mon"), ("C", "Sun"), ("D", "Sun")]
    candidates = spark.createDataFrame([(i, *pair, *rest) for i, pair in enumerate(own)], ["candidate_id", *names])
    found = forecast.best_options(candidates, scored)
    assert [tuple(r)[3:] for r in found.orderBy("candidate_id").collect()] == [
        (4, 0.5, "A", "Tue", 0.7), (4, 0.7, "B", "Mon", 0.7), (5, 0.7, "C", "Sun", 0.7), (5, 0.2, "A", "Tue", 0.7)]
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert sum("platform" in line and "day_of_week" in line for line in joins) == 1 and len(joins) == 2


def test_emotions_are_predicted_beside_known_ones(spark, small, models):
    """Held-out rows keep their label while they are scored, so predictions need no join with them."""
    rows = forecasting.training_rows(spark, small).withColumnRenamed("post_id", "candidate_id")
    found = forecast.predict_emotion(models, rows, "emotion_type")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.candidate_id, r.emotion_type) for r in found.collect()} == {(r.candidate_id, r.emotion_type) for r in rows.collect()}


def test_root_counts_are_shared_by_all_targets():
    """Sums of several targets at once equal those of each target."""
    rng = np.random.default_rng(1)
    has_slot, draws, targets = rng.random((5, 40)) < 0.4, rng.integers(0, 3, (7, 40)), rng.random((3, 40))
    found = forests._root_sums(has_slot, draws, targets, 0)
    assert found.shape == (3, 7, 2, 5)
    for sums, target in zip(found, targets):
        assert np.allclose(sums[:, 0], draws @ has_slot.T.astype(float)) and np.allclose(sums[:, 1], (draws * target) @ has_slot.T.astype(float))


def test_only_sampled_rows_are_summed():
    """Rows that a tree's sample leaves out add nothing, so they are dropped before sums are taken."""
    has_slot = np.array([[True, True, True, False], [True, False, True, True]])
    with_slot, draws = [np.flatnonzero(has) for has in has_slot], np.array([0, 2, 1, 1])
    assert forests._members([(0, True)], has_slot, with_slot, draws).tolist() == [1, 2]
    assert forests._members([(0, True), (1, False)], has_slot, with_slot, draws).tolist() == [1]


def test_all_forests_score_in_one_pass(spark, small, models):
    """Seven forests, one evaluation in Python; each predicts what it predicts alone."""
    valid = forecasting.valid_candidates(spark, small)
    scored = forecast.score_candidates(models, valid)
    assert scored._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    alone = models.regressors["shares_count"].transform(forecast.encode(models.encoder, valid))
    assert {(r.candidate_id, r.pred_shares) for r in scored.collect()} == {(r.candidate_id, r.pred_shares) for r in alone.collect()}


@pytest.mark.parametrize("job", ["forecast_advice_batch", "planned_post_options", "predict_emotion", "predict_metrics", "score_planned_posts", "stream_forecast_scoring"])
def test_scoring_checks_candidates_against_stored_rows(spark, small, models, monkeypatch, job):
    """With fitted models at hand, no scoring job sorts out the training rows from the deliveries again."""
    monkeypatch.setattr(forecasting, "training_rows", None)
    assert getattr(streams if job.startswith("stream") else forecasting, job)(spark, small).count() > 0
