"""Report jobs write every side table they promise; model quality and scoring jobs keep their laws."""

from __future__ import annotations

from pathlib import Path

import pytest

from postlens.operators import forecast
from postlens.plans import forecasting, jobs, reports
from postlens.schema import FEATURES, LABEL, PREDICTION_COLUMNS, TARGETS

SIDE_TABLES = {
    reports.overview_report: ("dataset_kpis", ["numeric_summary", "platform_share", "preview_posts"]),
    reports.rankings_report: ("ranking_highlights", ["day_counts", "language_counts", "top_posts_by_engagement",
                                                     "top_posts_by_likes", "top_hashtags", "top_keywords"]),
    reports.baseline_refresh: ("platform_baselines", ["global_baselines", "platform_day_engagement",
                                                      "platform_language_engagement", "keyword_engagement", "golden_combo"]),
}


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def _rows(df):
    """Rows in a fixed order; sums of doubles may differ in their last digits."""
    return sorted(repr([float(f"{v:.9g}") if isinstance(v, float) else v for v in r]) for r in df.collect())


@pytest.mark.parametrize("report", SIDE_TABLES, ids=lambda r: r.__name__)
def test_report_and_side_tables(spark, small, report):
    headline, side = SIDE_TABLES[report]
    folder = Path(spark.conf.get("spark.postlens.outputDir"), report.__name__)
    before = set(folder.glob("*"))
    returned = report(spark, small)
    (run,) = set(folder.glob("*")) - before
    assert _rows(returned) == _rows(getattr(jobs, headline)(spark, small))
    for name in side:
        assert _rows(spark.read.parquet(str(run / name))) == _rows(getattr(jobs, name)(spark, small)), name


def test_loaded_models_score_like_saved_ones(spark, small):
    models = forecasting.trained_models(spark, small)
    loaded = forecasting.load_models(spark, models.extra["folder"])
    valid = forecasting.valid_candidates(spark, small)
    assert (loaded.classes, loaded.training_rows, loaded.trees, loaded.seed) == (
        models.classes, models.training_rows, models.trees, models.seed)
    assert _rows(forecast.score_candidates(loaded, valid)) == _rows(forecast.score_candidates(models, valid))


def test_metric_and_emotion_predictions_are_those_of_joint_scoring(spark, small):
    scored = forecasting.score_planned_posts(spark, small)
    metrics = forecasting.predict_metrics(spark, small)
    assert _rows(metrics) == _rows(scored.select("candidate_id", *[PREDICTION_COLUMNS[t] for t in TARGETS]))
    assert _rows(forecasting.predict_emotion(spark, small)) == _rows(scored.select("candidate_id", "pred_emotion"))


def test_feature_importances_sum_to_one(spark, small):
    rows = forecasting.feature_importance_report(spark, small).collect()
    assert {(r.model, r.feature) for r in rows} == {(m, f) for m in (*TARGETS, LABEL) for f in FEATURES}
    for model in (*TARGETS, LABEL):
        assert sum(r.importance for r in rows if r.model == model) == pytest.approx(1)


def test_holdout_scores(spark, small):
    held_out = forecasting.training_rows(spark, small).where("post_id % 5 = 0").count()
    metrics = forecasting.metric_forest_holdout(spark, small).collect()
    assert {r.target for r in metrics} == set(TARGETS)
    assert all(r.holdout_rows == held_out and 0 < r.rmse < 1.5 * r.baseline_rmse for r in metrics)
    emotion = forecasting.emotion_forest_holdout(spark, small).first()
    assert emotion.holdout_rows == held_out and 0 <= emotion.accuracy <= 1 and 0 < emotion.majority_accuracy < 1
