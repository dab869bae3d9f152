"""Forecast jobs: train the forests, score planned posts and write advice.

Training is the expensive step, so a session fits the models of a data folder
once and reuses them for every scoring job over that folder. Fitted models are
saved, and a register tells which posts they were fitted on: later sessions find
them with ``saved_models``.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import advice, baselines, forecast, prepare, rankings, tags
from postlens.operators.forests import load_forest, with_predictions
from postlens.operators.similar_posts import similar_posts
from postlens.plans.io import path_exists, table_version, write_table
from postlens.session import new_run_dir, output_root
from postlens.sources import posts as post_source
from postlens.sources import tables
from postlens.schema import FEATURES, LABEL, PREDICTION_COLUMNS, TARGETS

_TRAINED: dict[tuple, forecast.ForecastModels] = {}


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_source.load_posts(tables.post_records(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.training_set(_posts(spark, data_dir))


def stored_training_rows(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The training rows as a table of a run: a fit reads them several times, and deliveries are sorted out only once."""
    return write_table(training_rows(spark, data_dir), f"{run}/training_posts")


def save_models(models: forecast.ForecastModels, folder: str) -> None:
    """Write the encoder shared by all forests, each forest, and how they were fitted."""
    spark = SparkSession.active()
    models.encoder.write().save(f"{folder}/encoder")
    for target, forest in {**models.regressors, LABEL: models.classifier}.items():
        forest.save(spark, f"{folder}/forest_{target}")
    spark.createDataFrame(
        [(models.classes, models.training_rows, models.trees, models.seed)],
        "classes array<string>, training_rows long, trees int, seed long",
    ).coalesce(1).write.parquet(f"{folder}/fit")


def load_models(spark: SparkSession, folder: str) -> forecast.ForecastModels:
    """The models that ``save_models`` wrote to ``folder``; they score like the saved ones."""
    fit = spark.read.parquet(f"{folder}/fit").first()
    return forecast.ForecastModels(
        PipelineModel.load(f"{folder}/encoder"),
        {t: load_forest(spark, f"{folder}/forest_{t}") for t in TARGETS},
        load_forest(spark, f"{folder}/forest_{LABEL}"),
        list(fit.classes), fit.training_rows, fit.trees, fit.seed, {"folder": folder},
    )


def _posts_version(spark: SparkSession, data_dir: str) -> str:
    """Names the files of the posts and the settings of the forests: models fitted on others have another one."""
    files = table_version(spark, f"{data_dir.rstrip('/')}/post_records.parquet")
    return hashlib.sha256(repr((files, forecast.SETTINGS)).encode()).hexdigest()


def _register(spark: SparkSession) -> str:
    return f"{output_root(spark)}/forecast_models/register"


def trained_models(spark: SparkSession, data_dir: str) -> forecast.ForecastModels:
    """Fit, save and register the forecast models, once per session and state of the data folder's posts."""
    version = _posts_version(spark, data_dir)
    key = (spark.sparkContext.applicationId, str(data_dir), version)
    if key not in _TRAINED:
        run = new_run_dir(spark, "forecast_models")
        training = stored_training_rows(spark, data_dir, run)
        models = forecast.fit_forecast_models(training)
        save_models(models, run)
        write_table(forecast.feature_domains(training), f"{run}/feature_domains")
        # Registered last: an interrupted run leaves no half-saved models to find.
        spark.createDataFrame([(version, run)], "posts string, folder string").withColumn("saved_at", F.current_timestamp()).coalesce(
            1).write.mode("append").parquet(_register(spark))
        models.extra["folder"] = run
        _TRAINED[key] = models
    return _TRAINED[key]


def saved_models(spark: SparkSession, data_dir: str) -> forecast.ForecastModels | None:
    """The latest models that any session saved for the present posts; None if there are none."""
    if not path_exists(spark, _register(spark)):
        return None
    found = spark.read.parquet(_register(spark)).where(F.col("posts") == _posts_version(spark, data_dir)).orderBy(F.col("saved_at").desc()).first()
    return load_models(spark, found.folder) if found else None


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.planned_posts(spark, data_dir)


def validate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.validate_candidates(candidates(spark, data_dir), training_rows(spark, data_dir))


def valid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_candidates(spark, data_dir).where(F.col("is_valid"))


def fitted_rows(spark: SparkSession, models: forecast.ForecastModels) -> DataFrame:
    """The training rows that models were fitted on, as stored with them."""
    return spark.read.parquet(f"{models.extra['folder']}/training_posts")


def checked_candidates(spark: SparkSession, data_dir: str, models: forecast.ForecastModels) -> DataFrame:
    """``validate_candidates`` against the stored training rows of the models, so that deliveries are not sorted out again."""
    return forecast.validate_candidates(candidates(spark, data_dir), fitted_rows(spark, models))


def feature_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.feature_domains(training_rows(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    training = write_table(training_rows(spark, data_dir).select(*FEATURES), f"{new_run_dir(spark, 'encode_features')}/features")
    valid = forecast.validate_candidates(candidates(spark, data_dir), training).where("is_valid")
    return forecast.encode_slots(forecast.slot_dictionary(training), valid)


def fit_metric_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    m = trained_models(spark, data_dir)
    rows = [(t, m.training_rows, m.trees, m.seed) for t in TARGETS]
    return spark.createDataFrame(rows, "target string, training_rows bigint, trees int, seed bigint")


def fit_emotion_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    m = trained_models(spark, data_dir)
    return spark.createDataFrame(
        [(m.training_rows, m.classes, m.trees, m.seed)],
        "training_rows bigint, classes array<string>, trees int, seed bigint",
    )


def forecast_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the encoder, the seven forests and the feature domains table."""
    m = trained_models(spark, data_dir)
    rows = [(t, "regression", m.training_rows, m.trees, m.seed) for t in TARGETS]
    rows.append((LABEL, "classification", m.training_rows, m.trees, m.seed))
    return spark.createDataFrame(rows, "model string, kind string, training_rows bigint, trees int, seed bigint")


def predict_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    models = trained_models(spark, data_dir)
    return forecast.predict_metrics(models, checked_candidates(spark, data_dir, models).where("is_valid"))


def predict_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    models = trained_models(spark, data_dir)
    return forecast.predict_emotion(models, checked_candidates(spark, data_dir, models).where("is_valid"))


def score_planned_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid planned post and write the scored table."""
    models = trained_models(spark, data_dir)
    scored = forecast.score_candidates(models, checked_candidates(spark, data_dir, models).where("is_valid"))
    return write_table(scored, f"{new_run_dir(spark, 'score_planned_posts')}/scored_candidates")


def forecast_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid planned post with models from storage; train first only if none fit the present posts."""
    models = saved_models(spark, data_dir)
    if models is None:
        trained_models(spark, data_dir)
        models = saved_models(spark, data_dir)
    seen = spark.read.parquet(f"{models.extra['folder']}/feature_domains").select("feature", "value")
    run = new_run_dir(spark, "forecast_with_saved_models")
    valid = write_table(forecast.flag_candidates(candidates(spark, data_dir), seen).where("is_valid"), f"{run}/valid_candidates")
    scored = valid.select("candidate_id", "unseen_fields").join(forecast.score_candidates(models, valid), "candidate_id")
    return write_table(scored, f"{run}/forecasts")


def planned_post_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The platform and day with the highest forecast engagement for every valid planned post."""
    models, run = trained_models(spark, data_dir), new_run_dir(spark, "planned_post_options")
    domains = spark.read.parquet(f"{models.extra['folder']}/feature_domains")
    valid = write_table(checked_candidates(spark, data_dir, models).where("is_valid"), f"{run}/valid_candidates")
    options = write_table(forecast.score_options(models, valid, domains), f"{run}/options")
    return forecast.best_options(valid, options)


def similar_past_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five past posts most like each valid planned post."""
    run = new_run_dir(spark, "similar_past_posts")
    training = stored_training_rows(spark, data_dir, run)
    return similar_posts(forecast.validate_candidates(candidates(spark, data_dir), training).where("is_valid"), training)


def companion_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags worth combining with the main one of each valid planned post."""
    return tags.companion_hashtags(_posts(spark, data_dir), valid_candidates(spark, data_dir))


def baselines_of(current: DataFrame) -> advice.Baselines:
    return advice.Baselines(
        global_=baselines.global_baselines(current),
        platform=baselines.platform_baselines(current),
        platform_day=baselines.platform_day_engagement(current),
        keyword=baselines.keyword_engagement(current),
    )


def forecast_advice_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score, format and advise a batch of planned posts.

    Writes the invalid candidates, the forecasts, the display cards and the
    advice rows; returns the advice rows.
    """
    run = new_run_dir(spark, "forecast_advice_batch")
    models = trained_models(spark, data_dir)
    checked = write_table(checked_candidates(spark, data_dir, models), f"{run}/checked_candidates")
    write_table(checked.where(~F.col("is_valid")).select("candidate_id", "missing_fields"), f"{run}/invalid_candidates")
    valid = checked.where(F.col("is_valid"))
    scored = write_table(forecast.score_candidates(models, valid), f"{run}/forecasts")
    write_table(advice.format_forecast(scored), f"{run}/forecast_cards")

    current = write_table(_posts(spark, data_dir), f"{run}/posts")
    history = baselines_of(current)
    ctx = advice.attach_baselines(scored.join(valid.select("candidate_id", *FEATURES), "candidate_id"), history)
    report = advice.advice_report(ctx, rankings.golden_combo(current), with_message=True)
    written = write_table(report, f"{run}/advice")
    return written.select("candidate_id", "seq", "rule", "code")


# --- model quality -------------------------------------------------------------

def _split(training: DataFrame):
    """Hold out the posts whose id is divisible by 5; fit on the rest."""
    hold = (F.col("post_id") % 5) == 0
    return training.where(~hold), training.where(hold)


def metric_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of each metric forest on held-out posts against predicting the fit mean."""
    run = new_run_dir(spark, "metric_forest_holdout")
    fit_rows, hold_rows = _split(stored_training_rows(spark, data_dir, run))
    encoder = forecast.fit_encoder(fit_rows)
    encoded = forecast.encode(encoder, forecast.stable_order(fit_rows)).select("post_id", forecast.FEATURES_COL, *TARGETS).persist()
    models = forecast.fit_metric_forests(encoded)
    scored = with_predictions([models[t] for t in TARGETS], forecast.encode(encoder, hold_rows), forecast.FEATURES_COL)
    means = fit_rows.agg(*[F.avg(t).alias(f"_mean_{t}") for t in TARGETS]).select(
        F.struct("*").alias("m")).scalar()
    parts = []
    for t in TARGETS:
        err = F.col(PREDICTION_COLUMNS[t]) - F.col(t)
        base = means.getField(f"_mean_{t}") - F.col(t)
        parts.append(F.struct(
            F.lit(t).alias("target"), F.count(F.lit(1)).alias("holdout_rows"),
            F.sqrt(F.avg(err * err)).alias("rmse"), F.sqrt(F.avg(base * base)).alias("baseline_rmse"),
        ))
    out = scored.agg(F.array(*parts).alias("r")).select(F.inline("r"))
    result = write_table(out, f"{run}/scores")
    encoded.unpersist()
    return result


def emotion_forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the emotion forest on held-out posts against the majority class of the fit rows."""
    run = new_run_dir(spark, "emotion_forest_holdout")
    fit_rows, hold_rows = _split(stored_training_rows(spark, data_dir, run))
    encoder = forecast.fit_encoder(fit_rows)
    encoded = forecast.encode(encoder, forecast.stable_order(fit_rows)).select("post_id", forecast.FEATURES_COL, LABEL).persist()
    classifier, classes = forecast.fit_emotion_forest(encoded)
    models = forecast.ForecastModels(encoder, {}, classifier, classes, 0)
    predicted = forecast.predict_emotion(models, hold_rows.withColumnRenamed("post_id", "candidate_id"), LABEL)
    majority = fit_rows.groupBy(LABEL).count().orderBy(F.col("count").desc(), F.col(LABEL).asc()).limit(1) \
        .select(LABEL).scalar()
    out = predicted.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(F.when(F.col("pred_emotion") == F.col(LABEL), 1.0).otherwise(0.0)).alias("accuracy"),
        F.avg(F.when(F.col(LABEL) == majority, 1.0).otherwise(0.0)).alias("majority_accuracy"),
    )
    result = write_table(out, f"{run}/scores")
    encoded.unpersist()
    return result


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fitted forest and feature, the forest's importance summed over the feature's slots."""
    rows = forecast.feature_importances(trained_models(spark, data_dir))
    return spark.createDataFrame(rows, "model string, feature string, importance double")
