"""Streaming forecasts of planned posts with fixed, already trained models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import forecast
from postlens.session import cut_lineage
from postlens.schema import EMOTION_PREDICTION, PREDICTION_COLUMNS, TARGETS
from postlens.streaming.common import append_tagged, for_each_batch, run_available, table_stream, tagged

SCORED_COLUMNS = ["candidate_id", *[PREDICTION_COLUMNS[t] for t in TARGETS], EMOTION_PREDICTION]

SCORED_SCHEMA = ", ".join(["candidate_id long", *[f"{PREDICTION_COLUMNS[t]} double" for t in TARGETS], f"{EMOTION_PREDICTION} string"])


def stream_scoring(spark: SparkSession, source: str, models: forecast.ForecastModels, training: DataFrame,
                   out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate each submitted candidate; score the valid ones, quarantine the rest."""
    submissions = table_stream(spark, source, max_files_per_trigger)
    seen = cut_lineage(forecast.training_values(training))

    def score(batch: DataFrame, batch_id: int) -> None:
        checked = forecast.flag_candidates(batch, seen).persist()
        append_tagged(checked.where(~F.col("is_valid")).select("candidate_id", "missing_fields"),
                      f"{out_dir}/invalid_candidates", batch_id)
        append_tagged(forecast.score_candidates(models, checked.where(F.col("is_valid"))),
                      f"{out_dir}/scored_candidates", batch_id)
        checked.unpersist()

    run_available(submissions.writeStream.foreachBatch(for_each_batch(score)), checkpoint_dir)
    scored = tagged(spark, f"{out_dir}/scored_candidates", ["candidate_id"], SCORED_SCHEMA)
    return scored.dropDuplicates(["candidate_id"]).select(*SCORED_COLUMNS)
