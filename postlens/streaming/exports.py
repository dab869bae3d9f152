"""Streaming ingest of CSV export files, each file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.sources.csv_exports import ACCEPTED_COLUMNS, ACCEPTED_SCHEMA, judge_exports, split_judged
from postlens.streaming.common import append_tagged, for_each_batch, run_available, table_stream, tagged


def stream_csv_exports(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse arriving export files as the batch ingest does; return the accepted rows.

    Files are deduplicated by export_id in the streaming state, so a file seen
    again is skipped; the processed ids, the accepted rows and the quarantined
    records are appended per micro-batch, and the checkpoint lets a restart
    continue after the last committed batch.
    """
    files = table_stream(spark, source, max_files_per_trigger).dropDuplicates(["export_id"])

    def ingest(batch: DataFrame, batch_id: int) -> None:
        judged = judge_exports(batch).persist()
        accepted, quarantined = split_judged(judged)
        append_tagged(accepted.select(*ACCEPTED_COLUMNS), f"{out_dir}/posts", batch_id)
        append_tagged(quarantined, f"{out_dir}/quarantine", batch_id)
        append_tagged(batch.select("export_id", "file_name", "exported_at"), f"{out_dir}/processed_files", batch_id)
        judged.unpersist()

    run_available(files.writeStream.foreachBatch(for_each_batch(ingest)), checkpoint_dir)
    return ingested_rows(spark, out_dir)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = tagged(spark, f"{out_dir}/posts", ["export_id", "row_number"], ACCEPTED_SCHEMA)
    return rows.dropDuplicates(["export_id", "row_number"]).select(*ACCEPTED_COLUMNS)
