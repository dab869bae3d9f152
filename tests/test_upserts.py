"""Upsert laws: repeats, re-deliveries, order and batch splits never change the current table."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from postlens.sources.csv_exports import ACCEPTED_WITH_TIME_SCHEMA
from postlens.plans import current_table, jobs
from postlens.sources import csv_exports
from postlens.sources.posts import latest_deliveries
from tests.test_streaming import _same


def test_redelivering_a_subset_changes_nothing(spark, data_root):
    records = spark.read.parquet(str(data_root / "odd" / "post_records.parquet"))
    table = f"{tempfile.mkdtemp(prefix='upsert-', dir='/tmp')}/current"
    current_table.append_changes(records, table, 0, "post_id", jobs.delivery_order())
    # An old subset delivered again, after the newer versions.
    current_table.append_changes(records.where(F.col("post_id") % 3 == 0), table, 1, "post_id", jobs.delivery_order())
    result = current_table.read_current(spark, table, "post_id", jobs.delivery_order(), jobs.CURRENT_POST_COLUMNS,
                                        records.schema)
    _same(result, latest_deliveries(records))
    assert result.count() == records.select("post_id").distinct().count()


def test_csv_upsert_ignores_order_and_batches(spark, data_root):
    exports = spark.read.parquet(str(data_root / "sf0.01" / "post_csv_exports.parquet"))
    one = f"{tempfile.mkdtemp(prefix='csv-one-', dir='/tmp')}/t"
    jobs.apply_csv_exports(spark, exports, one, 0)
    split = f"{tempfile.mkdtemp(prefix='csv-split-', dir='/tmp')}/t"
    jobs.apply_csv_exports(spark, exports.where("export_id % 2 = 0"), split, 0)
    jobs.apply_csv_exports(spark, exports, split, 1)  # odd files new, even ones skipped as applied
    jobs.apply_csv_exports(spark, exports, split, 2)  # everything applied already
    read = [current_table.read_current(spark, f"{t}/changes", "post_id", jobs.csv_upsert_order(),
                                       jobs.CSV_CURRENT_COLUMNS, ACCEPTED_WITH_TIME_SCHEMA) for t in (one, split)]
    _same(read[0], read[1])
    applied = spark.read.parquet(f"{split}/applied_files").select("export_id").distinct().count()
    assert applied == exports.count()
    accepted, _ = csv_exports.parse_exports(exports)
    assert read[0].count() == accepted.where(F.col("post_id").isNotNull()).select("post_id").distinct().count()
