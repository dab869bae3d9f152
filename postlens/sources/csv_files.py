"""Read posts from headed CSV files on storage.

Spark's CSV reader splits records (quoted fields may hold commas, doubled
quotes and line breaks) and takes column names from the header; every column
is read as text, so nothing is inferred. Missing-value tokens become null and
each known column is then typed by name with the same rules as the export
parser. A malformed value raises, so a broken file never loads silently.
Extra columns pass through as text.

``multiLine`` (needed for line breaks inside quoted fields) makes each file a
single task; for very large inputs convert the CSV to Parquet once and read
that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schema import POST_FIELDS
from postlens.sources.csv_exports import MISSING_TOKENS, _typed, judge_exports, split_judged


def read_posts_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    present = set(raw.columns)
    typed, checks = [], []
    for name, dtype in POST_FIELDS:
        column = F.col(name) if name in present else F.lit(None).cast("string")
        value, ok = _typed(name, dtype, F.coalesce(column, F.lit("")))
        typed.append(value.cast(dtype).alias(name))
        checks.append(F.when(~ok, F.lit(name)))
    extra = [c for c in raw.columns if c not in {n for n, _ in POST_FIELDS}]
    extras = [F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in extra]
    bad = F.try_element_at(F.array_compact(F.array(*checks)), F.lit(1))
    # The check rides on post_id, a column every reader keeps, so it cannot be pruned away.
    guarded_id = F.when(bad.isNull(), typed[0]).otherwise(
        F.raise_error(F.concat(F.lit("unparsable value in column "), bad))
    ).cast("long").alias("post_id")
    return raw.select(guarded_id, *typed[1:], *extras)


def read_export_folder(spark: SparkSession, folder: str, expected: DataFrame) -> DataFrame:
    """(export_id, the post columns) of every accepted record in a folder of export files.

    Each file lies in a folder ``export_id=<id>`` of its own. Files may differ in
    their columns' order, quoting and line ends; records and whole files are
    accepted as in ``csv_exports``. A file that ``expected`` (export_id) names but
    storage does not hold stops the job.
    """
    files = spark.read.schema("content string, export_id long").text(folder, wholetext=True)
    missing = F.raise_error(F.concat(F.lit("no file in storage for export "), F.col("export_id").cast("string")))
    found = expected.select("export_id").join(files, "export_id", "left").select(
        "export_id", F.lit(None).cast("timestamp").alias("exported_at"), F.coalesce("content", missing.cast("string")).alias("content"))
    accepted, _ = split_judged(judge_exports(found))
    return accepted.select("export_id", *[name for name, _ in POST_FIELDS])
