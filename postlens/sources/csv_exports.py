"""Parse raw CSV export files (one file per row) into typed post rows.

A file is split into records and fields with quote-aware regular expressions
evaluated inside the JVM: a field that opens with a double quote runs to its
closing quote ("" inside stands for one quote) and may hold commas and line
breaks; records end at LF or CRLF. The header binds columns by name, so the
column order may differ between files and missing columns read as null.
Types are declared, never inferred. A record is accepted when it has the
header's field count and every non-null field parses; otherwise it goes to the
quarantine with a reason. A file whose header lacks post_id is rejected whole.

Each file is parsed inside the task that reads it (no shuffle); files are
independent, so the work spreads over as many tasks as there are files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.schema import POST_FIELDS

# Field texts read as missing values.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A field that opens with a double quote runs to its closing quote and may span lines; any
# other quote is text. A carriage return ends a record only together with a line feed.
QUOTED_PATTERN = r'"(?:[^"]|"")*+"'
FIELD = rf'(?:{QUOTED_PATTERN})?+(?:[^,\r\n]|\r(?!\n))*+'
RECORD_PATTERN = rf'({FIELD}(?:,{FIELD})*+)(?:\r\n|\n|$)'
# The comma before a field is looked behind, not consumed, so an empty field never makes
# the matcher skip the character that follows it.
FIELD_PATTERN = rf'(?:^|(?<=,))({FIELD})'
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

BYTE_ORDER_MARK = "﻿"

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()), T.StructField("row_number", T.LongType()),
    *[T.StructField(name, dtype) for name, dtype in POST_FIELDS],
])
ACCEPTED_WITH_TIME_SCHEMA = T.StructType([*ACCEPTED_SCHEMA.fields, T.StructField("exported_at", T.TimestampType())])
ACCEPTED_COLUMNS = tuple(ACCEPTED_SCHEMA.names)


def _split(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def _unquote(field: Column) -> Column:
    """The text inside the quotes, and what follows the closing quote as it stands."""
    quoted = F.regexp_extract(field, f"^{QUOTED_PATTERN}", 0)
    inner = F.regexp_replace(F.substring(quoted, F.lit(2), F.length(quoted) - 2), '""', '"')
    return F.when(quoted != "", F.concat(inner, F.substring(field, F.length(quoted) + 1, F.length(field)))).otherwise(field)


def _fields(record: Column) -> Column:
    return F.transform(_split(record, FIELD_PATTERN), _unquote)


def _typed(name: str, dtype: T.DataType, raw: Column) -> tuple[Column, Column]:
    """(parsed value, parses?) for one raw field; a missing raw value parses as null."""
    value = F.when(~raw.isin(*MISSING_TOKENS), raw)
    if isinstance(dtype, T.LongType):
        parsed = F.when(value.rlike(INTEGER_PATTERN), value.try_cast("long"))
    elif isinstance(dtype, T.DoubleType):
        parsed = F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    elif isinstance(dtype, T.TimestampType):
        parsed = F.when(
            value.rlike(TIMESTAMP_PATTERN),
            F.try_to_timestamp(F.concat(value, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
        )
    else:
        parsed = value
    return parsed, value.isNull() | parsed.isNotNull()


def parse_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) records of export files.

    accepted: export_id, row_number, the post columns (typed), exported_at.
    quarantined: export_id, row_number, reason.
    """
    return split_judged(judge_exports(exports))


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted and quarantined records of ``judge_exports`` output."""
    accepted = judged.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS, "exported_at")
    quarantined = judged.where(F.col("reason").isNotNull()).select("export_id", "row_number", "reason")
    return accepted, quarantined


def judge_exports(exports: DataFrame) -> DataFrame:
    """Every data record of every file, typed, with the reason it is rejected (null if accepted)."""
    content = F.when(F.col("content").startswith(BYTE_ORDER_MARK), F.expr("substring(content, 2)")) \
        .otherwise(F.col("content"))
    records = F.filter(_split(content, RECORD_PATTERN), lambda r: r != F.lit(""))
    files = exports.select("export_id", "exported_at", records.alias("_records")).select(
        "export_id", "exported_at",
        _fields(F.try_element_at(F.col("_records"), F.lit(1))).alias("_header"),
        F.slice(F.col("_records"), F.lit(2), F.greatest(F.size("_records") - 1, F.lit(0))).alias("_data"),
    )
    # Fields are split inside the generator: its outputs are computed once per
    # file, and later filters on them cannot be pushed below it (which would
    # copy the split into every condition that reads a field).
    rows = files.select(
        "export_id", "exported_at", "_header",
        F.posexplode_outer(F.transform("_data", _fields)).alias("_pos", "_fields"),
    ).where(F.col("_pos").isNotNull()).select(
        "export_id", "exported_at", "_header", "_fields",
        (F.col("_pos") + 1).cast("long").alias("row_number"),
    )

    has_post_id = F.array_contains("_header", "post_id")
    right_width = F.size("_fields") == F.size("_header")
    parsed, checks = {}, []
    for name, dtype in POST_FIELDS:
        idx = F.array_position("_header", name)
        raw = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx.cast("int")))
        value, ok = _typed(name, dtype, raw)
        parsed[name] = value
        checks.append(F.when(~ok, F.lit(f"unparsable {name}")))
    first_bad = F.try_element_at(F.array_compact(F.array(*checks)), F.lit(1))
    reason = (
        F.when(~has_post_id, F.lit("header lacks post_id"))
        .when(~right_width, F.concat(F.lit("expected "), F.size("_header").cast("string"), F.lit(" fields, found "),
                                     F.size("_fields").cast("string")))
        .otherwise(first_bad)
    )
    return rows.select("export_id", "exported_at", "row_number", reason.alias("reason"),
                       *[v.alias(n) for n, v in parsed.items()])
