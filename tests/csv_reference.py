"""A plain-Python parse of export files with the same rules, for checking the Spark parser."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from postlens.schema import POST_FIELDS
from postlens.sources.csv_exports import MISSING_TOKENS
from pyspark.sql import types as T


def _parse(dtype, raw):
    if raw is None or raw in MISSING_TOKENS:
        return True, None
    if isinstance(dtype, T.LongType):
        if not re.fullmatch("-?[0-9]+", raw):
            return False, None
        v = int(raw)
        return (-(2**63) <= v < 2**63), v
    if isinstance(dtype, T.DoubleType):
        return (True, float(raw)) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", raw) else (False, None)
    if isinstance(dtype, T.TimestampType):
        if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", raw):
            return False, None
        try:
            return True, dt.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    return True, raw


def parse_file(export_id: int, content: str):
    """(accepted rows, quarantined (export_id, row_number)) of one file."""
    if content.startswith("﻿"):
        content = content[1:]
    records = [r for r in csv.reader(io.StringIO(content, newline=""), strict=False) if r != []]
    header, data = records[0], records[1:]
    accepted, rejected = [], []
    for i, fields in enumerate(data, start=1):
        if "post_id" not in header or len(fields) != len(header):
            rejected.append((export_id, i))
            continue
        row, ok = [export_id, i], True
        for name, dtype in POST_FIELDS:
            raw = fields[header.index(name)] if name in header else None
            good, value = _parse(dtype, raw)
            ok = ok and good
            row.append(value)
        if ok:
            accepted.append(tuple(row))
        else:
            rejected.append((export_id, i))
    return accepted, rejected
