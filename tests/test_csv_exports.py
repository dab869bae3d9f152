"""The Spark export parser agrees with a plain-Python parse, and binds by header name."""

import pyarrow.parquet as pq
import pytest

from postlens.sources.csv_exports import parse_exports
from tests.csv_reference import parse_file


def _python_parse(path):
    accepted, rejected = [], []
    for r in pq.read_table(path).to_pylist():
        a, q = parse_file(r["export_id"], r["content"])
        accepted += a
        rejected += q
    return accepted, rejected


def _norm(v):
    return "NaN" if isinstance(v, float) and v != v else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_parser_matches_python_csv(spark, data_root, folder):
    path = data_root / folder / "post_csv_exports.parquet"
    accepted, quarantined = parse_exports(spark.read.parquet(str(path)))
    got_a = sorted(tuple(_norm(v) for v in r) for r in accepted.drop("exported_at").collect())
    got_q = sorted((r.export_id, r.row_number) for r in quarantined.collect())
    exp_a, exp_q = _python_parse(path)
    assert got_q == sorted(exp_q)
    assert got_a == sorted(tuple(_norm(v) for v in r) for r in exp_a)


def test_odd_files(spark):
    # Made-up export files for this test: reordered header, doubled quotes, an
    # embedded CRLF, missing tokens, a short row, a day-first date and a file
    # without a post_id column.
    good = (
        "﻿platform,post_id,text_content,likes_count,posted_at,engagement_rate\r\n"
        'Pixly,1,"He said ""hi"", then\r\nleft",12,2025-01-31 13:05:00,0.5\r\n'
        "NA,2,  spaced  ,N/A,,1e-2\n"
        "Pixly,3,short\n"
        "Pixly,4,x,7,31/01/2025 13:05,0.1\n"
        "Pixly,5,x,1.2k,2025-01-31 13:05:00,0.1"
    )
    bad = "platform,text_content\nPixly,hello\n"
    exports = spark.createDataFrame(
        [(1, "a.csv", None, good), (2, "b.csv", None, bad)],
        "export_id long, file_name string, exported_at timestamp, content string",
    )
    accepted, quarantined = parse_exports(exports)
    rows = {r.row_number: r for r in accepted.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].text_content == 'He said "hi", then\r\nleft'
    assert rows[1].post_id == 1 and rows[1].likes_count == 12 and rows[1].platform == "Pixly"
    assert rows[1].user_id is None
    assert rows[2].platform is None and rows[2].likes_count is None and rows[2].posted_at is None
    assert rows[2].text_content == "  spaced  " and rows[2].engagement_rate == 0.01
    reasons = {(r.export_id, r.row_number): r.reason for r in quarantined.collect()}
    assert set(reasons) == {(1, 3), (1, 4), (1, 5), (2, 1)}
    assert reasons[(2, 1)] == "header lacks post_id"
    assert reasons[(1, 4)] == "unparsable posted_at"


def test_every_record_is_accounted_for(spark):
    # A made-up file with stray quotes, a lone carriage return, text after a closing quote and an unclosed quote.
    content = (
        "post_id,text_content,platform\n"
        '1,5" screen,Pixly\n'
        '2,a\rb,Pixly\r\n'
        '3,"said ""no""" twice,Pixly\n'
        '4,"",Pixly\n'
        '5,"never closed,Pixly\n'
        "6,last,Pixly\n"
    )
    exports = spark.createDataFrame([(1, "a.csv", None, content)],
                                    "export_id long, file_name string, exported_at timestamp, content string")
    accepted, quarantined = parse_exports(exports)
    texts = {r.post_id: r.text_content for r in accepted.collect()}
    assert texts == {1: '5" screen', 2: "a\rb", 3: 'said "no" twice', 4: None, 5: '"never closed', 6: "last"}
    assert quarantined.count() == 0


def test_a_line_feed_is_no_part_of_a_number(spark):
    # A made-up file with line feeds inside quoted numbers and a quoted time.
    content = 'post_id,likes_count,posted_at\n1,"4\n",\n2,5,"2025-01-31 13:05:00\n"\n3,6,\n'
    exports = spark.createDataFrame([(1, "a.csv", None, content)], "export_id long, file_name string, exported_at timestamp, content string")
    accepted, quarantined = parse_exports(exports)
    assert [r.post_id for r in accepted.collect()] == [3]
    assert {r.reason for r in quarantined.collect()} == {"unparsable likes_count", "unparsable posted_at"}
