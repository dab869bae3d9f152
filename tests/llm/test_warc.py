import base64
import hashlib
from pathlib import Path

from postlens.llm.warc import archive_round_trip, parse_record, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def pages(spark):
    html = ["<p>one</p>", "", None, "<p>one</p>", "ü" * 300_000, "a\r\n\r\nb", "<p>one</p>", "WARC/1.1\r\n\r\n"]
    return html, spark.createDataFrame(
        [(i * 3 - 2, None if i % 3 else f"http://example.com/{i}\r\nx", h, "kept") for i, h in enumerate(html)], SCHEMA)


def test_round_trip_marks_revisits(spark, scratch_dir):
    html, df = pages(spark)
    got = {r.page_id: r for r in archive_round_trip(df, f"file://{scratch_dir}").collect()}
    first = {}
    for i, h in enumerate(html):
        data, page = (h or "").encode(), i * 3 - 2
        row = got.pop(page)
        origin = first.setdefault(data, page)
        assert (row.payload_bytes, row.problem) == (len(data), None)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if origin == page else ("revisit", origin))
    assert not got


def test_short_payloads_are_always_stored(spark, scratch_dir):
    _, df = pages(spark)
    rows = read_archives(write_archives(df, f"file://{scratch_dir}", least_bytes=100)).collect()
    assert {r.record_type for r in rows} == {"response"}
    assert sorted(bytes(r.payload).decode() for r in rows) == sorted(h or "" for h in pages(spark)[0])


def test_damage_is_reported(spark, scratch_dir):
    # The archives are damaged on purpose.
    _, df = pages(spark)
    archives = write_archives(df.coalesce(1), f"file://{scratch_dir}")
    path = Path(archives.collect()[0].archive.removeprefix("file://"))
    path.write_bytes(path.read_bytes()[:-5])
    problems = [r.problem for r in read_archives(archives).collect()]
    assert len(problems) == 8 and sum(p is not None and "cannot read on" in p for p in problems) == 1


def test_empty_table(spark, scratch_dir):
    assert archive_round_trip(spark.createDataFrame([], SCHEMA), f"file://{scratch_dir}").count() == 0


def test_records_need_a_date():
    record = b"WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <urn:a>\r\n%sContent-Length: 2\r\n\r\nok\r\n\r\n"
    problem = lambda date: parse_record(record % date)["problem"]
    assert problem(b"WARC-Date: 2024-02-29T23:59:59Z\r\n") is None and problem(b"WARC-Date: 2024-02\r\n") is None
    assert problem(b"") == problem(b"WARC-Date: yesterday\r\n") == "date is missing or malformed"
