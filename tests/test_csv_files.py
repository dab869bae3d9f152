"""Posts written as CSV read back unchanged; odd fields survive; bad values raise."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from postlens.schema import POST_COLUMNS
from postlens.sources.csv_files import read_export_folder, read_posts_csv
from tests.test_streaming import _same


def test_round_trip(spark, data_root):
    posts = spark.read.parquet(str(data_root / "sf0.01" / "post_records.parquet")).select(*POST_COLUMNS)
    # NaN has no CSV spelling distinct from the missing token, so compare it as null.
    posts = posts.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in
                               ("sentiment_score", "toxicity_score", "engagement_rate")})
    out = tempfile.mkdtemp(prefix="csv-rt-", dir="/tmp") + "/posts"
    (posts.withColumn("posted_at", F.date_format("posted_at", "yyyy-MM-dd HH:mm:ss"))
     .write.option("header", True).option("escape", '"').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_posts_csv(spark, out)
    # An empty field reads as missing, so an empty tag list comes back as null.
    strings = [f.name for f in posts.schema.fields if f.dataType.typeName() == "string"]
    expected = posts.withColumn("posted_at", F.date_trunc("second", "posted_at")) \
        .withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in strings})
    _same(back, expected)


def test_odd_fields_and_header_order(spark):
    folder = tempfile.mkdtemp(prefix="csv-odd-", dir="/tmp")
    # Made-up file for this test: reordered header, doubled quotes, a line break
    # inside a quoted field, missing-value tokens and an extra column.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('likes_count,post_id,text_content,platform,note\n'
                '12,1,"say ""hi""\nthere",NA,x\n'
                'N/A,2,  spaced  ,Pixly,\n')
    rows = {r.post_id: r for r in read_posts_csv(spark, folder).collect()}
    assert rows[1].text_content == 'say "hi"\nthere' and rows[1].platform is None and rows[1].likes_count == 12
    assert rows[2].likes_count is None and rows[2].text_content == "  spaced  " and rows[2].platform == "Pixly"
    assert rows[1].user_id is None and rows[1].note == "x" and rows[2].note is None


def test_bad_value_raises(spark):
    folder = tempfile.mkdtemp(prefix="csv-bad-", dir="/tmp")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("post_id,likes_count\n1,1.2k\n")
    with pytest.raises(Exception):
        read_posts_csv(spark, folder).collect()


def test_folder_of_export_files(spark, scratch_dir):
    # Made-up files: another column order, a quoted line break, a record that is too short.
    files = {3: 'post_id,platform\r\n1,"Pix\nly"\r\n2\r\n', 12: "platform,likes_count,post_id\nPixly,7,1\nPixly,7,1"}
    for i, content in files.items():
        (Path(scratch_dir) / f"export_id={i}").mkdir()
        (Path(scratch_dir) / f"export_id={i}" / "posts.csv").write_text(content, newline="")
    named = lambda *ids: spark.createDataFrame([(i,) for i in ids], "export_id long")
    found = sorted((r.export_id, r.post_id, r.platform, r.likes_count) for r in read_export_folder(spark, scratch_dir, named(3, 12)).collect())
    assert found == [(3, 1, "Pix\nly", None), (12, 1, "Pixly", 7), (12, 1, "Pixly", 7)]
    with pytest.raises(Exception, match="no file in storage for export 4"):
        read_export_folder(spark, scratch_dir, named(3, 4)).collect()
