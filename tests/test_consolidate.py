"""Posts merged from deliveries, exports and snapshots, on small rows built here."""

import datetime as dt

from pyspark.sql import types as T

from postlens.operators.consolidate import consolidate_posts
from postlens.schema import METRIC_SNAPSHOT_SCHEMA, POST_COLUMNS, POST_SCHEMA


def day(n):
    return dt.datetime(2025, 1, n)


def table(spark, rows, time):
    """Rows of (post_id, version, likes, impressions, engagement_rate), with 1 share and 2 comments each."""
    data = [tuple({"post_id": i, "likes_count": likes, "shares_count": 1, "comments_count": 2, "impressions": seen, "engagement_rate": rate,
                   "toxicity_score": 50.0, "text_content": time}.get(c) for c in POST_COLUMNS) + (day(version),) for i, version, likes, seen, rate in rows]
    return spark.createDataFrame(data, T.StructType([*POST_SCHEMA.fields, T.StructField(time, T.TimestampType())]))


def test_later_versions_and_measurements_win(spark):
    deliveries = table(spark, [(1, 5, 10, 100, 20.0), (2, 5, 10, 100, 0.2), (3, 5, 10, 100, 0.2), (5, 5, None, 0, 0.3)], "loaded_at")
    exports = table(spark, [(2, 6, 20, 200, 0.1), (3, 5, 20, 200, 0.1), (4, 1, 20, 200, 300.0)], "exported_at")
    snaps = [(1, 1, day(6), day(6), 17, None, None, 200), (2, 2, day(6), day(6), 99, 99, 99, 99), (3, 4, day(2), day(2), None, None, None, None),
             (4, 5, day(6), day(6), None, 4, 4, 0), (5, 77, day(6), day(6), 1, 1, 1, 1)]
    merged = consolidate_posts(deliveries, exports, spark.createDataFrame(snaps, METRIC_SNAPSHOT_SCHEMA)).collect()
    found = {r.post_id: (r.source, r.version_at.day, r.refreshed, r.likes_count, r.shares_count, r.impressions, r.engagement_rate) for r in merged}
    assert found == {
        1: ("delivery", 5, True, 17, 1, 200, 0.1),
        2: ("export", 6, False, 20, 1, 200, 0.1),
        3: ("delivery", 5, False, 10, 1, 100, 0.2),
        4: ("export", 1, True, 20, 1, 200, 23 / 200),
        5: ("delivery", 5, True, None, 4, 0, 0.3),
    }
    assert len(merged) == 5 and all(r.toxicity_score == 0.5 for r in merged)
