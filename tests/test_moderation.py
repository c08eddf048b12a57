import pytest
from pyspark.sql import functions as F

from laketide.operators.keyed import TableSpec
from laketide.plans import posts_table
from laketide.sinks.tables import create_keyed_table, files_table, read_keyed, write_keyed

# Made-up posts: (id, subreddit, hour of the message, score).
STORED = [("a", "x", 1, 1), ("b", "x", 5, 2), ("c", "y", 1, 3), ("d", None, 1, 4), ("e", "bad", 1, 5), ("f", "z", 1, 6)]
INCOMING = [("a", "x", 2, 10), ("b", "x", 2, 20), ("c", "y", 9, 30), ("g", "new", 2, 70), ("h", "bad", 2, 80), ("i", "gone", 2, 90), ("d", "x", 2, 40)]
SCHEMA = "id string, subreddit string, hour int, score int"


def posts(spark, rows):
    rows = spark.createDataFrame(rows, SCHEMA)
    return rows.select(F.timestamp_seconds(F.col("hour") * 3600).alias("kafka_timestamp"), F.lit(0).alias("kafka_offset"), "id", "subreddit", "score")


@pytest.mark.parametrize("buckets", [1, 3])
def test_refresh_keeps_removed_posts_out(spark, buckets):
    spec = TableSpec(f"test_moderation.posts{buckets}", ("id",), ("kafka_timestamp", "kafka_offset"), ("subreddit",), buckets)
    create_keyed_table(spark, spec, posts(spark, STORED))
    write_keyed(spark, spec, posts(spark, STORED), "insert")
    removals = spark.createDataFrame([("c", "y"), ("c", "y"), ("d", None), ("i", "gone"), ("f", "x"), ("q", "unknown")], "id string, subreddit string")
    subreddits = spark.createDataFrame([("bad", "banned"), ("x", "active"), ("never", "banned")], "display_name string, status string")
    expected = {("a", "x", 10), ("b", "x", 2), ("g", "new", 70), ("f", "z", 6), ("d", "x", 40)}
    for _ in range(2):  # the second run changes nothing
        posts_table.refresh_posts(spark, spec, posts(spark, INCOMING), removals, subreddits)
        assert {(r["id"], r["subreddit"], r["score"]) for r in read_keyed(spark, spec).collect()} == expected
        assert read_keyed(spark, spec).count() == len(expected)
    location = spark.sql(f"DESCRIBE FORMATTED {files_table(spec)}").where("col_name = 'Location'").first()["data_type"]
    assert {r["id"] for r in spark.read.parquet(location).collect()} == {r[0] for r in expected}
