"""Outputs stay the same when a query is stopped and writes a micro-batch again."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from laketide.operators.keyed import compare_tables
from laketide.plans import restart_drill
from laketide.schemas import ENVELOPE
from laketide.sources.topics import read_topic
from laketide.streaming import sinks


@pytest.fixture(scope="module")
def messages(spark):
    # Made-up comment messages: re-polls of four comments, every fifth without an id.
    rows = []
    for i in range(60):
        body = f'{{"subreddit": "s{i % 3}", "score": {i}' + ("}" if i % 5 == 0 else f', "id": "c{i % 4}"}}')
        rows.append((b"k", body.encode(), "reddit-comments", i % 2, i, dt.datetime(2026, 5, 4) + dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows, ENVELOPE)


def test_stopped_ingest_ends_like_an_uninterrupted_one(spark, messages, tmp_path):
    parts = restart_drill.offset_parts(messages, 4)
    assert sorted(r["count"] for r in parts.groupBy("part").count().collect()) == [14, 14, 16, 16]
    whole = restart_drill.ingest_in_parts(spark, parts, 4, "test_whole", str(tmp_path / "q1"))
    resumed = restart_drill.ingest_in_parts(spark, parts, 4, "test_resumed", str(tmp_path / "q2"), stop_after=2)
    compared = compare_tables(resumed, whole, ("subreddit", "id")).collect()
    assert len(compared) == 12 and all(r["same"] for r in compared)
    for folder in ("q1", "q2"):
        kept = spark.read.parquet(str(tmp_path / folder))
        assert kept.count() == kept.select("kafka_partition", "kafka_offset").distinct().count() == 12


def test_comparison_finds_every_difference(spark):
    schema = "p string, id int, m map<string,string>, v int"
    left = spark.createDataFrame([("a", 1, {"x": "1"}, None), ("a", 2, None, 1), (None, 3, None, 1), ("a", 4, None, 1), ("a", 4, None, 1), ("a", 5, {"x": "1"}, 1)], schema)
    right = spark.createDataFrame([("a", 1, {"x": "1"}, None), (None, 3, None, 1), ("a", 4, None, 1), ("a", 5, {"x": "2"}, 1), ("a", 6, None, 1)], schema)
    got = {r["id"]: r["same"] for r in compare_tables(left, right, ("p", "id")).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}


def test_published_messages_do_not_repeat_after_a_restart(spark, messages, tmp_path, monkeypatch):
    source, target, checkpoint = (str(tmp_path / n) for n in ("source", "target", "checkpoint"))
    messages.write.parquet(source)
    publish = lambda: sinks.to_topic(read_topic(spark, source, stream=True), "copy", target, checkpoint, "available_now")
    append = sinks.append_once

    def append_then_stop(*args):
        append(*args)
        raise InterruptedError("stopped before the batch is recorded")

    monkeypatch.setattr(sinks, "append_once", append_then_stop)
    with pytest.raises(StreamingQueryException):
        sinks.run_to_end(publish())
    spark.streams.resetTerminated()  # the session is shared with tests that wait for any query
    monkeypatch.undo()
    sinks.run_to_end(publish())
    assert read_topic(spark, target).count() == 60
    # A query of its own, with a new checkpoint, publishes again.
    checkpoint = str(tmp_path / "other-checkpoint")
    sinks.run_to_end(publish())
    assert read_topic(spark, target, "copy").groupBy("value").count().where(F.col("count") != 2).count() == 0
