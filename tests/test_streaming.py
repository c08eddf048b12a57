import zlib

from pyspark.sql import functions as F

from laketide.plans import ingest, meter
from laketide.sinks.tables import read_keyed
from laketide.sources.topics import read_topic
from laketide.streaming import sinks


def _ingest(spark, folder, database, checkpoint, max_files=None):
    stream = read_topic(spark, folder, stream=True, max_files_per_trigger=max_files)
    query = ingest.start_reddit_ingest(spark, stream, "comment", database, checkpoint, "available_now")
    sinks.run_to_end(query)


def _rows(spark, database):
    table = read_keyed(spark, ingest.reddit_spec(f"{database}.reddit_comments"))
    return sorted(table.select("subreddit", "id", "kafka_partition", "kafka_offset").collect())


def test_ingest_resumes_from_checkpoint(spark, data_dir, tmp_path):
    msgs = spark.read.parquet(f"{data_dir}/sf0.001/comment_msgs.parquet")
    first, second = msgs.filter(F.col("offset") % 2 == 0), msgs.filter(F.col("offset") % 2 == 1)
    folder = str(tmp_path / "topic")
    first.write.parquet(folder + "/part=1")

    # Stopped after the first file, restarted once the second landed, then
    # restarted again with nothing new.
    checkpoint = str(tmp_path / "checkpoint")
    _ingest(spark, folder, "resumed_db", checkpoint)
    second.write.parquet(folder + "/part=2")
    _ingest(spark, folder, "resumed_db", checkpoint)
    _ingest(spark, folder, "resumed_db", checkpoint)

    # The same two micro-batches in one uninterrupted run.
    _ingest(spark, folder, "straight_db", str(tmp_path / "straight"), max_files=1)

    resumed = _rows(spark, "resumed_db")
    assert resumed == _rows(spark, "straight_db")
    assert len(resumed) == len({(r[0], r[1]) for r in resumed})


def test_lookup_join_to_table_meets_final_lookup(spark, data_dir):
    from laketide.operators.keyed import latest_by_key
    from laketide.plans import features

    folder = f"{data_dir}/sf0.001"
    got = ingest.lookup_join_to_table(spark, folder)
    batch = features.lookup_join(spark, folder).filter(F.col("table2_user_id").isNotNull())
    expected = latest_by_key(batch, ["table2_user_id"], ["table2_kafka_timestamp"]).select(*got.columns)
    cols = ["table2_user_id", "table2_kafka_timestamp", "table1_kafka_timestamp", "feature1"]
    assert sorted(got.select(*cols).collect()) == sorted(expected.select(*cols).collect())


def test_printed_rows_travel_packed(spark, data_dir, capsys):
    path = f"{data_dir}/sf0.001/meter_msgs.parquet"
    readings = meter.decode_meter(read_topic(spark, path)).coalesce(1)
    lines = [str(row) for row in readings.collect()]
    chunks = sinks.packed_lines(readings, lines=100).collect()
    assert [line for chunk in chunks for line in zlib.decompress(chunk).decode().split("\n")] == lines
    assert sum(map(len, chunks)) < sum(map(len, lines)) / 5
    capsys.readouterr()
    ingest.meter_topic_to_console(spark, f"{data_dir}/sf0.001")
    assert sorted(line for line in capsys.readouterr().out.split("\n") if line) == sorted(lines)


def test_ingest_quarantines_rows_without_id(spark, tmp_path):
    import datetime as dt

    from laketide.schemas import ENVELOPE

    # Made-up comment messages: one without an id, one truncated.
    rows = [
        (b"a", b'{"id": "a1", "subreddit": "s"}', "reddit-comments", 0, 0, dt.datetime(2026, 5, 4)),
        (b"b", b'{"subreddit": "s", "body": "no id"}', "reddit-comments", 0, 1, dt.datetime(2026, 5, 4)),
        (b"c", b'{"id": "c1", "subr', "reddit-comments", 0, 2, dt.datetime(2026, 5, 4)),
    ]
    topic = str(tmp_path / "topic")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(topic)
    quarantine = str(tmp_path / "quarantine")
    query = ingest.start_reddit_ingest(
        spark, read_topic(spark, topic, stream=True), "comment", "quarantine_db", str(tmp_path / "ck"), "available_now", quarantine
    )
    sinks.run_to_end(query)
    assert [r["id"] for r in read_keyed(spark, ingest.reddit_spec("quarantine_db.reddit_comments")).collect()] == ["a1"]
    assert sorted(r["kafka_offset"] for r in spark.read.parquet(quarantine).collect()) == [1, 2]


def test_stateful_jobs_run_outside_the_repository(data_dir, tmp_path):
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = f"""
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", {str(tmp_path / "shared")!r}).getOrCreate())
from laketide.plans import ingest
print(ingest.comment_stream_dedup(spark, {data_dir + "/sf0.001"!r}).count())
print(ingest.enrich_to_topic(spark, {data_dir + "/sf0.001"!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    counts = [int(x) for x in done.stdout.split()]
    assert len(counts) == 2 and all(c > 0 for c in counts)
