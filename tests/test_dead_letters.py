import datetime as dt

from pyspark.sql import functions as F

from laketide.operators.keyed import TableSpec
from laketide.plans import dead_letters
from laketide.schemas import ENVELOPE
from laketide.sinks.tables import read_keyed
from laketide.sources.topics import read_topic
from laketide.streaming import sinks

RECORD = bytes.fromhex("80a0b7e6eb5b0e000000000000e03f")
# Made-up messages and the reason that each is expected to get.
MESSAGES = [
    ("reddit-comments", None, "no_value"),
    ("table1", None, "no_value"),
    ("reddit-comments", b'{"id": "a"', "malformed"),
    ("reddit-posts", b'{"id": "a"}]', "malformed"),
    ("reddit-posts", b'[{"id": "a"}]', "malformed"),
    ("reddit-posts", b"", "malformed"),
    ("reddit-posts", b'{"id": null, "title": "t"}', "no_id"),
    ("reddit-comments", b"{}", "no_id"),
    ("reddit-comments", b' {"id": 5, "score": "x"}\n', None),
    ("table1", b"\x00\x00\x00", "bad_header"),
    ("table1", b"\x01\x00\x00\x00\x0b" + RECORD, "bad_header"),
    ("table1", b"\x00\x00\x00\x00\x0c" + RECORD, "schema_id"),
    ("table1", b"\x00\xff\x00\x00\x0b" + RECORD, "schema_id"),
    ("table1", b"\x00\x00\x00\x00\x0b" + RECORD[:-1], "bad_record"),
    ("table1", b"\x00\x00\x00\x00\x0b", "bad_record"),
    ("table1", b"\x00\x00\x00\x00\x0b" + RECORD + b"more", None),
    ("table2", b"\x00\x00\x00\x00\x0c" + RECORD, None),
    ("test-topic", b"\x00\x00\x00\x00\x0d" + b"\x02" + bytes(8) + b"\x0aab", "bad_record"),
    ("test-topic", b"\x00\x00\x00\x00\x0d" + b"\x02" + bytes(8) + b"\x04ab", None),
    ("power-consumption", b"\x00\x00\x00\x00\x0e" + bytes(9), None),
    ("power-consumption", b"\x00\x00\x00\x00\x0e" + bytes(8), "bad_record"),
]


def test_every_reason_and_no_repeats(spark, tmp_path):
    rows = [(b"k" if i % 2 else None, v, t, 0, i, dt.datetime(2026, 5, 4)) for i, (t, v, _) in enumerate(MESSAGES)]
    topic = str(tmp_path / "topic")
    spark.createDataFrame(rows, ENVELOPE).write.parquet(topic)
    spec = TableSpec("test_letters.dead", ("partition", "offset"), ("timestamp",), ("topic",))
    for run in range(2):  # the second run starts over, with a checkpoint of its own
        sinks.run_to_end(dead_letters.start_dead_letters(spark, read_topic(spark, topic, stream=True), str(tmp_path / f"c{run}"), "available_now", spec))
        got = {r["offset"]: r for r in read_keyed(spark, spec).collect()}
        assert {i: r["reason"] for i, r in got.items()} == {i: reason for i, (_, _, reason) in enumerate(MESSAGES) if reason}
        assert all((r["key"], r["value"], r["topic"]) == (rows[i][0], rows[i][1], rows[i][2]) for i, r in got.items())
        assert read_keyed(spark, spec).count() == len(got)


def test_letters_of_the_dumps_are_those_that_decode_to_nothing(spark, data_dir):
    comments = read_topic(spark, f"{data_dir}/sf0.01/comment_msgs.parquet")
    letters = dead_letters.dead_letters(comments)
    by_id = comments.where(F.try_parse_json(F.col("value").cast("string")).isNull() | F.get_json_object(F.col("value").cast("string"), "$.id").isNull())
    assert letters.count() == by_id.count() > 0
