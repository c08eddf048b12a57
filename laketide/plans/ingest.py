"""Ingest jobs: topics into keyed tables, files and other topics.

Each job here is a streaming query (or a batch load) that a deployment runs
with a processing-time trigger. The functions of (spark, tables_dir) run the
same job once over a topic dump, with an ``available_now`` trigger, and
return what it wrote, read back from its table, folder or topic.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketide.catalog import list_tables
from laketide.functions.avro import decode_avro, duckdb_decode_sql
from laketide.functions.json_codec import decode_json
from laketide.functions.meter import READINGS
from laketide.operators.keyed import TableSpec, precombine, split_valid
from laketide.operators.transforms import flatten, tap
from laketide.plans import features, meter, reddit
from laketide.schemas import COMMENT, METADATA_COLUMNS, POST, TEST_TOPIC_AVRO
from laketide.session import new_path
from laketide.sinks.tables import create_keyed_table, forget_table, read_keyed, replace_keyed
from laketide.sources.topics import read_files, read_topic
from laketide.streaming import jobs, sinks

REDDIT_DB = "reddit_db"


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# ------------------------------------------------------- reddit topic tables


def decode_messages(messages: DataFrame, schema, fmt: str = "json") -> DataFrame:
    """Messages decoded with their metadata: a Spark schema for JSON values,
    an Avro record schema (dict) for framed Avro values."""
    if fmt == "json":
        payload = decode_json("value", schema)
    elif fmt == "avro":
        payload = decode_avro("value", schema)
    else:
        raise ValueError("fmt must be 'json' or 'avro'")
    return flatten(messages.withColumn("payload", payload))


def start_topic_to_table(
    spark: SparkSession,
    messages: DataFrame,
    spec: TableSpec,
    schema,
    fmt: str = "json",
    checkpoint: str | None = None,
    trigger: str = "120 seconds",
    quarantine: str | None = None,
    operation: str = "upsert",
    **kwargs,
) -> StreamingQuery:
    """Any topic into a keyed table: decode with a declared schema, keep the
    message metadata, and apply ``operation`` with each micro-batch.

    ``spec.name`` may be ``database.table``; the database is created if
    missing and the table is published in the catalog. Rows without a key or
    ordering value go to ``quarantine``.
    """
    rows = decode_messages(messages, schema, fmt)
    checkpoint = checkpoint or new_path(spark, "checkpoint-" + spec.name.replace(".", "-"))
    create_keyed_table(spark, spec, rows)
    return sinks.to_table(rows, spec, checkpoint, trigger, operation, quarantine=quarantine, **kwargs)


def reddit_spec(name: str, buckets: int | None = None) -> TableSpec:
    """Key id, ordering kafka_timestamp (then offset and partition), partition subreddit.

    ``buckets`` splits each subreddit partition by hash of id, so upserts
    into a very busy subreddit rewrite only the buckets they touch.
    """
    return TableSpec(
        name=name,
        keys=("id",),
        order_by=("kafka_timestamp", "kafka_offset", "kafka_partition"),
        partition_by=("subreddit",),
        buckets=buckets,
    )


def start_reddit_ingest(
    spark: SparkSession,
    messages: DataFrame,
    kind: str,
    database: str = REDDIT_DB,
    checkpoint: str | None = None,
    trigger: str = "120 seconds",
    quarantine: str | None = None,
    buckets: int | None = None,
    **kwargs,
) -> StreamingQuery:
    """Stream a comments or posts topic into ``database.reddit_<kind>s``.

    Decodes the declared JSON schema, quarantines rows without an id, and
    upserts each micro-batch by id within subreddit partitions. The table is
    published in the catalog; the database is created if missing.
    """
    schema = {"comment": COMMENT, "post": POST}[kind]
    spec = reddit_spec(f"{database}.reddit_{kind}s", buckets)
    quarantine = quarantine or new_path(spark, f"quarantine-reddit-{kind}s")
    return start_topic_to_table(spark, messages, spec, schema, "json", checkpoint, trigger, quarantine, **kwargs)


def _ingest(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    spec = reddit_spec(f"{REDDIT_DB}.reddit_{kind}s")
    forget_table(spark, spec)  # a run over a whole dump starts from an empty table
    stream = read_topic(spark, _path(tables_dir, f"{kind}_msgs"), stream=True)
    sinks.run_to_end(start_reddit_ingest(spark, stream, kind, trigger="available_now"))
    schema = COMMENT if kind == "comment" else POST
    return read_keyed(spark, spec).select(*METADATA_COLUMNS, *schema.fieldNames())


def comments_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comments table after streaming the whole comments topic into it."""
    return _ingest(spark, tables_dir, "comment")


def posts_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The posts table after streaming the whole posts topic into it."""
    return _ingest(spark, tables_dir, "post")


def list_reddit_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables of the reddit database after both ingest jobs ran."""
    comments_topic_to_table(spark, tables_dir)
    posts_topic_to_table(spark, tables_dir)
    return list_tables(spark, REDDIT_DB)


_ACTIVITY = """
SELECT subreddit, date_from_unix_date(CAST(floor(created_utc / 86400) AS INT)) AS day, nullif(author, '[deleted]') AS author, is_post
FROM (SELECT subreddit, created_utc, author, true AS is_post FROM reddit_db.reddit_posts
      UNION ALL SELECT subreddit, created_utc, author, false AS is_post FROM reddit_db.reddit_comments)
"""
_COUNTS = "count_if(is_post) AS posts, count_if(NOT is_post) AS comments, count(DISTINCT author) AS authors"
# Grouping sets of an empty table have no grand total, so it is a query of its own.
ACTIVITY_ROLLUP = f"""
WITH activity AS ({_ACTIVITY})
SELECT CASE grouping_id(subreddit, day) WHEN 0 THEN 'subreddit_day' WHEN 1 THEN 'subreddit' ELSE 'day' END AS level,
       subreddit, day, {_COUNTS}
FROM activity GROUP BY GROUPING SETS ((subreddit, day), (subreddit), (day))
UNION ALL SELECT 'total', NULL, NULL, {_COUNTS} FROM activity
"""


def activity_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, comments and contributors per subreddit and day, with subtotals, from the published tables."""
    list_reddit_tables(spark, tables_dir)
    return spark.sql(ACTIVITY_ROLLUP)


# ------------------------------------------------------------ meter topic


METER_READINGS = TableSpec(
    name="lakehouse.meter_readings", keys=("Date", "Time"), order_by=("kafka_timestamp", "kafka_offset", "kafka_partition"), partition_by=("Date",)
)


def start_meter_to_table(
    spark: SparkSession, messages: DataFrame, checkpoint: str, quarantine: str, trigger: str = "120 seconds", spec: TableSpec = METER_READINGS
) -> StreamingQuery:
    """Keep one current reading per minute in a table; later messages correct earlier ones.

    Readings with neither a date nor a time go to ``quarantine``.
    """
    return jobs.start_table_stream(spark, meter.current_readings(messages), spec, checkpoint, trigger, quarantine)


def meter_readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of current meter readings after streaming the whole meter topic into it."""
    forget_table(spark, METER_READINGS)
    stream = read_topic(spark, _path(tables_dir, "meter_msgs"), stream=True)
    sinks.run_to_end(start_meter_to_table(
        spark, stream, new_path(spark, "checkpoint-meter-readings"), new_path(spark, "quarantine-meter-readings"), "available_now"
    ))
    return read_keyed(spark, METER_READINGS).select("kafka_timestamp", "Date", "Time", *READINGS)


def start_meter_to_files(
    spark: SparkSession, messages: DataFrame, path: str, checkpoint: str, trigger: str = "10 seconds"
) -> StreamingQuery:
    """Decoded, date-normalized meter readings appended to Parquet by Date."""
    return sinks.to_files(meter.decode_meter(messages), path, checkpoint, ("Date",), trigger)


def meter_topic_to_files(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """The readings written by streaming the meter topic to day partitions."""
    path = path or new_path(spark, "meter-files")
    stream = read_topic(spark, _path(tables_dir, "meter_msgs"), stream=True)
    sinks.run_to_end(start_meter_to_files(spark, stream, path, new_path(spark, "checkpoint-meter-files"), "available_now"))
    written = spark.read.parquet(path)
    cols = [F.col("kafka_timestamp"), F.col("Date").cast("string").alias("Date")]
    cols += [F.col(c) for c in meter.AVRO_FIELD_ORDER[1:]]
    return written.select(*cols)


def start_meter_to_console(
    spark: SparkSession, messages: DataFrame, trigger: str = "10 seconds", capture: str | None = None
) -> StreamingQuery:
    """Print each micro-batch of decoded readings; with ``capture`` set, also
    append the printed rows to that folder."""
    decoded = meter.decode_meter(messages)
    if capture is None:
        return sinks.to_console(decoded, trigger)

    def show(batch: DataFrame, batch_id: int) -> None:
        with sinks.computed_once(batch):
            for chunk in sinks.packed_lines(batch).toLocalIterator():  # one partition at a time
                print(zlib.decompress(chunk).decode())
            sinks.append_once(batch, capture, batch_id)

    return sinks.for_each_batch(decoded, show, None, trigger)  # printing never resumes


def meter_topic_to_console(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every printed micro-batch of the meter topic, unioned."""
    capture = new_path(spark, "meter-console")
    stream = read_topic(spark, _path(tables_dir, "meter_msgs"), stream=True)
    sinks.run_to_end(start_meter_to_console(spark, stream, "available_now", capture))
    return spark.read.parquet(capture).drop("_batch")


def meter_files_to_keyed_table(
    spark: SparkSession, tables_dir: str, limit: int = 20, name: str = "hudi_batch.power_consumption"
) -> DataFrame:
    """At most ``limit`` rows of the day-partitioned meter files loaded into a
    keyed table that each run replaces (key active power, ordering reactive
    power, partition Date)."""
    folder = new_path(spark, "meter-files")
    meter_topic_to_files(spark, tables_dir, folder)
    rows = read_files(spark, folder).limit(limit)
    spec = TableSpec(
        name=name, keys=("Global_active_power",), order_by=("Global_reactive_power",), partition_by=("Date",)
    )
    good, _rejected = split_valid(rows, spec)
    kept = precombine(good, spec)
    forget_table(spark, spec)
    create_keyed_table(spark, spec, kept)
    replace_keyed(spark, spec, kept)
    cols = ["kafka_timestamp", "Date", *meter.AVRO_FIELD_ORDER[1:]]
    return read_keyed(spark, spec).select(*cols)


def meter_csv_to_topic(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Accepted meter lines as power-consumption messages; rejected lines are
    kept with their reason beside the topic."""
    target = target or new_path(spark, "topic-power-consumption")
    lines = meter.read_lines(spark, tables_dir)
    parsed = meter.reading_lines(lines, mark_repeated=False)
    parsed.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason").write.parquet(
        target + "-rejected"
    )
    messages = meter.reading_messages(lines)
    sinks.write_topic(messages, "power-consumption", target)
    return spark.read.parquet(target).select("key", "value")


# ------------------------------------------------------- Avro test topic


def test_topic_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test topic decoded and written to Parquet in one run, read back."""
    path = new_path(spark, "test-topic-files")
    stream = read_topic(spark, _path(tables_dir, "feature_msgs"), stream=True)
    decoded = features.decode_test_topic(stream)
    sinks.run_to_end(sinks.to_files(decoded, path, new_path(spark, "checkpoint-test-topic"), trigger="once"))
    return spark.read.parquet(path)


# ----------------------------------------------------------- feature topics


def feature1_scale_topic(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """table1 copied to trans-table1 with feature1 times 1000, counted before
    and after the transform."""
    target = target or new_path(spark, "topic-trans-table1")
    stream = read_topic(spark, _path(tables_dir, "feature_msgs"), "table1", stream=True)
    before, _ = tap(stream, "table1_in")
    scaled, _ = tap(features.scaled_table1_messages(before), "trans_table1_out")
    query = sinks.to_topic(scaled, "trans-table1", target, new_path(spark, "checkpoint-trans-table1"), "available_now")
    sinks.run_to_end(query)
    for progress in query.recentProgress:
        counts = progress.observedMetrics
        if counts:
            print(f"batch {progress.batchId}: {dict(counts)}")
    return spark.read.parquet(target).select("key", "value")


def enrich_to_topic(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """table2 messages enriched with the latest table1 feature, published."""
    target = target or new_path(spark, "topic-joined-tables")
    stream = read_topic(spark, _path(tables_dir, "feature_msgs"), features.FEATURE_TOPICS, stream=True)
    enriched = jobs.enrich_stream(stream)
    messages = enriched.select(
        features.int_key("user_id").alias("key"),
        features.encode_avro(
            F.struct("event_timestamp", "user_id", "feature1", "feature2"),
            features.JOINED_AVRO,
            features.SCHEMA_IDS["joined-tables"],
        ).alias("value"),
        F.col("ts").alias("timestamp"),
    )
    query = sinks.to_topic(messages, "joined-tables", target, new_path(spark, "checkpoint-joined-tables"), "available_now")
    sinks.run_to_end(query)
    return spark.read.parquet(target).select("key", "value", "timestamp")


def enriched_topic_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined-tables topic landed in a table keyed by user."""
    topic = new_path(spark, "topic-joined-tables")
    enrich_to_topic(spark, tables_dir, topic)
    spec = TableSpec(name="lakehouse.joined_tables", keys=("user_id",), order_by=("kafka_timestamp",))
    forget_table(spark, spec)
    stream = read_topic(spark, topic, stream=True)
    rows = jobs.decode_joined(stream)
    sinks.run_to_end(
        jobs.start_table_stream(spark, rows, spec, new_path(spark, "checkpoint-joined-table"), "available_now")
    )
    return read_keyed(spark, spec)


def lookup_join_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """table2 messages joined to a table1 lookup table kept by a second query.

    The lookup table is loaded first, then the join runs over table2, so
    each table2 message meets the final lookup row of its user.
    """
    lookup = TableSpec(name="lakehouse.table1_by_user", keys=("user_id",), order_by=("kafka_timestamp", "kafka_partition", "kafka_offset"))
    result = TableSpec(
        name="lakehouse.joined_lookup", keys=("table2_user_id",), order_by=("table2_kafka_timestamp",)
    )
    for spec in (lookup, result):
        forget_table(spark, spec)
    path = _path(tables_dir, "feature_msgs")
    t1 = read_topic(spark, path, "table1", stream=True)
    t2 = read_topic(spark, path, "table2", stream=True)
    sinks.run_to_end(jobs.start_lookup_keeper(spark, t1, lookup, new_path(spark, "checkpoint-lookup"), "available_now"))
    sinks.run_to_end(
        jobs.start_lookup_joiner(spark, t2, lookup, result, new_path(spark, "checkpoint-lookup-join"), "available_now")
    )
    return read_keyed(spark, result)


def comment_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment messages with redelivered copies dropped."""
    path = new_path(spark, "comment-dedup")
    stream = read_topic(spark, _path(tables_dir, "comment_msgs"), stream=True)
    query = sinks.to_files(jobs.dedup_messages(stream), path, new_path(spark, "checkpoint-dedup"), trigger="available_now")
    sinks.run_to_end(query)
    return spark.read.parquet(path)


# comment_stream_dedup stated in DuckDB SQL over view ``comment_msgs``.
COMMENT_STREAM_DEDUP_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM comment_msgs
QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") = 1
"""


def _topic_table_sql(decoded_sql: str) -> str:
    return f"""
SELECT * FROM ({decoded_sql}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subreddit, id ORDER BY kafka_timestamp DESC, kafka_offset DESC) = 1
"""


# The ingest tables and their listing, stated in DuckDB SQL.
COMMENTS_TOPIC_TO_TABLE_SQL = _topic_table_sql(reddit.DECODE_COMMENT_MESSAGES_SQL)
POSTS_TOPIC_TO_TABLE_SQL = _topic_table_sql(reddit.DECODE_POST_MESSAGES_SQL)
LIST_REDDIT_TABLES_SQL = """
SELECT * FROM (VALUES ('reddit_db', 'reddit_comments', false), ('reddit_db', 'reddit_posts', false))
  AS t(namespace, tableName, isTemporary)
"""

TEST_TOPIC_TO_FILES_SQL = duckdb_decode_sql(
    "SELECT * FROM feature_msgs WHERE topic = 'test-topic'",
    TEST_TOPIC_AVRO,
    '"timestamp" AS kafka_timestamp, "partition" AS kafka_partition, "offset" AS kafka_offset, key AS kafka_key',
)
