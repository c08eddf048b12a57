"""Health reports over the raw message dumps of all topics.

Each report reads the four topic dumps in the envelope layout and answers
what ingestion must absorb: at-least-once copies, late messages, missing
offsets and JSON that does not fit its declared schema.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketide.functions.json_codec import decode_json, json_object, mistyped
from laketide.functions.json_paths import field_kinds
from laketide.operators.sequences import previous_value, running_max_before
from laketide.schemas import COMMENT, POST
from laketide.sources.topics import read_topic, utc_day

MESSAGE_TABLES = ["comment_msgs", "post_msgs", "feature_msgs", "meter_msgs"]


def all_messages(spark: SparkSession, tables_dir: str, tables=MESSAGE_TABLES) -> DataFrame:
    frames = [read_topic(spark, f"{tables_dir.rstrip('/')}/{t}.parquet") for t in tables]
    return reduce(DataFrame.unionByName, frames)


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: messages, distinct (key, value) payloads, repeats, tombstones.

    Values are told apart by their SHA-256 digest, so only digests are shuffled.
    """
    msgs = all_messages(spark, tables_dir).select("topic", "key", F.unhex(F.sha2("value", 256)).alias("digest"))
    per_payload = msgs.groupBy("topic", "key", "digest").agg(F.count(F.lit(1)).alias("n"))
    out = per_payload.groupBy("topic").agg(
        F.sum("n").alias("messages"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.sum(F.when(F.col("digest").isNull(), F.col("n")).otherwise(0)).alias("tombstones"),
    )
    return out.select(
        "topic",
        "messages",
        "distinct_payloads",
        (F.col("messages") - F.col("distinct_payloads")).alias("repeats"),
        "tombstones",
    )


def late_message_report(spark: SparkSession, tables_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Per topic partition: messages more than ``delay_seconds`` behind the
    latest timestamp seen earlier in offset order."""
    msgs = all_messages(spark, tables_dir).select("topic", "partition", "offset", "timestamp")
    seen = running_max_before(msgs, ["topic", "partition"], "offset", "timestamp", "_seen")
    lag = (F.unix_micros("_seen") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    late = F.col("_lag") > F.lit(float(delay_seconds))
    return (
        seen.withColumn("_lag", lag)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(late, 1)).alias("late"),
            F.max(F.when(late, F.col("_lag"))).alias("max_lateness_seconds"),
        )
    )


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges per topic partition."""
    offsets = all_messages(spark, tables_dir).select("topic", "partition", "offset").distinct()
    prev = previous_value(offsets, ["topic", "partition"], "offset", "_prev")
    gaps = prev.filter(F.col("offset") > F.col("_prev") + 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_start"),
        (F.col("offset") - 1).alias("gap_end"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def _quality(msgs: DataFrame, schema) -> DataFrame:
    raw = json_object("value")
    typed = decode_json("value", schema)
    checked = [f.name for f in schema.fields if f.dataType.simpleString() != "string"]
    d = msgs.select("topic", "timestamp", raw.alias("_raw"), typed.alias("_typed"))
    others = [c for c in checked if c != "created_utc"]
    other_count = reduce(
        lambda a, b: a + b, [F.when(mistyped(F.col("_raw"), F.col("_typed"), c), 1).otherwise(0) for c in others]
    )
    return d.select(
        "topic",
        utc_day("timestamp").alias("day"),
        F.col("_raw").isNull().alias("malformed"),
        F.coalesce(mistyped(F.col("_raw"), F.col("_typed"), "created_utc"), F.lit(False)).alias("bad_created"),
        F.when(F.col("_raw").isNotNull(), other_count).otherwise(0).alias("bad_other"),
    )


def json_decode_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and day: messages, malformed ones and fields nulled for type."""
    base = tables_dir.rstrip("/")
    comments = _quality(read_topic(spark, f"{base}/comment_msgs.parquet"), COMMENT)
    posts = _quality(read_topic(spark, f"{base}/post_msgs.parquet"), POST)
    both = comments.unionByName(posts)
    return both.groupBy("topic", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("malformed"), 1)).alias("malformed"),
        F.count(F.when(F.col("bad_created") & ~F.col("malformed"), 1)).alias("mistyped_created_utc"),
        F.sum("bad_other").cast("bigint").alias("mistyped_other"),
    )


# The same results stated in DuckDB SQL over the four dumps registered as views,
# for tests.
ALL_MESSAGES_SQL = (
    "SELECT * FROM comment_msgs UNION ALL SELECT * FROM post_msgs "
    "UNION ALL SELECT * FROM feature_msgs UNION ALL SELECT * FROM meter_msgs"
)

DUPLICATE_MESSAGE_REPORT_SQL = f"""
WITH m AS ({ALL_MESSAGES_SQL}),
g AS (SELECT topic, key, value, count(*) AS n FROM m GROUP BY topic, key, value)
SELECT topic, sum(n)::bigint AS messages, count(*)::bigint AS distinct_payloads,
       (sum(n) - count(*))::bigint AS repeats,
       sum(CASE WHEN value IS NULL THEN n ELSE 0 END)::bigint AS tombstones
FROM g GROUP BY topic
"""

OFFSET_GAP_REPORT_SQL = f"""
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM ({ALL_MESSAGES_SQL})),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM m)
SELECT topic, "partition", prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" > prev + 1
"""

LATE_MESSAGE_REPORT_SQL = f"""
WITH m AS ({ALL_MESSAGES_SQL}),
s AS (
  SELECT topic, "partition", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM m
),
d AS (SELECT *, epoch_us(seen) - epoch_us("timestamp") AS lag_us FROM s)
SELECT topic, "partition", count(*) AS messages,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late,
       max(lag_us / 1e6) FILTER (WHERE lag_us > 3600000000) AS max_lateness_seconds
FROM d GROUP BY topic, "partition"
"""


def topic_schema_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the JSON topics, at any depth, with the narrowest type that takes all its values."""
    return field_kinds(all_messages(spark, tables_dir, ["comment_msgs", "post_msgs"]))


def _comment_fit(field: str, kind: str) -> str:
    """DuckDB text: 1 when ``field`` holds a non-null value its type cannot take."""
    t = f"json_type(j, '$.{field}')"
    if kind == "bigint":
        ok = f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.{field}') AS BIGINT) IS NOT NULL)"
    elif kind == "boolean":
        ok = f"{t} = 'BOOLEAN'"
    else:
        ok = f"{t} = 'OBJECT'"
    return f"CASE WHEN {t} IS NOT NULL AND {t} <> 'NULL' AND NOT {ok} THEN 1 ELSE 0 END"


_COMMENT_CHECKED = [
    ("archived", "boolean"), ("can_gild", "boolean"), ("controversiality", "bigint"), ("gilded", "bigint"),
    ("replies", "map"), ("saved", "boolean"), ("score", "bigint"), ("score_hidden", "boolean"), ("stickied", "boolean"),
]

# json_decode_quality for the comments topic, stated in DuckDB SQL over view
# ``comment_msgs`` (the posts topic also needs the nested preview rule).
JSON_DECODE_QUALITY_COMMENTS_SQL = f"""
WITH d AS (
  SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM comment_msgs
)
SELECT topic, day, count(*) AS messages, count(*) FILTER (WHERE j IS NULL) AS malformed,
       sum(CASE WHEN j IS NULL THEN 0 ELSE {_comment_fit("created_utc", "bigint")} END) AS mistyped_created_utc,
       sum(CASE WHEN j IS NULL THEN 0 ELSE {" + ".join(_comment_fit(f, k) for f, k in _COMMENT_CHECKED)} END) AS mistyped_other
FROM d GROUP BY topic, day
"""


def _mistyped_sql(field) -> str:
    """DuckDB text: 1 when a present, non-null value does not fit the type."""
    t = f"json_type(j, '$.{field.name}')"
    kind = field.dataType.simpleString()
    if kind == "bigint":
        ok = f"({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract(j, '$.{field.name}') AS BIGINT) IS NOT NULL)"
    elif kind == "boolean":
        ok = f"{t} = 'BOOLEAN'"
    else:
        structure = '"' + _duck_map_type(kind) + '"'
        ok = f"TRY(json_transform_strict(json_extract(j, '$.{field.name}'), '{structure}')) IS NOT NULL"
    return f"CASE WHEN {t} IS NOT NULL AND {t} <> 'NULL' AND NOT ({ok}) THEN 1 ELSE 0 END"


def _duck_map_type(kind: str) -> str:
    return {
        "map<string,string>": "MAP(VARCHAR, VARCHAR)",
        "map<string,array<map<string,map<string,string>>>>": "MAP(VARCHAR, MAP(VARCHAR, MAP(VARCHAR, VARCHAR))[])",
    }[kind]


def _quality_sql(view: str, schema) -> str:
    checked = [f for f in schema.fields if f.dataType.simpleString() != "string"]
    others = " + ".join(_mistyped_sql(f) for f in checked if f.name != "created_utc")
    created = next(f for f in checked if f.name == "created_utc")
    return f"""
SELECT topic, day, count(*) AS messages, count(*) FILTER (WHERE j IS NULL) AS malformed,
       sum(CASE WHEN j IS NULL THEN 0 ELSE {_mistyped_sql(created)} END) AS mistyped_created_utc,
       sum(CASE WHEN j IS NULL THEN 0 ELSE {others} END) AS mistyped_other
FROM (SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
             CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN decode(value) END AS j
      FROM {view})
GROUP BY topic, day
"""


# json_decode_quality stated in DuckDB SQL over views comment_msgs and post_msgs.
JSON_DECODE_QUALITY_SQL = _quality_sql("comment_msgs", COMMENT) + " UNION ALL " + _quality_sql("post_msgs", POST)
