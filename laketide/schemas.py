"""Declared schemas of the topics and tables.

Schemas are fixed when a job starts: JSON topics decode against a declared
Spark schema, Avro topics against a declared Avro record schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The layout a topic source yields, one row per message.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Message metadata that decoding puts before the payload fields.
METADATA_COLUMNS = ["kafka_timestamp", "kafka_partition", "kafka_offset", "kafka_key"]


_SIMPLE = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
}
REPLIES_TYPE = T.MapType(T.StringType(), T.StringType())
PREVIEW_TYPE = T.MapType(
    T.StringType(),
    T.ArrayType(T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
)


def _struct(spec: str, **complex_types) -> T.StructType:
    """A nullable struct from 'name type, ...' text of simple types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        dtype = complex_types[name] if type_name == "complex" else _SIMPLE[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)

# Reddit comments, as published by the connector: 22 fields, all nullable.
COMMENT = _struct(
    "archived boolean, author string, author_flair_text string, body string, "
    "can_gild boolean, controversiality bigint, created_utc bigint, gilded bigint, "
    "id string, link_id string, link_title string, link_url string, name string, "
    "parent_id string, replies complex, saved boolean, score bigint, "
    "score_hidden boolean, stickied boolean, subreddit string, subreddit_id string, "
    "subreddit_type string",
    replies=REPLIES_TYPE,
)

# Reddit posts, as published by the connector: 34 fields, all nullable.
POST = _struct(
    "archived boolean, author string, can_gild boolean, contest_mode boolean, "
    "created_utc bigint, domain string, gilded bigint, hidden boolean, "
    "hide_score boolean, id string, is_self boolean, link_flair_css_class string, "
    "link_flair_text string, locked boolean, name string, num_comments bigint, "
    "over_18 boolean, permalink string, post_hint string, "
    "preview complex, quarantine boolean, "
    "removed boolean, saved boolean, score bigint, selftext string, spam boolean, "
    "spoiler boolean, stickied boolean, subreddit string, subreddit_id string, "
    "thumbnail string, title string, url string, visited boolean",
    preview=PREVIEW_TYPE,
)

# Avro record schemas of the feature, test and meter topics.
TABLE1_AVRO = {
    "type": "record",
    "name": "table1",
    "fields": [
        {"name": "event_timestamp", "type": {"type": "long", "logicalType": "date"}},
        {"name": "user_id", "type": "int"},
        {"name": "feature1", "type": "double"},
    ],
}

TABLE2_AVRO = {
    "type": "record",
    "name": "table2",
    "fields": [
        {"name": "event_timestamp", "type": {"type": "long", "logicalType": "date"}},
        {"name": "user_id", "type": "int"},
        {"name": "feature2", "type": "double"},
    ],
}

JOINED_AVRO = {
    "type": "record",
    "name": "joined",
    "fields": [
        {"name": "event_timestamp", "type": "long"},
        {"name": "user_id", "type": "int"},
        {"name": "feature1", "type": ["null", "double"]},
        {"name": "feature2", "type": ["null", "double"]},
    ],
}

TEST_TOPIC_AVRO = {
    "type": "record",
    "name": "test_topic",
    "fields": [
        {"name": "col1", "type": "long"},
        {"name": "col2", "type": "double"},
        {"name": "col3", "type": "string"},
    ],
}

# Household power consumption readings, fields in wire order.
POWER_CONSUMPTION_AVRO = {
    "type": "record",
    "name": "power_consumption",
    "fields": [
        {"name": "Date", "type": ["null", "string"]},
        {"name": "Global_active_power", "type": ["null", "double"]},
        {"name": "Global_intensity", "type": ["null", "double", "int"]},
        {"name": "Global_reactive_power", "type": ["null", "double"]},
        {"name": "Sub_metering_1", "type": ["null", "double"]},
        {"name": "Sub_metering_2", "type": ["null", "double"]},
        {"name": "Sub_metering_3", "type": ["null", "double"]},
        {"name": "Time", "type": ["null", "string"]},
        {"name": "Voltage", "type": ["null", "double"]},
    ],
}

# Schema registry ids that the producers of these topics use.
SCHEMA_IDS = {
    "table1": 11,
    "table2": 12,
    "test-topic": 13,
    "power-consumption": 14,
    "joined-tables": 15,
    "trans-table1": 16,
}
