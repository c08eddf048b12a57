"""Dead letters: messages that cannot be decoded or identified, kept with the reason.

The other jobs null or leave out what they cannot read. This one collects
those messages as they came, so that they can be repaired and sent again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketide.functions.avro import HEADER_BYTES, decode_avro, schema_id
from laketide.functions.json_codec import decode_json, json_object
from laketide.operators.keyed import TableSpec
from laketide.schemas import POWER_CONSUMPTION_AVRO, SCHEMA_IDS, TABLE1_AVRO, TABLE2_AVRO, TEST_TOPIC_AVRO
from laketide.session import new_path
from laketide.sinks.tables import forget_table, read_keyed
from laketide.sources.topics import read_topic
from laketide.streaming import jobs, sinks

DUMPS = ("comment_msgs", "post_msgs", "feature_msgs", "meter_msgs")
JSON_TOPICS = ("reddit-comments", "reddit-posts")
AVRO_TOPICS = {
    "table1": TABLE1_AVRO, "table2": TABLE2_AVRO, "test-topic": TEST_TOPIC_AVRO, "power-consumption": POWER_CONSUMPTION_AVRO,
}
#: A message is identified by its place in the topic, so collecting it again changes nothing.
DEAD_LETTERS = TableSpec(name="lakehouse.dead_letters", keys=("partition", "offset"), order_by=("timestamp",), partition_by=("topic",))
COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value", "reason")


def avro_fault(topic: str) -> Column:
    """Why a message of an Avro topic cannot be decoded, or null."""
    # The decoder sees every row, whatever the conditions around it: give it only the messages of its topic.
    own = F.when(F.col("topic") == topic, F.col("value"))
    return (
        F.when((F.length("value") < HEADER_BYTES) | (F.substring("value", 1, 1) != F.lit(b"\x00")), "bad_header")
        .when(schema_id("value") != SCHEMA_IDS[topic], "schema_id")
        .when(decode_avro(own, AVRO_TOPICS[topic]).isNull(), "bad_record")
    )


def json_fault() -> Column:
    """Why a message of a JSON topic cannot be decoded or identified, or null."""
    identified = decode_json("value", "id string")["id"].isNotNull()
    return F.when(identified, None).when(json_object("value").isNull(), "malformed").otherwise("no_id")


def dead_letters(messages: DataFrame) -> DataFrame:
    """The messages of known topics that cannot be decoded or identified, with the first ``reason`` that applies."""
    topic = F.col("topic")
    fault = F.when(F.col("value").isNull(), "no_value").when(topic.isin(*JSON_TOPICS), json_fault())
    fault = reduce(lambda c, name: c.when(topic == name, avro_fault(name)), AVRO_TOPICS, fault)
    return messages.withColumn("reason", fault).where("reason is not null").select(*COLUMNS)


def start_dead_letters(
    spark: SparkSession, messages: DataFrame, checkpoint: str, trigger: str = "120 seconds", spec: TableSpec = DEAD_LETTERS
) -> StreamingQuery:
    """Collect the dead letters of a stream of messages, of any topics, in a table."""
    return jobs.start_table_stream(spark, dead_letters(messages), spec, checkpoint, trigger)


def dead_letter_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dead letters of all topics, after streaming every dump."""
    dumps = [read_topic(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", stream=True) for name in DUMPS]
    forget_table(spark, DEAD_LETTERS)
    sinks.run_to_end(start_dead_letters(spark, reduce(DataFrame.unionByName, dumps), new_path(spark, "checkpoint-dead-letters"), "available_now"))
    return read_keyed(spark, DEAD_LETTERS).select(*COLUMNS)
