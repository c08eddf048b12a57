"""A drill for restarts: does the comments ingest lose or repeat anything when it is stopped?

The topic is fed to the ingest in parts, one micro-batch each, into two
tables. One query runs through. The other is stopped after a batch was
written but before that was recorded, and restarted from its checkpoint, so
it writes the batch again. Both tables must be equal.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketide.operators.keyed import compare_tables
from laketide.plans import ingest
from laketide.session import new_path
from laketide.sinks.tables import forget_table, read_keyed
from laketide.sources.topics import read_topic
from laketide.streaming import sinks


def offset_parts(messages: DataFrame, parts: int) -> DataFrame:
    """Messages with the ``part`` they are in, from 0, when each partition's offset range is cut evenly."""
    bounds = messages.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    part = F.floor(F.lit(parts) * (F.col("offset") - F.col("lo")) / (F.col("hi") - F.col("lo") + 1))
    return messages.join(bounds, "partition").withColumn("part", part.cast("int")).drop("lo", "hi")


def ingest_in_parts(
    spark: SparkSession, messages: DataFrame, parts: int, database: str, quarantine: str, stop_after: int | None = None
) -> DataFrame:
    """The comments table after ingesting ``messages`` (with ``part``) in as many micro-batches.

    With ``stop_after``, the query fails once, after that batch was written
    and before it is recorded, and is started again from its checkpoint.
    """
    spec = ingest.reddit_spec(f"{database}.reddit_comments")
    forget_table(spark, spec)
    topic, checkpoint = new_path(spark, "drill-topic"), new_path(spark, "drill-checkpoint")
    failures = [] if stop_after is None else [stop_after]

    def stop(batch_id: int) -> None:
        if batch_id in failures:
            failures.remove(batch_id)
            raise InterruptedError(f"stopped after batch {batch_id} was written")

    query = None
    for part in range(parts):
        sinks.append_once(messages.where(F.col("part") == part).drop("part"), topic, part)
        while True:
            query = query or ingest.start_reddit_ingest(
                spark, read_topic(spark, topic, stream=True), "comment", database, checkpoint, "0 seconds", quarantine, after_write=stop
            )
            try:
                query.processAllAvailable()
                break
            except StreamingQueryException:
                if part != stop_after or failures:
                    raise
                spark.streams.resetTerminated()  # others that wait for a query of the session need not see this failure
                query = None
    query.stop()
    return read_keyed(spark, spec)


def ingest_resume_equivalence(spark: SparkSession, tables_dir: str, parts: int = 4, stop_after: int = 2) -> DataFrame:
    """Each row of the comments table after a stop and restart, and whether an uninterrupted run has the same."""
    messages = offset_parts(read_topic(spark, f"{tables_dir.rstrip('/')}/comment_msgs.parquet"), parts)
    whole = ingest_in_parts(spark, messages, parts, "drill_uninterrupted", new_path(spark, "drill-quarantine"))
    resumed = ingest_in_parts(spark, messages, parts, "drill_resumed", new_path(spark, "drill-quarantine"), stop_after)
    return compare_tables(resumed, whole, ("subreddit", "id"), ("kafka_timestamp", "kafka_partition", "kafka_offset", "score"))
