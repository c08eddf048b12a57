"""Streaming sinks: console, Parquet files, topics and keyed tables.

Triggers are given as text: a processing-time interval such as
``"10 seconds"``, ``"once"``, or ``"available_now"`` (process what is there
and stop). Every sink that must resume takes a checkpoint folder.

A query stopped between writing a micro-batch and recording it as done writes
that batch again when it is restarted. Upserted tables, file sinks, topic
folders and quarantine folders are the same afterwards. Rows inserted into a
keyed table, and messages sent to a broker, repeat.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketide.operators.keyed import TableSpec, split_valid
from laketide.sinks.tables import computed_once, write_keyed


def trigger_args(trigger: str) -> dict:
    """``DataStreamWriter.trigger`` arguments for a trigger text."""
    if trigger == "available_now":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def to_console(df: DataFrame, trigger: str = "10 seconds", checkpoint: str | None = None) -> StreamingQuery:
    """Print each micro-batch."""
    w = df.writeStream.format("console").option("truncate", "false").trigger(**trigger_args(trigger))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()


def packed_lines(rows: DataFrame, lines: int = 10_000) -> RDD:
    """The rows as text, as ``print`` shows them, in compressed chunks of many lines.

    Rows that are printed all go to one console; their repetitive text takes a fraction of their size.
    """

    def pack(part):
        import zlib
        from itertools import islice

        while chunk := list(islice(part, lines)):
            yield zlib.compress("\n".join(map(str, chunk)).encode())

    return rows.rdd.mapPartitions(pack)


def to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: tuple[str, ...] = (),
    trigger: str = "10 seconds",
    output_mode: str = "append",
) -> StreamingQuery:
    """Append each micro-batch to Parquet files, optionally partitioned.

    The file sink's own log under ``path`` makes the output exactly once:
    a replayed batch replaces, rather than repeats, its files.
    """
    w = (
        df.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(trigger))
    )
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def append_once(rows: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch's rows to the Parquet folder ``path``, unless they are there.

    Each batch of a query gets a folder of its own, ``_batch=...``, which
    appears whole, by renaming. So that folder is also the record that the batch
    was written, and a restarted query finds it. Outside of a streaming query,
    every call appends.
    """
    spark = rows.sparkSession
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")  # stays the same when a query resumes
    name = f"{query}-{batch_id}" if query else uuid.uuid4().hex
    new_folder = spark._jvm.org.apache.hadoop.fs.Path
    target, staged = new_folder(f"{path}/_batch={name}"), new_folder(f"{path}/.{uuid.uuid4().hex}")
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        rows.write.option("compression", "zstd").parquet(staged.toString())
        if not files.rename(staged, target):
            raise OSError(f"cannot rename {staged} to {target}")


def topic_rows(batch: DataFrame, topic: str, batch_id: int) -> DataFrame:
    """Rows in the envelope layout for messages (key, value, timestamp).

    Offline stand-in for a broker: the partition is the writing task and the
    offset rises within it (batch id in the high bits).
    """
    ts = F.col("timestamp") if "timestamp" in batch.columns else F.current_timestamp()
    return batch.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(batch_id).cast("long") * F.lit(1 << 40) + F.monotonically_increasing_id()).alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
    )


def write_topic(batch: DataFrame, topic: str, target: str, batch_id: int = 0) -> None:
    """Publish messages to a topic: a broker address ("kafka://host:port")
    uses the Kafka sink; a folder gets envelope Parquet that ``read_topic``
    reads back."""
    if target.startswith("kafka://"):
        batch.select("key", "value").write.format("kafka").option(
            "kafka.bootstrap.servers", target[len("kafka://") :]
        ).option("topic", topic).save()
        return
    append_once(topic_rows(batch, topic, batch_id), target, batch_id)


def to_topic(df: DataFrame, topic: str, target: str, checkpoint: str, trigger: str = "10 seconds") -> StreamingQuery:
    """Publish each micro-batch's messages (key, value[, timestamp])."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_topic(batch, topic, target, batch_id)

    return (
        df.writeStream.foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(trigger))
        .start()
    )


def to_table(
    df: DataFrame,
    spec: TableSpec,
    checkpoint: str,
    trigger: str = "120 seconds",
    operation: str = "upsert",
    quarantine: str | None = None,
    lock: threading.Lock | None = None,
    output_mode: str = "append",
    after_write: Callable[[int], None] | None = None,
    **kwargs,
) -> StreamingQuery:
    """Apply a write operation to a keyed table with each micro-batch.

    Rows the table cannot store (no key, or no ordering value) go to the
    ``quarantine`` folder when one is given. ``lock`` serializes the writes
    of queries that share a table. ``after_write`` is called with the number of
    each batch once it is stored; if it fails, the query stops, and writes the
    batch again when it is restarted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as rows:
            good, bad = split_valid(rows, spec) if operation not in ("delete", "delete_partition") else (rows, None)
            if quarantine is not None and bad is not None and not bad.isEmpty():
                append_once(bad, quarantine, batch_id)
            if lock is None:
                write_keyed(rows.sparkSession, spec, good, operation, **kwargs)
            else:
                with lock:
                    write_keyed(rows.sparkSession, spec, good, operation, **kwargs)
        if after_write is not None:
            after_write(batch_id)

    return (
        df.writeStream.foreachBatch(write)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_args(trigger))
        .start()
    )


def for_each_batch(
    df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str | None, trigger: str = "10 seconds"
) -> StreamingQuery:
    """Run ``fn`` on every micro-batch; without a checkpoint folder the query starts anew each time."""
    writer = df.writeStream.foreachBatch(fn).trigger(**trigger_args(trigger))
    return (writer.option("checkpointLocation", checkpoint) if checkpoint else writer).start()


def await_any(spark: SparkSession, timeout: float | None = None) -> None:
    """Block until any active query of the session ends (or fails)."""
    if timeout is None:
        spark.streams.awaitAnyTermination()
    else:
        spark.streams.awaitAnyTermination(timeout)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``available_now`` or ``once`` trigger."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
