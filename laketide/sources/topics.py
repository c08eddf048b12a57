"""Reading message topics, in batch or as a stream.

A topic arrives as rows of the envelope layout (key, value, topic, partition,
offset, timestamp). With a broker, ``read_topic_kafka`` subscribes to it; a
dump of a topic in that layout is read from Parquet with ``read_topic``, as a
batch or, with ``stream=True``, as a file stream that starts from the
earliest offset and picks up files as they land.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketide.schemas import ENVELOPE


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder, or over one Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        # A file stream watches a folder; narrow it to this one file.
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_topic(
    spark: SparkSession,
    path: str,
    topics: str | list[str] | None = None,
    stream: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages of a topic dump in the envelope layout.

    ``topics`` keeps the messages of the named topics; the filter reaches the
    Parquet scan in batch mode.
    """
    if stream:
        df = read_parquet_stream(spark, path, ENVELOPE, max_files_per_trigger)
    else:
        df = spark.read.schema(ENVELOPE).parquet(path)
    if topics is not None:
        names = [topics] if isinstance(topics, str) else list(topics)
        df = df.filter(F.col("topic").isin(names))
    return df.select(*ENVELOPE.names)  # without the partition columns of the folder


def read_topic_kafka(spark: SparkSession, bootstrap: str, topic: str, stream: bool = True) -> DataFrame:
    """Messages of a Kafka topic from the earliest offset (needs the Kafka connector)."""
    reader = spark.readStream if stream else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .select(*[f.name for f in ENVELOPE.fields])
    )


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a (possibly partitioned) Parquet folder."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current contents of a catalog table, by name."""
    return spark.table(name)
