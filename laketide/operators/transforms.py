"""Row-level transforms of decoded message streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from laketide.schemas import METADATA_COLUMNS


def flatten(df: DataFrame, payload: str = "payload", metadata: bool = True) -> DataFrame:
    """Message metadata (kafka_timestamp, kafka_partition, kafka_offset,
    kafka_key), then the decoded payload's fields; only the payload's fields
    with ``metadata=False``."""
    fields = [F.col(f"{payload}.{name}").alias(name) for name in df.schema[payload].dataType.fieldNames()]
    if not metadata:
        return df.select(*fields)
    return df.select(
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("kafka_key"),
        *fields,
    )


def drop_transport(df: DataFrame) -> DataFrame:
    """Drop partition, offset and key, keeping kafka_timestamp."""
    return df.drop("kafka_partition", "kafka_offset", "kafka_key")


def map_values(df: DataFrame, **exprs: Column) -> DataFrame:
    """Replace payload columns with expressions of them; the rest is unchanged."""
    return df.withColumns(exprs)


def rekey(df: DataFrame, column: str, key_column: str = "kafka_key") -> DataFrame:
    """Replace the message key with a payload column."""
    return df.withColumn(key_column, F.col(column))


def tap(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation | None]:
    """Observe rows passing this point without changing them.

    By default the metric is the row count. On a batch DataFrame the
    returned ``Observation`` holds the metrics once an action has run; on a
    stream they are reported per micro-batch in the query's progress, under
    ``observedMetrics[name]``, and the Observation is None.
    """
    exprs = list(metrics) or [F.count(F.lit(1)).alias("records")]
    if df.isStreaming:
        return df.observe(name, *exprs), None
    observation = Observation(name)
    return df.observe(observation, *exprs), observation


def parse_rows(df: DataFrame, types: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """(good, rejected): text columns cast to ``types`` with ``try_cast``.

    A row whose listed columns do not all parse is rejected whole, with the
    names of the failing columns in ``parse_errors``; other columns are kept
    as they are.
    """
    casts = {c: F.trim(F.col(c)).try_cast(t) for c, t in types.items()}
    bad = [F.when(casts[c].isNull(), F.lit(c)) for c in types]
    checked = df.withColumn("parse_errors", F.array_compact(F.array(*bad)))
    good = checked.filter(F.size("parse_errors") == 0).withColumns(casts).drop("parse_errors")
    rejected = checked.filter(F.size("parse_errors") > 0)
    return good, rejected


__all__ = ["flatten", "drop_transport", "map_values", "rekey", "tap", "parse_rows", "METADATA_COLUMNS"]
