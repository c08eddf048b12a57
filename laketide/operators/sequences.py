"""Scans along an ordered sequence within groups, without one task per group.

A window over a whole group (say, every message of one topic partition)
sends that group to a single task. These helpers cut each group into chunks
of the ordering column: a window inside each chunk handles neighbours in
the same chunk, and a window over one summary row per chunk carries values
across chunk borders. Both windows are bounded by the chunk size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1_000_000


def _chunk(order_col: str, chunk: int):
    return F.floor(F.col(order_col) / F.lit(chunk)).cast("long")


def previous_value(df: DataFrame, groups: list[str], order_col: str, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``out``: the greatest ``order_col`` below each row's within its group."""
    d = df.withColumn("_chunk", _chunk(order_col, chunk))
    w = Window.partitionBy(*groups, "_chunk").orderBy(order_col)
    d = d.withColumn("_lag", F.lag(order_col).over(w))
    last = d.groupBy(*groups, "_chunk").agg(F.max(order_col).alias("_chunk_max"))
    wc = Window.partitionBy(*groups).orderBy("_chunk")
    carry = last.withColumn("_carry", F.lag("_chunk_max").over(wc)).select(*groups, "_chunk", "_carry")
    return (
        d.join(carry, [*groups, "_chunk"], "left")
        .withColumn(out, F.coalesce(F.col("_lag"), F.col("_carry")))
        .drop("_chunk", "_lag", "_carry")
    )


def previous_row(df: DataFrame, groups: list[str], order_col: str, columns: list[str], out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Adds ``out``: a struct of ``columns`` of the row before, by ``order_col`` within its group; null for the first.

    Null group values are values of their own.
    """
    d = df.withColumns({"_group": F.struct(*groups), "_chunk": _chunk(order_col, chunk), "_now": F.struct(*columns)})
    d = d.withColumn("_near", F.lag("_now").over(Window.partitionBy("_group", "_chunk").orderBy(order_col)))
    last = d.groupBy("_group", "_chunk").agg(F.max_by("_now", order_col).alias("_last"))
    carry = last.select("_group", "_chunk", F.lag("_last").over(Window.partitionBy("_group").orderBy("_chunk")).alias("_far"))
    return d.join(carry, ["_group", "_chunk"]).withColumn(out, F.coalesce("_near", "_far")).drop("_group", "_chunk", "_now", "_near", "_far")


def running_max_before(
    df: DataFrame, groups: list[str], order_col: str, value_col: str, out: str, chunk: int = DEFAULT_CHUNK
) -> DataFrame:
    """Adds ``out``: the greatest ``value_col`` among rows earlier by ``order_col``."""
    d = df.withColumn("_chunk", _chunk(order_col, chunk))
    w = Window.partitionBy(*groups, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_near", F.max(value_col).over(w))
    summary = d.groupBy(*groups, "_chunk").agg(F.max(value_col).alias("_chunk_max"))
    wc = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry", F.max("_chunk_max").over(wc)).select(*groups, "_chunk", "_carry")
    return (
        d.join(carry, [*groups, "_chunk"], "left")
        .withColumn(out, F.greatest(F.col("_near"), F.col("_carry")))
        .drop("_chunk", "_near", "_carry")
    )
