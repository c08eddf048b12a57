"""The four ways of joining two keyed message streams.

* ``join_history``: each right row with every left row of its key at or
  before it in time, null-padded when there is none (a range join).
* ``join_table``: each row with its key's current row in a maintained
  table, with no time condition (a lookup join).
* ``join_full``: all pairs per key plus the unmatched rows of both sides.
* ``join_latest``: each row with the latest update of its key ordered before
  it (an as-of join).

All take and return DataFrames; the first three also run on streams, where
Spark keeps join state bounded by watermarks. ``join_latest`` is written as
a chunked prefix scan so that no key's whole history meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_history(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    ts: tuple[str, str],
    watermark: str | None = None,
    max_lookback: str | None = None,
) -> DataFrame:
    """Each ``right`` row with every ``left`` row of the same key whose ``ts``
    is at or before its own; a right row with none is kept once with null
    left columns.

    ``left`` and ``right`` carry distinct column names (prefix them first);
    ``on`` and ``ts`` name the key and time columns as ``(left_name,
    right_name)`` pairs. For streams, ``watermark``
    sets both inputs' watermark delay and ``max_lookback`` bounds how far
    back a left row may match, which lets Spark drop old left rows from
    state.
    """
    (lk, rk), (lt, rt) = on, ts
    if watermark:
        left = left.withWatermark(lt, watermark)
        right = right.withWatermark(rt, watermark)
    cond = (left[lk] == right[rk]) & (left[lt] <= right[rt])
    if max_lookback:
        cond = cond & (left[lt] >= right[rt] - F.expr(f"INTERVAL {max_lookback}"))
    return right.join(left, cond, "left_outer")


def join_table(stream: DataFrame, table: DataFrame, on: tuple[str, str]) -> DataFrame:
    """Each stream row with its key's row in a table (or nulls)."""
    sk, tk = on
    return stream.join(table, stream[sk] == table[tk], "left_outer")


def join_full(
    left: DataFrame,
    right: DataFrame,
    on: tuple[str, str],
    ts: tuple[str, str] | None = None,
    within: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """All pairs of equal keys, plus every unmatched row of either side.

    Unbounded in batch, where it runs as an inner join plus two anti joins
    so that adaptive execution can split a hot key. Streams need ``ts`` and
    ``within``: pairs are then
    limited to rows at most ``within`` apart, and with ``watermark`` set
    Spark evicts state and emits unmatched rows once they can no longer
    match.
    """
    lk, rk = on
    cond = left[lk] == right[rk]
    if not (left.isStreaming or right.isStreaming):
        return _full_by_parts(left, right, lk, rk)
    if ts is not None and within is not None:
        lt, rt = ts
        if watermark:
            left = left.withWatermark(lt, watermark)
            right = right.withWatermark(rt, watermark)
        interval = F.expr(f"INTERVAL {within}")
        cond = cond & (left[lt] >= right[rt] - interval) & (left[lt] <= right[rt] + interval)
    return left.join(right, cond, "full_outer")


def _full_by_parts(left: DataFrame, right: DataFrame, lk: str, rk: str) -> DataFrame:
    """A batch full outer join as pairs plus the unmatched rows of each side.

    Adaptive execution can split a skewed key of an inner or anti join but
    not of a full outer join, so a key holding a large share of both sides
    would otherwise meet in one task.
    """
    pairs = left.join(right, left[lk] == right[rk], "inner")
    only_left = left.join(right, left[lk] == right[rk], "left_anti")
    only_right = right.join(left, right[rk] == left[lk], "left_anti")
    return pairs.unionByName(only_left, allowMissingColumns=True).unionByName(only_right, allowMissingColumns=True)


def join_latest(
    stream: DataFrame,
    updates: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    time_column: str,
    chunk: str = "1 hour",
) -> DataFrame:
    """Each ``stream`` row with ``values`` of its key's latest update ordered
    strictly before it (nulls if none); updates emit nothing.

    Both inputs share the columns ``key`` and ``order`` (a list of ordering
    columns, ``time_column`` first); at equal times updates come before
    stream rows, then the other ordering columns decide. The result has the stream's columns plus
    ``values``.

    A per-key window over the whole history would send a hot key to one
    task. Instead the timeline is cut into ``chunk``-long pieces: a window
    within each (key, chunk) finds updates earlier in the same chunk, and a
    window over one summary row per (key, chunk) carries the latest update of
    earlier chunks forward. Both windows are bounded by the chunk length.
    """
    chunk_micros = _interval_micros(chunk)
    piece = F.floor(F.unix_micros(F.col(time_column)) / F.lit(chunk_micros)).cast("long")
    upd = updates.select(
        F.col(key).alias("_k"),
        piece.alias("_c"),
        _order_struct(order, 0),
        F.struct(*[F.col(v) for v in values]).alias("_u"),
    )
    probe_cols = stream.columns
    probes = stream.select(
        F.col(key).alias("_k"),
        piece.alias("_c"),
        _order_struct(order, 1),
        F.lit(None).cast(upd.schema["_u"].dataType).alias("_u"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_row"),
    )
    both = upd.withColumn("_row", F.lit(None).cast(probes.schema["_row"].dataType)).unionByName(probes)

    # Latest update earlier in the same chunk.
    w_chunk = Window.partitionBy("_k", "_c").orderBy("_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_chunk = both.withColumn("_near", F.last("_u", ignorenulls=True).over(w_chunk)).filter(F.col("_row").isNotNull())

    # Latest update of earlier chunks: one summary row per (key, chunk).
    summary = upd.groupBy("_k", "_c").agg(F.max_by("_u", "_o").alias("_last"))
    marks = in_chunk.select("_k", "_c").distinct().withColumn("_last", F.lit(None).cast(summary.schema["_last"].dataType))
    timeline = summary.withColumn("_m", F.lit(1)).unionByName(marks.withColumn("_m", F.lit(0)))
    w_carry = (
        Window.partitionBy("_k").orderBy("_c", "_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carry = (
        timeline.withColumn("_far", F.last("_last", ignorenulls=True).over(w_carry))
        .filter(F.col("_m") == 0)
        .select("_k", "_c", "_far")
    )
    joined = in_chunk.join(carry, ["_k", "_c"], "left")
    chosen = F.coalesce(F.col("_near"), F.col("_far"))
    return joined.select(
        *[F.col(f"_row.{c}").alias(c) for c in probe_cols],
        *[chosen.getField(v).alias(v) for v in values],
    )


def _order_struct(order: list[str], side: int) -> Column:
    """(time, side, then the other ordering columns): at equal times an
    update (side 0) sorts before a stream row (side 1)."""
    first, *rest = order
    return F.struct(F.col(first), F.lit(side).alias("_side"), *[F.col(c) for c in rest]).alias("_o")


def _interval_micros(text: str) -> int:
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    return int(float(amount) * factor * 1_000_000)

