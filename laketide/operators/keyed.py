"""Keyed tables: row identity, precombine and the write operations.

A keyed table is described by a ``TableSpec``: its record key columns, the
ordering ("precombine") columns that decide which of two versions of a row
is newer, and zero or more partition columns. A row's identity is
(partition values, key values), compared null-safely, so a null partition
value is a partition of its own.

Each write operation is a pure function ``(current, incoming, spec) ->
DataFrame`` giving the table's new contents. ``laketide.sinks.tables``
applies them to stored tables, rewriting only the partitions they touch.
All of them are joins, unions and per-key reductions that Spark plans as
shuffles on the identity; none gathers rows on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPERATIONS = ("upsert", "insert", "bulk_insert", "insert_overwrite", "delete", "delete_partition", "refresh")


@dataclass(frozen=True)
class TableSpec:
    """Name, record key, ordering and partition columns of a keyed table."""

    name: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    # Hash buckets of the keys inside each partition (or of the whole table
    # when it has no partition columns): a write rewrites only the buckets
    # it touches, so a hot partition is not rewritten whole. None: 1 for
    # partitioned tables, 16 for unpartitioned ones.
    buckets: int | None = None
    options: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        if not self.keys:
            raise ValueError("a keyed table needs at least one record key column")

    @property
    def identity(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys([*self.partition_by, *self.keys]))

    @property
    def bucket_count(self) -> int:
        if self.buckets is not None:
            return self.buckets
        return 1 if self.partition_by else 16


def _null_safe_on(left: DataFrame, right: DataFrame, columns) -> Column:
    conds = [left[c].eqNullSafe(right[c]) for c in columns]
    return reduce(lambda a, b: a & b, conds)


def _order_desc(order_by) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order_by]


def latest_by_key(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (nulls lowest).

    Spark plans ``row_number() == 1`` as a window group limit on both sides of
    the shuffle, so each task keeps only its best row per key before rows
    are exchanged. Ties beyond ``order_by`` keep any one row.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*_order_desc(order_by))
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def precombine(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Within one batch, one row per identity: the greatest ordering value."""
    if not spec.order_by:
        raise ValueError(f"table {spec.name} has no ordering columns to precombine on")
    return latest_by_key(df, spec.identity, spec.order_by)


def valid_rows(df: DataFrame, spec: TableSpec) -> Column:
    """True for rows a keyed table can store: some key value and an ordering
    value present (further ordering columns only break ties and may be null)."""
    has_key = reduce(lambda a, b: a | b, [F.col(k).isNotNull() for k in spec.keys])
    ordered = F.col(spec.order_by[0]).isNotNull() if spec.order_by else F.lit(True)
    return has_key & ordered


def split_valid(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(rows to store, rejected rows) by ``valid_rows``."""
    ok = valid_rows(df, spec)
    return df.filter(ok), df.filter(~ok | ok.isNull())


def with_identity(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Fail the query on a row with no key value or a null ordering value."""
    failure = F.raise_error(F.lit(f"row without key or ordering for table {spec.name}")).cast("boolean")
    return df.filter(F.when(valid_rows(df, spec), F.lit(True)).otherwise(failure))


def upsert(
    current: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    keep: str = "incoming",
    newer_by: tuple[str, ...] | None = None,
    spread_by: tuple[str, ...] = (),
) -> DataFrame:
    """Incoming rows, precombined, replace stored rows of the same identity.

    With ``keep="incoming"`` they replace them even when the stored row is
    newer; with ``keep="newest"`` a stored row whose ordering value is
    greater than the incoming row's stays; on a tie the incoming row wins.
    ``newer_by`` names the columns compared, by default the first ordering
    column. Identities not stored are added.

    Stored and incoming rows meet in one shuffle. ``spread_by`` names the columns
    it goes by, which must be the same for all rows of an identity; so the
    result can be laid out for the write that follows.
    """
    if not spec.order_by:
        raise ValueError(f"table {spec.name} has no ordering columns to precombine on")
    if keep not in ("incoming", "newest"):
        raise ValueError("keep must be 'incoming' or 'newest'")
    both = current.withColumn("_new", F.lit(False)).unionByName(incoming.select(*current.columns).withColumn("_new", F.lit(True)))
    if spread_by:
        both = both.repartition(*spread_by)
    same = Window.partitionBy(*dict.fromkeys([*spread_by, *spec.identity]))
    best_first = same.orderBy(F.col("_new").desc(), *_order_desc(spec.order_by))
    both = both.withColumn("_rank", F.row_number().over(best_first))
    if keep == "incoming":
        replaced = F.max("_new").over(same)
    else:
        compared = F.struct(*(newer_by or spec.order_by[:1]))
        best = F.max(F.when(F.col("_new") & (F.col("_rank") == 1), compared)).over(same)
        newest_stored = F.max(F.when(~F.col("_new"), compared)).over(same)
        replaced = best.isNotNull() & (newest_stored.isNull() | (newest_stored <= best))
    both = both.withColumn("_replaced", replaced)
    kept = F.when(F.col("_new"), F.col("_replaced") & (F.col("_rank") == 1)).otherwise(~F.col("_replaced"))
    return both.where(kept).select(*current.columns)


def insert(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Every stored and every incoming row, without a key lookup."""
    return current.unionByName(incoming.select(*current.columns))


def bulk_insert(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``insert``; writers lay the new rows out clustered by
    identity (see ``cluster_for_load``)."""
    return insert(current, incoming, spec)


def cluster_for_load(df: DataFrame, spec: TableSpec, partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows by identity for a large initial load.

    Range partitioning splits a hot partition value over several tasks by
    key, so no task receives a whole oversized partition.
    """
    cols = [F.col(c) for c in spec.identity]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    return ranged.sortWithinPartitions(*cols)


def insert_overwrite(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Partitions present in the input are replaced by exactly its rows."""
    if not spec.partition_by:
        return incoming.select(*current.columns)
    touched = incoming.select(*spec.partition_by).distinct()
    kept = current.join(touched, _null_safe_on(current, touched, spec.partition_by), "left_anti")
    return kept.unionByName(incoming.select(*current.columns))


def delete(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Stored rows whose identity is in the input are removed."""
    doomed = incoming.select(*spec.identity)
    return current.join(doomed, _null_safe_on(current, doomed, spec.identity), "left_anti")


def delete_partition(current: DataFrame, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Whole partitions named in the input are removed."""
    if not spec.partition_by:
        return current.limit(0)
    doomed = incoming.select(*spec.partition_by).distinct()
    return current.join(doomed, _null_safe_on(current, doomed, spec.partition_by), "left_anti")


def refresh(
    current: DataFrame, incoming: DataFrame, spec: TableSpec, removed: DataFrame, removed_partitions: DataFrame, **kwargs
) -> DataFrame:
    """An upsert, less the rows and partitions that must not be in the table, stored or incoming.

    ``removed`` names them by identity, ``removed_partitions`` by partition.
    """
    allowed = delete_partition(delete(incoming, removed, spec), removed_partitions, spec)
    kept = delete_partition(delete(current, removed, spec), removed_partitions, spec)
    return upsert(kept, precombine(allowed, spec), spec, **kwargs)


def row_digest(schema: T.StructType) -> Column:
    """A SHA-256 digest of a row of ``schema``: equal for rows that are equal in every column, nulls equalling nulls."""
    exact = {
        T.TimestampType: lambda c: F.unix_micros(c),  # their text has no microseconds
        T.FloatType: lambda c: c + F.lit(0.0).cast("float"),  # -0.0 equals 0.0
        T.DoubleType: lambda c: c + F.lit(0.0),
    }
    columns = [exact.get(type(f.dataType), lambda c: c)(F.col(f.name)).alias(f.name) for f in schema]
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def compare_tables(left: DataFrame, right: DataFrame, identity: tuple[str, ...], show: tuple[str, ...] = ()) -> DataFrame:
    """For each identity in either table, whether both hold exactly one such row, equal in every column.

    Returns the identity columns, the columns ``show`` of a row of the left table
    (null if it has none), and ``same``. Nulls equal nulls. Rows are
    compared by their digests, so that only these are shuffled, not whole rows.
    """
    digest = row_digest(left.schema)
    side = lambda df, name: df.select(*identity, F.lit(name).alias("_side"), F.struct(F.lit(name), *show).alias("_shown"), digest.alias("_digest"))
    on_left = F.col("_side") == "left"
    both = side(left, "left").unionByName(side(right, "right")).groupBy(*identity).agg(
        F.any_value(F.when(on_left, F.col("_shown")), True).alias("left"),
        ((F.count_if(on_left) == 1) & (F.count_if(~on_left) == 1) & (F.min("_digest") == F.max("_digest"))).alias("same"),
    )
    return both.select(*identity, *(f"left.{c}" for c in show), "same")


def apply_operation(current: DataFrame, incoming: DataFrame, spec: TableSpec, operation: str, **kwargs) -> DataFrame:
    """The table's new contents after one write operation, chosen by name."""
    functions = {
        "upsert": upsert,
        "insert": insert,
        "bulk_insert": bulk_insert,
        "insert_overwrite": insert_overwrite,
        "delete": delete,
        "delete_partition": delete_partition,
        "refresh": refresh,
    }
    if operation not in functions:
        raise ValueError(f"unknown write operation {operation!r}; expected one of {OPERATIONS}")
    return functions[operation](current, incoming, spec, **kwargs)
