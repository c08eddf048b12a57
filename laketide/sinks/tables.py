"""Keyed catalog tables stored as partitioned Parquet.

``create_keyed_table`` creates the table, ``write_keyed`` applies one of the
write operations of ``laketide.operators.keyed`` to it:

* Only the partitions the input touches are read and rewritten, with
  dynamic partition overwrite; the others are not opened.
* The new contents of those partitions are complete in the shared folder before
  they replace any file, so an executor lost mid-write costs a retry, not
  data. Upserts leave this to Spark's dynamic overwrite, which moves files into
  place once all are written; operations that can empty partitions read
  the new contents a second time and keep them in a folder of their own.
* Partitions that a write leaves empty are dropped from the table and the
  catalog (dynamic overwrite alone would leave them untouched).
* Rows are also spread over ``spec.bucket_count`` hash buckets of their
  keys, a hidden ``_bucket`` partition level: a write rewrites only the
  (partition, bucket) pairs it touches, so a hot partition is not
  rewritten whole, and a table without partition columns is never
  overwritten from a read of itself. Such a table's files belong to a table
  of a second database, named ``..._files``, and its own name is a view
  without the column, so SQL users see the declared columns only.
  Operations on whole partitions (insert_overwrite, delete_partition)
  cover every bucket of the partitions they name.

Overwrites are not atomic across partitions, so one writer per table is
assumed. Replaying an upsert, overwrite or delete leaves the same table;
replaying an insert appends its rows again.
"""

from __future__ import annotations

from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laketide.catalog import create_database, quote, sql_string
from laketide.operators import keyed
from laketide.operators.keyed import TableSpec
from laketide.session import new_path, written_once

BUCKET = "_bucket"
WHOLE_PARTITION_OPERATIONS = ("insert_overwrite", "delete_partition")
#: Rows of a partition that an upsert sorts in one task and writes to one file; larger partitions are split by key.
ROWS_PER_FILE = 250_000
#: Rows of one identity in a batch, above which these are reduced before rows are shuffled.
MANY_VERSIONS = 1000


@contextmanager
def computed_once(df: DataFrame):
    """A DataFrame that several actions read, computed only once.

    Each action would otherwise rerun its plan (for a micro-batch, joins and
    state reads included). Persisted blocks lost with an executor are
    recomputed from the plan.
    """
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str):
    """Overwrite in ``mode``: "dynamic" replaces only the partitions present
    in the written rows, "static" the whole table."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def storage_partitions(spec: TableSpec) -> tuple[str, ...]:
    """The table's partition columns as stored, the hidden bucket included."""
    if spec.partition_by and spec.bucket_count <= 1:
        return tuple(spec.partition_by)
    return tuple(spec.partition_by) + (BUCKET,)


def files_table(spec: TableSpec) -> str:
    """The catalog table that holds the files: the table itself, unless it has hidden buckets."""
    if BUCKET not in storage_partitions(spec):
        return spec.name
    database, _, table = spec.name.rpartition(".")
    return f"{database or 'default'}_files.{table}"


def _with_bucket(df: DataFrame, spec: TableSpec) -> DataFrame:
    if BUCKET not in storage_partitions(spec) or not all(k in df.columns for k in spec.keys):
        return df
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(*spec.keys), F.lit(spec.bucket_count)).cast("int"))


def create_keyed_table(
    spark: SparkSession,
    spec: TableSpec,
    schema_of: DataFrame,
    location: str | None = None,
) -> str:
    """Create the table ``spec.name`` (``db.table``) empty, if it does not exist.

    ``schema_of`` gives the columns. Files are zstd-compressed Parquet at
    ``location`` (a fresh folder under the shared folder by default).
    """
    files = files_table(spec)
    for name in {spec.name, files}:
        if "." in name:
            create_database(spark, name.split(".")[0])
    if spark.catalog.tableExists(spec.name):
        return spec.name
    location = location or new_path(spark, "table-" + spec.name.replace(".", "-"))
    # Built from the schema alone, so a streaming frame can describe the table.
    empty = _with_bucket(spark.createDataFrame([], schema_of.schema), spec)
    (
        empty.write.format("parquet")
        .option("compression", "zstd")
        .option("path", location)
        .partitionBy(*storage_partitions(spec))
        .saveAsTable(files)
    )
    if files != spec.name:
        columns = ", ".join(map(quote, schema_of.columns))
        spark.sql(f"CREATE VIEW {quote(spec.name)} AS SELECT {columns} FROM {quote(files)}")
    return spec.name


def forget_table(spark: SparkSession, spec: TableSpec) -> None:
    """Remove the table from the catalog, if it is there; its files stay."""
    files = files_table(spec)
    if spark.catalog.tableExists(spec.name):
        spark.sql(f"DROP {'TABLE' if files == spec.name else 'VIEW'} {quote(spec.name)}")
    if files != spec.name and spark.catalog.tableExists(files):
        spark.sql(f"DROP TABLE {quote(files)}")


def read_keyed(spark: SparkSession, spec: TableSpec, keys: DataFrame | None = None) -> DataFrame:
    """The current contents of a keyed table, without storage-only columns.

    With ``keys`` (rows of the key columns), only the buckets in which these
    keys are stored are read; they hold other keys too.
    """
    files = files_table(spec)
    spark.catalog.refreshTable(files)
    df = spark.table(files)
    if BUCKET not in df.columns:
        return df
    if keys is not None:
        typed = keys.select(*(F.col(k).cast(df.schema[k].dataType).alias(k) for k in spec.keys))
        wanted = [r[0] for r in _with_bucket(typed, spec).select(BUCKET).distinct().collect()]  # as many as there are buckets
        df = df.where(F.col(BUCKET).isin(wanted))
    return df.drop(BUCKET)


def _partition_literal(value) -> str:
    return "NULL" if value is None else sql_string(str(value))


def _drop_partitions(spark: SparkSession, spec: TableSpec, values: list[tuple]) -> None:
    """Empty the partitions, then drop them: dropping alone leaves an external table's files."""
    cols = storage_partitions(spec)
    nothing = spark.createDataFrame([], spark.table(files_table(spec)).drop(*cols).schema)
    for row in values:
        spec_text = ", ".join(f"{quote(c)} = {_partition_literal(v)}" for c, v in zip(cols, row))
        with _overwrite_mode(spark, "static"):
            spark.sql(
                f"INSERT OVERWRITE TABLE {quote(files_table(spec))} PARTITION ({spec_text}) SELECT * FROM {{nothing}}",
                nothing=nothing,
            )
        spark.sql(f"ALTER TABLE {quote(files_table(spec))} DROP IF EXISTS PARTITION ({spec_text})")


def _stored_partitions(stored: DataFrame, named: DataFrame, columns: tuple[str, ...], parts: tuple[str, ...]) -> DataFrame:
    """The stored partitions that ``named`` rows name by ``columns``."""
    named = named.select(*columns).distinct()
    on = reduce(lambda a, b: a & b, [stored[c].eqNullSafe(named[c]) for c in columns])
    return stored.join(named, on, "left_semi").select(*parts)


def _touched(stored: DataFrame, incoming: DataFrame, spec: TableSpec, operation: str, removed=None, removed_partitions=None) -> DataFrame:
    """The partitions (bucket level included) that a write rewrites."""
    parts = storage_partitions(spec)
    if operation == "refresh":
        touched = incoming.select(*parts)
        touched = touched.unionByName(_touched(stored, removed, spec, "delete"))
        return touched.unionByName(_touched(stored, removed_partitions, spec, "delete_partition")).distinct()
    if operation == "delete":
        return _stored_partitions(stored, incoming, parts, parts).distinct()
    if operation not in WHOLE_PARTITION_OPERATIONS:
        return incoming.select(*parts).distinct()
    if not spec.partition_by:
        # The whole (unpartitioned) table is one partition.
        existing = stored.select(*parts)
    else:
        existing = _stored_partitions(stored, incoming, spec.partition_by, parts)
    return (existing if operation == "delete_partition" else existing.unionByName(incoming.select(*parts))).distinct()


def write_keyed(
    spark: SparkSession,
    spec: TableSpec,
    incoming: DataFrame,
    operation: str = "upsert",
    **kwargs,
) -> None:
    """Apply one write operation of the incoming rows to the stored table.

    A row to be stored without a key or ordering value fails the write.
    """
    if operation not in keyed.OPERATIONS:
        raise ValueError(f"unknown write operation {operation!r}; expected one of {keyed.OPERATIONS}")
    files = files_table(spec)
    columns = spark.table(files).columns
    parts = storage_partitions(spec)
    if "removed" in kwargs:
        kwargs["removed"] = _with_bucket(kwargs["removed"], spec)
    if operation not in ("delete", "delete_partition"):
        incoming = keyed.with_identity(incoming, spec)
    incoming = _with_bucket(incoming, spec)
    writer_options = {"compression": "zstd"}

    if operation in ("insert", "bulk_insert"):
        rows = incoming.select(*columns)
        if operation == "bulk_insert":
            rows = keyed.cluster_for_load(rows, spec)
        rows.write.options(**writer_options).insertInto(files)
        spark.catalog.refreshTable(files)
        return

    with computed_once(incoming):
        if operation == "upsert":
            _upsert_touched(spark, spec, incoming, columns, parts, writer_options, **kwargs)
        else:
            _rewrite_touched(spark, spec, incoming, operation, columns, parts, writer_options, **kwargs)
    spark.catalog.refreshTable(files)


def _same_partition(left: DataFrame, right: DataFrame, parts: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in parts])


def _upsert_touched(
    spark: SparkSession, spec: TableSpec, incoming: DataFrame, columns: list[str], parts: tuple[str, ...], writer_options: dict, **kwargs
) -> None:
    """Upsert into the touched partitions, shuffling and writing each row once.

    Rows go to the task that writes their partition, or a piece of it if it is
    large, and are upserted there.
    """
    files = files_table(spec)
    spark.catalog.refreshTable(files)
    stored = spark.table(files)
    versions = incoming.groupBy(*dict.fromkeys([*parts, *spec.keys])).agg(F.count(F.lit(1)).alias("n"))
    batch = versions.groupBy(*parts).agg(F.sum("n").alias("_rows"), F.count(F.lit(1)).alias("_identities"), F.max("n").alias("_most"))
    sizes = stored.groupBy(*parts).agg(F.count(F.lit(1)).alias("_stored"))
    rows = F.col("_rows") + F.coalesce("_stored", F.lit(0))
    touched = batch.join(sizes, _same_partition(batch, sizes, parts), "left").select(
        *(batch[c] for c in parts), "_rows", "_identities", "_most", F.ceil(rows / ROWS_PER_FILE).alias("_pieces")
    )
    with written_once(touched, "touched") as touched:
        total = touched.agg(F.sum("_rows"), F.sum("_identities"), F.max("_most")).first()
        if total[0] is None:
            return
        if total[0] > 2 * total[1] or total[2] > MANY_VERSIONS:
            incoming = keyed.precombine(incoming, spec)
        piece = F.pmod(F.xxhash64(*spec.keys), F.col("_pieces")).alias("_piece")
        # A row for each partition, so few enough to be sent to every task.
        in_pieces = lambda df: df.join(F.broadcast(touched), _same_partition(df, touched, parts)).select(*(df[c] for c in columns), piece)
        result = keyed.upsert(in_pieces(stored), in_pieces(incoming), spec, spread_by=(*parts, "_piece"), **kwargs)
        with _overwrite_mode(spark, "dynamic"):
            result.select(*columns).write.options(**writer_options).insertInto(files, overwrite=True)


def _rewrite_touched(
    spark: SparkSession,
    spec: TableSpec,
    incoming: DataFrame,
    operation: str,
    columns: list[str],
    parts: tuple[str, ...],
    writer_options: dict,
    **kwargs,
) -> None:
    """Read the touched partitions, apply the operation, overwrite them."""
    files = files_table(spec)
    spark.catalog.refreshTable(files)
    stored = spark.table(files)
    removals = {k: kwargs[k] for k in ("removed", "removed_partitions") if k in kwargs}
    with written_once(_touched(stored, incoming, spec, operation, **removals), "touched") as touched:
        on = reduce(lambda a, b: a & b, [stored[c].eqNullSafe(touched[c]) for c in parts])
        current = stored.join(touched, on, "left_semi")  # only stored rows of touched partitions are read
        # Deletes need only the identity (or partition) columns of their input.
        batch = incoming if operation in ("delete", "delete_partition") else incoming.select(*columns)
        result = keyed.apply_operation(current, batch, spec, operation, **kwargs)
        with written_once(result.select(*columns), "rewritten") as rows:
            with _overwrite_mode(spark, "dynamic"):
                # Grouped by partition, so that each gets few files; large ones are split.
                rows.hint("rebalance", *parts).write.options(**writer_options).insertInto(files, overwrite=True)
            if operation in ("delete", "delete_partition", "insert_overwrite", "refresh"):
                # Only these can leave a touched partition (or bucket) empty.
                remaining = rows.select(*parts).distinct()
                same = reduce(lambda a, b: a & b, [touched[c].eqNullSafe(remaining[c]) for c in parts])
                # Partition values are catalog metadata, bounded by the number of partitions.
                emptied = touched.join(remaining, same, "left_anti").collect()
                _drop_partitions(spark, spec, [tuple(r) for r in emptied])


def replace_keyed(spark: SparkSession, spec: TableSpec, rows: DataFrame) -> None:
    """Replace the whole table with ``rows`` (every old partition goes)."""
    files = files_table(spec)
    columns = spark.table(files).columns
    data = _with_bucket(rows, spec).select(*columns)
    with _overwrite_mode(spark, "static"):
        data.write.option("compression", "zstd").insertInto(files, overwrite=True)
    spark.catalog.refreshTable(files)
