"""Catalog namespaces and publishing written tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laketide.session import shared_dir


def quote(name: str) -> str:
    """A catalog identifier, back-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a database if it does not exist (idempotent).

    Its default location is under the shared folder, so managed tables in it
    land where every executor can reach them.
    """
    if spark.catalog.databaseExists(name):
        return
    location = location or f"{shared_dir(spark)}/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {sql_string(location)}")


def list_databases(spark: SparkSession) -> DataFrame:
    return spark.sql("SHOW DATABASES")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of a database: namespace, tableName, isTemporary."""
    return spark.sql(f"SHOW TABLES IN {quote(database)}").filter("NOT isTemporary")


def publish_table(
    spark: SparkSession,
    name: str,
    path: str,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Make a Parquet folder and its partitions queryable as ``db.table``.

    Creates the database if needed; partitions already in the folder are
    registered, and later runs refresh the cached file listing.
    """
    if "." in name:
        create_database(spark, name.split(".")[0])
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source="parquet")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
