from pathlib import Path

import pytest
from pyspark.sql import functions as F

from laketide.operators import keyed
from laketide.operators.keyed import TableSpec
from laketide.session import shared_dir
from laketide.sinks import tables
from laketide.sinks.tables import create_keyed_table, files_table, read_keyed, write_keyed
from laketide.sources.topics import read_table

SPEC = TableSpec(name="t", keys=("key",), order_by=("ordering",), partition_by=("part",))
SCHEMA = "key int, ordering int, value string, part string"
STORED = [(1, 5, "old", "a"), (2, 5, "keep", "a"), (3, 5, "other", "b")]
INCOMING = [(1, 3, "x", "a"), (1, 4, "y", "a"), (3, 1, "moved", "a")]


def _values(df):
    return sorted(r["value"] for r in df.collect())


@pytest.mark.parametrize(
    "operation,expected",
    [
        ("upsert", ["keep", "moved", "other", "y"]),
        ("insert", ["keep", "moved", "old", "other", "x", "y"]),
        ("bulk_insert", ["keep", "moved", "old", "other", "x", "y"]),
        ("insert_overwrite", ["moved", "other", "x", "y"]),
        ("delete", ["keep", "other"]),
        ("delete_partition", ["other"]),
    ],
)
def test_operations(spark, operation, expected):
    current = spark.createDataFrame(STORED, SCHEMA)
    incoming = spark.createDataFrame(INCOMING, SCHEMA)
    assert _values(keyed.apply_operation(current, incoming, SPEC, operation)) == expected


def test_keep_newest(spark):
    current = spark.createDataFrame(STORED, SCHEMA)
    incoming = spark.createDataFrame(INCOMING + [(2, 9, "newer", "a")], SCHEMA)
    # Stored key 1 (ordering 5) beats incoming y (4); key 2 is replaced.
    assert _values(keyed.upsert(current, incoming, SPEC, keep="newest")) == ["moved", "newer", "old", "other"]


def test_unknown_operation(spark):
    df = spark.createDataFrame(STORED, SCHEMA)
    with pytest.raises(ValueError):
        keyed.apply_operation(df, df, SPEC, "merge")


def _table(spark, name):
    spec = TableSpec(name=f"lakehouse.{name}", keys=("key",), order_by=("ordering",), partition_by=("part",))
    stored = spark.createDataFrame(STORED, SCHEMA)
    create_keyed_table(spark, spec, stored)
    write_keyed(spark, spec, stored, "insert")
    return spec


def test_table_upsert_and_replay(spark):
    spec = _table(spark, "upsert_replay")
    incoming = spark.createDataFrame(INCOMING, SCHEMA)
    write_keyed(spark, spec, incoming, "upsert")
    first = _values(read_keyed(spark, spec))
    write_keyed(spark, spec, incoming, "upsert")
    assert first == _values(read_keyed(spark, spec)) == ["keep", "moved", "other", "y"]


def test_delete_that_empties_a_partition_drops_it(spark):
    spec = _table(spark, "drop_empty")
    doomed = spark.createDataFrame([(3, "b")], "key int, part string")
    write_keyed(spark, spec, doomed, "delete")
    assert _values(read_keyed(spark, spec)) == ["keep", "old"]
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {spec.name}").collect()]
    assert parts == ["part=a"]


def test_untouched_partitions_survive(spark):
    spec = _table(spark, "untouched")
    write_keyed(spark, spec, spark.createDataFrame([("a",)], "part string"), "delete_partition")
    assert _values(read_keyed(spark, spec)) == ["other"]


def test_null_partition_is_its_own_value(spark):
    spec = TableSpec(name="lakehouse.null_part", keys=("key",), order_by=("ordering",), partition_by=("part",))
    rows = spark.createDataFrame([(1, 1, "n", None), (1, 1, "a", "a")], SCHEMA)
    create_keyed_table(spark, spec, rows)
    write_keyed(spark, spec, rows, "upsert")
    write_keyed(spark, spec, spark.createDataFrame([(1, 2, "n2", None)], SCHEMA), "upsert")
    assert _values(read_keyed(spark, spec)) == ["a", "n2"]
    assert read_keyed(spark, spec).filter(F.col("part").isNull()).count() == 1


@pytest.mark.parametrize("buckets", [1, 4])
@pytest.mark.parametrize(
    "operation,expected",
    [
        ("upsert", ["keep", "moved", "other", "y"]),
        ("insert", ["keep", "moved", "old", "other", "x", "y"]),
        ("insert_overwrite", ["moved", "other", "x", "y"]),
        ("delete", ["keep", "other"]),
        ("delete_partition", ["other"]),
    ],
)
def test_table_writes_with_buckets(spark, operation, expected, buckets):
    name = f"lakehouse.b{buckets}_{operation}"
    spec = TableSpec(name=name, keys=("key",), order_by=("ordering",), partition_by=("part",), buckets=buckets)
    stored = spark.createDataFrame(STORED, SCHEMA)
    create_keyed_table(spark, spec, stored)
    write_keyed(spark, spec, stored, "insert")
    incoming = spark.createDataFrame(INCOMING, SCHEMA)
    if operation == "delete":
        incoming = spark.createDataFrame([(1, "a"), (3, "a")], "key int, part string")
    if operation == "delete_partition":
        incoming = spark.createDataFrame([("a",)], "part string")
    write_keyed(spark, spec, incoming, operation)
    assert _values(read_keyed(spark, spec)) == expected
    parts = {r[0].split("/")[0] for r in spark.sql(f"SHOW PARTITIONS {files_table(spec)}").collect()}
    assert parts == {f"part={p}" for p in {r["part"] for r in read_keyed(spark, spec).collect()}}


def test_unpartitioned_table_buckets(spark):
    spec = TableSpec(name="lakehouse.flat", keys=("key",), order_by=("ordering",), buckets=3)
    rows = spark.createDataFrame([(k, 1, f"v{k}", None) for k in range(10)], SCHEMA)
    create_keyed_table(spark, spec, rows)
    write_keyed(spark, spec, rows, "upsert")
    write_keyed(spark, spec, spark.createDataFrame([(2, 2, "new", None)], SCHEMA), "upsert")
    got = {r["key"]: r["value"] for r in read_keyed(spark, spec).collect()}
    assert got == {**{k: f"v{k}" for k in range(10)}, 2: "new"}
    write_keyed(spark, spec, spark.createDataFrame([(5, 9, "only", None)], SCHEMA), "insert_overwrite")
    assert [r["value"] for r in read_keyed(spark, spec).collect()] == ["only"]


def test_keep_newest_takes_the_incoming_row_on_a_tie(spark):
    spec = TableSpec(name="t", keys=("key",), order_by=("ordering", "value"), partition_by=("part",))
    current = spark.createDataFrame([(1, 5, "z stored", "a")], SCHEMA)
    incoming = spark.createDataFrame([(1, 5, "a incoming", "a")], SCHEMA)
    assert _values(keyed.upsert(current, incoming, spec, keep="newest")) == ["a incoming"]
    assert _values(keyed.upsert(current, incoming, spec, keep="newest", newer_by=spec.order_by)) == ["z stored"]


def test_identity_check_fails_on_a_null_key(spark):
    rows = spark.createDataFrame([(None, 5, "x", "a")], SCHEMA)
    with pytest.raises(Exception, match="row without key"):
        keyed.with_identity(rows, SPEC).collect()
    assert keyed.with_identity(spark.createDataFrame(STORED, SCHEMA), SPEC).count() == 3


@pytest.mark.parametrize("operation", ["delete", "delete_partition"])
def test_deleted_rows_leave_the_folder(spark, operation):
    spec = _table(spark, f"gone_{operation}")
    write_keyed(spark, spec, spark.createDataFrame([(3, 9, "-", "b")], SCHEMA), operation)
    location = spark.sql(f"DESCRIBE FORMATTED {spec.name}").where("col_name = 'Location'").first()["data_type"]
    assert _values(spark.read.parquet(location)) == _values(read_keyed(spark, spec)) == ["keep", "old"]


def test_writes_leave_no_copies(spark):
    spec = _table(spark, "no_copies")
    shared = Path(shared_dir(spark).removeprefix("file://"))
    before = set(shared.iterdir())
    for _ in range(3):
        write_keyed(spark, spec, spark.createDataFrame(INCOMING, SCHEMA), "upsert")
    assert set(shared.iterdir()) == before


def test_tables_read_by_name_hide_storage_columns(spark):
    spec = TableSpec(name="lakehouse.hidden_bucket", keys=("key",), order_by=("ordering",))
    create_keyed_table(spark, spec, spark.createDataFrame(STORED, SCHEMA))
    write_keyed(spark, spec, spark.createDataFrame(STORED, SCHEMA), "upsert")
    assert read_table(spark, spec.name).columns == ["key", "ordering", "value", "part"]
    assert spark.sql("SELECT * FROM lakehouse.hidden_bucket").count() == len({r[0] for r in STORED})
    assert [r["tableName"] for r in spark.sql("SHOW TABLES IN lakehouse LIKE 'hidden_bucket*'").collect()] == ["hidden_bucket"]


def test_reading_a_few_keys_opens_only_their_buckets(spark):
    spec = TableSpec(name="lakehouse.by_key", keys=("key",), order_by=("ordering",), buckets=16)
    create_keyed_table(spark, spec, spark.createDataFrame([], SCHEMA))
    write_keyed(spark, spec, spark.createDataFrame([(k, 1, f"v{k}", None) for k in range(200)], SCHEMA), "upsert")
    few = read_keyed(spark, spec, spark.createDataFrame([(7,), (7,), (None,)], "key bigint"))
    assert few.where("key = 7").count() == 1
    assert 0 < len(few.inputFiles()) <= 2 < len(read_keyed(spark, spec).inputFiles())


@pytest.mark.parametrize("operation", ["upsert", "insert", "insert_overwrite"])
def test_writes_refuse_rows_without_a_key(spark, operation):
    spec = _table(spark, f"refuses_{operation}")
    with pytest.raises(Exception, match="row without key"):
        write_keyed(spark, spec, spark.createDataFrame([(None, 5, "x", "a")], SCHEMA), operation)


@pytest.mark.parametrize("keep", ["incoming", "newest"])
def test_an_upsert_shuffles_rows_once(spark, keep):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with a batch too large to be sent to every task
    try:
        result = keyed.upsert(spark.createDataFrame(STORED, SCHEMA), spark.createDataFrame(INCOMING, SCHEMA), SPEC, keep)
        assert result._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("many", [0, 1000])
def test_large_partitions_are_upserted_in_pieces(spark, monkeypatch, many):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 10)
    monkeypatch.setattr(tables, "MANY_VERSIONS", many)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # which joins small pieces again
    spec = TableSpec(name=f"lakehouse.pieces{many}", keys=("key",), order_by=("ordering",), partition_by=("part",))
    create_keyed_table(spark, spec, spark.createDataFrame([], SCHEMA))
    write_keyed(spark, spec, spark.createDataFrame([(k, 1, "old", "a") for k in range(60)] + [(1, 1, "small", None)], SCHEMA), "upsert")
    write_keyed(spark, spec, spark.createDataFrame([(k, o, f"new{o}", "a") for k in range(50, 70) for o in (0, -1)], SCHEMA), "upsert")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = read_keyed(spark, spec)
    assert {r["key"]: r["value"] for r in got.where("part = 'a'").collect()} == {k: "old" if k < 50 else "new0" for k in range(70)}
    assert got.count() == 71
    assert len(got.where("part = 'a'").inputFiles()) > 1


def test_row_digests_tell_rows_apart_exactly(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (1, timestamp_micros(1), 0.0D, 'a', CAST(null AS STRING)), (1, timestamp_micros(1), -0.0D, 'a', null),
        (1, timestamp_micros(2), 0.0D, 'a', null), (1, timestamp_micros(1), 0.0D, null, 'a') AS t(k, at, x, s, t)""")
    digests = [r[0] for r in rows.select(keyed.row_digest(rows.schema)).collect()]
    assert digests[0] == digests[1] and len(set(digests)) == 3
