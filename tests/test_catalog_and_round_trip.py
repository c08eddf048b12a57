import datetime as dt

from laketide.catalog import create_database, list_databases, list_tables
from laketide.operators.transforms import flatten

RECORD = {
    "type": "record",
    "name": "rt",
    "fields": [{"name": "x", "type": "int"}, {"name": "y", "type": "boolean"}, {"name": "z", "type": "string"}],
}


def test_create_database_is_listed_once(spark):
    before = {r[0] for r in list_databases(spark).collect()}
    create_database(spark, "test_db")
    create_database(spark, "test_db")
    after = {r[0] for r in list_databases(spark).collect()}
    assert after - before <= {"test_db"} and "test_db" in after
    assert list_tables(spark, "test_db").count() == 0


def test_publish_partitioned_folder(spark, tmp_path):
    from laketide.catalog import publish_table

    folder = str(tmp_path / "readings")
    rows = spark.createDataFrame([(1.0, "2026-05-04"), (2.0, "2026-05-05"), (3.0, None)], "v double, Date string")
    rows.write.partitionBy("Date").parquet(folder)
    publish_table(spark, "published_db.readings", folder, ("Date",))
    table = spark.table("published_db.readings")
    assert sorted(r["v"] for r in table.collect()) == [1.0, 2.0, 3.0]
    assert len(spark.sql("SHOW PARTITIONS published_db.readings").collect()) == 3
