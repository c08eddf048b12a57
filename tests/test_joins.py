import datetime as dt

from pyspark.sql import functions as F

from laketide.operators import joins
from laketide.operators.keyed import latest_by_key

T0 = dt.datetime(2026, 1, 1)


def _sides(spark):
    # (user_id, minute of message time, feature)
    t1 = [(1, 0, 10.0), (3, 1, 30.0), (1, 5, 11.0), (1, 20, 12.0)]
    t2 = [(1, 10, 1.0), (2, 10, 2.0)]
    return _side(spark, t1, 1), _side(spark, t2, 2)


def _side(spark, rows, n):
    return spark.createDataFrame(
        [(u, T0 + dt.timedelta(minutes=m), f, i) for i, (u, m, f) in enumerate(rows)],
        f"u{n} int, ts{n} timestamp, f{n} double, o{n} int",
    )


def _triples(df):
    return sorted((r[0], r[1], r[2]) for r in df.collect())


def test_history(spark):
    t1, t2 = _sides(spark)
    out = joins.join_history(t1, t2, ("u1", "u2"), ("ts1", "ts2")).select("u2", "f1", "f2")
    assert _triples(out) == [(1, 10.0, 1.0), (1, 11.0, 1.0), (2, None, 2.0)]


def test_lookup(spark):
    t1, t2 = _sides(spark)
    table = latest_by_key(t1, ["u1"], ["ts1"])
    out = joins.join_table(t2, table, ("u2", "u1")).select("u2", "f1", "f2")
    assert _triples(out) == [(1, 12.0, 1.0), (2, None, 2.0)]


def test_full(spark):
    t1, t2 = _sides(spark)
    out = joins.join_full(t1, t2, ("u1", "u2")).select(F.coalesce("u1", "u2"), "f1", "f2")
    got = sorted(((u, f1 if f1 is not None else -1, f2 if f2 is not None else -1) for u, f1, f2 in _triples(out)))
    assert got == [(1, 10.0, 1.0), (1, 11.0, 1.0), (1, 12.0, 1.0), (2, -1, 2.0), (3, 30.0, -1)]


def test_latest_so_far(spark):
    t1, t2 = _sides(spark)
    updates = t1.select(F.col("u1").alias("u"), F.col("ts1").alias("ts"), F.col("o1").alias("o"), "f1")
    probes = t2.select(F.col("u2").alias("u"), F.col("ts2").alias("ts"), F.col("o2").alias("o"), "f2")
    out = joins.join_latest(probes, updates, "u", ["ts", "o"], ["f1"], "ts", chunk="3 minutes")
    assert _triples(out.select("u", "f1", "f2")) == [(1, 11.0, 1.0), (2, None, 2.0)]


def test_latest_ties_put_updates_first(spark):
    # An update at the same instant as a probe counts as before it.
    upd = spark.createDataFrame([(1, T0, 9, 5.0)], "u int, ts timestamp, o int, f1 double")
    probe = spark.createDataFrame([(1, T0, 0, 1.0)], "u int, ts timestamp, o int, f2 double")
    out = joins.join_latest(probe, upd, "u", ["ts", "o"], ["f1"], "ts")
    assert out.first()["f1"] == 5.0
