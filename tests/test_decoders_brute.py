"""Decoders and topic jobs against brute-force readers of the raw messages."""

import datetime as dt
import math
import struct

import duckdb
import pyarrow.parquet as pq
import pytest

from laketide.plans import features, ingest, meter, posts_table, reddit


def _varint(buf, pos):
    shift = acc = 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7


def _string(buf, pos):
    n, pos = _varint(buf, pos)
    return buf[pos : pos + n].decode("utf-8"), pos + n


def _double(buf, pos):
    return struct.unpack_from("<d", buf, pos)[0], pos + 8


def _meter_record(value):
    """The power-consumption record: Date, GAP, GI (double|int), GRP, S1-3, Time, Voltage."""
    if value is None:
        return None
    pos, out = 5, []
    for kind in ["s", "d", "di", "d", "d", "d", "d", "s", "d"]:
        branch, pos = _varint(value, pos)
        if branch == 0:
            out.append(None)
        elif kind == "s":
            v, pos = _string(value, pos)
            out.append(v)
        elif kind == "di" and branch == 2:
            v, pos = _varint(value, pos)
            out.append((None, v))
        else:
            v, pos = _double(value, pos)
            out.append((v, None) if kind == "di" else v)
    return out


def _iso(text):
    import re

    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1])).isoformat()
    except ValueError:
        return None


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_normalize_meter_dates(spark, data_dir, scale):
    raw = {_meter_record(r["value"])[0] for r in pq.read_table(f"{data_dir}/{scale}/meter_msgs.parquet").to_pylist() if r["value"] is not None}
    expected = sorted((d, _iso(d)) for d in raw if d is not None)
    got = sorted(tuple(r) for r in meter.normalize_meter_dates(spark, f"{data_dir}/{scale}").collect())
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_meter_topic_to_files(spark, data_dir, scale):
    expected = []
    for r in pq.read_table(f"{data_dir}/{scale}/meter_msgs.parquet").to_pylist():
        rec = _meter_record(r["value"]) or [None] * 9
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        expected.append(_norm((ts, _iso(rec[0]), *rec[1:])))
    got = []
    for r in ingest.meter_topic_to_files(spark, f"{data_dir}/{scale}").collect():
        gi = r["Global_intensity"]
        row = list(r)
        row[3] = None if gi is None else (gi["member0"], gi["member1"])
        got.append(_norm(tuple(row)))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_test_topic_to_files(spark, data_dir):
    folder = f"{data_dir}/odd"
    expected = []
    for r in pq.read_table(f"{folder}/feature_msgs.parquet").to_pylist():
        if r["topic"] != "test-topic":
            continue
        c1 = c2 = c3 = None
        if r["value"] is not None:
            c1, pos = _varint(r["value"], 5)
            c2, pos = _double(r["value"], pos)
            c3, pos = _string(r["value"], pos)
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        expected.append(_norm((ts, r["partition"], r["offset"], r["key"], c1, c2, c3)))
    got = [_norm(tuple(r)) for r in ingest.test_topic_to_files(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in ["comment_msgs", "post_msgs", "posts_current"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_post_messages(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    fields = ", ".join(
        reddit._typed(f, k)
        for f, k in [("id", "string"), ("subreddit", "string"), ("title", "string"), ("is_self", "boolean"),
                     ("score", "bigint"), ("created_utc", "bigint"), ("num_comments", "bigint")]
    )
    expected = _duck(folder).sql(
        f"""SELECT "partition", "offset", {fields} FROM (
              SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                             THEN decode(value) END AS j FROM post_msgs)"""
    ).fetchall()
    got = reddit.decode_post_messages(spark, folder).select(
        "kafka_partition", "kafka_offset", "id", "subreddit", "title", "is_self", "score", "created_utc", "num_comments"
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_comment_messages(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    fields = ", ".join(
        reddit._typed(f, k)
        for f, k in [("id", "string"), ("author", "string"), ("body", "string"), ("parent_id", "string"),
                     ("score", "bigint"), ("created_utc", "bigint"), ("stickied", "boolean")]
    )
    expected = _duck(folder).sql(
        f"""SELECT "partition", "offset", {fields},
                   json_type(j, '$.replies') = 'OBJECT' AS has_replies FROM (
              SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                             THEN decode(value) END AS j FROM comment_msgs)"""
    ).fetchall()
    got = reddit.decode_comment_messages(spark, folder).selectExpr(
        "kafka_partition", "kafka_offset", "id", "author", "body", "parent_id", "score", "created_utc", "stickied",
        "replies IS NOT NULL AS has_replies",
    )
    assert _with_flag(got.collect()) == _with_flag(expected)


def _with_flag(rows):
    return sorted((tuple(r[:-1]) + (bool(r[-1]),) for r in rows), key=repr)


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_post_changes(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    sql = posts_table._INCOMING_SQL
    expected = _duck(folder).sql(
        f"""WITH {sql}
        SELECT l.subreddit, l.id, CASE WHEN s.id IS NULL THEN 'insert' ELSE 'update' END,
               s.kafka_timestamp, s.score, l.kafka_timestamp, l.score
        FROM latest l LEFT JOIN stored s ON s.id = l.id AND s.subreddit IS NOT DISTINCT FROM l.subreddit"""
    ).fetchall()
    got = sorted((tuple(r) for r in posts_table.post_changes(spark, folder).collect()), key=repr)
    assert got == sorted((tuple(_utc(v) for v in r) for r in expected), key=repr)


def test_approximate_feature_estimates(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    decoded = features.decode_feature_messages(spark, folder).collect()
    users, values = {}, {}
    for r in decoded:
        day = r["kafka_timestamp"].date()
        users.setdefault((r["topic"], day), set())
        if r["user_id"] is not None:
            users[(r["topic"], day)].add(r["user_id"])
        f = r["feature"]
        if f is not None and not math.isnan(f):
            values.setdefault(r["topic"], []).append(f + 0.0)
    for r in features.approx_distinct_users(spark, folder).collect():
        exact = len(users[(r["topic"], r["day"])])
        assert abs(r["users_estimate"] - exact) <= 0.05 * exact
    for r in features.approx_feature_quantiles(spark, folder).collect():
        vals = sorted(values[r["topic"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.01, r["q01"]), (0.5, r["q50"]), (0.99, r["q99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_approx_top_domains_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = _duck(folder)
    counts = dict(con.sql(f"SELECT domain, count(*) FROM ({reddit.CURRENT_POSTS_SQL}) WHERE domain IS NOT NULL GROUP BY domain").fetchall())
    n = sum(counts.values())
    got = {r["domain"]: r["posts_estimate"] for r in reddit.approx_top_domains(spark, folder).collect()}
    for d, c in counts.items():
        if c >= 0.01 * n:
            assert d in got
        if c < 0.005 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - counts[d]) <= 0.001 * n
