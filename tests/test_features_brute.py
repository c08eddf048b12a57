"""Feature jobs against a brute-force decode of the Avro messages plus SQL."""

import datetime as dt
import math
import struct

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from laketide.plans import features


def _varint(buf, pos):
    shift = acc = 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7


def _decoded(path):
    rows = []
    for r in pq.read_table(path).to_pylist():
        if r["topic"] not in ("table1", "table2"):
            continue
        event = user = feature = None
        if r["value"] is not None:
            event, pos = _varint(r["value"], 5)
            user, pos = _varint(r["value"], pos)
            feature = struct.unpack_from("<d", r["value"], pos)[0]
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        rows.append((r["topic"], ts, r["partition"], r["offset"], r["key"], event, user, feature))
    schema = pa.schema(
        [
            ("topic", pa.string()),
            ("kafka_timestamp", pa.timestamp("us")),
            ("kafka_partition", pa.int32()),
            ("kafka_offset", pa.int64()),
            ("kafka_key", pa.binary()),
            ("event_timestamp", pa.int64()),
            ("user_id", pa.int32()),
            ("feature", pa.float64()),
        ]
    )
    # An Arrow table keeps NaN apart from null.
    return pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


CASES = [
    (features.history_join, features.HISTORY_JOIN_SQL),
    (features.lookup_join, features.LOOKUP_JOIN_SQL),
    (features.full_outer_join, features.FULL_OUTER_JOIN_SQL),
    (features.asof_enrichment, features.ASOF_ENRICHMENT_SQL),
    (features.feature_user_stats, features.FEATURE_USER_STATS_SQL),
    (features.feature_match_rates, features.FEATURE_MATCH_RATES_SQL),
    (features.latest_feature_by_user, features.LATEST_FEATURE_BY_USER_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_jobs(spark, data_dir, scale, job, sql):
    decoded_features = _decoded(f"{data_dir}/{scale}/feature_msgs.parquet")
    con = duckdb.connect()
    con.register("decoded_features", decoded_features)
    expected = con.sql(sql).fetchall()
    got = job(spark, f"{data_dir}/{scale}").collect()
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_enriched_topic_to_table(spark, data_dir, scale):
    from laketide.plans import ingest

    con = duckdb.connect()
    con.register("decoded_features", _decoded(f"{data_dir}/{scale}/feature_msgs.parquet"))
    latest = dict(
        con.sql(
            "SELECT user_id, max(kafka_timestamp) FROM decoded_features "
            "WHERE topic = 'table2' AND user_id IS NOT NULL GROUP BY user_id"
        ).fetchall()
    )
    got = {r["user_id"]: r["kafka_timestamp"] for r in ingest.enriched_topic_to_table(spark, f"{data_dir}/{scale}").collect()}
    assert got == latest
