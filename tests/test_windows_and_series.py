"""Jobs over time, against plain Python versions."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from laketide.plans import features, ingest, meter
from laketide.sources.topics import read_topic


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def same(a, b):
    return a == b or (a is not None and b is not None and (math.isnan(a) and math.isnan(b) or abs(a - b) <= 1e-9 * max(1, abs(b))))


def test_user_feature_windows(spark, folder):
    rows = features.decode_features(read_topic(spark, f"{folder}/feature_msgs.parquet")).where("user_id is not null").collect()
    history = defaultdict(list)
    for r in rows:
        if r["topic"] == "table1":
            history[r["user_id"]].append((r["kafka_timestamp"], r["feature"]))
    got = {(r["kafka_partition"], r["kafka_offset"]): r for r in features.user_feature_windows(spark, folder).collect()}
    probes = [r for r in rows if r["topic"] == "table2"]
    assert len(got) == len(probes) > 0
    for r in probes:
        row = got[r["kafka_partition"], r["kafka_offset"]]
        for name, days in (("day", 1), ("week", 7)):
            ages = [(r["kafka_timestamp"] - t, f) for t, f in history[r["user_id"]]]
            values = [f for age, f in ages if dt.timedelta(0) <= age < dt.timedelta(days=days)]
            assert row[f"count_{name}"] == len(values)
            assert same(row[f"mean_{name}"], sum(values) / len(values) if values else None)


def test_meter_minute_series(spark, folder):
    readings = meter.accepted_readings(meter.read_lines(spark, folder)).select(
        "file", "line_no", meter.reading_time("Date", "Time").alias("t"), "Global_active_power", "Voltage").where("t is not null")
    minutes = defaultdict(dict)
    for r in sorted(readings.collect(), key=lambda r: r["line_no"]):
        minutes[r["file"]][r["t"].replace(second=0)] = (r["Global_active_power"], r["Voltage"])
    expected, one = {}, dt.timedelta(minutes=1)
    for file, values in minutes.items():
        before = None
        for at in sorted(values):
            gap = int((at - before) / one) - 1 if before else 0
            for k in range(1, gap + 1 if gap <= 1440 else 0):
                expected[file, before + k * one] = (*(a + (b - a) * k / (gap + 1) for a, b in zip(values[before], values[at])), gap)
            expected[file, at] = (*values[at], 0)
            before = at
    got = {(r["file"], r["minute"]): tuple(r)[2:] for r in meter.meter_minute_series(spark, folder).collect()}
    assert set(got) == set(expected) and any(v[2] for v in expected.values())
    assert all(all(map(same, got[k], v)) for k, v in expected.items())


def test_activity_rollup(spark, folder):
    got = ingest.activity_rollup(spark, folder).collect()
    rows = [(r, kind) for kind in ("posts", "comments") for r in spark.table(f"reddit_db.reddit_{kind}").select("subreddit", "created_utc", "author").collect()]
    groups = defaultdict(lambda: [0, 0, set()])
    groups["total", None, None]
    for (subreddit, created, author), kind in rows:
        day = None if created is None else dt.date(1970, 1, 1) + dt.timedelta(days=created // 86400)
        for key in (("subreddit_day", subreddit, day), ("subreddit", subreddit, None), ("day", None, day), ("total", None, None)):
            groups[key][kind == "comments"] += 1
            groups[key][2] |= {author} - {None, "[deleted]"}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {k: (p, c, len(a)) for k, (p, c, a) in groups.items()} and len(got) == len(groups)
