"""Spark jobs against independent DuckDB statements of the same results."""

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import Row

from laketide.plans import features, ingest, meter, posts_table, reddit, reports

TABLES = ["comment_msgs", "post_msgs", "feature_msgs", "meter_msgs", "meter_lines", "posts_current", "post_removals", "subreddits"]


def _duck(data_dir, scale):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{scale}/{t}.parquet'")
    return con


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


CASES = [
    ("meter_line_rejects", meter.meter_line_rejects, meter.METER_LINE_REJECTS_SQL),
    ("meter_daily_energy", meter.meter_daily_energy, meter.METER_DAILY_ENERGY_SQL),
    ("duplicate_message_report", reports.duplicate_message_report, reports.DUPLICATE_MESSAGE_REPORT_SQL),
    ("offset_gap_report", reports.offset_gap_report, reports.OFFSET_GAP_REPORT_SQL),
    ("late_message_report", reports.late_message_report, reports.LATE_MESSAGE_REPORT_SQL),
    ("removed_content_share", reddit.removed_content_share, reddit.REMOVED_CONTENT_SHARE_SQL),
    ("subreddit_daily_activity", reddit.subreddit_daily_activity, reddit.SUBREDDIT_DAILY_ACTIVITY_SQL),
    ("top_authors_per_subreddit", reddit.top_authors_per_subreddit, reddit.TOP_AUTHORS_PER_SUBREDDIT_SQL),
    ("top_posts_per_subreddit", reddit.top_posts_per_subreddit, reddit.TOP_POSTS_PER_SUBREDDIT_SQL),
    ("crossposted_urls", reddit.crossposted_urls, reddit.CROSSPOSTED_URLS_SQL),
    ("post_comment_counts", reddit.post_comment_counts, reddit.POST_COMMENT_COUNTS_SQL),
    ("author_activity", reddit.author_activity, reddit.AUTHOR_ACTIVITY_SQL),
    ("first_response_time", reddit.first_response_time, reddit.FIRST_RESPONSE_TIME_SQL),
    ("author_reply_pairs", reddit.author_reply_pairs, reddit.AUTHOR_REPLY_PAIRS_SQL),
    ("orphan_comments", reddit.orphan_comments, reddit.ORPHAN_COMMENTS_SQL),
    ("banned_subreddit_content", reddit.banned_subreddit_content, reddit.BANNED_SUBREDDIT_CONTENT_SQL),
    ("post_removal_audit", reddit.post_removal_audit, reddit.POST_REMOVAL_AUDIT_SQL),
    ("meter_file_quality", meter.meter_file_quality, meter.METER_FILE_QUALITY_SQL),
    ("meter_hourly_profile", meter.meter_hourly_profile, meter.METER_HOURLY_PROFILE_SQL),
    ("meter_outage_intervals", meter.meter_outage_intervals, meter.METER_OUTAGE_INTERVALS_SQL),
    ("meter_power_factor_fit", meter.meter_power_factor_fit, meter.METER_POWER_FACTOR_FIT_SQL),
    ("comment_stream_dedup", ingest.comment_stream_dedup, ingest.COMMENT_STREAM_DEDUP_SQL),
    ("json_decode_quality", reports.json_decode_quality, reports.JSON_DECODE_QUALITY_SQL),
    ("approx_top_domains", reddit.approx_top_domains, reddit.APPROX_TOP_DOMAINS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_against_sql(spark, data_dir, scale, name, job, sql):
    got = job(spark, f"{data_dir}/{scale}")
    expected = _duck(data_dir, scale).sql(sql).fetchall()
    assert _rows(got.collect()) == _rows(expected)


WRITES = [
    ("upsert_posts", posts_table.upsert_posts, posts_table.UPSERT_POSTS_VERSIONS_SQL),
    ("upsert_posts_keep_newest", posts_table.upsert_posts_keep_newest, posts_table.UPSERT_POSTS_KEEP_NEWEST_VERSIONS_SQL),
    ("insert_posts", posts_table.insert_posts, posts_table.INSERT_POSTS_VERSIONS_SQL),
    ("bulk_insert_posts", posts_table.bulk_insert_posts, posts_table.INSERT_POSTS_VERSIONS_SQL),
    ("insert_overwrite_posts", posts_table.insert_overwrite_posts, posts_table.INSERT_OVERWRITE_POSTS_VERSIONS_SQL),
    ("delete_removed_posts", posts_table.delete_removed_posts, posts_table.DELETE_REMOVED_POSTS_VERSIONS_SQL),
    ("delete_banned_partitions", posts_table.delete_banned_partitions, posts_table.DELETE_BANNED_PARTITIONS_VERSIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", WRITES, ids=[w[0] for w in WRITES])
def test_writes_against_sql(spark, data_dir, scale, name, job, sql):
    got = job(spark, f"{data_dir}/{scale}").select("kafka_timestamp", "kafka_offset", "subreddit", "id", "score")
    expected = _duck(data_dir, scale).sql(sql).fetchall()
    assert _rows(got.collect()) == _rows(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_decode_quality_comments(spark, data_dir, scale):
    got = reports.json_decode_quality(spark, f"{data_dir}/{scale}").filter("topic = 'reddit-comments'")
    expected = _duck(data_dir, scale).sql(reports.JSON_DECODE_QUALITY_COMMENTS_SQL).fetchall()
    assert _rows(got.collect()) == _rows(expected)


FULL = [
    ("decode_comment_messages", reddit.decode_comment_messages, reddit.DECODE_COMMENT_MESSAGES_SQL),
    ("decode_post_messages", reddit.decode_post_messages, reddit.DECODE_POST_MESSAGES_SQL),
    ("upsert_posts", posts_table.upsert_posts, posts_table.UPSERT_POSTS_SQL),
    ("upsert_posts_keep_newest", posts_table.upsert_posts_keep_newest, posts_table.UPSERT_POSTS_KEEP_NEWEST_SQL),
    ("insert_posts", posts_table.insert_posts, posts_table.INSERT_POSTS_SQL),
    ("insert_overwrite_posts", posts_table.insert_overwrite_posts, posts_table.INSERT_OVERWRITE_POSTS_SQL),
    ("delete_removed_posts", posts_table.delete_removed_posts, posts_table.DELETE_REMOVED_POSTS_SQL),
    ("delete_banned_partitions", posts_table.delete_banned_partitions, posts_table.DELETE_BANNED_PARTITIONS_SQL),
    ("comments_topic_to_table", ingest.comments_topic_to_table, ingest.COMMENTS_TOPIC_TO_TABLE_SQL),
    ("posts_topic_to_table", ingest.posts_topic_to_table, ingest.POSTS_TOPIC_TO_TABLE_SQL),
    ("list_reddit_tables", ingest.list_reddit_tables, ingest.LIST_REDDIT_TABLES_SQL),
    ("post_changes", posts_table.post_changes, posts_table.POST_CHANGES_SQL),
    ("comment_depth", reddit.comment_depth, reddit.COMMENT_DEPTH_SQL),
    ("thread_depth_per_post", reddit.thread_depth_per_post, reddit.THREAD_DEPTH_PER_POST_SQL),
    ("reply_subtree_sizes", reddit.reply_subtree_sizes, reddit.REPLY_SUBTREE_SIZES_SQL),
]


def _full(v):
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _full(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_full(x) for x in v)
    return _norm(v)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", FULL, ids=[f[0] for f in FULL])
def test_full_rows_against_sql(spark, data_dir, scale, name, job, sql):
    got = [tuple(_full(v) for v in r) for r in job(spark, f"{data_dir}/{scale}").collect()]
    expected = [tuple(_full(v) for v in r) for r in _duck(data_dir, scale).sql(sql).fetchall()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

FEATURE_CASES = [
    ("decode_feature_messages", features.decode_feature_messages, features.DECODED_FEATURES_SQL),
    ("history_join", features.history_join, features.over_raw_features(features.HISTORY_JOIN_SQL)),
    ("lookup_join", features.lookup_join, features.over_raw_features(features.LOOKUP_JOIN_SQL)),
    ("full_outer_join", features.full_outer_join, features.over_raw_features(features.FULL_OUTER_JOIN_SQL)),
    ("asof_enrichment", features.asof_enrichment, features.over_raw_features(features.ASOF_ENRICHMENT_SQL)),
    ("feature_user_stats", features.feature_user_stats, features.over_raw_features(features.FEATURE_USER_STATS_SQL)),
    ("feature_match_rates", features.feature_match_rates, features.over_raw_features(features.FEATURE_MATCH_RATES_SQL)),
    ("latest_feature_by_user", features.latest_feature_by_user, features.over_raw_features(features.LATEST_FEATURE_BY_USER_SQL)),
    ("normalize_meter_dates", meter.normalize_meter_dates, meter.NORMALIZE_METER_DATES_SQL),
    ("meter_topic_to_files", ingest.meter_topic_to_files, meter.METER_TOPIC_TO_FILES_SQL),
    ("meter_topic_to_console", ingest.meter_topic_to_console, meter.METER_TOPIC_TO_FILES_SQL),
    ("test_topic_to_files", ingest.test_topic_to_files, ingest.TEST_TOPIC_TO_FILES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", FEATURE_CASES, ids=[c[0] for c in FEATURE_CASES])
def test_features_against_raw_sql(spark, data_dir, scale, name, job, sql):
    got = [tuple(_full(v) for v in r) for r in job(spark, f"{data_dir}/{scale}").collect()]
    expected = [tuple(_full(v) for v in r) for r in _duck(data_dir, scale).sql(sql).fetchall()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
