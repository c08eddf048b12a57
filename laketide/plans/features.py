"""Feature topics table1 and table2: decoding, joins and statistics.

Both topics carry Avro records (event_timestamp long, user_id int, then
feature1 or feature2 double) behind a 5-byte header, keyed by an unrelated
message key. The joins pair them by user_id in the four ways of
``laketide.operators.joins``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketide.functions.avro import decode_avro, duckdb_decode_sql, encode_avro
from laketide.operators import joins
from laketide.operators.keyed import latest_by_key
from laketide.schemas import JOINED_AVRO, SCHEMA_IDS, TABLE1_AVRO, TEST_TOPIC_AVRO
from laketide.sources.topics import read_topic, utc_day

FEATURE_TOPICS = ["table1", "table2"]

# table1 and table2 share one wire layout; the feature field is named by topic.
_FEATURE_RECORD = {
    "type": "record",
    "name": "feature",
    "fields": [
        {"name": "event_timestamp", "type": "long"},
        {"name": "user_id", "type": "int"},
        {"name": "feature", "type": "double"},
    ],
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def decode_features(messages: DataFrame, once: bool = False) -> DataFrame:
    """table1 and table2 messages as flat rows with message metadata; for ``once`` see ``decode_avro``."""
    decoded = messages.filter(F.col("topic").isin(FEATURE_TOPICS)).withColumn(
        "r", decode_avro("value", _FEATURE_RECORD, once=once)
    )
    return decoded.select(
        "topic",
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("kafka_key"),
        F.col("r.event_timestamp").alias("event_timestamp"),
        F.col("r.user_id").alias("user_id"),
        F.col("r.feature").alias("feature"),
    )


def decode_feature_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every table1 and table2 message decoded."""
    return decode_features(read_topic(spark, table_path(tables_dir, "feature_msgs"), FEATURE_TOPICS))


def feature_sides(spark: SparkSession, tables_dir: str, skip_null_values: bool = False):
    """(table1 rows, table2 rows), each with prefixed column names."""
    d = decode_feature_messages(spark, tables_dir)
    if skip_null_values:
        d = d.filter(F.col("user_id").isNotNull())
    sides = []
    for n in (1, 2):
        sides.append(
            d.filter(F.col("topic") == f"table{n}").select(
                F.col("user_id").alias(f"table{n}_user_id"),
                F.col("kafka_timestamp").alias(f"table{n}_kafka_timestamp"),
                F.col("feature").alias(f"feature{n}"),
                F.col("event_timestamp").alias(f"event_timestamp{n}"),
                F.col("kafka_partition").alias(f"table{n}_partition"),
                F.col("kafka_offset").alias(f"table{n}_offset"),
            )
        )
    return sides[0], sides[1]


def history_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table2 message with every earlier table1 message of its user."""
    t1, t2 = feature_sides(spark, tables_dir)
    pairs = joins.join_history(
        t1, t2, on=("table1_user_id", "table2_user_id"), ts=("table1_kafka_timestamp", "table2_kafka_timestamp")
    )
    return pairs.select(
        "table1_user_id",
        "table1_kafka_timestamp",
        "feature1",
        "table2_user_id",
        "table2_kafka_timestamp",
        "feature2",
        "table1_partition",
        "table1_offset",
        "table2_partition",
        "table2_offset",
    )


def latest_table1(t1: DataFrame) -> DataFrame:
    """Per user, the table1 message that arrived last."""
    return latest_by_key(
        t1.filter(F.col("table1_user_id").isNotNull()),
        ["table1_user_id"],
        ["table1_kafka_timestamp", "table1_partition", "table1_offset"],
    )


def lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table2 message with its user's current table1 row."""
    t1, t2 = feature_sides(spark, tables_dir)
    lookup = latest_table1(t1)
    return joins.join_table(t2, lookup, ("table2_user_id", "table1_user_id")).select(
        "table1_user_id",
        "table1_kafka_timestamp",
        "feature1",
        "table2_user_id",
        "table2_kafka_timestamp",
        "feature2",
        "table2_partition",
        "table2_offset",
    )


def full_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All table1-table2 pairs per user plus every unmatched message."""
    t1, t2 = feature_sides(spark, tables_dir)
    return joins.join_full(t1, t2, ("table1_user_id", "table2_user_id")).select(
        "event_timestamp1",
        "event_timestamp2",
        F.coalesce("table1_user_id", "table2_user_id").alias("user_id"),
        "feature1",
        "feature2",
        "table1_partition",
        "table1_offset",
        "table2_partition",
        "table2_offset",
    )


def enrich_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """table2 messages with the latest table1 feature of their user so far."""
    t1, t2 = feature_sides(spark, tables_dir, skip_null_values=True)
    updates = t1.select(
        F.col("table1_user_id").alias("user_id"),
        F.col("table1_kafka_timestamp").alias("ts"),
        F.col("table1_partition").alias("p"),
        F.col("table1_offset").alias("o"),
        "feature1",
    )
    probes = t2.select(
        F.col("table2_user_id").alias("user_id"),
        F.col("table2_kafka_timestamp").alias("ts"),
        F.col("table2_partition").alias("p"),
        F.col("table2_offset").alias("o"),
        F.col("event_timestamp2").alias("event_timestamp"),
        "feature2",
    )
    return joins.join_latest(probes, updates, "user_id", ["ts", "p", "o"], ["feature1"], "ts")


def user_feature_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each table2 message, its user's table1 messages of the day and of the week before it, counted and averaged.

    Time is cut into weeks, and table1 messages also count in the week after
    their own, so that a user's whole history never meets in one task.
    """
    day = 86_400_000_000
    d = decode_features(read_topic(spark, table_path(tables_dir, "feature_msgs"), FEATURE_TOPICS)).where("user_id is not null")
    d = d.withColumns({"t": F.unix_micros("kafka_timestamp"), "past": F.col("topic") == "table1"})
    week = F.floor(F.col("t") / (7 * day))
    d = d.withColumn("week", F.explode(F.when(F.col("past"), F.array(week, week + 1)).otherwise(F.array(week))))
    value = F.when(F.col("past"), F.col("feature"))
    within = lambda days: Window.partitionBy("user_id", "week").orderBy("t").rangeBetween(1 - days * day, 0)
    counted = lambda days: F.count(F.when(F.col("past"), 1)).over(within(days))
    windows = d.select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", "user_id", F.col("feature").alias("feature2"),
        counted(1).alias("count_day"), F.avg(value).over(within(1)).alias("mean_day"),
        counted(7).alias("count_week"), F.avg(value).over(within(7)).alias("mean_week"), "past",
    )
    return windows.where("not past").drop("past")


def asof_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per table2 message with its user's latest table1 feature so far."""
    return enrich_latest(spark, tables_dir).select(
        "event_timestamp",
        "user_id",
        "feature1",
        "feature2",
        F.col("p").alias("table2_partition"),
        F.col("o").alias("table2_offset"),
    )


def latest_feature_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, the table1 message that arrived last, whatever its event time."""
    t1, _ = feature_sides(spark, tables_dir, skip_null_values=True)
    return latest_table1(t1).select(
        F.col("table1_user_id").alias("user_id"),
        F.col("event_timestamp1").alias("event_timestamp"),
        "feature1",
        F.col("table1_kafka_timestamp").alias("kafka_timestamp"),
        F.col("table1_partition").alias("kafka_partition"),
        F.col("table1_offset").alias("kafka_offset"),
    )


def feature_match_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, table2 messages with history and with any table1 partner.

    A table2 message has an earlier partner exactly when its time is at or
    after its user's first table1 message, so one row per user suffices.
    """
    t1, t2 = feature_sides(spark, tables_dir, skip_null_values=True)
    first = t1.groupBy(F.col("table1_user_id").alias("u")).agg(F.min("table1_kafka_timestamp").alias("first_ts"))
    j = t2.join(first, t2["table2_user_id"] == first["u"], "left")
    return j.groupBy(utc_day("table2_kafka_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("table2_messages"),
        F.count(F.when(F.col("first_ts") <= F.col("table2_kafka_timestamp"), 1)).alias("with_history"),
        F.count(F.when(F.col("first_ts").isNotNull(), 1)).alias("with_any"),
    )


def _valid_feature():
    f = F.col("feature")
    # NaN is not a value; -0.0 and 0.0 are the same value.
    return F.when(~F.isnan(f), F.when(f == 0.0, F.lit(0.0)).otherwise(f))


def feature_user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and user: messages and statistics of the non-NaN features."""
    d = decode_feature_messages(spark, tables_dir).filter(F.col("user_id").isNotNull())
    v = _valid_feature()
    return d.groupBy("topic", "user_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(v).alias("valid"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min_feature"),
        F.max(v).alias("max_feature"),
    )


def approx_distinct_users(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per topic and day: messages and an estimate of distinct users."""
    d = decode_feature_messages(spark, tables_dir)
    return d.groupBy("topic", utc_day("kafka_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
    )


def approx_feature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per topic: 1st, 50th and 99th percentile of the feature values."""
    d = decode_feature_messages(spark, tables_dir).withColumn("v", _valid_feature()).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.01, 0.5, 0.99], accuracy)
    return d.groupBy("topic").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "topic", "n", F.col("q")[0].alias("q01"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q99")
    )


# ------------------------------------------------------------- topic writers


def int_key(c) -> F.Column:
    """A 4-byte big-endian message key for an int column."""
    col = F.col(c) if isinstance(c, str) else c
    return F.unhex(F.lpad(F.hex(F.pmod(col.cast("long"), F.lit(1 << 32))), 8, "0"))


def enriched_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched table2 records as joined-tables messages (key, value, timestamp)."""
    e = enrich_latest(spark, tables_dir)
    record = F.struct("event_timestamp", "user_id", "feature1", "feature2")
    return e.select(
        int_key("user_id").alias("key"),
        encode_avro(record, JOINED_AVRO, SCHEMA_IDS["joined-tables"]).alias("value"),
        F.col("ts").alias("timestamp"),
    )


def scaled_table1_messages(messages: DataFrame, factor: float = 1000.0) -> DataFrame:
    """table1 messages with feature1 multiplied, keys kept, nulls kept."""
    t1 = messages.filter(F.col("topic") == "table1").withColumn("r", decode_avro("value", TABLE1_AVRO))
    record = F.struct(
        F.col("r.event_timestamp").alias("event_timestamp"),
        F.col("r.user_id").alias("user_id"),
        (F.col("r.feature1") * F.lit(factor)).alias("feature1"),
    )
    encoded = encode_avro(F.when(F.col("r").isNotNull(), record), TABLE1_AVRO, SCHEMA_IDS["trans-table1"])
    return t1.select("key", encoded.alias("value"), "timestamp")


def decode_test_topic(messages: DataFrame) -> DataFrame:
    d = messages.filter(F.col("topic") == "test-topic").withColumn("r", decode_avro("value", TEST_TOPIC_AVRO))
    return d.select(
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").alias("kafka_key"),
        F.col("r.col1").alias("col1"),
        F.col("r.col2").alias("col2"),
        F.col("r.col3").alias("col3"),
    )



# The same results stated in DuckDB SQL over a view ``decoded_features`` of
# decoded table1/table2 messages (the columns of decode_feature_messages),
# for tests that decode the messages independently.
_SIDES_SQL = """
t1 AS (SELECT user_id AS u1, kafka_timestamp AS ts1, feature AS feature1, event_timestamp AS e1,
              kafka_partition AS p1, kafka_offset AS o1 FROM decoded_features WHERE topic = 'table1'),
t2 AS (SELECT user_id AS u2, kafka_timestamp AS ts2, feature AS feature2, event_timestamp AS e2,
              kafka_partition AS p2, kafka_offset AS o2 FROM decoded_features WHERE topic = 'table2')
"""

HISTORY_JOIN_SQL = f"""
WITH {_SIDES_SQL}
SELECT u1 AS table1_user_id, ts1 AS table1_kafka_timestamp, feature1, u2 AS table2_user_id,
       ts2 AS table2_kafka_timestamp, feature2, p1 AS table1_partition, o1 AS table1_offset,
       p2 AS table2_partition, o2 AS table2_offset
FROM t2 LEFT JOIN t1 ON u1 = u2 AND ts1 <= ts2
"""

LOOKUP_JOIN_SQL = f"""
WITH {_SIDES_SQL},
look AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY u1 ORDER BY ts1 DESC, p1 DESC, o1 DESC) AS rn
                        FROM t1 WHERE u1 IS NOT NULL) WHERE rn = 1)
SELECT u1 AS table1_user_id, ts1 AS table1_kafka_timestamp, feature1, u2 AS table2_user_id,
       ts2 AS table2_kafka_timestamp, feature2, p2 AS table2_partition, o2 AS table2_offset
FROM t2 LEFT JOIN look ON u1 = u2
"""

FULL_OUTER_JOIN_SQL = f"""
WITH {_SIDES_SQL}
SELECT e1 AS event_timestamp1, e2 AS event_timestamp2, coalesce(u1, u2) AS user_id, feature1, feature2,
       p1 AS table1_partition, o1 AS table1_offset, p2 AS table2_partition, o2 AS table2_offset
FROM t1 FULL OUTER JOIN t2 ON u1 = u2
"""

ASOF_ENRICHMENT_SQL = f"""
WITH {_SIDES_SQL},
ev AS (
  SELECT u1 AS u, ts1 AS ts, 0 AS side, p1 AS p, o1 AS o, feature1 AS f1, NULL::DOUBLE AS feature2, NULL::BIGINT AS e
  FROM t1 WHERE u1 IS NOT NULL
  UNION ALL
  SELECT u2, ts2, 1, p2, o2, NULL, feature2, e2 FROM t2 WHERE u2 IS NOT NULL
)
SELECT e AS event_timestamp, u AS user_id,
       last_value(f1 IGNORE NULLS) OVER (PARTITION BY u ORDER BY ts, side, p, o
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS feature1,
       feature2, p AS table2_partition, o AS table2_offset
FROM ev QUALIFY side = 1
"""

FEATURE_USER_STATS_SQL = """
SELECT topic, user_id, count(*) AS messages,
       count(*) FILTER (WHERE NOT isnan(feature)) AS valid,
       avg(feature) FILTER (WHERE NOT isnan(feature)) AS mean,
       stddev_samp(feature) FILTER (WHERE NOT isnan(feature)) AS stddev,
       min(feature) FILTER (WHERE NOT isnan(feature)) AS min_feature,
       max(feature) FILTER (WHERE NOT isnan(feature)) AS max_feature
FROM decoded_features WHERE user_id IS NOT NULL GROUP BY topic, user_id
"""

FEATURE_MATCH_RATES_SQL = f"""
WITH {_SIDES_SQL},
first AS (SELECT u1, min(ts1) AS first_ts FROM t1 WHERE u1 IS NOT NULL GROUP BY u1)
SELECT CAST(ts2 AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS table2_messages,
       count(*) FILTER (WHERE first_ts <= ts2) AS with_history,
       count(*) FILTER (WHERE first_ts IS NOT NULL) AS with_any
FROM t2 LEFT JOIN first ON u1 = u2 WHERE u2 IS NOT NULL GROUP BY 1
"""

LATEST_FEATURE_BY_USER_SQL = """
SELECT user_id, event_timestamp, feature AS feature1, kafka_timestamp, kafka_partition, kafka_offset
FROM decoded_features WHERE topic = 'table1' AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
"""


# The table1/table2 records decoded inside DuckDB, so the statements above
# can run over the raw dump (view ``feature_msgs``).
DECODED_FEATURES_SQL = duckdb_decode_sql(
    "SELECT * FROM feature_msgs WHERE topic IN ('table1', 'table2')",
    _FEATURE_RECORD,
    'topic, "timestamp" AS kafka_timestamp, "partition" AS kafka_partition, "offset" AS kafka_offset, '
    "key AS kafka_key",
)


def over_raw_features(sql: str) -> str:
    """A statement over ``decoded_features`` made to read ``feature_msgs``."""
    body = sql.strip()
    head = f"WITH decoded_features AS ({DECODED_FEATURES_SQL})"
    if body.upper().startswith("WITH "):
        return head + ",\n" + body[5:]
    return head + "\n" + body
