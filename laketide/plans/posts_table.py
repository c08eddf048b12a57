"""The stored posts table and the write operations applied to it.

The posts table is keyed by ``id`` within ``subreddit`` partitions and
ordered by ``kafka_timestamp``. Each job here loads the stored rows into a
keyed catalog table, applies one write operation with a batch of decoded
post messages (or moderation requests), and returns the resulting table.
Only the partitions that a batch touches are rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketide.operators.keyed import TableSpec, precombine
from laketide.operators.sequences import previous_row
from laketide.plans.reddit import DECODE_POST_MESSAGES_SQL, decode_post_messages, stored_posts, table_path
from laketide.sinks.tables import create_keyed_table, forget_table, read_keyed, write_keyed

DATABASE = "lakehouse"
PUBLISHED = "reddit_db.reddit_posts"


def posts_spec(name: str) -> TableSpec:
    return TableSpec(name=name, keys=("id",), order_by=("kafka_timestamp", "kafka_offset"), partition_by=("subreddit",))


def load_posts_table(spark: SparkSession, tables_dir: str, name: str | None = None) -> TableSpec:
    """A keyed table holding the stored posts, under a fresh name by default."""
    spec = posts_spec(name or f"{DATABASE}.posts_{uuid.uuid4().hex[:10]}")
    stored = stored_posts(spark, tables_dir)
    create_keyed_table(spark, spec, stored)
    write_keyed(spark, spec, stored, "insert")
    return spec


def incoming_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded post messages that a keyed table can take (id present)."""
    stored_cols = stored_posts(spark, tables_dir).columns
    msgs = decode_post_messages(spark, tables_dir).select(*stored_cols)
    return msgs.filter(F.col("id").isNotNull() & F.col("kafka_timestamp").isNotNull())


def _apply(spark: SparkSession, tables_dir: str, operation: str, incoming: DataFrame | None = None, **kwargs) -> DataFrame:
    spec = load_posts_table(spark, tables_dir)
    batch = incoming if incoming is not None else incoming_posts(spark, tables_dir)
    write_keyed(spark, spec, batch, operation, **kwargs)
    columns = stored_posts(spark, tables_dir).columns
    return read_keyed(spark, spec).select(*columns)


def upsert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post messages upserted into the stored posts, incoming rows winning."""
    return _apply(spark, tables_dir, "upsert")


def upsert_posts_keep_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post messages upserted, but a newer stored row stays."""
    return _apply(spark, tables_dir, "upsert", keep="newest")


def insert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post messages appended without key lookups."""
    return _apply(spark, tables_dir, "insert")


def bulk_insert_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post messages loaded as a large insert, clustered by subreddit and id."""
    return _apply(spark, tables_dir, "bulk_insert")


def insert_overwrite_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subreddit partitions present in the messages replaced by them."""
    return _apply(spark, tables_dir, "insert_overwrite")


def delete_removed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts named by removal requests (same id and subreddit) deleted."""
    requests = spark.read.parquet(table_path(tables_dir, "post_removals")).select("id", "subreddit")
    return _apply(spark, tables_dir, "delete", incoming=requests)


def delete_banned_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored partition of a banned subreddit dropped."""
    banned = (
        spark.read.parquet(table_path(tables_dir, "subreddits"))
        .filter(F.col("status") == "banned")
        .select(F.col("display_name").alias("subreddit"))
    )
    return _apply(spark, tables_dir, "delete_partition", incoming=banned)


def refresh_posts(spark: SparkSession, spec: TableSpec, incoming: DataFrame, removals: DataFrame, subreddits: DataFrame) -> None:
    """Take new messages into a posts table and enforce moderation, in one rewrite of the partitions concerned.

    Posts named by a removal request, and all posts of banned subreddits, are
    neither kept nor taken in, however new their messages are.
    """
    banned = subreddits.where("status = 'banned'").select(F.col("display_name").alias("subreddit"))
    write_keyed(
        spark, spec, incoming, "refresh", keep="newest", removed=removals.select("id", "subreddit"), removed_partitions=banned
    )


def moderated_posts_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published posts table after a refresh from the topic with moderation enforced."""
    forget_table(spark, posts_spec(PUBLISHED))
    spec = load_posts_table(spark, tables_dir, PUBLISHED)
    tables = [spark.read.parquet(table_path(tables_dir, name)) for name in ("post_removals", "subreddits")]
    refresh_posts(spark, spec, incoming_posts(spark, tables_dir), *tables)
    return read_keyed(spark, spec)


def post_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identities an upsert of the post messages inserts or updates."""
    spec = posts_spec("changes")
    batch = precombine(incoming_posts(spark, tables_dir), spec)
    stored = stored_posts(spark, tables_dir).select(
        F.col("subreddit").alias("_s"),
        F.col("id").alias("_i"),
        F.col("kafka_timestamp").alias("old_kafka_timestamp"),
        F.col("score").alias("old_score"),
    )
    on = batch["subreddit"].eqNullSafe(stored["_s"]) & (batch["id"] == stored["_i"])
    joined = batch.join(stored, on, "left")
    return joined.select(
        "subreddit",
        "id",
        F.when(F.col("_i").isNull(), "insert").otherwise("update").alias("change"),
        "old_kafka_timestamp",
        "old_score",
        F.col("kafka_timestamp").alias("new_kafka_timestamp"),
        F.col("score").alias("new_score"),
    )


def post_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each post's score and comment count changed between polls, as intervals in which they held."""
    columns = ["subreddit", "id", "kafka_timestamp", "score", "num_comments"]
    order = ["from_message", "kafka_offset", "kafka_partition"]
    stored = stored_posts(spark, tables_dir).withColumn("from_message", F.lit(0))
    polled = decode_post_messages(spark, tables_dir).withColumn("from_message", F.lit(1))
    seen = stored.select(*columns, *order).unionByName(polled.select(*columns, *order)).where("id is not null")
    # One observation for each moment.
    seen = seen.groupBy(*columns[:3]).agg(F.max_by(F.struct("score", "num_comments"), F.struct(*order)).alias("values"))
    seen = seen.withColumn("micros", F.unix_micros("kafka_timestamp"))
    seen = previous_row(seen, ["subreddit", "id"], "micros", ["values"], "before", chunk=7 * 86_400_000_000)
    starts = seen.where(F.col("before").isNull() | ~F.col("before.values").eqNullSafe(F.col("values")))
    post = Window.partitionBy("subreddit", "id").orderBy("kafka_timestamp")
    return starts.select(
        "subreddit", "id", F.row_number().over(post).alias("version"), F.col("kafka_timestamp").alias("valid_from"),
        F.lead("kafka_timestamp").over(post).alias("valid_to"), "values.*",
    )


# The resulting identities and versions of each write, stated in DuckDB SQL
# over views ``posts_current``, ``post_msgs``, ``post_removals`` and
# ``subreddits``, for tests.
_INCOMING_SQL = """
incoming AS (
  SELECT * FROM (
    SELECT "timestamp" AS kafka_timestamp, "offset" AS kafka_offset,
           json_extract_string(j, '$.subreddit') AS subreddit, json_extract_string(j, '$.id') AS id,
           CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score') AS BIGINT) END AS score
    FROM (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
          FROM post_msgs)
  ) WHERE id IS NOT NULL
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit, id ORDER BY kafka_timestamp DESC, kafka_offset DESC) AS rn
    FROM incoming
  ) WHERE rn = 1
),
stored AS (SELECT kafka_timestamp, kafka_offset, subreddit, id, score FROM posts_current)
"""

UPSERT_POSTS_VERSIONS_SQL = f"""
WITH {_INCOMING_SQL}
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.id = s.id AND l.subreddit IS NOT DISTINCT FROM s.subreddit)
UNION ALL SELECT * FROM latest
"""

UPSERT_POSTS_KEEP_NEWEST_VERSIONS_SQL = f"""
WITH {_INCOMING_SQL},
winners AS (
  SELECT l.* FROM latest l WHERE NOT EXISTS (
    SELECT 1 FROM stored s WHERE s.id = l.id AND s.subreddit IS NOT DISTINCT FROM l.subreddit
      AND s.kafka_timestamp > l.kafka_timestamp)
)
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM winners w WHERE w.id = s.id AND w.subreddit IS NOT DISTINCT FROM s.subreddit)
UNION ALL SELECT * FROM winners
"""

INSERT_POSTS_VERSIONS_SQL = f"""
WITH {_INCOMING_SQL}
SELECT * FROM stored UNION ALL SELECT * FROM incoming
"""

INSERT_OVERWRITE_POSTS_VERSIONS_SQL = f"""
WITH {_INCOMING_SQL}
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM incoming i WHERE i.subreddit IS NOT DISTINCT FROM s.subreddit)
UNION ALL SELECT * FROM incoming
"""

DELETE_REMOVED_POSTS_VERSIONS_SQL = f"""
WITH {_INCOMING_SQL}
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM post_removals r WHERE r.id = s.id AND r.subreddit IS NOT DISTINCT FROM s.subreddit)
"""

DELETE_BANNED_PARTITIONS_VERSIONS_SQL = f"""
WITH {_INCOMING_SQL}
SELECT * FROM stored s WHERE s.subreddit IS NULL OR s.subreddit NOT IN (
  SELECT display_name FROM subreddits WHERE status = 'banned')
"""


# Full resulting tables in DuckDB SQL, over the decoded post messages.
_FULL_INCOMING_SQL = f"""
incoming AS (SELECT * FROM ({DECODE_POST_MESSAGES_SQL}) WHERE id IS NOT NULL),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subreddit, id ORDER BY kafka_timestamp DESC, kafka_offset DESC) AS rn
    FROM incoming
  ) WHERE rn = 1
),
stored AS (SELECT * FROM posts_current)
"""

UPSERT_POSTS_SQL = f"""
WITH {_FULL_INCOMING_SQL}
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM latest l WHERE l.id = s.id AND l.subreddit IS NOT DISTINCT FROM s.subreddit)
UNION ALL SELECT * FROM latest
"""

UPSERT_POSTS_KEEP_NEWEST_SQL = f"""
WITH {_FULL_INCOMING_SQL},
winners AS (
  SELECT l.* FROM latest l WHERE NOT EXISTS (
    SELECT 1 FROM stored s WHERE s.id = l.id AND s.subreddit IS NOT DISTINCT FROM l.subreddit
      AND s.kafka_timestamp > l.kafka_timestamp)
)
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM winners w WHERE w.id = s.id AND w.subreddit IS NOT DISTINCT FROM s.subreddit)
UNION ALL SELECT * FROM winners
"""

INSERT_POSTS_SQL = f"""
WITH {_FULL_INCOMING_SQL}
SELECT * FROM stored UNION ALL SELECT * FROM incoming
"""

INSERT_OVERWRITE_POSTS_SQL = f"""
WITH {_FULL_INCOMING_SQL}
SELECT * FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM incoming i WHERE i.subreddit IS NOT DISTINCT FROM s.subreddit)
UNION ALL SELECT * FROM incoming
"""

MODERATED_POSTS_REFRESH_SQL = f"""
SELECT * FROM ({UPSERT_POSTS_KEEP_NEWEST_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM post_removals r WHERE r.id = p.id AND r.subreddit IS NOT DISTINCT FROM p.subreddit)
  AND NOT EXISTS (SELECT 1 FROM subreddits b WHERE b.display_name = p.subreddit AND b.status = 'banned')
"""

DELETE_REMOVED_POSTS_SQL = """
SELECT * FROM posts_current s WHERE NOT EXISTS (
  SELECT 1 FROM post_removals r WHERE r.id = s.id AND r.subreddit IS NOT DISTINCT FROM s.subreddit)
"""

DELETE_BANNED_PARTITIONS_SQL = """
SELECT * FROM posts_current s WHERE s.subreddit IS NULL OR s.subreddit NOT IN (
  SELECT display_name FROM subreddits WHERE status = 'banned')
"""

POST_CHANGES_SQL = f"""
WITH {_FULL_INCOMING_SQL}
SELECT l.subreddit, l.id, CASE WHEN s.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.kafka_timestamp AS old_kafka_timestamp, s.score AS old_score,
       l.kafka_timestamp AS new_kafka_timestamp, l.score AS new_score
FROM latest l LEFT JOIN stored s ON s.id = l.id AND s.subreddit IS NOT DISTINCT FROM l.subreddit
"""

POST_SCORE_HISTORY_SQL = f"""
WITH seen AS (
  SELECT subreddit, id, kafka_timestamp, kafka_offset, kafka_partition, score, num_comments, 0 AS m FROM posts_current WHERE id IS NOT NULL
  UNION ALL
  SELECT subreddit, id, kafka_timestamp, kafka_offset, kafka_partition, score, num_comments, 1 AS m FROM ({DECODE_POST_MESSAGES_SQL}) WHERE id IS NOT NULL
),
one AS (
  SELECT * FROM seen QUALIFY row_number() OVER (
    PARTITION BY subreddit, id, kafka_timestamp ORDER BY m DESC, kafka_offset DESC, kafka_partition DESC) = 1
),
marked AS (
  SELECT *, row_number() OVER p = 1 OR lag(score) OVER p IS DISTINCT FROM score
            OR lag(num_comments) OVER p IS DISTINCT FROM num_comments AS starts
  FROM one WINDOW p AS (PARTITION BY subreddit, id ORDER BY kafka_timestamp)
)
SELECT subreddit, id, row_number() OVER p AS version, kafka_timestamp AS valid_from, lead(kafka_timestamp) OVER p AS valid_to, score, num_comments
FROM marked WHERE starts WINDOW p AS (PARTITION BY subreddit, id ORDER BY kafka_timestamp)
"""
