"""Reddit comments and posts: decoding, current rows and analytics.

The connector publishes comments and posts as JSON messages; re-polls send a
newer version of the same comment or post later. The *current* version of
a comment is its message with the greatest kafka_timestamp (ties to the
greatest kafka_offset). The current version of a post is chosen the same
way among the stored posts table and the post messages, a message winning a
tie with the stored row.

All jobs here are joins and aggregations planned by Catalyst. Aggregations
combine partially before their shuffle; joins against one-row-per-id sides
let adaptive execution split a hot key on the other side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketide.functions.json_codec import decode_json
from laketide.operators.graph import subtree_sizes, walk_to_roots
from laketide.operators.keyed import latest_by_key
from laketide.operators.transforms import flatten
from laketide.schemas import COMMENT, POST
from laketide.session import cut_lineage
from laketide.sources.topics import read_topic

NO_AUTHOR = "[deleted]"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# ------------------------------------------------------------------ decoding


def decode_comments(messages: DataFrame) -> DataFrame:
    """Comment messages as typed rows: message metadata, then 22 fields."""
    return flatten(messages.withColumn("payload", decode_json("value", COMMENT)))


def decode_posts(messages: DataFrame) -> DataFrame:
    """Post messages as typed rows: message metadata, then 34 fields."""
    return flatten(messages.withColumn("payload", decode_json("value", POST)))


def decode_comment_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comment message decoded, one row per message."""
    return decode_comments(read_topic(spark, table_path(tables_dir, "comment_msgs")))


def decode_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post message decoded, one row per message."""
    return decode_posts(read_topic(spark, table_path(tables_dir, "post_msgs")))


def stored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "posts_current"))


# ------------------------------------------------------------- current rows


def current_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comment id: its latest message."""
    decoded = decode_comment_messages(spark, tables_dir).filter(F.col("id").isNotNull())
    return latest_by_key(decoded, ["id"], ["kafka_timestamp", "kafka_offset"])


def current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per post id: the newest of the stored row and its messages."""
    stored = stored_posts(spark, tables_dir)
    messages = decode_post_messages(spark, tables_dir).select(*stored.columns)
    both = stored.withColumn("_from_message", F.lit(0)).unionByName(messages.withColumn("_from_message", F.lit(1)))
    both = both.filter(F.col("id").isNotNull())
    return latest_by_key(both, ["id"], ["kafka_timestamp", "_from_message", "kafka_offset"]).drop("_from_message")


def author_or_null(c: Column | str = "author") -> Column:
    """The author, or null for no author (null or deleted)."""
    a = F.col(c) if isinstance(c, str) else c
    return F.when(a != F.lit(NO_AUTHOR), a)


def after_prefix(c: Column | str, prefix: str) -> Column:
    """The text after ``prefix``, or null if the text lacks it."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.startswith(prefix), F.substring(col, len(prefix) + 1, 1 << 30))


def utc_date_of_epoch_seconds(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(col / F.lit(86400)).cast("int"))


# ---------------------------------------------------------------- analytics


def approx_distinct_authors(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct comment authors per subreddit, estimated with HyperLogLog++.

    ``rsd`` is the relative standard deviation of the estimate; 1% keeps the
    error within 5% with overwhelming probability.
    """
    cur = current_comments(spark, tables_dir).filter(F.col("subreddit").isNotNull())
    return cur.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.approx_count_distinct(author_or_null(), rsd).cast("double").alias("authors_estimate"),
    )


def approx_score_percentiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of comment scores per subreddit.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most n / accuracy.
    """
    cur = current_comments(spark, tables_dir).filter(F.col("subreddit").isNotNull() & F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (
        cur.groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("comments"), q.alias("q"))
        .select(
            "subreddit",
            "comments",
            F.col("q")[0].cast("bigint").alias("p50"),
            F.col("q")[1].cast("bigint").alias("p90"),
            F.col("q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_top_domains(spark: SparkSession, tables_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Link domains holding at least ``min_share`` of current posts with a domain.

    Counts are exact (a partially combined group-by), so every domain over
    1% is reported and none under 0.5% with the default threshold.
    """
    posts = current_posts(spark, tables_dir).filter(F.col("domain").isNotNull())
    counts = posts.groupBy("domain").agg(F.count(F.lit(1)).alias("posts"))
    total = counts.agg(F.sum("posts")).scalar()
    return counts.filter(F.col("posts") >= F.lit(min_share) * total).select(
        "domain", F.col("posts").cast("double").alias("posts_estimate")
    )


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, comments, their score sums, subreddits and first activity."""
    posts = current_posts(spark, tables_dir).select(
        author_or_null().alias("author"),
        F.lit(1).alias("is_post"),
        "score",
        "subreddit",
        "created_utc",
    )
    comments = current_comments(spark, tables_dir).select(
        author_or_null().alias("author"),
        F.lit(0).alias("is_post"),
        "score",
        "subreddit",
        "created_utc",
    )
    both = posts.unionByName(comments).filter(F.col("author").isNotNull())
    is_post = F.col("is_post") == 1
    return both.groupBy("author").agg(
        F.count(F.when(is_post, 1)).alias("posts"),
        F.count(F.when(~is_post, 1)).alias("comments"),
        F.coalesce(F.sum(F.when(is_post, F.col("score"))), F.lit(0)).cast("bigint").alias("post_score"),
        F.coalesce(F.sum(F.when(~is_post, F.col("score"))), F.lit(0)).cast("bigint").alias("comment_score"),
        F.countDistinct("subreddit").alias("subreddits"),
        F.min("created_utc").alias("first_seen"),
    )


def author_reply_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of replies between ordered pairs of comment authors."""
    cur = current_comments(spark, tables_dir)
    replies = cur.select(
        after_prefix("parent_id", "t1_").alias("parent_key"),
        author_or_null().alias("reply_author"),
        "subreddit",
    ).filter(F.col("parent_key").isNotNull() & F.col("reply_author").isNotNull())
    parents = cur.select(F.col("id").alias("parent_key"), author_or_null().alias("parent_author")).filter(
        F.col("parent_author").isNotNull()
    )
    pairs = replies.join(parents, "parent_key").filter(F.col("parent_author") != F.col("reply_author"))
    return pairs.groupBy("parent_author", "reply_author").agg(
        F.count(F.lit(1)).alias("replies"), F.countDistinct("subreddit").alias("subreddits")
    )


def banned_subreddit_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current posts and comments, and their latest activity, per banned subreddit."""
    subs = spark.read.parquet(table_path(tables_dir, "subreddits"))
    banned = subs.filter(F.col("status") == "banned").select("display_name")
    post_stats = (
        current_posts(spark, tables_dir)
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("posts"), F.max("kafka_timestamp").alias("post_last"))
    )
    comment_stats = (
        current_comments(spark, tables_dir)
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("comments"), F.max("kafka_timestamp").alias("comment_last"))
    )
    out = banned.join(post_stats, banned["display_name"] == post_stats["subreddit"], "left").drop("subreddit")
    out = out.join(comment_stats, out["display_name"] == comment_stats["subreddit"], "left").drop("subreddit")
    return out.select(
        "display_name",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"),
        F.greatest("post_last", "comment_last").alias("last_activity"),
    )


def crossposted_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link URLs posted in two or more subreddits."""
    posts = current_posts(spark, tables_dir).filter(
        (F.col("is_self") == F.lit(False)) & F.col("url").isNotNull() & F.col("subreddit").isNotNull()
    )
    first = F.min(F.struct(F.col("created_utc").isNull().alias("n"), F.col("created_utc"), F.col("id")))
    return (
        posts.groupBy("url")
        .agg(
            F.countDistinct("subreddit").alias("subreddits"),
            F.count(F.lit(1)).alias("posts"),
            first.alias("first"),
        )
        .filter(F.col("subreddits") >= 2)
        .select("url", "subreddits", "posts", F.col("first.id").alias("first_post_id"))
    )


def first_response_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each post's creation to its first comment."""
    posts = current_posts(spark, tables_dir).filter(F.col("created_utc").isNotNull())
    first = (
        current_comments(spark, tables_dir)
        .filter(F.col("created_utc").isNotNull())
        .select(after_prefix("link_id", "t3_").alias("post_id"), "created_utc", "id")
        .filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.min(F.struct("created_utc", "id")).alias("first"))
    )
    return posts.join(first, posts["id"] == first["post_id"]).select(
        posts["id"],
        posts["subreddit"],
        F.col("first.id").alias("first_comment_id"),
        (F.col("first.created_utc") - posts["created_utc"]).alias("response_seconds"),
    )


def known_post_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = stored_posts(spark, tables_dir).select("id")
    seen = decode_post_messages(spark, tables_dir).select("id")
    return stored.unionByName(seen).filter(F.col("id").isNotNull()).distinct()


def orphan_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current comments whose parent comment or post is absent, by kind."""
    cur = current_comments(spark, tables_dir).select(
        "id",
        "subreddit",
        "parent_id",
        after_prefix("parent_id", "t1_").alias("parent_comment"),
        after_prefix("parent_id", "t3_").alias("parent_post"),
    )
    comment_ids = cur.select(F.col("id").alias("_cid"))
    post_ids = known_post_ids(spark, tables_dir).select(F.col("id").alias("_pid"))
    flagged = cur.join(comment_ids, cur["parent_comment"] == comment_ids["_cid"], "left").join(
        post_ids, cur["parent_post"] == post_ids["_pid"], "left"
    )
    kind = (
        F.when(F.col("parent_id").isNull(), "null_parent")
        .when(F.col("parent_comment").isNotNull(), F.when(F.col("_cid").isNull(), "missing_comment"))
        .when(F.col("parent_post").isNotNull(), F.when(F.col("_pid").isNull(), "missing_post"))
        .otherwise("malformed")
    )
    return flagged.select("id", "subreddit", "parent_id", kind.alias("kind")).filter(F.col("kind").isNotNull())


def post_comment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current post's reported comment count against the comments received."""
    posts = current_posts(spark, tables_dir).select("id", "subreddit", F.col("num_comments").alias("reported"))
    observed = (
        current_comments(spark, tables_dir)
        .select(after_prefix("link_id", "t3_").alias("post_id"), author_or_null().alias("author"))
        .filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("observed"), F.countDistinct("author").alias("observed_authors"))
    )
    return posts.join(observed, posts["id"] == observed["post_id"], "left").select(
        "id",
        "subreddit",
        "reported",
        F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
        F.coalesce("observed_authors", F.lit(0)).cast("bigint").alias("observed_authors"),
    )


def removed_content_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of removed and deleted comments per subreddit."""
    cur = current_comments(spark, tables_dir).filter(F.col("subreddit").isNotNull())
    return (
        cur.groupBy("subreddit")
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count(F.when(F.col("body") == "[removed]", 1)).alias("removed"),
            F.count(F.when(F.col("body") == "[deleted]", 1)).alias("deleted"),
        )
        .withColumn("share", ((F.col("removed") + F.col("deleted")) / F.col("comments")).cast("double"))
    )


def subreddit_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, distinct authors, score and removals per subreddit and day."""
    cur = current_comments(spark, tables_dir).withColumn("day", utc_date_of_epoch_seconds("created_utc"))
    return cur.groupBy("subreddit", "day").agg(
        F.count(F.lit(1)).alias("comments"),
        F.countDistinct(author_or_null()).alias("authors"),
        F.sum("score").alias("score_sum"),
        F.count(F.when(F.col("body").isin("[removed]", "[deleted]"), 1)).alias("removed"),
    )


def top_authors_per_subreddit(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` most active comment authors of each subreddit."""
    cur = current_comments(spark, tables_dir).withColumn("author", author_or_null())
    per_author = (
        cur.filter(F.col("subreddit").isNotNull() & F.col("author").isNotNull())
        .groupBy("subreddit", "author")
        .agg(F.count(F.lit(1)).alias("comments"), F.sum("score").alias("score_sum"))
    )
    w = Window.partitionBy("subreddit").orderBy(F.col("comments").desc(), F.col("author").asc())
    return (
        per_author.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("subreddit", "rank", "author", "comments", "score_sum")
    )


def top_posts_per_subreddit(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring current posts of each subreddit."""
    posts = current_posts(spark, tables_dir).filter(F.col("score").isNotNull())
    w = Window.partitionBy("subreddit").orderBy(F.col("score").desc(), F.col("id").asc())
    return (
        posts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("subreddit", "rank", "id", "title", "score", "num_comments")
    )


def post_removal_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct removal request, classified by what it matches."""
    requests = (
        spark.read.parquet(table_path(tables_dir, "post_removals"))
        .groupBy("id", "subreddit")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("removed_at").alias("first_removed_at"))
    )
    stored = stored_posts(spark, tables_dir)
    exact = stored.select(F.col("id").alias("_sid"), F.col("subreddit").alias("_ssub")).distinct()
    any_sub = stored.select(F.col("id").alias("_aid")).distinct()
    seen = decode_post_messages(spark, tables_dir).select(F.col("id").alias("_mid")).filter("_mid IS NOT NULL").distinct()
    out = (
        requests.join(exact, (requests["id"] == exact["_sid"]) & (requests["subreddit"] == exact["_ssub"]), "left")
        .join(any_sub, requests["id"] == any_sub["_aid"], "left")
        .join(seen, requests["id"] == seen["_mid"], "left")
    )
    status = (
        F.when(F.col("_sid").isNotNull(), "stored")
        .when(F.col("_aid").isNotNull(), "other_subreddit")
        .when(F.col("_mid").isNotNull(), "message_only")
        .otherwise("unknown")
    )
    return out.select("id", "subreddit", "requests", "first_removed_at", status.alias("status"))


# ---------------------------------------------------------------- reply trees


def comment_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current comment's depth in its reply tree and the post on top."""
    cur = cut_lineage(current_comments(spark, tables_dir).select("id", "subreddit", "parent_id", "link_id"))  # read three times
    ids = cur.select(F.col("id").alias("_pid"))
    parent_comment = after_prefix("parent_id", "t1_")
    post = after_prefix("parent_id", "t3_")
    nodes = cur.join(ids, parent_comment == F.col("_pid"), "left").select(
        "id",
        F.col("_pid").alias("next"),
        post.isNotNull().alias("end_ok"),
        F.lit(1).alias("end_dist"),
        post.alias("end_value"),
    )
    walked = walk_to_roots(nodes)
    return cur.join(walked, "id").select(
        "id",
        "subreddit",
        F.col("dist").cast("int").alias("depth"),
        F.col("value").alias("root_post"),
        after_prefix("link_id", "t3_").alias("link_post"),
    )


def thread_depth_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and depth of each post's comment tree."""
    d = comment_depth(spark, tables_dir).filter(F.col("root_post").isNotNull())
    return d.groupBy("root_post").agg(
        F.count(F.lit(1)).alias("comments"),
        F.max("depth").alias("max_depth"),
        F.count(F.when(F.col("depth") == 1, 1)).alias("top_level"),
        F.count(F.when(F.col("link_post").isNull() | (F.col("link_post") != F.col("root_post")), 1)).alias(
            "link_mismatch"
        ),
    )


def reply_subtree_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct replies and all descendants of every current comment."""
    cur = cut_lineage(current_comments(spark, tables_dir).select("id", after_prefix("parent_id", "t1_").alias("p")))
    ids = cur.select(F.col("id").alias("_pid"))
    links = cur.join(ids, F.col("p") == F.col("_pid"), "left").select("id", F.col("_pid").alias("parent"))
    direct = links.filter(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
        F.count(F.lit(1)).alias("direct_replies")
    )
    sizes = subtree_sizes(links)
    return sizes.join(direct, "id", "left").select(
        "id", F.coalesce("direct_replies", F.lit(0)).cast("bigint").alias("direct_replies"), "descendants"
    )


# The same results stated in DuckDB SQL over the comment dump registered as
# view ``comment_msgs``, for tests: current comments with typed fields nulled
# when their JSON type does not fit.
CURRENT_COMMENTS_SQL = r"""
WITH d AS (
  SELECT "timestamp" AS kafka_timestamp, "offset" AS kafka_offset,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM comment_msgs
),
f AS (
  SELECT kafka_timestamp, kafka_offset,
         json_extract_string(j, '$.id') AS id,
         json_extract_string(j, '$.subreddit') AS subreddit,
         json_extract_string(j, '$.author') AS author,
         json_extract_string(j, '$.body') AS body,
         CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score') AS BIGINT) END AS score,
         CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.created_utc') AS BIGINT) END AS created_utc
  FROM d
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp DESC, kafka_offset DESC) AS rn
  FROM f WHERE id IS NOT NULL
) WHERE rn = 1
"""

REMOVED_CONTENT_SHARE_SQL = (
    "WITH cur AS ("
    + CURRENT_COMMENTS_SQL
    + """)
SELECT subreddit, count(*) AS comments,
       count(*) FILTER (WHERE body = '[removed]') AS removed,
       count(*) FILTER (WHERE body = '[deleted]') AS deleted,
       (count(*) FILTER (WHERE body IN ('[removed]', '[deleted]')))::DOUBLE / count(*) AS share
FROM cur WHERE subreddit IS NOT NULL GROUP BY subreddit
"""
)

SUBREDDIT_DAILY_ACTIVITY_SQL = (
    "WITH cur AS ("
    + CURRENT_COMMENTS_SQL
    + """)
SELECT subreddit, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS comments,
       count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS authors,
       sum(score) AS score_sum,
       count(*) FILTER (WHERE body IN ('[removed]', '[deleted]')) AS removed
FROM cur GROUP BY ALL
"""
)

TOP_AUTHORS_PER_SUBREDDIT_SQL = (
    "WITH cur AS ("
    + CURRENT_COMMENTS_SQL
    + """),
a AS (
  SELECT subreddit, author, count(*) AS comments, sum(score) AS score_sum
  FROM cur WHERE subreddit IS NOT NULL AND author IS NOT NULL AND author <> '[deleted]'
  GROUP BY subreddit, author
)
SELECT subreddit, rank, author, comments, score_sum FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY comments DESC, author ASC) AS rank FROM a
) WHERE rank <= 5
"""
)


def _typed(field: str, kind: str) -> str:
    """DuckDB text: a JSON field of ``j`` as ``kind``, null when its JSON type does not fit."""
    if kind == "bigint":
        return (
            f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '$.{field}') AS BIGINT) END AS {field}"
        )
    if kind == "boolean":
        return f"CASE WHEN json_type(j, '$.{field}') = 'BOOLEAN' THEN json_extract(j, '$.{field}')::BOOLEAN END AS {field}"
    return f"json_extract_string(j, '$.{field}') AS {field}"


_POST_FIELDS_SQL = ",\n         ".join(
    _typed(f, k)
    for f, k in [
        ("id", "string"),
        ("subreddit", "string"),
        ("author", "string"),
        ("title", "string"),
        ("domain", "string"),
        ("url", "string"),
        ("is_self", "boolean"),
        ("score", "bigint"),
        ("num_comments", "bigint"),
        ("created_utc", "bigint"),
    ]
)

# Current posts in DuckDB SQL over views ``posts_current`` and ``post_msgs``.
CURRENT_POSTS_SQL = f"""
WITH d AS (
  SELECT "timestamp" AS kafka_timestamp, "offset" AS kafka_offset,
         CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM post_msgs
),
m AS (
  SELECT kafka_timestamp, kafka_offset, 1 AS from_message,
         {_POST_FIELDS_SQL}
  FROM d
),
s AS (
  SELECT kafka_timestamp, kafka_offset, 0 AS from_message, id, subreddit, author, title, domain, url,
         is_self, score, num_comments, created_utc
  FROM posts_current
),
b AS (SELECT * FROM m WHERE id IS NOT NULL UNION ALL SELECT * FROM s WHERE id IS NOT NULL)
SELECT * EXCLUDE (rn, from_message) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp DESC, from_message DESC, kafka_offset DESC) AS rn
  FROM b
) WHERE rn = 1
"""

TOP_POSTS_PER_SUBREDDIT_SQL = (
    "WITH p AS ("
    + CURRENT_POSTS_SQL
    + """)
SELECT subreddit, rank, id, title, score, num_comments FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id ASC) AS rank
  FROM p WHERE score IS NOT NULL
) WHERE rank <= 10
"""
)

CROSSPOSTED_URLS_SQL = (
    "WITH p AS ("
    + CURRENT_POSTS_SQL
    + """)
SELECT url, count(DISTINCT subreddit) AS subreddits, count(*) AS posts,
       arg_min(id, (created_utc IS NULL, created_utc, id)) AS first_post_id
FROM p WHERE is_self = false AND url IS NOT NULL AND subreddit IS NOT NULL
GROUP BY url HAVING count(DISTINCT subreddit) >= 2
"""
)

POST_COMMENT_COUNTS_SQL = (
    "WITH p AS ("
    + CURRENT_POSTS_SQL
    + "), c0 AS ("
    + CURRENT_COMMENTS_SQL.replace(
        "json_extract_string(j, '$.body') AS body,",
        "json_extract_string(j, '$.body') AS body, json_extract_string(j, '$.link_id') AS link_id,",
    )
    + """),
c AS (
  SELECT substr(link_id, 4) AS post_id, count(*) AS observed,
         count(DISTINCT CASE WHEN author <> '[deleted]' THEN author END) AS observed_authors
  FROM c0 WHERE starts_with(link_id, 't3_') GROUP BY 1
)
SELECT p.id, p.subreddit, p.num_comments AS reported,
       coalesce(c.observed, 0) AS observed, coalesce(c.observed_authors, 0) AS observed_authors
FROM p LEFT JOIN c ON c.post_id = p.id
"""
)

AUTHOR_ACTIVITY_SQL = (
    "WITH p AS ("
    + CURRENT_POSTS_SQL
    + "), c AS ("
    + CURRENT_COMMENTS_SQL
    + """),
b AS (
  SELECT author, 1 AS is_post, score, subreddit, created_utc FROM p
  UNION ALL SELECT author, 0, score, subreddit, created_utc FROM c
)
SELECT author, count(*) FILTER (WHERE is_post = 1) AS posts, count(*) FILTER (WHERE is_post = 0) AS comments,
       coalesce(sum(score) FILTER (WHERE is_post = 1), 0) AS post_score,
       coalesce(sum(score) FILTER (WHERE is_post = 0), 0) AS comment_score,
       count(DISTINCT subreddit) AS subreddits, min(created_utc) AS first_seen
FROM b WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY author
"""
)

_COMMENTS_WITH_LINKS_SQL = CURRENT_COMMENTS_SQL.replace(
    "json_extract_string(j, '$.body') AS body,",
    "json_extract_string(j, '$.body') AS body, json_extract_string(j, '$.link_id') AS link_id, "
    "json_extract_string(j, '$.parent_id') AS parent_id,",
)

FIRST_RESPONSE_TIME_SQL = (
    "WITH p AS ("
    + CURRENT_POSTS_SQL
    + "), c AS ("
    + _COMMENTS_WITH_LINKS_SQL
    + """),
f AS (
  SELECT substr(link_id, 4) AS post_id, arg_min(id, (created_utc, id)) AS first_comment_id,
         min(created_utc) AS first_created
  FROM c WHERE starts_with(link_id, 't3_') AND created_utc IS NOT NULL GROUP BY 1
)
SELECT p.id, p.subreddit, f.first_comment_id, f.first_created - p.created_utc AS response_seconds
FROM p JOIN f ON f.post_id = p.id WHERE p.created_utc IS NOT NULL
"""
)

AUTHOR_REPLY_PAIRS_SQL = (
    "WITH c AS ("
    + _COMMENTS_WITH_LINKS_SQL
    + """)
SELECT p.author AS parent_author, r.author AS reply_author, count(*) AS replies,
       count(DISTINCT r.subreddit) AS subreddits
FROM c r JOIN c p ON starts_with(r.parent_id, 't1_') AND substr(r.parent_id, 4) = p.id
WHERE r.author IS NOT NULL AND r.author <> '[deleted]' AND p.author IS NOT NULL AND p.author <> '[deleted]'
  AND r.author <> p.author
GROUP BY ALL
"""
)

ORPHAN_COMMENTS_SQL = (
    "WITH c AS ("
    + _COMMENTS_WITH_LINKS_SQL
    + """),
known AS (
  SELECT id FROM posts_current
  UNION SELECT json_extract_string(decode(value), '$.id') FROM post_msgs
  WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
),
k AS (
  SELECT c.id, c.subreddit, c.parent_id,
    CASE WHEN c.parent_id IS NULL THEN 'null_parent'
         WHEN starts_with(c.parent_id, 't1_') THEN
           CASE WHEN substr(c.parent_id, 4) NOT IN (SELECT id FROM c) THEN 'missing_comment' END
         WHEN starts_with(c.parent_id, 't3_') THEN
           CASE WHEN substr(c.parent_id, 4) NOT IN (SELECT id FROM known WHERE id IS NOT NULL) THEN 'missing_post' END
         ELSE 'malformed' END AS kind
  FROM c
)
SELECT * FROM k WHERE kind IS NOT NULL
"""
)

BANNED_SUBREDDIT_CONTENT_SQL = (
    "WITH p AS ("
    + CURRENT_POSTS_SQL
    + "), c AS ("
    + CURRENT_COMMENTS_SQL
    + """)
SELECT s.display_name,
       (SELECT count(*) FROM p WHERE p.subreddit = s.display_name) AS posts,
       (SELECT count(*) FROM c WHERE c.subreddit = s.display_name) AS comments,
       greatest((SELECT max(kafka_timestamp) FROM p WHERE p.subreddit = s.display_name),
                (SELECT max(kafka_timestamp) FROM c WHERE c.subreddit = s.display_name)) AS last_activity
FROM subreddits s WHERE s.status = 'banned'
"""
)

POST_REMOVAL_AUDIT_SQL = """
WITH r AS (
  SELECT id, subreddit, count(*) AS requests, min(removed_at) AS first_removed_at
  FROM post_removals GROUP BY id, subreddit
),
seen AS (
  SELECT DISTINCT json_extract_string(decode(value), '$.id') AS id FROM post_msgs
  WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
)
SELECT r.*,
  CASE WHEN EXISTS (SELECT 1 FROM posts_current s WHERE s.id = r.id AND s.subreddit = r.subreddit) THEN 'stored'
       WHEN EXISTS (SELECT 1 FROM posts_current s WHERE s.id = r.id) THEN 'other_subreddit'
       WHEN EXISTS (SELECT 1 FROM seen WHERE seen.id = r.id) THEN 'message_only'
       ELSE 'unknown' END AS status
FROM r
"""


# Full decoded rows in DuckDB SQL: every declared field, typed as Spark's
# from_json types it (a value that does not fit its type, at any depth, is null).
def _duck_type(dtype) -> str:
    name = dtype.simpleString()
    return {
        "string": "VARCHAR",
        "bigint": "BIGINT",
        "boolean": "BOOLEAN",
        "map<string,string>": "MAP(VARCHAR, VARCHAR)",
        "map<string,array<map<string,map<string,string>>>>": "MAP(VARCHAR, MAP(VARCHAR, MAP(VARCHAR, VARCHAR))[])",
    }[name]


def _decoded_sql(view: str, schema) -> str:
    fields = []
    for f in schema.fields:
        kind = f.dataType.simpleString()
        if kind == "string":
            fields.append(f"json_extract_string(j, '$.{f.name}') AS {f.name}")
        elif kind == "bigint":
            fields.append(_typed(f.name, "bigint"))
        elif kind == "boolean":
            fields.append(_typed(f.name, "boolean"))
        else:
            structure = '"' + _duck_type(f.dataType) + '"'
            fields.append(f"TRY(json_transform_strict(json_extract(j, '$.{f.name}'), '{structure}')) AS {f.name}")
    body = ",\n       ".join(fields)
    return f"""
SELECT "timestamp" AS kafka_timestamp, "partition" AS kafka_partition, "offset" AS kafka_offset, key AS kafka_key,
       {body}
FROM (SELECT *, CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                     THEN decode(value) END AS j FROM {view})
"""


DECODE_COMMENT_MESSAGES_SQL = _decoded_sql("comment_msgs", COMMENT)
DECODE_POST_MESSAGES_SQL = _decoded_sql("post_msgs", POST)

_CURRENT_LINKS_SQL = f"""
SELECT id, subreddit, parent_id, link_id FROM ({DECODE_COMMENT_MESSAGES_SQL}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp DESC, kafka_offset DESC) = 1
"""

COMMENT_DEPTH_SQL = f"""
WITH RECURSIVE c AS ({_CURRENT_LINKS_SQL}),
tree AS (
  SELECT id, 1 AS depth, substr(parent_id, 4) AS root_post FROM c WHERE starts_with(parent_id, 't3_')
  UNION ALL
  SELECT c.id, tree.depth + 1, tree.root_post FROM c JOIN tree ON c.parent_id = 't1_' || tree.id
)
SELECT c.id, c.subreddit, tree.depth, tree.root_post,
       CASE WHEN starts_with(c.link_id, 't3_') THEN substr(c.link_id, 4) END AS link_post
FROM c LEFT JOIN tree ON tree.id = c.id
"""

THREAD_DEPTH_PER_POST_SQL = f"""
WITH d AS ({COMMENT_DEPTH_SQL})
SELECT root_post, count(*) AS comments, max(depth) AS max_depth,
       count(*) FILTER (WHERE depth = 1) AS top_level,
       count(*) FILTER (WHERE link_post IS NULL OR link_post <> root_post) AS link_mismatch
FROM d WHERE root_post IS NOT NULL GROUP BY root_post
"""

REPLY_SUBTREE_SIZES_SQL = f"""
WITH RECURSIVE c AS ({_CURRENT_LINKS_SQL}),
child AS (
  SELECT k.id AS child, p.id AS parent FROM c k JOIN c p ON k.parent_id = 't1_' || p.id
),
reach(a, d) AS (
  SELECT parent, child FROM child
  UNION
  SELECT reach.a, child.child FROM reach JOIN child ON child.parent = reach.d
)
SELECT c.id,
       (SELECT count(*) FROM child WHERE child.parent = c.id) AS direct_replies,
       (SELECT count(DISTINCT d) FROM reach WHERE reach.a = c.id AND reach.d <> c.id) AS descendants
FROM c
"""

# approx_top_domains with its default threshold (counts are exact).
APPROX_TOP_DOMAINS_SQL = f"""
WITH p AS ({CURRENT_POSTS_SQL}),
c AS (SELECT domain, count(*) AS posts FROM p WHERE domain IS NOT NULL GROUP BY domain)
SELECT domain, posts::DOUBLE AS posts_estimate FROM c
WHERE posts >= 0.0075 * (SELECT sum(posts) FROM c)
"""
