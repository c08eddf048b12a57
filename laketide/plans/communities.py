"""How authors and subreddits relate to each other.

All jobs here start from current posts and comments, where the same author
name, case included, is one author, and deleted accounts are none.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laketide.operators.graph import influence
from laketide.plans.reddit import (
    AUTHOR_REPLY_PAIRS_SQL, CURRENT_COMMENTS_SQL, CURRENT_POSTS_SQL, author_or_null, author_reply_pairs, current_comments, current_posts,
    table_path,
)
from laketide.session import cut_lineage

#: Pairs are formed between groups of this many subreddits of one author.
GROUP = 64
#: Candidates are scored in at least so many blocks. A block has at most so many cells of subreddit and candidate, and so many authors.
CANDIDATE_BLOCKS, BLOCK_CELLS, BLOCK_AUTHORS = 16, 32_000_000, 500_000
#: Cells of author, subreddit and candidate that are summed at once.
SCORE_CELLS = 4_000_000


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors ranked by the replies to them, where those of influential authors count for more."""
    pairs = cut_lineage(author_reply_pairs(spark, tables_dir))
    ranked = influence(pairs.select(F.col("reply_author").alias("source"), F.col("parent_author").alias("target"), F.col("replies").alias("weight")))
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("parent_author").alias("author"), F.col("replies").alias("received"), F.lit(0).cast("bigint").alias("given")),
        F.struct(F.col("reply_author").alias("author"), F.lit(0).cast("bigint").alias("received"), F.col("replies").alias("given")),
    )).alias("end")).select("end.*")
    sums = ends.groupBy("author").agg(F.sum("received").alias("replies_received"), F.sum("given").alias("replies_given"))
    return sums.join(ranked, F.col("author") == F.col("node")).select("author", "influence", "replies_received", "replies_given")


def contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author with each subreddit that holds a current post or comment of theirs."""
    columns = [author_or_null().alias("author"), "subreddit"]
    both = current_posts(spark, tables_dir).select(*columns).unionByName(current_comments(spark, tables_dir).select(*columns))
    return both.where("author is not null and subreddit is not null").distinct()


def overlaps(contributed: DataFrame, group: int = GROUP) -> DataFrame:
    """Pairs of subreddits with common authors, from distinct (author, subreddit) rows.

    An author's subreddits are cut into groups, and pairs are formed within and
    between groups, each in a row of its own. So the pairs of an author who
    is active almost everywhere are spread over many tasks.
    """
    place = F.row_number().over(Window.partitionBy("author").orderBy("subreddit"))
    groups = contributed.select("author", "subreddit", F.floor((place - 1) / group).alias("g")).groupBy("author", "g").agg(
        F.sort_array(F.collect_list("subreddit")).alias("members")
    )
    first, second = groups.select("author", F.col("g").alias("g1"), F.col("members").alias("m1")), groups.select("author", F.col("g").alias("g2"), F.col("members").alias("m2"))
    meeting = first.join(second, "author").where("g1 <= g2").repartition("author", "g1", "g2")
    pairs = meeting.select("m2", F.explode("m1").alias("subreddit_a")).select("subreddit_a", F.explode("m2").alias("subreddit_b"))
    shared = pairs.where("subreddit_a < subreddit_b").groupBy("subreddit_a", "subreddit_b").agg(F.count("*").alias("shared_authors"))
    sizes = contributed.groupBy("subreddit").agg(F.count("*").alias("authors"))
    size = lambda side: sizes.select(F.col("subreddit").alias(f"subreddit_{side}"), F.col("authors").alias(f"authors_{side}"))
    jaccard = F.col("shared_authors") / (F.col("authors_a") + F.col("authors_b") - F.col("shared_authors"))
    return shared.join(size("a"), "subreddit_a").join(size("b"), "subreddit_b").select(
        "subreddit_a", "subreddit_b", "shared_authors", "authors_a", "authors_b", jaccard.alias("jaccard")
    )


def subreddit_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subreddits that share contributors, and how strongly."""
    return overlaps(cut_lineage(contributions(spark, tables_dir)))


def numbered(names: DataFrame) -> DataFrame:
    """Distinct subreddits with their ``number`` in binary order of name, from 0."""
    return names.orderBy("subreddit").rdd.map(lambda row: row[0]).zipWithIndex().toDF("subreddit string, number int")


def best_candidates(memberships: DataFrame, similar: DataFrame, subreddits: int, top: int) -> DataFrame:
    """For each author, the best candidates of each block of subreddits.

    ``memberships`` has authors with the numbers of their subreddits,
    ``similar`` the jaccard of subreddit and candidate. An author has a score
    for almost every subreddit, so these are summed where they are ranked, and never stored: each task
    multiplies the authors with one block of candidates and returns ``top`` of these.
    """
    blocks = max(CANDIDATE_BLOCKS, math.ceil(subreddits**2 / BLOCK_CELLS))
    width = max(1, math.ceil(subreddits / blocks))
    author_blocks = max(1, math.ceil(memberships.count() / BLOCK_AUTHORS))

    def best(key, authors, similar):
        import numpy as np
        import pyarrow as pa

        first = key[1].as_py() * width
        jaccard = np.zeros((subreddits, width))
        jaccard[similar["subreddit"].to_numpy(), similar["candidate"].to_numpy() - first] = similar["jaccard"].to_numpy()
        found = []
        for part in authors.to_batches(max_chunksize=max(1, SCORE_CELLS // (8 * width))) if similar.num_rows else []:
            own, sizes = part["subreddits"].flatten().to_numpy(), part["subreddits"].value_lengths().to_numpy()
            scores = np.add.reduceat(jaccard[own], np.cumsum(sizes) - sizes, axis=0)
            # Halves are rounded up, whatever the last bits of a sum.
            scores = np.floor(scores * 1e9 + 0.500001)
            here = (own >= first) & (own < first + width)
            scores[np.repeat(np.arange(len(sizes)), sizes)[here], own[here] - first] = 0
            rows = np.arange(len(sizes))
            for _ in range(min(top, width)):
                at = scores.argmax(axis=1)  # of equal scores, the first
                score = scores[rows, at]
                scores[rows, at] = 0
                kept = np.flatnonzero(score > 0)
                found.append(pa.table({"author": part["author"].take(pa.array(kept)), "number": (first + at[kept]).astype("int32"), "score": score[kept] / 1e9}))
        schema = pa.schema({"author": pa.string(), "number": pa.int32(), "score": pa.float64()})
        return pa.concat_tables([schema.empty_table(), *(t.cast(schema) for t in found)]).combine_chunks()

    authors = memberships.select(
        F.pmod(F.xxhash64("author"), F.lit(author_blocks)).cast("int").alias("a"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("c"), "author", "subreddits"
    )
    similar = similar.select(
        F.explode(F.sequence(F.lit(0), F.lit(author_blocks - 1))).alias("a"), F.floor(F.col("candidate") / width).cast("int").alias("c"),
        "subreddit", "candidate", "jaccard",
    )
    return authors.groupBy("a", "c").cogroup(similar.groupBy("a", "c")).applyInArrow(best, "author string, number int, score double")


def recommend(contributed: DataFrame, banned: DataFrame, top: int = 5) -> DataFrame:
    """Up to ``top`` further subreddits for each author, by their overlap with those the author contributes to."""
    names = cut_lineage(numbered(contributed.select("subreddit").distinct()))
    members = cut_lineage(contributed.join(names, "subreddit").select("author", F.col("number").alias("subreddit")))
    pairs = cut_lineage(overlaps(members).select("subreddit_a", "subreddit_b", "jaccard"))
    both_ways = pairs.union(pairs.select("subreddit_b", "subreddit_a", "jaccard")).toDF("subreddit", "candidate", "jaccard")
    never = names.join(banned, F.col("subreddit") == F.col("display_name")).select(F.col("number").alias("candidate"))
    memberships = cut_lineage(members.groupBy("author").agg(F.collect_list("subreddit").alias("subreddits")))
    best = best_candidates(memberships, both_ways.join(never, "candidate", "left_anti"), names.count(), top)
    rank = F.row_number().over(Window.partitionBy("author").orderBy(F.desc("score"), "number"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).join(names, "number").select("author", "rank", "subreddit", "score")


def subreddit_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five further subreddits for each author; banned ones are never recommended."""
    banned = spark.read.parquet(table_path(tables_dir, "subreddits")).where("status = 'banned'")
    return recommend(cut_lineage(contributions(spark, tables_dir)), banned)


def author_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the authors who began commenting in one week still comment in each later week."""
    days = F.floor(F.col("created_utc") / 86_400)
    monday = F.date_from_unix_date((days - F.pmod(days + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    active = cut_lineage(
        current_comments(spark, tables_dir).select(author_or_null().alias("author"), monday.alias("week"))
        .where("author is not null and week is not null").distinct()
    )
    began = active.groupBy("author").agg(F.min("week").alias("cohort_week"))
    sizes = began.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    counts = active.join(began, "author").groupBy("cohort_week", "week").agg(F.count("*").alias("authors"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week", "authors", "cohort_size", (F.col("authors") / F.col("cohort_size")).alias("retention")
    )


def subreddit_keywords(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The words that set each subreddit's comments apart from those of the others."""
    comments = current_comments(spark, tables_dir).where("subreddit is not null and body not in ('[deleted]', '[removed]')")
    words = F.array_distinct(F.regexp_extract_all(F.lower("body"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    counts = cut_lineage(comments.select("subreddit", F.explode(words).alias("word")).groupBy("subreddit", "word").agg(F.count("*").alias("comments")))
    spread = counts.groupBy("word").agg(F.count("*").alias("spread"))
    subreddits = counts.agg(F.count_distinct("subreddit")).scalar()
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("comments") * F.log(subreddits / F.col("spread")), 6)).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("subreddit").orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("subreddit", "rank", "word", "comments", "spread", "score")


# The same results stated in DuckDB SQL, for tests.
CONTRIBUTIONS_SQL = f"""
SELECT DISTINCT author, subreddit
FROM (SELECT author, subreddit FROM ({CURRENT_POSTS_SQL}) UNION ALL SELECT author, subreddit FROM ({CURRENT_COMMENTS_SQL}))
WHERE author <> '[deleted]' AND subreddit IS NOT NULL
"""

SUBREDDIT_OVERLAP_SQL = f"""
WITH c AS MATERIALIZED ({CONTRIBUTIONS_SQL}),
n AS (SELECT subreddit, count(*) AS authors FROM c GROUP BY subreddit),
p AS (SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared_authors
      FROM c a JOIN c b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL)
SELECT subreddit_a, subreddit_b, shared_authors, x.authors AS authors_a, y.authors AS authors_b,
       shared_authors / (x.authors + y.authors - shared_authors) AS jaccard
FROM p JOIN n x ON x.subreddit = subreddit_a JOIN n y ON y.subreddit = subreddit_b
"""

SUBREDDIT_RECOMMENDATIONS_SQL = f"""
WITH o AS MATERIALIZED ({SUBREDDIT_OVERLAP_SQL}), c AS MATERIALIZED ({CONTRIBUTIONS_SQL}),
j AS (SELECT subreddit_a AS s, subreddit_b AS t, jaccard FROM o UNION ALL SELECT subreddit_b, subreddit_a, jaccard FROM o),
r AS (SELECT author, t AS subreddit, round(sum(jaccard), 9) AS score FROM c JOIN j ON s = subreddit GROUP BY author, t)
SELECT author, row_number() OVER (PARTITION BY author ORDER BY score DESC, subreddit) AS rank, subreddit, score FROM r
WHERE score > 0 AND NOT EXISTS (SELECT 1 FROM c WHERE c.author = r.author AND c.subreddit = r.subreddit)
  AND NOT EXISTS (SELECT 1 FROM subreddits b WHERE b.display_name = r.subreddit AND b.status = 'banned')
QUALIFY rank <= 5
"""

AUTHOR_RETENTION_COHORTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT author, date_trunc('week', to_timestamp(created_utc) AT TIME ZONE 'UTC')::DATE AS week
  FROM ({CURRENT_COMMENTS_SQL}) WHERE author <> '[deleted]' AND created_utc IS NOT NULL
),
f AS (SELECT author, min(week) AS cohort_week FROM a GROUP BY author),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week)
SELECT cohort_week, week, count(*) AS authors, cohort_size, count(*) / cohort_size AS retention
FROM a JOIN f USING (author) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""

SUBREDDIT_KEYWORDS_SQL = f"""
WITH w AS (
  SELECT subreddit, unnest(list_distinct(regexp_extract_all(lower(body), '[\\p{{L}}\\p{{M}}\\p{{N}}]+'))) AS word
  FROM ({CURRENT_COMMENTS_SQL}) WHERE subreddit IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
),
c AS (SELECT subreddit, word, count(*) AS comments FROM w GROUP BY ALL),
s AS (SELECT word, count(*) AS spread FROM c GROUP BY word),
r AS (SELECT subreddit, word, comments, spread,
             round(comments * ln((SELECT count(DISTINCT subreddit) FROM c) / spread), 6) AS score FROM c JOIN s USING (word))
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word) AS rank, word, comments, spread, score
FROM r WHERE score > 0 QUALIFY rank <= 10
"""
