"""Author and subreddit relations against SQL and direct solutions."""

import random

import duckdb
import numpy as np
import pytest

from laketide.operators.graph import influence
from laketide.plans import communities, posts_table

TABLES = ("comment_msgs", "post_msgs", "posts_current", "post_removals", "subreddits")
CASES = [
    (communities.subreddit_overlap, communities.SUBREDDIT_OVERLAP_SQL),
    (communities.subreddit_recommendations, communities.SUBREDDIT_RECOMMENDATIONS_SQL),
    (communities.author_retention_cohorts, communities.AUTHOR_RETENTION_COHORTS_SQL),
    (communities.subreddit_keywords, communities.SUBREDDIT_KEYWORDS_SQL),
    (posts_table.post_score_history, posts_table.POST_SCORE_HISTORY_SQL),
]


def _rows(rows):
    plain = lambda v: round(v, 6) if isinstance(v, float) else v.replace(tzinfo=None) if hasattr(v, "hour") else v
    return sorted((tuple(map(plain, r)) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_sql(spark, data_dir, scale, job, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{scale}/{t}.parquet'")
    assert _rows(job(spark, f"{data_dir}/{scale}").collect()) == _rows(con.sql(sql).fetchall())


def test_overlap_with_an_author_active_everywhere(spark):
    # Made-up contributions: author 0 is in 150 subreddits, the others in a few.
    rng = random.Random(5)
    rows = {("a0", f"s{s:03}") for s in range(150)} | {(f"a{rng.randrange(1, 40)}", f"s{rng.randrange(150):03}") for _ in range(300)}
    members = {}
    for author, subreddit in rows:
        members.setdefault(subreddit, set()).add(author)
    expected = {
        (a, b): (len(members[a] & members[b]), len(members[a]), len(members[b]))
        for a in members for b in members if a < b and members[a] & members[b]
    }
    got = communities.overlaps(spark.createDataFrame(sorted(rows), "author string, subreddit string"), group=16).collect()
    assert len(got) == len(expected) == 150 * 149 // 2
    assert {(r[0], r[1]): tuple(r)[2:5] for r in got} == expected


def test_recommendations_from_many_blocks(spark, monkeypatch):
    # Made-up contributions, scored in blocks of few authors and subreddits. Many scores are equal.
    rng = random.Random(7)
    rows = {(f"a{rng.randrange(60)}", f"s{int(rng.random() ** 2 * 30)}") for _ in range(220)} | {("a0", f"s{n}") for n in range(25)} | {("alone", "alone")}
    for name, value in {"CANDIDATE_BLOCKS": 4, "BLOCK_CELLS": 200, "BLOCK_AUTHORS": 20, "SCORE_CELLS": 100}.items():
        monkeypatch.setattr(communities, name, value)
    members, own = {}, {}
    for author, subreddit in rows:
        members.setdefault(subreddit, set()).add(author)
        own.setdefault(author, set()).add(subreddit)
    jaccard = {(a, b): len(members[a] & members[b]) / len(members[a] | members[b]) for a in members for b in members}
    expected = {}
    for author, subreddits in own.items():
        scores = {t: round(sum(jaccard[s, t] for s in subreddits), 9) for t in members if t not in subreddits and t != "s1"}
        best = sorted((-score, t) for t, score in scores.items() if score > 0)[:5]
        expected |= {(author, rank): (t, -score) for rank, (score, t) in enumerate(best, 1)}
    contributed = spark.createDataFrame(sorted(rows), "author string, subreddit string")
    recommended = communities.recommend(contributed, spark.createDataFrame([("s1",), ("unknown",)], "display_name string"))
    got = {(r["author"], r["rank"]): (r["subreddit"], r["score"]) for r in recommended.collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()}
    assert all(abs(got[k][1] - expected[k][1]) < 2e-9 for k in expected)
    # No row per author and candidate is exchanged: scores are ranked where they are summed.
    plan = recommended._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "sum(" not in plan


def test_influence_matches_a_direct_solution(spark):
    # A made-up graph with a hub, a pair that only links to each other, and nodes without links.
    rng = random.Random(2)
    links = {(f"n{rng.randrange(40)}", f"n{int(rng.random() ** 3 * 60)}"): rng.randrange(1, 9) for _ in range(200)}
    links |= {("x", "y"): 3, ("y", "x"): 1, ("x", "n0"): 1}
    names = sorted({n for pair in links for n in pair})
    at = {n: i for i, n in enumerate(names)}
    matrix = np.zeros((len(names), len(names)))
    for (source, target), weight in links.items():
        matrix[at[target], at[source]] += weight
    sums = matrix.sum(axis=0)
    matrix = np.where(sums > 0, matrix / np.where(sums > 0, sums, 1), 1 / len(names))
    solution = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix, np.full(len(names), 0.15 / len(names)))
    df = spark.createDataFrame([(s, t, w) for (s, t), w in links.items()], "source string, target string, weight bigint")
    got = {r["node"]: r["influence"] for r in influence(df).collect()}
    assert set(got) == set(names) and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[n] / solution[i] - 1) < 1e-4 for n, i in at.items())


def test_influence_without_links(spark):
    assert influence(spark.createDataFrame([], "source string, target string, weight bigint")).collect() == []
