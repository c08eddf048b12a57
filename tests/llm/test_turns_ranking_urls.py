"""Conversation repair, ranking and web address rules against plain Python versions.

All turns, documents, items and addresses here are made up.
"""

import hashlib
import math
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from laketide.llm import ranking, turn_repair, urls
from laketide.llm.jobs import URL_RULES, conversation_repairs

TURNS = "conv_id bigint, turn bigint, role string, text string"


# ------------------------------------------------------------ conversations


def repaired(rows):
    """Fault counts, cost, edits and digest of one conversation, by trying all useful edits."""
    space = lambda v: " " if v is None else v
    rows = sorted(((t, space(r), space(x)) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    faults = []
    for i, (_, role, text) in enumerate(rows):
        text = text.strip(" \t\n\x0b\x0c\r")
        earlier = any((role, rows[i][2]) == r[1:] for r in rows[:i])
        faults.append("blank" if not text else "duplicate" if earlier else "truncated" if text[-1] not in ".!?" else None)

    @cache
    def best(i, roles, inserted=0):
        """Least (cost, edits, lines) for the rows from i, after the last roles given."""
        options = [(0, "", ())] if i == len(rows) and roles in ("", "a") else []
        due = "a" if roles == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]

        def add(cost, edit, line, rest):
            if rest:
                options.append((cost + rest[0], edit + rest[1], line + rest[2]))

        if inserted < 3:
            add(3, "I", (name + ":",), best(i, due, inserted + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(4, "D", (), best(i + 1, roles))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                if role[0] == due or (role[0] == "s" and roles == ""):
                    add(extra, "K", (f"{role}:{text}",), best(i + 1, role[0]))
                add(3 + extra, "R", (f"{name}:{text}",), best(i + 1, due))
        return min(options, default=None)

    cost, edits, lines = best(0, "")
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][0] + b[1][0] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(k) for k in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    texts = ["Yes.", "No!", "and then", "", " \n", None, "Why?", "tail. \t", "Übung."]
    roles = ["user", "assistant"] * 4 + ["system", None, "tool"]
    rows = [
        (c, rng.choice([*range(7), None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.5 else f"{rng.random()}.")
        for c in range(400) for _ in range(rng.randrange(1, 9))
    ]
    got = {r[0]: tuple(r)[1:] for r in conversation_repairs(spark.createDataFrame(rows, TURNS)).collect()}
    for conv in {r[0] for r in rows}:
        assert got[conv] == repaired([r[1:] for r in rows if r[0] == conv]), [r for r in rows if r[0] == conv]


def test_long_conversation_and_those_without_rows(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(30_001)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("rows", F.lit("x"))
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id bigint")
    got = {r["conv_id"]: r for r in conversation_repairs(turns, ids).collect()}
    assert (got[1]["cost"], got[1]["audit"]) == (3, "K" * 30_001 + "I")
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert conversation_repairs(spark.createDataFrame([], TURNS)).collect() == []


def test_costs_are_kept_at_few_places():
    calls = []

    def counted(turn, after):
        calls.append(turn)
        return turn_repair.costs_before(turn, after)

    assert turn_repair.cheapest_edits("ua" * 5000, counted)[0] == 0
    assert len(calls) == 20_000  # once backward, once again while walking forward


# ------------------------------------------------------------------ ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER_ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, top):
    terms = lambda text: TERM.findall((text or "").translate(LOWER_ASCII))
    held = [(i, terms(t)) for i, t in docs if terms(t)]
    n_docs, length = len(held), sum(len(t) for _, t in held)
    found = []
    for item, text in items:
        scores = []
        for doc, words in held:
            relative = 100 - 90 + 90 * len(words) * n_docs // length
            score = 0
            for term in set(terms(text)):
                df = sum(term in w for _, w in held)
                tf = words.count(term)
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (1_000_000_000 * tf // (1000 * tf + 8 * relative))
            if score:
                scores.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize("block_bytes", [ranking.BLOCK_BYTES, 60])
def test_ranking_matches_the_plain_formula(spark, block_bytes):
    rng = random.Random(3)
    words = ["the", "The", "Élan", "élan", "x1", "don't", "a_b", "猫", "of\u00a0it", *(f"w{i}" for i in range(60))]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(words) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(120)] + [(200, None), (201, " .,"), (202, text(40_000))]
    docs += [(300 + i, docs[0][1]) for i in range(15)]  # equal texts tie
    items = [(i, text(12)) for i in range(8)] + [(8, docs[0][1]), (9, None), (10, "--"), (11, "unheard")]
    got = ranking.rank_documents(
        spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5).withColumn("score", F.lit("x")),
        spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block_bytes,
    )
    assert sorted(map(tuple, got.collect())) == sorted(ranked(docs, items, 10))


def test_ranking_of_nothing(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    none = some.limit(0)
    assert ranking.rank_documents(none, some.withColumnRenamed("doc_id", "item_id")).collect() == []
    assert ranking.rank_documents(some, none.withColumnRenamed("doc_id", "item_id")).collect() == []


# ------------------------------------------------------------ web addresses


def judged(url, rules, words):
    rest = url.partition("://")[2] if url else ""
    rest = re.split(r"[?#]", rest)[0]
    host = rest.partition("/")[0].translate(LOWER_ASCII)
    path = rest[len(host):]
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])] if host else []
    if fits:
        rule = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2]))
        return host, path, rule[0] + rule[1], rule[2]
    return host, path, None, "block" if set(re.split("[^a-z0-9]+", host)) & set(words) else "allow"


def test_addresses_are_judged_by_the_longest_rule(spark):
    addresses = [
        None, "", "no scheme.net/", "http://", "http:///path", "http://a.net", "http://a.net/", "HTTP://A.Example.NET/en/x?q=/de/", "x://example.net/EN/",
        "https://notexample.com/de/", "https://example.com/de/1#top", "https://example.com?x=/de/", "http://sub.org/fr/", "http://org/fr/", "http://net/x",
        "http://free-bets.example.com/en/", "http://free-bets.example.net/en/", "http://alphabets.example.com/", "http://x.net:80/", "http://über.net/é",
        "http://" + "a." * 50_000 + "net/" + "b" * 50_000, "http://e.com/page/1", "http://e.com/page/12", "http://a/b://c.net/",
    ]
    more = [(f"host{i}.com", f"/{'p' * (i % 7)}", "block") for i in range(3000)] + [("e.com", "/page/1", "block"), ("e.com", "/page/1", "allow")]
    addresses += [f"http://www.host{i}.com/{'p' * (i % 5)}/x" for i in range(200)]
    pages = spark.createDataFrame([(i // 2, u, 1) for i, u in enumerate(addresses + addresses[:5])], "page_id int, url string, verdict int")
    for rules in (URL_RULES, URL_RULES + more, []):
        got = urls.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
        expected = [(u, *judged(u, rules, urls.BLOCKED_WORDS)) for u in addresses + addresses[:5]]
        assert sorted(((r["page"]["url"], *r[1:]) for r in got), key=str) == sorted(expected, key=str)


def test_filter_passes_few_unlisted_keys(spark):
    listed = spark.range(5000).select(F.concat(F.lit("h"), "id").alias("host"), F.lit("/").alias("path"))
    blocks = 5000 // urls.KEYS_PER_BLOCK + 1
    block, bits = urls._place(blocks)
    passed = lambda keys: keys.where(F.get(urls._filter_blocks(listed, blocks).scalar(), block.cast("int")).bitwiseAND(bits) == bits).count()
    assert passed(listed) == 5000
    assert passed(listed.withColumn("path", F.lit("/x"))) < 250
