"""The corpus jobs over whole tables, against plain Python versions of every result column."""

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from laketide.llm import jobs, near_duplicates, urls

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACED, PLAIN = re.compile(r"[^\x20\x09-\x0D]+"), re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def docs(folder):
    return {r["doc_id"]: r["text"] for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows_by_id(df, key="doc_id"):
    rows = [r.asDict() for r in df.collect()]
    assert len({r[key] for r in rows}) == len(rows)
    return {r[key]: r for r in rows}


def check(got, expected):
    """``expected`` holds some columns of every row."""
    assert set(got) == set(expected)
    for key, columns in expected.items():
        assert {c: got[key][c] for c in columns} == columns, key


def test_quality_rules(spark, folder, docs):
    expected = {}
    for i, text in docs.items():
        words, symbols = SPACED.findall(text or ""), re.findall(r"[#*$%&|<>]", text or "")
        lines = [x for x in (text or "").split("\n") if SPACED.search(x)]
        places = defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k : k + 3])].append(k)
        repeated = {p for found in places.values() if len(found) > 1 for k in found for p in range(k, k + 3)}
        expected[i] = {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(symbols), "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated), "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        }
    got = rows_by_id(jobs.quality_rules(spark, folder))
    check(got, expected)
    assert not any(r["kept"] and r["base_failed"] for r in got.values())


def test_license_scan(spark, folder, docs):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    expected = {}
    for i, text in docs.items():
        words = PLAIN.findall((text or "").translate(LOWER))
        found = [(k, label) for phrase, label in phrases.items() for k in range(len(words)) if tuple(words[k : k + len(phrase)]) == phrase]
        starts = [k for k, _ in found]
        expected[i] = {
            "n_words": len(words), "n_base": len(found), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted({label for _, label in found})),
        }
    got = rows_by_id(jobs.license_scan(spark, folder))
    check(got, expected)
    for r in got.values():
        labels = r["labels"].split(",") if r["labels"] else []
        assert labels == sorted(set(labels)) and set(r["base_labels"].split(",")) - {""} <= set(labels) and 0 <= r["score"] <= 1


@pytest.mark.parametrize("shingle,similarity", [(3, 85), (5, 80)])
def test_near_duplicate_groups(spark, folder, docs, shingle, similarity):
    sets = {}
    for i, text in docs.items():
        words = SPACED.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + shingle]) for k in range(max(len(words) - shingle + 1, 1))} if words else set()
    holders, root = defaultdict(list), {i: i for i in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        shared = defaultdict(int)
        for part in sets[i]:
            for j in holders[part]:
                shared[j] += 1
            holders[part].append(i)
        for j, n in shared.items():
            if 100 * n >= similarity * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    expected = {i: {"n_shingles": len(s), "component_id": find(i), "kept": find(i) == i} for i, s in sets.items()}
    if (shingle, similarity) == (3, 85):
        got = jobs.near_duplicate_groups(spark, folder)
    else:  # as the corpus pipeline calls it
        got = near_duplicates.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), similarity=similarity, shingle=shingle)
    check(rows_by_id(got), expected)


def test_secret_scan(spark, folder, docs, tmp_path):
    rules = [
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
        ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
    ]
    expected = {}
    for i, text in docs.items():
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, rule, fits) in enumerate(rules) for m in rule.finditer(text or "") if fits(m))
        base = [f"{kind}:{start}:{end}" for start, _, end, kind in spans]
        expected[i] = {f"n_{kind}": sum(s[3] == kind for s in spans) for kind, *_ in rules} | {"base_sha256": sha256(",".join(base))}
    for _ in range(2):  # the second run finds everything in the ledger
        check(rows_by_id(jobs.secret_scan(spark, folder, str(tmp_path / "ledger"))), expected)


def test_benchmark_passages(spark, folder, docs):
    windows = defaultdict(set)
    for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        words = PLAIN.findall((r["text"] or "").translate(LOWER))
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[k : k + 10])].add(str(r["item_id"]))
    lengths = {len(w) for w in windows}
    expected = {}
    for i, text in docs.items():
        words, hit, items = PLAIN.findall((text or "").translate(LOWER)), set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    items |= windows[tuple(words[k : k + n])]
        expected[i] = {"n_words": len(words), "n_hit": len(hit), "n_items": len(items), "items_sha256": sha256(",".join(sorted(items))), "contaminated": bool(hit)}
    check(rows_by_id(jobs.benchmark_passages(spark, folder)), expected)


def test_repeated_passages(spark, folder, docs):
    first, expected = {}, {}
    for i in sorted(docs):
        words, drop = SPACED.findall(docs[i] or ""), set()
        for k in range(len(words) - 49):
            if first.setdefault(hash(tuple(words[k : k + 50])), i) < i:
                drop.update(range(k, k + 50))
        kept = [w for k, w in enumerate(words) if k not in drop]
        expected[i] = {"n_words": len(words), "n_removed": len(drop), "kept_sha256": sha256(" ".join(kept))}
    check(rows_by_id(jobs.repeated_passages(spark, folder)), expected)


def test_document_languages(spark, folder, docs):
    labels = {r["doc_id"]: r["lang"] for r in pq.read_table(f"{folder}/documents.parquet").to_pylist()}
    got = rows_by_id(jobs.document_languages(spark, folder))
    assert set(got) == set(docs)
    held_out = [r for i, r in got.items() if r["held_out"] and labels[i] is not None and any(c.isalpha() for c in docs[i] or "")]
    assert sum(r["lang_pred"] == labels[r["doc_id"]] for r in held_out) >= 0.95 * len(held_out) > 0
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in docs[i] or "")) and 0 <= r["score"] <= 1 for i, r in got.items())


def test_judged_addresses(spark, folder):
    expected = {}
    for r in pq.read_table(f"{folder}/pages.parquet").to_pylist():
        rest = re.split("[?#]", (r["url"] or "").partition("://")[2])[0]
        host, slash, path = rest.partition("/")
        host, path = host.translate(LOWER), slash + path
        rules = [x for x in jobs.URL_RULES if ("." + host).endswith("." + x[0]) and path.startswith(x[1])]
        rule = max(rules, key=lambda x: len(x[0] + x[1]), default=None)
        verdict = rule[2] if rule else "block" if set(re.split("[^a-z0-9]+", host)) & set(urls.BLOCKED_WORDS) else "allow"
        expected[r["page_id"]] = {"host": host, "path": path, "rule": rule and rule[0] + rule[1], "verdict": verdict}
    check(rows_by_id(jobs.judged_addresses(spark, folder), "page_id"), expected)


def test_target_mixture(spark, folder, docs):
    got = rows_by_id(jobs.target_mixture(spark, folder))
    assert {i: r["n_tokens"] for i, r in got.items()} == {i: len(SPACED.findall(t or "")) for i, t in docs.items()}
    assert all(0 <= r["probability"] <= 1 for r in got.values()) and max(r["probability"] for r in got.values()) == 1
