"""The corpus operators on small tables made for the tests, against plain Python versions.

All texts, credentials, personal data and chat turns here are made up.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from laketide.llm import (
    chat, decontaminate, language, licenses, mixture, near_duplicates, passages, quality, secrets, surrogates,
)
from laketide.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, words int, score int, kept int"


def _prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = _prose(1, 300)
    changed = base.split()
    changed[150] = "changed"
    return {
        0: base, 1: base, 2: " ".join(changed), 3: _prose(2, 200), 4: None, 5: "", 6: " \n\t", 7: "one", 8: "One",
        9: _prose(3, 100) + " " + " ".join(base.split()[40:120]), 10: "a b c " * 40, 11: _prose(4, 20_000, 5_000),
        12: _prose(5, 49), 13: "Übung é x 猫 " * 20,
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like those that operators add must not get in their way."""
    return spark.createDataFrame([(i, t, "en", "s", 1, 2, 3) for i, t in texts.items()], SCHEMA)


def test_quality_measures(docs, texts):
    got = {r["document"]["doc_id"]: r for r in quality.judge(docs, [0.0] * quality.BUCKETS).collect()}
    for i, text in texts.items():
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = {w for w in windows if windows.count(w) > 1} if len(words) < 1000 else None
        row = got[i]
        assert row["n_words"] == len(words)
        if seen is not None:
            repeated = len({p for k, w in enumerate(windows) if w in seen for p in range(k, k + 3)})
            assert row["n_repeat_words"] == repeated
            assert row["base_failed"] == (len(words) < 50 or 2 * repeated > len(words))
            assert row["kept"] == (not row["base_failed"])


def test_quality_prefers_trusted_text(spark):
    good, bad = [_prose(i, 80) for i in range(40)], [_prose(i, 80).replace("w", "junk") for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id bigint, text string")
    ratios = quality.fit_log_ratios(docs, docs.where("doc_id < 20"))
    kept = {r[0] for r in quality.judge(docs, ratios).where("kept").select("document.doc_id").collect()}
    assert kept == set(range(40))
    assert max(map(abs, quality.fit_log_ratios(docs, docs.limit(0)))) < 1e-9  # nothing trusted, nothing preferred


def test_near_duplicates(docs):
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    same = {1: 0, 2: 0, 8: 7}
    assert got == {i: same.get(i, i) for i in range(14)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_pipeline_drops_copies_that_share_80_percent_of_five_word_sequences(spark):
    base, scattered = _prose(30, 300), _prose(31, 300).split()
    edited = scattered[:]
    for i in range(20, 300, 35):  # 8 words: 0.85 on three-word sequences, 0.76 on five-word ones
        edited[i] = f"edited{i}"
    rows = [(0, base), (1, base + " " + _prose(32, 60)), (2, " ".join(scattered)), (3, " ".join(edited))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 2, 3}


@pytest.mark.parametrize("similarity,rows", [(0.85, 6), (0.8, 5)])
def test_pairs_at_the_threshold_share_a_band(similarity, rows):
    assert near_duplicates.rows_per_band(similarity) == rows


def test_near_duplicates_of_a_cluster_in_many_blocks(spark):
    rng = random.Random(5)
    base, rows = _prose(20, 150).split(), []
    for i in range(60):  # copies drift apart, so that many are linked only through others
        for _ in range(i % 3):
            base[rng.randrange(len(base))] = f"x{rng.randrange(999)}"
        rows.append((rng.randrange(10**9), " ".join(base)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = {i: i for i, _ in rows}
    sets = {i: set(near_duplicates.shingle_set(t).tolist()) for i, t in rows}
    for _ in rows:
        for i in sets:
            linked = (j for j in sets if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]))
            expected[i] = min(expected[j] for j in linked)
    for size in (400, 2_000, 1_000_000):
        got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, block_shingles=size).collect()}
        assert got == expected


def test_spanning_links_match_brute_force():
    rng = random.Random(0)
    base = _prose(9, 120).split()
    texts = [" ".join("x%d" % rng.randrange(99) if rng.random() < rate else w for w in base) for rate in [0.0, 0.01, 0.03, 0.05] * 8]
    sets = [near_duplicates.shingle_set(t) for t in texts]
    import numpy as np

    sketches = np.stack([np.frombuffer(near_duplicates.odd_sketch(near_duplicates.min_hashes(s)), np.uint8) for s in sets])
    group = list(range(len(sets)))

    def root(of, i):
        return i if of[i] == i else root(of, of[i])

    expected, found = group[:], group[:]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            both = len(set(a.tolist()) & set(b.tolist()))
            if 100 * both >= 85 * (len(a) + len(b) - both):
                expected[max(root(expected, i), root(expected, j))] = min(root(expected, i), root(expected, j))
    for i, j in near_duplicates.spanning_links(sets, sketches, 85):
        found[max(root(found, i), root(found, j))] = min(root(found, i), root(found, j))
    assert [root(found, i) for i in group] == [root(expected, i) for i in group]


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a != 30")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 0 if i <= 30 else 31 for i in range(61)}


@pytest.mark.parametrize("shard_words", [0, 100_000])
def test_repeated_passages(docs, texts, shard_words):
    first, words = {}, {i: (t or "").encode().split() for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    for row in passages.remove_repeated_passages(docs, shard_words=shard_words).collect():
        own = words[row["doc_id"]]
        gone = {p for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < row["doc_id"] for p in range(k, k + 50)}
        assert row["n_removed"] == len(gone)
        assert row["text"].encode() == b" ".join(w for p, w in enumerate(own) if p not in gone)


def test_benchmark_passages(spark, docs, texts):
    item, short = " ".join(texts[3].split()[20:45]), " ".join(texts[12].split()[5:9])
    benchmark = spark.createDataFrame([("b2", item.upper()), ("a", short), ("none", ""), ("null", None)], "item_id string, text string")
    for block_words in (10, 1_000_000):  # one block for each item, and one for all
        found = decontaminate.find_benchmark(docs, benchmark, block_words=block_words).where(F.size("spans") > 0)
        got = {r["document"]["doc_id"]: (r["items"], [tuple(s) for s in r["spans"]]) for r in found.collect()}
        assert got[3] == (["b2"], [(20, 45)]) and got[12] == (["a"], [(5, 9)])
        assert set(got) == {3, 12}


def test_benchmark_proximity(spark, texts):
    words = texts[3].split()[:10]
    docs = spark.createDataFrame([(1, " ".join(words[:5] + ["extra"] + words[5:]))], "doc_id bigint, text string")
    row = decontaminate.find_benchmark(docs, spark.createDataFrame([(7, " ".join(words))], "item_id int, text string")).first()
    assert row["items"] == [] and row["near_items"] == ["7"]


def test_secrets_are_scanned_once_and_redacted(spark):
    key = "AKIA" + "ABCDEFGH12345678"
    rows = [(1, f"é token = 'abcdef99' and {key}."), (2, f"é token = 'abcdef99' and {key}."), (3, "password: abc"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    ledger = secrets.scan_unseen(docs)
    assert ledger.count() == 3
    later = docs.union(spark.createDataFrame([(5, "new")], docs.schema))
    assert secrets.scan_unseen(later, ledger).count() == 1
    found = secrets.findings_by_version(docs, ledger)
    got = {r[0]: (r[1], r[2]) for r in found.select(
        "document.doc_id", secrets.spans_text(F.col("spans")), secrets.redacted(F.col("document.text"), F.col("spans"))).collect()}
    start = rows[0][1].index("AKIA")
    assert got[1] == got[2] == (f"assign:2:19,access:{start}:{start + 20}", "é [secret]' and [secret].")
    assert got[3] == ("", "password: abc") and got[4] == ("", None)


def test_licenses(spark):
    rows = [(1, "x MIT License and the Apache License, Version 2.0"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, "license mit")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r["document"]["doc_id"]: r for r in licenses.find_licenses(docs, licenses.word_rarity(docs)).collect()}
    assert [(p["start"], p["label"]) for p in got[1]["phrases"]] == [(1, "mit"), (5, "apache")]
    assert [p["label"] for p in got[2]["notices"]] == ["cc-by-nc-4.0"] and not got[2]["phrases"]
    assert got[3]["n_words"] == 0 and not got[4]["phrases"] + got[4]["notices"]


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "a<|im_end|>\nb"), (1, 1, "assistant", "<\\|x <|im_next|>"), (1, 2, "assistant", "é\\"), (1, 3, None, None),
             (2, 5, "assistant", ""), (2, None, "system", "first")]
    out = chat.format_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    f = F.col("formatted")
    got = {r[0]: (r[1], r[2]) for r in out.select("conv_id", chat.read_turns(f), chat.trained_text(f, F.col("trained"))).collect()}
    assert [tuple(t) for t in got[1][0]] == [(role or "", text or "") for _, _, role, text in turns[:4]]
    assert got[1][1] == turns[1][3] + turns[2][3]
    assert [tuple(t) for t in got[2][0]] == [("system", "first"), ("assistant", "")] and got[2][1] == ""


def test_surrogates(spark):
    a = "Mail jo.do@corp.example.com or +1 (555) 010-9999, from 192.0.2.7; Frau Anna Schmidt"
    docs = spark.createDataFrame([(1, a), (2, "see JO.DO@corp.example.com, Herr Иванов"), (3, None), (None, a), (5, "plain 12")], "doc_id bigint, text string")
    out = [(r["document"]["doc_id"], r["text"], r["n_entities"]) for r in surrogates.replace_personal_data(docs, "k").collect()]
    got = {i: t for i, t, _ in out}
    assert got[1] == got[None] and got[3] is None and got[5] == "plain 12"
    assert not any(x in got[1] for x in ("jo.do", "010-9999", "192.0.2.7", "Schmidt")) and "+1 (" in got[1] and "Frau " in got[1]
    assert got[1].split()[1] == got[2].split()[1].rstrip(",")
    assert {n for i, _, n in out if i == 1} == {4}


def test_surrogates_for_phones_and_names_of_many_forms(spark):
    """Numbers and names are made up for the test."""
    found = ["+49 30 1234567", "+33 1 23 45 67 89", "+34 612 345 678", "Mr O'Neil", "Frau Anna-Lena von Berg", "Señora Eva Ruiz Gil", "Mr Smith"]
    docs = spark.createDataFrame([(1, "; ".join(found) + "'s car, +5 10 20")], "doc_id bigint, text string")
    row = surrogates.replace_personal_data(docs, "k").first()
    assert row["n_entities"] == len(found) and row["kinds"] == "person:4,phone:3" and row["text"].endswith("'s car, +5 10 20")
    assert not any(x in row["text"] for x in ("1234567", "23 45", "345 678", "Neil", "Lena", "Berg", "Ruiz", "Gil", "Smith"))


def test_surrogates_keep_persons_and_families_together(spark):
    """Names and numbers are made up for the test."""
    text = "Frau Anna Schmidt met Herr Karl Braun. Frau Schmidt said that Schmidt, Karl and Anna Schmidt know Mary Braun. Call 030 1234567 or 020 7946 0018."
    docs = spark.createDataFrame([(1, text), (2, "Herr Schmidt came; schmidts did not, on 01.02.2024 at 0.123 456789")], "doc_id bigint, text string")
    got = {r["document"]["doc_id"]: r["text"] for r in surrogates.replace_personal_data(docs, "k").collect()}
    assert not any(x in got[1] for x in ("Anna", "Schmidt", "Karl", "Braun", "Mary", "1234567", "7946"))
    words = got[1].replace(",", "").replace(".", "").split()
    anna, schmidt, karl, braun = words[1], words[2], words[5], words[6]
    assert words[3:5] == ["met", "Herr"] and len({anna, schmidt, karl, braun}) == 4
    assert words[7:19] == ["Frau", schmidt, "said", "that", schmidt, karl, "and", anna, schmidt, "know", words[17], braun]
    assert got[2] == f"Herr {schmidt} came; schmidts did not, on 01.02.2024 at 0.123 456789"


def test_surrogate_names_never_run_out(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "SYLLABLES", {"latin": ("bar",), "cyrillic": ("бар",)})
    names = spark.createDataFrame([("Jones", "family"), ("Smith", "family"), ("Miller", "family")], "name string, kind string")
    assert surrogates.draw_surrogates(names, "k").select("surrogate").distinct().count() == 3


def test_language_held_out(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(12)), lang)
            for i in range(200) for lang, parts in [(("aa", ["the", "ing", "was"]), ("bb", ["der", "und", "sch"]))[i % 2]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "aa")], "doc_id bigint, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(docs, language.fit(docs.where("doc_id < 100"))).collect()}
    assert all(got[i] == lang for i, _, lang in rows) and got[900] == got[901] == "und"
    assert language.fit(docs.limit(0)) is None and language.predict(docs, None).where("lang_pred != 'und'").isEmpty()


def test_mixture_meets_targets(spark):
    cells = spark.createDataFrame([("a", "x", 60), ("a", "y", 20), ("b", "x", 10), ("b", "y", 10)], "source string, lang string, tokens int")
    even = {m: spark.createDataFrame([(v, 1.0) for v in vs], f"{m} string, target double") for m, vs in {"source": "ab", "lang": "xy"}.items()}
    fitted = {(r["source"], r["lang"]): r["fitted"] for r in mixture.fit_cells(cells, even).collect()}
    assert abs(fitted["a", "x"] + fitted["a", "y"] - 0.5) < 1e-3 and abs(fitted["a", "x"] + fitted["b", "x"] - 0.5) < 1e-3
    docs = spark.createDataFrame([(i, "w " * 10, "en" if i % 2 else None, "s") for i in range(50)], "doc_id bigint, text string, lang string, source string")
    rows = mixture.mix(docs)
    assert rows.count() == 50 and rows.where("probability <= 0 or probability > 1").isEmpty()
    assert mixture.mix(docs.limit(0)).count() == 0




@pytest.mark.parametrize("shard_words", [0, 100_000])
def test_window_across_two_earlier_matches_is_removed_later(spark, shard_words):
    # The third text consists of two known parts; only it tells that the windows between them are known to the fourth.
    first, second = _prose(21, 58).split(), _prose(22, 58).split()
    both = first + second
    texts = [" ".join(first), " ".join(second), " ".join(both), " ".join(both[29:87])]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id bigint, text string")
    got = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeated_passages(docs, shard_words=shard_words).collect()}
    assert got == {1: 0, 2: 0, 3: 116, 4: 58}


def test_surrogates_with_a_very_long_domain_name(spark):
    text = "Write to x@" + "a." * 200_000 + "com now"
    row = surrogates.replace_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), "key").first()
    assert row["kinds"] == "email:1" and row["text"].endswith(".example.org now")


def test_licenses_with_changed_rare_words(spark):
    # Made-up files with usual license headers; in the last, words outside of the key phrase are replaced.
    isc = "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"
    gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or later"
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = [isc, gpl, mit] + [mit.replace(w, "thing") for w in ("obtaining", "associated", "documentation", "files", "person")] + ["the general public"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["document"]["doc_id"]: {n["label"] for n in r["notices"]} for r in licenses.find_licenses(docs, licenses.word_rarity(docs)).collect()}
    assert [got[i] for i in range(8)] == [{"isc"}, {"gpl-3.0"}] + [{"mit"}] * 6
    assert not any(got[i] for i in range(8, len(texts)))


def test_ledger_lasts_between_runs(spark, tmp_path):
    # Made-up credentials.
    path = str(tmp_path / "ledger")
    versions = lambda *texts: spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    size = lambda: spark.read.parquet(path).count()
    secrets.update_ledger(versions("password = abcdef123", "clean", "clean", None), path)
    assert size() == 3
    secrets.update_ledger(versions("clean", "password = abcdef123"), path)
    assert size() == 3
    docs = versions("token: zzzzzzz9", "clean", "password = abcdef123")
    ledger = secrets.update_ledger(docs, path)
    assert size() == 4
    found = {r["document"]["doc_id"]: len(r["spans"]) for r in secrets.findings_by_version(docs, ledger.union(ledger)).collect()}
    assert found == {0: 1, 1: 0, 2: 1}
    secrets.update_ledger(docs, path, secrets.RULES[:1])  # other rules: everything again
    assert size() == 7


def test_mixing_to_given_targets(spark):
    rows = [(i, "w " * 50, "en" if i % 4 else "de", f"s{i % 2}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    target = lambda name, shares: spark.createDataFrame(list(shares.items()), f"{name} string, target double")
    mixed = mixture.mix(docs, targets={"source": target("source", {"s0": 0.8, "s1": 0.2})})
    expected = {r["source"]: r["n"] for r in mixed.groupBy("document.source").agg(F.sum(F.col("n_tokens") * F.col("probability")).alias("n")).collect()}
    assert abs(expected["s0"] / sum(expected.values()) - 0.8) < 0.001
    # "de" occurs in s0 only, so it cannot have more than that source.
    with pytest.raises(ValueError, match="target"):
        mixture.mix(docs, targets={"source": target("source", {"s0": 0.2, "s1": 0.8}), "lang": target("lang", {"de": 0.7, "en": 0.3})})


def test_index_gives_what_a_single_search_finds(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(decontaminate, "SEGMENT_BYTES", 1000)  # several segments
    items = [(1, " ".join(texts[0].split()[20:60])), (2, "one"), (3, " ".join(texts[3].split()[5:30])), (4, None), (5, "w1 " + " ".join(texts[11].split()[100:112]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    columns = ["n_words", "spans", "items", "near_items"]
    key = lambda r: (r[0], str(r))
    expected = sorted(decontaminate.find_benchmark(docs, benchmark).select("document.doc_id", *columns).collect(), key=key)
    index = decontaminate.index_documents(docs.repartition(3)).persist()
    assert index.where("word is null").count() > 3
    for block_words in (1_000_000, 10):  # the benchmark in one block, and in several
        got = decontaminate.search_index(index, benchmark, block_words=block_words).select("doc_id", *columns)
        assert sorted(got.collect(), key=key) == expected
    assert decontaminate.search_index(index, benchmark.limit(0)).where("size(items) > 0").count() == 0
    assert decontaminate.search_index(decontaminate.index_documents(docs.limit(0)), benchmark).count() == 0
