"""The corpus operators applied to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketide.llm import (
    chat, decontaminate, language, licenses, mixture, near_duplicates, passages, quality, ranking, secrets, surrogates,
    turn_repair, urls,
)
from laketide.llm.common import stored
from laketide.session import new_path

#: Hosts (with their subdomains) and folders whose pages are allowed or blocked.
URL_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, symbol and repetition measures of every document, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = quality.trusted_documents(_table(spark, tables_dir, "labels"))
    return quality.judge(docs, quality.fit_log_ratios(docs, trusted)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score",
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    index = stored(decontaminate.index_documents(docs), "word-index")
    found = decontaminate.search_index(index, _table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
        F.size("near_items").cast("bigint").alias("n_near_items"),
    )


def secret_scan(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """The secrets of every document, from a ledger that scans each distinct content once.

    With ``ledger_path``, the ledger lasts there, and a later run scans only
    contents that no run has seen. Without it, a new ledger is begun and the
    whole table is scanned.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = secrets.update_ledger(docs, ledger_path or new_path(spark, "secret-ledger"))
    spans = F.col("spans")
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return secrets.findings_by_version(docs, ledger).select(
        "document.doc_id",
        *(F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.spans_text(of("assign", "access", "hex")), 256).alias("base_sha256"),
        secrets.spans_text(spans).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, of which the least id is kept."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"))


def target_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling probability of every document, so that the sample meets target token shares."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return mixture.mix(docs).select(
        "document.doc_id", "document.source", "document.lang", "topic", "n_tokens", "probability", "sampled"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document less the passages of 50 words and more that an earlier document has."""
    kept = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.predict(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases of every document, and the licenses its notices name."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    starts = F.transform("phrases", lambda p: p["start"])
    labels = lambda *found: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(f, lambda p: p["label"]) for f in found)))), ",")
    return licenses.find_licenses(docs, licenses.word_rarity(docs)).select(
        "document.doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("phrases").alias("base_labels"), labels("phrases", "notices").alias("labels"),
        F.coalesce(F.array_max(F.transform(F.concat("phrases", "notices"), lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and read turns and trained text back from the result."""
    read = chat.format_conversations(turns).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.trained_text(F.col("formatted"), F.col("trained")).alias("loss"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def surrogate_texts(spark: SparkSession, tables_dir: str, key: str = "corpus-1") -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key).select("document.doc_id", "text", "n_entities", "kinds")


def conversation_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Counts of each conversation's faults, its cheapest edits by letter, and a digest of the repaired turns."""
    numbers = F.array_compact(F.transform("rows", lambda r: r["turn"]))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    of = lambda kind: F.size(F.filter("faults", lambda f: f == kind)).cast("bigint").alias(kind)
    n_pairs = F.greatest(F.size("rows") - 1, F.lit(0))
    initials = F.zip_with(
        F.slice("rows", 1, n_pairs), F.slice("rows", 2, n_pairs), lambda x, y: F.concat(F.left(x["role"], F.lit(1)), F.left(y["role"], F.lit(1)))
    )
    lines = F.array_join(F.transform("repaired", lambda r: F.concat(r["role"], F.lit(":"), r["text"])), "\n")
    return turn_repair.repair_conversations(turns, conversations).select(
        "conv_id", F.coalesce(gaps, F.lit(0)).cast("bigint").alias("gaps"), of("blank"), of("duplicate"), of("truncated"),
        F.size(F.filter(initials, lambda i: ~i.isin("su", "ua", "au"))).cast("bigint").alias("illegal"),
        "cost", F.array_join(F.transform("edits", lambda e: e["edit"]), "").alias("audit"), F.sha2(lines, 256).alias("repaired_sha256"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranking.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def judged_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page is allowed or blocked by its address."""
    rule = lambda values: F.struct(*(F.lit(v).alias(name) for name, v in zip(("host", "path", "verdict"), values, strict=True)))
    rules = spark.range(1).select(F.inline(F.array(*map(rule, URL_RULES))))
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge(pages, rules).select("page.page_id", "host", "path", "rule", "verdict")
