"""Prepare a training corpus: filter, deduplicate, decontaminate, redact and mix documents.

Each stage takes (spark, docs, tables_dir) and returns the documents it
keeps; the result is written as Parquet and read again as the next stage's
input. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketide.llm import decontaminate, mixture, near_duplicates, quality, secrets
from laketide.llm.common import PLAIN_WORD, stored, without


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject, those without text among them."""
    trusted = quality.trusted_documents(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.judge(docs, quality.fit_log_ratios(docs, trusted)).where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop all but the first document of every group of near-duplicates.

    Near-duplicates share at least 80 % of their five-word sequences.
    """
    return without(docs, near_duplicates.near_duplicates(docs, similarity=80, shingle=5).where("not kept"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark.

    Items shorter than a passage are left out: a few common words in a row say
    nothing about where a document comes from. Null texts contain nothing.
    """
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    benchmark = benchmark.where(F.regexp_count("text", F.lit(PLAIN_WORD)) >= decontaminate.WINDOW)
    return decontaminate.find_benchmark(docs, benchmark).where(F.size("spans") == 0).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay, and null texts stay null."""
    ledger = stored(secrets.scan_unseen(docs), "secret-ledger")
    found = secrets.findings_by_version(docs, ledger)
    text = secrets.redacted(F.col("document.text"), F.col("spans"))
    changed = {"text": text.alias("text")}
    if "n_chars" in docs.columns:
        size = F.when(F.size("spans") > 0, F.length(text).cast(docs.schema["n_chars"].dataType))
        changed["n_chars"] = F.coalesce(size, F.col("document.n_chars")).alias("n_chars")
    return found.select(*(changed.get(c, F.col("document")[c].alias(c)) for c in docs.columns))


def sample_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target weights.

    Adds ``topic``, ``n_tokens`` and ``probability``, in place of columns of these names.
    """
    added = ["topic", "n_tokens", "probability"]
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return mixture.mix(docs).where("sampled").select(*kept, *added)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", redact_secrets),
    ("target mixture", sample_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
