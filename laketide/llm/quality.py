"""Quality rules: repetition and length limits, then a likelihood ratio of hashed n-grams.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over these buckets are compared: one of trusted documents, one
of the whole corpus. A document's score is the mean log ratio of its
n-grams, so long and short texts compare, and one fixed threshold decides
every document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketide.llm.common import SPACED_WORD, all_matches, text_or_empty

#: Buckets of the hashed n-grams; also the size of the model.
BUCKETS = 16_384
#: At most this many trusted documents train the target multinomial.
TRUSTED_LIMIT = 50_000
#: Documents whose n-grams are this much likelier in the corpus than in trusted text go.
THRESHOLD = -0.1
SYMBOLS = r"[#*$%&|<>]"


def ngram_buckets(hashes: Column) -> Column:
    """Bucket of every word and of every pair of neighbouring words."""
    pairs = F.when(
        F.size(hashes) > 1,
        F.transform(
            F.slice(hashes, F.lit(2), F.size(hashes)),
            lambda h, i: F.pmod(F.xxhash64(F.get(hashes, i), h), F.lit(BUCKETS)).cast("int"),
        ),
    ).otherwise(F.array().cast("array<int>"))
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")), pairs)


def _word_hashes(text: Column) -> Column:
    return F.transform(all_matches(text, SPACED_WORD), lambda w: F.xxhash64(w))


def fit_log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of trusted to corpus probability, for each bucket.

    The corpus side counts every document. The trusted side counts the
    documents named in ``trusted`` (at most ``TRUSTED_LIMIT``, chosen by a
    hash of their id, so the broadcast list has a fixed bound). Trusted counts
    are smoothed towards the corpus; without trusted documents all ratios
    are 0.
    """
    chosen = (
        trusted.select("doc_id").where("doc_id is not null").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_LIMIT)
        .select("doc_id", F.lit(1).alias("trusted"))
    )
    counts = (
        docs.select("doc_id", _word_hashes(text_or_empty()).alias("hashes"))
        .join(F.broadcast(chosen), "doc_id", "left")
        .select(F.explode(ngram_buckets(F.col("hashes"))).alias("bucket"), "trusted")
        .groupBy("bucket")
        .agg(F.count("*").alias("corpus"), F.count("trusted").alias("trusted"))
        .collect()  # one row per bucket at most
    )
    corpus, target = [1.0] * BUCKETS, [0.0] * BUCKETS
    for row in counts:
        corpus[row.bucket] += row.corpus
        target[row.bucket] = float(row.trusted)
    total, seen = sum(corpus), sum(target)
    return [
        math.log((t + BUCKETS * (c / total)) / (seen + BUCKETS) / (c / total))
        for t, c in zip(target, corpus, strict=True)
    ]


def judge(docs: DataFrame, log_ratios: list[float], threshold: float = THRESHOLD) -> DataFrame:
    """Measures and verdict for every document.

    Returns ``document`` (the row as it came, whatever its columns are
    called), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``score`` and ``kept``. A null or
    empty text has no words, scores 0 and fails the base rules.
    """
    model = F.split(F.lit(",".join(map(repr, log_ratios))), ",").cast("array<double>")
    text = F.col("text")
    rows = docs.select(F.struct(*docs.columns).alias("document"), text_or_empty().alias("text"))
    rows = rows.select(
        "document",
        all_matches(text, SPACED_WORD).alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n", -1), lambda line: line.rlike(SPACED_WORD)).alias("lines"),
    )
    rows = rows.select(
        "document", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    measured = ["document", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    h = F.col("hashes")
    rows = rows.select(
        *measured,
        ngram_buckets(h).alias("grams"),
        F.when(
            F.size(h) > 2,
            F.transform(F.slice(h, F.lit(3), F.size(h)), lambda x, i: F.xxhash64(F.get(h, i), F.get(h, i + 1), x)),
        ).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    # Equal windows stand next to each other once sorted; most texts repeat none and skip the sort.
    w = F.col("windows")
    rows = rows.select(
        *measured,
        F.aggregate("grams", F.lit(0.0), lambda total, g: total + F.get(model, g),
                    lambda total: total / F.greatest(F.size("grams"), F.lit(1))).alias("score"),
        F.when(
            F.size(F.array_distinct(w)) < F.size(w),
            F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("window"), i.alias("at")))),
        ).alias("ordered"),
    )
    o = F.col("ordered")
    repeated = F.filter(o, lambda x, i: (
        F.coalesce(F.get(o, i - 1)["window"] == x["window"], F.lit(False))
        | F.coalesce(F.get(o, i + 1)["window"] == x["window"], F.lit(False))
    ))
    rows = rows.select(*measured, "score", F.sort_array(F.transform(repeated, lambda x: x["at"])).alias("at"))
    at = F.col("at")
    covered = F.aggregate(
        F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, n: total + n,
    )
    rows = rows.select(*measured, "score", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    rows = rows.withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    # A filter on a column that depends on the row's place stays above these steps; else Spark
    # would copy all of them into the filter, several times over.
    verdict = ~F.col("base_failed") & (F.col("score") >= threshold)
    return rows.withColumn("kept", verdict & (F.monotonically_increasing_id() >= 0))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Ids of the documents labelled good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")
