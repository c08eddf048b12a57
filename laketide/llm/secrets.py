"""Secret scanning with a ledger of scanned contents.

Every version of a text is addressed by the SHA-256 of its content. The
ledger remembers which content was scanned with which version of the rules,
so a run scans each new content once, however many paths and versions hold
it, and findings are joined back to all of them.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketide.llm.common import all_matches, stored, text_or_empty


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if their group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
LEDGER = f"blob binary, rules_version string, spans {SPANS}"


def rules_version(rules: tuple[Rule, ...] = RULES) -> str:
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def _rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where ``rule`` matches, in code points: the texts between matches give the distances."""
    matches = all_matches(text, rule.pattern)
    steps = F.zip_with(
        F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)), matches,
        lambda gap, match: F.struct(
            F.length(gap).cast("bigint").alias("gap"), F.length(match).cast("bigint").alias("size"),
            (F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least).alias("valid"),
        ),
    )

    def walk(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(
            end.alias("at"),
            F.when(step["valid"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    empty = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(steps, start, walk, lambda s: s["spans"])).otherwise(empty)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries for the contents that ``ledger`` has not seen with these rules.

    ``versions`` has one ``text`` for each path or historical version. Returns
    ``blob``, ``rules_version`` and ``spans`` (sorted by start, then by rule),
    to be appended to the ledger. Null and empty texts are one empty content.
    """
    text = text_or_empty()
    blobs = versions.select(F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    version = rules_version(rules)
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == version).select("blob"), "blob", "left_anti")
    spans = F.concat(*(_rule_spans(F.col("text"), rule, rank) for rank, rule in enumerate(rules)))
    return blobs.select("blob", F.lit(version).alias("rules_version"), F.sort_array(spans).alias("spans"))


def update_ledger(versions: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger table at ``path`` has not seen, append it there, and return the whole ledger.

    The first run creates the table. Later ones scan new contents only, or all
    again if the rules have changed.
    """
    spark = versions.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    known = None
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        known = spark.read.schema(LEDGER).parquet(path)
    scan_unseen(versions, known, rules).write.mode("append").parquet(path)
    # Two runs at the same time may both have scanned a content.
    return spark.read.schema(LEDGER).parquet(path)


def findings_by_version(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``versions`` as ``document``, with the ``spans`` found in its content."""
    found = ledger.where((F.col("rules_version") == rules_version(rules)) & (F.size("spans") > 0))
    found = stored(found.select("blob", "spans").dropDuplicates(["blob"]), "secret-findings")
    rows = versions.select(
        F.struct(*versions.columns).alias("document"), F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")
    )
    return rows.join(found, "blob", "left").select(
        "document", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; spans that overlap share one."""
    def walk(state: Column, span: Column) -> Column:
        gap = F.substr(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] < state["at"], state["out"]).otherwise(F.concat(state["out"], gap, F.lit(mask))).alias("out"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substr(text, (s["at"] + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, walk, rest)).otherwise(text)
