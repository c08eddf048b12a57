"""Mixing a corpus to target weights by iterative proportional fitting.

Token counts are summed by source, language and topic. Fitting scales these
cells until the shares of every source, language and topic meet their
targets; the ratio of fitted to counted tokens then gives each document the
probability with which it is sampled.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketide.llm.common import SPACED_WORD, stored, text_or_empty

MARGINS = ("source", "lang", "topic")
#: A group's target share is its token share to this power, rescaled: below 1 it lifts small groups.
TEMPERATURES = {"source": 0.7, "lang": 0.8, "topic": 1.0}
#: No group's target share exceeds its token share more than this many times.
MOST_LIFT = 2.0
#: Fitting ends when no share is further than this from its target, or after ROUNDS.
TOLERANCE, ROUNDS = 1e-3, 30
#: Topics by the patterns that mark them, in order; other texts are "prose".
TOPICS = {"table": r"\|.*\|.*\|", "legal": r"(?i)\blicen[sc]e", "markup": r"[#*$%&<>]{3}"}


def topic_of(text: Column, topics: dict[str, str] | None = None) -> Column:
    """The first topic whose pattern the text matches."""
    found = F.lit(None).cast("string")
    for name, pattern in reversed((TOPICS if topics is None else topics).items()):
        found = F.when(text.rlike(pattern), F.lit(name)).otherwise(found)
    return F.coalesce(found, F.lit("prose"))


def tempered_targets(cells: DataFrame, margin: str, power: float, most_lift: float = MOST_LIFT) -> DataFrame:
    """Target share for each value of ``margin``, from its share of the tokens."""
    shares = cells.groupBy(margin).agg(F.sum("tokens").alias("tokens"))
    total = shares.agg(F.sum("tokens").alias("total"), F.sum(F.pow("tokens", F.lit(power))).alias("scaled")).first()
    share = F.col("tokens") / F.lit(float(total.total or 1))
    lifted = F.least(F.pow("tokens", F.lit(power)) / F.lit(float(total.scaled or 1)), share * most_lift)
    return shares.select(margin, lifted.alias("target"))


def fit_cells(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Scale the ``tokens`` of every cell until all margins meet their targets.

    ``cells`` has one row per combination of the margins, ``targets`` a table
    (margin, target) for each margin. Targets are rescaled to sum to 1; a
    value without a target keeps the share it has. Returns the cells with
    ``fitted``, the share each should have, and ``off``: how far the cell's
    margins still were from their targets in the last round, as a share of these.
    More than ``TOLERANCE`` there means that the targets contradict each other.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    now = stored(cells.select("*", (F.col("tokens") / F.lit(float(total))).alias("fitted"), F.lit(0.0).alias("off")), "cells")
    goals = {}
    for margin, target in targets.items():
        whole = target.agg(F.sum("target")).first()[0] or 1.0
        goals[margin] = stored(target.withColumn("target", F.col("target") / F.lit(float(whole))), "targets")
    for _ in range(ROUNDS):
        now = now.withColumn("off", F.lit(0.0))
        for margin, goal in goals.items():
            share = now.groupBy(margin).agg(F.sum("fitted").alias("share")).join(goal, margin, "left")
            factor = F.when(F.col("share") > 0, F.coalesce("target", "share") / F.col("share")).otherwise(F.lit(1.0))
            now = now.join(share.select(margin, factor.alias("factor")), margin).select(
                *cells.columns, (F.col("fitted") * F.col("factor")).alias("fitted"),
                F.greatest("off", F.abs(F.col("factor") - 1)).alias("off"),
            )
        now = stored(now, "cells")
        off = now.agg(F.max("off")).first()[0]
        if off is None or off <= TOLERANCE:
            break
    return now


def mix(
    docs: DataFrame, temperatures: dict[str, float] | None = None, seed: int = 7, targets: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Sampling probability and decision for every document.

    ``targets`` may hold a table (margin, target) for each of ``source``,
    ``lang`` and ``topic``; the others get tempered token shares. Targets that
    contradict each other (each source in one language, say) raise a
    ``ValueError`` if they were given, else a warning.

    Returns ``document`` (the row as it came), ``topic``, ``n_tokens``,
    ``probability`` and ``sampled``. Probabilities are in proportion to fitted
    over counted tokens of the document's cell, and the greatest is 1, so the
    expected sample has the target shares exactly. A null source, language or
    text counts as an empty one. The decision hashes ``doc_id`` (and the text
    where that is null), so it is the same in every run.
    """
    text = text_or_empty()
    key = F.coalesce(F.col("doc_id").cast("string"), text)
    rows = docs.select(
        F.struct(*docs.columns).alias("document"),
        F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        topic_of(text).alias("topic"), F.regexp_count(text, F.lit(SPACED_WORD)).cast("bigint").alias("n_tokens"),
        ((F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + 0.5) / float(1 << 52)).alias("draw"),
    )
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("tokens")), "cells")
    powers = TEMPERATURES if temperatures is None else temperatures
    given = targets or {}
    fitted = fit_cells(cells, {m: given[m] if m in given else tempered_targets(cells, m, powers[m]) for m in MARGINS})
    off = fitted.agg(F.max("off")).first()[0] or 0.0
    if off > TOLERANCE:
        message = f"the target weights cannot all be met: a share is still {off:.0%} from its target"
        if given:
            raise ValueError(message)
        warnings.warn(message, stacklevel=2)
    ratio = F.when(F.col("tokens") > 0, F.col("fitted") / F.col("tokens")).otherwise(F.lit(0.0))
    most = fitted.agg(F.max(ratio)).first()[0] or 1.0
    weights = stored(
        fitted.select(*MARGINS, F.when(F.col("tokens") > 0, ratio / most).otherwise(F.lit(1.0)).alias("probability")), "weights"
    )
    return rows.join(weights, list(MARGINS), "left").select(
        "document", "topic", "n_tokens", "probability", (F.col("draw") <= F.col("probability")).alias("sampled")
    )
