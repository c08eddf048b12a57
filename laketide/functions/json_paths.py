"""Counting the fields of JSON messages, at any depth, by the kinds of their values."""

from __future__ import annotations

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("nulls", "booleans", "integers", "decimals", "strings", "objects", "arrays")
#: Integers that do not fit 64 bits; they count among the integers too.
BIG = "big"
#: A task hands on its counts when it holds this many paths.
MOST_PATHS = 100_000

# Functions travel to Python workers by value, so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def count_values(text: bytes, counts: dict[str, Counter]) -> None:
    """Add every value below the top of a JSON object to ``counts`` by its path; other texts add nothing."""
    try:
        top = json.loads(text.decode(), parse_constant=_refuse)
    except (ValueError, RecursionError):
        return
    waiting = [("", top)] if isinstance(top, dict) else []
    while waiting:
        path, value = waiting.pop()
        if path:
            # A boolean is an integer to Python, so it comes first.
            kind = next(k for k, t in (
                ("nulls", type(None)), ("booleans", bool), ("integers", int), ("decimals", float), ("strings", str), ("objects", dict), ("arrays", list)
            ) if isinstance(value, t))
            counts[path][kind] += 1
            if kind == "integers" and not -(2**63) <= value < 2**63:
                counts[path][BIG] += 1
        if isinstance(value, dict):
            waiting += [(f"{path}/{key}", v) for key, v in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}/*", v) for v in value]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    topics: dict[str, dict[str, Counter]] = defaultdict(lambda: defaultdict(Counter))

    def counted() -> pa.RecordBatch:
        rows = [(topic, path.encode("utf-8", "replace").decode(), counts) for topic, paths in topics.items() for path, counts in paths.items()]
        numbers = {k: pa.array([c[k] for *_, c in rows], pa.int64()) for k in (*KINDS, BIG)}
        return pa.RecordBatch.from_pydict({"topic": pa.array([t for t, *_ in rows], pa.string()), "path": pa.array([p for _, p, _ in rows], pa.string()), **numbers})

    for batch in batches:
        for topic, value in zip(batch.column("topic").to_pylist(), batch.column("value"), strict=True):
            if value.is_valid:
                count_values(value.as_py(), topics[topic])
        if sum(map(len, topics.values())) >= MOST_PATHS:
            yield counted()
            topics.clear()
    yield counted()


def field_kinds(messages: DataFrame) -> DataFrame:
    """Per topic and path, how many values of each kind its JSON messages hold there.

    A path is ``/`` and the key for each object entered, and ``/*`` for each
    array. ``type`` is the narrowest type that takes all values, nulls aside.
    """
    columns = (*KINDS, BIG)
    counts = messages.select("topic", F.col("value").cast("binary").alias("value")).mapInArrow(
        _count, "topic string, path string, " + ", ".join(f"{c} bigint" for c in columns)
    )
    sums = counts.groupBy("topic", "path").agg(*(F.sum(c).alias(c) for c in columns))
    present = sum((F.col(k) for k in KINDS[1:]), F.col(KINDS[0]))
    filled, numbers = present - F.col("nulls"), F.col("integers") + F.col("decimals")
    only = lambda count: (filled > 0) & (count == filled)
    kind = (
        F.when(only(F.col("booleans")), "boolean").when(only(F.col("objects")), "object").when(only(F.col("arrays")), "array")
        .when(only(F.col("integers")) & (F.col(BIG) == 0), "bigint").when(only(numbers), "double").otherwise("string")
    )
    return sums.select("topic", "path", present.alias("present"), *KINDS, kind.alias("type"))
