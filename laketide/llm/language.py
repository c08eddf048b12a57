"""Language identification with a string kernel.

Two texts are compared by the character n-grams of several lengths that
both contain (a blended spectrum, by presence). Kernel ridge regression, one
language against the rest, is fitted on landmark texts by the Nystroem
method; documents are scored in batches by matrix products.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams of 1 to LONGEST characters are hashed into so many columns.
LONGEST, COLUMNS = 3, 8192
#: So many labelled documents of each language train the model; part of them are landmarks.
PER_LANGUAGE, LANDMARKS = 300, 256
RIDGE = 1e-2
BATCH = 256
UNKNOWN = "und"

# Functions travel to Python workers by value, so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def has_letter(text: str | None) -> bool:
    return bool(text) and (re.search("[a-zA-Z]", text) is not None or any(map(str.isalpha, text)))


def presence(texts: list[str | None]) -> np.ndarray:
    """One row per text: 1 where it contains an n-gram of the column."""
    rows = np.zeros((len(texts), COLUMNS), np.float32)
    for row, text in zip(rows, texts, strict=True):
        chars = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
        grams = np.zeros(len(chars), np.uint32)
        for size in range(LONGEST):
            grams = grams[: len(chars) - size] * np.uint32(0x9E3779B1) + chars[size:] + np.uint32(1)
            row[(grams * np.uint32(0x85EBCA6B)) >> np.uint32(19)] = 1
    return rows


def normed(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH):
            part = batch.slice(start, BATCH)
            bits = np.packbits(presence(part.column("text").to_pylist()).astype(bool), axis=1)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([b.tobytes() for b in bits], pa.binary())], ["lang", "bits"])


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> tuple[list[str], np.ndarray] | None:
    """Languages and one weight column for each, from ``doc_id``, ``text`` and ``lang``.

    ``per_language`` documents of each language, chosen by a hash of their
    id, are used; only their n-gram bits (1 kB each) reach the driver. The
    kernel is a scalar product, so landmarks and regression weights multiply
    out to one matrix. None without labelled documents.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = labelled.where("lang is not null and doc_id is not null")
    chosen = named.select("doc_id", "lang", F.row_number().over(order).alias("n")).where(F.col("n") <= per_language)
    rows = (
        named.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
        .select("lang", "text").mapInArrow(_packed, "lang string, bits binary").collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda r: (bytes(r.bits), r.lang))  # the same model whatever order the tasks end in
    languages = sorted({r.lang for r in rows})
    texts = normed(np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1).astype(np.float64))
    wanted = np.array([[float(r.lang == lang) for lang in languages] for r in rows])
    landmarks = texts[np.random.default_rng(0).permutation(len(texts))[:LANDMARKS]]
    among, to = landmarks @ landmarks.T, texts @ landmarks.T
    weights = np.linalg.solve(to.T @ to + RIDGE * len(texts) / len(landmarks) * among + 1e-6 * np.eye(len(landmarks)), to.T @ wanted)
    return languages, (landmarks.T @ weights).astype(np.float32)


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray] | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its text alone.

    A text that is null or has no letter, and any text if there is no model,
    gets "und" and 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                texts = part.column("text").to_pylist()
                names, values = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if sent.value is not None:
                    languages, weights = sent.value
                    scores = normed(presence(texts)) @ weights
                    known = np.array([has_letter(t) for t in texts], bool)
                    names = [languages[i] if k else UNKNOWN for i, k in zip(scores.argmax(axis=1), known, strict=True)]
                    values = np.where(known, np.clip(scores.max(axis=1), 0, 1), 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names, pa.string()), pa.array(values, pa.float64())], ["doc_id", "lang_pred", "score"]
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id bigint, lang_pred string, score double"
    )
