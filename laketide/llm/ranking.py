"""Ranking documents for short texts by their common terms, without an index.

The terms of all items form one automaton (Aho-Corasick), with a space on
both sides of each term so that only whole terms match. The automaton is sent
to the tasks and counts the terms of every document in one pass over its text.
One scan counts how many documents hold each term; a second one scores the
documents and keeps the best of each task for each item.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How many documents are returned for an item.
TOP = 10
#: Items are sent to the tasks in blocks of about this many bytes of terms.
BLOCK_BYTES = 5_000_000
#: Documents are scored in groups, of about this many (term, document) counts.
GROUP_COUNTS = 4_000_000
#: Lower-cases A-Z, keeps a-z, 0-9 and non-ASCII bytes, and turns the rest into spaces.
TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)

# Functions travel to Python workers by value, so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spaced_terms(text: str | None) -> bytes:
    """The text with terms in lower case and spaces for everything else."""
    return b" " + (text or "").encode("utf-8", "replace").translate(TERM_BYTES) + b" "


def term_automaton(terms: Iterable[bytes]) -> ahocorasick.Automaton:
    """Finds every whole term in a text of ``spaced_terms``, and gives its number."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, text: bytes) -> Counter:
    """How often each numbered term occurs. Bytes are read as characters, one for one."""
    return Counter(map(itemgetter(1), automaton.iter(text.decode("latin-1"))))


def item_blocks(items: Iterable, block_bytes: int) -> Iterator[tuple[list, list[np.ndarray], list[bytes]]]:
    """Item ids, the term numbers of each item, and the terms; in blocks of bounded size."""
    ids, members, numbers, size = [], [], {}, 0
    for item_id, text in items:
        terms = sorted(set(spaced_terms(text).split()))
        if terms:
            size += sum(len(t) for t in terms)
            ids.append(item_id)
            members.append(np.array([numbers.setdefault(t, len(numbers)) for t in terms]))
        if size >= block_bytes:
            yield ids, members, list(numbers)
            ids, members, numbers, size = [], [], {}, 0
    if ids:
        yield ids, members, list(numbers)


def _counter(automaton, n_terms: int):
    """Per task: how many documents hold each term; then documents and their terms in all, as term -1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(n_terms, np.int64), 0, 0
        for batch in batches:
            for text in batch.column("text"):
                text = spaced_terms(text.as_py())
                size = len(text.split())
                documents += size > 0
                length += size
                holding[list(count_terms(automaton.value, text))] += 1
        terms = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({
            "term": np.append(terms, -1), "documents": np.append(holding[terms], documents),
            "length": np.append(np.zeros(len(terms), np.int64), length),
        })

    return count


def term_weights(holding: np.ndarray, documents: int) -> np.ndarray:
    """The weight of each term, by how many of the ``documents`` hold it."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)


def _scorer(automaton, ids: pa.Array, members: list, weights: np.ndarray, documents: int, length: int, top: int):
    """Per task: the best documents of each item."""
    rank = lambda found: (-found[0], found[1] is None, found[1])
    group = max(1, GROUP_COUNTS // len(weights))

    def contributions(texts: list) -> np.ndarray:
        """What each term (row) adds to the score of each document (column)."""
        added = np.zeros((len(weights), len(texts)), np.int64)
        for column, text in enumerate(texts):
            text = spaced_terms(text)
            counts = count_terms(automaton.value, text)
            if counts:
                terms, tf = np.fromiter(counts.keys(), np.int64), np.fromiter(counts.values(), np.int64)
                relative = 10 + 90 * len(text.split()) * documents // length
                added[terms, column] = weights[terms] * (1_000_000_000 * tf // (1000 * tf + 8 * relative))
        return added

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in members]
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for start in range(0, batch.num_rows, group):
                part = batch.slice(start, group)
                doc_ids, added = part.column("doc_id").to_pylist(), contributions(part.column("text").to_pylist())
                for item, terms in enumerate(members):
                    scores = added[terms].sum(axis=0)
                    least = best[item][-1][0] if len(best[item]) == top else 1
                    found = [(int(scores[d]), doc_ids[d]) for d in np.flatnonzero(scores >= least)]
                    if found:
                        best[item] = sorted(best[item] + found, key=rank)[:top]
        owners = [item for item, found in enumerate(best) for _ in found]
        if owners:
            scores, docs = zip(*(pair for found in best for pair in found), strict=True)
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(owners)), pa.array(docs, id_type), pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"]
            )

    return score


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents with the highest scores for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and
    ``score``, above 0; equal scores are ranked by ``doc_id``. A term scores by
    how rare it is and how often it occurs, against the document's length.
    Texts that are null or without terms match nothing. Rows of one item count
    as one text; repeated documents are ranked each. The items go through in
    blocks, two scans of the documents each, so there may be any number.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    id_field = items.schema["item_id"]
    id_type = items.select("item_id").limit(0).toArrow().schema.field(0).type
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " "))
    ranked = [spark.createDataFrame([], f"item_id {id_field.dataType.simpleString()}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score bigint")]
    for ids, members, terms in item_blocks(texts.toLocalIterator(), block_bytes):
        automaton = spark.sparkContext.broadcast(term_automaton(terms))
        counts = docs.select("text").mapInArrow(_counter(automaton, len(terms)), "term bigint, documents bigint, length bigint")
        # One row for each term of the block.
        totals = {t: (n, size) for t, n, size in counts.groupBy("term").agg(F.sum("documents"), F.sum("length")).collect()}
        documents, length = totals.get(-1, (0, 0))
        if length:
            weights = term_weights(np.array([totals.get(t, (0, 0))[0] for t in range(len(terms))]), documents)
            score = _scorer(automaton, pa.array(ids, id_type), members, weights, documents, length, top)
            ranked.append(docs.mapInArrow(score, ranked[0].schema))
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    found = spark.createDataFrame([], ranked[0].schema) if len(ranked) == 1 else ranked[1]
    for more in ranked[2:]:
        found = found.unionByName(more)
    return found.withColumn("rank", place).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
