"""Removing long passages that an earlier document already has, with suffix automata.

Every window of ``LEAST`` words is filed under its anchor, the least hash of
the short word runs inside it, so equal windows of any two documents meet
under the same anchor. The texts under one anchor are one reference shard: a
suffix automaton of the earlier documents' texts, against which later ones
are streamed for matching statistics. Where at least ``LEAST`` words match,
they are removed. An anchor inside a very common passage can have more texts
than one automaton should hold; their windows are matched by digest instead.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketide.llm.common import stored

#: Passages of this many words and more are removed.
LEAST = 50
#: Length of the word runs whose least hash is a window's anchor; a power of 2.
RUN = 16
#: An automaton holds at most about this many words.
SHARD_WORDS = 100_000

# Functions travel to Python workers by value, so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def anchored_segments(words: list[bytes], least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors with the word ranges [start, end) that their neighbouring windows cover."""
    if len(words) < least:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, width = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), 1
    while width < RUN:
        runs = runs[:-width] * np.uint64(0x9E3779B97F4A7C15) + runs[width:]
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        runs ^= runs >> np.uint64(32)
        width *= 2
    inside, width = least - RUN + 1, 1
    while width * 2 <= inside:
        runs = np.minimum(runs[:-width], runs[width:])
        width *= 2
    if inside > width:
        runs = np.minimum(runs[: width - inside], runs[inside - width :])
    starts = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    ends = np.append(starts[1:], len(runs)) + least - 1
    return runs[starts].view(np.int64), starts, ends


class SuffixAutomaton:
    """Recognises every run of words that was added."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def _extend(self, word) -> None:
        state, at = len(self.next), self.last
        self.next.append({})
        self.length.append(self.length[at] + 1)
        self.link.append(0)
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = state
            at = self.link[at]
        if at >= 0:
            other = self.next[at][word]
            if self.length[other] > self.length[at] + 1:
                copy = len(self.next)
                self.next.append(self.next[other].copy())
                self.length.append(self.length[at] + 1)
                self.link.append(self.link[other])
                self.link[other] = copy
                while at >= 0 and self.next[at].get(word) == other:
                    self.next[at][word] = copy
                    at = self.link[at]
                other = copy
            self.link[state] = other
        self.last = state

    def add(self, words: list[bytes]) -> None:
        self._extend(len(self.next))  # a number equals no word, so no match runs across two texts
        for word in words:
            self._extend(word)

    def covered(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """Ranges of ``words`` in matches of at least ``least`` words."""
        state = length = 0
        found: list[tuple[int, int]] = []
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= least:
                if found and found[-1][1] >= i - length:
                    found[-1] = (min(found[-1][0], i - length), i)
                else:
                    found.append((i - length, i))
        return found


def _anchors(least: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchored_segments(words_of(t.as_py()), least)[0]) for t in batch.column("text")]
            ids = np.repeat(np.arange(len(found)), [len(x) for x in found])
            values = np.concatenate([np.zeros(0, np.int64), *found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(ids)), pa.array(values)], ["doc_id", "anchor"])

    return anchors


SEGMENTS = "doc_id bigint, anchor bigint, start bigint, size bigint, content binary, words binary"


def _segments(least: int):
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text, shared in zip(*(batch.column(c) for c in ("doc_id", "text", "anchors")), strict=True):
                words = words_of(text.as_py())
                anchors, starts, ends = anchored_segments(words, least)
                for i in np.flatnonzero(np.isin(anchors, shared.values.to_numpy())):
                    part = b" ".join(words[starts[i] : ends[i]])
                    rows.append((doc_id.as_py(), anchors[i], starts[i], ends[i] - starts[i], xxhash.xxh3_128_digest(part), part))
                if len(rows) >= 10_000:
                    yield _batch(rows)
                    rows = []
            yield _batch(rows)

    return segments


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [("doc_id", pa.int64()), ("anchor", pa.int64()), ("start", pa.int64()), ("size", pa.int64()), ("content", pa.binary()), ("words", pa.binary())]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, (_, t) in zip(columns, types, strict=True)], [n for n, _ in types])


def _first_matches(least: int):
    """Stream distinct texts, sorted by anchor and first document, against the automaton of earlier ones."""
    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, doc, automaton = None, None, None
        waiting: list[list[bytes]] = []  # of the present document: added once the next document begins
        for batch in batches:
            found = []
            for a, d, text in zip(*(batch.column(c).to_pylist() for c in ("anchor", "first_doc", "words")), strict=True):
                words = text.split(b" ")
                if a != anchor:
                    anchor, doc, automaton, waiting = a, d, None, []
                elif d != doc:
                    automaton = automaton or SuffixAutomaton()
                    for earlier in waiting:
                        automaton.add(earlier)
                    doc, waiting = d, []
                ranges = automaton.covered(words, least) if automaton else []
                found.append([{"start": s, "end": e} for s, e in ranges])
                waiting.append(words)  # even if covered: windows that cross from one match into the next are new
            yield pa.RecordBatch.from_arrays(
                [batch.column("anchor"), batch.column("content"), batch.column("first_doc"),
                 pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["anchor", "content", "first_doc", "ranges"],
            )

    return matches


def _window_matches(texts: DataFrame, least: int) -> DataFrame:
    """What ``_first_matches`` finds, by a digest of every window, so that no task holds all texts of an anchor."""
    digest = lambda at: F.unhex(F.sha2(F.array_join(F.slice("w", at + 1, least), " "), 256))
    words = texts.select("anchor", "content", "first_doc", F.split(F.col("words").cast("string"), " ").alias("w"))
    windows = stored(words.select(
        "anchor", "content", "first_doc", F.posexplode(F.transform(F.sequence(F.lit(0), F.size("w") - least), digest)).alias("start", "window")
    ), "windows")
    # Joining on the document too spreads a window that very many texts share.
    new = windows.groupBy("window").agg(F.min("first_doc").alias("first_doc")).withColumn("new", F.lit(True))
    span = F.struct(F.col("start").cast("bigint").alias("start"), (F.col("start") + least).cast("bigint").alias("end"))
    return windows.join(new, ["window", "first_doc"], "left").groupBy("anchor", "content", "first_doc").agg(
        F.collect_set(F.when(F.col("new").isNull(), span)).alias("ranges")
    )


def _without_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, kept = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
            words = words_of(text.as_py())
            drop = np.zeros(len(words), bool)
            for r in ranges.as_py() or ():
                drop[r["start"] : r["end"]] = True
            total.append(len(words))
            removed.append(int(drop.sum()))
            kept.append(b" ".join(w for w, out in zip(words, drop.tolist(), strict=True) if not out).decode("utf-8", "replace"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame, least: int = LEAST, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Every document (``doc_id``, ``text``) less the passages that an earlier one has.

    A word goes if a window of ``least`` consecutive words around it also
    stands in a document with a smaller ``doc_id``, judged on the texts as
    they came. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``
    (the kept words, joined by one space). Null and empty texts have no
    words. Rows without a ``doc_id`` are returned whole.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    anchors = stored(docs.where("doc_id is not null").mapInArrow(_anchors(least), "doc_id bigint, anchor bigint"), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    wanted = stored(
        anchors.join(shared.select("anchor"), "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors"
    )
    segments = stored(docs.join(wanted, "doc_id").mapInArrow(_segments(least), SEGMENTS), "segments")
    # One automaton must fit into a task; anchors with more text than that are settled window by window.
    sizes = segments.select("anchor", "content", "size").distinct().groupBy("anchor").agg(F.sum("size").alias("n"))
    crowded = stored(sizes.where(F.col("n") > shard_words).select("anchor"), "crowded-anchors")
    distinct = segments.groupBy("anchor", "content", "words").agg(F.min("doc_id").alias("first_doc"))
    first = stored(
        distinct.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "first_doc").mapInArrow(
            _first_matches(least), "anchor bigint, content binary, first_doc bigint, ranges array<struct<start:bigint,end:bigint>>"
        ).union(_window_matches(distinct.join(crowded, "anchor", "left_semi"), least)), "first-matches",
    )
    # In all but its first document, a text is a repeat from end to end.
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("size").alias("end")))
    found = segments.drop("words").join(first, ["anchor", "content"]).select(
        "doc_id", "start", F.explode(F.when(F.col("doc_id") == F.col("first_doc"), F.col("ranges")).otherwise(whole)).alias("r")
    )
    ranges = stored(found.groupBy("doc_id").agg(
        F.collect_set(F.struct((F.col("start") + F.col("r.start")).alias("start"), (F.col("start") + F.col("r.end")).alias("end"))).alias("ranges")
    ), "removed-ranges")
    return docs.join(ranges, "doc_id", "left").mapInArrow(
        _without_ranges, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )
