"""Benchmark decontamination with a positional inverted index.

The index maps every word to its positions, in segments of documents. A
window of consecutive benchmark words is found by intersecting the
offset-adjusted position lists of its words, rarest word first. The same
intersection with a tolerance gives proximity matches, where the words stand
near their places.

``index_documents`` and ``search_index`` keep the index as a table, which new
benchmarks search without reading the documents again. ``find_benchmark`` is
for a single search: it indexes each batch of documents in memory, for the
words of the benchmark only, and returns the documents with what it found.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Consecutive benchmark words that make a match.
WINDOW = 10
#: Words may stand this far from their places in a proximity match.
SLOP = 3
#: The benchmark is sent to the tasks in blocks of about this many words.
BLOCK_WORDS = 1_000_000
#: Documents are indexed in shards of about this many bytes of text.
SHARD_BYTES = 16_000_000
#: Segments of a stored index hold about this many bytes of text. Smaller ones need less memory, but more time.
SEGMENT_BYTES = 16_000_000
#: Lower-cases A-Z, keeps a-z, 0-9 and non-ASCII bytes, and turns the rest into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)

# Functions travel to Python workers by value, so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def phrase_block(items: list[tuple[str, list[bytes]]], window: int) -> dict:
    """The windows of some benchmark items, as numbers of their distinct words.

    Plain data, so that it can be broadcast to workers without this package.
    """
    vocabulary: dict[bytes, int] = {}
    rows, owners = [], []
    for item_id, words in items:
        ids = [vocabulary.setdefault(w, len(vocabulary)) for w in words]
        for start in range(max(1, len(ids) - window + 1)):
            if part := ids[start : start + window]:
                rows.append(part + [-1] * (window - len(part)))
                owners.append(item_id)
    return {"vocabulary": vocabulary, "windows": np.array(rows, np.int64).reshape(-1, window), "items": owners}


def phrase_blocks(items: Iterable, window: int, block_words: int) -> Iterator[dict]:
    """Blocks of about ``block_words`` words each, made one at a time; at least one, if an empty one."""
    held, size, full = [], 0, False
    for item_id, text in items:
        held.append((str(item_id), words_of(text)))
        size += len(held[-1][1])
        if size >= block_words:
            yield phrase_block(held, window)
            held, size, full = [], 0, True
    if held or not full:
        yield phrase_block(held, window)


def _near(starts: np.ndarray, postings: np.ndarray, offset: int, slop: int) -> np.ndarray:
    """The ``starts`` whose word at ``offset`` has a posting at most ``slop`` away."""
    wanted = starts + offset
    after = np.searchsorted(postings, wanted)
    gap = np.abs(postings[np.minimum(after, len(postings) - 1)] - wanted)
    before = np.abs(wanted - postings[np.maximum(after - 1, 0)])
    return starts[np.minimum(gap, before) <= slop]


def starts_of(sizes: np.ndarray) -> np.ndarray:
    """Where each text begins if all stand in one row, with one empty place after each."""
    return np.concatenate([[0], np.cumsum(sizes + 1)]).astype(np.int64)


def search_shard(texts: list[str | None], block: dict, slop: int) -> list[tuple]:
    """For each text: word count, merged hit spans, items found exactly, items found nearby."""
    vocabulary = block["vocabulary"]
    ids = [np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words)) for words in map(words_of, texts)]
    sizes = np.array([len(x) for x in ids], np.int64)
    first = starts_of(sizes)
    places = np.full(first[-1] + 1, -1, np.int64)
    for start, x in zip(first, ids, strict=False):
        places[start : start + len(x)] = x
    known = np.flatnonzero(places >= 0)
    postings = known[np.argsort(places[known], kind="stable")]
    return search_postings(postings, np.bincount(places[known], minlength=len(vocabulary) + 1), sizes, block, slop)


def search_postings(postings: np.ndarray, counts: np.ndarray, sizes: np.ndarray, block: dict, slop: int) -> list[tuple]:
    """What ``search_shard`` returns, from the places of each benchmark word.

    ``postings`` has the sorted places of the first word, then of the next, and
    so on; ``counts`` how many each has, with a zero at the end.
    """
    windows, first = block["windows"], starts_of(sizes)
    begin = np.concatenate([[0], np.cumsum(counts)])
    frequency = np.where(windows >= 0, counts[windows], first[-1] + 2)
    edges = np.zeros(first[-1] + 2, np.int64)
    exact: list[set[str]] = [set() for _ in sizes]
    near: list[set[str]] = [set() for _ in sizes]
    for w in np.flatnonzero(frequency.min(axis=1, initial=1) > 0):
        window, length, item = windows[w], int((windows[w] >= 0).sum()), block["items"][w]
        order = np.argsort(frequency[w], kind="stable")[:length]
        of = lambda place: postings[begin[window[place]] : begin[window[place] + 1]]
        starts = of(order[0]) - order[0]
        for place in order[1:]:
            starts = _near(starts, of(place), place, slop)
            if not len(starts):
                break
        starts = starts[starts >= 0]
        text = np.searchsorted(first, starts, "right") - 1
        inside = starts + length <= (first + np.append(sizes, 0))[text]
        for t in np.unique(text[inside]):
            near[t].add(item)
        for place in order[1:]:
            starts = _near(starts, of(place), place, 0) if len(starts) else starts
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        for t in np.unique(np.searchsorted(first, starts, "right") - 1):
            exact[t].add(item)

    change = np.diff(np.cumsum(edges) > 0, prepend=False)
    turns = np.flatnonzero(change).reshape(-1, 2)
    owner = np.searchsorted(first, turns[:, 0], "right") - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in sizes]
    for t, (start, end) in zip(owner, turns, strict=True):
        spans[t].append((int(start - first[t]), int(end - first[t])))
    return [(int(n), s, e, m) for n, s, e, m in zip(sizes, spans, exact, near, strict=True)]


def _merged(old: list[dict], new: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted([(x["start"], x["end"]) for x in old] + new):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def shards(batches: Iterable[pa.RecordBatch], sizes, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or one row."""
    for batch in batches:
        total = np.cumsum(sizes(batch))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def _searcher(block, slop: int, schema: pa.Schema):
    def text_of(batch: pa.RecordBatch) -> pa.Array:
        return pc.struct_field(batch.column("document"), "text")

    def sizes(batch: pa.RecordBatch) -> np.ndarray:
        return pc.fill_null(pc.binary_length(text_of(batch)), 0).to_numpy(zero_copy_only=False).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, sizes, SHARD_BYTES):
            found = search_shard(text_of(batch).to_pylist(), block.value, slop)
            old = batch.select(["spans", "items", "near_items"]).to_pylist()
            rows = {
                "n_words": [n for n, *_ in found],
                "spans": [_merged(o["spans"], s) for o, (_, s, _, _) in zip(old, found, strict=True)],
                "items": [sorted({*o["items"], *e}) for o, (_, _, e, _) in zip(old, found, strict=True)],
                "near_items": [sorted({*o["near_items"], *m}) for o, (_, _, _, m) in zip(old, found, strict=True)],
            }
            columns = [batch.column("document"), *(pa.array(rows[f.name], f.type) for f in schema)]
            yield pa.RecordBatch.from_arrays(columns, ["document", *rows])

    return search


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Every document with the benchmark passages it contains.

    Returns ``document`` (the row as it came), ``n_words``, ``spans`` (word
    ranges covered by exact windows, merged), ``items`` and ``near_items``
    (ids of the items found exactly and by proximity, sorted as strings). An
    item shorter than ``window`` words is one window; items and documents
    without words match nothing. The benchmark goes through in blocks, one
    pass over the documents each, so it may be of any size.
    """
    spark = docs.sparkSession
    out = docs.select(
        F.struct(*docs.columns).alias("document"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
        F.array().cast("array<string>").alias("items"), F.array().cast("array<string>").alias("near_items"),
    )
    schema = pa.schema([
        ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string())),
    ])
    items = benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator()
    for block in phrase_blocks(items, window, block_words):
        out = out.mapInArrow(_searcher(spark.sparkContext.broadcast(block), slop, schema), out.schema)
    return out


INDEX = "segment string, word binary, places array<int>, doc_ids array<bigint>"


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sizes = lambda batch: pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    for number, batch in enumerate(shards(batches, sizes, SEGMENT_BYTES)):
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        ids = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in map(words_of, batch.column("text").to_pylist())]
        first = starts_of(np.array([len(x) for x in ids], np.int64))
        places = np.concatenate([np.zeros(0, np.int64), *(np.arange(start, start + len(x)) for start, x in zip(first, ids, strict=False))])
        ids = np.concatenate([np.zeros(0, np.int64), *ids])
        words = np.array([*numbers], object)
        order = np.argsort(words) if len(words) else np.zeros(0, np.int64)  # sorted, so that files can be searched by word
        rank = np.empty(len(words), np.int64)
        rank[order] = np.arange(len(words))
        ends = np.cumsum(np.bincount(rank[ids], minlength=len(words)))
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], ends, [len(ids) + len(first)]]).astype(np.int32)),
            pa.array(np.concatenate([places[np.argsort(rank[ids], kind="stable")], first]).astype(np.int32)),
        )
        # The last row lists the documents, by where they begin.
        count, documents = len(words) + 1, batch.column("doc_id").to_pylist()
        yield pa.RecordBatch.from_arrays([
            pa.array([f"{TaskContext.get().partitionId()}-{number}"] * count), pa.array([*words[order], None], pa.binary()), lists,
            pa.array([None] * (count - 1) + [documents], pa.list_(pa.int64())),
        ], ["segment", "word", "places", "doc_ids"])


def index_documents(docs: DataFrame) -> DataFrame:
    """The positional index of ``docs`` (``doc_id``, ``text``), to be written as a table and searched any number of times.

    It has a row for each word of each segment, which is a group of documents
    of about ``SEGMENT_BYTES``: the ``places`` of the word, counted through the
    segment. One more row, without a word, lists the segment's documents.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_index, INDEX)


def _segment_searcher(block, slop: int):
    def search(table: pa.Table) -> pa.Table:
        rows = table.sort_by("number")  # the row of the documents has no number and comes last
        lists = rows.column("places").combine_chunks()
        last = rows.num_rows - 1
        doc_ids, first = rows.column("doc_ids")[last].as_py(), lists[last].values.to_numpy().astype(np.int64)
        numbers = rows.column("number").slice(0, last).to_numpy()
        counts = np.zeros(len(block.value["vocabulary"]) + 1, np.int64)
        counts[numbers] = pc.list_value_length(lists.slice(0, last)).to_numpy()
        found = search_postings(lists.slice(0, last).flatten().to_numpy().astype(np.int64), counts, np.diff(first) - 1, block.value, slop)
        return pa.table({
            "segment": pa.array([rows.column("segment")[0].as_py()] * len(doc_ids), pa.string()), "place": pa.array(range(len(doc_ids)), pa.int64()),
            "doc_id": pa.array(doc_ids, pa.int64()), "n_words": pa.array([n for n, *_ in found], pa.int64()),
            "spans": pa.array([[{"start": a, "end": b} for a, b in s] for _, s, _, _ in found], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "items": pa.array([sorted(e) for *_, e, _ in found], pa.list_(pa.string())),
            "near_items": pa.array([sorted(m) for *_, m in found], pa.list_(pa.string())),
        })

    return search


def search_index(index: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The benchmark passages of every indexed document, without reading the documents.

    ``index`` is a stored table made by ``index_documents``. Returns a row for
    each document in it: ``doc_id``, and ``n_words``, ``spans``, ``items`` and
    ``near_items`` as in ``find_benchmark``. Only the words of the benchmark are
    looked up and grouped by segment.
    """
    spark = index.sparkSession
    items = benchmark.select("item_id", "text").where("item_id is not null").toLocalIterator()
    kind = "segment string, place bigint, doc_id bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>, near_items array<string>"
    found = None
    for block in phrase_blocks(items, window, block_words):
        numbers = spark.createDataFrame([(bytearray(w), n) for w, n in block["vocabulary"].items()], "word binary, number bigint")
        wanted = index.join(F.broadcast(numbers), "word", "left").where("number is not null or word is null")  # at most a block's words
        more = wanted.groupBy("segment").applyInArrow(_segment_searcher(spark.sparkContext.broadcast(block), slop), kind)
        found = more if found is None else _both(found, more)
    return found.drop("segment", "place")


def _both(found: DataFrame, more: DataFrame) -> DataFrame:
    """Together, what two blocks of the benchmark found in the same documents."""
    names = lambda column: F.array_sort(F.array_union(found[column], more[column])).alias(column)

    def add(spans: Column, span: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(last["end"] >= span["start"],
                      F.concat(F.slice(spans, F.lit(1), F.greatest(F.size(spans) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(spans, F.array(span)))

    spans = F.aggregate(F.array_sort(F.concat(found["spans"], more["spans"])), F.array().cast(found.schema["spans"].dataType), add)
    same = (found["segment"] == more["segment"]) & (found["place"] == more["place"])
    return found.join(more, same).select(
        found["segment"], found["place"], found["doc_id"], found["n_words"], spans.alias("spans"), names("items"), names("near_items")
    )
