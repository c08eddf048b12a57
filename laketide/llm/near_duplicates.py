"""Near-duplicate documents: banded MinHash, odd sketches, and exact confirmation.

Texts with equal shingle sets fall into one class at once. Classes that share
a band of MinHash values form candidate clusters. Within a cluster, MinHash
samples folded into parity bitmaps (odd sketches) estimate each similarity
from the population count of an XOR; pairs that pass are confirmed on their
full shingle sets. Clusters of any size are compared in blocks, and what a few
shared documents already link is not compared again.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laketide.llm.common import stored
from laketide.llm.components import connected_components

#: Two documents are linked if 100 * |intersection| >= SIMILARITY * |union|.
SIMILARITY = 85
SHINGLE = 3
#: MinHash values of a text.
SAMPLES = 192
#: The greatest chance that a pair at the threshold shares no band.
MISS_CHANCE = 3e-7
SKETCH_BITS = 1024
#: Clusters are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1_000_000
#: About so many documents of a cluster that has several blocks are compared with all of them.
GUIDES = 32

# Functions travel to Python workers by value, so that workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII space splits
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        total += hashes[i : len(total) + i] * _PLACES[i]
    total = np.sort(_mixed(total))
    return total[np.append(True, total[1:] != total[:-1])]


_PLACES = _mixed(np.arange(101, 201, dtype=np.uint64)) | np.uint64(1)
_SEEDS = _mixed(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS, _TERMS = (_SEEDS[:SAMPLES] | np.uint64(1)).astype(np.uint32), _SEEDS[SAMPLES:]
_TERMS32 = _TERMS.astype(np.uint32)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each of the seeded hash functions (32 bits, for speed), its least value over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(low), 256):
        part = low[start : start + 256, None] * _FACTORS
        part ^= _TERMS32
        np.minimum(least, part.min(axis=0), out=least)
    return least.astype(np.uint64)


def odd_sketch(least: np.ndarray) -> bytes:
    """Toggle one bit for each MinHash value: equal values cancel in an XOR of two sketches."""
    places = _mixed(least + _TERMS) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def most_bits_apart(similarity: float) -> int:
    """Bits in which two sketches of this similarity differ, and six standard deviations more."""
    apart = 2 * SAMPLES * (1 - similarity + 6 * math.sqrt(similarity * (1 - similarity) / SAMPLES))
    mean = SKETCH_BITS / 2 * (1 - math.exp(-2 * apart / SKETCH_BITS))
    return math.ceil(mean)


def rows_per_band(similarity: float) -> int:
    """The most values a band can have so that pairs of this similarity still meet (6 at 0.85, 5 at 0.8)."""
    meets = (r for r in range(SAMPLES, 1, -1) if (1 - similarity**r) ** (SAMPLES // r) <= MISS_CHANCE)
    return next(meets, 1)


def _signatures(similarity: int, shingle: int):
    rows = rows_per_band(similarity / 100)
    n_bands = SAMPLES // rows

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sizes, classes, bands, sketches = [], [], [], []
                for text in part.column("text"):
                    shingles = shingle_set(text.as_py(), shingle)
                    sizes.append(len(shingles))
                    if not len(shingles):
                        classes.append(None), bands.append(None), sketches.append(None)
                        continue
                    least = min_hashes(shingles)
                    keys = np.full(n_bands, 1, np.uint64)
                    for column in least[: n_bands * rows].reshape(n_bands, rows).T:
                        keys = _mixed(keys + column)
                    classes.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    bands.append(keys.view(np.int64))
                    sketches.append(odd_sketch(least))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                    ["doc_id", "n_shingles", "class", "bands", "sketch"],
                )

    return signatures


def spanning_links(sets: list[np.ndarray], sketches: np.ndarray, similarity: int) -> list[tuple[int, int]]:
    """Links that connect all similar texts: each text is searched from until none is left.

    A link needs 100 * intersection >= similarity * union on the full sets;
    the sketches only rule out pairs that are far below it.
    """
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    members = [numbers[end - size : end] for end, size in zip(ends, sizes, strict=True)]
    words = sketches.view(np.uint64)
    most, marked = most_bits_apart(similarity / 100), np.zeros(len(values), bool)
    left, links = np.arange(len(sets)), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            close = np.bitwise_count(words[left] ^ words[at]).sum(axis=1) <= most
            close &= 100 * np.minimum(sizes[left], sizes[at]) >= similarity * np.maximum(sizes[left], sizes[at])
            marked[members[at]] = True
            found = np.zeros(len(left), bool)
            for i in np.flatnonzero(close):
                both = int(np.count_nonzero(marked[members[left[i]]]))
                found[i] = 100 * both >= similarity * (sizes[at] + sizes[left[i]] - both)
            marked[members[at]] = False
            links += [(at, other) for other in left[found]]
            queue += list(left[found])
            left = left[~found]
    return links


def _cluster_links(similarity: int, shingle: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(text, shingle) for text in group["text"]]
        sketches = np.frombuffer(b"".join(group["sketch"]), np.uint8).reshape(len(group), -1)
        found = np.array(spanning_links(sets, sketches, similarity), np.int64).reshape(-1, 2)
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return links


def near_duplicates(
    docs: DataFrame, similarity: int = SIMILARITY, block_shingles: int = BLOCK_SHINGLES, shingle: int = SHINGLE
) -> DataFrame:
    """The near-duplicate group of every document (``doc_id``, ``text``).

    Documents are linked if their sets of ``shingle``-word sequences have a
    Jaccard similarity of ``similarity`` percent or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least ``doc_id``
    reachable over links, its own included) and ``kept``, true for that least
    document. Null, empty and blank texts have no shingles, link with nothing
    and are kept; so are rows without a ``doc_id``. Rows that repeat a
    ``doc_id`` share its result.
    """
    seen = stored(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
            _signatures(similarity, shingle), "doc_id bigint, n_shingles bigint, class binary, bands array<bigint>, sketch binary"
        ),
        "signatures",
    )
    listed = seen.where("class is not null and doc_id is not null")
    least = stored(listed.groupBy("class").agg(F.min("doc_id").alias("doc_id")), "classes")

    buckets = (
        listed.join(least, ["class", "doc_id"], "left_semi")
        .select("doc_id", F.posexplode("bands").alias("band", "key"))
    )
    shared = buckets.groupBy("band", "key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("most")).where("b < most")
    clusters = connected_components(
        buckets.join(shared, ["band", "key"]).select(F.col("doc_id").alias("a"), "b")
    )

    # Members of a large cluster are dealt into blocks, each joined by some documents of the whole
    # cluster. These guides link most texts across blocks, so blocks need not be compared in pairs.
    members = clusters.select(F.col("node").alias("doc_id"), "component").join(
        listed.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]), "doc_id"
    )
    sizes = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"), F.ceil(F.count("*") / GUIDES).alias("every")
    )
    members = stored(
        members.join(sizes, "component").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")),
        "cluster-members",
    )
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    is_guide = F.pmod(F.xxhash64("doc_id", F.lit("guide")), F.col("every")) == 0
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def links_within(placed: DataFrame) -> DataFrame:
        groups = texts.join(placed, "doc_id").groupBy("component", "i", "j")
        return stored(groups.applyInPandas(_cluster_links(similarity, shingle), "a bigint, b bigint"), "similar-pairs")

    links = links_within(members.select(
        "doc_id", "component", "sketch", F.explode(F.when(is_guide, all_blocks).otherwise(F.array("own"))).alias("i"), F.lit(0).alias("j")
    ))
    groups = stored(connected_components(links), "groups")

    # What has not joined its cluster's largest group is compared with every block.
    split = members.where("blocks > 1").join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("found")), "doc_id", "left")
    split = split.withColumn("found", F.coalesce("found", "doc_id"))
    largest = split.groupBy("component", "found").count().groupBy("component").agg(F.max_by("found", F.struct("count", "found")).alias("largest"))
    rest = stored(split.join(largest, "component").where("found != largest").drop("found", "largest"), "unsettled-members")
    if not rest.isEmpty():
        parts = rest.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
        every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        placed = rest.join(parts, "component").select("doc_id", "component", "sketch", part.alias("i"), F.explode(all_blocks).alias("j")).union(
            members.join(parts, "component").select("doc_id", "component", "sketch", every_part.alias("i"), F.col("own").alias("j"))
        )
        groups = stored(connected_components(links.union(links_within(placed.distinct()))), "groups")

    classes = least.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "class", F.coalesce("component", "doc_id").alias("component_id")
    )
    return seen.select("doc_id", "n_shingles", "class").join(classes, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
