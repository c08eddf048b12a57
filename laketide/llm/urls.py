"""Judging web addresses by rules for hosts and paths, and by words of the host.

A rule (host, path) fits the addresses of its host and all subdomains whose
path starts with the rule's. Rules and blocked words are the listed keys. A
blocked Bloom filter of them, in which each key sets a few bits of one 64-bit
block, passes the keys of an address that may be listed; an exact join with
the list then removes the false positives. So only possible hits are joined,
however long the list is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketide.llm.common import LOWER, UPPER

#: Words of a host name that block addresses which no rule judges.
BLOCKED_WORDS = ("adult", "ads", "bets", "casino", "escort", "pills", "poker", "porn", "spam", "viagra", "xxx")
#: The filter has a block for every few keys, at most this many (8 MB). Longer lists give more false positives to join.
MOST_BLOCKS = 1 << 20
KEYS_PER_BLOCK = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of ``url``; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(F.regexp_extract(rest, r"^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/]*", 0)
    return F.translate(host, UPPER, LOWER), F.substr(rest, F.length(host) + 1)


def _place(blocks: int) -> tuple[Column, Column]:
    """The block of a key (``host``, ``path``) and its bits within the block."""
    hashed = F.xxhash64("host", "path")
    bit = lambda n: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(hashed, 6 * n).bitwiseAND(63).cast("int"))
    return F.pmod(F.shiftrightunsigned(hashed, 24), F.lit(blocks)), reduce(Column.bitwiseOR, [bit(n) for n in range(4)])


def _filter_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of all ``listed`` keys, an array of ``blocks`` numbers."""
    block, bits = _place(blocks)
    filled = listed.groupBy(block.alias("id")).agg(F.bit_or(bits).alias("bits"))
    every = listed.sparkSession.range(blocks).join(filled, "id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return every.agg(ordered["bits"])


def judge(pages: DataFrame, rules: DataFrame, words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """Whether each address is allowed or blocked, and by which rule.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``host``, ``path``
    and ``verdict`` (``allow`` or ``block``). Returns ``page`` (the row as it
    came), ``host``, ``path``, ``rule`` and ``verdict``. The longest fitting
    rule wins, of equally long ones that with the longer host, then a blocking
    one. Without a rule (``rule`` is null), an address is blocked if its host
    has one of ``words`` between characters other than letters and digits,
    else allowed. Null addresses and those without ``://`` have an empty host
    and path and are allowed. Rows with equal ids or addresses are all kept.
    """
    spark = pages.sparkSession
    rules = rules.where("host != '' and path is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict", F.lit(True).alias("is_rule"),
    )
    # A word is listed under an empty host, which no rule has.
    listed = rules.unionByName(spark.range(1).select(
        F.lit("").alias("host"), F.explode(F.lit(list(words)).cast("array<string>")).alias("path"),
        F.lit("block").alias("verdict"), F.lit(False).alias("is_rule"),
    ))
    # Only parts as long as those of some rule can be listed: few, however many rules there are.
    shape = F.struct(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"))
    n_listed, shapes = listed.agg(F.count("*"), F.to_json(F.collect_set(F.when(F.col("is_rule"), shape)))).first()
    shapes = F.from_json(F.lit(shapes), "array<struct<labels:int,length:int>>")
    blocks = min(MOST_BLOCKS, n_listed // KEYS_PER_BLOCK + 1)

    host, path = host_and_path(F.col("url"))
    addresses = pages.select("page_id", "url", host.alias("host"), path.alias("path")).where("host != ''")
    labels = F.size(F.split("host", r"\."))
    fitting = F.filter(shapes, lambda s: (s["labels"] <= labels) & (s["length"] <= F.length("path")))
    parts = F.transform(fitting, lambda s: F.struct(
        F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]).alias("host"),
        F.substr("path", F.lit(1), s["length"]).alias("path"),
    ))
    in_host = F.transform(F.array_distinct(F.split("host", "[^a-z0-9]+")), lambda w: F.struct(F.lit("").alias("host"), w.alias("path")))
    keys = addresses.select("page_id", "url", F.explode(F.concat(parts, in_host)).alias("key")).select("page_id", "url", "key.*")
    block, bits = _place(blocks)
    possible = keys.where(F.get(_filter_blocks(listed, blocks).scalar(), block.cast("int")).bitwiseAND(bits) == bits)

    rule = F.when(F.col("is_rule"), F.concat("host", "path"))
    order = F.struct("is_rule", F.length(rule).alias("size"), F.length("host").alias("host_size"), "verdict", rule.alias("rule"))
    best = possible.join(listed, ["host", "path"]).groupBy("page_id", "url").agg(F.max(order).alias("best"))

    every = pages.select(F.struct(*pages.columns).alias("page"))
    same = F.col("page.page_id").eqNullSafe(best["page_id"]) & (F.col("page.url") == best["url"])
    host, path = host_and_path(F.col("page.url"))
    return every.join(best, same, "left").select(
        "page", host.alias("host"), path.alias("path"), F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
    )
