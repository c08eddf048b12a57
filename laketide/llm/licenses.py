"""License detection with a positional index of rare license words.

Each license notice is indexed by its rarest words, as counted over the
corpus. A text's rare license words are looked up in the index, and each says
where a notice would begin; enough of the notice's rare words must agree on
that place. A notice found this way counts once its key phrase is there word
by word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketide.llm.common import LOWER, PLAIN_WORD, UPPER, all_matches, text_or_empty


@dataclass(frozen=True)
class Notice:
    """Words that identify a license; the first ``key`` words are mandatory, one by one."""

    label: str
    words: str
    key: int


#: Phrases whose places are all reported.
PHRASES = (
    Notice("mit", "mit license", 2),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
)
#: Opening words of common license texts and notices, in lower case without punctuation.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", 7),
    Notice("apache-2.0", "licensed under the apache license version 2 0", 8),
    Notice("gpl-3.0", "gnu general public license version 3", 6),
    Notice("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license", 14),
    Notice("gpl-2.0", "gnu general public license version 2", 6),
    Notice("gpl-2.0", "gnu general public license as published by the free software foundation either version 2 of the license", 14),
    Notice("lgpl", "gnu lesser general public license", 5),
    Notice("agpl", "gnu affero general public license", 5),
    Notice("mpl-2.0", "mozilla public license version 2 0", 6),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", 8),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", 9),
    Notice("isc", "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted", 8),
    Notice("cc-by-nc-4.0", "cc by nc 4 0", 5),
    Notice("cc-by-sa-4.0", "cc by sa 4 0", 5),
    Notice("cc-by-4.0", "cc by 4 0", 4),
    Notice("cc0-1.0", "cc0 1 0", 3),
)
#: A notice is indexed by so many of its rarest words; this share of them must stand in place.
RARE_WORDS, IN_PLACE = 6, 0.6


def license_words(text: Column) -> Column:
    return all_matches(F.translate(text, UPPER, LOWER), PLAIN_WORD)


def word_rarity(docs: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every word of the notices, over all documents."""
    vocabulary = sorted({w for n in PHRASES + NOTICES for w in n.words.split()})
    words = F.filter(license_words(text_or_empty()), lambda w: w.isin(vocabulary))
    found = docs.select(F.explode(F.array_distinct(words)).alias("word")).groupBy("word").count().collect()
    total, counts = docs.count(), {r["word"]: r["count"] for r in found}  # one row per word of the notices
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def find_licenses(docs: DataFrame, rarity: dict[str, float]) -> DataFrame:
    """License phrases and notices of every document.

    Returns ``document`` (the row as it came), ``n_words``, ``phrases`` and
    ``notices``: arrays of (start, label, share), where start counts words
    from 0 and share is how many of the notice's words stand in place. A null
    text counts as empty. Every place is reported, also where notices overlap.
    """
    rarest = lambda notice: sorted(enumerate(notice.words.split()), key=lambda p: (-rarity[p[1]], p[0]))[:RARE_WORDS]

    def openers(notice: Notice) -> list[tuple[int, str]]:
        """The rarest words, so many that one of them stands in place wherever enough of all do."""
        rare = rarest(notice)
        return rare[: len(rare) - math.ceil(IN_PLACE * len(rare)) + 1]

    anchors = sorted({w for n in PHRASES + NOTICES for _, w in openers(n)})
    rows = docs.select(F.struct(*docs.columns).alias("document"), license_words(text_or_empty()).alias("words"))
    rows = rows.select(
        "document", "words",
        F.filter(
            F.transform("words", lambda w, i: F.when(w.isin(anchors), F.struct(i.alias("at"), w.alias("word")))),
            lambda p: p.isNotNull(),
        ).alias("postings"),
    )
    words, postings = F.col("words"), F.col("postings")
    kind = "array<struct<start:bigint,label:string,share:double>>"

    def places(notice: Notice) -> Column:
        rare = rarest(notice)
        text = notice.words.split()
        at = lambda start, i: F.when(start + i >= 0, F.get(words, start + i))
        begins = lambda i, word: F.transform(F.filter(postings, lambda p: p["word"] == word), lambda p: p["at"] - i)
        starts = F.array_distinct(F.concat(*(begins(i, word) for i, word in openers(notice))))

        def fits(start: Column) -> Column:
            aligned = sum((F.coalesce((at(start, i) == w).cast("int"), F.lit(0)) for i, w in rare), F.lit(0))
            phrase = F.lit(True)
            for i, w in enumerate(text[: notice.key]):
                phrase = phrase & F.coalesce(at(start, i) == w, F.lit(False))
            return (start >= 0) & (aligned >= IN_PLACE * len(rare)) & phrase

        def place(start: Column) -> Column:
            same = F.size(F.filter(F.zip_with(F.slice(words, start + 1, len(text)), F.array(*map(F.lit, text)), lambda a, b: a == b), lambda x: x))
            return F.struct(start.cast("bigint").alias("start"), F.lit(notice.label).alias("label"), (same / len(text)).alias("share"))

        return F.transform(F.filter(starts, fits), place)

    def found(notices: tuple[Notice, ...]) -> Column:
        none = F.array().cast(kind)
        return F.when(F.size(postings) > 0, F.sort_array(F.concat(none, *map(places, notices)))).otherwise(none)

    return rows.select(
        "document", F.size("words").cast("bigint").alias("n_words"),
        found(PHRASES).alias("phrases"), found(NOTICES).alias("notices"),
    )
