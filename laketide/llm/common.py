"""Helpers shared by the corpus operators: word patterns and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketide.session import new_path

#: A word is a run of anything but ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: A word is a run of ASCII letters, digits and non-ASCII characters.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def all_matches(text: Column, pattern: str) -> Column:
    """Every leftmost non-overlapping match of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps neither recompute it nor depend on the executors that made
    it, and its file sizes let Spark choose a broadcast only where it fits.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is listed in ``dropped``."""
    ids = stored(dropped.select("doc_id"), "dropped-ids")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)
