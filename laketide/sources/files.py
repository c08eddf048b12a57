"""Delimited text files and synthetic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, columns: list[str], sep: str = ";") -> DataFrame:
    """Delimited text files with one header line, fields bound by position.

    Every column is read as text (parse with ``parse_rows`` afterwards);
    fields past ``columns`` are ignored and missing ones are null.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _ranged(name: str, seed: int, low: int, high: int):
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(name))
    return (F.lit(low) + F.pmod(h, F.lit(high - low + 1))).cast("long")


def generate(spark: SparkSession, schema: dict, n_rows: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``n_rows`` random rows for a flat Avro record schema.

    Values derive from a hash of (row id, seed, field name), so they do not
    depend on how the rows are partitioned. An ``arg.properties.range`` of
    ``{"min": a, "max": b}`` on an int or long field bounds its values; the
    message key is a decimal string from "0" to "999", unrelated to the
    fields.
    """
    ids = spark.range(0, n_rows, 1, partitions) if partitions else spark.range(n_rows)
    cols = []
    for f in schema["fields"]:
        t = f["type"]
        props = t.get("arg.properties", {}) if isinstance(t, dict) else {}
        kind = t["type"] if isinstance(t, dict) else t
        name = f["name"]
        span = props.get("range", {})
        if kind in ("int", "long"):
            low, high = int(span.get("min", 0)), int(span.get("max", (1 << 31) - 1))
            col = _ranged(name, seed, low, high)
            cols.append((col.cast("int") if kind == "int" else col).alias(name))
        elif kind == "double":
            unit = _ranged(name, seed, 0, (1 << 52) - 1) / F.lit(float(1 << 52))
            low, high = float(span.get("min", 0.0)), float(span.get("max", 1.0))
            cols.append((F.lit(low) + unit * F.lit(high - low)).alias(name))
        elif kind == "boolean":
            cols.append((_ranged(name, seed, 0, 1) == 1).alias(name))
        elif kind == "string":
            cols.append(F.concat(F.lit(f"{name}-"), F.hex(_ranged(name, seed, 0, (1 << 40) - 1))).alias(name))
        else:
            raise ValueError(f"unsupported field type for generation: {kind!r}")
    key = _ranged("key", seed, 0, 999).cast("string").alias("key")
    return ids.select(key, *cols)
