"""laketide: stream-to-lakehouse jobs on Spark.

Decode message topics (Avro and JSON) into typed DataFrames, clean and
transform them, join keyed streams, and land them in Parquet files, topics
or keyed catalog tables with upsert, insert, overwrite and delete
semantics. Everything is expressed with the DataFrame API, Spark SQL and
Structured Streaming; the same functions serve batch and streaming input
wherever Spark allows.
"""

__all__ = ["schemas", "session"]
