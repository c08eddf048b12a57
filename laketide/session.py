"""Where jobs keep the tables, checkpoints and intermediate results they write.

Jobs never write to a machine-local temporary folder on a cluster: every
path they create lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same folder that ``DataFrame.checkpoint``
uses). Only a local session without that setting gets a scratch folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, from the session's settings."""
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a folder shared by "
                "all executors for their tables and checkpoints"
            )
        # A local session has no cluster to share with: a scratch folder of
        # this run serves, and is recorded so later jobs use the same one.
        path = tempfile.mkdtemp(prefix="run-")
        spark.conf.set(CHECKPOINT_DIR_KEY, path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder from the settings."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def written_once(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a table in the shared folder, which is removed on leaving the block."""
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared folder and cut its lineage.

    Used by iterative jobs so that a lost executor recomputes at most one
    round, and the plan does not grow with the number of rounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
