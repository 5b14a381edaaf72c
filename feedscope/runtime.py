"""Session-level helpers: where jobs may write, and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables (places, countries, filter rules) are broadcast or collected only
# below these row counts; above them the plans fall back to shuffle joins.
BROADCAST_MAX_ROWS = 200_000
COLLECT_MAX_ROWS = 50_000
LISTING_TASKS = 64


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep their intermediate tables, stream checkpoints and sinks below it, so
    they survive the loss of an executor and never land on a machine-local disk.
    Where it is unset, a folder in the warehouse, which is shared as well, serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints").rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/feedscope/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the configured checkpoint root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (``checkpoint``) so iterative jobs keep short plans."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a Parquet table below the checkpoint root and read it back.

    What follows then starts from files that outlive any executor.
    """
    path = job_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the side really is small.

    Above the bound the DataFrame is returned unchanged and Spark plans a shuffle join
    (adaptive execution may still convert it once it has seen the real size).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def collect_bounded(df: DataFrame, max_rows: int = COLLECT_MAX_ROWS) -> list | None:
    """Collect a small dimension to the driver, or ``None`` when it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    return None if len(rows) > max_rows else rows


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """For planning reads of very many small files, and while streams over them run.

    Spark lists them with one task for each file or folder, up to 10,000, and starting those
    tasks takes longer than the listing."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
