"""Keyed tables whose merges rewrite only the rows near the changed ones.

The rows of a key always lie in the same bucket. A merge writes the buckets that it changes
to a numbered folder of their own (``v000001/bucket=7``), which counts once it is complete,
and readers take each bucket from its newest folder. Other buckets keep their files. A merge
that failed, or is run again under its number, replaces its own folder.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.stored import _fs, _version, complete_folders

BUCKETS = 64  # of a table, for good


def newest_buckets(spark: SparkSession, root: str, before: int | None = None) -> dict[int, str]:
    """The folder that holds each bucket, as of all merges or of those ``before`` a number."""
    found = {}
    for n in complete_folders(spark, root, "v"):
        if before is None or n < before:
            fs, folder, _ = _fs(spark, _version(root, n))
            for status in fs.listStatus(folder):
                if name := re.fullmatch(r"bucket=(\d+)", status.getPath().getName()):
                    found[int(name[1])] = status.getPath().toString()
    return found


def read_buckets(spark: SparkSession, root: str, schema) -> DataFrame:
    """The whole table, or the columns of it that ``schema`` names."""
    folders = newest_buckets(spark, root)
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def merge_buckets(root: str, updates: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame], number: int | None = None,
                  buckets: int = BUCKETS) -> list[str]:
    """Merge ``updates`` into the table at ``root``. ``merge`` turns the stored and the new rows
    of some keys, in the columns of ``updates``, into the rows to store, which may have more.

    ``number`` orders the merges and is the next one by default. Only the numbers of the
    changed buckets reach the driver. Returns the folders that are no longer current; they
    stay for readers that still use them.
    """
    spark = updates.sparkSession
    if number is None:
        number = max(complete_folders(spark, root, "v"), default=0) + 1
    of = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    stored = newest_buckets(spark, root, number)
    changed = [r[0] for r in updates.select(of).distinct().collect()]
    old = [stored[b] for b in changed if b in stored]
    if not changed:
        return []
    rows = spark.read.schema(updates.schema).parquet(*old).unionByName(updates) if old else updates
    merge(rows).withColumn("bucket", of).hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(_version(root, number))
    return old
