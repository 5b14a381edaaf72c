"""Stored tables that jobs append to or merge into.

Plain Parquet folders, written through Spark's commit protocol so a file is visible
only once its task commits. A keyed table is kept as numbered folders (``v000001``,
...) that count once complete, so a failed run leaves the last good state readable and a
rerun of the same input gives the same content. A table that only takes new keys gains
a folder with the new rows for each merge; ``buckets`` keeps tables whose rows change.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def complete_folders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Ascending numbers of the completely written folders ``<root>/<prefix><number>``."""
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for st in fs.listStatus(hroot):
        m = re.fullmatch(re.escape(prefix) + r"(\d+)", st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to its end at ``path``."""
    fs, success, _ = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(success)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself."""
    fs, hpath, _ = _fs(spark, path)
    fs.delete(hpath, True)


def _version(root: str, n: int) -> str:
    return f"{root}/v{n:06d}"


def read_inserted(spark: SparkSession, root: str) -> DataFrame | None:
    """All rows of a table that only takes new keys."""
    versions = complete_folders(spark, root, "v")
    return spark.read.parquet(*(_version(root, n) for n in versions)) if versions else None


def write_next(df: DataFrame, root: str) -> None:
    versions = complete_folders(df.sparkSession, root, "v")
    df.write.mode("overwrite").parquet(_version(root, versions[-1] + 1 if versions else 1))


def merge_insert_only(root: str, updates: DataFrame, key: str) -> DataFrame:
    """Insert rows whose key is not yet stored; stored rows are neither read whole nor
    written again."""
    current = read_inserted(updates.sparkSession, root)
    new = updates if current is None else updates.join(current.select(key), key, "left_anti").select(*updates.columns)
    write_next(new, root)
    return read_inserted(updates.sparkSession, root)


def not_stored(df: DataFrame, stored: DataFrame, keys: list[str], date: str, dates: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are not in ``stored``. The keys settle the partition
    column ``date``, so only partitions within the span of ``dates`` are read."""
    span = dates.agg(F.min(date).alias("a"), F.max(date).alias("b")).first()
    near = F.col(date).isNull()
    if span.a is not None:
        near = near | F.col(date).between(span.a, span.b)
    return df.join(stored.where(near).select(*keys), keys, "left_anti").select(*df.columns)


def append_new_keys(df: DataFrame, root: str, keys: list[str], date: str,
                    dates: DataFrame) -> DataFrame:
    """Append rows whose ``keys`` are not stored yet, partitioned by ``date``, which lies within the span of ``dates``;
    earlier partitions are not rewritten and a rerun over the same input adds nothing."""
    spark = df.sparkSession
    fs, hroot, _ = _fs(spark, root)
    if fs.exists(hroot):
        df = not_stored(df, spark.read.schema(df.schema).parquet(root), keys, date, dates)
    df.write.mode("append").partitionBy(date).parquet(root)
    return spark.read.schema(df.schema).parquet(root)
