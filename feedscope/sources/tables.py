"""Readers for a table directory, where table ``name`` is stored at ``<root>/<name>.parquet``
(a single Parquet file or a folder of them), with the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedscope.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one table as a stream of its Parquet files.

    A streaming file source watches a folder. When the table is a single file, the
    folder holding it is watched and a glob filter keeps only that file.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(path).isFile():
        return reader.option("pathGlobFilter", path.getName()).load(path.getParent().toString())
    return reader.load(path.toString())
