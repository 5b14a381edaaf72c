"""Merging the many small files that continuous landing leaves behind.

A table is a folder of numbered batches (``batch=12/capture_date=...``), which landing adds,
and of merges, each named after the last batch in it (``merge=12/capture_date=...``). A folder
counts once it is complete. Readers take each date from its newest merge, and the batches
since. So they see the old files or the new ones, always all rows, also while landing goes on,
and a merge that breaks off changes nothing. Replaced files stay for readers that still use
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.stored import _fs, complete_folders
from feedscope.runtime import many_files

ROWS_PER_FILE = 100_000


def add_batch(rows: DataFrame, root: str, number: int, date: str = "capture_date") -> None:
    """Land a batch, or replace it where it is run again. Numbers ascend."""
    rows.write.mode("overwrite").partitionBy(date).parquet(f"{root}/batch={number}")


def _dates(spark: SparkSession, folders: list[str]) -> dict[str, str]:
    """The last of the ``folders`` that holds each date, by the name of the date's own folder."""
    found = {}
    for folder in folders:
        fs, path, _ = _fs(spark, folder)
        found |= {s.getPath().getName(): s.getPath().toString() for s in fs.listStatus(path) if s.isDirectory()}
    return found


def _current(spark: SparkSession, root: str) -> tuple[dict[str, str], list[int]]:
    """Where each merged date lies, and the batches that no merge holds yet."""
    merges = complete_folders(spark, root, "merge=")
    batches = complete_folders(spark, root, "batch=")
    return _dates(spark, [f"{root}/merge={n}" for n in merges]), [n for n in batches if not merges or n > merges[-1]]


def _read(spark: SparkSession, root: str, schema, merged: list[str], batches: list[int]) -> DataFrame:
    out = spark.createDataFrame([], schema).withColumn("file", F.lit(None).cast("string"))
    for folders in (merged, [f"{root}/batch={n}" for n in batches]):
        if folders:
            with many_files(spark):
                rows = spark.read.schema(schema).option("basePath", root).parquet(*folders)
            out = out.unionByName(rows.select(*out.columns[:-1], F.col("_metadata.file_path").alias("file")))
    return out


def read_compacted(spark: SparkSession, root: str, schema) -> DataFrame:
    """All rows of the table, with the ``file`` that holds each."""
    merged, batches = _current(spark, root)
    return _read(spark, root, schema, list(merged.values()), batches)


def compact(spark: SparkSession, root: str, schema, keys: list[str], date: str = "capture_date",
            rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge the batches that were added since the last merge, together with what is merged of
    their dates; other dates keep their files.

    A file holds one date and at most ``rows_per_file`` rows, and n rows of a date make at most
    1 + 2n / ``rows_per_file`` files. The ``keys`` of a row, which differ between rows, choose
    its file, so a large date is spread over many tasks and a task that runs again gives the
    same files.
    """
    merged, batches = _current(spark, root)
    if not batches:
        return
    touched = _dates(spark, [f"{root}/batch={n}" for n in batches])
    rows = _read(spark, root, schema, [merged[d] for d in touched if d in merged], batches).drop("file")
    files = rows.groupBy(F.col(date).alias("of")).agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
    (
        rows.join(files, F.col(date).eqNullSafe(F.col("of")))
        .withColumn("part", F.pmod(F.xxhash64(*keys), "files"))
        .repartition(date, "part")
        .select(*rows.columns)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(date)
        .parquet(f"{root}/merge={batches[-1]}")
    )
