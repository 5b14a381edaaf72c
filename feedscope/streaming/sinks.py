"""Exactly-once sinks for streaming results.

Stateless projections go to Spark's file sink, whose commit log makes every file
visible once and only once, even when a micro-batch is retried after a failure.

Running totals go to a folder of partial totals: each micro-batch counts its own rows
and writes them to a folder of its own with overwrite, so a retried batch replaces its
own output, and readers add the parts up. A row counts however late it arrives, and no
state is held in memory. Every so often a batch also writes the totals of everything up
to it, and readers start from the newest of those.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedscope.operators.stored import complete_folders, delete_folder

FOLD_EVERY = 50


def read_totals(spark: SparkSession, root: str, keys: list[str], schema: str, upto: int | None = None) -> DataFrame:
    """The totals of all micro-batches, or of those up to number ``upto``. ``schema`` is
    the DDL of the result; what is not in ``keys`` is summed."""
    def there(prefix: str) -> list[int]:
        return [n for n in complete_folders(spark, root, prefix) if upto is None or n <= upto]

    folded = there("upto-")[-1:]
    paths = [f"{root}/upto-{n}" for n in folded]
    paths += [f"{root}/batch-{n}" for n in there("batch-") if not folded or n > folded[0]]
    if not paths:
        return spark.createDataFrame([], schema)
    parts = spark.read.schema(schema).parquet(*paths)
    sums = [F.sum(c).alias(c) for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*sums).select(*parts.columns)


def totals_writer(totals: Callable[[DataFrame], DataFrame], root: str, keys: list[str], schema: str,
                  fold_every: int = FOLD_EVERY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function adding each micro-batch's ``totals`` to ``root``.

    Once a new sum of totals is complete, the folders that the sum before it replaced are
    deleted, as far as this run wrote them; that last sum stays for readers and restarts.
    """
    written: list[tuple[int, str]] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals(batch).write.mode("overwrite").parquet(f"{root}/batch-{batch_id}")
        written.append((batch_id, f"{root}/batch-{batch_id}"))
        if (batch_id + 1) % fold_every:
            return
        last = [n for n in complete_folders(spark, root, "upto-") if n < batch_id][-1:]
        before = read_totals(spark, root, keys, schema, upto=batch_id - 1)
        own = spark.read.schema(schema).parquet(f"{root}/batch-{batch_id}")
        sums = [F.sum(c).alias(c) for c in own.columns if c not in keys]
        both = before.unionByName(own).groupBy(*keys).agg(*sums).select(*own.columns)
        both.write.mode("overwrite").parquet(f"{root}/upto-{batch_id}")
        for n, path in list(written):
            if last and n <= last[0] and path != f"{root}/upto-{last[0]}":
                delete_folder(spark, path)
                written.remove((n, path))
        written.append((batch_id, f"{root}/upto-{batch_id}"))

    return write


def start_totals(rows: DataFrame, totals: Callable[[DataFrame], DataFrame], root: str, checkpoint: str,
                 keys: list[str], schema: str, fold_every: int = FOLD_EVERY,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start a stream whose running ``totals`` are kept below ``root``."""
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        totals_writer(totals, root, keys, schema, fold_every)
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_files(rows: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, trigger: dict | None = None,
                options: dict | None = None) -> StreamingQuery:
    """Start an append-only stream into the file sink at ``path``."""
    writer = rows.writeStream.format(fmt).outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
