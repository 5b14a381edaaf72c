"""Places of rows in a sorted order, however many rows a group has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope import runtime


def ranked(rows: DataFrame, order: Sequence[str], by: str | None = None) -> DataFrame:
    """``rows`` with ``position``, their place from 0 in the order of the columns ``order``
    (nulls first), and ``n_ranked``, how many rows there are; both within equal values of
    ``by``, where null is a value too.

    Rows are sorted once, in ranges that also split a large group. Only the counts of rows
    for each range and group are then added up.
    """
    keys = [by, *order] if by else list(order)
    placed = runtime.store(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()),
        "ranked",
    )
    # The id counts the rows of a partition from 0 in its lower 33 bits.
    part, group = F.shiftright("at", 33), F.col(by) if by else F.lit(0)
    counts = placed.groupBy(group.alias("of"), part.alias("part")).agg(F.count("*").alias("n"), F.min("at").alias("first"))
    within = Window.partitionBy("of")
    earlier = F.sum("n").over(within.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        "of", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(within).alias("n_ranked")
    )
    return placed.join(offsets, (part == F.col("part")) & group.eqNullSafe(F.col("of"))).select(
        *rows.columns, (F.col("at") + F.col("shift")).alias("position"), "n_ranked"
    )
