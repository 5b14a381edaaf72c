"""Near-duplicate documents by MinHash, banding and connected components.

Documents with the same set of shingles form a class, and only one document of each class
is compared with others. Band buckets propose pairs in two steps. First each document is
checked against one pivot, that of the buckets it shares most often; a bucket's pivot is the
document that meets the most others in all its buckets. Then only documents whose buckets
still hold several components are checked against the rest of those buckets. A group of
copies so needs about as many checks as it has members, and no link that joins two groups
is lost. Parity sketches rule out most of the rest without
error, and every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope import runtime
from feedscope.llm import words
from feedscope.llm.components import connected_components

# 64 bands of 7 minima: a pair of similarity 0.8 shares no band once in four million times.
BANDS, ROWS = 64, 7

_draw = np.random.Generator(np.random.PCG64(7))
_FACTORS = _draw.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BLOCK = 512
_LONGS = 16  # of a sketch
_SINGLE = np.uint64(0x5BD1E995)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``size`` words; a shorter text
    is one shingle, and one without words has none. A-Z counts as a-z."""
    found = words.split(texts, words.UNSPACED, lower=True)
    bounds = found.bounds
    shingles = words.runs(found.hashes, size)
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= size:
            out.append(np.unique(shingles[a : b - size + 1]))
        else:
            out.append(words.runs(found.hashes[a:b], b - a) ^ _SINGLE if b > a else found.hashes[:0])
    return out


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each band of minima over the shingles."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(small), _BLOCK):
        values = _FACTORS[:, None] * small[at : at + _BLOCK]
        values += _SHIFTS[:, None]
        np.minimum(minima, values.min(axis=1), out=minima)
    table = minima.reshape(BANDS, ROWS).astype(np.uint64)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        total = words.mix(total * np.uint64(0x9E3779B97F4A7C15) + table[:, k])
    return total.view(np.int64)


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), size)
            # Two sums over differently mixed shingles tell sets apart.
            sums = [
                pa.array(np.array([words.mix(s ^ np.uint64(k)).sum() for s in sets], np.uint64).view(np.int64))
                for k in (1, 2)
            ]
            bands = [band_hashes(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), *sums, pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return sign


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted rows, those whose bucket has another row; also the partition's first and
    last row, as their buckets may go on in the neighbouring partitions."""
    before, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.concat_batches([held, batch]) if held is not None else batch
        bucket = rows.column(0).to_numpy()
        same = np.concatenate(([before is None or before == bucket[0]], bucket[1:] == bucket[:-1]))
        keep = same[:-1] | same[1:]
        yield rows.slice(0, len(keep)).filter(pa.array(keep))
        held = rows.slice(len(keep))
        if len(keep):
            before = bucket[-2]
    if held is not None:
        yield held


def _sketch(size: int):
    """Each shingle flips one bit. Sketches differ in no more bits than sets in shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shift = np.uint64(64 - (64 * _LONGS).bit_length() + 1)
        for batch in batches:
            sets = shingle_sets(batch.column(1), size)
            bits = [np.bincount((s >> shift).astype(np.int64), minlength=64 * _LONGS) & 1 for s in sets]
            longs = [np.packbits(b.astype(bool)).view(np.int64) for b in bits]
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(longs, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "size", "sketch"])

    return sketch


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)
            keep = []
            for a, b in zip(left, right):
                common = 0
                if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)):
                    at = np.searchsorted(a, b)
                    common = int((a[np.minimum(at, len(a) - 1)] == b).sum())
                keep.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return confirm


def near_copies(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``shingle``-word shingles have a Jaccard similarity of
    at least ``percent`` hundredths, directly or through others.

    Returns doc_id, n_shingles (size of the set), component_id (smallest doc_id of the
    group) and kept (true for the document that stands for its group). Documents without
    words are linked with nothing. A row without an id has no component and is kept. Rows
    that share an id count as one document with the links of each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    signed = runtime.store(
        texts.mapInArrow(
            _sign(shingle), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
        ),
        "signatures",
    )
    linked = signed.where("doc_id is not null and n_shingles > 0")
    classes = linked.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    buckets = runtime.store(
        classes.select(F.explode("bands").alias("bucket"), "id")
        .repartitionByRange("bucket", "id")
        .sortWithinPartitions("bucket", "id")
        .mapInArrow(_shared, "bucket long, id long"),
        "buckets",
    )
    members = runtime.store(texts.join(buckets.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"), "members")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return runtime.store(
            pairs.join(members.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(members.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm(shingle, percent), "a long, b long"),
            "links",
        )

    # The document that meets the most others is the likeliest to be similar to them all.
    meets = buckets.join(buckets.groupBy("bucket").count(), "bucket").groupBy("id").agg(F.sum("count").alias("meets"))
    pivots = buckets.join(meets, "id").groupBy("bucket").agg(F.max_by("id", F.struct("meets", -F.col("id"))).alias("a"))
    tried = runtime.store(
        buckets.join(pivots, "bucket")
        .where("id != a")
        .groupBy("id", "a")
        .count()
        .groupBy(F.col("id").alias("b"))
        .agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
        "pairs",
    )
    links = confirmed(tried)
    groups = connected_components(links)

    # Buckets that still hold several components: all but the largest meet the rest.
    placed = (
        buckets.join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("bucket", "id", F.coalesce("component", "id").alias("component"))
    )
    mixed = (
        placed.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.max_by("component", F.struct("count", "component")).alias("largest"))
        .where("n > 1")
        .select("bucket", "largest")
    )
    sketches = members.select("doc_id", "text").mapInArrow(_sketch(shingle), "id long, size long, sketch array<long>")
    placed = runtime.store(placed.join(mixed, "bucket").join(sketches, "id"), "mixed-buckets")
    others = placed.where("component != largest").select(
        "bucket", *(F.col(c).alias(f"other_{c}") for c in ("id", "component", "size", "sketch"))
    )
    # Similar sets differ in so few shingles that their sketches can't differ in more bits.
    bits = (F.bit_count(F.get("sketch", F.lit(k)).bitwiseXOR(F.get("other_sketch", F.lit(k)))) for k in range(_LONGS))
    close = reduce(add, bits) * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)
    pairs = (
        others.join(placed, "bucket")
        .where("other_component != component and (component = largest or other_id < id)")
        .where(close)
        .select(F.least("other_id", "id").alias("a"), F.greatest("other_id", "id").alias("b"))
        .distinct()
        .join(tried, ["a", "b"], "left_anti")
    )
    groups = connected_components(links.unionByName(confirmed(pairs)))

    own = linked.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node")).join(groups, "node", "left")
    own = own.select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    joined = signed.drop("bands").join(own, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def similar_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_copies(spark.read.parquet(f"{table_dir}/documents.parquet"), shingle=2)
