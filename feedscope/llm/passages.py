"""Removal of passages that repeat across a corpus.

Every window of consecutive words is hashed and looked up among the windows before it, so a
repeat is found wherever it begins. Windows are dealt out by a content-defined anchor, the
lowest hash of the short runs of words in them: equal windows have equal anchors and meet in one
task. Neighbours mostly share their anchor and travel together as a phrase, so comparing with
all earlier text takes a single shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import words
from feedscope.runtime import row_count_at_most, store

WINDOW = 20  # words that must repeat in a row
ANCHOR = 5  # words of an anchor
CHUNK_BYTES = 12 << 20  # text that is compared with itself before the shuffle
OFTEN = 1 << 16  # windows from which an anchor is split, as estimated from a sample
MOST = 1 << 20  # anchors that are split, so that every task can hold the list (8 MB)
_SAMPLE = 16  # one document of so many is in that sample
_PHRASE = 32  # windows of a phrase at most: the bits of its mask
_LAST = (1 << 63) - 1

PHRASE_SCHEMA = "anchor long, id long, twin int, start int, found int, windows binary"


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:])
        have += step
    return x


def _masks(bits: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One mask for each group of windows that begins at ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    return np.bitwise_or.reduceat(bits.astype(np.uint32) << offsets.astype(np.uint32), starts)


def _windows(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Document, place in it, hash and anchor of each window that lies within one document."""
    found = words.split(texts, words.UNSPACED)
    if len(found.hashes) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    doc = np.repeat(np.arange(len(texts)), found.counts)
    at = np.flatnonzero(doc[window - 1 :] == doc[: len(doc) - window + 1])
    hashes = words.runs(found.hashes, window)[at]
    anchor = _sliding_min(words.runs(found.hashes, ANCHOR), window - ANCHOR + 1)[at]
    return doc[at], at - found.bounds[doc[at]], hashes, anchor


def _count_anchors(window: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, CHUNK_BYTES):
            _, _, hashes, anchor = _windows(batch.column(0), window)
            anchor, n = np.unique(anchor[np.unique(hashes, return_index=True)[1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], ["anchor", "n"])

    return count


def _frequent_anchors(texts: DataFrame, window: int, often: int, most: int = MOST) -> np.ndarray:
    """Anchors of about ``often`` different windows or more, in order. Where there are more than
    ``most`` of them, ``often`` is doubled until there are not."""
    sample = texts.where(F.pmod(F.xxhash64("id", "twin"), F.lit(_SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(_count_anchors(window), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    found = store(counts.where(F.col("n") * _SAMPLE >= often), "anchors")
    while not row_count_at_most(found, most):
        often *= 2
        found = found.where(F.col("n") * _SAMPLE >= often)
    return np.sort(found.select("anchor").toArrow().column(0).to_numpy().view(np.uint64))


def _phrases(window: int, frequent=None):
    """Cut texts into phrases. Unseen windows of ``frequent`` anchors, a broadcast array, are
    phrases of their own and have their hash for an anchor, which spreads them over all tasks
    and keeps equal ones together."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, CHUNK_BYTES):
            ids, twins = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            order = np.lexsort((twins, ids))
            again = (np.diff(ids[order]) == 0) & (np.diff(twins[order]) == 0)
            order = order[np.concatenate(([True], ~again))[: len(order)]]
            yield from phrases_of(ids[order], twins[order], batch.column(2).take(pa.array(order)))

    def phrases_of(ids, twins, texts) -> Iterator[pa.RecordBatch]:
        doc, place, hashes, anchor = _windows(texts, window)
        if not len(doc):
            return
        order = np.argsort(hashes, kind="stable")
        known = np.zeros(len(doc), bool)  # occurs earlier in this chunk
        known[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
        if frequent is not None and len(frequent.value):
            nearest = np.minimum(np.searchsorted(frequent.value, anchor), len(frequent.value) - 1)
            anchor = np.where((frequent.value[nearest] == anchor) & ~known, hashes, anchor)

        new = np.concatenate(([True], (np.diff(doc) != 0) | (anchor[1:] != anchor[:-1])))
        starts = np.flatnonzero(new)
        offset = np.arange(len(doc)) - np.repeat(starts, np.diff(np.append(starts, len(doc))))
        starts = np.flatnonzero(offset % _PHRASE == 0)
        offset %= _PHRASE
        masks = _masks(known, offset, starts)
        size = np.diff(np.append(starts, len(doc)))
        settled = np.bitwise_count(masks) == size  # nothing left to look up
        anchor = np.where(settled, words.mix(hashes[starts] + starts.astype(np.uint64)), anchor[starts])
        ship = np.repeat(~settled, size)
        ends = np.concatenate(([0], np.cumsum(np.where(settled, 0, size)) * 8)).astype("i4")
        columns = [
            pa.array(anchor.view(np.int64)),
            pa.array(ids[doc[starts]]),
            pa.array(twins[doc[starts]]),
            pa.array(place[starts].astype("i4")),
            pa.array(masks.view("i4")),
            pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(hashes[ship])]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "id", "twin", "start", "found", "windows"])

    return cut


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark windows that occur earlier. Phrases come sorted by anchor, then in the order of
    the corpus; of the last anchor's windows, the first places are kept for the next batch."""
    last, seen, seen_at = None, np.zeros(0, np.uint64), np.zeros((3, 0), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, ids, twins, start = (batch.column(k).to_numpy().astype(np.int64) for k in range(4))
        masks = batch.column(4).to_numpy().view("u4").copy()
        packed = batch.column(5)
        bounds = np.frombuffer(packed.buffers()[1], "i4")[packed.offset : packed.offset + len(packed) + 1] // 8
        size = np.diff(bounds)
        if size.sum():
            hashes = np.frombuffer(packed.buffers()[2], "u8")[bounds[0] : bounds[-1]]
            row = np.repeat(np.arange(len(size)), size)
            offset = np.arange(len(row)) - np.repeat(bounds[:-1] - bounds[0], size)
            places = np.stack([ids[row], twins[row], start[row] + offset])
            # Equal windows have equal anchors, so their hashes alone tell them apart.
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            source = places[:, first[which]]
            if last == anchor[0] and len(seen):
                at = np.minimum(np.searchsorted(seen, hashes), len(seen) - 1)
                old = (anchor[row] == last) & (seen[at] == hashes)
                source[:, old] = seen_at[:, at[old]]
            earlier = (source != places).any(axis=0)
            masks[size > 0] |= _masks(earlier, offset, (bounds[:-1] - bounds[0])[size > 0])
            mine = anchor[row] == anchor[-1]
            if last != anchor[-1]:
                seen, seen_at = seen[:0], seen_at[:, :0]
            seen, first = np.unique(np.concatenate([seen, hashes[mine]]), return_index=True)
            seen_at = np.concatenate([seen_at, places[:, mine]], axis=1)[:, first]
        elif last != anchor[-1]:
            seen, seen_at = seen[:0], seen_at[:, :0]
        last = anchor[-1]
        hit = masks != 0
        windows = (start[hit] << 32) | masks[hit].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[hit]), pa.array(twins[hit].astype("i4")), pa.array(windows)], ["id", "twin", "windows"]
        )


def _cut_out(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").split() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            counts = np.array([len(t) for t in texts], np.int64)
            bounds = np.concatenate(([0], np.cumsum(counts)))
            lists = batch.column(2)
            doc = np.repeat(np.arange(len(texts)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            packed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            phrase, bit = np.nonzero((packed[:, None] >> np.arange(_PHRASE)) & 1)
            at = bounds[doc[phrase]] + (packed[phrase] >> 32) + bit
            change = np.bincount(at, minlength=bounds[-1] + 1) - np.bincount(at + window, minlength=bounds[-1] + 1)
            keep = np.cumsum(change)[:-1] == 0
            left = [b" ".join(compress(t, keep[a:b])) for t, a, b in zip(texts, bounds, bounds[1:])]
            removed = counts - np.diff(np.concatenate(([0], np.cumsum(keep)))[bounds])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts), pa.array(removed), pa.array(left, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return cut


def remove_repeats(documents: DataFrame, window: int = WINDOW, often: int = OFTEN) -> DataFrame:
    """Each document without the words of passages that occur earlier in the corpus.

    Words are separated by ASCII white space. A word goes if it lies in ``window``
    consecutive words that also start earlier: in a document of smaller id, or sooner in
    the same one. Passages are judged on the input, so the first occurrence stays whole.
    Returns doc_id, n_words, n_removed and ``kept``, the rest joined by single spaces.

    A null text has no words. Documents without an id come after all others. Rows that
    repeat both id and text count as one document and get the same result; rows that only
    share an id are different documents. ``often`` changes how the work is spread, not the result.
    """
    texts = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
        F.hash("text").alias("twin"),
        "doc_id",
        "text",
    )
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_anchors(texts, window, often))
    repeats = (
        texts.select("id", "twin", "text")
        .mapInArrow(_phrases(window, frequent), PHRASE_SCHEMA)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "id", "twin", "start")
        .mapInArrow(_look_up, "id long, twin int, windows long")
        .groupBy("id", "twin")
        .agg(F.collect_list("windows").alias("windows"))
    )
    return (
        texts.join(repeats, ["id", "twin"], "left")
        .select(F.col("doc_id").cast("long"), "text", "windows")
        .mapInArrow(_cut_out(window), "doc_id long, n_words long, n_removed long, kept string")
    )


def documents_without_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    left = remove_repeats(spark.read.parquet(f"{table_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
