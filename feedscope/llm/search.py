"""Benchmark decontamination with a positional inverted index.

The training texts are indexed in segments: each row of the stored index holds the sorted
terms of a few thousand documents and, for every term, the positions where it occurs.
A phrase is looked up by taking the postings of its rarest term as candidates and
intersecting them with the offset-adjusted postings of the next rarest, and so on.
Segments are independent, so building and searching shuffle no postings, however common
a word is. The benchmark is the query set: it is read in blocks of bounded size, and each
block is sent to all segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope import runtime
from feedscope.llm import words

SEGMENT_BYTES = 12 << 20  # text that one segment of the index covers
BLOCK_WORDS = 1_000_000  # benchmark words that are looked up at a time
_CANDIDATES = 4_000_000  # positions that a search holds at a time

INDEX_SCHEMA = (
    "segment long, doc_ids array<long>, doc_words binary, terms binary, counts binary, positions binary"
)


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    first = TaskContext.get().partitionId() << 32
    for n, batch in enumerate(words.pieces(batches, SEGMENT_BYTES)):
        found = words.split(batch.column(1), words.ALPHANUMERIC, lower=True)
        order = np.argsort(found.hashes, kind="stable")
        terms, counts = np.unique(found.hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([first + n], pa.int64()),
                pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                *(
                    pa.array([x.tobytes()], pa.binary())
                    for x in (found.counts.astype("i4"), terms, counts.astype("i4"), order.astype("i4"))
                ),
            ],
            ["segment", "doc_ids", "doc_words", "terms", "counts", "positions"],
        )


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index the words of every document and store the index in the shared folder."""
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return runtime.store(texts.mapInArrow(_index_segments, INDEX_SCHEMA), "word-index")


class Segment:
    """One row of the index, opened for searching."""

    def __init__(self, row: dict):
        self.doc_ids = row["doc_ids"]
        self.doc_words = np.frombuffer(row["doc_words"], "i4").astype(np.int64)
        self.ends = np.cumsum(self.doc_words)
        self.size = int(self.doc_words.sum())
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.counts = np.frombuffer(row["counts"], "i4").astype(np.int64)
        self.positions = np.frombuffer(row["positions"], "i4").astype(np.int64)
        self.first = np.cumsum(self.counts) - self.counts
        # Postings as one ascending array: the term's rank, then the position.
        self.postings = np.repeat(np.arange(len(self.terms)), self.counts) * (self.size + 1) + self.positions

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word among the terms, -1 where the segment lacks it."""
        if not len(self.terms):
            return np.full(hashes.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The first posting of the term at or after the position; far beyond if none."""
        at = np.searchsorted(self.postings, term * (self.size + 1) + position)
        found = self.postings[np.minimum(at, len(self.postings) - 1)] - term * (self.size + 1)
        return np.where((at < len(self.postings)) & (found <= self.size), found, 1 << 60)

    def _from_rarest(self, phrases: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For phrases whose words all occur, in bounded groups: a row for each posting of
        the rarest word, with the phrase, its word ranks, their order by rarity, the posting."""
        ranks = self.ranks(phrases)
        alive = np.flatnonzero((ranks >= 0).all(axis=1))
        if not len(alive):
            return
        ranks = ranks[alive]
        order = np.argsort(self.counts[ranks], axis=1, kind="stable")
        rarest = ranks[np.arange(len(alive)), order[:, 0]]
        group = np.cumsum(self.counts[rarest]) // _CANDIDATES
        for rows in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(group)) + 1):
            n = self.counts[rarest[rows]]
            row = np.repeat(rows, n)
            within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            yield alive, ranks, order, row, self.positions[np.repeat(self.first[rarest[rows]], n) + within]

    def phrases(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where rows of equally many words occur exactly: (row, first position)."""
        found = [(np.zeros(0, np.int64),) * 2]
        for alive, ranks, order, row, posting in self._from_rarest(phrases):
            start = posting - order[row, 0]
            keep = start >= 0
            row, start = row[keep], start[keep]
            for k in range(1, phrases.shape[1]):
                offset = order[row, k]
                keep = self._next(ranks[row, offset], start + offset) == start + offset
                row, start = row[keep], start[keep]
            keep = self.document(start) == self.document(start + phrases.shape[1] - 1)
            found.append((alive[row[keep]], start[keep]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def near(self, terms: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Where all words of a row occur in any order within ``span`` words of one
        document: (row, first position of such a stretch, which begins with one of them)."""
        found = [(np.zeros(0, np.int64),) * 2]
        for alive, ranks, order, row, posting in self._from_rarest(terms):
            for back in range(span):
                at, start = row, posting - back
                inside = (start >= 0) & (self.document(np.maximum(start, 0)) == self.document(posting))
                at, start = at[inside], start[inside]
                stop = np.minimum(start + span, self.ends[self.document(start)])
                begins = np.zeros(len(at), bool)
                for k in range(terms.shape[1]):
                    nearest = self._next(ranks[at, k], start)
                    keep = nearest < stop
                    begins |= nearest == start
                    at, start, stop, begins = at[keep], start[keep], stop[keep], begins[keep]
                found.append((alive[at[begins]], start[begins]))
        pairs = np.unique(np.stack([np.concatenate(x) for x in zip(*found)]), axis=1)
        return pairs[0], pairs[1]

    def document(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, position, "right")


def query_blocks(items: DataFrame, id_col: str, text_col: str, max_words: int = BLOCK_WORDS) -> Iterator[list]:
    """(id, word hashes) of all items that have words, in lists of about ``max_words`` words."""
    block, size = [], 0
    for item in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        hashes = words.split(pa.array([item[1]], pa.string()), words.ALPHANUMERIC, lower=True).hashes
        if len(hashes):
            block.append((item[0], hashes))
            size += len(hashes)
        if size >= max_words:
            yield block
            block, size = [], 0
    yield block


def _windows(block: list, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All windows of the items by their number of words: (items' places, words)."""
    by_length: dict[int, list] = {}
    for n, (_, hashes) in enumerate(block):
        k = min(length, len(hashes))
        views = np.lib.stride_tricks.sliding_window_view(hashes, k)
        by_length.setdefault(k, []).append((np.full(len(views), n), views))
    return [tuple(np.concatenate(x) for x in zip(*parts)) for parts in by_length.values()]


def _overlaps(block: list, length: int):
    names = [name for name, _ in block]
    queries = _windows(block, length)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                yield overlaps_of(batch.slice(n, 1).to_pylist()[0])

    def overlaps_of(row: dict) -> pa.RecordBatch:
        segment = Segment(row)
        change = np.zeros(segment.size + 1, np.int64)
        pairs = [np.zeros((2, 0), np.int64)]
        for item, phrases in queries:
            found, start = segment.phrases(phrases)
            np.add.at(change, start, 1)
            np.add.at(change, start + phrases.shape[1], -1)
            pairs.append(np.unique(np.stack([segment.document(start), item[found]]), axis=1))
        inside = np.concatenate(([False], np.cumsum(change)[:-1] > 0, [False]))
        begins = np.flatnonzero(inside[1:] & ~inside[:-1])
        ends = np.flatnonzero(inside[:-1] & ~inside[1:])
        spans: dict[int, list] = {}
        for a, b in zip(begins, ends):  # a stretch may run on into the next document
            for d in range(segment.document(a), segment.document(b - 1) + 1):
                low = segment.ends[d] - segment.doc_words[d]
                if max(a, low) < min(b, segment.ends[d]):
                    spans.setdefault(d, []).append((int(max(a, low) - low), int(min(b, segment.ends[d]) - low)))
        items: dict[int, list] = {}
        for d, item in np.concatenate(pairs, axis=1).T:
            if names[item] is not None:
                items.setdefault(d, []).append(names[item])
        docs = range(len(segment.doc_ids))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([row["segment"]] * len(docs), pa.int64()),
                pa.array(docs, pa.int64()),
                pa.array(segment.doc_ids, pa.int64()),
                pa.array(segment.doc_words, pa.int64()),
                pa.array(
                    [[{"start": a, "stop": b} for a, b in spans.get(d, ())] for d in docs],
                    pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])),
                ),
                pa.array([items.get(d, []) for d in docs], pa.list_(pa.string())),
            ],
            ["segment", "place", "doc_id", "n_words", "spans", "items"],
        )

    return search


def benchmark_overlaps(index: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """For each indexed document, the spans of words that it shares with benchmark items.

    A window is ``length`` consecutive words of an item; an item of fewer words is one
    window, one without words has none. ``spans`` lists the stretches of the document's
    words that lie in any occurrence of a window; ``items`` lists the ids of the items
    that have occurring windows (a null id marks words but isn't listed). Documents
    without words, or equal to others, give a row like any other.
    """
    schema = "segment long, place long, doc_id long, n_words long, spans array<struct<start: long, stop: long>>, items array<string>"
    found = None
    for block in query_blocks(benchmark, "item_id", "text"):
        hits = index.mapInArrow(_overlaps(block, length), schema)
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).drop("segment", "place")


def _near(block: list, span: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment, out = Segment(row), []
                for name, hashes in block:
                    _, start = segment.near(np.unique(hashes)[None, :], span)
                    doc = segment.document(start)
                    low = (segment.ends - segment.doc_words)[doc]
                    out += [(name, segment.doc_ids[d], int(s)) for d, s in zip(doc, start - low)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[k] for x in out], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                    ["item_id", "doc_id", "start"],
                )

    return search


def proximity_matches(index: DataFrame, items: DataFrame, span: int) -> DataFrame:
    """Stretches of up to ``span`` words that hold all words of an item in any order,
    given by the word at which they begin."""
    found = None
    for block in query_blocks(items, "item_id", "text"):
        hits = index.mapInArrow(_near(block, span), "item_id string, doc_id long, start long")
        found = hits if found is None else found.unionByName(hits)
    return found


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{table_dir}/benchmark.parquet")
    found = benchmark_overlaps(build_index(documents), benchmark)
    covered = F.aggregate(  # spans are in order but may overlap
        "spans",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], s["stop"]).alias("end"),
        ),
        lambda a: a["n"],
    )
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (covered > 0).alias("contaminated"),
    )
