"""Packing of tokenized documents into training sequences of a fixed length.

Each document goes where it keeps the open sequences most varied: into the one after which
the squared counts of open sequences per free length add up to the least. Whatever length
comes next then finds a sequence that it fills. What is still open at the end is packed
again by the same rule, longest first, as long as that saves sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope import runtime
from feedscope.llm import words

LENGTH = 4096
END = 1  # the id that closes each document
GROUP = 1 << 17  # pieces that one task packs together
_CACHED_WORDS = 1_000_000
_BYTES = 8 << 20
_NONE = np.int64(1) << 40


class Encoder:
    """Token ids of texts. Words between blanks are encoded once and remembered, which is
    right for tokenizers that drop white space and join nothing over it."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.known: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _learn(self, new: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        ends = np.cumsum([len(ids) for ids in found]) + len(self.ids)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.starts = np.concatenate([self.starts, ends])
        self.ids = np.concatenate([self.ids, np.fromiter((i for ids in found for i in ids), np.uint32, ends[-1] - len(self.ids))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins in them; null is empty."""
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        coded = pc.list_flatten(split).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) + len(distinct) > _CACHED_WORDS:
            self.known.clear()
            self.starts, self.ids = self.starts[:1], self.ids[:0]
        new = [w for w in distinct if w and w not in self.known]
        if new:
            self._learn(new)
        # Splitting leaves an empty word before a leading blank; it has no ids.
        place = np.array([self.known[w] if w else -1 for w in distinct], np.int64)
        first = np.where(place < 0, 0, self.starts[place])
        size = np.where(place < 0, 0, self.starts[place + 1] - first)
        at = coded.indices.to_numpy()
        sizes = size[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(first[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return ids, ends[np.concatenate([[0], np.cumsum(n_words)])]


def _pieces(tokenizer, length: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        for batch in words.pieces(batches, _BYTES):
            ids, starts = encoder.encode(batch.column(1))
            out = []
            for k, doc_id in enumerate(batch.column(0).to_pylist()):
                own = np.append(ids[starts[k] : starts[k + 1]], np.uint32(END)).astype("<u4")
                for at in range(0, len(own), length):
                    part = own[at : at + length]
                    out.append((doc_id, at // length, at, len(part), part.tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), _PIECE.types)]
            yield pa.RecordBatch.from_arrays(columns, schema=_PIECE)

    return pieces


_PIECE = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])


def tokenized_pieces(documents: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """The token ids of each document and a closing id, cut only where they exceed ``length``.

    ``tokenizer`` is the JSON of one that drops white space. Returns doc_id, piece (from 0),
    start (ids of the document before the piece), length and ids (unsigned 32-bit numbers,
    lowest byte first). A null or empty text is its closing id alone. Rows without an id, or
    repeated, are documents of their own; an empty table gives no pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_pieces(shared, length), "doc_id long, piece int, start long, length long, ids binary")


def _place(lengths: np.ndarray, order: np.ndarray, length: int) -> list[list[int]]:
    """Sequences as lists of places in ``lengths``, which are taken in the given order."""
    count = np.zeros(length + 1, np.int64)  # open sequences per free length
    open_: list[list[int]] = [[] for _ in range(length + 1)]
    sequences = []
    for item, size in zip(order.tolist(), lengths[order].tolist()):
        at, free = len(sequences), length - size
        if free:
            # Half of what the sum of squares changes by, per free length behind the new piece.
            there = count[size:length]
            change = np.where(there > 0, count[:free] - there, _NONE)
            k = int(change.argmin())
            if change[k] < count[free]:
                at, free = open_[size + k].pop(), k
                count[size + k] -= 1
        if at == len(sequences):
            sequences.append([])
        sequences[at].append(item)
        if free:
            count[free] += 1
            open_[free].append(at)
    return sequences


def pack_lengths(lengths: np.ndarray, length: int = LENGTH) -> list[list[int]]:
    """Sequences of at most ``length`` in all, as lists of places in ``lengths``."""
    done: list[list[int]] = []
    sequences = _place(lengths, np.arange(len(lengths)), length)
    while True:
        full = [s for s in sequences if lengths[s].sum() == length]
        rest = [s for s in sequences if lengths[s].sum() < length]
        done += full
        items = np.array([i for s in rest for i in s], np.int64)
        again = _place(lengths, items[np.argsort(-lengths[items], kind="stable")], length)
        if len(again) >= len(rest):
            return done + rest
        sequences = again


def _pack(length: int):
    def pack(group: pa.Table) -> pa.Table:
        row = group.column("row").to_numpy()
        # A random order that is the same in every attempt.
        group = group.take(np.argsort(words.mix(row.view(np.uint64))))
        lengths = group.column("length").to_numpy()
        sequences = pack_lengths(lengths, length)
        items = np.array([i for s in sequences for i in s], np.int64)
        number = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        before = np.cumsum(lengths[items]) - lengths[items]
        begins = before[np.searchsorted(number, np.arange(len(sequences)))]
        sequence = (group.column("group")[0].as_py() << 32) + number
        return pa.table([group.column("row").take(items), pa.array(sequence), pa.array(before - begins[number])],
                        ["row", "sequence_id", "offset"])

    return pack


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each, packed without gaps by their
    ``length`` column (1 to ``length``).

    Pieces are dealt evenly to groups of about 131,000 that are packed each on its own, which
    leaves a sequence or two more for each group than packing all at once would. Columns of
    the same names are replaced. An empty table stays empty.
    """
    kept = [pieces[f"`{c}`"] for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = runtime.store(
        pieces.select(F.struct(*kept).alias("kept"), F.col("length").cast("long").alias("length"),
                      F.monotonically_increasing_id().alias("row")),
        "pieces",
    )
    groups = -(-rows.count() // GROUP) or 1
    placed = (
        rows.select("row", "length", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
        .groupBy("group")
        .applyInArrow(_pack(length), "row long, sequence_id long, offset long")
    )
    return rows.join(placed, "row").select("kept.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, table_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each document lies in training sequences of 4096 tokens, with a check sum of its
    ids; ``tokenizer_path`` is by default the word tokenizer in the folder that the
    environment variable TOKENIZER_DIR names."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = file.read()
    pieces = tokenized_pieces(spark.read.parquet(f"{table_dir}/documents.parquet"), tokenizer)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
