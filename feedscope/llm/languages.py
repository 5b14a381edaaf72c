"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIZES = (1, 2, 3)  # characters of the n-grams beside the one that opens them
FEATURES = 1 << 16
TRAIN_DOCUMENTS = 20_000  # labelled documents of each language that a model is fitted on, about
_DRAWS = 1 << 30
UNDETERMINED = "und"
_PIECE = 1 << 18  # characters that are looked at together, about
_CELLS = 1 << 22  # characters times languages that are scored together, about
_FOLD = np.arange(128, dtype=np.uint32)
_FOLD[0x41:0x5B] = _FOLD[0x61:0x7B]
_FOLD[[*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20


def features(characters: np.ndarray) -> Iterator[np.ndarray]:
    """The hashed n-grams that begin at each character, given by code points, one array for
    each size. The last few characters begin no full n-gram."""
    gram = characters[: max(0, len(characters) - max(SIZES))].copy()
    for size in range(1, max(SIZES) + 1):
        gram = gram * np.uint32(0x01000193) ^ characters[size : size + len(gram)]
        if size in SIZES:
            yield (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)


def _characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all texts, with a blank before and some behind each, where each text
    begins and ends, and the places whose n-grams would reach into the next text. Case of A-Z,
    digits and punctuation don't count."""
    behind = " " * max(SIZES)
    padded = [f" {t or ''}{behind}" for t in texts]
    data = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in padded], dtype=np.int64)))
    across = (bounds[1:, None] - np.arange(max(SIZES), 0, -1)).ravel()
    return np.where(data < 128, _FOLD[np.minimum(data, 127)], data), bounds, across


def _parts(sizes: np.ndarray) -> Iterator[slice]:
    """Consecutive texts of these sizes, so many at a time that they come to about ``_PIECE``."""
    piece = np.cumsum(sizes, dtype=np.int64) // _PIECE
    starts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    return map(slice, starts, starts[1:])


def _count(languages: list[str]):
    place = {lang: n for n, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                total = np.zeros(FEATURES, np.int64)
                for part in _parts(np.array([len(t) for t in own])):
                    data, _, across = _characters(own[part])
                    for gram in features(data):
                        total += np.bincount(gram, minlength=FEATURES)
                        total -= np.bincount(gram[across[across < len(gram)]], minlength=FEATURES)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(seen), place[lang])), pa.array(seen), pa.array(total[seen])], ["lang", "gram", "n"]
                )

    return count


@dataclass
class Model:
    """Log-probability of each hashed n-gram (rows) in each language (columns)."""

    languages: list[str]
    log_probability: np.ndarray


def fit(labelled: DataFrame, max_documents: int = TRAIN_DOCUMENTS) -> Model:
    """Learn from columns ``text`` and ``lang``; rows where either is null are left out.

    The model knows every language that has a row. Of a language with more than
    ``max_documents`` rows, a seeded share of about that many is used, and of others every
    row, which bounds the time and not the corpora that the model can be applied to.
    Languages have equal priors, so a rare one isn't passed over for a common one.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    draw = F.pmod(F.xxhash64("text", "lang"), F.lit(_DRAWS))
    sizes = labelled.groupBy("lang").agg(F.count("*"), F.min(draw)).collect()
    languages = sorted(lang for lang, _, _ in sizes)
    # The lowest draw always counts, so that a language of few different texts keeps one.
    last = {lang: max(int(max_documents / n * _DRAWS), lowest) for lang, n, lowest in sizes if n > max_documents}
    if last:
        limits = F.create_map(*(F.lit(x) for pair in last.items() for x in pair))
        labelled = labelled.where(draw <= F.coalesce(F.try_element_at(limits, F.col("lang")), F.lit(_DRAWS)))
    totals = np.zeros((len(languages), FEATURES))
    if languages:
        counts = labelled.mapInArrow(_count(languages), "lang long, gram long, n long")
        for row in counts.groupBy("lang", "gram").agg(F.sum("n")).toLocalIterator():
            totals[row[0], row[1]] = row[2]
    totals += 0.1
    return Model(languages, np.log(totals / totals.sum(axis=1, keepdims=True)).T.astype(np.float32).copy())


def _texts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in parts whose texts, its second column, are of bounded size together."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    for part in _parts(sizes):
        yield batch.slice(part.start, part.stop - part.start)


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value.log_probability
        languages = np.array(model.value.languages + [UNDETERMINED], object)
        step = max(1 << 12, min(_PIECE, _CELLS // max(1, len(languages))))
        for batch in (part for whole in batches for part in _texts(whole)):
            data, bounds, across = _characters(batch.column(1).to_pylist())
            sums = np.zeros((len(bounds), len(languages) - 1))
            for first in range(0, len(data), step):
                piece = data[first : first + step + max(SIZES)]
                scores = None
                for gram in features(piece):
                    scores = table[gram] if scores is None else scores + table[gram]
                if not len(scores):
                    continue
                scores[across[slice(*np.searchsorted(across, (first, first + len(scores))))] - first] = 0
                inside = np.unique(np.clip(bounds[:-1] - first, 0, len(scores)))
                inside = inside[inside < len(scores)]
                inside = inside if len(inside) and inside[0] == 0 else np.concatenate(([0], inside))
                doc = np.searchsorted(bounds, first + inside, "right") - 1
                sums[doc] += np.add.reduceat(scores, inside, axis=0, dtype=np.float64)
            sums = sums[:-1]
            clear = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & (sums.shape[1] > 0)
            best = np.full(len(sums), len(languages) - 1)
            sure = np.zeros(len(sums))
            if sums.shape[1]:
                best[clear] = sums[clear].argmax(axis=1)
                sure[clear] = 1 / np.exp(sums[clear] - sums[clear].max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages[best].tolist(), pa.string()), pa.array(sure)],
                ["row", "lang_pred", "score"],
            )

    return score


def identify(documents: DataFrame, model: Model, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with the most probable language of the whole text (``lang_pred``)
    and its probability (``score``). A text that is null or has no letter is ``und`` with
    score 0, as is every text where the model knows no language; of languages that are
    equally probable, the first by name is taken."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    row = F.struct(*keep)
    rows = documents.select(row.alias("row"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("clear"))
    schema = T.StructType([rows.schema["row"]]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_score(shared), schema).select("row.*", "lang_pred", "score")


def held_out() -> F.col:
    """A quarter of all documents, by id, that no model is fitted on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of each document, by a model that saw three quarters of the labels."""
    documents = spark.read.parquet(f"{table_dir}/documents.parquet")
    model = fit(documents.where(~held_out()))
    found = identify(documents, model, ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
