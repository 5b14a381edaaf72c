"""Token counts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the pieces that end at each character of a word. The best
way to cut the word is carried along as a score and a number of pieces, and nothing else is
kept. Ties are settled as unigram tokenizers do: of equally good cuts, the one whose last
piece starts first wins.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank in pieces
UNKNOWN_PENALTY = 10.0  # below the worst piece
_SPACED_WORD = re.compile(" +[^ ]*")
_CACHED_WORDS = 500_000
_CACHED_LENGTH = 40


@dataclass
class Vocabulary:
    """Pieces with their log-probabilities. With ``bytes``, a character that no piece covers
    is written as one token for each of its UTF-8 bytes, otherwise a run of them is one."""

    pieces: dict[str, float]
    worst: float
    bytes: bool


def load_vocabulary(path: str) -> Vocabulary:
    """Read a sentencepiece model; the scores of its pieces count as log-probabilities."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = lambda i: model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)
    return Vocabulary(
        {model.id_to_piece(i): model.get_score(i) for i in ids if not special(i)},
        min(model.get_score(i) for i in ids),
        any(model.is_byte(i) for i in ids),
    )


class Counter:
    """Counts the tokens of texts, remembering those of short words."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max(map(len, vocabulary.pieces))
        self.unknown = vocabulary.worst - UNKNOWN_PENALTY
        self.bytes = vocabulary.bytes
        self.known: dict[str, tuple[float, int]] = {}

    def cut(self, word: str) -> tuple[float, int]:
        """Score and number of the tokens of the best cut."""
        # Score, tokens, and whether the last is unknown, at the latest places only.
        states = deque([(0.0, 0, False)], maxlen=self.longest)
        matches = self.automaton.iter(word)
        end, piece = next(matches, (-1, None))
        for at, char in enumerate(word):
            best, single = None, False
            while end == at:  # longest first, so the earliest start comes first
                length, score = piece
                before = states[-length]
                if best is None or before[0] + score > best[0]:
                    best = (before[0] + score, before[1] + 1, False)
                single |= length == 1
                end, piece = next(matches, (-1, None))
            if not single:
                score, n, again = states[-1]
                if best is None or score + self.unknown > best[0]:
                    more = len(char.encode("utf-8", "surrogatepass")) if self.bytes else not again
                    best = (score + self.unknown, n + more, True)
            states.append(best)
        return states[-1][:2]

    def count(self, text: str | None) -> tuple[int, float]:
        """Number of tokens and their total score."""
        if not text:
            return 0, 0.0
        n, total = 0, 0.0
        text = text.replace(SPACE, " ").removeprefix(" ")
        # Each word without the first of the blanks before it.
        several = "  " in text or text.startswith(" ")
        for word in (w[1:] for w in _SPACED_WORD.findall(" " + text)) if several else text.split(" "):
            found = self.known.get(word)
            if found is None:
                found = self.cut(SPACE + word.replace(" ", SPACE))
                if len(word) <= _CACHED_LENGTH:
                    if len(self.known) >= _CACHED_WORDS:
                        self.known.clear()
                    self.known[word] = found
            total += found[0]
            n += found[1]
        return n, total


def _count(vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(vocabulary.value)
        for batch in batches:
            found = [counter.count(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "n_tokens", "score"],
            )

    return count


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, n_tokens and score (total log-probability) of every whole text.

    A run of blanks belongs to the word behind it, so pieces of several blanks are used; one
    blank is put before the text if it has none. No piece reaches from a word over the blank
    behind it. Texts that
    are null or empty have no tokens. Rows without an id, or repeated, are counted like any
    other. A vocabulary has some ten thousand pieces and is broadcast.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(_count(shared), "doc_id long, n_tokens long, score double")


def document_token_counts(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of each document; ``model_path`` is by default the piece model in the folder
    that the environment variable TOKENIZER_DIR names."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{table_dir}/documents.parquet"), load_vocabulary(path))
