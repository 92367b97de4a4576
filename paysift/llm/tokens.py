"""Token counts under a unigram vocabulary, with work shared between words.

The best split of a word into pieces is found from left to right, and the
scores of a prefix are the same for every word that begins with it. So the
distinct words go into a trie and each prefix is scored once. Sorting the
words puts those that share a prefix side by side, which lets one numpy pass
score all prefixes of one length.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.sources.tables import read_table

MODEL = "piece_bpe_32k.model"

# Marks the start of a word in the vocabulary.
WORD_START = "▁"

# Longer words are scored one by one: they hardly share prefixes.
TRIE_CHARS = 48

# Text split at once, and word counts that a task keeps for later texts.
CHUNK_BYTES = 1 << 20
KNOWN_WORDS = 400_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(TRIE_CHARS, _STEP))


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces.

    The model file orders its pieces by frequency but stores ranks instead of
    probabilities, so these follow Zipf's law: a piece is as likely as one
    over its rank. Reserved and byte pieces are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(pieces, 1)}


class WordCounter:
    """Counts the pieces in the best split of words.

    A character outside the vocabulary becomes one piece for each of its UTF-8
    bytes, each less likely than any piece of the vocabulary. Of equally good
    splits the one whose last piece is shortest counts.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.unknown = min(scores.values(), default=0.0) - 10
        self.longest = max(map(len, scores), default=0)
        self.tables = []
        for size in range(1, self.longest + 1):
            pieces = [p for p in scores if len(p) == size]
            codes = np.array(pieces, f"U{size}").view(np.uint32).reshape(-1, size).astype(np.uint64)
            hashes = np.zeros(len(pieces), np.uint64)
            for i in range(size):
                hashes = hashes * _STEP + codes[:, i]
            order = np.argsort(hashes)
            self.tables.append((hashes[order], np.array([scores[p] for p in pieces])[order]))

    def count_one(self, word: str) -> int:
        """The pieces of a single word."""
        best, count = [0.0], [0]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            top, pieces = best[-1] + size * self.unknown, count[-1] + size
            for length in range(1, min(self.longest, end) + 1):
                score = self.scores.get(word[end - length:end])
                if score is not None and best[end - length] + score > top:
                    top, pieces = best[end - length] + score, count[end - length] + 1
            best.append(top)
            count.append(pieces)
        return count[-1]

    def count_all(self, words: list[str]) -> np.ndarray:
        """The pieces of many distinct words, in their order."""
        out = np.zeros(len(words), np.int64)
        order = sorted((i for i, w in enumerate(words) if len(w) <= TRIE_CHARS), key=words.__getitem__)
        for i, word in enumerate(words):
            if len(word) > TRIE_CHARS:
                out[i] = self.count_one(word)
        if not order:
            return out
        lengths = np.array([len(words[i]) for i in order])
        codes = np.array([words[i] for i in order], f"U{lengths.max()}").view(np.uint32).reshape(len(order), -1)
        rows = np.arange(len(order))
        hashes = [np.zeros(len(order), np.uint64)]
        best, count = [np.zeros(len(order))], [np.zeros(len(order), np.int64)]
        opens = rows == 0  # the word is the first one with its prefix of this length: a node of the trie
        for depth in range(1, codes.shape[1] + 1):
            char = codes[:, depth - 1]
            opens = opens | np.append(True, char[1:] != char[:-1])
            hashes.append(hashes[-1] * _STEP + char)
            node = np.flatnonzero(opens & (lengths >= depth))
            size = 1 + (char[node] > 0x7F) + (char[node] > 0x7FF).astype(int) + (char[node] > 0xFFFF)
            top, pieces = best[-1][node] + size * self.unknown, count[-1][node] + size
            for length in range(1, min(self.longest, depth) + 1):
                table, scores = self.tables[length - 1]
                if not len(table):
                    continue
                part = hashes[depth][node] - hashes[depth - length][node] * _POWERS[length - 1]
                at = np.minimum(np.searchsorted(table, part), len(table) - 1)
                score = np.where(table[at] == part, scores[at] + best[depth - length][node], -np.inf)
                better = score > top
                top = np.where(better, score, top)
                pieces = np.where(better, count[depth - length][node] + 1, pieces)
            first = np.maximum.accumulate(np.where(opens, rows, 0))
            for values, found in ((best, top), (count, pieces)):
                level = np.zeros(len(order), values[0].dtype)
                level[node] = found
                values.append(level[first])
        out[order] = np.stack(count)[lengths, rows]
        return out


def count_tokens(docs: DataFrame, scores: dict[str, float], text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Words and tokens of every text; null and empty texts have none.

    Words are runs of characters other than ASCII white space, and each counts
    with the mark of a word's start. Tasks keep the counts of words they have
    seen and start afresh when those exceed a fixed number, so memory does not
    grow with the input.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, known = WordCounter(vocabulary.value), {}

        def totals(texts: list[bytes]) -> Iterator[tuple[int, int]]:
            split = [text.split() for text in texts]
            if len(known) > KNOWN_WORDS:
                known.clear()
            new = list(set().union(*split) - known.keys())
            known.update(zip(new, counter.count_all([WORD_START + w.decode() for w in new]).tolist(), strict=True))
            for words in split:
                yield len(words), sum(map(known.__getitem__, words))

        for batch in batches:
            rows, waiting, size = [], [], 0
            for value in batch["_text"]:
                waiting.append((value.as_py() or "").encode())
                size += len(waiting[-1])
                if size > CHUNK_BYTES:
                    rows += totals(waiting)
                    waiting, size = [], 0
            rows += totals(waiting)
            yield pa.RecordBatch.from_arrays([batch["_id"], *[pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)]],
                                             ["_id", "n_words", "n_tokens"])

    source = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = source.schema["_id"].dataType.simpleString()
    return source.mapInArrow(count, f"_id {kind}, n_words long, n_tokens long").withColumnRenamed("_id", id_col)


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and tokens of every document."""
    scores = piece_scores(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL))
    return count_tokens(read_table(spark, data_dir, "documents"), scores)
