"""Token counts under a unigram vocabulary, with scores shared between words.

A word's best segmentation is found by dynamic programming from left to right, and each
step depends only on the letters before it. Distinct words are therefore put into a trie
whose nodes hold the best score of their prefix: words with a common beginning share its
scores, and the last node of a word holds its token count. Every task builds tries over
the words it meets, so no word is shuffled.
"""

from __future__ import annotations

import math
import os
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Words to a trie, and the letters of the longest word that one takes.
CHUNK, MAX_WORD = 20_000, 48
#: Beyond so many words a task forgets the counts it has kept.
MAX_KNOWN = 500_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def load_vocabulary(path: str) -> dict[str, float]:
    """Log probability of each piece of a sentencepiece model file.

    A unigram model's own scores are used. Merge models only rank their pieces, so rank
    ``r`` gets the share that Zipf's law gives it.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = [model.get_score(i) for i in ids]
    if all(s == round(s) for s in scores):
        total = math.log(sum(1 / (r + 1) for r in range(len(ids))))
        ranks = {i: r for r, i in enumerate(sorted(ids, key=lambda i: (-model.get_score(i), i)))}
        scores = [-math.log(ranks[i] + 1) - total for i in ids]
    return dict(zip((model.id_to_piece(i) for i in ids), scores, strict=True))


class TokenCounter:
    """Counts tokens of texts; a letter outside the vocabulary costs a token per UTF-8 byte."""

    def __init__(self, vocabulary: dict[str, float]):
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary), default=1)
        self.unknown = min(vocabulary.values(), default=0.0) - 10
        #: Hashes of the pieces, read backwards, in order, and the pieces' scores.
        hashes = np.array([self._hash(np.array([[ord(c) for c in piece]]))[0] for piece in vocabulary], np.uint64)
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.scores = np.append(np.array(list(vocabulary.values()))[order], -np.inf)
        self.known: dict[str, int] = {"": 0}

    @staticmethod
    def _hash(letters: np.ndarray) -> np.ndarray:
        value = np.zeros(len(letters), np.uint64)
        for column in letters.T[::-1]:
            value = (value + column.astype(np.uint64)) * FACTOR
        return value

    def count_words(self, words: list[str]) -> np.ndarray:
        """Token counts of sorted words, from a trie with one level per letter.

        Words that share a prefix stand together, so a node is a run of rows; its first
        row is scored and the others take over the result.
        """
        lengths = np.array([len(w) for w in words])
        width = lengths.max()
        letters = np.zeros((len(words), width), np.uint32)
        letters[np.arange(width) < lengths[:, None]] = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), np.uint32
        )
        n_bytes = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        scores = np.zeros((len(words), width + 1))
        tokens = np.zeros((len(words), width + 1), np.int32)
        starts_node = np.zeros(len(words), bool)
        starts_node[0] = True
        for end in range(1, width + 1):
            starts_node[1:] |= letters[1:, end - 1] != letters[:-1, end - 1]
            row = np.flatnonzero(starts_node & (lengths >= end))
            best = scores[row, end - 1] + self.unknown
            least = tokens[row, end - 1] + n_bytes[row, end - 1]
            value = np.zeros(len(row), np.uint64)
            for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                value = (value + letters[row, start]) * FACTOR
                at = np.searchsorted(self.hashes, value)
                hit = np.flatnonzero(self.hashes[at] == value)
                score = scores[row[hit], start] + self.scores[at[hit]]
                n = tokens[row[hit], start] + 1
                better = (score > best[hit]) | ((score == best[hit]) & (n < least[hit]))
                best[hit[better]] = score[better]
                least[hit[better]] = n[better]
            node = np.maximum(np.cumsum(starts_node & (lengths >= end)) - 1, 0)
            scores[:, end] = best[node]
            tokens[:, end] = least[node]
        return tokens[np.arange(len(words)), lengths]

    def count_long(self, word: str) -> int:
        """Token count of one word, letter by letter."""
        scores, tokens = [0.0], [0]
        for end in range(1, len(word) + 1):
            n_bytes = len(word[end - 1].encode("utf-8", "surrogatepass"))
            best = (scores[end - 1] + self.unknown, -tokens[end - 1] - n_bytes)
            for start in range(max(0, end - self.longest), end):
                piece = self.vocabulary.get(word[start:end])
                if piece is not None:
                    best = max(best, (scores[start] + piece, -tokens[start] - 1))
            scores.append(best[0])
            tokens.append(-best[1])
        return tokens[-1]

    def count(self, texts: pd.Series) -> list[int]:
        """Tokens of each text, a word taken with the space before it and a line end as one."""
        split = [(SPACE + t.replace(" ", " " + SPACE)).replace("\n", " ").split(" ") if t else [] for t in texts]
        if len(self.known) > MAX_KNOWN:
            self.known = {"": 0}
        new = sorted(set().union(*split) - self.known.keys())
        for shorter, longest in pairwise((0, 9, 14, 20, MAX_WORD)):
            alike = [w for w in new if shorter < len(w) <= longest]
            for start in range(0, len(alike), CHUNK):
                part = alike[start : start + CHUNK]
                self.known.update(zip(part, self.count_words(part).tolist(), strict=True))
        long = {w: self.count_long(w) for w in new if len(w) > MAX_WORD}
        known = self.known if not long else self.known | long
        return [sum(map(known.__getitem__, words)) + (t or "").count("\n") for t, words in zip(texts, split, strict=True)]


def count_tokens(documents: DataFrame, vocabulary: dict[str, float], column: str = "n_tokens") -> DataFrame:
    """``documents`` with the token count of each whole text; a column of that name is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    counters: list[TokenCounter] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not counters:
            counters.append(TokenCounter(shared.value))
        return pd.Series(counters[0].count(texts), dtype="int64")

    return documents.withColumn(column, count("text"))


def vocabulary_path(folder: str | None = None) -> str:
    """The default vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
