"""Toxicity by a subsequence string-kernel support vector machine.

The kernel compares two words by the three-letter subsequences they share, each
weighted by how far it is stretched, so ``idiot`` still resembles ``idxiot`` and
``i.d.i.o.t``. Landmark words give it finite features (the Nystroem method), on which a
linear hinge-loss model is fitted.

A text is judged by its worst words wherever they stand, so long texts do not dilute
them. Labels say only which texts are toxic, so training first picks the words that tell
toxic texts from clean ones, then adds the clean words that the model still takes for
insults.

The fitted model is linear in the kernel and the kernel in its subsequences, so it
folds into one weight per subsequence; scoring a word needs no landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import nlargest
from itertools import combinations, groupby
from sys import intern

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwright.llm.learn import balanced_costs, constant_fit, fit_hinge, fit_sigmoid, labelled_sample, probability

MAX_TRAINING_ROWS = 2500
LANDMARKS = 384
COST = 50.0
DECAY = 0.6
MAX_SPAN = 5
#: Words longer than a window are read through overlapping windows.
WINDOW, STEP = 24, 12
MAX_CACHED_WORDS = 200_000
#: Texts whose words are in memory together.
TEXTS_AT_ONCE = 256
#: Digits and signs that stand in for letters, where a letter follows.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: A text is judged by this many of its worst distinct words; for each SHORT words that a
#: short text lacks, one word less has to be bad.
WORST, SHORT = 3, 20
#: Letter code of a word's edge.
EDGE = 63


def words(text: str | None) -> set[str]:
    """Distinct lower-case tokens; runs of single characters also give the word they spell."""
    tokens = (text or "").lower().split()
    singles = [i for i, t in enumerate(tokens) if len(t) == 1]
    found = set(tokens)
    if len(singles) > 2:
        for _, run in groupby(enumerate(singles), lambda x: x[1] - x[0]):
            spelt = "".join(tokens[i] for _, i in run)
            if len(spelt) > 2:
                found.add(spelt)
    return found


def bare(word: str) -> str:
    """The word without signs around and inside it."""
    return word if word.isalnum() else "".join(filter(str.isalnum, word))


@lru_cache(maxsize=1)
def _letter_codes() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the letter's code (0: no letter), and the code it can stand in for."""
    plain = np.zeros(0x110000, np.uint8)
    for c in range(0x10000):
        if chr(c).isalpha():
            plain[c] = c - 96 if 97 <= c <= 122 else 27 + c % 36
    plain[ord("\n")] = EDGE
    standing = np.zeros_like(plain)
    for sign, letter in LOOKALIKES.items():
        standing[ord(sign)] = ord(letter) - 96
    return plain, standing


def encode(found: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word positions, letter codes) for windows of equal length.

    Signs inside a word are skipped, both edges are marked, and words without letters
    give no window.
    """
    plain, standing = _letter_codes()
    points = np.frombuffer(("\n" + "\n".join(found) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = plain[points]
    before_letter = np.append((codes[1:] > 0) & (codes[1:] != EDGE), False)
    codes = np.where((codes == 0) & before_letter, standing[points], codes)
    codes = codes[codes > 0].astype(np.int32)
    edges = np.flatnonzero(codes == EDGE)
    starts, lengths, owner = edges[:-1], np.diff(edges) + 1, np.arange(len(found))
    long = np.flatnonzero(lengths > WINDOW)
    if len(long):
        parts = [(o, starts[o] + at) for o in long for at in {*range(0, lengths[o] - WINDOW, STEP), lengths[o] - WINDOW}]
        short = lengths <= WINDOW
        owner = np.concatenate([owner[short], [o for o, _ in parts]])
        starts = np.concatenate([starts[short], [at for _, at in parts]])
        lengths = np.concatenate([lengths[short], np.full(len(parts), WINDOW)])
    for length in np.unique(lengths[lengths > 3]):
        same = np.flatnonzero(lengths == length)
        for start in range(0, len(same), 1024):
            part = same[start : start + 1024]
            yield owner[part], codes[starts[part][:, None] + np.arange(length)]


@lru_cache(maxsize=64)
def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a window's three-letter subsequences, and their weights (norm 1)."""
    at = np.array([c for c in combinations(range(length), 3) if c[2] - c[0] < MAX_SPAN])
    weights = DECAY ** (at[:, 2] - at[:, 0] - 2.0)
    return at.T, (weights / np.sqrt((weights**2).sum())).astype(np.float32)


def features(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subsequence numbers of equally long windows (one row each) and their weights."""
    (a, b, c), weights = _subsequences(codes.shape[1])
    return codes[:, a] * 4096 + codes[:, b] * 64 + codes[:, c], weights


def windows(found: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """(subsequence numbers, weights) of every window of the words."""
    return [(row, weights) for _, codes in encode(found) for numbers, weights in [features(codes)] for row in numbers]


def kernel(left: list[tuple], right: list[tuple]) -> np.ndarray:
    """Kernel values between windows, by the subsequences they share."""
    used = np.unique(np.concatenate([numbers for numbers, _ in right]))
    place = np.full(64**3, len(used))
    place[used] = np.arange(len(used))
    table = np.zeros((len(used) + 1, len(right)), np.float32)
    for i, (numbers, weights) in enumerate(right):
        np.add.at(table[:, i], place[numbers], weights)
    return np.array([weights @ table[place[numbers]] for numbers, weights in left], dtype=float)


@dataclass
class ToxicityModel:
    """``weights`` holds one value per subsequence, ``sigmoid`` turns margins into scores."""

    weights: np.ndarray
    bias: float = -1.0
    sigmoid: np.ndarray = field(default_factory=lambda: np.zeros(WORST + 1))
    cache: dict[str, float] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}}

    def word_margins(self, found: list[str]) -> np.ndarray:
        """A margin per word: that of its worst window, -1 without letters to compare."""
        result = np.full(len(found), -1.0)
        for owner, codes in encode(found):
            numbers, weights = features(codes)
            np.maximum.at(result, owner, self.weights[numbers] @ weights + self.bias)
        return result

    def margins(self, found: list[set[str]]) -> np.ndarray:
        """The margins of each text's worst words, the worst first, kept within -1 to 1."""
        if len(self.cache) > MAX_CACHED_WORDS:
            self.cache.clear()
        new = list(set().union(*found) - self.cache.keys())
        self.cache.update(zip(new, self.word_margins(new).tolist(), strict=True))
        result = np.full((len(found), WORST), -1.0)
        for row, text_words in zip(result, found, strict=True):
            if text_words:
                worst = nlargest(min(WORST, 1 + len(text_words) // SHORT), map(self.cache.__getitem__, text_words))
                row[:] = worst + worst[-1:] * (WORST - len(worst))
        return np.clip(result, -1, 1)

    def score(self, texts: pd.Series) -> np.ndarray:
        parts = [texts[at : at + TEXTS_AT_ONCE] for at in range(0, max(len(texts), 1), TEXTS_AT_ONCE)]
        return probability(np.concatenate([self.margins([words(t) for t in part]) for part in parts]), self.sigmoid)


def pick_insults(toxic: list[set[str]], clean: list[set[str]]) -> list[str]:
    """Words that tell toxic texts from clean ones.

    First the words whose log-likelihood ratio is beyond chance; then, for toxic texts
    without one, the best word that two toxic texts and no clean text hold.
    """
    counts: dict[str, list[int]] = {}
    for kind, texts in enumerate((clean, toxic)):
        for text in texts:
            for word in text:
                counts.setdefault(word, [0, 0])[kind] += 1
    total = len(clean) + len(toxic)

    def evidence(word: str) -> float:
        n_clean, n_toxic = counts[word]
        n = n_clean + n_toxic
        if n_toxic * total <= 2 * n * len(toxic):
            return 0.0
        terms = ((n_toxic, n * len(toxic) / total), (n_clean, n * len(clean) / total))
        return 2 * sum(seen * np.log(seen / expected) for seen, expected in terms if seen)

    ratio = {w: evidence(w) for w, (_, n) in counts.items() if n > 1}
    picked = {w for w, value in ratio.items() if value > 15}
    for text in toxic:
        if not text & picked:
            rest = [(ratio[w], w) for w in text if ratio.get(w) and not counts[w][0]]
            picked |= {max(rest)[1]} if rest else set()
    return sorted(picked, key=lambda w: (-ratio[w], w))


def fit_words(insults: list[str], clean: list[str], rounds: int = 6) -> ToxicityModel:
    """A model that gives ``insults`` positive margins and ``clean`` words negative ones."""
    rng = np.random.default_rng(0)
    against = [clean[i] for i in rng.permutation(len(clean))[:500]]
    positive = windows(insults)
    model = ToxicityModel(np.zeros(64**3, np.float32))
    for _ in range(rounds):
        negative = windows(against)
        landmarks = [*positive[: LANDMARKS // 2], *negative[::-1]][:LANDMARKS]
        values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-3))
        mapped = np.column_stack([kernel([*positive, *negative], landmarks) @ whiten, np.ones(len(positive) + len(negative))])
        signs = np.array([1.0] * len(positive) + [-1.0] * len(negative))
        everywhere = slice(None)
        fitted = fit_hinge([(everywhere, row) for row in mapped], signs, mapped.shape[1], balanced_costs(signs, COST))
        weights = np.zeros(64**3, np.float32)
        for share, (numbers, parts) in zip(whiten @ fitted[:-1], landmarks, strict=True):
            np.add.at(weights, numbers, share * parts)
        model = ToxicityModel(weights, float(fitted[-1]))
        margins = model.word_margins(clean)
        known = set(against)
        wrong = [clean[i] for i in np.argsort(-margins, kind="stable")[:1000] if margins[i] > -0.5 and clean[i] not in known]
        if not wrong:
            break
        against += wrong[::-1]  # the worst last, so that they become landmarks
    return model


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    If no word tells toxic texts from clean ones, every text scores the smoothed share
    of label 1.
    """

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"words": batch["text"].map(lambda t: sorted(set(map(bare, words(t))) - {""})), "label": batch["label"]})

    sample = labelled_sample(documents, labels, label, max_rows)
    found = sample.mapInPandas(tokenize, "words array<string>, label int").toPandas()
    y = (found["label"].to_numpy(dtype=int) > 0).astype(int)
    texts = [set(map(intern, ws)) for ws in found["words"]]
    del found
    toxic, clean = ([t for t, k in zip(texts, y, strict=True) if k == kind] for kind in (1, 0))
    insults = pick_insults(toxic, clean)
    if not insults:
        return ToxicityModel(np.zeros(64**3, np.float32), sigmoid=constant_fit(y, WORST))
    model = fit_words(insults, sorted(set().union(*clean) - set(insults)))
    model.sigmoid = fit_sigmoid(model.margins(texts), y)
    model.cache = {}
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "toxicity_score") -> DataFrame:
    """``documents`` with the probability that each whole text is toxic.

    Null and empty texts score as texts without words. A column of the same name is
    replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return documents.withColumn(column, score("text"))
