"""Benchmark questions in a corpus, also with other numbers, names or units.

Texts are brought to templates: numbers, units and names become typed placeholders and
the rest lower-case words. Windows of template words are hash-joined with those of the
benchmark. A question counts as leaked where the windows of one alignment cover enough of
it and its slots are filled consistently: each number, name or unit of the question
always stands for the same one in the text.

Windows made up mostly of placeholders would match anything, and questions shorter than a
window may have none. Their plain words are looked for instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwright.llm.tables import saved
from cohortwright.llm.words import code_points, mix, shingle_hashes, span_hashes

#: Template words of a window, and how many of them must be words.
WINDOW, MIN_WORDS = 8, 5
#: Words that a question needs to be looked for by its plain words.
SHORTEST = 3
#: Share of a question's windows that must be found, and of its slots that must agree.
COVER, CONSISTENT = 0.5, 0.8
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons pound pounds "
    "ounce ounces ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years dollar dollars cent cents euro euros percent degree degrees metre metres meter meters "
    "kilometre kilometres kilometer kilometers".split()
)
NUMBER_WORDS = frozenset(
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen "
    "nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen".split()
)
#: Bits of the benchmark filter: 4 MB of flags, however long the benchmark is.
FILTER_BITS = 22
NUMBER, UNIT, NAME = np.arange(1, 4, dtype=np.uint64)
_HIT = "hash long, size int, at int, slots array<long>"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: its kind, and a random number that is the same for both cases.

    Kinds: 1 lower case, 2 upper case, 3 digit, 4 sentence end, 5 sign within a number.
    """
    kinds, lower = np.zeros(0x110000, np.int8), np.arange(0x110000, dtype=np.uint64)
    for c in range(0x10000):
        char = chr(c)
        if char.isalpha():
            kinds[c] = 2 if char.isupper() else 1
            lower[c] = ord(char.lower()[0])
        elif char.isdigit():
            kinds[c] = 3
        elif char in ".!?\n,:/":
            kinds[c] = 5 if char in ",:/" else 4
    return kinds, mix(lower)


@lru_cache(maxsize=1)
def _listed() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the listed words in order, and what each is."""
    kinds = {split_words(w)[0][0]: kind for words, kind in ((UNITS, UNIT), (NUMBER_WORDS, NUMBER)) for w in words}
    hashes = np.sort(np.array(list(kinds), np.uint64))
    return hashes, np.array([kinds[h] for h in hashes], np.uint64)


def split_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, capitalised, opening a sentence, number) of the text's words."""
    points = code_points(text or "")
    kinds, values = (table[points] for table in _letters())
    digit = np.concatenate([[False], kinds == 3, [False]])
    digit[1:-1] |= digit[:-2] & digit[2:] & ((points == 46) | (kinds == 5))
    letter = np.concatenate([[False], (kinds == 1) | (kinds == 2), [False]])
    starts = np.flatnonzero((digit[1:] & ~digit[:-1]) | (letter[1:] & ~letter[:-1]))
    ends = np.flatnonzero((digit[:-1] & ~digit[1:]) | (letter[:-1] & ~letter[1:]))
    if not len(starts):
        return np.zeros(0, np.uint64), *np.zeros((3, 0), bool)
    stops = np.append(0, np.cumsum(kinds == 4))
    opening = np.append(True, stops[starts[1:]] > stops[ends[:-1]])
    second = kinds[np.minimum(starts + 1, len(kinds) - 1)]
    capital = (kinds[starts] == 2) & (second == 1) & (ends - starts > 1)
    return span_hashes(values, starts, ends), capital, opening, digit[starts + 1]


def find_slots(words: np.ndarray, capital: np.ndarray, opening: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(NUMBER, UNIT, NAME or 0, surely a slot) of each word.

    Every capitalised word counts as a name. One that opens a sentence may be any word, so
    it is not surely a slot.
    """
    listed, meanings = _listed()
    at = np.minimum(np.searchsorted(listed, words), len(listed) - 1)
    slots = np.where(listed[at] == words, meanings[at], np.where(capital, NAME, np.uint64(0)))
    slots[digit] = NUMBER
    return slots, (slots > 0) & ~((slots == NAME) & opening)


def fold(words: np.ndarray, slots: np.ndarray, sure: np.ndarray, opening: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(template words, slot values, surely a slot), with one slot for a run of names or numbers.

    So names of one and of two words have the same template. The run's last word is its value.
    """
    same = (slots[1:] == slots[:-1]) & ((slots[1:] == NAME) | (slots[1:] == NUMBER)) & ~opening[1:]
    first = np.flatnonzero(np.append(True, ~same))
    last = np.append(first[1:], len(words)) - 1
    kinds = slots[last]
    values = np.where(kinds > 0, words[last], np.uint64(0))
    return np.where(kinds > 0, kinds, words[last]), values, np.logical_or.reduceat(sure, first)


def telling(slots: np.ndarray, sure: np.ndarray, size: int) -> np.ndarray:
    """Whether each window of ``size`` has enough words besides its slots."""
    n_slots, n_sure = (sums[size:] - sums[:-size] for sums in (np.append(0, np.cumsum(x)) for x in (slots > 0, sure)))
    return (size - n_sure >= MIN_WORDS) & (size - n_slots >= (WINDOW // 2 if size == WINDOW else MIN_WORDS))


def windows(text: str | None, flags: np.ndarray | None = None, sizes: tuple[int, ...] = ()) -> list[tuple[np.ndarray, ...]]:
    """(hashes, sizes, positions, slot values) of a question's windows, in one or more parts.

    Windows of plain words have negative sizes and positions. A question shorter than
    WINDOW is one window. With ``flags``, the text's windows of the given ``sizes`` whose
    first bits are flagged.
    """
    words, capital, opening, digit = split_words(text)
    if not len(words):
        return []
    slots, sure = find_slots(words, capital, opening, digit)
    folded, values, folded_sure = fold(words, slots, sure, opening)
    parts = []

    def add(hashes: np.ndarray, wanted: np.ndarray, size: int) -> None:
        if flags is not None:
            wanted = wanted & flags[hashes >> np.uint64(64 - FILTER_BITS)]
        at = np.flatnonzero(wanted)
        if len(at):
            held = np.zeros((len(at), WINDOW), np.uint64)
            if size > 0:
                held[:, :size] = values[at[:, None] + np.arange(size)]
            parts.append((hashes[at].view(np.int64), np.full(len(at), size), at if size > 0 else -1 - at, held.view(np.int64)))

    if flags is None:
        size = min(WINDOW, len(folded))
        add(shingle_hashes(folded, size), telling(values, folded_sure, size), size)
        size = min(WINDOW, len(words))
        if size >= SHORTEST:
            add(~shingle_hashes(words, size), ~telling(slots, sure, size) if parts else np.ones(len(words) - size + 1, bool), -size)
        return parts
    for size in sizes:
        if 0 < size <= len(folded):
            add(shingle_hashes(folded, size), telling(values, folded_sure, size), size)
        elif 0 < -size <= len(words):
            add(~shingle_hashes(words, -size), np.ones(len(words) + size + 1, bool), size)
    return parts


def _window_table(table: DataFrame, key: str, flags=None, sizes: tuple[int, ...] = ()) -> DataFrame:
    """(``key``, hash, size, at, slots) of all windows, or of those that the shared flags let pass."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                rows = []
                for key_value, text in zip(part[key], part["text"], strict=True):
                    rows += [(np.full(len(found[0]), key_value), *found) for found in windows(text, flags and flags.value, sizes)]
                if rows:
                    keys, hashes, lengths, at, slots = (np.concatenate(x) for x in zip(*rows, strict=True))
                    yield pd.DataFrame({key: keys, "hash": hashes, "size": lengths, "at": at, "slots": list(slots)})

    return table.filter(F.col(key).isNotNull()).select(key, "text").mapInPandas(cut, f"{key} long, {_HIT}")


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage) of every benchmark item found in a document.

    ``coverage`` is the share of the item's windows found: of its template windows, or of
    all with those of plain words, whichever is more. Null and empty items and those of
    fewer than SHORTEST words are never found.
    """
    items = saved(_window_table(benchmark, "item_id").distinct())
    flags = np.zeros(1 << FILTER_BITS, bool)
    used = items.select(F.shiftrightunsigned("hash", 64 - FILTER_BITS).alias("flag")).distinct().toPandas()["flag"]
    flags[used.to_numpy(dtype=np.int64)] = True
    sizes = tuple(sorted(r["size"] for r in items.select("size").distinct().collect()))
    hits = _window_table(documents, "doc_id", documents.sparkSession.sparkContext.broadcast(flags), sizes)

    known = items.select("item_id", "hash", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    aligned = (
        hits.join(known, "hash")
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("found"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    )
    agreeing = F.size(F.array_distinct("pairs.item_slots")) >= CONSISTENT * F.size("pairs")
    totals = items.groupBy("item_id").agg(
        F.countDistinct("at").alias("n_windows"), F.countDistinct(F.when(F.col("at") >= 0, F.col("at"))).alias("n_templates")
    )
    found = F.array_distinct(F.flatten(F.collect_list("found")))
    share = F.size("found") / F.col("n_windows")
    template_share = F.try_divide(F.size(F.filter("found", lambda at: at >= 0)), F.col("n_templates"))
    return (
        aligned.filter(agreeing)
        .groupBy("doc_id", "item_id")
        .agg(found.alias("found"))
        .join(totals, "item_id")
        .select("doc_id", "item_id", F.greatest(share, template_share).alias("coverage"))
        .filter(F.col("coverage") >= COVER)
    )
