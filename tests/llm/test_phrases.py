"""Phrases against a plain count of all runs of words. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortwright.llm import phrases, queries

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_phrases(rows, least, nested, top):
    counts = {}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            held = counts.setdefault("und" if lang is None else lang, Counter())
            held.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        scored = []
        for p, a in f.items():
            if len(p) == 1 or a < least:
                continue
            if any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and c >= least and 100 * c >= nested * a for q, c in f.items()):
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(found)


def some_rows(n: int) -> list[tuple]:
    rng = random.Random(7)
    words = ["The", "the", "of", "zu", "ba", "É", "é", "\U0001f600", "x\x1cy", "new", "york", "city"]
    rows = [("en", None), ("en", ""), (None, " . , "), ("de", "one"), ("en", "a a a a a a"), (None, "the of"), ("und", "the of")]
    for _ in range(n):
        text = "".join(rng.choices(words, [9, 9, 5, 2, 2, 1, 1, 1, 1, 1, 1, 1])[0] + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(30))
        rows.append((rng.choice(["en", "en", "de", None]), text + rng.choice(["new york city", "", "new york"])))
    return rows + rows[-5:]


@pytest.mark.parametrize("group", [1 << 21, 200])
def test_phrases_equal_a_plain_count(spark, monkeypatch, group):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    rows = some_rows(120)
    documents = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
    found = phrases.find_phrases(documents, 4, 50, 40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_phrases(rows, 4, 50, 40)


def test_suffixes_of_a_large_vocabulary_are_counted_in_two_steps():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 5, 500)
    few = phrases.suffix_counts(text, 5)
    many = phrases.suffix_counts(text, 1 << 22)
    assert all((a == b).all() for a, b in zip(few, many, strict=True))


def test_long_texts_are_split_between_words(monkeypatch, spark):
    rows = [("en", "one two three " * 40)]
    monkeypatch.setattr(phrases, "SLICE", 7)
    batches = [b for b in spark.createDataFrame(rows, "lang string, text string").toArrow().to_batches()]
    ((lang, words, text),) = phrases.numbered_words(batches)
    assert (lang, words) == ("en", [b".", b"one", b"two", b"three"])
    assert text.tolist() == [1, 2, 3] * 40 + [0]


def test_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.corpus_phrases(spark, str(tmp_path)).count() == 0
