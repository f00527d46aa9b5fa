"""Personal data found by anchors, against a search with one pattern per kind. All data is made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from cohortwright.llm import queries
from cohortwright.llm.personal_data import PLAIN_KINDS, find_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def is_valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def plain_search(text: str) -> list[tuple[str, int, int]]:
    found = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if is_valid(k, m[0])]
    return sorted(found, key=lambda x: (x[1], PLAIN_KINDS.index(x[0])))


def test_random_texts_give_what_the_patterns_give():
    rng = random.Random(1)
    for _ in range(20_000):
        extra = rng.choice(["", "0.0.", "1234567", "a@a.b"])
        text = "".join(rng.choices("0123459.@+- a(é)\U0001f600" + extra, k=rng.randint(0, 50)))
        assert [x for x in find_spans(text) if x[0] in PLAIN_KINDS] == plain_search(text)


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("IBAN: DE89 3704 0044 0532 0130 00 and more", "iban", "DE89 3704 0044 0532 0130 00"),
        ("his SSN is 123-45-6789.", "ssn", "123-45-6789"),
        ("ftp://bob:secret@host.example/x", "login", "bob:secret@host.example"),
        ("Tel. 020 123 4567 ok", "tel", "020 123 4567"),
        ("IBAN: DE89 3704 0044 0532 0130 01", "iban", None),
        ("https://host.example/bob@home", "login", None),
    ],
)
def test_words_and_schemes_announce_more(text, kind, found):
    assert [text[s:e] for k, s, e in find_spans(text) if k == kind] == ([found] if found else [])


@pytest.mark.parametrize("unit", ["1.", "1 ", "@", "+1(", "a@", "://a:", "tel:", "iban DE89"])
def test_long_broken_texts_take_linear_time(unit):
    assert [x for x in find_spans(unit * 100_000) if x[0] in ("card", "phone", "login")] == []


def test_query_counts_and_digests_every_document(spark, tmp_path):
    texts = ["mail a.b@c.example or +1 (222) 333-4444, 10.0.0.1", None, "", "4111 1111 1111 1111 \U0001f600 x@y.example", "é" * 9]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)]
    spark.createDataFrame(rows, "doc_id long, text string, n_email int").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_personal_data(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    rows = found.orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == [0, 0, 1, 2, 3, 4]
    for row in rows:
        expected = plain_search(texts[row["doc_id"]] or "")
        assert [row[f"n_{k}"] for k in PLAIN_KINDS] == [sum(x[0] == k for x in expected) for k in PLAIN_KINDS]
        assert row["spans"] == ",".join(f"{k}:{s}:{e}" for k, s, e in expected)
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_empty_table_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.document_personal_data(spark, str(tmp_path)).count() == 0
