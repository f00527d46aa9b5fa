"""The filter audit against a plain walk through every order. All texts are made up."""

from __future__ import annotations

import random
import re
from itertools import permutations

from cohortwright.llm import queries, text_tries
from cohortwright.llm.text_tries import TextTrie, first_copies, range_of, range_starts


def some_texts(rng: random.Random, n: int) -> list[str | None]:
    texts: list[str | None] = [None, "", " ", "A" * 50, "\U0001f600", "shared start " * 20, "shared start " * 20 + "x"]
    while len(texts) < n:
        words = [rng.choice(["ba", "de", "fi", "go", "Hu"]) + str(rng.randint(0, rng.choice([3, 900]))) for _ in range(rng.choice([5, 199, 200, 300]))]
        texts.append(" ".join(words) + rng.choice(["", "", " #", "\x1c", "|"]))
        if rng.random() < 0.4:
            texts.append(rng.choice(texts))
    return texts


def fails(name: str, row: tuple, rows: list[tuple]) -> bool:
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if name == "A":
        return len(words) < 200
    if name == "B":
        return 100 * len(set(words)) < 50 * len(words)
    if name == "C":
        return 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)
    if name == "D":
        return bool(re.search(r"[#$%&*|]", text))
    return any(other[0] < row[0] and (other[1] or "") == text for other in rows)


def test_audit_equals_a_walk_through_every_order(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, t, rng.choice(["en", "de", None, ""]), "web") for i, t in enumerate(some_texts(rng, 120))]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 120, 2)}
    spark.createDataFrame(rows, "doc_id long, text string, lang string, failed string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in queries.filter_interactions(spark, str(tmp_path)).collect()}
    failed = {r[0]: {f for f in "ABCDE" if fails(f, r, rows)} for r in rows}
    expected, removed_by = {}, {}
    for part in {r[2] or "" for r in rows}:
        ids = [r[0] for r in rows if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                here = {i for i in left if f in failed[i]}
                gone = [i for i in ids if f in failed[i] and i not in left]
                left -= here
                alone = sum(failed[i] == {f} for i in ids)
                good, toxic = (sum(labels.get(i, (0, 0))[k] for i in here) for k in (0, 1))
                expected[part, "".join(order), step] = (len(left), len(here), len(gone), alone, good, toxic)
                removed_by[part, f] = removed_by.get((part, f), 0) + len(here)
    assert found == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_first_copies_are_found_in_full_tries_and_crowded_ranges(spark, monkeypatch):
    monkeypatch.setattr(text_tries, "TASK_LETTERS", 2000)
    rng = random.Random(3)
    start = "one long beginning that many texts share, longer than what is sampled of a text: "
    texts = [rng.choice([start, "", "b"]) + str(rng.randint(0, 150)) for _ in range(600)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "b1"), (5, texts[5])]
    least = {}
    for i, t in enumerate(texts):
        least.setdefault(t, i)
    found = first_copies(spark.createDataFrame(rows, "doc_id int, text string").repartition(7))
    assert sorted(r["doc_id"] for r in found.collect()) == sorted(least.values())
    assert found.schema["doc_id"].dataType.typeName() == "integer"


def test_trie_holds_the_least_id_of_every_text():
    rng = random.Random(4)
    trie, least = TextTrie(), {}
    for i in rng.sample(range(3000), 3000):
        text = "".join(rng.choices("ab", k=rng.randint(0, 9)))
        trie.insert(text, i)
        least[text] = min(i, least.get(text, i))
    assert dict(trie.terminals()) == least


def test_ranges_start_at_short_prefixes_and_share_equal_starts():
    assert range_starts(["apple", "apricot", "banana", "cherry"], 4) == ["apr", "b", "c"]
    assert [range_of(t, ["apr", "b", "c"]) for t in ("", "apple", "apricot", "az", "b", "zoo")] == [0, 0, 1, 1, 2, 3]
    assert {range_of(f"same{i}", ["same", "same", "same"]) for i in range(50)} == {1, 2, 3}
    assert range_starts([], 4) == []


def test_empty_tables_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.filter_interactions(spark, str(tmp_path)).count() == 0
