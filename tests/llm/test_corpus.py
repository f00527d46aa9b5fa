"""Corpus operators on small made-up rows, against brute-force versions and planted cases."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from cohortwright.llm import (
    copies,
    decontaminate,
    html_text,
    licenses,
    mixing,
    neighbours,
    quality,
    token_counts,
    toxicity,
)
from cohortwright.llm.components import components
from cohortwright.llm.tables import Interim
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
ODD_TEXTS = [None, "", " \n\t ", "one", "a b", "word " * 3000, "x" * 5000, "\U0001f600 é ß"]


def prose(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n))


def texts_table(spark, texts, **more):
    """A documents table with a column that an operator may use itself."""
    rows = [(i, t, "en", "web", "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


def test_similar_words_have_high_kernel_values():
    plain, gapped, other = toxicity.windows(["idiot", "idxiot", "garden"])
    near, far = toxicity.kernel([plain], [gapped, other])[0]
    assert near > 0.5 > far


def test_toxicity_learns_insults_and_tolerates_inserted_signs(spark):
    # Made-up insults and texts.
    texts = [prose(i, 40) + (" grobnak fool" if i % 4 == 0 else "") for i in range(200)]
    documents = texts_table(spark, texts)
    labels = documents.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(documents, labels)
    probes = ["you grobnak", "you g.r.o.b.n.a.k", "g r o b n a k", prose(999, 30), *ODD_TEXTS]
    scores = [r["score"] for r in toxicity.score_toxicity(texts_table(spark, probes), model, "score").orderBy("doc_id").collect()]
    assert min(scores[:3]) > 0.5 > max(scores[3:])


def test_quality_tells_clean_prose_from_broken_text(spark):
    texts = [prose(i, 40) if i % 3 else prose(i, 40).replace(" ", "%%% ") for i in range(150)]
    documents = texts_table(spark, texts)
    labels = documents.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.fit_quality(documents, labels)
    probes = [prose(999, 50), prose(998, 50).replace(" ", "%%% "), *ODD_TEXTS]
    scores = [r["score"] for r in quality.score_quality(texts_table(spark, probes), model, "score").orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > scores[1]
    assert all(0 <= s <= 1 for s in scores)


@pytest.mark.parametrize("module", [toxicity, quality])
def test_classifiers_without_labels_score_every_text_alike(spark, module):
    fit, score = (module.fit_toxicity, module.score_toxicity) if module is toxicity else (module.fit_quality, module.score_quality)
    documents = texts_table(spark, ODD_TEXTS)
    name = "toxic" if module is toxicity else "quality"
    model = fit(documents, spark.createDataFrame([], f"doc_id long, {name} int"))
    assert {r["score"] for r in score(documents, model, "score").collect()} == {0.5}


def test_leaks_are_found_with_other_numbers_and_names(spark):
    question = "Tonight Anna buys 12 apples and 7 pears at the old market and then gives Anna 12 coins back to the seller"
    changed = question.replace("Anna", "Bert").replace("12", "45").replace("7", "9")
    mixed = question.replace("Anna", "Bert", 1).replace("12", "45", 1).replace("7", "9")
    documents = texts_table(spark, [f"{prose(1, 30)}. {changed}. {prose(2, 30)}", prose(3, 60), mixed, *ODD_TEXTS])
    items = spark.createDataFrame([(7, question), (8, None), (9, "too short"), (None, question)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents, items).collect()}
    assert found == {(0, 7)}
    assert decontaminate.find_leaks(documents.limit(0), items).count() == 0


def test_leaks_are_found_with_names_that_open_sentences_or_have_another_length(spark):
    apples = "Tom has 3 apples. Tom buys 4 more apples. How many apples does Tom have?"
    trip = "Last week a train to New York left the station with 80 people on board"
    items = spark.createDataFrame([(1, apples), (2, trip)], "item_id long, text string")
    changed = [apples.replace("Tom", "Anna"), trip.replace("New York", "Boston").replace("80", "95")]
    documents = texts_table(spark, [f"{prose(1, 30)}. {t} {prose(2, 30)}" for t in changed])
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents, items).collect()} == {(0, 1), (1, 2)}


def test_short_questions_and_those_full_of_names_are_found_word_for_word(spark):
    farmer, capital = "Der Bauer verkauft 12 Äpfel und 7 Birnen auf dem Markt.", "What is the capital of France?"
    items = spark.createDataFrame([(1, farmer), (2, capital)], "item_id long, text string")
    others = ["Paris is the capital of France.", "Die Frau verkauft 9 Hosen und 3 Hemden auf dem Platz."]
    documents = texts_table(spark, [*(f"{prose(1, 30)}. {t} {prose(2, 30)}" for t in (farmer, capital, *others)), capital])
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents, items).collect()}
    assert found == {(0, 1), (1, 2), (4, 2)}


def test_neighbours_equal_brute_force_with_ties_and_bad_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 8)).round(3)
    vectors[40:60] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.filter("vec_id % 20 = 0"), 5).orderBy("query_id", "rank").collect()
    got = {}
    for r in found:
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for i in range(0, 300, 20):
        scores = (vectors * vectors[i]).sum(axis=1)
        assert got[i] == [j for j in np.lexsort((np.arange(300), -scores)).tolist() if j != i][:5]
    assert set(got) == set(range(0, 300, 20))


def test_token_counts_equal_plain_segmentation(spark):
    pieces = ["▁", "▁ba", "de", "▁bade", "fi", "go", "b", "a", "d", "e", "f", "i"]
    vocabulary = {p: -float(i + 1) for i, p in enumerate(pieces)}
    counter = token_counts.TokenCounter(vocabulary)

    def plain(text):
        total = text.count("\n")
        for word in ("▁" + text.replace(" ", " ▁")).replace("\n", " ").split(" "):
            total += counter.count_long(word)
        return total

    texts = ["bade fi go", "bade\nfi  gé", prose(3, 200), *[t for t in ODD_TEXTS if t]]
    counts = token_counts.count_tokens(texts_table(spark, [*texts, None, ""]), vocabulary).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in counts] == [*map(plain, texts), 0, 0]
    assert counter.count(["bade fi"]) == [3]


def test_copies_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [*ODD_TEXTS, prose(1, 120), prose(1, 120).upper()]
    for i in range(12):
        words = prose(i, 150).split()
        for _ in range(5):
            changed = list(words)
            for at in rng.sample(range(150), rng.choice([0, 1, 2, 4, 8])):
                changed[at] = "new"
            texts.append(" ".join(changed))
    for size, similarity in ((3, 0.9), (5, 0.8)):
        sets = []
        for t in texts:
            w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("\n", " ").lower())
            sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
        group = list(range(len(texts)))
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) - 1e-9:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
        found = copies.find_copies(texts_table(spark, texts), size, similarity).orderBy("doc_id").collect()
        assert [(r["n_shingles"], r["component_id"]) for r in found] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_only_texts_that_can_be_linked_are_compared(spark):
    line = prose(0, 20)
    texts = [f"{line} {prose(i, 40)}" for i in range(1, 101)]
    documents = texts_table(spark, [*texts, f"{texts[7]} end"])
    indexed = copies.index_texts(documents, 5, 0.8).cache()
    classes = indexed.select("doc_id", "n_shingles", F.col("doc_id").alias("first_id"))
    units = copies._units(documents, indexed, classes, 5, 0.8).collect()
    assert sorted(r["id"] for r in units) == [7, 100]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 80), (70, 70)], "a long, b long")
    found = {r["id"]: r["component"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(51)} | {80: 80, 90: 80}


def test_main_text_leaves_out_what_frames_the_article():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body>
    <header><a href=/>Home</a></header><div class="cookie-notice">We use cookies for the best experience on this site.</div>
    <article><h1>A &amp; B</h1><p>First paragraph with   several words in it, and more.<p>Yes.</p></article>
    <div id="comments"><p>I liked this article very much and hope to read more.</p></div><footer>Imprint</footer>"""
    assert html_text.main_text(page) == "A & B\n\nFirst paragraph with several words in it, and more.\n\nYes."
    assert [html_text.main_text(x) for x in (None, "", "<p></p>", "<nav><a>x</a>")] == [""] * 4


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(3)
    for _ in range(50):
        n = rng.randint(1, 7)
        net = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(i, j, rng.uniform(0, 2)) for i, j in combinations(range(n), 2) if rng.random() < 0.5]

        def cost(kept, net=net, edges=edges):
            wrong = sum(max(x, 0) if not k else max(-x, 0) for x, k in zip(net, kept, strict=True))
            return wrong + sum(c for i, j, c in edges if kept[i] != kept[j])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(net, edges)) == pytest.approx(best)


def test_licenses_are_found_within_long_texts(spark):
    notice = "Released under the MIT License."
    gpl = dict((name, text) for name, text in licenses.TEMPLATES)["GPL-3.0"]
    texts = [f"{prose(1, 200)} {notice} {prose(2, 100)}", f"{prose(3, 33)}\n{gpl}", prose(4, 50), notice.upper(), *ODD_TEXTS]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(texts_table(spark, texts)).collect()}
    assert found == {(0, "MIT"), (1, "GPL-3.0"), (3, "MIT")}


def test_related_licenses_are_told_apart(spark):
    line = "This work is licensed under the GNU General Public License, version 2."
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public "
        "License as published by the Free Software Foundation; either version {} of the License, or any later version."
    )
    texts = [line, header.format("General", "2"), header.format("Affero General", "3"), header.format("Lesser General", "2.1")]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(texts_table(spark, texts)).collect()}
    assert found == {(0, "GPL-2.0"), (1, "GPL-2.0"), (2, "AGPL-3.0"), (3, "LGPL-2.1")}


def test_rights_lines_and_less_common_licenses_are_found(spark):
    lines = {
        "All rights reserved": "All rights reserved.",
        "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0.",
        "CC-BY-3.0": "Licensed under CC BY 3.0.",
        "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "CC0-1.0": "Licensed under CC0 1.0.",
    }
    texts = [f"{prose(i, 50 + i)}. {line} {prose(i + 10, 40)}" for i, line in enumerate(lines.values())]
    found = {(r["doc_id"], r["license"]) for r in licenses.find_licenses(texts_table(spark, texts)).collect()}
    assert found == set(enumerate(lines))


def test_mixing_moves_shortages_to_siblings_first(spark):
    rows = [(i, lang, source, 10) for i, (lang, source) in enumerate([("en", "a")] * 100 + [("en", "b")] * 2 + [("de", "c")] * 100)]
    documents = spark.createDataFrame([*rows, (900, None, None, None)], "doc_id long, lang string, source string, n long")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(documents, levels, F.col("n"), [{"en": 1, "de": 1}], 0.5, max_epochs=2)
    given = {(r["lang"], r["source"]): r["sum(n)"] for r in mixed.groupBy("lang", "source").sum("n").collect()}
    # A half of 2020 tokens: 505 for each language; b has 20 and two epochs of them.
    assert given == {("en", "a"): 460, ("en", "b"): 40, ("de", "c"): 500}
    assert mixing.mix(documents.limit(0), levels, F.col("n")).count() == 0


def test_mixing_takes_the_document_that_comes_closer_to_the_budget(spark):
    documents = spark.createDataFrame([(1, "long", 1000), (2, "short", 400)], "doc_id long, form string, n long")
    mixed = mixing.mix(documents, {"form": F.col("form")}, F.col("n"), [{"long": 6, "short": 1}], 0.5)
    assert [r["doc_id"] for r in mixed.collect()] == [1]
