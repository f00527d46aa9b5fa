"""Near-duplicate texts by a Jaccard join over count vectors.

A text's distinct word shingles are dealt into groups by hash, and the group counts are
a point. Two texts share at most the sum of the smaller coordinates, and a node of an
R-tree over the points bounds this for all texts below it. Pairs that pass the bound are
compared exactly.

A bound over few counts prunes well only among texts that resemble each other, so the
index is split into one tree per family. Texts as alike as the join asks differ in few
shingles, and with enough groups some group is the same in both. So only texts that agree
on a whole group with another one can be linked.

Many of these share no more than a common line. Two linked texts also share one of the few
rarest shingles of each: those that are left when the rest is too small for the similarity.
Texts with such a shingle in common are in one family; no two texts of different families
can be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwright.llm.components import components
from cohortwright.llm.tables import Interim, join_few, saved, small
from cohortwright.llm.words import mix, shingle_hashes, word_hashes

#: Coordinates of a point, and points of an R-tree leaf.
GROUPS, LEAF = 64, 64
#: Texts of one size class differ in size by this factor at most.
CLASS = 1.5
#: Larger families are compared block by block.
BLOCK, BLOCK_SHINGLES = 1024, 1_000_000
#: Texts whose shingles a task holds at a time.
TEXTS_AT_ONCE = 500
#: Expected number of equal groups of a pair at the threshold; none is equal once in 10^8.
EQUAL_GROUPS = 18


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles."""
    return np.unique(shingle_hashes(word_hashes(text), size))


@lru_cache(maxsize=4096)
def n_groups(size_class: int, similarity: float) -> int:
    """Groups that leave a linked pair, the smaller one in this class, an equal group.

    One more than the shingles in which the pair can differ is always enough; where that
    is many, fewer groups leave EQUAL_GROUPS of them equal on average.
    """
    differing = floor(CLASS ** (size_class + 1) * (1 - similarity) / similarity + 1e-9)
    groups = differing + 1
    while groups > 64 and (groups - 8) * exp(-differing / (groups - 8)) > EQUAL_GROUPS:
        groups -= 8
    return groups


def family_keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """A key for the content of each group, in each size class the text can be linked in.

    Groups of one or two shingles are equal in all texts that share a common line. Among
    many groups they give no key: the fuller ones leave a linked pair about 15 equal
    groups on average. Short texts have few groups, and only empty ones give no key,
    unless so many are empty that a linked text may agree on nothing else.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, np.int64)
    classes = range(floor(log(n * similarity - 1e-6) / log(CLASS)) if n * similarity > 1 else 0, floor(log(n + 1e-6) / log(CLASS)) + 1)
    found = []
    for size_class in classes:
        groups = n_groups(size_class, similarity) + 2
        order = shingles % np.uint64(groups)
        content = np.zeros(groups, np.uint64)
        np.add.at(content, order.astype(np.int64), mix(shingles))
        keys = mix(content + np.arange(groups, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size_class))
        held = np.bincount(order.astype(np.int64), minlength=groups)
        least = 3 if groups > 64 else 2 if groups > 40 else 1
        found.append(keys[held >= least] if least > 1 or (held == 0).sum() <= 2 else keys)
    return np.concatenate(found).view(np.int64)


def linked(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect every two sets at least as alike as ``similarity``, directly or not."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets = [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    points = np.stack([np.bincount((s >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS) for s in sets])
    leaves = np.arange(0, len(sets), LEAF)
    tops = np.maximum.reduceat(points, leaves)
    vocabulary, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    present = np.zeros(len(vocabulary), np.int64)
    parent = np.arange(len(sets))
    found = []
    share = similarity / (1 + similarity)
    for i in range(len(sets) - 1):
        last = np.searchsorted(sizes, sizes[i] / similarity + 1e-6, side="right")
        near = leaves[(leaves + LEAF > i + 1) & (leaves < last)] // LEAF
        near = near[np.minimum(tops[near], points[i]).sum(axis=1) >= share * 2 * sizes[i] - 1e-6]
        if not len(near):
            continue
        others = (near[:, None] * LEAF + np.arange(LEAF)).ravel()
        others = others[(others > i) & (others < last)]
        others = others[parent[others] != parent[i]]
        others = others[np.minimum(points[others], points[i]).sum(axis=1) >= share * (sizes[others] + sizes[i]) - 1e-6]
        if not len(others):
            continue
        own = numbers[starts[i] : starts[i] + sizes[i]]
        present[own] = 1
        for j in others:
            if parent[j] != parent[i]:
                both = present[numbers[starts[j] : starts[j] + sizes[j]]].sum()
                if both >= similarity * (sizes[i] + sizes[j] - both) - 1e-9:
                    found.append((int(order[i]), int(order[j])))
                    parent[parent == parent[j]] = parent[i]
        present[own] = 0
    return found


def index_texts(documents: DataFrame, size: int, similarity: float) -> DataFrame:
    """(doc_id, n_shingles, hash_1, hash_2, keys): the hashes are equal for equal sets."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch[start : start + TEXTS_AT_ONCE]
                sets = [shingle_set(t, size) for t in part["text"]]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "hash_1": [int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                        "hash_2": [int(mix(s + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                        "keys": [family_keys(s, similarity) for s in sets],
                    }
                )

    return documents.select("doc_id", "text").mapInPandas(
        index, "doc_id long, n_shingles long, hash_1 long, hash_2 long, keys array<long>"
    )


def find_copies(documents: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents are linked if their sets of ``size``-word shingles have at least this
    Jaccard ``similarity``; a component is named by the smallest ``doc_id`` that links
    reach. Words are parted by white space, and only A-Z and a-z are alike. Shorter texts
    are one shingle; null and empty texts have none and are linked with nothing.
    """
    with Interim(documents.sparkSession) as interim:
        indexed = interim.saved(index_texts(documents, size, similarity))
        same = ["n_shingles", "hash_1", "hash_2"]
        first = indexed.filter("n_shingles > 0").groupBy(same).agg(F.min("doc_id").alias("first_id"))
        classes = interim.saved(
            indexed.select("doc_id", *same)
            .join(first, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id"))
        )
        units = interim.saved(_units(documents, indexed, classes, size, similarity))
        found = components(_links(documents, units, size, similarity))
        return saved(
            classes.join(small(found, found.count()), F.col("first_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
        )


def _rare_shingles(documents: DataFrame, near: DataFrame, size: int, similarity: float) -> DataFrame:
    """(doc_id, shingle): the rarest shingles of the ``near`` texts, without those that one text holds alone.

    Linked texts share so many shingles that one of them is among the rarest of both,
    by number of texts and then by hash.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch[start : start + TEXTS_AT_ONCE]
                yield pd.DataFrame({"doc_id": part["doc_id"], "shingles": [shingle_set(t, size).view(np.int64) for t in part["text"]]})

    n = F.col("n_shingles")
    n_rarest = n - F.ceil(similarity * n - 1e-6) + 1
    with Interim(documents.sparkSession) as interim:
        texts = join_few(documents.select("doc_id", "text"), near, near.count())
        texts = interim.saved(texts.mapInPandas(cut, "doc_id long, shingles array<long>"))
        held = texts.select("doc_id", F.size("shingles").alias("n_shingles"), F.explode("shingles").alias("shingle"))
        shared = interim.saved(held.groupBy("shingle").agg(F.count("*").alias("n_texts")).filter("n_texts > 1"))
        ranked = held.join(shared, "shingle").groupBy("doc_id", "n_shingles")
        ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("n_texts", "shingle"))).alias("shared"))
        n_shared = (n_rarest - (n - F.size("shared"))).cast("int")
        rarest = ranked.filter(n_shared > 0).select("doc_id", F.explode(F.slice("shared", 1, n_shared)).alias("rare"))
        return saved(rarest.select("doc_id", "rare.shingle"))


def _units(documents: DataFrame, indexed: DataFrame, classes: DataFrame, size: int, similarity: float) -> DataFrame:
    """(id, unit): first copies of one family meet in a unit.

    A unit holds two blocks of a family, or one with itself. Blocks are bounded in texts
    and in shingles.
    """
    copied = classes.filter("doc_id != first_id").select("doc_id")
    firsts = indexed.select("doc_id", "keys").join(small(copied, copied.count()), "doc_id", "left_anti")
    firsts = firsts.select("doc_id", F.explode("keys").alias("key"))
    with Interim(indexed.sparkSession) as interim:
        shared = interim.saved(firsts.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"))
        near = interim.saved(join_few(firsts, shared, shared.count(), "key").select("doc_id").distinct())
        rare = _rare_shingles(documents, near, size, similarity)
        first = Window.partitionBy("shingle")
        families = components(rare.select(F.col("doc_id").alias("a"), F.min("doc_id").over(first).alias("b")))
    families = families.join(classes.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    sizes = families.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("n_shingles"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("n_shingles") / BLOCK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        families.select("id", "component")
        .join(sizes.select("component", blocks.alias("blocks")), "component")
        .select("id", "component", own.alias("own"), other.alias("other"))
        .select("id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("unit"))
    )


def _links(documents: DataFrame, units: DataFrame, size: int, similarity: float) -> DataFrame:
    """(a, b): the links within each unit."""
    n_units = units.count()
    bins = max(1, 4 * n_units // BLOCK)

    def join(part: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, unit in part.groupby("unit"):
            ids = unit["doc_id"].to_numpy()
            links += [(ids[i], ids[j]) for i, j in linked([shingle_set(t, size) for t in unit["text"]], similarity)]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    texts = join_few(documents.select("doc_id", "text"), units.withColumnRenamed("id", "doc_id"), n_units)
    return texts.groupBy(F.pmod("unit", F.lit(bins)).alias("bin")).applyInPandas(join, "a long, b long")
