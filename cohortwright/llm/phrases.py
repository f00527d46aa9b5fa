"""Phrases whose words go together, by suffix trees that are built one group at a time.

The suffixes of a text, cut after three words, form a tree whose nodes are its phrases. The
tree of a whole corpus fits nowhere, so it is partitioned by first word: words are grouped
until a group holds as many suffixes as a task may, and a word with more is spread over
several groups. Every task first turns its own texts into small trees, which are sent to
their groups and merged there. The totals at the leaves and above them are the counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwright.llm.tables import saved

#: Suffixes of a group, and words that a task turns into one small tree.
GROUP_SUFFIXES = 1 << 21
STRETCH_WORDS = 1 << 21
#: Bytes of text that are split into words at a time.
SLICE = 1 << 22

#: Signs that end a piece of text all become full stops; capitals and tabs are levelled.
_LEVELLED = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + b",;:!?\n\x0b\x0c\r" + b"\t", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9 + b" "
)
_STOP = b"."


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def numbered_words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(language, words, the words' numbers in text order) of one stretch of texts after another.

    Word 0 is the end of a piece; no phrase goes over it.
    """
    held: dict[str, tuple[_Numbers, list[np.ndarray]]] = {}
    n_words = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            numbers, parts = held.setdefault(lang, (_Numbers({_STOP: 0}), []))
            text = text.as_py().translate(_LEVELLED).replace(_STOP, b" . ") + b" . "
            start = 0
            while start < len(text):
                end = text.find(b" ", start + SLICE) + 1 or len(text)
                words = text[start:end].split()
                parts.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                n_words += len(words)
                start = end
            if n_words >= STRETCH_WORDS:
                yield from ((lang, list(numbers), np.concatenate(parts)) for lang, (numbers, parts) in held.items())
                held, n_words = {}, 0
    yield from ((lang, list(numbers), np.concatenate(parts)) for lang, (numbers, parts) in held.items())


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def suffix_counts(words: np.ndarray, n_distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, second, third word, count) of the distinct suffixes of two or three words, in order.

    The third is 0 where the piece ends after the second.
    """
    words = np.append(words, [0, 0])
    first, second, third = words[:-2], words[1:-1], words[2:]
    used = (first > 0) & (second > 0)
    pairs, fits = (first * n_distinct + second)[used], n_distinct < 1 << 21
    if not fits:  # three numbers are too long for one key
        distinct, pairs = np.unique(pairs, return_inverse=True)
    keys, counts = np.unique(pairs * n_distinct + third[used], return_counts=True)
    pairs, third = np.divmod(keys, n_distinct)
    first, second = np.divmod(pairs if fits else distinct[pairs], n_distinct)
    return first, second, third, counts


def small_trees(lang: str, words: list[bytes], text: np.ndarray, spread: dict[tuple[str, str], int]) -> pa.RecordBatch:
    """One row for each first word, and for each part of a word that is ``spread`` over several.

    A row's ``tails`` are the second and third words of its suffixes, a line each. Its part
    is -1 if it holds all suffixes of the word.
    """
    first, second, third, counts = suffix_counts(text, len(words))
    part = np.full(len(first), -1)
    parts = np.array([spread.get((lang, word.decode()), 0) for word in words] if spread else [0])
    if parts.any():
        codes = np.fromiter(map(crc32, words), np.int64, len(words))
        part = np.where(parts[first] > 0, (codes[second] * 31 + codes[third]) % np.maximum(parts[first], 1), -1)
        order = np.lexsort((part, first))
        first, second, third, counts, part = (x[order] for x in (first, second, third, counts, part))
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (part[1:] != part[:-1]))) if len(first) else first
    offsets = pa.array(np.append(starts, len(first)), pa.int32())
    named = pa.array(words, pa.binary()).cast(pa.string())
    tails = pc.binary_join_element_wise(named.take(pa.array(second)), named.take(pa.array(third)), " ")
    return pa.RecordBatch.from_pydict(
        {
            "lang": pa.array([lang] * len(starts), pa.string()),
            "first": named.take(pa.array(first[starts])),
            "part": pa.array(part[starts], pa.int32()),
            "tails": pc.binary_join(pa.ListArray.from_arrays(offsets, tails), "\n"),
            "counts": pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int64())),
        }
    )


def merged_tree(rows: pa.Table, least: int) -> pa.Table:
    """(lang, phrase, n_words, n) of the group's phrases that occur ``least`` times.

    Of words spread over several groups, all phrases of two words are returned, as each
    group has a share of their count only.
    """
    rows = rows.combine_chunks()
    heads = pc.binary_join_element_wise(rows["lang"], rows["first"], "\n").combine_chunks().dictionary_encode()
    lines = pc.split_pattern(rows["tails"], "\n").combine_chunks()
    row = pc.list_parent_indices(lines).to_numpy()
    tails = pc.list_flatten(lines).dictionary_encode()
    head = heads.indices.to_numpy().astype(np.int64)
    leaves, totals = summed(head[row] << 32 | tails.indices.to_numpy(), pc.list_flatten(rows["counts"]).to_numpy())
    # A second word's place is that of the first tail that starts with it.
    seconds = pc.replace_substring_regex(tails.dictionary, " .*$", "").dictionary_encode()
    nodes, node_totals = summed(leaves >> 32 << 32 | seconds.indices.to_numpy()[leaves & 0xFFFFFFFF], totals)
    shared = np.zeros(len(heads.dictionary), bool)
    shared[head[rows["part"].to_numpy() >= 0]] = True

    def named(keys: np.ndarray, totals: np.ndarray, rest: pa.Array, n_words: int) -> pa.Table:
        names = pc.split_pattern(heads.dictionary.take(pa.array(keys >> 32)), "\n")
        first = pc.list_element(names, 1)
        phrase = pc.binary_join_element_wise(first, rest.take(pa.array(keys & 0xFFFFFFFF)), " ")
        size = pa.array(np.full(len(keys), n_words), pa.int32())
        return pa.table({"lang": pc.list_element(names, 0), "phrase": phrase, "n_words": size, "n": pa.array(totals, pa.int64())})

    whole = ~pc.ends_with(tails.dictionary, " .").to_numpy(zero_copy_only=False)[leaves & 0xFFFFFFFF]
    often = whole & (totals >= least)
    kept = (node_totals >= least) | shared[nodes >> 32]
    return pa.concat_tables(
        [named(leaves[often], totals[often], tails.dictionary, 3), named(nodes[kept], node_totals[kept], seconds.dictionary, 2)]
    )


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, phrase, n) of every word in ``texts`` (lang, text)."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, text in numbered_words(batches):
            counts = np.bincount(text, minlength=len(words))[1:]
            named = pa.array(words[1:], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(named), "phrase": named, "n": pa.array(counts, pa.int64())})

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n_words, n) of every phrase of two or three words that occurs ``least`` times."""
    n_suffixes = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    n_groups = max(n_suffixes // GROUP_SUFFIXES + 1, texts.sparkSession.sparkContext.defaultParallelism)
    # At most one word for each GROUP_SUFFIXES words of the corpus.
    frequent = words.filter(F.col("n") > GROUP_SUFFIXES).collect()
    spread = {(row["lang"], row["phrase"]): row["n"] // GROUP_SUFFIXES + 1 for row in frequent}

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, distinct, text in numbered_words(batches):
            yield small_trees(lang, distinct, text, spread)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if sum(b.num_rows for b in held):
            yield from merged_tree(pa.Table.from_batches(held), least).to_batches(max_chunksize=100_000)

    columns = "lang string, first string, part int, tails string, counts array<long>"
    group = F.pmod(F.xxhash64("lang", "first", "part"), F.lit(n_groups)).cast("int")
    trees = texts.mapInArrow(grow, columns).repartitionById(n_groups, group)
    found = trees.mapInArrow(merge, "lang string, phrase string, n_words int, n long")
    return found.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def _words(first: Column | int, n_words: Column | int) -> Column:
    """``n_words`` of the phrase from the ``first`` on, as far as it goes."""
    return F.array_join(F.slice(F.split("phrase", " "), first, n_words), " ")


def find_phrases(documents: DataFrame, least: int = 10, nested: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words go together most.

    A phrase is scored by how often it occurs against its two parts, at the cut where that
    is least. One that lies within a longer phrase in ``nested`` of 100 occurrences is left
    out. Texts are those of ``documents`` (lang, text) as a whole: null texts are empty,
    texts without a language are ``und``, repeated rows count each time.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words = saved(count_words(texts))
    phrases = saved(count_phrases(texts, words, least))
    counts = words.filter(F.col("n") >= least).unionByName(phrases.select("lang", "phrase", "n"))

    longer = phrases.filter("n_words = 3").select("lang", F.explode(F.array(_words(1, 2), _words(2, 2))).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("_longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left")
    kept = kept.filter(F.col("_longer").isNull() | (100 * F.col("_longer") < nested * F.col("n"))).drop("_longer")

    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    left, right = _words(1, F.col("cut")), _words(F.col("cut") + 1, F.col("n_words"))
    cuts = cuts.select("lang", "phrase", F.col("n").alias("a"), "cut", left.alias("_left"), right.alias("_right"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l")), ["lang", "_left"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r")), ["lang", "_right"])
    # Sixteen digits each, so that no product passes 38.
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r"))
    score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("_least"))
    scored = scored.select("lang", "phrase", "a", "_least.l", "_least.r", "_least.score")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
