"""First copies of identical texts, by radix tries over ranges of texts.

Each task puts its texts into a compressed trie whose terminals hold the least id, so that
copies meet before anything is shuffled. What is left is dealt out by ranges of texts. A
range starts at a prefix just long enough to part it from the texts before it, so crowded
beginnings get long prefixes and more ranges. Each range is again one trie; the ids at its
terminals are those of the first copies.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters that a task's trie may hold. More texts make more ranges.
TASK_LETTERS = 1 << 27
#: The starts of ranges are chosen from so many distinct texts a range, and so many at most.
#: They only decide where a text is looked at, never whether.
SAMPLED, MOST_SAMPLED = 16, 200_000
#: Letters of a sampled text. Texts alike that far are dealt out by a hash of the whole text.
SAMPLED_LETTERS = 64


def common_length(a: str, b: str) -> int:
    """How many letters two texts have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie; a node is [least id of its text or None, {letter: (label, node)}]."""

    def __init__(self) -> None:
        self.root: list = [None, {}]
        self.letters = 0

    def insert(self, text: str, text_id: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            edges = node[1]
            label, child = edges.get(text[at], (None, None))
            if label is None:
                edges[text[at]] = (text[at:], [text_id, {}])
                self.letters += len(text) - at
                return
            if not text.startswith(label, at):
                shared = common_length(label, text[at : at + len(label)])
                child = [None, {label[shared]: (label[shared:], child)}]
                label = label[:shared]
                edges[text[at]] = (label, child)
            node, at = child, at + len(label)
        node[0] = text_id if node[0] is None else min(node[0], text_id)

    def terminals(self) -> Iterator[tuple[str, int]]:
        """(text, least id) of every text in the trie."""
        waiting = [("", self.root)]
        while waiting:
            text, (least, edges) = waiting.pop()
            if least is not None:
                yield text, least
            waiting += [(text + label, child) for label, child in edges.values()]


def range_starts(texts: Iterable[str], n_ranges: int) -> list[str]:
    """The shortest prefixes that part ``texts`` into ``n_ranges`` ranges of like size."""
    texts = sorted(texts)
    starts = []
    for i in range(1, n_ranges) if texts else ():
        at = i * len(texts) // n_ranges
        starts.append(texts[at][: common_length(texts[at], texts[at - 1] if at else "") + 1])
    return starts


def range_of(text: str, starts: list[str]) -> int:
    """The range that holds ``text``; ranges with the same start share their texts by hash."""
    last = bisect_right(starts, text)
    if last:
        same = last - bisect_left(starts, starts[last - 1])
        if same > 1:
            return last - crc32(text.encode("utf-8", "surrogatepass")) % same
    return last


def first_copies(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The ``key`` of every document whose whole text no document with a smaller key holds.

    Null and empty texts are the same text. Rows without a key are left out, and a repeated
    key comes once.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).filter("id is not null")
    n_texts, letters = texts.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    n_ranges = max(letters // TASK_LETTERS + 1, spark.sparkContext.defaultParallelism)
    one_in = max(1, n_texts // min(SAMPLED * n_ranges, MOST_SAMPLED))
    whole = F.xxhash64("text")
    sample = texts.filter(F.pmod(whole, F.lit(one_in)) == 0).select(whole, F.substring("text", 1, SAMPLED_LETTERS)).distinct()
    starts = range_starts([row[1] for row in sample.collect()], n_ranges)

    def filled(batches: Iterable[pd.DataFrame]) -> Iterator[TextTrie]:
        trie = TextTrie()
        for batch in batches:
            for text_id, value in zip(batch["id"].tolist(), batch["text"], strict=True):
                trie.insert(value, text_id)
                if trie.letters > TASK_LETTERS // 4:
                    yield trie
                    trie = TextTrie()
        yield trie

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for trie in filled(batches):
            rows: list[tuple[int, int, str]] = []
            held = 0
            for value, text_id in trie.terminals():
                rows.append((range_of(value, starts), text_id, value))
                held += len(value)
                if held > 1 << 23:
                    yield pd.DataFrame(rows, columns=["range", "id", "text"])
                    rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["range", "id", "text"])

    def least(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = TextTrie()
        for batch in batches:
            for text_id, value in zip(batch["id"].tolist(), batch["text"], strict=True):
                trie.insert(value, text_id)
        yield pd.DataFrame({"id": pd.Series([text_id for _, text_id in trie.terminals()], dtype="int64")})

    dealt = texts.withColumn("id", F.col("id").cast("long")).mapInPandas(deal, "range int, id long, text string")
    found = dealt.repartitionById(n_ranges, F.col("range")).select("id", "text").mapInPandas(least, "id long")
    return found.distinct().select(F.col("id").cast(documents.schema[key].dataType).alias(key))
