"""How filters of a corpus interact: what each removes, alone and behind the others.

Every document is reduced to the letters of the filters that it fails. The many documents
with the same letters are counted together, and all orders of the filters are worked out
on these few counts.
"""

from __future__ import annotations

from itertools import permutations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwright.llm.text_tries import first_copies

#: Filters by letter, and what fails them.
FILTERS = {
    "A": "fewer than 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "more than 3 in 100 letters are capitals from A to Z",
    "D": "holds one of # $ % & * |",
    "E": "a document with a smaller id has the same text",
}
_CAPITALS, _SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"


def failed_by_text(text: str | None) -> str:
    """Letters of the filters A to D that a text fails; a null text is an empty one."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    failed = [
        len(words) < 200,
        2 * len(set(words)) < len(words),
        100 * (len(raw) - len(raw.translate(None, _CAPITALS))) > 3 * len(text),
        len(raw.translate(None, _SIGNS)) < len(raw),
    ]
    return "".join(letter for letter, fails in zip("ABCD", failed, strict=True) if fails)


def failed_filters(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``documents`` without their text, with the letters of the filters that each ``failed``.

    A document without an id has no smaller one before it. If an id is repeated with other
    texts, one first copy among them is enough to pass filter E.
    """

    @F.pandas_udf("string")
    def by_text(texts: pd.Series) -> pd.Series:
        return texts.map(failed_by_text)

    firsts = first_copies(documents, text, key).withColumn("_first", F.lit(True))
    marked = documents.withColumn("failed", by_text(text)).drop(text)
    copied = F.col(key).isNotNull() & F.col("_first").isNull()
    marked = marked.join(firsts, key, "left")
    return marked.withColumn("failed", F.concat("failed", F.when(copied, "E").otherwise(""))).drop("_first")


def interactions(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter does at every place of every order, for each ``part``.

    ``counts`` holds part, failed (letters), good, toxic (booleans) and n. Each filter's
    shapley value is the number of documents it removes, summed over all orders.
    """
    orders = ["".join(order) for order in permutations(filters)]
    cases = counts.withColumn("filter_order", F.explode(F.lit(orders)))
    cases = cases.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    cases = cases.withColumn("filter", F.substr("filter_order", F.col("step"), F.lit(1)))
    earlier = F.substr(F.col("filter_order"), F.lit(1), F.col("step") - 1)
    gone = F.call_function("translate", F.col("failed"), earlier, F.lit("")) != F.col("failed")
    fails = F.contains("failed", "filter")

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    found = cases.groupBy("part", "filter_order", "step", "filter").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        total(~gone & fails & F.col("good")).alias("good_lost"),
        total(~gone & fails & F.col("toxic")).alias("toxic_lost"),
    )
    everywhere = Window.partitionBy("part", "filter")
    return found.withColumn("shapley", F.sum("removed").over(everywhere)).drop("filter")


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """The interactions of ``FILTERS`` over whole texts, for each value of ``part`` (null: '').

    ``labels`` (doc_id, quality, toxic) tell which lost documents were good or toxic; those
    without a label count as neither. No documents give no rows.
    """
    marked = failed_filters(documents.select("doc_id", F.coalesce(part, F.lit("")).alias("part"), "text"))
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = marked.join(labels, "doc_id", "left")
    known = known.select("part", "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    return interactions(known.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n")))
