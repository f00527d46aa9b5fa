"""Nearest neighbours by inner product through randomly rotated one-bit codes.

Every vector is rotated at random and kept as the signs of its coordinates, with its
length and how well the signs fit its direction. These give an unbiased estimate of any
inner product and a bound on its error. A vector is compared exactly only where its
upper bound reaches the k-th best lower bound.

Queries and vectors are dealt into blocks of bounded size, and each pair of blocks is
one task's work, so one frequent vector or a long list of queries is never in one task.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTOR_BLOCK, QUERY_BLOCK = 16_384, 1_024
#: More bits than dimensions narrow the error bounds.
BITS = 256
#: Width of the error bounds in standard deviations; beyond 3 lie about 0.3% of estimates.
WIDTH = 3.0


def usable(vector: Column) -> Column:
    """True for vectors with finite components of which one at least is not 0."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int, bits: int, seed: int) -> np.ndarray:
    """A random (bits, dimensions) matrix with orthonormal columns."""
    normal = np.random.default_rng(seed).standard_normal((max(bits, dimensions), dimensions))
    return np.linalg.qr(normal)[0]


def encode(vectors: np.ndarray, rotated_by: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed sign bits, length, fit of the signs to the direction) of each vector."""
    lengths = np.sqrt((vectors**2).sum(axis=1))
    turned = (vectors / lengths[:, None]) @ rotated_by.T
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(
    codes: np.ndarray, lengths: np.ndarray, fits: np.ndarray, queries: np.ndarray, rotated_by: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(estimates, error bounds) of the inner products, a row for each query."""
    bits = len(rotated_by)
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    products = (queries @ rotated_by.T).astype(np.float32) @ signs.T
    error = WIDTH * np.sqrt(np.maximum(1 - fits**2, 0)) / fits / np.sqrt(bits - 1)
    query_lengths = np.sqrt((queries**2).sum(axis=1))[:, None]
    return products * (lengths / fits / np.sqrt(bits)), query_lengths * (lengths * error)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vector: str = "embedding", bits: int = BITS, seed: int = 0
) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's ``k`` nearest other vectors.

    Both tables hold ``vec_id`` and the vector; scores are inner products in double
    precision, and ties go to the smaller ``vec_id``. Vectors that are null or zero or
    hold null or non-finite components take no part, and vectors meet only those with as
    many components. Fewer than ``k`` candidates are all returned.
    """
    good, asked = (
        t.select(F.col("vec_id").cast("long"), F.col(vector).cast("array<double>").alias("vector")).filter(
            usable(F.col("vector"))
        )
        for t in (vectors, queries)
    )
    n_vector_blocks = max(1, ceil(good.count() / VECTOR_BLOCK))
    n_query_blocks = max(1, ceil(asked.count() / QUERY_BLOCK))
    place = ["size", "vector_block", "query_block"]

    def index(batches):
        turn: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in batch.groupby(batch["vector"].map(len)):
                rotated_by = turn.setdefault(size, rotation(size, bits, seed))
                codes, lengths, fits = encode(np.stack(part["vector"]), rotated_by)
                yield part.assign(code=[c.tobytes() for c in codes], length=lengths, fit=fits, size=size)

    def all_blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own_block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    indexed = good.mapInPandas(
        index, "vec_id long, vector array<double>, code binary, length double, fit double, size int"
    )
    left = indexed.withColumn("vector_block", own_block(n_vector_blocks)).withColumn(
        "query_block", all_blocks(n_query_blocks)
    )
    right = (
        asked.withColumn("size", F.size("vector"))
        .withColumn("query_block", own_block(n_query_blocks))
        .withColumn("vector_block", all_blocks(n_vector_blocks))
    )

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(wanted):
            block = block.sort_values("vec_id")
            ids, originals = block["vec_id"].to_numpy(), np.stack(block["vector"])
            asked_ids, points = wanted["vec_id"].to_numpy(), np.stack(wanted["vector"])
            rotated_by = rotation(originals.shape[1], bits, seed)
            codes = np.frombuffer(b"".join(block["code"]), np.uint8).reshape(len(ids), -1)
            lengths, fits = block["length"].to_numpy(), block["fit"].to_numpy()
            for start in range(0, len(points), 128):
                guesses, errors = estimate(codes, lengths, fits, points[start : start + 128], rotated_by)
                for i, (guess, error) in enumerate(zip(guesses, errors, strict=True), start):
                    others = ids != asked_ids[i]
                    lower = np.where(others, guess - error, -np.inf)
                    least = np.partition(lower, -k)[-k] if len(ids) > k else -np.inf
                    close = np.flatnonzero(others & (guess + error >= least))
                    scores = (originals[close] * points[i]).sum(axis=1)
                    best = np.argsort(-scores, kind="stable")[:k]
                    found.append(pd.DataFrame({"query_id": asked_ids[i], "vec_id": ids[close[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = (
        left.groupBy(place)
        .cogroup(right.groupBy(place))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
