"""Nearest twin: for every cohort patient, the most similar other patient.

Similarity:

* the twin shares the patient's categorical profile (``sex``, ``smoker``,
  ``diabetes``, ``ace``, ``beta`` and whether ``age`` is known; NULL is a
  level) whenever another patient has that profile; a patient alone in the
  profile is matched among all patients (``level`` 1 instead of 0);
* among those, the twin is nearest in standardised ``age``, ``bmi`` and
  ``systolic`` (Euclidean distance on z-scores; an unknown or infinite value
  counts as the mean), ties going to the smaller ``pseudo_id``.

The search is exact and never builds all pairs of a group:

1. patients at identical locations (same group and coordinates) are twins
   at distance 0: two aggregations give the smallest and second-smallest id
   per location, however many patients share it;
2. most other patients have a location within one fine cell width among
   the 27 fine cells around them; the best of those is then provably the
   nearest (anything outside is farther than one cell width);
3. the rest descend a grid pyramid, cells shrinking four-fold per level,
   from cells that span the whole group down to fine cells.  Each non-empty
   cell carries two real locations (its smallest and largest representative
   id), so the distance to one that is not the patient itself is an upper
   bound ``U`` on the nearest distance.  A cell is kept only while the distance from the
   patient to the cell's box is at most ``U``, and only kept cells' children
   are looked at on the next level.  The cell holding the nearest location
   always survives (its box is no farther than the nearest distance, which
   is no larger than ``U``; the search starts from the best distance found
   in step 2 when there is one), so the final enumeration of locations in the
   surviving finest cells is exact.  Work per patient is the number of
   non-empty cells near the ball of radius ``U``, never a whole group, so a
   far outlier next to a dense cluster touches only the cluster's near side.
   The candidate set is written to the checkpoint folder every other level
   to cut lineage.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwright.functions.values import is_finite

PROFILE = ("sex", "smoker", "diabetes", "ace", "beta")
COORDS = ("age", "bmi", "systolic")
_Z = ("__z0", "__z1", "__z2")


def _prepare(cohort: DataFrame, key: str) -> DataFrame:
    # An infinite value says as little about a patient as a missing one.
    finite = {c: F.when(is_finite(F.col(c).cast("double")), F.col(c)) for c in COORDS}
    cohort = cohort.withColumns(finite)
    stats = cohort.agg(
        *[F.avg(c).alias(f"m_{c}") for c in COORDS], *[F.stddev_pop(c).alias(f"s_{c}") for c in COORDS]
    ).first()
    zs = []
    for c, z in zip(COORDS, _Z):
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None:
            zs.append(F.lit(0.0).alias(z))
            continue
        scale = s if s and s > 0 else 1.0
        zs.append(F.coalesce((F.col(c).cast("double") - F.lit(m)) / F.lit(scale), F.lit(0.0)).alias(z))
    profile = F.concat_ws(
        "|", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in PROFILE], F.col("age").isNull().cast("string")
    )
    return cohort.select(F.col(key).alias("__id"), profile.alias("__g"), *zs)


def _dist2(prefix_a: str, prefix_b: str) -> Column:
    return sum(
        ((F.col(f"{prefix_a}{z}") - F.col(f"{prefix_b}{z}")) ** 2 for z in _Z[1:]),
        (F.col(f"{prefix_a}{_Z[0]}") - F.col(f"{prefix_b}{_Z[0]}")) ** 2,
    )


def _same_location(points: DataFrame, queries: DataFrame) -> DataFrame:
    """Twins at distance 0: (id, twin, d2) for queries sharing a location with another patient."""
    loc = ["__g", *_Z]
    first = points.groupBy(*loc).agg(F.min("__id").alias("__m1"), F.count(F.lit(1)).alias("__n"))
    second = (
        points.join(first.select(*loc, "__m1"), on=loc)
        .where(F.col("__id") > F.col("__m1"))
        .groupBy(*loc)
        .agg(F.min("__id").alias("__m2"))
    )
    locs = first.where(F.col("__n") >= 2).join(second, on=loc)
    hit = queries.join(locs, on=loc)
    twin = F.when(F.col("__id") == F.col("__m1"), F.col("__m2")).otherwise(F.col("__m1"))
    return hit.select("__id", twin.alias("__twin"), F.lit(0.0).alias("__d2"))


def _cell_cols(h: float, prefix: str = "__c") -> list[Column]:
    return [F.floor(F.col(z) / F.lit(h)).cast("bigint").alias(f"{prefix}{i}") for i, z in enumerate(_Z)]


def _level_index(locs: DataFrame, h: float) -> DataFrame:
    """Non-empty cells of size ``h`` with their smallest and largest representative location."""
    rep = F.struct(F.col("__m1").alias("id"), *[F.col(z).alias(z) for z in _Z])
    return locs.select("__g", *_cell_cols(h), rep.alias("__rep")).groupBy("__g", "__c0", "__c1", "__c2").agg(
        F.min("__rep").alias("__lo"), F.max("__rep").alias("__hi")
    )


def _box_d2(h: float) -> Column:
    """Squared distance from the query point to the box of cell (__c0, __c1, __c2)."""
    total = None
    for i, z in enumerate(_Z):
        lo = F.col(f"__c{i}").cast("double") * F.lit(h)
        hi = lo + F.lit(h)
        gap = F.greatest(lo - F.col(z), F.lit(0.0), F.col(z) - hi)
        total = gap * gap if total is None else total + gap * gap
    return total


def _rep_d2() -> Column:
    """Squared distance to a representative location that is not the query's own."""

    def d2(rep: str) -> Column:
        return sum(((F.col(z) - F.col(f"{rep}.{z}")) ** 2 for z in _Z[1:]), (F.col(_Z[0]) - F.col(f"{rep}.{_Z[0]}")) ** 2)

    return F.when(F.col("__lo.id") != F.col("__id"), d2("__lo")).when(F.col("__hi.id") != F.col("__id"), d2("__hi"))


_EPS = 1e-9


BRANCH = 4  # cells shrink by this factor per level (BRANCH^3 children per cell)


def _nearby(locs: DataFrame, queries: DataFrame, h: float) -> DataFrame:
    """Best other location per query among the 27 cells of size ``h`` around it."""
    idx = locs.select("__g", *_cell_cols(h), F.col("__m1").alias("__cand"), *[F.col(z).alias(f"__o{z}") for z in _Z])
    block = F.array(*[F.array(*[F.lit(v) for v in o]) for o in itertools.product((-1, 0, 1), repeat=3)])
    q = queries.select("__id", "__g", *_Z, *_cell_cols(h, "__q"), F.explode(block).alias("__off"))
    q = q.select("__id", "__g", *_Z, *[(F.col(f"__q{i}") + F.col("__off")[i]).alias(f"__c{i}") for i in range(3)])
    pairs = q.join(idx, on=["__g", "__c0", "__c1", "__c2"]).where(F.col("__cand") != F.col("__id"))
    return _best(pairs)


def _best(pairs: DataFrame) -> DataFrame:
    raw = _dist2("", "__o")
    # Compared to 10 decimals, so distances equal in exact arithmetic tie and the smaller id wins.
    rank = F.struct(F.round(raw, 10).alias("r"), F.col("__cand").alias("c"), raw.alias("d2"))
    best = pairs.groupBy("__id").agg(F.min(rank).alias("__b"))
    return best.select("__id", F.col("__b.c").alias("__twin"), F.col("__b.d2").alias("__d2"))


def _descend(locs: DataFrame, queries: DataFrame, h0: float, levels: int, cut) -> DataFrame:
    """Exact nearest other location for each query, by pruned coarse-to-fine descent.

    ``queries`` carry ``__u``, a known upper bound on the squared nearest
    distance (infinity when none is known).
    """
    top = h0 * BRANCH**levels
    block = F.array(*[F.array(*[F.lit(v) for v in o]) for o in itertools.product((-1, 0, 1), repeat=3)])
    q = queries.select("__id", "__g", *_Z, "__u", *_cell_cols(top, "__q"), F.explode(block).alias("__o"))
    cand = q.select(
        "__id", "__g", *_Z, *[(F.col(f"__q{i}") + F.col("__o")[i]).alias(f"__c{i}") for i in range(3)],
        F.col("__u"),
    )
    children = F.array(*[F.array(*[F.lit(v) for v in o]) for o in itertools.product(range(BRANCH), repeat=3)])
    for level in range(levels, -1, -1):
        h = h0 * BRANCH**level
        if level < levels:
            cand = cand.select(
                "__id", "__g", *_Z, "__u",
                *[(F.col(f"__c{i}") * F.lit(BRANCH)).alias(f"__p{i}") for i in range(3)],
                F.explode(children).alias("__o"),
            ).select(
                "__id", "__g", *_Z, "__u",
                *[(F.col(f"__p{i}") + F.col("__o")[i]).alias(f"__c{i}") for i in range(3)],
            )
        hit = cand.join(_level_index(locs, h), on=["__g", "__c0", "__c1", "__c2"])
        hit = hit.withColumn("__lb", _box_d2(h)).withColumn("__r", _rep_d2())
        per_query = Window.partitionBy("__id")
        hit = hit.withColumn("__u", F.least(F.col("__u"), F.coalesce(F.min("__r").over(per_query), F.col("__u"))))
        cand = hit.where(F.col("__lb") <= F.col("__u") + F.lit(_EPS)).select(
            "__id", "__g", *_Z, "__c0", "__c1", "__c2", "__u"
        )
        if level % 2 == 0:
            cand = cut(cand)
    fine = locs.select("__g", *_cell_cols(h0), F.col("__m1").alias("__cand"), *[F.col(z).alias(f"__o{z}") for z in _Z])
    pairs = cand.join(fine, on=["__g", "__c0", "__c1", "__c2"]).where(F.col("__cand") != F.col("__id"))
    return _best(pairs)


def _search(points: DataFrame, queries: DataFrame, h0: float, levels: int, cut) -> DataFrame:
    """Exact nearest other point for every query with another point in its group."""
    loc = ["__g", *_Z]
    zero = _same_location(points, queries)
    locs = cut(points.groupBy(*loc).agg(F.min("__id").alias("__m1")))
    open_q = queries.join(zero.select("__id"), on="__id", how="left_anti")
    # Most patients have a neighbour within one fine cell: settled exactly here.
    near = cut(_nearby(locs, open_q, h0))
    settled = near.where(F.col("__d2") <= F.lit(h0 * h0))
    rest = (
        open_q.join(settled.select("__id"), on="__id", how="left_anti")
        .join(near.select("__id", F.col("__d2").alias("__u")), on="__id", how="left")
        .withColumn("__u", F.coalesce(F.col("__u"), F.lit(float("inf"))))
    )
    return zero.unionByName(settled).unionByName(_descend(locs, rest, h0, levels, cut))


def nearest_twins(cohort: DataFrame, key: str = "pseudo_id") -> DataFrame:
    """(key, twin_id, distance, level) for every patient that has another patient to match."""
    spark = cohort.sparkSession

    def cut(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    pts = cut(_prepare(cohort.where(F.col(key).isNotNull()).dropDuplicates([key]), key))
    n = pts.count()
    if n < 2:
        return spark.createDataFrame([], f"{key} bigint, twin_id bigint, distance double, level int")
    ext = pts.agg(*[F.min(z).alias(f"lo{i}") for i, z in enumerate(_Z)], *[F.max(z).alias(f"hi{i}") for i, z in enumerate(_Z)]).first()
    span = max(ext[f"hi{i}"] - ext[f"lo{i}"] for i in range(3)) + 1e-9
    groups = pts.select("__g").distinct().count()

    def fine_cell(per_group: float) -> tuple[float, int]:
        # About the typical neighbour spacing of z-scores within a group.
        h = max(span / BRANCH**10, (8.0 / per_group) ** (1.0 / 3.0))
        return h, max(0, math.ceil(math.log(span / h, BRANCH)))

    h0, levels = fine_cell(n / groups)
    exact = cut(_search(pts, pts, h0, levels, cut))
    level0 = exact.select("__id", "__twin", "__d2", F.lit(0).alias("__level"))
    alone = pts.join(exact.select("__id"), on="__id", how="left_anti")
    everyone = pts.withColumn("__g", F.lit(""))
    h1, levels1 = fine_cell(n)
    relaxed = _search(everyone, alone.withColumn("__g", F.lit("")), h1, levels1, cut)
    level1 = relaxed.select("__id", "__twin", "__d2", F.lit(1).alias("__level"))
    out = level0.unionByName(level1)
    return out.select(
        F.col("__id").alias(key),
        F.col("__twin").alias("twin_id"),
        F.sqrt("__d2").alias("distance"),
        F.col("__level").cast("int").alias("level"),
    )
