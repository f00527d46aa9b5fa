"""Synthetic twins: new patient rows that follow the cohort's joint distribution.

The model is a Gaussian copula for each stratum:

* strata are the combinations of the cohort's categorical columns (``sex``,
  ``smoker``, ``diabetes``, ``ace``, ``beta``; NULL is a level).  Each is
  0/1/NULL, so there are at most 3^k strata of k columns whatever the data size:
  that bounded parameter table is the only thing brought to the Spark driver;
* each numeric column follows its observed quantiles.  How columns depend on
  each other is taken from ranks: every value becomes the normal score of its
  rank, and the scores' correlations (over rows where both values are present)
  link the draws.  Each value is missing with the stratum's missing rate;
* strata of few patients take quantiles and correlations from the whole cohort,
  so that their patients are not copied.  Real measurements are rounded; drawn
  ones fall between the observed quantiles with a little noise, so no synthetic
  row equals a patient.

All statistics come from aggregations with partial aggregation.  Rows are
generated by ``spark.range`` across the cluster; every random draw is a hash
of (seed, row id, draw number), so the output does not depend on the
partition layout.  Each stratum gets exactly as many synthetic rows as real
ones, times ``scale``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortwright.functions.values import is_finite

CATEGORICAL = ("sex", "smoker", "diabetes", "ace", "beta")
NUMERIC = ("age", "bmi", "systolic", "survival_s", "creatinine")
INTEGRAL = {"age": "int", "survival_s": "bigint"}
#: Observed quantiles are taken at every quarter of a hundredth, as the rarest values lie far apart.
SHARES = [i / 400 for i in range(401)]
#: Strata with fewer patients borrow the whole cohort's quantiles and correlations.
FEW_PATIENTS = 20
#: Width of the noise on columns that are not whole numbers; far below what is measured.
NOISE = 1e-3


def _uniform(seed: int, row: Column, draw: int) -> Column:
    """A uniform draw in (0, 1) from a hash of (seed, row, draw)."""
    h = F.xxhash64(F.lit(seed), row, F.lit(draw)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(2**63))


def _normal(seed: int, row: Column, draw: int) -> Column:
    """A standard normal draw (Box-Muller on two hashed uniforms)."""
    u1, u2 = _uniform(seed, row, 2 * draw), _uniform(seed, row, 2 * draw + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def stratum_key(cols: Sequence[str] = CATEGORICAL) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in cols])


def _below(z: Column) -> Column:
    """The share of a standard normal that lies below ``z``, to seven digits."""
    # Constants of the error function's rational approximation by Hastings.
    p, coefficients = 0.3275911, (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)
    t = 1 / (1 + p * F.abs(z) / math.sqrt(2))
    tail = sum((c * F.pow(t, F.lit(i)) for i, c in enumerate(coefficients, 1)), F.lit(0.0)) * F.exp(-z * z / 2) / 2
    return F.when(z < 0, tail).otherwise(1 - tail)


def _finite(column: str) -> Column:
    return F.when(is_finite(F.col(column).cast("double")), F.col(column).cast("double"))


def fit(cohort: DataFrame, numeric: Sequence[str] = NUMERIC, categorical: Sequence[str] = CATEGORICAL) -> list[dict]:
    """Per-stratum parameters (two aggregations; at most 3^k rows come back)."""
    most = 3 ** len(categorical)
    rows = cohort.select(*categorical, *(_finite(c).alias(f"x{i}") for i, c in enumerate(numeric)))
    rows = rows.withColumn("__stratum", stratum_key(categorical))
    counts = [F.count(F.lit(1)).alias("n"), *(F.count(f"x{i}").alias(f"c{i}") for i in range(len(numeric)))]
    grids = [F.percentile_approx(f"x{i}", SHARES, 10_000).alias(f"q{i}") for i in range(len(numeric))]
    strata = rows.groupBy("__stratum", *categorical).agg(*counts, *grids).limit(most + 1).collect()
    if len(strata) > most:
        raise ValueError("categorical columns hold values other than 0, 1 and NULL")
    strata = [r.asDict() for r in sorted(strata, key=lambda r: r["__stratum"])]
    if not strata:
        return []
    whole = rows.agg(*grids).first().asDict()
    for s in strata:
        for i in range(len(numeric)):
            if s[f"c{i}"] < FEW_PATIENTS:
                s[f"q{i}"] = whole[f"q{i}"]

    # A value's rank is told by the quantiles below it and up to it.
    scores = F.lit([NormalDist().inv_cdf((k + 1) / (2 * len(SHARES) + 2)) for k in range(2 * len(SHARES) + 1)])
    fields = [T.StructField("__stratum", T.StringType())]
    fields += [T.StructField(f"q{i}", T.ArrayType(T.DoubleType())) for i in range(len(numeric))]
    known = cohort.sparkSession.createDataFrame([tuple(s[f.name] for f in fields) for s in strata], T.StructType(fields))
    ranked = rows.join(F.broadcast(known), "__stratum")

    def score(i: int) -> Column:
        x, grid = F.col(f"x{i}"), F.col(f"q{i}")
        rank = F.size(F.filter(grid, lambda q: q < x)) + F.size(F.filter(grid, lambda q: q <= x))
        return F.when(x.isNotNull(), F.get(scores, rank)).alias(f"z{i}")

    ranked = ranked.select("__stratum", *map(score, range(len(numeric))))
    links = []
    for i in range(len(numeric)):
        for j in range(i + 1, len(numeric)):
            # NULL (not an error) when a spread is 0.
            x, y = F.when(F.col(f"z{j}").isNotNull(), F.col(f"z{i}")), F.when(F.col(f"z{i}").isNotNull(), F.col(f"z{j}"))
            spread = F.stddev_samp(x) * F.stddev_samp(y)
            links.append(F.try_divide(F.covar_samp(x, y), F.when(spread > 0, spread)).alias(f"r{i}_{j}"))
    own = {r["__stratum"]: r.asDict() for r in ranked.groupBy("__stratum").agg(*links).collect()}
    shared = ranked.agg(*links).first().asDict()
    return [s | (own[s["__stratum"]] if s["n"] >= FEW_PATIENTS else shared) for s in strata]


def _cholesky(p: dict, k: int) -> np.ndarray:
    corr = np.eye(k)
    for i in range(k):
        for j in range(i + 1, k):
            r = p.get(f"r{i}_{j}")
            if r is not None and not math.isnan(r):
                corr[i, j] = corr[j, i] = max(-0.999, min(0.999, r))
    w, v = np.linalg.eigh(corr)
    corr = (v * np.clip(w, 1e-6, None)) @ v.T
    d = np.sqrt(np.diag(corr))
    return np.linalg.cholesky(corr / np.outer(d, d))


def generate(
    spark: SparkSession,
    params: list[dict],
    seed: int,
    scale: float = 1.0,
    numeric: Sequence[str] = NUMERIC,
    categorical: Sequence[str] = CATEGORICAL,
) -> DataFrame:
    """Synthetic rows from fitted parameters, generated across the cluster.

    Row ids map to strata through one CASE over the cumulative counts; the
    per-stratum parameters (at most 3^k rows) arrive by a broadcast hash
    join on the stratum number.
    """
    num = list(numeric)
    k = len(num)
    counts = [int(round(p["n"] * scale)) for p in params]
    total = sum(counts)
    rid = F.col("id")
    which = None
    start = 0
    for idx, n in enumerate(counts):
        if n == 0:
            continue
        cond = rid < F.lit(start + n)
        which = F.when(cond, F.lit(idx)) if which is None else which.when(cond, F.lit(idx))
        start += n
    fields = [T.StructField("__s", T.IntegerType())]
    fields += [T.StructField(f"cat{j}", T.IntegerType()) for j in range(len(categorical))]
    fields += [T.StructField(f"q{i}", T.ArrayType(T.DoubleType())) for i in range(k)]
    fields += [T.StructField(f"present{i}", T.DoubleType()) for i in range(k)]
    fields += [T.StructField(f"l{i}_{j}", T.DoubleType()) for i in range(k) for j in range(i + 1)]
    rows = []
    for idx, p in enumerate(params):
        chol = _cholesky(p, k)
        rec = [idx] + [p[c] for c in categorical]
        rec += [p[f"q{i}"] for i in range(k)]
        rec += [p[f"c{i}"] / p["n"] for i in range(k)]
        rec += [float(chol[i, j]) for i in range(k) for j in range(i + 1)]
        rows.append(tuple(rec))
    table = spark.createDataFrame(rows, T.StructType(fields))
    if which is None:
        which = F.lit(None).cast("int")
    base = spark.range(total).withColumn("__s", which).join(F.broadcast(table), "__s")

    # One step after another, so that no draw is written into the plan more than once.
    base = base.withColumns({f"_z{d}": _normal(seed, rid, d) for d in range(k)})
    linked = {f"_c{i}": sum((F.col(f"l{i}_{j}") * F.col(f"_z{j}") for j in range(i + 1)), F.lit(0.0)) for i in range(k)}
    base = base.withColumns(linked)
    base = base.withColumns({f"_p{i}": _below(F.col(f"_c{i}")) * (len(SHARES) - 1) for i in range(k)})
    out = [rid.alias("synthetic_id"), *(F.col(f"cat{j}").alias(c) for j, c in enumerate(categorical))]
    for i, a in enumerate(num):
        place = F.col(f"_p{i}")
        low, high = (F.get(f"q{i}", F.least(F.floor(place) + step, F.lit(len(SHARES) - 1)).cast("int")) for step in (0, 1))
        value = low + (high - low) * (place - F.floor(place))
        if a in INTEGRAL:
            value = F.round(value).cast(INTEGRAL[a])
        else:
            value = value + (_uniform(seed, rid, 2000 + i) - 0.5) * NOISE
        out.append(F.when(_uniform(seed, rid, 1000 + i) < F.col(f"present{i}"), value).alias(a))
    return base.select(*out)
