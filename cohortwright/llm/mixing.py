"""Mixing a corpus to target weights by hierarchical budgeting.

The sources form a tree, such as form, language, source. Each node's token budget is
split among its children by their weights. A child can give only the tokens it holds
times the epochs allowed; what it lacks goes to its siblings by their weights, and only
what all of them cannot give goes up, to the siblings of their parent.

Each leaf then gives a prefix of its documents in an order drawn anew for every epoch:
whole epochs first, and of the last one the documents that fit in what is left. The next
document is taken, too, where that comes closer to the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwright.llm.tables import join_same, saved, small

#: A leaf's order is cut into 4096 slices, and only the one where the budget ends is sorted.
SLICE_BITS = 12


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """A node's weight among its siblings; unlisted nodes have 1."""
    if not weights:
        return F.lit(1.0)
    listed = F.create_map(*(F.lit(x) for x in chain(*((str(k), float(v)) for k, v in weights.items()))))
    return F.coalesce(F.element_at(listed, F.col(level)), F.lit(1.0))


def split_budget(leaves: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], budget: float) -> DataFrame:
    """(``levels``, budget) of each leaf, given ``leaves`` with their ``capacity``.

    Children that fill up soonest are served first: each takes its share of what is left
    or all it can give, so its shortage falls to the siblings after it. A node's capacity
    is the sum of its children's, so no shortage is left below it.
    """
    tables = []
    nodes = leaves.select(*levels, "capacity")
    for depth in range(len(levels), 0, -1):
        weight = F.greatest(_weight(levels[depth - 1], weights[depth - 1]), F.lit(0.0))
        nodes = nodes.withColumn("weight", weight).withColumn("capacity", F.when(weight > 0, F.col("capacity")).otherwise(0.0))
        tables.insert(0, nodes)
        nodes = nodes.groupBy(*levels[: depth - 1]).agg(F.sum("capacity").alias("capacity"))
    start = {"left": F.col("budget"), "weight": F.col("total"), "given": F.array().cast("array<double>")}

    def serve(state: Column, child: Column) -> Column:
        share = F.when(child["weight"] > 0, state["left"] * F.least(child["weight"] / state["weight"], F.lit(1.0)))
        given = F.least(child["capacity"], F.coalesce(share, F.lit(0.0)))
        return F.struct(
            (state["left"] - given).alias("left"),
            (state["weight"] - child["weight"]).alias("weight"),
            F.concat(state["given"], F.array(given)).alias("given"),
        )

    budgets = None
    for depth, table in enumerate(tables):
        above, name = levels[:depth], levels[depth]
        full_at = F.coalesce(F.try_divide("capacity", "weight"), F.lit(0.0))
        child = F.struct(full_at.alias("full_at"), F.col(name).alias("name"), "capacity", "weight")
        families = table.groupBy(*above).agg(
            F.sort_array(F.collect_list(child)).alias("children"), F.sum("weight").alias("total")
        )
        if budgets is None:
            families = families.withColumn("budget", F.least(F.lit(float(budget)), F.aggregate("children", F.lit(0.0), lambda s, x: s + x["capacity"])))
        else:
            families = join_same(families, budgets, above)
        served = F.aggregate("children", F.struct(*(v.alias(k) for k, v in start.items())), serve, lambda state: state["given"])
        children = F.explode(F.arrays_zip(F.col("children"), served.alias("given"))).alias("x")
        budgets = families.select(*above, children).select(
            *above, F.col("x.children.name").alias(name), F.col("x.given").alias("budget")
        )
    return budgets


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    tokens: Column,
    weights: Sequence[Mapping[str, float]] = (),
    fraction: float = 0.5,
    max_epochs: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Documents chosen to the target weights: one row per use, with its ``epoch`` from 0.

    ``levels`` gives each level of the tree from the root down, with its name and value;
    ``weights`` the weights of nodes among their siblings, a mapping per level. Nodes not
    listed weigh 1, and nodes that weigh 0 give nothing. The budget is ``fraction`` of all
    ``tokens``; null and negative counts are 0. A null level is a node of its own.
    ``doc_id`` settles the order of equal draws. A column named ``epoch`` is replaced.
    """
    names = [f"_level_{name}" for name in levels]
    weights = [*weights, *({} for _ in names)][: len(names)]
    columns = [c for c in documents.columns if c != "epoch"]
    placed = documents.select(
        *columns,
        *(value.cast("string").alias(name) for name, value in zip(names, levels.values(), strict=True)),
        F.greatest(F.coalesce(tokens, F.lit(0)), F.lit(0)).cast("long").alias("_tokens"),
    )
    leaves = saved(placed.groupBy(*names).agg(F.sum("_tokens").alias("tokens")))
    n_leaves, total = leaves.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    budgets = split_budget(
        leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs), names, weights, total * fraction
    )
    epochs = F.floor(F.coalesce(F.try_divide("budget", "tokens"), F.lit(0.0)) + 1e-9)
    plan = saved(
        join_same(leaves, budgets, names).select(
            *names,
            epochs.cast("int").alias("_whole"),
            (F.col("budget") - epochs * F.col("tokens")).alias("_rest"),
        )
    )
    drawn = join_same(placed, small(plan, n_leaves), names)
    drawn = drawn.withColumn("_draw", F.xxhash64(F.lit(seed), "_whole", "doc_id"))
    drawn = drawn.withColumn("_slice", F.shiftrightunsigned("_draw", 64 - SLICE_BITS).cast("int"))

    slices = drawn.groupBy(*names, "_slice", "_rest").agg(F.sum("_tokens").alias("held"))
    earlier = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
    ends = saved(
        slices.filter((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("held") > F.col("_rest"))).select(
            *names, F.col("_slice").alias("_end"), "_before"
        )
    )
    cut = join_same(drawn, small(ends, n_leaves), names, "left")
    inside = F.coalesce(F.col("_slice") < F.col("_end"), F.lit(False))
    at_end = F.coalesce(F.col("_slice") == F.col("_end"), F.lit(False))
    sofar = Window.partitionBy(*names).orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    edge = cut.filter(at_end).withColumn("_sum", F.col("_before") + F.sum("_tokens").over(sofar))
    uses = cut.filter(~at_end).select(*columns, (F.col("_whole") + inside.cast("int")).alias("_uses"))
    closer = (F.col("_sum") <= F.col("_rest")) | (F.col("_sum") - F.col("_tokens") / 2 < F.col("_rest"))
    uses = uses.unionByName(edge.select(*columns, (F.col("_whole") + closer.cast("int")).alias("_uses")))
    return uses.filter("_uses > 0").select(*columns, F.explode(F.expr("sequence(0, _uses - 1)")).alias("epoch"))
