"""Why a row has its margin: how far each feature moves it away from the average row.

Every node of a tree has a value: the mean leaf value of all rows that reach it.
A row starts at the root's value, and each split moves it to the value of the
child it takes; that step is the effect of the split's feature. The effects of a
row and the sum of the root values therefore add up to its margin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.operators.trees import Tree, TreeEnsemble, with_inputs
from paysentry.schema import MODEL_FEATURES


def rows_per_leaf(df: DataFrame, model: TreeEnsemble) -> list[dict[int, int]]:
    """For each tree, how many rows of ``df`` end at each leaf, by node_id.

    The counts are summed on the map side, and no more come to Spark's driver
    than the model has leaves.
    """

    def leaves(values: dict[str, Column]) -> dict[str, Column]:
        reached = [tree.leaf_result(values, dict(zip(tree.nodes, tree.nodes))).cast("int") for tree in model.trees]
        return {"_leaves": F.array(*reached).cast("array<int>")}

    counts: list[dict[int, int]] = [{} for _ in model.trees]
    # The outer form, as the plain one adds a filter that repeats every expression beneath it.
    ended = with_inputs(df, leaves).select(F.posexplode_outer("_leaves").alias("tree", "leaf"))
    for row in ended.where("tree IS NOT NULL").groupBy("tree", "leaf").count().collect():
        counts[row["tree"]][row["leaf"]] = row["count"]
    return counts


def node_values(tree: Tree, counts: dict[int, int]) -> dict[int, float]:
    """Mean leaf value of the rows that reach each node; 0.0 where none does."""
    values: dict[int, float] = {}

    def visit(nid: int) -> tuple[int, float]:
        feature, _, left, right, leaf = tree.nodes[nid]
        if feature is None:
            rows = counts.get(nid, 0)
            total = rows * leaf
        else:
            rows, total = map(sum, zip(visit(left), visit(right)))
        values[nid] = total / rows if rows else 0.0
        return rows, total

    visit(0)
    return values


def leaf_effects(tree: Tree, values: dict[int, float]) -> dict[str, dict[int, float]]:
    """For each feature the tree splits on, its effect on the rows that end at each leaf."""
    effects: dict[str, dict[int, float]] = {node[0]: {} for node in tree.nodes.values() if node[0] is not None}
    paths: list[tuple[int, dict[str, float]]] = [(0, dict.fromkeys(effects, 0.0))]
    while paths:
        nid, so_far = paths.pop()
        feature, _, left, right, _ = tree.nodes[nid]
        if feature is None:
            for name, effect in so_far.items():
                effects[name][nid] = effect
            continue
        for child in (left, right):
            step = tree.weight * (values[child] - values[nid])
            paths.append((child, so_far | {feature: so_far[feature] + step}))
    return effects


def with_effects(df: DataFrame, model: TreeEnsemble, counts: list[dict[int, int]]) -> DataFrame:
    """Append ``base`` and one ``effect_<feature>`` per model feature, whose sum is the margin.

    ``counts`` come from ``rows_per_leaf`` over the rows that stand for the average.
    """
    values = [node_values(tree, reached) for tree, reached in zip(model.trees, counts)]
    base = sum(tree.weight * value[0] for tree, value in zip(model.trees, values))
    effects = [leaf_effects(tree, value) for tree, value in zip(model.trees, values)]

    def columns(inputs: dict[str, Column]) -> dict[str, Column]:
        out = {"base": F.lit(float(base))}
        for name in MODEL_FEATURES:
            terms = [tree.leaf_result(inputs, effect[name]) for tree, effect in zip(model.trees, effects) if name in effect]
            out[f"effect_{name}"] = reduce(Column.__add__, terms, F.lit(0.0))
        return out

    return with_inputs(df, columns)
