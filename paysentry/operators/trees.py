"""Tree-ensemble models held as tables of nodes, and their scoring.

A model is a weighted sum of regression trees stored one node per row:
``tree_id, node_id, feature, threshold, left_child, right_child, leaf_value,
tree_weight``. A split sends a row left when the feature value is neither NULL
nor NaN and is ``<= threshold``, otherwise right.

Scoring is a native expression, so it runs on every executor with no Python
worker. A tree becomes one nested ``CASE WHEN``; as that doubles with every
level, trees deeper than ``NESTED_LEVELS`` are walked node by node through
arrays instead. The node table is read once on the driver, which is safe
because its size is checked first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.functions.features import feature_columns
from paysentry.schema import MODEL_FEATURES

# Largest node table read onto the driver at all.
MAX_MODEL_NODES = 1_000_000
# Deepest tree written out as a nested CASE WHEN.
NESTED_LEVELS = 6

TREE_CHECK_SCHEMA = "tree_id INT, nodes BIGINT, leaves BIGINT, depth INT, tree_weight DOUBLE, valid BOOLEAN"


def _is_missing(value) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value)) or value is pd.NA


def inspect_tree(rows: pd.DataFrame, known_features=MODEL_FEATURES) -> dict:
    """Check one tree's node rows and measure it.

    Returns nodes, leaves, depth (NULL when not valid), tree_weight (NULL when
    the rows disagree) and valid, with a reason when it is not.
    """
    nodes = len(rows)
    features = rows["feature"]
    leaves = int(features.isna().sum())
    weights = rows["tree_weight"].dropna().unique()
    weight = float(weights[0]) if len(weights) == 1 and rows["tree_weight"].notna().all() else None
    result = {"nodes": nodes, "leaves": leaves, "depth": None, "tree_weight": weight, "valid": False, "reason": ""}

    ids = rows["node_id"]
    if ids.isna().any() or ids.duplicated().any():
        result["reason"] = "node ids missing or repeated"
        return result
    by_id = {int(r.node_id): r for r in rows.itertuples(index=False)}
    if 0 not in by_id:
        result["reason"] = "no root node 0"
        return result
    known = set(known_features)
    for nid, r in by_id.items():
        if _is_missing(r.feature):
            if _is_missing(r.leaf_value) or not _is_missing(r.left_child) or not _is_missing(r.right_child):
                result["reason"] = f"leaf {nid} malformed"
                return result
        else:
            if r.feature not in known:
                result["reason"] = f"unknown feature {r.feature!r}"
                return result
            if _is_missing(r.threshold) or _is_missing(r.left_child) or _is_missing(r.right_child):
                result["reason"] = f"split {nid} malformed"
                return result
            if int(r.left_child) not in by_id or int(r.right_child) not in by_id:
                result["reason"] = f"split {nid} points outside the tree"
                return result

    # Every node reachable from the root exactly once: a walk that never meets
    # a node twice and ends having seen all of them.
    seen: set[int] = set()
    depth = 0
    stack = [(0, 0)]
    while stack:
        nid, d = stack.pop()
        if nid in seen:
            result["reason"] = f"node {nid} reached twice"
            return result
        seen.add(nid)
        r = by_id[nid]
        if _is_missing(r.feature):
            depth = max(depth, d)
        else:
            stack.append((int(r.left_child), d + 1))
            stack.append((int(r.right_child), d + 1))
    if len(seen) != nodes:
        result["reason"] = "unreachable nodes"
        return result
    result["depth"] = depth
    result["valid"] = True
    return result


def check_trees(model_trees: DataFrame) -> DataFrame:
    """Integrity report with one row per tree, computed per tree in parallel."""

    def check(pdf: pd.DataFrame) -> pd.DataFrame:
        info = inspect_tree(pdf)
        return pd.DataFrame(
            [
                {
                    "tree_id": int(pdf["tree_id"].iloc[0]),
                    "nodes": info["nodes"],
                    "leaves": info["leaves"],
                    "depth": info["depth"],
                    "tree_weight": info["tree_weight"],
                    "valid": info["valid"],
                }
            ]
        ).astype({"depth": "Int32"})

    return model_trees.groupBy("tree_id").applyInPandas(check, TREE_CHECK_SCHEMA)


def _literal_array(values: Sequence, kind: str) -> Column:
    """A constant array, passed as text because one literal per value is slow to build."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>")


@dataclass(frozen=True)
class Tree:
    weight: float
    nodes: dict  # node_id -> (feature, threshold, left, right, leaf_value)

    @cached_property
    def positions(self) -> dict[int, int]:
        """node_id -> place of the node in ascending order of ids."""
        return {nid: i for i, nid in enumerate(sorted(self.nodes))}

    @cached_property
    def depth(self) -> int:
        depth, level = 0, [0]
        while level := [child for nid in level if self.nodes[nid][0] is not None for child in self.nodes[nid][2:4]]:
            depth += 1
        return depth

    def leaf_result(self, values: dict[str, Column], results: dict[int, float]) -> Column:
        """The entry of ``results``, by node_id, for the leaf that a row reaches; as a double."""
        if self.depth > NESTED_LEVELS:
            by_place = [float(results.get(nid, 0.0)) for nid in self.positions]
            return F.get(_literal_array(by_place, "double"), self._walk(values))

        def build(nid: int) -> Column:
            feature, threshold, left, right, _ = self.nodes[nid]
            if feature is None:
                return F.lit(float(results[nid]))
            return F.when(values[feature] <= F.lit(threshold), build(left)).otherwise(build(right))

        return build(0)

    def _walk(self, values: dict[str, Column]) -> Column:
        """Position of the leaf that a row reaches, one step per level; a leaf leads to itself."""
        names = sorted({node[0] for node in self.nodes.values() if node[0] is not None})
        place = self.positions
        rows = [(names.index(f), t, place[a], place[b]) if f is not None else (0, 0.0, place[nid], place[nid]) for nid, (f, t, a, b, _) in sorted(self.nodes.items())]
        feature, threshold, left, right = (_literal_array(part, kind) for part, kind in zip(zip(*rows), ("int", "double", "int", "int")))
        inputs = F.array(*[values[name].cast("double") for name in names])

        def step(at: Column, _: Column) -> Column:
            return F.when(F.get(inputs, F.get(feature, at)) <= F.get(threshold, at), F.get(left, at)).otherwise(F.get(right, at))

        return F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), F.lit(place[0]), step)


def search_tree(feature: str, thresholds: list[float]) -> Tree:
    """A balanced tree whose leaf value is the number of ascending ``thresholds`` below a row's value.

    A missing value lies above them all, as at any split.
    """
    nodes: dict[int, tuple] = {}

    def build(nid: int, low: int, high: int) -> None:
        if low == high:
            nodes[nid] = (None, None, None, None, float(low))
            return
        middle = (low + high) // 2
        nodes[nid] = (feature, thresholds[middle], 2 * nid + 1, 2 * nid + 2, None)
        build(2 * nid + 1, low, middle)
        build(2 * nid + 2, middle + 1, high)

    build(0, 0, len(thresholds))
    return Tree(1.0, nodes)


@dataclass
class TreeEnsemble:
    """A validated ensemble ready to score."""

    trees: list[Tree] = field(default_factory=list)

    def margin_column(self, values: dict[str, Column] | None = None) -> Column:
        """Weighted sum of the leaves reached, as one native expression."""
        values = values or feature_values()
        terms = [tree.leaf_result(values, {nid: tree.weight * node[4] for nid, node in tree.nodes.items() if node[0] is None}) for tree in self.trees]
        return reduce(Column.__add__, terms, F.lit(0.0)) if len(terms) != 1 else terms[0]


def feature_values(c=F.col) -> dict[str, Column]:
    """Model input expressions: raw columns plus the four derived features."""
    values = {name: c(name) for name in MODEL_FEATURES[:6]}
    values.update(feature_columns(c))
    return values


def load_ensemble(model_trees: DataFrame, max_nodes: int = MAX_MODEL_NODES) -> TreeEnsemble:
    """Read, check and index a node table; raise if any tree is malformed."""
    rows = model_trees.select(*[c for c in model_trees.columns]).limit(max_nodes + 1).toPandas()
    if len(rows) > max_nodes:
        raise ValueError(f"model has more than {max_nodes} nodes")
    # Rows repeated whole are copies; a key repeated with other content is an error.
    rows = rows.drop_duplicates()
    if rows.duplicated(subset=["tree_id", "node_id"]).any():
        raise ValueError("model holds conflicting rows for one (tree_id, node_id)")
    trees: list[Tree] = []
    for tree_id, part in sorted(rows.groupby("tree_id"), key=lambda kv: kv[0]):
        info = inspect_tree(part)
        if not info["valid"] or info["tree_weight"] is None:
            raise ValueError(f"tree {tree_id} is not valid: {info['reason'] or 'weights disagree'}")
        nodes = {}
        for r in part.itertuples(index=False):
            if _is_missing(r.feature):
                nodes[int(r.node_id)] = (None, None, None, None, float(r.leaf_value))
            else:
                nodes[int(r.node_id)] = (str(r.feature), float(r.threshold), int(r.left_child), int(r.right_child), None)
        trees.append(Tree(weight=float(info["tree_weight"]), nodes=nodes))
    return TreeEnsemble(trees)


def sigmoid(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def with_inputs(df: DataFrame, columns: Callable[[dict[str, Column]], dict[str, Column]]) -> DataFrame:
    """Append the ``columns`` made from the model's inputs.

    The derived features are computed once into temporary columns, so each
    split compares a column instead of re-evaluating the feature arithmetic.
    """
    staged = {f"__feature_{name}": expr for name, expr in feature_columns().items()}
    values = {name: F.col(name) for name in MODEL_FEATURES[:6]} | {name: F.col(f"__feature_{name}") for name in MODEL_FEATURES[6:]}
    return df.withColumns(staged).withColumns(columns(values)).drop(*staged)


def with_margin(df: DataFrame, model: TreeEnsemble, margin_col: str = "margin") -> DataFrame:
    """Append the model margin."""
    return with_inputs(df, lambda values: {margin_col: model.margin_column(values)})


def with_probability(
    df: DataFrame, model: TreeEnsemble, margin_col: str = "margin", prob_col: str = "probability"
) -> DataFrame:
    """Append margin and class-1 probability 1 / (1 + exp(-margin))."""
    return with_margin(df, model, margin_col).withColumn(prob_col, sigmoid(F.col(margin_col)))
