import math
import os

import pandas as pd
import pytest

from paysentry.functions.features import with_balance_features
from paysentry.operators import trees as T
from paysentry.schema import BRONZE_COLUMNS, MODEL_FEATURES, MODEL_TREES_SCHEMA


def index_model(model_rows: pd.DataFrame) -> list[dict]:
    return [{int(r.node_id): r for r in tree.itertuples()} for _, tree in model_rows.groupby("tree_id")]


def walk_model(trees: list[dict], features: dict) -> float:
    """Brute-force margin: follow each tree from node 0 in plain Python."""
    margin = 0.0
    for nodes in trees:
        node = nodes[0]
        while isinstance(node.feature, str):
            x = features[node.feature]
            left = x is not None and not (isinstance(x, float) and math.isnan(x)) and x <= node.threshold
            node = nodes[int(node.left_child if left else node.right_child)]
        margin += node.tree_weight * node.leaf_value
    return margin


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compiled_trees_match_brute_force(spark, data_root, tables, folder):
    # The clean model scores both the clean and the odd transfers (NULLs, NaN, odd types).
    model_df = spark.read.parquet(f"{tables}/model_trees.parquet")
    model = T.load_ensemble(model_df)
    bronze = spark.read.parquet(os.path.join(data_root, folder, "transfers.parquet")).select(*BRONZE_COLUMNS)
    scored = T.with_probability(with_balance_features(bronze), model).collect()
    trees = index_model(model_df.toPandas().drop_duplicates())
    assert scored
    for r in scored:
        values = {f: r[f] for f in MODEL_FEATURES}
        expected = walk_model(trees, values)
        assert r.margin == expected
        assert r.probability == pytest.approx(1 / (1 + math.exp(-expected)), abs=1e-15)


def test_walked_trees_equal_nested_ones(spark, tables, monkeypatch):
    model = T.load_ensemble(spark.read.parquet(f"{tables}/model_trees.parquet"))
    bronze = spark.read.parquet(f"{tables}/transfers.parquet").select(*BRONZE_COLUMNS)
    nested = T.with_margin(bronze, model).select("margin").collect()
    monkeypatch.setattr(T, "NESTED_LEVELS", 0)
    assert T.with_margin(bronze, model).select("margin").collect() == nested


def test_a_large_model_is_scored_natively(spark, tables):
    # A complete tree of 10,000 steps of amount: its leaf value is the number of thresholds below the amount.
    tree = T.search_tree("amount", [i + 0.5 for i in range(10_000)])
    bronze = spark.read.parquet(f"{tables}/transfers.parquet").select(*BRONZE_COLUMNS)
    scored = T.with_margin(bronze, T.TreeEnsemble([tree]))
    assert "Python" not in scored._jdf.queryExecution().executedPlan().toString()
    for row in scored.select("amount", "margin").collect():
        missing = row.amount is None or math.isnan(row.amount)
        assert row.margin == (10_000 if missing else min(10_000, max(0, math.ceil(row.amount - 0.5))))


def _tree(rows):
    return [(t, n, f, th, lc, rc, lv, w) for (t, n, f, th, lc, rc, lv, w) in rows]


def test_integrity_check_flags_broken_trees(spark):
    # Deliberately broken trees, made up for the test.
    rows = _tree(
        [
            # tree 0: fine, depth 1
            (0, 0, "amount", 10.5, 1, 2, None, 1.0),
            (0, 1, None, None, None, None, -1.0, 1.0),
            (0, 2, None, None, None, None, 1.0, 1.0),
            # tree 1: unknown feature
            (1, 0, "colour", 1.5, 1, 2, None, 0.5),
            (1, 1, None, None, None, None, 0.0, 0.5),
            (1, 2, None, None, None, None, 0.0, 0.5),
            # tree 2: a child that does not exist
            (2, 0, "step", 1.5, 1, 7, None, 0.5),
            (2, 1, None, None, None, None, 0.0, 0.5),
            # tree 3: a node reached twice
            (3, 0, "step", 1.5, 1, 1, None, 0.5),
            (3, 1, None, None, None, None, 0.0, 0.5),
            # tree 4: an unreachable node and disagreeing weights
            (4, 0, None, None, None, None, 0.25, 0.5),
            (4, 5, None, None, None, None, 0.25, 0.75),
            # tree 5: no root
            (5, 1, None, None, None, None, 0.25, 0.5),
        ]
    )
    report = {r.tree_id: r for r in T.check_trees(spark.createDataFrame(rows, MODEL_TREES_SCHEMA)).collect()}
    assert report[0].valid and report[0].depth == 1 and report[0].leaves == 2 and report[0].tree_weight == 1.0
    for tree_id in (1, 2, 3, 4, 5):
        assert not report[tree_id].valid and report[tree_id].depth is None
    assert report[4].tree_weight is None
    with pytest.raises(ValueError):
        T.load_ensemble(spark.createDataFrame(rows, MODEL_TREES_SCHEMA))


def test_stored_model_is_valid(spark, tables):
    report = T.check_trees(spark.read.parquet(f"{tables}/model_trees.parquet")).collect()
    assert report and all(r.valid for r in report)
    assert all(r.depth <= 3 for r in report)


def test_malformed_model_is_refused(spark, data_root):
    odd = spark.read.parquet(os.path.join(data_root, "odd", "model_trees.parquet"))
    report = T.check_trees(odd).collect()
    assert any(not r.valid for r in report)
    with pytest.raises(ValueError):
        T.load_ensemble(odd)
