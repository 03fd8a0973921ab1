"""How rows divide at every split point of a tree model.

Each row is placed once between a feature's ascending thresholds. The counts per
interval, summed up from the left, are the rows that go left at each threshold,
so one pass over the rows answers for all split points together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.operators.trees import TreeEnsemble, search_tree, with_inputs


def split_points(model: TreeEnsemble) -> dict[str, list[float]]:
    """The distinct thresholds of each feature, ascending."""
    splits = {(node[0], node[1]) for tree in model.trees for node in tree.nodes.values() if node[0] is not None}
    return {name: sorted(t for f, t in splits if f == name) for name in sorted({f for f, _ in splits})}


def rows_per_interval(df: DataFrame, thresholds: dict[str, list[float]]) -> DataFrame:
    """(feature, interval, rows); a row's interval is the number of thresholds below its value.

    A value that is NULL or NaN lies above all thresholds.
    """

    def intervals(values: dict[str, Column]) -> dict[str, Column]:
        found = []
        for name, points in thresholds.items():
            tree = search_tree(name, points)
            interval = tree.leaf_result(values, {nid: node[4] for nid, node in tree.nodes.items() if node[0] is None})
            found.append(F.struct(F.lit(name).alias("feature"), interval.cast("int").alias("interval")))
        return {"_intervals": F.array(*found)}

    # The outer form, as the plain one adds a filter that repeats every expression beneath it.
    return with_inputs(df, intervals).select(F.inline_outer("_intervals")).groupBy("feature", "interval").agg(F.count("*").alias("rows"))


def shares_left(sources: dict[str, DataFrame], model: TreeEnsemble) -> DataFrame:
    """Per split point of the model: ``<source>_left``, the share of each source's rows that go left.

    NULL for a source without rows.
    """
    thresholds = split_points(model)
    counted = [rows_per_interval(df, thresholds).withColumn("source", F.lit(name)) for name, df in sources.items()]
    per_source = [F.sum(F.when(F.col("source") == name, F.col("rows"))).alias(name) for name in sources]
    counts = reduce(DataFrame.unionByName, counted).groupBy("feature", "interval").agg(*per_source)
    # The last interval of a feature lies above its thresholds and only counts towards the whole.
    intervals = [(name, i, t) for name, points in thresholds.items() for i, t in enumerate([*points, None])]
    grid = counts.sparkSession.createDataFrame(intervals, "feature string, interval int, threshold double")
    feature = Window.partitionBy("feature")
    below = feature.orderBy("interval").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = {
        f"{name}_left": F.coalesce(F.sum(name).over(below), F.lit(0)) / F.sum(name).over(feature)
        for name in sources
    }
    return grid.join(counts, ["feature", "interval"], "left").withColumns(shares).where("threshold IS NOT NULL").select("feature", "threshold", *shares)
