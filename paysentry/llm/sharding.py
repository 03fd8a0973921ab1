"""Assigning documents to storage shards by a tree of regions, racks and shards.

A document descends from the root: at each node every child draws a number
from the document's key, scaled by the child's weight, and the best draw wins.
A child wins in proportion to its weight, and a changed weight moves documents
only between that child and its siblings, level by level. New capacity that
comes as a branch of its own therefore takes documents only into itself.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2
# Slots are counted in this many parts of each shard at the same time.
SLOT_PARTS = 1024

# region -> rack -> shard -> weight
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]


def shard_tree(shards: int, spare: int = 0) -> Tree:
    """Equal shards in full racks and regions; ``spare`` further shards form a region of their own."""
    tree: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(shards):
        rack = shard // SHARDS_PER_RACK
        region = rack // RACKS_PER_REGION
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    if spare:
        tree["spare"] = {"spare": {shards + i: 1.0 for i in range(spare)}}
    return tree


def _winner(key: Column, children: Mapping[str, tuple[float, Column]]) -> Column:
    """Result of the child with the best weighted draw; ties go to the greater shard."""

    def draw(name: str, weight: float) -> Column:
        # An exponential waiting time of rate ``weight``, from 53 hash bits.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
        return F.log(uniform) / weight

    if len(children) == 1:
        return next(iter(children.values()))[1]
    drawn = [F.struct(draw(name, weight).alias("draw"), result.alias("shard")) for name, (weight, result) in children.items()]
    return F.greatest(*drawn)["shard"]


def place(key: Column, tree: Tree) -> Column:
    """Shard of each key."""
    regions = {}
    for region, racks in tree.items():
        inner = {}
        for rack, shards in racks.items():
            leaves = {f"shard{shard}": (weight, F.lit(shard)) for shard, weight in shards.items()}
            inner[f"{region}/{rack}"] = (sum(shards.values()), _winner(key, leaves))
        regions[region] = (sum(weight for weight, _ in inner.values()), _winner(key, inner))
    return _winner(key, regions)


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Per document: its shard, a slot in it, and its shard after one more is added.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law, shard, slot and
    grown_shard. Only doc_id and the shard count decide, so equal rows share a
    shard; a null doc_id is a key like any other; a null text counts as empty.
    Slots number each shard's rows from 0 without gaps.
    """
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("bigint").alias("text_crc32"),
        F.lit("key").alias("law"),
        place(key, shard_tree(shards)).cast("int").alias("shard"),
        place(key, shard_tree(shards, spare=1)).cast("int").alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_PARTS)).cast("int").alias("_part"),
    )
    return _with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def _with_slots(placed: DataFrame) -> DataFrame:
    """Number each shard's rows: count the parts of every shard, then the rows of every part."""
    part = ["shard", "_part"]
    # At most shards x SLOT_PARTS rows, whatever the number of documents.
    counts = placed.groupBy(*part).count()
    before = Window.partitionBy("shard").orderBy("_part")
    firsts = counts.select(*part, (F.sum("count").over(before) - F.col("count")).alias("_first"))
    within = Window.partitionBy(*part).orderBy("doc_id", "text_crc32", "size")
    ranked = placed.withColumn("_rank", F.row_number().over(within) - 1)
    return ranked.join(firsts, part).withColumn("slot", F.col("_first") + F.col("_rank"))
