"""Mixing sources to target weights by whole copies of their documents.

A source that should give ``f`` times its words takes every document ``f``
times. The fraction of a copy that remains is rounded by pairing documents: one
document hands words to the next until one of the two has a whole number of
copies. Chance decides which, so that every document keeps its expected copies.
Words are only moved, never lost, so a source's total stays at its target. Each block of documents leaves at most one fraction over; these are
paired again, block by block, up a tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysentry.session import reliable_checkpoint

# Documents of one source rounded together in one task, and branches of the tree above them.
BLOCK_ROWS = 20_000
BRANCHES = 64

# Fractions this close to 0 or 1 are whole.
EXACT = 1e-9

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int], max_copies: int) -> DataFrame:
    """Per source: its words and how many the mix should take.

    Sources by code point, null last, get the ``weights`` in turn and share all
    words in proportion. None takes more than ``max_copies`` times its words;
    what is cut off goes to the others by weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    weighted = per_source.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(max_copies))
    # The sources that reach their limit are those with the least limit per weight. If all before a
    # source reach theirs, ``_share`` words per unit of weight are left for it and those after.
    by_room = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    shared = weighted.withColumn("_share", left / F.sum("_weight").over(after))
    fits = F.col("_share") * F.col("_weight") <= F.col("_limit")
    level = F.min(F.when(fits, F.struct(F.col("_limit") / F.col("_weight"), "_share"))).over(everything)["_share"]
    target = F.least(F.coalesce(level * F.col("_weight"), F.col("_limit")), F.col("_limit"))
    return shared.select("source", "source_size", target.alias("target"))


def _settled(part: np.ndarray) -> np.ndarray:
    """``part`` with what rounding errors keep from 0 or 1 put there."""
    return np.where(part < EXACT, 0.0, np.where(part > 1 - EXACT, 1.0, part))


def _partners(size: np.ndarray, part: np.ndarray, row: int) -> np.ndarray | None:
    """Words that each document after ``row`` moves for every copy of it, enough for a whole copy; None if they have too few."""
    chance, reach = part[row], 16
    while True:
        after = slice(row + 1, row + 1 + reach)
        # A partner must be able to give its share if ``row`` is taken, and to take it if not.
        room = np.minimum(part[after] / (1 - chance), (1 - part[after]) / chance) * size[after]
        filled = np.minimum(np.cumsum(room), size[row])
        if len(filled) and filled[-1] == size[row]:
            return np.diff(filled, prepend=0.0)
        if row + 1 + reach >= len(part):
            return None
        reach *= 4


def round_block(size: np.ndarray, part: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round fractions ``part`` of documents of ``size`` words to 0 or 1; returns them and the row left over, or -1.

    One draw decides each pairing, with odds under which both sides keep their
    expected copies. Large documents should come first: one of them is paired
    with as many of the smaller ones after it as a whole copy takes, so that
    what is left over at the end is small.
    """
    part = _settled(part)
    # Documents without words have no fraction to round.
    size = np.maximum(size, 1.0)
    row = 0
    while row < len(part):
        chance = part[row]
        if not 0 < chance < 1:
            row += 1
            continue
        moved = _partners(size, part, row)
        if moved is not None:
            taken = random.random() < chance
            after = slice(row + 1, row + 1 + len(moved))
            part[after] = _settled(part[after] - (1 - chance if taken else -chance) * moved / size[after])
            part[row] = float(taken)
            continue
        still_open = np.flatnonzero((part[row + 1 :] > 0) & (part[row + 1 :] < 1))
        if not len(still_open):
            return part, row
        pair = np.array([row, row + 1 + still_open[0]])
        words, room = part[pair] * size[pair], (1 - part[pair]) * size[pair]
        # Words that can move to the first of the two, and to the second.
        gain, loss = min(room[0], words[1]), min(words[0], room[1])
        change = gain if random.random() * (gain + loss) < loss else -loss
        part[pair] = _settled(part[pair] + np.array([change, -change]) / size[pair])
    return part, -1


def _rounding(seed: int, last: bool):
    def apply(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("doc_id", "ascending")])
        block = f"{seed}/{rows['source'][0].as_py()}/{rows['_block'][0].as_py()}"
        size = rows["size"].to_numpy().astype(float)
        random = np.random.default_rng(crc32(block.encode("utf-8", "replace")))
        part, held = round_block(size, rows["_part"].to_numpy(), random)
        if held >= 0 and last:
            part[held] = float(random.random() < part[held])
        return rows.set_column(rows.column_names.index("_part"), "_part", pa.array(part))

    return apply


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_copies: int = 3, seed: int = 17) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes.

    Returns doc_id, size, source_size, target, taken and copies. The result
    depends only on the rows, the weights and the seed. A null source is a
    source of its own, last in order; a null or empty text has size 0 and gets
    the whole copies of its source's share alone, so none if the source gives
    less than it has; repeated rows are documents of their own.
    """
    sizes = docs.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    sizes = reliable_checkpoint(sizes)
    blocks = max(1, -(-sizes.count() // BLOCK_ROWS))
    targets = source_targets(sizes, weights, max_copies).withColumnRenamed("source", "_source")
    share = F.coalesce(F.try_divide("target", "source_size"), F.lit(1.0))
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.floor(share).cast("bigint").alias("_whole"),
        F.when(F.col("size") > 0, share - F.floor(share)).otherwise(0.0).alias("_part"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(blocks)).alias("_block"),
    )
    open_part: Column = (F.col("_part") > 0) & (F.col("_part") < 1)
    decided = []
    while True:
        rounded = reliable_checkpoint(rows.groupBy("source", "_block").applyInArrow(_rounding(seed, blocks == 1), rows.schema))
        decided.append(rounded.where(~open_part))
        if blocks == 1:
            break
        blocks = -(-blocks // BRANCHES)
        rows = rounded.where(open_part).withColumn("_block", F.pmod("_block", F.lit(blocks)))
    result = decided[0]
    for level in decided[1:]:
        result = result.union(level)
    copies = F.col("_whole") + F.col("_part").cast("bigint")
    return result.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))
