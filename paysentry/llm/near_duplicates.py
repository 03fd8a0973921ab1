"""Near-duplicate documents by word shingles: sketches, banding, then exact verification.

Documents whose sketches agree in a whole band are candidates. Candidates in a
band are first compared with one leader only, so a group of n copies costs n
comparisons. Members that are then still outside a band's main group are held
against all others in blocks, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm import sketches
from paysentry.llm import text_arrays as ta
from paysentry.operators.components import connected_components
from paysentry.session import reliable_checkpoint

MIN_PERCENT = 80
# Shingles in a block of documents that one task compares with another.
BLOCK_SHINGLES = 1_000_000

_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_1", pa.int64()), ("set_2", pa.int64()), ("bands", pa.list_(pa.int64()))])


def _sign(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in ta.pieces(batches):
            text, shingles = sketches.shingle_sets(*ta.text_bytes(piece.column("text")), shingle_words)
            size = piece.num_rows
            # Sums of scrambled elements name a set: equal sets have equal sums.
            names = []
            for salt in (1, 2):
                total = np.zeros(size, np.uint64)
                np.add.at(total, text, ta.mix(shingles ^ ta.mix(np.full(1, salt, np.uint64))))
                names.append(pa.array(ta.signed(total)))
            keys = ta.signed(sketches.band_keys(sketches.sketch(text, shingles, size)))
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, sketches.BANDS, dtype=np.int32), keys.ravel())
            count = pa.array(np.bincount(text, minlength=size), pa.int64())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), count, *names, bands], schema=_SIGNATURE)

    return run


def _shingles(shingle_words: int):
    """The sorted shingle set of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in ta.pieces(batches):
            text, shingles = sketches.shingle_sets(*ta.text_bytes(piece.column("text")), shingle_words)
            ends = np.searchsorted(text, np.arange(piece.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(ends, pa.array(ta.signed(shingles)))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), sets], names=["doc_id", "shingles"])

    return run


# Pairs compared at once; a pair's number and the upper bits of a shingle share one 64-bit key.
_PAIR_BITS = 10


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1 << _PAIR_BITS):
            piece = batch.slice(first, 1 << _PAIR_BITS)
            keys, sizes = [], np.zeros(piece.num_rows, np.int64)
            for name in ("set_a", "set_b"):
                count = pc.list_value_length(piece.column(name)).to_numpy()
                pair = np.repeat(np.arange(piece.num_rows, dtype=np.uint64), count)
                shingles = piece.column(name).flatten().to_numpy().view(np.uint64)
                keys.append((pair << np.uint64(64 - _PAIR_BITS)) | (shingles >> np.uint64(_PAIR_BITS)))
                sizes += count
            ordered = np.sort(np.concatenate(keys))
            # A shingle that both sets have stands next to its equal.
            twice = ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(64 - _PAIR_BITS)
            common = np.bincount(twice.astype(np.int64), minlength=piece.num_rows)
            yield piece.select(["a", "b"]).filter(pa.array(100 * common >= MIN_PERCENT * (sizes - common)))


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that full comparison confirms."""
    with_b = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    with_both = with_b.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
    return reliable_checkpoint(with_both.select("a", "b", "set_a", "set_b").mapInArrow(_verify, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Per document: size of its shingle set, its component and whether it is the one kept.

    Documents are linked when their shingle sets have a Jaccard similarity of
    0.8 or more; a component is everything reachable over links, named by its
    smallest doc_id, which is kept. Null and empty texts are linked with nothing.
    Rows without a doc_id are left out; repeated rows are repeated in the result.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    ddl = "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, bands array<bigint>"
    signed = reliable_checkpoint(texts.mapInArrow(_sign(shingle_words), ddl))

    # Equal sets are one from here on: the smallest doc_id stands for all.
    same_set = ["n_shingles", "set_1", "set_2"]
    sets = signed.where(F.col("n_shingles") > 0).groupBy(*same_set).agg(F.min("doc_id").alias("standing"))
    standing = signed.join(sets, same_set)
    bands = standing.where(F.col("doc_id") == F.col("standing")).select("doc_id", "n_shingles", F.explode("bands").alias("band")).distinct()
    crowded = bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = reliable_checkpoint(bands.join(crowded, "band"))
    involved = texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets_of = involved.mapInArrow(_shingles(shingle_words), "doc_id bigint, shingles array<bigint>").dropDuplicates(["doc_id"])

    links = _compare_members(members, reliable_checkpoint(sets_of))
    components = connected_components(links)
    grouped = signed.select("doc_id", *same_set).join(sets, same_set, "left").join(components, F.col("standing") == F.col("id"), "left")
    component = F.coalesce("component", "standing", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def _compare_members(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that connect all similar members (doc_id, n_shingles, band, members) of every band."""
    leaders = members.groupBy("band").agg(F.min("doc_id").alias("a"))
    led = members.join(leaders, "band").where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    links = _links(led, sets)
    components = connected_components(links)
    # A band of two is settled, and so is a band of one component.
    grouped = members.where("members > 2").join(components, F.col("doc_id") == F.col("id"), "left")
    grouped = grouped.select("band", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    main = grouped.groupBy("band").agg(F.min(F.struct("doc_id", "component")).alias("leader"), F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = grouped.join(main.where("low < high").select("band", F.col("leader.component").alias("main")), "band")
    open_members = reliable_checkpoint(mixed.select("main", "doc_id", "n_shingles", "component").distinct())
    return links if open_members.isEmpty() else links.union(_compare_outsiders(open_members, sets))


def _compare_outsiders(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the members of a main component's bands that are outside it and all members of these bands.

    Both sides of a large group are cut into blocks, and each task compares two blocks.
    """
    outside = F.col("component") != F.col("main")
    blocks = members.groupBy("main").agg(
        *[
            F.greatest(F.ceil(F.sum(F.when(side, F.col("n_shingles"))) / BLOCK_SHINGLES), F.lit(1)).alias(name)
            for name, side in (("outside_blocks", outside), ("all_blocks", F.lit(True)))
        ]
    )
    dealt = members.join(blocks, "main").join(sets, "doc_id")
    columns = [F.col(name) for name in ("doc_id", "component", "shingles")]

    def side(asks: bool, own: str, other: str) -> DataFrame:
        """Each document goes to one block of its own side and meets all blocks of the other."""
        mine = F.pmod(F.xxhash64("doc_id"), F.col(own)).alias(own)
        met = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1)).alias(other)
        return dealt.where(outside if asks else F.lit(True)).select("main", mine, met, F.lit(asks).alias("asks"), *columns)

    both = side(True, "outside_blocks", "all_blocks").unionByName(side(False, "all_blocks", "outside_blocks"))
    return reliable_checkpoint(both.groupBy("main", "outside_blocks", "all_blocks").applyInArrow(_compare_blocks, "a bigint, b bigint"))


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """For each asking document: one similar document of every other component, if there is any."""
    rows = rows.combine_chunks()
    asking, others = rows.filter(rows["asks"]), rows.filter(pc.invert(rows["asks"]))
    sizes = pc.list_value_length(others["shingles"]).to_numpy()
    shingles = pc.list_flatten(others["shingles"]).to_numpy()
    order = np.argsort(shingles, kind="stable")
    shingles, holder = shingles[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    doc_ids, components = others["doc_id"].to_numpy(), others["component"].to_numpy()
    found = []
    for doc_id, component, own in zip(asking["doc_id"].to_pylist(), asking["component"].to_pylist(), asking["shingles"]):
        own = own.values.to_numpy()
        first = np.searchsorted(shingles, own, side="left")
        count = np.searchsorted(shingles, own, side="right") - first
        places = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(holder[places], minlength=len(sizes))
        similar = np.flatnonzero((100 * common >= MIN_PERCENT * (len(own) + sizes - common)) & (components != component))
        found += [(min(doc_id, other), max(doc_id, other)) for other in doc_ids[similar[np.unique(components[similar], return_index=True)[1]]].tolist()]
    return pa.table([pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)], names=["a", "b"])
