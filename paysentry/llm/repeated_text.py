"""Removing passages that a corpus repeats, exactly and whatever their position.

Every window of ``width`` symbols (words or bytes) is an edge of the corpus's
De Bruijn graph. Neighbouring windows of a text that share their least k-mer,
the *anchor*, form a path. Equal windows have equal anchors, so:

1. Paths are grouped by anchor. Paths of equal content are one path of the
   graph, and their windows need no look of their own.
2. Where an anchor has paths of different content, the graph branches. One path
   of each content is cut into pieces of ``PIECE_WINDOWS`` windows, which are
   grouped by what all windows of the piece have in common. Where pieces differ
   too, single windows are compared.
3. The places found, as (doc_id, start), mark what to remove from each text.

About one path stands for twenty windows of words, or forty of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysentry.llm import text_arrays as ta
from paysentry.session import reliable_checkpoint

PASSAGE_WORDS = 35
STRING_BYTES = 100

PIECE_WINDOWS = 8

# A path's place in one number: start, distance to its anchor and number of windows (both in
# ``Repeats.count_bits``), whether it is removed, whether it branches.
_REMOVED, _BRANCHES = 1, 2


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat. With ``keep_first`` the earliest of equal windows stays."""

    width: int
    anchor: int
    words: bool
    keep_first: bool

    @property
    def count_bits(self) -> int:
        """Bits that hold the number of windows with one anchor, and any window's distance to it."""
        return (self.width - self.anchor + 1).bit_length()

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        body, offsets = ta.text_bytes(texts)
        if not self.words:
            return ta.byte_symbols(body), offsets
        starts, ends, offsets = ta.word_bounds(body, offsets)
        return ta.word_symbols(body, starts, ends), offsets


def window_anchors(kmers: np.ndarray, span: int) -> np.ndarray:
    """Position of the least of every ``span`` consecutive k-mer hashes; the leftmost of equal ones."""
    best = (kmers & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(kmers), dtype=np.uint64)
    reach = 1
    while reach < span:
        step = min(reach, span - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    return (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _repeated_here(keys: tuple[np.ndarray, ...], doc_ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Among rows of one batch: which are not the first of their key, and which share their key with another place."""
    order = np.lexsort((starts, doc_ids, *keys))
    same = np.ones(max(0, len(order) - 1), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    group = np.cumsum(np.append(True, ~same))[: len(order)] - 1
    head = np.flatnonzero(np.append(True, ~same))[: group[-1] + 1] if len(order) else order
    first = order[head][group]
    later, shared = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order] = (doc_ids[order] != doc_ids[first]) | (starts[order] != starts[first])
    shared[order] = np.logical_or.reduceat(later[order], head)[group] if len(order) else False
    return later, shared


_PATH_DDL = "route bigint, content bigint, doc_id bigint, start bigint, lead int, windows int, known boolean, shared boolean"


def _path_rows(route: np.ndarray, content: np.ndarray, doc_ids: np.ndarray, start: np.ndarray, lead: np.ndarray, windows: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_PATH_DDL``. Copies within the batch are settled here: of a content that fills the corpus, a batch sends on one path."""
    known, shared = _repeated_here((route, content), doc_ids, start)
    # Settled paths need no partner; they are spread by place.
    route = np.where(known, ta.mix(route + ta.mix(start.astype(np.uint64)) + doc_ids.astype(np.uint64)), route)
    columns = [ta.signed(route), ta.signed(content), doc_ids, start, lead.astype(np.int32), windows.astype(np.int32), known, shared]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=[name.split()[0] for name in _PATH_DDL.split(", ")])


def _paths(rule: Repeats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in ta.pieces(batches):
            symbols, offsets = rule.symbols(piece.column("text"))
            starts = ta.whole_windows(offsets, rule.width)
            if not len(starts):
                continue
            hashes = ta.RangeHash(symbols)
            kmers = hashes.windows(rule.anchor)
            at = window_anchors(kmers, rule.width - rule.anchor + 1)[starts]
            first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (np.diff(starts) != 1)))
            windows = np.diff(np.append(first, len(starts)))
            begin = starts[first]
            anchor, content = kmers[at[first]], hashes.ranges(begin, begin + windows - 1 + rule.width)
            text = np.searchsorted(offsets, begin, side="right") - 1
            doc_ids, start = piece.column("doc_id").to_numpy()[text], begin - offsets[text]
            yield _path_rows(anchor, content, doc_ids, start, at[first] - begin, windows)

    return run


def _repeated(rule: Repeats, keys: list[str]):
    """Whether a row's window or path is removed, among the rows with equal ``keys``."""
    place = F.struct("doc_id", "start")
    if rule.keep_first:
        return F.col("known") | (F.rank().over(Window.partitionBy(*keys).orderBy("doc_id", "start")) > 1)
    group = Window.partitionBy(*keys)
    return F.col("known") | F.max("shared").over(group) | (F.min(place).over(group) != F.max(place).over(group))


def _path_places(paths: DataFrame, rule: Repeats, name: str) -> DataFrame:
    """Per document, in column ``name``: its removed and its branching paths."""
    paths = paths.repartition("route")
    content = Window.partitionBy("route", "content").orderBy("doc_id", "start")
    anchor = Window.partitionBy("route")
    judged = paths.select(
        "doc_id",
        "start",
        "lead",
        "windows",
        _repeated(rule, ["route", "content"]).alias("removed"),
        (F.row_number().over(content) == 1).alias("stands"),
        (F.min("content").over(anchor) != F.max("content").over(anchor)).alias("branches"),
    )
    flags = F.col("removed").cast("bigint") * _REMOVED + (F.col("stands") & F.col("branches")).cast("bigint") * _BRANCHES
    place = F.shiftleft(F.shiftleft(F.shiftleft("start", rule.count_bits) + F.col("lead"), rule.count_bits) + F.col("windows"), 2) + flags
    return judged.where(flags > 0).groupBy("doc_id").agg(F.collect_list(place).alias(name))


def _unpack(rule: Repeats, paths: np.ndarray, flag: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and anchor of the paths that have ``flag``."""
    paths = paths[(paths & flag) > 0] >> 2
    mask = (1 << rule.count_bits) - 1
    start = paths >> 2 * rule.count_bits
    return start, start + (paths & mask) - 1, start + ((paths >> rule.count_bits) & mask)


def _branching(rule: Repeats, piece: pa.RecordBatch, name: str) -> tuple[np.ndarray, ...] | None:
    """Symbols of the texts that have branching paths in column ``name``, and the paths: text, first and last window, anchor."""
    piece = piece.filter(piece.column(name).is_valid())
    lists = piece.column(name)
    paths, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    branches = (paths & _BRANCHES) > 0
    if not branches.any():
        return None
    symbols, offsets = rule.symbols(piece.column("text"))
    return symbols, offsets, piece.column("doc_id").to_numpy(), owner[branches], *_unpack(rule, paths, _BRANCHES)


def _steps(count: np.ndarray) -> np.ndarray:
    """0 .. n-1 for every n in ``count``, in a row."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)


def _path_pieces(rule: Repeats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Branching paths cut at fixed distances from their anchor, so that equal windows lie in like pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.pieces(batches):
            if (found := _branching(rule, batch, "paths")) is None:
                continue
            symbols, offsets, ids, text, first, last, anchor = found
            nearest = (anchor - last) // PIECE_WINDOWS
            count = (anchor - first) // PIECE_WINDOWS - nearest + 1
            number = np.repeat(nearest, count) + _steps(count)
            text, first, last, anchor = (np.repeat(column, count) for column in (text, first, last, anchor))
            # The piece's windows start between these two; all of them hold the symbols in between.
            latest = anchor - number * PIECE_WINDOWS
            earliest = latest - PIECE_WINDOWS + 1
            begin, end = np.maximum(first, earliest), np.minimum(last, latest)
            base = offsets[text]
            hashes = ta.RangeHash(symbols)
            common = hashes.ranges(base + latest, base + earliest + rule.width)
            content = hashes.ranges(base + begin, base + end + rule.width)
            yield _path_rows(common, content, ids[text], begin, np.zeros(len(begin)), end - begin + 1)

    return run


_WINDOW_DDL = "window bigint, half bigint, doc_id bigint, start bigint, known boolean, shared boolean"


def _single_windows(rule: Repeats) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of branching pieces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.pieces(batches):
            if (found := _branching(rule, batch, "pieces")) is None:
                continue
            symbols, offsets, ids, text, first, last, _ = found
            count = last - first + 1
            start, text = np.repeat(first, count) + _steps(count), np.repeat(text, count)
            at = start + offsets[text]
            hashes = ta.RangeHash(symbols)
            window, half = hashes.ranges(at, at + rule.width), hashes.ranges(at, at + rule.width // 2)
            known, shared = _repeated_here((window, half), ids[text], start)
            window = np.where(known, ta.mix(window + ta.mix(start.astype(np.uint64)) + ids[text].astype(np.uint64)), window)
            columns = [ta.signed(window), ta.signed(half), ids[text], start, known, shared]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=[name.split()[0] for name in _WINDOW_DDL.split(", ")])

    return run


def removed_symbols(size: int, rule: Repeats, paths: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of a text's symbols lie in a removed window."""
    first, last, _ = _unpack(rule, paths, _REMOVED)
    return ta.covered(np.concatenate([first, windows]), np.concatenate([last, windows]) + rule.width, size)


def _marked(texts: DataFrame, rule: Repeats) -> DataFrame:
    """doc_id, text, paths, pieces and windows: every text with the places to remove."""
    paths = reliable_checkpoint(_path_places(texts.mapInArrow(_paths(rule), _PATH_DDL), rule, "paths"))
    # The texts are dealt out by doc_id once; the same exchange serves all joins.
    placed = texts.join(paths.hint("shuffle_hash"), "doc_id", "left")
    pieces = _path_places(placed.mapInArrow(_path_pieces(rule), _PATH_DDL), rule, "pieces")
    placed = placed.join(pieces.hint("shuffle_hash"), "doc_id", "left")
    windows = placed.mapInArrow(_single_windows(rule), _WINDOW_DDL)
    removed = windows.select("doc_id", "start", _repeated(rule, ["window", "half"]).alias("removed")).where("removed")
    by_text = removed.groupBy("doc_id").agg(F.collect_list("start").alias("windows"))
    return placed.join(by_text.hint("shuffle_hash"), "doc_id", "left")


def _apply(rule: Repeats, cut: Callable[[bytes, Repeats, np.ndarray, np.ndarray], tuple]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.empty(0, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text, *places in zip(*(batch.column(name) for name in ("doc_id", "text", "paths", "pieces", "windows"))):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                paths, pieces, windows = (place.values.to_numpy() if place.is_valid else nothing for place in places)
                rows.append((doc_id.as_py(), *cut(data, rule, np.concatenate([paths, pieces]), windows)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=[str(i) for i in range(len(rows[0]))])

    return run


def _cut_words(data: bytes, rule: Repeats, paths: np.ndarray, windows: np.ndarray) -> tuple[int, int, str]:
    words = data.split()
    removed = removed_symbols(len(words), rule, paths, windows)
    return len(words), int(removed.sum()), hashlib.sha256(b" ".join(compress(words, (~removed).tolist()))).hexdigest()


def _cut_bytes(data: bytes, rule: Repeats, paths: np.ndarray, windows: np.ndarray) -> tuple[int, int, int, str]:
    removed = removed_symbols(len(data), rule, paths, windows)
    spans = int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))
    kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
    return len(data), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def remove_repeated_passages(docs: DataFrame, words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word inside a window of ``words`` words that also starts anywhere else.

    Returns doc_id, n_words, n_removed and kept_sha256, the digest of the kept
    words joined by one space. A null text has no words. Rows without a doc_id
    are left out; rows that repeat a doc_id count as one place.
    """
    rule = Repeats(width=words, anchor=min(8, words), words=True, keep_first=False)
    ddl = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"
    return _marked(_texts(docs), rule).mapInArrow(_apply(rule, _cut_words), ddl)


def remove_repeated_strings(docs: DataFrame, size: int = STRING_BYTES) -> DataFrame:
    """Remove every byte inside a string of ``size`` bytes that also starts earlier.

    Earlier is in a document with a smaller doc_id, or before in the same one.
    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept_sha256.
    A null text is empty. Rows without a doc_id are left out; rows that repeat a
    doc_id count as one place.
    """
    rule = Repeats(width=size, anchor=min(20, size), words=False, keep_first=True)
    ddl = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return _marked(_texts(docs), rule).mapInArrow(_apply(rule, _cut_bytes), ddl)
