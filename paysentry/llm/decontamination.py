"""Finding benchmark items, or parts of them, inside training documents, exact or with a few edits.

A document need not hold a whole item to give it away: any ``REGION``
consecutive bytes of a longer item count as well. A passage within
``d`` edits of an item or region of ``m`` bytes shares at least
``m + 1 - q * (d + 1)`` of its q-grams, and these lie on neighbouring diagonals
(document position minus item position). Shared q-grams are counted in
overlapping bands of diagonals; a banded alignment checks the bands that reach
the bound.

Texts are compared in lower case, byte by byte, with any white space as a blank. The benchmark is a query set: it is taken in blocks of bounded size, and
every block is held against all documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm import text_arrays as ta

Q = 12
# Edits allowed, as a share of the length of the item or region.
MAX_EDITS = 0.05
# Bytes of an item that count as a leak by themselves.
REGION = 100
# Benchmark text that one pass over the documents looks for.
BLOCK_CHARS = 4_000_000
# Pairs of document and item positions with the same q-gram that are held at once.
SLICE_PAIRS = 2_000_000

_BLANKS = np.arange(256, dtype=np.uint8)
_BLANKS[list(ta.SPACE_BYTES)] = 32
# A table of this many bits in its index tells most q-grams that no item has.
_FILTER_BITS = 22


def edit_budget(length: np.ndarray) -> np.ndarray:
    """Edits allowed by length; few enough that one shared q-gram is certain."""
    return np.minimum(np.floor(length * MAX_EDITS), length // Q - 1).astype(np.int64)


def least_shared(length: np.ndarray) -> np.ndarray:
    """Q-grams that a passage within the edit budget surely shares, by length."""
    return length + 1 - Q * (edit_budget(length) + 1)


def _grouped(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of ``keys`` with the sums of their ``counts``."""
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    new = np.flatnonzero(np.append(True, (np.diff(keys, axis=1) != 0).any(axis=0))) if len(order) else order
    return keys[:, new], np.add.reduceat(counts[order], new) if len(order) else counts


class BandCounts:
    """Shared q-grams of each text and item by band of diagonals, added up in slices.

    ``length`` is that of the item or region to be found, by item. A passage's
    diagonals spread over at most the edit budget, so one of two overlapping bands
    holds them all. A q-gram of the item counts once in a band, however often the
    text repeats it there; only at the border of two slices it can count twice.
    """

    def __init__(self, length: np.ndarray):
        self._least = least_shared(length)
        self._width = 2 * (edit_budget(length) + 1)
        self._found: tuple[list, list] = ([], [])

    def add(self, text: np.ndarray, item: np.ndarray, diagonal: np.ndarray, before: np.ndarray) -> None:
        """``before`` is the diagonal on which the text last had the same q-gram."""
        width = self._width[item]
        for shift, found in enumerate(self._found):
            band = (diagonal + shift * (width // 2)) // width
            new = band != (before + shift * (width // 2)) // width
            found.append(_grouped(np.stack([text[new], item[new], band[new]]), np.ones(int(new.sum()), np.int64)))

    def candidates(self) -> np.ndarray:
        """(text, item, first diagonal, band width) of the bands with enough shared q-grams."""
        bands = [np.empty((4, 0), np.int64)]
        for shift, found in enumerate(self._found):
            if found:
                (text, item, band), shared = _grouped(*(np.concatenate(parts, axis=-1) for parts in zip(*found)))
                width = self._width[item]
                enough = shared >= self._least[item]
                bands.append(np.stack([text, item, band * width - shift * (width // 2), width])[:, enough])
        return np.concatenate(bands, axis=1)


def folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts as they are compared; code points keep their positions."""
    body, offsets = ta.text_bytes(pc.utf8_lower(texts))
    return _BLANKS[body], offsets


@dataclass(frozen=True)
class ItemBlock:
    """Benchmark items and their q-grams, sorted by hash: the item of each and its position there."""

    ids: list[int]
    body: np.ndarray
    offsets: np.ndarray
    grams: np.ndarray
    items: np.ndarray
    places: np.ndarray
    known: np.ndarray

    def item(self, index: int) -> np.ndarray:
        return self.body[self.offsets[index] : self.offsets[index + 1]]

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> ItemBlock:
        body, offsets = folded(pa.array(texts, pa.string()))
        starts = ta.whole_windows(offsets, Q)
        grams = ta.RangeHash(ta.byte_symbols(body)).windows(Q)[starts]
        order = np.argsort(grams, kind="stable")
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[grams >> np.uint64(64 - _FILTER_BITS)] = True
        items = np.searchsorted(offsets, starts[order], side="right") - 1
        return cls(ids, body, offsets, grams[order], items, starts[order] - offsets[items], known)

    def candidates(self, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bands that may hold a whole item, and bands that may hold a region of a longer one."""
        grams = ta.RangeHash(ta.byte_symbols(body)).windows(Q)
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _FILTER_BITS)])
        first = np.searchsorted(self.grams, grams[at], side="left")
        count = np.searchsorted(self.grams, grams[at], side="right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        text = np.searchsorted(offsets, at, side="right") - 1
        at_text = at - offsets[text]
        # Where the same text had the same q-gram before, or far away if it had not.
        order = np.lexsort((at, grams[at], text))
        again = (np.diff(text[order]) == 0) & (np.diff(grams[at][order].view(np.int64)) == 0)
        before = np.full(len(at), -(1 << 40))
        before[order[1:][again]] = at_text[order[:-1][again]]
        length = np.diff(self.offsets)
        whole, regions = BandCounts(length), BandCounts(np.full(len(length), REGION))
        ends = np.cumsum(count)
        low = 0
        while low < len(at):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + SLICE_PAIRS, side="right")))
            # One row per document position and item position that share a q-gram.
            row = np.repeat(np.arange(low, high), count[low:high])
            gram = np.arange(len(row)) - (ends[row] - count[row] - (ends[low] - count[low])) + first[row]
            item, in_item = self.items[gram], self.places[gram]
            columns = text[row], item, at_text[row] - in_item, before[row] - in_item
            whole.add(*columns)
            longer = length[item] > REGION
            regions.add(*(column[longer] for column in columns))
            low = high
        return whole.candidates(), regions.candidates()


class Found:
    """Stretches of one text that hold whole items, for looking up whether one of them reaches far enough."""

    def __init__(self, stretches: list[tuple[int, int]]):
        stretches = sorted(stretches)
        self._starts = [start for start, _ in stretches]
        self._ends = list(accumulate((end for _, end in stretches), max))

    def reach(self, start: int) -> int:
        """The furthest end of those that start at or before ``start``; -1 if there is none."""
        number = bisect_right(self._starts, start)
        return self._ends[number - 1] if number else -1


def align_in_band(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a passage of ``text``, with the passage's start and end.

    Only diagonals ``first .. first + width - 1`` are looked at.
    """
    # Most passages are exact copies.
    near = max(0, first)
    exact = text[near : max(0, first + width - 1 + len(item))].tobytes().find(item.tobytes())
    if exact >= 0:
        return 0, near + exact, near + exact + len(item)
    diagonals = np.arange(first, first + width)
    outside = len(item) + len(text) + 1
    # The text with room on both sides, where nothing matches.
    padded = np.full(width + len(item) + len(text) + 2 * abs(first), -1, np.int16)
    shift = max(0, -first)
    padded[shift : shift + len(text)] = text
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, outside)
    begin = diagonals.copy()
    steps = np.arange(width)
    skipped, skipped_begin = np.full(width, outside), np.zeros(width, np.int64)
    for row, char in enumerate(item):
        paired = cost + (padded[first + row + shift : first + row + shift + width] != char)
        # Leaving out a character of the item moves to the diagonal below.
        skipped[:-1] = cost[1:] + 1
        skipped_begin[:-1] = begin[1:]
        begin = np.where(skipped < paired, skipped_begin, begin)
        # Extra characters of the text: the cheapest diagonal before, plus one for each step.
        slope = np.minimum(paired, skipped) - steps
        lowest = np.minimum.accumulate(slope)
        begin = begin[np.maximum.accumulate(np.where(slope == lowest, steps, 0))]
        cost = lowest + steps
    end = int(np.argmin(cost))
    return int(cost[end]), max(0, int(begin[end])), min(int(diagonals[end]) + len(item), len(text))


@dataclass
class Stretch:
    """Bytes ``item_start:item_end`` of an item found at ``start:end`` of a text, on diagonals ``first:last``."""

    item_start: int
    item_end: int
    start: int
    end: int
    first: int
    last: int

    def overlaps(self, other: Stretch) -> bool:
        return max(self.start, other.start) < min(self.end, other.end) and max(self.item_start, other.item_start) < min(self.item_end, other.item_end)

    def moved(self, by: int) -> Stretch:
        return Stretch(self.item_start, self.item_end, self.start + by, self.end + by, self.first + by, self.last + by)

    def joined(self, other: Stretch) -> Stretch:
        return Stretch(
            min(self.item_start, other.item_start),
            max(self.item_end, other.item_end),
            min(self.start, other.start),
            max(self.end, other.end),
            min(self.first, other.first),
            max(self.last, other.last),
        )


def stretches_in_band(item: np.ndarray, text: np.ndarray, first: int, width: int) -> list[Stretch]:
    """Stretches of ``item`` whose regions of ``REGION`` bytes are in ``text`` within the edit budget.

    Only diagonals ``first .. first + width - 1`` are looked at. Every stretch
    starts and ends with a shared q-gram.
    """
    at = first + np.arange(len(item) + width - 1)
    reached = np.where((at >= 0) & (at < len(text)), text[np.clip(at, 0, len(text) - 1)], -1)
    differs = np.lib.stride_tricks.sliding_window_view(reached, width) != item[:, None]
    equal = np.zeros((len(item) + 1, width), np.int32)
    np.cumsum(~differs, axis=0, out=equal[1:])
    grams = equal[Q:] - equal[:-Q] == Q
    shared = np.append(0, np.cumsum(grams.sum(axis=1)))
    inside = REGION - Q + 1
    starts = np.flatnonzero(shared[inside:] - shared[:-inside] >= least_shared(np.int64(REGION)))
    # The alignment of ``align_in_band`` for all regions at once, without their places.
    cost = np.zeros((len(starts), width), np.int16)
    steps = np.arange(width, dtype=np.int16)
    for row in range(REGION):
        paired = cost + differs[starts + row]
        np.minimum(paired[:, :-1], cost[:, 1:] + 1, out=paired[:, :-1])
        cost = np.minimum.accumulate(paired - steps, axis=1) + steps
    starts = starts[cost.min(axis=1) <= edit_budget(np.int64(REGION))]
    found = []
    for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
        rows = run[0] + np.flatnonzero(grams[run[0] : run[-1] + inside].any(axis=1))
        low, high = int(rows[0]), int(rows[-1])
        start = first + low + int(np.flatnonzero(grams[low])[0])
        end = first + high + int(np.flatnonzero(grams[high])[-1]) + Q
        found.append(Stretch(low, high + Q, start, end, first, first + width))
    return found


@lru_cache(maxsize=8192)
def _aligned(item: bytes, window: bytes, first: int, width: int) -> tuple[int, int, int]:
    return align_in_band(np.frombuffer(item, np.uint8), np.frombuffer(window, np.uint8), first, width)


@lru_cache(maxsize=8192)
def _stretches(item: bytes, window: bytes, first: int, width: int) -> list[Stretch]:
    return stretches_in_band(np.frombuffer(item, np.uint8), np.frombuffer(window, np.uint8), first, width)


def _window(item: np.ndarray, text: np.ndarray, first: int, width: int) -> tuple[int, tuple[bytes, bytes, int, int]]:
    """The part of ``text`` that a band can reach and where it begins, so that a repetitive text is aligned only once."""
    begin = max(0, first)
    return begin, (item.tobytes(), text[begin : max(begin, first + len(item) + width - 1)].tobytes(), first - begin, width)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("edits", pa.int64())])
_DDL = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"


def _passages(block: ItemBlock, body: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of every passage, in bytes; one passage can come more than once."""
    budget = edit_budget(np.diff(block.offsets))
    whole, partial = (bands.T.tolist() for bands in block.candidates(body, offsets))
    complete = defaultdict(list)
    for text, item, first, width in whole:
        wanted, document = block.item(item), body[offsets[text] : offsets[text + 1]]
        begin, window = _window(wanted, document, first, width)
        edits, start, end = _aligned(*window)
        if edits <= budget[item]:
            start, end = begin + start, begin + end
            complete[text, item].append((start, end))
            yield text, item, start, end, edits
    known = {key: Found(stretches) for key, stretches in complete.items()}
    parts = defaultdict(list)
    for text, item, first, width in partial:
        wanted, document = block.item(item), body[offsets[text] : offsets[text + 1]]
        items = known.get((text, item), Found([]))
        # Beside a whole item, the band has no room for another region.
        if items.reach(first + REGION - width - 1) > first + 2 * width + len(wanted) - REGION:
            continue
        begin, window = _window(wanted, document, first, width)
        for found in _stretches(*window):
            stretch = found.moved(begin)
            if items.reach(stretch.start) >= stretch.end:
                continue
            # Neighbouring bands can each see a piece of one passage.
            apart = []
            for other in parts[text, item]:
                if stretch.overlaps(other):
                    stretch = stretch.joined(other)
                else:
                    apart.append(other)
            parts[text, item] = [*apart, stretch]
    for (text, item), stretches in parts.items():
        document = body[offsets[text] : offsets[text + 1]]
        for s in stretches:
            edits, _, _ = align_in_band(block.item(item)[s.item_start : s.item_end], document, s.first + s.item_start, s.last - s.first)
            yield text, item, s.start, s.end, edits


def _search(block: ItemBlock):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in ta.pieces(batches):
            body, offsets = folded(piece.column("text"))
            doc_ids = piece.column("doc_id").to_pylist()
            # Whole characters before each byte: every first byte so far, less one inside a character.
            inside = np.append((body & 0xC0) == 0x80, False)
            chars = np.append(0, np.cumsum(~inside[:-1])) - inside
            found = {}
            for text, item, start, end, edits in _passages(block, body, offsets):
                # The two bands of one passage report it twice.
                place = [int(chars[offsets[text] + at] - chars[offsets[text]]) for at in (start, end)]
                found[text, item, place[0]] = [doc_ids[text], block.ids[item], *place, edits]
            rows = list(found.values())
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(5)], schema=_SCHEMA)

    return run


def _blocks(benchmark: DataFrame) -> Iterator[ItemBlock]:
    """Items with an id and at least ``Q`` bytes of text, in blocks of about ``BLOCK_CHARS``."""
    items = benchmark.where(F.col("item_id").isNotNull() & (F.octet_length("text") >= Q)).select(F.col("item_id").cast("bigint"), "text")
    ids, texts, size = [], [], 0
    for item_id, text in items.distinct().toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield ItemBlock.build(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemBlock.build(ids, texts)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per passage of ``docs`` that matches a benchmark item, or ``REGION`` bytes of it or more, within the edit budget.

    Returns doc_id, item_id, start and end of the passage in code points, and
    the number of edits in bytes between it and the part of the item it matches. Clean documents have no row. Null texts match
    nothing, nor do items without an id or with fewer than ``Q`` bytes.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    found = [texts.mapInArrow(_search(block), _DDL) for block in _blocks(benchmark)]
    return reduce(DataFrame.union, found) if found else texts.sparkSession.createDataFrame([], _DDL)
