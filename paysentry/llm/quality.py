"""Quality rules whose limits adapt to each language and source.

A document's measures are compared with the spread of the same measure among
documents of its language and source, read from quantile sketches. Sketches
merge, so each task summarises its own rows and only the summaries move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm import text_arrays as ta
from paysentry.session import reliable_checkpoint

# Fixed floor: fewer words than this, or more than this percentage of words in repeated 5-word windows, fails.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_BYTES = np.arange(256)
# The first byte of every code point that is not white space; the others continue one.
_WORD_CHAR = ((_BYTES & 0xC0) != 0x80) & ~np.isin(_BYTES, list(ta.SPACE_BYTES))
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_SHOUT = np.isin(_BYTES, list(b"!?"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)

# measure -> what it counts per, and how far above its group's limit chance may carry a text of one such unit.
# The mean over n units scatters by 1/sqrt(n), so the allowance shrinks with the text's length.
ALLOWANCES = {
    "symbol_rate": ("n_words", 1.0),
    "dup_line_rate": ("n_lines", 1.0),
    "stutter_rate": ("n_words", 1.0),
    "upper_rate": ("n_words", 1.0),
    "shout_rate": ("n_words", 1.0),
    "word_length": ("n_words", 6.0),
}
# The limit lies this many times the distance between the quartiles above the upper quartile: the
# usual fence for far outliers, steady while less than a quarter of a group is junk.
SPREAD = 3.0
# Relative rank error is about 1.7 / SKETCH_K.
SKETCH_K = 200

_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters", "n_upper", "n_shouts")
_SCHEMA = pa.schema([("lang", pa.string()), ("source", pa.string()), ("doc_id", pa.int64()), *[(name, pa.int64()) for name in _FIELDS]])
MEASURE_DDL = "lang string, source string, doc_id bigint, " + ", ".join(f"{name} bigint" for name in _FIELDS)


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over each text."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _repeat_words(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text inside windows that occur more than once in that text."""
    if len(words) < REPEAT_WINDOW:
        return np.zeros(len(offsets) - 1, np.int64)
    owners = ta.owner(offsets, len(words))
    starts = ta.whole_windows(offsets, REPEAT_WINDOW)
    # The text's number is part of the key: windows of different texts never meet.
    keys = ta.RangeHash(words).windows(REPEAT_WINDOW)[starts] ^ ta.mix(owners[starts].astype(np.uint64) + np.uint64(1))
    _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = starts[count[group] > 1]
    return _per_text(ta.covered(repeated, repeated + REPEAT_WINDOW, len(words)), offsets)


def _dup_lines(body: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lines of each text that hold a word, and those among them equal to an earlier line."""
    breaks = np.flatnonzero(body == 10)
    line_starts = np.union1d(offsets[:-1], breaks + 1)
    line_starts = line_starts[line_starts < len(body)]
    line_ends = np.append(line_starts[1:], len(body))
    # The closing newline is not part of the line.
    line_ends = line_ends - (body[line_ends - 1] == 10)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    text = np.searchsorted(offsets, line_starts, side="right") - 1
    keys = ta.RangeHash(ta.byte_symbols(body)).ranges(line_starts, line_ends) ^ ta.mix(text.astype(np.uint64) + np.uint64(1))
    first = np.zeros(len(keys), bool)
    first[np.unique(keys, return_index=True)[1]] = True
    size = len(offsets) - 1
    return np.bincount(text, minlength=size), np.bincount(text[~first], minlength=size)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``_FIELDS`` for every text."""
    body, offsets = ta.text_bytes(texts)
    size = len(texts)
    if not len(body):
        return {name: np.zeros(size, np.int64) for name in _FIELDS}
    starts, ends, word_offsets = ta.word_bounds(body, offsets)
    words = ta.word_symbols(body, starts, ends)
    lines, dup_lines = _dup_lines(body, offsets, starts)
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": _per_text(_WORD_CHAR[body], offsets),
        "n_symbols": _per_text(_SYMBOL[body], offsets),
        "n_dup_lines": dup_lines,
        "n_repeat_words": _repeat_words(words, word_offsets),
        "n_lines": lines,
        # Words equal to the word before them.
        "n_stutters": _per_text(np.append(False, words[1:] == words[:-1])[: len(words)], word_offsets),
        "n_upper": _per_text(_UPPER[body], offsets),
        "n_shouts": _per_text(_SHOUT[body], offsets),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in ta.pieces(batches):
        counts = measure_texts(piece.column("text"))
        keys = [piece.column(name) for name in ("lang", "source", "doc_id")]
        yield pa.RecordBatch.from_arrays([*keys, *[pa.array(counts[name], pa.int64()) for name in _FIELDS]], schema=_SCHEMA)


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every document, with rates per word, line or character."""
    counted = docs.select(F.col("lang").cast("string"), F.col("source").cast("string"), F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def rate(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return counted.mapInArrow(_measure, MEASURE_DDL).withColumns(
        {
            "symbol_rate": rate("n_symbols", "n_words"),
            "dup_line_rate": rate("n_dup_lines", "n_lines"),
            "stutter_rate": rate("n_stutters", "n_words"),
            "upper_rate": rate("n_upper", "word_chars"),
            "shout_rate": rate("n_shouts", "n_words"),
            "word_length": rate("word_chars", "n_words"),
        }
    )


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of every measure per language and source, from merged quantile sketches."""
    sketched = measured.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(name, SKETCH_K).alias(name) for name in ALLOWANCES])

    def limit(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        return high + SPREAD * (high - low)

    return sketched.select("lang", "source", *[limit(name).alias(f"max_{name}") for name in ALLOWANCES])


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether it fails the fixed floor, and whether it is kept.

    ``kept`` is false below the floor or when any measure exceeds the limit of
    the document's language and source by more than chance allows a text of its
    length. The measures and these limits (``max_...``) are returned too. A null language or source is a group of
    its own; a null text has no words and fails; repeated rows count each time.
    """
    # Both the limits and the verdicts need the counts: read the texts once and keep the narrow rows.
    measured = reliable_checkpoint(measures(docs))
    limits = group_limits(measured).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    unusual = F.lit(False)
    for name, (unit, allowance) in ALLOWANCES.items():
        chance = allowance / F.sqrt(F.greatest(F.col(unit), F.lit(1)))
        unusual = unusual | (F.col(name) > F.col(f"max_{name}") + chance)
    return measured.join(limits, same_group, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.coalesce(unusual, F.lit(False))).alias("kept"),
        *ALLOWANCES,
        *[f"max_{name}" for name in ALLOWANCES],
    )
