"""Finding credentials in texts with one combined automaton for all rules.

One pass over a text's bytes runs every rule. Where a rule completes, its own
small automata find the start (backwards) and the longest end (forwards) of the
match. Matches of one rule never overlap; the leftmost wins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.automaton import Automaton


@dataclass(frozen=True)
class Rule:
    """``pattern`` is what a secret looks like; a match shorter than ``min_length`` is dropped.

    ``head`` is the part before the secret value, if there is one; the length
    is then that of the value. ``fold`` ignores case. Lengths are checked on
    the match, as counters in the patterns of several rules would multiply the
    states of the combined automaton.
    """

    kind: str
    pattern: str
    head: str = ""
    min_length: int = 0
    fold: bool = False

    @cached_property
    def forwards(self) -> Automaton:
        return Automaton([self.pattern], [self.fold])

    @cached_property
    def backwards(self) -> Automaton:
        return Automaton([self.pattern], [self.fold], backwards=True)

    @cached_property
    def before_value(self) -> Automaton:
        return Automaton([self.head], [self.fold])

    def accepts(self, match: bytes) -> bool:
        value_at = self.before_value.longest(match)[0] if self.head else 0
        return len(match) - value_at >= self.min_length


_ASSIGN_HEAD = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

RULES = (
    Rule("assign", _ASSIGN_HEAD + "[A-Za-z0-9+/_.=-]+", head=_ASSIGN_HEAD, min_length=6, fold=True),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    # A run of these characters is taken whole, so this equals a least length of the match. Without
    # it the rule would complete in every word.
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", min_length=24),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", min_length=15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


@lru_cache(maxsize=4)
def _combined(rules: tuple[Rule, ...]) -> Automaton:
    return Automaton([rule.pattern for rule in rules], [rule.fold for rule in rules], search=True)


def scan(data: bytes, rules: tuple[Rule, ...] = RULES) -> list[tuple[int, int, int]]:
    """All matches as (start, rule number, end) in bytes, by start."""
    machine = _combined(rules)
    steps, accepting, completes = machine.steps, machine.accepting, machine.completes
    taken = [0] * len(rules)
    found = []
    state = machine.start
    for at, kind in enumerate(data.translate(machine.classes), 1):
        state = steps[state + kind]
        if state < accepting:
            continue
        for number in completes[state]:
            if at <= taken[number]:
                continue
            rule = rules[number]
            back = _reach(rule.backwards, lambda size: data[max(taken[number], at - size) : at][::-1])
            if back < 0:
                # The match would begin inside the one before it.
                continue
            start = at - back
            end = start + _reach(rule.forwards, lambda size: data[start : start + size])
            taken[number] = end
            if rule.accepts(data[start:end]):
                found.append((start, number, end))
    return sorted(found)


def _reach(machine: Automaton, excerpt: Callable[[int], bytes]) -> int:
    """Longest match at the start of an excerpt that grows only while the match could."""
    size = 256
    while True:
        part = excerpt(size)
        length, alive = machine.longest(part)
        if not alive or len(part) < size:
            return length
        size *= 4


def _code_points(data: bytes, spans: list[tuple[int, int, int]]) -> dict[int, int]:
    """Position in code points of every span border."""
    places, at, count = {}, 0, 0
    for border in sorted({border for start, _, end in spans for border in (start, end)}):
        count += len(data[at:border].decode("utf-8", "replace"))
        places[border] = count
        at = border
    return places


_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), *[(f"n_{kind}", pa.int64()) for kind in BASE_KINDS], ("base_sha256", pa.string()), ("spans", pa.string())]
)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base = [number for number, rule in enumerate(RULES) if rule.kind in BASE_KINDS]
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            spans = scan(data)
            place = _code_points(data, spans)
            listed = [(number, f"{RULES[number].kind}:{place[start]}:{place[end]}") for start, number, end in spans]
            digest = hashlib.sha256(",".join(span for number, span in listed if number in base).encode()).hexdigest()
            counts = [sum(number == kind for number, _ in listed) for kind in base]
            rows.append([*counts, digest, ",".join(span for _, span in listed)])
        columns = [pa.array(column, field.type) for column, field in zip(zip(*rows), list(_SCHEMA)[1:])]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], schema=_SCHEMA)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans.

    Spans are ``kind:start:end`` in code points with the end exclusive, by start
    and then in rule order. A null text is empty; repeated rows are scanned each
    time; other columns are left out.
    """
    ddl = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_find, ddl)
