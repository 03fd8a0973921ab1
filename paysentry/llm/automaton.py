"""Deterministic automata over bytes, compiled from regular expressions.

Supported syntax: literals, ``\\xHH`` and escaped characters, classes such as
``[A-Za-z0-9_]``, groups, ``|`` and the quantifiers ``? * + {m} {m,} {m,n}``.
Expressions become one nondeterministic automaton, then subset construction
and minimisation turn it into a single transition array.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# Subset construction stops with an error beyond this many states.
MAX_STATES = 50_000


class _Parser:
    """Turns an expression into nested tuples: ("set", bytes), ("cat", parts), ("alt", parts), ("repeat", part, low, high)."""

    def __init__(self, pattern: str, fold: bool):
        self.rest, self.fold = pattern, fold

    def take(self) -> str:
        char, self.rest = self.rest[0], self.rest[1:]
        return char

    def alternatives(self):
        parts = [self.sequence()]
        while self.rest[:1] == "|":
            self.take()
            parts.append(self.sequence())
        return parts[0] if len(parts) == 1 else ("alt", parts)

    def sequence(self):
        parts = []
        while self.rest and self.rest[0] not in "|)":
            parts.append(self.quantified())
        return ("cat", parts)

    def quantified(self):
        part = self.atom()
        while self.rest and self.rest[0] in "?*+{":
            sign = self.take()
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[sign]
            if sign == "{":
                bounds, self.rest = self.rest.split("}", 1)
                first, comma, last = bounds.partition(",")
                low, high = int(first), (int(last) if last else None) if comma else int(first)
            part = ("repeat", part, low, high)
        return part

    def atom(self):
        char = self.take()
        if char == "(":
            inner = self.alternatives()
            self.take()
            return inner
        if char == "[":
            return ("set", self.byte_class())
        return ("set", self.folded({self.escaped() if char == "\\" else ord(char)}))

    def escaped(self) -> int:
        char = self.take()
        if char != "x":
            return ord(char)
        code, self.rest = self.rest[:2], self.rest[2:]
        return int(code, 16)

    def byte_class(self) -> frozenset[int]:
        members: set[int] = set()
        while (char := self.take()) != "]":
            low = self.escaped() if char == "\\" else ord(char)
            high = low
            if self.rest[0] == "-" and self.rest[1] != "]":
                self.take()
                high = ord(self.take())
            members.update(range(low, high + 1))
        return self.folded(members)

    def folded(self, members: set[int]) -> frozenset[int]:
        if self.fold:
            members = members | {ord(chr(b).swapcase()) for b in members if chr(b).isascii() and chr(b).isalpha()}
        return frozenset(members)


def _reversed(node):
    kind = node[0]
    if kind == "set":
        return node
    if kind == "repeat":
        return ("repeat", _reversed(node[1]), *node[2:])
    parts = [_reversed(part) for part in node[1]]
    return (kind, parts[::-1] if kind == "cat" else parts)


class _States:
    """A nondeterministic automaton: free moves and moves on a set of bytes."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def new(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, node, start: int) -> int:
        """Attach ``node`` behind ``start``; returns its end state."""
        kind = node[0]
        if kind == "set":
            end = self.new()
            self.moves[start].append((node[1], end))
            return end
        if kind == "cat":
            for part in node[1]:
                start = self.add(part, start)
            return start
        if kind == "alt":
            end = self.new()
            for part in node[1]:
                self.free[self.add(part, start)].append(end)
            return end
        _, part, low, high = node
        for _ in range(low):
            start = self.add(part, start)
        if high is None:
            loop = self.new()
            self.free[start].append(loop)
            self.free[self.add(part, loop)].append(loop)
            return loop
        end = self.new()
        self.free[start].append(end)
        for _ in range(high - low):
            start = self.add(part, start)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for after in self.free[todo.pop()]:
                if after not in seen:
                    seen.add(after)
                    todo.append(after)
        return frozenset(seen)


class Automaton:
    """A minimal deterministic automaton for several expressions at once.

    ``steps[state + classes[byte]]`` is the next state. States from
    ``accepting`` on complete at least one expression; ``completes[state]``
    lists which. With ``search`` a match may start anywhere; state ``dead``
    can no longer match otherwise.
    """

    def __init__(self, patterns: Sequence[str], folds: Sequence[bool] | None = None, search: bool = False, backwards: bool = False):
        nfa = _States()
        start = nfa.new()
        ends = {}
        for number, pattern in enumerate(patterns):
            tree = _Parser(pattern, bool(folds and folds[number])).alternatives()
            first = nfa.new()
            nfa.free[start].append(first)
            ends[nfa.add(_reversed(tree) if backwards else tree, first)] = number
        self._build(nfa, start, ends, search)

    def _build(self, nfa: _States, start: int, ends: dict[int, int], search: bool) -> None:
        # Bytes that no move tells apart share a column of the transition array.
        sets = sorted({members for moves in nfa.moves for members, _ in moves}, key=sorted)
        signature = [tuple(byte in members for members in sets) for byte in range(256)]
        kinds = {sign: i for i, sign in enumerate(dict.fromkeys(signature))}
        sample = {kinds[sign]: byte for byte, sign in reversed(list(enumerate(signature)))}

        always = nfa.closure([start])
        known = {always: 0}
        queue, rows = [always], []
        for states in queue:
            row = []
            for kind in range(len(kinds)):
                reached = nfa.closure({end for s in states for members, end in nfa.moves[s] if sample[kind] in members})
                reached = reached | always if search else reached
                if reached not in known:
                    known[reached] = len(queue)
                    queue.append(reached)
                    if len(queue) > MAX_STATES:
                        raise ValueError(f"the expressions need more than {MAX_STATES} states")
                row.append(known[reached])
            rows.append(row)
        completed = [tuple(sorted({ends[s] for s in states if s in ends})) for states in queue]
        self._minimise(np.array(rows), completed, [kinds[sign] for sign in signature], known.get(frozenset()))

    def _minimise(self, table: np.ndarray, completed: list[tuple[int, ...]], classes: list[int], dead: int | None) -> None:
        """Merge states that no input can tell apart, and put accepting states last."""
        order = {done: i for i, done in enumerate(sorted(set(completed)))}
        block = np.array([order[done] for done in completed])
        while True:
            _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == block.max():
                break
            block = finer
        # np.unique sorts by the old block first, so states that complete nothing keep the lowest numbers.
        count, width = int(block.max()) + 1, table.shape[1]
        first = np.array([np.flatnonzero(block == b)[0] for b in range(count)])
        self.classes = bytes(classes)
        self.steps = (block[table[first]] * width).ravel().tolist()
        self.completes = {b * width: completed[first[b]] for b in range(count)}
        self.accepting = min((state for state, done in self.completes.items() if done), default=count * width)
        self.start = int(block[0]) * width
        self.dead = int(block[dead]) * width if dead is not None else -1

    def longest(self, data: bytes) -> tuple[int, bool]:
        """Length of the longest match at the start of ``data``, -1 if none; and whether more data could lengthen it."""
        state, steps, best = self.start, self.steps, 0 if self.start >= self.accepting else -1
        for at, kind in enumerate(data.translate(self.classes), 1):
            state = steps[state + kind]
            if state >= self.accepting:
                best = at
            elif state == self.dead:
                return best, False
        return best, True
