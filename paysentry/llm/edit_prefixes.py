"""Strings that grow at the end, share their prefixes, and are compared without being written out.

A string is a node that links to the string without its last character. Equal
strings are one node, found by rolling hash and verified, so two strings part
where their ancestors do: binary lifting finds that place in logarithmic time.
"""

from __future__ import annotations

_BASE, _MODULUS = 257, (1 << 61) - 1


class Prefixes:
    """A growing set of strings; 0 is the empty one."""

    def __init__(self) -> None:
        self._last = [""]
        self._length = [0]
        self._hash = [0]
        # The ancestors 1, 2, 4, ... characters shorter.
        self._up: list[list[int]] = [[]]
        self._known: dict[int, int] = {}

    def append(self, node: int, text: str) -> int:
        """The string ``node`` with ``text`` at its end."""
        for char in text:
            hashed = place = (self._hash[node] * _BASE + ord(char)) % _MODULUS
            while (found := self._known.get(place)) is not None:
                if self._last[found] == char and self._up[found][0] == node:
                    break
                # Another string with this hash: look in the next place.
                place += 1
            if found is None:
                found = self._known[place] = len(self._last)
                up = [node]
                while len(self._up[up[-1]]) >= len(up):
                    up.append(self._up[up[-1]][len(up) - 1])
                self._last.append(char)
                self._length.append(self._length[node] + 1)
                self._hash.append(hashed)
                self._up.append(up)
            node = found
        return node

    def _shorten(self, node: int, length: int) -> int:
        while (excess := self._length[node] - length) > 0:
            node = self._up[node][excess.bit_length() - 1]
        return node

    def least(self, nodes: list[int]) -> int:
        """The first string in character order; a prefix comes before what it begins."""
        best = nodes[0]
        for other in nodes[1:]:
            length = min(self._length[best], self._length[other])
            a, b = self._shorten(best, length), self._shorten(other, length)
            if a == b:
                best = best if self._length[best] == length else other
                continue
            for k in reversed(range(len(self._up[a]))):
                if k < len(self._up[a]) and self._up[a][k] != self._up[b][k]:
                    a, b = self._up[a][k], self._up[b][k]
            best = best if self._last[a] < self._last[b] else other
        return best

    def text(self, node: int) -> str:
        chars = []
        while node:
            chars.append(self._last[node])
            node = self._up[node][0]
        return "".join(reversed(chars))
