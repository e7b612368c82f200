"""Many regular expressions compiled into one deterministic byte automaton."""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser

import numpy as np

# Lanes below this number are finished one by one.
FEW_LANES = 24


def _members(items, fold: bool) -> frozenset[int]:
    """Byte values of a character set; only ASCII may appear in a rule."""
    found: set[int] = set()
    for kind, value in items:
        if kind is op.LITERAL:
            found.add(value)
        elif kind is op.RANGE:
            found |= set(range(value[0], value[1] + 1))
        elif kind is not op.NEGATE:
            raise ValueError(f"not supported in a rule: {kind}")
    if fold:
        found |= {ord(chr(c).swapcase()) for c in found if chr(c).isascii() and chr(c).isalpha()}
    return frozenset(range(256)) - found if items[0][0] is op.NEGATE else frozenset(found)


class _Graph:
    """A non-deterministic automaton: byte steps and free steps between states."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree, at: int, fold: bool) -> int:
        """Append a parsed expression after state ``at``; returns its last state."""
        for kind, value in tree:
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.steps[at].append((_members(value if kind is op.IN else [(kind, value)], fold), end))
            elif kind is op.SUBPATTERN:
                end = self.add(value[3], at, (fold or bool(value[1] & re.I)) and not value[2] & re.I)
            elif kind is op.BRANCH:
                end = self.state()
                for option in value[1]:
                    self.free[self.add(option, at, fold)].append(end)
            elif kind is op.MAX_REPEAT:
                least, most, part = value
                for _ in range(least):
                    at = self.add(part, at, fold)
                end = self.state()
                self.free[at].append(end)
                if most is op.MAXREPEAT:
                    self.free[self.add(part, end, fold)].append(end)
                else:
                    for _ in range(most - least):
                        at = self.add(part, at, fold)
                        self.free[at].append(end)
            else:
                raise ValueError(f"not supported in a rule: {kind}")
            at = end
        return at

    def closed(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


class Automaton:
    """Finds which of up to 62 rules match anywhere in a text, in one pass over its bytes.

    ``table[state, kind of byte]`` is the next state and ``rules[state]`` has a
    bit for each rule that a match of ends there. Bytes that no rule tells
    apart are one kind. Rules may use ASCII literals, sets, groups, branches,
    greedy repeats and ``(?i:...)``.
    """

    def __init__(self, patterns: list[str]) -> None:
        graph = _Graph()
        start = graph.state()
        ends = {}
        for k, pattern in enumerate(patterns):
            first = graph.state()
            graph.free[start].append(first)
            ends[graph.add(_parser.parse(pattern), first, False)] = 1 << k
        sets = {members for steps in graph.steps for members, _ in steps}
        looks = [tuple(b in s for s in sets) for b in range(256)]
        kinds = {look: k for k, look in enumerate(dict.fromkeys(looks))}
        self.kind = np.array([kinds[x] for x in looks], np.uint8)
        sample = [looks.index(look) for look in kinds]
        self._build(graph, start, ends, sample)

    def _build(self, graph: _Graph, start: int, ends: dict[int, int], sample: list[int]) -> None:
        """Subset construction: a state for each reachable set of graph states."""
        begin = graph.closed([start])
        number, todo, table = {begin: 0}, [begin], []
        while len(table) < len(todo):
            now, row = todo[len(table)], []
            steps = [x for s in now for x in graph.steps[s]]
            for byte in sample:
                to = graph.closed({start, *(t for members, t in steps if byte in members)})  # a match may begin anywhere
                if to not in number:
                    number[to] = len(todo)
                    todo.append(to)
                row.append(number[to])
            table.append(row)
        self._minimise(np.array(table), np.array([sum(ends.get(s, 0) for s in x) for x in todo], np.int64))

    def _minimise(self, table: np.ndarray, rules: np.ndarray) -> None:
        """Merge states that no continuation tells apart: split groups until their steps agree."""
        _, group = np.unique(rules, return_inverse=True)
        while True:
            _, first, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.ravel()
            if finer.max() == group.max():
                break
            group = finer
        self.table, self.rules, self.start = finer[table[first]].astype(np.int32), rules[first], int(finer[0])
        # A kind of byte after which nothing before it matters: texts can be cut there.
        self.resets = (self.table == self.start).all(axis=0)

    def scan(self, texts: list[bytes]) -> np.ndarray:
        """The bits of the rules that match in each text.

        Texts are cut after line ends, if those reset the automaton, and all
        the pieces advance together, one byte at a time.
        """
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        if not self.resets[self.kind[10]]:
            raise ValueError("no rule may match across lines")
        stops = np.flatnonzero(data == 10)
        starts = np.concatenate([[0], stops[:-1] + 1])
        owner = np.searchsorted(np.cumsum([len(x) + 1 for x in texts]), starts, "right")
        order = np.argsort(starts - stops, kind="stable")  # the longest first
        starts, lengths, owner = starts[order], (stops - starts)[order], owner[order]
        kinds, flat, width = self.kind[data], self.table.ravel(), self.table.shape[1]
        state, seen = np.full(len(starts), self.start, np.int32), np.zeros(len(starts), np.int64)
        active, step = np.searchsorted(-lengths, 0), 0
        while active > FEW_LANES:
            now = flat[state[:active] * width + kinds[starts[:active] + step]]
            state[:active] = now
            seen[:active] |= self.rules[now]
            step += 1
            active = np.searchsorted(-lengths[:active], -step)
        rows, rules = self.table.tolist(), self.rules.tolist()
        for lane in range(active):
            s, mask = int(state[lane]), 0
            for k in kinds[starts[lane] + step:starts[lane] + lengths[lane]].tobytes():
                s = rows[s][k]
                mask |= rules[s]
            seen[lane] |= mask
        found = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(found, owner, seen)
        return found
