"""One deterministic automaton for many patterns, run backwards over bytes.

The patterns (a small regular-expression subset) are reversed, joined into one
nondeterministic automaton, made deterministic by subset construction and
minimised. Reading a text from its end, the automaton reaches an accepting
state exactly at the positions where a match of some pattern begins, so one
pass finds the starts of all patterns.

Supported syntax: literals, \\xHH and other escaped characters, [classes] with
ranges, (groups), |, and the repeats ? * + {n} {n,} {n,m}.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

_TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|\[(?:\\.|[^\]\\])+\]|.", re.S)


def _byte(token: str) -> int:
    return int(token[2:], 16) if token.startswith("\\x") else ord(token[-1])


def _class_bytes(body: str) -> frozenset[int]:
    items = [_byte(t) if t != "-" else "-" for t in re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|.", body, re.S)]
    found, i = set(), 0
    while i < len(items):
        if i + 2 < len(items) and items[i + 1] == "-":
            found |= set(range(items[i], items[i + 2] + 1))
            i += 3
        else:
            found.add(ord("-") if items[i] == "-" else items[i])
            i += 1
    return frozenset(found)


class _Nfa:
    """States with empty moves and byte-set moves, built for reversed patterns."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[tuple[frozenset[int], int] | None] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append(None)
        return len(self.empty) - 1

    def add(self, pattern: str, any_case: bool) -> tuple[int, int]:
        tokens = _TOKEN.findall(pattern)
        tree, rest = self._choice(tokens, any_case)
        if rest:
            raise ValueError(f"unbalanced pattern: {pattern}")
        start = self.state()
        return start, self._build(tree, start)

    def _choice(self, tokens: list[str], any_case: bool):
        options, sequence = [], []
        while tokens and tokens[0] != ")":
            token = tokens.pop(0)
            if token == "|":
                options.append(sequence)
                sequence = []
            elif token == "(":
                inner, tokens = self._choice(tokens, any_case)
                tokens.pop(0)
                sequence.append(inner)
            elif token in ("?", "*", "+") or (token[0] == "{" and len(token) > 1):
                low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(token) or self._bounds(token)
                sequence.append(("repeat", sequence.pop(), low, high))
            else:
                found = _class_bytes(token[1:-1]) if token[0] == "[" and len(token) > 1 else frozenset([_byte(token)])
                if any_case:
                    found |= {b ^ 32 for b in found if chr(b).isascii() and chr(b).isalpha()}
                sequence.append(("bytes", found))
        return ("choice", [*options, sequence]), tokens

    @staticmethod
    def _bounds(token: str) -> tuple[int, int | None]:
        low, comma, high = token[1:-1].partition(",")
        return int(low), int(high) if high else (None if comma else int(low))

    def _build(self, node, start: int) -> int:
        """Add a node's reversed states after `start`; return its last state."""
        if node[0] == "bytes":
            end = self.state()
            self.moves[start] = (node[1], end)
            return end
        if node[0] == "choice":
            end = self.state()
            for option in node[1]:
                at = self.state()
                self.empty[start].append(at)
                for part in reversed(option):
                    at = self._join(self._build(part, at))
                self.empty[at].append(end)
            return end
        _, inner, low, high = node
        at = start
        for _ in range(low):
            at = self._join(self._build(inner, at))
        if high is None:
            loop = self._join(at)
            self.empty[self._build(inner, loop)].append(loop)
            return self._join(loop)
        end = self.state()
        for _ in range(high - low):
            self.empty[at].append(end)
            at = self._join(self._build(inner, self._join(at)))
        self.empty[at].append(end)
        return end

    def _join(self, at: int) -> int:
        new = self.state()
        self.empty[at].append(new)
        return new

    def closure(self, states: set[int]) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for target in self.empty[todo.pop()]:
                if target not in found:
                    found.add(target)
                    todo.append(target)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """`moves[state + class]` is the next state; states count in steps of `width`.

    States from `accepting` on mark a start; `kinds[state]` lists the patterns
    that begin there.
    """

    classes: bytes
    width: int
    moves: tuple[int, ...]
    first: int
    accepting: int
    kinds: dict[int, tuple[int, ...]]

    def starts(self, data: bytes) -> list[tuple[int, tuple[int, ...]]]:
        """(position, patterns) of every match start, in ascending order."""
        moves, accepting, state, hits = self.moves, self.accepting, self.first, []
        for read, symbol in enumerate(data.translate(self.classes)[::-1], 1):
            state = moves[state + symbol]
            if state >= accepting:
                hits.append((read, state))
        return [(len(data) - read, self.kinds[state]) for read, state in reversed(hits)]


def _subsets(nfa: _Nfa, begin: frozenset[int], samples: list[int]) -> tuple[dict, list[list[int]]]:
    ids, table, todo = {begin: 0}, [], [begin]
    for subset in todo:
        row = []
        moving = [nfa.moves[s] for s in subset if nfa.moves[s]]
        for byte in samples:
            target = nfa.closure({end for found, end in moving if byte in found}) | begin
            if target not in ids:
                ids[target] = len(ids)
                todo.append(target)
            row.append(ids[target])
        table.append(row)
    return ids, table


def _minimised(table: list[list[int]], marks: list[tuple[int, ...]]) -> list[int]:
    """The block of every state, splitting blocks until their moves agree."""
    blocks, count = [sorted(set(marks)).index(m) for m in marks], len(set(marks))
    while True:
        keys = [(blocks[s], *(blocks[t] for t in row)) for s, row in enumerate(table)]
        numbers = {key: n for n, key in enumerate(dict.fromkeys(keys))}
        blocks = [numbers[key] for key in keys]
        if len(numbers) == count:
            return blocks
        count = len(numbers)


def compile_patterns(patterns: list[tuple[str, bool]]) -> Automaton:
    """The minimal automaton of (pattern, letters in either case) pairs."""
    nfa = _Nfa()
    ends = [nfa.add(pattern, any_case) for pattern, any_case in patterns]
    sets = {found for move in nfa.moves if move for found in [move[0]]}
    signatures = [tuple(byte in found for found in sets) for byte in range(256)]
    numbers = {signature: n for n, signature in enumerate(dict.fromkeys(signatures))}
    samples = [signatures.index(signature) for signature in numbers]
    ids, table = _subsets(nfa, nfa.closure({start for start, _ in ends}), samples)
    marks = [tuple(k for k, (_, end) in enumerate(ends) if end in subset) for subset in ids]
    blocks = _minimised(table, marks)
    members = {block: state for state, block in reversed(list(enumerate(blocks)))}
    order = sorted(members, key=lambda block: (bool(marks[members[block]]), block))
    width = len(samples)
    place = {block: n * width for n, block in enumerate(order)}
    return Automaton(
        bytes(numbers[signature] for signature in signatures),
        width,
        tuple(place[blocks[target]] for block in order for target in table[members[block]]),
        place[blocks[0]],
        width * sum(not marks[members[block]] for block in order),
        {place[block]: marks[members[block]] for block in order if marks[members[block]]},
    )
