"""Find credentials in text with one automaton for all rules.

The regular expressions of all rules are compiled together: their syntax
trees become one nondeterministic automaton, subset construction makes it
deterministic, and merging equivalent states makes it minimal.  A text is then
read once, byte by byte, however many rules there are.  Where the automaton
accepts, the exact spans are read off the surrounding stretch of text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as op
from re import _parser as syntax

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least
    ``least`` characters.  Patterns consume ASCII only.  ``trigger`` is a
    shorter expression found inside every kept match; it defaults to the
    pattern and spares the automaton patterns that match ordinary words."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    trigger: str = ""


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20, trigger=r"AKIA[A-Z0-9]"),
    Rule("hex", r"[0-9a-f]+", 24, trigger=r"[0-9a-f]{24}"),
)

# Token formats that well-known services document for their own keys.
SERVICE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opusr]_[A-Za-z0-9]+", 40, trigger=r"gh[opusr]_"),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39, trigger=r"AIza"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20, trigger=r"xox[abprs]-"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", trigger=r"eyJ[A-Za-z0-9_-]"),
)

RULES = BASE_RULES + SERVICE_RULES

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class _Nfa:
    """States joined by free steps and by steps that consume one byte."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.steps: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.steps.append([])
        return len(self.free) - 1

    def add(self, tree, at: int, fold: bool = False) -> int:
        """Append a syntax tree behind state ``at``; returns its last state."""
        for kind, arg in tree:
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN):
                end = self.state()
                self.steps[at].append((_bytes_of(kind, arg, fold), end))
                at = end
            elif kind is op.SUBPATTERN:
                _, on, _, inner = arg
                at = self.add(inner, at, fold or bool(on & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for choice in arg[1]:
                    self.free[self.add(choice, at, fold)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                low, high, inner = arg
                for _ in range(low):
                    at = self.add(inner, at, fold)
                end = self.state()
                self.free[at].append(end)
                if high is op.MAXREPEAT:
                    self.free[self.add(inner, end, fold)].append(end)
                else:
                    for _ in range(high - low):
                        at = self.add(inner, at, fold)
                        self.free[at].append(end)
                at = end
            else:
                raise ValueError(f"rules cannot use {kind}")
        return at

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(seen)


def _bytes_of(kind, arg, fold: bool) -> frozenset[int]:
    """The bytes that one character of a pattern stands for."""
    items = arg if kind is op.IN else [(op.LITERAL, arg)]
    negated, found = kind is op.NOT_LITERAL, set()
    for what, value in items:
        if what is op.NEGATE:
            negated = True
        elif what is op.LITERAL:
            found.add(value)
        elif what is op.RANGE:
            found.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"rules cannot use {what} in a set")
    if fold:
        found |= {ord(c) for b in found if b < 128 for c in chr(b).lower() + chr(b).upper()}
    return frozenset(set(range(256)) - found if negated else found)


class Automaton:
    """The minimal deterministic automaton that accepts wherever a trigger of
    any rule ends.  ``transitions[state, byte]`` is the next state."""

    def __init__(self, rules: Sequence[Rule], arrays: tuple[np.ndarray, np.ndarray] | None = None) -> None:
        self.transitions, self.accepts = arrays or compiled(rules)
        # Rows that point at each other: following a byte is one list lookup.
        rows: list[list] = [[] for _ in self.accepts]
        for row, targets in zip(rows, self.transitions.tolist(), strict=True):
            row.extend(None if self.accepts[t] else rows[t] for t in targets)
        self._start = rows[0]
        self.rules = [(rule, re.compile(rule.pattern.encode())) for rule in rules]
        whole = _Nfa()
        for rule in rules:
            whole.add(syntax.parse(rule.pattern), whole.state())
        self.alphabet = frozenset(b for steps in whole.steps for used, _ in steps for b in used)
        self._border = re.compile(b"[^" + b"".join(b"\\x%02x" % b for b in sorted(self.alphabet)) + b"]")

    def __reduce__(self):
        """Travels to executors as its arrays, so rules are compiled once."""
        return Automaton, ([rule for rule, _ in self.rules], (self.transitions, self.accepts))

    def stretches(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Stretches of ``data`` that hold a trigger, cut at bytes that no rule
        can consume, so that every match lies in one stretch."""
        at = 0
        while at < len(data):
            row, rest = self._start, iter(data[at:] if at else data)
            for byte in rest:
                row = row[byte]
                if row is None:
                    break
            else:
                return
            hit = len(data) - rest.__length_hint__()
            begin = hit
            while begin > at and data[begin - 1] in self.alphabet:
                begin -= 1
            border = self._border.search(data, hit)
            at = border.start() if border else len(data)
            yield begin, at

    def spans(self, data: bytes) -> list[dict]:
        """All secrets in UTF-8 text, by start and then in the order of the
        rules; positions count code points and ends are exclusive."""
        found = []
        for begin, end in self.stretches(data):
            before = len(data[:begin].decode("utf-8", "replace"))
            for order, (rule, pattern) in enumerate(self.rules):
                for m in pattern.finditer(data, begin, end):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found.append((before + m.start() - begin, order, rule.kind, before + m.end() - begin))
        return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def compiled(rules: Sequence[Rule]) -> tuple[np.ndarray, np.ndarray]:
    """Transition array and accepting states for the triggers of all rules."""
    nfa = _Nfa()
    start = nfa.state()
    ends = {nfa.add(syntax.parse(rule.trigger or rule.pattern), start) for rule in rules}
    return _minimal(*_deterministic(nfa, start, ends))


def _deterministic(nfa: _Nfa, start: int, ends: set[int]) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction.  A match may begin at every byte, so each subset
    also holds the start.  Bytes that no step tells apart share a column."""
    sets = list({used for steps in nfa.steps for used, _ in steps})
    likes: dict[tuple[bool, ...], int] = {}
    column = [likes.setdefault(tuple(byte in used for used in sets), len(likes)) for byte in range(256)]
    sample = [column.index(k) for k in range(len(likes))]

    first = nfa.closure([start])
    number, order, table = {first: 0}, [first], []
    closed: dict[frozenset[int], frozenset[int]] = {}
    for subset in order:
        steps = [step for state in subset for step in nfa.steps[state]]
        row = []
        for byte in sample:
            raw = frozenset(target for used, target in steps if byte in used)
            if raw not in closed:
                closed[raw] = nfa.closure(raw | {start})
            nxt = closed[raw]
            if nxt not in number:
                number[nxt] = len(order)
                order.append(nxt)
            row.append(number[nxt])
        table.append(row)
    return np.array(table)[:, column], np.array([bool(subset & ends) for subset in order])


def _minimal(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input can tell apart, keeping the start first."""
    part, parts = accepts.astype(int), 0
    while part.max() + 1 > parts:
        parts = part.max() + 1
        part = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].ravel()
    _, one, part = np.unique(part, return_index=True, return_inverse=True)
    place = np.argsort(np.argsort(one))  # by first member, so the start stays 0
    one = np.sort(one)
    return place[part][table[one]], accepts[one]


def secret_spans(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Every secret in a text column as an array of (kind, start, end).

    Matches of one rule are leftmost and do not overlap; different rules may
    overlap.  Null and empty texts give an empty array.  Texts are read whole,
    one at a time, so memory is bounded by an Arrow batch.
    """
    spans = Automaton(rules).spans

    @F.arrow_udf(returnType=SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([spans(x.as_buffer().to_pybytes()) if x.is_valid else [] for x in texts.cast(pa.binary())], _ARROW_SPANS)

    return scan(text)
