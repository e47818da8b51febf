"""Secrets in text: one automaton for all rules.

The rules' regular expressions are compiled together, by subset construction
and minimisation, into one table of transitions.  A single pass over the bytes
then tells which rules a document holds.  Many stretches of text advance side
by side: a byte that leads every state back to the start separates them, so
nothing is missed at a boundary.  Only documents with a hit are read again, to
get the exact spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.textbytes import blocks, utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    ``pattern`` finds candidates, leftmost and longest; those whose ``value``
    group is shorter than ``least`` are dropped.  The automaton looks for
    ``presence``, which matches somewhere in every find; it may ask for fewer
    characters, which keeps the automaton small.
    """

    kind: str
    pattern: str
    presence: str
    least: int = 1
    value: int = 0


_ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
_VALUE = "[A-Za-z0-9+/_.=-]"

#: A key may stand in a quoted or escaped text: what can be between its lines.
_GAP = r"""(?:[\s>#*|"',]|\\[nrt])"""
_KEY_NAME = "[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
#: From the first line to the last one; without that, as far as header fields and base64 lines go.
_PRIVATE_KEY = (
    f"-----BEGIN {_KEY_NAME}(?:"
    f"(?:(?!-----BEGIN )[\\s\\S])*?-----END {_KEY_NAME}"
    f"|(?:(?:{_GAP}*+[A-Z][A-Za-z-]*:\\x20[^\\n\\\\]*+)*+"
    f"(?:{_GAP}++[A-Za-z0-9+/=]{{16,}}+)++(?:{_GAP}++[A-Za-z0-9+/=]++(?=[\\s\\\\\"']*(?:\\n|\\\\n|\\Z))){{0,2}}+)?)"
)

#: Characters of a name or password within an address; others stand there in encoded form.
_LOGIN = "[A-Za-z0-9._~%!$&*+=-]"
#: How the keys of chat, payment, search, package and mail services begin.
_SERVICE = "xox[abeoprs]-|[rs]k_live_|AIza|glpat-|npm_|SG[.]"

BASE_RULES = (
    Rule("assign", f"{_ASSIGNED}({_VALUE}+)", f"{_ASSIGNED}{_VALUE}{{4}}", 8, 2),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{4}", 16),
    Rule("hex", "[0-9a-f]+", "[0-9a-f]{16}", 32),
)
RULES = BASE_RULES + (
    Rule("private_key", _PRIVATE_KEY, "-----BEGIN "),
    Rule("code_host", "gh[oprsu]_[A-Za-z0-9]+|github_pat_[A-Za-z0-9_]+", "gh[oprsu]_[A-Za-z0-9]{4}|github_pat_[A-Za-z0-9_]{4}", 40),
    Rule("service_key", f"(?<![A-Za-z0-9])(?:{_SERVICE})([A-Za-z0-9_.-]+)", _SERVICE, 20, 1),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*", "eyJ", 30),
    Rule("address_login", f"(?<=://){_LOGIN}*:({_LOGIN}+)(?=@)", f"://{_LOGIN}*:{_LOGIN}+@", 4, 1),
)


class _Graph:
    """A nondeterministic automaton over bytes; ``free`` moves read nothing."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.reads: dict[int, tuple[frozenset[int], int]] = {}

    def state(self) -> int:
        self.free.append([])
        return len(self.free) - 1

    def read(self, at: int, symbols: frozenset[int]) -> int:
        gate, end = self.state(), self.state()
        self.free[at].append(gate)
        self.reads[gate] = (symbols, end)
        return end

    def add(self, at: int, items, fold: bool = False) -> int:
        """Append a parsed expression behind state ``at``; returns its last state."""
        for kind, value in items:
            if kind in (op.LITERAL, op.IN):
                at = self.read(at, _symbols(value if kind is op.IN else [(kind, value)], fold))
            elif kind is op.SUBPATTERN:
                at = self.add(at, value[3], fold or bool(value[1] & re.I))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(at, branch, fold)].append(end)
                at = end
            elif kind is op.MAX_REPEAT:
                at = self.repeat(at, *value, fold)
            else:
                raise ValueError(f"rules can't use {kind}")
        return at

    def repeat(self, at: int, least: int, most: int, items, fold: bool) -> int:
        for _ in range(least):
            at = self.add(at, items, fold)
        end = self.state()
        self.free[at].append(end)
        if most is op.MAXREPEAT:
            self.free[self.add(end, items, fold)].append(end)
            return end
        for _ in range(most - least):
            at = self.add(at, items, fold)
            self.free[at].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            new = [s for s in self.free[todo.pop()] if s not in seen]
            seen.update(new)
            todo += new
        return frozenset(seen)


def _symbols(items, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    for kind, value in items:
        if kind not in (op.LITERAL, op.RANGE):
            raise ValueError(f"rules can't use {kind} in a set")
        found.update([value] if kind is op.LITERAL else range(value[0], value[1] + 1))
    if max(found) > 127:
        raise ValueError("rules are ASCII")
    return frozenset(found | {ord(c) for s in found for c in chr(s).lower() + chr(s).upper()} if fold else found)


@dataclass(frozen=True)
class Automaton:
    """``step[256 * state + byte]`` is the next state, 0 the start.

    ``hits`` has a bit for each rule that is found on reaching a state;
    ``resets`` marks the bytes that lead from every state to the start.
    """

    step: np.ndarray
    hits: np.ndarray
    resets: np.ndarray


def build_automaton(patterns: list[str]) -> Automaton:
    """One minimal deterministic automaton that finds all patterns, wherever they start."""
    graph = _Graph()
    start = graph.state()
    ends = [graph.add(start, _parser.parse(p)) for p in patterns]
    kinds: dict[tuple[bool, ...], list[int]] = {}
    for byte in range(256):  # bytes that no rule tells apart share a column
        kinds.setdefault(tuple(byte in s for s, _ in graph.reads.values()), []).append(byte)
    columns = list(kinds.values())

    first = graph.closure({start})
    numbers, todo, rows = {first: 0}, [first], []
    for states in todo:  # grows as new subsets turn up
        row = []
        for column in columns:
            met = {graph.reads[s][1] for s in states if s in graph.reads and column[0] in graph.reads[s][0]}
            after = graph.closure(met | {start})
            if after not in numbers:
                numbers[after] = len(numbers)
                todo.append(after)
            row.append(numbers[after])
        rows.append(row)
    table = np.array(rows)
    hits = np.array([sum(1 << k for k, end in enumerate(ends) if end in states) for states in todo])

    groups, count = np.unique(hits, return_inverse=True)[1], 0
    while count != groups.max() + 1:  # split groups of states until their members move alike
        count = groups.max() + 1
        groups = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].reshape(-1)
    order = np.argsort(np.unique(groups, return_index=True)[1])  # the start keeps number 0
    renamed = np.argsort(order)[groups]
    members = np.unique(renamed, return_index=True)[1]
    step = np.zeros((len(members), 256), np.int32)
    for k, column in enumerate(columns):
        step[:, column] = renamed[table[members, k]][:, None]
    return Automaton(step.reshape(-1), hits[members].astype(np.uint8 if len(patterns) <= 8 else np.int64), (step == 0).all(axis=0))


def rules_present(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row, the bits of the rules that its bytes hold."""
    found = np.zeros(len(offsets) - 1, automaton.hits.dtype)
    if not len(data):
        return found
    cuts = np.union1d(np.flatnonzero(automaton.resets[data]) + 1, offsets)
    starts, lengths = cuts[:-1], np.diff(cuts)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right")  # stretches that have a byte k
    state, seen = np.zeros(len(starts), np.int32), np.zeros(len(starts), found.dtype)
    side_by_side = int(np.searchsorted(-alive, -32, "right"))
    for k, n in enumerate(alive[:side_by_side].tolist()):
        state[:n] = automaton.step[state[:n] * 256 + data[starts[:n] + k]]
        seen[:n] |= automaton.hits[state[:n]]
    if side_by_side < len(alive):  # the few longest stretches go on one by one
        step, hits = automaton.step.tolist(), automaton.hits.tolist()
        for lane in range(alive[side_by_side]):
            at, bits = int(state[lane]), int(seen[lane])
            for byte in data[starts[lane] + side_by_side : starts[lane] + lengths[lane]].tobytes():
                at = step[256 * at + byte]
                bits |= hits[at]
            seen[lane] = bits
    hit = np.flatnonzero(seen)
    np.bitwise_or.at(found, np.searchsorted(offsets, starts[hit], "right") - 1, seen[hit])
    return found


def find_spans(text: str, rules: list[Rule]) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each rule's finds in code points, by start and then rule order."""
    spans = [
        (m.start(), k, m.end(), rule.kind)
        for k, rule in enumerate(rules)
        for m in re.finditer(rule.pattern, text, re.A)
        if m.end(rule.value) - m.start(rule.value) >= rule.least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every document.

    Returns one row per row of ``docs``: the id and ``found``, an array of
    (kind, start, end) with positions in code points, end exclusive, ordered by
    start and then by rule.  A null or empty text has none.  Repeated rows are
    scanned each on its own, and other columns are ignored.
    """
    automaton = build_automaton([r.presence for r in rules])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            found: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
            for row, part, edges in blocks(data, offsets, 1 << 22):
                bits = rules_present(automaton, part, edges)
                for k in np.flatnonzero(bits).tolist():
                    text = part[edges[k] : edges[k + 1]].tobytes().decode()
                    spans = find_spans(text, [r for n, r in enumerate(rules) if bits[k] >> n & 1])
                    found[row + k] = [{"kind": kind, "start": start, "end": end} for start, end, kind in spans]
            yield pa.record_batch([batch.column(0), pa.array(found, kinds)], ["id", "found"])

    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, found array<struct<kind:string,start:bigint,end:bigint>>")
    return out.withColumnRenamed("id", id_col)

