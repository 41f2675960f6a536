"""Finds secrets in texts with one automaton for all rules.

Every rule has a regular expression. The automaton is built from all of them
together: each expression becomes a small nondeterministic automaton, subset
construction merges them, and states that behave alike are joined. Its
transition table then reads each text byte once, whatever the number of rules,
and tells which rules have a match somewhere in the text. Many stretches of text
are read side by side with NumPy. Where a rule has a match, its expression gives
the exact places.

Defined cases: a null or empty text has no secrets; places are code points, the
end exclusive; repeated rows are searched alike; rows with a null id are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.words import text_blocks, text_bytes


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right; ``least`` is the length that group ``group`` needs.

    ``sign`` is an expression that every match of that length contains. It is
    what the automaton looks for, so it may stop before a long match ends.
    """

    kind: str
    pattern: str
    sign: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = re.finditer(self.pattern, text, re.ASCII | (re.IGNORECASE if self.any_case else 0))
        return [m.span() for m in found if len(m[self.group]) >= self.least]


_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]%s)"""
#: The first three are the base rules, in the order in which equal places are listed.
RULES = (
    # The value's letters are in either case anyway, so the whole expression may ignore case.
    Rule("assign", _ASSIGN % "+", _ASSIGN % "{8}", 8, 2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{12}", 16),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{32}", 32),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}", r"gh[pousr]_[A-Za-z0-9]"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"xox[abprs]-[A-Za-z0-9]"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", r"eyJ[A-Za-z0-9_-]"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", r"-----BEGIN [A-Z]"),
)


class _Nfa:
    """Nondeterministic automaton over bytes, built from parsed expressions."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[np.ndarray, int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def byte_set(self, kind: object, value: object, any_case: bool) -> np.ndarray:
        chosen = np.zeros(256, bool)
        if kind is op.LITERAL:
            chosen[value] = True
        elif kind is op.IN:
            for k, v in value:
                chosen[v if k is op.LITERAL else slice(v[0], v[1] + 1)] = True
        else:
            raise ValueError(f"a rule uses {kind}, which the automaton does not know")
        if any_case:
            upper, lower = slice(65, 91), slice(97, 123)
            chosen[upper] = chosen[lower] = chosen[upper] | chosen[lower]
        return chosen

    def add(self, parsed: object, start: int, any_case: bool) -> int:
        """Adds a parsed expression after state ``start``; returns its end state."""
        for kind, value in parsed:
            if kind is op.SUBPATTERN:
                start = self.add(value[3], start, any_case)
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, any_case)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                low, high, inner = value
                for _ in range(low):
                    start = self.add(inner, start, any_case)
                if high is op.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, any_case)].append(loop)
                    start = loop
                else:
                    end = self.state()
                    self.free[start].append(end)
                    for _ in range(high - low):
                        start = self.add(inner, start, any_case)
                        self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.steps[start].append((self.byte_set(kind, value, any_case), end))
                start = end
        return start

    def reach(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


@dataclass
class Automaton:
    """``table[state, byte class]`` is the next state; ``found[state]`` has a bit per rule; state 0 starts."""

    classes: np.ndarray
    table: np.ndarray
    found: np.ndarray

    @property
    def resets(self) -> np.ndarray:
        """Bytes after which every state is the start state: a text may be cut there."""
        return (self.table == 0).all(axis=0)[self.classes]


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """One minimal automaton that finds, at any place, the sign of every rule."""
    nfa = _Nfa()
    start, ends = nfa.state(), {}
    for bit, rule in enumerate(rules):
        ends[nfa.add(_parser.parse(rule.sign), start, rule.any_case)] = 1 << bit
    sets = np.array([chosen for steps in nfa.steps for chosen, _ in steps])
    _, sample, classes = np.unique(sets, axis=1, return_index=True, return_inverse=True)
    first = nfa.reach({start})
    number, todo, rows, found = {first: 0}, [first], [], []
    for current in todo:  # grows while it is read
        found.append(sum({ends[s] for s in current if s in ends}))
        row = []
        for byte in sample:
            after = nfa.reach({start} | {to for s in current for chosen, to in nfa.steps[s] if chosen[byte]})
            if after not in number:
                number[after] = len(todo)
                todo.append(after)
            row.append(number[after])
        rows.append(row)
    return _minimal(classes.reshape(-1), np.array(rows), np.array(found))


def _minimal(classes: np.ndarray, table: np.ndarray, found: np.ndarray) -> Automaton:
    """Joins states that no further input can tell apart."""
    group = np.unique(found, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == group.max():
            break
        group = finer
    first_seen = np.unique(group, return_index=True)[1]
    rank = np.argsort(np.argsort(first_seen))  # state 0 stays first
    keep = np.sort(first_seen)
    return Automaton(classes, rank[group][table[keep]].astype(np.int32), found[keep])


def scan(texts: pa.Array, automaton: Automaton, stretch: int = 1024) -> np.ndarray:
    """For each text, the bits of the rules whose sign it contains."""
    data, bounds = text_bytes(texts)
    hits = np.zeros(len(bounds) - 1, np.int64)
    if not len(data):
        return hits
    cuts = np.flatnonzero(automaton.resets[data]) + 1
    wanted = np.searchsorted(cuts, np.arange(stretch, len(data), stretch))
    starts = np.unique(np.concatenate([bounds[:-1], cuts[wanted[wanted < len(cuts)]]]))
    starts = starts[starts < len(data)]
    sizes = np.diff(np.append(starts, len(data)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    width = automaton.table.shape[1]
    table, byte_class = automaton.table.ravel() * width, automaton.classes[data].astype(np.int32)
    state, bits = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int64)
    found = np.repeat(automaton.found, width)
    live = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
    for i, n in enumerate(live):
        state[:n] = table[state[:n] + byte_class[starts[:n] + i]]
        bits[:n] |= found[state[:n]]
    np.bitwise_or.at(hits, np.searchsorted(bounds, starts, side="right") - 1, bits)
    return hits


def find(texts: pa.Array, automaton: Automaton, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """For each text its secrets as (start, rule number, end), in order."""
    out: list[list[tuple[int, int, int]]] = []
    for i, bits in enumerate(scan(texts, automaton).tolist()):
        spans = []
        if bits:
            text = texts[i].as_py()
            spans = [(a, k, b) for k, rule in enumerate(rules) if bits >> k & 1 for a, b in rule.spans(text)]
        out.append(sorted(spans))
    return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every document's secrets: doc_id and an array of (kind, start, end), in one pass without a shuffle."""
    automaton = compile_rules(rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in text_blocks(batches):
            found = find(batch.column("text"), automaton, rules)
            rows = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans] for spans in found]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "secrets": pa.array(rows, kind)})

    schema = "doc_id bigint, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base rules, all places, and a digest of the base places."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = [r.kind for r in RULES[:3]]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
