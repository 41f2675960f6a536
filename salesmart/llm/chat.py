"""Formats conversations with a template and finds the text that counts for the loss.

The template is a black box: a function from turns to one string. It is rendered
for successive turn prefixes, and each output is compared with the one before:
what was added is the new turn's span. Rendering the same prefix with the new
turn left open, and with an empty text, shows where the text itself lies in that
span. If an output does not begin with the output before it, the template
rewrites earlier turns; the turn is then flagged and has no span.

``context`` is the number of earlier turns that a template may look at. It keeps
the work in proportion to the turns of a long conversation; None renders every
prefix whole.

Conversations are streamed turn by turn in sorted partitions, so none is held in
memory as a whole. Defined cases: a null role or text is empty; equal turn
numbers are ordered by role and text; rows of a null conversation form one.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
#: Called with the turns and whether the last one stays open, before its text.
Template = Callable[[list[Turn], bool], str]

_MARK = re.compile(r"<(\\*)\|")
_MARKED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    r"""Makes control strings ordinary text: ``<|`` becomes ``<\|``, and so on, reversibly."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _MARKED.sub(r"<\1|", text)


def marked_turns(turns: list[Turn], leave_open: bool) -> str:
    """A template that marks each turn's start, role and end."""
    parts = []
    for i, (role, text) in enumerate(turns):
        role = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        parts.append(f"<|im_start|>{role}\n")
        if not (leave_open and i == len(turns) - 1):
            parts.append(f"{escape(text)}<|im_end|>\n")
    return "".join(parts)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def spans(turns: Iterable[Turn], template: Template, context: int | None = None) -> Iterator[tuple[str, int, int, bool]]:
    """For each turn: what it adds to the output, where its text starts and ends in that, and whether it rewrites."""
    past: deque[Turn] = deque(maxlen=context)
    for role, text in turns:
        seen = list(past)
        before = template(seen, False) if seen else ""
        after = template([*seen, (role, text)], False)
        if after.startswith(before):
            opened = template([*seen, (role, text)], True)
            closing = len(template([*seen, (role, "")], False)) - len(opened)
            yield after[len(before):], len(opened) - len(before), len(after) - closing - len(before), False
        else:
            yield "", 0, 0, True
        past.append((role, text))


PIECES = "conv_id bigint, turn bigint, role string, formatted string, text_start int, text_end int, rewrites boolean"


def format_turns(conversations: DataFrame, template: Template = marked_turns, context: int | None = None) -> DataFrame:
    """Every turn's part of its conversation's formatted text, in order within each partition.

    Joining ``formatted`` over a conversation's turns gives its whole text;
    ``text_start`` and ``text_end`` bound the turn's own text in its part.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, feed = object(), None
        waiting: deque[Turn] = deque()
        for frame in frames:
            rows = []
            for conv, turn, role, text in zip(frame["conv_id"], frame["turn"], frame["role"], frame["text"]):
                conv = None if pd.isna(conv) else int(conv)
                if conv != current:
                    current, waiting = conv, deque()
                    feed = spans(iter(waiting.popleft, None), template, context)
                waiting.append((role or "", text or ""))
                rows.append((conv, turn, role or "", *next(feed)))
            out = pd.DataFrame(rows, columns=["conv_id", "turn", "role", "formatted", "text_start", "text_end", "rewrites"])
            yield out.astype({"conv_id": "Int64", "turn": "Int64"})

    turns = conversations.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), "role", "text")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(run, PIECES)


DIGEST = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, rewrites boolean"


def conversation_digests(formatted: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """What can be read back from the output of ``format_turns``: one row per conversation.

    The loss covers the texts of ``trained_role``. Digests run over the turns as
    they stream by.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in DIGEST.split(", ")]
        current, state = object(), None

        def closed(conv: object, s: list) -> tuple:
            return conv, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4], s[5]

        for frame in frames:
            rows = []
            for conv, part, start, end, rewrites in zip(*(frame[c] for c in ("conv_id", "formatted", "text_start", "text_end", "rewrites"))):
                conv = None if pd.isna(conv) else int(conv)
                if conv != current:
                    if state:
                        rows.append(closed(current, state))
                    current, state = conv, [0, sha256(), 0, sha256(), 0, False]
                for role, text in read_turns(part):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    if role == trained_role:
                        loss = unescape(part[start:end])
                        state[2] += len(loss)
                        state[3].update(loss.encode())
                state[4] += len(part)
                state[5] |= bool(rewrites)
            yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})
        if state:
            yield pd.DataFrame([closed(current, state)], columns=columns).astype({"conv_id": "Int64"})

    return formatted.mapInPandas(run, DIGEST)
