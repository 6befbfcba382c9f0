"""Conversations rendered to training text by any chat template, with a loss mask.

The template is a black box: a function from a list of (role, text) turns to a
string. Successive prefixes of a conversation are rendered and consecutive
outputs compared; what the next output adds is that turn's piece. Two more
renderings, whose last text is a different single letter, show where inside the piece
the turn's text stands. A template that changes earlier output when a turn is
added is found out, and its turn gets no piece.

Rendering every prefix costs the square of a conversation's length. A template
that says it writes turn by turn is spared that: the turn before is all it needs.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import dropwhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]


@dataclass(frozen=True)
class TurnByTurn:
    """A template that writes each turn the same way whatever turns stand before it."""

    write: Callable[[Turn], str]

    def __call__(self, turns: list[Turn]) -> str:
        return "".join(map(self.write, turns))


#: Strings that steer a chat format: they never stand in a formatted text's own words.
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|/?SYS\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|/?SYS\])")
_TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """Text with a backslash inside every control string; unescape takes it out again."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _plain_turn(turn: Turn) -> str:
    role, text = turn
    line = role.replace("\\", "\\\\").replace("\n", "\\n")
    return f"<s>{escape(line)}\n{escape(text)}</s>"


#: ``<s>role``, a line break, the text and ``</s>`` for each turn.
plain_template = TurnByTurn(_plain_turn)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that plain_template wrote."""
    role = lambda r: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(r))
    return [(role(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


def locate(template: Template, before: list[Turn], turn: Turn, rendered: str) -> tuple[str | None, int, int, str]:
    """The piece that a turn adds, its text's span in the piece, and the new output.

    rendered is the output for the turns before. The piece is None when the
    new output does not begin with it: the template rewrote history.
    """
    role, text = turn
    full = template([*before, turn])
    if not full.startswith(rendered):
        return None, 0, 0, full
    a, b = (template([*before, (role, letter)]) for letter in "ab")
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    after = len(a) - start - 1
    return full[len(rendered) :], start - len(rendered), len(full) - after - len(rendered), full


def recall(opening: list[Turn], latest: deque[Turn]) -> list[Turn]:
    """The history shown in place of one that is too long: its opening turns, then the latest from a user's on."""
    recent = list(dropwhile(lambda turn: turn[0] == "system", latest))
    return [*opening, *(list(dropwhile(lambda turn: turn[0] != "user", recent)) or recent)]


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    """Rows that start with a conv_id, which stays exact beside nulls."""
    frame = pd.DataFrame(rows, columns=names)
    frame["conv_id"] = pd.array([row[0] for row in rows], "Int64")
    return frame


def format_conversations(turns: DataFrame, template: Template = plain_template, trained_roles=("assistant",),
                         history: int | None = None) -> DataFrame:
    """One row per turn, in order within its conversation: the text it adds and where loss applies.

    Columns: conv_id, position (from 0), role, piece, text_start, text_end (the
    turn's text in the piece), trained (loss applies to that span),
    rewrites_history and short_history. A conversation's formatted text is its
    pieces in order. The template sees all turns before each one, at quadratic
    cost for long conversations unless it is a TurnByTurn. Where that is too
    dear, history shows it only the opening system turns and up to so many
    latest ones; short_history marks turns for which that left some out, so
    that rewriting further back stays unseen.

    Turns stand by their turn number, null first, then by role and text, so
    repeated rows stay as repeated turns. Null roles and texts count as empty,
    a null conv_id is a conversation of its own, other columns are left out.
    A conversation streams through one task, which holds the turns it shows the
    template: the last one for a TurnByTurn, whatever the conversation's length.
    """
    # Ids travel as text: pandas would round large ones beside a null.
    ordered = turns.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    names = ["conv_id", "position", "role", "piece", "text_start", "text_end", "trained", "rewrites_history", "short_history"]

    by_turn = isinstance(template, TurnByTurn)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, before, opening, position, rendered = object(), deque(maxlen=1 if by_turn else history), [], 0, ""
        for batch in batches:
            rows = []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv = None if pd.isna(conv) else int(conv)
                if conv != current:
                    current, opening, position, rendered = conv, [], 0, template([])
                    before.clear()
                short = not by_turn and history is not None and position > history
                shown = recall(opening, before) if short else list(before)
                if short or by_turn:
                    rendered = template(shown)
                base = "" if position == 0 else rendered
                piece, start, end, rendered = locate(template, shown, (role, text), base)
                if history is not None and role == "system" and len(opening) == position < history:
                    opening.append((role, text))
                before.append((role, text))
                rows.append((conv, position, role, piece, start, end, role in trained_roles and piece is not None, piece is None, short))
                position += 1
            yield _frame(rows, names)

    return ordered.mapInPandas(
        pieces,
        "conv_id long, position long, role string, piece string, text_start long, text_end long, trained boolean, rewrites_history boolean, short_history boolean",
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from the pieces that plain_template wrote.

    formatted comes straight from format_conversations, whose order it relies
    on. Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break for each turn), loss_chars and loss_sha256 (code points and digest
    of all unescaped text that loss applies to) and formatted_chars.
    """

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, state = None, None

        def row():
            n, turns, chars, loss, size = state
            return current, n, turns.hexdigest(), chars, loss.hexdigest(), size

        for batch in batches:
            done = []
            for conv, position, piece, start, end, trained in zip(
                batch["conv_id"], batch["position"], batch["piece"], batch["text_start"], batch["text_end"], batch["trained"]
            ):
                if position == 0:
                    if state:
                        done.append(row())
                    current, state = None if pd.isna(conv) else int(conv), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_turns(piece):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                if trained:
                    text = unescape(piece[start:end])
                    state[2] += len(text)
                    state[3].update(text.encode("utf-8", "surrogatepass"))
                state[4] += len(piece)
            yield _frame(done, names)
        if state:
            yield _frame([row()], names)

    return formatted.withColumn("conv_id", F.col("conv_id").cast("string")).mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
