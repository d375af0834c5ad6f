"""Chat formatting: conversations as one training text each, with the place of every turn.

A template is any function from a list of turns to a text.  Nothing is known about it: it
renders one turn more each time, and what the text has gained is that turn's span.  A
template whose earlier text changes when a turn is added rewrites history, and such a
conversation has no lasting spans.  The time grows with the square of a conversation's
turns, as each rendering starts from the first turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.common import map_arrow, pieces

# A turn is (role, text).
Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

OPEN, CLOSE = "<turn>", "</turn>\n"
LEARNED_ROLE = "assistant"
BATCH_CHARS = 1 << 20
SPANS = "starts array<long>, ends array<long>, loss_starts array<long>, loss_ends array<long>"
_ESCAPES = re.compile(r"\\|<(?=/?turn>)")
_ESCAPED = re.compile(r"\\([\\n])|<\\(?=/?turn>)")


def escaped(text: str) -> str:
    """``text`` without the template's control strings: a backslash is doubled, and one parts every control string."""
    return _ESCAPES.sub(lambda found: found[0] + "\\", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(lambda found: "<" if found[1] is None else "\n" if found[1] == "n" else "\\", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between marks, its role on the first line."""
    return "".join([OPEN + escaped(role).replace("\n", "\\n") + "\n" + escaped(text) + CLOSE for role, text in turns])


def read_turns(formatted: str) -> list[Turn]:
    """The turns that :func:`marked_turns` has formatted."""
    found = [turn.removeprefix(OPEN).split("\n", 1) for turn in formatted.split(CLOSE)[:-1]]
    return [(unescaped(role), unescaped(text)) for role, text in found]


@dataclass
class Located:
    """A rendered conversation: the span of every turn, the spans of the learned texts, and the
    number of the first turn that changed what was there before it, if one did."""

    text: str
    turns: list[tuple[int, int]] | None
    loss: list[tuple[int, int]] | None
    rewrites_at: int | None = None


def locate(template: Template, turns: list[Turn], learned: str = LEARNED_ROLE) -> Located:
    """Render ``turns`` one more at a time, and find each turn by what the text gains.

    A learned turn is rendered with two other texts as well.  They differ where its text
    begins, and what follows them is what the template puts behind the text.
    """
    now, spans, loss = template([]), [], []
    for n, (role, text) in enumerate(turns, 1):
        before, now = now, template(turns[:n])
        if not now.startswith(before):
            return Located(template(turns), None, None, n)
        spans.append((len(before), len(now)))
        if role == learned:
            one, other = (template([*turns[:n - 1], (role, x)]) for x in "01")
            begin = next((i for i in range(len(before), len(one)) if one[i] != other[i]), len(one))
            loss.append((begin, max(begin, len(now) - (len(one) - begin - 1))))
    return Located(now, spans, loss)


def format_conversations(turns: DataFrame, template: Template = marked_turns, learned: str = LEARNED_ROLE) -> DataFrame:
    """Every conversation as one text.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are ignored.  Turns are
    taken by ``turn``, nulls first, then by role and text.  A null role or text is empty,
    repeated rows are turns of their own, and rows without a ``conv_id`` are left out.

    Returns ``conv_id, formatted``, the ``starts`` and ``ends`` of the turns in it,
    ``loss_starts`` and ``loss_ends`` of the texts to learn from (code points, ends
    exclusive), and ``rewrites_at``: the first turn that changed earlier text, for which
    the spans are null.
    """
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    ordered = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *texts).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text").drop("turn"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for number, talk in conversations(batches):
            found = locate(template, talk, learned)
            spans = [[x[i] for x in part] if part is not None else None for part in (found.turns, found.loss) for i in (0, 1)]
            out.append((number, found.text, *spans, found.rewrites_at))
            size += len(found.text)
            if size >= BATCH_CHARS:
                yield _formatted(out)
                out, size = [], 0
        if out:
            yield _formatted(out)

    return map_arrow(ordered, run, f"conv_id long, formatted string, {SPANS}, rewrites_at long")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[Turn]]]:
    """The turns of every conversation from sorted rows of ``conv_id, role, text``."""
    last, talk = None, []
    for batch in pieces(batches, 2):
        for number, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if number != last and talk:
                yield last, talk
                talk = []
            last = number
            talk.append((role, text))
    if talk:
        yield last, talk


def _formatted(rows: list[tuple]) -> pa.RecordBatch:
    spans, names = pa.list_(pa.int64()), ["conv_id", "formatted", "starts", "ends", "loss_starts", "loss_ends", "rewrites_at"]
    kinds = [pa.int64(), pa.string(), spans, spans, spans, spans, pa.int64()]
    return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def digests(formatted: DataFrame) -> DataFrame:
    """What the texts of :func:`format_conversations` say when they are read back.

    For comparing a stored corpus with its source without moving texts: the number and a
    digest of the turns (role and text, a newline behind each), and the length and a digest
    of the text to learn from.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            found = []
            for number, text, starts, ends in zip(*(column.to_pylist() for column in batch.columns)):
                turns = read_turns(text)
                loss = "".join(unescaped(text[a:b]) for a, b in zip(starts or [], ends or []))
                found.append((number, len(turns), _digest("".join(f"{role}\n{said}\n" for role, said in turns)),
                              len(loss), _digest(loss), len(text)))
            yield pa.record_batch([pa.array(x) for x in zip(*found)],
                                  ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return map_arrow(formatted.select("conv_id", "formatted", "loss_starts", "loss_ends"), run,
                     "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
