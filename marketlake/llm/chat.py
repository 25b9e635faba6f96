"""Conversations as training text, and back.

Turns are marked with control strings. Where a text holds such a string
itself, it is escaped, and reading back restores it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.templates import compile_template

START, MIDDLE, STOP = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Only what an assistant says is to be learned.
TEMPLATE = (
    "{% for m in messages %}"
    "{{ '<|im_start|>' }}{{ m.role|escape }}{{ '<|im_sep|>' }}"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text|escape }}{% endgeneration %}{% else %}{{ m.text|escape }}{% endif %}"
    "{{ '<|im_end|>' }}"
    "{% endfor %}"
)
_CONTROL = re.compile("(" + "|".join(map(re.escape, (START, MIDDLE, STOP))) + ")")
_ROWS = 1000


def escape(text: str) -> str:
    """Put a backslash between ``<`` and ``|``, one more than there are."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render conversations, given as rows (conv_id, turn, role, text).

    Returns pieces of text in order, each conversation's in one partition:
    ``conv_id``, ``text`` and ``learned`` (whether to train on the piece).
    Turns are taken by number; of equal numbers, by role and text. Null roles
    and texts count as empty; rows without an id form one conversation.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, {"escape": escape})
        messages = (row for batch in batches for row in batch.to_pylist())
        pieces = (
            (conversation, text, learned)
            for conversation, own in groupby(messages, lambda row: row["conv_id"])
            for text, learned in run({"messages": own})
        )
        yield from _batches(pieces, [("conv_id", pa.int64()), ("text", pa.string()), ("learned", pa.bool_())])

    blank = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long"), "turn", *blank)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, "conv_id long, text string, learned boolean")


def summarize(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum each up in one row.

    ``n_turns``; ``turns_sha256`` of role, line end, text, line end for each
    turn; ``loss_chars`` and ``loss_sha256`` of the text to train on, both
    without escapes; ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (row for batch in batches for row in batch.to_pylist())
        found = ((conversation, *_sum_up(own)) for conversation, own in groupby(pieces, lambda row: row["conv_id"]))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield from _batches(found, list(zip(columns, kinds)))

    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return formatted.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _sum_up(pieces: Iterable[dict]) -> tuple[int, str, int, str, int]:
    turns, learned, count, chars, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
    for piece in pieces:
        size += len(piece["text"])
        for part in _CONTROL.split(piece["text"]):
            if part == START:
                count += 1
            elif part in (MIDDLE, STOP):
                turns.update(b"\n")
            else:
                own = unescape(part)
                turns.update(own.encode())
                if piece["learned"]:
                    learned.update(own.encode())
                    chars += len(own)
    return count, turns.hexdigest(), chars, learned.hexdigest(), size


def _batches(rows: Iterator[tuple], fields: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    own = []
    for row in rows:
        own.append(row)
        if len(own) == _ROWS:
            yield pa.record_batch([pa.array(x, kind) for x, (_, kind) in zip(zip(*own), fields)], [name for name, _ in fields])
            own = []
    if own:
        yield pa.record_batch([pa.array(x, kind) for x, (_, kind) in zip(zip(*own), fields)], [name for name, _ in fields])
