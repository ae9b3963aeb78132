"""Format conversations as training text, and read them back from it.

Turns are shuffled once, to their conversation, and sorted there.  Each task then renders
one turn after the other, so a conversation of any length passes through in parts of
bounded size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.chat_templates import compile_template

START, END = "<|im_start|>", "<|im_end|>"
MARKED_TURNS = (
    "{% for message in messages %}" + START + "{{ message.role | name }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | plain }}{% endgeneration %}"
    "{% else %}{{ message.text | plain }}{% endif %}" + END + "\n{% endfor %}"
)
PARTS_SCHEMA = "part int, text string, trained array<struct<start:int,end:int>>"


def escape(text: str | None) -> str:
    """Text without control strings: every ``<|`` in it gets a backslash in the middle, or one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_name(role: str | None) -> str:
    """A role on one line, without control strings."""
    return escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_name(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", *,
    template: str = MARKED_TURNS, settings: dict[str, object] | None = None, part_chars: int = 1 << 20
) -> DataFrame:
    """Conversations as text after a template (see ``chat_templates``).

    The filters ``plain`` and ``name`` escape control strings in texts and roles reversibly.
    Returns ``id_col``, part (from 0), text and trained: the character ranges of the part that
    a model is trained on.  A conversation has one part unless it is longer than ``part_chars``; parts
    end between turns.

    Turns are ordered by ``turn_col``, nulls first; equal ones by role, then text.  Repeated rows are turns of
    their own.  Null roles and texts count as empty.  Rows with a null id form one conversation.
    Other columns are ignored.
    """
    render = compile_template(template, settings, {"plain": escape, "name": escape_name})

    def batches_of(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for conversation, group in groupby(rows, key=lambda row: row[0]):
            for part, out in enumerate(render(((row[1], row[2]) for row in group), part_chars)):
                found.append((conversation, part, out.text, [{"start": a, "end": b} for a, b in out.trained]))
                size += out.length
                if size >= part_chars:
                    yield batch_of(found)
                    found, size = [], 0
        if found:
            yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        ids, parts, texts, trained = zip(*found)
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.record_batch({"id": pa.array(ids, pa.int64()), "part": pa.array(parts, pa.int32()),
                                "text": pa.array(texts, pa.string()), "trained": pa.array(trained, pa.list_(span))})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text"))))

    own = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                       F.col(text_col).alias("text"))
    return (own.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(write, "id long, " + PARTS_SCHEMA).withColumnRenamed("id", id_col))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in a part written with the template ``MARKED_TURNS``."""
    for turn in text.split(START)[1:]:
        role, _, rest = turn.partition("\n")
        yield unescape_name(role), unescape(rest[: rest.index(END)])


def conversation_digests(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Digests of conversations as read back from their formatted text, to compare them with their source.

    ``formatted`` is written with the template ``MARKED_TURNS``.  The parts of a conversation must follow each other in
    one partition, as ``format_conversations`` leaves them; after a write, repartition by ``id_col`` and sort by it and part.

    Returns ``id_col``, n_turns, turns_sha256 (of role, newline, text, newline per turn),
    loss_chars and loss_sha256 (of the texts that a model is trained on, joined) and
    formatted_chars.  A null id is a conversation like others.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "trained"))))
        found = []
        for conversation, parts in groupby(rows, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, trained in parts:
                formatted_chars += len(text)
                for role, said in read_turns(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for span in trained:
                    said = unescape(text[span["start"] : span["end"]])
                    loss_chars += len(said)
                    loss.update(said.encode())
            found.append((conversation, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars))
            if len(found) == 10_000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        names = ["id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    return (formatted.select(F.col(id_col).alias("id"), "text", "trained")
            .mapInArrow(read, "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
            .withColumnRenamed("id", id_col))
