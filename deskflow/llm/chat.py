"""Chat conversations as training text with loss flags.

A template declares how each role's turns are marked, whether they are
learned from, and which role may follow which.  A finite-state machine walks
each conversation turn by turn and emits its text in segments.  Control
strings inside a text are escaped, so that the output can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks, loss flags and turn order; ``None`` stands for a conversation's start."""

    labels: dict[str, str] = field(default_factory=lambda: {
        "system": "System", "user": "User", "assistant": "Assistant", "tool": "Tool"})
    learned: frozenset[str] = frozenset({"assistant"})
    followers: dict[str | None, frozenset[str]] = field(default_factory=lambda: {
        None: frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}),
        "assistant": frozenset({"user", "tool"}), "tool": frozenset({"assistant", "tool"})})
    opening: str = "### "
    named: str = ": "
    closing: str = "</turn>\n"

    def escape(self, text: str) -> str:
        """A backslash goes before every backslash and before each control string."""
        marks = "|".join(re.escape(m[0]) + f"(?={re.escape(m[1:])})" for m in (self.opening.rstrip(), self.closing.rstrip()))
        return re.sub(rf"\\|{marks}", r"\\\g<0>", text)

    def header(self, role: str) -> str:
        name = self.labels.get(role) or re.sub(r"(?s).", r"\\\g<0>", role)
        return self.opening + name + self.named

    def read(self, turn: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        escaped = r"[^\\]*(?:\\.[^\\]*)*"
        found = re.fullmatch(
            rf"(?s){re.escape(self.opening)}((?:\\.|[^\\:])*){re.escape(self.named)}({escaped}){re.escape(self.closing)}", turn)
        if not found:
            raise ValueError("not a formatted turn")
        roles = {label: role for role, label in self.labels.items()}
        return roles.get(found[1], unescape(found[1])), unescape(found[2])


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


SEGMENTS = "array<struct<text:string,loss:boolean>>"


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per turn: ``conv_id``, its ``position`` from 0, whether the
    role may stand there (``in_order``) and its text as ``segments``, each
    with a loss flag.

    Turns are taken by ``turn``, nulls first, equal ones by role and text;
    repeated rows are turns of their own.  A null role or text is empty; rows
    without a conversation id form one conversation.  Misplaced turns are
    flagged and kept.  A conversation streams through one task a turn at a time.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, position = object(), None, 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != conversation:
                    conversation, state, position = conv, None, 0
                segments = [(template.header(role), False), (template.escape(text), role in template.learned), (template.closing, False)]
                rows.append({"conv_id": conv, "position": position, "in_order": role in template.followers.get(state, ()),
                             "segments": [{"text": t, "loss": loss} for t, loss in segments]})
                state, position = role, position + 1
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("in_order", pa.bool_()),
                        ("segments", pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())])))])
    whole = turns.select(F.col("conv_id").cast("bigint"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return whole.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        walk, f"conv_id bigint, position bigint, in_order boolean, segments {SEGMENTS}")


def read_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """``conv_id, position, role, text`` parsed from formatted turns, with
    ``loss_text`` (what the loss flags cover, unescaped) and ``formatted_chars``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [["".join(s["text"] for s in turn), unescape("".join(s["text"] for s in turn if s["loss"]))]
                     for turn in batch.column("segments").to_pylist()]
            parsed = [(*template.read(whole), learned, len(whole)) for whole, learned in turns]
            columns = list(zip(*parsed)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("position"), *(pa.array(c, pa.string()) for c in columns[:3]),
                 pa.array(columns[3], pa.int64())],
                ["conv_id", "position", "role", "text", "loss_text", "formatted_chars"])

    return formatted.select("conv_id", "position", "segments").mapInArrow(
        read, "conv_id bigint, position bigint, role string, text string, loss_text string, formatted_chars bigint")


def conversation_digests(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Per conversation, from its formatted turns read back: ``n_turns``,
    ``turns_sha256`` over role and text lines, ``loss_chars``,
    ``loss_sha256`` and ``formatted_chars``."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, sums = object(), None
        for batch in batches:
            rows = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                conv, _, role, text, learned, chars = row
                if conv != conversation:
                    if sums:
                        rows.append(result(conversation, sums))
                    conversation, sums = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                sums[0] += 1
                sums[1].update(f"{role}\n{text}\n".encode())
                sums[2] += len(learned)
                sums[3].update(learned.encode())
                sums[4] += chars
            yield pa.RecordBatch.from_pylist(rows, schema)
        if sums:
            yield pa.RecordBatch.from_pylist([result(conversation, sums)], schema)

    def result(conv: int | None, sums: list) -> dict:
        return dict(zip(schema.names, [conv, sums[0], sums[1].hexdigest(), sums[2], sums[3].hexdigest(), sums[4]]))

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return read_conversations(formatted, template).repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(
        digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
