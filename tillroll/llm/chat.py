"""Conversations as training text, with a template that always reads back to the same turns.

A turn is written as ``<|im_start|>role``, a line end, its text and ``<|im_end|>``. Every written
turn is parsed again at once. If the parser doesn't recover the source, because the text holds
control strings or looks escaped, one more backslash goes into each ``<|`` or ``<\\...|`` of it, until
it does. The loss mask covers the texts of the roles to learn from, without the marks around them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Any control string: tokenizers know others than the template's own, such as the end of a document.
_MARK = re.compile(r"(<\|[^<>|]*\|>)")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Turns (role, text) of a formatted text; raises ValueError where it breaks the grammar.

    An unescaped mark counts wherever it stands, as it does for a tokenizer.
    """
    pieces = _MARK.split(formatted)  # what is outside, start mark, role and text, end mark, and so on
    inside = pieces[2::4]
    if pieces[::4] != ["", *["\n"] * len(inside)] or {*pieces[1::4]} - {START} or {*pieces[3::4]} - {END}:
        raise ValueError("marks don't enclose turns")
    turns = []
    for turn in inside:
        name, line_end, text = turn.partition("\n")
        if not line_end:
            raise ValueError("a turn without a role's line")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
        turns.append((role, unescape(text)))
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn's formatted text, and where the (escaped) text starts and ends in it."""
    name, body = role, text
    for _ in range(3):
        formatted = f"{START}{name}\n{body}{END}\n"
        try:
            if parse(formatted) == [(role, text)]:
                return formatted, len(START) + len(name) + 1, len(formatted) - len(END) - 1
        except ValueError:
            pass
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        body = escape(text)
    raise AssertionError("an escaped turn reads back")


def format_turns(conversations: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Every turn's ``formatted`` text with ``conv_id``, ``turn`` and the loss mask ``loss_start``, ``loss_end``.

    A conversation's training text is its formatted turns in order of ``turn``, those of equal number
    in order of ``formatted``. Null roles and texts are
    empty, repeated rows are repeated turns, a null ``conv_id`` is a conversation of its own. Roles
    not to learn from have an empty mask.
    """
    turns = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch["role"].to_pylist()
            done = [render(r, t) for r, t in zip(roles, batch["text"].to_pylist())]
            texts, starts, ends = zip(*done) if done else ((), (), ())
            ends = [e if r in learn_from else s for r, s, e in zip(roles, starts, ends)]
            columns = [pa.array(texts, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["turn"], *columns], ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    ids = {f.name: f.dataType.simpleString() for f in turns.schema}
    schema = f"conv_id {ids['conv_id']}, turn {ids['turn']}, formatted string, loss_start int, loss_end int"
    return turns.mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation what its formatted turns hold, read with the parser alone.

    ``turns_sha256`` covers role, line end, text and line end of every turn; ``loss_chars`` and
    ``loss_sha256`` the unescaped text under the loss mask. Digests are built turn by turn from
    sorted rows, so a conversation of any length needs no more memory than a batch.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, schema = None, None, None
        for batch in batches:
            out = []
            schema = pa.schema([batch.schema.field("conv_id"), *kinds.items()])
            columns = (batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))
            for conv_id, text, start, end in zip(*columns):
                if held is None or conv_id != now:
                    out += [_line(now, held)] if held else []
                    now, held = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    held[0] += 1
                    held[1].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:end])
                held[2] += len(learned)
                held[3].update(learned.encode())
                held[4] += len(text)
            yield pa.RecordBatch.from_pylist(out, schema)
        if held:
            yield pa.RecordBatch.from_pylist([_line(now, held)], schema)

    kinds = {"n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}
    conv_id = formatted.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, ", ".join([f"conv_id {conv_id}", *(f"{c} {'long' if k == pa.int64() else 'string'}" for c, k in kinds.items())]))


def _line(conv_id: object, held: list) -> dict[str, object]:
    turns, said, chars, learned, formatted = held
    return {"conv_id": conv_id, "n_turns": turns, "turns_sha256": said.hexdigest(), "loss_chars": chars, "loss_sha256": learned.hexdigest(), "formatted_chars": formatted}
