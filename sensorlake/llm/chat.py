"""Chat formatting: typed content parts become marked, reversible text with a loss mask.

A message holds text or a list of typed parts.  A visitor flattens the parts
in order: text stays, an image, audio clip or document becomes a numbered
placeholder, and its reference and the tokens it expands to are recorded.  The
template then marks each turn.  Control strings inside texts and roles are
escaped, so the marked text can always be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.session import ship_library, use_utc

#: Tokens that one unit of an attachment expands to: an image's tile, a second of audio, a document's page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 600}
TRAINED_ROLE = "assistant"

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
#: What tokenizers and chat templates read as control strings: <|...|>, <s>, </s>, [INST] and [/INST].
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPABLE = re.compile(_CONTROL)
_ESCAPED = re.compile(_CONTROL.replace(r"(\\*)", r"\\(\\*)"))

PARTS = "array<struct<type:string,text:string,ref:string,units:bigint>>"
_FORMATTED = ("conv_id long, turn long, formatted string, loss_start long, loss_length long, n_tokens_attached long, "
              "attachments array<struct<placeholder:string,ref:string,tokens:bigint>>")


def escape(text: str) -> str:
    """Put a backslash behind the first character of every control string, also of those that have some."""
    return _ESCAPABLE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


@dataclass
class Flattener:
    """Visits content parts in order and collects text and attachments.

    Null texts are empty, null units count as one, null parts are skipped, and
    parts of an unknown type raise ``ValueError``.
    """

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict | None) -> None:
        if part is not None:
            getattr(self, f"visit_{part['type']}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.pieces.append(escape(part["text"] or ""))

    def visit_image(self, part: dict) -> None:
        self._attach(part)

    def visit_audio(self, part: dict) -> None:
        self._attach(part)

    def visit_document(self, part: dict) -> None:
        self._attach(part)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown content part: {part['type']}")

    def _attach(self, part: dict) -> None:
        placeholder = f"<|{part['type']}_{len(self.attachments) + 1}|>"
        units = 1 if part["units"] is None else part["units"]
        self.pieces.append(placeholder)
        self.attachments.append({"placeholder": placeholder, "ref": part["ref"], "tokens": units * TOKENS_PER_UNIT[part["type"]]})


def format_turn(role: str | None, text: str | None, parts: list[dict] | None) -> tuple[str, int, int, list[dict]]:
    """The marked turn, where its loss mask starts and how long it is, and its attachments."""
    flat = Flattener()
    for part in [{"type": "text", "text": text}] if parts is None else parts:
        flat.visit(part)
    head, body = f"{TURN}{escape(role or '')}{BODY}", "".join(flat.pieces)
    return f"{head}{body}{END}", len(head), len(body) if role == TRAINED_ROLE else 0, flat.attachments


def format_turns(messages: DataFrame) -> DataFrame:
    """Format rows (conv_id, turn, role, text and, if there is one, ``parts``); a turn is trained on if its role is
    ``TRAINED_ROLE``.  Non-null parts replace the text.  A conversation's text is that of its turns in order."""
    ship_library(messages.sparkSession)
    parts = F.col("parts").cast(PARTS) if "parts" in messages.columns else F.lit(None).cast(PARTS)
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", parts.alias("parts"))
    names = ["formatted", "loss_start", "loss_length", "attachments"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = (batch.column(c).to_pylist() for c in ("role", "text", "parts"))
            made = dict(zip(names, zip(*(format_turn(*x) for x in zip(*content, strict=True)), strict=True), strict=True))
            attached = pa.array(made.get("attachments", ()), pa.list_(pa.struct(
                [("placeholder", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])))
            tokens = pa.array([sum(a["tokens"] for a in x) for x in made.get("attachments", ())], pa.int64())
            columns = [batch.column("conv_id"), batch.column("turn"), pa.array(made.get("formatted", ()), pa.string())]
            columns += [pa.array(made.get(c, ()), pa.int64()) for c in names[1:3]]
            yield pa.record_batch([*columns, tokens, attached], [c.split()[0] for c in _FORMATTED.split(", ")])

    return rows.mapInArrow(run, _FORMATTED)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a marked turn; placeholders stay in the text."""
    role, _, text = formatted.removeprefix(TURN).removesuffix(END).partition(BODY)
    return unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    Turns go by number; equal numbers by their formatted text, nulls first.
    Rows with a null id form one conversation.  Turns stream through a task in
    order, so a conversation may be of any length.  Columns: conv_id, n_turns,
    turns_sha256 (role, line feed, text, line feed of every turn), loss_chars
    and loss_sha256 (unescaped text under the loss mask), formatted_chars.
    """
    ship_library(formatted.sparkSession)
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        current, state = None, None

        def finished() -> tuple:
            return (current[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])

        def rows() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.record_batch([pa.array([x[i] for x in done], k) for i, k in enumerate(kinds)], names)

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))
            for conv_id, text, start, length in zip(*columns, strict=True):
                if current != (conv_id,):
                    if current:
                        done.append(finished())
                    current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = read_turn(text)
                trained = unescape(text[start : start + length])
                state[0] += 1
                state[1].update(f"{role}\n{content}\n".encode())
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(text)
            yield rows()
            done.clear()
        if current:
            done.append(finished())
            yield rows()

    turns = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_length")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(run, schema)


def formatted_conversations(messages: DataFrame) -> DataFrame:
    """Format every conversation and return what reading the result back gives."""
    use_utc(messages.sparkSession)
    return conversation_digests(format_turns(messages))
