"""Chat logs to training text.

A chat application logs events, not messages: pieces of a streamed answer, edits
and answers started again. Each event names its conversation, the turn and the
message that it belongs to, and its place in the log (``seq``):

* ``delta``       adds its text to the message,
* ``edit``        replaces what the message says,
* ``regenerate``  empties the message, which is then written anew.

Events are dealt to tasks by conversation, in stretches of ``TURNS_PER_PART``
turns, sorted, and folded into final messages one after another. So a task holds
one part of one conversation, and a conversation of any length is shared out.

Turns are then written with control strings around them. A control string inside
a text gets a backslash after its first character (``</s>`` becomes ``<\\/s>``),
one more than it had, so it is text to a tokenizer and can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, SPLIT, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Control strings of common chat templates.
CONTROL = (OPEN, SPLIT, CLOSE, "<|endoftext|>", "<s>", "</s>", "<<SYS>>", "<</SYS>>",
           "[INST]", "[/INST]")
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 4096
PART_CHARS = 1 << 24

EVENTS = ("conv_id", "turn", "message", "seq", "event", "role", "text")
FORMATTED = ("conv_id long, part long, piece int, n_turns int, text string, "
             "loss array<struct<start: int, chars: int>>")


def _control_start(backslashes: str) -> str:
    """A pattern for the first character of a control string whose second one
    follows after some backslashes (a quantifier)."""
    rests: dict[str, list[str]] = {}
    for c in CONTROL:
        rests.setdefault(c[0], []).append(re.escape(c[1:]))
    return "|".join(rf"{re.escape(first)}(?=\\{backslashes}(?:{'|'.join(rest)}))"
                    for first, rest in rests.items())


_TO_ESCAPE = re.compile(f"({_control_start('*')})")
_ESCAPED = re.compile(rf"({_control_start('+')})\\")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in formatted text."""
    turns = (t.removesuffix(CLOSE).split(SPLIT) for t in text.split(OPEN)[1:])
    return [(unescape(role), unescape(said)) for role, said in turns]


class _Part:
    """Formatted turns of one part of a conversation, and where the trained ones lie."""

    def __init__(self, key: tuple, piece: int = 0) -> None:
        self.key, self.piece = key, piece
        self.texts: list[str] = []
        self.loss: list[dict[str, int]] = []
        self.n_turns = self.chars = 0

    def add(self, role: str, said: str) -> None:
        head, body = f"{OPEN}{escape(role)}{SPLIT}", escape(said)
        if role == TRAINED_ROLE:
            self.loss.append({"start": self.chars + len(head), "chars": len(body)})
        self.texts += [head, body, CLOSE]
        self.chars += len(head) + len(body) + len(CLOSE)
        self.n_turns += 1

    def row(self) -> dict:
        conv_id, part = self.key
        return {"conv_id": conv_id, "part": part, "piece": self.piece, "n_turns": self.n_turns,
                "text": "".join(self.texts), "loss": self.loss}


def _final_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, str, str]]:
    """((conversation, part), role, text) of each message out of sorted events."""
    now, role, pieces = None, "", []
    for batch in batches:
        columns = [batch.column(c).to_pylist()
                   for c in ("conv_id", "part", "turn", "message", "event", "role", "text")]
        for conv_id, part, turn, message, event, who, text in zip(*columns):
            if now != (conv_id, part, turn, message):
                if now is not None:
                    yield now[:2], role, "".join(pieces)
                now, role, pieces = (conv_id, part, turn, message), "", []
            if event in ("edit", "regenerate"):
                pieces = []
            if event != "regenerate":
                pieces.append(text or "")
            role = who or role
    if now is not None:
        yield now[:2], role, "".join(pieces)


def format_conversations(events: DataFrame) -> DataFrame:
    """Formatted text of every conversation, with the spans that training learns
    from (``loss``: the assistant's texts, in code points).

    ``events`` has the columns ``EVENTS``; others are left out. Messages stand in
    the order of ``turn``, then ``message``. A conversation is one row, unless it
    has over ``TURNS_PER_PART`` turns or ``PART_CHARS`` characters: then its rows
    follow each other by ``part`` and ``piece``, cut between turns.

    Null texts and roles are empty, a message has the last role that its events
    name, and null turns come first. An event of another kind, or of none, adds
    its text. Repeated events count as often as they are logged; those with one
    ``seq`` are taken in the order of their kinds and texts. Rows with a null
    conversation are one conversation. No events: no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("piece", pa.int32()),
                        ("n_turns", pa.int32()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int32()), ("chars", pa.int32())])))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[dict] = []
        part, held = None, 0
        for key, role, text in _final_messages(batches):
            if part is None or part.key != key or part.chars >= PART_CHARS:
                if part is not None:
                    done.append(part.row())
                    held += part.chars
                part = _Part(key, part.piece + 1 if part is not None and part.key == key else 0)
            part.add(role, text)
            if held >= PART_CHARS or len(done) >= 10_000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done, held = [], 0
        if part is not None:
            yield pa.RecordBatch.from_pylist([*done, part.row()], schema)

    log = events.select(
        F.col("conv_id").cast("long"), F.floor(F.col("turn") / TURNS_PER_PART).alias("part"),
        F.col("turn").cast("long"), F.col("message").cast("string"), "seq", "event", "role", "text")
    return (log.repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", "turn", "message", "seq", "event", "text")
            .mapInArrow(run, FORMATTED))


def read_back(formatted: DataFrame) -> DataFrame:
    """What each conversation's formatted text says, as digests to compare with its
    source: one row per conversation with its turns, and the text under the loss
    spans with its length in code points.

    A digest runs through a whole conversation in order, so one task reads it,
    holding one row at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        now, first = None, True
        turns = loss = None
        n_turns = loss_chars = chars = 0

        def ended() -> tuple:
            return now, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "text", "loss")]
            for conv_id, text, spans in zip(*columns):
                if first or conv_id != now:
                    if not first:
                        rows.append(ended())
                    now, first = conv_id, False
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                    n_turns = loss_chars = chars = 0
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in spans:
                    said = unescape(text[span["start"]:span["start"] + span["chars"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
            if rows:
                yield _digests(rows)
                rows = []
        if not first:
            yield _digests([ended()])

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
        ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
