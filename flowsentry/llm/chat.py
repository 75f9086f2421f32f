"""Chat template rendering with round-trip validation against the template's grammar.

::

    conversation := turn*
    turn         := START role "\\n" content END "\\n"

Roles and content must not contain control strings, and roles must not contain newlines. Rendered
text is parsed and compared with its source, and mismatched turns are escaped until all turns
round-trip. This prevents a message from terminating its own turn or impersonating another role.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit, make_valid_utf8, nvl, pmod

from flowsentry.llm.arrays import batch_by_size
from flowsentry.llm.workers import Columns, map_partitions

_FORMATTED_SCHEMA = (
    "conv_id long, block long, piece int, text string,"
    " loss_spans array<struct<start: int, end: int>>, n_turns int, n_escaped int"
)
_AUDIT_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string,"
    " loss_chars long, loss_sha256 string, formatted_chars long"
)
_BATCH_CHARS = 1 << 21
_BATCH_ROWS = 4096


class Turn(NamedTuple):
    role: str
    text: str


class ParsedConversation(NamedTuple):
    """Parsed turns and the [start, end) code point offsets of each turn's content."""

    turns: list[Turn]
    spans: list[tuple[int, int]]


class Rendering(NamedTuple):
    text: str
    loss_spans: list[tuple[int, int]]
    n_turns: int
    n_escaped: int


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, other reserved strings not allowed in content, and the roles to train on.

    A control string is escaped by inserting a backslash after its first character. Strings that
    already look escaped get an additional backslash. Roles are percent-encoded.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.start, self.end, *self.reserved

    def _any_control(self, pattern_template: str) -> re.Pattern:
        pairs = (
            (re.escape(control[0]), re.escape(control[1:]))
            for control in self._controls
        )
        return re.compile(
            f"({'|'.join(pattern_template.format(*pair) for pair in pairs)})"
        )

    @cached_property
    def _control(self) -> re.Pattern:
        return self._any_control("{}{}")

    @cached_property
    def _before_escape(self) -> re.Pattern:
        return self._any_control(r"{}(?=\\*{})")

    @cached_property
    def _with_escape(self) -> re.Pattern:
        return self._any_control(r"{}\\(?=\\*{})")

    def escape(self, text: str) -> str:
        return self._before_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._with_escape.sub(lambda match: match[0][0], text)

    def parse(self, text: str) -> ParsedConversation | None:
        """Parse ``text`` in a single pass. Return None if it does not match the grammar."""
        prefix, *tokens = self._control.split(text)
        if prefix or len(tokens) % 4:
            return None
        parsed, position = ParsedConversation([], []), 0
        for start, body, end, separator in zip(*(tokens[i::4] for i in range(4))):
            role, newline, content = body.partition("\n")
            if (start, newline, end, separator) != (self.start, "\n", self.end, "\n"):
                return None
            position += len(start) + len(body)
            parsed.turns.append(
                Turn(unquote(self.unescape(role)), self.unescape(content))
            )
            parsed.spans.append((position - len(content), position))
            position += len(end) + len(separator)
        return parsed

    def render(self, turns: Sequence[Turn]) -> Rendering:
        """Render text that parses back to exactly ``turns``, escaping only conflicting turns."""
        rendered = [self._write(*turn) for turn in turns]
        unescaped = set(range(len(turns)))
        while not (parsed := self._round_trip(text := "".join(rendered), turns)):
            conflicts = {
                i for i in unescaped if not self._round_trip(rendered[i], [turns[i]])
            }
            if not conflicts:
                raise ValueError(
                    f"the control strings of {self} overlap and cannot be escaped"
                )
            for i in conflicts:
                role, content = turns[i]
                rendered[i] = self._write(
                    self.escape(quote(role)), self.escape(content)
                )
            unescaped -= conflicts
        loss_spans = [
            span for turn, span in zip(*parsed) if turn.role in self.loss_roles
        ]
        return Rendering(text, loss_spans, len(turns), len(turns) - len(unescaped))

    def _write(self, role: str, content: str) -> str:
        return f"{self.start}{role}\n{content}{self.end}\n"

    def _round_trip(
        self, text: str, turns: Sequence[Turn]
    ) -> ParsedConversation | None:
        parsed = self.parse(text)
        return parsed if parsed and parsed.turns == list(turns) else None


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = 1024,
    piece_chars: int = 1 << 22,
) -> DataFrame:
    """Render (``conv_id``, ``turn``, ``role``, ``text``) rows as training texts.

    A conversation usually becomes one row with its ``text`` and ``loss_spans``, the code point
    ranges to train on. Very long conversations are partitioned into blocks of ``block_turns`` turn
    numbers and split into pieces of about ``piece_chars`` characters. To reassemble one,
    concatenate its rows ordered by ``block`` and ``piece``. A single turn is never split.

    A null role or text is treated as empty. Null turn numbers come last, in the null block. Ties on
    turn number are broken by role and text, and duplicate rows are kept as repeated turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """

    def render_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
            turns = (Turn(role, text) for _, _, role, text in rows)
            pieces = batch_by_size(
                turns, lambda turn: len(turn.role + turn.text) + 1, piece_chars
            )
            for piece_index, piece_turns in enumerate(pieces):
                yield *key, piece_index, *template.render(piece_turns)

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in batch_by_size(
            render_pieces(batches), lambda row: len(row[3]), _BATCH_CHARS
        ):
            yield list(zip(*rows))

    turn_number = col("turn").cast("long")
    sorted_df = (
        turns_df.select(
            col("conv_id").cast("long"),
            (turn_number - pmod(turn_number, lit(block_turns))).alias("block"),
            "turn",
            *(nvl(make_valid_utf8(name), lit("")).alias(name) for name in Turn._fields),
        )
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "block", "turn", "role", "text")
    )
    return map_partitions(sorted_df.drop("turn"), render_partition, _FORMATTED_SCHEMA)


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one audit row per conversation, computed from its formatted text and spans alone.

    ``turns_sha256`` hashes each parsed turn's role and text, each followed by a newline.
    ``loss_sha256`` hashes the unescaped text within the loss spans. Pieces are hashed
    incrementally, so memory use does not depend on conversation length.
    """

    def audit_conversation(conv_id: int | None, pieces: Iterable[tuple]) -> tuple:
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, spans in pieces:
            if not (parsed := template.parse(text)):
                raise ValueError(f"conversation {conv_id} does not follow {template}")
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]]) for span in spans
            )
            for role, content in parsed.turns:
                turns_digest.update(f"{role}\n{content}\n".encode())
            loss_digest.update(loss_text.encode())
            n_turns += len(parsed.turns)
            loss_chars += len(loss_text)
            formatted_chars += len(text)
        turns_sha256 = turns_digest.hexdigest()
        loss_sha256 = loss_digest.hexdigest()
        return conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars

    def audit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        audits = (
            audit_conversation(*group)
            for group in groupby(_iter_rows(batches), itemgetter(0))
        )
        for rows in batch_by_size(audits, lambda row: 1, _BATCH_ROWS):
            yield list(zip(*rows))

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "piece"
    )
    return map_partitions(
        sorted_df.select("conv_id", "text", "loss_spans"),
        audit_partition,
        _AUDIT_SCHEMA,
    )
