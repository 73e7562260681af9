"""Formatting for multimodal chats whose turns contain text, image, audio and document parts.

A visitor flattens the parts into a single string, with a placeholder for each attachment. It also
records the loss mask spans and each attachment's URI, offset and expanded token count.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    named_struct,
)

from shopstrata.llm.chat_template import ChatTemplate, TokenRates
from shopstrata.operators.tasks import map_rows

PARTS = "array<struct<type string, text string, uri string, width int, height int, seconds double, pages int>>"
SEGMENT_COLUMNS = """conv_id long, block long, segment long, n_turns long, text string,
    loss_spans array<struct<start long, end long>>,
    attachments array<struct<type string, uri string, start long, tokens long>>, attachment_tokens long"""

BLOCK_TURNS = 1024
SEGMENT_CHARS = 4_000_000

_LAST_BLOCK = 2**63 - 1


class ChatFormatter:
    """Visits turns and their parts in order, and builds one segment of formatted text."""

    def __init__(self, template: ChatTemplate, rates: TokenRates) -> None:
        self._template, self._rates = template, rates
        self._pieces: list[str] = []
        self._loss_spans: list[tuple[int, int]] = []
        self._attachments: list[tuple[str, str | None, int, int]] = []
        self._pending_text: list[str] = []
        self._is_trained = False
        self.turns = self.length = 0

    def visit_turn(self, role: str, parts: list[dict | None]) -> None:
        """Add a turn. Parts with no type are treated as text, and unknown types as documents."""
        visitors = {
            "text": self.visit_text,
            "image": self.visit_image,
            "audio": self.visit_audio,
        }
        self._is_trained = role in self._template.trained_roles
        self._write(
            self._template.turn_start
            + self._template.escape(role)
            + self._template.role_end
        )
        for part in filter(None, parts):
            visitors.get(part["type"] or "text", self.visit_document)(part)
        self._write_pending_text()
        self._write(
            self._template.turn_end,
            self._is_trained and self._template.train_on_turn_end,
        )
        self.turns += 1

    def visit_text(self, part: dict) -> None:
        """Buffer text so adjacent parts are escaped together, since a reserved string could span them."""
        self._pending_text.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        """Add an image attachment with a token count based on ``width`` and ``height``."""
        self._attach(
            "image", part, self._rates.image(part.get("width"), part.get("height"))
        )

    def visit_audio(self, part: dict) -> None:
        """Add an audio attachment with a token count based on ``seconds``."""
        self._attach("audio", part, self._rates.audio(part.get("seconds")))

    def visit_document(self, part: dict) -> None:
        """Add a document attachment with a token count based on ``pages``."""
        self._attach("document", part, self._rates.document(part.get("pages")))

    def result(self) -> tuple:
        """Return the turn count, text, loss spans, attachments and total attachment token count."""
        token_count = sum(attachment[-1] for attachment in self._attachments)
        return (
            self.turns,
            "".join(self._pieces),
            self._loss_spans,
            self._attachments,
            token_count,
        )

    def _attach(self, attachment_type: str, part: dict, token_count: int) -> None:
        self._write_pending_text()
        self._attachments.append(
            (attachment_type, part.get("uri"), self.length, token_count)
        )
        self._write(self._template.placeholder.format(type=attachment_type))

    def _write_pending_text(self) -> None:
        self._write(
            self._template.escape("".join(self._pending_text)), self._is_trained
        )
        self._pending_text.clear()

    def _write(self, text: str, include_in_loss: bool = False) -> None:
        if include_in_loss and text:
            self._loss_spans.append((self.length, self.length + len(text)))
        self._pieces.append(text)
        self.length += len(text)


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element parts array. Invalid UTF-8 bytes become the replacement character."""
    return array(
        named_struct(lit("type"), lit("text"), lit("text"), make_valid_utf8(text))
    )


def turn_block_id(turn: Column, block_turns: int = BLOCK_TURNS) -> Column:
    """Return the block id for a turn. Null turn numbers are assigned to the last block."""
    turn_number = turn.cast("long")
    return coalesce(
        call_function("div", turn_number, lit(block_turns)), lit(_LAST_BLOCK)
    )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    rates: TokenRates = TokenRates(),
    block_turns: int = BLOCK_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format ``turns_df`` (``conv_id``, ``turn``, ``role``, ``parts``); only ``type`` is required in ``PARTS``.

    A typical conversation produces one row. Longer ones are split into blocks of ``block_turns`` turn numbers and
    formatted in parallel, with each block starting a new segment after ``segment_chars`` characters. Sorting by
    ``block`` and ``segment`` restores the order, and turns never span rows. Offsets are code points in each row's text.

    Ties on turn number are broken by role and parts, and null turn numbers sort last. Duplicate rows are kept as
    separate turns. Null roles, parts and texts are treated as empty, and null ids are grouped into one conversation.
    Extra columns are ignored, and empty input produces empty output.
    """
    keyed_df = turns_df.select(
        col("conv_id").cast("long"),
        turn_block_id(col("turn"), block_turns).alias("block"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        "parts",
    )
    sorted_df = keyed_df.repartition("conv_id", "block").sortWithinPartitions(
        *keyed_df.columns
    )
    return map_rows(
        sorted_df,
        partial(_build_segments, template, rates, segment_chars),
        SEGMENT_COLUMNS,
    )


def _build_segments(
    template: ChatTemplate, rates: TokenRates, segment_chars: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    for block_key, turns in itertools.groupby(
        rows, lambda row: (row["conv_id"], row["block"])
    ):
        formatter = ChatFormatter(template, rates)
        segment_index = 0
        for turn in turns:
            if formatter.length >= segment_chars:
                yield *block_key, segment_index, *formatter.result()
                formatter = ChatFormatter(template, rates)
                segment_index = segment_index + 1
            formatter.visit_turn(turn["role"], turn["parts"] or [])
        yield *block_key, segment_index, *formatter.result()
