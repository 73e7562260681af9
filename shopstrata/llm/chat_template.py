"""Chat template markers, reversible escaping, and token counts for attachments."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of a turn: ``turn_start``, role, ``role_end``, content, ``turn_end``.

    Every marker must start with a ``reserved`` string. In roles and content, reserved strings are escaped with a
    backslash after the first character and backslashes are doubled, which prevents turn and placeholder injection.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>\n"
    placeholder: str = "<|{type}|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "<|", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(text) < 2 or "\\" in text for text in self.reserved):
            raise ValueError(
                "a reserved string needs two characters or more, and no backslash"
            )
        for marker in (self.turn_start, self.role_end, self.turn_end, self.placeholder):
            if not marker.startswith(self.reserved):
                raise ValueError(
                    f"the marker {marker!r} does not start with a reserved string"
                )

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        first_char_patterns = [
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in self.reserved
        ]
        return re.compile("|".join([r"\\", *first_char_patterns]))

    def escape(self, text: str) -> str:
        """Escape reserved strings and backslashes in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape` to recover the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and content of each turn in a formatted chat. Placeholders are left unchanged."""
        turn_pattern = f"{re.escape(self.turn_start)}(.*?){re.escape(self.role_end)}(.*?){re.escape(self.turn_end)}"
        for match in re.finditer(turn_pattern, formatted_text, re.DOTALL):
            yield self.unescape(match[1]), self.unescape(match[2])


@dataclass(frozen=True)
class TokenRates:
    """Rates for computing an attachment's encoded token count, falling back to ``unmeasured`` for unknown sizes."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    unmeasured: int = 256

    def image(self, width: int | None, height: int | None) -> int:
        """Return the image token count: one per patch, including partial patches."""
        if not _is_valid_size(width) or not _is_valid_size(height):
            return self.unmeasured
        return math.ceil(width / self.patch_pixels) * math.ceil(
            height / self.patch_pixels
        )

    def audio(self, seconds: float | None) -> int:
        """Return the audio token count: one per frame, including a final partial frame."""
        return (
            math.ceil(seconds * self.tokens_per_second)
            if _is_valid_size(seconds)
            else self.unmeasured
        )

    def document(self, pages: int | None) -> int:
        """Return the document token count, using a fixed number of tokens per page."""
        return (
            pages * self.tokens_per_page if _is_valid_size(pages) else self.unmeasured
        )


def _is_valid_size(value: float | None) -> bool:
    return value is not None and 0 < value < 2**31
