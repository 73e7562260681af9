"""Detect and redact secrets, using regex patterns for known formats and entropy for unknown ones.

Every sufficiently long run of a character class is a candidate. A sliding window incrementally updates
character counts and Shannon entropy across the candidate, so a key is detected even when surrounded by
padding. Candidates that match the allow list are skipped. The scan is a single pass of built-in
expressions and requires no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    floor,
    get,
    instr,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shopstrata.llm.arrays import nested_literal, let, cumulative_sums
from shopstrata.llm.tables import read_table


@dataclass(frozen=True)
class SecretFormat:
    """Regex rule. The secret is capture ``group``; it must end the match and be at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule. Flags runs of ``alphabet`` where any ``window`` characters reach ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

FORMATS = (
    SecretFormat("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretFormat("access", "AKIA[A-Z0-9]{16,}"),
    SecretFormat("hex", "[0-9a-f]{24,}"),
)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.8,
    ),
)

# Known false positives of the entropy check. The allow list never overrides a match on a known format.
ALLOW_LIST = (
    r"^[0-9/+_-]++$",  # numbers and dates
    r"^[A-Z/_-]++$",  # uppercase words
    r"^(?:[A-Z]{0,4}+[a-z]{2,}+|[/_-]++[a-z]?[0-9]{1,4}+|[/_-]++(?:[a-z]\b)?+)++[0-9]{0,4}$",  # words, names and paths
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # integrity checksums
    r"(?i)example|placeholder|x{8}|abcdefgh|0123456789",  # placeholders and sequential characters
)

REDACTED = "[REDACTED]"

# A character array uses many times the memory of the original string, so long texts are processed in blocks.
BLOCK_CHARS = 256

_OCCURRENCES_TYPE = "array<struct<value: string, end: int>>"


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum window entropy, in bits per character, of a ``char_class`` run at least one window long.

    For counts ``c`` in a window of size ``w``, the entropy is ``log w - sum(c log c) / w``. Each step
    updates two counts, and therefore two terms of the sum. Because every step copies all counts, they are
    packed as bit fields into a few longs, and each character is represented by its field's bit offset.
    """
    window = char_class.window
    counter_bits = char_class.window.bit_length()
    terms = [count * math.log2(count or 1) for count in range(window + 2)]
    term_deltas = nested_literal(
        [next_term - term for term, next_term in zip(terms, terms[1:])], "array<double>"
    )
    counter_positions = (
        divmod(index, 62 // counter_bits) for index in range(len(char_class.alphabet))
    )
    bit_offsets = [
        64 * word_index + counter_bits * slot for word_index, slot in counter_positions
    ]

    def get_count(bit_offset: Column, counts: Column) -> Column:
        return call_function(
            "shiftright", counts[shiftright(bit_offset, 6)], bit_offset % 64
        ).bitwiseAND(2**counter_bits - 1)

    def build_state(counts: Column, current_sum: Column, min_sum: Column) -> Column:
        return struct(
            counts.alias("counts"), current_sum.alias("current"), min_sum.alias("least")
        )

    def find_min_window_sum(run: Column) -> Column:
        def advance_window(acc: Column, index: Column) -> Column:
            entering = run[index]
            leaving = get(run, index - window)
            counts = acc["counts"]
            leaving_delta = term_deltas[
                get_count(leaving, counts) - (leaving != entering).cast("int")
            ]
            current_sum = (
                acc["current"]
                + term_deltas[get_count(entering, counts)]
                - coalesce(leaving_delta, lit(0.0))
            )
            new_counts = transform(
                counts,
                lambda packed, i: packed
                + _counter_increment(entering, i)
                - _counter_increment(leaving, i),
            )
            return build_state(
                new_counts,
                current_sum,
                least(acc["least"], when(index >= window - 1, current_sum)),
            )

        initial_state = build_state(
            array_repeat(lit(0).cast("long"), bit_offsets[-1] // 64 + 1),
            lit(0.0),
            lit(math.inf),
        )
        return aggregate(
            sequence(lit(0), size(run) - 1), initial_state, advance_window
        )["least"]

    def get_bit_offset(character: Column) -> Column:
        return element_at(
            nested_literal(bit_offsets, "array<int>"),
            instr(lit(char_class.alphabet), character),
        )

    return (
        math.log2(window)
        - let(transform(split(candidate, ""), get_bit_offset), find_min_window_sum)
        / window
    )


def _counter_increment(bit_offset: Column, word_index: Column) -> Column:
    """Return the increment for the counter at ``bit_offset``, or 0 if it is not in word ``word_index``."""
    increment = call_function("shiftleft", lit(1).cast("long"), bit_offset % 64)
    return when(shiftright(bit_offset, 6) == word_index, increment).otherwise(0)


def has_high_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return whether any window reaches ``min_bits``. Blocks overlap so that every window is fully contained in one."""
    block_pattern = f"(?=(.{{{char_class.window},{BLOCK_CHARS + char_class.window - 1}}}+)).{{1,{BLOCK_CHARS}}}+"
    blocks = regexp_extract_all(candidate, lit(block_pattern), 1)
    return exists(
        blocks,
        lambda block: max_window_entropy(block, char_class) >= char_class.min_bits,
    )


def find_secret_spans(
    text: Column | str,
    formats: Sequence[SecretFormat] = FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all secrets in ``text`` as (``start``, ``kind``, ``end``, ``secret_start``) spans; empty for null.

    Offsets are zero-based code point positions, and ``end`` is exclusive. A span covers the full match or
    candidate; the secret itself runs from ``secret_start`` to ``end``. Spans of the same kind never overlap.
    They are sorted by ``start``, with ties broken by rule order.
    """
    text = coalesce(text, lit(""))

    def find_format_spans(rank: int, secret_format: SecretFormat) -> Column:
        def get_secret_length(match: Column) -> Column:
            length = F.length(
                regexp_extract(match, secret_format.pattern, secret_format.group)
                if secret_format.group
                else match
            )
            return when(length >= secret_format.min_length, length)

        return _find_match_spans(
            text, secret_format.pattern, rank, secret_format.kind, get_secret_length
        )

    def find_entropy_spans(rank: int, char_class: CharacterClass) -> Column:
        def get_secret_length(run: Column) -> Column:
            is_allowed = (
                run.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
                if allow_list
                else lit(False)
            )
            return when(is_allowed, None).when(
                has_high_entropy(run, char_class), F.length(run)
            )

        char_pattern = f"[{re.escape(char_class.alphabet)}]"
        return _find_match_spans(
            text,
            f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}",
            rank,
            char_class.kind,
            get_secret_length,
        )

    spans_by_rule = [
        find_format_spans(rank, secret_format)
        for rank, secret_format in enumerate(formats)
    ]
    spans_by_rule += [
        find_entropy_spans(rank, char_class)
        for rank, char_class in enumerate(classes, len(formats))
    ]
    return transform(
        sort_array(concat(*spans_by_rule)), lambda span: span.dropFields("rank")
    )


def _find_match_spans(
    text: Column,
    pattern: str,
    rank: int,
    kind: str,
    get_secret_length: Callable[[Column], Column],
) -> Column:
    """Return the spans of the leftmost non-overlapping matches for which ``get_secret_length`` is not null."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match))
        )
        occurrences = zip_with(
            matches,
            ends,
            lambda match, end: struct(match.alias("value"), end.alias("end")),
        )
        return when(size(matches) > 0, occurrences).otherwise(
            array().cast(_OCCURRENCES_TYPE)
        )

    def build_span(match: Column) -> Column:
        return struct(
            (match["end"] - F.length(match["value"])).alias("start"),
            lit(rank).alias("rank"),
            lit(kind).alias("kind"),
            match["end"].alias("end"),
            (match["end"] - get_secret_length(match["value"])).alias("secret_start"),
        )

    spans = transform(
        let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets), build_span
    )
    return F.filter(spans, lambda span: span["secret_start"].isNotNull())


def redact(text: Column, spans: Column, marker: str = REDACTED) -> Column:
    """Replace each secret in ``spans`` with ``marker``. Adjacent or overlapping secrets share one marker."""

    def extract_unredacted_segments(blocks: Column, secret_spans: Column) -> Column:
        # With starts and ends sorted independently, a gap between secrets occurs only where an end precedes the next start.
        gap_starts = array_prepend(sort_array(secret_spans["end"]), 0)
        gap_ends = array_append(
            sort_array(secret_spans["secret_start"]), F.length(text)
        )
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: struct(
                start.alias("first"), (end - start).alias("size")
            ),
        )
        segments = F.filter(
            gaps,
            lambda gap, index: (gap["size"] > 0)
            | (index == 0)
            | (index == size(secret_spans)),
        )
        return transform(
            segments,
            lambda gap: _substring_from_blocks(blocks, gap["first"], gap["size"]),
        )

    def replace_secrets(secret_spans: Column) -> Column:
        text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARS}}}+"), 0)
        redacted = array_join(
            let(
                text_blocks,
                lambda blocks: extract_unredacted_segments(blocks, secret_spans),
            ),
            marker,
        )
        return when(size(secret_spans) > 0, redacted).otherwise(text)

    return let(spans, replace_secrets)


def _substring_from_blocks(blocks: Column, start: Column, length: Column) -> Column:
    """Return ``length`` characters at offset ``start``. A plain substring would rescan from the beginning each time."""
    offset_in_block = start % BLOCK_CHARS
    first_block, extra_blocks = (
        floor(chars / BLOCK_CHARS).cast("int")
        for chars in (start, offset_in_block + length)
    )
    return substring(
        array_join(F.slice(blocks, first_block + 1, extra_blocks + 1), ""),
        offset_in_block + 1,
        length,
    )


def scan_secrets(documents: DataFrame, **rules: Sequence) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` in its ``text``, passing ``rules`` to :func:`find_secret_spans`.

    Null and empty texts have no spans. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input yields an empty result.
    """
    return documents.select("doc_id", find_secret_spans("text", **rules).alias("spans"))


def redact_secrets(
    documents: DataFrame, marker: str = REDACTED, **rules: Sequence
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. Nulls and texts without secrets are unchanged."""
    return documents.withColumn(
        "text", redact(col("text"), find_secret_spans("text", **rules), marker)
    )


def run_secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by known format and all secret locations, without exposing the values."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    kinds = [secret_format.kind for secret_format in FORMATS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(serialize_spans(filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )
