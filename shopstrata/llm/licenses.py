"""Detect licence notices using a positional inverted index of rare words.

Words are weighted by inverse document frequency (IDF) across the templates, and the index stores the
positions of each template's rarest words. Each occurrence of such a word in a text votes for the matching
templates and start positions. A candidate with enough votes must match the template's key phrases exactly
and have enough of its other words nearby. The scan is a single pass of built-in expressions, with no shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    flatten,
    forall,
    get,
    greatest,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from shopstrata.llm.arrays import nested_literal, let, total
from shopstrata.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    STOP_WORDS,
    Template,
)
from shopstrata.llm.tables import read_table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RARE_WORDS = 8
MIN_VOTES = 2
# Maximum shift of a key phrase from its expected position, in words. Not applied if the phrase is the whole template.
POSITION_TOLERANCE = 8
MIN_COVERAGE = 0.6

# A position and a template id are packed into one long, which sorts and compares faster than a struct.
_NUMBER_BITS = 20
_INDEX_ENTRY_SCHEMA = """label string, length int, votes int, slack int, shifts array<int>,
    phrases array<struct<offset int, words array<string>>>, weights array<struct<word string, idf double>>"""


class TemplateIndex:
    """Inverted index of the templates' rare words, stored as column expressions for matching word arrays."""

    def __init__(self, templates: Sequence[Template]) -> None:
        tokenized = [_words(template.wording) for template in templates]
        frequencies = Counter(word for words in tokenized for word in set(words))
        idf = {
            word: math.log(1 + len(tokenized) / frequency)
            for word, frequency in frequencies.items()
        }
        entries, postings = [], defaultdict(list)
        for template_id, (template, words) in enumerate(zip(templates, tokenized)):
            rare_words = sorted(
                set(words) - STOP_WORDS or set(words),
                key=lambda word: (-idf[word], word),
            )[:RARE_WORDS]
            offsets = [
                offset for offset, word in enumerate(words) if word in rare_words
            ]
            for offset in offsets:
                postings[words[offset]].append(
                    {"number": template_id, "offset": offset}
                )
            entries.append(
                _build_index_entry(
                    template, words, idf, votes=min(MIN_VOTES, len(offsets))
                )
            )
        self.rare_words = sorted(postings)
        self._postings = nested_literal(
            postings, "map<string, array<struct<number int, offset int>>>"
        )
        self._entries = nested_literal(entries, f"array<struct<{_INDEX_ENTRY_SCHEMA}>>")

    def matches(self, words: Column, min_coverage: float) -> Column:
        """Return the notices found in the ``words`` column, ordered by position and then by template."""
        anchors = transform(
            self._candidates(words), lambda candidate: self._anchor(words, candidate)
        )
        distinct_anchors = sort_array(array_distinct(array_compact(anchors)))
        verified = transform(
            distinct_anchors, lambda anchor: self._verify(words, anchor)
        )
        return F.filter(verified, lambda match: match["coverage"] >= min_coverage)

    def _entry_of(self, packed: Column) -> Column:
        return self._entries[_unpack_number(packed)]

    def _candidates(self, words: Column) -> Column:
        """Return the packed (start position, template id) pairs that receive enough rare-word votes."""

        def get_votes(position: Column) -> Column:
            return transform(
                self._postings[words[position]],
                lambda posting: _pack(position - posting["offset"], posting["number"]),
            )

        def filter_by_min_votes(votes: Column) -> Column:
            return F.filter(
                votes,
                lambda vote, i: get(votes, i + self._entry_of(vote)["votes"] - 1)
                == vote,
            )

        positions = array_compact(
            transform(
                words, lambda word, position: when(word.isin(self.rare_words), position)
            )
        )
        return array_distinct(
            let(
                sort_array(flatten(transform(positions, get_votes))),
                filter_by_min_votes,
            )
        )

    def _anchor(self, words: Column, candidate: Column) -> Column:
        """Align a candidate to its first key phrase, so all parts of a reworded notice resolve to one position."""
        entry = self._entry_of(candidate)
        first_phrase = entry["phrases"][0]
        return _pack(
            _find_nearest_phrase(
                words,
                first_phrase["words"],
                _unpack_position(candidate) + first_phrase["offset"],
                entry,
            ),
            _unpack_number(candidate),
        )

    def _verify(self, words: Column, anchor: Column) -> Column:
        entry = self._entry_of(anchor)
        start = _unpack_position(anchor) - entry["phrases"][0]["offset"]
        window_start = greatest(start - entry["slack"], lit(0))
        window_end = start + entry["length"] + entry["slack"]

        def compute_coverage(window_words: Column) -> Column:
            matched_weights = F.filter(
                entry["weights"],
                lambda weight: array_contains(window_words, weight["word"]),
            )
            return total(matched_weights["idf"], 0.0) / total(
                entry["weights"]["idf"], 0.0
            )

        def has_phrase(phrase: Column) -> Column:
            return _find_nearest_phrase(
                words, phrase["words"], start + phrase["offset"], entry
            ).isNotNull()

        match = struct(
            entry["label"].alias("label"),
            _unpack_number(anchor).alias("template"),
            _unpack_position(anchor).cast("long").alias("word"),
            let(
                F.slice(words, window_start + 1, window_end - window_start),
                compute_coverage,
            ).alias("coverage"),
        )
        return when(forall(entry["phrases"], has_phrase), match)


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_index_entry(
    template: Template, words: list[str], idf: dict[str, float], votes: int
) -> dict:
    phrase_matches = re.finditer(r"\{(.*?)\}", template.wording, re.DOTALL)
    phrases = [
        {
            "offset": len(_words(template.wording[: match.start()])),
            "words": _words(match[1]),
        }
        for match in phrase_matches
    ]
    if not phrases or not all(phrase["words"] for phrase in phrases):
        raise ValueError(
            f"the template for {template.label} needs key phrases of one word or more"
        )
    slack = 0 if phrases[0]["words"] == words else POSITION_TOLERANCE
    return {
        "label": template.label,
        "length": len(words),
        "votes": votes,
        "slack": slack,
        "shifts": sorted(range(-slack, slack + 1), key=abs),
        "phrases": phrases,
        "weights": [{"word": word, "idf": idf[word]} for word in sorted(set(words))],
    }


def _pack(position: Column, template_id: Column) -> Column:
    return shiftleft(position.cast("long"), _NUMBER_BITS) + template_id


def _unpack_position(packed: Column) -> Column:
    return shiftright(packed, _NUMBER_BITS).cast("int")


def _unpack_number(packed: Column) -> Column:
    return packed.bitwiseAND((1 << _NUMBER_BITS) - 1).cast("int")


def _find_nearest_phrase(
    words: Column, phrase: Column, expected_pos: Column, entry: Column
) -> Column:
    """Return the position of ``phrase`` nearest to ``expected_pos`` within the template's slack, or null if absent."""

    def matches_at(shift: Column) -> Column:
        return when(
            expected_pos + shift >= 0,
            F.slice(words, expected_pos + shift + 1, size(phrase)) == phrase,
        )

    return expected_pos + get(F.filter(entry["shifts"], matches_at), 0)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each row's full ``text``, ignoring ASCII case, and return ``doc_id``, ``n_words`` and ``matches``.

    Each match has a ``label``; a ``template`` index; ``word``, the zero-based position of its first key phrase;
    and ``coverage``, the IDF-weighted fraction of the template's words found. All templates that match at a
    position are reported. Null and empty texts have no words. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    lowercase_text = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized_df = documents.select(
        "doc_id",
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    matches = TemplateIndex(templates).matches(col("words"), min_coverage)
    return tokenized_df.select(
        "doc_id", size("words").cast("long").alias("n_words"), matches.alias("matches")
    )


def run_license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names a licence family, all licences detected, and the highest match coverage."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents"), NAME_TEMPLATES + NOTICE_TEMPLATES
    )
    return scanned_df.withColumn(
        "names",
        F.filter("matches", lambda match: match["template"] < len(NAME_TEMPLATES)),
    ).select(
        "doc_id",
        "n_words",
        size("names").cast("long").alias("n_base"),
        array_min("names.word").alias("first_word"),
        array_max("names.word").alias("last_word"),
        format_labels("names").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )
