"""Document fingerprints using a homomorphic multiset hash (Bellare and Micciancio, Eurocrypt 1997).

Each paragraph is hashed to a wide vector, and a text's fingerprint is the sum of these vectors modulo
2**16. The fingerprint is therefore independent of paragraph order and can be updated incrementally without
the rest of the text. A paragraph is a non-blank line, stripped of surrounding ASCII whitespace.

The leading lanes are uniformly distributed and determine equality. The trailing lanes hold +1 or -1, so
the angle between two sums estimates the paragraph overlap of their texts.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from shopstrata.llm.tasks import map_values, to_utf8_bytes

_LANE_DTYPE = np.dtype("<u2")
_PARAGRAPH_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MultisetHash:
    """Column functions for binary fingerprints with ``lanes`` uniform and ``sign_lanes`` signed 16-bit lanes.

    The default width makes accidental collisions negligible. For adversarial input, set ``lanes`` to 1024.
    Null texts and null fingerprints are treated like the empty text, whose fingerprint is all zeros.
    """

    lanes: int = 64
    sign_lanes: int = 128

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of a whole text, counting every occurrence of a repeated paragraph."""
        return map_values(
            lambda value: self._sum(value).tobytes(), "binary", to_utf8_bytes(text)
        )

    def update(
        self, fingerprint: Column | str, inserted: Column | str, deleted: Column | str
    ) -> Column:
        """Update a fingerprint by adding the paragraphs in ``inserted`` and removing those in ``deleted``."""

        def apply_delta(
            previous: bytes | None, inserted_text: bytes, deleted_text: bytes
        ) -> bytes:
            return (
                (
                    self._lanes_of(previous)
                    + self._sum(inserted_text)
                    - self._sum(deleted_text)
                )
                .astype(_LANE_DTYPE)
                .tobytes()
            )

        return map_values(
            apply_delta,
            "binary",
            fingerprint,
            to_utf8_bytes(inserted),
            to_utf8_bytes(deleted),
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the cosine similarity of the paragraph counts, from 0 to 1. Equal fingerprints score 1.

        The standard error is at most ``sign_lanes ** -0.5``. The estimate is invalid if a text repeats one
        paragraph more than 32,767 times, although equality is still detected.
        """
        return map_values(self._cosine, "double", left, right)

    def _sum(self, text: bytes) -> np.ndarray:
        paragraphs = list(filter(None, map(bytes.strip, text.split(b"\n"))))
        uniform_bytes = self.lanes * _LANE_DTYPE.itemsize
        digest_size = uniform_bytes + math.ceil(self.sign_lanes / 8)
        lanes = self._lanes_of(None)
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            batch = paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
            digests = b"".join(
                hashlib.shake_128(paragraph).digest(digest_size) for paragraph in batch
            )
            hashes = np.frombuffer(digests, np.uint8).reshape(-1, digest_size)
            bit_counts = np.unpackbits(
                hashes[:, uniform_bytes:], axis=1, count=self.sign_lanes
            ).sum(axis=0, dtype=_LANE_DTYPE)
            lanes[: self.lanes] += (
                hashes[:, :uniform_bytes]
                .view(_LANE_DTYPE)
                .sum(axis=0, dtype=_LANE_DTYPE)
            )
            lanes[self.lanes :] += 2 * bit_counts - len(batch)
        return lanes

    def _lanes_of(self, fingerprint: bytes | None) -> np.ndarray:
        return (
            np.frombuffer(fingerprint, _LANE_DTYPE)
            if fingerprint
            else np.zeros(self.lanes + self.sign_lanes, _LANE_DTYPE)
        )

    def _cosine(self, left: bytes | None, right: bytes | None) -> float:
        left_vec, right_vec = self._lanes_of(left), self._lanes_of(right)
        if np.array_equal(left_vec, right_vec):
            return 1.0
        left_vec, right_vec = (
            lanes[self.lanes :].view("<i2").astype(float)
            for lanes in (left_vec, right_vec)
        )
        return min(
            max(float(left_vec @ right_vec), 0.0)
            / (math.sqrt((left_vec @ left_vec) * (right_vec @ right_vec)) or 1.0),
            1.0,
        )


def with_fingerprints(
    documents: DataFrame, hasher: MultisetHash = MultisetHash()
) -> DataFrame:
    """Add a ``fingerprint`` column to ``documents``, computed from ``text``.

    Texts with the same paragraphs, in any order, have the same fingerprint; null, empty and blank texts get all
    zeros. Duplicate rows are preserved, any ``fingerprint`` column is replaced, and empty input gives empty output.
    """
    return documents.withColumn("fingerprint", hasher.fingerprint("text"))


def to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a lowercase hex string."""
    return lower(F.hex(fingerprint))
