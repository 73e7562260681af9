"""Turning texts into token ids with a ``tokenizers`` vocabulary."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHE_BYTES = 64 * 1024**2

_IDS = pa.large_list(pa.uint32())
_TEXTS_PER_CALL = 4096
_PROBE_TEXT = "It's  a PROBE,\tof 42\nwörds\r\n\r\n... end"


class TokenEncoder:
    """The tokenizer in the JSON file at ``path``, which only the submitting machine needs to have.

    ``by_word`` is for tokenizers that discard white space and never merge across it. Each distinct
    word is then encoded once per worker, which gives the same ids many times faster.
    """

    def __init__(
        self,
        path: str,
        by_word: bool = False,
        max_remembered_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._max_remembered_bytes = max_remembered_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _IDS)
        apart, together = (
            self._encode_whole(pa.array(texts)).values
            for texts in (_PROBE_TEXT.split(), [_PROBE_TEXT])
        )
        if by_word and apart != together:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """The ids of each whole, non-null text, with no special tokens added."""
        if not self._by_word:
            return self._encode_whole(texts)
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        distinct = words.values.dictionary_encode()
        ids = self._encode_words(distinct.dictionary).take(distinct.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(words.offsets), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        places = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = places < 0
        places[is_new] = len(self._words) + np.arange(is_new.sum())
        new_words = words.filter(is_new)
        ids = pa.concat_arrays([self._word_ids, self._encode_whole(new_words)])
        # Common words are met early, so a full memory simply stops learning.
        if (
            self._words.nbytes + new_words.nbytes + ids.nbytes
            <= self._max_remembered_bytes
        ):
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                ids,
            )
        return ids.take(places)

    def _encode_whole(self, texts: pa.Array) -> pa.LargeListArray:
        parts = [pa.array([], _IDS)]
        for first in range(0, len(texts), _TEXTS_PER_CALL):
            some = texts.slice(first, _TEXTS_PER_CALL).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            )
            parts.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(parts)
