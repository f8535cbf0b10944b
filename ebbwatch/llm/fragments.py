"""Tokenize each distinct fragment of a corpus once instead of once per occurrence.

Texts are split between a visible character and a space or line feed, between a letter and a punctuation mark,
and between a single line feed and a letter. No token of a word-based or byte-level BPE tokenizer spans these
boundaries, so a text's token ids are the concatenation of its fragments' token ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from ebbwatch.llm.arrays import pack_binary_array, unpack_binary_array

# Token ids are serialized to binary values as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Punctuation that starts a new fragment after a letter. Must be a contiguous ASCII range.
PUNCTUATION_CHARS = "!\"#$%&'()*+,-./"

# Most fragments are a single word of Latin letters, for which the encoders have a fast path.
SINGLE_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

MAX_REMEMBERED = 200_000
MAX_CACHED_FRAGMENT_BYTES = 48
_FRAGMENTS_PER_CALL = 4096


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast:
    """Broadcast the contents of a tokenizer JSON file. Relative paths are resolved against TOKENIZER_DIR."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


class FragmentEncoder:
    """Encodes texts using `encode`, which maps fragments to token ids, and keeps the results in a bounded cache."""

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, bounds = unpack_binary_array(texts)
        fragment_offsets = _find_fragment_offsets(data, bounds)
        dict_encoded = pack_binary_array(data, fragment_offsets).dictionary_encode()
        ids, id_bounds = unpack_binary_array(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return pack_binary_array(
            ids, id_bounds[np.searchsorted(fragment_offsets, bounds)]
        )

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        fragments = distinct.to_numpy(zero_copy_only=False)
        token_ids = list(map(self._known.get, fragments))
        miss_indices = [i for i, ids in enumerate(token_ids) if ids is None]
        if len(self._known) > MAX_REMEMBERED:
            self._known = {
                fragment: ids
                for fragment, ids in zip(fragments, token_ids)
                if ids is not None
            }
        for batch_indices in batched(miss_indices, _FRAGMENTS_PER_CALL):
            encoded = self._encode([fragments[i].decode() for i in batch_indices])
            for i, ids in zip(batch_indices, encoded.to_numpy(zero_copy_only=False)):
                token_ids[i] = ids
                if len(fragments[i]) <= MAX_CACHED_FRAGMENT_BYTES:
                    self._known[fragments[i]] = ids
        return pa.array(token_ids, pa.large_binary())


def _find_fragment_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the start offset of each fragment, followed by the end offset of the last one."""

    def is_letter(offsets: np.ndarray) -> np.ndarray:
        lowercased = data.take(offsets, mode="clip") | 0x20
        return (lowercased >= ord("a")) & (lowercased <= ord("z"))

    whitespace_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(whitespace_offsets - lookback, mode="clip") for lookback in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    whitespace_offsets = whitespace_offsets[
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    ]
    line_starts = whitespace_offsets[data[whitespace_offsets] == ord("\n")] + 1
    punct_offsets = np.flatnonzero(
        (data >= ord(PUNCTUATION_CHARS[0])) & (data <= ord(PUNCTUATION_CHARS[-1]))
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    for split_offsets in (
        bounds,
        whitespace_offsets,
        line_starts[is_letter(line_starts)],
        punct_offsets[is_letter(punct_offsets - 1)],
    ):
        is_boundary[split_offsets] = True
    return np.flatnonzero(is_boundary)
