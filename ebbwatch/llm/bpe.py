"""Encode and decode a corpus with a word-based BPE tokenizer, in one pass and without a shuffle.

The tokenizer's normalizer and pre-tokenizer split each text into words. Token ids come from `MergeTable`: greedy
longest match produces candidates, a vectorised check validates adjacent pairs, and only words that fail the check
fall back to BPE merging.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from ebbwatch.llm.arrays import pack_binary_array, unpack_binary_array
from ebbwatch.llm.fragments import (
    ID_TYPE,
    SINGLE_WORD_PATTERN,
    FragmentEncoder,
    broadcast_tokenizer,
)
from ebbwatch.llm.merge_table import MergeTable
from ebbwatch.llm.texts import Batches, select_id_and_text, map_texts


def encode(
    documents: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids` (little-endian 32-bit integers) and optionally the `decoded` text.

    The ids match the `tokenizers` library without added special tokens, truncation or padding; a special token that
    appears literally in the text maps to its id. Null or empty text yields no ids. Rows are independent, so null and
    duplicate `doc_id` values pass through, and empty input gives empty output. Other columns are ignored.
    """
    tokenizer_broadcast = _validate_and_broadcast_tokenizer(
        documents.sparkSession, tokenizer_file
    )

    def encode_batches(batches: Batches) -> Iterator[list]:
        for batch, codec in _with_codec(batches, tokenizer_broadcast):
            ids = codec.encode(batch["text"])
            yield (
                [batch["doc_id"], ids, codec.decode(ids)]
                if with_decoded
                else [batch["doc_id"], ids]
            )

    return map_texts(
        select_id_and_text(documents),
        encode_batches,
        "doc_id long, ids binary" + ", decoded string" * with_decoded,
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids`, returning `doc_id` and `decoded`. Null `ids` give an empty string; unknown ids are skipped."""
    tokenizer_broadcast = _validate_and_broadcast_tokenizer(
        encoded.sparkSession, tokenizer_file
    )

    def decode_batches(batches: Batches) -> Iterator[list]:
        for batch, codec in _with_codec(batches, tokenizer_broadcast):
            yield [batch["doc_id"], codec.decode(batch["text"])]

    input_df = encoded.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("text")
    )
    return map_texts(input_df, decode_batches, "doc_id long, decoded string")


class Codec:
    """Encoder and decoder for a BPE tokenizer that uses an end-of-word suffix such as `</w>` and drops whitespace."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_token_pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._around_specials = re.compile(f"({special_token_pattern or '(?!)'})")
        self._spelling = self._letter_by_letter()

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.merges = MergeTable(vocabulary | self._specials, merges)
        alphabet = [token for token in vocabulary if len(token) == 1]
        self._inner, self._final = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocabulary[char],
                vocabulary[char + suffix],
            )

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._specials).items()
        }
        self._spaced = pa.array(
            [
                id_to_token[i] + " " if i in id_to_token else ""
                for i in range(max(id_to_token) + 2)
            ]
        )
        self.encode = FragmentEncoder(self._encode_fragments)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Return the tokens joined by spaces, matching the output of a tokenizer with no decoder."""
        data, offsets = unpack_binary_array(encoded)
        text, token_offsets = unpack_binary_array(
            self._spaced.take(np.minimum(data.view(ID_TYPE), len(self._spaced) - 1))
        )
        decoded = pack_binary_array(
            text, token_offsets[offsets // ID_TYPE.itemsize]
        ).view(pa.large_string())
        return pc.ascii_rtrim(decoded, " ")

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the character-level token ids of all words, and the word offsets."""
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        offsets = np.cumsum([0, *map(len, words)])
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        return symbols, offsets

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]

    def _letter_by_letter(self) -> dict[int, str] | None:
        """Build a translation table that reproduces the tokenizer's preprocessing of `SINGLE_WORD_PATTERN` matches.

        Return None if such words cannot be processed character by character.
        """
        alphabet = " " + "".join(
            filter(SINGLE_WORD_PATTERN.fullmatch, map(chr, range(256)))
        )
        table = {ord(char): "".join(self._words(char)) for char in alphabet}
        is_equivalent = self._words(alphabet) == [alphabet.translate(table)]
        return (
            table
            if is_equivalent
            and not any(map(SINGLE_WORD_PATTERN.fullmatch, self._specials))
            else None
        )

    def _encode_fragments(self, fragments: list[str]) -> pa.Array:
        words, fragment_offsets, special_ids = [], [0], {}
        for fragment in fragments:
            for part in self._around_specials.split(fragment):
                if part in self._specials:
                    # Add a one-character placeholder; its symbol is replaced with the special token id below.
                    special_ids[len(words)] = self._specials[part]
                    words.append("?")
                elif self._spelling and SINGLE_WORD_PATTERN.fullmatch(part):
                    words.append(part.translate(self._spelling))
                else:
                    words += self._words(part)
            fragment_offsets.append(len(words))
        symbols, word_offsets = self.symbols(words)
        symbols[word_offsets[list(special_ids)]] = list(special_ids.values())
        tokens, word_indices = self.merges.encode(symbols, word_offsets)
        return pack_binary_array(
            tokens.astype(ID_TYPE), np.searchsorted(word_indices, fragment_offsets)
        )


def _with_codec(
    batches: Batches, tokenizer_broadcast: Broadcast
) -> Iterator[tuple[pa.RecordBatch, Codec]]:
    """Pair each batch with a lazily loaded codec, scoped to the task so idle workers retain no cached fragments."""
    load_codec = cache(Codec)
    return ((batch, load_codec(tokenizer_broadcast.value)) for batch in batches)


def _validate_and_broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str
) -> Broadcast:
    """Broadcast the tokenizer JSON, raising ValueError for unsupported tokenizers before any task starts."""
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)
    config = json.loads(tokenizer_broadcast.value)
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("normalized", "single_word")
    ]
    splits_words = [step["type"] for step in pre_tokenizers] == ["Split", "ByteLevel"]
    if (
        any(unsupported)
        or config["decoder"]
        or not splits_words
        or not model.get("end_of_word_suffix")
    ):
        raise ValueError(
            f"{tokenizer_file} is not a plain BPE over the bytes of words, with word ends and no decoder"
        )
    return tokenizer_broadcast
