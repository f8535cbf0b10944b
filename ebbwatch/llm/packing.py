"""Pack tokenized documents into training sequences by best-fit decreasing (Ding et al. 2024).

Only documents longer than the context window are split, into full windows plus a remainder. `tokenize_and_split`
creates the pieces, `pack_pieces` assigns them to sequences, and `build_sequences` concatenates them.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)
from tokenizers import Tokenizer

from ebbwatch.llm import best_fit
from ebbwatch.llm.arrays import pack_binary_array, unpack_binary_array
from ebbwatch.llm.fragments import (
    ID_TYPE,
    PUNCTUATION_CHARS,
    SINGLE_WORD_PATTERN,
    FragmentEncoder,
    broadcast_tokenizer,
)
from ebbwatch.llm.frames import broadcast_if_small, store
from ebbwatch.llm.ordered_sets import SegmentTree
from ebbwatch.llm.texts import Batches, select_id_and_text, map_texts

WINDOW = 2048

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenize_and_split(
    documents: DataFrame, tokenizer_file: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each text, append `eos_id` and split the result into pieces of at most `window` tokens.

    Returns `doc_id`, `start`, `length`, `ids` and `doc_tokens` per piece. `ids` holds little-endian 32-bit
    integers. A null or empty text yields one piece containing only `eos_id`. Each row is a separate document,
    even if its id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        # Built on the first batch and released with the task, so idle workers don't retain cached fragments.
        get_encoder = cache(_build_encoder)
        for batch in batches:
            data, byte_offsets = unpack_binary_array(
                get_encoder(definition.value)(batch["text"])
            )
            token_offsets = byte_offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), token_offsets[1:], eos_id)
            doc_lengths = np.diff(token_offsets) + 1
            doc_indices = np.repeat(np.arange(len(batch)), -(-doc_lengths // window))
            starts = (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            ) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            pieces = pack_binary_array(ids, np.append(0, np.cumsum(lengths)))
            yield [
                batch["doc_id"].take(doc_indices),
                starts,
                lengths,
                pieces,
                doc_lengths[doc_indices],
            ]

    return map_texts(
        select_id_and_text(documents),
        tokenize_batches,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def pack_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `doc_id`, a `start` and a `length` from 1 to `window`.

    Pieces are assigned longest first to the sequence with the smallest remaining capacity that fits, found with
    a segment tree. Ties in length are broken by a hash of id and start. Other columns are preserved, but existing
    `sequence_id` and `offset` columns are overwritten.
    """
    payload = pieces.drop("sequence_id", "offset")
    items = payload.select(
        "doc_id", "start", col("length").alias("size"), struct("*").alias("piece")
    )
    stored_items = store(items.withColumn("row", monotonically_increasing_id()))
    size_counts = best_fit.count_sizes(stored_items)
    if not all(size and 0 < size <= window for size in size_counts):
        raise ValueError(f"every piece must have 1 to {window} tokens")
    # Keep the token ids out of the bin assignment shuffle and join them back once at the end.
    plan = best_fit.plan_packing(size_counts, window, SegmentTree(window))
    assignments = store(
        best_fit.place(stored_items.drop("piece"), ["doc_id", "start"], plan).select(
            "row", "bin", "level"
        )
    )
    assigned_items = stored_items.join(broadcast_if_small(assignments), "row")
    return assigned_items.select(
        "piece.*", col("bin").alias("sequence_id"), col("level").alias("offset")
    )


def build_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `n_tokens`, piece start `offsets` and `ids`.

    The ids are padded to `window`, unless the token count is a power of two and so already a valid batch shape.
    """
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(
        ids, window * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def _build_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """Build a text-to-ids encoder. Per-fragment encoding is only known to be equivalent for plain byte-level tokenizers."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_fragment(fragment: str) -> list[int]:
        """Encode a fragment, passing single words directly to the model, which is twice as fast."""
        if not SINGLE_WORD_PATTERN.fullmatch(fragment):
            return encode_text(fragment)
        return [
            token.id
            for token in model.tokenize(
                codecs.charmap_decode(fragment.encode(), None, _BYTE_LEVEL_ALPHABET)[0]
            )
        ]

    if _is_plain_byte_level(definition):
        return FragmentEncoder(
            lambda fragments: _packed(list(map(encode_fragment, fragments)))
        )
    return lambda texts: _packed(list(map(encode_text, texts.to_pylist())))


def _packed(id_lists: list[list[int]]) -> pa.Array:
    return pack_binary_array(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
        np.cumsum([0, *map(len, id_lists)]),
    )


def _is_plain_byte_level(definition: str) -> bool:
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    delimiters = set(f" \n{PUNCTUATION_CHARS}")
    return (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and not any(
            token["rstrip"] or delimiters & set(token["content"])
            for token in config["added_tokens"]
        )
        and not any(
            SINGLE_WORD_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )
