import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbwatch.llm import packing, queries
from tests.helpers import read, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ids_to_bytes,
    make_documents_df,
    reference_token_ids,
    prose,
    read_tokenizer_json,
)
from tests.llm.test_best_fit import reference_best_fit

TOKENIZER_JSON = read_tokenizer_json(queries.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_str(TOKENIZER_JSON)
ENCODER = packing._build_encoder(TOKENIZER_JSON)

EDGE_CASE_FRAGMENTS = [
    *"ab Z1.,'-!\n\n\t\r×é日😀İΣ",
    *"\x1c\x85\xa0́  　",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)


def expected_pieces(rows, max_length: int = 2048) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(TOKENIZER, text), 1]
        chunks = (
            (start, ids[start : start + max_length])
            for start in range(0, len(ids), max_length)
        )
        pieces += [
            (doc_id, start, len(chunk), ids_to_bytes(chunk), len(ids))
            for start, chunk in chunks
        ]
    return pieces


def get_validated_loads(packed) -> list[int]:
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(
        packed.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    return sorted(loads.values())


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_fragment_encoding_matches_full_text_encoding(texts):
    encoded = ENCODER(pa.array(texts))
    assert encoded.to_pylist() == [
        ids_to_bytes(reference_token_ids(TOKENIZER, text)) for text in texts
    ]


def test_distributed_packing_matches_global_best_fit(spark, medium):
    packed = queries.packed_pieces(spark, medium)
    pieces = expected_pieces(
        to_sorted_tuples(read(medium, "documents").select(["doc_id", "text"]))
    )
    expected = [
        (doc_id, start, length, zlib.crc32(ids), total)
        for doc_id, start, length, ids, total in pieces
    ]
    assert to_sorted_tuples(packed.drop("sequence_id", "offset")) == to_sorted_tuples(
        expected
    )
    loads = get_validated_loads(packed)
    assert loads == reference_best_fit([piece[2] for piece in pieces], 2048)
    assert sum(loads) > 0.99 * 2048 * len(loads)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_packing_preserves_all_tokens_of_edge_case_rows(spark, rows):
    pieces = packing.tokenize_and_split(
        make_documents_df(spark, rows, clashing=True), queries.PACKING_TOKENIZER, 1
    )
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "'old' AS offset", "'mine' AS size")
    )
    assert to_sorted_tuples(packed.drop("sequence_id", "offset")) == to_sorted_tuples(
        (*piece, "mine") for piece in expected_pieces(rows)
    )
    assert max(get_validated_loads(packed), default=0) <= 2048


def test_sort_merge_join_fallback_matches_broadcast_join(spark, monkeypatch):
    documents = make_documents_df(spark, [(i, prose(i, i)) for i in range(60)])
    pieces = packing.tokenize_and_split(documents, queries.PACKING_TOKENIZER, 1, 48)
    broadcast_result = to_sorted_tuples(packing.pack_pieces(pieces, 48))
    monkeypatch.setattr(
        packing, "broadcast_if_small", lambda placements: placements.hint("merge")
    )
    assert to_sorted_tuples(packing.pack_pieces(pieces, 48)) == broadcast_result


def test_sequences_contain_their_pieces_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    def pack_and_build(rows):
        packed = packing.pack_pieces(
            packing.tokenize_and_split(
                make_documents_df(spark, rows), queries.PACKING_TOKENIZER, 1, 48
            ),
            48,
        )
        return packed.collect(), {
            row.sequence_id: row
            for row in packing.build_sequences(packed, 7, 48).collect()
        }

    pieces, sequences = pack_and_build([(i, prose(i, i)) for i in range(30)])
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
        assert piece.offset in sequences[piece.sequence_id].offsets
    assert pack_and_build([(0, "a b")])[1][0].ids[12:] == ids_to_bytes([7] * 45)
    assert len(pack_and_build([(0, "a b c")])[1][0].ids) == 16


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    rows = [(0, "Two  WORDS"), (1, "")]
    word_tokenizer = Tokenizer.from_str(read_tokenizer_json(queries.WORD_TOKENIZER))
    pieces = packing.tokenize_and_split(
        make_documents_df(spark, rows), queries.WORD_TOKENIZER, 9
    ).select("doc_id", "ids")
    assert to_sorted_tuples(pieces) == [
        (doc_id, ids_to_bytes([*reference_token_ids(word_tokenizer, text), 9]))
        for doc_id, text in rows
    ]


def test_rejects_piece_longer_than_context_window(spark):
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        packing.pack_pieces(
            spark.createDataFrame([(0, 0, 9)], "doc_id long, start long, length long"),
            8,
        )
