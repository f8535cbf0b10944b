from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ebbwatch.llm import bpe, fragments, queries
from ebbwatch.llm.merge_table import MergeTable
from tests.helpers import read, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ids_to_bytes,
    make_documents_df,
    reference_token_ids,
    prose,
    read_tokenizer_json,
)
from tests.llm.test_packing import TEXTS

TOKENIZER = Tokenizer.from_str(read_tokenizer_json(queries.WORD_TOKENIZER))
CODEC = bpe.Codec(read_tokenizer_json(queries.WORD_TOKENIZER))


def round_trip(text: str | None) -> tuple[bytes, str]:
    ids = reference_token_ids(TOKENIZER, text)
    return ids_to_bytes(ids), TOKENIZER.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=500)
@given(TEXTS)
def test_encode_and_decode_match_reference_tokenizer(texts):
    ids = CODEC.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), CODEC.decode(ids).to_pylist())) == list(
        map(round_trip, texts)
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("aeinorsth", min_size=1, max_size=14) | st.text("ah", min_size=1),
        min_size=1,
        max_size=40,
    )
)
def test_verification_rejects_exactly_the_incorrect_proposals(words):
    symbols, bounds = CODEC.symbols(words)
    tokens, word_indices = CODEC.merges.propose(symbols, bounds)
    expected = [
        CODEC.merges.merge(word.tolist()) for word in np.split(symbols, bounds[1:-1])
    ]
    mismatches = [
        i
        for i, merged in enumerate(expected)
        if tokens[word_indices == i].tolist() != merged
    ]
    assert CODEC.merges.failing_words(tokens, word_indices).tolist() == mismatches


def test_merges_only_failing_words_and_never_proposes_unreachable_tokens(monkeypatch):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    table = MergeTable(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")])
    merge_calls = []
    original_merge = table.merge
    monkeypatch.setattr(
        table, "merge", lambda word: merge_calls.append(word) or original_merge(word)
    )
    tokens, word_indices = table.encode(
        np.array([0, 1, 0, 1, 2, 1, 2, 0]), np.array([0, 2, 5, 8])
    )
    assert (tokens.tolist(), word_indices.tolist(), merge_calls) == (
        [4, 0, 3, 3, 0],
        [0, 1, 1, 2, 2],
        [[0, 1, 2]],
    )


def test_fragment_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(fragments, "MAX_REMEMBERED", 5)
    for text in map(prose, range(5)):
        assert CODEC.encode(pa.array([text])).to_pylist() == [round_trip(text)[0]]


def test_round_trip_digests_match_reference_tokenizer(spark, small):
    expected = []
    for row in read(small, "documents").to_pylist():
        ids, decoded = round_trip(row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids) // 4,
                sha256(ids).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert to_sorted_tuples(
        queries.token_round_trips(spark, small)
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_encodes_and_decodes_edge_case_rows_without_truncation(spark, rows):
    encoded = bpe.encode(
        make_documents_df(spark, rows, clashing=True), queries.WORD_TOKENIZER
    )
    expected = [(doc_id, *round_trip(text)) for doc_id, text in rows]
    assert to_sorted_tuples(encoded) == to_sorted_tuples(row[:2] for row in expected)
    assert to_sorted_tuples(
        bpe.decode(encoded, queries.WORD_TOKENIZER)
    ) == to_sorted_tuples(row[::2] for row in expected)


def test_decode_ignores_null_and_unknown_ids(spark):
    encoded = spark.createDataFrame(
        [(0, None), (1, ids_to_bytes([0, 10**6, 49407]))], "doc_id long, ids binary"
    )
    assert to_sorted_tuples(bpe.decode(encoded, queries.WORD_TOKENIZER)) == [
        (0, ""),
        (1, "! <|endoftext|>"),
    ]


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        bpe.encode(make_documents_df(spark, []), queries.PACKING_TOKENIZER)
