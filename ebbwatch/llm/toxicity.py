"""Score toxicity with a factorization machine over hashed terms.

A text's terms are its distinct lowercased words and their stems. The model learns pairwise interactions as well as
per-term weights, so an insult can score higher when a group is mentioned in the same text.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    log,
    when,
    xxhash64,
)

from ebbwatch.llm import factorization
from ebbwatch.llm.arrays import (
    TokenizedTexts,
    hash_each,
    pack_binary_array,
    unique_counts,
    unpack_binary_array,
)
from ebbwatch.llm.factorization import FactorizationMachine, TrainingSettings
from ebbwatch.llm.frames import sample_by_lowest_hash, temporary_tables
from ebbwatch.llm.texts import (
    Batches,
    select_id_and_text,
    map_batches,
    map_texts,
    split_batch,
    map_text_column,
)
from ebbwatch.runtime import spread

STEM_BYTES = (4, 6)
TERM_BITS = 31

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WIDE_PUNCTUATION = "“”„‘’«»…–—¡¿"


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary. `terms` holds the sorted term hashes, one per feature."""

    terms: np.ndarray
    machine: FactorizationMachine

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        words = _words(texts)
        feature_ids = _lookup_term_indices(_term_hashes(words.distinct), self.terms)[
            :, words.codes
        ]
        packed_pairs, _ = unique_counts(
            (words.owners << TERM_BITS | feature_ids)[feature_ids >= 0]
        )
        return self.machine.probabilities(
            *np.divmod(packed_pairs, 1 << TERM_BITS), len(texts)
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on at most `max_examples` rows of `labels` (`doc_id`, `toxic`), sampled by a hash of the id.

    Spark extracts the terms and selects up to `max_terms` as features. Training then needs one bit per example
    and term. Label rows with nulls are dropped, ids with conflicting labels count as toxic, and identical examples
    are deduplicated. Unless both classes are present, the model predicts the smoothed toxic rate for every text.
    """
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = grouped_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = sample_by_lowest_hash(
        doc_labels.withColumn("draw", xxhash64("doc_id")), max_examples
    ).drop("draw")
    labelled_texts = select_id_and_text(documents).join(
        broadcast(sampled_labels), "doc_id"
    )
    with temporary_tables(documents.sparkSession) as materialize:
        examples = materialize(
            map_texts(
                labelled_texts,
                _with_terms,
                "text_key long, toxic boolean, terms array<int>",
            ).distinct()
        )
        terms = _select_informative_terms(examples, max_terms)
        train_table = (
            _encode_term_bitsets(examples, terms)
            .toArrow()
            .sort_by([("text_key", "ascending"), ("toxic", "ascending")])
        )
    bitsets = unpack_binary_array(train_table["bits"].combine_chunks())[0].reshape(
        len(train_table), -(-len(terms) // 8)
    )
    return ToxicityModel(
        terms,
        factorization.fit(
            bitsets, len(terms), train_table["toxic"].to_numpy(), settings
        ),
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each row's full text, in one pass without a shuffle.

    Null or empty text is scored as having no terms. Rows are scored independently, so null and duplicate ids pass
    through and identical texts get the same score. Other columns are ignored; empty input returns an empty DataFrame.
    """
    return spread(select_id_and_text(documents)).select(
        "doc_id", _probability(documents, model).alias("score")
    )


def filter_by_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return spread(documents).filter(_probability(documents, model) < threshold)


def _probability(documents: DataFrame, model: ToxicityModel) -> Column:
    return map_text_column(documents.sparkSession, model.probabilities, "double")


def _words(texts: pa.Array) -> TokenizedTexts:
    data, offsets = unpack_binary_array(texts)
    cleaned_texts = pack_binary_array(
        np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8),
        offsets,
    )
    words = TokenizedTexts.of(
        pc.utf8_split_whitespace(cleaned_texts.view(pa.large_string()))
    )
    return words._replace(
        distinct=pc.utf8_lower(pc.utf8_trim(words.distinct, _WIDE_PUNCTUATION))
    )


def _term_hashes(words: pa.Array) -> np.ndarray:
    """Return one row of hashes for the full words and one per stem length. A short word is its own stem."""
    stems = (
        pc.binary_slice(words.cast(pa.large_binary()), 0, length)
        for length in STEM_BYTES
    )
    return (
        np.stack([hash_each(words), *map(hash_each, stems)]) >> (64 - TERM_BITS)
    ).astype(np.int32)


def _lookup_term_indices(hashes: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Return the index of each hash in `terms`, or -1 if it is not found."""
    return (
        pc.index_in(hashes.ravel(), pa.array(terms))
        .fill_null(-1)
        .to_numpy()
        .reshape(hashes.shape)
    )


def _with_terms(batches: Batches) -> Iterator[list]:
    for batch in batches:
        words = _words(batch["text"])
        packed_pairs, _ = unique_counts(
            (
                words.owners << TERM_BITS | _term_hashes(words.distinct)[:, words.codes]
            ).ravel()
        )
        row_indices, terms = np.divmod(packed_pairs, 1 << TERM_BITS)
        term_lists = pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(batch) + 1)), terms
        )
        yield [hash_each(batch["text"]).view(np.int64), batch["toxic"], term_lists]


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the top terms by G-test against the label, plus the most frequent, which may matter only in pairs."""
    num_examples, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    if num_toxic in (0, num_examples):
        return np.zeros(0, np.int32)

    def compute_g_term(
        observed: Column, row_total: Column, class_rate: float
    ) -> Column:
        return when(
            observed > 0, observed * log(observed / (row_total * class_rate))
        ).otherwise(0)

    num_present = col("texts")
    num_absent = num_examples - col("texts")
    toxic_rate = num_toxic / num_examples
    g_score = (
        compute_g_term(col("toxic"), num_present, toxic_rate)
        + compute_g_term(num_present - col("toxic"), num_present, 1 - toxic_rate)
        + compute_g_term(num_toxic - col("toxic"), num_absent, toxic_rate)
        + compute_g_term(
            num_absent - num_toxic + col("toxic"), num_absent, 1 - toxic_rate
        )
    )
    occurrences = examples.select("toxic", explode("terms").alias("term"))
    term_stats = occurrences.groupBy("term").agg(
        count("*").alias("texts"), count_if("toxic").alias("toxic")
    )
    term_stats = term_stats.filter(num_present > 1).withColumn("dependence", g_score)
    frequent_terms = term_stats.orderBy(desc("texts"), "term").limit(max_terms // 32)
    significant_terms = term_stats.filter(col("dependence") >= math.log(num_examples))
    predictive_terms = significant_terms.orderBy(desc("dependence"), "term").limit(
        max_terms - max_terms // 32
    )
    return np.unique(
        frequent_terms.union(predictive_terms).toArrow()["term"].to_numpy()
    )


def _encode_term_bitsets(examples: DataFrame, terms: np.ndarray) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> list:
        feature_ids = _lookup_term_indices(batch["terms"].flatten().to_numpy(), terms)
        has_term = np.zeros((len(batch), len(terms)), bool)
        has_term[
            pc.list_parent_indices(batch["terms"]).to_numpy()[feature_ids >= 0],
            feature_ids[feature_ids >= 0],
        ] = True
        return [
            batch["text_key"],
            batch["toxic"],
            [row.tobytes() for row in np.packbits(has_term, axis=1)],
        ]

    def encode_partition(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield from map(
                encode_batch,
                split_batch(
                    batch, 4 * batch["terms"].value_lengths().to_numpy() + len(terms)
                ),
            )

    return map_batches(
        examples, encode_partition, "text_key long, toxic boolean, bits binary"
    )
