"""A class-based bigram language model (Brown et al. 1992).

P(word | previous word) = P(class | previous class) P(word | class).

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended. Words are identified by
64-bit hashes and counted individually over all training texts. Each frequent word is its own clustering unit. The
remaining words share one unit per suffix bucket, which also assigns a class to out-of-vocabulary words.

The counts and classes of the most frequent words are sent to every task. The rest of the vocabulary can be
arbitrarily large: it stays in a DataFrame and is joined only to the few tokens that need it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    from_json,
    get,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
    zeroifnull,
)

from ebbwatch.llm import exchange
from ebbwatch.llm.arrays import (
    TokenizedTexts,
    hash_each,
    unique_counts,
    unpack_binary_array,
)
from ebbwatch.llm.exchange import BOUNDARY
from ebbwatch.llm.frames import salted_join, compute_salt_count, store, temporary_tables
from ebbwatch.llm.texts import Batches, select_id_and_text, map_texts

SUFFIX_BYTES = 3
SUFFIX_BUCKETS = 4093
# Smoothing pseudocount added to every word, including unseen ones, in the emissions and the unigram score.
PRIOR = 0.5
_CHUNKS_PER_AGGREGATION = 32
_UNRESOLVED_BIGRAM_COLUMNS = ("first", "second", "first_word", "second_word")


@dataclass(frozen=True)
class Settings:
    """Training settings. Words with at least `min_count` occurrences get their own clustering unit.

    `broadcast_words` affects only the query plan, not the model.
    """

    class_count: int = 64
    rounds: int = 10
    min_count: int = 10
    broadcast_words: int = 2**21


class Lexicon(NamedTuple):
    """The most frequent words sorted by hash, with counts, dedicated unit ids (0 if none) and a trailing sentinel."""

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    first_ending: int

    def look_up(
        self, hashes: np.ndarray, suffix_buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count (0 if it is not in the lexicon) and unit id."""
        idx = np.searchsorted(self.words[:-1], hashes)
        idx[self.words[idx] != hashes] = -1
        return self.counts[idx], np.where(
            self.units[idx] > 0, self.units[idx], self.first_ending + suffix_buckets
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `classes` maps lexicon units to classes, and `class_sizes` counts distinct words per class.

    If any words outside the lexicon have their own unit, `rare_classes` maps each such `word` to its class (`value`).
    """

    lexicon: Broadcast
    rare_words: DataFrame
    classes: np.ndarray
    class_bigrams: np.ndarray
    class_sizes: np.ndarray
    rare_classes: DataFrame | None

    @property
    def text_count(self) -> int:
        return int(self.class_bigrams[BOUNDARY].sum())

    @property
    def token_count(self) -> int:
        return int(self.class_bigrams.sum())

    def log_steps(self) -> np.ndarray:
        """Return log10(P(next class | class) / next class weight). Add a word's log weight to get its log probability.

        A word's weight is 1 + count / PRIOR, and every class except the end token's reserves mass for one unseen word.
        Transitions are interpolated with the class priors using Witten-Bell smoothing (Witten and Bell 1991).
        """
        totals = self.class_bigrams.sum(axis=1)
        class_priors = (totals + 1) / (totals + 1).sum()
        successor_counts = (self.class_bigrams > 0).sum(axis=1, keepdims=True) + 1
        transitions = (self.class_bigrams + successor_counts * class_priors) / (
            totals[:, None] + successor_counts
        )
        return np.log10(transitions / (totals / PRIOR + self.class_sizes + 1))


def fit(documents: DataFrame, settings: Settings = Settings()) -> ClassModel:
    """Count words and bigrams in two passes over the texts, then cluster the words. Null text is treated as empty."""
    texts = select_id_and_text(documents).select("text")
    partial_counts = map_texts(texts, _count_words, "word long, ending int, count long")
    vocabulary = store(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    common_words, rare_words = _split_by_count(vocabulary, settings.broadcast_words)
    local_lexicon = _build_lexicon(common_words.toArrow(), settings)
    lexicon = documents.sparkSession.sparkContext.broadcast(local_lexicon)
    unit_count = local_lexicon.first_ending + SUFFIX_BUCKETS

    rare_units = rare_words.filter(col("count") >= settings.min_count)
    if rare_units.isEmpty():
        bigrams = _count_unit_bigrams(texts, lexicon, unit_count)
        rare_classes = None
        classes, class_bigrams = exchange.cluster(
            bigrams, unit_count, settings.class_count, settings.rounds
        )
    else:
        classes, class_bigrams, rare_classes = _cluster_with_joins(
            texts, lexicon, rare_units, settings
        )

    unit_sizes = np.zeros(unit_count)
    unit_sizes[1 : local_lexicon.first_ending] = 1
    for bucket, word_count in (
        vocabulary.filter(col("count") < settings.min_count)
        .groupBy("ending")
        .count()
        .collect()
    ):
        unit_sizes[local_lexicon.first_ending + bucket] = word_count
    class_sizes = np.bincount(classes, unit_sizes, settings.class_count)
    if rare_classes is not None:
        for class_id, word_count in rare_classes.groupBy("value").count().collect():
            class_sizes[class_id] += word_count
    return ClassModel(
        lexicon,
        rare_words.drop("ending"),
        classes,
        class_bigrams,
        class_sizes,
        rare_classes,
    )


def score(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score each full text, returning `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity`.

    `score` is the model's log10 probability, and `unigram_score` is that of an add-half unigram model with the same
    counts. Null or empty text is scored as one end token. Rows are independent, so null and duplicate ids pass
    through and identical texts get equal scores. Other columns are ignored, and empty input gives empty output.
    Scores are finite even if the model was trained on an empty corpus.
    """
    texts = store(
        _score_by_lexicon(select_id_and_text(documents), model).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    unresolved_words = texts.select("row", inline("unlisted"))
    matched_words = salted_join(
        unresolved_words,
        model.rare_words,
        "word",
        "row",
        compute_salt_count(texts.count()),
    )
    corrections = matched_words.groupBy("row").agg(
        F.sum("times").alias("more_known"),
        F.sum(col("times") * log10(col("count") / PRIOR + 1)).alias("more_log_weights"),
    )
    if model.rare_classes is not None:
        texts = _apply_rare_word_corrections(texts, model)
    log_weights = col("log_weights") + zeroifnull("more_log_weights")
    vocabulary_size = model.class_sizes.sum() + (model.text_count > 0) + 1
    log_normalizer = math.log10(model.token_count / PRIOR + vocabulary_size)
    scored = texts.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("more_known")).alias("n_known"),
        (log_weights - col("n_tokens") * log_normalizer).alias("unigram_score"),
        (log_weights + col("log_steps")).alias("score"),
    )
    return scored.withColumn(
        "perplexity", F.pow(lit(10), -col("score") / col("n_tokens"))
    )


def _tokenize(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray, np.ndarray]:
    """Return the tokenized texts, plus the hash and suffix bucket of each distinct word."""
    words = TokenizedTexts.of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    data, offsets = unpack_binary_array(words.distinct)
    suffixes = np.zeros(len(words.distinct), np.int32)
    for bytes_from_end in range(1, SUFFIX_BYTES + 1):
        idx = offsets[1:] - bytes_from_end
        suffixes = suffixes << 8 | np.where(
            idx >= offsets[:-1], data.take(idx, mode="clip"), 0
        )
    return words, hash_each(words.distinct).view(np.int64), suffixes % SUFFIX_BUCKETS


def _with_boundaries(
    values: np.ndarray, words: TokenizedTexts, text_count: int
) -> np.ndarray:
    """Expand one value per distinct word into token order, with `BOUNDARY` before, between and after the texts."""
    sequence = np.full(len(words.codes) + text_count + 1, BOUNDARY)
    sequence[np.arange(len(words.codes)) + words.owners + 1] = values[words.codes]
    return sequence


def _count_words(batches: Batches) -> Iterator[list]:
    for batch in batches:
        words, hashes, suffix_buckets = _tokenize(batch["text"])
        yield [hashes, suffix_buckets, np.bincount(words.codes)]


def _split_by_count(
    vocabulary: DataFrame, max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split the vocabulary into at most `max_words` common words and the rest, using a histogram of up to 512 buckets.

    Words seen once are always rare, however small the corpus: joining one row is cheaper than broadcasting it.
    """
    count_bucket = floor(8 * log2("count"))
    max_rare_bucket, running_total = 0, 0
    for bucket, word_count in sorted(
        vocabulary.groupBy(count_bucket).count().collect(), reverse=True
    ):
        running_total += word_count
        if running_total > max_words:
            max_rare_bucket = bucket
            break
    return vocabulary.filter(count_bucket > max_rare_bucket), vocabulary.filter(
        count_bucket <= max_rare_bucket
    )


def _build_lexicon(common_words: pa.Table, settings: Settings) -> Lexicon:
    order = np.argsort(common_words["word"].to_numpy())
    words, counts = (
        np.append(common_words[name].to_numpy()[order], 0) for name in ("word", "count")
    )
    frequent_indices = np.flatnonzero(counts >= max(settings.min_count, 1))
    frequent_indices = frequent_indices[
        np.argsort(-counts[frequent_indices], kind="stable")
    ]
    units = np.zeros(len(words), np.int32)
    units[frequent_indices] = np.arange(1, len(frequent_indices) + 1)
    return Lexicon(words, counts, units, len(frequent_indices) + 1)


def _count_unit_bigrams(
    texts: DataFrame, lexicon: Broadcast, unit_count: int
) -> DataFrame:
    def encode_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        words, hashes, suffix_buckets = _tokenize(batch["text"])
        sequence = _with_boundaries(
            lexicon.value.look_up(hashes, suffix_buckets)[1], words, len(batch)
        )
        return (sequence[:-1] * unit_count + sequence[1:]).astype(
            np.min_scalar_type(unit_count**2)
        )

    def count_bigrams(batches: Batches) -> Iterator[list]:
        for bigram_chunks in batched(
            map(encode_bigrams, batches), _CHUNKS_PER_AGGREGATION
        ):
            yield list(unique_counts(np.concatenate(bigram_chunks)))

    totals = (
        map_texts(texts, count_bigrams, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    return totals.selectExpr(
        f"int(pair DIV {unit_count}) AS first",
        f"int(pair % {unit_count}) AS second",
        "count",
    )


def _cluster_with_joins(
    texts: DataFrame, lexicon: Broadcast, rare_units: DataFrame, settings: Settings
) -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Return the classes of lexicon units, the class-bigram counts, and the classes of units outside the lexicon."""
    first_rare = lexicon.value.first_ending
    rare_count = rare_units.count()
    unit_count = first_rare + rare_count + SUFFIX_BUCKETS

    def extract_bigrams(batch: pa.RecordBatch) -> list:
        words, hashes, suffix_buckets = _tokenize(batch["text"])
        counts, units = lexicon.value.look_up(hashes, suffix_buckets)
        return _build_unresolved_bigrams(
            units + (units >= first_rare) * rare_count,
            hashes * (counts == 0),
            words,
            len(batch),
        )

    schema = ", ".join(f"{name} long" for name in _UNRESOLVED_BIGRAM_COLUMNS)
    with temporary_tables(texts.sparkSession) as materialize:
        unit_ids = materialize(_rank_words(rare_units, first_rare))
        unresolved = materialize(
            map_texts(texts, lambda batches: map(extract_bigrams, batches), schema)
            .groupBy(*_UNRESOLVED_BIGRAM_COLUMNS)
            .count()
        )
        resolved = _resolve_bigrams(
            unresolved, unit_ids, compute_salt_count(unit_count)
        )
        bigrams = resolved.groupBy("first", "second").agg(F.sum("count").alias("count"))
        classes, class_bigrams = exchange.cluster_with_joins(
            bigrams, unit_count, settings.class_count, settings.rounds
        )
        joined = unit_ids.withColumnRenamed("value", "unit").join(classes, "unit")
        rare_classes = store(joined.select("word", col("class").alias("value")))
    lexicon_classes = classes.filter(
        ~col("unit").between(first_rare, first_rare + rare_count - 1)
    )
    return (
        lexicon_classes.toArrow().sort_by("unit")["class"].to_numpy(),
        class_bigrams,
        rare_classes,
    )


def _rank_words(words: DataFrame, first_id: int) -> DataFrame:
    """Assign each `word` an id (`value`) from `first_id`, ordered like lexicon units: descending count, then hash."""
    bucketed = words.withColumn("part", shiftright("word", 56))
    sort_keys = (desc("count"), "part")
    sizes = bucketed.groupBy("count", "part").agg(count("*").alias("size"))
    offsets = sizes.withColumn(
        "start", F.sum("size").over(Window.orderBy(*sort_keys)) - col("size") + first_id
    )
    row_number = F.row_number().over(
        Window.partitionBy("count", "part").orderBy("word")
    )
    return bucketed.join(offsets, ["count", "part"]).select(
        "word", (col("start") + row_number - 1).alias("value")
    )


def _build_unresolved_bigrams(
    values: np.ndarray,
    unresolved_hashes: np.ndarray,
    words: TokenizedTexts,
    text_count: int,
) -> list[np.ndarray]:
    """Return all bigrams in text order as `_UNRESOLVED_BIGRAM_COLUMNS`.

    Each bigram has both words' provisional values and their hashes (0 for words in the lexicon).
    """
    value_seq, hash_seq = (
        _with_boundaries(array, words, text_count)
        for array in (values, unresolved_hashes)
    )
    return [value_seq[:-1], value_seq[1:], hash_seq[:-1], hash_seq[1:]]


def _resolve_bigrams(
    bigrams: DataFrame, lookup: DataFrame, salt_count: int
) -> DataFrame:
    """Replace each side of a bigram with its word's `value` in `lookup`, keeping the provisional value if unmatched."""
    bigrams = bigrams.withColumn("spread", xxhash64(*bigrams.columns))
    for side in ("first", "second"):
        joined = salted_join(
            bigrams.withColumnRenamed(f"{side}_word", "word"),
            lookup,
            "word",
            "spread",
            salt_count,
            "left",
        )
        bigrams = joined.withColumn(side, coalesce("value", side)).drop("word", "value")
    return bigrams.drop("spread")


def _apply_rare_word_corrections(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Correct `log_steps` for words outside the lexicon that have their own class instead of their suffix bucket's."""
    log_transitions = model.log_steps()
    matrix = from_json(lit(str(log_transitions.tolist())), "array<array<double>>")
    transition_score = get(
        get(matrix, col("first").cast("int")), col("second").cast("int")
    )
    bigrams = texts.select("row", inline("open_pairs")).withColumn(
        "assumed", transition_score
    )
    resolved = _resolve_bigrams(
        bigrams, model.rare_classes, compute_salt_count(model.text_count)
    )
    corrections = resolved.groupBy("row").agg(
        F.sum(transition_score - col("assumed")).alias("more_log_steps")
    )
    corrected = col("log_steps") + zeroifnull("more_log_steps")
    return texts.join(corrections, "row", "left").withColumn("log_steps", corrected)


def _score_by_lexicon(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Score texts treating words outside the lexicon as unseen, and emit those words in `unlisted` for correction.

    If any of them have their own class, also emit the bigrams that contain them in `open_pairs`.
    """
    lexicon = model.lexicon
    classes = model.classes
    log_transitions = model.log_steps()
    eos_count = model.text_count
    has_rare_classes = model.rare_classes is not None

    def score_batch(batch: pa.RecordBatch) -> list:
        words, hashes, suffix_buckets = _tokenize(batch["text"])
        counts, units = lexicon.value.look_up(hashes, suffix_buckets)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(words.owners, word_values[words.codes], len(batch))

        n_tokens = np.bincount(words.owners, minlength=len(batch)) + 1
        sequence = _with_boundaries(classes[units], words, len(batch))
        transition_scores = np.add.reduceat(
            log_transitions[sequence[:-1], sequence[1:]], np.cumsum(n_tokens) - n_tokens
        )

        packed_keys, term_counts = unique_counts(
            (words.owners << 32 | words.codes)[(counts == 0)[words.codes]]
        )
        text_indices, codes = np.divmod(packed_keys, 1 << 32)
        unresolved_words = pa.StructArray.from_arrays(
            [hashes[codes], term_counts], ["word", "times"]
        )
        columns = [
            batch["doc_id"],
            n_tokens,
            sum_per_text(counts > 0).astype(np.int64) + (eos_count > 0),
            sum_per_text(np.log10(counts / PRIOR + 1))
            + math.log10(eos_count / PRIOR + 1),
            transition_scores,
            pa.ListArray.from_arrays(
                np.searchsorted(text_indices, np.arange(len(batch) + 1)),
                unresolved_words,
            ),
        ]
        if has_rare_classes:
            fields = _build_unresolved_bigrams(
                classes[units], hashes * (counts == 0), words, len(batch)
            )
            idx = np.flatnonzero(fields[2] | fields[3])
            unresolved_bigrams = pa.StructArray.from_arrays(
                [field[idx] for field in fields], _UNRESOLVED_BIGRAM_COLUMNS
            )
            columns.append(
                pa.ListArray.from_arrays(
                    np.searchsorted(idx, np.append(0, np.cumsum(n_tokens))),
                    unresolved_bigrams,
                )
            )
        return columns

    schema = (
        "doc_id long, n_tokens long, n_known long, log_weights double, log_steps double, "
        "unlisted array<struct<word: long, times: long>>"
    )
    if has_rare_classes:
        schema += ", open_pairs array<struct<first: long, second: long, first_word: long, second_word: long>>"
    return map_texts(texts, lambda batches: map(score_batch, batches), schema)
