"""Queries that run each operator with its production settings over the full tables in a source directory.

The directory contains the Parquet tables `documents`, `labels` and `embeddings`. The queries return checksums and
counts instead of large outputs such as token ids; call the operators directly to get those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
    zeroifnull,
)

from ebbwatch.llm import (
    block_max,
    bpe,
    class_model,
    hash_forest,
    jaccard,
    licenses,
    packing,
    sharding,
    toxicity,
)
from ebbwatch.llm.fragments import ID_TYPE
from ebbwatch.llm.frames import store
from ebbwatch.llm.license_templates import MAIN_NAMES, NOTICES, OTHER_NAMES
from ebbwatch.llm.pii import detection, examples
from ebbwatch.llm.texts import select_id_and_text
from ebbwatch.sources.files import table_path

TOXICITY_THRESHOLD = 0.7
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SHARD_COUNT = 40


def read(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source, table))


def held_out(num_folds: int) -> Column:
    """Return a holdout predicate that selects one of `num_folds` folds by id checksum. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.fit(documents, labels.filter(~held_out(TOXICITY_FOLDS)))


def fit_personal_data(documents: DataFrame) -> detection.SpanModel:
    return detection.fit(examples.generate_synthetic_examples(documents))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    documents = read(spark, source, "documents")
    scores = toxicity.score(
        documents, fit_toxicity(documents, read(spark, source, "labels"))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        held_out(TOXICITY_FOLDS).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack document pieces into 2048-token training sequences and return the position of each piece."""
    pieces = packing.tokenize_and_split(
        read(spark, source, "documents"), PACKING_TOKENIZER, END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def exact_top_matches(spark: SparkSession, source: str) -> DataFrame:
    """Find the exact top 10 matches by integer inner product for every 100th vector."""
    vectors = read(spark, source, "embeddings")
    return block_max.top_k(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def token_round_trips(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document, returning the token count and digests of the token ids and decoded text."""
    return bpe.encode(
        read(spark, source, "documents"), WORD_TOKENIZER, with_decoded=True
    ).select(
        "doc_id",
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licenses in every document. The base columns count only exact matches of the four main names."""
    scan_results = licenses.scan(
        read(spark, source, "documents"), MAIN_NAMES + OTHER_NAMES + NOTICES
    )

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    return scan_results.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(MAIN_NAMES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        zeroifnull(array_max("matches.score")).alias("score"),
    )


def shard_slots(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping identical texts in the same shard."""
    digests = select_id_and_text(read(spark, source, "documents")).select(
        "doc_id",
        (octet_length("text").cast("long") + 16).alias("size"),
        crc32("text").alias("text_crc32"),
        unhex(sha2("text", 256)).alias("text_digest"),
    )
    assignments = sharding.assign_shards(
        store(digests), col("text_digest"), col("size"), shard_count=SHARD_COUNT
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Detect PII spans in every document. The counts and digest cover only spans that pass strict validation."""
    documents = read(spark, source, "documents")
    detections = detection.find(documents, fit_personal_data(documents))

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with a class-bigram model trained on 80% of the corpus, alongside a unigram baseline."""
    documents = read(spark, source, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = class_model.fit(documents.filter(~is_held_out))
    return class_model.score(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.token_count).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity >= 0.8 on 5-word shingles) and count their links."""
    return jaccard.similarity_classes(read(spark, source, "documents"))


def approximate_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find 20 approximate nearest neighbours by inner product for every 20th vector."""
    vectors = read(spark, source, "embeddings")
    return hash_forest.nearest(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
