"""Build packed training sequences from raw documents: filter toxicity, deduplicate, redact PII, and pack.

Each stage takes a SparkSession, the output of the previous stage, and the source table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ebbwatch.llm import jaccard, packing, queries, toxicity
from ebbwatch.llm.frames import store, temporary_tables
from ebbwatch.llm.pii import detection


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled source texts and keep documents scoring below 0.7, even if null or empty."""
    model = queries.fit_toxicity(
        queries.read(spark, sf_dir, "documents"), queries.read(spark, sf_dir, "labels")
    )
    return toxicity.filter_by_toxicity(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts without words form one group."""
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every document and recompute `n_chars`. Null text stays null."""
    return detection.redact(docs, queries.fit_personal_data(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    chunks_df = packing.tokenize_and_split(
        docs, queries.PACKING_TOKENIZER, queries.END_OF_DOCUMENT
    )
    return packing.pack_pieces(chunks_df).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage for the next to read."""
    docs = queries.read(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with temporary_tables(spark) as materialize_temp:
        for stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
