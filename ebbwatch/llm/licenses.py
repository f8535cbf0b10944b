"""Detect license names and notices by diagonal voting, using only DataFrame functions.

Each word n-gram that a text shares with a template votes for a diagonal: its position in the text minus its
position in the template. A verbatim copy puts all its votes on one diagonal, and each inserted or deleted word
shifts the remaining votes to an adjacent one. The texts are read once, and only the votes are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ebbwatch.llm.frames import repeated
from ebbwatch.llm.license_templates import TEMPLATES, WORD_PATTERN, Template
from ebbwatch.llm.texts import select_id_and_text

MAX_BROADCAST_CHARACTERS = 2_000_000

# Rows with the same id and text are deduplicated during the scan and restored at the end.
_DOCUMENT_COLUMNS = ("doc_id", "text_key", "n_words", "copies")
# Every text emits this join key once, so it stays in the output even when nothing matches.
_SENTINEL_GRAM = 0


def scan(documents: DataFrame, templates: Sequence[Template] = TEMPLATES) -> DataFrame:
    """Scan each row's full text and return `doc_id`, `n_words` and `matches`, sorted by start position.

    Each match has `start` and exclusive `end` word offsets, the `template` index, its `label`, and a `score`:
    the number of words matched in order, divided by the template length or span length, whichever is greater.
    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Matches may overlap.

    A null or empty text has no words and no matches. Null ids, duplicate ids and duplicate rows are all
    preserved. Other columns are ignored, and empty input produces empty output.
    """
    votes = _match_template_grams(select_id_and_text(documents), templates)
    vote_counts = (
        votes.groupBy(votes.columns)
        .agg(count("*").alias("copies"))
        .repartition("doc_id", "text_key")
    )
    diagonals = vote_counts.groupBy(
        *_DOCUMENT_COLUMNS,
        "template",
        (col("position") - col("place")).alias("diagonal"),
    ).agg(array_sort(collect_list("position")).alias("votes"))
    matches = _merge_diagonals(diagonals.withColumn("runs", _runs())).select(
        *_DOCUMENT_COLUMNS, _drop_overlapping_matches(_verified()).alias("matches")
    )
    doc_matches = matches.groupBy(*_DOCUMENT_COLUMNS).agg(
        array_sort(flatten(collect_list("matches"))).alias("matches")
    )
    return repeated(doc_matches, "copies").drop("text_key")


def _words(text_col: str) -> Column:
    return regexp_extract_all(
        translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def _gram_hash(start_col: str, width: int) -> Column:
    return xxhash64(
        lit(width), *(get("words", col(start_col) + offset) for offset in range(width))
    )


def _template_grams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Build a lookup table of the `gram` hash and `expected` words per `template` and `place`, plus a sentinel row."""
    records = [
        {"number": index, **template._asdict()}
        for index, template in enumerate(templates)
    ]
    template_array = array(
        *(
            struct(*(lit(value).alias(name) for name, value in record.items()))
            for record in records
        )
    )
    hashes_by_width = [
        when(col("width") == width, _gram_hash("place", width))
        for width in _gram_widths(templates)
    ]
    one_row = spark.range(0, 1, numPartitions=1)
    grams = (
        one_row.select(inline(template_array))
        .withColumn("words", _words("text"))
        .select(
            "*",
            size("words").alias("length"),
            posexplode("words").alias("place", "word"),
        )
        .filter("place + width <= length")
        .select(
            coalesce(*hashes_by_width).alias("gram"),
            struct("number", "label", "width", "slack", "min_score", "length").alias(
                "template"
            ),
            "place",
            F.slice("words", col("place") + 1, col("width")).alias("expected"),
        )
        .unionByName(
            one_row.select(lit(_SENTINEL_GRAM).alias("gram")), allowMissingColumns=True
        )
    )
    should_broadcast = (
        sum(len(template.text) for template in templates) <= MAX_BROADCAST_CHARACTERS
    )
    return broadcast(grams) if should_broadcast else grams.hint("merge")


def _gram_widths(templates: Sequence[Template]) -> list[int]:
    return sorted({template.width for template in templates})


def _match_template_grams(texts: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Join texts to templates on n-gram hash, then compare the words to filter out hash collisions."""
    sentinel = when(coalesce("position", lit(0)) == 0, lit(_SENTINEL_GRAM).cast("long"))
    hashes = array(
        sentinel, *(_gram_hash("position", width) for width in _gram_widths(templates))
    )
    actual_words = F.slice("words", col("position") + 1, col("template.width"))
    return (
        texts.select(
            "doc_id", xxhash64("text").alias("text_key"), _words("text").alias("words")
        )
        .select("*", posexplode_outer("words").alias("position", "word"))
        .withColumn("gram", explode(hashes))
        .join(_template_grams(texts.sparkSession, templates), "gram")
        .filter(col("template").isNull() | (actual_words == col("expected")))
        .select(
            "doc_id",
            "text_key",
            size("words").cast("long").alias("n_words"),
            "template",
            "position",
            "place",
        )
    )


def _runs() -> Column:
    """Group a diagonal's consecutive `votes` into runs: `start` and `end` in the text, and the end's template `place`."""

    def make_run(first: Column, last: Column) -> Column:
        end = last + col("template.width")
        return struct(
            first.alias("start"),
            end.alias("end"),
            (end - col("diagonal")).alias("place"),
        )

    def find_run_boundaries(step: int) -> Column:
        return F.filter(
            "votes", lambda vote, i: ~get("votes", i + step).eqNullSafe(vote + step)
        )

    return zip_with(find_run_boundaries(-1), find_run_boundaries(1), make_run)


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Group diagonals into bands, splitting at gaps larger than the template's slack, and merge each band's `runs`."""
    window_spec = Window.partitionBy(*_DOCUMENT_COLUMNS, "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window_spec)
    return (
        diagonals.withColumn(
            "band", count_if(gap > col("template.slack")).over(window_spec)
        )
        .groupBy(*_DOCUMENT_COLUMNS, "template", "band")
        .agg(array_sort(flatten(collect_list("runs"))).alias("runs"))
    )


def _chain_runs(first_run: Column, index: Column) -> Column:
    """Chain `first_run` to each nearby run that follows it in both text and template, maximizing words `covered`."""
    max_span = ceil(try_divide("template.length", "template.min_score"))
    # The template length bounds the number of runs that can start at any one word.
    later_runs = F.slice(
        "runs",
        index + 2,
        least(size("runs"), max_span * col("template.length")).cast("int"),
    )

    def make_chain(run: Column, covered: Column) -> Column:
        return array(
            struct(
                run.end.alias("end"), run.place.alias("place"), covered.alias("covered")
            )
        )

    def extend_chains(chains: Column, run: Column) -> Column:
        def compute_coverage(chain: Column) -> Column:
            added_words = least(
                run.end - chain.end, run.place - chain.place, run.end - run.start
            )
            return when(added_words > 0, chain.covered + added_words)

        best_chain = make_chain(run, array_max(transform(chains, compute_coverage)))
        return concat(
            chains, F.filter(best_chain, lambda chain: chain.covered.isNotNull())
        )

    nearby_runs = F.filter(
        later_runs,
        lambda run: max_span.isNull() | (run.end - first_run.start <= max_span),
    )
    return aggregate(
        nearby_runs,
        make_chain(first_run, first_run.end - first_run.start),
        extend_chains,
    )


def _verified() -> Column:
    """Convert a band's chains to scored matches, dropping those below the template's `min_score`."""

    def make_match(start: Column, chain: Column) -> Column:
        return struct(
            start.cast("long").alias("start"),
            chain.end.cast("long").alias("end"),
            col("template.number").alias("template"),
            col("template.label").alias("label"),
            (chain.covered / greatest("template.length", chain.end - start)).alias(
                "score"
            ),
        )

    def find_matches_from(first_run: Column, index: Column) -> Column:
        matches = transform(
            _chain_runs(first_run, index),
            lambda chain: make_match(first_run.start, chain),
        )
        return F.filter(matches, lambda match: match.score >= col("template.min_score"))

    return flatten(transform("runs", find_matches_from))


def _drop_overlapping_matches(matches: Column) -> Column:
    """Greedily select non-overlapping matches, highest score first. A band may hold several copies and partial matches."""

    def add_if_disjoint(selected: Column, candidate: Column) -> Column:
        overlaps = exists(
            selected,
            lambda other: (other.start < candidate.match.end)
            & (candidate.match.start < other.end),
        )
        return when(overlaps, selected).otherwise(
            concat(selected, array(candidate.match))
        )

    ranked_matches = transform(
        matches,
        lambda match: struct((-match.score).alias("rank"), match.alias("match")),
    )
    empty_matches = array().cast(
        "array<struct<start: long, end: long, template: int, label: string, score: double>>"
    )
    return aggregate(array_sort(ranked_matches), empty_matches, add_if_disjoint)
