"""Fit the span classifier, and apply it to a corpus in one pass without a shuffle."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from ebbwatch.llm import boosted_trees
from ebbwatch.llm.boosted_trees import Booster
from ebbwatch.llm.frames import sample_by_lowest_hash
from ebbwatch.llm.pii.candidates import (
    PII_HINT_PATTERN,
    KINDS,
    Span,
    find_strict_spans,
    find_candidate_spans,
)
from ebbwatch.llm.pii.features import Features, to_feature_matrix, extract_features
from ebbwatch.llm.texts import (
    Batches,
    select_id_and_text,
    map_texts,
    map_text_column,
    sanitized_text,
)
from ebbwatch.runtime import spread

_CANDIDATES_PER_CALL = 20_000
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "certain": pa.bool_(),
        }
    )
)


@dataclass(frozen=True)
class SpanModel:
    """A span classifier that accepts candidates whose calibrated probability meets the threshold for their kind."""

    booster: Booster
    thresholds: Mapping[str, float]

    def find(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[Span, bool]]]]:
        """Yield the row index, text and sorted `(span, certain)` pairs for each text with detected PII."""
        row_indices = np.flatnonzero(pc.match_substring_regex(texts, PII_HINT_PATTERN))
        candidate_texts = texts.take(row_indices).to_pylist()
        accepted = self._accepted(candidate_texts)
        for text_index, (row_index, text) in enumerate(
            zip(row_indices.tolist(), candidate_texts)
        ):
            strict_spans = find_strict_spans(text)
            model_spans = _drop_overlapping_spans(
                accepted[text_index], strict_spans, len(text)
            )
            spans = [(span, True) for span in strict_spans] + [
                (span, False) for span in model_spans
            ]
            if spans:
                yield row_index, text, sorted(
                    spans, key=lambda detection: detection[0].sort_key()
                )

    def _accepted(self, texts: list[str]) -> Mapping[int, dict[Span, float]]:
        accepted: dict[int, dict[Span, float]] = defaultdict(dict)
        candidates = (
            (text_index, span)
            for text_index, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        for batch in batched(candidates, _CANDIDATES_PER_CALL):
            features = to_feature_matrix(
                [
                    extract_features(texts[text_index], span)
                    for text_index, span in batch
                ]
            )
            for (text_index, span), probability in zip(
                batch, self.booster.probabilities(features).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[text_index][span] = probability
        return accepted


def fit(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 3.0
) -> SpanModel:
    """Train on rows of `text` and complete ground-truth `spans`, using at most `max_candidates` sampled by hash.

    A candidate is positive if it exactly matches a ground-truth span. The trees are trained on three quarters of
    the texts. The rest are held out to calibrate probabilities and tune each kind's threshold, with one false
    negative costing as much as `false_negative_cost` false positives.
    """
    texts = examples.select(
        sanitized_text().alias("text"),
        xxhash64(sanitized_text()).alias("draw"),
        "spans",
    )
    texts = sample_by_lowest_hash(texts, max_candidates)
    candidates = map_texts(
        texts,
        _label_candidates,
        "draw long, number long, right boolean, features array<float>",
    )
    sample = (
        candidates.orderBy("draw", "number", "right").limit(max_candidates).toArrow()
    )
    features = (
        pc.list_flatten(sample["features"])
        .to_numpy()
        .reshape(-1, len(Features._fields))
    )
    labels = sample["right"].to_numpy()
    held_out = sample["draw"].to_numpy() % 4 == 0

    booster = boosted_trees.fit(features[~held_out], labels[~held_out]).calibrated(
        features[held_out], labels[held_out]
    )
    probabilities = booster.probabilities(features)
    kinds = Features(*features.T).kind
    thresholds = {}
    for kind_index, kind in enumerate(KINDS):
        kind_mask = held_out & (kinds == kind_index)
        thresholds[kind] = _min_cost_threshold(
            probabilities[kind_mask], labels[kind_mask], false_negative_cost
        )
    return SpanModel(booster, thresholds)


def find(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII in each row's full text and return `doc_id` and `spans` (`kind`, `start`, `end`, `certain`).

    Spans marked `certain` pass their kind's strict rule and are always kept. The model adds further spans,
    resolving overlaps by highest probability. Spans are sorted by start, then kind. A null or empty text has no
    spans. Rows are processed independently, so null and duplicate ids pass through. Other columns are ignored,
    and empty input produces empty output.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = {
            i: [(*span, certain) for span, certain in spans]
            for i, _, spans in model.find(texts)
        }
        return pa.array(
            [spans_by_row.get(i, []) for i in range(len(texts))], _ARROW_SPANS_TYPE
        )

    spans = map_text_column(documents.sparkSession, detect_spans, _SPANS_TYPE)
    return spread(select_id_and_text(documents)).select("doc_id", spans.alias("spans"))


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans share one placeholder. Null texts and texts without spans are left unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_by_row = {
            i: _mask_spans(text, (span for span, _ in spans))
            for i, text, spans in model.find(texts)
        }
        return pa.array(map(redacted_by_row.get, range(len(texts))), pa.string())

    redacted_text = map_text_column(documents.sparkSession, redact_batch, "string")
    return spread(documents).withColumn("text", coalesce(redacted_text, "text"))


def _label_candidates(batches: Batches) -> Iterator[list]:
    for batch in batches:
        rows = []
        for example in batch.to_pylist():
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in example["spans"] or ()
                if span
            }
            for span_index, span in enumerate(find_candidate_spans(example["text"])):
                rows.append(
                    (
                        example["draw"],
                        span_index,
                        span in true_spans,
                        extract_features(example["text"], span),
                    )
                )
        if rows:
            *columns, features = zip(*rows)
            yield [*columns, list(to_feature_matrix(features))]


def _min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum for perfectly calibrated probabilities."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        accepted = probabilities >= threshold
        weighted_errors = (
            false_negative_cost * (labels & ~accepted).sum()
            + (accepted & ~labels).sum()
        )
        return weighted_errors, abs(threshold - 1 / (1 + false_negative_cost))

    return min((step / 20 for step in range(1, 20)), key=compute_cost)


def _drop_overlapping_spans(
    accepted: Mapping[Span, float], strict_spans: list[Span], text_length: int
) -> Iterator[Span]:
    """Greedily select non-overlapping spans by descending probability, yielding those not fully covered by strict spans."""
    strict_mask = bytearray(text_length)
    selected_mask = bytearray(text_length)
    for _, start, end in strict_spans:
        strict_mask[start:end] = b"\1" * (end - start)
    for span in sorted(
        accepted, key=lambda span: (-accepted[span], span.start - span.end)
    ):
        _, start, end = span
        if not any(selected_mask[start:end]):
            selected_mask[start:end] = b"\1" * (end - start)
            if not all(strict_mask[start:end]):
                yield span


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
