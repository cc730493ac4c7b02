"""Detect personally identifiable information (PII) with weak supervision and no manual labels.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
them. Spark counts vote patterns across the corpus, and expectation-maximisation uses those counts
to estimate each labeler's reliability per span kind. The resulting soft labels train a logistic
classifier, which also uses the span's shape and context and makes the final prediction.

Email addresses, IPv4 addresses, card numbers and international phone numbers that pass validation
are *base* spans. They are included in training and are reported regardless of the prediction.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    isnotnull,
    pmod,
    when,
    xxhash64,
)

from flowcast.llm.batches import Batches, split_batches_by_size
from flowcast.llm.documents import doc_id, sanitize_text
from flowcast.llm.label_model import LabelModel, fit_label_model
from flowcast.llm.logistic import minimize, sigmoid
from flowcast.llm.pii_labelers import extract_votes_and_features, get_labelers
from flowcast.llm.pii_spans import KINDS, Span, find_spans
from flowcast.workspace import materialize

SLICE_BYTES = 1 << 22
# Training weight of each vote pattern, regardless of its frequency.
PATTERN_WEIGHT = 50.0

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)
_VOTES_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.string()),
        "features": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class PiiModel:
    """Labeler `reliabilities` and final classifier `weights`, keyed by span kind."""

    reliabilities: dict[str, LabelModel]
    weights: dict[str, dict[str, float]]

    def spans(self, text: str) -> list[Span]:
        """Return base spans and accepted candidates, resolving candidate overlaps by highest score."""
        spans = find_spans(text)
        accepted = [span for span in spans if span.base]
        scored_candidates = [
            (self._log_odds(text, span), span) for span in spans if not span.base
        ]
        covered_offsets: set[int] = set()
        for log_odds, span in sorted(scored_candidates, reverse=True):
            if log_odds > 0 and covered_offsets.isdisjoint(range(span.start, span.end)):
                covered_offsets.update(range(span.start, span.end))
                accepted.append(span)
        return sorted(accepted, key=lambda span: (KINDS.index(span.kind), span.start))

    def _log_odds(self, text: str, span: Span) -> float:
        votes, features = extract_votes_and_features(text, span)
        return sum(
            self.weights[span.kind].get(name, 0.0)
            for name in ("voted", *votes, *features)
        )


class _Example(NamedTuple):
    inputs: Sequence[str]
    target: float
    weight: float


def train_pii_model(docs: DataFrame, examples_per_pattern: int = 300) -> PiiModel:
    """Train a PII model from the labeler votes on all spans in `docs`.

    The classifier is fitted on about `examples_per_pattern` distinct spans for each combination of
    kind and vote pattern; there are at most about 200 combinations. Empty input yields the model
    implied by the prior reliabilities.
    """
    texts_df = docs.select(sanitize_text())
    votes_df = texts_df.mapInArrow(
        _apply_labelers, "kind string, votes array<string>, features array<string>"
    )
    spans_df = materialize(votes_df.groupBy("kind", "votes", "features").count())
    patterns_df = materialize(
        spans_df.groupBy("kind", "votes").agg(
            F.sum("count").alias("n"), count("*").alias("variety")
        )
    )
    is_sampled = pmod(xxhash64("features"), col("variety")) < examples_per_pattern
    sample_df = spans_df.join(broadcast(patterns_df), ["kind", "votes"]).filter(
        is_sampled
    )

    pattern_counts = {(row.kind, *row.votes): row.n for row in patterns_df.collect()}
    features_by_pattern: dict[tuple[str, ...], list[list[str]]] = {}
    for kind, votes, features in sorted(
        sample_df.select("kind", "votes", "features").collect()
    ):
        features_by_pattern.setdefault((kind, *votes), []).append(features)

    reliabilities, weights = {}, {}
    for kind in KINDS:
        labeler_names, votes_for, _, _ = zip(*get_labelers(kind))
        vote_matrix = np.array(list(product([False, True], repeat=len(labeler_names))))
        pattern_keys = [(kind, *compress(labeler_names, row)) for row in vote_matrix]
        observed_counts = np.array([pattern_counts.get(key, 0) for key in pattern_keys])
        reliabilities[kind] = fit_label_model(
            vote_matrix, observed_counts, np.array(votes_for)
        )
        # Require at least one positive vote, so abstentions alone cannot label a span as PII.
        targets = reliabilities[kind].probability(vote_matrix) * (
            vote_matrix & votes_for
        ).any(axis=1)
        weights[kind] = _fit_classifier(
            [
                example
                for key, target in zip(pattern_keys, targets)
                for example in _build_training_examples(
                    key[1:], features_by_pattern.get(key, [[]]), target
                )
            ]
        )
    return PiiModel(reliabilities, weights)


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Return one row per document with its `doc_id` and PII `spans`, sorted by kind and start.

    Offsets are in code points. Base spans of different kinds may overlap; other spans never do.
    Null and empty texts have no spans, and duplicate rows are processed independently.
    """

    def detect_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
            spans = pa.array(
                map(model.spans, batch["text"].to_pylist()), _SPANS_ARROW_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        detect_spans, f"doc_id long, spans {_SPANS_TYPE}"
    )


def redact(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in `docs` with a placeholder for its kind, such as `<email>`.

    Overlapping spans are merged into one placeholder. Null texts remain null.
    """

    def redact_text(text: str) -> str:
        parts, cursor = [], 0
        for span in sorted(model.spans(text), key=lambda span: span.start):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind}>"]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array((redact_text(text.as_py()) for text in texts), pa.string())

    return docs.withColumn("text", when(isnotnull("text"), redact_udf(sanitize_text())))


def _apply_labelers(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text", SLICE_BYTES):
        texts = batch["text"].to_pylist()
        rows = [
            (span.kind, *extract_votes_and_features(text, span))
            for text in texts
            for span in find_spans(text)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_VOTES_SCHEMA)))


def _build_training_examples(
    votes: Sequence[str], span_features: list[list[str]], target: float
) -> Iterator[_Example]:
    """Yield each span with and without votes, so the model learns to predict from features alone.

    A vote pattern missing from the corpus is passed as a single span with no features, which makes
    the classifier match the label model for that pattern.
    """
    weight = PATTERN_WEIGHT / len(span_features)
    for features in span_features:
        yield _Example(["voted", *votes, *features], target, weight)
        if features:
            yield _Example(["votes hidden", *features], target, min(weight, 1.0))


def _fit_classifier(examples: list[_Example]) -> dict[str, float]:
    """Fit a logistic regression on soft targets with a unit L2 penalty."""
    inputs, targets, sample_weights = zip(*examples)
    feature_names, col_idx = np.unique(
        [name for features in inputs for name in features], return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(inputs)), [len(features) for features in inputs])
    targets, sample_weights = np.array(targets), np.array(sample_weights)

    def compute_loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = np.bincount(row_idx, coefs[col_idx])
        loss = (
            sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + coefs @ coefs / 2
        )
        return (
            loss,
            np.bincount(
                col_idx, (sample_weights * (sigmoid(log_odds) - targets))[row_idx]
            )
            + coefs,
        )

    return dict(
        zip(
            feature_names.tolist(),
            minimize(compute_loss_and_gradient, np.zeros(len(feature_names))).tolist(),
        )
    )
