"""Detect personal data (PII) using weak supervision.

Regex patterns generate candidate spans, and labeling functions vote on each one. Spark counts the vote combinations
across the corpus. From those counts, expectation-maximization estimates each labeler's reliability, and one logistic
classifier per PII kind is trained on the resulting soft labels. Both passes over the text use built-in expressions,
and neither shuffles the text.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.expressions import evaluate_once, prefix_sums, text_or_empty
from furrow.llm.label_model import (
    estimate_reliabilities,
    fit_logistic,
    log_odds,
    compute_soft_labels,
)
from furrow.llm.labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Kind,
    shape_features,
    well_formed,
)

_CONTEXT_CHARACTERS = 40
_PRIOR_INTERCEPT = -0.5


class SpanClassifier(NamedTuple):
    """Estimated labeler reliabilities and, for each PII kind, weights for the votes, shape features and intercept."""

    reliabilities: dict[str, float]
    weights: dict[str, list[float]]


def fit_span_classifier(documents: DataFrame) -> SpanClassifier:
    """Fit a classifier on all candidate spans in `text`, falling back to the labelers' priors if there are none.

    Only one count per kind and feature vector is collected: at most 18,432 rows, regardless of corpus size.
    """
    spans = _with_candidate_spans(documents.select("text")).select(
        F.explode_outer("candidates").alias("span")
    )
    histogram = sorted(
        row
        for row in spans.groupBy("span.kind", "span.features").count().collect()
        if row.kind
    )
    num_features = len(_extract_features(F.col("span")))
    kinds = np.array([row.kind for row in histogram], dtype=str)
    features = np.array([row.features for row in histogram], dtype=float).reshape(
        -1, num_features
    )
    counts = np.array([row["count"] for row in histogram], dtype=float)

    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(
        votes, counts, np.array(list(LABELERS.values()))
    )
    labels = compute_soft_labels(votes, reliabilities)
    prior = np.concatenate(
        [
            log_odds(reliabilities),
            np.zeros(num_features - len(LABELERS) - 1),
            [_PRIOR_INTERCEPT],
        ]
    )
    weights = {}
    for kind in KINDS:
        kind_mask = kinds == kind.name
        weights[kind.name] = fit_logistic(
            features[kind_mask], labels[kind_mask], counts[kind_mask], prior
        ).tolist()
    return SpanClassifier(
        dict(zip((labeler.__name__ for labeler in LABELERS), reliabilities.tolist())),
        weights,
    )


def find_personal_data(
    documents: DataFrame, classifier: SpanClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return each document's `doc_id` and `spans`: structs of `start`, `end`, `kind`, `text`, `is_base` and `score`.

    Base spans are well-formed emails, IP addresses, card numbers and international phone numbers, matched leftmost
    first and without overlap within a kind. They are always reported. Other kinds must score at least `min_score`.
    Offsets are in code points and `end` is exclusive. Spans are ordered by start, then by kind, and may overlap.

    Returns one row per input row, including duplicates and null ids. Null and empty texts have no spans, texts are
    never truncated, other columns are ignored, and empty input returns no rows.
    """
    kind_names = F.lit([kind.name for kind in KINDS])
    weights = F.lit([classifier.weights[kind.name] for kind in KINDS])

    def score_span(span: Column) -> Column:
        kind_rank = F.array_position(kind_names, span["kind"]).cast("int")
        terms = F.zip_with(
            span["features"],
            F.element_at(weights, kind_rank),
            lambda value, weight: value * weight,
        )
        score = 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term))
        )
        is_base = (kind_rank <= len(BASE_KINDS)) & (
            span["features"][list(LABELERS).index(well_formed)] == 1
        )
        span_fields = (span[name].alias(name) for name in ("end", "kind", "text"))
        return F.struct(
            span["start"].alias("start"),
            kind_rank.alias("rank"),
            *span_fields,
            is_base.alias("is_base"),
            score.alias("score")
        )

    def should_report(span: Column) -> Column:
        return span["is_base"] | (
            (span["rank"] > len(BASE_KINDS)) & (span["score"] >= min_score)
        )

    reported_spans = F.sort_array(
        F.filter(F.transform("candidates", score_span), should_report)
    )
    spans = F.transform(reported_spans, lambda span: span.dropFields("rank"))
    return _with_candidate_spans(documents.select("doc_id", "text")).select(
        "doc_id", spans.alias("spans")
    )


def _with_candidate_spans(documents: DataFrame) -> DataFrame:
    """Add a `candidates` column containing the regex matches for every PII kind, each with its `features`."""
    text = text_or_empty()
    match_arrays = []
    for prefilter in dict.fromkeys(kind.clue for kind in KINDS):
        matches = F.concat(
            *(_find_matches(text, kind) for kind in KINDS if kind.clue == prefilter)
        )
        match_arrays.append(F.when(text.rlike(prefilter), matches).otherwise(F.array()))
    candidates = F.transform(
        F.concat(*match_arrays),
        lambda span: span.withField("features", F.array(*_extract_features(span))),
    )
    return documents.withColumn("candidates", candidates)


def _extract_features(candidate: Column) -> list[Column]:
    return [
        *(labeler(candidate) for labeler in LABELERS),
        *shape_features(candidate),
        F.lit(1),
    ]


def _find_matches(text: Column, kind: Kind) -> Column:
    """Return the regex matches for one PII kind. End offsets are the cumulative lengths of the gaps and matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("text"),
                F.substring(
                    gaps[index], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS
                ).alias("before"),
                F.substring(gaps[index + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            )

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(prefix_sums(offset_deltas), build_candidate)

    def locate_matches(matches: Column) -> Column:
        spans = evaluate_once(
            F.split(text, kind.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), locate_matches
    )
