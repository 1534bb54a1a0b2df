"""All names, addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from furrow.llm.label_model import estimate_reliabilities, fit_logistic
from furrow.llm.personal_data import find_personal_data, fit_span_classifier
from furrow.llm.queries import personal_data_spans
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    documents,
    read_table_rows,
    with_clashing_columns,
)


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def plain_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def get_base_spans(row):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["is_base"]
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_span_classifier(documents(spark, []))


def test_query_matches_reference_rules_without_false_positives(spark, archive):
    results = collect_by_id(personal_data_spans(spark, archive))
    for document in read_table_rows(archive, "documents"):
        row, spans = results[document["doc_id"]], plain_spans(document["text"])
        base_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_RULES
        ]
        secret_spans = [
            "secret:{}:{}".format(*match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)"', document["text"])
        ]
        assert sorted(filter(None, row["spans"].split(","))) == sorted(
            base_spans + secret_spans
        )


def test_base_spans_match_reference_rules_on_adversarial_text(spark, untrained):
    rng = random.Random(1)
    fragments = [*"a1.@-+ (0_é😀\n", "255.", "256.", "007.", "b.c", "+4", "55"]
    fragments += ["4111 1111 1111 1111", "4012888888881881"]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(400)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        f"{'0' * 30}1.2.3.4",
        f"{'9' * 30}.2.3.4",
        None,
        "",
    ]
    results = collect_by_id(find_personal_data(documents(spark, texts), untrained))
    assert [get_base_spans(results[doc_id]) for doc_id in range(len(texts))] == list(
        map(plain_spans, texts)
    )
    assert {kind for text in texts for kind, _, _ in plain_spans(text)} == set(
        REFERENCE_RULES
    )


def test_scans_long_runs_and_many_spans_without_truncation(spark, untrained):
    runs = ["7" * 300_000, "1 " * 150_000, "x" * 300_000, "a@b" + ".c" * 100_000]
    texts = [f"{run}; z@end.example" for run in runs] + ["😀 10.0.0.1; " * 5_000]
    results = collect_by_id(find_personal_data(documents(spark, texts), untrained))
    for doc_id, text in enumerate(texts[:-1]):
        assert get_base_spans(results[doc_id])[-1] == (
            "email",
            len(text) - 13,
            len(text),
        )
    assert get_base_spans(results[len(runs)]) == plain_spans(texts[-1])


def test_weak_supervision_resolves_ambiguous_pii_spans(spark):
    positive_cases = {
        "Yesterday we met Maria Schmidt at noon.": ("person", "Maria Schmidt"),
        "Please ask Dr. Quillon Vantablack about it.": ("person", "Quillon Vantablack"),
        "Call me on (415) 555-0172 tonight.": ("local_phone", "(415) 555-0172"),
        "My SSN is 219-09-9999.": ("national_id", "219-09-9999"),
        "Pay to DE89 3704 0044 0532 0130 00 by Friday.": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "She was born on 1984-03-09 at home.": ("birth_date", "1984-03-09"),
        "Leave it at 42 Larkspur Avenue please.": ("address", "42 Larkspur Avenue"),
        'password = "k3J9sLq0Zt7Xw2Vb8Nm4Rr6y"': ("secret", "k3J9sLq0Zt7Xw2Vb8Nm4Rr6y"),
    }
    negative_cases = [
        "It opened on 1984-03-09 at noon.",
        "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8.",
        "They study at George Mason University now.",
        "Pay to DE89 3704 0044 0532 0130 01 by Friday.",
        "Your order 415-555-0172 has left.",
        "A form shows 123-45-6789 as its sample.",
    ]
    corpus_df = documents(spark, [*positive_cases, *negative_cases] * 3)
    results = collect_by_id(
        find_personal_data(corpus_df, fit_span_classifier(corpus_df))
    )
    spans = [
        [(span["kind"], span["text"]) for span in results[doc_id]["spans"]]
        for doc_id in range(len(results) // 3)
    ]
    assert spans == [[span] for span in positive_cases.values()] + [[]] * len(
        negative_cases
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(2)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (100_000, 1))
    votes = (
        labels
        * np.where(rng.random((len(labels), 4)) < true_reliabilities, 1, -1)
        * (rng.random((len(labels), 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts, np.full(4, 0.7)) == pytest.approx(
        true_reliabilities, abs=0.015
    )


def test_classifier_fits_observed_features_and_keeps_prior_for_unobserved():
    features = np.array([[1.0, 0.0]])
    labels = np.array([0.1])
    prior = np.array([3.0, 2.0])
    assert fit_logistic(features, labels, np.array([1e12]), prior) == pytest.approx(
        [np.log(1 / 9), 2.0]
    )


def test_handles_edge_case_rows_without_python_udfs_or_shuffle(spark, untrained):
    input_df = with_clashing_columns(
        documents(spark, [(1, "a@b.example")] * 2 + [(None, "a@b.example"), (2,)])
    )
    spans_df = find_personal_data(input_df, untrained)
    assert [(row.doc_id, len(row.spans)) for row in spans_df.collect()] == [
        (1, 1),
        (1, 1),
        (None, 1),
        (2, 0),
    ]
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(spans_df))
    assert find_personal_data(documents(spark, []), untrained).isEmpty()
