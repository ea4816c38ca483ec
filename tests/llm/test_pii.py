"""Tests for PII detection and masking. All addresses, numbers, names and secrets are synthetic."""

import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from travel_mart.llm.crf import Crf
from travel_mart.llm.license_texts import LICENSE_TEXTS
from travel_mart.llm.pii import detect_pii, mask_personal_data, train_tagger
from travel_mart.llm.pii_examples import generate_labelled_lines, create_seed_examples
from travel_mart.llm.pii_patterns import find_pattern_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(create_seed_examples(spark))


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", match[0])[::-1]
            luhn_sum = sum(
                sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_linear_scans_match_reference_regexes():
    rng, seen_kinds = Random(0), set()
    fragments = [
        *"@@....  -+(é",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "12.",
        "4111",
        "11111",
        "+31",
    ]
    for _ in range(4000):
        text = "".join(rng.choices(fragments, k=40))
        assert sorted(find_pattern_spans(text)) == sorted(find_reference_spans(text))
        seen_kinds.update(kind for kind, _, _ in find_pattern_spans(text))
    assert seen_kinds == set(REFERENCE_PATTERNS)
    assert list(find_pattern_spans("a" * 300_000 + "@ " + "7" * 300_000)) == []


def test_tagger_has_high_precision_and_recall_on_unseen_lines(tagger):
    lines = generate_labelled_lines(500, seed=1)
    expected = {
        (row, *span.values())
        for row, line in enumerate(lines)
        for span in line["spans"]
    }
    texts = pa.array([line["text"] for line in lines])
    predicted = {(row, *span[:3]) for row, span in tagger.tag(texts)}
    assert len(predicted & expected) > 0.95 * max(len(expected), len(predicted))


def test_span_offsets_use_code_points_and_cover_long_texts(spark, tagger):
    long_text = prose(1, 20_000).replace("\n", " ")
    rows = [
        (1, "😀é jo@example.org, 4111 1111 1111 1112"),
        (2, f"{long_text} 10.0.0.1"),
    ]
    rows += [(None, "x@y.z"), *[(3, text) for text in EDGE_CASE_TEXTS]]
    actual = detect_pii(
        with_conflicting_columns(make_documents(spark, rows)), tagger
    ).collect()
    assert [list(map(tuple, row.spans)) for row in actual] == [
        [("email", 3, 17, True), ("card", 19, 38, False)],
        [("ip", len(long_text) + 1, len(long_text) + 9, True)],
        [("email", 0, 5, True)],
        *[[]] * len(EDGE_CASE_TEXTS),
    ]


def test_masking_replaces_only_pii(spark, tagger):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Version 3.11.2 of 2024-05-01 costs 19.99. Is. Next",
        prose(2, 5000),
    ]
    clean_texts += [
        "ÉLÉPHANTÉQUEÉMENTÉIERÉEAU!! AND",
        "call getDefaultSessionTimeZoneName now",
    ]
    clean_texts += ["Licensed under CC BY-NC 4.0 (see a/b).", *LICENSE_TEXTS.values()]
    pii_text = "Dear Ada Quill, call (555) 555-0142 or write to zoë.q@example.org."
    masked = mask_personal_data(
        make_documents(spark, enumerate([pii_text, *clean_texts])), tagger
    ).collect()
    assert masked[0].text == "Dear [NAME], call [PHONE] or write to [EMAIL]."
    assert [row.text for row in masked[1:]] == clean_texts


def test_pattern_detection_works_without_training_data(spark):
    untrained = train_tagger(create_seed_examples(spark, lines=5).limit(0))
    assert untrained.spans(pa.array(["at 1.2.3.4", "", None])) == [
        [("ip", 3, 10, True)],
        [],
        [],
    ]
    assert untrained.spans(pa.array([""])) == [[]]


def test_crf_decoding_and_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    crf = Crf(rng.normal(size=(5, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 5, (2, 10))
    lengths = np.array([2, 4, 1, 3])
    labels = np.arange(10) % 3
    best_labels = []
    d_weights = np.zeros((5, 3))
    d_transitions = np.zeros((3, 3))
    for positions in np.split(np.arange(10), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        emissions = [crf.weights[features[:, positions], path].sum() for path in paths]
        potentials = np.exp(
            emissions + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        best_labels += paths[potentials.argmax()].tolist()
        for path, path_weight in [
            *zip(paths, potentials / potentials.sum()),
            (labels[positions], -1),
        ]:
            np.add.at(d_weights, (features[:, positions], path), path_weight)
            np.add.at(d_transitions, (path[:-1], path[1:]), path_weight)
    assert crf.decode(features, lengths).tolist() == best_labels
    for actual, expected in zip(
        crf.slopes(features, lengths, labels), (d_weights, d_transitions)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-9)
