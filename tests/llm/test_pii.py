"""Test regex and tagger-based PII detection. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishlake.llm import queries
from dishlake.llm.pii import fit_pii_tagger, detect_pii
from dishlake.llm.pii_examples import generate_synthetic_examples
from dishlake.llm.pii_patterns import find_pattern_spans
from dishlake.llm.semi_crf import SemiCrf
from tests.llm.corpus import index_by_id, documents, read_parquet_records


def reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        terms = (d * (1 + n % 2) for n, d in enumerate(reversed(extract_digits(value))))
        return sum(term - 9 * (term > 9) for term in terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(documents(spark, []))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (1", "a@b.c", "1.2.", "256", "007", "4111" * 2, "11111"]
        )
    )
)
def test_linear_search_matches_reference_patterns(parts):
    text = "".join(parts)
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_sample_documents_keep_pattern_spans_without_false_positives(spark, data_dir):
    results = index_by_id(queries.personal_data_spans(spark, data_dir))
    for doc in read_parquet_records(data_dir, "documents"):
        row, text = results[doc["doc_id"]], doc["text"] or ""
        base_spans = sorted(reference_spans(text), key=lambda span: span[1])
        serialized = ["{}:{}:{}".format(*span) for span in base_spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert row["n_email"] == sum(span[0] == "email" for span in base_spans)
        cards = [
            "card:{}:{}".format(*card.span())
            for card in re.finditer(r"\b\d{16}\b", text)
        ]
        assert set(filter(None, row["spans"].split(","))) == {*serialized, *cards}


def test_decoding_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = SemiCrf(rng.normal(size=(9, 2)), rng.normal(size=(3, 3)))
    starts = [np.arange(max(last - 2, 0), last + 1) for last in range(5)]
    lattice = [
        (span_starts, rng.integers(9, size=(len(span_starts), 3)))
        for span_starts in starts
    ]

    def enumerate_paths(position, label):
        if position == len(lattice):
            yield crf.transitions[label, 0], []
            return
        for score, rest in enumerate_paths(position + 1, 0):
            yield score + crf.transitions[label, 0], rest
        for last in range(position, min(position + 3, len(lattice))):
            emissions = crf.weights[lattice[last][1][position - starts[last][0]]].sum(
                axis=0
            )
            for kind in (1, 2):
                for score, rest in enumerate_paths(last + 1, kind):
                    step_score = crf.transitions[label, kind] + emissions[kind - 1]
                    yield score + step_score, [(position, last + 1, kind), *rest]

    assert crf.decode(lattice) == max(enumerate_paths(0, 0))[1]
    gold_spans = [(1, 3, 2), (3, 4, 1)]

    def log_likelihood():
        scores, segmentations = zip(*enumerate_paths(0, 0))
        return scores[segmentations.index(gold_spans)] - np.logaddexp.reduce(scores)

    active_features, feature_grad, transition_grad = crf.gradient(lattice, gold_spans)
    baseline = log_likelihood()
    perturbations = [1e-6 * rng.normal(size=shape) for shape in ((9, 2), (3, 3))]
    crf.weights[:] += perturbations[0]
    crf.transitions[:] += perturbations[1]
    expected_delta = (feature_grad * perturbations[0][active_features]).sum() + (
        transition_grad * perturbations[1]
    ).sum()
    assert log_likelihood() - baseline == pytest.approx(expected_delta, rel=1e-3)


def test_held_out_f1_score(tagger):
    correct = errors = 0
    held_out_texts = [
        "Wir haben Ihre Nachricht erhalten. Merci de votre patience, see you soon"
    ]
    for text, entities in generate_synthetic_examples(held_out_texts, 500, seed=99):
        predicted = {span[:3] for span in tagger.tag(text)}
        correct += 2 * len(predicted & set(entities))
        errors += len(predicted ^ set(entities))
    assert correct / (correct + errors) > 0.95


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Ask Dr. Vela Quorn about it.", [("person", "Vela Quorn")]),
        ("They moved to 48 Maple Street last year.", [("address", "48 Maple Street")]),
        ("Sie wohnt am Lindenweg 7 in der Stadt.", [("address", "Lindenweg 7")]),
        (
            "Born on 04/11/1987, hired much later on 05/12/2015.",
            [("birth_date", "04/11/1987")],
        ),
        ("Ring (202) 555-0143 today", [("phone", "(202) 555-0143")]),
        ("it reads 900-12-3456, they say", [("national_id", "900-12-3456")]),
        (
            "write to vq [at] example [dot] org soon",
            [("email", "vq [at] example [dot] org")],
        ),
        ("paid with 4111 1111 1111 1112 twice", [("card", "4111 1111 1111 1112")]),
        ("from 2001:db8::8a2e:370 again", [("ip", "2001:db8::8a2e:370")]),
        (
            "Order 48213377 of 2024-03-01 cost 129900.50 under ISBN 978-3-16-148410-0.",
            [],
        ),
    ],
)
def test_tagger_detects_pii_missed_by_patterns(tagger, text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end, _ in tagger.find(text)
    ] == expected


def test_handles_edge_cases(spark):
    long_text = (
        "😀"
        + "a" * 300_000
        + " "
        + "7" * 50_000
        + ".1.1.1 "
        + "12 " * 3000
        + "to vq@example.org"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, "at 10.0.0.1"),
        (None, "at 10.0.0.1"),
        (3, long_text),
    ]
    docs = documents(spark, [*rows, (4, "+12025550143@example.org")])
    spans = detect_pii("text", fit_pii_tagger(docs, planted=300))
    actual = [
        [s[:3] for s in row[0] if s.via == "pattern"]
        for row in docs.select(spans).collect()
    ]
    assert actual[:4] == [[], [], [("ip", 3, 11)], [("ip", 3, 11)]]
    assert actual[4] == [("email", len(long_text) - 14, len(long_text))]
    assert actual[5] == [("email", 0, 24), ("phone", 0, 12)]
    assert documents(spark, []).select(spans).collect() == []
