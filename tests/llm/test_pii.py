"""Test PII detection and redaction. All addresses, numbers, names and credentials are fictional."""

import math
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablemimic.llm import pii
from tablemimic.llm.pii import search, segments
from tablemimic.llm.pii.crf import (
    decode_best_spans,
    compute_marginals,
    count_preceding_segments,
)
from tablemimic.llm.pii.examples import generate_synthetic_examples
from tablemimic.llm.pii.patterns import Span, find_pattern_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows, table

FRAGMENTS = [
    *"@.+-_( )a01",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111 1111",
    "11111111",
    "+49 30",
    "٣",
]


def reference_pii_matches(text):
    def extract_digits(match):
        return [int(character) for character in match if character in "0123456789"]

    def passes_luhn(digits):
        return (
            sum(
                v if i % 2 == 0 else 2 * v - 9 * (v > 4)
                for i, v in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1_000)
def test_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_pii_matches(text)


def test_long_non_matching_input_takes_linear_time():
    start_time = time.process_time()
    assert find_pattern_spans("a" * 500_000 + " @ . +" + "9" * 500_000) == []
    assert time.process_time() - start_time < 5


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(1, 3)), min_size=1, max_size=5),
    st.integers(0, 99),
)
@settings(deadline=None)
def test_crf_marginals_and_decoding_match_brute_force(span_specs, seed):
    spans = sorted(
        (Span("", start, start + size) for start, size in span_specs),
        key=lambda span: span.end,
    )
    scores = np.random.default_rng(seed).normal(size=(len(spans), 2))
    mass, path_scores = np.zeros_like(scores), []
    for labels in product([None, 0, 1], repeat=len(spans)):
        selected = [(i, label) for i, label in enumerate(labels) if label is not None]
        if all(
            spans[a].end <= spans[b].start
            for (a, _), (b, _) in zip(selected, selected[1:])
        ):
            path_scores.append(sum(scores[cell] for cell in selected))
            for cell in selected:
                mass[cell] += math.exp(path_scores[-1])
    assert compute_marginals(scores, count_preceding_segments(spans)) == pytest.approx(
        mass / np.exp(path_scores).sum()
    )
    scored_spans = [
        (span._replace(kind=i), scores[i].max()) for i, span in enumerate(spans)
    ]
    assert sum(
        scores[span.kind].max() for span in decode_best_spans(scored_spans)
    ) == pytest.approx(max(path_scores))


def test_predicts_exact_spans_for_held_out_examples():
    examples = generate_synthetic_examples(600, seed=1)
    model = pii.default_model()
    expected = {(n, *span) for n, (_, spans) in enumerate(examples) for span in spans}
    predicted = {
        (n, *span) for n, (text, _) in enumerate(examples) for span in model.spans(text)
    }
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))


EXPECTED_REDACTIONS = {
    "Please ring Dr. Helen Okafor on (415) 555-0134 today.": "Please ring Dr. [PERSON] on [TELEPHONE] today.",
    "The patient was born on 12/03/1984 and lives at 48 Maple Road.": (
        "The patient was born on [BIRTHDATE] and lives at [ADDRESS]."
    ),
    '😀 api_key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" jo@mail.example': '😀 api_key = "[SECRET]" [EMAIL]',
    "from 10.0.0.7 or +1 (555) 555-0100, card 4111-1111-1111-1111": "from [IP] or [PHONE], card [CARD]",
    "two cards 4111111111111111 5500005555555559 touch": "two cards [ACCOUNT] [ACCOUNT] touch",
    "root@10.0.0.7 overlaps": "[EMAIL] overlaps",
}
NON_PII_TEXTS = [
    "Licensed under the Example License, Version 2.0.",
    "In 1999 the 3 largest firms earned $1,250,000, up 12.5% on March 3, 1998.",
    "See commit 9f8e7d6c5b4a39281706f5e4d3c2b1a012345678, page 17, at 10:45.",
]


def test_redacts_pii_and_preserves_other_text(spark):
    long_text = generate_text(0, 600_000)
    redactions = (
        EXPECTED_REDACTIONS
        | {text: text for text in [*EDGE_CASE_TEXTS, *NON_PII_TEXTS]}
        | {long_text + " a@b.c": long_text + " [EMAIL]"}
    )
    rows = [*enumerate(redactions), (None, NON_PII_TEXTS[0]), (None, NON_PII_TEXTS[0])]
    docs_df = make_documents(spark, rows)
    redacted_df = pii.redact(docs_df, pii.default_model())
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(doc_id, redactions[text]) for doc_id, text in rows],
    )
    spans_by_doc = dict(
        pii.find_personal_data(docs_df, pii.default_model())
        .select("doc_id", "spans")
        .collect()
    )
    assert (
        spans_by_doc[2] == [("email", 47, 62, False), ("secret", 13, 45, True)]
        and spans_by_doc[len(EXPECTED_REDACTIONS)] == []
    )


def test_learns_custom_entity_type_from_annotated_rows(spark):
    rows = [
        (f"{generate_text(n, 1)[:2]} badge {1000 + n} seen", [("badge", 9, 13)])
        for n in range(40)
    ]
    rows += [
        (f"{generate_text(n, 1)[:2]} room {1000 + n} seen", None) for n in range(40)
    ] + [(None, []), ("x", [None])]
    annotated_df = table(
        spark,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        rows,
    )
    assert pii.learn_spans(annotated_df).spans("room 7777 badge 4242 seen") == [
        ("badge", 16, 20)
    ]
    untrained_model = pii.learn_spans(annotated_df.limit(0))
    assert collect_sorted_rows(
        pii.redact(table(spark, "text string", ["badge 42 a@b.c"]), untrained_model)
    ) == [("badge 42 [EMAIL]",)]


def test_redacts_secrets_without_digits_and_names_in_any_alphabet(spark):
    # The names and password are fictional.
    redactions = {
        "Dr. Łukasz Nowak": "Dr. [PERSON]",
        "Prof. Иван Петров": "Prof. [PERSON]",
        "Name:\tJohn Smith": "Name:\t[PERSON]",
        "password = letmein": "password = [SECRET]",
    }
    filler = generate_text(1, 300)
    redactions |= {
        f"{filler}\n{text}\n{filler}": f"{filler}\n{redacted}\n{filler}"
        for text, redacted in redactions.items()
    }
    redacted_df = pii.redact(
        make_documents(spark, list(enumerate(redactions))), pii.default_model()
    )
    assert_rows_equal(
        redacted_df.select("doc_id", "text"), list(enumerate(redactions.values()))
    )


def test_learns_entity_type_without_digits():
    names = ["".join(letters).title() for letters in product("bkmt", "aeo", "lnr")]
    examples = [(f"the ward {name} is full", [Span("ward", 9, 12)]) for name in names]
    examples += [(f"the river {name} is full", []) for name in names]
    assert pii.SpanModel.fit(examples).spans(
        "the river Zuv is near the ward Wyx is full"
    ) == [("ward", 31, 34)]


@pytest.mark.parametrize("at_once", [7, 1 << 16])
@pytest.mark.parametrize("seed", [None, 0, 1])
def test_segment_search_matches_exhaustive_scoring(monkeypatch, seed, at_once):
    model = pii.default_model()
    if seed is not None:
        weights = np.random.default_rng(seed).normal(size=(len(model.features), 2))
        model = pii.SpanModel(["one", "two"], model.features, weights)
    texts = [text for text, _ in generate_synthetic_examples(120, seed=2)]
    texts += [
        " ".join(texts[:30]),
        "",
        " \n",
        "(a) b_c\u00a0İ ٣² \t",
        "(" * 20 + "x",
        "the the the",
        *EXPECTED_REDACTIONS,
    ]
    texts += ["ǅa ßẞ 漢字 e\u0301 \x00 a\x1cb\r\nΣΑΣ Σ tHe The THE ⓐⅧ ªb"]

    def score_segments(text):
        for start, end, names in segments.iter_candidate_segments(text):
            scores = model.weights[
                [model.features[name] for name in names if name in model.features]
            ].sum(axis=0)
            if scores.max() > 0:
                yield Span(model.kinds[scores.argmax()], start, end), scores.max()

    expected = [list(score_segments(text)) for text in texts]
    monkeypatch.setattr(segments, "_CHARACTERS_AT_ONCE", at_once)
    monkeypatch.setattr(search, "_POINTS_AT_ONCE", at_once)
    monkeypatch.setattr(search, "_OPENERS_AT_ONCE", at_once)
    candidates = search.SegmentSearch(model.features, model.weights).promising(texts)
    actual = [(i, segment.start, segment.end) for i, segment in candidates]
    assert len(actual) == len(set(actual))
    assert set(actual) >= {
        (i, span.start, span.end)
        for i, scored_spans in enumerate(expected)
        for span, _ in scored_spans
    }
    assert model.spans_of_each(texts) == [
        decode_best_spans(scored_spans) for scored_spans in expected
    ]


def test_prunes_most_segments_of_typical_text_before_full_scoring(monkeypatch):
    text = f"{generate_text(3, 400)} {' '.join(NON_PII_TEXTS)} Please ring Dr. Helen Okafor today. {generate_text(4, 400)}"
    original_weigh = search.SegmentSearch._weigh
    scored_counts = []

    def weigh_spy(self, prefix, texts):
        if prefix == "ends=":
            scored_counts.append(len(texts.codes))
        return original_weigh(self, prefix, texts)

    monkeypatch.setattr(search.SegmentSearch, "_weigh", weigh_spy)
    assert [text[start:end] for _, start, end in pii.default_model().spans(text)] == [
        "Helen Okafor"
    ]
    assert (
        0 < sum(scored_counts) < len(list(segments.iter_candidate_segments(text))) / 5
    )


@pytest.mark.parametrize(
    "family",
    [
        "has",
        "holds",
        "shape",
        "outline",
        "ends",
        "tokens",
        "size",
        "digits",
        "luhn",
        "iban",
        "cues",
        "after",
    ],
)
def test_retains_segments_scored_positive_by_single_feature_family(family):
    features = pii.default_model().features
    weights = np.random.default_rng(0).normal(size=(len(features), 2))
    weights[
        [row for name, row in features.items() if not name.startswith(f"{family}=")]
    ] = 0
    weights[:, 1] = -weights[:, 0]
    weights[features["bias"]] = -np.abs(weights).max() / 3
    texts = [text for text, _ in generate_synthetic_examples(200, seed=3)] + [
        "a:b:c:d:e:f:g:h",
        "(1,2,3,4,5,6,7,8",
        "at at at",
    ]
    positive_segments = {
        (i, start, end)
        for i, text in enumerate(texts)
        for start, end, names in segments.iter_candidate_segments(text)
        if weights[[features[name] for name in names if name in features]]
        .sum(axis=0)
        .max()
        > 0
    }
    actual = {
        (i, segment.start, segment.end)
        for i, segment in search.SegmentSearch(features, weights).promising(texts)
    }
    assert positive_segments and actual >= positive_segments


def test_returns_spans_per_row_for_null_empty_and_duplicate_rows(spark):
    person_text = "Dr. Helen Okafor"
    person_spans = [("person", 4, 16, True)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "?!"),
        (5, person_text),
        (5, person_text),
        (None, person_text),
    ]
    actual_df = pii.find_personal_data(make_documents(spark, rows), pii.default_model())
    assert_rows_equal(
        actual_df.select("doc_id", "spans"),
        [
            (doc_id, person_spans if text == person_text else [])
            for doc_id, text in rows
        ],
    )


def test_saved_model_predicts_same_spans(spark, tmp_path):
    pii.default_model().save(spark, f"{tmp_path}/spans.npz")
    loaded_model = pii.SpanModel.load(spark, f"{tmp_path}/spans.npz")
    assert all(
        loaded_model.spans(text) == pii.default_model().spans(text)
        for text in EXPECTED_REDACTIONS
    )
