"""Detect and redact PII in a DataFrame of texts, and train detection models on annotated examples."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemimic.llm.pii.crf import SpanModel
from tablemimic.llm.pii.examples import generate_synthetic_examples
from tablemimic.llm.pii.patterns import Span, find_pattern_spans
from tablemimic.llm.tasks import make_arrow_udf, repartition_if_small

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)
_DEFAULT_EXAMPLE_COUNT = 3000


@cache
def default_model() -> SpanModel:
    """Return the default model, trained on synthetic examples.

    It detects credentials (``secret``), names after a title (``person``), national phone numbers (``telephone``),
    spelled-out email addresses (``mailbox``), street addresses (``address``), identity numbers (``identity``), dates
    of birth (``birthdate``), bank and card numbers (``account``), and IPv6 and MAC addresses (``device``).
    """
    return SpanModel.fit(generate_synthetic_examples(_DEFAULT_EXAMPLE_COUNT))


def learn_spans(annotated: DataFrame, max_examples: int = 10_000) -> SpanModel:
    """Train a model on a sample of at most ``max_examples`` rows with ``text`` and ``spans`` (kind, start, end).

    Null texts and incomplete spans are ignored. Null ``spans`` is treated as an empty array.
    """
    valid_spans_expr = "filter(spans, s -> s.kind IS NOT NULL AND s.start < s.end)"
    spans_expr = f"transform(coalesce({valid_spans_expr}, array()), s -> struct(s.kind, s.start, s.end)) AS spans"
    examples_df = (
        annotated.where("text IS NOT NULL").selectExpr("text", spans_expr).distinct()
    )
    sample = examples_df.orderBy(F.xxhash64("text", "spans")).take(max_examples)
    return SpanModel.fit(
        [(text, [Span(*span) for span in spans]) for text, spans in sample]
    )


def find_personal_data(
    docs: DataFrame, model: SpanModel, output: str = "spans"
) -> DataFrame:
    """Add a column of the PII spans in each full text: ``kind``, ``start``, ``end`` (in code points) and ``learned``.

    Regex matches come first and may overlap each other, followed by model predictions on the remaining text. Each
    group is sorted by kind, then start. A null or empty text yields an empty array.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, learned: boolean>>"
    )
    find_spans_udf = make_arrow_udf(
        docs.sparkSession, partial(_find_spans, model), return_type
    )
    return repartition_if_small(docs).withColumn(
        output, find_spans_udf(F.make_valid_utf8("text"))
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``, merging overlaps and preserving nulls."""
    redact_udf = make_arrow_udf(docs.sparkSession, partial(_redact, model), "string")
    return repartition_if_small(docs).withColumn(
        "text", F.coalesce(redact_udf(F.make_valid_utf8("text")), "text")
    )


def _find_spans(model: SpanModel, texts: pa.Array) -> pa.Array:
    spans_by_text = [[] for _ in range(len(texts))]
    for i, _, pattern_spans, model_spans in _detect(model, texts):
        spans_by_text[i] = [(*span, False) for span in pattern_spans] + [
            (*span, True) for span in sorted(model_spans)
        ]
    return pa.array(spans_by_text, _SPANS_TYPE)


def _redact(model: SpanModel, texts: pa.Array) -> pa.Array:
    """Return the redacted texts, with null where no PII was detected."""
    redacted = [None] * len(texts)
    for i, text, pattern_spans, model_spans in _detect(model, texts):
        if pattern_spans or model_spans:
            redacted[i] = _replace(
                text, pattern_spans + model_spans, lambda kind, _: f"[{kind.upper()}]"
            )
    return pa.array(redacted, pa.string())


def _detect(
    model: SpanModel, texts: pa.Array
) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    raw_texts = [text or "" for text in texts.to_pylist()]
    # Every pattern requires an @ or a digit, so prefilter on those. The model still runs on every text.
    can_match = pc.match_substring_regex(texts, "[@0-9]").to_pylist()
    pattern_spans = [
        find_pattern_spans(text) if should_scan else []
        for text, should_scan in zip(raw_texts, can_match)
    ]
    # Segments never cross a line break, so masking regex matches with newlines makes the model skip them.
    masked = [
        _replace(text, spans, lambda _, length: "\n" * length)
        for text, spans in zip(raw_texts, pattern_spans)
    ]
    return zip(
        range(len(raw_texts)), raw_texts, pattern_spans, model.spans_of_each(masked)
    )


def _replace(
    text: str, spans: list[Span], make_replacement: Callable[[str, int], str]
) -> str:
    merged: list[Span] = []
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(span.end, merged[-1].end))
        else:
            merged.append(span)
    parts, offset = [], 0
    for kind, start, end in merged:
        parts += [text[offset:start], make_replacement(kind, end - start)]
        offset = end
    return "".join([*parts, text[offset:]])
