"""PII detection and redaction, using fixed patterns for strictly formatted values and a trained model for the rest."""

from tablemimic.llm.pii.crf import SpanModel
from tablemimic.llm.pii.detection import (
    default_model,
    find_personal_data,
    learn_spans,
    redact,
)
from tablemimic.llm.pii.patterns import PATTERN_KINDS

__all__ = [
    "PATTERN_KINDS",
    "SpanModel",
    "default_model",
    "find_personal_data",
    "learn_spans",
    "redact",
]
