"""A semi-Markov conditional random field over the candidate segments of a text (Sarawagi and Cohen, 2004).

A labelling is a set of non-overlapping segments, each with an entity kind. Its score is the sum of the segments'
feature weights for those kinds, and its probability is proportional to the exponential of that score. Text outside
the segments scores 0, so forward-backward and Viterbi decoding both iterate over segments rather than tokens.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, count

import numpy as np
from pyspark.sql import SparkSession

from tablemimic.llm.model_files import load_arrays, save_arrays
from tablemimic.llm.pii.patterns import Span
from tablemimic.llm.pii.search import SegmentSearch
from tablemimic.llm.pii.segments import Segment, iter_candidate_segments

_SEGMENTS_PER_BATCH = 2048
_LEARNING_RATE = 0.5
# Minimum document frequency. Rarer features are dropped to avoid overfitting.
_MIN_TEXTS = 3


@dataclass(frozen=True)
class SpanModel:
    """A span labelling model. ``weights`` has one row per entry of ``features`` and one column per entity kind."""

    kinds: list[str]
    features: dict[str, int]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span]]],
        epochs: int = 3,
        seed: int = 0,
    ) -> SpanModel:
        """Maximise the likelihood of the labelled spans with AdaGrad, ignoring any that are not candidate segments."""
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        vocabulary = defaultdict(count(1).__next__, bias=0)
        lattices = (
            (list(iter_candidate_segments(text)), spans) for text, spans in examples
        )
        encoded = [
            _encode_example(segments, spans, kinds, vocabulary)
            for segments, spans in lattices
            if segments and kinds
        ]
        doc_freq = np.zeros(len(vocabulary), int)
        for rows, *_ in encoded:
            doc_freq[rows] += 1
        is_selected = doc_freq >= _MIN_TEXTS
        is_selected[vocabulary["bias"]] = True
        feature_names = sorted(
            name for name, feature_id in vocabulary.items() if is_selected[feature_id]
        )
        # Dropped features map to one extra row whose weights stay 0.
        id_to_row = np.full(len(vocabulary), len(feature_names))
        id_to_row[[vocabulary[name] for name in feature_names]] = range(
            len(feature_names)
        )
        weights = np.zeros((len(feature_names) + 1, len(kinds)))
        squared_grad_sum = np.full_like(weights, 1e-2)
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in rng.permutation(len(encoded)):
                feature_ids, inverse, counts, predecessors, labels = encoded[i]
                rows = id_to_row[feature_ids]
                scores = np.add.reduceat(
                    weights.take(rows[inverse], axis=0), np.cumsum(counts) - counts
                )
                errors = np.repeat(
                    (labels - compute_marginals(scores, predecessors)).T, counts, axis=1
                )
                gradient = (
                    np.transpose([np.bincount(inverse, err) for err in errors])
                    * is_selected[feature_ids, None]
                )
                squared_grad_sum[rows] += gradient**2
                weights[rows] += (
                    _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[rows])
                )
        return cls(
            kinds, {name: row for row, name in enumerate(feature_names)}, weights[:-1]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        names = json.dumps([self.kinds, self.features])
        save_arrays(spark, path, SpanModel, names=names, weights=self.weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpanModel:
        arrays = load_arrays(spark, path, cls)
        return cls(*json.loads(str(arrays["names"])), arrays["weights"])

    def spans(self, text: str) -> list[Span]:
        """Predict the most likely labelling of ``text``."""
        return self.spans_of_each([text])[0]

    def spans_of_each(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the most likely labelling of each text. Batching short texts is much faster than separate calls."""
        scored_spans = [[] for _ in texts]
        for batch in batched(
            self._search.promising(texts) if self.kinds else (), _SEGMENTS_PER_BATCH
        ):
            text_indices, segments = zip(*batch)
            rows, counts = self._feature_rows(segments)
            scores = np.add.reduceat(self.weights[rows], np.cumsum(counts) - counts)
            for i in np.flatnonzero(scores.max(axis=1) > 0):
                span = Span(
                    self.kinds[scores[i].argmax()], segments[i].start, segments[i].end
                )
                scored_spans[text_indices[i]].append((span, scores[i].max()))
        return [
            decode_best_spans(
                sorted(pairs, key=lambda pair: (pair[0].end, -pair[0].start))
            )
            for pairs in scored_spans
        ]

    @cached_property
    def _search(self) -> SegmentSearch:
        return SegmentSearch(self.features, self.weights)

    def _feature_rows(self, segments: Iterable[Segment]) -> tuple[list[int], list[int]]:
        """Return the flattened weight row indices of the segments' known features, and the count per segment."""
        rows, counts = [], []
        for segment in segments:
            known_rows = [
                row
                for row in map(self.features.get, segment.features)
                if row is not None
            ]
            rows += known_rows
            counts.append(len(known_rows))
        return rows, counts


def _encode_example(
    segments: list[Segment],
    spans: Sequence[Span],
    kinds: list[str],
    vocabulary: defaultdict[str, int],
) -> tuple:
    """Encode a text's segments compactly for training, replacing feature names with IDs from ``vocabulary``."""
    feature_ids, inverse = np.unique(
        [vocabulary[name] for seg in segments for name in seg.features],
        return_inverse=True,
    )
    counts = np.array([len(segment.features) for segment in segments])
    labels = np.zeros((len(segments), len(kinds)), bool)
    index_by_offsets = {
        (segment.start, segment.end): i for i, segment in enumerate(segments)
    }
    for kind, start, end in spans:
        if (start, end) in index_by_offsets:
            labels[index_by_offsets[start, end], kinds.index(kind)] = True
    return (
        feature_ids,
        inverse.astype(np.min_scalar_type(len(feature_ids))),
        counts,
        count_preceding_segments(segments),
        labels,
    )


def count_preceding_segments(segments: Sequence[Segment | Span]) -> list[int]:
    """For each segment, count those that end at or before its start. The input must be sorted by end offset."""
    ends = [segment.end for segment in segments]
    return [bisect_right(ends, segment.start) for segment in segments]


def compute_marginals(scores: np.ndarray, predecessors: Sequence[int]) -> np.ndarray:
    """Compute the marginal probability of each segment and kind with the forward-backward algorithm."""
    log_potentials = np.logaddexp.reduce(scores, axis=1)
    forward = [0.0]
    for log_potential, predecessor in zip(log_potentials.tolist(), predecessors):
        forward.append(np.logaddexp(forward[-1], forward[predecessor] + log_potential))
    log_alpha = np.array(forward)
    conditional_probs = np.exp(
        log_alpha[list(predecessors)] + log_potentials - log_alpha[1:]
    ).tolist()
    state_probs = [0.0] * len(log_potentials) + [1.0]
    marginals = [0.0] * len(log_potentials)
    for i in reversed(range(len(log_potentials))):
        marginals[i] = state_probs[i + 1] * conditional_probs[i]
        state_probs[predecessors[i]] += marginals[i]
        state_probs[i] += state_probs[i + 1] - marginals[i]
    return np.array(marginals)[:, None] * np.exp(scores - log_potentials[:, None])


def decode_best_spans(scored_spans: Sequence[tuple[Span, float]]) -> list[Span]:
    """Return the non-overlapping spans with the highest total score. The input must be sorted by end offset."""
    predecessors = count_preceding_segments([span for span, _ in scored_spans])
    best_scores = [0.0]
    for (_, score), predecessor in zip(scored_spans, predecessors):
        best_scores.append(max(best_scores[-1], best_scores[predecessor] + score))
    best_spans, i = [], len(scored_spans)
    while i:
        if best_scores[i] > best_scores[i - 1]:
            best_spans.append(scored_spans[i - 1][0])
            i = predecessors[i - 1]
        else:
            i -= 1
    return best_spans[::-1]
