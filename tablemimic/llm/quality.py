"""Document quality scoring with weighted k-nearest neighbours in a latent semantic analysis (LSA) space.

Each text is a bag of hashed features: words, word shapes (case, digits and punctuation), and counts of words repeated
within a short window. The latent space is spanned by the top singular vectors of the labelled documents' TF-IDF matrix.
"""

from __future__ import annotations

import re
import string
import struct
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tablemimic.llm.documents import text_bytes
from tablemimic.llm.model_files import load_arrays, save_arrays
from tablemimic.llm.tasks import make_arrow_udf, repartition_if_small
from tablemimic.llm.words import WordCache
from tablemimic.sources.small import create_small_df

_WORD_TERMS, _SHAPE_TERMS = 512, 509
_REPEAT_DISTANCES = (1, 2, 3)
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + len(_REPEAT_DISTANCES)
# Down-weight word features, which are numerous enough to dominate the others.
_WORD_WEIGHT = 0.25
_LETTER_CLASSES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_BLANK_BYTES = bytes(range(0x21))
_CLASS_RUN_PATTERN = re.compile(rb"(?<=a)a+|(?<=AA)A+|(?<=0)0+")
_BLOCK_ROWS = 256
# Weight of the prior (the mean label). It only determines the score when no training example is similar.
_PRIOR_WEIGHT = 1e-3


class TermFrequencyVectorizer:
    """Converts texts to vectors of sqrt(term count / word count)."""

    def __init__(self) -> None:
        self._words = WordCache(_word_start_mask, _hash_words)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        hashes, bounds = self._words(texts)
        words = hashes[0::2]
        shapes = hashes[1::2]
        n_words = np.diff(bounds) // 2
        offsets = np.repeat(np.arange(len(texts)) * _NUM_TERMS, n_words)
        indices = [
            offsets + words % _WORD_TERMS,
            offsets + _WORD_TERMS + shapes % _SHAPE_TERMS,
        ]
        for term, lag in enumerate(_REPEAT_DISTANCES, _WORD_TERMS + _SHAPE_TERMS):
            indices.append(
                offsets[lag:][
                    (words[lag:] == words[:-lag]) & (offsets[lag:] == offsets[:-lag])
                ]
                + term
            )
        counts = np.bincount(
            np.concatenate(indices), minlength=len(texts) * _NUM_TERMS
        ).reshape(-1, _NUM_TERMS)
        return np.sqrt(counts / np.maximum(n_words, 1)[:, None]).astype(np.float32)

    def as_bytes(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for block in _blocks(texts) for row in self(block)],
            pa.binary(),
        )


@dataclass(frozen=True)
class QualityModel:
    """A projection from term frequencies to the latent space, plus the labelled examples as unit vectors."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int
    terms: TermFrequencyVectorizer = field(default_factory=TermFrequencyVectorizer)

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {
            "projection": self.projection,
            "examples": self.examples,
            "labels": self.labels,
        }
        save_arrays(spark, path, QualityModel, neighbours=self.neighbours, **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        arrays = load_arrays(spark, path, cls)
        return cls(
            arrays["projection"],
            arrays["examples"],
            arrays["labels"],
            int(arrays["neighbours"]),
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalize_rows(self.terms(texts) @ self.projection)

    def score(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([self._vote(self.embed(block)) for block in _blocks(texts)])
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        similarities = vectors @ self.examples.T
        kth = max(0, len(self.labels) - self.neighbours)
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - 1e-9, 0
        )
        rows, cols = np.nonzero(similarities > threshold)
        weights = similarities[rows, cols]
        label_sums = (
            np.bincount(rows, weights * self.labels[cols], len(vectors))
            + _PRIOR_WEIGHT * self.labels.mean()
        )
        return np.round(
            label_sums / (np.bincount(rows, weights, len(vectors)) + _PRIOR_WEIGHT), 9
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 4096,
    n_components: int = 48,
    n_neighbours: int = 9,
) -> QualityModel:
    """Train on a sample of at most ``max_examples`` documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    ``max_examples`` limits how much data is collected and broadcast. Other label values and null ids are ignored,
    and multiple labels for the same document are averaged.
    """
    spark = docs.sparkSession
    mean_labels = (
        labels.where(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_col).alias("label"))
    )
    matched = mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sampled = create_small_df(
        spark,
        matched.orderBy(F.xxhash64("doc_id")).take(max_examples),
        "doc_id long, label double",
    )
    texts = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(F.broadcast(sampled), "doc_id")
        .distinct()
    )
    term_freqs = make_arrow_udf(spark, TermFrequencyVectorizer().as_bytes, "binary")(
        F.col("text")
    ).alias("shares")
    examples = (
        texts.select("doc_id", term_freqs, "label")
        .orderBy("doc_id", "shares")
        .limit(max_examples)
        .toArrow()
    )

    tf_matrix = np.frombuffer(
        b"".join(examples["shares"].to_pylist()), np.float32
    ).reshape(-1, _NUM_TERMS)
    idf = 1 + np.log((1 + len(tf_matrix)) / (1 + np.count_nonzero(tf_matrix, axis=0)))
    idf[:_WORD_TERMS] *= _WORD_WEIGHT
    tfidf = _normalize_rows(tf_matrix * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, eigenvalues > 1e-9][:, -n_components:]
    return QualityModel(
        projection,
        _normalize_rows(tf_matrix @ projection),
        examples["label"].to_numpy(),
        n_neighbours,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output: str = "score"
) -> DataFrame:
    """Add a score from 0 to 1: the mean label of the nearest neighbours, weighted by cosine similarity.

    Each text is compared in full with every training example, and ties with the k-th neighbour are included. A null
    or empty text gets the mean of all labels, and a model with no examples returns 0.5.
    """
    score_udf = make_arrow_udf(docs.sparkSession, model.score, "double")
    return repartition_if_small(docs).withColumn(output, score_udf(text_bytes()))


def _blocks(texts: pa.Array) -> list[pa.Array]:
    return [
        texts.slice(start, _BLOCK_ROWS) for start in range(0, len(texts), _BLOCK_ROWS)
    ]


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    return (data[:-1] <= 0x20) & (data[1:] > 0x20)


def _hash_words(words: pa.Array) -> pa.Array:
    terms = [word.rstrip(_BLANK_BYTES) for word in words.to_pylist()]
    shapes = _CLASS_RUN_PATTERN.sub(
        b"", b"\n".join(terms).translate(_LETTER_CLASSES)
    ).split(b"\n")
    return pa.array(
        [
            struct.pack("<II", xxh32_intdigest(w.lower()), xxh32_intdigest(s))
            for w, s in zip(terms, shapes)
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-6)
