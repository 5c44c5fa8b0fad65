"""Compression-based language identification: a text compresses best with a dictionary built from its own language."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemimic.llm.model_files import load_arrays, save_arrays
from tablemimic.llm.tasks import make_arrow_udf, repartition_if_small
from tablemimic.sources.small import collect_bounded, create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500
PASSAGE_CHARS = 256

_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
# Compress blocks independently; otherwise a long text would act as its own dictionary.
_BLOCK_BYTES = 4096
# Without compressible padding, zstandard stores very short inputs uncompressed, regardless of the dictionary.
_PADDING = bytes(48)
_COMPRESSION_LEVEL = 5
_FAST_SEARCH_PARAMS = {"min_match": 4}
_THOROUGH_SEARCH_PARAMS = {
    "min_match": 4,
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "search_log": 6,
}
# If the best language wins by fewer bytes than this, recompress with the thorough search parameters.
_DECISIVE_MARGIN = 24
_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language, most frequent first, and the minimum margin to accept a prediction."""

    dictionaries: dict[str, bytes]
    min_margin: float = 0.002

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "min_margin": self.min_margin}

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {
            f"dictionary_{n}": np.frombuffer(content, "u1")
            for n, content in enumerate(self.dictionaries.values())
        }
        save_arrays(
            spark,
            path,
            LanguageModel,
            languages=list(self.dictionaries),
            margin=self.min_margin,
            **arrays,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        arrays = load_arrays(spark, path, cls)
        dictionaries = {
            str(lang): arrays[f"dictionary_{n}"].tobytes()
            for n, lang in enumerate(arrays["languages"])
        }
        return cls(dictionaries, float(arrays["margin"]))

    def classify(self, texts: pa.Array) -> pa.Array:
        lowercased = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), None
        )
        return pa.array(
            [self._verdict(text) for text in lowercased.cast(pa.binary()).to_pylist()],
            _PREDICTION_TYPE,
        )

    def _verdict(self, text: bytes | None) -> tuple[str, float, bool]:
        languages = list(self.dictionaries)
        if text is None or not languages:
            return UNDETERMINED, 0.0, text is None
        if len(languages) == 1:
            return languages[0], 1.0, False
        normalized = _words(text)
        blocks = [
            normalized[start : start + _BLOCK_BYTES] + _PADDING
            for start in range(0, len(normalized), _BLOCK_BYTES)
        ]
        for compressors in self._compressors:
            sizes = [
                sum(len(compressor.compress(block)) for block in blocks)
                for compressor in compressors
            ]
            best_size, second_best_size = sorted(sizes)[:2]
            if second_best_size - best_size >= _DECISIVE_MARGIN:
                break
        margin = 1 - best_size / second_best_size
        return languages[sizes.index(best_size)], margin, margin < self.min_margin

    @cached_property
    def _compressors(self) -> list[list[zstandard.ZstdCompressor]]:
        contents = self.dictionaries.values()
        return [
            [_build_compressor(content, params) for content in contents]
            for params in (_FAST_SEARCH_PARAMS, _THOROUGH_SEARCH_PARAMS)
        ]


def train_language_model(
    docs: DataFrame, passages: int = 512, min_margin: float = 0.002
) -> LanguageModel:
    """Train a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language's dictionary is a sample of at most ``passages`` distinct passages of up to ``PASSAGE_CHARS``
    characters, taken from anywhere in its texts. Sampling is by content hash, so ids, row order and duplicates do
    not affect it.
    """
    labelled_df = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    counts = sorted(
        collect_bounded("languages", counts_df, MAX_LANGUAGES),
        key=lambda row: (-row.texts, row.lang),
    )
    strides = [(lang, math.ceil(n_texts / (2 * passages))) for lang, n_texts in counts]
    with_stride_df = labelled_df.join(
        F.broadcast(
            create_small_df(docs.sparkSession, strides, "lang string, stride long")
        ),
        "lang",
    )
    passage_col = F.explode(
        F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    ).alias("passage")
    candidates_df = (
        with_stride_df.where("xxhash64(text) % stride = 0")
        .select("lang", passage_col)
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    )
    sample_df = candidates_df.select(rank.alias("place"), "*").where(
        F.col("place") <= passages
    )
    passages_by_lang = defaultdict(list)
    for _, lang, passage in sorted(sample_df.collect()):
        passages_by_lang[lang].append(passage)
    dictionaries = {
        lang: _words(" ".join(passages_by_lang[lang]).lower().encode())
        for lang, _ in counts
    }
    return LanguageModel(dictionaries, min_margin)


def identify_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column of ``lang``, ``score`` and ``rejected``, predicted independently from each row's full text.

    ``lang`` is the language whose dictionary compresses the text best, with ties going to the more frequent language.
    ``score`` is the margin: the relative reduction in compressed size over the runner-up. Rows scoring below the
    model's ``min_margin`` are rejected. Texts that are null or have no letters are labelled ``und`` with score 0 and
    also rejected. For all other texts, a single-language model predicts its language and an empty model predicts
    ``und``; neither rejects them.
    """
    return repartition_if_small(docs).withColumn(
        output_col, _predict_language(docs, model)
    )


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects, leaving the rest unchanged."""
    return repartition_if_small(docs).where(~_predict_language(docs, model)["rejected"])


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    classify_udf = make_arrow_udf(
        docs.sparkSession, model.classify, "lang string, score double, rejected boolean"
    )
    return classify_udf(F.make_valid_utf8("text"))


def _words(lowercased: bytes) -> bytes:
    """Collapse each run of ASCII digits, punctuation and whitespace to one space; they carry little language signal."""
    normalized = b" " + lowercased.translate(_TO_SPACES) + b" "
    while b"  " in normalized:
        normalized = normalized.replace(b"  ", b" ")
    return normalized


def _build_compressor(
    content: bytes, search_params: dict[str, int]
) -> zstandard.ZstdCompressor:
    size_hints = {"source_size": _BLOCK_BYTES, "dict_size": len(content)}
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, **size_hints, **search_params
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
