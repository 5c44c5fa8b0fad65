"""Encode and decode text with a SentencePiece BPE model, without running the merges over the whole text.

A sequence of pieces is the BPE encoding if and only if re-encoding each adjacent pair reproduces that pair. The
encoder therefore scans left to right, tries the longest match first, and backtracks when no piece is compatible
with the previous one. Only one valid sequence reaches any position, so failed positions are never retried and
encoding takes linear time in the length of the text.

Token ids are packed into one binary value per text, as little-endian uint32, which Spark treats as opaque bytes.
"""

from __future__ import annotations

import math
import re
import struct
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablemimic.errors import Refused
from tablemimic.llm.documents import text_bytes
from tablemimic.llm.tasks import make_arrow_udf, repartition_if_small
from tablemimic.llm.words import WordCache, flat_bytes, look_up_byte_pairs

# SentencePiece's space marker and its decoded text for the unknown token.
_SPACE_MARK = "\u2581"
_UNKNOWN_TEXT = " \u2047 "

_PROBE_TEXT = "  Unbelievably tokenised\tﬁrst Ｗords,\n 12345 naïve 語 \U00012000  "
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_PAIR_CACHE_SIZE = 1 << 18


class PieceModel:
    """A tokenizer for BPE models with byte fallback, a dummy prefix and no other normalisation.

    The ``sentencepiece`` library is only used to load and validate the model. Other model types are rejected.
    """

    def __init__(self, processor: SentencePieceProcessor) -> None:
        self._scores: dict[str, float] = {}
        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._surfaces: list[bytes] = []
        self._unknown_id = processor.unk_id()
        self._opens_word = np.zeros(len(processor), bool)
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surface = bytes([int(piece[1:-1], 16)])
                self._byte_ids[surface[0]] = struct.pack("<I", piece_id)
            elif processor.is_control(piece_id):
                surface = b""
            elif piece_id == self._unknown_id:
                surface = _UNKNOWN_TEXT.encode()
            else:
                surface = piece.encode()
                self._scores[piece], self._ids[piece] = processor.get_score(
                    piece_id
                ), struct.pack("<I", piece_id)
                self._opens_word[piece_id] = piece.startswith(" ")
            self._surfaces.append(surface)

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        processor = SentencePieceProcessor(model_file=str(path))
        model = cls(processor)
        [ids] = (
            model.encode(pa.array([_PROBE_TEXT.encode()])).to_pylist()
            if len(model._byte_ids) == 256
            else [b""]
        )
        if np.frombuffer(ids, "<u4").tolist() != processor.encode(_PROBE_TEXT):
            raise Refused(
                f"{path} is not a BPE model with byte fallback that leaves text as it is"
            )
        return model

    def __getstate__(self) -> dict:
        """Exclude cached properties from pickling. Executors rebuild the automaton and caches."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(PieceModel, name)
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        space_mark = _SPACE_MARK.encode()
        prefixed = [
            text and b" " + text.replace(space_mark, b" ") for text in texts.to_pylist()
        ]
        return (
            self._words(pa.array(prefixed, pa.large_binary()))
            .as_binary()
            .cast(pa.binary())
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        aligned = [
            ids[: len(ids) - len(ids) % 4] if ids else b""
            for ids in packed_ids.to_pylist()
        ]
        ids = np.frombuffer(b"".join(aligned), "<u4")
        ids = np.where(ids < len(self._surfaces), ids, self._unknown_id)
        data, offsets = flat_bytes(self._surface_array.take(ids))
        is_control = offsets[1:] == offsets[:-1]
        texts = []
        for start, end in pairwise(
            accumulate((len(buffer) // 4 for buffer in aligned), initial=0)
        ):
            # Control tokens produce no text, but the bytes on either side must not combine into one character.
            bounds = offsets[
                [start, *(start + np.flatnonzero(is_control[start:end])), end]
            ]
            text = "".join(
                _decode_utf8(data[a:b].tobytes()) for a, b in pairwise(bounds)
            )
            has_prefix = (
                text and self._opens_word[ids[start + np.argmin(is_control[start:end])]]
            )
            texts.append(text[1:] if has_prefix else text)
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        get_id = self._ids.get
        fallback = self._spell
        splits = map(self._split, map(_decode_utf8, words.to_pylist()))
        return pa.array(
            [
                b"".join([get_id(piece) or fallback(piece) for piece in pieces])
                for pieces in splits
            ]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def _split(self, word: str) -> list[str]:
        longest_match = [*word, ""]
        for last_index, piece in self._automaton.iter(word):
            longest_match[last_index - len(piece) + 1] = piece
        is_compatible = self._compatible
        longest_prefix = self._shorter
        failed_bitset = bytearray(len(word) // 8 + 1)
        pieces, pos, piece = [""], 0, longest_match[0]
        while piece:
            end = pos + len(piece)
            if not failed_bitset[end >> 3] >> (end & 7) & 1 and is_compatible(
                pieces[-1], piece
            ):
                pieces.append(piece)
                pos, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = longest_prefix[piece]
            else:
                failed_bitset[pos >> 3] |= 1 << (pos & 7)
                piece = pieces.pop()
                pos -= len(piece)
        return pieces[1:]

    def _merges_back(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` (highest score first, ties leftmost) reproduces these pieces."""
        symbols = list(left + right)
        get_score = self._scores.get
        neg_inf = -math.inf
        scores = [get_score(a + b, neg_inf) for a, b in pairwise(symbols)]
        while (best_score := max(scores, default=neg_inf)) > neg_inf:
            i = scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del scores[i]
            if i:
                scores[i - 1] = get_score(symbols[i - 1] + symbols[i], neg_inf)
            if i < len(scores):
                scores[i] = get_score(symbols[i] + symbols[i + 1], neg_inf)
        return symbols == ([left, right] if left else [right])

    @cached_property
    def _compatible(self) -> Callable[[str, str], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(self._merges_back)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._shorter:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each multi-character piece to its longest proper prefix in the vocabulary, or its first character."""
        return {
            piece: next(
                (
                    piece[:n]
                    for n in range(len(piece) - 1, 1, -1)
                    if piece[:n] in self._scores
                ),
                piece[0],
            )
            for piece in self._scores
            if len(piece) > 1
        }

    @cached_property
    def _words(self) -> WordCache:
        """Build a word cache that splits text only between characters that are never adjacent within a piece."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._scores for pair in pairwise(piece.encode())
        }:
            separable[pair] = False
        return WordCache(
            lambda data: look_up_byte_pairs(separable, data), self._encode_words
        )

    @cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self._surfaces, pa.large_binary())


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text", output: str = "ids"
) -> DataFrame:
    """Add a column of token ids, without BOS or EOS tokens. A null or empty text produces no ids."""
    encode_udf = make_arrow_udf(docs.sparkSession, model.encode, "binary")
    return repartition_if_small(docs).withColumn(
        output, encode_udf(text_bytes(text_col))
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", output: str = "text"
) -> DataFrame:
    """Add a column of text decoded from token ids.

    Null decodes to an empty string, out-of-range ids map to the unknown token, and a truncated id is ignored.
    """
    decode_udf = make_arrow_udf(df.sparkSession, model.decode, "string")
    return df.withColumn(output, decode_udf(F.col(ids_col)))


def round_trip(docs: DataFrame, model: PieceModel, output: str = "pieces") -> DataFrame:
    """Add a struct of token ``ids`` and their ``decoded`` text in one pass, to check for lossy tokenization."""
    round_trip_udf = make_arrow_udf(
        docs.sparkSession, model.round_trip, "ids binary, decoded string"
    )
    return repartition_if_small(docs).withColumn(output, round_trip_udf(text_bytes()))


def _decode_utf8(content: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )
