"""Token ids from a byte-level BPE vocabulary of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import cache, cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tablemimic.errors import Refused
from tablemimic.llm.words import RaggedArray, WordCache, flat_bytes, look_up_byte_pairs

ID_BYTES = 4

_WORDS_PER_STRING = 64


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """A file in ``folder``, by default the one that the environment variable ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Gives a text the ids that the library gives it without special tokens added, followed by ``end_id``.

    Byte-level BPE never merges a character with white space that follows it, or two bytes that no token has side by
    side. Texts are cut there, and only words that an executor has not seen yet go to the library. Vocabularies for
    which that could change the ids are refused. The file is read here and travels with the encoder.
    """

    def __init__(self, path: str | Path, end_id: int = 0) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = end_id.to_bytes(ID_BYTES, "little")
        definition = json.loads(self._definition)
        if not _supports_word_level_encoding(definition):
            raise Refused(f"{path} is not a plain byte-level BPE vocabulary")
        spellings = _build_token_bytes(definition)
        self.largest_id = max(end_id, *spellings)
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(spellings)] = list(map(len, spellings.values()))
        self._separable = _build_split_table(spellings.values())

    def __getstate__(self) -> dict:
        """Executors build their own tokenizer and cache."""
        return {
            name: value
            for name, value in vars(self).items()
            if not hasattr(DocumentEncoder, name)
        }

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian unsigned 32-bit integers."""
        ids, bounds = self._words(texts)
        return [
            ids[start:end].tobytes() + self._end
            for start, end in pairwise(bounds.tolist())
        ]

    @cached_property
    def _words(self) -> WordCache:
        return WordCache(self._word_cuts, self._encode_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task owns one core; the library would otherwise start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def _word_cuts(self, data: np.ndarray) -> np.ndarray:
        cuts = look_up_byte_pairs(self._separable, data)
        after_wide = np.flatnonzero(cuts & (data[:-1] >= 0x80))
        cuts[after_wide] = ~_build_unicode_space_suffix_table()[
            data[after_wide - 1], data[after_wide]
        ]
        return cuts

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words that stay apart when strung together are encoded so, which halves the library's time."""
        data, bounds = flat_bytes(words)
        ends_string = np.concatenate(
            [[True], ~self._word_cuts(data)[bounds[1:-1] - 1], [True]]
        )
        ends_string[::_WORDS_PER_STRING] = True
        strings = (
            RaggedArray(data, bounds[ends_string])
            .as_binary()
            .cast(pa.large_string())
            .to_pylist()
        )
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            each.ids
            for some in batched(strings, 16)
            for each in encode(some, add_special_tokens=False)
        )
        ids = np.fromiter(chain.from_iterable(encodings), "<u4")
        return RaggedArray(
            ids, np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, "right")
        ).as_binary()


def _supports_word_level_encoding(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    return (
        (splitter.get("type"), splitter.get("add_prefix_space")) == ("ByteLevel", False)
        and splitter.get("use_regex", True)
        and not any(
            definition[step] for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            map(
                definition["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[way]
            for token in definition["added_tokens"]
            for way in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_token_bytes(definition: dict) -> dict[int, bytes]:
    """The bytes of each id. The vocabulary writes visible bytes as themselves, and the others from U+0100 on."""
    visible = [byte for byte in range(0x21, 256) if chr(byte).isprintable()]
    to_byte = dict(enumerate(sorted(set(range(256)) - set(visible)), 0x100))
    vocabulary = definition["model"]["vocab"]
    merged = {
        number: token.translate(to_byte).encode("latin-1", "replace")
        for token, number in vocabulary.items()
    }
    return merged | {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }


def _build_split_table(spellings: Iterable[bytes]) -> np.ndarray:
    """Whether a text can be cut between two bytes. How white space and apostrophes split depends on their context."""
    separable = np.ones((256, 256), bool)
    separable[:0x21] = separable[:, ord("'")] = separable[:, 0x80:0xC0] = False
    for pair in {pair for spelling in spellings for pair in pairwise(spelling)}:
        separable[pair] = False
    return separable


@cache
def _build_unicode_space_suffix_table() -> np.ndarray:
    """Whether two bytes are the end of a white space character beyond ASCII."""
    ends = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        ends[tuple(space.encode()[-2:])] = True
    return ends
