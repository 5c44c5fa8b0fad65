"""Read and write token id files in the Zstandard seekable format.

    frame ... frame    each document's little-endian ids, in one or more independent frames
    directory          a skippable frame: bytes per token id, then each document's id, non-null flag and frame count
    seek table         a skippable frame: each frame's compressed size, decompressed size and low 32 bits of its XXH64

Any Zstandard decoder can decompress the file to the raw stream of token ids.
"""

from __future__ import annotations

import struct
from typing import BinaryIO, NamedTuple

import numpy as np
import zstandard
from xxhash import xxh64_intdigest

FRAME_TOKENS = 1 << 20

# Constants from the seekable format, plus the skippable frame magic number that identifies the directory.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_DIRECTORY_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")
_FRAME_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")
_DIRECTORY_HEADER = struct.Struct("<IB")
_DOCUMENT_ENTRY = struct.Struct("<q?I")


class CorruptFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


class DocumentFrames(NamedTuple):
    """A document's compressed frames and their seek table entries."""

    content: bytes
    entries: bytes


def id_width(max_id: int) -> int:
    """Return the number of bytes used to store each token id."""
    return 2 if max_id < 1 << 16 else 4


def compress(
    ids: np.ndarray, width: int, compressor: zstandard.ZstdCompressor
) -> DocumentFrames:
    """Compress a document's token ids. Frames are position-independent, so they can be built on any executor."""
    chunks = [
        ids[i : i + FRAME_TOKENS].astype(f"<u{width}").tobytes()
        for i in range(0, len(ids), FRAME_TOKENS)
    ]
    frames = list(map(compressor.compress, chunks))
    return DocumentFrames(
        b"".join(frames), b"".join(map(_pack_frame_entry, frames, chunks))
    )


class TokenWriter:
    """Writes documents to ``stream`` sequentially. Call ``finish`` to complete the file."""

    def __init__(self, stream: BinaryIO, width: int) -> None:
        self._stream = stream
        self._width = width
        self._directory = bytearray()
        self._seek_table = bytearray()

    def add(self, doc_id: int | None, frames: DocumentFrames) -> None:
        self._stream.write(frames.content)
        self._seek_table += frames.entries
        n_frames = len(frames.entries) // _FRAME_ENTRY.size
        self._directory += _DOCUMENT_ENTRY.pack(
            doc_id or 0, doc_id is not None, n_frames
        )

    def finish(self) -> None:
        header = _DIRECTORY_HEADER.pack(
            _checksum(self._directory, self._width), self._width
        )
        directory = _pack_skippable_frame(_DIRECTORY_MAGIC, header + self._directory)
        table = self._seek_table + _pack_frame_entry(directory, b"")
        footer = _FOOTER.pack(
            len(table) // _FRAME_ENTRY.size, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            directory + _pack_skippable_frame(_SEEK_TABLE_MAGIC, table + footer)
        )


class TokenReader:
    """Loads the seek table and directory eagerly, and reads document frames on demand.

    Documents are addressed by index. ``doc_ids`` holds their ids and ``starts`` holds their token offsets.
    """

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, self._sizes, self._checksums = self._read_seek_table()
        self._offsets = _bounds(compressed_sizes)
        directory = self._stored_frame(len(compressed_sizes) - 1)[
            _SKIPPABLE_HEADER.size :
        ]
        checksum, width = _DIRECTORY_HEADER.unpack_from(directory)
        if checksum != _checksum(directory[_DIRECTORY_HEADER.size :], width):
            raise CorruptFileError("the directory does not match its checksum")
        entries = list(_DOCUMENT_ENTRY.iter_unpack(directory[_DIRECTORY_HEADER.size :]))
        self._id_type = np.dtype(f"<u{width}")
        self._first_frames = _bounds([n_frames for *_, n_frames in entries])
        self.doc_ids = [doc_id if has_id else None for doc_id, has_id, _ in entries]
        self.starts = _bounds(self._sizes)[self._first_frames] // width

    def read(self, doc_index: int) -> np.ndarray:
        frames = range(self._first_frames[doc_index], self._first_frames[doc_index + 1])
        return np.frombuffer(b"".join(map(self._content, frames)), self._id_type)

    def _content(self, frame: int) -> bytes:
        try:
            content = self._decompressor.stream_reader(self._stored_frame(frame)).read(
                int(self._sizes[frame])
            )
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"frame {frame} cannot be decompressed") from error
        if _checksum(content) != self._checksums[frame]:
            raise CorruptFileError(f"frame {frame} does not match its checksum")
        return content

    def _stored_frame(self, frame: int) -> bytes:
        return self._read_at(
            int(self._offsets[frame]),
            int(self._offsets[frame + 1] - self._offsets[frame]),
        )

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._stream.seek(0, 2) - _FOOTER.size
        if footer_offset < 0:
            raise CorruptFileError("the file ends before its seek table")
        n_frames, flags, magic = _FOOTER.unpack(
            self._read_at(footer_offset, _FOOTER.size)
        )
        table_offset = footer_offset - n_frames * _FRAME_ENTRY.size
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC) or table_offset < 0:
            raise CorruptFileError("the file does not end in a seek table")
        table = (
            np.frombuffer(
                self._read_at(table_offset, footer_offset - table_offset), "<u4"
            )
            .reshape(-1, 3)
            .T
        )
        if table[0].sum() + _SKIPPABLE_HEADER.size != table_offset:
            raise CorruptFileError("the seek table does not match the size of the file")
        return table

    def _read_at(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def _pack_frame_entry(frame: bytes, content: bytes) -> bytes:
    return _FRAME_ENTRY.pack(len(frame), len(content), _checksum(content))


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes, seed: int = 0) -> int:
    return xxh64_intdigest(content, seed) & 0xFFFFFFFF


def _bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
