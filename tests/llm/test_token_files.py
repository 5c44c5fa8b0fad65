"""Tests for token file round trips, zstandard decoder compatibility and corruption detection."""

import io
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from tablemimic.llm import seekable, token_files
from tablemimic.llm.seekable import CorruptFileError, TokenReader, TokenWriter
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import assert_rows_equal, table

DOCUMENTS = [(None, [0]), (-5, list(range(1_000))), (7, [65_535, 1, 0])]


def serialize_documents(largest_id=65_535) -> bytes:
    stream = io.BytesIO()
    width = seekable.id_width(largest_id)
    writer = TokenWriter(stream, width)
    for doc_id, ids in DOCUMENTS:
        writer.add(
            doc_id, seekable.compress(np.array(ids), width, zstandard.ZstdCompressor())
        )
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize(("largest_id", "id_type"), [(65_535, "<u2"), (65_536, "<u4")])
def test_file_is_valid_zstandard_with_seek_table(monkeypatch, largest_id, id_type):
    monkeypatch.setattr(seekable, "FRAME_TOKENS", 300)
    content = serialize_documents(largest_id)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .readall()
    )
    assert np.frombuffer(decompressed, id_type).tolist() == [
        token for _, ids in DOCUMENTS for token in ids
    ]
    assert content[-9:] == bytes.fromhex("07000000 80 b1ea928f")
    reader = TokenReader(io.BytesIO(content))
    assert [
        (doc_id, reader.read(index).tolist())
        for index, doc_id in enumerate(reader.doc_ids)
    ] == DOCUMENTS
    assert reader.starts.tolist() == [0, 1, 1_001, 1_004]


def test_corruption_is_detected_and_other_documents_remain_readable():
    # Deliberately corrupt one byte in the middle of the long document.
    content = bytearray(serialize_documents())
    content[500] ^= 1
    reader = TokenReader(io.BytesIO(content))
    assert reader.read(2).tolist() == DOCUMENTS[2][1]
    with pytest.raises(CorruptFileError, match="frame 1"):
        reader.read(1)
    for truncated in (content[:-1], content[1:], b""):
        with pytest.raises(CorruptFileError):
            TokenReader(io.BytesIO(truncated))


def test_corpus_round_trips_in_order_for_full_and_filtered_reads(
    spark, encoder, library_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "FILE_TOKENS", 2_000)
    monkeypatch.setattr(token_files, "_LEAST_TASK_BYTES", 1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *(generate_text(n, n) for n in range(90)),
    ]
    rows = [(None, "no id"), *enumerate(texts, -3), (900, "twice"), (900, "twice")]
    corpus_dir = tmp_path / "a corpus"
    token_files.write_tokens(make_documents(spark, rows), str(corpus_dir), encoder)
    # Simulate a partial file left by a lost executor.
    (corpus_dir / "tokens" / "part-0000000-00000-lost.zst").write_bytes(b"unfinished")

    id_arrays = [np.array(library_ids(text), "<u4") for _, text in rows]
    starts = accumulate(map(len, id_arrays), initial=0)
    expected = [
        (doc_id, start, len(ids), ids.tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, id_arrays)
    ]
    assert len(list((corpus_dir / "tokens").iterdir())) > 4
    assert_rows_equal(token_files.read_tokens(spark, str(corpus_dir)), expected)
    subset_df = token_files.read_tokens(
        spark, str(corpus_dir), table(spark, "doc_id long", [70, 70, 900, 12_345])
    )
    assert_rows_equal(subset_df, [row for row in expected if row[0] in (70, 900)])


def test_empty_input_produces_empty_corpus(spark, encoder, tmp_path):
    token_files.write_tokens(make_documents(spark, []), str(tmp_path), encoder)
    assert token_files.read_tokens(spark, str(tmp_path)).collect() == []
