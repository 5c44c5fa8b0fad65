"""Tests for the built-in queries on the sample tables and for the pipeline on hand-crafted cases."""

import math
import re
import zlib
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tablemimic.llm import exact_dedup, packing, queries, queries_sql
from tablemimic.llm.pii.patterns import passes_luhn
from tablemimic.llm.tokens import get_vocabulary_path
from tests.llm.corpus import make_documents, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, duck
from tests.test_resilience import inject_task_failures


@pytest.fixture
def ask(spark, dirty_dir):
    """Return a helper that registers a query's output as the DuckDB table ``result`` and runs SQL against it."""

    def run_sql(query, sql):
        duck(dirty_dir).register("result", query(spark, dirty_dir).toArrow())
        return duck(dirty_dir).sql(sql).fetchall()

    return run_sql


@pytest.fixture
def texts(dirty_dir):
    return (
        duck(dirty_dir)
        .sql("SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1")
        .fetchall()
    )


def test_duplicate_queries_match_reference_sql(spark, dirty_dir):
    assert_matches_sql(
        queries.exact_duplicates(spark, dirty_dir),
        dirty_dir,
        queries_sql.EXACT_DUPLICATE_GROUPS,
    )
    assert_matches_sql(
        queries.near_duplicates(spark, dirty_dir),
        dirty_dir,
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
    )


def test_token_digests_match_reference_tokenizers(ask, texts, library_ids):
    checksums = [
        (doc_id, zlib.crc32(np.array(library_ids(text), "<u4")))
        for doc_id, text in texts
    ]
    assert (
        ask(
            queries.stored_tokens, "SELECT doc_id, ids_crc32 FROM result ORDER BY start"
        )
        == checksums
    )

    processor = SentencePieceProcessor(
        model_file=str(get_vocabulary_path(queries.PIECE_VOCABULARY))
    )
    expected = []
    for doc_id, text in texts:
        ids = processor.encode(text)
        contents = ",".join(map(str, ids)), processor.decode(ids) or ""
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(content.encode()).hexdigest() for content in contents),
            )
        )
    assert ask(queries.piece_round_trip, "FROM result ORDER BY 1") == expected


def test_sequences_are_tightly_packed_and_shards_are_balanced(ask):
    [(overhead,)] = ask(
        queries.packed_pieces,
        "SELECT count(DISTINCT sequence_id) - sum(length) / 2048 FROM result",
    )
    loads = [
        load
        for load, in ask(
            queries.balanced_shards, "SELECT sum(size) FROM result GROUP BY shard"
        )
    ]
    assert 0 <= overhead < 3 and len(loads) == 16 and max(loads) < 1.001 * min(loads)


def test_classifiers_are_accurate_on_held_out_documents(ask):
    accuracy_sql = (
        "SELECT avg(({})::INT) FROM result JOIN {} USING (doc_id) WHERE held_out"
    )
    language_sql = (
        accuracy_sql.format("lang = lang_pred", "documents") + " AND text IS NOT NULL"
    )
    assert ask(queries.predicted_languages, language_sql)[0][0] > 0.97
    assert (
        ask(
            queries.quality_scores, accuracy_sql.format("quality = predicted", "labels")
        )[0][0]
        > 0.95
    )


def test_nearest_neighbour_search_has_high_recall(ask, dirty_dir):
    vectors = dict(
        duck(dirty_dir)
        .sql("SELECT vec_id, embedding FROM embeddings WHERE embedding NOT NULL")
        .fetchall()
    )
    expected = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 100 == 0):
        ranked_ids = sorted(
            vectors.keys() - {query_id},
            key=lambda other: math.dist(vectors[query_id], vectors[other]),
        )
        expected |= {(query_id, other) for other in ranked_ids[:10]}
    actual = set(ask(queries.nearest_embeddings, "SELECT query_id, vec_id FROM result"))
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_documents_have_spans_iff_they_contain_injected_pii(ask, texts):
    def keep_if_luhn_valid(match):
        return match[0] if passes_luhn(match[0]) else ""

    def has_injected_pii(text):
        cleaned_text = re.sub(r"\b\d{16}\b", keep_if_luhn_valid, text)
        return bool(re.search(r"(?i)@|\d{4}|\d\.\d+\.\d|token = ", cleaned_text))

    expected = [
        (doc_id, has_injected_pii(text), text.count("@")) for doc_id, text in texts
    ]
    assert (
        ask(
            queries.personal_data,
            "SELECT doc_id, spans <> '', n_email FROM result ORDER BY 1",
        )
        == expected
    )


def test_pipeline_applies_every_stage(spark, tmp_path, library_ids):
    original = generate_text(1, 1_500)
    other = generate_text(2, 80, "ci ón ue la ro ma te")
    rows = [
        (1, original, "one", 0),
        (2, original.replace(" ", "  ", 3), "one", 0),
        (3, original + " kalo", "one", 0),
        # Fictitious email address.
        (4, other + " jo@mail.example", "two", 0),
        (5, "12345", "one", 0),
        (6, None, None, None),
        *[(7, generate_text(3, 40), None, 0)] * 2,
    ]
    make_documents(spark, rows, "lang string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ids = {}
    for row in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert ids == {
        2: library_ids(rows[1][1]),
        4: library_ids(other + " [EMAIL]"),
        7: library_ids(generate_text(3, 40)),
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, [], "lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, new_area, monkeypatch
):
    started = []

    def make_stage(name):
        def run_stage(spark, docs, folder):
            started.append(name)
            return (
                docs.where("assert_true(doc_id < 0) IS NULL")
                if len(started) == 2
                else docs
            )

        return name, run_stage

    def append_documents(n_rows):
        spark.range(n_rows).toDF("doc_id").write.mode("append").parquet(
            str(tmp_path / "documents.parquet")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stage("one"), make_stage("two")]
    )
    append_documents(3)
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_resumable(str(tmp_path), new_area())
    assert corpus_pipeline.run_resumable(
        str(tmp_path), new_area()
    ).count() == 3 and started == ["one", "two", "two"]
    append_documents(1)
    assert corpus_pipeline.run_resumable(
        str(tmp_path), new_area()
    ).count() == 4 and started[3:] == ["one", "two"]


def test_results_are_unchanged_by_task_failures(spark, encoder):
    docs = make_documents(
        spark, [(n, generate_text(n % 40, 30)) for n in range(120)]
    ).select("doc_id", "text")
    for job in (
        exact_dedup.find_copies,
        lambda df: packing.pack_pieces(packing.tokenize_into_pieces(df, encoder)),
    ):
        assert_rows_equal(job(inject_task_failures(docs)), job(docs))
