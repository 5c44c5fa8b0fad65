"""Test the language and quality classifiers on held-out documents."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablemimic.errors import SchemaMismatch
from tablemimic.llm.language import (
    LanguageModel,
    drop_unidentified,
    identify_language,
    train_language_model,
)
from tablemimic.llm.quality import QualityModel, train_quality_model, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text
from tests.support import collect_sorted_rows, table

LANGUAGES = {
    "north": "sk ja ør nd vi ke rn st ul",
    "south": "ci ón ue la ro ma te si do",
    "east": "ка ло ми ну пе ра ст ов",
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(40)
    ]
    rows += [rows[0], (None, None, "north"), (1, "text", None), (2, "42", "digits")]
    return make_documents(spark, rows, "lang string")


def test_identifies_language_of_unseen_texts_regardless_of_length_and_case(
    spark, labelled
):
    sizes = [*range(6, 40), 100_000]
    rows = [
        (n, generate_text(-n - 99, n, syllables).upper(), lang)
        for lang, syllables in LANGUAGES.items()
        for n in sizes
    ]
    rows.append(
        (
            0,
            generate_text(1, 1_500, LANGUAGES["north"])
            + generate_text(1, 9_000, LANGUAGES["south"]),
            "south",
        )
    )
    model = train_language_model(labelled)
    predictions = identify_language(
        make_documents(spark, rows, "lang string"), model
    ).collect()
    assert all(
        row.language.lang == row.lang and 0 < row.language.score <= 1
        for row in predictions
    )
    assert (
        len(predictions) == len(rows)
        and train_language_model(labelled.coalesce(1)) == model
    )


def test_rejects_texts_with_no_letters_or_low_margin(spark, labelled):
    valid_text = generate_text(77, 30, LANGUAGES["south"])
    docs_df = make_documents(
        spark,
        [
            *enumerate([None, "", " 12 + 3 😀", "漢字"]),
            (None, valid_text),
            (None, valid_text),
        ],
    )
    model = train_language_model(labelled, passages=8)
    assert max(map(len, model.dictionaries.values())) < 8 * 256 * 2 + 10
    predictions = collect_sorted_rows(
        identify_language(docs_df, model).where("doc_id < 3"), "language.*"
    )
    assert predictions == [("und", 0.0, True)] * 3
    assert (
        collect_sorted_rows(drop_unidentified(docs_df, model), "text", "language")
        == [(valid_text, "mine")] * 2
    )


def test_margin_does_not_reject_with_fewer_than_two_languages(labelled):
    for train_df, expected in (
        (labelled.where("lang = 'east'"), ("east", 1.0)),
        (labelled.limit(0), ("und", 0.0)),
    ):
        [prediction] = (
            train_language_model(train_df).classify(pa.array(["word"])).to_pylist()
        )
        assert tuple(prediction.values()) == (*expected, False)


def corrupt_text(text: str, variant_index: int) -> str:
    words = text.split()
    variants = [
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(12)),
    ]
    return variants[variant_index % 3]


@pytest.fixture(scope="module")
def graded(spark):
    texts = [generate_text(n, Random(n).randint(10, 200)) for n in range(400)]
    rows = [
        (n, text, 1) if n % 4 else (n, corrupt_text(text, n), 0)
        for n, text in enumerate(texts)
    ]
    labels = [(n, label) for n, _, label in rows[:200]] + [
        (None, 1),
        (1, 1),
        (2, None),
        (3, 7),
        (9_999, 0),
    ]
    docs_df = make_documents(spark, [*rows, rows[5]], "truth int")
    return docs_df, train_quality_model(
        docs_df, table(spark, "doc_id long, quality int", labels), max_examples=150
    )


def test_predicts_quality_labels_for_held_out_documents(graded):
    docs_df, model = graded
    scored_rows = score_quality(docs_df, model).where("doc_id >= 200").collect()
    assert len(model.labels) == 150 and len(scored_rows) == 200
    assert all(int(row.score >= 0.5) == row.truth for row in scored_rows)


def test_quality_score_matches_weighted_knn_vote(graded):
    _, model = graded
    texts = pa.array(
        [
            (
                generate_text(n, 40) + " " + corrupt_text(generate_text(-n, n % 60), n)
            ).encode()
            for n in range(1, 600)
        ]
    )
    similarities = model.embed(texts) @ model.examples.T
    nearest = np.argsort(-similarities, axis=1)[:, : model.neighbours]
    votes = np.average(
        model.labels[nearest],
        axis=1,
        weights=np.take_along_axis(similarities, nearest, axis=1),
    )
    assert (
        model.score(texts).to_numpy() == pytest.approx(votes, abs=1e-3)
        and ((votes > 0.1) & (votes < 0.9)).any()
    )


def test_quality_scoring_handles_edge_case_texts_and_missing_labels(spark, graded):
    docs_df = make_documents(
        spark, enumerate([*EDGE_CASE_TEXTS, generate_text(0, 600_000)])
    )
    model = graded[1]
    scores = [
        score
        for _, score in sorted(
            score_quality(docs_df, model).select("doc_id", "score").collect()
        )
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[:2] == pytest.approx(
        [model.labels.mean()] * 2
    )
    untrained_model = train_quality_model(
        docs_df, table(spark, "doc_id long, quality int", [])
    )
    assert collect_sorted_rows(
        score_quality(docs_df, untrained_model).select("score").distinct()
    ) == [(0.5,)]
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_saved_models_round_trip_and_reject_overwrite_or_wrong_type(
    spark, labelled, graded, tmp_path
):
    language_model = train_language_model(labelled, min_margin=0.05)
    quality_model = graded[1]
    language_model.save(spark, f"{tmp_path}/languages.npz")
    quality_model.save(spark, f"{tmp_path}/quality.npz")
    texts = pa.array(
        [generate_text(1, 50).encode(), corrupt_text(generate_text(2, 50), 0).encode()]
    )
    assert LanguageModel.load(spark, f"{tmp_path}/languages.npz") == language_model
    assert QualityModel.load(spark, f"{tmp_path}/quality.npz").score(
        texts
    ) == quality_model.score(texts)
    with pytest.raises(FileExistsError):
        quality_model.save(spark, f"{tmp_path}/languages.npz")
    with pytest.raises(SchemaMismatch):
        QualityModel.load(spark, f"{tmp_path}/languages.npz")
