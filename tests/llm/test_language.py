"""Test language identification on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from cartilha.llm import language
from cartilha.llm.arrays import Sparse
from cartilha.operators.small import small_table
from tests.llm.corpus import SYLLABLES, make_documents_df, prose
from tests.support import assert_rows


def make_labelled_documents_df(spark, seeds, num_words, languages=SYLLABLES):
    rows = [
        (prose(seed, num_words, lang), lang) for seed in seeds for lang in languages
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return small_table(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    return language.fit_language_model(make_labelled_documents_df(spark, range(30), 40))


def test_trains_separate_classifiers_per_language_family(model):
    classes = {
        name: classifier.players for name, classifier in model.tournaments.items()
    }
    assert classes == {
        "": ["Germanic", "Romance", "(tlh)"],
        "Germanic": ["de", "en", "nl"],
        "Romance": ["es", "pt"],
        "(tlh)": ["tlh"],
    }
    assert [len(classifier.weights) for classifier in model.tournaments.values()] == [
        3,
        3,
        1,
        0,
    ]


def test_distinguishes_related_languages_on_short_unseen_texts(spark, model):
    predictions = language.identify_languages(
        make_labelled_documents_df(spark, range(100, 150), 10), model
    ).toPandas()
    assert (predictions.lang_pred == predictions.lang).groupby(
        predictions.lang
    ).mean().min() >= 0.96
    assert (
        set(predictions.family[predictions.lang_pred == "pt"]) == {"Romance"}
        and predictions.score.median() > 0.7
    )


def test_prediction_uses_full_text_and_scores_mixed_languages_lower(model):
    texts = [
        prose(1, 300, "es") + prose(2, 3_000, "de"),
        prose(3, 200, "es") + prose(4, 200, "pt"),
    ]
    predictions = model.predict(pa.array(texts))
    assert (
        predictions["lang_pred"][0] == "de"
        and predictions["score"][1] < predictions["score"][0] - 0.1
    )


def test_scores_are_independent_of_batching(model):
    texts = ["ch ", " ão", "", "7", "y"]
    batch_scores = model.predict(pa.array(texts))["score"]
    assert batch_scores == pytest.approx(
        [model.predict(pa.array([t]))["score"][0] for t in texts]
    )


def test_single_language_model_marks_only_texts_without_letters_undetermined(spark):
    model = language.fit_language_model(
        make_labelled_documents_df(spark, range(2), 5, ["pt"])
    )
    predictions_df = language.identify_languages(
        make_documents_df(spark, ["漢", "12 😀 ́", None]), model
    )
    assert_rows(
        predictions_df.select("lang_pred", "score"),
        [("pt", 1.0), ("und", 0.0), ("und", 0.0)],
    )


def test_svm_weights_match_maximum_margin_direction():
    points = np.array([[1.0, 0.0], [0.8, 0.6], [0.6, 0.8], [-0.6, 0.8]])
    features = Sparse(np.arange(0, 9, 2), np.tile([0, 1], 4), points.ravel())
    weights = language._fit_calibrated_svm(
        features, np.array([1, 1, -1, -1]), 1_000.0, 1e-6
    )[:2]
    assert weights / np.linalg.norm(weights) == pytest.approx(
        [0.5**0.5, -(0.5**0.5)], abs=1e-3
    )
