"""Test that fitted sampling rates meet domain token targets, even with mixed-domain documents."""

import numpy as np
import pytest

from cartilha.llm import mixing, queries
from cartilha.operators.small import small_table
from cartilha.sources.scratch import materialize
from tests.llm.corpus import prose
from tests.support import assert_rows, assert_same_table

LANGUAGE_WEIGHTS = {"de": 3, "en": 2, "es": 5}


@pytest.fixture(scope="module")
def docs(spark):
    languages = ["en"] * 6 + ["de", "de", "es"]
    rows = [
        (prose(n, 20 + n % 40, lang), lang) for n, lang in enumerate(languages * 60)
    ]
    rows += [(prose(n, 2, "en") + " " + prose(n, 2, "es"), None) for n in range(200)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return materialize(
        small_table(spark, rows, "doc_id long, text string, lang string")
    )


@pytest.fixture(scope="module")
def model(docs):
    return mixing.fit_domain_model(docs, docs, "lang")


def test_expected_and_sampled_token_counts_match_targets(docs, model):
    mixture = mixing.fit_mixture(docs, model, LANGUAGE_WEIGHTS, total_tokens=12_000)
    rates = mixing.assign_rates(docs, mixture).toPandas()
    assert (rates.domain == rates.lang)[rates.lang.notna()].all()
    assert (rates.posterior.map(max) < 0.9).sum() > 30

    domain_tokens = (
        np.stack(rates.posterior) * rates.text.str.split().map(len).to_numpy()[:, None]
    )
    assert rates.rate.to_numpy() @ domain_tokens == pytest.approx(
        [3_600, 2_400, 6_000], rel=2e-3
    )
    assert rates.rate.to_numpy() @ domain_tokens == pytest.approx(mixture.expected)
    assert rates.copies.to_numpy() @ domain_tokens == pytest.approx(
        mixture.target, rel=0.2
    )
    assert rates.rate.min() >= 0 and (abs(rates.copies - rates.rate) < 1).all()
    expected_rows = [(doc_id,) for doc_id in rates.doc_id.repeat(rates.copies)]
    assert_rows(
        mixing.resample_documents(docs, mixture).select("doc_id"), expected_rows
    )


def test_rare_language_meets_target_without_oversampling_empty_texts(spark):
    languages = ["en"] * 60 + ["de"] * 25 + ["es"] * 14 + ["tlh"]
    rows = [(n, prose(n, 200, lang), lang) for n, lang in enumerate(languages)] + [
        (100, "", None)
    ]
    docs = small_table(spark, rows, "doc_id long, text string, lang string")
    rates = mixing.assign_rates(docs, queries.fit_language_mixture(docs)).toPandas()
    sqrt_counts = np.sqrt([25, 60, 14, 1])
    expected_tokens = (rates.rate * rates.n_tokens).to_numpy() @ np.stack(
        rates.posterior
    )
    assert expected_tokens == pytest.approx(
        20_000 * sqrt_counts / sqrt_counts.sum(), rel=2e-3
    )
    assert rates.copies[rates.n_tokens == 0].tolist() == [1]


def test_infeasible_target_yields_least_squares_rates(docs, model):
    mixture = mixing.fit_mixture(docs, model, {"es": 1}, max_rate=2.0, tolerance=0.01)
    rates = mixing.assign_rates(docs, mixture).toPandas()
    assert (
        set(rates.rate[rates.lang == "es"]) == {2.0}
        and rates.rate[rates.lang == "de"].max() < 0.02
    )
    assert mixture.expected[2] < mixture.target[2] / 2
    gradient = np.stack(rates.posterior) @ (
        (mixture.expected - mixture.target) / mixture.present
    )
    projected_step = np.clip(rates.rate - gradient, 0, 2) - rates.rate
    assert np.average(projected_step**2, weights=rates.n_tokens) < 0.01**2


@pytest.mark.parametrize("weights", [{"fr": 1}, {"en": 0}])
def test_rejects_invalid_weights(docs, model, weights):
    with pytest.raises(ValueError):
        mixing.fit_mixture(docs, model, weights)


def test_resampling_leaves_unlabelled_corpus_unchanged(docs):
    unlabelled_df = docs.where("lang IS NULL")
    model = mixing.fit_domain_model(unlabelled_df, unlabelled_df, "lang")
    assert_same_table(
        mixing.resample_documents(
            unlabelled_df, mixing.fit_mixture(unlabelled_df, model)
        ),
        unlabelled_df,
    )
