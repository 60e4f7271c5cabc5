from collections import Counter

import numpy as np
import pytest

from fleetlake.errors import SettingError
from fleetlake.llm import mixing
from tests.llm.corpus import (
    LABELLED_DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

MEMBERS_SCHEMA = "n_tokens bigint, posterior array<double>"
DOMAINS = ("a", "b", "c")


@pytest.fixture(scope="module")
def soft_members(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([0.3, 0.1, 0.05], 400)
    return (
        make_df(
            spark, MEMBERS_SCHEMA, list(zip(token_counts.tolist(), posteriors.tolist()))
        ).coalesce(1),
        token_counts,
        posteriors,
    )


def test_rates_match_projected_gradient_descent_and_meet_targets(soft_members):
    members_df, token_counts, posteriors = soft_members
    mixture = mixing.fit_mixture(
        members_df, DOMAINS, {"a": 2, "b": 4, "c": 4}, max_rate=4.5, tolerance=1e-3
    )

    domain_tokens = (token_counts[:, None] * posteriors).T
    target_tokens = token_counts.sum() * np.array([0.2, 0.4, 0.4])
    rates = np.ones(400)
    for _ in mixture.steps:
        rates = np.clip(
            rates
            - posteriors
            @ ((domain_tokens @ rates - target_tokens) / domain_tokens.sum(axis=1)),
            0,
            4.5,
        )
    assert mixture.rates(posteriors) == pytest.approx(rates, abs=1e-4)
    assert rates.min() == 0
    assert domain_tokens @ rates == pytest.approx(target_tokens, rel=0.05)


def test_infeasible_targets_are_approximated_with_warning(spark, caplog):
    members_df = make_df(
        spark,
        MEMBERS_SCHEMA,
        [(90, [1.0, 0.0, 0.0]), (10, [0.0, 1.0, 0.0]), (None, None)],
    )
    mixture = mixing.fit_mixture(
        members_df, DOMAINS, {"a": 1, "b": 1, "c": 1, "unknown": 5}, max_rate=2
    )
    assert mixture.expected.tolist() == [50, 20, 0]
    assert "instead of" in caplog.text


def test_rejects_negative_weight(soft_members):
    with pytest.raises(SettingError):
        mixing.fit_mixture(soft_members[0], DOMAINS, {"a": -1})


def test_resampling_mostly_unlabelled_corpus_matches_target_proportions(spark):
    langs = ["en"] * 7 + ["de"] * 2 + ["es"]
    rows = [
        (doc_id, generate_prose(doc_id, 30, langs[doc_id % 10]), langs[doc_id % 10])
        for doc_id in range(1500)
    ]
    model = mixing.train_domain_model(
        make_documents_df(spark, rows[:100], LABELLED_DOCS_SCHEMA), label="lang"
    )
    docs = with_conflicting_columns(
        make_documents_df(spark, [*(row[:2] for row in rows), *EDGE_CASE_DOCS]),
        "rate",
        "copies",
        "posterior",
    )
    resampled_df = mixing.resample_corpus(
        docs, model, {"en": 0.4, "de": 0.3, "es": 0.3}
    )
    counts = Counter(
        langs[row.doc_id % 10]
        for row in resampled_df.collect()
        if row.doc_id in range(1500)
    )
    assert resampled_df.dtypes == docs.dtypes
    assert counts == pytest.approx({"en": 600, "de": 450, "es": 450}, rel=0.08)


def test_long_bilingual_text_has_posterior_mass_in_both_domains(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 200, lang), lang)
        for doc_id in range(10)
        for lang in ("en", "de")
    ]
    model = mixing.train_domain_model(
        make_documents_df(spark, rows, LABELLED_DOCS_SCHEMA), label="lang"
    )
    text = f"{generate_prose(1, 22_000, 'en')} {generate_prose(2, 18_000, 'de')}"
    row = mixing.with_domain_posteriors(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert row.n_tokens == 40_000
    assert min(row.posterior) > 0.02


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCS])
def test_resampling_without_labels_keeps_each_row_once(spark, rows):
    docs = make_documents_df(
        spark, [(*row, None) for row in rows], LABELLED_DOCS_SCHEMA
    )
    resampled_df = mixing.resample_corpus(
        docs, mixing.train_domain_model(docs, label="lang"), {"en": 1.0}, budget=0.5
    )
    assert Counter(row[:2] for row in resampled_df.collect()) == Counter(rows)
