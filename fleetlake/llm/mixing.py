"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document a posterior over the domains, so a document of `t` tokens that is sampled at rate
`r` is expected to add `r * t * p[d]` tokens to domain `d`. The rates are fitted so that these sums meet the targets.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, col, floor, inline, struct

from fleetlake.errors import SettingError
from fleetlake.llm.frames import uniform, with_struct_fields
from fleetlake.llm.learning import (
    Adam,
    sample_balanced_batch,
    balanced_sample,
    cross_entropy_gradient,
    softmax,
)
from fleetlake.llm.text import trigram_profile
from fleetlake.llm.workers import (
    as_matrix,
    apply_batch_udf,
    apply_text_udf,
    prepare_workers,
    to_utf8_bytes,
)
from fleetlake.storage import materialize

PROFILE_BITS = 10
L2_PENALTY = 1e-5
TRAINING_BATCH_SIZE = 256

_MEMBERSHIP_TYPE = pa.struct(
    [("n_tokens", pa.int64()), ("posterior", pa.list_(pa.float64()))]
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression on a text's byte trigrams."""

    domains: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def posterior(self, text: bytes) -> np.ndarray:
        """Return the posterior probability of each domain."""
        return softmax(_extract_features(text) @ self.weights + self.bias)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available, target (`wanted`) and expected token counts per domain.

    A document's gradient depends only on its posterior and one coefficient per domain. `steps` holds those
    coefficients for each iteration, so rates are recomputed instead of stored, which avoids a join with the corpus.
    """

    domains: tuple[str, ...]
    available: np.ndarray
    wanted: np.ndarray
    expected: np.ndarray
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Compute each row's sampling rate by replaying the gradient steps, clipping to `[0, max_rate]` after each."""
        rates = np.full(len(posteriors), self.first_rate)
        for step in self.steps:
            rates = np.clip(rates + (posteriors * step).sum(axis=1), 0, self.max_rate)
        return rates


def train_domain_model(
    labelled_df: DataFrame,
    *,
    label: str,
    text: str = "text",
    max_documents: int = 3000,
    steps: int = 300,
    seed: int = 0,
) -> DomainModel:
    """Train a classifier for the domains in `label` on a roughly balanced sample of up to `max_documents` texts.

    Duplicates and rows with a null label or text are ignored. If no rows remain, the model has no domains.
    """
    sample_df = balanced_sample(labelled_df, text, label, max_documents)
    sample = sample_df.select(
        "label",
        apply_text_udf(_extract_features, pa.list_(pa.float32()), "value").alias(
            "profile"
        ),
    ).toArrow()
    profiles = as_matrix(sample["profile"], 2**PROFILE_BITS)
    domains, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    weights = np.zeros((2**PROFILE_BITS, len(domains)))
    bias = np.zeros(len(domains))
    optimiser = Adam([weights, bias], 0.1, steps)
    rng = np.random.default_rng(seed)
    for _ in range(steps if len(domains) > 1 else 0):
        batch_indices = sample_balanced_batch(class_ids, TRAINING_BATCH_SIZE, rng)
        logit_gradient = cross_entropy_gradient(
            profiles[batch_indices] @ weights + bias, class_ids[batch_indices]
        )
        optimiser.step(
            [
                profiles[batch_indices].T @ logit_gradient + L2_PENALTY * weights,
                logit_gradient.sum(axis=0),
            ]
        )
    return DomainModel(tuple(domains), weights, bias)


def with_domain_posteriors(
    docs: DataFrame, model: DomainModel, *, text: str = "text"
) -> DataFrame:
    """Add `posterior` (domain probabilities) and `n_tokens` (word count), both computed on the full text.

    To weight by a tokenizer's counts instead, overwrite `n_tokens`. A null or empty text has zero tokens.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda content: (len(content.split()), model.posterior(content)),
            _MEMBERSHIP_TYPE,
            text,
        ),
    )


def fit_mixture(
    posteriors_df: DataFrame,
    domains: tuple[str, ...],
    target_weights: Mapping[str, float],
    *,
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates in `[0, max_rate]` that yield `budget` times the input tokens, split by `target_weights`.

    Projected gradient descent minimises the sum over domains of `(expected - wanted)**2 / available`. With documents
    weighted by token count, this loss has a curvature of at most 1, so a unit step always descends. Each iteration is
    one aggregation over the materialized `n_tokens` and `posterior`. Fitting stops when no domain's total changes by
    more than `tolerance` times the token budget. Infeasible targets are approached as closely as the bounds allow,
    with a warning.

    If `budget` is None, use the largest one that every domain can supply: `max_rate` times the minimum ratio of a
    domain's token fraction to its target fraction. One very rare domain therefore shrinks the whole mixture.

    A domain without a target has weight 0. Targets for unknown domains are ignored and the rest are renormalised. If
    no target remains, or there are no tokens, every rate is `min(1, max_rate)`.
    """
    if not all(
        0 <= value < math.inf
        for value in (*target_weights.values(), budget or 0, max_rate)
    ):
        raise SettingError(
            "target weights, the budget and the highest rate must be finite and not negative"
        )
    materialized_df = materialize(
        posteriors_df.select("n_tokens", "posterior").dropna(), "membership"
    )
    zeros = np.zeros(len(domains))
    available = _expected_tokens(
        materialized_df, Mixture(domains, zeros, zeros, zeros, 1.0, 1.0)
    )
    weights = np.array([target_weights.get(domain, 0.0) for domain in domains]) * (
        available > 0
    )
    if not weights.any():
        rate = min(1.0, max_rate)
        return Mixture(
            domains, available, rate * available, rate * available, rate, max_rate
        )

    if budget is None:
        has_target = weights > 0
        budget = (
            max_rate
            * (available[has_target] / weights[has_target]).min()
            * weights.sum()
            / available.sum()
        )
    token_budget = budget * available.sum()
    rate = float(min(budget, max_rate))
    mixture = Mixture(
        domains,
        available,
        token_budget * weights / weights.sum(),
        rate * available,
        rate,
        max_rate,
    )
    for _ in range(max_steps):
        previous_expected = mixture.expected
        step = np.divide(
            mixture.wanted - previous_expected,
            available,
            out=zeros.copy(),
            where=available > 0,
        )
        mixture = replace(mixture, steps=(*mixture.steps, step))
        mixture = replace(mixture, expected=_expected_tokens(materialized_df, mixture))
        if (
            np.abs(mixture.expected - previous_expected).max()
            <= tolerance * token_budget
        ):
            break
    if np.abs(mixture.expected - mixture.wanted).max() > 0.01 * token_budget:
        _log.warning(
            "%s get %s tokens instead of %s",
            domains,
            mixture.expected.round(),
            mixture.wanted.round(),
        )
    return mixture


def with_sampling_rates(
    posteriors_df: DataFrame,
    mixture: Mixture,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Add each row's sampling `rate` and `copies`, an unbiased stochastic rounding of that rate.

    Rounding uses a hash of the id and text, either of which may be null, so duplicate rows get the same `copies`.
    """
    num_domains = len(mixture.domains)
    rate = apply_batch_udf(
        lambda batch: pa.array(mixture.rates(as_matrix(batch, num_domains))),
        pa.float64(),
        col("posterior"),
    )
    return posteriors_df.withColumn("rate", rate).withColumn(
        "copies", _sample_copy_count(seed, id_column, text)
    )


def resample_corpus(
    docs: DataFrame,
    model: DomainModel,
    target_weights: Mapping[str, float],
    *,
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    id_column: str = "doc_id",
    text: str = "text",
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, unchanged, with the copy count given by `fit_mixture` and `with_sampling_rates`.

    Texts may be any length; they are scanned twice and never shuffled. A null or empty text has zero weight in the
    fit but is sampled like any other. Identical texts get the same rate, other columns may have any name, and empty
    input gives empty output.
    """
    wrapped_df = docs.select(
        struct("*").alias("row"),
        col(id_column).alias("doc_id"),
        col(text).alias("text"),
    )
    mixture = fit_mixture(
        with_domain_posteriors(wrapped_df, model),
        model.domains,
        target_weights,
        budget=budget,
        max_rate=max_rate,
    )

    # Compute posteriors and rates in a single UDF, because each chained UDF needs its own Python worker.
    def compute_rates(texts: pa.Array) -> pa.Array:
        return pa.array(
            mixture.rates(
                np.array([model.posterior(content.as_py()) for content in texts])
            )
        )

    rates_df = wrapped_df.withColumn(
        "rate", apply_batch_udf(compute_rates, pa.float64(), to_utf8_bytes("text"))
    )
    return rates_df.select(
        inline(array_repeat("row", _sample_copy_count(seed, "doc_id", "text")))
    )


def _sample_copy_count(seed: int, id_column: str, text: str) -> Column:
    return floor(col("rate") + uniform(f"mixing {seed}", id_column, text)).cast("int")


def _expected_tokens(posteriors_df: DataFrame, mixture: Mixture) -> np.ndarray:
    num_domains = len(mixture.domains)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Accumulate in fixed point (thousandths of a token) so the result is independent of summation order.
        sums = np.zeros(num_domains, np.int64)
        for batch in batches:
            posteriors = as_matrix(batch["posterior"], num_domains)
            sampled_tokens = mixture.rates(posteriors) * batch["n_tokens"].to_numpy()
            sums += (
                np.rint(1000 * sampled_tokens[:, None] * posteriors)
                .astype(np.int64)
                .sum(axis=0)
            )
        yield pa.record_batch({"domain": np.arange(num_domains), "thousandths": sums})

    prepare_workers(posteriors_df.sparkSession)
    partial_sums_df = posteriors_df.mapInArrow(
        sum_partition, "domain long, thousandths long"
    )
    totals = dict(partial_sums_df.groupBy("domain").sum("thousandths").collect())
    return np.array([totals.get(domain, 0) / 1000 for domain in range(num_domains)])


def _extract_features(text: bytes) -> np.ndarray:
    return trigram_profile(text.lower(), PROFILE_BITS)
