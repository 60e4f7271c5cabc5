"""A quality classifier trained on pairwise text preferences with the Bradley-Terry model.

A text's strength is a weighted sum of its features, and the probability that one text is preferred to another is the
logistic function of the difference in strength. A corpus is then filtered at a quantile of its strengths.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    floor,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from fleetlake.errors import SettingError
from fleetlake.llm.learning import balanced_sample
from fleetlake.llm.text import measure, trigram_profile
from fleetlake.llm.workers import as_matrix, apply_text_udf

PROFILE_BITS = 8
L2_PENALTY = 1e-4

# Histogram buckets per unit of strength; quantiles are exact at this resolution. Features and weights are bounded,
# so the number of buckets doesn't grow with the corpus.
QUANTIZATION_SCALE = 256


def features(text: bytes) -> np.ndarray:
    """Extract word, character and line ratios, log length and the trigram profile. All features are in [0, 1]."""
    metrics = measure(text)
    ratios = [
        *(
            count / max(metrics.n_words, 1)
            for count in (
                metrics.n_repeat_words,
                metrics.n_stutters,
                metrics.n_letterless_words,
                metrics.n_symbols,
            )
        ),
        *(
            count / max(metrics.word_chars, 1)
            for count in (
                metrics.n_words,
                metrics.n_symbols,
                metrics.n_upper,
                metrics.n_digits,
                metrics.n_garbled,
            )
        ),
        *(
            count / max(metrics.n_lines, 1)
            for count in (metrics.n_dup_lines, metrics.n_open_lines)
        ),
        math.log1p(metrics.n_words) / 20,
    ]
    clipped = np.minimum(ratios, 1)
    return np.concatenate(
        [clipped, np.sqrt(clipped), trigram_profile(text, PROFILE_BITS)],
        dtype=np.float32,
    )


NUM_FEATURES = len(features(b""))


@dataclass(frozen=True)
class Ranker:
    """Feature weights and calibration. The log odds that a text is preferred are `slope * strength + bias`."""

    weights: np.ndarray
    slope: float
    bias: float

    def strength(self, text: str = "text") -> Column:
        """Return a column with the strength of each text, without truncation. A null text is treated as empty."""
        return apply_text_udf(
            lambda content: float((features(content) * self.weights).sum()),
            pa.float64(),
            text,
        )


def train_from_preferences(
    pairs_df: DataFrame,
    *,
    better: str = "better",
    worse: str = "worse",
    max_pairs: int = 10_000,
) -> Ranker:
    """Train a ranker on up to `max_pairs` distinct text pairs, sampled by hash. With no pairs, all texts tie."""
    texts_df = pairs_df.select(col(better).alias("better"), col(worse).alias("worse"))
    candidates_df = texts_df.select(struct("*").alias("pair"), lit("all").alias("kind"))
    sample_df = balanced_sample(candidates_df, "pair", "kind", max_pairs).select(
        "value.*"
    )
    sample = sample_df.select(
        _features_column("better"), _features_column("worse")
    ).toArrow()
    return _fit(*(as_matrix(column, NUM_FEATURES) for column in sample.columns))


def train_from_labels(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    label: str = "quality",
    id_column: str = "doc_id",
    text: str = "text",
    max_documents: int = 4000,
    num_pairs: int = 10_000,
    seed: int = 0,
) -> Ranker:
    """Train a ranker on `num_pairs` positive (1) and negative (0) pairs drawn from up to `max_documents` documents.

    The sample is drawn from `labels_df`, so no text is shuffled. Other label values, null ids and unmatched labels
    are ignored, and a document with both labels appears in both classes. If either class is empty, all texts tie.
    """
    numeric_labels_df = labels_df.select(
        col(id_column).alias("id"), col(label).cast("double").alias("mark")
    )
    sampled_labels_df = balanced_sample(
        numeric_labels_df.filter(col("mark").isin(0, 1)), "id", "mark", max_documents
    )
    texts_df = docs.select(col(id_column).alias("value"), col(text).alias("text")).join(
        broadcast(sampled_labels_df), "value"
    )
    examples_df = texts_df.select(
        xxhash64("text").alias("hash"),
        (col("label").cast("double") == 1).alias("good"),
        _features_column("text"),
    )
    sample = (
        examples_df.distinct().orderBy("hash", "good").limit(max_documents).toArrow()
    )
    feature_matrix = as_matrix(sample["text"], NUM_FEATURES)
    is_positive = sample["good"].to_numpy()
    if is_positive.all() or not is_positive.any():
        return _fit(feature_matrix[:0], feature_matrix[:0])
    rng = np.random.default_rng(seed)
    return _fit(
        *(
            class_features[rng.permutation(num_pairs) % len(class_features)]
            for class_features in (
                feature_matrix[is_positive],
                feature_matrix[~is_positive],
            )
        )
    )


def quantile_cutoff(
    df: DataFrame, strength: Column, ranker: Ranker, drop_fraction: float | None = None
) -> float:
    """Return the strength threshold below which the lowest `drop_fraction` of rows fall.

    The fraction defaults to the ranker's estimate of low-quality rows, so an already clean corpus doesn't lose rows
    to a fixed quota. Rows tied at the quantile are all kept.
    """
    if drop_fraction is not None and not 0 <= drop_fraction <= 1:
        raise SettingError(
            f"the share to drop must be from 0 to 1, not {drop_fraction}"
        )
    histogram = (
        df.select(floor(strength * QUANTIZATION_SCALE).alias("step"))
        .groupBy("step")
        .count()
        .collect()
    )
    if not histogram:
        return 0.0
    buckets, counts = np.array(sorted(histogram)).T
    if drop_fraction is None:
        log_odds = ranker.slope * (buckets + 0.5) / QUANTIZATION_SCALE + ranker.bias
        drop_fraction = (
            _estimate_bad_fraction(log_odds, counts) if ranker.slope else 0.0
        )
    cutoff_index = np.searchsorted(
        counts.cumsum(), round(drop_fraction * counts.sum()), side="right"
    )
    # Any threshold between the last dropped and first kept bucket is valid. Use the one closest to zero log odds.
    lower_bound = (
        (buckets[cutoff_index - 1] + 1) / QUANTIZATION_SCALE
        if cutoff_index
        else -np.inf
    )
    upper_bound = (
        buckets[cutoff_index] / QUANTIZATION_SCALE
        if cutoff_index < len(buckets)
        else np.inf
    )
    return float(
        np.clip(
            -ranker.bias / ranker.slope if ranker.slope else -1,
            lower_bound,
            upper_bound,
        )
    )


def classify(
    ranked_df: DataFrame,
    ranker: Ranker,
    *,
    drop_fraction: float | None = None,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Add `score` and `predicted` based on the `strength` column. The input is scanned twice, so materialize it first.

    The score increases with strength from 0 to 1 and equals `pass_mark` at the `quantile_cutoff`. `predicted` is 1 at
    or above the cutoff and 0 below it. Identical texts get the same score, duplicate rows each count towards the
    quantile, and empty input gives empty output. Other columns are preserved unless an added column has the same name.
    """
    strength = col("strength")
    cutoff = quantile_cutoff(ranked_df, strength, ranker, drop_fraction)
    odds_against = (
        (1 - pass_mark) / pass_mark * exp((ranker.slope or 1.0) * (cutoff - strength))
    )
    probability = 1 / (1 + odds_against)
    threshold = lit(pass_mark)
    scored_df = ranked_df.withColumn(
        "score",
        when(strength >= cutoff, greatest(probability, threshold)).otherwise(
            probability
        ),
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame,
    ranker: Ranker,
    *,
    drop_fraction: float | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the rows at or above the `quantile_cutoff`, unchanged. Texts are scanned twice and never shuffled."""
    return docs.filter(
        ranker.strength(text)
        >= quantile_cutoff(docs, ranker.strength(text), ranker, drop_fraction)
    )


def _features_column(text: str) -> Column:
    return apply_text_udf(features, pa.list_(pa.float32()), text).alias(text)


def _fit(chosen: np.ndarray, rejected: np.ndarray) -> Ranker:
    differences = (chosen - rejected).astype(np.float64)
    if not differences.sum(axis=0).any():
        return Ranker(np.zeros(NUM_FEATURES), 0.0, 0.0)
    weights = _minimise_logistic_loss(differences)
    chosen_inputs, rejected_inputs = (
        np.column_stack([matrix @ weights, np.ones(len(matrix))])
        for matrix in (chosen, rejected)
    )
    slope, bias = _minimise_logistic_loss(np.vstack([chosen_inputs, -rejected_inputs]))
    return Ranker(weights, float(slope), float(bias))


def _minimise_logistic_loss(examples: np.ndarray) -> np.ndarray:
    """Find the `w` minimising the mean `log(1 + exp(-x @ w))` over rows `x` plus an L2 penalty, by Newton's method."""
    weights = np.zeros(examples.shape[1])
    for _ in range(50):
        error_probs = _sigmoid(-examples @ weights)
        gradient = L2_PENALTY * weights - error_probs @ examples / len(examples)
        hessian = (examples.T * (error_probs * (1 - error_probs))) @ examples / len(
            examples
        ) + L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _estimate_bad_fraction(log_odds: np.ndarray, counts: np.ndarray) -> float:
    """Return the maximum-likelihood fraction of low-quality rows, given log odds learned from balanced classes.

    Uses the expectation-maximisation algorithm of Saerens, Latinne and Decaestecker (Neural Computation, 2002).
    """
    bad_fraction = 0.5
    for _ in range(200):
        posteriors = _sigmoid(math.log(bad_fraction / (1 - bad_fraction)) - log_odds)
        bad_fraction = float(
            np.clip(np.average(posteriors, weights=counts), 1e-15, 1 - 1e-15)
        )
    return bad_fraction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
