"""Shared utilities for the lightweight classifiers: bounded training samples, an optimiser and model serialization."""

import io
from collections.abc import Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, lit, map_from_arrays

from fleetlake import storage
from fleetlake.errors import SettingError
from fleetlake.llm.frames import uniform

MAX_CLASSES = 500


def balanced_sample(
    df: DataFrame, value_column: str, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` distinct, non-null `(value, label)` rows, roughly balanced by label where data allows.

    Labels are cast to strings. Rows are selected by a hash of their value, so the sample is independent of
    partitioning and duplicate rows. Only the selected rows are shuffled.
    """
    non_null_df = df.select(
        col(value_column).alias("value"),
        col(label_column).cast("string").alias("label"),
    ).dropna()
    class_counts = (
        non_null_df.groupBy("label")
        .agg(approx_count_distinct("value"))
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise SettingError(
            f"{label_column} has more than {MAX_CLASSES} values, too many to be classes"
        )
    if not class_counts:
        return non_null_df.limit(0)
    labels, counts = zip(*class_counts)
    class_size = map_from_arrays(lit(list(labels)), lit(list(counts)))[col("label")]
    approx_rank = uniform("training", "value") * class_size
    return (
        non_null_df.filter(approx_rank < max_rows / len(class_counts))
        .distinct()
        .orderBy(approx_rank, "label")
        .limit(max_rows)
    )


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a `LanguageModel`, `DomainModel` or `Ranker` to a new file, so later corpora are scored consistently."""
    buffer = io.BytesIO()
    np.savez(buffer, **asdict(model))
    storage.write_bytes(spark, path, buffer.getvalue())


def load_model[Model](
    spark: SparkSession, model_class: type[Model], path: str
) -> Model:
    """Load a `model_class` instance written by `save_model`. The file contains only numbers and strings, never code."""
    content = spark.read.format("binaryFile").load(path).first().content
    with np.load(io.BytesIO(content)) as arrays:
        fields = {name: arrays[name] for name in arrays}
    non_array_types = {
        name: field_type
        for name, field_type in model_class.__annotations__.items()
        if field_type is not np.ndarray
    }
    return model_class(
        **fields
        | {
            name: field_type(fields[name].tolist())
            for name, field_type in non_array_types.items()
        }
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True, initial=-np.inf))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def sample_balanced_batch(
    class_ids: np.ndarray, batch_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the indices of `batch_size` examples, sampled so that every class is equally likely."""
    weights = 1 / np.bincount(class_ids)[class_ids]
    return rng.choice(len(class_ids), batch_size, p=weights / weights.sum())


def cross_entropy_gradient(logits: np.ndarray, class_ids: np.ndarray) -> np.ndarray:
    """Return the gradient of the mean cross-entropy with respect to the logits."""
    errors = softmax(logits)
    errors[np.arange(len(class_ids)), class_ids] -= 1
    return errors / len(class_ids)


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) whose learning rate decays linearly to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one update to each parameter from its gradient."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
