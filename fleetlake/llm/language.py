"""Language identification with a byte-level convolutional neural network.

Each window of bytes passes through an embedding, convolution filters of several widths, max pooling and a softmax
(following Kim, EMNLP 2014). The prediction for a text is the mean over all its windows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.frames import with_struct_fields
from fleetlake.llm.learning import (
    Adam,
    sample_balanced_batch,
    balanced_sample,
    cross_entropy_gradient,
    softmax,
)
from fleetlake.llm.workers import apply_batch_udf, apply_text_udf, to_utf8_bytes

UNDETERMINED = "und"

WINDOW_BYTES = 64
EMBEDDING_DIM = 8
FILTER_WIDTHS = np.repeat([2, 3, 4, 5], 16)
MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
# Windows overlap so that every filter is applied at every byte exactly once.
STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
# This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

WEIGHT_QUANTIZATION_SCALE = 128
TRAINING_BATCH_SIZE = 128
# Small enough that the feature maps fit in the CPU cache.
SCORING_BATCH_SIZE = 48

_PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. Filters are zero-padded to the maximum width, so one matrix product applies them all."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, indexed by window and position."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        patches = np.ascontiguousarray(
            sliding_window_view(embedded, MAX_FILTER_WIDTH * EMBEDDING_DIM, axis=1)[
                :, ::EMBEDDING_DIM
            ]
        )
        feature_maps = (
            patches.reshape(-1, MAX_FILTER_WIDTH * EMBEDDING_DIM) @ self.filters
        )
        return patches, feature_maps.reshape(len(windows), STRIDE, -1)

    def pool(self, feature_maps: np.ndarray) -> np.ndarray:
        """Max-pool each feature map over its window, then add the bias and apply ReLU."""
        return np.maximum(feature_maps.max(axis=1) + self.filter_bias, 0)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability, weighting windows by the bytes they cover."""
        windows_by_text = [_to_byte_windows(text.as_py()) for text in texts]
        windows = np.concatenate([_to_byte_windows(b""), *windows_by_text])
        text_ids = np.repeat(
            np.arange(len(windows_by_text)),
            [len(text_windows) for text_windows in windows_by_text],
        )
        window_scores = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), SCORING_BATCH_SIZE):
            batch = windows[start : start + SCORING_BATCH_SIZE]
            logits = (
                self.pool(self.convolve(batch)[1]).astype(np.float64) @ self.output
                + self.output_bias
            )
            byte_counts = (batch[:, :STRIDE] != PADDING_BYTE).sum(axis=1, keepdims=True)
            window_scores[start : start + SCORING_BATCH_SIZE] = (
                softmax(logits) * byte_counts
            )
        text_scores = np.zeros((len(windows_by_text), len(self.languages)))
        np.add.at(text_scores, text_ids, window_scores)
        return pa.array(
            [self._verdict(scores) for scores in text_scores], _PREDICTION_TYPE
        )

    def _verdict(self, scores: np.ndarray) -> tuple[str, float]:
        if not scores.any():
            return UNDETERMINED, 0.0
        return self.languages[scores.argmax()], float(scores.max() / scores.sum())


def train_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    max_documents: int = 6000,
    windows_per_document: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for `label` on a roughly class-balanced sample of at most `max_documents` distinct texts.

    Each text contributes up to `windows_per_document` evenly spaced windows. Rows with a null label, or a text that
    is null or has no letters, are ignored; if no rows remain, the model has no languages.
    """

    def sample_windows(content: bytes) -> bytes:
        windows = _to_byte_windows(content)
        return windows[:: math.ceil(len(windows) / windows_per_document) or 1].tobytes()

    sampled_docs = balanced_sample(labelled, text, label, max_documents)
    examples = sampled_docs.select(
        "label", apply_text_udf(sample_windows, pa.binary(), "value").alias("windows")
    )
    sample = sorted(row for row in examples.collect() if row.windows)
    windows = np.frombuffer(b"".join(row.windows for row in sample), np.uint8).reshape(
        -1, WINDOW_BYTES
    )
    languages = tuple(sorted({row.label for row in sample}))
    classes = np.array(
        [
            languages.index(row.label)
            for row in sample
            for _ in range(len(row.windows) // WINDOW_BYTES)
        ]
    )
    return _fit(
        languages,
        windows,
        classes,
        steps if len(languages) > 1 else 0,
        np.random.default_rng(seed),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the language predicted from the full, untruncated text, and `score`, its probability.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Rows, including duplicates, are scored independently without a shuffle.
    Empty input gives empty output. Other columns are preserved unless they share a name with an added column.
    """
    return with_struct_fields(
        docs, apply_batch_udf(model.predict, _PREDICTION_TYPE, to_utf8_bytes(text))
    )


def _to_byte_windows(content: bytes) -> np.ndarray:
    """Split the lowercased, space-padded text into overlapping rows of `WINDOW_BYTES`; empty if it has no letters."""
    text = content.decode(errors="replace")
    normalised = f" {text.lower()} ".encode() if any(map(str.isalpha, text)) else b""
    num_windows = math.ceil(len(normalised) / STRIDE)
    padded = normalised.ljust(
        num_windows * STRIDE + WINDOW_BYTES, bytes([PADDING_BYTE])
    )
    return np.ndarray(
        (num_windows, WINDOW_BYTES), np.uint8, padded, strides=(STRIDE, 1)
    )


def _fit(
    languages: tuple[str, ...],
    windows: np.ndarray,
    classes: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> LanguageModel:
    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    num_filters = len(FILTER_WIDTHS)
    filter_mask = (
        np.arange(MAX_FILTER_WIDTH).repeat(EMBEDDING_DIM)[:, None] < FILTER_WIDTHS
    )
    parameters = [
        init_weights(0.3, 256, EMBEDDING_DIM),
        init_weights(0.2, MAX_FILTER_WIDTH * EMBEDDING_DIM, num_filters) * filter_mask,
        init_weights(0, num_filters),
        init_weights(0.1, num_filters, len(languages)),
        init_weights(0, len(languages)),
    ]
    model = LanguageModel(languages, *parameters)
    optimiser = Adam(parameters, 0.02, steps)
    for _ in range(steps):
        batch_indices = sample_balanced_batch(classes, TRAINING_BATCH_SIZE, rng)
        # Truncate about half of the windows, so that the network also learns to classify one- or two-word texts.
        lengths = rng.integers(
            MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, (TRAINING_BATCH_SIZE, 1)
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[batch_indices], PADDING_BYTE
        )
        gradients = loss_gradients(model, batch, classes[batch_indices])
        gradients[1] *= filter_mask
        optimiser.step(gradients)
    # Quantizing the weights makes the network's sums exact, so scores do not depend on how windows are batched.
    for weights in parameters:
        weights[:] = (
            np.rint(weights * WEIGHT_QUANTIZATION_SCALE) / WEIGHT_QUANTIZATION_SCALE
        )
    return model


def loss_gradients(
    model: LanguageModel, windows: np.ndarray, classes: np.ndarray
) -> list[np.ndarray]:
    """Return the cross-entropy gradient for each parameter array of `model`.

    Because of max pooling, gradients flow only through each filter's maximum activation.
    """
    patches, feature_maps = model.convolve(windows)
    pooled = model.pool(feature_maps)
    grad_logits = cross_entropy_gradient(
        pooled @ model.output + model.output_bias, classes
    )
    grad_peaks = (grad_logits @ model.output.T) * (pooled > 0)

    rows = np.arange(len(windows))[:, None]
    peaks = feature_maps.argmax(axis=1)
    grad_filters = np.einsum("wfp,wf->pf", patches[rows, peaks], grad_peaks)
    peak_bytes = sliding_window_view(windows, MAX_FILTER_WIDTH, axis=1)[
        rows, peaks
    ].ravel()
    grad_bytes = (grad_peaks[:, :, None] * model.filters.T).reshape(-1, EMBEDDING_DIM)
    grad_embedding = np.stack(
        [np.bincount(peak_bytes, column, 256) for column in grad_bytes.T], axis=1
    )
    return [
        grad_embedding,
        grad_filters,
        grad_peaks.sum(axis=0),
        pooled.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
