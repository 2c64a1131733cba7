"""Language identification with a small convolutional network over UTF-8 bytes.

The network embeds a fixed-length window of bytes, convolves it with filters of several widths, and
applies max pooling and a softmax (Kim, 2014). It is trained in NumPy on a bounded sample. For
inference, tasks split each text into windows, score them in batches and average the predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import RaggedArray, bounds_of, map_text_chunks, encode_utf8
from tillhouse.llm.frames import with_struct_fields

UNDETERMINED = "und"

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
_PADDING_ID = 256
_LETTER = r"\p{L}"

# Each training document contributes one excerpt, from which training steps take random crops.
_EXCERPT_BYTES = 1024
_OVERSAMPLING_FACTOR = 3
_MIN_CROP_BYTES = 8
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02

_OUTPUT_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN weights. All filters share one kernel matrix; narrow ones are zero-padded."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        """Return the trainable parameters, in the same order as ``gradients``."""
        return [
            self.embedding,
            self.kernel,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of language probabilities for each column of bytes in ``windows``."""
        return self._classify(self._convolve(windows)[1].max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return mean cross-entropy gradients, backpropagated only through the pooled maxima."""
        patches, activations = self._convolve(windows)
        max_indices = activations.argmax(axis=0)
        batch_indices = np.arange(len(labels))[:, None]
        features, grad_logits = self._classify(activations.max(axis=0))
        grad_logits[batch_indices[:, 0], labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_kernel = np.einsum(
            "wfp,wf->pf", patches[max_indices, batch_indices], grad_pooled
        ) * (self.kernel != 0)
        grad_patches = (grad_pooled[:, :, None] * self.kernel.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        byte_ids = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)[
            max_indices, batch_indices
        ].ravel()
        grad_embedding = np.stack(
            [np.bincount(byte_ids, grad, _PADDING_ID + 1) for grad in grad_patches.T],
            axis=1,
        )
        return [
            grad_embedding,
            grad_kernel,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spans = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)
        patches = self.embedding.take(spans, axis=0).reshape(-1, len(self.kernel))
        shape = (*spans.shape[:2], -1)
        return patches.reshape(shape), (patches @ self.kernel).reshape(shape)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_language_network(
    labelled_docs: DataFrame,
    *,
    documents_per_language: int = 1000,
    max_documents: int = 100_000,
    filters_per_width: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    Rows are sampled by hash from the whole input, so training is deterministic. The sample has up
    to ``documents_per_language`` per language and ``max_documents`` in total, with a 1 KiB excerpt
    from each. Batches sample languages uniformly, regardless of class imbalance.
    """
    sample = _sample_training_data(
        labelled_docs, documents_per_language, max_documents, seed
    )
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(seed)
    network = _init_network(tuple(languages), filters_per_width, rng)
    if len(languages) < 2:
        return network

    excerpts = sample["excerpt"].to_pylist()
    data = np.frombuffer(b"".join(excerpts), np.uint8)
    bounds = bounds_of(np.array([len(excerpt) for excerpt in excerpts]))
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    moments = [
        (np.zeros_like(weight), np.zeros_like(weight)) for weight in network.weights()
    ]
    for step in range(1, steps + 1):
        rows = rng.choice(len(labels), _BATCH_WINDOWS, p=sampling_probs)
        # Half of the crops are shorter than a window, to mimic short texts and trailing windows.
        lengths = rng.integers(_MIN_CROP_BYTES, 2 * WINDOW_BYTES, len(rows))
        lengths = np.minimum(lengths, bounds[rows + 1] - bounds[rows])
        starts = rng.integers(bounds[rows], bounds[rows + 1] - lengths + 1)
        gradients = network.gradients(
            _extract_windows(data, starts, starts + lengths), labels[rows]
        )
        # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, (first_moment, second_moment) in zip(
            network.weights(), gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add each text's most probable language as ``lang_pred`` and its probability as ``score``.

    Predictions are a length-weighted average over all windows, with no truncation. Texts that are
    null or have no letters get ``und`` with a score of 0, as do all texts if the network has no
    languages. Ties are broken alphabetically. Duplicate rows get identical results, and empty input
    returns no rows.
    """
    languages = np.array([*network.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not network.languages:
            return languages.repeat(len(texts)), np.zeros(len(texts))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        probs = _predict_language_probabilities(encode_utf8(texts), network)
        predicted_labels = np.where(has_letter, probs.argmax(axis=1), -1)
        return languages[predicted_labels], probs.max(axis=1).round(4) * has_letter

    return with_struct_fields(
        docs, map_text_chunks(F.col("text"), predict, _OUTPUT_SCHEMA)
    )


def _predict_language_probabilities(
    texts: RaggedArray, network: ByteNetwork
) -> np.ndarray:
    window_counts = -(-texts.sizes() // WINDOW_BYTES)
    layout = RaggedArray(np.arange(window_counts.sum()), bounds_of(window_counts))
    text_indices = layout.owners()
    starts = texts.bounds[text_indices] + layout.places() * WINDOW_BYTES
    ends = texts.bounds[text_indices + 1]
    weights = np.minimum(ends - starts, WINDOW_BYTES) / texts.sizes()[text_indices]
    text_probs = np.zeros((len(window_counts), len(network.languages)))
    for batch_start in range(0, len(text_indices), _BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
        window_probs = network.probabilities(
            _extract_windows(texts.values, starts[batch], ends[batch])
        )
        np.add.at(text_probs, text_indices[batch], window_probs * weights[batch, None])
    return text_probs


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one window per column, extended to fit the widest filter and padded from ``ends``."""
    positions = starts + np.arange(WINDOW_BYTES + _MAX_FILTER_WIDTH - 1)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING_ID)
    )


def _sample_training_data(
    labelled_docs: DataFrame, documents_per_language: int, max_documents: int, seed: int
) -> pa.Table:
    """Sample the texts with the lowest hashes in each language.

    A hash threshold cuts each language to a few times its target size before the shuffle, so even
    the most common language sends a bounded number of rows to its task.
    """
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1)
    start = (
        text_hash % F.greatest(F.octet_length("text") - _EXCERPT_BYTES + 1, F.lit(1))
        + 1
    )
    excerpt = F.substring(
        F.col("text").cast("binary"), start.cast("int"), _EXCERPT_BYTES
    )
    valid_docs = (
        labelled_docs.select("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(_LETTER))
    )
    candidates = valid_docs.select(
        "lang", text_hash.alias("draw"), excerpt.alias("excerpt")
    )
    # Each sampled language has at least one document, so ``max_documents`` also caps the languages.
    language_counts = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(max_documents)
    )
    return (
        candidates.join(F.broadcast(language_counts), "lang")
        .filter(
            F.col("draw") / 2.0**63 * F.col("count")
            <= _OVERSAMPLING_FACTOR * documents_per_language
        )
        .distinct()
        .withColumn(
            "turn", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("turn") <= documents_per_language)
        .orderBy("turn", "lang")
        .limit(max_documents)
        .toArrow()
    )


def _init_network(
    languages: tuple[str, ...], filters_per_width: int, rng: np.random.Generator
) -> ByteNetwork:
    fan_in = np.repeat(FILTER_WIDTHS, filters_per_width) * _EMBEDDING_SIZE
    kernel_mask = np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None] < fan_in
    weights = (
        rng.normal(0, 0.3, (_PADDING_ID + 1, _EMBEDDING_SIZE)),
        rng.normal(0, 1, kernel_mask.shape) * kernel_mask / np.sqrt(fan_in),
        np.zeros(len(fan_in)),
        rng.normal(0, 0.1, (len(fan_in), len(languages))),
        np.zeros(len(languages)),
    )
    return ByteNetwork(languages, *(weight.astype(np.float32) for weight in weights))
