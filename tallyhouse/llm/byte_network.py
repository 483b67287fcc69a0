"""A small byte-level convolutional neural network, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk goes through a 1D convolution, global max pooling and a
hidden layer to produce a logit. The logit of a text is the mean of its chunk logits.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from tallyhouse.llm.texts import Texts
from tallyhouse.llm.training import sigmoid

NUM_FILTERS = 32
FILTER_BYTES = 4
HIDDEN_UNITS = 32

# The overlap exceeds the filter width, so every filter-sized window is fully contained in at least one chunk.
CHUNK_BYTES = 128
CHUNK_STRIDE = 120

# Pads texts shorter than one chunk. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

# Sized so that a batch's activations at one position fit in the CPU cache.
_CHUNK_BATCH_SIZE = 1024


def chunk_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of bytes per chunk and each text's row offset. A text's last chunk is aligned to its end."""
    lengths = np.diff(texts.offsets)
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    chunk_counts = 1 - (-last_starts // CHUNK_STRIDE)
    starts = np.minimum(
        concat_ranges(0, chunk_counts) * CHUNK_STRIDE,
        np.repeat(last_starts, chunk_counts),
    )
    data = np.frombuffer(texts.data + bytes(CHUNK_BYTES), np.uint8)
    chunks = sliding_window_view(data, CHUNK_BYTES)[
        starts + np.repeat(texts.offsets[:-1], chunk_counts)
    ]
    chunks[np.arange(CHUNK_BYTES) >= np.repeat(lengths, chunk_counts)[:, None]] = (
        PADDING_BYTE
    )
    return chunks, lengths_to_offsets(chunk_counts)


@dataclass(frozen=True)
class ByteNetwork:
    """The network weights. `filters` is indexed by position within the filter, byte value and filter number."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise random filters and hidden weights. The output layer is zero, so every prediction is 0.5."""
        filters = rng.normal(0, 0.25, (FILTER_BYTES, 256, NUM_FILTERS))
        hidden = rng.normal(0, 0.2, (NUM_FILTERS, HIDDEN_UNITS))
        weights = (
            filters,
            hidden - hidden.mean(axis=0),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.zeros(1),
        )
        return cls(*(weight.astype(np.float32) for weight in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as `gradients`."""
        return list(vars(self).values())

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, offsets = chunk_texts(texts)
        # Precompute the weights for byte pairs to halve the number of lookups.
        pair_filters = (self.filters[0::2, :, None] + self.filters[1::2, None]).reshape(
            FILTER_BYTES // 2, -1, NUM_FILTERS
        )
        pooled = np.full((len(chunks), NUM_FILTERS), -np.inf, np.float32)
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            batch_bytes = np.ascontiguousarray(
                chunks[start : start + _CHUNK_BATCH_SIZE].T, np.intp
            )
            pairs = batch_bytes[:-1] * 256 + batch_bytes[1:]
            batch_max = pooled[start : start + _CHUNK_BATCH_SIZE]
            for position in range(CHUNK_BYTES - FILTER_BYTES + 1):
                activations = pair_filters[0].take(pairs[position], axis=0)
                for pair_index in range(1, len(pair_filters)):
                    activations += pair_filters[pair_index].take(
                        pairs[position + 2 * pair_index], axis=0
                    )
                np.maximum(batch_max, activations, out=batch_max)
        logits = self._hidden_layer(pooled.astype(np.float64)) @ self.output
        return sigmoid(
            segment_sums(logits, offsets) / np.diff(offsets) + self.output_bias
        )

    def gradients(self, chunks: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss. Every example must have the same number of chunks."""
        rows = chunks.reshape(-1, CHUNK_BYTES)
        num_positions = CHUNK_BYTES - FILTER_BYTES + 1
        activations = sum(
            self.filters[i].take(rows[:, i : i + num_positions], axis=0)
            for i in range(FILTER_BYTES)
        )
        max_positions = activations.argmax(axis=1)
        pooled = np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0]
        hidden = self._hidden_layer(pooled)
        logits = (hidden @ self.output).reshape(len(labels), -1).mean(
            axis=1
        ) + self.output_bias

        grad_output = np.repeat((sigmoid(logits) - labels) / len(rows), chunks.shape[1])
        grad_hidden = grad_output[:, None] * self.output * (hidden > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        flat_grad_filters = [
            np.bincount(
                (
                    peak_bytes.astype(np.intp) * NUM_FILTERS + np.arange(NUM_FILTERS)
                ).ravel(),
                grad_pooled,
                256 * NUM_FILTERS,
            )
            for peak_bytes in (
                np.take_along_axis(rows, max_positions + i, axis=1)
                for i in range(FILTER_BYTES)
            )
        ]
        grad_filters = np.reshape(flat_grad_filters, self.filters.shape)
        return [
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            grad_output @ hidden,
            grad_output.sum(),
        ]

    def _hidden_layer(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train_network(
    chunks: np.ndarray,
    labels: np.ndarray,
    steps: int = 1500,
    batch_size: int = 32,
    learning_rate: float = 0.01,
) -> ByteNetwork:
    """Train a network with Adam on texts that each have the same number of chunks.

    Batches are class-balanced and use two random chunks per text, so the output bias is corrected for the true
    class prior at the end. If either class is missing, the network predicts the smoothed prior for every text.
    """
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network.weights] for _ in range(2)
    )
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        batch_indices = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        batch_chunks = chunks[
            batch_indices[:, None],
            rng.integers(chunks.shape[1], size=(len(batch_indices), 2)),
        ]
        gradients = network.gradients(
            batch_chunks, labels[batch_indices].astype(np.float32)
        )
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network.weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network
