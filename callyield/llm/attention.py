"""A small causal self-attention network in NumPy, run by each task on its partition of the token ids.

Embeddings pass through one attention head with a learned relative position bias, then a tanh layer. The output is
factored through latent classes, P(token) = sum over c of P(c | context) P(token | c), which is exactly normalised at a
cost independent of the vocabulary size. The network is trained with AdaGrad, and P(token | c) with online EM.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from callyield.llm.arrays import sizes_to_offsets, concat_ranges, find_runs

LOGIT_LIMIT = 25.0
PRIOR_COUNT = 1e-3
INITIAL_COUNT = 0.4
COUNT_MASS = 2e6

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class Architecture:
    """Hyperparameters. Each window has ``overlap`` context tokens from the previous one, then ``stride`` targets."""

    width: int = 16
    hidden: int = 16
    classes: int = 16
    overlap: int = 4
    stride: int = 12
    windows_per_step: int = 320
    learning_rate: float = 0.03
    embedding_rate: float = 0.3

    def __post_init__(self) -> None:
        if min(vars(self).values()) <= 0:
            raise ValueError("every setting of the architecture must be positive")


def init_parameters(arch: Architecture, vocabulary_size: int, seed: int) -> Parameters:
    """Randomly initialise the model parameters. Token id ``vocabulary_size`` is reserved as the BOS/EOS token.

    Random emission weights break symmetry: tokens with identical initial weights and contexts would never diverge.
    """
    rng = np.random.default_rng(seed)
    emission_weights = rng.lognormal(0, 2, (vocabulary_size + 1, arch.classes))
    parameters = {
        "embeddings": rng.normal(0, 0.3, (vocabulary_size + 1, arch.width)),
        "emissions": INITIAL_COUNT
        * emission_weights
        / emission_weights.sum(axis=1, keepdims=True),
        "query": rng.normal(0, 1 / arch.width, (arch.width, arch.width)),
        "distance": -np.log1p(np.abs(np.arange(arch.overlap + arch.stride) - 1.0))[
            None
        ],
        "from_token": rng.normal(0, arch.width**-0.5, (arch.width, arch.hidden)),
        "from_context": rng.normal(0, arch.width**-0.5, (arch.width, arch.hidden)),
        "to_classes": rng.normal(0, arch.hidden**-0.5, (arch.hidden, arch.classes)),
    }
    return {name: values.astype(np.float32) for name, values in parameters.items()}


@dataclass(frozen=True)
class Windows:
    """Sliding windows over tokenised documents. Every token, including each EOS, is a target exactly once."""

    stream: np.ndarray
    starts: np.ndarray
    filled: np.ndarray
    owners: np.ndarray
    shape: Architecture

    @classmethod
    def over(
        cls, ids: np.ndarray, offsets: np.ndarray, boundary_id: int, arch: Architecture
    ) -> "Windows":
        """Build windows, padding each document on both sides with ``boundary_id`` so no window spans two documents."""
        lengths = np.diff(offsets)
        window_counts = lengths // arch.stride + 1
        padded_offsets = sizes_to_offsets(
            window_counts * arch.stride + arch.overlap + 1
        )
        stream = np.full(
            padded_offsets[-1], boundary_id, np.min_scalar_type(boundary_id)
        )
        stream[concat_ranges(padded_offsets[:-1] + arch.overlap + 1, lengths)] = ids
        doc_indices = np.repeat(np.arange(len(lengths)), window_counts)
        positions = (
            concat_ranges(np.zeros_like(window_counts), window_counts) * arch.stride
        )
        return cls(
            stream,
            padded_offsets[doc_indices] + positions,
            lengths[doc_indices] + 1 - positions,
            doc_indices,
            arch,
        )

    def steps(
        self, order: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield mini-batches of (inputs, targets, mask), where the mask is False for padding targets."""
        overlap = self.shape.overlap
        stride = self.shape.stride
        batch_size = self.shape.windows_per_step
        window_view = np.lib.stride_tricks.sliding_window_view(
            self.stream, overlap + stride + 1
        )
        for start in range(0, len(order), batch_size):
            batch_indices = order[start : start + batch_size]
            tokens = window_view[self.starts[batch_indices]]
            mask = np.arange(stride) < self.filled[batch_indices, None]
            yield tokens[:, :-1], tokens[:, overlap + 1 :].ravel(), mask.ravel()


class Network:
    """Self-attention language model that holds its own copy of the parameters for scoring or further training."""

    def __init__(self, parameters: Parameters, arch: Architecture):
        self.parameters = {name: values.copy() for name, values in parameters.items()}
        self.marker = len(parameters["embeddings"]) - 1
        self._shape = arch
        self._distances = (
            np.arange(arch.stride)[:, None]
            + arch.overlap
            - np.arange(arch.overlap + arch.stride)
        )
        self._class_counts = parameters["emissions"].sum(axis=0, dtype=np.float64)
        self._squares = {
            name: np.ones_like(values)
            for name, values in parameters.items()
            if name != "emissions"
        }

    def probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the probability of each target token given the preceding tokens in its window."""
        exp_logits = self._forward(inputs)[-1]
        return (
            self._joint(exp_logits, targets)
            @ self._class_scales()
            / _row_sums(exp_logits)
        )

    def score(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each document, including its EOS token."""
        windows = Windows.over(ids, offsets, self.marker, self._shape)
        window_scores = []
        for inputs, targets, mask in windows.steps(np.arange(len(windows.starts))):
            log_probs = np.log10(self.probabilities(inputs, targets)) * mask
            window_scores.append(_row_sums(log_probs.reshape(len(inputs), -1)))
        return np.bincount(windows.owners, np.concatenate(window_scores))

    def learn(self, ids: np.ndarray, offsets: np.ndarray) -> None:
        """Train for one epoch over the documents' windows in shuffled order."""
        windows = Windows.over(ids, offsets, self.marker, self._shape)
        arch = self._shape
        for inputs, targets, mask in windows.steps(
            np.random.default_rng(len(ids)).permutation(len(windows.starts))
        ):
            dense_grads, grad_inputs, posteriors = self.gradients(inputs, targets, mask)
            for name, grad in dense_grads.items():
                self._squares[name] += np.square(grad)
                self.parameters[name] -= (
                    arch.learning_rate * grad / np.sqrt(self._squares[name])
                )
            input_ids, grad = _sums_by_id(inputs.ravel(), grad_inputs)
            sum_squares = _add_to_rows(
                self._squares["embeddings"], input_ids, np.square(grad)
            )
            _add_to_rows(
                self.parameters["embeddings"],
                input_ids,
                -arch.embedding_rate * grad / np.sqrt(sum_squares),
            )
            target_ids, counts = _sums_by_id(targets, posteriors)
            _add_to_rows(self.parameters["emissions"], target_ids, counts)
            self._class_counts += np.ones(len(counts), np.float32) @ counts

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> tuple:
        """Return summed-loss gradients for the dense weights and input embeddings, and per-target class posteriors."""
        (batch_size, seq_len), stride = inputs.shape, self._shape.stride
        weights_t = {
            name: self.parameters[name].T.copy()
            for name in ("to_classes", "from_context", "from_token", "query")
        }
        embedded, keys, current, queries, attention, context, hidden, exp_logits = (
            self._forward(inputs)
        )
        posteriors = self._joint(exp_logits, targets) @ np.diag(self._class_scales())
        posteriors *= (mask / _row_sums(posteriors))[:, None]
        grad_logits = exp_logits * (mask / _row_sums(exp_logits))[:, None]
        grad_logits -= posteriors

        grad_hidden = grad_logits @ weights_t["to_classes"]
        grad_hidden *= 1 - np.square(hidden)
        grad_context = (grad_hidden @ weights_t["from_context"]).reshape(
            batch_size, stride, -1
        )
        grad_scores = grad_context @ keys
        grad_scores -= _row_sums(grad_context.reshape(context.shape) * context).reshape(
            batch_size, stride, 1
        )
        grad_scores *= attention
        grad_queries = (grad_scores @ embedded).reshape(current.shape)
        grad_inputs = attention.transpose(0, 2, 1) @ grad_context
        grad_inputs += grad_scores.transpose(0, 2, 1) @ queries
        grad_current = (
            grad_hidden @ weights_t["from_token"] + grad_queries @ weights_t["query"]
        )
        grad_inputs[:, -stride:] += grad_current.reshape(batch_size, stride, -1)
        grad_bias = np.ones(batch_size, np.float32) @ grad_scores.reshape(
            batch_size, -1
        )
        dense_grads = {
            "to_classes": hidden.T @ grad_logits,
            "from_token": current.T @ grad_hidden,
            "from_context": context.T @ grad_hidden,
            "query": current.T @ grad_queries,
            "distance": np.bincount(
                self._distances.clip(0).ravel(), grad_bias, seq_len
            ).astype(np.float32)[None],
        }
        return dense_grads, grad_inputs.reshape(batch_size * seq_len, -1), posteriors

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return all activations. With one head, the key and value projections are folded into adjacent matrices."""
        weights, (batch_size, seq_len), stride = (
            self.parameters,
            inputs.shape,
            self._shape.stride,
        )
        embedded = weights["embeddings"].take(inputs, axis=0)
        keys = np.ascontiguousarray(embedded.transpose(0, 2, 1))
        current = embedded[:, -stride:].reshape(batch_size * stride, -1)
        queries = (current @ weights["query"]).reshape(batch_size, stride, -1)
        attention = _bounded_exp(queries @ keys)
        attention *= np.exp(weights["distance"][0, self._distances.clip(0)]) * (
            self._distances >= 0
        )
        attention *= (1 / _row_sums(attention.reshape(-1, seq_len))).reshape(
            batch_size, stride, 1
        )
        context = (attention @ embedded).reshape(current.shape)
        hidden = current @ weights["from_token"]
        hidden += context @ weights["from_context"]
        np.tanh(hidden, out=hidden)
        exp_logits = _bounded_exp(hidden @ weights["to_classes"])
        return embedded, keys, current, queries, attention, context, hidden, exp_logits

    def _joint(self, exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
        joint = self.parameters["emissions"].take(targets, axis=0)
        joint += PRIOR_COUNT
        joint *= exp_logits
        return joint

    def _class_scales(self) -> np.ndarray:
        return (1 / (self._class_counts + PRIOR_COUNT * (self.marker + 1))).astype(
            np.float32
        )


def decay_emission_counts(parameters: Parameters) -> Parameters:
    """Return the parameters with emission counts scaled down so they do not dominate further training."""
    total_count = float(parameters["emissions"].sum(dtype=np.float64))
    return {
        **parameters,
        "emissions": parameters["emissions"]
        * min(0.25, COUNT_MASS / max(total_count, 1.0)),
    }


def _bounded_exp(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > LOGIT_LIMIT:
        logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=logits)
    return np.exp(logits, out=logits)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[1], matrix.dtype)


def _add_to_rows(
    matrix: np.ndarray, indices: np.ndarray, deltas: np.ndarray
) -> np.ndarray:
    matrix[indices] = updated = matrix.take(indices, axis=0) + deltas
    return updated


def _sums_by_id(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids, kind="stable")
    starts, _ = find_runs(ids[order])
    sorted_rows = rows.take(order, axis=0)
    # View column pairs as complex numbers to sum two columns at the cost of one.
    paired = (
        sorted_rows
        if rows.shape[1] % 2
        else sorted_rows.view(np.result_type(rows, np.complex64))
    )
    return ids[order[starts]], np.add.reduceat(paired, starts).view(rows.dtype)
