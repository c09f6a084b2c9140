"""The log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

Context embeddings are projected by position-specific matrices and summed into a predicted vector.
A token's logit is the dot product of that vector with its output embedding, plus its log frequency.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

BATCH_TOKENS = 2048
NOISE_TOKENS = 31

# Limits the contexts per matrix product so that the logits for all tokens fit in the CPU cache.
_BLOCK_SCORES = 1 << 17


@dataclass(frozen=True)
class LogBilinear:
    """A model over token ids below ``len(log_frequency)``; that id is the start-of-text token."""

    log_frequency: np.ndarray
    n_context: int
    n_dimensions: int
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, n_context: int, n_dimensions: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution regardless of context."""
        if (len(counts) + 1) ** n_context >= 2**63:
            raise ValueError("The context is too long for a model of this many words.")
        n_rows = 2 * len(counts) + 1 + n_context * n_dimensions
        parameters = np.random.default_rng(0).normal(0, 0.2, (n_rows, n_dimensions))
        log_frequency = np.log(counts / counts.sum()).astype(np.float32)
        model = cls(
            log_frequency, n_context, n_dimensions, parameters.astype(np.float32)
        )
        model.outputs[:] = 0
        return model

    @property
    def n_tokens(self) -> int:
        return len(self.log_frequency)

    @property
    def inputs(self) -> np.ndarray:
        return self.parameters[: self.n_tokens + 1]

    @property
    def outputs(self) -> np.ndarray:
        return self.parameters[self.n_tokens + 1 : 2 * self.n_tokens + 1]

    @property
    def mixers(self) -> np.ndarray:
        """The projection matrices for all context positions, stacked vertically."""
        return self.parameters[2 * self.n_tokens + 1 :]

    def contexts(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the tokens preceding each token within its text, most recent first."""
        contexts = np.empty((len(tokens), self.n_context), tokens.dtype)
        for position in range(self.n_context):
            tokens = np.roll(tokens, 1)
            tokens[offsets[:-1]] = self.n_tokens
            contexts[:, position] = tokens
        return contexts

    def _embedded(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs.take(contexts, axis=0).reshape(
            len(contexts), len(self.mixers)
        )

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return natural-log probabilities, normalising the softmax once per distinct context."""
        shape = (self.n_tokens + 1,) * self.n_context
        encoded = pa.array(
            np.ravel_multi_index(tuple(contexts.T), shape)
        ).dictionary_encode()
        unique_contexts = np.column_stack(
            np.unravel_index(encoded.dictionary.to_numpy(), shape)
        )
        predicted = self._embedded(unique_contexts) @ self.mixers
        predicted = np.column_stack([predicted, np.ones(len(predicted), np.float32)])
        outputs = np.column_stack([self.outputs, self.log_frequency])
        outputs_t = np.ascontiguousarray(outputs.T)

        log_norms = np.empty(len(unique_contexts))
        for block in _block_slices(
            len(unique_contexts), _BLOCK_SCORES // self.n_tokens
        ):
            logits = predicted[block] @ outputs_t
            max_logits = logits.max(axis=1, keepdims=True)
            logits -= max_logits
            log_norms[block] = max_logits[:, 0] + np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )

        inverse = encoded.indices.to_numpy()
        log_probs = -log_norms[inverse]
        for block in _block_slices(len(tokens), _BLOCK_SCORES // self.n_dimensions):
            vectors = predicted.take(inverse[block], axis=0), outputs.take(
                tokens[block], axis=0
            )
            log_probs[block] += np.einsum("ij,ij->i", *vectors)
        return np.minimum(log_probs, 0)

    def trained(
        self, contexts: np.ndarray, tokens: np.ndarray, lr: float
    ) -> "LogBilinear":
        """Return a copy of the model trained for one Adagrad epoch on the shuffled tokens.

        The last group is padded with tokens from the first so that no token is dropped.
        """
        model = replace(self, parameters=self.parameters.copy())
        order = np.random.default_rng(0).permutation(len(tokens))
        order = np.resize(order, len(order) + -len(order) % (NOISE_TOKENS + 1))
        contexts = contexts.take(order, axis=0)
        tokens = tokens[order]
        squared_grad_sum = np.ones_like(model.parameters)
        for batch in _block_slices(len(tokens), BATCH_TOKENS):
            gradient = model.gradient(contexts[batch], tokens[batch])
            squared_grad_sum += gradient * gradient
            gradient *= lr
            gradient /= np.sqrt(squared_grad_sum)
            np.add(model.parameters, gradient, out=model.parameters)
        return model

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the gradient of the noise-contrastive log-likelihood.

        Each token uses the other tokens in its group as noise samples. The input is shuffled, so
        these are draws from the unigram distribution, which therefore cancels out of the odds.
        """
        group_shape = (-1, NOISE_TOKENS + 1, self.n_dimensions)
        embedded = self._embedded(contexts)
        predicted = (embedded @ self.mixers).reshape(group_shape)
        targets = self.outputs.take(tokens, axis=0).reshape(group_shape)
        log_odds = predicted @ targets.transpose(0, 2, 1) - np.float32(
            np.log(NOISE_TOKENS)
        )
        labels = np.eye(NOISE_TOKENS + 1, dtype=np.float32)
        errors = (labels - 0.5) - 0.5 * np.tanh(0.5 * log_odds)
        grad_predicted = (errors @ targets).reshape(len(tokens), -1)
        grad_targets = errors.transpose(0, 2, 1) @ predicted
        return np.concatenate(
            [
                self._sum_by(
                    contexts, grad_predicted @ self.mixers.T, self.n_tokens + 1
                ),
                self._sum_by(tokens, grad_targets, self.n_tokens),
                embedded.T @ grad_predicted,
            ]
        )

    def _sum_by(
        self, tokens: np.ndarray, vectors: np.ndarray, n_rows: int
    ) -> np.ndarray:
        tokens, vectors = tokens.ravel().astype(np.intp), vectors.reshape(
            -1, self.n_dimensions
        )
        sums = [np.bincount(tokens, dimension, n_rows) for dimension in vectors.T]
        return np.array(sums, np.float32).T


def _block_slices(length: int, block_size: int) -> list[slice]:
    return [slice(start, start + block_size) for start in range(0, length, block_size)]
