"""Character 4-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Each n-gram packs four 16-bit symbols into one integer, with the last symbol in the highest bits.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgen.llm.batches import get_bytes_and_offsets, lengths_to_offsets
from fleetgen.llm.hashing import (
    SortedHashIndex,
    mix64,
    sliding_uint64_view,
    append_trailing_space,
)

ORDER = 4
SYMBOL_BITS = 16
N_SYMBOLS = 1 << SYMBOL_BITS


def char_to_symbol(char: str) -> int:
    """Map a letter to a case-insensitive symbol, else 0. The rarest scripts share symbols."""
    return 1 + (ord(char.lower()[0]) - 1) % (N_SYMBOLS - 1) if char.isalpha() else 0


def character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per letter and per word end, and the offsets of each text's n-grams."""
    padded = append_trailing_space(texts)
    codepoints = np.frombuffer(
        str(get_bytes_and_offsets(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    codepoints = codepoints.astype(np.intp)
    char_counts = np.bincount(codepoints, minlength=1)
    symbols = np.zeros(len(char_counts), "<u2")
    symbols[char_counts > 0] = [
        char_to_symbol(chr(cp)) for cp in np.flatnonzero(char_counts)
    ]
    symbols = symbols[codepoints]
    keep_mask = symbols > 0
    keep_mask[1:] |= symbols[:-1] > 0
    text_starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())[:-1]
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, text_starts, dtype=np.int64)
    )
    left_padding = np.zeros(ORDER - 1, symbols.dtype)
    ngrams = sliding_uint64_view(
        np.concatenate([left_padding, symbols[keep_mask]])
    ).copy()
    for length in range(1, ORDER):
        previous_text_mask = np.uint64((1 << SYMBOL_BITS * (ORDER - length)) - 1)
        ngrams[offsets[:-1] + length - 1] &= ~previous_text_mask
    return ngrams[: offsets[-1]], offsets


class HashLookupTable:
    """A vectorised key-value lookup, sorted by key hash, with a default for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = mix64(keys)
        order = np.argsort(hashes)
        self._hashes = SortedHashIndex(hashes[order])
        self._values = np.append(values[order], default).astype(np.float32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._hashes.find(mix64(keys))]


class CharacterModel:
    """A Kneser-Ney model of one language, built from its distinct n-grams and their counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self._levels = {}
        for order in range(ORDER, 0, -1):
            n_singletons = np.sum(counts == 1)
            n_doubletons = np.sum(counts == 2)
            discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
            contexts, context_idx = np.unique(
                _context(ngrams, order), return_inverse=True
            )
            totals = np.bincount(context_idx, counts)
            self._levels[order] = (
                HashLookupTable(
                    ngrams, (counts - discount) / totals[context_idx], default=0
                ),
                HashLookupTable(
                    contexts, discount * np.bincount(context_idx) / totals, default=1
                ),
            )
            # Lower orders use continuation counts: the number of distinct preceding symbols.
            ngrams, counts = np.unique(
                ngrams >> np.uint64(SYMBOL_BITS), return_counts=True
            )

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given the previous three."""
        probability = np.full(len(ngrams), 1 / N_SYMBOLS)
        for order in range(1, ORDER + 1):
            discounted, backoff = self._levels[order]
            suffix = ngrams >> np.uint64(SYMBOL_BITS * (ORDER - order))
            probability = (
                discounted[suffix] + backoff[_context(suffix, order)] * probability
            )
        return probability


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)
