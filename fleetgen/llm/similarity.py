"""Near-duplicate similarity settings and the LSH search parameters derived from them."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

# Each level below the roots samples from its own MinHash tokens, so no path uses a token twice.
LEVELS = 6
TOKENS_PER_LEVEL = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their shingle sets reaches ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. ``leaf_size`` limits how many members a task compares at once, without
    dropping any links.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 200

    def __post_init__(self):
        if not (0.25 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must lie in [0.25, 1] and recall between 0 and 1."
            )
        if self.shingle_words < 1 or self.leaf_size < 2:
            raise ValueError("A shingle needs a word, and a leaf room for two members.")

    @property
    def least_share(self) -> Fraction:
        """The threshold as a fraction, so similarity checks can use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def n_branches(self) -> int:
        """The branching factor at which a linked pair is expected to share 1.5 or more children."""
        return math.ceil(1.5 / self.threshold)

    @property
    def n_trees(self) -> int:
        """The number of trees needed to miss a pair with probability at most ``(1 - recall) / 2``."""
        survival_prob = 1.0
        for _ in range(LEVELS):
            survival_prob = 1 - (1 - self.threshold * survival_prob) ** self.n_branches
        miss_prob = 1 - self.threshold**2 * survival_prob
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def n_tokens(self) -> int:
        return 2 * self.n_trees + LEVELS * TOKENS_PER_LEVEL

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching signature tokens for a candidate pair.

        A linked pair falls below it with probability at most ``(1 - recall) / 2``, the half of the
        false-negative budget not used by ``n_trees``.
        """
        n, p = self.n_tokens, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(prob <= (1 - self.recall) / 2 for prob in binomial_cdf)
