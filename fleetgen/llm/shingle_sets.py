"""Word shingle sets as sorted arrays of 64-bit hashes, and pairwise comparison of small groups."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from fleetgen.llm.batches import iter_text_slices
from fleetgen.llm.hashing import GOLDEN_RATIO_64, mix64, word_hashes
from fleetgen.operators.graph import label_local_components

# Shingles per matrix operation, which bounds memory use regardless of text length.
_STEP = 2048


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text.

    A text with fewer than ``n_words`` words has one shingle; a text with no words has none.
    """
    for rows in iter_text_slices(texts):
        words, offsets = word_hashes(texts[rows])
        padded = np.insert(words, np.repeat(offsets[1:], n_words), 0)
        rolling_hashes = padded[:-n_words]
        for shift in range(1, n_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64 + padded[shift : shift - n_words]
            )
        shingles = mix64(rolling_hashes)
        starts = offsets[:-1] + n_words * np.arange(len(offsets) - 1)
        for start, length in zip(
            starts.tolist(), np.diff(offsets).tolist(), strict=True
        ):
            doc_hashes = np.sort(
                shingles[start : start + min(length, max(length - n_words + 1, 1))]
            )
            yield np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )


def iter_node_shingle_sets(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[tuple[object, dict[int, np.ndarray]]]:
    """Yield each ``node`` with its shingle sets by ``member``. Input must be grouped by node."""

    def iter_member_rows() -> Iterator[tuple]:
        for batch in batches:
            sets = shingle_sets(batch["text"], n_words)
            yield from zip(
                batch["node"].to_pylist(),
                batch["member"].to_pylist(),
                sets,
                strict=True,
            )

    for node, node_rows in groupby(iter_member_rows(), itemgetter(0)):
        yield node, {member: shingles for _, member, shingles in node_rows}


class MinHasher:
    """Compute MinHash signatures. Each token is the low 16 bits of one permutation's minimum."""

    def __init__(self, n_tokens: int):
        self._multipliers = (
            mix64(np.arange(1, n_tokens + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )

    def signature(self, shingles: np.ndarray) -> bytes:
        min_hashes = np.full(len(self._multipliers), 2**32 - 1, np.uint32)
        shingles32 = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(shingles32), _STEP):
            min_hashes = np.minimum(
                min_hashes,
                (shingles32[start : start + _STEP] * self._multipliers).min(axis=0),
            )
        return min_hashes.astype("<u2").tobytes()


def count_signature_matches(signatures: Sequence[bytes]) -> np.ndarray:
    """Count the matching tokens for every pair of signatures."""
    tokens = np.frombuffer(b"".join(signatures), "<u2").reshape(len(signatures), -1)
    return (tokens[:, None] == tokens).sum(axis=2)


def pairwise_overlap_sizes(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes for every pair of sets."""
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_shared = ~(is_boundary[:-1] & is_boundary[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_boundary[:-1][is_shared]) - 1
    n_columns = columns[-1] + 1 if len(columns) else 0

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, _STEP):
        block = slice(*np.searchsorted(columns, [start, start + _STEP]))
        incidence = np.zeros((len(sets), min(_STEP, n_columns - start)), np.float32)
        incidence[set_ids[block], columns[block] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection_sizes, sizes)
    return intersection_sizes, sizes[:, None] + sizes - intersection_sizes


def find_connected_groups(
    members: Sequence[int], adjacency: np.ndarray
) -> list[list[int]]:
    """Return the non-singleton connected components, each sorted, of an undirected graph."""
    groups = {}
    for label, member in zip(
        label_local_components(adjacency).tolist(), members, strict=True
    ):
        groups.setdefault(label, set()).add(member)
    return [sorted(group) for group in groups.values() if len(group) > 1]


def group_by_jaccard(
    sets: Mapping[int, np.ndarray], threshold: Fraction
) -> list[list[int]]:
    """Return the groups of members connected by a Jaccard similarity of at least ``threshold``."""
    intersection_sizes, union_sizes = pairwise_overlap_sizes(list(sets.values()))
    adjacency = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return find_connected_groups(list(sets), adjacency)
