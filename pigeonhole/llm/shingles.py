"""Word shingling, MinHash signatures and exact Jaccard clustering for small groups of sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import xxhash

from pigeonhole.session import register_pickle_by_value

register_pickle_by_value(__name__)

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_PRODUCT = 2048


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Return the distinct ``width``-word shingles of a text as sorted 64-bit hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words has one shingle, and a text with no words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - width + 1, 1)
    shingles = hashes[:count]
    for offset in range(1, min(width, len(words))):
        shingles = shingles * _WORD_HASH_MULTIPLIER + hashes[offset : offset + count]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def generate_permutations(count: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each defining a permutation of the 32-bit integers."""
    return np.random.default_rng(seed).integers(
        0, 2**32, (count, 1), np.uint32
    ) | np.uint32(1)


def compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return a set's MinHash signature. Agreement between signatures estimates Jaccard similarity."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_PRODUCT):
        permuted = multipliers * hashes[start : start + _SHINGLES_PER_PRODUCT]
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def find_clusters(
    count: int, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Yield the connected components of size two or more in a graph of ``count`` nodes.

    ``is_linked(node, others)`` returns a mask of the node's neighbours in ``others``. Nodes that
    are already connected are not compared, so a cluster of near-duplicates takes linear time.
    """
    unvisited = np.arange(count)
    while len(unvisited) > 1:
        cluster = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for node in cluster:
            mask = is_linked(node, unvisited)
            cluster.extend(unvisited[mask].tolist())
            unvisited = unvisited[~mask]
            if not len(unvisited):
                break
        if len(cluster) > 1:
            yield cluster


def cluster_by_jaccard(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[list[int]]:
    """Cluster sets linked by Jaccard similarity >= ``threshold``. All sets must be non-empty."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    # A shingle that occurs in only one set cannot contribute to an intersection.
    shared = [
        ids[doc_freqs[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    shared_sizes = np.array([len(ids) for ids in shared])
    in_current_set = np.zeros(len(doc_freqs), bool)

    def meets_threshold(
        intersection: np.ndarray, node: int, others: np.ndarray
    ) -> np.ndarray:
        union = sizes[node] + sizes[others] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    def is_linked(node: int, others: np.ndarray) -> np.ndarray:
        mask = meets_threshold(
            np.minimum(shared_sizes[node], shared_sizes[others]), node, others
        )
        if len(candidates := others[mask]):
            in_current_set[shared[node]] = True
            hits = in_current_set[
                np.concatenate([shared[candidate] for candidate in candidates])
            ]
            in_current_set[shared[node]] = False
            offsets = np.cumsum(shared_sizes[candidates]) - shared_sizes[candidates]
            mask[mask] = meets_threshold(
                np.add.reduceat(hits, offsets, dtype=np.int64), node, candidates
            )
        return mask

    return find_clusters(len(sets), is_linked)
