"""MinHash LSH forest (Bawa, Condie and Ganesan, 2005) for candidate search at a target recall.

In each tree, a set's label is a string of MinHash digits, and the sets sorted by label are the
leaves of a prefix trie. Two sets with Jaccard similarity ``s`` share a prefix of ``k`` digits with
probability ``s ** k``. The search starts from full labels and visits the trees round-robin. Each
*step* shortens one tree's prefix by one digit. The search for a set stops at the first step where
even its least similar possible match is found with the target probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from claimcast.llm.words import HASH_BASE, mix64

DIGIT = np.dtype(">u2")
# Sets of at least this size can have a similarity at, or very close to, any threshold.
_LARGE_SET = 32


@dataclass(frozen=True)
class LSHForest:
    """LSH forest dimensions and search stopping criteria.

    A pair at ``threshold`` is found with probability ``recall``. Recall rises sharply with
    similarity: with the defaults, a pair at 0.9 is missed once in a billion.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 24
    depth: int = 8

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1], and the recall in (0, 1)"
            )
        self.steps_for(self.threshold)

    def steps_for(self, similarity: float) -> int:
        """Return the number of steps needed to reach the target recall at this similarity."""
        miss_probabilities = [1.0] * self.trees
        for step in range(self.trees * self.depth):
            dropped_digits, tree = divmod(step, self.trees)
            miss_probabilities[tree] = 1 - similarity ** (self.depth - dropped_digits)
            if math.prod(miss_probabilities) <= 1 - self.recall:
                return step + 1
        raise ValueError(f"{self.trees} trees cannot reach a recall of {self.recall}")

    def steps_by_size(self) -> np.ndarray:
        """Return step limits indexed by set size. The last entry applies to all larger sizes.

        Small sets have only a few possible similarity values, so their least similar match can lie
        above the threshold.
        """
        steps = [0]
        for size in range(1, _LARGE_SET):
            union_sizes = np.arange(size, int(size / self.threshold) + 2)
            similarities = np.arange(1, size + 1)[:, None] / union_sizes
            steps.append(
                self.steps_for(similarities[similarities >= self.threshold].min())
            )
        return np.array([*steps, self.steps_for(self.threshold)])

    def shortest_prefixes(self) -> list[int]:
        """Return the final prefix length in each tree visited by the longest search."""
        steps = self.steps_for(self.threshold)
        visited_trees = range(min(self.trees, steps))
        return [self.depth - (steps - 1 - tree) // self.trees for tree in visited_trees]

    def signatures(self, elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute concatenated per-tree labels for non-empty hash sets at offsets ``starts``."""
        values = (elements >> 32).astype(np.uint32) | 1
        factors = mix64(
            np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)
        ).astype(np.uint32)
        min_hashes = np.empty((len(starts), len(factors)), np.uint64)
        permuted = np.empty_like(values)
        for digit, factor in enumerate(factors | 1):
            np.multiply(values, factor, out=permuted)
            min_hashes[:, digit] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes).astype(DIGIT)

    def first_meetings(
        self, leaves: Leaves, steps_by_size: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of candidate pairs whose first collision occurs in their own cell.

        In sorted order, two leaves' longest common prefix (LCP) is the minimum adjacent LCP between
        them, so the scan widens one position at a time. Each pair is yielded in only one tree.
        """
        labels = leaves.signatures.reshape(-1, self.trees, self.depth)
        leaf_labels = labels[np.arange(len(labels)), leaves.trees]
        order = np.lexsort((*leaf_labels.T[::-1], leaves.cells))
        adjacent_lcp = (
            (leaf_labels[order[:-1]] == leaf_labels[order[1:]])
            .cumprod(axis=1)
            .sum(axis=1)
        )
        adjacent_lcp = np.r_[adjacent_lcp * (np.diff(leaves.cells[order]) == 0), 0]
        step_limits = steps_by_size.take(leaves.sizes, mode="clip")
        prefixes = _prefix_hashes(labels)
        tree_ids = np.arange(self.trees)

        positions = np.flatnonzero(adjacent_lcp)
        distance = 1
        lcp = adjacent_lcp[positions]
        while len(positions):
            left = order[positions]
            right = order[positions + distance]
            step = (self.depth - lcp) * self.trees + leaves.trees[left]
            is_candidate = step < np.minimum(step_limits[left], step_limits[right])
            is_candidate &= leaves.may_link(left, right, self.threshold)
            left = left[is_candidate, None]
            right = right[is_candidate, None]
            # Earlier trees take precedence at equal prefix length; later ones need a longer prefix.
            prefix_indices = tree_ids * (self.depth + 1) + (
                tree_ids >= leaves.trees[left]
            )
            prefix_indices = prefix_indices + lcp[is_candidate, None] - 1
            is_first = (
                prefixes[left, prefix_indices] != prefixes[right, prefix_indices]
            ).all(axis=1)
            yield left[is_first, 0], right[is_first, 0]
            lcp = np.minimum(lcp, adjacent_lcp[positions + distance])
            positions = positions[lcp > 0]
            lcp = lcp[lcp > 0]
            distance = distance + 1


@dataclass(frozen=True)
class Leaves:
    """Sets grouped into cells. A cell holds one block, or a pair of blocks, of a single subtree.

    ``sides`` is 0 in a single-block cell, and otherwise -1 or 1 depending on the block. Sets with
    the same id in ``cliques`` are known to be linked and are not compared.
    """

    cells: np.ndarray
    trees: np.ndarray
    sides: np.ndarray
    sizes: np.ndarray
    signatures: np.ndarray
    cliques: np.ndarray | None = None

    def may_link(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of the pairs that their cell must compare and that pass the size filter."""
        sizes = self.sizes[left], self.sizes[right]
        is_eligible = np.minimum(*sizes) / np.maximum(*sizes) >= threshold
        if self.cliques is not None:
            is_eligible &= self.cliques[left] != self.cliques[right]
        return is_eligible & (self.sides[left] == -self.sides[right])


def _prefix_hashes(labels: np.ndarray) -> np.ndarray:
    """Return a hash of each prefix per leaf and tree, followed by a sentinel unique to the leaf."""
    num_leaves, num_trees, depth = labels.shape
    hashes = np.empty((num_leaves, num_trees, depth + 1), np.uint64)
    powers = np.full(depth, HASH_BASE, np.uint64).cumprod()
    np.cumsum(labels * powers, axis=2, out=hashes[:, :, :depth])
    hashes[:, :, depth] = np.arange(num_leaves)[:, None]
    return hashes.reshape(num_leaves, -1)
