"""SimHash fingerprints of windows, and multi-index search within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from claimcast.llm.batches import lengths_to_offsets, find_matching_indices

BITS, BLOCKS = 64, 4
_BLOCK_BITS = BITS // BLOCKS
_PROBES_PER_BATCH = 1 << 19


def compute_fingerprints(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash fingerprint by a weighted majority vote on each bit.

    Prefix sums make the cost independent of window length and overlap.
    """
    num_offsets = len(hashes) + 1
    coverage_deltas = np.bincount(starts, minlength=num_offsets) - np.bincount(
        stops, minlength=num_offsets
    )
    is_covered = coverage_deltas.cumsum()[:-1] > 0
    hashes = hashes[is_covered]
    weights = weights[is_covered]
    offsets = lengths_to_offsets(is_covered)
    starts, stops, fingerprints = (
        offsets[starts],
        offsets[stops],
        np.zeros(len(starts), np.uint64),
    )
    for bit in range(BITS):
        votes = lengths_to_offsets(np.where(hashes >> bit & 1, weights, -weights))
        fingerprints |= (votes[stops] > votes[starts]).astype(np.uint64) << bit
    return fingerprints


class HammingIndex:
    """Multi-index hashing over grouped fingerprints (Norouzi, Punjani and Fleet, 2012).

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // BLOCKS`` bits
    in at least one block, so probing every block with all such bit flips finds every match.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self._prints, self._radius = fingerprints, radius
        keys = _block_keys(fingerprints, groups).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = order // BLOCKS
        self._flips = np.flatnonzero(
            np.bitwise_count(np.arange(1 << _BLOCK_BITS)) <= radius // BLOCKS
        )
        self._occupied = np.zeros(BLOCKS << _BLOCK_BITS, bool)
        self._occupied[keys % len(self._occupied)] = True

    def search(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield distinct (query index, match index) pairs in the same group and within the radius."""
        batch_size = max(1, _PROBES_PER_BATCH // (BLOCKS * len(self._flips)))
        for start in range(0, len(fingerprints), batch_size):
            batch_slice = slice(start, start + batch_size)
            probes = (
                _block_keys(fingerprints[batch_slice], groups[batch_slice])[:, :, None]
                ^ self._flips
            ).ravel()
            candidate_probes = np.flatnonzero(
                self._occupied[probes & len(self._occupied) - 1]
            )
            probe_indices, key_indices = find_matching_indices(
                probes[candidate_probes], self._keys
            )
            queries = start + candidate_probes[probe_indices] // (
                BLOCKS * len(self._flips)
            )
            candidates = self._owners[key_indices]
            within_radius = (
                np.bitwise_count(fingerprints[queries] ^ self._prints[candidates])
                <= self._radius
            )
            yield from dict.fromkeys(
                zip(queries[within_radius].tolist(), candidates[within_radius].tolist())
            )


def _block_keys(fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
    values = fingerprints.view(f"u{_BLOCK_BITS // 8}").reshape(-1, BLOCKS)
    return (groups[:, None] * BLOCKS + np.arange(BLOCKS)) << _BLOCK_BITS | values
