"""NumPy kernels for SimHash: bitwise majority voting and tiled comparison of fingerprint blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lossrank.llm.batches import register_pickle_by_value

# Fingerprints per tile, chosen so the pairwise XOR of two tiles fits in the CPU cache.
TILE = 128

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def majority_bits(hash_lists: pa.ListArray) -> np.ndarray:
    """For each list of 64-bit hashes, return the bits that are set in more than half of them."""
    n_lists = len(hash_lists)
    lengths = hash_lists.value_lengths().to_numpy()
    hash_bytes = hash_lists.flatten().to_numpy().view(np.uint8).reshape(-1, 8)
    histogram_offsets = np.repeat(np.arange(n_lists) * 256, lengths)
    result = np.empty((n_lists, 8), np.uint8)
    for byte_index in range(8):
        histograms = np.bincount(
            histogram_offsets + hash_bytes[:, byte_index], minlength=n_lists * 256
        )
        bit_counts = histograms.reshape(n_lists, 256) @ _BYTE_TO_BITS
        result[:, byte_index] = np.packbits(2 * bit_counts > lengths[:, None])
    return result.view(np.int64).ravel()


def find_spanning_edges(
    blocks: list[np.ndarray], radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges connecting all fingerprints within Hamming distance ``radius``, in one block or across two.

    At most one edge is emitted per fingerprint, regardless of how many pairs match.
    """
    blocks = [block.view(np.uint64) for block in blocks]
    blocks = [block[np.lexsort((block, np.bitwise_count(block)))] for block in blocks]
    nodes = np.concatenate(blocks)
    roots = np.arange(len(nodes))
    for left, right in find_near_pairs(blocks[0], blocks[-1], radius):
        _union_sets(roots, left, right + len(nodes) - len(blocks[-1]))
    non_root_indices = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[non_root_indices].view(np.int64), nodes[roots[non_root_indices]].view(
        np.int64
    )


def find_near_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within Hamming distance ``radius``, for each candidate pair of tiles.

    Both inputs must be sorted by popcount. The popcount difference is a lower bound on the Hamming distance, so
    tiles whose popcounts differ by more than the radius are skipped.
    """
    left_popcounts = np.bitwise_count(left).astype(int)
    right_popcounts = np.bitwise_count(right).astype(int)
    for row in range(0, len(left), TILE):
        tile_popcounts = left_popcounts[row : row + TILE]
        start, end = np.searchsorted(
            right_popcounts,
            [tile_popcounts[0] - radius, tile_popcounts[-1] + radius + 1],
        )
        for column in range(row if left is right else start, end, TILE):
            distances = np.bitwise_count(
                left[row : row + TILE, None] ^ right[column : min(column + TILE, end)]
            )
            rows, columns = np.divmod(
                np.flatnonzero(distances <= radius), distances.shape[1]
            )
            yield rows + row, columns + column


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every node points to the minimum node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


register_pickle_by_value(__name__)
