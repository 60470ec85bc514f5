"""Sliding-window SimHash (Charikar, STOC 2002) and exact search by Hamming distance.

Search uses multi-index hashing (Norouzi et al., CVPR 2012). Two fingerprints within r bits of each
other differ by at most r // 4 bits in at least one of their four blocks. Each block is indexed
under all values within that distance, so one lookup per block finds every fingerprint within the
radius.
"""

import numpy as np

from waybook.llm.batches import slices_by_size, lengths_to_offsets

BITS = 64
BLOCKS = 4
BLOCK_VALUES = 1 << (BITS // BLOCKS)

# Chunk sizes that keep the working set in the CPU cache.
FEATURES_PER_STEP = 1 << 13
COMPARISONS_PER_STEP = 1 << 15


def simhash_windows(
    hashes: np.ndarray, weights: np.ndarray, windows: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Fingerprint windows of weighted features. `windows` maps each size to ascending starts.

    A bit is set if the features with that bit account for over half of the window's weight, which
    prefix sums give in constant time. The sums use counters just wide enough for a window's weight,
    packed several per machine word. This is safe because overflow cancels out on subtraction.
    """
    max_size = max(windows, default=1)
    cum_weights = lengths_to_offsets(weights)
    window_weights = {
        size: cum_weights[starts + size] - cum_weights[starts]
        for size, starts in windows.items()
    }
    result = {
        size: np.empty(len(starts), np.uint64) for size, starts in windows.items()
    }
    counter_dtype = np.min_scalar_type(max_size * int(weights.max(initial=1)))
    chunk_size = max(FEATURES_PER_STEP, max_size)
    for chunk_start in range(0, len(hashes), chunk_size):
        chunk = slice(chunk_start, chunk_start + chunk_size + max_size)
        bits = np.unpackbits(hashes[chunk].view(np.uint8)).reshape(-1, BITS)
        votes = np.zeros((len(bits) + 1, BITS), counter_dtype)
        np.multiply(bits, weights[chunk].astype(counter_dtype)[:, None], out=votes[1:])
        cum_votes = np.cumsum(votes.view(np.uint64), axis=0)
        for size, all_starts in windows.items():
            window_slice = slice(
                *np.searchsorted(all_starts, [chunk_start, chunk_start + chunk_size])
            )
            starts = all_starts[window_slice] - chunk_start
            window_votes = (
                cum_votes.take(starts + size, axis=0) - cum_votes.take(starts, axis=0)
            ).view(counter_dtype)
            half_weights = (window_weights[size][window_slice] // 2).astype(
                counter_dtype
            )
            result[size][window_slice] = np.packbits(
                window_votes > half_weights[:, None]
            ).view(np.uint64)
    return result


class HammingIndex:
    """Index for finding all `fingerprints` within Hamming distance `radius` of a query."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        self._tables = []
        for block in _blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = lengths_to_offsets(
                np.bincount(keys, minlength=BLOCK_VALUES)
            ).astype(np.int32)
            self._tables.append((offsets, postings))

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return all matches as a (2, n) array of query indices and fingerprint indices."""
        matches = [np.zeros((2, 0), np.int64)]
        for block, (offsets, postings) in zip(
            _blocks(queries).astype(np.intp, "C"), self._tables
        ):
            starts = offsets.take(block)
            counts = offsets.take(block + 1) - starts
            for chunk in slices_by_size(counts, COMPARISONS_PER_STEP):
                query_indices = np.repeat(
                    np.arange(chunk.stop - chunk.start), counts[chunk]
                )
                shifts = starts[chunk] - lengths_to_offsets(counts[chunk])[:-1]
                candidates = postings.take(
                    shifts.take(query_indices) + np.arange(len(query_indices))
                )
                diff_bits = queries[chunk].take(
                    query_indices
                ) ^ self._fingerprints.take(candidates)
                hits = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                matches.append(
                    np.stack([query_indices[hits] + chunk.start, candidates[hits]])
                )
        return np.unique(np.hstack(matches), axis=1)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
