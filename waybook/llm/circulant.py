"""Circulant MinHash sketches of word shingle sets (Li and Li, ICML 2022).

Standard MinHash needs one permutation per signature coordinate. Here an initial permutation is
applied to the shingles, and a second one, circularly shifted by k, gives coordinate k. A shingle's
coordinates form a window of the second permutation, and a signature is their element-wise minimum.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from waybook.llm.batches import combine_hashes, hash_strings, split_words

UNIVERSE_SIZE = 1 << 20
PARITY_BITS = 2048

# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
MAX_MISS_PROBABILITY = 1e-5

SKETCH_SCHEMA = (
    "id BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>, parity BINARY"
)

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters.

    Two sets with Jaccard similarity s share no band with probability (1 - s**rows)**bands.
    With the defaults, that is 3e-6 at s = 0.8 and 7e-9 at s = 0.85.
    """

    bands: int = 32
    rows: int = 5
    seed: int = 0

    @classmethod
    def for_threshold(cls, threshold: float) -> "Banding":
        """Return the defaults, or more and shorter bands if needed to meet `MAX_MISS_PROBABILITY`."""
        for rows in range(cls.rows, 0, -1):
            band_match_prob = min(threshold**rows, 1 - MAX_MISS_PROBABILITY)
            bands = max(
                cls.bands,
                math.ceil(
                    math.log(MAX_MISS_PROBABILITY) / math.log1p(-band_match_prob)
                ),
            )
            if bands * rows <= cls.bands * cls.rows:
                break
        return cls(bands, rows)

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial and circulant permutations, the latter padded to wrap around."""
        rng = np.random.default_rng(self.seed)
        initial_perm, circulant_perm = (
            rng.permutation(UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        return initial_perm, np.resize(
            circulant_perm, UNIVERSE_SIZE + self.bands * self.rows - 1
        )


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the set of `width`-word shingles. Shorter texts give one shingle, blank texts none."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def minhash_signature(
    hashes: np.ndarray, initial_perm: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the minimum permuted value of `hashes` for each shift of the circulant permutation."""
    indices = initial_perm[hashes.view(np.int64) & (UNIVERSE_SIZE - 1)]
    signature = np.full(windows.shape[1], UNIVERSE_SIZE, np.int32)
    for start in range(0, len(indices), _SHINGLES_PER_STEP):
        chunk = windows[indices[start : start + _SHINGLES_PER_STEP]]
        np.minimum(signature, chunk.min(axis=0), out=signature)
    return signature


def compute_sketches(
    batch: pa.RecordBatch,
    width: int,
    banding: Banding,
    permutations: tuple[np.ndarray, np.ndarray],
) -> pa.RecordBatch:
    """Compute each text's shingle count, digest, LSH buckets and parity bitmap (`SKETCH_SCHEMA`).

    Each shingle flips one bit of the bitmap. Shared shingles flip the same bits, so the Hamming
    distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2020).
    """
    initial_perm, circulant_perm = permutations
    windows = sliding_window_view(circulant_perm, banding.bands * banding.rows)
    sizes = []
    digests = []
    signatures = []
    parities = []
    for hashes in shingle_hashes(batch["text"], width):
        sizes.append(len(hashes))
        digests.append(xxhash.xxh3_128_digest(hashes))
        signatures.append(minhash_signature(hashes, initial_perm, windows))
        bits = (hashes >> np.uint64(32)).view(np.int64) % PARITY_BITS
        parities.append(
            np.packbits(np.bincount(bits, minlength=PARITY_BITS) & 1).tobytes()
        )
    banded = np.reshape(signatures, (len(batch), banding.bands, banding.rows))
    buckets = combine_hashes(np.arange(banding.bands, dtype=np.uint64), 1 << 62)
    for row in range(banding.rows):
        buckets = combine_hashes(buckets, banded[:, :, row])
    offsets = pa.array(np.arange(len(batch) + 1) * banding.bands, pa.int32())
    bucket_lists = pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel())
    names = ["id", "size", "digest", "buckets", "parity"]
    return pa.record_batch([batch["id"], sizes, digests, bucket_lists, parities], names)


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `shingle_set`."""
    words = split_words(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    hashes_by_width = [np.zeros(len(word_hashes) + 1, np.uint64)]
    for offset in range(width):
        hashes_by_width.append(
            combine_hashes(hashes_by_width[-1][:-1], word_hashes[offset:])
        )
    result = []
    for start, length in zip(words.offsets.tolist(), words.lengths.tolist()):
        num_shingles = max(length - width + 1, min(length, 1))
        hashes = np.sort(
            hashes_by_width[min(width, length)][start : start + num_shingles]
        )
        result.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
    return result
