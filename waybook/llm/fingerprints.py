"""Order MinHash fingerprints (Marçais et al., Bioinformatics 2019) using only Spark SQL functions.

Each k-mer is tagged with its occurrence number, so repeated k-mers count separately. The first few
tagged k-mers under a random permutation are selected, restored to text order, and hashed as a
tuple. Two texts produce the same hash only if they contain those k-mers in the same order, so
similarity decreases with edit distance, including when passages are moved.

The permutations come from reading a single hash ring at different starting points. Each is
uniformly random on its own, and together they cost one sort plus one binary search per permutation.
"""

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

from waybook.llm.columns import (
    partition_point,
    let,
    literal_array,
    text_column,
    extract_words,
)

# Pack a hash and a position into one long so that sorting by hash retains the position. This many
# bits can index every word in the largest string Spark supports.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def order_minhash(
    text: Column | str,
    k: int = 2,
    tuple_size: int = 2,
    length: int = 64,
    unit: str = "word",
    seed: int = 0,
) -> Column:
    """Compute a whole-text signature of `length` integers, each a hash of `tuple_size` k-mers.

    A k-mer is `k` consecutive units ("word" or "character"). A shorter text forms a single k-mer.
    Null and empty texts have the same signature, as do whitespace-only texts in word mode. Runs
    per row in O(n log n) of the text length and requires no shuffle.
    """
    if min(k, tuple_size, length) < 1 or unit not in ("word", "character"):
        raise ValueError('sizes must be positive, and the unit "word" or "character"')
    tokens = (
        extract_words(text_column(text))
        if unit == "word"
        else F.split(text_column(text), "")
    )
    rng = random.Random(seed)
    start_hashes = [
        _reserve_position_bits(rng.getrandbits(64) - 2**63) for _ in range(length)
    ]

    def build_signature(kmers: Column) -> Column:
        return let(
            _build_hash_ring(kmers, seed),
            lambda ring: F.transform(
                literal_array(start_hashes, "BIGINT"),
                lambda start_hash: _tuple_hash(kmers, ring, start_hash, tuple_size),
            ),
        )

    return let(
        let(tokens, lambda token_array: _kmer_hashes(token_array, k)), build_signature
    )


def signature_similarity(signature: Column | str, other: Column | str) -> Column:
    """Return the fraction of positions at which two signatures match, from 0 to 1."""
    matches = F.filter(
        F.zip_with(signature, other, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return F.size(matches) / F.size(signature)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per integer."""
    digits = F.transform(
        signature, lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")
    )
    return F.array_join(digits, "")


def _kmer_hashes(tokens: Column, k: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0)))
    return F.transform(
        starts, lambda start: F.xxhash64(*(F.get(tokens, start + i) for i in range(k)))
    )


def _build_hash_ring(kmers: Column, seed: int) -> Column:
    """Return sorted packed (hash, position) entries, hashing each k-mer with its occurrence number."""

    def build_ring(sorted_kmers: Column) -> Column:
        def rehash(entry: Column, index: Column) -> Column:
            kmer = _reserve_position_bits(entry)
            is_duplicate = F.get(sorted_kmers, index - 1) >= kmer
            occurrence = index - partition_point(
                sorted_kmers, lambda other: other < kmer
            )
            occurrence_hash = F.xxhash64(
                F.lit(seed), kmer, F.when(is_duplicate, occurrence).otherwise(0)
            )
            return _reserve_position_bits(occurrence_hash) + entry.bitwiseAND(
                _POSITION_MASK
            )

        return F.sort_array(F.transform(sorted_kmers, rehash))

    return let(
        F.sort_array(
            F.transform(kmers, lambda kmer, pos: _reserve_position_bits(kmer) + pos)
        ),
        build_ring,
    )


def _tuple_hash(
    kmers: Column, ring: Column, start_hash: Column, tuple_size: int
) -> Column:
    """Select the k-mers that follow `start_hash` on the ring and hash them in text order."""

    def select_positions(start: Column) -> Column:
        ring_indices = F.sequence(
            start, start + F.least(F.lit(tuple_size), F.size(ring)) - 1
        )
        return F.transform(
            ring_indices,
            lambda i: F.get(ring, i % F.size(ring)).bitwiseAND(_POSITION_MASK),
        )

    positions = let(
        partition_point(ring, lambda entry: entry < start_hash), select_positions
    )
    return F.hash(
        F.transform(F.sort_array(positions), lambda pos: F.get(kmers, pos.cast("int")))
    )


def _reserve_position_bits(value: Column | int) -> Column | int:
    """Clear the low bits of `value` so they can store a position."""
    return (
        value & ~_POSITION_MASK
        if isinstance(value, int)
        else value.bitwiseAND(~_POSITION_MASK)
    )
