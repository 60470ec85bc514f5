"""Helpers for rebatching, tokenizing and hashing Arrow data inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate amount of text a task processes at a time, which bounds its memory usage.
CHUNK_BYTES = 2 << 20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i starts at `starts[i]` and has `counts[i]` values."""
    offsets = lengths_to_offsets(counts)
    return (
        np.repeat(starts - offsets[:-1] * step, counts) + np.arange(offsets[-1]) * step
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices that each total less than `limit`, excluding their last element."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `target_bytes` of `text`, never splitting a text."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by the integer `key`, so that no group spans two batches."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        keys = rows[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        pending = rows[last_group_start:]
        if last_group_start:
            yield rows[:last_group_start]
    if pending is not None:
        yield pending


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python strings or bytes, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Mix `values` into unsigned 64-bit `hashes`. Successive calls are order-sensitive."""
    mixed = (
        hashes ^ np.asarray(values).astype(np.uint64, copy=False)
    ) * _ODD_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


class Words(NamedTuple):
    """Dictionary-encoded words, where text i is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`.

    String operations run on the vocabulary, so each distinct word is processed only once.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy that uses `vocabulary`, dropping words that map to an empty string."""
        is_empty = pc.binary_length(vocabulary).to_numpy() == 0
        empty_indices = np.flatnonzero(is_empty.take(self.ids))
        offsets = self.offsets - np.searchsorted(empty_indices, self.offsets)
        return self._make((vocabulary, np.delete(self.ids, empty_indices), offsets))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    return Words(vocabulary, encoded.indices.to_numpy(), offsets).respelled(vocabulary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = to_object_array(strings.cast(pa.binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def lookup_indices(strings: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return each string's index in `value_set`, or `len(value_set)` if it is not found."""
    return (
        pc.index_in(strings, value_set=value_set).fill_null(len(value_set)).to_numpy()
    )


def remove_matches(vocabulary: pa.Array, pattern: str) -> pa.Array:
    """Remove all matches of `pattern`, which must match periods and commas but not letters."""
    trimmed = pc.ascii_rtrim(vocabulary, ".,")
    # The regex costs several times more than trimming, so run it only on the few words that need it.
    needs_regex = pc.invert(pc.utf8_is_alpha(trimmed))
    cleaned = pc.replace_substring_regex(trimmed.filter(needs_regex), pattern, "")
    return pc.replace_with_mask(trimmed, needs_regex, cleaned)
