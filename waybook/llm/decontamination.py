"""Detect benchmark contamination, including reformatted, edited, interrupted and partial copies.

Each document is scanned with sliding windows of roughly the item length, and each window's SimHash
is looked up in an index of item windows. Candidates are verified by the weighted Jaccard similarity
between the item's shingles and those of the document span of the same length.

Items of similar length share a window size no larger than their own length, and every window of an
item is indexed. Document windows can therefore use a stride of several words, and a verbatim copy
still aligns with an indexed window. Words common to many items, such as question boilerplate, are
down-weighted.

The SimHash lookup finds verbatim copies quickly, but edits can push a copy beyond any Hamming
radius. A text that contains enough of an item's shingles but has no exact match yet is therefore
compared with that item at every word offset, so detection depends on neither the radius nor the
stride. If no span is similar enough, the item still matches when a wider span contains enough of
its shingles.

Large benchmarks are searched in blocks. To avoid a full corpus scan per block, a single prefilter
pass first drops the texts that provably contain no item from any block.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybook.llm.batches import (
    Words,
    combine_hashes,
    slices_by_size,
    hash_strings,
    lengths_to_offsets,
    rebatch_by_bytes,
    lookup_indices,
    concat_ranges,
    split_words,
    remove_matches,
)
from waybook.llm.columns import id_column, let, text_column, extract_words
from waybook.llm.screening import Shingles, filter_candidate_texts
from waybook.llm.simhash import COMPARISONS_PER_STEP, HammingIndex, simhash_windows
from waybook.operators.frames import union_by_name
from waybook.operators.joins import broadcast_if_few
from waybook.sources.scratch import checkpoint

# Limits the broadcast size. Larger benchmarks are split into blocks of roughly this size.
BLOCK_BYTES = 512 << 10

# IDF weight cap. A word in most items has weight 1, plus 1 each time its item frequency halves.
MAX_WEIGHT = 8

# Size of the prefilter bitmap, which lets most text shingles skip the search in a block's index.
_PREFILTER_SIZE = 1 << 22

_HITS_SCHEMA = "doc_id BIGINT, text_hash BIGINT, item_id BIGINT, similarity DOUBLE, first_word BIGINT"


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for benchmark leaks.

    A span matches if its similarity over shingles of `width` words is at least `threshold`. Spans
    with a window whose 64-bit SimHash is within Hamming distance `radius` are checked first. Items
    shorter than `min_words` words are treated as common phrases and only match an entire document.

    A partially quoted or interrupted item matches if a span of `spread` times its length contains
    at least a `threshold` fraction of its shingle weight.

    An item longer than `passage_words` words also matches through any of its passages of that
    length. Passages overlap by half, so a quotation 1.5 times that length is always found. Set it
    to None to match whole items only.
    """

    threshold: float = 0.6
    radius: int = 11
    width: int = 3
    min_words: int = 5
    passage_words: int | None = 64
    spread: int = 3

    def widened(self, num_shingles: int) -> int:
        """Return the shingle count of a span `spread` times as long as one with `num_shingles`."""
        return self.spread * (num_shingles + self.width - 1) - self.width + 1


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the `benchmark` items (`item_id`, `text`) in each row of `docs` (`doc_id`, `text`).

    Returns `doc_id`, `contaminated` and `leaks`, a sorted array with each matched item's `item_id`,
    best `similarity`, and the `first_word` of that match (the earliest on ties). Words are split on
    whitespace, case-folded and stripped to letters and digits. The similarity is the Jaccard
    similarity if that reaches the threshold, and otherwise the fraction of the item contained.

    Null or empty documents and items never match. Null ids are treated like any other id. Duplicate
    document rows each get a result, while duplicate items count once. Either DataFrame may be
    empty.
    """
    leaks = _leaks_by_document(docs, benchmark, matching, block_bytes)
    empty_leaks = F.array().cast(leaks.schema["leaks"].dataType)
    return (
        _with_row_key(docs)
        .select("key")
        .join(leaks, "key", "left")
        .select(
            "key.doc_id",
            F.col("leaks").isNotNull().alias("contaminated"),
            F.coalesce("leaks", empty_leaks).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` in which `find_leaks` finds no leaks, keeping all columns."""
    contaminated_keys = _leaks_by_document(
        docs, benchmark, matching, BLOCK_BYTES
    ).select("key")
    return (
        _with_row_key(docs)
        .join(broadcast_if_few(contaminated_keys), "key", "anti")
        .select("row.*")
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct, with a join `key` that separates texts sharing an id."""
    key = F.struct(
        id_column("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def _leaks_by_document(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig, block_bytes: int
) -> DataFrame:
    if not 1 <= matching.width <= matching.min_words or not 0 < matching.threshold <= 1:
        raise ValueError(
            "the width must be from 1 to min_words, and the threshold up to 1"
        )
    if matching.spread < 1:
        raise ValueError("the spread must be at least 1")
    texts = _with_row_key(docs).select("key.*", text_column("row.text").alias("text"))
    items = benchmark.select(
        id_column("item_id").alias("item_id"), text_column("text").alias("text")
    )
    weights = _word_weights(items.distinct())
    if matching.passage_words is not None:
        if matching.passage_words < max(2, matching.min_words):
            raise ValueError(
                "a passage must have at least two words, and at least min_words"
            )
        items = items.withColumn(
            "text", F.explode(_text_and_passages("text", matching.passage_words))
        )
    items = checkpoint(items.distinct())
    num_blocks = (
        1
        + (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) // block_bytes
    )
    if num_blocks > 1:
        shingle_fn = functools.partial(
            _build_shingles, weights=weights, width=matching.width
        )
        texts = filter_candidate_texts(
            texts, items, shingle_fn, matching.threshold, matching.widened
        )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    hits = union_by_name(
        _search(texts, items.filter(block_id == block).toArrow(), weights, matching)
        for block in range(num_blocks)
    )
    best_match = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliness"))
    ).alias("best")
    leak = F.struct(
        "item_id", "best.similarity", (-F.col("best.earliness")).alias("first_word")
    )
    return (
        hits.groupBy(F.struct("doc_id", "text_hash").alias("key"), "item_id")
        .agg(best_match)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(leak)).alias("leaks"))
    )


def _text_and_passages(text: str, length: int) -> Column:
    """Return the text and, if it exceeds `length` words, half-overlapping passages of that size."""

    def build_passages(words: Column) -> Column:
        last_start = F.size(words) - length + 1
        starts = F.array_append(
            F.sequence(F.lit(1), F.greatest(last_start, F.lit(1)), stride), last_start
        )
        passages = F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, length), " ")
        )
        return F.when(last_start > 1, F.array_append(passages, F.col(text))).otherwise(
            F.array(text)
        )

    stride = F.lit(length // 2)
    return let(
        F.filter(extract_words(F.col(text)), lambda word: word.rlike(r"[\p{L}\p{N}]")),
        build_passages,
    )


class _WordWeights(NamedTuple):
    """Word weights keyed by hash. The last entry of `values` is the default for unlisted words."""

    hashes: pa.Array
    values: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[lookup_indices(pa.array(hashes.view(np.int64)), self.hashes)]


def _word_weights(items: DataFrame) -> _WordWeights:
    """Compute IDF weights over all items. Only words above a fixed item frequency need an entry."""

    def distinct_words_per_item(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in (
            _normalize_words(batch["text"]) for batch in rebatch_by_bytes(batches)
        ):
            hashes = hash_strings(words.vocabulary).view(np.int64)[words.ids]
            item_indices = np.repeat(np.arange(len(words.lengths)), words.lengths)
            yield pa.record_batch(
                {"word": np.unique([hashes, item_indices], axis=1)[0]}
            )

    num_items = items.count()
    max_weight = min(MAX_WEIGHT, max(1, ((num_items + 1) // 2).bit_length()))
    counts = (
        items.mapInArrow(distinct_words_per_item, "word BIGINT").groupBy("word").count()
    )
    weighted = counts.selectExpr(
        "word", f"length(bin({num_items + 1} DIV (count + 1))) AS weight"
    )
    common_words = weighted.filter(F.col("weight") < max_weight).toArrow()
    return _WordWeights(
        common_words["word"].combine_chunks(),
        np.append(common_words["weight"], max_weight),
    )


def _search(
    texts: DataFrame, items: pa.Table, weights: _WordWeights, matching: MatchConfig
) -> DataFrame:
    """Scan the texts for one block of items, unpersisting its broadcast before the next block."""
    items_broadcast = texts.sparkSession.sparkContext.broadcast(items)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in rebatch_by_bytes(batches):
            index = index or _ItemIndex(
                items_broadcast.value["text"].combine_chunks(), weights, matching
            )
            if hits := list(index.hits(batch["text"])):
                rows, item_indices, similarities, first_words = map(list, zip(*hits))
                item_ids = (
                    items_broadcast.value["item_id"].take(item_indices).combine_chunks()
                )
                keys = batch.select(["doc_id", "text_hash"]).take(rows)
                names = [*keys.column_names, "item_id", "similarity", "first_word"]
                yield pa.record_batch(
                    [*keys.columns, item_ids, similarities, first_words], names
                )

    hits = checkpoint(texts.mapInArrow(search_partition, _HITS_SCHEMA))
    items_broadcast.unpersist()
    return hits


class _ItemIndex:
    """Index over one block of items: SimHash windows grouped by size, plus the items' shingles."""

    def __init__(self, texts: pa.Array, weights: _WordWeights, matching: MatchConfig):
        self._matching = matching
        self._weights_of = weights.of
        words = _normalize_words(texts)
        self._offsets = words.offsets
        lengths = words.lengths
        self._hashes = hash_strings(words.vocabulary)[words.ids]
        self._weights = self._weights_of(self._hashes)

        self._short_items = {}
        for item, text_key in self._short_texts(words, self._hashes):
            self._short_items.setdefault(text_key, []).append(item)

        long_items = np.flatnonzero(lengths >= matching.min_words)
        sizes = np.array(
            [_window_size(length) for length in lengths[long_items].tolist()], np.int64
        )
        self._by_size = {}
        for size in np.unique(sizes).tolist():
            items = long_items[sizes == size]
            counts = lengths[items] - size + 1
            starts = concat_ranges(self._offsets[items], counts)
            items = np.repeat(items, counts)
            fingerprints = simhash_windows(self._hashes, self._weights, {size: starts})[
                size
            ]
            index = HammingIndex(fingerprints, matching.radius)
            self._by_size[size] = index, items, starts - self._offsets[items]

        keys, shingle_weights = _sliding_shingles(
            self._hashes, self._weights, matching.width
        )
        counts = lengths[long_items] - matching.width + 1
        positions = concat_ranges(self._offsets[long_items], counts)
        item_indices = np.repeat(long_items, counts)
        unique_indices = _unique_pair_indices(keys[positions], item_indices)
        self._keys = keys[positions[unique_indices]]
        self._totals = shingle_weights[positions[unique_indices]]
        self._owners = item_indices[unique_indices]
        self._masses = np.bincount(self._owners, self._totals, len(lengths))
        self._flags = np.zeros(_PREFILTER_SIZE, bool)
        self._flags[self._keys.view(np.int64) & (_PREFILTER_SIZE - 1)] = True

    def hits(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Yield (text index, item index, similarity, first word) for each verified match."""
        words = _normalize_words(texts)
        hashes = hash_strings(words.vocabulary)
        hashes, weights = hashes.take(words.ids), self._weights_of(hashes).take(
            words.ids
        )
        for row, text_key in self._short_texts(words, hashes):
            yield from (
                (row, item, 1.0, 0) for item in self._short_items.get(text_key, ())
            )
        candidates = sorted(set(self._candidates(words, hashes, weights)))
        exact_matches = set()
        for item, item_candidates in itertools.groupby(
            candidates, lambda candidate: candidate[0]
        ):
            item_slice = slice(*self._offsets[item : item + 2].tolist())
            item_shingles = self._shingles(
                self._hashes[item_slice], self._weights[item_slice]
            )
            for _, row, start in item_candidates:
                text_start, text_end = words.offsets[row : row + 2].tolist()
                window = slice(
                    max(text_start, start),
                    min(text_end, start + item_slice.stop - item_slice.start),
                )
                window_shingles = self._shingles(hashes[window], weights[window])
                overlap = sum(
                    item_shingles[key]
                    for key in item_shingles.keys() & window_shingles.keys()
                )
                similarity = overlap / (
                    sum(item_shingles.values())
                    + sum(window_shingles.values())
                    - overlap
                )
                if similarity == 1:
                    exact_matches.add((row, item))
                if similarity >= self._matching.threshold:
                    yield row, item, similarity, window.start - text_start
        keys, shingle_weights = _sliding_shingles(hashes, weights, self._matching.width)
        for row, item in self._overlapping(keys, words.offsets):
            if (row, item) not in exact_matches:
                text_slice = slice(
                    words.offsets[row],
                    words.offsets[row + 1] - self._matching.width + 1,
                )
                similarity, first_word = self._best_stretch(
                    item, keys[text_slice], shingle_weights[text_slice]
                )
                if similarity >= self._matching.threshold:
                    yield row, item, similarity, first_word

    def _overlapping(
        self, keys: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text index, item index) pairs whose whole-text containment meets the threshold."""
        positions = np.flatnonzero(
            self._flags.take(keys.view(np.int64) & (_PREFILTER_SIZE - 1))
        )
        rows = np.searchsorted(offsets, positions, side="right") - 1
        in_bounds = positions + self._matching.width <= offsets[rows + 1]
        rows = rows[in_bounds]
        keys = keys[positions[in_bounds]]
        unique_indices = _unique_pair_indices(rows, keys)
        rows = rows[unique_indices]
        keys = keys[unique_indices]
        starts = np.searchsorted(self._keys, keys)
        counts = np.searchsorted(self._keys, keys, side="right") - starts
        bounds = np.searchsorted(rows, np.arange(len(offsets)))
        num_items = len(self._masses)
        for text_chunk in slices_by_size(
            np.diff(lengths_to_offsets(counts)[bounds]), COMPARISONS_PER_STEP
        ):
            key_chunk = slice(bounds[text_chunk.start], bounds[text_chunk.stop])
            match_indices = concat_ranges(starts[key_chunk], counts[key_chunk])
            pairs = (
                np.repeat(rows[key_chunk], counts[key_chunk]) * num_items
                + self._owners[match_indices]
            )
            pairs, pair_indices = np.unique(pairs, return_inverse=True)
            containment = (
                np.bincount(pair_indices, self._totals[match_indices])
                / self._masses[pairs % num_items]
            )
            for pair in pairs[containment >= self._matching.threshold].tolist():
                yield divmod(pair, num_items)

    def _best_stretch(
        self, item: int, keys: np.ndarray, shingle_weights: np.ndarray
    ) -> tuple[float, int]:
        """Return the similarity and first word of the text span that best matches the item."""
        item_slice = slice(*self._offsets[item : item + 2].tolist())
        item_keys, _ = _sliding_shingles(
            self._hashes[item_slice], self._weights[item_slice], self._matching.width
        )
        span = len(item_keys)
        item_weight = self._masses[item]
        matched = shingle_weights * np.isin(keys, item_keys)
        overlap = _distinct_window_weights(keys, matched, span)
        similarities = overlap / (
            item_weight
            + _distinct_window_weights(keys, shingle_weights, span)
            - overlap
        )
        best_end = int(similarities.argmax())
        if similarities[best_end] >= self._matching.threshold:
            return float(similarities[best_end]), max(0, best_end - span + 1)
        span = self._matching.widened(span)
        wide_overlap = _distinct_window_weights(keys, matched, span)
        start = max(0, int(wide_overlap.argmax()) - span + 1)
        return float(wide_overlap.max() / item_weight), start + int(
            np.flatnonzero(matched[start:])[0]
        )

    def _short_texts(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, bytes]]:
        """Yield the index and packed word hashes of each non-empty text below `min_words`."""
        is_short = (words.lengths > 0) & (words.lengths < self._matching.min_words)
        for row in np.flatnonzero(is_short).tolist():
            yield row, hashes[words.offsets[row] : words.offsets[row + 1]].tobytes()

    def _candidates(
        self, words: Words, hashes: np.ndarray, weights: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, text index, aligned item start in `hashes`) for each SimHash match."""
        window_starts = {}
        for size in self._by_size:
            counts = np.maximum((words.lengths - size) // _stride(size) + 1, 0)
            window_starts[size] = concat_ranges(
                words.offsets[:-1], counts, _stride(size)
            )
        for size, fingerprints in simhash_windows(
            hashes, weights, window_starts
        ).items():
            index, items, window_offsets = self._by_size[size]
            queries, matches = index.search(fingerprints)
            starts = window_starts[size][queries]
            rows = np.searchsorted(words.offsets, starts, side="right") - 1
            yield from zip(
                items[matches].tolist(),
                rows.tolist(),
                (starts - window_offsets[matches]).tolist(),
            )

    def _shingles(self, hashes: np.ndarray, weights: np.ndarray) -> dict[int, int]:
        """Map each distinct shingle hash to the total weight of its words."""
        keys, shingle_weights = _sliding_shingles(hashes, weights, self._matching.width)
        return dict(zip(keys.tolist(), shingle_weights.tolist()))


def _sliding_shingles(
    hashes: np.ndarray, weights: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and total weight of each shingle of `width` consecutive words."""
    count = max(0, len(hashes) - width + 1)
    keys = np.zeros(count, np.uint64)
    shingle_weights = 0
    for offset in range(width):
        keys = combine_hashes(keys, hashes[offset : offset + count])
        shingle_weights = shingle_weights + weights[offset : offset + count]
    return keys, shingle_weights


def _unique_pair_indices(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return one index per distinct (primary, secondary) pair, in sorted pair order."""
    order = np.lexsort((secondary, primary))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(primary[order]) != 0) | (np.diff(secondary[order]) != 0)
    return order[is_first]


def _distinct_window_weights(
    keys: np.ndarray, weights: np.ndarray, span: int
) -> np.ndarray:
    """Sum distinct shingle weights per trailing window of `span`, including those past the end."""
    positions = np.flatnonzero(weights)
    positions = positions[np.argsort(keys[positions], kind="stable")]
    # A duplicate shingle only counts once its previous occurrence has left the window.
    starts = positions.copy()
    duplicates = np.flatnonzero(np.diff(keys[positions]) == 0) + 1
    starts[duplicates] = np.maximum(
        positions[duplicates], positions[duplicates - 1] + span
    )
    added_weights = np.bincount(starts, weights[positions], len(keys) + span)
    return np.cumsum(
        added_weights
        - np.bincount(positions + span, weights[positions], len(added_weights))
    )


def _build_shingles(texts: pa.Array, weights: _WordWeights, width: int) -> Shingles:
    """Build each text's shingles, zero-padding non-empty texts that are too short to form one."""
    words = _normalize_words(texts)
    hashes = hash_strings(words.vocabulary)
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    pad_positions = np.repeat(words.offsets[1:], lengths - words.lengths)
    padded = (
        np.insert(values.take(words.ids), pad_positions, 0)
        for values in (hashes, weights.of(hashes))
    )
    keys, shingle_weights = _sliding_shingles(*padded, width)
    counts = np.maximum(lengths - width + 1, 0)
    valid_indices = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    return Shingles(
        keys.take(valid_indices),
        shingle_weights.take(valid_indices),
        lengths_to_offsets(counts),
    )


def _stride(size: int) -> int:
    return max(1, size // 3)


def _window_size(item_words: int) -> int:
    """Return the largest size in a geometric series giving the item a window per stride offset."""
    size = 1
    while (next_size := size + max(1, size // 2)) + _stride(
        next_size
    ) - 1 <= item_words:
        size = next_size
    return size


def _normalize_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    # Uppercasing turns ß into SS, so both must normalize to the same form.
    casefolded = pc.replace_substring(pc.utf8_lower(words.vocabulary), "ß", "ss")
    return words.respelled(remove_matches(casefolded, r"[^\p{L}\p{N}]+"))
