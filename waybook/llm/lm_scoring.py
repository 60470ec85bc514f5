"""Score texts with a hashed maximum-entropy language model trained on the corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. Context features are
hashed from the preceding words, however rare. Every word that recurs in training gets its own
outcome, so the vocabulary grows with the corpus. The most frequent words get a dedicated entry at
the top of the softmax tree. All others are bucketed into shared entries by suffix and distinguished
by lower-level softmaxes. Within a shared entry, words seen only once split a single leaf by their
smoothed counts, with some mass reserved for unknown words. Rare word counts stay in a table and are
looked up with a join.

Training scans the texts twice: once to count words, and once to write each token's outcome and
hash. The token table needs no further tokenization and is read only once, since each training round
(`turn`) reads only its own partition.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybook.llm.averaging import mean_over_partitions, sum_over_partitions
from waybook.llm.batches import (
    CHUNK_BYTES,
    Words,
    to_object_array,
    hash_strings,
    lengths_to_offsets,
    rebatch_by_bytes,
    lookup_indices,
    split_words,
)
from waybook.llm.columns import id_column, text_column
from waybook.llm.maxent import (
    Architecture,
    Branches,
    Network,
    aligned_copy,
    assign_class_slots,
    build_softmax_tree,
)
from waybook.operators.joins import splittable_join
from waybook.sources.scratch import checkpoint, working_folder

SMOOTHING = 0.1

# Fraction of the model's entries dedicated to single words. The rest are suffix buckets.
WORD_ENTRY_SHARE = 0.75

# Size limits for the broadcast counts. Rarer or longer words get their exact counts from a join.
COMMON_WORDS = 200_000
COMMON_WORD_BYTES = 64

# Number of most frequent words used as bigram contexts when clustering entries into classes.
NUM_CONTEXT_ENTRIES = 128

# Initial update count of each weight, which damps its step size. It is scaled up each round.
PRIOR_STRENGTH = 16

_TOKEN_DTYPE = np.dtype([("outcome", "<u4"), ("word", "<u4")])

# Extra `turn` partition of the token table that stores each task's bigram counts.
_BIGRAM_COUNTS_PARTITION = -1

# Words are never empty, so the empty string is a safe sentinel.
_END_TOKEN = ""


class WordGroups(NamedTuple):
    """Maps words to `size` groups: one for each of `words`, and suffix hash buckets for the rest."""

    words: pa.Array
    size: int

    def of(self, vocabulary: pa.Array) -> np.ndarray:
        indices = lookup_indices(vocabulary, self.words)
        num_dedicated = len(self.words)
        suffixes = pc.utf8_slice_codeunits(vocabulary, -3).dictionary_encode()
        buckets = (
            hash_strings(suffixes.dictionary) % (self.size - num_dedicated)
        ).astype(np.int64)
        return (
            indices + (indices == num_dedicated) * buckets[suffixes.indices.to_numpy()]
        )


class WordIndex(NamedTuple):
    """Distinct `words`, their sorted `hashes`, and the `order` that sorts the words by hash.

    Searching in ascending order is cache-friendly and avoids building a hash table.
    """

    words: pa.Array
    hashes: np.ndarray
    order: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "WordIndex":
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        return cls(words, hashes[order], order)

    def places_of(self, query: "WordIndex") -> np.ndarray:
        """Return each query word's index in `words`, or `len(words)` if it is missing."""
        indices = np.full(len(query.words), len(self.words), np.int32)
        if len(self.words):
            candidates = np.searchsorted(self.hashes, query.hashes)
            hits = np.flatnonzero(
                self.hashes.take(candidates, mode="clip") == query.hashes
            )
            query_indices = query.order[hits]
            word_indices = self.order[candidates[hits]]
            if not query.words.take(query_indices).equals(
                self.words.take(word_indices)
            ):
                # Hash collision: fall back to an exact string lookup.
                return lookup_indices(query.words, self.words)
            indices[query_indices] = word_indices
        return indices


class Vocabulary(NamedTuple):
    """The model's outcomes: one for each of the `entries`, then one for each of the sorted `hashes`.

    `hashes` identifies the words that have their own outcome within a shared entry. The entry's
    outcome covers its remaining words. `entry_of` maps each outcome to its entry.
    """

    entries: WordGroups
    hashes: np.ndarray
    entry_of: np.ndarray

    def encode(self, index: WordIndex) -> np.ndarray:
        """Encode each word in `index` as its `outcome` and `word` hash."""
        encoded = np.empty(len(index.words), _TOKEN_DTYPE)
        in_vocab = np.zeros(len(index.words), bool)
        encoded["word"][index.order] = index.hashes >> np.uint64(32)
        if len(self.hashes):
            positions = np.searchsorted(self.hashes, index.hashes)
            in_vocab[index.order] = (
                self.hashes.take(positions, mode="clip") == index.hashes
            )
            encoded["outcome"][index.order] = self.entries.size + positions
        encoded["outcome"][~in_vocab] = self.entries.of(index.words.filter(~in_vocab))
        return encoded


class MaxentModel(NamedTuple):
    """A trained model. `counts` covers every word, and `common` holds its most frequent rows."""

    counts: DataFrame
    tokens: int
    types: int
    common: pa.RecordBatch
    architecture: Architecture
    entries: WordGroups
    entry_slots: np.ndarray
    slot_mass: np.ndarray
    vocabulary: Vocabulary
    outcome_leaves: np.ndarray
    outcome_mass: np.ndarray
    branches: Branches
    weights: np.ndarray


def fit_maxent(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    averagings: int = 3,
    common_words: int = COMMON_WORDS,
    seed: int = 0,
    min_count: int = 2,
) -> MaxentModel:
    """Train on every token in the `text` column of `docs`. A null text is just an end token.

    The partitions are split across `averagings` rounds. In each round, every task starts from the
    shared weights and runs SGD on its texts; the tasks' mean delta is then added to the weights.
    Words seen at least `min_count` times get their own outcome; a higher threshold saves memory.
    Duplicate rows are each counted. Empty input gives a model that is uniform over its entries.
    """
    if architecture.width.bit_count() != 1 or architecture.rows.bit_count() != 1:
        raise ValueError("the width and the number of rows must be powers of two")
    if averagings < 1:
        raise ValueError("training takes at least one averaging")
    texts = docs.select(text_column("text").alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word STRING, count BIGINT")
    counts = checkpoint(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    short_words = counts.filter(F.octet_length("word") <= COMMON_WORD_BYTES)
    top_words = _most_frequent_words(short_words, common_words)
    common = pa.record_batch(
        [c.combine_chunks() for c in top_words.columns], ["word", "count"]
    )

    entry_words = common["word"][: int(WORD_ENTRY_SHARE * architecture.slots)]
    entries = WordGroups(pa.concat_arrays([entry_words]), architecture.slots)
    type_counts = _count_types(counts, entries)
    is_shared = np.arange(entries.size) >= len(entry_words)
    vocabulary, mass = _build_vocabulary(
        counts.filter(F.col("count") >= min_count), entries
    )
    weights = np.zeros(architecture.table_shape, "f")
    with working_folder(docs.sparkSession) as folder:
        vocab_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary[1:])
        packed = _write_tokens_by_round(
            texts, entries, vocab_broadcast, averagings, f"{folder}/tokens"
        )
        vocab_broadcast.unpersist()
        bigram_counts = _sum_bigram_counts(
            packed.filter(F.col("turn") == _BIGRAM_COUNTS_PARTITION).drop("turn"),
            entries,
        )
        entry_mass = bigram_counts.sum(axis=1) + SMOOTHING * (type_counts + is_shared)
        entry_slots = assign_class_slots(bigram_counts)
        slot_mass = np.empty(entries.size)
        slot_mass[entry_slots] = entry_mass
        in_vocab_mass = np.bincount(vocabulary.entry_of, mass)
        mass = mass.astype(np.float32)
        mass[: entries.size] = entry_mass - in_vocab_mass
        slots = entry_slots.astype(vocabulary.entry_of.dtype)[vocabulary.entry_of]
        leaves, branches = build_softmax_tree(slots, mass, architecture.width)
        totals = int(bigram_counts.sum()), int(type_counts.sum())
        tree = vocabulary, leaves, mass, branches
        model = MaxentModel(
            counts,
            *totals,
            common,
            architecture,
            entries,
            entry_slots,
            slot_mass,
            *tree,
            weights,
        )
        for turn in range(averagings):
            weights += _train(
                packed.filter(F.col("turn") == turn).drop("turn"), model, turn, seed
            )
    return model


def score_texts(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Score the full `text` of each row of `docs`.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability under the smoothed unigram baseline) and `score` (log10 probability under
    `model`). A null or empty text is just an end token. Rows with null ids and duplicate rows are
    kept and scored independently.
    """
    texts = docs.select(
        id_column("doc_id").alias("doc_id"), text_column("text").alias("text")
    )
    scored = checkpoint(
        _score(texts, model).withColumn("row", F.monotonically_increasing_id())
    )
    rare_words = scored.select("row", F.explode("rare").alias("word"))
    rare_totals = (
        splittable_join(rare_words, model.counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(F.zeroifnull("count") + SMOOTHING)).alias("rare_logs"),
            F.count_if(F.isnull("count")).alias("unknown"),
        )
    )
    log_count_sum = F.col("logs") + F.zeroifnull("rare_logs")
    total_mass = model.tokens + SMOOTHING * (model.types + 1)
    return scored.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.zeroifnull("unknown")).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * float(np.log10(total_mass))).alias(
            "base_score"
        ),
        (log_count_sum + F.col("gain")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(pc.ascii_lower(texts))
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])]),
        np.insert(words.ids, words.offsets[1:], len(words.vocabulary)),
        lengths_to_offsets(words.lengths + 1),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Counting needs little memory, and larger chunks leave fewer partial counts to merge.
    for chunk in rebatch_by_bytes(batches, 4 * CHUNK_BYTES):
        tokens = _tokenize(chunk["text"])
        counts = np.bincount(tokens.ids, minlength=len(tokens.vocabulary))
        yield pa.record_batch({"word": tokens.vocabulary, "count": counts}).filter(
            counts > 0
        )


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` top words by descending count, using a histogram to avoid a full sort."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    # The unpartitioned window is small: N tokens have fewer than sqrt(2 N) distinct counts.
    running_total = F.sum("words").over(Window.orderBy(F.desc("count")))
    within_limit = histogram.withColumn("so_far", running_total).filter(
        F.col("so_far") <= limit
    )
    min_count = within_limit.agg(F.min("count")).first()[0]
    top_words = counts.filter(F.col("count") >= F.lit(min_count)).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _build_vocabulary(
    counts: DataFrame, entries: WordGroups
) -> tuple[Vocabulary, np.ndarray]:
    """Return the vocabulary for `counts` and each outcome's smoothed count (0 for the entries)."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry = entries.of(batch["word"]).astype(np.int32)
            columns = {
                "hash": hash_strings(batch["word"]).view(np.int64),
                "entry": entry,
            }
            yield pa.record_batch({**columns, "count": batch["count"]})

    hashed_words = counts.mapInArrow(hash_words, "hash BIGINT, entry INT, count BIGINT")
    bucketed = hashed_words.filter(F.col("entry") >= len(entries.words)).toArrow()

    def to_array(name: str, dtype: type | np.dtype) -> np.ndarray:
        chunks = [
            np.zeros(0, dtype),
            *(chunk.to_numpy() for chunk in bucketed[name].chunks),
        ]
        return np.concatenate(chunks, dtype=dtype, casting="unsafe")

    id_dtype = np.min_scalar_type(entries.size - 1)
    hashes = to_array("hash", np.uint64)
    order = np.argsort(hashes)
    hashes.sort()
    entry_of = np.append(
        np.arange(entries.size, dtype=id_dtype), to_array("entry", id_dtype)[order]
    )
    mass = np.zeros(len(entry_of))
    to_array("count", np.float64).take(order, out=mass[entries.size :], mode="clip")
    mass[entries.size :] += SMOOTHING
    return Vocabulary(entries, hashes, entry_of), mass


def _unpack_tokens(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated encoded tokens and the token count of each text."""
    encoded = np.frombuffer(b"".join(to_object_array(packed)), _TOKEN_DTYPE)
    return encoded, pc.binary_length(packed).to_numpy() // encoded.itemsize


def _write_tokens_by_round(
    texts: DataFrame, entries: WordGroups, words: Broadcast, num_rounds: int, path: str
) -> DataFrame:
    """Write each `text` as binary-encoded tokens, partitioned by `turn`, and return the table.

    Bigrams are counted at the same time to avoid another pass over all tokens.
    """

    def pack_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.scalar(TaskContext.get().partitionId() % num_rounds, pa.int32())
        bigram_counts = np.zeros(entries.size * (NUM_CONTEXT_ENTRIES + 1), np.int64)
        for chunk in rebatch_by_bytes(batches):
            tokens = _tokenize(chunk["text"])
            vocabulary = Vocabulary(entries, *words.value)
            encoded = vocabulary.encode(WordIndex.of(tokens.vocabulary)).take(
                tokens.ids
            )
            entry_ids = vocabulary.entry_of.take(encoded["outcome"]).astype(np.int64)
            prev_ids = np.minimum(np.roll(entry_ids, 1), NUM_CONTEXT_ENTRIES)
            bigram_counts += np.bincount(
                entry_ids * (NUM_CONTEXT_ENTRIES + 1) + prev_ids,
                minlength=len(bigram_counts),
            )
            offsets = (tokens.offsets * _TOKEN_DTYPE.itemsize).astype("i4")
            buffers = map(pa.py_buffer, (offsets, encoded.view(np.uint8)))
            packed = pa.Array.from_buffers(pa.binary(), len(chunk), [None, *buffers])
            yield pa.record_batch({"text": packed, "turn": pa.repeat(turn, len(chunk))})
        if bigram_counts.any():
            yield pa.record_batch(
                {
                    "text": [bigram_counts.tobytes()],
                    "turn": np.int32([_BIGRAM_COUNTS_PARTITION]),
                }
            )

    packed = texts.mapInArrow(pack_tokens, "text BINARY, turn INT")
    packed.write.partitionBy("turn").parquet(path)
    return texts.sparkSession.read.schema(packed.schema).parquet(path)


def _sum_bigram_counts(partial_counts: DataFrame, entries: WordGroups) -> np.ndarray:
    """Sum how often each entry follows each of the first `NUM_CONTEXT_ENTRIES`, or any other."""
    shape = entries.size, NUM_CONTEXT_ENTRIES + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        buffers = (
            buffer for batch in batches for buffer in to_object_array(batch["text"])
        )
        bigram_counts = sum(np.frombuffer(buffer, np.int64) for buffer in buffers)
        return bigram_counts, int(bigram_counts.sum())

    return sum_over_partitions(partial_counts, sum_partition, shape)


def _count_types(counts: DataFrame, entries: WordGroups) -> np.ndarray:
    """Count the distinct words in each entry."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        type_counts = np.zeros(entries.size, np.int64)
        for batch in batches:
            type_counts += np.bincount(
                entries.of(batch["word"]), minlength=entries.size
            )
        return type_counts, int(type_counts.sum())

    return sum_over_partitions(counts.select("word"), count_partition, (entries.size,))


def _train(packed: DataFrame, model: MaxentModel, turn: int, seed: int) -> np.ndarray:
    """Run one training round and return the mean weight delta across tasks."""
    architecture = model.architecture
    slot_mass = model.slot_mass
    sc = packed.sparkSession.sparkContext
    model_broadcast = sc.broadcast(
        (model.weights, model.outcome_leaves, *model.branches)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, int]:
        weights, outcome_leaves, *branches = model_broadcast.value
        network = Network(
            architecture, slot_mass, aligned_copy(weights), Branches(*branches)
        )
        prior = np.broadcast_to(np.float32(PRIOR_STRENGTH * (turn + 1)), weights.shape)
        update_counts, num_tokens = aligned_copy(prior), 0
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for chunk in rebatch_by_bytes(batches):
            encoded, lengths = _unpack_tokens(chunk["text"])
            leaves = outcome_leaves.take(encoded["outcome"]).astype(np.int64)
            network.learn(leaves, lengths, encoded["word"], update_counts, rng)
            num_tokens += len(encoded)
        network.weights -= weights
        return network.weights.astype(np.float16), num_tokens

    mean_delta = mean_over_partitions(
        packed, train_partition, architecture.table_shape, np.float16
    )
    model_broadcast.unpersist()
    return mean_delta


def _score(texts: DataFrame, model: MaxentModel) -> DataFrame:
    """Compute partial scores per text, where P(word) = P(leaf) / leaf mass * smoothed word count.

    `gain` sums log10(P(leaf) / leaf mass). `logs` sums the log10 smoothed counts of common words.
    The remaining words are returned in `rare`.
    """
    architecture = model.architecture
    entries = model.entries
    slot_mass = model.slot_mass
    # Use plain tuples, since executors unpickle broadcasts without access to this package.
    tree = (
        model.vocabulary[1:],
        model.outcome_leaves,
        model.outcome_mass,
        *model.branches,
    )
    index = tuple(WordIndex.of(model.common["word"]))
    log_counts = np.append(np.log10(model.common["count"].to_numpy() + SMOOTHING), 0.0)
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (index, log_counts, model.weights, *tree)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, log_counts, weights, words, outcome_leaves, outcome_mass, *branches = (
            model_broadcast.value
        )
        common_index = WordIndex(*index)
        vocabulary = Vocabulary(entries, *words)
        network = Network(architecture, slot_mass, weights, Branches(*branches))
        for chunk in rebatch_by_bytes(batches):
            tokens = _tokenize(chunk["text"])
            chunk_index = WordIndex.of(tokens.vocabulary)
            encoded = vocabulary.encode(chunk_index).take(tokens.ids)
            leaves = outcome_leaves.take(encoded["outcome"]).astype(np.int64)
            gains = network.log10_probabilities(leaves, tokens.lengths, encoded["word"])
            gains -= np.log10(outcome_mass.take(encoded["outcome"]))
            common_ids = common_index.places_of(chunk_index).take(tokens.ids)
            rare_positions = np.flatnonzero(common_ids == len(common_index.words))
            rare_offsets = pa.array(
                np.searchsorted(rare_positions, tokens.offsets), pa.int32()
            )
            rare_words = tokens.vocabulary.take(tokens.ids[rare_positions])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.lengths,
                    "gain": np.add.reduceat(gains, tokens.offsets[:-1]),
                    "logs": np.add.reduceat(
                        log_counts.take(common_ids), tokens.offsets[:-1]
                    ),
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
                }
            )

    schema = (
        "doc_id BIGINT, n_tokens BIGINT, gain DOUBLE, logs DOUBLE, rare ARRAY<STRING>"
    )
    return texts.mapInArrow(score_partition, schema)
