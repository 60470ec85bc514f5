"""A linear-chain conditional random field over words (Lafferty et al., ICML 2001).

Parameters are stored in one matrix with a column per label. Its rows hold, in order, the weights
for hashed orthographic features, membership in each label's lexicon, and label transitions.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybook.llm.batches import (
    to_object_array,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    concat_ranges,
)

NUM_HASHED_FEATURES = 1 << 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

# Hash salts that distinguish a prefix, a suffix and an n-gram with the same characters.
_PREFIX, _SUFFIX = 1, 2

# Label scores are clipped to within this range of the word's top score to avoid subnormal floats.
_SCORE_RANGE = 40


class Features(NamedTuple):
    """Sparse features for `size` words: word `words[i]` activates parameter row `rows[i]`."""

    words: np.ndarray
    rows: np.ndarray
    size: int


def parameter_shape(num_labels: int) -> tuple[int, int]:
    return NUM_HASHED_FEATURES + 2 * num_labels, num_labels


def extract_features(vocabulary: pa.Array, lexicons: list[pa.Array]) -> Features:
    """Extract character n-gram, prefix, suffix, whole-word and lexicon features for each word."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    offsets = lengths_to_offsets(lengths)
    word_ids = np.arange(len(vocabulary))
    code_points = np.frombuffer(
        "".join(to_object_array(vocabulary)).encode("utf-32-le"), np.uint32
    )
    char_to_word = np.repeat(word_ids, lengths)

    hashed = [(word_ids, hash_strings(vocabulary))]
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for n in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
        ngram_hashes = combine_hashes(ngram_hashes[:-1], code_points[n - 1 :])
        if n <= MAX_NGRAM_LENGTH:
            within_word = char_to_word[: len(ngram_hashes)] == char_to_word[n - 1 :]
            hashed.append(
                (char_to_word[n - 1 :][within_word], ngram_hashes[within_word])
            )
        if n <= MAX_AFFIX_LENGTH:
            eligible_ids = np.flatnonzero(lengths >= n)
            hashed.append(
                (
                    eligible_ids,
                    combine_hashes(ngram_hashes[offsets[eligible_ids]], _PREFIX),
                )
            )
            hashed.append(
                (
                    eligible_ids,
                    combine_hashes(
                        ngram_hashes[offsets[eligible_ids + 1] - n], _SUFFIX
                    ),
                )
            )

    feature_indices = [
        (words, hashes.view(np.int64) & (NUM_HASHED_FEATURES - 1))
        for words, hashes in hashed
    ]
    for label, lexicon in enumerate(lexicons):
        matched_ids = np.flatnonzero(to_object_array(pc.is_in(vocabulary, lexicon)))
        feature_indices.append(
            (matched_ids, np.full(len(matched_ids), NUM_HASHED_FEATURES + label))
        )
    return Features(*map(np.concatenate, zip(*feature_indices)), len(vocabulary))


def word_potentials(parameters: np.ndarray, features: Features) -> np.ndarray:
    """Return exp(sum of feature weights) for each word and label, scaled to a maximum of 1."""
    weights = parameters.take(features.rows, axis=0)
    scores = np.stack(
        [np.bincount(features.words, column, features.size) for column in weights.T]
    )
    return np.exp(np.maximum(scores - scores.max(axis=0), -_SCORE_RANGE)).T.astype(
        np.float32, "C"
    )


def transition_potentials(parameters: np.ndarray) -> np.ndarray:
    return np.exp(parameters[-parameters.shape[1] :]).astype(np.float32)


def forward_backward(
    potentials: np.ndarray,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's label marginals and the expected transition counts.

    `word_ids` holds the concatenated sequences as row indices into `potentials`. Words are packed
    in time-major order, longest sequence first, so one matrix product advances all sequences.
    """
    batch_sizes = np.bincount(lengths)[:0:-1].cumsum()[::-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets.take(
        concat_ranges(np.zeros_like(lengths), lengths)
    ) + np.repeat(rank, lengths)
    packed_ids = np.empty_like(word_ids)
    packed_ids[packed_indices] = word_ids
    beliefs = potentials.take(packed_ids, axis=0)
    ones = np.ones_like(transitions)
    predicted = np.zeros_like(beliefs)
    prev_forward = np.zeros_like(beliefs)
    steps = [
        (beliefs[prev_start : prev_start + count], slice(start, start + count))
        for prev_start, start, count in zip(
            step_offsets.tolist(), step_offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
    ]

    # Normalize the forward messages to sum to 1 at each word to prevent underflow.
    initial_beliefs = beliefs[: np.count_nonzero(lengths)]
    initial_beliefs /= initial_beliefs.dot(ones)
    for prev_beliefs, step_slice in steps:
        prev_forward[step_slice], joint = prev_beliefs, beliefs[step_slice]
        joint *= prev_beliefs.dot(transitions, out=predicted[step_slice])
        joint /= joint.dot(ones)

    backward = predicted
    reverse_transitions = transitions.T.copy()
    for prev_beliefs, step_slice in reversed(steps):
        ratio = backward[step_slice]
        prev_beliefs *= np.divide(beliefs[step_slice], ratio, out=ratio).dot(
            reverse_transitions
        )
    return (
        beliefs.take(packed_indices, axis=0),
        prev_forward.T.dot(backward) * transitions,
    )


def gradient(
    parameters: np.ndarray,
    features: Features,
    word_ids: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood gradient for `labels`: observed minus expected feature counts."""
    marginals, expected_transitions = forward_backward(
        word_potentials(parameters, features),
        word_ids,
        lengths,
        transition_potentials(parameters),
    )
    num_labels = parameters.shape[1]
    grad = np.empty_like(parameters)
    for label in range(num_labels):
        residuals = np.bincount(
            word_ids, (labels == label) - marginals[:, label], features.size
        )
        grad[:, label] = np.bincount(
            features.rows, residuals[features.words], len(parameters)
        )
    non_initial = np.flatnonzero(concat_ranges(np.zeros_like(lengths), lengths))
    observed_transitions = np.bincount(
        labels[non_initial - 1] * num_labels + labels[non_initial],
        minlength=num_labels**2,
    )
    grad[-num_labels:] = (
        observed_transitions.reshape(num_labels, num_labels) - expected_transitions
    )
    return grad
