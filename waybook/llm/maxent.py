"""Numerical routines for a hashed maximum-entropy language model (Mikolov et al., ASRU 2011).

Outcomes are numbered `softmax * width + child` and form a hierarchical softmax. The root selects a
class, and the next level selects a slot in that class. If a slot holds several words, further
levels select among them, so the cost per token is logarithmic in the vocabulary size. Each context
feature is hashed together with the softmax id to one row of the weight table.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from waybook.llm.batches import combine_hashes, lengths_to_offsets, concat_ranges

TOKENS_PER_STEP = 4096

# Scoring does not update weights, so it can use larger batches.
_SCORING_BATCH_TOKENS = 4 * TOKENS_PER_STEP

# Logits are clipped to this bound so that their exponentials fit in float32.
_LOGIT_BOUND = np.float32(60)

# Softmaxes per batch, sized so the logits stay in the CPU cache while weight rows are summed.
_SOFTMAX_BATCH_SIZE = 1024

# Sampling first selects a group of this many categories, then one category within it.
_GROUP_SIZE = 8

# Sentinel larger than any slot id or word hash.
_START_TOKEN = np.uint64(1 << 32)


class Architecture(NamedTuple):
    """Model shape: `width` classes of `width` slots, and `rows` hashed rows per feature template.

    Both numbers must be powers of two. Each of the `templates` lists the backward offsets of its
    context words; the defaults are a bigram, a trigram and a skip-gram. `backoffs` are additional
    templates that use only the words' slots, so they remain informative after a rare or unknown
    word. The unigram feature needs no training, since its optimal weight is the log frequency. The
    cost per softmax is proportional to the width times the number of templates.
    """

    width: int = 32
    rows: int = 1 << 15
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    backoffs: tuple[tuple[int, ...], ...] = ((1,), (2,))

    @property
    def slots(self) -> int:
        return self.width**2

    @property
    def table_shape(self) -> tuple[int, int]:
        return len(self.templates + self.backoffs) * self.rows, self.width


class Branches(NamedTuple):
    """Softmaxes below the slot level, each with its parent outcome, slot and child log priors."""

    parents: np.ndarray
    slots: np.ndarray
    biases: np.ndarray


class Network:
    """Hierarchical softmax that adds `weights` to unigram biases from `slot_mass` and `branches`."""

    def __init__(
        self,
        architecture: Architecture,
        slot_mass: np.ndarray,
        weights: np.ndarray,
        branches: Branches | None = None,
    ):
        self.weights = weights
        self._width, self._rows, self._templates, self._backoffs = architecture
        mass_by_class = slot_mass.reshape(self._width, self._width)
        # One softmax over the slots of each class, plus the root softmax over the classes.
        top_levels = Branches(
            np.append(architecture.slots + np.arange(self._width), -1),
            np.full(self._width + 1, -1),
            _log_probabilities(np.vstack([mass_by_class, mass_by_class.sum(axis=1)])),
        )
        tree = (
            top_levels
            if branches is None
            else map(np.concatenate, zip(top_levels, branches))
        )
        self._parents, self._slots, self._biases = tree

    def log10_probabilities(
        self,
        leaves: np.ndarray,
        lengths: np.ndarray,
        word_hashes: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log10 probability of each leaf given the preceding tokens in its text.

        `lengths` holds each text's token count. `word_hashes` holds one hash per token; if omitted,
        the leaf ids are used instead.
        """
        # Sort by slot for cache locality: tokens in the same slot go through the same softmaxes.
        slot_dtype = np.min_scalar_type(self._width**2)
        order = np.argsort(self._slots_of(leaves).astype(slot_dtype), kind="stable")
        decisions = self._decisions(
            leaves, lengths, word_hashes, order, _SCORING_BATCH_TOKENS
        )
        log_probs = np.zeros(len(leaves))
        ones = np.ones(self._width, np.float32)
        for indices, softmax_ids, rows, outcomes in decisions:
            observed, totals = np.empty((2, len(indices)), np.float32)
            for batch in _parts(len(indices)):
                odds = self._odds(softmax_ids[batch], rows[:, batch])
                observed[batch] = odds.take(
                    np.arange(0, odds.size, self._width) + outcomes[batch]
                )
                totals[batch] = odds @ ones
            log_probs[indices] += np.log(observed) - np.log(totals)
        log_probs[order] = log_probs / np.log(10)
        return log_probs

    def learn(
        self,
        leaves: np.ndarray,
        lengths: np.ndarray,
        word_hashes: np.ndarray,
        update_counts: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Take stochastic gradient steps on the log-likelihood, updating the weights in place.

        The gradient is the observed outcome minus its expectation. A single sample from the exact
        softmax is an unbiased estimate of the expectation, so each feature updates two weights
        instead of a full row. A weight's step size is the inverse of its entry in `update_counts`.
        """
        # An unpickled array has its own copy of the dtype, which makes `np.add.at` much slower.
        weights, update_counts = (
            array.ravel().view(np.float32) for array in (self.weights, update_counts)
        )
        signs = np.float32([[1], [-1]])
        decisions = self._decisions(
            leaves, lengths, word_hashes, np.arange(len(leaves)), TOKENS_PER_STEP
        )
        for _, softmax_ids, rows, outcomes in decisions:
            draws = rng.random(len(outcomes), np.float32)
            children = np.stack(
                [outcomes, sample_categorical(self._odds(softmax_ids, rows), draws)]
            )
            ones = np.ones(children.size, np.float32)
            # Update one template at a time so its counts are still in the CPU cache when read back.
            for row_offsets in rows * self._width:
                indices = row_offsets + children
                np.add.at(update_counts, indices.ravel(), ones)
                np.add.at(
                    weights,
                    indices.ravel(),
                    (signs / update_counts.take(indices)).ravel(),
                )

    def _odds(self, softmax_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return each softmax's unnormalized probabilities, given its feature `rows`."""
        odds = np.empty((len(softmax_ids), self._width), np.float32)
        for batch in _parts(len(softmax_ids)):
            logits = self._biases.take(softmax_ids[batch], axis=0)
            for template_rows in rows[:, batch]:
                logits += self.weights.take(template_rows, axis=0)
            np.exp(
                logits.clip(-_LOGIT_BOUND, _LOGIT_BOUND, out=logits), out=odds[batch]
            )
        return odds

    def _slots_of(self, leaves: np.ndarray) -> np.ndarray:
        return np.where(
            leaves < self._width**2, leaves, self._slots.take(leaves // self._width)
        )

    def _decisions(
        self,
        leaves: np.ndarray,
        lengths: np.ndarray,
        word_hashes: np.ndarray | None,
        order: np.ndarray,
        batch_size: int,
    ) -> Iterator[tuple]:
        """Yield (indices into `order`, softmax ids, feature rows, outcomes) per batch and level."""
        slots = self._slots_of(leaves)
        # Left-pad each text with start tokens so that contexts never cross text boundaries.
        context_size = max(map(max, self._templates + self._backoffs))
        positions = concat_ranges(np.cumsum(lengths + context_size) - lengths, lengths)
        word_seq, slot_seq = np.full(
            (2, len(leaves) + context_size * len(lengths)), _START_TOKEN
        )
        word_seq[positions], slot_seq[positions] = (
            leaves if word_hashes is None else word_hashes
        ), slots
        features = [(word_seq, t) for t in self._templates]
        features += [(slot_seq, t) for t in self._backoffs]
        first_rows = np.arange(len(features))[:, None] * self._rows
        leaves = leaves.take(order)
        positions = positions.take(order)
        for start in range(0, len(leaves), batch_size):
            indices = np.arange(start, min(start + batch_size, len(leaves)))
            nodes, batch_positions = (
                leaves[start : start + batch_size],
                positions[start : start + batch_size],
            )
            contexts = np.stack(
                [_hash_context(seq, batch_positions, t) for seq, t in features]
            )
            while len(indices):
                softmax_ids = nodes // self._width
                outcomes = nodes & (self._width - 1)
                rows = combine_hashes(contexts, softmax_ids).view(np.int64)
                rows &= self._rows - 1
                rows += first_rows
                yield indices, softmax_ids, rows, outcomes
                nodes = self._parents.take(softmax_ids)
                if len(active := np.flatnonzero(nodes >= 0)) < len(nodes):
                    indices = indices[active]
                    nodes = nodes[active]
                    contexts = contexts.take(active, axis=1)


def sample_categorical(odds: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Sample one category per row of unnormalized `odds` by inverse CDF, given uniform `draws`.

    Cumulative sums are computed only at group boundaries and within the selected group.
    """
    num_rows, width = odds.shape
    group_size = min(width, _GROUP_SIZE)
    row_ids = np.arange(num_rows)
    cumulative = _prefix_sum_matrix(width, group_size) @ odds.T
    targets = draws * cumulative[-1]
    groups = (cumulative[1:-1] < targets).sum(axis=0, dtype=np.uint16).astype(np.int64)
    group_odds = odds.reshape(-1, group_size).take(
        row_ids * (width // group_size) + groups, axis=0
    )
    group_odds[:, 0] += cumulative.take(groups * num_rows + row_ids)
    cumulative = _prefix_sum_matrix(group_size, 1)[1:] @ group_odds.T
    return groups * group_size + (cumulative[:-1] < targets).sum(axis=0, dtype=np.uint8)


def aligned_copy(table: np.ndarray) -> np.ndarray:
    """Return a 128-byte-aligned copy, so that each row spans as few cache lines as possible."""
    buffer = np.empty(table.size + 32, np.float32)
    aligned = buffer[-buffer.ctypes.data % 128 // 4 :][: table.size].reshape(
        table.shape
    )
    aligned[:] = table
    return aligned


def build_softmax_tree(
    slots: np.ndarray, mass: np.ndarray, width: int
) -> tuple[np.ndarray, Branches]:
    """Return a unique leaf for each outcome, given its slot and mass, and the branches above them.

    Each slot's outcomes form a `width`-ary heap of minimal depth, with the highest mass at the top.
    """
    sizes = np.bincount(slots, minlength=width**2)
    branch_counts = -(-(sizes - 1) // (width - 1))
    slot_offsets = lengths_to_offsets(sizes)
    branch_offsets = lengths_to_offsets(branch_counts)
    order = np.argsort(slots, kind="stable")
    leaves = slots.astype(np.int32)
    parents = np.empty(branch_offsets[-1], np.int64)
    biases = np.empty((branch_offsets[-1], width), np.float32)
    for slot in np.flatnonzero(branch_counts):
        outcomes = order[slot_offsets[slot] : slot_offsets[slot + 1]]
        num_branches = branch_counts[slot]
        outcomes = outcomes[np.argsort(-mass[outcomes], kind="stable")]
        node_ids = np.append(
            slot,
            (width + 1 + branch_offsets[slot]) * width
            + np.arange(num_branches * width),
        )
        heap = np.zeros(len(node_ids))
        leaf_slice = slice(num_branches, num_branches + len(outcomes))
        heap[leaf_slice], leaves[outcomes] = mass[outcomes], node_ids[leaf_slice]
        children = heap[1:].reshape(num_branches, width)
        for branch in reversed(range(num_branches)):
            heap[branch] = children[branch].sum()
        branch_slice = slice(branch_offsets[slot], branch_offsets[slot + 1])
        parents[branch_slice], biases[branch_slice] = node_ids[
            :num_branches
        ], _log_probabilities(children)
    return leaves, Branches(
        parents, np.repeat(np.arange(width**2), branch_counts), biases
    )


def assign_class_slots(bigram_counts: np.ndarray) -> np.ndarray:
    """Assign each entry a slot so that entries with similar contexts share a class.

    `bigram_counts` holds the counts of the tokens preceding each entry. Entries are recursively
    bisected along the first principal component of their context profiles.
    """
    profiles = np.sqrt(
        bigram_counts / np.maximum(bigram_counts.sum(axis=1, keepdims=True), 1)
    )
    groups = [np.arange(len(bigram_counts))]
    while len(groups) < len(groups[0]):
        halves = []
        for group in groups:
            centred = profiles[group] - profiles[group].mean(axis=0)
            principal_axis = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
            halves += np.split(
                group[np.argsort(centred @ principal_axis, kind="stable")], 2
            )
        groups = halves
    return np.argsort(np.concatenate(groups))


@functools.cache
def _prefix_sum_matrix(width: int, every: int) -> np.ndarray:
    """Return a matrix that sums the first 0, `every`, 2 * `every`, ... of `width` values."""
    return np.tri(width + 1, width, -1, np.float32)[::every].copy()


def _parts(count: int) -> Iterator[slice]:
    return (
        slice(i, i + _SOFTMAX_BATCH_SIZE) for i in range(0, count, _SOFTMAX_BATCH_SIZE)
    )


def _log_probabilities(mass: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.log(mass / mass.sum(axis=1, keepdims=True)).astype(np.float32)


def _hash_context(
    tokens: np.ndarray, positions: np.ndarray, template: tuple[int, ...]
) -> np.ndarray:
    hashes = np.ones(len(positions), np.uint64)
    for distance in template:
        hashes = combine_hashes(hashes, tokens.take(positions - distance))
    return hashes
