import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import unigram_scores
from tests.llm.corpora import generate_text, table
from waybook.llm import averaging, lm_scoring
from waybook.llm.lm_scoring import WordIndex, fit_maxent, score_texts
from waybook.llm.maxent import (
    Architecture,
    Network,
    build_softmax_tree,
    sample_categorical,
)

SMALL_ARCHITECTURE = Architecture(width=8, rows=1 << 12)


def test_next_token_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=SMALL_ARCHITECTURE.table_shape).astype(np.float32)
    texts = np.array([[5, 60, last] for last in range(SMALL_ARCHITECTURE.slots)])
    network = Network(SMALL_ARCHITECTURE, rng.random(SMALL_ARCHITECTURE.slots), weights)
    log_probs = network.log10_probabilities(
        texts.ravel(), np.full(SMALL_ARCHITECTURE.slots, 3)
    ).reshape(-1, 3)
    assert (10 ** log_probs[:, 2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, 0]) < 1e-6


def test_unigram_scores_are_exact_for_broadcast_and_joined_words(spark, as_if_large):
    train_texts = [
        *(generate_text(n % 40, 60) for n in range(41)),
        None,
        "",
        "É é A\u00a0b",
        "x" * 100,
    ]
    texts = [*train_texts, "Unseen " * 300, generate_text(99, 50_000), "X" * 100 + " é"]
    model = fit_maxent(
        table(spark, [(None, text) for text in train_texts]),
        SMALL_ARCHITECTURE,
        common_words=50,
    )
    rows = [(n % 5 or None, text) for n, text in enumerate(texts)]
    scored = score_texts(table(spark, rows), model).collect()
    assert np.allclose(
        sorted(row[1:5] for row in scored), sorted(unigram_scores(train_texts, texts))
    )
    assert all(-np.inf < row.score < 0 for row in scored)
    num_oov_slots = SMALL_ARCHITECTURE.slots - len(model.entries.words)
    assert model.slot_mass.sum() == pytest.approx(
        model.tokens + 0.1 * (model.types + num_oov_slots)
    )


def test_model_learns_bigram_and_skip_gram_dependencies(spark):
    rng = random.Random(2)

    def make_text(next_shift: int = 0, skip_shift: int = 0) -> str:
        return " ".join(
            f"a{a} b{(a + next_shift) % 8} c{c} gap{rng.randrange(900)} d{(c + skip_shift) % 8}"
            for a, c in (rng.choices(range(8), k=2) for _ in range(30))
        )

    model = fit_maxent(
        table(spark, [(n, make_text()) for n in range(400)]).repartition(6),
        SMALL_ARCHITECTURE,
    )
    held_out_docs = table(
        spark,
        list(
            enumerate([make_text(), make_text(next_shift=1), make_text(skip_shift=1)])
        ),
    )
    regular, wrong_bigrams, wrong_skip_grams = sorted(
        score_texts(held_out_docs, model).collect()
    )
    assert regular.score > 0.65 * regular.base_score
    assert regular.score > max(wrong_bigrams.score, wrong_skip_grams.score) + 15


def test_distinguishes_words_sharing_an_entry_as_context_and_target(spark):
    def make_bigram(first: int, second: int) -> str:
        return f"ask{first}ing tell{second}ing"

    # Filler words occupy all single-word entries, and all remaining words share the same suffix.
    filler = " ".join(f"common{n}" for n in range(SMALL_ARCHITECTURE.slots))
    train_texts = [filler, filler, *(make_bigram(n, n) for n in range(100))] * 60
    model = fit_maxent(table(spark, list(enumerate(train_texts))), SMALL_ARCHITECTURE)
    texts = [make_bigram(n, (n + shift) % 100) for shift in (0, 1) for n in range(100)]
    scored = sorted(score_texts(table(spark, list(enumerate(texts))), model).collect())
    matched, mismatched = np.reshape([row.score for row in scored], (2, 100))
    assert (matched > mismatched).all() and (matched - mismatched).mean() > 1


@pytest.mark.parametrize("words", [0, 1, 8, 5000])
def test_leaf_probabilities_sum_to_one_for_any_vocabulary_size(words):
    rng = np.random.default_rng(3)
    slots = np.append(np.arange(SMALL_ARCHITECTURE.slots), rng.geometric(0.5, words))
    mass = rng.random(len(slots))
    leaves, branches = build_softmax_tree(slots, mass, SMALL_ARCHITECTURE.width)
    assert len(set(leaves)) == len(slots)
    texts = np.array([[leaves[-1], last] for last in leaves])

    def compute_probabilities(weights: np.ndarray) -> np.ndarray:
        network = Network(
            SMALL_ARCHITECTURE,
            np.bincount(slots, mass),
            weights.astype(np.float32),
            branches,
        )
        return (
            10
            ** network.log10_probabilities(texts.ravel(), np.full(len(texts), 2))[1::2]
        )

    assert compute_probabilities(
        rng.normal(size=SMALL_ARCHITECTURE.table_shape)
    ).sum() == pytest.approx(1, abs=1e-5)
    assert np.allclose(
        compute_probabilities(np.zeros(SMALL_ARCHITECTURE.table_shape)),
        mass / mass.sum(),
    )


@pytest.mark.parametrize("width", [2, 8, 32, 64])
def test_sample_categorical_matches_inverse_cdf_sampling(width):
    rng = np.random.default_rng(4)
    weights = rng.integers(1, 1000, (5000, width)).astype(np.float32)
    uniform_samples = np.append(np.float32([0, 1]), rng.random(4998, np.float32))
    cum_weights = weights.cumsum(axis=1)
    expected = (cum_weights >= uniform_samples[:, None] * cum_weights[:, -1:]).argmax(
        axis=1
    )
    assert np.array_equal(sample_categorical(weights, uniform_samples), expected)


def test_batched_scores_match_individual_scores():
    rng = np.random.default_rng(5)
    slots = np.append(np.arange(SMALL_ARCHITECTURE.slots), rng.geometric(0.5, 500))
    leaves, branches = build_softmax_tree(
        slots, np.ones(len(slots)), SMALL_ARCHITECTURE.width
    )
    weights = rng.normal(size=SMALL_ARCHITECTURE.table_shape).astype(np.float32)
    network = Network(SMALL_ARCHITECTURE, np.bincount(slots), weights, branches)
    texts = rng.choice(leaves, (40, 500))
    individual_scores = [
        network.log10_probabilities(text, np.array([500])) for text in texts
    ]
    batched_scores = network.log10_probabilities(texts.ravel(), np.full(40, 500))
    assert np.allclose(batched_scores, np.ravel(individual_scores), atol=1e-5)


def test_word_index_lookup_handles_hash_collisions(monkeypatch):
    def lookup_positions(vocabulary: list[str]) -> list[int]:
        queries = WordIndex.of(pa.array(["cd", "xy", "", "ab"]))
        return (
            WordIndex.of(pa.array(vocabulary, pa.string())).places_of(queries).tolist()
        )

    assert (lookup_positions(["ab", "", "cd"]), lookup_positions([])) == (
        [2, 3, 1, 0],
        [0, 0, 0, 0],
    )
    monkeypatch.setattr(
        lm_scoring, "hash_strings", lambda words: np.zeros(len(words), np.uint64)
    )
    assert lookup_positions(["ab", "", "cd"]) == [2, 3, 1, 0]


def test_training_scans_input_twice_regardless_of_averaging_rounds(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = table(spark, [(n, generate_text(n, 20)) for n in range(30)]).select("text")
    model = fit_maxent(
        docs.mapInArrow(count_rows, docs.schema), SMALL_ARCHITECTURE, averagings=4
    )
    assert (rows_read.value, model.tokens) == (2 * 30, 30 * 21)


def test_model_fitted_on_empty_input_can_score_texts(spark):
    model = fit_maxent(table(spark, []), SMALL_ARCHITECTURE)
    (row,) = score_texts(table(spark, [(1, "two words")]), model).collect()
    assert tuple(row) == pytest.approx(
        (1, 3, 0, 0, 0, -3 * np.log10(SMALL_ARCHITECTURE.slots)), abs=1e-5
    )
    assert score_texts(table(spark, []), model).isEmpty()


def test_multilevel_tree_aggregation_computes_weighted_mean(spark, monkeypatch):
    monkeypatch.setattr(averaging, "FAN_IN", 2)
    shape = 2, averaging.BLOCK_VALUES + 1

    def compute_mean_id(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.full(shape, ids.mean()), len(ids)

    df = spark.range(50, numPartitions=5).filter("id < 33")
    assert np.allclose(averaging.mean_over_partitions(df, compute_mean_id, shape), 16)
