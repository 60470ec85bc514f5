import itertools

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import SYLLABLES, generate_text, table
from tests.support import to_multiset
from waybook.llm import crf
from waybook.llm.language import fit_languages, identify_languages, filter_by_language


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 60)
    ]
    invalid_rows = [
        (None, None, "north"),
        (1, "12 34", "digits"),
        (2, generate_text(2, 50), None),
    ]
    return fit_languages(table(spark, rows + invalid_rows), documents_per_language=15)


def path_weight(path, potentials, transitions) -> float:
    transition_weights = [transitions[a, b] for a, b in itertools.pairwise(path)]
    return np.prod(
        [*transition_weights, *potentials[range(len(path)), path]], dtype=float
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 4, 1, 4])
    potentials = rng.random((11, 3))
    transitions = rng.random((3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        paths = [list(path) for path in itertools.product(range(3), repeat=length)]
        weights = np.array(
            [path_weight(path, potentials[start:], transitions) for path in paths]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[range(start, start + length), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = crf.forward_backward(potentials, np.arange(11), lengths, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_gradient_matches_finite_difference_of_log_probability():
    rng = np.random.default_rng(2)
    ids = np.array([0, 1, 0, 2])
    labels = [0, 1, 1, 0]
    features = crf.extract_features(
        pa.array(["a", "ñandú", "ab"]), [pa.array(["a"]), pa.array(["ab"])]
    )
    parameters, direction = rng.normal(0, 0.2, (2, *crf.parameter_shape(2)))

    def log_probability(weights: np.ndarray) -> float:
        factors = crf.word_potentials(weights, features)[
            ids
        ], crf.transition_potentials(weights)
        paths = map(list, itertools.product(range(2), repeat=4))
        return np.log(
            path_weight(labels, *factors) / sum(path_weight(p, *factors) for p in paths)
        )

    logp_minus, logp_plus = (
        log_probability(parameters + step * direction) for step in (-0.01, 0.01)
    )
    gradient = crf.gradient(parameters, features, ids, np.array([4]), np.array(labels))
    assert (gradient * direction).sum() == pytest.approx(
        (logp_plus - logp_minus) / 0.02, abs=1e-3
    )


def test_identifies_language_of_unseen_short_texts(spark, model):
    languages = list(SYLLABLES) * 50
    rows = [
        (n, generate_text(1000 + n, 4, lang).upper() + "!")
        for n, lang in enumerate(languages)
    ]
    predictions = identify_languages(table(spark, rows), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == languages[row.doc_id] and 0.5 < row.score <= 1
        for row in predictions
    )


def test_locates_language_switches_and_labels_ambiguous_words_by_context(spark, model):
    north = generate_text(1, 10, "north")
    south = generate_text(2, 20, "south")
    text = (
        f"{north} dalta {north} 42 {generate_text(3, 9, 'east')} {south} dalta {south}"
    )
    (row,) = identify_languages(table(spark, [(1, text)]), model).collect()
    assert list(map(tuple, row.segments)) == [
        ("north", 0, 21),
        ("east", 21, 9),
        ("south", 30, 41),
    ]
    assert (row.lang_pred, row.score) == ("south", pytest.approx(41 / 71, abs=0.04))


def test_labels_and_filters_edge_case_rows(spark, model):
    multilingual_text = " ".join(generate_text(5, 30, lang) for lang in SYLLABLES)
    mostly_east_text = f"{generate_text(1, 20_000)} {generate_text(2, 40_000, 'east')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 📦"),
        (4, multilingual_text),
        (5, mostly_east_text),
    ]
    docs = table(
        spark, [*rows, (None, "skørvin"), (None, "skørvin"), (6, "ma" * 50_000)]
    )
    predictions = identify_languages(docs, model)
    assert to_multiset(predictions.filter("doc_id < 4").drop("doc_id")) == {
        ("und", 0, ()): 3
    }
    filtered_docs = filter_by_language(docs, model)
    assert filtered_docs.columns == docs.columns
    assert to_multiset(filtered_docs.select("doc_id")) == {(5,): 1, (6,): 1, (None,): 2}
    assert to_multiset(filter_by_language(docs, model, ["east"]).select("doc_id")) == {
        (5,): 1
    }


def test_supports_models_with_one_or_zero_languages(spark):
    docs = table(spark, [(1, "some words", "only"), (2, "...", "only")])
    monolingual_model = fit_languages(docs)
    empty_model = fit_languages(table(spark, []))
    predictions = identify_languages(docs, monolingual_model).drop("segments")
    assert set(to_multiset(predictions)) == {(1, "only", 1), (2, "und", 0)}
    assert to_multiset(
        identify_languages(docs, empty_model).select("lang_pred", "score")
    ) == {("und", 0): 2}
    assert filter_by_language(docs, empty_model).count() == 1
    assert identify_languages(table(spark, []), monolingual_model).isEmpty()
