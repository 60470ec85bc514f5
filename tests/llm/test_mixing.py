import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import table
from tests.support import to_multiset
from waybook.llm.mixing import mix, plan_mix


def make_document(doc_id, num_words, source):
    return doc_id, "w " * num_words, None, source


def test_targets_follow_weights_and_redistribute_excess_from_capped_sources(spark):
    rows = [
        make_document(1, 700, "B"),
        make_document(2, 10, "a"),
        make_document(3, 130, "é"),
        make_document(4, 160, None),
    ]
    plan = plan_mix(table(spark, rows), (1, 2, 3)).collect()
    # "a" is capped at 30. Its excess takes "é" to its cap of 390; two weight-1 sources split the remaining 580.
    assert {row.source: row.target for row in plan} == {
        "B": 290,
        "a": 30,
        "é": 390,
        None: 290,
    }
    assert {row.doc_id: row.taken for row in plan} == {1: 0, 2: 30, 3: 390, 4: 320}


def test_deep_tree_meets_targets_within_half_a_document(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        make_document(n, rng.randint(1, 40), rng.choice("aaabc")) for n in range(1500)
    ]
    plan = plan_mix(
        table(spark, rows), {"a": 1, "b": 2, "c": 0.7}, fan_in=10
    ).toPandas()
    by_source = plan.groupby("source").agg({"taken": "sum", "target": "max"})
    assert (by_source.taken - by_source.target).abs().max() <= 20
    assert ((plan.copies - plan.target / plan.source_size).abs() < 1).all()

    reordered_plan = plan_mix(
        table(spark, rows[::-1]).coalesce(1), {"a": 1, "b": 2, "c": 0.7}, fan_in=10
    )
    assert to_multiset(reordered_plan.select("doc_id", "taken")) == Counter(
        zip(plan.doc_id, plan.taken)
    )


def test_sampling_probability_is_independent_of_document_length(spark):
    rows = [make_document(n, 1 if n % 2 else 30, "only") for n in range(6000)]
    plan = plan_mix(table(spark, rows), (1,), budget=0.3).toPandas()
    assert np.allclose(plan.groupby("size").copies.mean(), 0.3, atol=0.03)


def test_long_document_sampling_is_unbiased_and_short_documents_offset_the_error(spark):
    sizes = [900, 200, *[40] * 40, *[9] * 30]
    rows = [
        make_document(n, size, str(n // len(sizes)))
        for n, size in enumerate(sizes * 600)
    ]
    plan = plan_mix(table(spark, rows), (1,), budget=0.4).toPandas()
    assert np.allclose(plan.groupby("size").copies.mean(), 0.4, atol=0.06)
    by_source = plan.groupby("source").agg({"taken": "sum", "target": "max"})
    abs_errors = (by_source.taken - by_source.target).abs()
    assert abs_errors.max() <= 100 and abs_errors.median() <= 5


def test_plan_and_mix_agree_on_edge_case_rows(spark):
    rows = [make_document(1, 5, "a")] * 2 + [
        make_document(None, 3, None),
        make_document(None, 4, None),
        make_document(1, 6, "a"),
    ]
    rows += [(2, None, None, "b"), (3, "", None, "b"), (4, " \t\n", None, "a")]
    docs = table(spark, [*rows, make_document(5, 200_000, "c")])
    plan = plan_mix(docs, (1, 2, 3))
    assert to_multiset(plan.select("doc_id", "size", "copies")) == Counter(
        [(1, 5, 3), (1, 5, 3), (1, 6, 3), (None, 3, 3), (None, 4, 3), (5, 200_000, 1)]
        + [(2, 0, 0), (3, 0, 0), (4, 0, 0)]
    )
    mixed_docs = mix(docs, (1, 2, 3))
    assert mixed_docs.columns == docs.columns
    assert to_multiset(mixed_docs.where("size = 'other'").select("doc_id")) == {
        (1,): 9,
        (None,): 6,
        (5,): 1,
    }


def test_plan_mix_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(table(spark, []), (1,)).isEmpty()
    with pytest.raises(ValueError):
        plan_mix(table(spark, []), (1, -1))
