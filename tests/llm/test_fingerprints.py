import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import replace_words, generate_text, table
from tests.support import executed_plan, make_df
from waybook.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    order_minhash,
)


def compute_similarities(spark, pairs, **options) -> list[float]:
    df = make_df(spark, pairs, "one STRING, other STRING")
    signatures = df.select(
        *(order_minhash(name, **options).alias(name) for name in df.columns)
    )
    return [
        row[0]
        for row in signatures.select(signature_similarity("one", "other")).collect()
    ]


def exact_collision_probability(text_a: str, text_b: str) -> float:
    """Return the fraction of token permutations giving both texts the same ordered bottom-2 tuple."""

    def index_occurrences(text: str) -> list[tuple[str, int]]:
        return [
            (word, text.split()[:i].count(word)) for i, word in enumerate(text.split())
        ]

    def select_bottom_two(tokens: list, order: tuple) -> list[str]:
        return [
            token[0] for token in tokens if token in sorted(tokens, key=order.index)[:2]
        ]

    a = index_occurrences(text_a)
    b = index_occurrences(text_b)
    orders = list(itertools.permutations({*a, *b}))
    return sum(
        select_bottom_two(a, order) == select_bottom_two(b, order) for order in orders
    ) / len(orders)


@pytest.mark.parametrize(
    "one, other", [("a b a c a", "b a a c"), ("a b c d", "a c b d e")]
)
def test_signature_similarity_matches_exact_collision_probability(spark, one, other):
    def add_word_suffix(text: str, n: int) -> str:
        return " ".join(f"{word}{n}" for word in text.split())

    pairs = [(add_word_suffix(one, n), add_word_suffix(other, n)) for n in range(1000)]
    mean = sum(compute_similarities(spark, pairs, k=1, length=8)) / len(pairs)
    assert mean == pytest.approx(exact_collision_probability(one, other), abs=0.03)


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    text = generate_text(1, 1000)
    halves_swapped = " ".join(text.split()[500:] + text.split()[:500])
    variants = [
        text,
        *(replace_words(text, *range(0, 1000, step)) for step in (100, 20, 5)),
        generate_text(2, 1000),
    ]
    variants += [halves_swapped, f"{text} {text}"]
    *edited, reordered, repeated = compute_similarities(
        spark, [(text, variant) for variant in variants], length=256
    )
    assert edited == sorted(set(edited), reverse=True)
    assert edited[0] == 1 and edited[-1] < 0.02
    assert reordered == pytest.approx(0.5, abs=0.1)
    assert repeated == pytest.approx(0.25, abs=0.1)


def test_character_shingles_handle_text_without_spaces(spark):
    text = generate_text(1, 300, "east").replace(" ", "")
    assert (
        compute_similarities(spark, [(text, text[9:] + "📦")], k=8, unit="character")[0]
        > 0.9
    )


def test_fingerprints_edge_cases_without_python_udf_or_extra_shuffle(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "one",
        "same " * 150_000,
        generate_text(1, 150_000),
    ]
    signatures = table(spark, [(None, text) for text in texts]).select(
        signature_to_hex(order_minhash("text"))
    )
    fingerprints = Counter(row[0] for row in signatures.collect())
    assert sorted(fingerprints.values()) == [1, 1, 2, 3]
    assert {len(fingerprint) for fingerprint in fingerprints} == {512}
    plan = executed_plan(
        spark.range(3).select(order_minhash(F.col("id").cast("string")))
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert table(spark, []).select(order_minhash("text")).isEmpty()
