import random

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tests.llm.brute_force import expected_duplicate_groups
from tests.llm.corpora import replace_words, generate_text, table
from tests.support import to_multiset
from waybook.llm import near_duplicates
from waybook.llm.circulant import (
    MAX_MISS_PROBABILITY,
    UNIVERSE_SIZE,
    Banding,
    minhash_signature,
)
from waybook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def test_minhash_uses_circular_shifts_of_one_permutation_and_estimates_jaccard():
    initial_perm, circulant_perm = Banding(bands=200).permutations()
    windows = sliding_window_view(circulant_perm, 1000)
    hashes = np.random.default_rng(1).integers(2**63, size=3000).astype(np.uint64)
    sig_a, sig_b = (
        minhash_signature(subset, initial_perm, windows)
        for subset in (hashes[:2400], hashes[600:])
    )
    for shift in (0, 1, 999):
        permutation = np.roll(circulant_perm[:UNIVERSE_SIZE], -shift)
        assert (
            sig_a[shift]
            == permutation[initial_perm[hashes[:2400] % UNIVERSE_SIZE]].min()
        )
    assert (sig_a == sig_b).mean() == pytest.approx(0.6, abs=0.05)


def test_groups_match_all_pairs_comparison(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PROPOSAL_TILE", 2)
    monkeypatch.setattr(near_duplicates, "SWEEP_TILE", 16)
    monkeypatch.setattr(near_duplicates, "CROWD", 20)
    rng = random.Random(1)
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 30_000)
    variants = [
        replace_words(base_text, *rng.sample(range(120), rng.randint(1, 3)))
        for _ in range(120)
    ]
    overlapping = [
        " ".join(generate_text(3, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    # A shingle overlap of 17/20 is exactly at the threshold, and 16/19 is just below it.
    borderline = [
        generate_text(4, 24),
        generate_text(4, 21),
        generate_text(5, 23),
        generate_text(5, 20),
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
    ]
    corpus = [
        *variants,
        *overlapping,
        *borderline,
        *edge_cases,
        *[base_text] * 70,
        long_text,
        replace_words(long_text, 5, 29_999),
    ]
    texts = dict(zip(rng.sample(range(-100, 900), len(corpus)), corpus))
    groups = near_duplicate_groups(table(spark, list(texts.items())), 0.85)
    assert to_multiset(groups) == dict.fromkeys(
        expected_duplicate_groups(texts, "0.85"), 1
    )


@pytest.mark.parametrize("threshold", [0.02, 0.3, 0.5, 0.7, 0.79, 0.8, 0.85, 1])
def test_banding_bounds_false_negative_rate_at_threshold(threshold):
    banding = Banding.for_threshold(threshold)
    assert (1 - threshold**banding.rows) ** banding.bands <= MAX_MISS_PROBABILITY
    assert threshold < 0.8 or banding == Banding()


def test_finds_all_duplicate_pairs_at_low_threshold(spark):
    # Each pair shares 46 of its 86 shingles; the default banding would miss a quarter of the pairs.
    texts = {
        n: f"{generate_text(n // 2, 50)} {generate_text(n + 100, 20)}"
        for n in range(80)
    }
    groups = near_duplicate_groups(table(spark, list(texts.items())), 0.5)
    assert to_multiset(groups.select("doc_id", "component_id")) == {
        (n, n - n % 2): 1 for n in texts
    }


def test_large_duplicate_group_avoids_all_pairs_verification(spark, monkeypatch):
    original_confirm = near_duplicates._confirm
    pair_counts = []

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    base_text = generate_text(1, 100)
    groups = near_duplicate_groups(
        table(spark, [(n, f"{base_text} page {n}") for n in range(2000)])
    )
    assert to_multiset(groups.select("component_id")) == {(0,): 2000}
    assert sum(pair_counts) <= 3 * 2000


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    original_sweep = near_duplicates._sweep
    unmatched_counts = []

    def sweep_spy(members, *args):
        unmatched_counts.append(members.selectExpr("nvl(max(strays), 0)").first()[0])
        return original_sweep(members, *args)

    monkeypatch.setattr(near_duplicates, "_sweep", sweep_spy)
    monkeypatch.setattr(near_duplicates, "CROWD", 50)
    boilerplate = generate_text(-1, 100)
    rows = [(n, f"{boilerplate} {generate_text(n + 2, 30)}") for n in range(3000)]
    groups = near_duplicate_groups(table(spark, [*rows, (5000, rows[7][1] + " more")]))
    assert to_multiset(groups.filter("NOT kept").select("doc_id", "component_id")) == {
        (5000, 7): 1
    }
    assert max(unmatched_counts) <= 50


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text, "a"),
        (2, text, "a"),
        (3, replace_words(text, 50), "b"),
        (4, "x"),
        (4, "y"),
    ]
    docs = table(spark, [*rows, (None, text), (None, text), (5, None), (6, None)])
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    assert to_multiset(deduplicated_docs.select("doc_id", "text")) == {
        (2, text): 1,
        (4, "x"): 1,
        (None, text): 2,
        (5, None): 1,
        (6, None): 1,
    }


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).isEmpty()
