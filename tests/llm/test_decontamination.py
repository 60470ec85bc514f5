from unittest import mock

import numpy as np
import pytest

from tests.llm.brute_force import best_window_similarity
from tests.llm.corpora import replace_words, generate_text, table
from tests.support import to_multiset
from waybook.llm import decontamination
from waybook.llm.decontamination import MatchConfig, drop_contaminated, find_leaks
from waybook.llm.simhash import HammingIndex, simhash_windows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize("size", [1, 20, 9000])
def test_window_simhash_matches_direct_computation(size):
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**64, size=30_000, dtype=np.uint64)
    weights = rng.integers(1, 12, 30_000)
    starts = np.arange(0, 30_001 - size, 1637)
    for start, actual in zip(
        starts, simhash_windows(hashes, weights, {size: starts})[size]
    ):
        bits = np.unpackbits(hashes[start : start + size].view(np.uint8)).reshape(
            -1, 64
        )
        votes = weights[start : start + size] @ (2 * bits.astype(int) - 1)
        assert actual == np.packbits(votes > 0).view(np.uint64)[0]


@pytest.mark.parametrize("radius", [0, 3, 4, 11])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(2)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    noise = np.packbits(rng.random((6000, 64)) < rng.random((6000, 1)) / 4).view(
        np.uint64
    )
    queries = np.tile(fingerprints, 20) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


@pytest.mark.parametrize("block_bytes", [10**6, 15_000])
def test_finds_verbatim_items_at_correct_offsets(spark, as_if_large, block_bytes):
    items = [(n, generate_text(n, n)) for n in [*range(5, 70), 400]]
    rows = [
        (
            n * 100 + offset,
            f"{generate_text(-n - 500, offset)} {text} {generate_text(n + 900, n % 2 * 20)}",
        )
        for n, text in items
        for offset in range(15)
    ]
    result = find_leaks(
        table(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    assert to_multiset(result) == {
        (n, True, ((n // 100, 1.0, n % 100),)): 1 for n, _ in rows
    }


def test_finds_perturbed_items_but_not_reordered_words_or_short_excerpts(spark):
    items = [(n, generate_text(n, 40) + " straße") for n in range(50)]
    perturbations = [
        lambda text: text.upper().replace(" ", "!! | "),
        lambda text: replace_words(text, 7, 25),
        lambda text: text.replace(text.split()[20] + " ", "", 1),
        lambda text: " ".join(sorted(text.split())),
        lambda text: " ".join(text.split()[:10]),
    ]
    rows = [
        (
            kind,
            f"{generate_text(n + 100, 90 + n)} {perturb(text)} {generate_text(n + 200, 90)}",
        )
        for kind, perturb in enumerate(perturbations)
        for n, text in items
    ]
    result = find_leaks(table(spark, rows), table(spark, items, BENCHMARK_SCHEMA))
    assert to_multiset(result.drop("leaks")) == {
        (kind, kind < 3): 50 for kind in range(5)
    }


def test_finds_all_edited_copies_meeting_similarity_threshold(spark):
    # Items share no words, so all words have equal weight.
    items = [(n, " ".join(f"i{n}w{k}" for k in range(15 + n % 20))) for n in range(100)]
    rng = np.random.default_rng(3)
    rows = []
    expected = set()
    for doc_id, (n, item) in enumerate(items * 12):
        positions = rng.choice(len(item.split()), 1 + doc_id % 3, replace=False)
        text = f"{generate_text(doc_id, doc_id % 23)} {replace_words(item, *positions)} {generate_text(n, doc_id % 7)}"
        rows.append((doc_id, text))
        if best_window_similarity(item, text) >= MatchConfig().threshold:
            expected.add((doc_id, n))
    result = find_leaks(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert len(expected) > 500
    assert not expected - {
        (row.doc_id, leak.item_id) for row in result for leak in row.leaks
    }


@pytest.mark.parametrize("block_bytes", [10**6, 8000])
def test_finds_partially_quoted_or_interrupted_items(spark, block_bytes):
    items, cases = [(n, generate_text(n, n)) for n in range(15, 60)], []
    for n, text in items:
        words = text.split()
        num_quoted = 40 if n == 59 else n * 3 // 4
        head, tail = words[: n // 2], words[n // 2 :]
        cases += [(words[:num_quoted], [n]), (words[-num_quoted:], [n])]
        cases += [
            ([*head, generate_text(n + 100, gap), *tail], [n]) for gap in (8, n, 2 * n)
        ]
        cases += [
            (words[: n // 3] * 4, []),
            ([*head, generate_text(n + 100, 1000), *tail], []),
        ]
    rows = [
        (doc_id, " ".join([generate_text(1, 30), *excerpt, generate_text(2, 30)]))
        for doc_id, (excerpt, _) in enumerate(cases)
    ]
    result = find_leaks(
        table(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        block_bytes=block_bytes,
    )
    leaks_per_doc = [row.leaks for row in sorted(result.collect())]
    assert [[leak.item_id for leak in leaks] for leaks in leaks_per_doc] == [
        ids for _, ids in cases
    ]
    # The item-length match window may shift by up to the number of omitted or inserted words.
    for leaks, (excerpt, _) in zip(leaks_per_doc, cases):
        length = len(" ".join(excerpt).split())
        assert all(
            abs(leak.first_word - 30) <= abs(length - leak.item_id) for leak in leaks
        )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(threshold=0.3, radius=15, width=2)]
)
def test_prefiltered_block_search_matches_single_block_search(spark, matching):
    edge_cases = [
        None,
        "",
        "?!",
        "yes",
        "too short",
        "four words in all",
        "la " * 50,
        "one two " * 9,
    ]
    texts = [generate_text(n, n) for n in range(5, 200, 3)]
    rows = [
        *edge_cases,
        *(f"{generate_text(1000, 30)} {text}" for text in edge_cases),
        generate_text(1001, 50_000),
    ]
    for n, text in enumerate(texts):
        words = text.split()
        rows += [
            f"{generate_text(n + 300, n)} {replace_words(text, *range(3, len(words), 8 + n % 20))} end"
        ]
        rows += [
            " ".join(words[: len(words) * 3 // 4]),
            " ".join(words[len(words) // 3 :]),
        ]
    docs = table(spark, list(enumerate(rows)))
    items = table(spark, list(enumerate(edge_cases + texts)), BENCHMARK_SCHEMA)
    expected = to_multiset(find_leaks(docs, items, matching, block_bytes=10**6))
    assert 50 < sum(contaminated for _, contaminated, _ in expected) < len(rows)
    assert (
        to_multiset(find_leaks(docs, items, matching, block_bytes=40_000)) == expected
    )


def test_flags_long_excerpts_from_long_items(spark):
    words = generate_text(1, 700).split()
    excerpts = [words[start : start + 96] for start in range(0, 605, 11)] + [
        words[-64:]
    ]
    rows = [
        (1, f"{generate_text(2, 40)} {' '.join(excerpt)} {generate_text(3, 40)}")
        for excerpt in excerpts
    ]
    docs = table(spark, [*rows, (2, f"{generate_text(2, 90)} {' '.join(words[:15])}")])
    items = table(spark, [(7, " - ".join(words))], BENCHMARK_SCHEMA)
    assert to_multiset(find_leaks(docs, items).drop("leaks")) == {
        (1, True): len(rows),
        (2, False): 1,
    }
    assert (
        find_leaks(docs, items, MatchConfig(passage_words=None))
        .filter("contaminated")
        .isEmpty()
    )


def test_block_search_skips_clean_documents_for_large_benchmark(spark):
    items = [(n, generate_text(n, 15 + n % 45)) for n in range(3000)]
    clean_rows = [(n, generate_text(n + 5000, 300)) for n in range(1000)]
    contaminated_rows = [
        (-n, f"{generate_text(n + 7000, 100)} {items[n][1]}") for n in range(1, 21)
    ]
    docs = table(spark, clean_rows + contaminated_rows)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    with mock.patch.object(
        decontamination, "_search", wraps=decontamination._search
    ) as search_spy:
        result = find_leaks(docs, benchmark).filter("contaminated")
    assert to_multiset(result.select("doc_id")) == {
        (doc_id,): 1 for doc_id, _ in contaminated_rows
    }
    assert [call.args[0].count() for call in search_spy.call_args_list] == [20, 20]


def test_handles_edge_cases_and_empty_inputs(spark):
    item = generate_text(1, 30)
    items = [(None, item), (None, item), (1, None), (2, ""), (3, "too short")]
    rows = [
        (None, item),
        (None, "far too short"),
        (1, None),
        (2, ""),
        (2, ""),
        (2, item),
    ]
    rows += [(5, "Too short!")]
    docs = table(
        spark,
        [
            *rows,
            (3, f"{generate_text(2, 100_000)} {item}"),
            (4, generate_text(2, 100_000)),
        ],
    )
    clean_docs = drop_contaminated(docs, table(spark, items, BENCHMARK_SCHEMA))
    assert clean_docs.columns == docs.columns
    assert to_multiset(clean_docs.select("doc_id")) == {
        (None,): 1,
        (1,): 1,
        (2,): 2,
        (4,): 1,
    }
    assert drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA)).count() == 9
    assert find_leaks(table(spark, []), table(spark, items, BENCHMARK_SCHEMA)).isEmpty()
    assert find_leaks(
        table(spark, []), table(spark, items, BENCHMARK_SCHEMA), block_bytes=200
    ).isEmpty()
