import itertools
import random
import string

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, make_df, max_partition_share
from waybook.operators import similarity
from waybook.operators.similarity import find_candidate_pairs, find_similar_pairs

LETTERS = "abñ 📦"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(prev[j] + 1, row[-1] + 1, prev[j - 1] + (left_char != right_char))
            )
    return row[-1]


def add_typos(text: str, rng: random.Random) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos] + rng.choice(["", "", *LETTERS]) + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.fixture(scope="module")
def texts():
    """Groups of near-duplicate strings of increasing length, starting at zero. Some IDs repeat."""
    rng = random.Random(2)
    originals = ["".join(rng.choices(LETTERS, k=length)) for length in range(26)]
    return [
        (len(original) % 6, rng.randrange(1500), add_typos(original, rng))
        for original in originals
        for _ in range(25)
    ]


@pytest.fixture(scope="module")
def all_distances(texts):
    distances = {}
    for (block_a, a, text_a), (block_b, b, text_b) in itertools.combinations(
        sorted(texts), 2
    ):
        if block_a == block_b and a != b and abs(len(text_a) - len(text_b)) <= 2:
            distance = edit_distance(text_a, text_b)
            distances[block_a, a, b] = min(
                distance, distances.get((block_a, a, b), distance)
            )
    return distances


@pytest.mark.parametrize(
    "max_distance, small_block_rows", [(2, 0), (2, 110), (1, 0), (0, 0)]
)
def test_similar_pairs_match_brute_force(
    spark, texts, all_distances, max_distance, small_block_rows
):
    df = make_df(spark, texts, "block BIGINT, id BIGINT, text STRING")
    expected = {(*pair, d): 1 for pair, d in all_distances.items() if d <= max_distance}
    assert (
        to_multiset(find_similar_pairs(df, ["block"], max_distance, small_block_rows))
        == expected
    )


def test_large_block_avoids_all_pairs_comparison(spark):
    base_df = spark.range(45_000).selectExpr(
        "0 AS block", "id", "left(md5(string(id)), 18) text"
    )
    similar_df = base_df.filter("id = 5").selectExpr(
        "block", "-1L AS id", "'x' || text || 'y' AS text"
    )
    assert to_multiset(find_similar_pairs(base_df.union(similar_df), ["block"], 2)) == {
        (0, -1, 5, 2): 1
    }


def test_splitting_hot_signatures_preserves_all_pairs(spark):
    rng = random.Random(3)
    texts = [
        f"ana {add_typos(''.join(rng.choices('abñ', k=4)), rng)} paz"
        for _ in range(150)
    ]
    df = make_df(
        spark, [(0, *row) for row in enumerate(texts)], "block INT, id INT, text STRING"
    )
    pairs = itertools.combinations(enumerate(texts), 2)
    distances = [
        (0, a, b, edit_distance(text_a, text_b)) for (a, text_a), (b, text_b) in pairs
    ]
    expected = {row: 1 for row in distances if row[-1] <= 2}
    assert to_multiset(find_similar_pairs(df, ["block"], 2, crowd=2)) == expected


def test_long_common_prefix_yields_few_candidates_per_name(spark):
    rng, count = random.Random(4), 10_000
    suffixes = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(count)]
    rows = [(0, f"maria jose garcia {suffix}", 1) for suffix in suffixes]
    texts = make_df(spark, rows, "block INT, text STRING, ids INT").repartition(4)
    assert (
        find_candidate_pairs(texts, ["block"]).filter("text <> other_text").count()
        < 30 * count
    )


def test_pairs_for_frequent_name_are_spread_across_partitions(spark, as_if_large):
    same_name_df = spark.range(1000).selectExpr(
        "0 AS block", "id", "'ana ruiz' AS text"
    )
    pairs = similarity._search(same_name_df, ["block"], F.lit(True), crowd=16)
    assert pairs.count() == 1000 * 999
    assert max_partition_share(pairs) < 0.5


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError):
        find_similar_pairs(spark.range(1), ["block"], 3)
