"""All hosts and rules in these tests are synthetic."""

import random
from collections import Counter

from tests.llm.brute_force import url_verdict
from tests.llm.corpora import table
from tests.support import to_multiset
from waybook.llm.url_filter import classify_urls

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"


def test_classify_urls_matches_brute_force(spark, as_if_large):
    rng = random.Random(1)

    def generate_host(max_labels: int) -> str:
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "📦"], k=rng.randint(1, max_labels))
        )

    def generate_path() -> str:
        return rng.choice(["", "/" + "".join(rng.choices("x/.1 ", k=rng.randrange(3)))])

    rules = [
        (generate_host(3), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{generate_host(4)}{generate_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(2000)
    ]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://A.AB",
        "x://a.:80/x",
        "x://a/x\n/y://b",
        "x://É",
    ]
    urls += ["x://a/" + "x" * 50_000, *[urls[0]] * 1000]
    rows = [(n % 700 or None, url) for n, url in enumerate(urls)]
    classified_df = classify_urls(
        table(spark, rows, PAGES_SCHEMA), table(spark, rules, RULES_SCHEMA), "block"
    )
    assert to_multiset(classified_df) == Counter(
        (n, *url_verdict(url, rules, "block")) for n, url in rows
    )


def test_classify_urls_matches_hand_computed_verdicts(spark):
    rules = [("Example.org", None, "block"), ("example.org", "/open", "allow")]
    rules += [
        ("tie.net", "/", "allow"),
        ("tie.net", "/", "block"),
        (None, "/", "block"),
    ]
    expected = {
        "https://WWW.example.org": ("example.org", "block"),
        "https://a.b.example.org/open/1": ("example.org/open", "allow"),
        "https://badexample.org/": (None, "allow"),
        "https://example.org.example.com/": (None, "allow"),
        "https://tie.net/": ("tie.net/", "block"),
    }
    pages_df = table(spark, list(enumerate(expected)), PAGES_SCHEMA)
    classified_rows = sorted(
        classify_urls(
            pages_df, table(spark, [*rules, ("com", "/", None)], RULES_SCHEMA)
        ).collect()
    )
    assert [row[3:] for row in classified_rows] == list(expected.values())


def test_handles_empty_pages_or_rules(spark):
    pages_df = table(spark, [(1, "x://a/b")], PAGES_SCHEMA)
    rules_df = table(spark, [("a", "", "block")], RULES_SCHEMA)
    assert to_multiset(classify_urls(pages_df, table(spark, [], RULES_SCHEMA))) == {
        (1, "a", "/b", None, "allow"): 1
    }
    assert classify_urls(table(spark, [], PAGES_SCHEMA), rules_df).isEmpty()
