"""All addresses, numbers and keys in these tests are synthetic."""

import random

from tests.llm.brute_force import find_regex_spans
from tests.llm.corpora import table
from tests.support import make_df, plans_of_all_steps
from waybook.llm.personal_data import find_personal_data, redact

FRAGMENTS = [
    *"a@b.c @ . - + _ ( ) 0 25 256 007 x 📦 é".split(),
    *[
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "+411111111117",
        " ",
        "\n",
    ],
]


def test_format_based_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1" * 30 + ".1.1.1",
        "a@b.co 📦 " * 3000,
    ]
    with plans_of_all_steps() as plans:
        result = find_personal_data(table(spark, list(enumerate(texts)))).collect()
    assert {
        row.doc_id: [span[:3] for span in row.spans if span.by_form] for row in result
    } == {doc_id: find_regex_spans(text) for doc_id, text in enumerate(texts)}
    assert plans and not any("Python" in plan or "InArrow" in plan for plan in plans)


def test_patterns_bootstrapped_from_seeds_detect_unseen_identifiers(spark, as_if_large):
    local_numbers = [f"555-01{n:02d}" for n in range(12)]
    texts = [f"Please ring +1 202 555 {n:04d} today." for n in range(150)]
    texts += [f"Please ring {number} today. Fax: {number}" for number in local_numbers]
    texts += [f"Badge B-{n:05d}" for n in range(10)]
    # A context is not trusted if it is shared by several PII types or mostly matches other values.
    texts += [
        f"see a{n}@mail.example, see 10.0.0.{n}, see part-{n}00" for n in range(20)
    ]
    texts += ["Fax: 555-7777", "Order 555-0101", "hello a@b.cd"]
    texts += ["hello a@b.cd hello 123456"] * 30
    seeds_df = make_df(
        spark, [(f"B-{n:05d}", "badge") for n in range(9)], "value STRING, kind STRING"
    )
    result = find_personal_data(
        table(spark, list(enumerate(texts))), seeds_df
    ).collect()
    discovered = [
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in result
        for span in row.spans
        if not span.by_form
    ]
    expected_phones = [
        ("phone", number) for number in [*local_numbers, *local_numbers, "555-7777"]
    ]
    assert sorted(discovered) == [("badge", f"B-{n:05d}") for n in range(10)] + sorted(
        expected_phones
    )


def test_grouped_digits_are_detected_as_a_single_span(spark):
    numbers = ["202 555 0143", "(017) 555-7713", "(017)555-7714", "1 (202) 555-0144"]
    numbers += ["202-555 0145"]
    cases = {f"Please ring {number} today.": [number] for number in numbers}
    cases |= {
        "Please ring 555-0101 3 times": ["555-0101"],
        "Please ring 202 555 0146 2nd floor": ["202 555 0146"],
        "Please ring 1 2 3 today.": [],
        "Order 202 555 0147": [],
    }
    texts = [*cases, *(f"Please ring +1 202 555 {n:04d} today." for n in range(60))]
    result = sorted(find_personal_data(table(spark, list(enumerate(texts)))).collect())
    assert [
        [
            (span.kind, text[span.start : span.end])
            for span in row.spans
            if not span.by_form
        ]
        for text, row in zip(texts, result)
    ] == [[("phone", number) for number in cases.get(text, [])] for text in texts]


def test_handles_long_texts_null_ids_and_duplicate_rows(spark):
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 200_000,
        "+1" + "." * 200_000,
    ]
    rows = [(None, text) for text in [*long_texts, "a@b" + ".c" * 100_000]] + [
        (1, "1.2.3.4")
    ] * 2
    result = find_personal_data(table(spark, rows)).collect()
    assert sorted([span[:3] for span in row.spans] for row in result) == [
        *[[]] * 4,
        [("email", 0, 200_003)],
        *[[("ip", 0, 7)]] * 2,
    ]
    assert find_personal_data(table(spark, [])).isEmpty()


def test_redact_merges_overlapping_spans(spark):
    spans = [("phone", 2, 8), ("card", 3, 5), ("ip", 6, 9), ("email", 10, 11)]
    span_structs = [dict(zip(("kind", "start", "end"), span)) for span in spans]
    ddl = "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    df = make_df(
        spark, [("📦 1234567 x!", span_structs), ("clean", []), (None, [])], ddl
    )
    redacted = [row[0] for row in df.select(redact("text", "spans")).collect()]
    assert redacted == ["📦 <phone> <email>!", "clean", ""]
