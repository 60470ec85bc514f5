import unicodedata
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import parse_utc, make_df
from waybook.functions.money import split_evenly
from waybook.functions.text import fold_case_and_accents, match_key
from waybook.functions.times import add_hours, utc_day, utc_month


def evaluate(spark, expression, values, data_type="STRING"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(expression).toArrow().column(0).to_pylist()


def test_fold_case_and_accents_matches_unicodedata_for_decomposable_characters(spark):
    def fold_text(text):
        decomposed = unicodedata.normalize("NFD", text)
        return "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        ).lower()

    # Java and Python may use different Unicode versions, but both cover Unicode 3.2.
    ucd = unicodedata.ucd_3_2_0
    characters = [c for c in map(chr, range(0x30000)) if ucd.normalize("NFD", c) != c]
    texts = [" ".join(characters[n : n + 50]) for n in range(0, len(characters), 50)]
    texts += ["NÚÑEZ", "Nu\u0301n\u0303ez", " Ø ß 📦 ", "PLAIN", ""]
    assert evaluate(spark, fold_case_and_accents(F.col("value")), [*texts, None]) == [
        *map(fold_text, texts),
        None,
    ]


def test_match_key_normalizes_only_case_and_spaces(spark):
    cases = {
        "  Calle   Ñ 1 ": "calle ñ 1",
        "\tA\u00a0 B": "\ta\u00a0 b",
        "  ": None,
        None: None,
    }
    assert evaluate(spark, match_key("value"), cases) == list(cases.values())


def test_day_and_month_truncation_uses_utc(spark):
    times = [
        "2025-03-01 00:00:00",
        "2025-02-28 23:59:59.999999",
        "1969-12-31 23:59:59.5",
        None,
    ]
    days = [date(2025, 3, 1), date(2025, 2, 28), date(1969, 12, 31), None]
    assert evaluate(spark, utc_day("value"), times, "TIMESTAMP") == days
    months = [day and day.replace(day=1) for day in days]
    assert evaluate(spark, utc_month("value"), times, "TIMESTAMP") == months


def test_add_hours_uses_elapsed_time_across_dst_transition(spark):
    result = evaluate(
        spark, add_hours("value", 48), ["2024-04-06 12:00:00"], "TIMESTAMP"
    )
    assert result == [parse_utc("2024-04-08 12:00:00")]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1 - 10**19, 10**19 - 1), st.integers(1, 12)), min_size=20
    )
)
def test_split_evenly_distributes_remainder_and_preserves_total(spark, splits):
    rows, expected = [], []
    for units, n_shares in [*splits, (10**19 - 1, 1), (1 - 10**19, 7)]:
        quotient, remainder = divmod(abs(units), n_shares)
        for position in range(1, n_shares + 1):
            rows.append((Decimal(units).scaleb(-4), position, n_shares))
            expected.append(
                Decimal(quotient + (position <= remainder)).scaleb(-4).copy_sign(units)
            )
    df = make_df(spark, rows, "cost DECIMAL(19,4), position BIGINT, shares BIGINT")
    shares_df = df.select(split_evenly(*map(F.col, df.columns)))
    assert shares_df.toArrow().column(0).to_pylist() == expected
