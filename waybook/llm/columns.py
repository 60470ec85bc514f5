"""Column expressions shared by several operators. All of them run in the JVM."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_column(column: Column | str) -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def id_column(column: str) -> Column:
    return F.col(column).cast("bigint")


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    The optimizer may inline a named column into a lambda, which then re-evaluates it per element.
    """
    return F.transform(F.array(value), body)[0]


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"ARRAY<{element_type}>")


def partition_point(array: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements matching `predicate` by binary search. They must precede all others."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(array, index + step - 1)), index + step
        ).otherwise(index)

    return F.aggregate(_halving_steps(array), F.lit(0), advance)


def prefix_scan(array: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of non-negative integers using `merge`, in O(n log n)."""

    def scan_step(acc: Column, step: Column) -> Column:
        return F.transform(
            acc, lambda x, i: merge(x, F.coalesce(F.get(acc, i - step), F.lit(0)))
        )

    return let(
        array.cast("ARRAY<INT>"),
        lambda xs: F.aggregate(_halving_steps(xs), xs, scan_step),
    )


def _halving_steps(array: Column) -> Column:
    """Return descending powers of two, ending at 1, that sum to at least the array's length."""
    max_exponent = F.floor(F.log2(F.size(array) + 1)).cast("int")
    exponents = F.sequence(max_exponent, F.lit(0), F.lit(-1))
    return F.transform(exponents, lambda e: F.call_function("shiftleft", F.lit(1), e))
