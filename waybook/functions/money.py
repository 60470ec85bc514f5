"""Cost helpers: the high-cost threshold and splitting costs without rounding loss."""

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

Amount = int | Decimal

# An order is high-cost when it costs strictly more than this.
HIGH_COST = 20000

COST_TYPE = "decimal(19,4)"
COST_SUM_TYPE = "decimal(29,4)"
UNITS_PER_COST = 10_000


def amount(text: str) -> Decimal:
    """Parse a command-line amount as a Decimal."""
    try:
        return Decimal(text)
    except InvalidOperation:
        raise ValueError(text) from None


def is_high_cost(threshold: Amount = HIGH_COST) -> Column:
    """Return whether `cost` exceeds the threshold, or null if `cost` is null."""
    return F.col("cost") > F.lit(threshold)


def split_evenly(cost: Column, position: Column, num_shares: Column) -> Column:
    """Split `cost` into `num_shares` shares and return the one at the 1-based `position`.

    The shares sum exactly to `cost`: the remainder goes to the first shares, 0.0001 each. Uses
    two-step integer division because decimal division is slow and the largest costs would overflow
    a bigint if scaled to units in one step.
    """
    cost = cost.cast(COST_TYPE)
    whole = cost.cast("bigint")
    units = (whole % num_shares) * UNITS_PER_COST + (
        (cost - whole) * UNITS_PER_COST
    ).cast("bigint")
    remainder = units % num_shares
    extra = F.when(
        position <= F.abs(remainder), F.signum(remainder).cast("int")
    ).otherwise(0)
    fraction = (F.call_function("div", units, num_shares) + extra) * F.lit(
        1 / Decimal(UNITS_PER_COST)
    )
    return (F.call_function("div", whole, num_shares) + fraction).cast(COST_TYPE)
