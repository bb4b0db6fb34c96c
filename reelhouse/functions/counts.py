"""Parsing and aggregation of view, like and comment counts, which arrive as strings."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import as_column, is_missing
from reelhouse.schemas import COUNT_FIELDS

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_DIGITS_PATTERN = r"\A[0-9]{1,15}\z"


def read_count(text: Column | str) -> Column:
    """Parse a count as a bigint. Return 0 for null or empty input, and null if it is not a valid 64-bit integer."""
    text = as_column(text)
    return F.when(is_missing(text), 0).when(
        text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")
    )


def are_counts_parseable(video: Column | None = None) -> Column:
    """Return true if all three counts parse. Read them from the `video` struct if given, else from the row."""
    counts = COUNT_FIELDS if video is None else [video[name] for name in COUNT_FIELDS]
    return reduce(operator.and_, (read_count(count).isNotNull() for count in counts))


def measured_count(text: Column | str) -> Column:
    """Parse a count consisting only of 1 to 15 digits; return null otherwise.

    Growth metrics use this stricter parsing because treating a hidden count as 0 would look like a sharp drop.
    """
    text = as_column(text)
    return F.when(text.rlike(_PLAIN_DIGITS_PATTERN), text.try_cast("bigint"))


def decimal_sum(count: Column | str) -> Column:
    """Sum a group's non-null counts as a decimal to avoid overflow. Return 0 if there are none."""
    return F.zeroifnull(F.sum(as_column(count).cast("decimal(28,0)")))


def decimal_array_sum(counts: Column | str) -> Column:
    """Sum an array's elements with `decimal_sum` semantics. Return null for a null array."""
    return F.aggregate(
        counts,
        F.lit(0).cast("decimal(38,0)"),
        lambda acc, count: acc + F.zeroifnull(count),
    )


def try_bigint_sum(count: Column | str) -> Column:
    """Return `decimal_sum` as a bigint, or null on overflow, so an outlier cannot fail the job or wrap around."""
    return decimal_sum(count).try_cast("bigint")


def try_bigint_array_sum(counts: Column | str) -> Column:
    """Sum an array's elements with `try_bigint_sum` semantics. Return null for a null array."""
    return decimal_array_sum(counts).try_cast("bigint")


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor. SQL's `div` truncates toward zero instead."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
