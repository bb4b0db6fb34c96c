"""Parse ISO 8601 durations into whole seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.counts import decimal_array_sum
from reelhouse.functions.text import as_column

# Seconds per week, day, hour, minute and second. Years and months have no fixed length and are ignored.
_UNIT_SECONDS = {"W": 604_800, "D": 86_400, "H": 3_600, "M": 60, "S": 1}
# Durations of a billion days or more are treated as invalid.
_DURATION_LIMIT_SECONDS = 1_000_000_000 * 86_400

# Fast path: nearly all durations have only small integer components, such as PT1H2M10S or P1D.
_SIMPLE_DURATION_PATTERN = (
    r"\AP(?:\d{1,7}+W)?(?:\d{1,7}+D)?(?:T(?:\d{1,7}+H)?(?:\d{1,7}+M)?(?:\d{1,7}+S)?)?\z"
)

_IGNORED_NUMBER_PATTERN = r"\d+(?:[.,]\d+)?"
_NUMBER_PATTERN = r"(\d+)(?:[.,](\d+))?"
# Capture groups alternate between the integer and fractional digits of each unit.
_DURATION_PATTERN = (
    rf"\A[+-]?P(?:{_IGNORED_NUMBER_PATTERN}Y)?(?:{_IGNORED_NUMBER_PATTERN}M)?(?:{_NUMBER_PATTERN}W)?(?:{_NUMBER_PATTERN}D)?"
    rf"(?:T(?:{_NUMBER_PATTERN}H)?(?:{_NUMBER_PATTERN}M)?(?:{_NUMBER_PATTERN}S)?)?\z"
)
_INTEGER_GROUPS = "$1 $3 $5 $7 $9"
_FRACTION_GROUPS = "$2 $4 $6 $8 $10"


def duration_seconds(text: Column | str) -> Column:
    """Parse a duration into seconds, truncated toward zero. Return 0 for null, invalid or out-of-range input."""
    text = as_column(text)
    return (
        F.when(text.rlike(_SIMPLE_DURATION_PATTERN), _parse_simple_duration(text))
        .when(text.rlike(_DURATION_PATTERN), _parse_general_duration(text))
        .otherwise(0)
    )


def _parse_simple_duration(text: Column) -> Column:
    """Parse a simple duration into seconds. Splitting on unit designators is much faster than regex capture groups."""
    seconds = F.lit(0)
    remaining = F.replace(F.substring_index(text, "P", -1), F.lit("T"))
    for designator, unit_seconds in _UNIT_SECONDS.items():
        amount = F.substring_index(remaining, designator, 1).try_cast("bigint")
        seconds += F.when(text.contains(designator), amount * unit_seconds).otherwise(0)
        remaining = F.substring_index(remaining, designator, -1)
    return seconds


def _parse_general_duration(text: Column) -> Column:
    """Parse any valid duration into seconds."""
    integers, fractions = (
        F.split(F.regexp_replace(text, _DURATION_PATTERN, groups), " ")
        for groups in (_INTEGER_GROUPS, _FRACTION_GROUPS)
    )
    # Clamping followed by modulo maps durations at or above the limit to 0 without evaluating the expression twice.
    seconds = F.pmod(
        F.least(
            _units_to_seconds(integers) + _fractions_to_seconds(fractions),
            F.lit(_DURATION_LIMIT_SECONDS),
        ),
        F.lit(_DURATION_LIMIT_SECONDS),
    )
    return seconds.cast("bigint") * F.when(text.startswith("-"), -1).otherwise(1)


def _units_to_seconds(amounts: Column) -> Column:
    """Sum per-unit digit strings as seconds. Empty strings count as 0; values that overflow bigint are out of range."""

    def to_seconds(digits: Column, unit_seconds: Column) -> Column:
        amount = F.coalesce(
            F.concat(F.lit("0"), digits).try_cast("bigint"),
            F.lit(_DURATION_LIMIT_SECONDS),
        )
        return amount.cast("decimal(19,0)") * unit_seconds

    return decimal_array_sum(
        F.zip_with(amounts, F.lit(list(_UNIT_SECONDS.values())), to_seconds)
    )


def _fractions_to_seconds(fractions: Column) -> Column:
    """Sum the fractional parts of all units, truncated to whole seconds.

    Uses long multiplication from the last decimal place to the first, keeping only the carry. This is exact
    for any number of digits, whereas floating point evaluates 4.1 minutes to just under 246 seconds.
    """
    max_scale = F.greatest(F.array_max(F.transform(fractions, F.length)), F.lit(1))

    def propagate_carry(carry: Column, position: Column) -> Column:
        digits = F.transform(
            fractions, lambda fraction: F.substring(fraction, position, 1)
        )
        return F.call_function("div", carry + _units_to_seconds(digits), F.lit(10))

    return F.aggregate(
        F.sequence(max_scale, F.lit(1)), F.lit(0).cast("bigint"), propagate_carry
    )
