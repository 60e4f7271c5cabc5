"""Validation predicates and an exact mean for measured values.

Spark orders NaN above every number, so NaN passes `value >= 0` but fails any upper bound check.
"""

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnan,
    lit,
    log2,
    nanvl,
    rint,
    shiftrightunsigned,
    try_sum,
    when,
    xxhash64,
)

from fleetlake.functions.times import floor_div

# Larger values are sensor faults and would dominate any statistic that squares them.
PLAUSIBLE_MAX = 1e6


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_number(value: Column | str) -> Column:
    """Check that the value is neither null nor NaN."""
    return _to_column(value).isNotNull() & ~isnan(value)


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) <= sys.float_info.max


def is_non_negative(value: Column | str) -> Column:
    """Check that the value is zero or greater, with no upper bound. Returns null for null input.

    This is the only cleaning rule the rollup applies.
    """
    return (_to_column(value) >= 0) & ~isnan(value)


def is_plausible(value: Column | str) -> Column:
    """Check that the value is between zero and `PLAUSIBLE_MAX`, inclusive. Returns null for null input."""
    return _to_column(value).between(0, PLAUSIBLE_MAX)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a pseudo-random number in the open interval (0, 1).

    Unlike `rand`, the result is deterministic across task retries.
    """
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def rounded_mean(value: Column | str) -> Column:
    """Aggregate non-negative values to their decimal mean, rounded half up to two places.

    A floating-point mean can fall on either side of a tie such as 1.005, depending on row order. This sum is
    exact, so the result is independent of partitioning. Typical readings are summed as integer thousandths,
    which costs no more than `avg` and supports 9e11 rows per group. Other values are summed as decimals, or
    with a deterministic binary sum if they would overflow the decimal type. Nulls are ignored.
    """
    value = _to_column(value)
    thousandths = rint(value * 1000)
    is_fixed_point = (value < 10_000) & (thousandths / 1000 == value)
    fallback_value = when(~is_fixed_point, value)

    count = F.count(value)
    thousandths_sum = F.sum(when(is_fixed_point, thousandths.cast("long")).otherwise(0))
    fallback_max = F.max(fallback_value)
    decimal_sum = try_sum(fallback_value.try_cast("decimal(38,18)"))
    # Scaling by a power of two is lossless and prevents a sum of finite values from overflowing.
    scale = 2.0**-64
    scaled_sum = _deterministic_sum(value * scale, ~is_fixed_point)

    # Leave one digit of headroom in both operands so the addition keeps all 18 decimal places.
    operand_type = "decimal(37,18)"
    total = (thousandths_sum.cast("decimal(19,0)") / 1000).cast(
        operand_type
    ) + decimal_sum.try_cast(operand_type)
    return (
        when(count == 0, lit(None))
        .when(
            fallback_max.isNull(),
            floor_div(thousandths_sum + 5 * count, 10 * count) / 100,
        )
        .when(
            (fallback_max < 9e18) & (decimal_sum < 9 * 10**18),
            F.round(total / count, 2).cast("double"),
        )
        .otherwise(
            F.round((thousandths_sum / 1000 * scale + scaled_sum) / count / scale, 2)
        )
    )


def _deterministic_sum(value: Column, condition: Column) -> Column:
    """Sum doubles in [0, 2**960] over the rows matching `condition`, independently of row order.

    Each value is split into 20-bit digits at fixed positions; a double can sum 8e9 digits of one position exactly.
    Positions are assigned round-robin to six accumulators: a digit six positions below another is too small to
    affect its sum.
    """
    digit_bits, num_accumulators = 20, 6
    positive = value + 2.0**-200
    center_position = (log2(positive) - 26) / digit_bits - 0.5

    def extract_digit(slot: int) -> Column:
        unit = F.pow(
            2.0,
            (
                rint((center_position - slot) / num_accumulators) * num_accumulators
                + slot
            )
            * digit_bits,
        )
        return when(
            condition, positive % (unit * 2.0**digit_bits) - positive % unit
        ).otherwise(0.0)

    # Extracting digits from an infinite value yields NaN, so map that back to infinity.
    return nanvl(
        sum(F.sum(extract_digit(slot)) for slot in range(num_accumulators)),
        lit(math.inf),
    )
