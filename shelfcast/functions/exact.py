"""Deterministic arithmetic whose results do not depend on aggregation order.

Sums stay decimal for as long as possible. Values are cast to double only for the final division.
"""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    lit,
    pmod,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from shelfcast.schemas import LONG, UNITS_TOTAL_TYPE

_OPERAND_TYPE = DecimalType(37, 10)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type of ``value``."""
    return coalesce(value, lit(0).cast("tinyint"))


def to_summable_units(units: Column, data_type: DataType) -> tuple[Column, int]:
    """Return ``units`` in the representation that is cheapest to sum, and the scale factor applied.

    Wide decimal totals are scaled to integer hundredths, which sum exactly without BigDecimal arithmetic.
    """
    scale = 10**UNITS_TOTAL_TYPE.scale
    return (
        ((units * scale).cast(LONG), scale)
        if data_type == UNITS_TOTAL_TYPE
        else (units, 1)
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is not positive."""
    return when(denominator > 0, ratio(numerator, denominator))


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient as a decimal, rounded half to even. The denominator must be positive.

    Decimal division rounds its own result, which can turn a near tie into a tie. Rounding based on
    the remainder avoids this double rounding.
    """
    dividend = (numerator * 10**scale).cast(_OPERAND_TYPE)
    divisor = denominator.cast(_OPERAND_TYPE)
    remainder = pmod(dividend, divisor)
    floor_quotient = ((dividend - remainder) / divisor).cast(DecimalType(30, 0))
    # Use 0.25, 0.5 or 0.75 when the exact fraction is below, equal to or above one half, respectively.
    fraction = (signum(remainder + remainder - divisor).cast("tinyint") + 2) * lit(
        Decimal("0.25")
    )
    return bround(floor_quotient + fraction) * lit(Decimal(1).scaleb(-scale))


def rounded_mean(total: Column, count: Column, scale: int) -> Column:
    """Compute ``rounded_ratio`` in one division, for a total with up to four decimal places and an integer count.

    Such a quotient is either an exact tie or too far from one for the division's rounding to matter.
    """
    return bround(total.cast(DecimalType(24, 4)) / count.cast("int"), scale)


def sum_of_means(total: Column, count: Column, max_count: int) -> Column:
    """Sum ``total / count`` over a group, for counts from 1 to ``max_count``.

    The means are summed over a common denominator, so means that cancel give exactly 0.
    """
    common_denominator = math.lcm(*range(1, max_count + 1))
    return ratio(
        F.sum(total * call_function("div", lit(common_denominator), count)),
        lit(common_denominator),
    )
