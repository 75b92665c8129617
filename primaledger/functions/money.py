"""Rounding and aggregation for monetary amounts stored as doubles.

Floating-point sums depend on summation order, so two clients with equal totals can swap ranks
between runs, and a total ending in half a cent can round either way. This module instead sums
fixed-point values (ten-thousandths) split into high and low integers. That is exact in any order
for totals up to 10**20 and still uses Spark's fixed-width hash aggregate. Values that do not fit
(more than four decimals, extremely large amounts, NaN and infinity) go into a separate
floating-point sum.
"""

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, shiftright, try_divide, when

EXACT_DECIMALS = 4
_SCALE_FACTOR = 10.0**EXACT_DECIMALS
_LOW_BITS = 20


def round_money(amount: Column) -> Column:
    """Round the shortest decimal representation to cents, ties away from zero (1.005 -> 1.01)."""
    # Fast path: most amounts are already whole cents and can skip round()'s BigDecimal conversion.
    return when(rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )


def to_scaled_units(amount: Column) -> Column:
    """Scale an amount to ten-thousandths, giving a whole number if it has at most four decimals."""
    scaled = amount * _SCALE_FACTOR
    rounded = rint(scaled)
    return when(rounded / _SCALE_FACTOR == amount, rounded).otherwise(scaled)


def money_sum(column: str, over: WindowSpec | None = None) -> Column:
    """Sum the non-null amounts in a group or window, returning null if there are none."""
    high, low, inexact = (
        agg if over is None else agg.over(over) for agg in _partial_sums(column)
    )
    units = high * float(2**_LOW_BITS) + low
    # Below 2**53, double arithmetic matches decimal arithmetic and is much faster.
    exact = when(F.abs(units) < 2.0**53, units / _SCALE_FACTOR).otherwise(
        _as_decimal(high, low)
    )
    return money_total(exact, inexact)


def money_subtotals(column: str) -> tuple[Column, Column]:
    """Return a group's exact decimal and inexact double subtotals, which can be re-aggregated."""
    high, low, inexact = _partial_sums(column)
    return _as_decimal(high, low), inexact


def money_total(exact: Column, inexact: Column) -> Column:
    """Add the exact and inexact subtotals, returning null if both are null."""
    return coalesce(exact.cast("double") + coalesce(inexact, lit(0.0)), inexact)


def _partial_sums(column: str) -> tuple[Column, Column, Column]:
    amount = col(column)
    rounded = rint(amount * _SCALE_FACTOR)
    small_units = when(rounded / _SCALE_FACTOR == amount, rounded.cast("bigint"))
    # Scaling a large double loses precision, so use its shortest decimal representation instead.
    large_units = (amount.cast("decimal(19,4)") * 10**EXACT_DECIMALS).cast("bigint")
    units = when(F.abs(amount) < 1e11, small_units).when(
        F.abs(amount) < 9e14, large_units
    )
    return (
        F.sum(shiftright(units, _LOW_BITS)),
        F.sum(units.bitwiseAND(2**_LOW_BITS - 1)),
        F.sum(when(units.isNull(), amount)),
    )


def _as_decimal(high: Column, low: Column) -> Column:
    units = high.cast("decimal(20,0)") * 2**_LOW_BITS + low
    return (units * Decimal(10) ** -EXACT_DECIMALS).cast("decimal(38,4)")


def money_mean(total: Column, count: Column) -> Column:
    """Divide `total` by `count` with a single rounding step to preserve exact half cents."""
    return try_divide(to_scaled_units(total), count * _SCALE_FACTOR)


def money_ratio(dividend: Column, divisor: Column) -> Column:
    """Return the unrounded ratio, or null if the divisor rounds to zero cents."""
    return when(round_money(divisor) != 0, try_divide(dividend, divisor))
