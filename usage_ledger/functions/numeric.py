"""Deterministic sums and rounding that don't depend on partitioning.

Calls are priced to 8 decimal places. Summing such doubles directly introduces floating-point error,
which varies between runs and can push a total across a threshold. Amounts are therefore summed as
integer units of 1e-8 USD. The units are stored as doubles, which add integers exactly up to 2**53
(90 million USD per group, also the most that a double result can represent to 8 places), incur only
ordinary rounding error beyond that, never overflow, and sum several times faster than decimals.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName, as_column

UNITS_PER_USD = 1e8
NANOSECONDS_PER_MS = 1e6

# Half a unit in the 15th significant digit: above a quotient's floating-point error, below any meaningful digit.
_TIE_TOLERANCE = 4e-15


def to_units(usd: ColumnOrName) -> Column:
    """Convert a USD amount to integer units of 1e-8 USD."""
    return F.rint(as_column(usd).cast("double") * UNITS_PER_USD)


def to_usd(units: ColumnOrName) -> Column:
    return as_column(units) / UNITS_PER_USD


def round_usd(usd: ColumnOrName) -> Column:
    """Round to 8 decimal places to remove floating-point error from a sum or difference of a few amounts."""
    return to_usd(to_units(usd))


def sum_usd(usd: ColumnOrName = "cost_usd", over: WindowSpec | None = None) -> Column:
    """Return the exact sum of the amounts in a group or window, or null if there are none."""
    total = F.sum(to_units(usd))
    return to_usd(total if over is None else total.over(over))


def sum_usd_if(condition: Column, usd: ColumnOrName = "cost_usd") -> Column:
    """Return the exact sum of the amounts that meet a condition, or 0 if there are none."""
    return zero_if_null(sum_usd(F.when(condition, as_column(usd))))


def sum_ms(milliseconds: ColumnOrName = "latency_ms") -> Column:
    """Sum durations as integer nanoseconds and return milliseconds, or null if there are none."""
    return (
        F.sum(F.rint(as_column(milliseconds) * NANOSECONDS_PER_MS)) / NANOSECONDS_PER_MS
    )


def mean_ms(milliseconds: ColumnOrName = "latency_ms") -> Column:
    """Return the mean of the non-null durations."""
    return F.try_divide(sum_ms(milliseconds), F.count(milliseconds))


def total_tokens() -> Column:
    """Return a call's input plus output tokens, as a long to avoid overflow."""
    return F.col("input_tokens").cast("long") + F.col("output_tokens")


def zero_if_null(number: ColumnOrName) -> Column:
    return F.coalesce(number, F.lit(0))


def round_numeric(number: ColumnOrName, places: int) -> Column:
    """Round half away from zero, even when floating-point error leaves the value just short of the midpoint."""
    return F.round(as_column(number) * (1 + _TIE_TOLERANCE), places)


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two integer-valued decimals, rounding half away from zero to an integer; null on division by zero."""
    magnitude = F.call_function(
        "div",
        2 * F.abs(dividend) + F.abs(divisor),
        F.nullif(2 * F.abs(divisor), F.lit(0)),
    )
    return F.when((dividend < 0) == (divisor < 0), magnitude).otherwise(-magnitude)
