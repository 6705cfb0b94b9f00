"""Mean, standard deviation and outlier threshold shared by all cost baselines."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName, as_column
from usage_ledger.functions.numeric import sum_usd

# Floating-point error in the square root must not make a cost that equals its limit appear to exceed it.
_TIE_TOLERANCE = 1e-12


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def mean_usd(usd: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the mean of the amounts in a group or window, or null if there are none."""
    return F.try_divide(sum_usd(usd, over), _apply_window(F.count(usd), over))


def spread(values: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation: null for fewer than two values, and exactly 0 if all are equal."""
    has_variance = _apply_window(F.min(values), over) < _apply_window(
        F.max(values), over
    )
    return _apply_window(F.stddev_samp(values), over) * has_variance.cast("int")


def upper_limit(mean: ColumnOrName, stddev: ColumnOrName, sigmas: float) -> Column:
    """Return the mean plus ``sigmas`` standard deviations, or null for zero variance so that no value exceeds it."""
    stddev = as_column(stddev)
    return F.when(stddev > 0, as_column(mean) + sigmas * stddev)


def exceeds_limit(value: ColumnOrName, limit: ColumnOrName) -> Column:
    """Return whether a value exceeds a computed limit beyond floating-point tolerance; false if either is null."""
    limit = as_column(limit)
    return F.coalesce(
        as_column(value) - limit > F.abs(limit) * _TIE_TOLERANCE, F.lit(False)
    )
