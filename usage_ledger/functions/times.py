"""UTC time buckets, computed from epoch values so that they don't depend on the session time zone."""

from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(moment: date) -> datetime:
    """Convert to a UTC datetime. Dates become midnight UTC, and naive datetimes are assumed to be UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time())
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_millis(moment: date) -> int:
    return (to_utc(moment) - _EPOCH) // timedelta(milliseconds=1)


def instant(moment: date) -> Column:
    """Return a UTC timestamp literal."""
    return F.lit(to_utc(moment))


def fixed_interval(duration: timedelta) -> Column:
    """Return a fixed-length interval. A plain ``INTERVAL`` of a day or more would follow the session's DST changes."""
    return F.make_interval(
        secs=F.lit(Decimal(duration // timedelta(microseconds=1)).scaleb(-6))
    )


def truncating_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds; null outside years 1 to 9999 to avoid overflow."""
    millis = as_column(millis)
    in_range = millis.between(epoch_millis(datetime.min), epoch_millis(datetime.max))
    return F.when(in_range, F.timestamp_seconds(truncating_divide(millis, 1000)))


def date_from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date, clamped to years 1 to 9999."""
    millis = as_column(millis)
    min_ms = epoch_millis(datetime.min)
    max_ms = epoch_millis(datetime.max)
    return utc_date(
        F.timestamp_millis(
            F.when(millis < min_ms, min_ms)
            .when(millis > max_ms, max_ms)
            .otherwise(millis)
        )
    )


def period_index(moment: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(moment) / seconds)


def period_start(moment: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_seconds(period_index(moment, seconds) * seconds)


def hour_start(moment: ColumnOrName) -> Column:
    return period_start(moment, HOUR)


def day_start(moment: ColumnOrName) -> Column:
    return period_start(moment, DAY)


def hour_of_day(moment: ColumnOrName) -> Column:
    return F.pmod(period_index(moment, HOUR), F.lit(24))


def utc_date(moment: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(moment, DAY).cast("int"))


def is_weekend(moment: ColumnOrName) -> Column:
    return F.weekday(utc_date(moment)) >= 5


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday of a timestamp's week, as a date."""
    return F.trunc(utc_date(moment), "week")


def month_start(moment: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month, as a date."""
    return F.trunc(utc_date(moment), "month")
