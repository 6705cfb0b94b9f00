"""Normalisation and comparison of client-supplied names and text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from usage_ledger.functions.columns import ColumnOrName, as_column

UNKNOWN = "unknown"


def clean_name(name: ColumnOrName) -> Column:
    """Lowercase a name and trim its spaces. Tabs, non-breaking spaces and nulls are preserved."""
    return F.lower(F.trim(name))


def is_known(cleaned_name: ColumnOrName) -> Column:
    """Return whether a cleaned name is not null, empty or ``unknown``."""
    name = as_column(cleaned_name)
    return name.isNotNull() & ~name.isin("", UNKNOWN)


def has_request_id() -> Column:
    """Return whether the call has an upstream request ID. The gateway writes an empty string when it is missing."""
    return F.col("request_id").isNotNull() & (F.col("request_id") != "")


def digest(text: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 hash of the full text, for use as a fixed-size shuffle key."""
    return F.unhex(F.sha2(text, 256))
