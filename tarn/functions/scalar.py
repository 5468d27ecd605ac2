"""Column expressions for times held as numbers and for labels.

All functions return native Catalyst expressions, so they stay inside
whole-stage code generation and push down like any other predicate.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: str | Column) -> Column:
    """Text read as a base-10 whole number (leading zeros allowed, so
    ``'0837'`` is 837); anything else becomes NULL instead of failing."""
    return _col(c).try_cast("bigint")


def hhmm_to_hour(c: str | Column) -> Column:
    """Hour of an HHMM time: ``floor(x / 100)``, so 837 is 8 and 5 is 0.

    Always rounds down, never to the nearest hour."""
    return F.floor(_col(c) / F.lit(100))


def epoch_seconds_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds to a UTC instant."""
    return F.timestamp_seconds(_col(c))


def epoch_micros_to_date(c: str | Column) -> Column:
    """Epoch microseconds to the UTC calendar date."""
    return F.to_date(F.timestamp_micros(_col(c)))
