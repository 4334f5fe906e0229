"""Column expressions for normalizing ratings, timestamps and numeric business metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive bounds of the years 1000 to 9999, in epoch milliseconds.
_MIN_TIMESTAMP_MS = -30_610_224_000_000
_MAX_TIMESTAMP_MS = 253_402_300_799_999


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number in sorts and comparisons."""
    return F.when(~F.isnan(value), value)


def missing_to_zero(value: Column) -> Column:
    """Replace null and NaN with 0."""
    return F.coalesce(nan_to_null(value), F.lit(0))


def whole_stars(rating: Column) -> Column:
    """Clamp a rating to between 1 and 5 stars and round it half-up. A null or NaN rating becomes 1."""
    clamped = F.least(F.greatest(nan_to_null(rating), F.lit(1)), F.lit(5))
    return F.floor(clamped + 0.5).cast("int")


def event_time(timestamp_ms: Column, whole_seconds: bool = True) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1000 to 9999, which implies a wrong unit."""
    millis = (
        timestamp_ms - F.pmod(timestamp_ms, F.lit(1000))
        if whole_seconds
        else timestamp_ms
    )
    return F.when(
        timestamp_ms.between(_MIN_TIMESTAMP_MS, _MAX_TIMESTAMP_MS),
        F.timestamp_millis(millis),
    )
