"""Similarity measures and fixed-point score arithmetic.

Scores are summed as fixed-point integers in units of 1e-8. Integer sums do not depend on row order, so ties are
exact and rankings are deterministic under any partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = 1e8
_COSINE_SCALE = 1e4


def cosine(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute cosine similarity from the dot product `xy` and squared norms `xx` and `yy`; 0 if either norm is 0."""
    return F.coalesce(F.try_divide(xy, F.sqrt(xx * yy)), F.lit(0.0))


def rounded_cosine(xy: Column, xx: Column, yy: Column) -> Column:
    """Compute cosine similarity rounded half-up to 4 decimals. Scaling before dividing keeps halfway values exact."""
    scaled_magnitude = F.floor(cosine(F.abs(xy) * _COSINE_SCALE, xx, yy) + 0.5)
    return F.when(xy < 0, -scaled_magnitude).otherwise(scaled_magnitude) / _COSINE_SCALE


def jaccard(intersection_size: Column, size_1: Column, size_2: Column) -> Column:
    """Compute the Jaccard index of two non-empty sets from their sizes and the size of their intersection."""
    return intersection_size / (size_1 + size_2 - intersection_size)


def rounded_jaccard(
    intersection_size: Column, size_1: Column, size_2: Column
) -> Column:
    """Compute the Jaccard index rounded half-up to 8 decimals."""
    return (
        F.floor(
            intersection_size
            * _FIXED_POINT_SCALE
            / (size_1 + size_2 - intersection_size)
            + 0.5
        )
        / _FIXED_POINT_SCALE
    )


def to_fixed_point(score: Column) -> Column:
    return F.floor(score * _FIXED_POINT_SCALE + 0.5)


def from_fixed_point(scaled_score: Column) -> Column:
    return scaled_score / _FIXED_POINT_SCALE
