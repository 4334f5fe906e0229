"""Least-squares weights for blending the hybrid recommender's user-based and business-based predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard deviations and 1 - correlation^2 below this are rounding noise: the predictors are constant or collinear.
_EPSILON = 1e-12


def fit_blend_weights(predictions: DataFrame) -> DataFrame:
    """Regress `rating` on the user-based and business-based predictions, using rows that have both.

    Returns one row, in which `intercept`, `user_weight` and `business_weight` are null if the solution is not unique.
    The normal equations need only means and covariances, so this is a single aggregation.
    """
    u = "user_based_prediction"
    b = "business_based_prediction"
    y = "rating"
    var_u = F.var_pop(u)
    var_b = F.var_pop(b)
    cov_ub = F.covar_pop(u, b)
    cov_uy = F.covar_pop(u, y)
    cov_by = F.covar_pop(b, y)
    determinant = var_u * var_b - cov_ub * cov_ub
    is_full_rank = (F.least(var_u, var_b) > _EPSILON**2) & (
        determinant > _EPSILON * var_u * var_b
    )
    user_weight = F.when(
        is_full_rank, F.try_divide(var_b * cov_uy - cov_ub * cov_by, determinant)
    )
    business_weight = F.when(
        is_full_rank, F.try_divide(var_u * cov_by - cov_ub * cov_uy, determinant)
    )
    return predictions.dropna(subset=[u, b]).agg(
        F.count("*").alias("examples"),
        (F.avg(y) - user_weight * F.avg(u) - business_weight * F.avg(b)).alias(
            "intercept"
        ),
        user_weight.alias("user_weight"),
        business_weight.alias("business_weight"),
    )
