"""Minimum covariance determinant (MCD) estimates per group, as DataFrame operations (Rousseeuw and Van Driessen, 1999).

The estimate is the mean and covariance of the subset of a group's points, of a given fraction, whose covariance has the
smallest determinant. A concentration step (C-step) refits on the points nearest to the current estimate, which never
increases the determinant. Here each step is one aggregation over all points: they are binned by distance, and the bins
are accumulated, nearest first, until the fraction is reached. No group's points are ever sorted or held by one task.
"""

import math
from collections.abc import Callable, Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import broadcast_if_small, lookup_table, size_in_bytes
from tastemesh.session import materialize_with_metrics

_BINS_PER_LOG_UNIT = 32
# Initial estimates use quantiles of values rounded to this fraction of a feature's minimum scale.
_GRID_STEP = 0.25
_REWEIGHTING_QUANTILE = 0.975
_LOG_DETERMINANT_TOLERANCE = 0.01

# In-place Gauss-Jordan elimination. A covariance matrix needs no row swaps, and its determinant is the pivots' product.
_INVERSE_COVARIANCE_SQL = """aggregate(
    sequence(0, size(covariance) - 1),
    named_struct('log_det', 0D, 'cells', covariance),
    (m, k) -> named_struct(
        'log_det', m.log_det + ln(m.cells[k][k]),
        'cells', transform(m.cells, (line, i) -> transform(line, (cell, j) -> CASE
            WHEN i = k THEN if(j = k, 1D, cell) / m.cells[k][k]
            WHEN j = k THEN -cell / m.cells[k][k]
            ELSE cell - line[k] * m.cells[k][j] / m.cells[k][k] END))))"""


class RobustCovariance:
    """Fits and applies one robust covariance estimate per `group` of points.

    `min_scales` maps each feature column to its minimum scale, below which differences are negligible. The squared
    scales are added to the variances, which keeps the covariance invertible when a feature is nearly constant.
    """

    def __init__(self, min_scales: Mapping[str, float], support: float) -> None:
        if not 0.5 <= support < 1:
            raise ValueError("support must be at least one half and less than one")
        self._features = list(min_scales)
        self._spreads = list(min_scales.values())
        self._support = support
        self._axes = range(len(self._features))
        self._cells = list(combinations_with_replacement(self._axes, 2))

    def fit(self, points: DataFrame) -> DataFrame:
        """Return each group's `mean`, `covariance`, its inverse `precision` and `log_det`, marked for broadcast if small.

        C-steps run from two initial estimates until no determinant decreases any further. The better result is then
        reweighted: it is refitted on all points that it does not flag as outliers.
        """
        preceding_count = "sum(n) OVER (PARTITION BY group, start ORDER BY shell) - n"
        target_count = f"{self._support}D * sum(n) OVER (PARTITION BY group, start)"
        support_weight = f"least(1, ({target_count} - ({preceding_count})) / n)"
        improved_count = F.count_if(
            F.col("log_det") < F.col("lowest_before") - _LOG_DETERMINANT_TOLERANCE
        )
        models = lookup_table(self._starts(points))
        improving = True
        while improving:
            updated = self._estimate(points, models, support_weight, self._support)
            updated, size, improving = materialize_with_metrics(
                updated, size_in_bytes(updated), improved_count
            )
            models = broadcast_if_small(updated, size)

        ranked = updated.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY group ORDER BY log_det, start) AS place",
        )
        cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, len(self._axes))
        inlier_weight = f"double(shell <= {self._shell(str(cutoff))})"
        best_models = lookup_table(ranked.where("place = 1"))
        return lookup_table(
            self._estimate(points, best_models, inlier_weight, _REWEIGHTING_QUANTILE)
        )

    def mixed(self, models: DataFrame, parents: DataFrame) -> DataFrame:
        """Return the moments of the mixture of each estimate, weighted by `weight`, and its `parent` group's estimate."""

        def mean(i: int) -> str:
            return f"weight * mean[{i}] + (1 - weight) * wide.mean[{i}]"

        def covariance(i: int, j: int) -> str:
            mean_shift = (
                f"weight * (mean[{i}] - wide.mean[{i}]) * (mean[{j}] - wide.mean[{j}])"
            )
            return f"weight * covariance[{i}][{j}] + (1 - weight) * (wide.covariance[{i}][{j}] + {mean_shift})"

        joined = models.join(
            parents.selectExpr("group AS parent", "struct(mean, covariance) AS wide"),
            "parent",
        )
        mixture = joined.selectExpr(
            "group",
            f"{self._vector(mean)} AS mean",
            f"{self._matrix(covariance)} AS covariance",
        )
        return lookup_table(_with_precision_matrix(mixture))

    def squared_distance(self) -> str:
        """Return SQL for the squared Mahalanobis distance of a point joined to its group's estimate."""
        centered = [
            f"({feature} - mean[{axis}])" for axis, feature in enumerate(self._features)
        ]
        terms = [
            f"{1 + (i != j)}D * precision[{i}][{j}] * {centered[i]} * {centered[j]}"
            for i, j in self._cells
        ]
        return f"abs({' + '.join(terms)})"

    def _shell(self, squared_distance: str) -> str:
        return f"floor({_BINS_PER_LOG_UNIT} * log1p({squared_distance}))"

    def _vector(self, element_sql: Callable[[int], str]) -> str:
        return f"array({', '.join(map(element_sql, self._axes))})"

    def _matrix(self, element_sql: Callable[[int, int], str]) -> str:
        return self._vector(
            lambda i: self._vector(lambda j: element_sql(min(i, j), max(i, j)))
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Build two diagonal initial estimates at each group's median: from the minimum scales, with and without IQRs."""

        def quartiles(axis: int) -> str:
            step = _GRID_STEP * self._spreads[axis]
            return f"percentile(rint({self._features[axis]} / {step}D) * {step}D, array(0.25, 0.5, 0.75))"

        def precision(i: int, j: int) -> str:
            return (
                f"1 / ({self._spreads[i] ** 2}D + start * pow(q[{i}][2] - q[{i}][0], 2))"
                if i == j
                else "0D"
            )

        group_quartiles = points.groupBy("group").agg(
            F.expr(self._vector(quartiles)).alias("q")
        )
        return group_quartiles.selectExpr(
            "*", "explode(array(0, 1)) AS start"
        ).selectExpr(
            "group",
            "start",
            "double('inf') AS lowest_before",
            "double('inf') AS log_det",
            f"{self._vector('q[{}][1]'.format)} AS mean",
            f"{self._matrix(precision)} AS precision",
        )

    def _estimate(
        self, points: DataFrame, models: DataFrame, weight_sql: str, fraction: float
    ) -> DataFrame:
        """Refit each model from its distance bins. `weight_sql` gives the weight of a bin (`shell`) of `n` points.

        A consistency factor scales the covariance up to correct for keeping only the central `fraction` of a normal
        distribution.
        """
        moments = {"n": "1"} | {
            f"sum_{axis}": feature for axis, feature in enumerate(self._features)
        }
        moments |= {
            f"sum_{i}_{j}": f"{self._features[i]} * {self._features[j]}"
            for i, j in self._cells
        }
        model_keys = ["group", "start", "lowest_before"]
        joined = points.join(models, "group").withColumn(
            "lowest_before", F.least("lowest_before", "log_det")
        )
        bins = joined.groupBy(
            *model_keys, F.expr(self._shell(self.squared_distance())).alias("shell")
        )
        bins = bins.agg(
            *(F.expr(f"sum({term}) AS {name}") for name, term in moments.items())
        )
        weighted = bins.withColumn("weight", F.expr(weight_sql)).where("weight > 0")
        totals = weighted.groupBy(*model_keys).agg(
            *(F.expr(f"sum(weight * {name}) AS {name}") for name in moments)
        )

        correction = fraction / _chi_square_cdf(
            chi_square_quantile(fraction, len(self._axes)), len(self._axes) + 2
        )

        def covariance(i: int, j: int) -> str:
            return f"{correction}D * (sum_{i}_{j} - sum_{i} * sum_{j} / n) / n + {(i == j) * self._spreads[i] ** 2}D"

        estimates = totals.selectExpr(
            *model_keys,
            f"{self._vector('sum_{} / n'.format)} AS mean",
            f"{self._matrix(covariance)} AS covariance",
        )
        return _with_precision_matrix(estimates)


def _with_precision_matrix(estimates: DataFrame) -> DataFrame:
    inverted = estimates.withColumn("inverse", F.expr(_INVERSE_COVARIANCE_SQL))
    return inverted.selectExpr(
        *estimates.columns, "inverse.log_det", "inverse.cells AS precision"
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at `probability` for `dof` degrees of freedom, found by bisection."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the regularized lower incomplete gamma function."""
    powers = (dof / 2 + term for term in range(100 + int(value)))
    return math.fsum(
        math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
        for power in powers
    )
