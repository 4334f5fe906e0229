"""Baseline rating model: a global mean plus one bias offset per user and one per business."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.operators.joins import lookup_table
from tastemesh.session import (
    LoopCheckpointer,
    run_concurrently,
    materialize_in_loop,
    materialize_with_metrics,
)
from tastemesh.settings import LONG_HISTORY_THRESHOLD
from tastemesh.sources.store import Store

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class BiasModel:
    """Fitted biases. `offsets` has columns `entity` ("user" or "business"), `entity_id`, `rating_count`, `offset`."""

    mean: float
    offsets: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, reg_param: float = 5.0, tolerance: float = 1e-8
    ) -> "BiasModel":
        """Fit the offsets by least squares with an L2 penalty of `reg_param`, each to within `tolerance`.

        Given the business offsets, the user offsets have a closed form. Eliminating them leaves a linear system in the
        business offsets, which `_solve_business_offsets` solves with one pass over the ratings per iteration.
        """
        mean = ratings.agg(F.coalesce(F.avg("rating"), F.lit(3.0))).first()[0]
        centered = ratings.withColumn("excess", F.col("rating") - mean)

        def aggregate_ratings(id_col: str, index_col: str) -> DataFrame:
            sums = centered.groupBy(id_col).agg(
                F.count("*").alias("rating_count"), F.sum("excess").alias("total")
            )
            return lookup_table(
                sums.withColumn(index_col, F.monotonically_increasing_id())
            )

        users, businesses = run_concurrently(
            ratings.sparkSession,
            lambda: aggregate_ratings("user_id", "user"),
            lambda: aggregate_ratings("business_id", "business"),
        )
        user_weight = 1 / (F.col("rating_count") + reg_param)
        edges = materialize_in_loop(
            centered.join(users, "user_id")
            .join(businesses.select("business_id", "business"), "business_id")
            .select(
                "user",
                "business",
                "excess",
                "total",
                "rating_count",
                user_weight.alias("share"),
            )
        )
        solution = lookup_table(_solve_business_offsets(edges, reg_param, tolerance))

        offset_sums = (
            edges.join(solution, "business")
            .groupBy("user")
            .agg(F.sum("offset").alias("explained"))
        )
        user_offsets = users.join(offset_sums, "user").withColumn(
            "offset", (F.col("total") - F.col("explained")) * user_weight
        )
        business_offsets = businesses.join(solution, "business")
        return cls(
            mean,
            _label_offsets(user_offsets, "user").union(
                _label_offsets(business_offsets, "business")
            ),
        )

    @classmethod
    def load(cls, store: Store) -> "BiasModel":
        return cls(store.notes["mean_rating"], store.read("rating_offsets"))

    def save(self, store: Store) -> None:
        store.replace("rating_offsets", self.offsets)
        store.notes["mean_rating"] = self.mean
        store.publish()

    def adjusted_ratings(self) -> DataFrame:
        """Return each user's and business's `adjusted_rating`: the global mean plus its offset."""
        return self.offsets.withColumn(
            "adjusted_rating", F.col("offset") + self.mean
        ).drop("offset")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `predicted_rating`, clipped to [1, 5]. Unknown users and businesses get an offset of zero."""
        prediction, joined = F.lit(self.mean), pairs
        for entity in ("user", "business"):
            offsets = self.offsets.where(F.col("entity") == entity).select(
                "entity_id", "offset"
            )
            joined = joined.join(
                offsets.toDF(f"{entity}_id", f"{entity}_offset"), f"{entity}_id", "left"
            )
            prediction += F.coalesce(f"{entity}_offset", F.lit(0.0))
        clipped = F.least(F.greatest(prediction, F.lit(1.0)), F.lit(5.0))
        return joined.select(*pairs.columns, clipped.alias("predicted_rating"))


def _label_offsets(offsets: DataFrame, entity: str) -> DataFrame:
    labels = F.lit(entity).alias("entity"), F.col(f"{entity}_id").alias("entity_id")
    return offsets.select(*labels, "rating_count", "offset")


class _MatrixVectorProduct:
    """Computes the weighted sum of `direction` per user, then adds up those sums over each business's raters.

    Short rating histories are summed with a window, so their ratings are read and joined once. To avoid skew, long
    histories stay distributed across tasks and are aggregated, then joined back to their sums. Users with a single
    rating link no businesses and are excluded.
    """

    def __init__(self, edges: DataFrame) -> None:
        has_long_history = F.col("rating_count") > LONG_HISTORY_THRESHOLD.of(edges)
        multi_rating_edges = edges.where(F.col("rating_count") > 1)
        self._short = multi_rating_edges.where(~has_long_history)
        self._long = multi_rating_edges.where(has_long_history)
        self._latest_sums = None if self._long.isEmpty() else LoopCheckpointer()

    def of(self, state: DataFrame) -> DataFrame:
        """Return the product as `business, echo` rows, for businesses that share a rater with another business."""
        weighted_sum = F.sum(F.col("direction") * F.col("share"))
        short_history_edges = self._short.join(state, "business")
        contributions = short_history_edges.select(
            "business", weighted_sum.over(Window.partitionBy("user")).alias("echo")
        )
        if self._latest_sums is not None:
            user_sums = self._latest_sums(
                self._long.join(state, "business")
                .groupBy("user")
                .agg(weighted_sum.alias("echo"))
            )
            contributions = contributions.union(
                self._long.join(user_sums, "user").select("business", "echo")
            )
        return contributions.groupBy("business").agg(F.sum("echo").alias("echo"))


def _solve_business_offsets(
    edges: DataFrame, reg_param: float, tolerance: float
) -> DataFrame:
    """Solve for `business, offset` using conjugate gradients with a diagonal (Jacobi) preconditioner.

    The system is diagonally dominant with non-positive off-diagonal entries, so each offset's error is bounded by the
    largest ratio of residual to row sum. Only a few aggregates per iteration are collected to the driver.
    """
    regularized_count = F.count("*") + reg_param
    single_rating_weight = F.sum(
        F.when(F.col("rating_count") == 1, F.col("share")).otherwise(0)
    )
    state = edges.groupBy("business").agg(
        (regularized_count - single_rating_weight).alias("weight"),
        (regularized_count - F.sum("share")).alias("diagonal"),
        (reg_param * (1 + F.sum("share"))).alias("row_sum"),
        F.sum(F.col("excess") - F.col("total") * F.col("share")).alias("residual"),
        F.lit(0.0).alias("offset"),
    )
    residual, direction, matvec, diagonal = map(
        F.col, ("residual", "direction", "image", "diagonal")
    )
    checkpointer = LoopCheckpointer()
    product = _MatrixVectorProduct(edges)
    state = checkpointer(state.withColumn("direction", residual / diagonal))

    for _ in range(_MAX_ITERATIONS):
        state = state.join(product.of(state), "business", "left")
        state = state.withColumn(
            "image", F.col("weight") * direction - F.zeroifnull("echo")
        )
        state, error_bound, residual_sq_norm, curvature, cross_term, matvec_sq_norm = (
            materialize_with_metrics(
                state.drop("echo"),
                F.max(F.abs(residual) / F.col("row_sum")),
                F.sum(residual * residual / diagonal),
                F.sum(direction * matvec),
                F.sum(residual * matvec / diagonal),
                F.sum(matvec * matvec / diagonal),
                keep=checkpointer,
            )
        )
        if error_bound is None or error_bound <= tolerance:
            return state.select("business", "offset")
        alpha = residual_sq_norm / curvature
        beta = (
            residual_sq_norm - 2 * alpha * cross_term + alpha * alpha * matvec_sq_norm
        ) / residual_sq_norm
        state = state.withColumns(
            {
                "offset": F.col("offset") + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        state = state.withColumn("direction", residual / diagonal + beta * direction)
    raise ArithmeticError(f"rating offsets did not converge in {_MAX_ITERATIONS} steps")
