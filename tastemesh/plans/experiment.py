"""Measure how dataset size, similarity table size and recommender coverage scale with the number of businesses."""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.dataset import StoredDataset
from tastemesh.operators.joins import union_all
from tastemesh.plans import similarity
from tastemesh.plans.delivery import BatchLoader
from tastemesh.plans.serve import RECOMMENDERS
from tastemesh.plans.subsets import SUBSET_SIZES, NestedSubsets
from tastemesh.recommend.demand import Demand, join_results_to_requests
from tastemesh.session import run_concurrently
from tastemesh.sources.store import Store

METHODS = ("co_rated", "popular_listed", "user_based", "hybrid")

_log = logging.getLogger(__name__)

# Maps each report column to the table whose row count it holds.
_SIZE_METRIC_TABLES = {
    "businesses": "businesses",
    "users": "users",
    "ratings": "ratings",
    "user_pairs": "user_similarity",
    "business_pairs": "business_similarity",
}


def run_experiment(
    records: DataFrame,
    ratings: DataFrame,
    requests: DataFrame,
    root: str,
    sizes: Sequence[int] = SUBSET_SIZES,
    methods: Sequence[str] = METHODS,
    seed: int = 42,
) -> DataFrame:
    """Build a dataset under `<root>/subset_<size>` for each size, with an `answers_<method>` table for each method.

    Return one row per size and recommender with table row counts and the number of answered requests. Step durations
    are logged; steps run concurrently, so pass a single size and method to time them in isolation.
    """
    spark = ratings.sparkSession
    subsets = NestedSubsets(records, ratings, sizes, seed)
    request_count = requests.count()

    def run_subset(size: int) -> DataFrame:
        store = Store(spark, f"{root}/subset_{size}")
        store.clear()
        run_step = partial(_run_timed, size)
        run_step(
            "load",
            lambda: BatchLoader(store, "subset").add_all(
                subsets.records(size), subsets.rows(size)
            ),
        )
        run_concurrently(
            spark,
            partial(
                run_step, "user similarity", lambda: similarity.rebuild_users(store)
            ),
            partial(
                run_step,
                "business similarity",
                lambda: similarity.rebuild_businesses(store),
            ),
        )
        demand = Demand.of_requests(StoredDataset(store), requests)

        def write_recommendations(method: str) -> None:
            store.replace(
                f"answers_{method}",
                join_results_to_requests(requests, RECOMMENDERS[method](demand)),
            )

        run_concurrently(
            spark,
            *(
                partial(run_step, method, partial(write_recommendations, method))
                for method in methods
            ),
        )
        store.publish()
        return _build_report(store, size, methods, request_count)

    return union_all(
        *run_concurrently(spark, *(partial(run_subset, size) for size in subsets.sizes))
    )


def _run_timed(size: int, step: str, run: Callable[[], None]) -> None:
    start_time = time.monotonic()
    run()
    _log.info(
        "subset of %d businesses: %s took %.1f s",
        size,
        step,
        time.monotonic() - start_time,
    )


def _build_report(
    store: Store, size: int, methods: Sequence[str], request_count: int
) -> DataFrame:
    counts = {
        name: store.read(table).count() for name, table in _SIZE_METRIC_TABLES.items()
    } | {"requests": request_count}
    return union_all(
        *(
            store.read(f"answers_{method}").agg(
                F.lit(size).alias("subset_size"),
                F.lit(method).alias("recommender"),
                *(
                    F.lit(count).cast("long").alias(name)
                    for name, count in counts.items()
                ),
                F.count_if(F.col("rank") == 1).alias("answered_requests"),
                F.count("*").alias("recommendations"),
                F.count_distinct("business_id").alias("recommended_businesses"),
            )
            for method in methods
        )
    )
