"""Recommendation requests and the subsets of a dataset needed to answer them."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.dataset import Dataset
from tastemesh.operators.joins import broadcast_if_small, lookup_table, size_in_bytes
from tastemesh.operators.prepare import filter_by_keys
from tastemesh.operators.ranking import Order, join_top_ranked, top_k_variable_depth
from tastemesh.schemas import MEMBERSHIP_KEY, RATING_KEY
from tastemesh.session import (
    locked_cached_property,
    run_concurrently,
    materialize,
    materialize_result,
    materialize_with_metrics,
)
from tastemesh.settings import CATEGORY_COUNT_THRESHOLD

DEFAULT_MAX_RESULTS = 10

REQUEST_KEY = ["user_id", "category"]
CANDIDATE_KEY = [*REQUEST_KEY, "business_id"]
LIST_KEY = ["category", "list_id"]

# Every batch rescans the neighbors' ratings, so the number of batches must not grow with the input.
_NUM_BATCHES = 4


class _RequestStats(NamedTuple):
    wishes: DataFrame
    size: int
    depth: int | None


class _RequesterStats(NamedTuple):
    counts: DataFrame
    size: int
    most_wishes: int | None


class Demand:
    """The deduplicated requests to answer: `user_id, category, depth`, where `depth` is the number of results wanted.

    Set `everyone` when nearly all users have a request, so that filtering tables to them is not worth the cost.
    """

    def __init__(self, dataset: Dataset, requests: DataFrame, everyone: bool = False):
        self.dataset = dataset
        self.spark = requests.sparkSession
        self._asked, self._everyone = requests, everyone
        # Every recommender needs these, and they can be computed concurrently.
        run_concurrently(
            self.spark,
            lambda: dataset.ratings,
            lambda: dataset.sprawling_businesses,
            lambda: self.users,
            lambda: self.listed,
        )

    @classmethod
    def of_requests(cls, dataset: Dataset, requests: DataFrame) -> "Demand":
        """Deduplicate requests by user and category, keeping the maximum depth, so that each is scored once."""
        return cls(
            dataset,
            resolve_request_depth(requests)
            .groupBy(*REQUEST_KEY)
            .agg(F.max("depth").alias("depth")),
        )

    @classmethod
    def ignoring_limits(cls, dataset: Dataset, requests: DataFrame) -> "Demand":
        """Include every requested user and category regardless of `max_results`, for jobs that do not rank."""
        return cls.of_requests(dataset, requests.withColumn("max_results", F.lit(1)))

    @property
    def wishes(self) -> DataFrame:
        return self._measured.wishes

    @property
    def wish_keys(self) -> DataFrame:
        """The `user_id, category` keys of the requests, broadcast if small."""
        return broadcast_if_small(self.wishes.select(REQUEST_KEY), self._measured.size)

    @property
    def depth(self) -> int:
        """The maximum depth of any request."""
        return self._measured.depth or 1

    @locked_cached_property
    def users(self) -> DataFrame:
        """The distinct requesting users, broadcast if small."""
        return broadcast_if_small(
            self._askers.counts.select("user_id"), self._askers.size
        )

    @locked_cached_property
    def listed(self) -> DataFrame:
        """The memberships of the requested categories, as a lookup table."""
        return lookup_table(
            filter_by_keys(
                self.dataset.memberships, self.wishes.select("category").distinct()
            )
        )

    @locked_cached_property
    def history(self) -> DataFrame:
        """The ratings of the requesting users."""
        if self._everyone:
            return self.dataset.ratings
        return materialize(self.dataset.matrix.matching(self.users))

    @locked_cached_property
    def seen(self) -> DataFrame:
        """The `CANDIDATE_KEY` rows for businesses that the user has already rated."""
        return self.as_candidates(self.history).select(CANDIDATE_KEY)

    @locked_cached_property
    def neighbors(self) -> DataFrame:
        """`user_id, neighbor_id, similarity_score` for the requesting users."""
        return self._links[0]

    @property
    def link_count(self) -> int:
        """The number of `neighbors` rows."""
        return self._links[1]

    @locked_cached_property
    def neighbor_ratings(self) -> DataFrame:
        """The ratings of all `neighbors`. With few requests, this keeps all other ratings out of every shuffle."""
        neighbors = self.neighbors.select(
            F.col("neighbor_id").alias("user_id")
        ).distinct()
        return self.dataset.matrix.matching(lookup_table(neighbors))

    def part(self, user_filter: Callable[[DataFrame], DataFrame]) -> "Demand":
        """Return the `Demand` for a subset of users. `user_filter` selects their rows in any table with a `user_id`."""
        subset = Demand(self.dataset, user_filter(self.wishes))
        subset.history = user_filter(self.history)
        if "neighbors" in vars(self):
            subset.neighbors = user_filter(self.neighbors)
        return subset

    def as_candidates(self, df: DataFrame) -> DataFrame:
        """Expand `user_id, business_id` rows to one row per `category` that the user requested and the business has."""
        categorized, wide_business_rows = self._categorized(df)
        candidates = categorized.join(self.wish_keys, REQUEST_KEY, "left_semi")
        return (
            candidates
            if wide_business_rows is None
            else candidates.unionByName(self._per_wish(wide_business_rows))
        )

    def reach(
        self,
        user_edges: DataFrame,
        item_edges: DataFrame,
        requests: DataFrame | None = None,
    ) -> DataFrame:
        """Generate candidates by joining `user_id, neighbor_id` user edges to `neighbor_id, business_id` item edges.

        The result may or may not include businesses the user has already rated. `requests` overrides `wish_keys`, so
        that a filter on its other columns can be pushed into the join.
        """
        categorized, wide_business_edges = self._categorized(item_edges)
        candidates = self.reach_categories(user_edges, categorized, requests)
        if wide_business_edges is None:
            return candidates
        unseen = user_edges.join(wide_business_edges, "neighbor_id").join(
            self.history, RATING_KEY, "left_anti"
        )
        return candidates.unionByName(self._per_wish(unseen, requests))

    def reach_categories(
        self,
        user_edges: DataFrame,
        item_edges: DataFrame,
        requests: DataFrame | None = None,
    ) -> DataFrame:
        """Join `user_id, neighbor_id` user edges to `neighbor_id, category` item edges, keeping requested categories.

        Usually each user edge is replicated per requested category, so that the join emits only the rows needed. For a
        user who requests many categories that would be the larger side, so the filter is applied after the join.
        """
        requests = self.wish_keys if requests is None else requests

        def join_by_category(request_subset: DataFrame) -> DataFrame:
            return user_edges.join(request_subset, "user_id").join(
                item_edges, ["neighbor_id", "category"]
            )

        if self._broad_askers is None:
            return join_by_category(requests)
        regular_requests = lookup_table(
            requests.join(self._broad_askers, "user_id", "left_anti")
        )
        unfiltered = user_edges.join(self._broad_askers, "user_id", "left_semi").join(
            item_edges, "neighbor_id"
        )
        return join_by_category(regular_requests).unionByName(
            unfiltered.join(requests, REQUEST_KEY)
        )

    def deepened(self, skipped_rows: DataFrame) -> tuple[DataFrame, int]:
        """Return the requests with `depth` incremented per matching row in `skipped_rows`, and the maximum depth."""
        increments = self.wishes.unionByName(
            skipped_rows.select(*REQUEST_KEY, F.lit(1).alias("depth"))
        )
        depths, max_depth = materialize_with_metrics(
            increments.groupBy(*REQUEST_KEY).agg(F.sum("depth").alias("depth")),
            F.max("depth"),
        )
        return depths, max_depth or 1

    def rank(self, candidates: DataFrame, order: Order) -> DataFrame:
        """Return the top candidates for each request with their `rank`; `business_id` is the final tie-breaker."""
        return top_k_variable_depth(
            candidates, REQUEST_KEY, [*order, "business_id"], self.wishes, self.depth
        )

    def _categorized(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Expand rows per requested category of their business. Return wide businesses' rows separately, unexpanded."""
        wide_businesses = self.dataset.sprawling_businesses
        if wide_businesses is None:
            return df.join(self.listed, "business_id"), None
        regular_memberships = self.listed.join(
            wide_businesses, "business_id", "left_anti"
        )
        return df.join(regular_memberships, "business_id"), df.join(
            wide_businesses, "business_id", "left_semi"
        )

    def _per_wish(self, df: DataFrame, requests: DataFrame | None = None) -> DataFrame:
        requests = self.wish_keys if requests is None else requests
        return df.join(requests, "user_id").join(
            self.listed, MEMBERSHIP_KEY, "left_semi"
        )

    @locked_cached_property
    def _measured(self) -> _RequestStats:
        return _RequestStats(
            *materialize_with_metrics(
                self._asked, size_in_bytes(self._asked), F.max("depth")
            )
        )

    @locked_cached_property
    def _links(self) -> tuple[DataFrame, int]:
        return materialize_result(
            lambda: self.dataset.neighbors_of(None if self._everyone else self.users),
            lambda edges: materialize_with_metrics(
                edges.select("user_id", "neighbor_id", "similarity_score"), F.count("*")
            ),
        )

    @locked_cached_property
    def _askers(self) -> _RequesterStats:
        counts = self.wishes.where(F.isnotnull("user_id")).groupBy("user_id").count()
        return _RequesterStats(
            *materialize_with_metrics(counts, size_in_bytes(counts), F.max("count"))
        )

    @locked_cached_property
    def _broad_askers(self) -> DataFrame | None:
        counts, _, max_requests_per_user = self._askers
        threshold = CATEGORY_COUNT_THRESHOLD.of(counts)
        return (
            lookup_table(counts.where(F.col("count") > threshold))
            if (max_requests_per_user or 0) > threshold
            else None
        )


class SingleRequest(Demand):
    """One user's request. It needs no statistics, and its user and category filters are pushed down to the scans."""

    def __init__(
        self, dataset: Dataset, user_id: str | None, category: str, depth: int
    ):
        self.dataset = dataset
        self.spark = dataset.memberships.sparkSession
        self._everyone = False
        request = pa.table(
            {
                "user_id": pa.array([user_id], pa.string()),
                "category": [category],
                "depth": [depth],
            }
        )
        self._measured = _RequestStats(
            self.spark.createDataFrame(request), request.nbytes, max(depth, 1)
        )
        self._broad_askers = None
        self.user_id = F.lit(user_id).cast("string")
        self.users = self.wish_keys.select("user_id")
        self.listed, self.history = run_concurrently(
            self.spark,
            lambda: lookup_table(
                dataset.memberships.where(F.col("category") == category)
            ),
            lambda: materialize(
                dataset.matrix.near(self.users).where(F.col("user_id") == self.user_id)
            ),
        )


Recommender = Callable[[Demand], DataFrame]


def build_batch_filters() -> list[Callable[[DataFrame], DataFrame]]:
    """Return filters for `Demand.part` that hash-partition the users into a fixed number of batches."""

    def filter_batch(batch_index: int, df: DataFrame) -> DataFrame:
        return df.where(
            F.pmod(F.xxhash64("user_id"), F.lit(_NUM_BATCHES)) == batch_index
        )

    return [partial(filter_batch, batch_index) for batch_index in range(_NUM_BATCHES)]


def resolve_request_depth(requests: DataFrame) -> DataFrame:
    """Resolve `max_results` into `depth` and keep the requests that ask for at least one result.

    A null category becomes the empty string, which matches no business, so it is treated like any unknown category.
    """
    resolved = requests.withColumn(
        "depth", F.coalesce("max_results", F.lit(DEFAULT_MAX_RESULTS))
    )
    return (
        resolved.where(F.col("depth") > 0).fillna({"category": ""}).drop("max_results")
    )


def join_results_to_requests(requests: DataFrame, ranked: DataFrame) -> DataFrame:
    """Join each request to the top-ranked results for its user and category."""
    return join_top_ranked(
        resolve_request_depth(requests).select("request_id", *REQUEST_KEY, "depth"),
        ranked,
        REQUEST_KEY,
    )


def answer(
    dataset: Dataset, requests: DataFrame, recommender: Recommender
) -> DataFrame:
    """Return recommendations for a table of `request_id, user_id, category, max_results` requests."""
    return join_results_to_requests(
        requests, recommender(Demand.of_requests(dataset, requests))
    )


def create_single_request(
    spark: SparkSession,
    user_id: str | None,
    category: str | None,
    max_results: int | None = None,
) -> DataFrame:
    """Create a request table with a single row."""
    return spark.range(1, 2, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit(user_id).cast("string").alias("user_id"),
        F.lit(category).cast("string").alias("category"),
        F.lit(max_results).cast("int").alias("max_results"),
    )
