"""Input tables for the recommenders, either derived lazily from raw inputs or read from a store."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from tastemesh.operators import prepare, profile
from tastemesh.operators.business_similarity import (
    MIN_JACCARD,
    SimilarityBlocks,
    BusinessLinks,
    business_links,
)
from tastemesh.operators.joins import symmetrize_pairs, lookup_table
from tastemesh.operators.matrix import RatingMatrix, SampledMatrix
from tastemesh.operators.short_ids import ShortIds
from tastemesh.operators.user_similarity import (
    DEFAULT_NEIGHBOR_RULE,
    NeighborRule,
    user_similarity,
)
from tastemesh.schemas import (
    BUSINESS_NEIGHBORS,
    BUSINESS_SHAPES,
    MEMBERSHIP_KEY,
    RATING_KEY,
    RATINGS_BY_BUSINESS,
    SHAPE_LINKS,
    USER_NEIGHBORS,
)
from tastemesh.session import locked_cached_property, materialize, materialize_result
from tastemesh.settings import REQUEST_COUNT_THRESHOLD
from tastemesh.sources.store import Store

# Approximate ratings read per request. Shortening ids scans all ratings, so it pays off only if most are needed.
_RATINGS_PER_REQUEST = 1000
# These fields make up most of a metadata record, and no recommender reads them.
_UNSERVED_FIELDS = ["description", "opening_hours", "address"]


class Dataset(ABC):
    """Base class for recommender inputs. Subclasses provide these tables, each unique on its key columns.

    businesses: `business_id, business_name, avg_rating, num_reviews, ...`
    memberships: `business_id, category`
    ratings: `user_id, business_id, rating`, also exposed through `matrix`
    """

    businesses: DataFrame
    memberships: DataFrame
    ratings: DataFrame
    matrix: RatingMatrix
    business_links: BusinessLinks

    @abstractmethod
    def user_pairs(self, users: DataFrame | None = None) -> DataFrame:
        """Return user similarity pairs, including at least those that involve one of `users`."""

    @abstractmethod
    def co_rated_part(self, users: DataFrame) -> RatingMatrix:
        """Return a matrix with at least the ratings of every user who co-rated a business with one of `users`."""

    @abstractmethod
    def prolific_among(self, histories: DataFrame) -> DataFrame | None:
        """Return the prolific users, including at least those whose full rating history is in `histories`."""

    def with_short_ids(self, *tables: DataFrame) -> tuple["Dataset", ShortIds]:
        """Return this dataset with short surrogate ids, and an id mapping that also covers `tables`.

        The dataset is returned unchanged if there are too few requests to justify the cost. The first table must
        have one row per request. If no tables are given, requests are assumed for all users.
        """
        ratings_df, *business_dfs = self._id_sources()
        requests_df = tables[0] if tables else ratings_df
        request_count = requests_df.count()
        if request_count < REQUEST_COUNT_THRESHOLD.of(requests_df) or (
            tables and request_count * _RATINGS_PER_REQUEST < ratings_df.count()
        ):
            return self, ShortIds()
        ids = ShortIds.of(ratings_df, *business_dfs, *tables)
        return self._shortened(ids), ids

    def _id_sources(self) -> list[DataFrame]:
        """Return tables that together contain every id. The first has roughly one row per rating."""
        return [self.ratings, self.businesses, self.memberships]

    def _shortened(self, ids: ShortIds) -> "Dataset":
        return _ShortIdDataset(self, ids)

    def neighbors_of(self, users: DataFrame | None) -> DataFrame:
        """Return `user_id, neighbor_id, similarity_score, ...` for the `users` lookup table, or all users if None."""
        neighbors = symmetrize_pairs(self.user_pairs(users), "user_id")
        return (
            neighbors
            if users is None
            else neighbors.join(users, "user_id", "left_semi")
        )

    @locked_cached_property
    def rating_totals(self) -> DataFrame:
        return profile.rating_totals(self.ratings)

    @locked_cached_property
    def sprawling_businesses(self) -> DataFrame | None:
        return profile.sprawling_businesses(self.memberships)


class DerivedDataset(Dataset):
    """Dataset that lazily cleans raw metadata and ratings, and computes similarity only as needed."""

    def __init__(
        self,
        records: DataFrame,
        rows: DataFrame,
        rule: NeighborRule = DEFAULT_NEIGHBOR_RULE,
        min_jaccard: float = MIN_JACCARD,
    ):
        self._records = records
        self._rows = rows
        self._rule = rule
        self._min_jaccard = min_jaccard

    @locked_cached_property
    def businesses(self) -> DataFrame:
        return prepare.get_latest_businesses(self._records)

    @locked_cached_property
    def memberships(self) -> DataFrame:
        return materialize(prepare.memberships(self._records))

    @locked_cached_property
    def ratings(self) -> DataFrame:
        return materialize(_clean_ratings(self._rows, self._records))

    @locked_cached_property
    def matrix(self) -> RatingMatrix:
        return RatingMatrix(self.ratings)

    @locked_cached_property
    def business_links(self) -> BusinessLinks:
        return business_links(self.memberships, self._min_jaccard).simplified()

    def user_pairs(self, users: DataFrame | None = None) -> DataFrame:
        return user_similarity(self.matrix, self._rule, users)

    def co_rated_part(self, users: DataFrame) -> RatingMatrix:
        return self.matrix

    def prolific_among(self, histories: DataFrame) -> DataFrame | None:
        return self.matrix.prolific_users

    def _id_sources(self) -> list[DataFrame]:
        return [
            vars(self).get("ratings", self._rows),
            prepare.get_business_ids(self._records),
        ]

    def _shortened(self, ids: ShortIds) -> Dataset:
        """Return a copy that computes similarity on short ids, and cleans ratings on them unless already cached."""
        records = ids.shorten(
            self._records.drop(*_UNSERVED_FIELDS), gmap_id="business_id"
        )
        if "ratings" in vars(self):
            ratings = ids.shorten(self.ratings)
        else:
            raw_ratings = self._rows.select("seq", *RATING_KEY, "rating")
            ratings = materialize_result(
                lambda: _clean_ratings(ids.shorten(raw_ratings), records)
            )
        short_id_dataset = type(self)(records, ratings, self._rule, self._min_jaccard)
        short_id_dataset.ratings = ratings
        return short_id_dataset


class SampledDataset(DerivedDataset):
    """Derived dataset that partitions its work using estimated rather than exact counts. See `SampledMatrix`."""

    ONE_IN = 16

    @locked_cached_property
    def matrix(self) -> RatingMatrix:
        return SampledMatrix(
            self.ratings, prepare.get_business_ids(self._records), self.ONE_IN
        )


class StoredDataset(Dataset):
    """Snapshot of a store's tables at construction time. Small request batches shuffle little data."""

    def __init__(self, store: Store):
        self.businesses = store.read("businesses")
        self.memberships = store.read("business_categories").select(MEMBERSHIP_KEY)
        self.matrix = stored_matrix(store)
        self.business_links = load_business_links(store)
        self._version = store.snapshot()
        if "rating_totals" in store:
            self.rating_totals = store.read("rating_totals")

    @property
    def ratings(self) -> DataFrame:
        return self.matrix.ratings

    def user_pairs(self, users: DataFrame | None = None) -> DataFrame:
        return self._version.read("user_similarity").drop("last_updated")

    def neighbors_of(self, users: DataFrame | None) -> DataFrame:
        if users is None or USER_NEIGHBORS not in self._version:
            return super().neighbors_of(users)
        return (
            self._version.read(USER_NEIGHBORS, near=users)
            .where("similar")
            .join(users, "user_id", "left_semi")
        )

    def co_rated_part(self, users: DataFrame) -> RatingMatrix:
        co_raters = prepare.get_distinct_users(self.matrix.around(users).ratings)
        return RatingMatrix(materialize(self.matrix.matching(lookup_table(co_raters))))

    def prolific_among(self, histories: DataFrame) -> DataFrame | None:
        return RatingMatrix(histories).prolific_users


class _ShortIdDataset(Dataset):
    """Wrapper that lazily maps another dataset's tables to short surrogate ids."""

    def __init__(self, source: Dataset, ids: ShortIds):
        self._source, self._ids = source, ids

    @locked_cached_property
    def businesses(self) -> DataFrame:
        return self._ids.shorten(self._source.businesses)

    @locked_cached_property
    def memberships(self) -> DataFrame:
        return self._ids.shorten(self._source.memberships)

    @locked_cached_property
    def ratings(self) -> DataFrame:
        return self._ids.shorten(self._source.ratings)

    @locked_cached_property
    def matrix(self) -> RatingMatrix:
        return RatingMatrix(self.ratings)

    @locked_cached_property
    def business_links(self) -> BusinessLinks:
        links = self._source.business_links
        pairs = self._ids.shorten(
            links.pairs, business_id_1="business_id", business_id_2="business_id"
        )
        blocks = links.blocks and replace(
            links.blocks, members=self._ids.shorten(links.blocks.members)
        )
        return BusinessLinks(pairs, blocks)

    def user_pairs(self, users: DataFrame | None = None) -> DataFrame:
        pairs = self._source.user_pairs(self._restored(users))
        return self._ids.shorten(pairs, user_id_1="user_id", user_id_2="user_id")

    def neighbors_of(self, users: DataFrame | None) -> DataFrame:
        neighbors = self._source.neighbors_of(self._restored(users))
        return self._ids.shorten(
            neighbors.select("user_id", "neighbor_id", "similarity_score"),
            neighbor_id="user_id",
        )

    def co_rated_part(self, users: DataFrame) -> RatingMatrix:
        return self.matrix

    def prolific_among(self, histories: DataFrame) -> DataFrame | None:
        return self.matrix.prolific_users

    def _restored(self, users: DataFrame | None) -> DataFrame | None:
        return None if users is None else lookup_table(self._ids.restore(users))


def run_with_short_ids(
    job: Callable[..., DataFrame], dataset: Dataset, *tables: DataFrame
) -> DataFrame:
    """Run `job(dataset, *tables)` on short ids and restore the originals. The job must only use ids from its inputs."""
    short_id_dataset, ids = dataset.with_short_ids(*tables)
    return ids.restore(job(short_id_dataset, *map(ids.shorten, tables)))


def stored_matrix(store: Store) -> RatingMatrix:
    """Load the store's current ratings. If they are clustered, lookups read only the pages with the requested ids."""
    snapshot = store.snapshot()

    def read_pruned(ids: DataFrame, within: DataFrame | None) -> DataFrame:
        use_business_index = (
            ids.columns == ["business_id"] and RATINGS_BY_BUSINESS in snapshot
        )
        return snapshot.read(
            RATINGS_BY_BUSINESS if use_business_index else "ratings", ids, within
        )

    return RatingMatrix(snapshot.read("ratings"), read_pruned)


def load_business_links(store: Store) -> BusinessLinks:
    """Load the store's current business similarity, using the compact representation if available."""
    if BUSINESS_NEIGHBORS not in store:
        return BusinessLinks.listed(store.read("business_similarity"))
    unique_pairs = store.read(BUSINESS_NEIGHBORS).where("business_id < neighbor_id")
    return BusinessLinks(
        unique_pairs.withColumnsRenamed(
            {"business_id": "business_id_1", "neighbor_id": "business_id_2"}
        ),
        (
            SimilarityBlocks(store.read(BUSINESS_SHAPES), store.read(SHAPE_LINKS))
            if SHAPE_LINKS in store
            else None
        ),
        partial(store.snapshot().read, BUSINESS_NEIGHBORS),
    )


def _clean_ratings(rows: DataFrame, records: DataFrame) -> DataFrame:
    return prepare.get_latest_ratings(rows, prepare.get_business_ids(records)).select(
        *RATING_KEY, "rating"
    )
