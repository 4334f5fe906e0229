"""Merge a batch of metadata records and rating rows into the tables of a stored dataset."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators import merge, prepare, profile
from tastemesh.operators.joins import (
    allows_broadcast,
    broadcast_if_small,
    fits_broadcast,
    lookup_table,
    split_by_bloom_filter,
    size_in_bytes,
)
from tastemesh.schemas import (
    DATASET_TABLES,
    RATING_KEY,
    RATINGS_BY_BUSINESS,
    PENDING_RATINGS,
)
from tastemesh.session import (
    run_concurrently,
    materialize,
    materialize_result,
    materialize_with_metrics,
    now_ms,
)
from tastemesh.sources.files import RefusedInput
from tastemesh.sources.store import Store


def create_tables(store: Store) -> None:
    """Create any missing dataset tables as empty tables."""
    for name, table in DATASET_TABLES.items():
        if name not in store:
            store.create_empty(name, table.columns)


def cluster_ratings(store: Store, num_buckets: int | None = None) -> None:
    """Switch the ratings to a sorted layout hash-bucketed by user, and maintain a narrow copy bucketed by business.

    The other tables read during a write are clustered by their keys. Upserts, refreshes and requests then read only
    the pages that contain the relevant ids, regardless of dataset size.
    """
    create_tables(store)
    ratings = store.read("ratings")
    rating_count = ratings.count()
    layouts = {
        "ratings": (ratings, "user_id", num_buckets, "business_id", rating_count),
        RATINGS_BY_BUSINESS: (
            ratings.select(*RATING_KEY, "rating"),
            "business_id",
            num_buckets,
            "user_id",
            rating_count,
        ),
        "rating_totals": (profile.rating_totals(ratings), "business_id", num_buckets),
        "businesses": (store.read("businesses"), "business_id", num_buckets),
        "users": (store.read("users"), "user_id", num_buckets),
        "rejected_ratings": (store.read("rejected_ratings"), "seq", num_buckets),
    }
    run_concurrently(
        store.spark,
        *(
            partial(store.replace_clustered, name, *layout)
            for name, layout in layouts.items()
        ),
    )


class BatchLoader:
    """Loads data from one named source into a store. Changes become visible when the caller publishes the store.

    `seq` orders the rows of a source, so loads are idempotent and independent of the order in which rows arrive.
    """

    def __init__(self, store: Store, name: str, as_of_ms: int | None = None):
        create_tables(store)
        self._store = store
        updated_at_ms = now_ms() if as_of_ms is None else as_of_ms
        self._stamp = {
            "delivery": F.lit(name),
            "last_updated": F.lit(updated_at_ms).cast("long"),
        }

    def add_all(
        self,
        records: DataFrame,
        ratings: DataFrame,
        strict: bool = False,
        weighting: prepare.Weighting = "fractional",
    ) -> None:
        """Merge metadata and ratings concurrently, validating the ratings as if the metadata were loaded first."""
        known = self.known_businesses(records)
        run_concurrently(
            ratings.sparkSession,
            lambda: self.add_ratings(ratings, strict, known),
            lambda: self.add_metadata(records, weighting),
        )

    def known_businesses(self, records: DataFrame) -> DataFrame:
        """Return the distinct business ids across the stored table and the incoming `records`."""
        return (
            prepare.get_business_ids(records)
            .union(self._store.read("businesses").select("business_id"))
            .distinct()
        )

    def add_metadata(
        self, records: DataFrame, weighting: prepare.Weighting = "fractional"
    ) -> DataFrame:
        """Merge businesses and their categories, and return the ids of the businesses that gained a category."""
        _, upserted = run_concurrently(
            records.sparkSession,
            lambda: self.add_businesses(records),
            lambda: self.add_memberships(records, weighting),
        )
        return (
            upserted.where(F.isnull("previous_weight")).select("business_id").distinct()
        )

    def add_businesses(self, records: DataFrame) -> DataFrame:
        """Upsert the latest record per business, overwriting all attributes, and return the upserted rows."""
        return self._upsert("businesses", prepare.get_latest_businesses(records))

    def add_memberships(
        self, records: DataFrame, weighting: prepare.Weighting = "fractional"
    ) -> DataFrame:
        """Upsert category memberships, never deleting any. Return those rows; `previous_weight` is null for inserts."""
        upserted = self._upsert(
            "business_categories",
            prepare.build_weighted_memberships(records, weighting),
            ["weight"],
        )
        self._insert("categories", upserted.select("category").distinct())
        return upserted

    def add_users(self, ratings: DataFrame) -> None:
        """Insert the new users found in `ratings`, including users whose ratings are rejected."""
        self._insert("users", prepare.get_distinct_users(ratings))

    def add_ratings(
        self,
        ratings: DataFrame,
        strict: bool = False,
        known: DataFrame | None = None,
        candidate_users: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ratings, insert their users and quarantine rejected rows. Return upserted rows with `previous_rating`.

        Rating statistics in the business metadata are not updated. If `strict`, an unknown business raises
        RefusedInput. If only some of the users can be new, pass them as `candidate_users`.
        """
        normalized = prepare.normalize_ratings(
            ratings.select("seq", *RATING_KEY, "rating", "timestamp_ms")
        )
        known = self._store.read("businesses", near=ratings) if known is None else known
        return self.add_screened(
            prepare.add_rejection_reason(normalized, known), strict, candidate_users
        )

    def add_screened(
        self,
        validated: DataFrame,
        strict: bool = False,
        candidate_users: DataFrame | None = None,
    ) -> DataFrame:
        """Like `add_ratings`, for normalized rows that already have a `reason` column from `add_rejection_reason`."""
        if strict and (
            orphan := validated.where(F.col("reason") == "business_unknown").first()
        ):
            raise RefusedInput(
                f"rating {orphan.seq} names the unknown business {orphan.business_id!r}"
            )

        accepted = prepare.get_latest_per_key(
            validated.where(F.isnull("reason")).drop("reason"), RATING_KEY
        )
        upserted, *_ = run_concurrently(
            self._store.spark,
            lambda: self._upsert("ratings", accepted, ["rating"]),
            lambda: self._insert(
                "rejected_ratings", validated.where(F.isnotnull("reason")).distinct()
            ),
            lambda: self.add_users(
                validated if candidate_users is None else candidate_users
            ),
        )
        derived_table_updates = {
            "rating_totals": lambda: self._update_totals(upserted),
            RATINGS_BY_BUSINESS: lambda: self._store.upsert(
                RATINGS_BY_BUSINESS, RATING_KEY, upserted
            ),
            PENDING_RATINGS: lambda: self._note_uncounted(upserted),
        }
        run_concurrently(
            self._store.spark,
            *(
                update
                for table, update in derived_table_updates.items()
                if table in self._store
            ),
        )
        return upserted

    def add_unreadable(self, lines: DataFrame) -> None:
        """Append the `seq, file_name, line, status` of unreadable rating lines, keeping earlier entries."""
        self._insert("unreadable_rating_lines", lines)

    def _upsert(
        self, table: str, df: DataFrame, tracked_cols: Sequence[str] = ()
    ) -> DataFrame:
        key = DATASET_TABLES[table].key
        with_audit_cols = df.withColumns(self._stamp)
        if not self._store.was_written(table):
            self._store.upsert(table, key, with_audit_cols)
            existing = self._store.read(table)
            return existing.withColumns(
                {
                    f"previous_{c}": F.lit(None).cast(existing.schema[c].dataType)
                    for c in tracked_cols
                }
            )
        incoming, size_bytes = materialize_with_metrics(
            with_audit_cols, size_in_bytes(with_audit_cols)
        )
        incoming = broadcast_if_small(incoming, size_bytes)

        def compute_upserts() -> DataFrame:
            existing = self._store.read(table, incoming, incoming)
            if allows_broadcast(incoming) and not fits_broadcast(incoming, size_bytes):
                existing = materialize(
                    split_by_bloom_filter(existing, incoming.select(key))[0]
                )
            return merge.select_rows_to_upsert(existing, incoming, key, tracked_cols)

        upserted = materialize_result(compute_upserts)
        self._store.upsert(table, key, upserted)
        return upserted

    def _insert(self, table: str, df: DataFrame) -> None:
        to_insert = df.withColumns(self._stamp)
        if self._store.was_written(table):
            incoming = lookup_table(to_insert)
            to_insert = merge.filter_new_rows(
                self._store.read(table, near=incoming),
                incoming,
                DATASET_TABLES[table].key,
            )
        self._store.append(table, to_insert)

    def _note_uncounted(self, upserted: DataFrame) -> None:
        """Record ratings as pending. A key that is updated again before a refresh keeps its first `previous_rating`."""
        pending = self._store.read(PENDING_RATINGS).select(
            *RATING_KEY, F.struct("previous_rating").alias("noted")
        )
        previous_rating = F.expr(
            "if(noted IS NULL, previous_rating, noted.previous_rating)"
        )
        changes = upserted.join(pending, RATING_KEY, "left").withColumn(
            "previous_rating", previous_rating
        )
        self._store.upsert(PENDING_RATINGS, RATING_KEY, changes)

    def _update_totals(self, upserted: DataFrame) -> None:
        deltas = upserted.select(
            "business_id",
            F.isnull("previous_rating").cast("long").alias("total_ratings"),
            (
                F.col("rating").cast("long") - F.coalesce("previous_rating", F.lit(0))
            ).alias("rating_sum"),
        )
        affected_ids = lookup_table(deltas.select("business_id").distinct())
        current_totals = self._store.read("rating_totals", near=affected_ids).join(
            affected_ids, "business_id", "left_semi"
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in ("total_ratings", "rating_sum")
        ]
        updated_totals = (
            current_totals.unionByName(deltas).groupBy("business_id").agg(*sum_exprs)
        )
        self._store.upsert("rating_totals", ["business_id"], updated_totals)
