"""Incrementally maintain per-category rankings based on actual ratings. The caller publishes the store.

`popular_live` holds the top k businesses per category. Re-ranking a category after every write would scan all of its
businesses, so `popular_reserve` buffers a longer top list (Yi et al., ICDE 2003). That list ends in a cutoff row,
flagged `bar`, which no business outside the list outranks. Updated businesses are merged into the list, and those that
fall below the cutoff are evicted. A category is fully re-ranked only when fewer than k remain above the cutoff.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.dataset import StoredDataset
from tastemesh.operators.joins import lookup_table, lookup_table_or_none, union_all
from tastemesh.operators.profile import compute_mean_ratings
from tastemesh.operators.ranking import top_k
from tastemesh.plans.delivery import cluster_ratings
from tastemesh.recommend.demand import DEFAULT_MAX_RESULTS
from tastemesh.recommend.popular import by_actual_ratings, get_popularity_order
from tastemesh.schemas import MEMBERSHIP_KEY
from tastemesh.session import run_concurrently, materialize
from tastemesh.settings import POPULAR_LIST_BUFFER_SIZE
from tastemesh.sources.store import Store

LISTS, RESERVE = "popular_live", "popular_reserve"
_SOURCE_TABLES = ["businesses", "business_categories", "rating_totals"]


def rank_categories(store: Store, k: int = DEFAULT_MAX_RESULTS) -> None:
    """Rebuild the rankings for all categories, and cluster the tables that `refresh_categories` reads."""
    if not store.is_clustered("rating_totals"):
        cluster_ratings(store)
    if not store.is_clustered("business_categories"):
        store.replace_clustered(
            "business_categories", store.read("business_categories"), "business_id"
        )
    top_lists = materialize(_compute_full_ranking(store, k))
    run_concurrently(
        store.spark,
        lambda: store.replace_clustered(RESERVE, top_lists, "category"),
        lambda: store.replace(LISTS, _first(top_lists, k)),
    )
    store.notes[LISTS] = _get_source_fingerprint(store, k)


def is_ranking_current(store: Store, k: int = DEFAULT_MAX_RESULTS) -> bool:
    """Return whether the stored rankings were built for this `k` and the source tables have not changed since."""
    return store.notes.get(LISTS) == _get_source_fingerprint(store, k)


def refresh_categories(store: Store, upserted_ratings: DataFrame) -> None:
    """Apply `upserted_ratings` to rankings that were current before the upsert. The result equals a full rebuild."""
    k = store.notes[LISTS]["length"]
    affected_ids = lookup_table(upserted_ratings.select("business_id").distinct())
    businesses, memberships, totals = (
        store.read(table, near=affected_ids).join(
            affected_ids, "business_id", "left_semi"
        )
        for table in _SOURCE_TABLES
    )
    rating_stats = compute_mean_ratings(totals).join(
        businesses.select("business_id", "business_name"), "business_id"
    )
    updates = materialize(
        memberships.select(MEMBERSHIP_KEY).join(rating_stats, "business_id")
    )
    categories = lookup_table(updates.select("category").distinct())
    previous_top_lists = store.read(RESERVE, near=categories).join(
        categories, "category", "left_semi"
    )

    top_lists = materialize(
        merge_category_top_lists(
            previous_top_lists, updates, k + POPULAR_LIST_BUFFER_SIZE.of(updates)
        )
    )
    underfilled_categories = lookup_table_or_none(
        _first(top_lists.where("bar"), k).select("category")
    )
    if underfilled_categories is not None:
        recomputed = materialize(
            _compute_full_ranking(store, k, underfilled_categories)
        )
        top_lists = top_lists.join(
            underfilled_categories, "category", "left_anti"
        ).unionByName(recomputed)
    run_concurrently(
        store.spark,
        lambda: store.upsert(RESERVE, ["category"], top_lists),
        lambda: store.upsert(LISTS, ["category"], _first(top_lists, k)),
    )
    store.notes[LISTS] = _get_source_fingerprint(store, k)


def merge_category_top_lists(
    top_lists: DataFrame, updates: DataFrame, capacity: int
) -> DataFrame:
    """Merge updated business statistics into each category's top list, keeping up to `capacity` rows above the cutoff.

    The cutoff row is flagged `bar`. A list without one contains every business in its category.
    """
    retained = top_lists.join(
        updates.withColumn("bar", F.lit(False)), [*MEMBERSHIP_KEY, "bar"], "left_anti"
    ).drop("rank")
    candidates = union_all(retained, updates.withColumn("bar", F.lit(False)))
    ranked = top_k(
        candidates,
        ["category"],
        [*get_popularity_order("total_ratings"), F.desc("bar")],
        capacity + 1,
    )
    cutoff_rank = F.min(
        F.when(F.col("bar"), F.col("rank")).otherwise(capacity + 1)
    ).over(Window.partitionBy("category"))
    within_cutoff = ranked.withColumn("bar_rank", cutoff_rank).where("rank <= bar_rank")
    return within_cutoff.withColumn("bar", F.col("rank") == F.col("bar_rank")).select(
        top_lists.columns
    )


def _compute_full_ranking(
    store: Store, k: int, categories: DataFrame | None = None
) -> DataFrame:
    dataset = StoredDataset(store)
    memberships = (
        dataset.memberships
        if categories is None
        else dataset.memberships.join(categories, "category")
    )
    capacity = k + POPULAR_LIST_BUFFER_SIZE.of(memberships)
    return by_actual_ratings(dataset, memberships, capacity + 1).withColumn(
        "bar", F.col("rank") > capacity
    )


def _first(top_lists: DataFrame, k: int) -> DataFrame:
    return top_lists.where(F.col("rank") <= k).drop("bar")


def _get_source_fingerprint(store: Store, k: int) -> dict:
    return {
        "length": k,
        "folders": [
            folder
            for table in _SOURCE_TABLES
            if table in store
            for folder in store.folders(table)
        ],
    }
