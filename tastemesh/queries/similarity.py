"""Build, refresh and explore user and business similarity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.dataset import SampledDataset, StoredDataset
from tastemesh.operators import business_similarity as businesses
from tastemesh.operators import prepare
from tastemesh.operators import user_similarity as users
from tastemesh.operators.components import connected_components
from tastemesh.operators.joins import lookup_table
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.merge import with_change_type
from tastemesh.operators.sampling import estimated_counts
from tastemesh.plans import similarity
from tastemesh.plans.delivery import BatchLoader, cluster_ratings
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs
from tastemesh.schemas import MEMBERSHIP_KEY, USER_PAIR_KEY
from tastemesh.session import run_concurrently, materialize, now_ms
from tastemesh.sources.store import Store

_BEFORE_AND_AFTER_CTES = f"""{sql.ratings("dumped")}, {sql.user_pairs("stored", "dumped")},
{sql.FINAL_RATINGS}, {sql.user_pairs("rebuilt")},
affected AS (SELECT user_id FROM rating_writes WHERE user_id IS NOT NULL)"""

USER_PAIR_COLUMNS = (
    "user_id_1, user_id_2, similarity::DOUBLE AS similarity_score, common_rated_items"
)


def build_user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the cosine similarity of all pairs of users with three or more common businesses."""
    store = inputs.create_scratch_store(spark)
    similarity.rebuild_users(store, ratings=inputs.dataset(spark, data_dir).ratings)
    store.publish()
    return store.read("user_similarity").drop("last_updated")


USER_SIMILARITY_SQL = (
    f"WITH {sql.RATINGS}, {sql.user_pairs()} SELECT {USER_PAIR_COLUMNS} FROM user_pairs"
)


def approx_user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similar user pairs, estimating popularity and history lengths from a sample to reduce shuffling.

    The estimates only affect the search strategy, so no pair is lost and all values are exact.
    """
    return inputs.load_sampled_dataset(spark, data_dir).user_pairs()


def co_rated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all user pairs with three or more common businesses, with their ratings aligned by business."""
    pairs = users.collect_aligned_ratings(inputs.dataset(spark, data_dir).matrix)
    return pairs.withColumns(
        {
            c: F.array_join(F.col(c).cast("array<string>"), ",")
            for c in ("ratings_1", "ratings_2")
        }
    )


CO_RATED_PAIRS_SQL = f"""WITH {sql.RATINGS},
active AS (SELECT * FROM ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 3)
SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(*)::INT AS common_rated_items,
       string_agg(a.rating, ',' ORDER BY a.business_id) AS ratings_1,
       string_agg(b.rating, ',' ORDER BY a.business_id) AS ratings_2
FROM (SELECT a, b FROM active a JOIN active b ON a.business_id = b.business_id AND a.user_id < b.user_id
      QUALIFY count(*) OVER (PARTITION BY a.user_id, b.user_id) >= 3)
GROUP BY 1, 2"""


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most similar users."""
    nearest = users.get_nearest_neighbors(inputs.dataset(spark, data_dir).user_pairs())
    return nearest.select(
        "user_id",
        "rank",
        "neighbor_id",
        "similarity_score",
        "common_rated_items",
        "neighbor_count",
    )


NEAREST_USERS_SQL = f"""WITH {sql.RATINGS}, {sql.NEIGHBORS}
SELECT user_id, {sql.rank_expr("user_id", "similarity DESC, neighbor_id")}, neighbor_id,
       similarity::DOUBLE AS similarity_score, common_rated_items,
       count(*) OVER (PARTITION BY user_id) AS neighbor_count
FROM neighbors QUALIFY rank <= 10"""


def user_similarity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and users the similarity table would hold under nine threshold combinations."""
    return users.sweep_thresholds(
        inputs.dataset(spark, data_dir).matrix, (3, 5, 10), (30, 90, 99)
    )


THRESHOLD_SWEEP_SQL = f"""WITH {sql.RATINGS},
active AS (SELECT * FROM ratings QUALIFY count(*) OVER (PARTITION BY user_id) >= 3),
links AS (
    SELECT a.user_id, count(*) AS common, {sql.COSINE} AS cosine
    FROM active a JOIN active b ON a.business_id = b.business_id AND a.user_id <> b.user_id
    GROUP BY a.user_id, b.user_id HAVING count(*) >= 3)
SELECT min_common_items, min_similarity_pct, count(user_id) // 2 AS pairs, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([30, 90, 99]) AS min_similarity_pct FROM (SELECT unnest([3, 5, 10]) AS min_common_items))
LEFT JOIN links ON common >= min_common_items AND cosine >= min_similarity_pct / 100
GROUP BY 1, 2"""


def user_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the user similarity graph."""
    return connected_components(inputs.dataset(spark, data_dir).user_pairs(), "user_id")


def build_business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store the Jaccard similarity of all pairs of businesses from their category sets."""
    store = inputs.create_scratch_store(spark)
    similarity.rebuild_businesses(store, memberships=_load_memberships(spark, data_dir))
    store.publish()
    return store.read("business_similarity").drop("last_updated")


BUSINESS_SIMILARITY_SQL = (
    f"WITH {sql.MEMBERSHIPS}, {sql.SIMILAR_BUSINESSES} {sql.SELECT_BUSINESS_PAIRS}"
)


def approx_business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute similar business pairs directly from the metadata, estimating category sizes to reduce shuffling.

    The estimates only affect the search strategy, so no pair is lost and all values are exact.
    """
    raw_memberships = prepare.explode_categories(
        inputs.metadata(spark, data_dir)
    ).select(MEMBERSHIP_KEY)
    category_sizes = estimated_counts(
        raw_memberships, "category", SampledDataset.ONE_IN
    )
    return businesses.business_links(
        raw_memberships, category_sizes=category_sizes
    ).spelled_out()


def nearest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ten most similar businesses by category."""
    nearest = businesses.nearest_neighbors(
        businesses.business_links(_load_memberships(spark, data_dir))
    )
    return nearest.select(
        "business_id", "rank", "neighbor_id", "similarity_score", "common_categories"
    )


NEAREST_BUSINESSES_SQL = f"""WITH {sql.MEMBERSHIPS}, {sql.SIMILAR_BUSINESSES}
SELECT business_id, {sql.rank_expr("business_id", "jaccard DESC, neighbor_id")}, neighbor_id,
       jaccard::DOUBLE AS similarity_score, common_categories
FROM similar_businesses QUALIFY rank <= 10"""


def business_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the business similarity graph; an isolated business is its own component."""
    edges = businesses.spanning_edges(
        businesses.business_links(_load_memberships(spark, data_dir))
    )
    return (
        prepare.get_business_ids(inputs.metadata(spark, data_dir))
        .join(connected_components(edges, "business_id"), "business_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "business_id"))
        .fillna({"group_size": 1})
    )


def refresh_user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rating writes, recompute only the pairs involving an affected user, and return the whole table."""
    store, affected_users = _create_stale_store(spark, data_dir)
    similarity.refresh_user_pairs(store, affected_users)
    store.publish()
    pairs = store.read("user_similarity").drop("last_updated")
    return similarity.flag_incident_pairs(
        pairs, USER_PAIR_KEY, lookup_table(affected_users), "refreshed"
    )


REFRESHED_USER_SIMILARITY_SQL = f"""WITH {_BEFORE_AND_AFTER_CTES}
SELECT {USER_PAIR_COLUMNS}, user_id_1 IN (FROM affected) OR user_id_2 IN (FROM affected) AS refreshed FROM rebuilt"""


def update_user_similarity_by_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rating writes to a clustered dataset, add the deltas to the stored pair sums, and return the table."""
    store = inputs.create_loaded_store(spark, data_dir)
    run_concurrently(
        spark, lambda: similarity.rebuild_users(store), lambda: cluster_ratings(store)
    )
    BatchLoader(store, inputs.LATER).add_ratings(inputs.rating_writes(spark, data_dir))
    similarity.apply_pending_ratings(store, by_deltas=True)
    store.publish()
    return store.read("user_similarity").drop("last_updated")


UPDATED_USER_SIMILARITY_SQL = (
    f"WITH {_BEFORE_AND_AFTER_CTES} SELECT {USER_PAIR_COLUMNS} FROM rebuilt"
)


def stored_neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requesting user's neighbors in a stored dataset, as the serving path does."""
    dataset = StoredDataset(
        inputs.create_loaded_store(spark, data_dir, with_user_similarity=True)
    )
    requesting_users = lookup_table(
        prepare.get_distinct_users(inputs.requests(spark, data_dir))
    )
    return dataset.neighbors_of(requesting_users).select(
        "user_id", "neighbor_id", "similarity_score"
    )


NEIGHBOR_LISTS_SQL = f"""WITH {sql.RATINGS}, {sql.NEIGHBORS}
SELECT user_id, neighbor_id, similarity::DOUBLE AS similarity_score
FROM neighbors SEMI JOIN rec_requests USING (user_id)"""


def refresh_user_similarity_lower_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rating writes, upsert only the pairs whose lower-id user is affected, and return the whole table."""
    store, affected_users = _create_stale_store(spark, data_dir)
    built_at = store.read("user_similarity").agg(F.max("last_updated")).first()[0] or 0
    refreshed_at = max(now_ms(), built_at + 1)
    similarity.refresh_lower_id_pairs(store, affected_users, refreshed_at)
    store.publish()
    pairs = store.read("user_similarity")
    return pairs.withColumn(
        "refreshed", F.col("last_updated").eqNullSafe(refreshed_at)
    ).drop("last_updated")


LOWER_ID_REFRESH_SQL = f"""WITH {_BEFORE_AND_AFTER_CTES}, written AS (FROM rebuilt WHERE user_id_1 IN (FROM affected))
SELECT {USER_PAIR_COLUMNS}, true AS refreshed FROM written
UNION ALL SELECT {USER_PAIR_COLUMNS}, false FROM stored ANTI JOIN written USING (user_id_1, user_id_2)"""


def upsert_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rating writes, upsert a full recomputation into the stored pairs, and return the whole table."""
    store, _ = _create_stale_store(spark, data_dir)
    existing_pairs = store.read("user_similarity")
    new_pairs = materialize(
        users.user_similarity(RatingMatrix(store.read("ratings")).materialized())
    )
    similarity.upsert_pairs(store, "user_similarity", new_pairs)
    store.publish()
    return with_change_type(
        store.read("user_similarity").drop("last_updated"),
        existing_pairs,
        new_pairs,
        USER_PAIR_KEY,
    )


MERGED_SIMILARITY_SQL = f"""WITH {_BEFORE_AND_AFTER_CTES}
SELECT user_id_1, user_id_2, coalesce(r.similarity, s.similarity)::DOUBLE AS similarity_score,
       coalesce(r.common_rated_items, s.common_rated_items) AS common_rated_items,
       CASE WHEN s.similarity IS NULL THEN 'inserted' WHEN r.similarity IS NULL THEN 'kept'
            ELSE 'overwritten' END AS change
FROM stored s FULL JOIN rebuilt r USING (user_id_1, user_id_2)"""


def refresh_business_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the metadata updates, recompute the pairs of businesses with new categories, and return the changes."""
    store = inputs.create_scratch_store(spark)
    BatchLoader(store, inputs.DUMP).add_metadata(inputs.metadata(spark, data_dir))
    similarity.rebuild_businesses(store)
    store.publish()
    changed_businesses = BatchLoader(store, inputs.LATER).add_metadata(
        inputs.read_metadata_updates(spark, data_dir)
    )
    pair_changes = similarity.refresh_business_pairs(store, changed_businesses)
    store.publish()
    return pair_changes


BUSINESS_SIMILARITY_CHANGES_SQL = f"""
WITH {sql.MEMBERSHIPS}, {sql.memberships("merged", sql.ALL_BUSINESS_RECORDS)},
{sql.similar_businesses("stored")}, {sql.similar_businesses("rebuilt", "merged")}
SELECT business_id AS business_id_1, neighbor_id AS business_id_2,
       s.jaccard::DOUBLE AS old_score, r.jaccard::DOUBLE AS new_score,
       CASE WHEN s.jaccard IS NULL THEN 'added' WHEN r.jaccard IS NULL THEN 'removed' ELSE 'rescored' END AS change
FROM stored s FULL JOIN rebuilt r USING (business_id, neighbor_id)
WHERE business_id < neighbor_id AND s.jaccard IS DISTINCT FROM r.jaccard"""


def _load_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(prepare.memberships(inputs.metadata(spark, data_dir)))


def _create_stale_store(spark: SparkSession, data_dir: str) -> tuple[Store, DataFrame]:
    """Return a store with the rating writes applied but user similarity not yet refreshed, and the affected users."""
    store = inputs.create_loaded_store(spark, data_dir)
    writes = inputs.rating_writes(spark, data_dir)
    initial_ratings = store.read("ratings")
    run_concurrently(
        spark,
        lambda: similarity.rebuild_users(store, ratings=initial_ratings),
        lambda: BatchLoader(store, inputs.LATER).add_ratings(writes),
    )
    store.publish()
    return store, prepare.get_distinct_users(writes)
