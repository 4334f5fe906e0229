"""Build the dataset's tables from the initial batch and merge incremental batches into them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.operators import prepare
from tastemesh.operators.joins import with_match_flag, lookup_table
from tastemesh.operators.merge import with_change_type
from tastemesh.operators.profile import rating_totals
from tastemesh.plans.delivery import BatchLoader
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs
from tastemesh.queries.inputs import DUMP, LATER
from tastemesh.schemas import MEMBERSHIP_KEY, RATING_KEY
from tastemesh.sources.store import Store

_BUSINESS_COLUMNS = [
    "business_id",
    "business_name",
    "avg_rating",
    "num_reviews",
    "price",
    "latitude",
    "longitude",
]


def summarize_businesses(store: Store) -> DataFrame:
    """Return one row per stored business with its metadata statistics, category count and rating totals."""
    category_counts = store.read("business_categories").groupBy("business_id").count()
    return (
        store.read("businesses")
        .join(category_counts, "business_id", "left")
        .join(rating_totals(store.read("ratings")), "business_id", "left")
        .select(
            "business_id",
            "business_name",
            "avg_rating",
            "num_reviews",
            F.col("count").cast("int").alias("category_count"),
            F.col("total_ratings").alias("rating_count"),
            "rating_sum",
        )
        .fillna(0)
    )


BUSINESS_SUMMARY_SELECT = """
SELECT business_id, business_name, avg_rating, num_reviews,
       (SELECT count(*)::INT FROM memberships m WHERE m.business_id = b.business_id) AS category_count,
       count(rating) AS rating_count, coalesce(sum(rating), 0)::BIGINT AS rating_sum
FROM businesses b LEFT JOIN ratings USING (business_id) GROUP BY b.business_id, 2, 3, 4"""


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the businesses table from the latest record per ID, renaming columns and filling null statistics with 0."""
    return prepare.get_latest_businesses(inputs.metadata(spark, data_dir)).select(
        _BUSINESS_COLUMNS
    )


BUSINESSES_SQL = f"WITH {sql.BUSINESSES} SELECT * FROM businesses"


def load_business_categories(
    spark: SparkSession, data_dir: str, weighting: prepare.Weighting = "fractional"
) -> DataFrame:
    """Build the business categories table, by default splitting each business's weight evenly across its categories."""
    return prepare.build_weighted_memberships(
        inputs.metadata(spark, data_dir), weighting
    ).drop("seq")


WEIGHTED_CATEGORIES_SQL = """
SELECT business_id, category, arg_max(weight, seq) AS weight
FROM (SELECT gmap_id AS business_id, unnest(m.category) AS category, 1 / nullif(len(m.category), 0) AS weight, seq
      FROM business_meta m)
WHERE business_id IS NOT NULL AND category <> '' GROUP BY 1, 2"""


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users table with raw and stored rating counts, including users whose rows were all rejected."""
    business_ids = prepare.get_business_ids(inputs.metadata(spark, data_dir))
    flagged_ratings = prepare.add_rejection_reason(
        inputs.rating_rows(spark, data_dir).where(F.isnotnull("user_id")), business_ids
    )
    return flagged_ratings.groupBy("user_id").agg(
        F.count("*").alias("rating_rows"),
        F.count_distinct(F.when(F.isnull("reason"), F.col("business_id"))).alias(
            "stored_ratings"
        ),
    )


USERS_SQL = """
SELECT user_id, count(*) AS rating_rows,
       count(DISTINCT business_id)
         FILTER (rating IS NOT NULL AND business_id IN (SELECT gmap_id FROM business_meta)) AS stored_ratings
FROM raw_ratings WHERE user_id IS NOT NULL GROUP BY 1"""


def rejected_ratings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write valid and rejected ratings to separate tables and return the rejected rows with their reasons."""
    store = inputs.create_scratch_store(spark)
    business_ids = prepare.get_business_ids(inputs.metadata(spark, data_dir))
    BatchLoader(store, DUMP).add_ratings(
        inputs.rating_rows(spark, data_dir), strict, business_ids
    )
    store.publish()
    return store.read("rejected_ratings").drop("delivery")


REJECTED_RATINGS_SQL = """
SELECT r.*, CASE WHEN user_id IS NULL THEN 'user_null' WHEN business_id IS NULL THEN 'business_null'
                 WHEN gmap_id IS NULL THEN 'business_unknown' WHEN rating IS NULL THEN 'rating_null' END AS reason
FROM raw_ratings r LEFT JOIN (SELECT DISTINCT gmap_id FROM business_meta) ON business_id = gmap_id
WHERE reason IS NOT NULL"""


def load_into_existing_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial batch, merge in the incremental metadata and ratings, and summarize each business."""
    store = inputs.create_loaded_store(spark, data_dir)
    BatchLoader(store, LATER).add_all(
        inputs.read_metadata_updates(spark, data_dir),
        inputs.rating_writes(spark, data_dir),
    )
    store.publish()
    return summarize_businesses(store)


MERGED_DATASET_SQL = f"""
WITH {sql.businesses(sql.ALL_BUSINESS_RECORDS, sql.LATEST_FIRST)}, {sql.memberships(records=sql.ALL_BUSINESS_RECORDS)},
ratings AS (
    SELECT * FROM {sql.ALL_RATING_ROWS} r SEMI JOIN {sql.ALL_BUSINESS_RECORDS} m ON business_id = gmap_id AND m.later <= r.later
    WHERE user_id IS NOT NULL AND rating IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY {sql.LATEST_FIRST}) = 1)
{BUSINESS_SUMMARY_SELECT}"""


def insert_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new users from the rating writes into the users table and return the full table."""
    store = inputs.create_scratch_store(spark)
    BatchLoader(store, DUMP).add_users(inputs.rating_rows(spark, data_dir))
    store.publish()
    BatchLoader(store, LATER).add_users(inputs.rating_writes(spark, data_dir))
    store.publish()
    return store.read("users").select(
        "user_id", (F.col("delivery") == LATER).alias("is_new")
    )


MERGED_USERS_SQL = f"SELECT user_id, min(later) = 1 AS is_new FROM {sql.ALL_RATING_ROWS} WHERE user_id IS NOT NULL GROUP BY 1"


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rating writes, overwrite the `affected_users` table, and return the full ratings table."""
    store = inputs.create_loaded_store(spark, data_dir)
    upserted_ratings = BatchLoader(store, LATER).add_ratings(
        inputs.rating_writes(spark, data_dir)
    )
    store.replace("affected_users", prepare.get_distinct_users(upserted_ratings))
    store.publish()
    change_type = F.when(F.col("delivery") == DUMP, "kept").when(
        F.isnull("previous_rating"), "inserted"
    )
    merged_ratings = store.read("ratings")
    previous_ratings = upserted_ratings.select(*RATING_KEY, "previous_rating")
    return (
        merged_ratings.where(F.col("delivery") == DUMP)
        .withColumn("previous_rating", F.col("rating"))
        .unionByName(
            merged_ratings.where(F.col("delivery") != DUMP).join(
                previous_ratings, RATING_KEY, "left"
            )
        )
        .withColumn("change", change_type.otherwise("overwritten"))
        .select(
            *RATING_KEY,
            "rating",
            "normalized_rating",
            "timestamp_ms",
            "previous_rating",
            "change",
        )
    )


MERGED_RATINGS_SQL = f"""WITH {sql.FINAL_RATINGS}, {sql.ratings("stored")}
SELECT user_id, business_id, r.rating, least(greatest(r.rating, 1), 5) AS normalized_rating, r.timestamp_ms,
       s.rating AS previous_rating,
       CASE WHEN r.later = 0 THEN 'kept' WHEN s.rating IS NULL THEN 'inserted' ELSE 'overwritten' END AS change
FROM ratings r LEFT JOIN stored s USING (user_id, business_id)"""


def upsert_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metadata updates into the businesses table and return the full table."""
    store = inputs.create_scratch_store(spark)
    existing_businesses = BatchLoader(store, DUMP).add_businesses(
        inputs.metadata(spark, data_dir)
    )
    store.publish()
    upserted_businesses = BatchLoader(store, LATER).add_businesses(
        inputs.read_metadata_updates(spark, data_dir)
    )
    store.publish()
    return with_change_type(
        store.read("businesses").select(_BUSINESS_COLUMNS),
        existing_businesses,
        upserted_businesses,
        ["business_id"],
    )


MERGED_BUSINESSES_SQL = f"""WITH {sql.businesses(sql.ALL_BUSINESS_RECORDS, sql.LATEST_FIRST)}
SELECT *, CASE WHEN NOT EXISTS (FROM business_meta WHERE gmap_id = business_id) THEN 'inserted'
               WHEN EXISTS (FROM business_updates WHERE gmap_id = business_id) THEN 'overwritten'
               ELSE 'kept' END AS change
FROM businesses"""


def merge_business_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge categories from the metadata updates into the business categories table and return the full table."""
    store = inputs.create_scratch_store(spark)
    existing_memberships = (
        BatchLoader(store, DUMP)
        .add_memberships(inputs.metadata(spark, data_dir))
        .select(MEMBERSHIP_KEY)
    )
    store.publish()
    existing_categories = lookup_table(store.read("categories"))
    BatchLoader(store, LATER).add_memberships(
        inputs.read_metadata_updates(spark, data_dir)
    )
    store.publish()
    flagged = with_match_flag(
        with_match_flag(
            store.read("business_categories"), existing_memberships, "stored"
        ),
        existing_categories,
        "named",
    )
    return flagged.select(
        *MEMBERSHIP_KEY,
        (~F.col("stored")).alias("is_new_membership"),
        (~F.col("named")).alias("is_new_category"),
    )


MERGED_CATEGORIES_SQL = f"""WITH {sql.memberships("stored")}, {sql.memberships("merged", sql.ALL_BUSINESS_RECORDS)}
SELECT business_id, category, s.business_id IS NULL AS is_new_membership,
       category NOT IN (SELECT category FROM stored) AS is_new_category
FROM merged LEFT JOIN stored s USING (business_id, category)"""
