"""Profile the raw data before loading it: sizes, skew, categories and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.functions.lists import pipe_joined
from tastemesh.operators import (
    business_similarity,
    prepare,
    profile,
    quality,
    sampling,
    sketches,
)
from tastemesh.operators.components import k_core
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs

DENSE_SUBSET_SIZES = (100, 300, 1000, 10000)
RESTAURANT_CATEGORIES = ("Restaurant", "Czech restaurant")


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    business_ids = prepare.get_business_ids(inputs.metadata(spark, data_dir))
    return prepare.get_latest_ratings(inputs.rating_rows(spark, data_dir), business_ids)


def dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the counts of businesses, rating rows, users and rated pairs in the raw ratings."""
    return profile.compute_rating_counts(inputs.rating_rows(spark, data_dir))


DATASET_STATS_SQL = """
SELECT count(DISTINCT business_id) AS businesses, count(*) AS rating_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, business_id)) FILTER (user_id IS NOT NULL AND business_id IS NOT NULL) AS rated_pairs
FROM raw_ratings"""


def activity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rating rows per user and per business, for choosing subset sizes and thresholds."""
    return profile.compute_activity_histogram(inputs.rating_rows(spark, data_dir))


ACTIVITY_DISTRIBUTION_SQL = """
SELECT entity, rating_rows, count(*) AS members,
       (sum(count(*)) OVER (PARTITION BY entity ORDER BY rating_rows DESC))::BIGINT AS members_at_least
FROM (SELECT 'user' AS entity, count(*) AS rating_rows FROM raw_ratings WHERE user_id IS NOT NULL GROUP BY user_id
      UNION ALL SELECT 'business', count(*) FROM raw_ratings WHERE business_id IS NOT NULL GROUP BY business_id)
GROUP BY 1, 2"""


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by number of raw rating rows."""
    return profile.get_most_active_users(
        inputs.rating_rows(spark, data_dir), 100
    ).select("rank", "user_id", "rating_rows")


MOST_ACTIVE_USERS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS rank, user_id, count(*) AS rating_rows
FROM raw_ratings WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY rank <= 100"""


def most_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 businesses by the review count in their metadata."""
    top_businesses = profile.get_most_reviewed_businesses(
        prepare.get_latest_businesses(inputs.metadata(spark, data_dir)), 100
    )
    return top_businesses.select("rank", "business_id", "business_name", "num_reviews")


MOST_REVIEWED_BUSINESSES_SQL = f"""WITH {sql.BUSINESSES}
SELECT (row_number() OVER (ORDER BY num_reviews DESC, business_id))::INT AS rank,
       business_id, business_name, num_reviews
FROM businesses QUALIFY rank <= 100"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who meet the minimum rating count for user similarity."""
    return profile.get_users_with_min_ratings(_load_ratings(spark, data_dir))


ACTIVE_USERS_SQL = f"""WITH {sql.RATINGS}
SELECT user_id, count(*) AS rating_count FROM ratings GROUP BY 1 HAVING count(*) >= 3"""


def business_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated business's computed rating count and mean alongside the values from its metadata."""
    metadata_stats = prepare.get_latest_businesses(
        inputs.metadata(spark, data_dir)
    ).select(
        "business_id",
        F.col("num_reviews").alias("stored_num_reviews"),
        F.col("avg_rating").alias("stored_avg_rating"),
    )
    return profile.compute_mean_ratings(
        profile.rating_totals(_load_ratings(spark, data_dir))
    ).join(metadata_stats, "business_id")


BUSINESS_RATING_STATS_SQL = f"""WITH {sql.RATINGS}, {sql.BUSINESSES}
SELECT business_id, count(*) AS total_ratings, avg(rating) AS avg_rating,
       num_reviews AS stored_num_reviews, b.avg_rating AS stored_avg_rating
FROM ratings JOIN businesses b USING (business_id) GROUP BY 1, 4, 5"""


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category in which each user has rated the most businesses."""
    memberships = prepare.memberships(inputs.metadata(spark, data_dir))
    return profile.get_favorite_categories(
        inputs.dataset(spark, data_dir).ratings, memberships
    )


FAVORITE_CATEGORY_SQL = (
    f"WITH {sql.RATINGS}, {sql.MEMBERSHIPS}, {sql.FAVORITES} SELECT * FROM favorites"
)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category name with its business count and the total vocabulary size."""
    return profile.build_category_vocabulary(
        prepare.memberships(inputs.metadata(spark, data_dir))
    )


CATEGORY_VOCABULARY_SQL = f"""WITH {sql.MEMBERSHIPS}
SELECT category, count(*) AS businesses, count(*) OVER () AS vocabulary_size FROM memberships GROUP BY 1"""


def category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's distinct categories, sorted and pipe-delimited, with their count."""
    business_categories = business_similarity.collect_category_sets(
        prepare.memberships(inputs.metadata(spark, data_dir))
    )
    return business_categories.withColumn("categories", pipe_joined("categories"))


CATEGORY_SETS_SQL = f"""WITH {sql.MEMBERSHIPS}
SELECT business_id, string_agg(category, '|' ORDER BY category) AS categories, count(*)::INT AS category_count
FROM memberships GROUP BY 1"""


def businesses_with_any_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata records that contain any of the `RESTAURANT_CATEGORIES`."""
    restaurants = profile.filter_by_categories(
        inputs.metadata(spark, data_dir), RESTAURANT_CATEGORIES
    )
    return restaurants.select(
        "seq", "gmap_id", "name", pipe_joined("category").alias("categories")
    )


BUSINESSES_WITH_ANY_CATEGORY_SQL = f"""
SELECT seq, gmap_id, name, {sql.pipe_join_expr("category")} AS categories
FROM business_meta WHERE list_has_any(category, {list(RESTAURANT_CATEGORIES)})"""


def rated_business_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first metadata record of each business that appears in the raw ratings."""
    rated_business_ids = (
        inputs.rating_rows(spark, data_dir)
        .select(F.col("business_id").alias("gmap_id"))
        .distinct()
    )
    metadata = inputs.metadata(spark, data_dir).select(
        "gmap_id",
        "seq",
        "name",
        pipe_joined("category").alias("categories"),
        "avg_rating",
        "num_of_reviews",
        "price",
    )
    return prepare.get_first_records(metadata).join(
        rated_business_ids, "gmap_id", "left_semi"
    )


RATED_BUSINESS_METADATA_SQL = f"""
SELECT gmap_id, seq, name, {sql.pipe_join_expr("category")} AS categories, avg_rating, num_of_reviews, price
FROM business_meta WHERE gmap_id IN (SELECT business_id FROM raw_ratings)
QUALIFY row_number() OVER (PARTITION BY gmap_id ORDER BY seq) = 1"""


def duplicate_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business IDs that appear more than once in the metadata."""
    return quality.repeated_businesses(inputs.metadata(spark, data_dir))


DUPLICATE_BUSINESS_IDS_SQL = """
SELECT gmap_id AS business_id, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq
FROM business_meta WHERE gmap_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def overwritten_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ratings, flagging those where last-write-wins drops a row with a newer timestamp."""
    return quality.repeated_ratings(inputs.rating_rows(spark, data_dir))


OVERWRITTEN_RATINGS_SQL = """
SELECT user_id, business_id, count(*) AS versions, count(DISTINCT rating) AS distinct_ratings, max(seq) AS kept_seq,
       last(rating ORDER BY seq) AS kept_rating,
       coalesce(max(timestamp_ms) > last(timestamp_ms ORDER BY seq), false) AS newer_row_lost
FROM raw_ratings WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND rating IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the uniqueness, not-null, foreign key and length constraints in the raw inputs."""
    return quality.input_violations(
        inputs.metadata(spark, data_dir), inputs.rating_rows(spark, data_dir)
    )


CONSTRAINT_VIOLATIONS_SQL = """
WITH in_records AS (
    SELECT count(*) FILTER (gmap_id IS NULL) AS id_null, count(gmap_id) - count(DISTINCT gmap_id) AS id_repeated,
           count(*) FILTER (length(gmap_id) > 50) AS id_too_long, count(*) FILTER (name IS NULL) AS name_null,
           count(*) FILTER (length(name) > 255) AS name_too_long,
           count(*) FILTER (avg_rating IS NULL) AS avg_rating_null,
           count(*) FILTER (num_of_reviews IS NULL) AS num_of_reviews_null,
           count(*) FILTER (list_max([length(c) FOR c IN category]) > 50) AS category_too_long,
           count(*) FILTER (list_unique(category) < list_count(category)) AS category_repeated
    FROM business_meta),
in_rows AS (
    SELECT count(*) FILTER (user_id IS NULL) AS user_null, count(*) FILTER (length(user_id) > 25) AS user_too_long,
           count(*) FILTER (business_id IS NULL) AS business_null,
           count(*) FILTER (length(business_id) > 50) AS business_too_long,
           count(business_id) - count(gmap_id) AS business_unknown, count(*) FILTER (rating IS NULL) AS rating_null,
           count(user_id || business_id)
             - count(DISTINCT (user_id, business_id)) FILTER (user_id || business_id IS NOT NULL) AS pair_repeated
    FROM raw_ratings LEFT JOIN (SELECT DISTINCT gmap_id FROM business_meta) ON business_id = gmap_id)
SELECT 'business_meta' AS table_name, * FROM (UNPIVOT in_records ON COLUMNS(*) INTO NAME rule VALUE violations)
UNION ALL SELECT 'raw_ratings', * FROM (UNPIVOT in_rows ON COLUMNS(*) INTO NAME rule VALUE violations)"""


def dense_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each n in `DENSE_SUBSET_SIZES`, return ratings of the n most reviewed businesses by their n most active users."""
    return sampling.dense_subsets(
        inputs.metadata(spark, data_dir),
        inputs.rating_rows(spark, data_dir),
        DENSE_SUBSET_SIZES,
    )


DENSE_SUBSETS_SQL = f"""
WITH places AS (
    SELECT gmap_id, row_number() OVER (ORDER BY num_of_reviews DESC, seq) AS place
    FROM business_meta WHERE gmap_id IS NOT NULL AND num_of_reviews IS NOT NULL),
kept AS (
    SELECT DISTINCT subset_size, r.*
    FROM (SELECT *, unnest({list(DENSE_SUBSET_SIZES)}) AS subset_size FROM places) JOIN raw_ratings r ON business_id = gmap_id
    WHERE place <= subset_size AND user_id IS NOT NULL),
active AS (
    SELECT subset_size, user_id FROM kept GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY subset_size ORDER BY count(*) DESC, user_id) <= subset_size)
SELECT * FROM kept SEMI JOIN active USING (subset_size, user_id)"""


def dense_core_subset(
    spark: SparkSession, data_dir: str, minimum: int = 3
) -> DataFrame:
    """Return the k-core: the largest subset in which every user and business has at least `minimum` ratings."""
    return k_core(inputs.dataset(spark, data_dir).ratings, minimum)


def approx_category_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who have rated a business in each category."""
    memberships = prepare.memberships(inputs.metadata(spark, data_dir))
    return sketches.category_audience(inputs.rating_rows(spark, data_dir), memberships)


def approx_co_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's co-rater count to identify expensive requests."""
    return sketches.co_rater_estimates(inputs.dataset(spark, data_dir).ratings)
