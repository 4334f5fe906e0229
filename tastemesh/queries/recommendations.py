"""Run each recommender on the requests and expose the intermediate results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemesh.dataset import StoredDataset, run_with_short_ids
from tastemesh.operators import prepare
from tastemesh.operators.co_raters import count_co_raters
from tastemesh.operators.joins import lookup_table
from tastemesh.plans import serve, similarity
from tastemesh.queries import definitions as sql
from tastemesh.queries import inputs
from tastemesh.recommend import popular
from tastemesh.recommend.as_of import answer_as_of
from tastemesh.recommend.co_rated import co_rated
from tastemesh.recommend.demand import CANDIDATE_KEY, Demand, answer
from tastemesh.recommend.hybrid import score_all_candidates
from tastemesh.recommend.user_based import (
    MIN_EXPERT_RATINGS,
    RANKING_METRICS,
    compute_contributions,
)

_HYBRID_SCORE_COLUMNS = ["user_based_score", "business_based_score", "total_score"]

_BASE_CTES = f"{sql.BUSINESSES}, {sql.MEMBERSHIPS}, {sql.RATINGS}"
USER_BASED_CTES = f"{_BASE_CTES}, {sql.REQUESTED}, {sql.NEIGHBORS}, {sql.USER_BASED}"

_CO_RATERS_CTE = """co_raters AS (
    SELECT DISTINCT a.user_id, b.user_id AS neighbor_id FROM ratings a JOIN ratings b USING (business_id)
    WHERE a.user_id <> b.user_id AND a.user_id IN (SELECT user_id FROM rec_requests))"""

_CO_RATED_CTES = f"""{_BASE_CTES}, {sql.REQUESTED}, {_CO_RATERS_CTE},
co_rated AS (
    SELECT w.user_id, w.category, r.business_id, count(*) AS score,
           {sql.rank_expr("w.user_id, w.category", "count(*) DESC, r.business_id")}
    FROM wishes w JOIN co_raters c USING (user_id) JOIN ratings r ON r.user_id = c.neighbor_id
    JOIN memberships m ON m.business_id = r.business_id AND m.category = w.category
    ANTI JOIN ratings own ON own.user_id = w.user_id AND own.business_id = r.business_id
    GROUP BY 1, 2, 3)"""

_ITEM_SIMILARITY_CTES = f"""{sql.SIMILAR_BUSINESSES},
resemblances AS (
    SELECT r.user_id, r.rating, s.* FROM ratings r JOIN similar_businesses s ON s.neighbor_id = r.business_id
    WHERE r.user_id IN (SELECT user_id FROM wishes))"""

_BUSINESS_BASED_SELECT = """
    SELECT user_id, category, business_id, sum(rating * jaccard) AS score, count(*) AS terms
    FROM resemblances JOIN memberships USING (business_id) JOIN wishes USING (user_id, category)
    ANTI JOIN ratings USING (user_id, business_id) GROUP BY 1, 2, 3"""


def _build_hybrid_ctes(business_based_sql: str) -> str:
    return f"""{USER_BASED_CTES}, {_ITEM_SIMILARITY_CTES}, business_based AS ({business_based_sql}),
halves AS (
    SELECT user_id, category, business_id, coalesce(u.score, 0)::DOUBLE AS user_based_score,
           coalesce(u.terms, 0) AS neighbor_count, coalesce(b.score, 0)::DOUBLE AS business_based_score,
           coalesce(b.terms, 0) AS similar_count, (coalesce(u.score, 0) + coalesce(b.score, 0))::DOUBLE AS total_score
    FROM user_based u FULL JOIN business_based b USING (user_id, category, business_id)),
hybrid AS (
    SELECT halves.*, {sql.rank_expr("user_id, category", "total_score DESC, avg_rating DESC, business_id")}
    FROM halves JOIN businesses USING (business_id))"""


def _run_recommender(
    spark: SparkSession, data_dir: str, method: str, *columns
) -> DataFrame:
    recommendations = serve.recommend(
        inputs.dataset(spark, data_dir), inputs.requests(spark, data_dir), method
    )
    return recommendations.select("request_id", "rank", "business_id", *columns)


def recommend_user_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unseen businesses in the requested category by the similarity-weighted ratings of similar users."""
    return _run_recommender(
        spark, data_dir, "user_based", "business_name", *RANKING_METRICS
    )


_USER_BASED_SELECT = f"""
SELECT request_id, rank, business_id, business_name, score::DOUBLE AS weighted_score, terms AS total_ratings,
       mean AS avg_rating
{sql.answers("user_based")}"""

USER_BASED_SQL = f"WITH {USER_BASED_CTES} {_USER_BASED_SELECT}"


def recommend_expert_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user-based recommendations using only neighbors with at least `MIN_EXPERT_RATINGS` ratings."""
    return _run_recommender(
        spark, data_dir, "expert_based", "business_name", *RANKING_METRICS
    )


EXPERT_BASED_SQL = f"""WITH {_BASE_CTES}, {sql.REQUESTED},
experts AS (SELECT user_id AS neighbor_id FROM ratings GROUP BY 1 HAVING count(*) >= {MIN_EXPERT_RATINGS}),
neighbors AS (FROM (WITH {sql.NEIGHBORS} FROM neighbors) SEMI JOIN experts USING (neighbor_id)),
{sql.USER_BASED} {_USER_BASED_SELECT}"""


def recommend_co_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unseen businesses in the requested category by how many of the user's co-raters rated them."""
    return _run_recommender(spark, data_dir, "co_rated", "business_name", "score")


CO_RATED_SQL = f"WITH {_CO_RATED_CTES} SELECT request_id, rank, business_id, business_name, score {sql.answers('co_rated')}"


def approx_recommend_co_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-rating recommendations, detecting hot businesses and users from a sample instead of a full count.

    Their co-rater groups are still counted in full, once for all users who share them, so the scores are exact.
    """
    dataset = inputs.load_sampled_dataset(spark, data_dir)
    requests = inputs.requests(spark, data_dir)
    recommendations = run_with_short_ids(
        partial(answer, recommender=co_rated), dataset, requests
    )
    return recommendations.select(
        "request_id",
        "rank",
        "business_id",
        F.col("score").cast("double").alias("approx_score"),
    )


def recommend_with_stored_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-rating recommendations or, if there are none, the category's top businesses by metadata statistics."""
    return _run_recommender(
        spark, data_dir, "co_rated_or_listed", "business_name", "source", "score"
    )


CO_RATED_OR_LISTED_SQL = f"""WITH {_CO_RATED_CTES}, {sql.POPULAR_LISTED}, {sql.with_fallback("co_rated", "popular_listed")}
SELECT request_id, rank, business_id, business_name, source, score {sql.answers("lists")}"""


def recommend_with_live_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-rating recommendations or, if there are none, the category's top businesses by actual ratings."""
    return _run_recommender(
        spark, data_dir, "co_rated_or_live", "business_name", "source", "score"
    )


CO_RATED_OR_LIVE_SQL = f"""WITH {_CO_RATED_CTES}, {sql.POPULAR_LIVE}, {sql.with_fallback("co_rated", "popular_live")}
SELECT request_id, rank, business_id, business_name, source, score {sql.answers("lists")}"""


def recommend_item_based(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unseen businesses in the requested category by their similarity to businesses the user has rated."""
    return _run_recommender(
        spark, data_dir, "item_based", "business_name", "business_based_score"
    )


ITEM_BASED_SQL = f"""WITH {_BASE_CTES}, {sql.REQUESTED}, {_ITEM_SIMILARITY_CTES},
item_based AS (SELECT *, {sql.rank_expr("user_id, category", "score DESC, business_id")} FROM ({_BUSINESS_BASED_SELECT}))
SELECT request_id, rank, business_id, business_name, score::DOUBLE AS business_based_score
{sql.answers("item_based")}"""


def recommend_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unseen businesses in the requested category by the sum of their user-based and item-based scores."""
    metadata_columns = F.col("listed_reviews").alias("total_ratings"), F.col(
        "listed_rating"
    ).alias("avg_rating")
    return _run_recommender(
        spark,
        data_dir,
        "hybrid",
        "business_name",
        *_HYBRID_SCORE_COLUMNS,
        *metadata_columns,
    )


HYBRID_SQL = f"""WITH {_build_hybrid_ctes(_BUSINESS_BASED_SELECT)}
SELECT request_id, rank, business_id, business_name, {", ".join(_HYBRID_SCORE_COLUMNS)}, num_reviews AS total_ratings, avg_rating
{sql.answers("hybrid")}"""


def recommend_hybrid_from_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hybrid recommendations from business similarity stored as blocks, without materializing the pairs."""
    store = inputs.create_loaded_store(spark, data_dir, with_user_similarity=True)
    similarity.rebuild_businesses(store, list_pairs=False)
    store.publish()
    recommendations = serve.recommend(
        StoredDataset(store), inputs.requests(spark, data_dir), "hybrid"
    )
    return recommendations.select(
        "request_id", "rank", "business_id", *_HYBRID_SCORE_COLUMNS
    )


HYBRID_HALVES_SQL = f"SELECT request_id, rank, business_id, {', '.join(_HYBRID_SCORE_COLUMNS)} FROM ({HYBRID_SQL})"


def recommend_hybrid_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hybrid variant whose item-based component scores only businesses the user has already rated."""
    return _run_recommender(
        spark, data_dir, "hybrid_relational", *_HYBRID_SCORE_COLUMNS
    )


_RATED_ONLY_SELECT = """
    SELECT user_id, category, business_id, sum(rating * jaccard) AS score, count(*) AS terms
    FROM (SELECT DISTINCT user_id, business_id, rating, jaccard FROM resemblances) JOIN wishes USING (user_id)
    SEMI JOIN ratings USING (user_id, business_id) GROUP BY 1, 2, 3"""

HYBRID_RELATIONAL_SQL = f"""WITH {_build_hybrid_ctes(_RATED_ONLY_SELECT)}
SELECT request_id, rank, business_id, {", ".join(_HYBRID_SCORE_COLUMNS)} {sql.answers("hybrid")}"""


def recommend_hybrid_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hybrid variant that uses directed business similarity.

    The item-based component is not filtered by category, and a request returns results only if both
    components produce candidates.
    """
    return _run_recommender(spark, data_dir, "hybrid_graph", *_HYBRID_SCORE_COLUMNS)


_ONE_WAY_SELECT = """
    SELECT user_id, category, business_id, sum(rating * jaccard) AS score, count(*) AS terms
    FROM resemblances JOIN wishes USING (user_id) ANTI JOIN ratings USING (user_id, business_id)
    WHERE neighbor_size > size OR neighbor_size = size AND neighbor_id < business_id GROUP BY 1, 2, 3"""

HYBRID_GRAPH_SQL = f"""WITH {_build_hybrid_ctes(_ONE_WAY_SELECT)},
complete AS (
    FROM hybrid WINDOW wish AS (PARTITION BY user_id, category)
    QUALIFY max(neighbor_count) OVER wish > 0 AND max(similar_count) OVER wish > 0)
SELECT request_id, rank, business_id, {", ".join(_HYBRID_SCORE_COLUMNS)} {sql.answers("complete")}"""


def recommend_popular_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 businesses per category by the rating and review count in their metadata."""
    metadata = inputs.metadata(spark, data_dir)
    return popular.rank_by_listed_rating(
        prepare.get_latest_businesses(metadata), prepare.memberships(metadata)
    )


POPULAR_LISTED_SQL = f"""WITH {sql.BUSINESSES}, {sql.MEMBERSHIPS}, {sql.POPULAR_LISTED}
SELECT * FROM popular_listed WHERE rank <= 10"""


def recommend_popular_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 businesses per category by the mean and count of their actual ratings."""
    memberships = prepare.memberships(inputs.metadata(spark, data_dir))
    return popular.by_actual_ratings(inputs.dataset(spark, data_dir), memberships)


POPULAR_LIVE_SQL = (
    f"WITH {_BASE_CTES}, {sql.POPULAR_LIVE} SELECT * FROM popular_live WHERE rank <= 10"
)


def recommend_favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 user-based recommendations in each user's most rated category.

    Falls back to ranking by metadata statistics when there are no user-based results.
    """
    recommendations = serve.recommend_in_favorite_category(
        inputs.dataset(spark, data_dir), "user_based_or_listed"
    )
    return recommendations.select(
        "user_id", "rank", "category", "business_id", "source", "weighted_score"
    )


FAVORITE_CATEGORY_LISTS_SQL = f"""
WITH {_BASE_CTES}, {sql.FAVORITES}, wishes AS (SELECT user_id, category FROM favorites), {sql.NEIGHBORS}, {sql.USER_BASED},
{sql.POPULAR_LISTED}, {sql.with_fallback("user_based", "popular_listed")}
SELECT user_id, rank, category, business_id, source, score::DOUBLE AS weighted_score FROM lists WHERE rank <= 5"""


def precompute_restaurant_recommendations(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Store and return the top 5 user-based restaurant recommendations for every user."""
    store = inputs.create_scratch_store(spark)
    serve.precompute_recommendations(
        store, inputs.dataset(spark, data_dir), "Restaurant"
    )
    return store.read("recommendations").select(
        "user_id", "rank", "business_id", *RANKING_METRICS
    )


RESTAURANT_LISTS_SQL = f"""
WITH {_BASE_CTES}, wishes AS (SELECT DISTINCT user_id, 'Restaurant' AS category FROM ratings),
{sql.NEIGHBORS}, {sql.USER_BASED}
SELECT user_id, rank, business_id, score::DOUBLE AS weighted_score, terms AS total_ratings, mean AS avg_rating
FROM user_based WHERE rank <= 5"""


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time user-based recommendations from the ratings accepted as of each request's arrival."""
    dataset = inputs.dataset(spark, data_dir)
    valid_writes = prepare.filter_valid_ratings(
        inputs.rating_writes(spark, data_dir), dataset.businesses
    )
    return answer_as_of(dataset, inputs.requests(spark, data_dir), valid_writes).drop(
        "avg_rating"
    )


REPLAYED_ANSWERS_SQL = f"WITH {sql.MEMBERSHIPS}, {sql.versions()}, {sql.answers_as_of()} SELECT * FROM answers"


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses rated by each requesting user."""
    requesting_users = prepare.get_distinct_users(inputs.requests(spark, data_dir))
    user_ratings = prepare.filter_by_keys(
        inputs.rating_rows(spark, data_dir), requesting_users
    )
    business_names = lookup_table(_load_business_names(spark, data_dir))
    history = prepare.get_latest_ratings(user_ratings, business_names).join(
        business_names, "business_id"
    )
    return history.select(
        "user_id", "business_id", "business_name", "rating", "timestamp_ms"
    )


USER_HISTORY_SQL = f"""WITH {sql.BUSINESSES}, {sql.RATINGS}
SELECT user_id, business_id, business_name, rating, timestamp_ms FROM ratings JOIN businesses USING (business_id)
WHERE user_id IN (SELECT user_id FROM rec_requests)"""


def businesses_in_requested_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses in each requested category."""
    requested_categories = (
        inputs.requests(spark, data_dir).select("category").distinct()
    )
    memberships = prepare.filter_by_keys(
        prepare.memberships(inputs.metadata(spark, data_dir)), requested_categories
    )
    return memberships.join(
        _load_business_names(spark, data_dir), "business_id"
    ).select("category", "business_id", "business_name")


REQUESTED_BUSINESSES_SQL = f"""WITH {sql.BUSINESSES}, {sql.MEMBERSHIPS}
SELECT category, business_id, business_name FROM memberships JOIN businesses USING (business_id)
WHERE category IN (SELECT category FROM rec_requests)"""


def co_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requesting user, return the exact number of other users who rated any of the same businesses."""
    requesting_users = prepare.get_distinct_users(inputs.requests(spark, data_dir))
    return count_co_raters(inputs.dataset(spark, data_dir).matrix, requesting_users)


CO_RATER_COUNTS_SQL = f"""WITH {sql.RATINGS}, {_CO_RATERS_CTE}
SELECT user_id, (SELECT count(*) FROM ratings r WHERE r.user_id = q.user_id) AS rated_businesses,
       (SELECT count(*) FROM co_raters c WHERE c.user_id = q.user_id) AS co_raters
FROM (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL) q"""


def neighbor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings that similar users gave to unseen businesses in each requested category."""
    return compute_contributions(
        Demand.ignoring_limits(
            inputs.dataset(spark, data_dir), inputs.requests(spark, data_dir)
        )
    )


NEIGHBOR_RATINGS_SQL = f"""WITH {USER_BASED_CTES}
SELECT user_id, category, business_id, neighbor_id, rating, similarity::DOUBLE AS similarity_score,
       (rating * similarity)::DOUBLE AS contribution
FROM evidence"""


def candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all unseen candidates for each requested user and category, with both hybrid component scores."""
    scores = run_with_short_ids(
        lambda dataset, requests: score_all_candidates(
            Demand.ignoring_limits(dataset, requests)
        ),
        inputs.dataset(spark, data_dir),
        inputs.requests(spark, data_dir),
    )
    return scores.select(
        *CANDIDATE_KEY,
        "user_based_score",
        "neighbor_count",
        "business_based_score",
        "similar_count",
        "total_score",
    )


CANDIDATE_SCORES_SQL = (
    f"WITH {_build_hybrid_ctes(_BUSINESS_BASED_SELECT)} SELECT * FROM halves"
)


def _load_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.get_latest_businesses(inputs.metadata(spark, data_dir)).select(
        "business_id", "business_name"
    )
