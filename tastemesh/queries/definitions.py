"""Common table expressions (CTEs) and SQL fragments shared by the jobs' reference queries."""


def businesses(records: str = "business_meta", newest_first: str = "seq DESC") -> str:
    return f"""businesses AS (
    SELECT gmap_id AS business_id, name AS business_name,
           coalesce(nullif(avg_rating::VARCHAR, 'nan')::DOUBLE, 0) AS avg_rating,
           coalesce(num_of_reviews, 0) AS num_reviews, price, latitude, longitude
    FROM {records} WHERE gmap_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY gmap_id ORDER BY {newest_first}) = 1)"""


def memberships(cte_name: str = "memberships", records: str = "business_meta") -> str:
    return f"""{cte_name} AS (
    SELECT DISTINCT * FROM (SELECT gmap_id AS business_id, unnest(category) AS category FROM {records})
    WHERE business_id IS NOT NULL AND category <> '')"""


def ratings(
    cte_name: str = "ratings", rows: str = "raw_ratings", newest_first: str = "seq DESC"
) -> str:
    return f"""{cte_name} AS (
    SELECT * FROM {rows}
    WHERE user_id IS NOT NULL AND rating IS NOT NULL AND business_id IN (SELECT gmap_id FROM business_meta)
    QUALIFY row_number() OVER (PARTITION BY user_id, business_id ORDER BY {newest_first}) = 1)"""


def user_pairs(cte_name: str = "user_pairs", source: str = "ratings") -> str:
    return f"""{cte_name} AS (
    SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, {ROUNDED_COSINE} AS similarity,
           count(*)::INT AS common_rated_items
    FROM {source} a JOIN {source} b ON a.business_id = b.business_id AND a.user_id < b.user_id
    WHERE a.user_id IN (SELECT user_id FROM {source} GROUP BY 1 HAVING count(*) >= 3)
      AND b.user_id IN (SELECT user_id FROM {source} GROUP BY 1 HAVING count(*) >= 3)
    GROUP BY 1, 2 HAVING count(*) >= 3 AND {COSINE} >= 0.3)"""


def similar_businesses(
    cte_name: str = "similar_businesses", source: str = "memberships"
) -> str:
    """Build a CTE containing every similar business pair in both directions."""
    return f"""{cte_name} AS (
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM {source})
    SELECT a.business_id, b.business_id AS neighbor_id, a.size, b.size AS neighbor_size,
           count(*)::INT AS common_categories,
           floor(count(*) * 1e8 / (a.size + b.size - count(*)) + 0.5)::INT * 0.00000001 AS jaccard
    FROM sized a JOIN sized b ON a.category = b.category AND a.business_id <> b.business_id
    GROUP BY 1, 2, 3, 4 HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*)))"""


def rank_expr(partition_by: str, order_by: str) -> str:
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT AS rank"


def pipe_join_expr(list_expr: str) -> str:
    return f"CASE WHEN {list_expr} IS NOT NULL THEN coalesce(list_aggregate({list_expr}, 'string_agg', '|'), '') END"


_DOT_PRODUCT = "sum(a.rating::DOUBLE * b.rating)"
_NORM_PRODUCT = "nullif(sqrt(sum(a.rating::DOUBLE * a.rating) * sum(b.rating::DOUBLE * b.rating)), 0)"
COSINE = f"coalesce({_DOT_PRODUCT} / {_NORM_PRODUCT}, 0)"
ROUNDED_COSINE = f"floor({_DOT_PRODUCT} * 1e4 / {_NORM_PRODUCT} + 0.5)::INT * 0.0001"

ALL_BUSINESS_RECORDS = "(SELECT *, 0 AS later FROM business_meta UNION ALL BY NAME SELECT *, 1 AS later FROM business_updates)"
ALL_RATING_ROWS = "(SELECT *, 0 AS later FROM raw_ratings UNION ALL BY NAME SELECT *, 1 AS later FROM rating_writes)"
LATEST_FIRST = "later DESC, seq DESC"

BUSINESSES = businesses()
MEMBERSHIPS = memberships()
RATINGS = ratings()
FINAL_RATINGS = ratings(rows=ALL_RATING_ROWS, newest_first=LATEST_FIRST)
SIMILAR_BUSINESSES = similar_businesses()

SELECT_BUSINESS_PAIRS = """
SELECT business_id AS business_id_1, neighbor_id AS business_id_2, jaccard::DOUBLE AS similarity_score,
       common_categories
FROM similar_businesses WHERE business_id < neighbor_id"""

HELD_OUT = f"""{ratings("written", "rating_writes")},
held_out AS (SELECT user_id, business_id, rating FROM written ANTI JOIN ratings USING (user_id, business_id))"""

NEIGHBORS = f"""{user_pairs()},
neighbors AS (
    SELECT user_id_1 AS user_id, user_id_2 AS neighbor_id, similarity, common_rated_items FROM user_pairs
    UNION ALL SELECT user_id_2, user_id_1, similarity, common_rated_items FROM user_pairs)"""

REQUESTED = "wishes AS (SELECT DISTINCT user_id, coalesce(category, '') AS category FROM rec_requests)"

FAVORITES = """favorites AS (
    SELECT user_id, category, count(*) AS rating_count FROM ratings JOIN memberships USING (business_id)
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1)"""

USER_BASED = f"""evidence AS (
    SELECT w.user_id, w.category, r.business_id, n.neighbor_id, r.rating, n.similarity
    FROM wishes w JOIN neighbors n USING (user_id) JOIN ratings r ON r.user_id = n.neighbor_id
    JOIN memberships m ON m.business_id = r.business_id AND m.category = w.category
    ANTI JOIN ratings own ON own.user_id = w.user_id AND own.business_id = r.business_id),
user_based AS (
    SELECT user_id, category, business_id, sum(rating * similarity) AS score, count(*) AS terms,
           avg(rating) AS mean,
           {rank_expr("user_id, category", "sum(rating * similarity) DESC, avg(rating) DESC, business_id")}
    FROM evidence GROUP BY 1, 2, 3)"""

POPULAR_LISTED = f"""popular_listed AS (
    SELECT category, {rank_expr("category", "avg_rating DESC, num_reviews DESC, business_name NULLS LAST, business_id")},
           business_id, business_name, avg_rating, num_reviews
    FROM memberships JOIN businesses USING (business_id))"""

POPULAR_LIVE = f"""popular_live AS (
    SELECT category, {rank_expr("category", "mean DESC, total_ratings DESC, business_name NULLS LAST, business_id")},
           business_id, business_name, mean AS avg_rating, total_ratings
    FROM (SELECT business_id, avg(rating) AS mean, count(*) AS total_ratings FROM ratings GROUP BY 1)
    JOIN memberships USING (business_id) JOIN businesses USING (business_id))"""


def with_fallback(personalized_cte: str, popular_cte: str) -> str:
    """Build a CTE of `personalized_cte` results, falling back to `popular_cte` where a requested (user, category) has none."""
    return f"""lists AS (
    SELECT user_id, category, rank, business_id, '{personalized_cte}' AS source, score FROM {personalized_cte}
    UNION ALL
    SELECT user_id, category, rank, business_id, 'fallback', NULL
    FROM (FROM wishes ANTI JOIN {personalized_cte} USING (user_id, category)) JOIN {popular_cte} USING (category)
    WHERE rank <= (SELECT greatest(max(max_results), 10) FROM rec_requests))"""


def answers(recommendations_cte: str) -> str:
    """Build a FROM clause joining each request to its top-ranked recommendations `l` and their businesses `b`."""
    return f"""FROM rec_requests q
JOIN {recommendations_cte} l ON l.user_id IS NOT DISTINCT FROM q.user_id AND l.category = coalesce(q.category, '')
JOIN businesses b USING (business_id)
WHERE rank <= coalesce(max_results, 10)"""


def versions(cte_name: str = "versions", writes: str = "rating_writes") -> str:
    """Build a CTE of loadable rating rows, each with its validity interval `[since, till)` for its (user, business) key."""
    return f"""{cte_name} AS (
    SELECT user_id, business_id, rating, since,
           coalesce(min(since) OVER (PARTITION BY user_id, business_id ORDER BY {LATEST_FIRST}
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'infinity') AS till
    FROM (SELECT *, 0 AS later, TIMESTAMP '-infinity' AS since FROM raw_ratings
          UNION ALL BY NAME SELECT *, 1 AS later, received_at AS since FROM {writes})
    WHERE user_id IS NOT NULL AND rating IS NOT NULL AND business_id IN (SELECT gmap_id FROM business_meta)
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 3)"""


def answers_as_of(similarity_versions: str = "versions") -> str:
    """Build CTEs for point-in-time user-based recommendations, using the `versions` valid when each request is received."""
    return f"""neighbors AS (
    SELECT request_id, category, max_results, received_at, b.user_id, {ROUNDED_COSINE} AS similarity
    FROM rec_requests JOIN {similarity_versions} a USING (user_id) JOIN {similarity_versions} b USING (business_id)
    WHERE a.user_id <> b.user_id AND greatest(a.since, b.since) <= received_at AND received_at < least(a.till, b.till)
    GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 3 AND {COSINE} >= 0.3),
seen AS (SELECT request_id, business_id FROM rec_requests JOIN versions USING (user_id) WHERE since <= received_at),
answers AS (
    SELECT request_id, {rank_expr("request_id", "sum(rating * similarity) DESC, avg(rating) DESC, business_id")},
           business_id, sum(rating * similarity)::DOUBLE AS weighted_score, count(*) AS total_ratings
    FROM neighbors JOIN versions USING (user_id) JOIN memberships USING (business_id, category)
    ANTI JOIN seen USING (request_id, business_id)
    WHERE since <= received_at AND received_at < till
    GROUP BY request_id, business_id, max_results QUALIFY rank <= coalesce(max_results, 10))"""
