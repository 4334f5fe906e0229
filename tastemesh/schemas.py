"""Schemas of the raw inputs and of the tables in a stored dataset."""

from typing import NamedTuple

RATING_ROWS_SCHEMA = (
    "seq bigint, business_id string, user_id string, rating int, timestamp_ms bigint"
)
RATING_WRITES_SCHEMA = f"{RATING_ROWS_SCHEMA}, received_at timestamp_ntz"
REQUESTS_SCHEMA = "request_id bigint, user_id string, category string, max_results int, received_at timestamp_ntz"
BUSINESS_RECORDS_SCHEMA = (
    "seq bigint, gmap_id string, name string, category array<string>, avg_rating double, "
    "num_of_reviews int, price string, latitude double, longitude double"
)

RATING_KEY = ["user_id", "business_id"]
MEMBERSHIP_KEY = ["business_id", "category"]
USER_PAIR_KEY = ["user_id_1", "user_id_2"]
BUSINESS_PAIR_KEY = ["business_id_1", "business_id_2"]

# Optional secondary copy of `user_id, business_id, rating`, clustered by business.
RATINGS_BY_BUSINESS = "ratings_by_business"

# All user pairs with enough co-rated businesses, in both directions, with their aggregates and a `similar` flag.
USER_NEIGHBORS = "user_neighbors"
# Ratings not yet applied to those aggregates, each with the `previous_rating` that the aggregates still reflect.
PENDING_RATINGS = "uncounted_ratings"
PENDING_RATINGS_SCHEMA = (
    "user_id string, business_id string, rating int, previous_rating int"
)

# Compact representation of business similarity: explicit pairs in both directions, plus blocks.
BUSINESS_NEIGHBORS = "business_neighbors"
BUSINESS_SHAPES = "business_shapes"
SHAPE_LINKS = "shape_links"
BROAD_CATEGORIES = "broad_categories"


class TableSpec(NamedTuple):
    key: list[str]
    columns: str


# `delivery` identifies the batch load or stream that a row came from, and `seq` is the row's position within it.
_LINEAGE_SCHEMA = "delivery string, seq bigint, last_updated bigint"

DATASET_TABLES = {
    "businesses": TableSpec(
        ["business_id"],
        "business_id string, business_name string, avg_rating double, num_reviews int, price string, "
        f"latitude double, longitude double, {_LINEAGE_SCHEMA}",
    ),
    "categories": TableSpec(["category"], "category string"),
    "business_categories": TableSpec(
        MEMBERSHIP_KEY,
        f"business_id string, category string, weight double, {_LINEAGE_SCHEMA}",
    ),
    "users": TableSpec(["user_id"], "user_id string, delivery string"),
    "ratings": TableSpec(
        RATING_KEY,
        "user_id string, business_id string, rating int, normalized_rating int, timestamp_ms bigint, "
        f"rated_at timestamp, {_LINEAGE_SCHEMA}",
    ),
    "rejected_ratings": TableSpec(
        ["delivery", "seq"], f"delivery string, {RATING_ROWS_SCHEMA}, reason string"
    ),
    "unreadable_rating_lines": TableSpec(
        ["delivery", "seq"],
        "delivery string, seq bigint, file_name string, line string, status string",
    ),
    "user_similarity": TableSpec(
        USER_PAIR_KEY,
        "user_id_1 string, user_id_2 string, similarity_score double, common_rated_items int, last_updated bigint",
    ),
    "business_similarity": TableSpec(
        BUSINESS_PAIR_KEY,
        "business_id_1 string, business_id_2 string, similarity_score double, common_categories int, "
        "last_updated bigint",
    ),
}
