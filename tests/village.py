"""Synthetic dataset of eight businesses and six users, small enough to calculate expected results by hand."""

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tastemesh import schemas
from tests.support import create_df

BUSINESSES = [
    ("b1", "Alder Grill", ["Restaurant", "Bar"], 4.5, 120),
    ("b2", "Birch Cafe", ["Restaurant", "Cafe"], 4.0, 80),
    ("b3", "Cedar Diner", ["Restaurant"], 4.5, 120),
    ("b4", "Dune Bistro", ["Restaurant", "Bar", "Cafe"], 3.5, 40),
    ("b5", "Elm Pub", ["Bar"], 4.8, 15),
    ("b6", "Fir Kitchen", ["Restaurant"], 5.0, 2),
    ("b7", "Gum Garage", None, None, None),
    ("b8", "Holly Tacos", ["Restaurant", "Takeout"], 4.2, 60),
]

STARS = {
    "u1": {"b1": 5, "b2": 3, "b3": 5},
    "u2": {"b1": 4, "b2": 3, "b3": 5, "b4": 5, "b8": 2},
    "u3": {"b1": 1, "b2": 5, "b3": 2, "b4": 3, "b5": 4},
    "u4": {"b1": 2, "b8": 5},
    "u5": {"b7": 3},
}
RATINGS = sorted(
    (user, business, rating)
    for user, user_ratings in STARS.items()
    for business, rating in user_ratings.items()
)

# The first row has the latest timestamp but is overwritten; the last references a business without metadata.
RATING_CSV_ROWS = [
    ("b1", "u1", 2, 9000),
    *((business, user, rating, 1000) for user, business, rating in RATINGS),
    ("b9", "u6", 4, 1),
]


def records(spark: SparkSession, businesses: list[tuple] = BUSINESSES) -> DataFrame:
    return create_df(
        spark,
        [(seq, *business) for seq, business in enumerate(businesses)],
        schemas.BUSINESS_RECORDS_SCHEMA,
    )


def rows(spark: SparkSession, rating_rows: list[tuple] = RATING_CSV_ROWS) -> DataFrame:
    return create_df(
        spark,
        [(seq, *row) for seq, row in enumerate(rating_rows)],
        schemas.RATING_ROWS_SCHEMA,
    )


def write_files(output_dir: Path) -> tuple[str, str]:
    """Write the ratings CSV and the JSON-lines metadata, and return their paths."""
    ratings_path = output_dir / "ratings.csv"
    metadata_path = output_dir / "metadata.json"
    ratings_path.write_text(
        "business,user,rating,timestamp\n"
        + "".join(",".join(map(str, row)) + "\n" for row in RATING_CSV_ROWS)
    )
    fields = ["gmap_id", "name", "category", "avg_rating", "num_of_reviews"]
    metadata_records = [
        dict(zip(fields, business), address={"postcode": "0123"})
        for business in BUSINESSES
    ]
    metadata_path.write_text(
        "".join(json.dumps(record) + "\n" for record in metadata_records)
    )
    return str(ratings_path), str(metadata_path)
