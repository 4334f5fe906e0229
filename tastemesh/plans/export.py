"""CSV exports. Each is written to a new directory and replaces the previous export only once it is complete."""

from pyspark.sql import DataFrame

from tastemesh.operators.sampling import sample_unrated_pairs
from tastemesh.session import materialize
from tastemesh.sources.metadata_csv import write_businesses_csv
from tastemesh.sources.ratings_csv import write_ratings_csv
from tastemesh.sources.store import Store


def export_ratings(
    store: Store, ratings: DataFrame, name: str = "ratings_csv", order: str = "seq"
) -> str:
    """Export ratings sorted by `order`, preserving last-write-wins on reload. Return the output directory."""
    store.export(
        name, lambda path: write_ratings_csv(ratings, path, order), suffix=".csv"
    )
    store.publish()
    return store.folder(name)


def export_businesses(
    store: Store, records: DataFrame, name: str = "businesses_csv"
) -> str:
    """Export metadata records with all fields flattened. Return the output directory."""
    store.export(name, lambda path: write_businesses_csv(records, path), suffix=".csv")
    store.publish()
    return store.folder(name)


def generate_ratings(
    store: Store, records: DataFrame, ratings: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Generate synthetic ratings of unrated pairs for load testing, and export them as `generated_ratings_csv`."""
    synthetic_ratings = materialize(
        sample_unrated_pairs(records, ratings, sample_size, seed)
    )
    export_ratings(store, synthetic_ratings, "generated_ratings_csv", order="draw_no")
    return synthetic_ratings
