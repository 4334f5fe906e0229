"""Extract consistent subsets of a dump: sampled businesses, all their rating rows and the first metadata record of each."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import lookup_table
from tastemesh.operators.prepare import get_first_records, filter_by_keys
from tastemesh.operators.profile import compute_rating_counts
from tastemesh.operators.ranking import top_k
from tastemesh.operators.sampling import sample_businesses
from tastemesh.session import run_concurrently, materialize
from tastemesh.sources.metadata_csv import write_businesses_csv
from tastemesh.sources.metadata_json import MetadataFiles
from tastemesh.sources.ratings_csv import RatingFiles, write_ratings_csv
from tastemesh.sources.store import Store

SUBSET_SIZES = (100, 1000, 5000, 10000)

_LOG = logging.getLogger(__name__)


class NestedSubsets:
    """Nested random subsets. The dump is filtered once for the largest subset, and the others are derived from it."""

    def __init__(
        self,
        records: DataFrame,
        rows: DataFrame,
        sizes: Sequence[int] = SUBSET_SIZES,
        seed: int = 42,
    ):
        self.sizes = sorted(set(sizes))
        self._members = lookup_table(sample_businesses(rows, self.sizes, seed))
        largest_subset_ids = self._businesses(self.sizes[-1])
        self._rows, self._records = run_concurrently(
            rows.sparkSession,
            lambda: materialize(
                filter_by_keys(rows.drop("file_name"), largest_subset_ids)
            ),
            lambda: materialize(
                get_first_records(
                    filter_by_keys(
                        records.drop("file_name"), largest_subset_ids.toDF("gmap_id")
                    )
                )
            ),
        )

    def rows(self, size: int) -> DataFrame:
        return self._rows.join(self._businesses(size), "business_id", "left_semi")

    def records(self, size: int) -> DataFrame:
        return self._records.join(
            self._businesses(size).toDF("gmap_id"), "gmap_id", "left_semi"
        )

    def write(self, store: Store) -> None:
        """Publish `ratings_<size>` and `businesses_<size>` as CSV, along with the `counts` and `contents` tables."""
        export_tasks = []
        for size in self.sizes:
            ratings_writer = partial(write_ratings_csv, self.rows(size))
            businesses_writer = partial(
                write_businesses_csv, self.records(size).drop("seq")
            )
            export_tasks.append(
                partial(store.export, f"ratings_{size}", ratings_writer, ".csv")
            )
            export_tasks.append(
                partial(store.export, f"businesses_{size}", businesses_writer, ".csv")
            )
        counts = compute_rating_counts(
            self._rows.join(self._members, "business_id"), by=["subset_size"]
        ).drop("rated_pairs")
        run_concurrently(
            store.spark,
            *export_tasks,
            lambda: store.replace("counts", counts),
            lambda: store.replace("contents", self._contents()),
        )
        store.publish()

    def _businesses(self, size: int) -> DataFrame:
        return self._members.where(F.col("subset_size") == size).select("business_id")

    def _contents(self) -> DataFrame:
        business_names = self._records.select(
            F.col("gmap_id").alias("business_id"), "gmap_id", "name"
        )
        business_stats = compute_rating_counts(self._rows, by=["business_id"]).join(
            business_names, "business_id", "left"
        )
        numbered_businesses = top_k(
            self._members,
            ["subset_size"],
            ["business_id"],
            self.sizes[-1],
            "business_no",
        )
        return numbered_businesses.join(business_stats, "business_id").select(
            "subset_size",
            "business_no",
            "business_id",
            F.nullif("name", F.lit("")).alias("business_name"),
            F.isnotnull("gmap_id").alias("has_metadata"),
            "rating_rows",
            "users",
        )


def create_subsets_from_files(
    store: Store,
    ratings_path: str,
    metadata_path: str,
    sizes: Sequence[int] = SUBSET_SIZES,
    seed: int = 42,
    multiline: bool = False,
) -> None:
    """Create subsets from a ratings CSV and JSON Lines metadata. Raises RefusedInput on a bad header or record.

    Malformed ratings lines are also published, in the `unreadable_rating_lines` table.
    """
    records, rows = run_concurrently(
        store.spark,
        lambda: MetadataFiles.read(
            store.spark, metadata_path, all_fields=True
        ).all_records(),
        lambda: read_parseable_ratings(store, ratings_path, multiline),
    )
    NestedSubsets(records, rows, sizes, seed).write(store)


def read_parseable_ratings(
    store: Store, ratings_path: str, multiline: bool = False
) -> DataFrame:
    """Return the parseable rows of a ratings dump.

    Malformed lines are quarantined in `unreadable_rating_lines`, overwriting that table, and their count is logged.
    """
    files = RatingFiles.read(store.spark, ratings_path, multiline).checked()
    store.replace("unreadable_rating_lines", files.set_aside())
    if malformed_count := store.read("unreadable_rating_lines").count():
        _LOG.warning(
            "%d unreadable ratings lines are set aside in %s",
            malformed_count,
            store.root,
        )
    return files.rows()
