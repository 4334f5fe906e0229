"""Read the raw tables from a data directory and create scratch stores for jobs that write."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.dataset import DerivedDataset, SampledDataset
from tastemesh.plans import similarity
from tastemesh.plans.delivery import BatchLoader
from tastemesh.session import configure, new_scratch_path
from tastemesh.sources.store import Store
from tastemesh.sources.tables import read_main_table, read_table

# Batch names for the initial load and for subsequent incremental loads.
DUMP, LATER = "dump", "later"


def rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_main_table(spark, data_dir, "raw_ratings")


def rating_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_writes")


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_meta")


def read_metadata_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_updates")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rec_requests")


def dataset(spark: SparkSession, data_dir: str) -> DerivedDataset:
    return DerivedDataset(metadata(spark, data_dir), rating_rows(spark, data_dir))


def load_sampled_dataset(spark: SparkSession, data_dir: str) -> SampledDataset:
    return SampledDataset(metadata(spark, data_dir), rating_rows(spark, data_dir))


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared checkpoint directory."""
    return Store(configure(spark), new_scratch_path(spark, "store"))


def create_loaded_store(
    spark: SparkSession, data_dir: str, with_user_similarity: bool = False
) -> Store:
    """Create a scratch store with the initial batch loaded and published."""
    store = create_scratch_store(spark)
    BatchLoader(store, DUMP).add_all(
        metadata(spark, data_dir), rating_rows(spark, data_dir)
    )
    if with_user_similarity:
        similarity.rebuild_users(store)
    store.publish()
    return store
