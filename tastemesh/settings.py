"""Performance tuning settings, read from the Spark configuration.

They control how work is split and never affect a job's results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IntSetting:
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return this setting's value in the SparkSession of `df`."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table.
BROADCAST_BYTES = IntSetting("spark.tastemesh.broadcastBytes", 32 * 1024 * 1024)

# Users with more ratings than this are heavy users, whose history is never collected into a single row.
LONG_HISTORY_THRESHOLD = IntSetting("spark.tastemesh.longHistory", 256)

# Businesses with more ratings than this are hot keys, whose raters are counted once for all users who share them.
HOT_KEY_THRESHOLD = IntSetting("spark.tastemesh.crowdSize", 1000)

# Categories with more businesses than this are never used as a join key between businesses.
LARGE_CATEGORY_THRESHOLD = IntSetting("spark.tastemesh.broadCategory", 128)

# Rows are not exploded by category for users who request, or businesses that have, more categories than this.
CATEGORY_COUNT_THRESHOLD = IntSetting("spark.tastemesh.manyCategories", 16)

# Blocks of similar businesses are expanded into explicit pairs if that yields at most this many pairs per business.
MAX_INLINE_PAIRS = IntSetting("spark.tastemesh.spelledOutPairs", 16)

# A join key with more rows than this on both sides is split into tiles that run as separate tasks.
TILE_ROWS = IntSetting("spark.tastemesh.tileRows", 512)

# Approximate number of links to heavy neighbours, and of their ratings, in each tile of a matrix product.
BLOCK_LINKS = IntSetting("spark.tastemesh.blockLinks", 65_536)
TILE_RATINGS = IntSetting("spark.tastemesh.tileRatings", 262_144)

# A similarity refresh of up to this many ratings joins them directly to the other ratings of the same businesses.
SMALL_REFRESH_THRESHOLD = IntSetting("spark.tastemesh.smallRefresh", 10_000)

# Number of extra businesses stored with each popular list, to backfill it when others drop in rank.
POPULAR_LIST_BUFFER_SIZE = IntSetting("spark.tastemesh.popularReserve", 54)

# In a replay, candidates are ranked once and reused for any user and category with more requests than this.
FREQUENT_REQUEST_THRESHOLD = IntSetting("spark.tastemesh.frequentRequests", 32)

# Maximum number of ids pushed down as a filter when scanning a clustered table. Larger lookups only prune buckets.
MAX_LOOKUP_IDS = IntSetting("spark.tastemesh.lookupIds", 4096)

# Jobs with at least this many requests (or ratings, when serving all users) replace ids with compact surrogate keys.
REQUEST_COUNT_THRESHOLD = IntSetting("spark.tastemesh.manyRequests", 20_000)

# If the total number of user-neighbour links exceeds this, users are scored in sequential batches.
MAX_LINKS_PER_BATCH = IntSetting("spark.tastemesh.linksAtOnce", 40_000_000)

# Above this many changed ratings, the affected pairs are found by prefix filtering instead of lookups.
CHANGE_COUNT_THRESHOLD = IntSetting("spark.tastemesh.manyChanges", 10_000)

# On-disk bytes of ratings per initial shuffle partition. The session's partition count is used if it is higher.
BYTES_PER_PARTITION = IntSetting("spark.tastemesh.bytesPerPartition", 4 * 1024 * 1024)

# Approximate bytes of sketches per task when a business's sketch is replicated to each of its raters.
SKETCH_BYTES = IntSetting("spark.tastemesh.sketchBytes", 64 * 1024 * 1024)

IN_FILTER_PUSHDOWN_THRESHOLD = IntSetting(
    "spark.sql.parquet.pushdown.inFilterThreshold", 10
)

SHUFFLE_PARTITIONS = IntSetting("spark.sql.shuffle.partitions", 200)
INITIAL_PARTITIONS = IntSetting(
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 1
)

# Largest k for which Spark limits a ranking window to the top k rows per key before the shuffle.
WINDOW_GROUP_LIMIT_THRESHOLD = IntSetting(
    "spark.sql.optimizer.windowGroupLimitThreshold", 1000
)


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    return max(SHUFFLE_PARTITIONS.of(df), INITIAL_PARTITIONS.of(df))
