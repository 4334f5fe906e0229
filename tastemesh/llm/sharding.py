"""Partition documents into shards of nearly equal size using a fixed set of virtual slots.

A record's hash permanently determines its virtual slot. A small, versioned map assigns slots to shards. When the data
grows or the shard count changes, a new version minimizes the bytes moved, and only records in reassigned slots move.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemesh.llm.frames import id_column, text_column
from tastemesh.settings import SHUFFLE_PARTITIONS
from tastemesh.sources.filesystem import StoragePath

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 16
DEFAULT_SLOTS = 8192
# Capped because the map is built on the driver and broadcast.
MAX_SLOTS = 1 << 20
# A large slot can overload the shard that receives it; later passes move small slots off that shard.
_BALANCING_PASSES = 3


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard assignment: `owners[i]` is the shard of virtual slot `i`, or -1 if unassigned."""

    version: int
    shards: int
    owners: tuple[int, ...]

    @classmethod
    def unassigned(cls, num_slots: int = DEFAULT_SLOTS) -> "SlotMap":
        if not 0 < num_slots <= MAX_SLOTS:
            raise ValueError(f"slots must be from 1 to {MAX_SLOTS}")
        return cls(version=0, shards=0, owners=(-1,) * num_slots)

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load `version` from `directory`. By default, load the latest committed version, or return None if none exists."""
        if version is None:
            success_files = StoragePath(
                spark, f"{directory}/version=*/_SUCCESS"
            ).matches()
            if not success_files:
                return None
            version = max(
                int(path.split("/")[-2].removeprefix("version="))
                for path in success_files
            )
        table = (
            spark.read.parquet(f"{directory}/version={version}")
            .toArrow()
            .sort_by("virtual_slot")
        )
        return cls(
            version, table["shards"][0].as_py(), tuple(table["shard"].to_pylist())
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write this version alongside the earlier ones. Fails if the version already exists."""
        table = pa.table(
            {"virtual_slot": range(len(self.owners)), "shard": self.owners}
        )
        df = spark.createDataFrame(table).withColumn("shards", F.lit(self.shards))
        df.coalesce(1).write.parquet(f"{directory}/version={self.version}")

    def rebalanced(
        self, slot_bytes: Mapping[int, int], num_shards: int, tolerance: float = 0.01
    ) -> "SlotMap":
        """Return a rebalanced next version, or this map if nothing changes.

        Slots are evicted from any shard that exceeds the mean load by more than `tolerance` until it is within the
        mean. Evicted slots and those of removed shards are assigned to the least-loaded shard, largest first.
        """
        if not 0 < num_shards <= len(self.owners):
            raise ValueError(
                f"shards must be from 1 to the number of slots, {len(self.owners)}"
            )
        # Count an empty slot as one byte, so that the slots for future records are also spread across shards.
        weights = [slot_bytes.get(slot, 1) for slot in range(len(self.owners))]
        owners = self.owners
        for _ in range(_BALANCING_PASSES):
            owners = _reassign_slots(owners, weights, num_shards, tolerance)
        return (
            self
            if (num_shards, owners) == (self.shards, self.owners)
            else SlotMap(self.version + 1, num_shards, owners)
        )


def record_size() -> Column:
    """Return the size of `text` in UTF-8 bytes (zero if null) plus the per-record overhead."""
    return F.octet_length(text_column()).cast("long") + RECORD_OVERHEAD


def assign_shards(
    documents: DataFrame, num_shards: int, map_dir: str, num_slots: int = DEFAULT_SLOTS
) -> DataFrame:
    """Add `virtual_slot, shard, map_version` and `position`, a contiguous 0-based row index within each shard.

    The latest map in `map_dir` is rebalanced for these documents and saved as a new version if it changes. `num_slots`
    applies to the first version only. Records are hashed by id and text, so duplicate texts and duplicate or null ids
    do not skew a slot. Positions are ordered by slot, then hash; rows with the same id and text get consecutive
    positions in arbitrary order. All rows and columns are preserved, except existing columns with the added names.

    Rows are shuffled once, by ranges of slots within a shard. The text is not shuffled unless it is used downstream.
    """
    spark = documents.sparkSession
    current_map = SlotMap.load(spark, map_dir) or SlotMap.unassigned(num_slots)
    record_hash = F.xxhash64(id_column(), text_column())
    slot = F.pmod(record_hash, F.lit(len(current_map.owners))).cast("int")
    stats = documents.groupBy(slot).agg(F.sum(record_size()), F.count("*")).collect()
    slot_map = current_map.rebalanced(
        {slot_id: size for slot_id, size, _ in stats}, num_shards
    )
    if slot_map is not current_map:
        slot_map.save(spark, map_dir)

    range_bytes = (
        sum(size for _, size, _ in stats) // SHUFFLE_PARTITIONS.of(documents) + 1
    )
    layout = F.broadcast(
        spark.createDataFrame(
            _build_slot_layout(
                slot_map, {row[0]: row[1:] for row in stats}, range_bytes
            )
        )
    )
    passthrough_columns = documents.drop(
        "virtual_slot", "shard", "map_version", "position"
    ).columns
    aliased_columns = [
        documents[name].alias(f"kept_{index}")
        for index, name in enumerate(passthrough_columns)
    ]
    with_slots = documents.select(
        *aliased_columns, slot.alias("virtual_slot"), record_hash.alias("hash")
    )
    row_offset = (
        F.row_number().over(
            Window.partitionBy("shard", "run_start").orderBy("virtual_slot", "hash")
        )
        - 1
    )
    return with_slots.join(layout, "virtual_slot").select(
        *(
            F.col(f"kept_{index}").alias(name)
            for index, name in enumerate(passthrough_columns)
        ),
        "virtual_slot",
        F.col("shard").cast("int"),
        F.lit(slot_map.version).alias("map_version"),
        (F.col("run_start") + row_offset).alias("position"),
    )


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` partitioned by shard, with each file sorted by `position`, without a shuffle.

    Null and duplicate rows are written as is. Empty shards get no directory, and `output_dir` must not already exist.
    """
    assigned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _reassign_slots(
    owners: tuple[int, ...], weights: list[int], num_shards: int, tolerance: float
) -> tuple[int, ...]:
    loads, mean = Counter(), sum(weights) / num_shards
    for owner, weight in zip(owners, weights):
        loads[owner] += weight
    capacity = [
        mean if loads[shard] > mean * (1 + tolerance) else loads[shard]
        for shard in range(num_shards)
    ]

    retained, unassigned_slots = [0] * num_shards, []
    for slot in sorted(range(len(weights)), key=lambda slot: -weights[slot]):
        owner = owners[slot]
        if 0 <= owner < num_shards and (
            not retained[owner] or retained[owner] + weights[slot] <= capacity[owner]
        ):
            retained[owner] += weights[slot]
        else:
            unassigned_slots.append(slot)

    new_owners = list(owners)
    load_heap = sorted((load, shard) for shard, load in enumerate(retained))
    for slot in unassigned_slots:
        load, shard = load_heap[0]
        new_owners[slot] = shard
        heapq.heapreplace(load_heap, (load + weights[slot], shard))
    return tuple(new_owners)


def _build_slot_layout(
    slot_map: SlotMap, slot_stats: Mapping[int, tuple[int, int]], range_bytes: int
) -> pa.Table:
    """Return each slot's shard and the start position of its slot range, given each slot's size and row count."""
    shard_bytes = Counter()
    shard_rows = Counter()
    range_starts = {}
    starts = []
    for slot, shard in enumerate(slot_map.owners):
        starts.append(
            range_starts.setdefault(
                (shard, shard_bytes[shard] // range_bytes), shard_rows[shard]
            )
        )
        size, row_count = slot_stats.get(slot, (0, 0))
        shard_bytes[shard] += size
        shard_rows[shard] += row_count
    return pa.table(
        {
            "virtual_slot": range(len(starts)),
            "shard": slot_map.owners,
            "run_start": starts,
        }
    )
