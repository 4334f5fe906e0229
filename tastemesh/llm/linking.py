"""Find connected components of similar members within groups, without materializing all pairs."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.arrays import group_start_mask, split_batches, rebatch_by_group
from tastemesh.llm.frames import colocate_by_key, map_batches, stored
from tastemesh.operators.joins import lookup_table, lookup_table_or_none
from tastemesh.session import materialize_with_metrics

# Takes a row index and candidate row indices, and returns a mask of the candidates similar to that row.
Comparison = Callable[[int, np.ndarray], np.ndarray]
# Builds a comparison from the payloads of a batch.
ComparisonFactory = Callable[[pa.Array], Comparison]

_TILE_KEY = ["group", "tile"]


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparer: ComparisonFactory,
    block_weight: int,
) -> DataFrame:
    """Return `group, doc_id, root` links with the same connected components as all similar pairs within the groups.

    `members` has `group, doc_id, weight` and `payloads` has `doc_id, payload`. A group whose total weight exceeds
    `block_weight` is hash-partitioned into blocks, and its anchor (the member with the lowest id) is replicated to
    each block. Members connected to the anchor within their block are marked `settled` and need no further comparison
    with each other, so a large group of near-duplicates takes linear time. A second pass compares only the remaining
    unlinked ("loose") members against the other blocks.
    """
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("anchor"),
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
    )
    groups = groups.where("size > 1").select(
        "group", "anchor", F.ceil(F.col("weight") / block_weight).alias("blocks")
    )
    is_anchor = F.col("doc_id") == F.col("anchor")
    tile_ids = F.when(is_anchor, _index_range(F.col("blocks"))).otherwise(
        F.array(_hash_to_block("blocks"))
    )
    assignments = members.join(lookup_table(groups), "group").withColumn(
        "settled", is_anchor
    )
    linked = _link_tiles(
        stored(assignments.withColumn("tile", F.explode(tile_ids))), payloads, comparer
    )

    reassignments = _assign_unlinked_to_tiles(linked.where("blocks > 1"), block_weight)
    if reassignments is not None:
        linked = linked.unionByName(
            _link_tiles(reassignments, payloads, comparer), allowMissingColumns=True
        )
    return linked.where("doc_id != root").select("group", "doc_id", "root")


def resolve_component_roots(links: DataFrame) -> DataFrame:
    """Reduce `doc_id, root` links, which must point to lower ids, to one link per document to its component's min id.

    In each iteration a document keeps the link to its lowest neighbor and reattaches its other neighbors to that one.
    Every link is then shortcut by one hop (pointer jumping). Graphs that are already close to star-shaped converge in
    two or three iterations.
    """
    while True:
        min_roots = lookup_table(
            links.groupBy("doc_id").agg(F.min("root").alias("lowest"))
        )
        is_redirected = F.col("root") != F.col("lowest")
        rewired = links.join(min_roots, "doc_id").join(
            min_roots.toDF("lowest", "beyond"), "lowest", "left"
        )
        rewired = rewired.groupBy(
            F.when(is_redirected, F.col("root"))
            .otherwise(F.col("doc_id"))
            .alias("doc_id"),
            F.coalesce("beyond", "lowest").alias("root"),
        ).agg(F.bool_or(is_redirected | F.col("beyond").isNotNull()).alias("moved"))
        links, num_changed = materialize_with_metrics(rewired, F.count_if("moved"))
        links = links.drop("moved")
        if not num_changed:
            return links


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _hash_to_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_blocks_col))


def _assign_unlinked_to_tiles(linked: DataFrame, block_weight: int) -> DataFrame | None:
    """Assign tiles that pair each block of unlinked members with every block in its group.

    Returns None if all members are already linked to their anchor.
    """
    is_settled = F.col("settled")
    members = linked.groupBy("group", "anchor", "doc_id").agg(
        F.bool_or(F.col("root") == F.col("anchor")).alias("settled"),
        F.max("weight").alias("weight"),
    )
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_settled, F.col("weight"))) / block_weight).alias(
            "loose_blocks"
        ),
        F.ceil(F.sum(F.when(is_settled, F.col("weight"))) / block_weight).alias(
            "settled_blocks"
        ),
    )
    block_counts = lookup_table_or_none(block_counts.where("loose_blocks > 0"))
    if block_counts is None:
        return None
    unlinked_blocks = F.col("loose_blocks")
    total_blocks = F.col("loose_blocks") + F.col("settled_blocks")
    block_id = F.when(
        is_settled, unlinked_blocks + _hash_to_block("settled_blocks")
    ).otherwise(_hash_to_block("loose_blocks"))
    paired_block_ids = _index_range(
        F.when(is_settled, unlinked_blocks).otherwise(total_blocks)
    )
    replicated = members.join(block_counts, "group").withColumn(
        "other", F.explode(paired_block_ids)
    )
    tile_id = F.least(block_id, "other") * total_blocks + F.greatest(block_id, "other")
    return replicated.select(
        "group", "anchor", "doc_id", "settled", tile_id.alias("tile")
    )


def _link_tiles(
    assignments: DataFrame, payloads: DataFrame, comparer: ComparisonFactory
) -> DataFrame:
    tiles = colocate_by_key(assignments.join(payloads, "doc_id"), _TILE_KEY, "doc_id")
    schema = tiles.drop("payload").withColumn("root", F.col("doc_id")).schema
    return stored(map_batches(tiles, partial(_add_roots, comparer=comparer), schema))


def _add_roots(
    batches: Iterator[pa.RecordBatch], comparer: ComparisonFactory
) -> Iterator[pa.RecordBatch]:
    """Set `root` to the anchor for rows connected to a `settled` row in their tile, else to the lowest reachable id."""
    for batch in rebatch_by_group(split_batches(batches, "payload"), _TILE_KEY):
        is_similar = comparer(batch["payload"])
        ids, anchors, is_settled = (
            np.asarray(batch[name]) for name in ("doc_id", "anchor", "settled")
        )
        roots = ids.copy()
        for start, end in pairwise(
            [*np.flatnonzero(group_start_mask(batch, _TILE_KEY)), len(batch)]
        ):
            rows = np.arange(start, end)
            visited, unvisited = _breadth_first_search(
                list(rows[is_settled[rows]]), rows[~is_settled[rows]], is_similar
            )
            roots[visited] = anchors[start]
            while len(unvisited) > 1:
                visited, unvisited = _breadth_first_search(
                    [unvisited[0]], unvisited[1:], is_similar
                )
                roots[visited] = ids[visited[0]]
        yield batch.drop_columns("payload").append_column("root", pa.array(roots))


def _breadth_first_search(
    visited: list[int], unvisited: np.ndarray, is_similar: Comparison
) -> tuple[list[int], np.ndarray]:
    """Extend `visited` in place and return it with the unreachable rows. Visited rows are never candidates again."""
    head = 0
    while head < len(visited) and len(unvisited):
        is_neighbor = is_similar(visited[head], unvisited)
        visited.extend(unvisited[is_neighbor])
        unvisited = unvisited[~is_neighbor]
        head += 1
    return visited, unvisited
