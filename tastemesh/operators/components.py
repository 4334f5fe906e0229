"""Connected components of a graph, and the k-core of the rating graph."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import symmetrize_pairs, lookup_table
from tastemesh.session import (
    LoopCheckpointer,
    materialize,
    materialize_in_loop,
    materialize_with_metrics,
)

_PASSES_BETWEEN_SHORTCUTS = 8
_DEGREE_COLUMNS = {"node_1": "user_ratings", "node_2": "business_ratings"}


def connected_components(edges: DataFrame, id_col: str) -> DataFrame:
    """Return `<id_col>, group_id, group_size` for every endpoint of the `<id_col>_1, <id_col>_2` edges.

    `group_id` is the smallest id in the component. Each iteration contracts every node into the node with the lowest
    hash in its neighborhood, which shrinks any graph, including long chains, by a constant fraction (Bögeholz, Brand
    and Todor, ICDE 2020). XXH64 permutes the 64-bit integers, so the hash is a collision-free next label.
    """
    endpoint_cols = f"{id_col}_1", f"{id_col}_2"
    edges = materialize(edges.select(*endpoint_cols).toDF("label_1", "label_2"))
    nodes = edges.select(
        F.explode(F.array("label_1", "label_2")).alias("label")
    ).distinct()
    label_maps = [
        materialize_in_loop(
            nodes.withColumn("next_label", F.monotonically_increasing_id())
        )
    ]

    checkpointer = LoopCheckpointer()
    edges, edge_count = materialize_with_metrics(
        _relabel_edges(edges, label_maps[-1]), F.count("*"), keep=checkpointer
    )
    min_hash = F.min(F.least(F.xxhash64("label"), F.xxhash64("neighbor_id"))).alias(
        "next_label"
    )
    while edge_count:
        label_maps.append(
            materialize_in_loop(
                symmetrize_pairs(edges, "label").groupBy("label").agg(min_hash)
            )
        )
        edges, edge_count = materialize_with_metrics(
            _relabel_edges(edges, label_maps[-1]).distinct(),
            F.count("*"),
            keep=checkpointer,
        )

    labeled = materialize(_resolve_final_labels(label_maps).toDF(id_col, "label"))
    components = labeled.groupBy("label").agg(
        F.min(id_col).alias("group_id"), F.count("*").alias("group_size")
    )
    return labeled.join(lookup_table(components), "label").drop("label")


def k_core(ratings: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the largest subset of ratings in which every user and business has at least `min_degree` ratings.

    Adds `user_ratings` and `business_ratings`, counted within the subset. Nodes below `min_degree` are removed
    iteratively, and `_cascade_removals` runs periodically to speed up slow convergence. An iteration only decrements
    the degrees of the removed nodes' neighbors. The remaining edges are checkpointed after iterations 1, 2, 4, 8, etc.
    """
    endpoints = {
        "node_1": F.concat(F.lit("u"), "user_id"),
        "node_2": F.concat(F.lit("b"), "business_id"),
    }
    edges = ratings.withColumns(endpoints)
    checkpoint_edges = LoopCheckpointer()
    checkpoint_degrees = LoopCheckpointer()
    degrees = symmetrize_pairs(edges, "node").groupBy("node").count()
    is_below_min = F.col("count") < min_degree
    for iteration in count():
        degrees, removal_count = materialize_with_metrics(
            degrees, F.count_if(is_below_min), keep=checkpoint_degrees
        )
        if not removal_count:
            return _with_degrees(edges, degrees).select(
                *ratings.columns, *_DEGREE_COLUMNS.values()
            )
        if iteration.bit_count() == 1:
            edges = checkpoint_edges(
                _with_degrees(edges, degrees).select(edges.columns)
            )
        nodes_to_remove = degrees.where(is_below_min).select("node")
        if (iteration + 1) % _PASSES_BETWEEN_SHORTCUTS == 0:
            nodes_to_remove = _cascade_removals(
                edges, degrees, nodes_to_remove, min_degree
            )
        degrees = _degrees_after_removal(lookup_table(nodes_to_remove), degrees, edges)


def _with_degrees(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Add both endpoint degrees to each edge, dropping edges with an endpoint not in `degrees` (`node, count`)."""
    for endpoint_col, degree_col in _DEGREE_COLUMNS.items():
        edges = edges.join(degrees.toDF(endpoint_col, degree_col), endpoint_col)
    return edges


def _degrees_after_removal(
    nodes_to_remove: DataFrame, degrees: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the updated degrees of the remaining nodes. Edges to previously removed nodes have no effect."""
    removed_edges = symmetrize_pairs(edges, "node").join(
        nodes_to_remove, "node", "left_semi"
    )
    decrements = removed_edges.groupBy("neighbor_id").count().toDF("node", "lost")
    remaining = degrees.join(nodes_to_remove, "node", "left_anti").join(
        decrements, "node", "left"
    )
    return remaining.select(
        "node", (F.col("count") - F.zeroifnull("lost")).alias("count")
    )


def _relabel_edges(edges: DataFrame, label_map: DataFrame) -> DataFrame:
    for endpoint in ("label_1", "label_2"):
        edges = (
            edges.join(label_map.toDF(endpoint, "next_label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("next_label", endpoint)
        )
    return edges.where(F.col("label_1") != F.col("label_2"))


def _resolve_final_labels(label_maps: list[DataFrame]) -> DataFrame:
    """Compose the `label, next_label` mappings, starting with the smallest.

    The label of a fully contracted component is just rehashed once per remaining iteration.
    """
    composed = label_maps[-1]
    for remaining_iterations, label_map in enumerate(
        reversed(label_maps[:-1]), start=1
    ):
        rehashed_label = F.col("next_label")
        for _ in range(remaining_iterations):
            rehashed_label = F.xxhash64(rehashed_label)
        composed = label_map.join(
            composed.toDF("next_label", "last_label"), "next_label", "left"
        ).select("label", F.coalesce("last_label", rehashed_label).alias("next_label"))
    return composed


def _cascade_removals(
    edges: DataFrame, degrees: DataFrame, nodes_to_remove: DataFrame, min_degree: int
) -> DataFrame:
    """Extend `nodes_to_remove` transitively: a node at exactly `min_degree` is removed if any neighbor is."""
    low_degree_nodes = lookup_table(
        degrees.where(F.col("count") <= min_degree).select("node")
    )
    for endpoint in ("node_1", "node_2"):
        edges = edges.join(low_degree_nodes.toDF(endpoint), endpoint, "left_semi")
    components = connected_components(edges, "node")
    affected_ids = lookup_table(
        components.join(nodes_to_remove, "node", "left_semi")
        .select("group_id")
        .distinct()
    )
    return (
        components.join(affected_ids, "group_id", "left_semi")
        .select("node")
        .union(nodes_to_remove)
        .distinct()
    )
