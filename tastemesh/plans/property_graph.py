"""Export a dataset snapshot, including both similarity tables, as a property graph for bulk import.

Files are staged in new folders and read back for validation. They replace the previous export only if there are no
duplicate nodes and no dangling relationships, since either would abort a bulk import.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.dataset import load_business_links
from tastemesh.operators.joins import lookup_table, union_all
from tastemesh.schemas import (
    BUSINESS_PAIR_KEY,
    MEMBERSHIP_KEY,
    RATING_KEY,
    USER_PAIR_KEY,
)
from tastemesh.session import run_concurrently
from tastemesh.sources.files import RefusedInput
from tastemesh.sources.graph_csv import (
    RECORDS_PER_FILE,
    GraphCsvLayout,
    NodeLayout,
    RelationshipLayout,
)
from tastemesh.sources.store import Store

_BUSINESS_PROPERTIES = {
    "name": "string",
    "avg_rating": "double",
    "num_of_reviews": "int",
    "price": "string",
    "latitude": "double",
    "longitude": "double",
}
_RATING_PROPERTIES = {
    "rating": "int",
    "normalized_rating": "int",
    "timestamp_ms": "long",
    "last_updated": "long",
}
_MEMBERSHIP_PROPERTIES = {"weight": "double", "last_updated": "long"}
_USER_SIMILARITY_PROPERTIES = {
    "score": "double",
    "common_rated_items": "int",
    "last_updated": "long",
}
_BUSINESS_SIMILARITY_PROPERTIES = {
    "score": "double",
    "common_categories": "int",
    "last_updated": "long",
}

USER_NODES = NodeLayout("user_nodes", "User", "user_id", {})
BUSINESS_NODES = NodeLayout(
    "business_nodes", "Business", "gmap_id", _BUSINESS_PROPERTIES
)
CATEGORY_NODES = NodeLayout("category_nodes", "Category", "name", {})
NODES = [USER_NODES, BUSINESS_NODES, CATEGORY_NODES]

RATED = RelationshipLayout(
    "rated", USER_NODES, "RATED", BUSINESS_NODES, _RATING_PROPERTIES, "rating"
)
BELONGS_TO = RelationshipLayout(
    "belongs_to", BUSINESS_NODES, "BELONGS_TO", CATEGORY_NODES, _MEMBERSHIP_PROPERTIES
)
SIMILAR_USERS = RelationshipLayout(
    "similar_users",
    USER_NODES,
    "SIMILAR_TO",
    USER_NODES,
    _USER_SIMILARITY_PROPERTIES,
    "score",
)
SIMILAR_BUSINESSES = RelationshipLayout(
    "similar_businesses",
    BUSINESS_NODES,
    "SIMILAR_TO",
    BUSINESS_NODES,
    _BUSINESS_SIMILARITY_PROPERTIES,
    "score",
)
RELATIONSHIPS = [RATED, BELONGS_TO, SIMILAR_USERS, SIMILAR_BUSINESSES]

DEGREES_TABLE = "node_degrees"

_MAX_REPORTED_VIOLATIONS = 10
# Represents every rating and score exactly, so sums do not depend on row order.
_VALUE_TYPE = "decimal(18, 8)"


def export_graph(
    dataset: Store, output: Store, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Publish a folder in `output` for each layout in `NODES` and `RELATIONSHIPS`, and return per-node statistics.

    The result has columns `label, node_id, out_degree, in_degree, out_value, in_value`: the count and summed value of
    each node's outgoing and incoming relationships. Raises RefusedInput and publishes nothing if either
    similarity table was never built or the files fail validation.
    """
    if not {"neighbor_rule", "min_jaccard"} <= dataset.notes.keys():
        raise RefusedInput(
            f"build both similarities of {dataset.root} before exporting it"
        )
    snapshot = dataset.snapshot()

    def write_csv(layout: GraphCsvLayout, df: DataFrame) -> None:
        output.export(
            layout.name,
            partial(layout.write, df, records_per_file=records_per_file),
            suffix=".csv",
        )

    run_concurrently(
        output.spark,
        *(partial(write_csv, *item) for item in _contents(snapshot).items()),
    )
    output.replace(DEGREES_TABLE, _compute_degrees(output))
    _validate_node_ids(output.read(DEGREES_TABLE))
    output.notes["exported_graph"] = {
        "dataset": snapshot.root,
        "version": snapshot.version,
    }
    output.publish()
    return output.read(DEGREES_TABLE).drop("listed")


def read_graph(output: Store, layout: GraphCsvLayout) -> DataFrame:
    """Read the exported nodes or relationships for the given layout."""
    return layout.read(output.spark, output.folder(layout.name))


def _contents(snapshot: Store) -> dict[GraphCsvLayout, DataFrame]:
    def read_edges(table: str, endpoint_cols: list[str]) -> DataFrame:
        return snapshot.read(table).withColumnsRenamed(
            dict(zip(endpoint_cols, ("start_id", "end_id")))
        )

    business_renames = {
        "business_id": "gmap_id",
        "business_name": "name",
        "num_reviews": "num_of_reviews",
    }
    return {
        USER_NODES: snapshot.read("users"),
        BUSINESS_NODES: snapshot.read("businesses").withColumnsRenamed(
            business_renames
        ),
        CATEGORY_NODES: snapshot.read("categories").withColumnRenamed(
            "category", "name"
        ),
        RATED: read_edges("ratings", RATING_KEY),
        BELONGS_TO: read_edges("business_categories", MEMBERSHIP_KEY),
        SIMILAR_USERS: read_edges("user_similarity", USER_PAIR_KEY).withColumnRenamed(
            "similarity_score", "score"
        ),
        SIMILAR_BUSINESSES: _build_business_similarity_edges(
            snapshot
        ).withColumnRenamed("similarity_score", "score"),
    }


def _build_business_similarity_edges(snapshot: Store) -> DataFrame:
    """Build one edge per pair, starting at the business with more categories, or at the lower id on a tie.

    The compact form has no per-pair timestamp, so its pairs use the latest category update of either business.
    """
    if snapshot.notes.get("lists_business_pairs", True):
        pairs = snapshot.read("business_similarity")
    else:
        pairs = (
            load_business_links(snapshot)
            .spelled_out()
            .withColumn("last_updated", F.lit(None))
        )
    memberships = snapshot.read("business_categories")
    category_stats = lookup_table(
        memberships.groupBy("business_id")
        .agg(F.count("*"), F.max("last_updated"))
        .toDF(*_get_endpoint_columns(1))
    )
    pairs_with_stats = pairs.join(category_stats, "business_id_1", "left").join(
        category_stats.toDF(*_get_endpoint_columns(2)), "business_id_2", "left"
    )

    (lower_id, higher_id), is_reversed = map(F.col, BUSINESS_PAIR_KEY), F.col(
        "categories_2"
    ) > F.col("categories_1")
    return pairs_with_stats.withColumns(
        {
            "start_id": F.when(is_reversed, higher_id).otherwise(lower_id),
            "end_id": F.when(is_reversed, lower_id).otherwise(higher_id),
            "last_updated": F.coalesce(
                "last_updated", F.greatest("changed_1", "changed_2")
            ),
        }
    )


def _get_endpoint_columns(suffix: int) -> list[str]:
    return [f"{name}_{suffix}" for name in ("business_id", "categories", "changed")]


def _compute_degrees(output: Store) -> DataFrame:
    """Compute degree statistics for every id in the exported files, with its number of node rows in `listed`.

    Endpoints are unioned with the nodes and aggregated rather than joined, so partial aggregation reduces a
    high-degree node to one row per task before the shuffle.
    """

    def build_node_ref(layout: NodeLayout, id_col: str, role: str) -> Column:
        return F.struct(
            F.lit(layout.label).alias("label"),
            F.col(id_col).alias("node_id"),
            F.lit(role).alias("role"),
        )

    def explode_endpoints(layout: RelationshipLayout) -> DataFrame:
        endpoints = F.array(
            build_node_ref(layout.start, "start_id", "out"),
            build_node_ref(layout.end, "end_id", "in"),
        )
        value = F.col(layout.value) if layout.value else F.lit(1)
        return (
            read_graph(output, layout)
            .withColumn("value", value.cast(_VALUE_TYPE))
            .select(F.inline(endpoints), "value")
        )

    node_dfs = [
        read_graph(output, layout).select(
            F.inline(F.array(build_node_ref(layout, layout.key, "node")))
        )
        for layout in NODES
    ]
    role, directions = F.col("role"), ("out", "in")
    value_sums = {
        direction: F.zeroifnull(F.sum(F.when(role == direction, F.col("value")))).cast(
            "double"
        )
        for direction in directions
    }
    return (
        union_all(*node_dfs, *map(explode_endpoints, RELATIONSHIPS))
        .groupBy("label", "node_id")
        .agg(
            *(
                F.count_if(role == direction).alias(f"{direction}_degree")
                for direction in directions
            ),
            *(
                value_sums[direction].alias(f"{direction}_value")
                for direction in directions
            ),
            F.count_if(role == "node").alias("listed"),
        )
    )


def _validate_node_ids(degrees: DataFrame) -> None:
    violations = (
        degrees.where("listed != 1 OR node_id IS NULL")
        .orderBy("label", "node_id")
        .take(_MAX_REPORTED_VIOLATIONS)
    )
    if violations:
        messages = (
            f"{row.label} {row.node_id!r} is listed {row.listed} times"
            for row in violations
        )
        raise RefusedInput(
            f"every node needs an id and exactly one row, but {', '.join(messages)}"
        )
