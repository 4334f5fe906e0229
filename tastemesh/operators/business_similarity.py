"""Jaccard similarity between business category sets, computed without self-joining businesses on broad categories.

A category is rare (`narrow`) if few businesses have it, and `broad` otherwise. Pairs that share a rare category come
from a self-join whose key groups are small by definition. For any other pair, the similarity depends only on each
business's `shape`: its broad categories and its total category count. Similar shapes are computed once, and each shape
pair represents a block of business pairs. Blocks are expanded only by jobs that need every pair.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.functions.scores import jaccard, rounded_jaccard
from tastemesh.operators.joins import (
    symmetrize_pairs,
    with_match_flag,
    lookup_table,
    unique_pair_condition,
    tiled_join,
    union_all,
)
from tastemesh.operators.ranking import top_k
from tastemesh.schemas import BUSINESS_PAIR_KEY
from tastemesh.session import run_concurrently, materialize, materialize_with_metrics
from tastemesh.settings import (
    LARGE_CATEGORY_THRESHOLD,
    CATEGORY_COUNT_THRESHOLD,
    MAX_INLINE_PAIRS,
    TILE_ROWS,
    get_shuffle_partition_count,
)

MIN_JACCARD = 0.3

_PAIR_COLUMNS = [*BUSINESS_PAIR_KEY, "similarity_score", "common_categories"]


@dataclass(frozen=True)
class SimilarityBlocks:
    """Similarity scores that apply to every pair of businesses drawn from two shapes.

    members: `business_id, shape`
    links: `shape, neighbor_shape, similarity_score, common_categories, members, neighbor_members`, in both
        directions. A shape may be linked to itself.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class BusinessLinks:
    """All similar business pairs, stored as explicit `pairs` plus compressed `blocks`.

    `pairs` has the similarity table's columns plus `block_score`. A non-null `block_score` means the pair is also in
    a block with that lower score, which the pair's own score overrides. `narrowed` takes `neighbor_id` values and
    reads symmetrized pairs, including at least all pairs that start from those ids.
    """

    pairs: DataFrame
    blocks: SimilarityBlocks | None = None
    narrowed: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def listed(cls, similarity: DataFrame) -> "BusinessLinks":
        return cls(
            similarity.select(
                *_PAIR_COLUMNS, F.lit(None).cast("double").alias("block_score")
            )
        )

    def leading_from(self, businesses: DataFrame) -> DataFrame:
        """Return the explicit pairs as `neighbor_id, business_id`, with `neighbor_id` in the distinct `businesses`."""
        neighbor_ids = lookup_table(businesses.toDF("neighbor_id"))
        directed_pairs = (
            self.narrowed(neighbor_ids)
            if self.narrowed
            else symmetrize_pairs(self.pairs, "business_id")
        )
        return directed_pairs.join(neighbor_ids, "neighbor_id", "left_semi")

    def spelled_out(self, touching: DataFrame | None = None) -> DataFrame:
        """Expand to one `business_id_1 < business_id_2, similarity_score, common_categories` row per pair.

        If `touching` (distinct business ids) is given, blocks yield only the pairs that contain one of those ids.
        """
        explicit_pairs = self.pairs.select(_PAIR_COLUMNS)
        if self.blocks is None:
            return explicit_pairs
        members = with_match_flag(self.blocks.members, touching, "in_focus")
        overrides = self.pairs.where(F.isnotnull("block_score"))
        return explicit_pairs.unionByName(
            _expand_block_pairs(members, self.blocks.links).join(
                overrides, BUSINESS_PAIR_KEY, "left_anti"
            )
        )

    def simplified(self) -> "BusinessLinks":
        """Replace the blocks with explicit pairs if they are small enough that expanding them is cheaper."""
        if self.blocks is None:
            return self
        if (
            _estimate_pair_count(self.blocks.links)
            > MAX_INLINE_PAIRS.of(self.pairs) * self.blocks.members.count()
        ):
            return self
        return BusinessLinks.listed(materialize(self.spelled_out()))


def collect_category_sets(memberships: DataFrame) -> DataFrame:
    """Return each business's sorted `categories` and `category_count`."""
    category_sets = memberships.groupBy("business_id").agg(
        F.sort_array(F.collect_set("category")).alias("categories")
    )
    return category_sets.withColumn("category_count", F.size("categories"))


def broad_categories(category_sizes: DataFrame) -> DataFrame:
    """Filter `category, count` rows to the categories with too many businesses to use as a join key."""
    return category_sizes.where(
        F.col("count") > LARGE_CATEGORY_THRESHOLD.of(category_sizes)
    )


def business_links(
    memberships: DataFrame,
    min_similarity: float = MIN_JACCARD,
    touching: DataFrame | None = None,
    category_sizes: DataFrame | None = None,
) -> BusinessLinks:
    """Find the business pairs with a Jaccard similarity of at least `min_similarity`.

    If `touching` (distinct business ids) is given, explicit pairs are limited to those that contain one of those ids.
    Pass `category_sizes` (`category, count`) to skip counting. It is only used to classify categories as broad or
    rare, so approximate counts are sufficient.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            "min_similarity must lie in (0, 1]; at 0, every business is similar to every other"
        )
    sizes = (
        memberships.groupBy("category").count()
        if category_sizes is None
        else category_sizes
    )
    broad_sizes = lookup_table(broad_categories(sizes).toDF("category", "breadth"))
    is_broad = F.isnotnull("breadth")
    profiles = (
        memberships.join(broad_sizes, "category", "left")
        .groupBy("business_id")
        .agg(
            F.collect_set(F.when(~is_broad, F.col("category"))).alias("narrow"),
            F.sort_array(
                F.collect_set(F.when(is_broad, F.struct("breadth", "category")))
            )["category"].alias("broad"),
        )
        .withColumn("category_count", F.size("narrow") + F.size("broad"))
        .withColumn(
            "shape",
            F.sha2(F.to_json(F.struct("category_count", "broad")), 256).substr(1, 32),
        )
    )
    profiles, max_rare_count = materialize_with_metrics(
        with_match_flag(profiles, touching, "in_focus"), F.max(F.size("narrow"))
    )
    pairs, (links, link_count) = run_concurrently(
        memberships.sparkSession,
        lambda: materialize(
            _find_rare_category_pairs(profiles, min_similarity, max_rare_count or 0)
        ),
        lambda: materialize_with_metrics(
            _find_similar_shapes(profiles, min_similarity), F.count("*")
        ),
    )
    members = profiles.select("business_id", "shape")
    return BusinessLinks(
        pairs, SimilarityBlocks(members, links) if link_count else None
    )


def business_similarity(
    memberships: DataFrame,
    min_similarity: float = MIN_JACCARD,
    touching: DataFrame | None = None,
) -> DataFrame:
    """Build the business similarity table by expanding `business_links` to one row per pair."""
    return business_links(memberships, min_similarity, touching).spelled_out(touching)


def nearest_neighbors(links: BusinessLinks, k: int = 10) -> DataFrame:
    """Return the `k` most similar businesses for each business.

    Ties are broken by lowest id, so within a block only a shape's first `k` members are candidates, plus one more in
    case the business itself is among them.
    """
    candidates = symmetrize_pairs(links.pairs.select(_PAIR_COLUMNS), "business_id")
    if links.blocks:
        members = links.blocks.members.select("business_id", "shape")
        top_members = top_k(members, ["shape"], ["business_id"], k + 1).toDF(
            "neighbor_id", "neighbor_shape", "rank"
        )
        block_candidates = members.join(
            lookup_table(links.blocks.links.join(top_members, "neighbor_shape")),
            "shape",
        )
        candidates = (
            candidates.unionByName(block_candidates.select(candidates.columns))
            .where(F.col("business_id") != F.col("neighbor_id"))
            .groupBy("business_id", "neighbor_id")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("similarity_score", "common_categories")
                )
            )
        )
    return top_k(
        candidates, ["business_id"], [F.desc("similarity_score"), "neighbor_id"], k
    )


def spanning_edges(links: BusinessLinks) -> DataFrame:
    """Return edges with the same connected components as the full graph, reducing each block to two linked stars."""
    edges = links.pairs.select(BUSINESS_PAIR_KEY)
    if links.blocks is None:
        return edges
    members = links.blocks.members
    shape_links = links.blocks.links
    hubs = members.groupBy("shape").agg(F.min("business_id").alias("hub"))
    hubs = lookup_table(hubs.join(shape_links, "shape", "left_semi"))
    member_edges = members.join(hubs, "shape").select("business_id", "hub")
    hub_edges = (
        shape_links.join(hubs, "shape")
        .join(hubs.toDF("neighbor_shape", "neighbor_hub"), "neighbor_shape")
        .select("hub", "neighbor_hub")
    )
    return union_all(
        edges, member_edges.toDF(*BUSINESS_PAIR_KEY), hub_edges.toDF(*BUSINESS_PAIR_KEY)
    )


def _estimate_pair_count(shape_links: DataFrame) -> float:
    """Return an upper bound on the number of unordered pairs in the given blocks."""
    return (
        shape_links.agg(
            F.sum(F.col("members") / 2 * F.col("neighbor_members"))
        ).first()[0]
        or 0
    )


def _score_if_similar(shared_count: Column, min_similarity: float) -> Column:
    """Return the rounded Jaccard similarity of join sides `a` and `b`, or null if it is below the threshold."""
    sizes = F.col("a.category_count"), F.col("b.category_count")
    return F.when(
        jaccard(shared_count, *sizes) >= min_similarity,
        rounded_jaccard(shared_count, *sizes),
    )


def _ordered_pair_columns() -> list[Column]:
    ids = "a.business_id", "b.business_id"
    return [
        F.least(*ids).alias("business_id_1"),
        F.greatest(*ids).alias("business_id_2"),
    ]


def _find_rare_category_pairs(
    profiles: DataFrame, min_similarity: float, max_rare_count: int
) -> DataFrame:
    """Find similar pairs that share a rare category. No business has more than `max_rare_count` rare categories.

    Short lists of rare categories are carried through the join as arrays. Each pair's overlap is then computed in the
    join, and the pair is deduplicated by keeping only its first shared category, so pairs are neither shuffled nor
    buffered in task memory. Only pairs involving a long list need a separate aggregation.
    """
    max_list_size = CATEGORY_COUNT_THRESHOLD.of(profiles)
    with_short_lists = profiles.withColumn(
        "short_list", F.when(F.size("narrow") <= max_list_size, F.col("narrow"))
    )
    exploded = with_short_lists.select(
        "business_id",
        "category_count",
        "broad",
        "short_list",
        "in_focus",
        F.explode("narrow").alias("category"),
    )
    sizes = F.col("a.category_count"), F.col("b.category_count")
    overlaps = F.struct(
        F.array_intersect("a.short_list", "b.short_list").alias("common"),
        F.size(F.array_intersect("a.broad", "b.broad")).alias("shared_broad"),
    )
    matches = (
        exploded.where("in_focus")
        .alias("a")
        .hint("merge")
        .join(exploded.alias("b"), "category")
        .where(
            unique_pair_condition("business_id")
            & (F.least(*sizes) / F.greatest(*sizes) >= min_similarity)
        )
        # Inlining a one-element array keeps the optimizer from repeating the intersections in each predicate.
        .select("*", F.inline(F.array(overlaps)))
    )
    pair_columns = [
        *_ordered_pair_columns(),
        F.struct("a.category_count").alias("a"),
        F.struct("b.category_count").alias("b"),
        "shared_broad",
    ]
    overlap_counts = matches.where(F.array_min("common") == F.col("category")).select(
        *pair_columns, F.size("common").alias("count")
    )
    if max_rare_count > max_list_size:
        long_list_matches = matches.where(
            F.isnull("a.short_list") | F.isnull("b.short_list")
        )
        overlap_counts = overlap_counts.unionByName(
            long_list_matches.groupBy(*pair_columns).count()
        )
    shared_count = F.col("shared_broad") + F.col("count")
    return overlap_counts.select(
        *BUSINESS_PAIR_KEY,
        _score_if_similar(shared_count, min_similarity).alias("similarity_score"),
        shared_count.cast("int").alias("common_categories"),
        _score_if_similar(F.col("shared_broad"), min_similarity).alias("block_score"),
    ).where(F.isnotnull("similarity_score"))


def _find_similar_shapes(profiles: DataFrame, min_similarity: float) -> DataFrame:
    """Find similar shapes by prefix filtering (Bayardo, Ma and Srikant, WWW 2007), with both set sizes in the join key.

    The two sizes determine the minimum overlap, so the broadest category is a join key only when one shared category
    is enough. Hot keys are split into tiles to limit skew.
    """
    with_broad = profiles.where(F.size("broad") > 0)
    shapes = materialize(
        with_broad.groupBy("shape", "category_count", "broad").agg(
            F.count("*").alias("members")
        )
    )
    own_count = F.col("category_count")
    other_count = F.col("other_count")
    min_overlap = F.greatest(
        F.ceil(
            (own_count + other_count) * (min_similarity / (1 + min_similarity)) - 1e-9
        ),
        F.lit(1),
    )
    signatures = (
        shapes.withColumn(
            "counts", shapes.agg(F.collect_set("category_count")).scalar()
        )
        .withColumn("other_count", F.explode("counts"))
        .where(min_overlap <= F.least(F.size("broad"), other_count))
        .withColumn(
            "category",
            F.explode(
                F.slice("broad", 1, (F.size("broad") - min_overlap + 1).cast("int"))
            ),
        )
    )
    join_keys = ["category", "category_count", "other_count"]
    signatures = signatures.select(
        "shape",
        *join_keys,
        F.sort_array(F.array(own_count, other_count)).alias("sizes"),
    )
    hot_keys = (
        signatures.groupBy("category", "sizes")
        .count()
        .where(F.col("count") > TILE_ROWS.of(shapes))
    )
    signatures = signatures.join(
        lookup_table(hot_keys), ["category", "sizes"], "left"
    ).select("shape", *join_keys, "count")
    swapped_signatures = signatures.select(
        "shape", "category", other_count, own_count, "count"
    ).toDF(*signatures.columns)
    matches = tiled_join(
        signatures,
        swapped_signatures,
        join_keys,
        "shape",
        F.coalesce("count", F.lit(1)),
    )
    candidates = matches.select(
        "a.shape", F.col("b.shape").alias("neighbor_shape")
    ).distinct()
    shared_count = F.size(F.array_intersect("a.broad", "b.broad"))
    return (
        candidates.join(shapes.alias("a"), "shape")
        .join(
            shapes.withColumnRenamed("shape", "neighbor_shape").alias("b"),
            "neighbor_shape",
        )
        .select(
            "shape",
            "neighbor_shape",
            _score_if_similar(shared_count, min_similarity).alias("similarity_score"),
            shared_count.alias("common_categories"),
            "a.members",
            F.col("b.members").alias("neighbor_members"),
        )
        .where(F.isnotnull("similarity_score"))
    )


def _expand_block_pairs(members: DataFrame, shape_links: DataFrame) -> DataFrame:
    """Expand blocks into business pairs, salting the neighbor shape by tile so a large block spans many tasks."""
    num_partitions = get_shuffle_partition_count(members)
    links = shape_links.withColumn(
        "tiles", F.ceil(F.col("neighbor_members") / TILE_ROWS.of(members))
    )
    join_keys = ["neighbor_shape", "tile"]
    left = (
        members.where("in_focus")
        .join(links, "shape")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .repartition(num_partitions, *join_keys)
    )
    right = (
        members.withColumnRenamed("shape", "neighbor_shape")
        .join(links.select("neighbor_shape", "tiles").distinct(), "neighbor_shape")
        .withColumn("tile", F.pmod(F.xxhash64("business_id"), F.col("tiles")))
        .repartition(num_partitions, *join_keys)
    )
    return (
        left.alias("a")
        .hint("merge")
        .join(right.alias("b"), join_keys)
        .where(unique_pair_condition("business_id"))
        .select(*_ordered_pair_columns(), "similarity_score", "common_categories")
    )
