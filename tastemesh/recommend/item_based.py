"""Item-based recommendations: businesses similar to the ones a user rated. Does not require similar users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.dataset import Dataset
from tastemesh.functions.scores import from_fixed_point, to_fixed_point
from tastemesh.operators.business_similarity import SimilarityBlocks, BusinessLinks
from tastemesh.operators.joins import common_neighbors, lookup_table, union_all
from tastemesh.recommend.demand import CANDIDATE_KEY, LIST_KEY, REQUEST_KEY, Demand
from tastemesh.recommend.scores import Scores, SharedLists
from tastemesh.schemas import RATING_KEY


def item_based(demand: Demand) -> DataFrame:
    """Rank unseen businesses by `business_based_score`, the sum of the user's rating times Jaccard index."""
    ranked = demand.rank(
        compute_business_scores(demand).contenders(demand), [F.desc("units")]
    )
    return ranked.select(
        *CANDIDATE_KEY,
        "rank",
        from_fixed_point(F.col("units")).alias("business_based_score")
    )


def weighted_rating(score_col: str = "similarity_score") -> Column:
    """Return `rating` multiplied by a similarity score, in fixed-point units."""
    return F.col("rating") * to_fixed_point(F.col(score_col))


def weighted_rating_delta() -> Column:
    """Return an explicit pair's `weighted_rating` minus the amount its similarity block, if any, already contributes."""
    return weighted_rating() - F.coalesce(weighted_rating("block_score"), F.lit(0))


def filter_pairs_by_history(links: BusinessLinks, history: DataFrame) -> DataFrame:
    """Return the explicit pairs from a rated `neighbor_id` to a `business_id`. Other pairs are never shuffled."""
    return links.leading_from(history.select("business_id").distinct())


def compute_business_scores(demand: Demand) -> Scores:
    """Build score terms from the user's ratings of similar businesses, with `similar_count` counting those ratings.

    Each `shape` becomes a shared list, since all of its members receive the same score.
    """
    links = demand.dataset.business_links
    similar_pairs = filter_pairs_by_history(links, demand.history)
    own_terms = demand.reach(
        demand.history.withColumnRenamed("business_id", "neighbor_id"), similar_pairs
    ).select(
        *CANDIDATE_KEY,
        weighted_rating_delta().alias("units"),
        F.isnull("block_score").cast("int").alias("similar_count")
    )
    return Scores(
        own_terms, (_build_shape_lists(demand, links.blocks),) if links.blocks else ()
    )


def get_similar_business_ratings(
    dataset: Dataset, pairs: DataFrame, history: DataFrame
) -> DataFrame:
    """For each `user_id, business_id` pair, return the user's ratings of other businesses similar to that one.

    The result has one row per pair and distinct `rating, similarity_score`, with the count in `businesses`. `history`
    must contain the ratings of the users in `pairs`.
    """
    links = dataset.business_links
    neighbor_ratings = history.withColumnRenamed("business_id", "neighbor_id")
    explicit_matches = common_neighbors(
        pairs, neighbor_ratings, filter_pairs_by_history(links, history)
    )
    count_adjustments = F.array(
        F.struct("similarity_score", F.lit(1).alias("businesses")),
        F.struct(
            F.col("block_score").alias("similarity_score"),
            F.lit(-1).alias("businesses"),
        ),
    )
    terms = explicit_matches.select(
        *RATING_KEY, "rating", F.inline(count_adjustments)
    ).dropna()

    if links.blocks:
        shapes = lookup_table(links.blocks.members.select("business_id", "shape"))
        shape_links = lookup_table(
            links.blocks.links.select("shape", "neighbor_shape", "similarity_score")
        )
        history_with_shape = history.join(
            shapes.toDF("business_id", "neighbor_shape"), "business_id"
        )
        rating_counts = history_with_shape.groupBy(
            "user_id", "neighbor_shape", "rating"
        ).agg(F.count("*").alias("businesses"))
        linked_pairs = (
            pairs.select(RATING_KEY)
            .join(shapes, "business_id")
            .join(shape_links, "shape")
        )
        block_terms = linked_pairs.join(
            lookup_table(rating_counts), ["user_id", "neighbor_shape"]
        )
        self_matches = linked_pairs.join(
            history_with_shape, [*RATING_KEY, "neighbor_shape"]
        ).withColumn("businesses", F.lit(-1))
        terms = union_all(
            terms, block_terms.select(terms.columns), self_matches.select(terms.columns)
        )

    counts = terms.groupBy(*RATING_KEY, "rating", "similarity_score").agg(
        F.sum("businesses").alias("businesses")
    )
    return counts.where(F.col("businesses") > 0)


def _build_shape_lists(demand: Demand, blocks: SimilarityBlocks) -> SharedLists:
    links = blocks.links.select("shape", "neighbor_shape", "similarity_score").toDF(
        "list_id", "neighbor_id", "score"
    )
    shapes = lookup_table(
        blocks.members.join(blocks.links, "shape", "left_semi").select(
            "business_id", "shape"
        )
    )
    entries = demand.listed.join(shapes.toDF("business_id", "list_id"), "business_id")
    shape_totals = (
        demand.history.join(shapes.toDF("business_id", "neighbor_id"), "business_id")
        .groupBy("user_id", "neighbor_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count("*").alias("rated"))
    )
    followers = (
        demand.reach_categories(
            shape_totals,
            lookup_table(links.join(entries.select(LIST_KEY).distinct(), "list_id")),
        )
        .groupBy(*REQUEST_KEY, "list_id")
        .agg(
            F.sum(F.col("rating_sum") * to_fixed_point(F.col("score"))).alias("units"),
            F.sum("rated").alias("rated"),
        )
    )
    return SharedLists(
        followers,
        entries,
        {"units": F.col("units"), "similar_count": F.col("rated")},
        disjoint=True,
    )
