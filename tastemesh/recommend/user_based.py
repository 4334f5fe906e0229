"""User-based collaborative filtering: recommend businesses from neighbours' ratings, weighted by similarity."""

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.dataset import Dataset
from tastemesh.functions.scores import from_fixed_point, to_fixed_point
from tastemesh.operators.joins import with_match_flag, lookup_table, union_all
from tastemesh.operators.profile import get_favorite_categories
from tastemesh.recommend.circles import (
    best_possible_ranks,
    build_group_entries,
    select_group_links,
    get_group_terms,
    build_neighbor_groups,
)
from tastemesh.recommend.demand import (
    CANDIDATE_KEY,
    REQUEST_KEY,
    Demand,
    Recommender,
    SingleRequest,
    build_batch_filters,
)
from tastemesh.recommend.scores import Scores, SharedLists
from tastemesh.schemas import RATING_KEY
from tastemesh.session import (
    run_concurrently,
    materialize,
    materialize_result,
    materialize_with_metrics,
)
from tastemesh.settings import (
    MAX_LINKS_PER_BATCH,
    TILE_ROWS,
    get_shuffle_partition_count,
)

RANKING_METRICS = ["weighted_score", "total_ratings", "avg_rating"]
MIN_EXPERT_RATINGS = 30

# Larger neighbour groups have so many rating patterns that top-k pruning barely shortens their shared lists.
_SMALL_NEIGHBOR_GROUP_SIZE = 5
# Approximate cost of a score term stored as its own row, relative to one computed inside a matrix product.
_PRODUCTS_PER_TERM = 64


def user_based(demand: Demand) -> DataFrame:
    """Rank unseen businesses by `weighted_score`, the unnormalized sum of rating times similarity over neighbours.

    `total_ratings` and `avg_rating` cover only those neighbours' ratings. Ties are broken by `avg_rating`.
    """
    return recommend_in_batches(
        demand, lambda batch: _rank_candidates(batch, user_scores(batch))
    )


def recommend_in_batches(
    demand: Demand, recommender: Recommender, scores: int = 1
) -> DataFrame:
    """Run the recommender, splitting users into batches if the link count exceeds `MAX_LINKS_PER_BATCH`.

    Each batch's intermediate tables are deleted before the next batch starts. The link count is multiplied by
    `scores`, the number of scores that the recommender sums.
    """
    link_count, _ = run_concurrently(
        demand.spark, lambda: demand.link_count, lambda: demand.seen
    )
    if isinstance(
        demand, SingleRequest
    ) or link_count * scores <= MAX_LINKS_PER_BATCH.of(demand.wishes):
        return recommender(demand)
    return union_all(
        *(
            materialize_result(partial(recommender, batch))
            for batch in _split_into_batches(demand)
        )
    )


def expert_based(demand: Demand, min_ratings: int = MIN_EXPERT_RATINGS) -> DataFrame:
    """Rank businesses like `user_based`, using only neighbours with at least `min_ratings` ratings."""
    neighbor_ratings = demand.neighbor_ratings.withColumnRenamed(
        "user_id", "neighbor_id"
    )
    experts = lookup_table(
        neighbor_ratings.groupBy("neighbor_id")
        .count()
        .where(F.col("count") >= min_ratings)
    )
    links, neighbor_ratings = (
        df.join(experts, "neighbor_id", "left_semi")
        for df in (demand.neighbors, neighbor_ratings)
    )
    return _rank_candidates(
        demand, _compute_product_scores(demand, links, neighbor_ratings)
    )


def get_rating_terms() -> dict[str, Column]:
    """Return the score terms that one neighbour's rating contributes to a candidate."""
    weighted_rating = F.col("rating") * to_fixed_point(F.col("similarity_score"))
    return {
        "units": weighted_rating,
        "user_units": weighted_rating,
        "neighbor_count": F.lit(1),
        "rating_sum": F.col("rating"),
    }


def get_ranking_metrics() -> dict[str, Column]:
    """Return expressions that compute `RANKING_METRICS` from the summed terms of `get_rating_terms`."""
    count = F.col("neighbor_count")
    metrics = from_fixed_point(F.col("units")), count, F.try_divide("rating_sum", count)
    return dict(zip(RANKING_METRICS, metrics, strict=True))


def get_ranking_order() -> list[Column]:
    return [F.desc("units"), F.desc("avg_rating")]


def user_scores(demand: Demand) -> Scores:
    """Build score terms from neighbours' ratings. Heavy neighbours are scored via shared lists or a matrix product."""
    ratings, _ = run_concurrently(
        demand.spark, lambda: demand.neighbor_ratings, lambda: demand.seen
    )
    links = demand.neighbors
    neighbor_ratings = ratings.withColumnRenamed("user_id", "neighbor_id")
    heavy_neighbors = _find_heavy_neighbors(demand)

    def build_terms(links_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
        candidates = demand.reach(links_df, ratings_df)
        return candidates.select(
            *CANDIDATE_KEY,
            *(term.alias(name) for name, term in get_rating_terms().items())
        )

    if heavy_neighbors is None:
        return Scores(build_terms(links, neighbor_ratings))

    scores = Scores(
        build_terms(
            links.join(heavy_neighbors, "neighbor_id", "left_anti"), neighbor_ratings
        )
    )
    heavy_ratings = neighbor_ratings.join(heavy_neighbors, "neighbor_id", "left_semi")
    group_links, direct_links, product_links = split_links_by_strategy(
        links.join(heavy_neighbors, "neighbor_id"), heavy_neighbors
    )
    if group_links is not None:
        is_negative = F.col("rating") < 0
        group_requests = materialize(
            build_neighbor_groups(group_links, ["user_id"]).join(
                demand.wish_keys, "user_id"
            )
        )
        shared_lists = SharedLists(
            followers=group_requests.select(*REQUEST_KEY, "list_id", "weights"),
            entries=build_group_entries(
                group_requests,
                heavy_ratings.where(~is_negative).join(demand.listed, "business_id"),
            ),
            terms=get_group_terms(),
            rank=best_possible_ranks,
        )
        scores += Scores(
            build_terms(direct_links, heavy_ratings).union(
                build_terms(group_links, heavy_ratings.where(is_negative))
            ),
            (shared_lists,),
        )
    if product_links is not None:
        scores += _compute_product_scores(demand, product_links, heavy_ratings)
    return scores


def compute_contributions(demand: Demand) -> DataFrame:
    """Return each neighbour's rating of an unseen business and its `contribution` to the `user_based` score."""
    links = demand.neighbors
    neighbor_ratings = demand.neighbor_ratings.withColumnRenamed(
        "user_id", "neighbor_id"
    )
    heavy_neighbors = _find_heavy_neighbors(demand)
    light_links = (
        links
        if heavy_neighbors is None
        else links.join(heavy_neighbors, "neighbor_id", "left_anti")
    )
    unseen = demand.reach(light_links, neighbor_ratings).join(
        demand.history, RATING_KEY, "left_anti"
    )
    if heavy_neighbors is not None:
        unseen = union_all(
            unseen,
            _join_unseen_in_chunks(
                demand,
                neighbor_ratings.join(heavy_neighbors, "neighbor_id", "left_semi"),
            ),
        )
    contribution = from_fixed_point(get_rating_terms()["units"]).alias("contribution")
    return unseen.select(
        *CANDIDATE_KEY, "neighbor_id", "rating", "similarity_score", contribution
    )


def build_favorite_demand(
    dataset: Dataset, k: int = 5, users: DataFrame | None = None
) -> Demand:
    """Build requests for `k` recommendations in each user's favourite category. `users` defaults to all users."""
    ratings = dataset.ratings if users is None else dataset.matrix.matching(users)
    requests = get_favorite_categories(ratings, dataset.memberships).select(
        *REQUEST_KEY, F.lit(k).alias("depth")
    )
    return Demand(dataset, requests, everyone=users is None)


def build_category_demand(dataset: Dataset, category: str, k: int = 5) -> Demand:
    """Build requests for `k` recommendations in `category` for every user."""
    users = dataset.ratings.select("user_id").distinct()
    return Demand(
        dataset,
        users.withColumns({"category": F.lit(category), "depth": F.lit(k)}),
        everyone=True,
    )


def split_links_by_strategy(
    links: DataFrame, heavy_neighbors: DataFrame
) -> tuple[DataFrame | None, DataFrame, DataFrame | None]:
    """Split links to heavy neighbours by scoring strategy: neighbour group, direct join or matrix product.

    A user is assigned a small neighbour group if it covers nearly all of their heavy neighbours' ratings, and their
    remaining links are joined directly. All other users go through the matrix product. The first and last results
    are None when empty.
    """
    flagged_links = with_match_flag(
        links,
        select_group_links(links, heavy_neighbors, _SMALL_NEIGHBOR_GROUP_SIZE),
        "in_circle",
    )
    in_group = F.col("in_circle")
    rating_count = F.col("length")
    cost_saving = F.sum(
        F.when(in_group, rating_count).otherwise(-_PRODUCTS_PER_TERM * rating_count)
    ).alias("saving")
    group_users = (
        flagged_links.groupBy("user_id")
        .agg(cost_saving)
        .where("saving > 0")
        .select("user_id")
    )
    flagged_links = with_match_flag(
        flagged_links.drop("length"), lookup_table(group_users), "follows"
    )
    flagged_links, group_user_link_count, product_link_count = materialize_with_metrics(
        flagged_links, F.count_if("follows"), F.count_if(~F.col("follows"))
    )
    return (
        flagged_links.where("follows AND in_circle") if group_user_link_count else None,
        flagged_links.where("follows AND NOT in_circle"),
        flagged_links.where("NOT follows") if product_link_count else None,
    )


def _split_into_batches(demand: Demand) -> Iterator[Demand]:
    """Split users into batches so that only one batch's score terms are on disk at a time.

    Users with a heavy neighbour get a separate batch, because only their terms are read twice and must be materialized.
    """
    heavy_neighbors, users_with_heavy_links = _find_heavy_neighbors(demand), None
    if heavy_neighbors is not None:
        heavy_links = demand.neighbors.join(heavy_neighbors, "neighbor_id", "left_semi")
        users_with_heavy_links = lookup_table(heavy_links.select("user_id").distinct())
        yield demand.part(
            lambda df: df.join(users_with_heavy_links, "user_id", "left_semi")
        )

    def select_batch(
        batch_filter: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        return (
            batch_filter(df)
            if users_with_heavy_links is None
            else batch_filter(df).join(users_with_heavy_links, "user_id", "left_anti")
        )

    for batch_filter in build_batch_filters():
        yield demand.part(partial(select_batch, batch_filter))


def _rank_candidates(demand: Demand, scores: Scores) -> DataFrame:
    scored = scores.contenders(demand).withColumns(get_ranking_metrics())
    return demand.rank(scored, get_ranking_order()).select(
        *CANDIDATE_KEY, "rank", *RANKING_METRICS
    )


def _compute_product_scores(
    demand: Demand, links: DataFrame, neighbor_ratings: DataFrame
) -> Scores:
    weights = links.select(
        "user_id",
        "neighbor_id",
        to_fixed_point(F.col("similarity_score")).alias("weight"),
    )
    sums = {name: F.col(name) for name in get_rating_terms()} | {
        "user_units": F.col("units")
    }
    return Scores.of_product(demand, weights, neighbor_ratings, sums)


def _find_heavy_neighbors(demand: Demand) -> DataFrame | None:
    """Return heavy neighbours as a `neighbor_id, length` lookup table, or None if there are none.

    Always returns None for a single request, which cannot share work with other requests.
    """
    heavy_neighbors = (
        None
        if isinstance(demand, SingleRequest)
        else demand.dataset.prolific_among(demand.neighbor_ratings)
    )
    return (
        None
        if heavy_neighbors is None
        else heavy_neighbors.toDF("neighbor_id", "length")
    )


def _join_unseen_in_chunks(demand: Demand, heavy_ratings: DataFrame) -> DataFrame:
    """Join links to heavy neighbours' ratings in chunks, excluding businesses the user has already rated.

    Chunks are exploded into individual ratings only after the last shuffle.
    """
    vector_key = ["neighbor_id", "category"]
    category_ratings = heavy_ratings.join(demand.listed, "business_id")
    chunk_counts = lookup_table(
        category_ratings.groupBy(*vector_key).agg(
            F.ceil(F.count("*") / TILE_ROWS.of(category_ratings)).alias("pieces")
        )
    )
    chunk_id = F.pmod(F.xxhash64("business_id"), F.col("pieces")).alias("piece")
    ratings_array = F.collect_list(F.struct("business_id", "rating")).alias("rated")
    chunks = lookup_table(
        category_ratings.join(chunk_counts, vector_key)
        .groupBy(*vector_key, chunk_id)
        .agg(ratings_array)
    )

    links = materialize(demand.reach_categories(demand.neighbors, chunk_counts))
    co_rated = links.join(demand.seen, REQUEST_KEY).join(
        category_ratings, [*vector_key, "business_id"], "left_semi"
    )
    seen = co_rated.groupBy("user_id", *vector_key, chunk_id).agg(
        F.collect_list("business_id").alias("seen")
    )
    chunk_links = links.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    join_key = ["user_id", *vector_key, "piece"]
    joined = (
        chunk_links.repartition(get_shuffle_partition_count(links), *join_key)
        .join(seen, join_key, "left")
        .join(chunks, join_key[1:])
    )
    is_seen = F.array_contains("seen", F.col("business_id")).eqNullSafe(True)
    return joined.select("*", F.inline("rated")).where(~is_seen).drop("rated", "seen")
