"""Build and incrementally refresh the user and business similarity tables. The caller publishes the store.

A build saves its thresholds in the store and a refresh reuses them, so the two stay consistent. A build from the
store's own tables also writes the derived tables used for serving and small refreshes; see `schemas`.
"""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh import schemas
from tastemesh.dataset import load_business_links, stored_matrix
from tastemesh.operators.business_similarity import (
    MIN_JACCARD,
    BusinessLinks,
    broad_categories,
    business_links,
)
from tastemesh.operators.joins import (
    symmetrize_pairs,
    broadcast_if_small,
    with_match_flag,
    lookup_table,
    size_in_bytes,
)
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.merge import diff_scores
from tastemesh.operators.pair_updates import updated_sums
from tastemesh.operators.prepare import get_distinct_users
from tastemesh.operators.user_similarity import (
    DEFAULT_NEIGHBOR_RULE,
    NeighborRule,
    score_pairs,
    compute_pairs_for_users,
    select_similar_pairs,
    compute_scored_pairs,
    user_similarity,
)
from tastemesh.schemas import (
    BUSINESS_NEIGHBORS,
    BUSINESS_PAIR_KEY,
    RATING_KEY,
    USER_NEIGHBORS,
    USER_PAIR_KEY,
)
from tastemesh.session import (
    run_concurrently,
    interim_tables,
    materialize,
    materialize_with_metrics,
    now_ms,
)
from tastemesh.settings import SMALL_REFRESH_THRESHOLD
from tastemesh.sources.store import Store

_DERIVED_TABLES = {
    "user_similarity": [USER_NEIGHBORS, schemas.PENDING_RATINGS],
    "business_similarity": [
        BUSINESS_NEIGHBORS,
        schemas.BUSINESS_SHAPES,
        schemas.SHAPE_LINKS,
        schemas.BROAD_CATEGORIES,
    ],
}

# Larger sums lose precision as doubles, and subtracting a delta would expose the rounding error.
_MAX_EXACT_SUM = 2.0**53


@interim_tables()
def rebuild_users(
    store: Store,
    rule: NeighborRule = DEFAULT_NEIGHBOR_RULE,
    ratings: DataFrame | None = None,
) -> None:
    """Rebuild the user similarity table and the neighbor lists from the stored ratings.

    If `ratings` is given, it is used instead and only the similarity table is written.
    """
    store.notes["neighbor_rule"] = asdict(rule)
    if ratings is not None:
        store.drop(*_DERIVED_TABLES["user_similarity"])
        store.replace(
            "user_similarity",
            _add_last_updated(user_similarity(RatingMatrix(ratings), rule)),
        )
        return
    pairs, pair_count = materialize_with_metrics(
        compute_scored_pairs(stored_matrix(store), rule), F.count("*")
    )
    directed_pairs = symmetrize_pairs(pairs, "user_id")
    run_concurrently(
        store.spark,
        lambda: store.replace(
            "user_similarity", _add_last_updated(select_similar_pairs(pairs))
        ),
        lambda: store.replace_clustered(
            USER_NEIGHBORS, directed_pairs, "user_id", row_count=2 * pair_count
        ),
    )
    store.create_empty(schemas.PENDING_RATINGS, schemas.PENDING_RATINGS_SCHEMA)


@interim_tables()
def rebuild_businesses(
    store: Store,
    min_similarity: float = MIN_JACCARD,
    memberships: DataFrame | None = None,
    list_pairs: bool = True,
) -> None:
    """Rebuild the business similarity table and its compact form from the stored categories.

    Serving needs only the compact form. If `list_pairs` is false, the full pair table is left empty, which avoids a
    quadratic number of rows when many businesses share the same categories. If `memberships` is given, it is used
    instead and only the pair table is written.
    """
    store.notes |= {
        "min_jaccard": min_similarity,
        "lists_business_pairs": list_pairs or memberships is not None,
    }
    store.drop(*_DERIVED_TABLES["business_similarity"])
    links = (
        _write_business_links(store)
        if memberships is None
        else business_links(memberships, min_similarity)
    )
    if store.notes["lists_business_pairs"]:
        store.replace("business_similarity", _add_last_updated(links.spelled_out()))
    else:
        store.create_empty(
            "business_similarity", schemas.DATASET_TABLES["business_similarity"].columns
        )


def get_stored_rule(store: Store) -> NeighborRule:
    return NeighborRule(**store.notes.get("neighbor_rule", {}))


def refresh_user_pairs(
    store: Store, affected_users: DataFrame, rating_overrides: DataFrame | None = None
) -> DataFrame:
    """Refresh at least the pairs of the distinct `affected_users`, so the table matches a full rebuild.

    Returns a superset of the old and new pairs of all users whose ratings changed. `rating_overrides`, already prepared
    as a lookup table, takes precedence over stored ratings with the same key; a null rating is treated as absent.
    """
    if USER_NEIGHBORS in store:
        return apply_pending_ratings(store, rating_overrides)
    matrix = (
        stored_matrix(store)
        if rating_overrides is None
        else stored_matrix(store).overlaid(rating_overrides)
    )
    return _write_user_pairs(
        store,
        compute_pairs_for_users(
            matrix, get_stored_rule(store), lookup_table(affected_users)
        ),
    )


def apply_pending_ratings(
    store: Store,
    rating_overrides: DataFrame | None = None,
    by_deltas: bool | None = None,
) -> DataFrame:
    """Refresh user pairs, as in `refresh_user_pairs`, for all ratings written since the neighbor lists were last current.

    With `by_deltas`, the stored sums are updated incrementally; otherwise the affected users' pairs are recomputed.
    Both give the same result. Delta updates require clustered ratings and are the default for small batches.
    """
    matrix = stored_matrix(store)
    changes = store.read(schemas.PENDING_RATINGS)
    rule = get_stored_rule(store)
    store.create_empty(schemas.PENDING_RATINGS, schemas.PENDING_RATINGS_SCHEMA)
    if rating_overrides is not None:
        overridden = changes.join(
            rating_overrides.select(*RATING_KEY, F.col("rating").alias("held")),
            RATING_KEY,
        )
        effective_rating = F.coalesce("held", "previous_rating")
        store.append(
            schemas.PENDING_RATINGS,
            overridden.withColumn("previous_rating", effective_rating),
        )
        overridden = lookup_table(
            overridden.withColumn("rating", effective_rating).drop("held")
        )
        matrix = matrix.overlaid(overridden)
        changes = changes.join(overridden, RATING_KEY, "left_anti").unionByName(
            overridden
        )
    changes = changes.where("rating IS DISTINCT FROM previous_rating")
    changes, size_bytes, change_count = materialize_with_metrics(
        changes, size_in_bytes(changes), F.count("*")
    )
    changes, affected_users = broadcast_if_small(changes, size_bytes), lookup_table(
        get_distinct_users(changes)
    )

    if by_deltas is None:
        by_deltas = change_count <= SMALL_REFRESH_THRESHOLD.of(changes)
    if by_deltas and store.is_clustered("rating_totals"):
        stored_pairs = store.read(USER_NEIGHBORS, near=affected_users).join(
            affected_users, "user_id", "left_semi"
        )
        stored_pairs, inexact_count = materialize_with_metrics(
            stored_pairs, F.count_if(F.greatest("xx", "yy") >= _MAX_EXACT_SUM)
        )
        if not inexact_count:
            sums = updated_sums(
                matrix,
                changes,
                stored_pairs,
                partial(store.read, "rating_totals"),
                rule.min_common_items,
            )
            endpoint_cols = ["user_id", "neighbor_id"]
            return _write_user_pairs(store, score_pairs(sums, rule)).union(
                stored_pairs.select(F.least(*endpoint_cols), F.greatest(*endpoint_cols))
            )
    return _write_user_pairs(
        store, compute_pairs_for_users(matrix, rule, affected_users)
    )


def refresh_lower_id_pairs(
    store: Store, affected_users: DataFrame, as_of_ms: int | None = None
) -> DataFrame:
    """Upsert and return only the pairs whose lower id is an affected user, without deleting any.

    This one-sided refresh leaves stale pairs behind. It exists to reproduce tables that were maintained this way.
    """
    recomputed_pairs = compute_pairs_for_users(
        stored_matrix(store),
        get_stored_rule(store),
        lookup_table(affected_users),
        as_lower_id=True,
    )
    similar_pairs = materialize(select_similar_pairs(recomputed_pairs))
    upsert_pairs(store, "user_similarity", similar_pairs, as_of_ms)
    return similar_pairs


def refresh_business_pairs(store: Store, changed_businesses: DataFrame) -> DataFrame:
    """Recompute the pairs of the distinct businesses whose categories changed, and return the score differences."""
    changed_businesses, old_links = lookup_table(
        changed_businesses
    ), load_business_links(store)
    if BUSINESS_NEIGHBORS in store:
        new_links = _write_business_links(store, changed_businesses)
    else:
        new_links = business_links(
            _read_memberships(store),
            store.notes.get("min_jaccard", MIN_JACCARD),
            changed_businesses,
        )
    old_pairs, new_pairs = (
        filter_incident_pairs(
            links.spelled_out(changed_businesses), BUSINESS_PAIR_KEY, changed_businesses
        )
        for links in (old_links, new_links)
    )
    if store.notes.get("lists_business_pairs", True):
        old_pairs, new_pairs = run_concurrently(
            store.spark,
            partial(materialize, old_pairs),
            partial(materialize, new_pairs),
        )
        store.upsert(
            "business_similarity",
            BUSINESS_PAIR_KEY,
            _add_last_updated(new_pairs),
            removed=old_pairs,
        )
    return diff_scores(old_pairs, new_pairs, BUSINESS_PAIR_KEY)


def upsert_pairs(
    store: Store, table: str, updates: DataFrame, as_of_ms: int | None = None
) -> None:
    """Upsert pairs into either similarity table. Stored pairs absent from `updates` keep their values and timestamp.

    The table can then no longer be derived from the dataset, so it is served as is until the next rebuild.
    """
    if table == "business_similarity" and not store.notes.get(
        "lists_business_pairs", True
    ):
        raise ValueError("business similarity was built without its table of pairs")
    store.drop(*_DERIVED_TABLES[table])
    store.upsert(
        table, schemas.DATASET_TABLES[table].key, _add_last_updated(updates, as_of_ms)
    )


def filter_incident_pairs(
    pairs: DataFrame, endpoint_cols: list[str], members: DataFrame
) -> DataFrame:
    """Return the pairs with at least one endpoint in `members`, which must be distinct."""
    return (
        flag_incident_pairs(pairs, endpoint_cols, members, "_touched")
        .where("_touched")
        .drop("_touched")
    )


def flag_incident_pairs(
    pairs: DataFrame, endpoint_cols: list[str], members: DataFrame, name: str
) -> DataFrame:
    flagged = with_match_flag(
        with_match_flag(pairs, members.toDF(endpoint_cols[0]), "_first"),
        members.toDF(endpoint_cols[1]),
        "_second",
    )
    return flagged.select(
        *pairs.columns, (F.col("_first") | F.col("_second")).alias(name)
    )


def _write_user_pairs(store: Store, pairs: DataFrame) -> DataFrame:
    """Upsert the output of `score_pairs` into the similarity table and the neighbor lists, and return the pair keys."""
    pairs = materialize(pairs)
    similar_pairs = _add_last_updated(select_similar_pairs(pairs))
    directed_pairs = symmetrize_pairs(pairs, "user_id")
    write_tasks = [
        lambda: store.upsert(
            "user_similarity",
            USER_PAIR_KEY,
            similar_pairs,
            removed=pairs.where("NOT similar"),
        )
    ]
    if USER_NEIGHBORS in store:
        write_tasks.append(
            lambda: store.upsert(
                USER_NEIGHBORS, ["user_id", "neighbor_id"], directed_pairs
            )
        )
    run_concurrently(store.spark, *write_tasks)
    return pairs.select(USER_PAIR_KEY)


def _read_memberships(store: Store) -> DataFrame:
    return store.read("business_categories").select(schemas.MEMBERSHIP_KEY)


def _write_business_links(
    store: Store, changed_businesses: DataFrame | None = None
) -> BusinessLinks:
    """Write the compact form of business similarity, incrementally if `changed_businesses` is given.

    Business shapes depend on the set of broad categories, so that set is stored too. Any change to it triggers a
    full rewrite.
    """
    memberships = _read_memberships(store)
    current_broad_categories = materialize(
        broad_categories(memberships.groupBy("category").count())
    )
    if changed_businesses is not None:
        stored_broad_categories = store.read(schemas.BROAD_CATEGORIES)
        if (
            not current_broad_categories.union(stored_broad_categories)
            .groupBy("category")
            .count()
            .where("count = 1")
            .isEmpty()
        ):
            changed_businesses = None
    if changed_businesses is None:
        store.replace(schemas.BROAD_CATEGORIES, current_broad_categories)
    links = business_links(
        memberships,
        store.notes["min_jaccard"],
        changed_businesses,
        store.read(schemas.BROAD_CATEGORIES),
    )

    def write_pairs() -> None:
        directed_pairs = symmetrize_pairs(links.pairs, "business_id")
        key_cols = ["neighbor_id", "business_id"]
        if changed_businesses is None:
            store.replace_clustered(BUSINESS_NEIGHBORS, directed_pairs, "neighbor_id")
        else:
            stale_pairs = (
                load_business_links(store)
                .leading_from(changed_businesses)
                .select(key_cols)
                .toDF(*BUSINESS_PAIR_KEY)
            )
            store.upsert(
                BUSINESS_NEIGHBORS,
                key_cols,
                directed_pairs,
                removed=symmetrize_pairs(stale_pairs, "business_id"),
            )

    def write_blocks() -> None:
        store.drop(schemas.BUSINESS_SHAPES, schemas.SHAPE_LINKS)
        if links.blocks:
            store.replace(schemas.BUSINESS_SHAPES, links.blocks.members)
            store.replace(schemas.SHAPE_LINKS, links.blocks.links)

    run_concurrently(store.spark, write_pairs, write_blocks)
    return links


def _add_last_updated(pairs: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    return pairs.withColumn(
        "last_updated", F.lit(now_ms() if as_of_ms is None else as_of_ms).cast("long")
    )
