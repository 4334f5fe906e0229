"""Validate similarity joins, connected components and k-cores against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tastemesh.operators.business_similarity import business_links, business_similarity
from tastemesh.operators.components import connected_components, k_core
from tastemesh.operators.matrix import RatingMatrix
from tastemesh.operators.user_similarity import NeighborRule, user_similarity
from tastemesh.queries import definitions, exploration, similarity
from tests.support import create_df, collect_sorted_rows, fetch_sql_rows

RATING_COLUMNS = "user_id string, business_id string, rating int"
MEMBERSHIP_COLUMNS = "business_id string, category string"


def reference_connected_components(edges, nodes=()) -> list[tuple]:
    component_by_node = {
        node: {node}
        for node in (*nodes, *(endpoint for edge in edges for endpoint in edge[:2]))
    }
    for src, dst, *_ in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def reference_k_core(ratings, min_degree) -> list[tuple]:
    while True:
        user_degrees, business_degrees = Counter(row[0] for row in ratings), Counter(
            row[1] for row in ratings
        )
        remaining = [
            row
            for row in ratings
            if min(user_degrees[row[0]], business_degrees[row[1]]) >= min_degree
        ]
        if remaining == ratings:
            return sorted(
                (*row, user_degrees[row[0]], business_degrees[row[1]])
                for row in remaining
            )
        ratings = remaining


def group_into_sets(pairs) -> list[tuple[str, set]]:
    items_by_key = defaultdict(set)
    for key, item, *_ in pairs:
        items_by_key[key].add(item)
    return sorted(items_by_key.items())


@pytest.fixture(scope="module")
def ratings(hubs_dir) -> list[tuple]:
    return fetch_sql_rows(
        hubs_dir,
        f"WITH {definitions.RATINGS} SELECT user_id, business_id, rating FROM ratings",
    )


@pytest.mark.parametrize("minimum", [1, 5, 14])
def test_user_pairs_with_custom_min_overlap(touchy_spark, ratings, minimum):
    pairs_df = user_similarity(
        RatingMatrix(create_df(touchy_spark, ratings, RATING_COLUMNS)),
        NeighborRule(minimum, -1.0),
    )
    expected = [
        (u, v, len(a & b))
        for (u, a), (v, b) in combinations(group_into_sets(ratings), 2)
        if len(a & b) >= minimum
    ]
    assert expected
    assert (
        collect_sorted_rows(pairs_df, "user_id_1", "user_id_2", "common_rated_items")
        == expected
    )


@pytest.mark.parametrize("minimum", [3, 80])
def test_user_pairs_with_more_businesses_than_signature_bits(spark, minimum):
    rng = random.Random(4)
    histories = [
        rng.sample(range(300), rng.choice([3, 4, 12, 70, 200])) for _ in range(60)
    ]
    ratings = [
        (f"u{user:02d}", f"b{business}", 4)
        for user, history in enumerate(histories)
        for business in history
    ]
    pairs_df = user_similarity(
        RatingMatrix(create_df(spark, ratings, RATING_COLUMNS)), NeighborRule(minimum)
    )
    expected = [
        (u, v, len(a & b))
        for (u, a), (v, b) in combinations(group_into_sets(ratings), 2)
        if len(a & b) >= minimum
    ]
    assert expected
    assert (
        collect_sorted_rows(pairs_df, "user_id_1", "user_id_2", "common_rated_items")
        == expected
    )


@pytest.mark.parametrize("minimum", [1, 3])
def test_candidate_pruning_preserves_pairs_for_target_users(
    touchy_spark, ratings, minimum
):
    histories = group_into_sets(ratings)
    target_users = {
        user for user, rated in histories if len(rated) <= 4 and {"b00", "b01"} <= rated
    }
    users_df = create_df(
        touchy_spark, [(user,) for user in (*target_users, "nobody")], "user_id string"
    )
    matrix = RatingMatrix(create_df(touchy_spark, ratings, RATING_COLUMNS))
    pruned_matrix = matrix.within_reach(users_df, minimum)
    assert (
        pruned_matrix.ratings.count() < matrix.around(users_df).ratings.count()
    ) == (minimum > 1)

    pairs_df = user_similarity(pruned_matrix, NeighborRule(minimum, -1.0), users_df)
    overlaps = [
        (u, v, len(a & b))
        for (u, a), (v, b) in combinations(histories, 2)
        if target_users & {u, v}
    ]
    expected = [pair for pair in overlaps if pair[2] >= minimum]
    assert expected
    assert (
        collect_sorted_rows(pairs_df, "user_id_1", "user_id_2", "common_rated_items")
        == expected
    )


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6, 1.0])
def test_business_pairs_with_custom_thresholds(touchy_spark, threshold):
    rng = random.Random(3)
    categories = [f"c{i}" for i in range(60)]
    weights = [1 / (rank + 1) for rank in range(60)]
    category_lists = [
        rng.choices(categories, weights, k=rng.choice([1, 2, 4, 9, 14]))
        for _ in range(80)
    ]
    memberships = {
        (f"b{i:02d}", category)
        for i, category_list in enumerate(category_lists)
        for category in category_list
    }
    pairs_df = business_similarity(
        create_df(touchy_spark, memberships, MEMBERSHIP_COLUMNS), threshold
    )
    all_pairs = combinations(group_into_sets(memberships), 2)
    expected = [
        (x, y, len(a & b))
        for (x, a), (y, b) in all_pairs
        if len(a & b) / len(a | b) >= threshold
    ]
    assert expected
    assert (
        collect_sorted_rows(
            pairs_df, "business_id_1", "business_id_2", "common_categories"
        )
        == expected
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="min_similarity"):
        business_links(create_df(spark, [], MEMBERSHIP_COLUMNS), 0)


def test_connected_components_of_long_chain_star_and_disjoint_pairs(spark):
    edges = [(f"c{n:03d}", f"c{n + 1:03d}") for n in range(300)] + [
        ("hub", f"s{n}") for n in range(50)
    ]
    edges += [(f"x{n}", f"y{n}") for n in range(20)] + [
        ("y0", "x0"),
        ("alone", "alone"),
    ]
    components_df = connected_components(
        create_df(spark, edges, "node_1 string, node_2 string"), "node"
    )
    assert collect_sorted_rows(components_df) == reference_connected_components(edges)


def test_user_groups_match_connected_components(spark, hubs_dir):
    expected = reference_connected_components(
        fetch_sql_rows(hubs_dir, similarity.USER_SIMILARITY_SQL)
    )
    assert (
        collect_sorted_rows(similarity.user_similarity_groups(spark, hubs_dir))
        == expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "hubs_dir"])
def test_business_groups_match_connected_components(touchy_spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    business_ids = [
        row[0]
        for row in fetch_sql_rows(
            data_dir, "SELECT gmap_id FROM business_meta WHERE gmap_id IS NOT NULL"
        )
    ]
    expected = reference_connected_components(
        fetch_sql_rows(data_dir, similarity.BUSINESS_SIMILARITY_SQL), business_ids
    )
    assert (
        collect_sorted_rows(
            similarity.business_similarity_groups(touchy_spark, data_dir)
        )
        == expected
    )


@pytest.mark.parametrize("minimum", [3, 50])
def test_dense_core_matches_reference_k_core(spark, hubs_dir, ratings, minimum):
    assert collect_sorted_rows(
        exploration.dense_core_subset(spark, hubs_dir, minimum)
    ) == reference_k_core(ratings, minimum)


def test_k_core_pruning_cascades_along_long_chain(spark):
    chain_edges = [
        (f"{n}", f"{n + offset}", 1) for n in range(400) for offset in range(3)
    ]
    core_edges = [(user, business, 5) for user in "xyz" for business in "xyz"] + [
        ("200", "x", 2)
    ]
    core_df = k_core(create_df(spark, chain_edges + core_edges, RATING_COLUMNS))
    assert collect_sorted_rows(core_df) == reference_k_core(chain_edges + core_edges, 3)
