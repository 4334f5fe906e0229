"""Test that co-rating matches brute force and shuffle size scales linearly with skewed user and business keys."""

import random
from collections import Counter, defaultdict

import pytest

from tastemesh import DerivedDataset, configure, schemas, settings
from tastemesh.plans.serve import recommend
from tastemesh.session import run_concurrently
from tests import village
from tests.support import counting_rows, create_df, collect_sorted_rows


class SkewedRatingsDataset:
    """Synthetic data: `size` restaurants and regular users, 8 hot-key sights, 20 users with `size // 2` ratings each."""

    def __init__(self, size: int, sights_serve_food: bool):
        rng = random.Random(size)
        restaurants = [f"b{i:05d}" for i in range(size)]
        sights = [f"sight{i}" for i in range(8)]
        self.categories = {
            business: ["Restaurant", *["Bar"] * (rng.random() < 0.2)]
            for business in restaurants
        }
        self.categories |= {
            business: ["Sight", *["Restaurant"] * sights_serve_food]
            for business in sights
        }
        self.rated = {
            f"critic{n}": set(rng.sample(restaurants + sights, size // 2))
            for n in range(20)
        }
        for i in range(size):
            self.rated[f"u{i}"] = {
                *rng.sample(restaurants, 3),
                *(sight for sight in sights if rng.random() < 0.4),
            }
        self.wishes = [(user, "Restaurant", 2) for user in [*self.rated, "stranger"]]
        self.wishes += [
            (user, rng.choice(["Bar", "Sight"]), rng.choice([1, 9]))
            for user in list(self.rated)[::10]
        ]

    def answers(self, spark, method: str) -> list[tuple]:
        businesses_df = village.records(
            spark,
            [
                (business, "", categories, 4.0, 1)
                for business, categories in self.categories.items()
            ],
        )
        ratings_df = village.rows(
            spark,
            [
                (business, user, 5, 0)
                for user, businesses in self.rated.items()
                for business in businesses
            ],
        )
        requests_df = create_df(
            spark,
            [(request_id, *request) for request_id, request in enumerate(self.wishes)],
            schemas.REQUESTS_SCHEMA,
        )
        recommendations_df = recommend(
            DerivedDataset(businesses_df, ratings_df), requests_df, method
        )
        return collect_sorted_rows(
            recommendations_df, "request_id", "rank", "business_id", "score"
        )

    def brute_force(self, method: str) -> list[tuple]:
        raters, recommendations = defaultdict(set), []
        for user, businesses in self.rated.items():
            for business in businesses:
                raters[business].add(user)
        for request_id, (user, category, limit) in enumerate(self.wishes):
            already_rated = self.rated.get(user, set())
            scores = Counter(
                business
                for co_rater in set().union(*map(raters.get, already_rated))
                for business in self.rated[co_rater] - already_rated
            )
            candidates = [
                business
                for business, categories in self.categories.items()
                if category in categories
            ]
            ranked = sorted(
                filter(scores.get, candidates),
                key=lambda business: (-scores[business], business),
            )
            if not ranked and method == "co_rated_or_listed":
                ranked = sorted(candidates)
            elif not ranked and method == "co_rated_or_live":
                ranked = sorted(
                    filter(raters.get, candidates),
                    key=lambda business: (-len(raters[business]), business),
                )
            recommendations += [
                (request_id, rank, business, scores.get(business))
                for rank, business in enumerate(ranked[:limit], start=1)
            ]
        return recommendations


@pytest.mark.parametrize(
    ("method", "sights_serve_food"),
    [("co_rated_or_listed", True), ("co_rated_or_live", False)],
)
def test_recommendations_match_brute_force_and_shuffle_scales_linearly(
    spark, method, sights_serve_food
):
    session = configure(spark.newSession())
    session.conf.set(settings.HOT_KEY_THRESHOLD.key, 100)

    def count_shuffled_rows(size: int) -> int:
        dataset = SkewedRatingsDataset(size, sights_serve_food)
        with counting_rows(session) as row_counts:
            actual = dataset.answers(session, method)
        assert actual == dataset.brute_force(method)
        return row_counts["shuffled"]

    small_count, large_count = run_concurrently(
        session, lambda: count_shuffled_rows(600), lambda: count_shuffled_rows(1200)
    )
    assert small_count < large_count < 2.5 * small_count
