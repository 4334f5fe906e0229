"""Test incremental updates of stored rankings by actual ratings, which avoid re-ranking whole categories."""

import random

from pyspark.sql import functions as F

from tastemesh import Store, StoredDataset, configure, settings
from tastemesh.plans import popularity
from tastemesh.plans.delivery import BatchLoader
from tastemesh.recommend.popular import by_actual_ratings
from tests import village
from tests.support import counting_rows, create_df, collect_sorted_rows

BUSINESS_STATS_COLUMNS = "category int, business_id int, business_name string, avg_rating double, total_ratings long"
TOP_RANKED_COLUMNS = f"{BUSINESS_STATS_COLUMNS}, rank int, bar boolean"


def test_rows_above_cutoff_are_a_prefix_of_full_ranking(spark):
    rng, stats, top_rows, prefix_lengths = random.Random(41), {}, [], set()
    for _ in range(5):
        keys = {(rng.randrange(150), rng.randrange(9)) for _ in range(600)}
        updates = {
            key: (
                [None, "a"][key[1] % 2],
                rng.choice([1.0, 2.5, 4.0]),
                rng.randint(1, 2),
            )
            for key in keys
        }
        stats |= updates
        updates_df = create_df(
            spark,
            [(*key, *row) for key, row in updates.items()],
            BUSINESS_STATS_COLUMNS,
        )
        top_rows = popularity.merge_category_top_lists(
            create_df(spark, top_rows, TOP_RANKED_COLUMNS), updates_df, 4
        ).collect()

        sorted_keys = sorted(
            stats,
            key=lambda key: (-stats[key][1], -stats[key][2], not stats[key][0], key),
        )
        for category in range(150):
            ranking = [(*key, *stats[key]) for key in sorted_keys if key[0] == category]
            top_list = sorted(
                (row for row in top_rows if row.category == category),
                key=lambda row: row.rank,
            )
            above_cutoff = [row[:5] for row in top_list if not row.bar]
            assert above_cutoff == (
                ranking[: len(top_list) - 1]
                if top_list and top_list[-1].bar
                else ranking
            )
            prefix_lengths.add(len(above_cutoff))
    assert prefix_lengths == {0, 1, 2, 3, 4}


def test_refresh_avoids_full_scan_until_buffer_is_exhausted(spark, tmp_path):
    session = configure(spark.newSession())
    num_businesses = 20_000
    session.conf.set(settings.POPULAR_LIST_BUFFER_SIZE.key, 3)
    store = Store(session, str(tmp_path))
    business_ids = [f"b{i:05d}" for i in range(num_businesses)]
    records = [
        (business_id, "", ["Restaurant", f"kind{i % 500}"], 4.0, 1)
        for i, business_id in enumerate(business_ids)
    ]
    ratings_df = village.rows(
        session, [(business_id, "u", 4, 0) for business_id in business_ids]
    )
    BatchLoader(store, "dump").add_all(village.records(session, records), ratings_df)
    popularity.rank_categories(store, k=2)

    def refresh_and_count_rows_read(
        batch_name: str, ratings_by_business: dict[str, int]
    ) -> int:
        rating_rows = [
            (business_id, "u", rating, 0)
            for business_id, rating in ratings_by_business.items()
        ]
        written_df = BatchLoader(store, batch_name).add_ratings(
            village.rows(session, rating_rows)
        )
        assert not popularity.is_ranking_current(store, k=2)
        with counting_rows(session) as row_counts:
            popularity.refresh_categories(store, written_df)
        dataset = StoredDataset(store)
        expected_df = by_actual_ratings(dataset, dataset.memberships, 2)
        assert collect_sorted_rows(
            store.read(popularity.LISTS), *expected_df.columns
        ) == collect_sorted_rows(expected_df)
        assert popularity.is_ranking_current(
            store, k=2
        ) and not popularity.is_ranking_current(store, k=3)
        return row_counts["read"]

    assert (
        refresh_and_count_rows_read(
            "within the reserve",
            {business_ids[0]: 1, business_ids[1]: 1, business_ids[-1]: 5},
        )
        < num_businesses / 10
    )
    assert (
        refresh_and_count_rows_read("beyond it", dict.fromkeys(business_ids[2:5], 1))
        > num_businesses
    )
    top_restaurants_df = store.read(popularity.LISTS).where(
        F.col("category") == "Restaurant"
    )
    assert collect_sorted_rows(top_restaurants_df, "rank", "business_id") == [
        (1, business_ids[-1]),
        (2, business_ids[5]),
    ]
