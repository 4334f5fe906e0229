import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemesh.llm.quality import assess_quality, drop_low_quality
from tastemesh.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tests.llm import brute_force
from tests.llm.corpus import DOCUMENT_COLUMNS, generate_text, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, DOCUMENT_COLUMNS), "n_words", "peers", "distance"
    )


def test_base_statistics_match_brute_force(spark):
    rng = random.Random(15)
    fragments = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<é>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(200)]
    unique_words = [f"w{number}" for number in range(75)]
    texts += [
        None,
        "",
        "\n\n",
        "a a a",
        "a a a a",
        generate_text(rng, 49),
        generate_text(rng, 50),
        generate_text(rng, 100_000),
    ]
    texts += [
        " ".join(unique_words + unique_words[:25]),
        " ".join(unique_words[:74] + unique_words[:26]),
    ]
    rows = [
        (doc_id, text, str(doc_id), None, None) for doc_id, text in enumerate(texts)
    ]
    rows += [rows[0], (None, texts[1], None, None, None)]
    actual = collect_sorted_rows(
        assess_quality(create_documents_df(spark, rows)),
        "doc_id",
        *BASE_COLUMNS,
        F.isnull("distance"),
    )
    expected = [(row[0], *brute_force.compute_base_statistics(row[1])) for row in rows]
    assert Counter(actual) == Counter((*row, row[-1]) for row in expected)


def test_drops_outliers_relative_to_language_and_source(spark):
    rng = random.Random(16)
    # Synthetic corruptions that produce low-quality text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "$$$ "),
    ]
    clean_rows = [
        (generate_text(rng, rng.choice([55, 200, 3000])), "en", "news")
        for _ in range(70)
    ]
    clean_rows += [
        (generate_text(rng, 100).upper(), "en", "telegrams") for _ in range(25)
    ]
    clean_rows += [
        (generate_text(rng, 100), None, f"blog {number}") for number in range(25)
    ]
    clean_rows += [(generate_text(rng, 100), "rare", "news"), clean_rows[0]]
    low_quality_rows = [
        (rng.choice(corruptions)(generate_text(rng, 200)), "en", "news")
        for _ in range(30)
    ]
    low_quality_rows += [
        (generate_text(rng, 100), "en", "telegrams"),
        (generate_text(rng, 100).upper(), None, None),
        (None, "en", "news"),
    ]
    documents = create_documents_df(
        spark,
        [
            (index % 50 or None, *row, 0)
            for index, row in enumerate(clean_rows + low_quality_rows)
        ],
    )
    filtered_df = drop_low_quality(documents)
    assert filtered_df.columns == documents.columns
    assert Counter(
        collect_sorted_rows(filtered_df, "text", "lang", "source")
    ) == Counter(clean_rows)


def test_mahalanobis_distances_match_reference_for_any_group_size(spark):
    rng = random.Random(20)
    clean_counts = {"one": 0, "nineteen": 18, "twenty": 19}
    rows = [
        (generate_text(rng, 400), lang, "news")
        for lang, count in clean_counts.items()
        for _ in range(count)
    ]
    rows += [(generate_text(rng, 400), "twenty", "blog") for _ in range(4)] + [
        (rows[0][0], "copies", "news")
    ] * 9
    # Synthetic low-quality text consisting only of symbols.
    symbol_text = " ".join("".join(rng.choices("#*$%&|<>", k=5)) for _ in range(80))
    rows += [(symbol_text, lang, "news") for lang in clean_counts]
    actual = sorted(
        assess_quality(
            create_documents_df(spark, [(n, *row, 0) for n, row in enumerate(rows)])
        ).collect()
    )

    def extract_features(row) -> list[float]:
        ratios = [
            row[name] / row.word_chars
            for name in ("n_symbols", "n_capitals", "n_non_letters")
        ]
        ratios += [row.n_dup_lines / row.n_lines, row.n_repeat_words / row.n_words]
        return [np.log(row.word_chars / row.n_words), *np.sqrt(ratios)]

    def estimate_moments(group: tuple) -> tuple[np.ndarray, np.ndarray]:
        members = [
            (row[0], extract_features(result))
            for row, result in zip(rows, actual)
            if row[1 : 1 + len(group)] == group
        ]
        inliers = np.array(
            [
                point
                for text, point in members
                if text != symbol_text or len(members) == 1
            ]
        )
        # The consistency factor corrects for reweighting, which trims 2.5% of a six-dimensional normal distribution.
        covariance = (
            1.0493 * np.cov(inliers.T, bias=True)
            + np.diag([0.06, 0.035, 0.05, 0.06, 0.2, 0.15]) ** 2
        )
        if not group:
            return inliers.mean(axis=0), covariance
        (parent_mean, parent_covariance), weight = estimate_moments(group[:-1]), 1 / (
            1 + (8 / len(members)) ** 4
        )
        mean_diff = inliers.mean(axis=0) - parent_mean
        mixture_covariance = weight * covariance + (1 - weight) * (
            parent_covariance + weight * np.outer(mean_diff, mean_diff)
        )
        return parent_mean + weight * mean_diff, mixture_covariance

    for (text, *group), result in zip(rows, actual):
        mean, covariance = estimate_moments(tuple(group))
        offset = extract_features(result) - mean
        assert result.distance == pytest.approx(
            np.sqrt(offset @ np.linalg.solve(covariance, offset)), rel=1e-4
        )
        assert result.kept == (text != symbol_text)


@pytest.mark.parametrize("copies", [0, 30])
def test_handles_empty_input_and_identical_rows(spark, copies):
    documents = create_documents_df(
        spark, [(1, generate_text(random.Random(21), 80), "en", "news", 0)] * copies
    )
    assert (
        collect_sorted_rows(assess_quality(documents), "kept", F.round("distance", 6))
        == [(True, 0)] * copies
    )


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(17)
    true_params = {
        1: ([0, 0, 0], [[1, 0.8, 0], [0.8, 1, 0.3], [0, 0.3, 2]]),
        2: ([5, -5, 1], np.diag([4, 1, 0.25])),
    }
    rows = [
        (group, *point)
        for group, (mean, covariance) in true_params.items()
        for point in [
            *rng.multivariate_normal(mean, covariance, 4000),
            *rng.normal(mean, 1, (2000, 3)) + [9, -9, 9],
        ]
    ]
    points = create_df(spark, rows, "group long, x double, y double, z double")
    models = (
        RobustCovariance(dict.fromkeys("xyz", 0.05), support=0.6).fit(points).collect()
    )
    assert len(models) == 2
    for model in models:
        mean, covariance = true_params[model["group"]]
        assert model["mean"] == pytest.approx(mean, abs=0.1)
        assert np.linalg.inv(model["precision"]) == pytest.approx(
            np.array(covariance), rel=0.15, abs=0.1
        )
        assert model["log_det"] == pytest.approx(
            -np.linalg.slogdet(model["precision"]).logabsdet
        )


@pytest.mark.parametrize(
    ("share", "degrees", "tabulated"),
    [(0.95, 1, 3.841), (0.5, 6, 5.348), (0.999, 6, 22.458)],
)
def test_chi_square_quantiles(share, degrees, tabulated):
    assert chi_square_quantile(share, degrees) == pytest.approx(tabulated, abs=0.001)
