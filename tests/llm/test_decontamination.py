import random
from collections import Counter

import pytest

from tastemesh.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    flag_contaminated,
)
from tests.llm import brute_force
from tests.llm.corpus import generate_text, create_texts_df, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

ITEM_COLUMNS = "item_id long, text string"


@pytest.mark.parametrize("screen_words", [1 << 22, 512])
def test_leaks_match_brute_force_regardless_of_prefilter_size(spark, screen_words):
    rng = random.Random(7)
    items = [
        (item_id, generate_text(rng, rng.choice([5, 6, 14, 21, 37, 60, 150, 600])))
        for item_id in range(50)
    ]
    texts = [generate_text(rng, 200) for _ in range(20)] + [
        f"{generate_text(rng, 120_000)} {items[0][1]} {generate_text(rng, 9)}"
    ]
    for _, item in items:
        words = item.split()
        middle = len(words) // 2
        prefix_length = rng.randint(len(words) // 3, len(words))
        texts.append(
            f"{generate_text(rng, rng.randint(0, 300))} {' '.join(words[:prefix_length])}\n{generate_text(rng, 30)}"
        )
        texts.append(
            " ".join([*words[:middle], generate_text(rng, 900), *words[middle:]])
        )
    items += [
        items[1],
        (60, None),
        (61, " "),
        (62, "too short"),
        (None, "one two three four five six"),
    ]
    rows = list(enumerate([*texts, None, "", "TOO  short", "much too short"]))
    rows += [rows[20], (21, "x"), (None, "One two three four five")]

    documents = with_conflicting_columns(
        create_texts_df(spark, rows), "leaks", "item_id"
    )
    rule = ContaminationRule(screen_words=screen_words)
    actual = flag_contaminated(
        documents, create_df(spark, items, ITEM_COLUMNS), rule
    ).collect()
    expected = Counter(
        (doc_id, "my row_key", brute_force.leaks(text, items)) for doc_id, text in rows
    )
    assert (
        Counter(
            (row.doc_id, row.row_key, frozenset(map(tuple, row.leaks)))
            for row in actual
        )
        == expected
    )
    assert 50 < sum(bool(row.leaks) for row in actual) < 100


@pytest.mark.parametrize(
    ("items", "survivors"),
    [([(1, "a b c d e")], [None, "clean"]), ([], [None, "- a b c d e", "clean"])],
)
def test_drop_contaminated_filters_rows_independently_of_doc_id(
    spark, items, survivors
):
    documents = create_texts_df(spark, [(1, "- a b c d e"), (1, "clean"), (None, None)])
    clean_df = drop_contaminated(documents, create_df(spark, items, ITEM_COLUMNS))
    assert clean_df.columns == documents.columns
    assert collect_sorted_rows(clean_df, "text") == [(text,) for text in survivors]


def test_detects_one_to_four_word_items_in_long_documents(spark):
    rng = random.Random(24)
    items = list(
        enumerate(
            [
                "Elsinore",
                "poor Yorick",
                "who wrote hamlet?",
                "to be or not",
                "not in there",
            ]
        )
    )
    texts = [
        f"{generate_text(rng, 9000)} {item.upper()} {generate_text(rng, 9000)}"
        for _, item in items[:4]
    ]
    texts += ["who wrote", "to be or"]
    documents = create_texts_df(spark, list(enumerate(texts)))
    benchmark = create_df(spark, items, ITEM_COLUMNS)
    actual = collect_sorted_rows(
        flag_contaminated(documents, benchmark), "doc_id", "leaks.item_id"
    )
    assert actual == [(0, [0]), (1, [1]), (2, [2]), (3, [3]), (4, []), (5, [])]
    assert flag_contaminated(documents.limit(0), benchmark).count() == 0
