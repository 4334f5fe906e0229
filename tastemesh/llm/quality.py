"""Filter out documents that are too short, too repetitive, or statistical outliers within their peer group.

A peer group is the set of documents with the same language and source. Each document is scored by its Mahalanobis
distance from a robust estimate of the group's mean and covariance, so low-quality documents do not bias the baseline.
Smaller groups are shrunk more strongly toward their language's estimate, which is in turn shrunk toward the corpus's.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.llm.frames import row_key, stored, text_column, drop_rejected_rows
from tastemesh.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tastemesh.llm.words import WORD_PATTERN

_PEER_COLUMNS = ("lang", "source")
_WINDOW_WORDS = 3
# The odds of a group's own weight grow with this power of its size, so an outlier in a tiny group cannot mask itself.
_CREDIBILITY_POWER = 4

# Feature name -> (SQL expression, minimum standard deviation). Square root and log transforms reduce skewness.
_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.06),
    "symbol_share": ("sqrt(n_symbols / word_chars)", 0.035),
    "capital_share": ("sqrt(n_capitals / word_chars)", 0.05),
    "non_letter_share": ("sqrt(n_non_letters / word_chars)", 0.06),
    "dup_line_share": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "repeat_share": ("sqrt(n_repeat_words / n_words)", 0.15),
}


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for the quality filter.

    Documents with fewer than `min_words` words or more than `max_repeat_percent` percent repeated words fail the base
    rules. The rest form the peer groups, each fitted on its most concentrated `support` fraction. A document is an
    outlier if the chi-square tail probability of its squared distance is below `outlier_chance`. A group of
    `credible_peers` documents gives equal weight to its own estimate and its parent group's.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    outlier_chance: float = 1e-6
    credible_peers: float = 8


def assess_quality(
    documents: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return text statistics, `base_failed`, `distance` and `kept` for each `doc_id, text, lang, source` row.

    The statistics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`, `n_non_letters`,
    `n_lines` (lines containing a word), `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words` (words in a
    trigram that occurs more than once in the text). `distance` is null only for rows that fail the base rules.

    Null texts and texts without words fail. A null language or source is grouped like any other value. Duplicate rows
    are counted separately and get the same result, and ids are only passed through.
    """
    return (
        _compute_quality_scores(documents, rule)
        .select("row_key.doc_id", "*")
        .drop("row_key")
    )


def drop_low_quality(
    documents: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Return the input rows that pass `assess_quality`, unchanged."""
    return drop_rejected_rows(
        documents,
        _compute_quality_scores(documents, rule).where("NOT kept"),
        *_PEER_COLUMNS
    )


def _compute_quality_scores(documents: DataFrame, rule: QualityRule) -> DataFrame:
    is_too_short = F.col("n_words") < max(rule.min_words, 1)
    is_repetitive = 100 * F.col("n_repeat_words") > rule.max_repeat_percent * F.col(
        "n_words"
    )
    stats_df = stored(_add_text_statistics(documents)).withColumn(
        "base_failed", is_too_short | is_repetitive
    )

    features_df = stats_df.where("NOT base_failed").withColumn(
        "group", F.col("peers")[0]
    )
    features_df = features_df.withColumns(
        {name: F.expr(formula) for name, (formula, _) in _FEATURES.items()}
    )
    estimator = RobustCovariance(
        {name: min_stddev for name, (_, min_stddev) in _FEATURES.items()}, rule.support
    )
    estimates_df = _fit_peer_estimates(
        stored(features_df.select("peers", *_FEATURES)), estimator, rule
    )
    distance = F.sqrt(F.expr(estimator.squared_distance())).alias("distance")
    scored_df = features_df.join(estimates_df, "group").select(
        *stats_df.columns, distance
    )

    max_distance = chi_square_quantile(1 - rule.outlier_chance, len(_FEATURES)) ** 0.5
    passes_filter = ~F.col("base_failed") & (F.col("distance") <= max_distance)
    combined_df = scored_df.unionByName(
        stats_df.where("base_failed"), allowMissingColumns=True
    )
    return combined_df.withColumn("kept", passes_filter).drop("peers")


def _fit_peer_estimates(
    features_df: DataFrame, estimator: RobustCovariance, rule: QualityRule
) -> DataFrame:
    """Fit all groups in `peers` at once, then shrink each estimate toward its parent's final estimate, top down."""
    members_df = features_df.select(
        *_FEATURES, "peers", F.posexplode("peers").alias("level", "group")
    )
    odds = F.pow(F.count("*") / rule.credible_peers, _CREDIBILITY_POWER)
    parent = F.get("peers", F.col("level") + 1).alias("parent")
    weights_df = members_df.groupBy("level", "group", parent).agg(
        (odds / (1 + odds)).alias("weight")
    )
    estimates_df = stored(
        weights_df.join(estimator.fit(members_df.select("group", *_FEATURES)), "group")
    )
    shrunk_df = estimates_df.where(F.isnull("parent"))
    for level in reversed(range(len(_PEER_COLUMNS))):
        shrunk_df = estimator.mixed(
            estimates_df.where(F.col("level") == level), shrunk_df
        )
    return shrunk_df


def _peer_group_ids() -> Column:
    """Return a document's hashed group ids, narrowest first: language and source, language, and the whole corpus."""
    group_keys = [F.to_json(F.array(F.col(name))) for name in _PEER_COLUMNS]
    return F.array(
        *(
            F.xxhash64(F.lit(num_keys), *group_keys[:num_keys])
            for num_keys in range(len(group_keys), -1, -1)
        )
    )


def _add_text_statistics(documents: DataFrame) -> DataFrame:
    """Compute text statistics, using a separate projection per step so that reused arrays are evaluated only once."""
    text = text_column()
    tokenized_df = documents.select(
        row_key(documents, *_PEER_COLUMNS).alias("row_key"),
        _peer_group_ids().alias("peers"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.array_join(
            F.regexp_extract_all(text, F.lit(r"[^\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"), 0), ""
        ).alias("notable"),
    )
    ngrams_df = tokenized_df.withColumn("windows", _sorted_word_ngrams(F.col("words")))
    repeats_df = ngrams_df.withColumns(
        {
            "repeat_starts": _repeated_ngram_starts(F.col("windows")),
            "n_capitals": F.regexp_count("notable", F.lit(r"\p{L}")),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.length(F.regexp_replace("notable", r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
        "n_lines": F.size("lines"),
        "n_capitals": F.col("n_capitals"),
        "n_non_letters": F.length("notable") - F.col("n_capitals"),
    }
    return repeats_df.select(
        "row_key",
        "peers",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _sorted_word_ngrams(words: Column) -> Column:
    """Return every word trigram with its start position, sorted so that duplicates are adjacent."""
    num_ngrams = F.size(words) - _WINDOW_WORDS + 1
    ngrams = F.arrays_zip(
        *(F.slice(words, offset + 1, num_ngrams) for offset in range(_WINDOW_WORDS))
    )
    indexed_ngrams = F.arrays_zip(
        ngrams.alias("run"), F.sequence(F.lit(1), num_ngrams).alias("start")
    )
    return F.when(num_ngrams > 0, F.sort_array(indexed_ngrams))


def _repeated_ngram_starts(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return (ngram["run"] == F.get(ngrams, index - 1)["run"]) | (
            ngram["run"] == F.get(ngrams, index + 1)["run"]
        )

    return F.sort_array(F.filter(ngrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    gaps = F.transform(starts, lambda start, index: start - F.get(starts, index - 1))
    num_covered = F.aggregate(
        gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(_WINDOW_WORDS))
    )
    return F.coalesce(num_covered, F.lit(0))
