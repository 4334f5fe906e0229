"""Additive candidate scores, with terms common to many users stored once as shared lists.

All users who rated a very popular business, or have high-volume neighbours, get the same long list of candidates.
Copying that list per user would be quadratic. However, an entry with no user-specific term can only reach the top k
if it is near the top of its list, so ranking needs only the user's own candidates and the top entries of each list.
Users who cannot share a list get their scores from a `RatingProduct`, which is pruned in a similar way. The result
is identical to that of the full computation.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import lookup_table, lookup_table_or_none, union_all
from tastemesh.operators.ranking import Order, Ranker, join_top_ranked, top_k
from tastemesh.recommend.demand import CANDIDATE_KEY, LIST_KEY, REQUEST_KEY, Demand
from tastemesh.recommend.product import Bonus, RatingProduct
from tastemesh.schemas import MEMBERSHIP_KEY
from tastemesh.session import run_concurrently, materialize
from tastemesh.settings import BLOCK_LINKS


@dataclass(frozen=True)
class SharedLists:
    """Lists of businesses and the requests that follow (draw candidates from) them.

    followers: `user_id, category, list_id, ...`
    entries: `category, list_id, business_id, ...`
    terms: expressions for an entry's contribution to a follower's sums
    order: sorts a list by its `units` term, best first; must hold for all followers
    rank: if no such order exists, assigns each entry the best rank it can have for any follower
    disjoint: true if each business is in one list per category; otherwise each request follows at most one list
    """

    followers: DataFrame
    entries: DataFrame
    terms: dict[str, Column]
    order: Order = ()
    rank: Ranker = top_k
    disjoint: bool = False

    def all_terms(self) -> DataFrame:
        joined = self.followers.join(self.entries, LIST_KEY)
        return joined.select(
            *CANDIDATE_KEY, *(term.alias(name) for name, term in self.terms.items())
        )

    def added_to(self, sums: DataFrame) -> DataFrame:
        """Add the terms of each candidate's matching list entry, if any, to its sums."""
        value_cols = [name for name in sums.columns if name not in CANDIDATE_KEY]
        joined = self.match(
            sums.select(*CANDIDATE_KEY, F.struct(*value_cols).alias("own")), "left"
        )
        totals = {name: F.col("own")[name] for name in value_cols}
        totals |= {
            name: totals.get(name, 0) + F.zeroifnull(term).cast("long")
            for name, term in self.terms.items()
        }
        return joined.select(
            *CANDIDATE_KEY, *(total.alias(name) for name, total in totals.items())
        )

    def match(self, candidates: DataFrame, how: str = "inner") -> DataFrame:
        """Join candidates to their entries in followed lists. The many-to-one join runs first to avoid fan-out."""
        if self.disjoint:
            return candidates.join(self.entries, MEMBERSHIP_KEY, how).join(
                self.followers, [*REQUEST_KEY, "list_id"], how
            )
        return candidates.join(self.followers, REQUEST_KEY, how).join(
            self.entries, [*LIST_KEY, "business_id"], how
        )

    def bonus(self) -> Bonus | None:
        """Return the lists' contribution to their followers' scores, or None if it is not a plain lookup of `units`."""
        if "units" in self.entries.columns:
            return Bonus.by_list(self.entries, self.followers)
        if "units" not in self.followers.columns:
            return None
        mark = F.col("mark")
        followed_lists = self.followers.select(LIST_KEY).distinct()
        list_marks = lookup_table(
            followed_lists.withColumn("mark", F.monotonically_increasing_id() + 1)
        )
        spans = self.followers.join(list_marks, LIST_KEY).select(
            *REQUEST_KEY, mark.alias("since"), (mark + 1).alias("until"), "units"
        )
        return Bonus.by_span(
            self.entries.join(list_marks, LIST_KEY).select(*MEMBERSHIP_KEY, "mark"),
            spans,
        )

    def computed(self) -> "SharedLists":
        followers, entries = run_concurrently(
            self.entries.sparkSession,
            lambda: lookup_table(self.followers),
            lambda: lookup_table(self.entries),
        )
        return replace(self, followers=followers, entries=entries)


@dataclass(frozen=True)
class Scores:
    """Candidate scores made up of per-candidate `own` terms, `shared` lists and an optional matrix `product`.

    `own` contains `CANDIDATE_KEY` plus the columns to sum, with the score in `units`.

    When several kinds of lists are combined, only disjoint lists may have negative units. A request in the product may
    follow only one kind, which must provide a `bonus`. `all_positive` declares that every own term has positive units,
    which saves a pass over them.
    """

    own: DataFrame
    shared: tuple[SharedLists, ...] = ()
    all_positive: bool = False
    product: RatingProduct | None = None

    @classmethod
    def of_product(
        cls,
        demand: Demand,
        links: DataFrame,
        ratings: DataFrame,
        terms: dict[str, Column],
    ) -> "Scores":
        """Build scores from `user_id, neighbor_id, weight` links times `neighbor_id, business_id, rating` rows.

        See `RatingProduct`. A user with more links than fit in a block gets one term per rating instead, so the work
        can be spread across tasks.
        """
        category_ratings = ratings.join(demand.listed, "business_id")
        rating_counts, oversized_users = run_concurrently(
            demand.spark,
            lambda: lookup_table(
                category_ratings.groupBy("neighbor_id", "category").agg(
                    F.count("*").alias("length")
                )
            ),
            lambda: lookup_table(
                links.groupBy("user_id")
                .count()
                .where(F.col("count") > BLOCK_LINKS.of(links))
            ),
        )
        cell_exprs = {
            "units": F.col("weight") * F.col("rating"),
            "neighbor_count": F.lit(1),
            "rating_sum": F.col("rating"),
        }
        own = demand.reach(
            links.join(oversized_users, "user_id", "left_semi"), ratings
        ).withColumns(cell_exprs)
        product_links = lookup_table_or_none(
            demand.reach_categories(
                links.join(oversized_users, "user_id", "left_anti"), rating_counts
            )
        )
        return cls(
            own.select(
                *CANDIDATE_KEY, *(term.alias(name) for name, term in terms.items())
            ),
            product=(
                None
                if product_links is None
                else RatingProduct(product_links, category_ratings, terms)
            ),
        )

    def __add__(self, other: "Scores") -> "Scores":
        """Combine two sets of scores. At most one of them may have a product."""
        return Scores(
            union_all(self.own, other.own),
            self.shared + other.shared,
            product=self.product or other.product,
        )

    def totals(self, demand: Demand) -> DataFrame:
        """Return the summed terms of every unseen candidate."""
        term_dfs = [lists.all_terms() for lists in self.shared]
        if self.product:
            term_dfs.append(self.product.all_terms(demand.wishes))
        return _filter_unseen(
            _sum_terms(self.own, _build_seen_terms(demand), *term_dfs)
        )

    def contenders(
        self, demand: Demand, tie_break: DataFrame | None = None
    ) -> DataFrame:
        """Return the sums of enough unseen candidates to cover each request's top k. Sums outside it may be too low.

        Candidates are ordered by `units` descending, then the `tie_break` columns descending, then `business_id`.
        """
        scores = self.multiplied(demand, tie_break)
        if not scores.shared:
            return scores.totals(demand)
        scores = scores.computed()
        return scores.completed(demand, scores.heads(demand, tie_break))

    def multiplied(
        self,
        demand: Demand,
        tie_break: DataFrame | None,
        *pinned: DataFrame,
        bonus: Bonus | None = None,
    ) -> "Scores":
        """Evaluate the product and move the relevant cells into the own terms. The top candidates are unchanged.

        Any terms added later must apply to `pinned` candidates or be described by `bonus`.
        """
        if self.product is None:
            return self
        scores = replace(self, all_positive=False).computed()
        bonus = bonus or next(
            filter(None, (lists.bonus() for lists in scores.shared)), None
        )
        pinned_keys = union_all(
            *(df.select(CANDIDATE_KEY) for df in (scores.own, demand.seen, *pinned))
        )
        top_terms = materialize(
            self.product.best_terms(demand.wishes, pinned_keys, tie_break, bonus)
        )
        return _ComputedScores(
            union_all(scores.own, top_terms), scores.shared, self.all_positive
        )

    def computed(self) -> "Scores":
        """Return the same scores with the inputs read by both `heads` and `completed` materialized."""
        own, *shared = run_concurrently(
            self.own.sparkSession,
            lambda: self.own if self.all_positive else materialize(self.own),
            *(lists.computed for lists in self.shared),
        )
        return _ComputedScores(own, tuple(shared), self.all_positive, self.product)

    def heads(self, demand: Demand, tie_break: DataFrame | None) -> list[DataFrame]:
        """For each kind of list, return the candidates that can reach the top k on their list entry alone."""
        if not self.shared:
            return []
        # Entries that are seen or have a non-positive own term may drop out of the top k, so read one extra for each.
        demoted = (
            demand.seen
            if self.all_positive
            else union_all(demand.seen, self.own.where(F.col("units") <= 0))
        )
        follower_keys = union_all(
            *(lists.followers.select(REQUEST_KEY) for lists in self.shared)
        )
        depths, max_depth = demand.deepened(
            demoted.join(follower_keys, REQUEST_KEY, "left_semi")
        )

        def get_top_entries(lists: SharedLists) -> DataFrame:
            follower_depths = depths.join(
                lists.followers.select(*REQUEST_KEY, "list_id"), REQUEST_KEY
            )
            return join_top_ranked(
                follower_depths,
                _rank_list_entries(lists, self.shared, tie_break, max_depth),
                LIST_KEY,
            )

        return [get_top_entries(lists).select(CANDIDATE_KEY) for lists in self.shared]

    def completed(self, demand: Demand, top_entries: list[DataFrame]) -> DataFrame:
        """Return the full sums of the unseen candidates that have an own term or appear in `top_entries`."""
        sums = _filter_unseen(
            _sum_terms(self.own, _build_seen_terms(demand), *top_entries)
        )
        for lists in self.shared:
            sums = lists.added_to(sums)
        return sums

    def counts(self, demand: Demand) -> DataFrame:
        """Count the unseen `candidates` per request. A shared list adds its length minus the entries already counted."""
        if self.product:
            base_scores = replace(self.computed(), product=None)
            partial_counts = base_scores.counts(demand).union(
                self.product.counts(
                    demand.wishes, union_all(base_scores.own, demand.seen)
                )
            )
            return partial_counts.groupBy(*REQUEST_KEY).agg(
                F.sum("candidates").alias("candidates")
            )
        if len(self.shared) != 1:
            return (
                self.totals(demand)
                .groupBy(*REQUEST_KEY)
                .agg(F.count("*").alias("candidates"))
            )
        own_sums = materialize(_sum_terms(self.own, _build_seen_terms(demand)))
        lists = self.shared[0].computed()
        list_lengths = lookup_table(
            lists.entries.groupBy(*LIST_KEY).agg(F.count("*").alias("candidates"))
        )
        partial_counts = union_all(
            _filter_unseen(own_sums).select(*REQUEST_KEY, F.lit(1).alias("candidates")),
            lists.followers.join(list_lengths, LIST_KEY).select(
                *REQUEST_KEY, "candidates"
            ),
            lists.match(own_sums.select(CANDIDATE_KEY)).select(
                *REQUEST_KEY, F.lit(-1).alias("candidates")
            ),
        )
        return partial_counts.groupBy(*REQUEST_KEY).agg(
            F.sum("candidates").alias("candidates")
        )


class _ComputedScores(Scores):
    def computed(self) -> Scores:
        return self


def _rank_list_entries(
    lists: SharedLists,
    all_lists: tuple[SharedLists, ...],
    tie_break: DataFrame | None,
    k: int,
) -> DataFrame:
    """Rank each list's entries, partitioned by the disjoint lists of other kinds so that their scores are constant."""
    entries = lists.entries
    partition_cols = list(LIST_KEY)
    order = list(lists.order)
    for index, other in enumerate(all_lists):
        if other.disjoint and other is not lists:
            stratum_col = f"stratum_{index}"
            strata = other.entries.select(
                "category", "business_id", F.col("list_id").alias(stratum_col)
            )
            entries = entries.join(strata, ["category", "business_id"], "left").fillna(
                {stratum_col: ""}
            )
            partition_cols.append(stratum_col)
    if tie_break is not None:
        entries = entries.join(tie_break, "business_id")
        order += [F.desc(name) for name in tie_break.columns if name != "business_id"]
    return lists.rank(entries, partition_cols, [*order, "business_id"], k).select(
        *LIST_KEY, "business_id", "rank"
    )


def _build_seen_terms(demand: Demand) -> DataFrame:
    return demand.seen.withColumn("seen", F.lit(1))


def _filter_unseen(sums: DataFrame) -> DataFrame:
    return sums.where(F.col("seen") == 0).drop("seen")


def _sum_terms(*term_dfs: DataFrame) -> DataFrame:
    """Sum the terms per candidate. The `seen` flag is aggregated as a term, which avoids an anti-join and its shuffle."""
    terms = union_all(*term_dfs)
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in terms.columns
        if name not in CANDIDATE_KEY
    ]
    return terms.groupBy(*CANDIDATE_KEY).agg(*sum_exprs)
