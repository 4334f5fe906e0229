"""The rating matrix, with the per-business and per-user statistics used to partition work on it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import lookup_table, lookup_table_or_none
from tastemesh.operators.prepare import get_distinct_users, filter_by_keys
from tastemesh.operators.ranking import top_k
from tastemesh.operators.sampling import estimated_counts
from tastemesh.schemas import RATING_KEY
from tastemesh.session import locked_cached_property, materialize
from tastemesh.settings import HOT_KEY_THRESHOLD, LONG_HISTORY_THRESHOLD

_LEVEL_SHIFT = 56
_LEVELS_PER_DOUBLING = 3

# Pruning non-candidate users costs extra scans, which pay off once hot businesses hold this fraction of the ratings.
_DENSE_FRACTION = 0.5


class RatingMatrix:
    """A sparse user-business rating matrix.

    `ratings` has one `user_id, business_id, rating` row per pair. It is scanned often, so it should be materialized.
    `pruned_reader` takes the same arguments as `near` and reads only a subset of the ratings.
    """

    def __init__(
        self,
        ratings: DataFrame,
        pruned_reader: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
    ):
        self.ratings = ratings.select("user_id", "business_id", "rating")
        self._narrowed = pruned_reader

    @locked_cached_property
    def places(self) -> DataFrame:
        """A `business_id, place` lookup table.

        `place` is a surrogate key whose top byte is the logarithm of the business's rating count. It therefore
        sorts by popularity, and `approx_rater_count` can decode the count without a join.
        """
        popularity_level = F.floor(F.log2("count") * _LEVELS_PER_DOUBLING)
        place = (
            F.shiftleft(popularity_level, _LEVEL_SHIFT)
            + F.monotonically_increasing_id()
        )
        return lookup_table(
            self._business_counts().select("business_id", place.alias("place"))
        )

    @locked_cached_property
    def prolific_users(self) -> DataFrame | None:
        """A `user_id, rating_count` lookup table of users above `LONG_HISTORY_THRESHOLD`, or None if there are none."""
        counts = self._user_counts().toDF("user_id", "rating_count")
        return lookup_table_or_none(
            counts.where(F.col("rating_count") > LONG_HISTORY_THRESHOLD.of(counts))
        )

    def near(self, ids: DataFrame, within: DataFrame | None = None) -> DataFrame:
        """Return a superset of the ratings of the users or businesses in the single column of `ids`.

        `within` holds ids from the other dimension. If given, only ratings that also match it are guaranteed.
        """
        return (
            self.ratings
            if self._narrowed is None
            else self._narrowed(ids, within).select(self.ratings.columns)
        )

    def matching(self, ids: DataFrame, within: DataFrame | None = None) -> DataFrame:
        """Like `near`, but return only ratings that match `ids`, which should be prepared with `lookup_table`."""
        return (
            self.near(ids, within)
            .join(ids, ids.columns, "left_semi")
            .select(self.ratings.columns)
        )

    def overlaid(self, updates: DataFrame) -> "RatingMatrix":
        """Return a matrix with the `updates` lookup table upserted. A null rating deletes its pair."""

        def apply_updates(ratings: DataFrame) -> DataFrame:
            upserts = updates.select(ratings.columns).where(F.isnotnull("rating"))
            return ratings.join(updates, RATING_KEY, "left_anti").unionByName(upserts)

        return RatingMatrix(
            apply_updates(self.ratings),
            lambda ids, within: apply_updates(self.near(ids, within)),
        )

    def materialized(self) -> "RatingMatrix":
        """Materialize the ratings so that scans do not repeat an upstream join, such as that of a patched table."""
        return RatingMatrix(materialize(self.ratings))

    def around(self, users: DataFrame) -> "RatingMatrix":
        """Restrict the matrix to the businesses rated by `users`, which is all that their similarity depends on."""
        return RatingMatrix(
            self.matching(
                lookup_table(self.matching(users).select("business_id").distinct())
            )
        )

    def within_reach(self, users: DataFrame, min_common: int) -> "RatingMatrix":
        """Like `around`, but may prune users who cannot share `min_common` businesses with any of `users`.

        Anyone who shares that many with a user has rated one outside the user's `min_common - 1` most popular. This
        prefix filter keeps a small batch of writes from shuffling all raters of a hot business that a writer rated.
        """
        neighborhood = self.around(users).materialized()
        rater_count = approx_rater_count("place")
        hot_rating_count = F.sum(
            F.when(rater_count > HOT_KEY_THRESHOLD.of(users), rater_count)
        )
        if not neighborhood.places.agg(
            hot_rating_count >= _DENSE_FRACTION * F.sum(rater_count)
        ).first()[0]:
            return neighborhood
        user_ratings = materialize(
            neighborhood.matching(users).join(neighborhood.places, "business_id")
        )
        most_popular = top_k(
            user_ratings, ["user_id"], [F.desc("place")], min_common - 1
        )
        prefix_businesses = (
            user_ratings.join(most_popular, RATING_KEY, "left_anti")
            .select("business_id")
            .distinct()
        )
        candidate_users = get_distinct_users(
            neighborhood.matching(lookup_table(prefix_businesses))
        )
        return RatingMatrix(
            materialize(filter_by_keys(neighborhood.ratings, candidate_users))
        )

    def _business_counts(self) -> DataFrame:
        return self.ratings.groupBy("business_id").count()

    def _user_counts(self) -> DataFrame:
        return self.ratings.groupBy("user_id").count()


class SampledMatrix(RatingMatrix):
    """A rating matrix that estimates both statistics from a `1 / one_in` sample, avoiding two full shuffles.

    Results are unchanged, but work is partitioned less evenly, and a history somewhat above `LONG_HISTORY_THRESHOLD`
    may be collected into one row. `businesses` holds distinct ids and must include every rated business.
    """

    def __init__(self, ratings: DataFrame, businesses: DataFrame, one_in: int):
        super().__init__(ratings)
        self._businesses = businesses
        self._one_in = one_in

    def _business_counts(self) -> DataFrame:
        counts = estimated_counts(self.ratings, "business_id", self._one_in)
        return self._businesses.join(counts, "business_id", "left").fillna({"count": 1})

    def _user_counts(self) -> DataFrame:
        return estimated_counts(self.ratings, "user_id", self._one_in)


class SortedMatrix(RatingMatrix):
    """A rating matrix in which the `serial_number` of each `place` follows `business_id` order."""

    def _business_counts(self) -> DataFrame:
        return super()._business_counts().orderBy("business_id")


def serial_number(place: Column) -> Column:
    """Return the `place` key with its popularity bits masked out."""
    return place.bitwiseAND((1 << _LEVEL_SHIFT) - 1)


def approx_rater_count(place: Column | str) -> Column:
    """Decode a business's rating count from its `place` key, underestimating by up to about 20%."""
    return F.pow(2.0, F.shiftright(place, _LEVEL_SHIFT) / _LEVELS_PER_DOUBLING)
