"""Short surrogate keys for user and business ids.

The original ids are long and incompressible, and a large job shuffles each one hundreds of times. A surrogate key
encodes the id's sorted position in a few characters, so it preserves sort order and tie-breaking.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import lookup_table, union_all
from tastemesh.operators.ranking import add_row_number
from tastemesh.schemas import RATING_KEY
from tastemesh.session import run_concurrently, materialize, materialize_result


@dataclass(frozen=True)
class ShortIds:
    """Holds `long, short` mapping tables for `user_id` and `business_id`. If `tables` is empty, ids are unchanged."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, *dfs: DataFrame) -> "ShortIds":
        """Build surrogate keys for all ids in the given DataFrames."""

        def build_mapping(id_type: str) -> DataFrame:
            ids = union_all(
                *(df.select(id_type) for df in dfs if id_type in df.columns)
            ).toDF("long")
            digits = F.conv("number", 10, 36)
            short_id = F.concat(F.hex(F.length(digits)), digits).alias("short")
            return materialize_result(
                lambda: add_row_number(
                    ids.dropna().distinct(), ["long"], "number"
                ).select("long", short_id),
                lookup_table,
            )

        tables = run_concurrently(
            dfs[0].sparkSession,
            *(partial(build_mapping, id_type) for id_type in RATING_KEY)
        )
        return cls(dict(zip(RATING_KEY, tables, strict=True)))

    def __bool__(self) -> bool:
        return bool(self.tables)

    def shorten(self, df: DataFrame, **id_types: str) -> DataFrame:
        """Replace ids with surrogate keys and materialize the result. `id_types` maps extra columns to their id type.

        Columns are encoded one at a time, so only one shuffle of the data is on disk at once.
        """
        if not self:
            return df
        id_types = {id_type: id_type for id_type in reversed(RATING_KEY)} | id_types

        def encode_columns() -> DataFrame:
            encoded = df
            for index, column in enumerate(
                name for name in id_types if name in df.columns
            ):
                encoded = materialize(encoded) if index else encoded
                encoded = self._translated(
                    encoded, {column: id_types[column]}, "long", "short"
                )
            return encoded

        return materialize_result(encode_columns)

    def restore(self, df: DataFrame) -> DataFrame:
        """Restore the original ids. The input is materialized first to release its upstream shuffle files."""
        if not self:
            return df
        return self._translated(
            materialize(df),
            {id_type: id_type for id_type in RATING_KEY},
            "short",
            "long",
        )

    def _translated(
        self, df: DataFrame, id_types: dict[str, str], source_col: str, target_col: str
    ) -> DataFrame:
        for column, id_type in id_types.items():
            if column in df.columns:
                mapping = (
                    self.tables[id_type]
                    .select(source_col, target_col)
                    .toDF(column, "_translated")
                )
                df = (
                    df.join(mapping, column, "left")
                    .withColumn(column, F.col("_translated"))
                    .select(df.columns)
                )
        return df
