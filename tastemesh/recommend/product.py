"""Scores from many high-volume neighbours, computed as a tiled product of a weight matrix and a rating matrix.

Users with dozens of high-volume neighbours, each weighted differently, cannot share a list. Their scores need one
multiplication per user, neighbour and business, but those rows never have to be materialized. Requests with similar
neighbours are grouped into blocks, and each neighbour's rating vector is split into chunks. Each block is joined to its
neighbours' chunks in tiles of bounded size, which multiply dense matrices and keep only each request's top cells.

Pruning is exact because a tile accounts for all other score contributions. A candidate that has other terms, or is
already seen, is *pinned*: its cell is always kept and does not count towards the top k. Contributions that shared lists
will add later are passed in as a *bonus*.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemesh.operators.joins import lookup_table, union_all
from tastemesh.recommend.demand import CANDIDATE_KEY, LIST_KEY, REQUEST_KEY
from tastemesh.recommend.tile import CELL_SCHEMA, EXCLUDED, CellSelection, Tile
from tastemesh.session import run_concurrently, materialize
from tastemesh.settings import (
    BLOCK_LINKS,
    TILE_RATINGS,
    TILE_ROWS,
    get_shuffle_partition_count,
)

# Slots reserved per request in addition to its links, which caps the number of requests in a block.
_SLOT_PADDING = 15
_BLOCK_KEY = [*LIST_KEY, "block"]
_SPAN_COLUMNS = ["since", "until", "units"]


@dataclass(frozen=True)
class Bonus:
    """Score units that are added to candidates later, and that top-k pruning must therefore account for."""

    marks: DataFrame
    spans: DataFrame | None = None
    followers: DataFrame | None = None

    @classmethod
    def by_span(cls, marks: DataFrame, spans: DataFrame) -> "Bonus":
        """Build a bonus from per-user or per-request ranges.

        Each business has a positive `mark`, and gains the `units` of every `since, until` range that contains it.
        """
        return cls(marks, spans=spans)

    @classmethod
    def by_list(cls, entries: DataFrame, followers: DataFrame) -> "Bonus":
        """Build a bonus from the `units` of list entries. Each request may follow at most one list."""
        return cls(
            entries.select(*LIST_KEY, "business_id", (-F.col("units")).alias("mark")),
            followers=followers,
        )


@dataclass(frozen=True)
class RatingProduct:
    """A lazily evaluated product of neighbour weights and neighbour ratings.

    links: `user_id, category, neighbor_id, weight, length`, where `length` is the neighbour's rating count in the category
    ratings: `neighbor_id, category, business_id, rating`
    terms: expressions for a cell's contribution to a candidate, over `units`, `neighbor_count` and `rating_sum`
    """

    links: DataFrame
    ratings: DataFrame
    terms: dict[str, Column]

    def best_terms(
        self,
        requests: DataFrame,
        pinned: DataFrame,
        tie_break: DataFrame | None,
        bonus: Bonus | None,
    ) -> DataFrame:
        """Return the terms of the `pinned` candidates, and of enough others to cover each request's top `depth`.

        Ties are broken by the columns of `tie_break` (or by mean rating if it is None), then by id. With a bonus, all
        negative terms are kept, since dropping one would overestimate its candidate's score.
        """
        selection = CellSelection(by_mean=tie_break is None, losses=bonus is not None)
        return self._as_terms(
            self._cells(requests, pinned, selection, tie_break, bonus)
        )

    def all_terms(self, requests: DataFrame) -> DataFrame:
        """Return one term per request and business rated by any of the request's neighbours."""
        return self._as_terms(
            self._cells(
                requests.withColumn("depth", F.lit(2**31 - 1)), None, CellSelection()
            )
        )

    def counts(self, requests: DataFrame, pinned: DataFrame) -> DataFrame:
        """Return partial counts of unpinned businesses that have a term. Sum `candidates` per request for the total."""
        cells = self._cells(
            requests.withColumn("depth", F.lit(0)), pinned, CellSelection(tally=True)
        )
        return cells.where(F.col("column") == EXCLUDED).select(
            *REQUEST_KEY, F.col("neighbor_count").alias("candidates")
        )

    def _as_terms(self, cells: DataFrame) -> DataFrame:
        return cells.select(
            *CANDIDATE_KEY, *(term.alias(name) for name, term in self.terms.items())
        )

    def _cells(
        self,
        requests: DataFrame,
        pinned: DataFrame | None,
        selection: CellSelection,
        tie_break: DataFrame | None = None,
        bonus: Bonus | None = None,
    ) -> DataFrame:
        spark, links = requests.sparkSession, self.links.withColumn(
            "list_id", F.lit("")
        )
        if bonus and bonus.followers is not None:
            links = self.links.join(
                bonus.followers.select(*REQUEST_KEY, "list_id"), REQUEST_KEY, "left"
            ).fillna({"list_id": ""})
        entries = self.ratings.join(
            links.select(*LIST_KEY, "neighbor_id").distinct(),
            ["neighbor_id", "category"],
        )
        slots, column_index = run_concurrently(
            spark,
            lambda: _assign_slots(links, requests),
            lambda: _columns(entries, tie_break, bonus),
        )

        block_neighbors = (
            slots.select(*_BLOCK_KEY, F.inline("links"))
            .select(*_BLOCK_KEY, "neighbor_id", "length")
            .distinct()
        )
        slot_keys = slots.select("user_id", *_BLOCK_KEY, "seat")
        pinned = (
            slot_keys.limit(0).select(*REQUEST_KEY, F.lit("").alias("business_id"))
            if pinned is None
            else pinned
        )
        pinned = materialize(
            pinned.select(CANDIDATE_KEY)
            .join(slot_keys, REQUEST_KEY)
            .distinct()
            .join(column_index, [*LIST_KEY, "business_id"])
        )
        lengths_by_block = union_all(
            block_neighbors, pinned.select(*_BLOCK_KEY, F.lit(1).alias("length"))
        ).groupBy(*_BLOCK_KEY)
        tile_counts = lookup_table(
            lengths_by_block.agg(
                F.ceil(F.sum("length") / TILE_RATINGS.of(requests)).alias("tiles")
            )
        )

        chunk_id = F.expr(f"column div {TILE_ROWS.of(requests)}").alias("strip")
        chunks = entries.join(column_index, [*LIST_KEY, "business_id"]).groupBy(
            *LIST_KEY, "neighbor_id", chunk_id
        )
        chunks = chunks.agg(
            F.collect_list(F.struct("column", "rating", "mark")).alias("entries")
        )
        spans = slot_keys.limit(0).withColumns(
            {name: F.lit(0).cast("long") for name in _SPAN_COLUMNS}
        )
        if bonus and bonus.spans is not None:
            spans = slot_keys.join(
                bonus.spans,
                [name for name in REQUEST_KEY if name in bonus.spans.columns],
            )

        def assign_to_tile(
            df: DataFrame, tile: Column, struct_name: str, *fields: str
        ) -> DataFrame:
            return df.select(
                *_BLOCK_KEY, tile.alias("tile"), F.struct(*fields).alias(struct_name)
            )

        def multiply_tile(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return Tile(batches, selection).cells()

        all_tiles = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
        block_chunks = chunks.join(
            lookup_table(block_neighbors.join(tile_counts, _BLOCK_KEY)),
            [*LIST_KEY, "neighbor_id"],
        )
        tile_rows = union_all(
            assign_to_tile(
                slots.join(tile_counts, _BLOCK_KEY),
                all_tiles,
                "wish",
                "seat",
                *REQUEST_KEY,
                "depth",
                "links",
            ),
            assign_to_tile(
                block_chunks,
                F.col("strip") % F.col("tiles"),
                "piece",
                "neighbor_id",
                "entries",
            ),
            assign_to_tile(
                pinned.join(tile_counts, _BLOCK_KEY),
                chunk_id % F.col("tiles"),
                "named",
                "seat",
                "column",
            ),
            assign_to_tile(
                spans.join(tile_counts, _BLOCK_KEY),
                all_tiles,
                "span",
                "seat",
                *_SPAN_COLUMNS,
            ),
        )
        tiles = tile_rows.repartition(
            get_shuffle_partition_count(tile_rows), *_BLOCK_KEY, "tile"
        ).groupBy(*_BLOCK_KEY, "tile")
        return tiles.applyInArrow(multiply_tile, CELL_SCHEMA).join(
            column_index.select("column", "business_id"), "column", "left"
        )


def _assign_slots(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request with its `links`, a slot number (`seat`) and a `block`.

    Requests that share their highest-volume neighbour get adjacent slots. Numbering one row per link and keeping only
    the first makes the slot number a running count of links without a window function.
    """
    request_links = links.groupBy(*REQUEST_KEY, "list_id").agg(
        F.collect_list(F.struct("neighbor_id", "weight", "length")).alias("links"),
        F.max(F.struct("length", "neighbor_id")).alias("longest"),
    )
    sorted_requests = request_links.join(requests, REQUEST_KEY).orderBy(
        *LIST_KEY, "longest", "user_id"
    )
    exploded = sorted_requests.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.size("links") + _SLOT_PADDING))
    )
    slots = (
        exploded.withColumn("seat", F.monotonically_increasing_id())
        .where("step = 1")
        .drop("step", "longest")
    )
    return materialize(slots).withColumn(
        "block", F.expr(f"seat div {BLOCK_LINKS.of(links)}")
    )


def _columns(
    entries: DataFrame, tie_break: DataFrame | None, bonus: Bonus | None
) -> DataFrame:
    """Return each list's businesses with their `mark` and a matrix `column` index that increases in tie-break order."""
    businesses = entries.select(*LIST_KEY, "business_id").distinct()
    order = []
    if tie_break is not None:
        businesses = businesses.join(tie_break, "business_id")
        order = [F.desc(name) for name in tie_break.columns if name != "business_id"]
    if bonus:
        businesses = businesses.join(
            bonus.marks,
            [name for name in bonus.marks.columns if name != "mark"],
            "left",
        )
    mark = (F.zeroifnull("mark") if bonus else F.lit(0)).cast("long").alias("mark")
    sorted_businesses = businesses.orderBy(*LIST_KEY, *order, "business_id")
    return lookup_table(
        sorted_businesses.select(
            *LIST_KEY,
            "business_id",
            mark,
            F.monotonically_increasing_id().alias("column"),
        )
    )
