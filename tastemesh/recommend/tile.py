"""One tile of a `RatingProduct`: multiplies dense weight and rating matrices and emits only the selected cells.

Each input row populates one of four struct columns:

    wish (a request): seat, user_id, category, depth, links (neighbor_id, weight)
    piece (a chunk of a rating vector): neighbor_id, entries (column, rating, mark)
    named (a pinned cell): seat, column
    span (a bonus range): seat, since, until, units
"""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

CELL_SCHEMA = "user_id string, category string, column long, units long, neighbor_count long, rating_sum long"

# Sentinel `column` value for a row whose `neighbor_count` holds the number of cells pruned for a request.
EXCLUDED = -1

_MAX_MATRIX_CELLS = 1 << 21
# Cost model: the approximate cost of an output cell in multiplications, and the overhead of a matrix in cells.
_PRODUCTS_PER_CELL = 16
_CELLS_PER_MATRIX = 1 << 16
_CELLS_PER_TERM = 4


class CellSelection(NamedTuple):
    """Which cells to keep. Each request gets its pinned cells plus the top `depth` others, by score and then column.

    by_mean: break ties by mean rating before column
    losses: also keep all cells with a negative score
    tally: count the pruned cells
    """

    by_mean: bool = False
    losses: bool = False
    tally: bool = False


class _GroupedArrays:
    """Integer columns sorted by a zero-based group index (`owner`), with CSR-style offsets for each group."""

    def __init__(
        self,
        owners: np.ndarray,
        count: int,
        rows: pa.StructArray,
        **extra_columns: np.ndarray
    ):
        order = np.argsort(owners, kind="stable")
        integer_fields = [
            field.name for field in rows.type if pa.types.is_integer(field.type)
        ]
        columns = (
            {name: rows.field(name).to_numpy() for name in integer_fields}
            | extra_columns
            | {"owner": owners}
        )
        self.columns = {
            name: values[order].astype(np.int64) for name, values in columns.items()
        }
        self.offsets = np.searchsorted(self.columns["owner"], np.arange(count + 1))

    def between(self, start: int, end: int, *names: str) -> list[np.ndarray]:
        return [
            self.columns[name][self.offsets[start] : self.offsets[end]]
            for name in names
        ]

    def of(self, owners: np.ndarray, *names: str) -> list[np.ndarray]:
        counts = self.offsets[owners + 1] - self.offsets[owners]
        indices = np.repeat(
            self.offsets[owners + 1] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        return [self.columns[name][indices] for name in names]


class Tile:
    def __init__(self, batches: Iterable[pa.RecordBatch], selection: CellSelection):
        table = pa.Table.from_batches(batches)
        requests, chunks, pinned, spans = (
            table[name].combine_chunks().drop_null()
            for name in ("wish", "piece", "named", "span")
        )
        self._selection = selection
        self._wishes = requests.sort(by="seat")
        slots, self._depths = (
            self._wishes.field(name).to_numpy() for name in ("seat", "depth")
        )
        self._named, self._spans = (
            _GroupedArrays(
                np.searchsorted(slots, array.field("seat").to_numpy()),
                len(slots),
                array,
            )
            for array in (pinned, spans)
        )

        neighbors = chunks.field("neighbor_id").dictionary_encode()
        entries = chunks.field("entries")
        owners = neighbors.indices.take(entries.value_parent_indices()).to_numpy()
        self._entries = _GroupedArrays(
            owners, len(neighbors.dictionary), entries.flatten()
        )

        links = self._wishes.field("links")
        neighbor_idx = pc.index_in(
            links.flatten().field("neighbor_id"), neighbors.dictionary
        )
        owners, tile_links = (
            array.filter(neighbor_idx.is_valid())
            for array in (links.value_parent_indices(), links.flatten())
        )
        self._links = _GroupedArrays(
            owners.to_numpy(),
            len(slots),
            tile_links,
            vector=neighbor_idx.drop_null().to_numpy(),
        )

    def cells(self) -> Iterator[pa.RecordBatch]:
        for selected_cells in self._multiplied(0, len(self._wishes)):
            request_idx, *values = np.concatenate(selected_cells, axis=1)
            keys = [
                self._wishes.field(name).take(request_idx)
                for name in ("user_id", "category")
            ]
            yield pa.record_batch(
                [*keys, *values], [field.split()[0] for field in CELL_SCHEMA.split(",")]
            )

    def _multiplied(self, start: int, end: int) -> Iterator[list[np.ndarray]]:
        """Multiply a range of requests by their neighbours' rating vectors, halving it if the matrices are too sparse."""
        request_idx, neighbor_idx, weights = self._links.between(
            start, end, "owner", "vector", "weight"
        )
        if not len(neighbor_idx):
            return
        neighbors = np.unique(neighbor_idx)
        rater_idx, columns, ratings, marks = self._entries.of(
            neighbors, "owner", "column", "rating", "mark"
        )
        columns, first_idx, column_idx = np.unique(
            columns, return_index=True, return_inverse=True
        )
        num_terms = np.diff(self._entries.offsets)[neighbor_idx].sum()
        dense_cost = (
            (end - start) * len(columns) * (1 + len(neighbors) / _PRODUCTS_PER_CELL)
        )
        if (
            end - start > 1
            and dense_cost > _CELLS_PER_TERM * num_terms + _CELLS_PER_MATRIX
        ):
            yield from self._multiplied(start, (start + end) // 2)
            yield from self._multiplied((start + end) // 2, end)
            return

        # Floating point is much faster, and is exact as long as no sum can reach 2**53.
        dtype = (
            np.float64
            if len(neighbors) * int(abs(weights).max()) * int(abs(ratings).max())
            < 2**53
            else np.int64
        )
        rater_idx, neighbor_idx = np.searchsorted(
            neighbors, rater_idx
        ), np.searchsorted(neighbors, neighbor_idx)
        width = min(len(columns), max(1, _MAX_MATRIX_CELLS // len(neighbors)))
        height = max(1, _MAX_MATRIX_CELLS // max(width, len(neighbors)))
        for col_start in range(0, len(columns), width):
            col_range = range(col_start, min(col_start + width, len(columns)))
            rating_matrix, rating_mask = (
                matrix.T
                for matrix in _to_dense(
                    column_idx,
                    col_range,
                    rater_idx,
                    len(neighbors),
                    ratings.astype(dtype),
                )
            )
            for row_start in range(start, end, height):
                row_range = range(row_start, min(row_start + height, end))
                weight_matrix, link_mask = _to_dense(
                    request_idx,
                    row_range,
                    neighbor_idx,
                    len(neighbors),
                    weights.astype(dtype),
                )
                sums = zip(
                    row_range,
                    weight_matrix @ rating_matrix,
                    link_mask @ rating_mask,
                    link_mask @ rating_matrix,
                )
                labels = (
                    columns[col_range.start : col_range.stop],
                    marks[first_idx[col_range.start : col_range.stop]],
                )
                yield [self._selected(request, row, *labels) for request, *row in sums]

    def _selected(
        self,
        request: int,
        sums: list[np.ndarray],
        columns: np.ndarray,
        marks: np.ndarray,
    ) -> np.ndarray:
        """Return one request's selected cells as five rows: request index, column, units, neighbour count, rating sum."""
        units, counts, rating_sums = sums
        units, (pinned_columns,) = units.astype(np.int64), self._named.between(
            request, request + 1, "column"
        )
        positions = np.searchsorted(columns, pinned_columns) % len(columns)
        is_pinned = (units < 0) & self._selection.losses
        is_pinned[positions[columns[positions] == pinned_columns]] = True

        unpinned = np.flatnonzero((counts > 0) & ~is_pinned)
        above_cutoff, tied = _split_top_k(
            self._depths[request],
            unpinned,
            (units + self._bonus(request, marks))[unpinned],
        )
        if self._selection.by_mean:
            above_by_mean, tied = _split_top_k(
                self._depths[request] - len(above_cutoff),
                tied,
                rating_sums[tied] / counts[tied],
            )
            above_cutoff = np.concatenate([above_cutoff, above_by_mean])
        top_cells = np.concatenate(
            [above_cutoff, tied[: self._depths[request] - len(above_cutoff)]]
        )

        selected = np.concatenate([np.flatnonzero((counts > 0) & is_pinned), top_cells])
        fields = [
            np.full(len(selected), request),
            columns[selected],
            units[selected],
            counts[selected],
            rating_sums[selected],
        ]
        cells = np.stack([field.astype(np.int64) for field in fields])
        pruned_count_cell = [request, EXCLUDED, 0, len(unpinned) - len(top_cells), 0]
        return (
            np.column_stack([cells, pruned_count_cell])
            if self._selection.tally
            else cells
        )

    def _bonus(self, request: int, marks: np.ndarray) -> np.ndarray | int:
        """Return the bonus for each mark.

        A negative mark encodes its bonus directly, negated. Any other mark gets the total units of the request's spans
        that contain it.
        """
        since, until, units = self._spans.between(
            request, request + 1, "since", "until", "units"
        )
        if not len(units):
            return -np.minimum(marks, 0)
        boundaries = np.concatenate([since, until])
        order = np.argsort(boundaries)
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.concatenate([units, -units])[order])]
        )
        return prefix_sums[np.searchsorted(boundaries[order], marks, side="right")]


def _to_dense(
    rows: np.ndarray,
    row_range: range,
    columns: np.ndarray,
    width: int,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in `row_range` of a sparse (COO) matrix as a dense matrix, along with a 0/1 mask of its entries."""
    in_range = np.flatnonzero((rows >= row_range.start) & (rows < row_range.stop))
    coords = rows[in_range] - row_range.start, columns[in_range]
    matrix, mask = np.zeros((2, len(row_range), width), values.dtype)
    matrix[coords], mask[coords] = values[in_range], 1
    return matrix, mask


def _split_top_k(
    k: int, cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cells guaranteed to be in the top `k` by value, and the cells tied at the cutoff."""
    if not 0 < k < len(cells):
        return cells[:k], cells[:0]
    cutoff = np.partition(values, -k)[-k]
    return cells[values > cutoff], cells[values == cutoff]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
