"""Helpers for the numpy work inside tasks, where the values of many rows lie in one flat array."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 * 1024
_ROW_OVERHEAD = 64

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Ragged(NamedTuple):
    """Rows of different lengths: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """The bytes of a string or binary column; null is empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array, null: int = 0) -> "Ragged":
        """The numbers of a list column. A null list is empty, and a null element takes the given value."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(column.flatten().fill_null(null).to_numpy(), lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """The row that holds each of the positions in `values`."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return self.of_lengths(
            self.values[concat_ranges(self.offsets[rows], lengths)], lengths
        )

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the values that `keep` marks."""
        positions = np.flatnonzero(keep)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        filled = self.lengths > 0
        totals = np.zeros(len(filled), dtype)
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[:-1][filled], dtype=dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`arange(start, start + length)` for every start and length, joined."""
    ends = np.cumsum(lengths, dtype=np.int64)
    joined = np.repeat(starts - (ends - lengths), lengths)
    joined += np.arange(len(joined))
    return joined


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks the first element, and each one that differs from its predecessor in any key."""
    marks = np.zeros(len(keys[0]), bool)
    marks[:1] = True
    for key in keys:
        marks[1:] |= key[1:] != key[:-1]
    return marks


def sliding_words64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """For each position, the eight bytes from there on as one number. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the constants of the SplitMix64 generator."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def to_varints(numbers: Ragged) -> Ragged:
    """Rows of non-negative 32-bit numbers as bytes of seven bits. The eighth says that the number goes on."""
    values = numbers.values
    widths = sum(
        (values >> shift > 0 for shift in range(7, 32, 7)),
        start=np.ones(len(values), np.uint8),
    )
    ends = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
    data = np.empty(ends[-1], np.uint8)
    data[ends[1:] - 1] = values & 0x7F
    for place in range(1, widths.max(initial=1)):
        wide = np.flatnonzero(widths > place)
        data[ends[wide + 1] - 1 - place] = values[wide] >> 7 * place & 0x7F | 0x80
    return Ragged(data, ends[numbers.offsets])


def from_varints(packed: Ragged) -> Ragged:
    """The numbers that `to_varints` was given."""
    lasts = np.flatnonzero(packed.values < 0x80)
    values = packed.values[lasts].astype(np.int32)
    widths = np.diff(lasts, prepend=-1)
    for place in range(1, widths.max(initial=1)):
        wide = np.flatnonzero(widths > place)
        values[wide] |= (packed.values[lasts[wide] - place] & 0x7F).astype(
            np.int32
        ) << 7 * place
    return Ragged(values, np.searchsorted(lasts, packed.offsets))


def releasing_memory(
    work: BatchFunction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Do a task's work, and then return Arrow's spare memory, which an idle worker would otherwise hold on to."""
    yield from work(batches)
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most `budget` bytes or list elements of `column`, plus one row."""
    for batch in batches:
        cuts = np.flatnonzero(
            run_start_mask(np.cumsum(_row_sizes(batch[column])) // budget)
        )
        for start, rows in zip(cuts, np.diff(cuts, append=len(batch))):
            yield batch.slice(start, rows)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut and join batches so that each holds about `budget`, for work that pays off only on enough rows at once."""
    pending, size = [], 0
    for batch in split_batches(batches, column, budget // 4):
        pending.append(batch)
        size += _row_sizes(batch[column]).sum()
        if size >= budget:
            yield pa.concat_batches(pending)
            pending, size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def group_start_mask(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Marks the first row of each group in a batch that is sorted by the numeric `keys`."""
    return run_start_mask(*(batch[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Move the borders of sorted batches so that none runs through a group. The caller bounds the groups."""
    unfinished = []
    for batch in batches:
        batch = pa.concat_batches([*unfinished, batch])
        last = np.flatnonzero(group_start_mask(batch, keys)).max(initial=0)
        if last:
            yield batch.slice(0, last)
        unfinished = [batch.slice(last)]
    yield from filter(len, unfinished)


def _row_sizes(column: pa.Array) -> np.ndarray:
    length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    return length(column).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
