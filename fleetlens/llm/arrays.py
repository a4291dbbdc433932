"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = bounds_of(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def stable_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return stable lexicographic sort indices for integer columns, each with a value range below 2**63.

    Sorting values is several times faster than sorting indices, so this uses a radix sort. Each digit packs as many
    key bits as fit into a 64-bit word above the row index.
    """
    row_indices = np.arange(len(columns[0]), dtype=np.uint64)
    digits = []
    row_bits = len(row_indices).bit_length()
    used_bits = 64
    for column in reversed(columns if len(row_indices) else []):
        values = (column - column.min()).astype(np.uint64)
        remaining_bits = int(values.max()).bit_length()
        while remaining_bits > 0:
            if used_bits == 64:
                digits.append(np.zeros_like(row_indices))
                used_bits = row_bits
            digits[-1] |= values << np.uint64(used_bits)
            packed_bits = min(remaining_bits, 64 - used_bits)
            remaining_bits = remaining_bits - packed_bits
            used_bits = used_bits + packed_bits
            values = values >> np.uint64(packed_bits) if remaining_bits else values
    order = row_indices.view(np.int64)
    for digit_index, digit in enumerate(digits):
        keys = digit[order] if digit_index else digit
        keys |= row_indices
        keys.sort()
        keys &= np.uint64((1 << row_bits) - 1)
        order = order[keys.view(np.int64)] if digit_index else keys.view(np.int64)
    return order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit keys and each input key's index into them."""
    relative_keys = (keys - keys.min(initial=np.iinfo(keys.dtype).max)).view(np.uint64)
    # The high bits almost always determine the order; a stable sort fixes the few remaining keys in linear time.
    excess_bits = max(
        int(relative_keys.max(initial=0)).bit_length() + len(keys).bit_length() - 64, 0
    )
    order = stable_argsort(relative_keys >> np.uint64(excess_bits))
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        order = order[fixup_order]
        sorted_keys = sorted_keys[fixup_order]
    is_run_start = mark_run_starts(sorted_keys)
    return sorted_keys[is_run_start], restore_order(
        np.cumsum(is_run_start, dtype=np.int32) - 1, order
    )


def restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Restore `values` to the original row order by inverting the permutation `order`."""
    restored = np.empty_like(values)
    restored[order] = values
    return restored


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent intervals within each group. `groups` and `starts` must both be ascending."""
    running_max_end = np.maximum.accumulate(ends)
    is_run_start = mark_run_starts(groups)
    is_run_start[1:] |= starts[1:] > running_max_end[:-1]
    return (
        starts[is_run_start],
        running_max_end[np.roll(is_run_start, -1)],
        groups[is_run_start],
    )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the offsets of each list."""
    return numbers(pc.list_flatten(lists)), bounds_of(
        numbers(pc.list_value_length(lists).fill_null(0))
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and the offsets of each string."""
    texts = to_contiguous_array(texts).cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` of any item size. Inverse of `to_byte_buffer`."""
    offset_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(data)]
    )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte ranges from the strings. Each range must lie within a single string."""
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return to_binary_array(
        data[keep_mask],
        offsets - bounds_of(ends - starts)[np.searchsorted(starts, offsets)],
    )


def group_structs_by_row(
    row_indices: np.ndarray, row_count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group `fields` into one list of structs per row. `row_indices` must be ascending."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        structs, np.searchsorted(row_indices, np.arange(row_count + 1))
    )


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about `target_bytes` each to limit task memory. Strings are never split."""
    # Add a fixed per-row overhead so slices of empty strings are bounded too.
    starts = bounds_of(numbers(pc.binary_length(texts)).astype(np.int64) + 16)[:-1]
    split_points = [
        *np.flatnonzero(mark_run_starts(starts // target_bytes)).tolist(),
        len(texts),
    ]
    return map(slice, split_points, split_points[1:])
