"""Small helpers for the NumPy and Arrow arrays that tasks work on."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces begins, and where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """`start, start + 1, ... start + size - 1` for each start, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def iter_balanced_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Cut consecutive pieces into even groups, each within `size` but for its last piece."""
    pieces = len(bounds) - 1
    groups = -(-int(bounds[-1] - bounds[0]) // size)
    cuts = np.searchsorted(bounds, np.linspace(bounds[0], bounds[-1], groups + 1)[1:-1])
    return (
        slice(start, stop)
        for start, stop in pairwise(sorted({0, *cuts.tolist(), pieces}))
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def intervals_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` places, whether it lies in one of the half-open intervals."""
    changes = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(changes[:size]) > 0


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and stops of the runs of true flags. No run crosses one of `bounds`."""
    continues = np.zeros(len(flags) + 1, bool)
    continues[1:-1] = flags[1:] & flags[:-1]
    continues[bounds] = False
    return (
        np.flatnonzero(flags & ~continues[:-1]),
        np.flatnonzero(flags & ~continues[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def pack(values: np.ndarray) -> bytes:
    """Compress integers. Bytes of equal weight are stored together, so small values cost little."""
    planes = (
        np.ascontiguousarray(values.astype("<i8", copy=False))
        .reshape(-1, 1)
        .view(np.uint8)
        .T
    )
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """The integers that `pack` was given, flat and as `int64`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    values = np.empty((planes.shape[1], 8), np.uint8)
    for weight, plane in enumerate(planes):
        values[:, weight] = plane
    return values.view("<i8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """`pack` for ascending unsigned keys, of which it stores the gaps."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed).view(np.uint64))


def unpack_string_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, not copied, and each value's bounds."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    is_large = strings.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = strings.buffers()
    count = strings.offset + len(strings) + 1
    bounds = np.frombuffer(offsets, np.int64 if is_large else np.int32, count)[
        strings.offset :
    ]
    content = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return content, (bounds - bounds[0]).astype(np.int64)


def build_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The inverse of `string_parts`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists, and each list's bounds. A null list has no elements."""
    return lists.flatten(), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    elements: pa.Array | np.ndarray, bounds: np.ndarray | None = None
) -> pa.ListArray:
    """The inverse of `list_parts`. Without `bounds`, there is a single list."""
    offsets = np.array([0, len(elements)] if bounds is None else bounds, np.int32)
    return pa.ListArray.from_arrays(offsets, elements)
