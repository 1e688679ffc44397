"""NumPy helpers for use inside tasks.

Many short lists are held as one flat array plus `bounds`: list i is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive lists with these lengths."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    places = np.repeat(starts - bounds[:-1], lengths)
    places += np.arange(bounds[-1])
    return places


def count_remaining(bounds: np.ndarray) -> np.ndarray:
    """For each value, how many values its list has from there on, itself included."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])


def take_lists(
    values: np.ndarray, bounds: np.ndarray, chosen: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of the chosen lists."""
    lengths = np.diff(bounds)[chosen]
    return values[concat_ranges(bounds[chosen], lengths)], lengths_to_offsets(lengths)


def sum_lists(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """The sum of each list, whose values may be rows of a matrix; zero for an empty list."""
    filled = bounds[:-1] < bounds[1:]
    sums = np.zeros((len(filled), *values.shape[1:]), dtype)
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs of neighbours that agree in all keys."""
    is_bound = np.ones(len(keys[0]) + 1, bool)
    is_bound[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_bound)


def iter_bounded_slices(bounds: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive groups of lists with at most `budget` values. A longer list is a group of its own."""
    first = 0
    while first < len(bounds) - 1:
        stop = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + budget, "right")) - 1
        )
        yield slice(first, stop)
        first = stop


def mix_hash64(numbers: np.ndarray) -> np.ndarray:
    """Scramble integers one-to-one into well-spread unsigned 64-bit hashes."""
    mixed = numbers.astype(np.uint64)
    for shift, factor in zip((30, 27), HASH_MULTIPLIERS, strict=True):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Log-odds as probabilities, without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each list as one Arrow binary value that holds the bytes of its numbers."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array, dtype: str | type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds of an Arrow string or binary array without nulls, read as lists of numbers."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
