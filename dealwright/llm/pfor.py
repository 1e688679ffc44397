"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., ICDE 2006).

Values are encoded in blocks of 128; the last block is padded with its last value. Each value is stored as a delta
from the block's minimum, bit-packed at the width required by a given percentile of the block. The remaining high
bits of outliers are stored in the block's exception list. All numbers are little-endian:

    4 bytes             the minimum
    1 byte              w, the bit width
    1 byte              n, the number of exceptions
    1 byte              b, the bytes per exception
    16 * w bytes        the low w bits of each of the 128 deltas
    n * (1 + b) bytes   each exception's position in the block, followed by its remaining high bits

Given the block offsets, any block can be decoded independently.
"""

import math

import numpy as np

from dealwright.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 128
HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)
DEFAULT_PERCENTILE = 90.0


def encode(
    values: np.ndarray, percentile: float = DEFAULT_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the encoded bytes and the byte offset of each block."""
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % BLOCK_SIZE)])
    blocks = padded.astype("<u4").reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    deltas = blocks - minimum[:, None]
    width = _bit_length(
        sorted_blocks[:, math.ceil(BLOCK_SIZE * percentile / 100) - 1] - minimum
    )
    block_indices, positions = np.nonzero(
        deltas > ((1 << width) - 1).astype(np.uint32)[:, None]
    )

    header = np.empty(len(blocks), HEADER_DTYPE)
    header["minimum"], header["width"] = minimum, width
    header["exceptions"] = exception_counts = np.bincount(
        block_indices, minlength=len(blocks)
    )
    header["high_bytes"] = high_bytes = (
        _bit_length(sorted_blocks[:, -1] - minimum) - width + 7
    ) // 8
    offsets = lengths_to_offsets(
        HEADER_DTYPE.itemsize
        + width * BLOCK_SIZE // 8
        + exception_counts * (1 + high_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    block_offsets = offsets[:-1]
    _sliding_windows(data, HEADER_DTYPE.itemsize)[block_offsets] = header.view(
        np.uint8
    ).reshape(-1, HEADER_DTYPE.itemsize)

    for bits in np.unique(width[width > 0]):
        mask = width == bits
        _sliding_windows(data, bits * BLOCK_SIZE // 8)[
            block_offsets[mask] + HEADER_DTYPE.itemsize
        ] = _pack_bits(deltas[mask], bits)

    exception_offsets = _locate_exceptions(header, block_offsets)[1]
    high_bits = deltas[block_indices, positions] >> width[block_indices]
    data[exception_offsets] = positions
    for byte in range(high_bytes.max(initial=0)):
        has_byte = byte < high_bytes[block_indices]
        data[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return data, block_offsets


def decode(data: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks at the given byte offsets in `data`, returning 128 values per block."""
    block_offsets = block_offsets.astype(np.int64)
    header = _sliding_windows(data, HEADER_DTYPE.itemsize)[block_offsets].view(
        HEADER_DTYPE
    )[:, 0]
    width = header["width"].astype(np.int64)
    deltas = np.zeros((len(block_offsets), BLOCK_SIZE), "<u4")
    for bits in np.unique(width[width > 0]):
        mask = width == bits
        deltas[mask] = _unpack_bits(
            _sliding_windows(data, bits * BLOCK_SIZE // 8)[
                block_offsets[mask] + HEADER_DTYPE.itemsize
            ],
            bits,
        )

    block_indices, exception_offsets = _locate_exceptions(header, block_offsets)
    high_bits = np.zeros(len(exception_offsets), np.int64)
    for byte in range(header["high_bytes"].max(initial=0)):
        has_byte = byte < header["high_bytes"][block_indices]
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(np.int64) << 8 * byte
        )
    deltas[block_indices, data[exception_offsets]] |= (
        high_bits << width[block_indices]
    ).astype(np.uint32)
    return (deltas + header["minimum"][:, None]).ravel()


def decode_range(
    data: np.ndarray, block_offsets: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Return the values in the index range [`start`, `stop`), decoding only the blocks that contain them."""
    values = decode(
        data, block_offsets[start // BLOCK_SIZE : math.ceil(stop / BLOCK_SIZE)]
    )
    return values[start % BLOCK_SIZE :][: stop - start]


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row i is the `length` bytes starting at offset i."""
    return np.ndarray(
        (max(len(data) - length + 1, 0), length), np.uint8, data, strides=(1, 1)
    )


def _locate_exceptions(
    header: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception entry."""
    width, counts, high_bytes = (
        header[field].astype(np.int64)
        for field in ("width", "exceptions", "high_bytes")
    )
    block_indices = np.repeat(np.arange(len(header)), counts)
    list_offsets = block_offsets + HEADER_DTYPE.itemsize + width * BLOCK_SIZE // 8
    return block_indices, list_offsets[block_indices] + concat_ranges(
        np.zeros_like(counts), counts
    ) * (1 + high_bytes[block_indices])


def _pack_bits(blocks: np.ndarray, bits: int) -> np.ndarray:
    """Pack the low `bits` bits of each value contiguously. Every 64 values fill exactly `bits` 64-bit words."""
    lanes = blocks.reshape(-1, 64).T.astype("<u8", order="C") & np.uint64(
        (1 << bits) - 1
    )
    words = np.zeros((bits, lanes.shape[1]), "<u8")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * int(bits), 64)
        words[word] |= values << shift
        if shift + bits > 64:
            words[word + 1] |= values >> 64 - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, bits: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u8").reshape(-1, bits).T)
    lanes = np.empty((64, words.shape[1]), "<u8")
    for lane in range(64):
        word, shift = divmod(lane * int(bits), 64)
        lanes[lane] = words[word] >> shift
        if shift + bits > 64:
            lanes[lane] |= words[word + 1] << 64 - shift
    return (lanes & np.uint64((1 << bits) - 1)).astype("<u4").T.reshape(-1, BLOCK_SIZE)
