"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Heman, Nes and Boncz, 2006).

A block holds ``BLOCK_IDS`` values, little-endian throughout:

    header      the block's minimum (4 bytes), the bit width, the number of exceptions, the bytes per patch
    packed      the low ``width`` bits of each value's offset from the minimum, least significant bit first
    exceptions  for each value that needs more bits: its index in the block (1 byte) and the remaining high bits
"""

import math

import numpy as np

from flowlens.llm.batches import lengths_to_offsets

BLOCK_IDS = 256

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_IDS // 8
_WORD_BITS = 32


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Returns the encoded bytes and each block's start offset. The last block is padded with its last value.

    Args:
        percentile: The minimum percentage of a block's values that must fit its bit width, in the range (0, 100].
    """
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_IDS), "edge"
    ).reshape(-1, BLOCK_IDS)
    headers = np.zeros(len(blocks), _HEADER)
    headers["minimum"] = blocks.min(axis=1)
    residuals = blocks - headers["minimum"][:, None]
    headers["width"] = _bit_length(
        np.sort(residuals, axis=1)[:, math.ceil(percentile / 100 * BLOCK_IDS) - 1]
    )
    high_bits = residuals >> headers["width"][:, None]
    headers["exceptions"] = np.count_nonzero(high_bits, axis=1)
    headers["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8

    packed_bytes, record_bytes = _part_sizes(headers)
    block_offsets = lengths_to_offsets(
        _HEADER.itemsize + packed_bytes + headers["exceptions"] * record_bytes
    )
    data = np.zeros(block_offsets[-1], np.uint8)
    starts = block_offsets[:-1]
    _sliding_byte_windows(data, _HEADER.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width, indices in _group_indices_by_value(headers["width"]):
        _sliding_byte_windows(data, width * _BYTES_PER_BIT)[
            starts[indices] + _HEADER.itemsize
        ] = _pack(residuals[indices], width)
    block_indices, positions = np.nonzero(high_bits)
    records = (
        (
            high_bits[block_indices, positions].astype("<u8") << 8
            | positions.astype("<u8")
        )
        .view(np.uint8)
        .reshape(-1, 8)
    )
    record_starts = _exception_offsets(headers, starts, block_indices)
    for size, indices in _group_indices_by_value(record_bytes[block_indices]):
        _sliding_byte_windows(data, size)[record_starts[indices]] = records[
            indices, :size
        ]
    return data, starts


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decodes the blocks at the given byte offsets, returning ``BLOCK_IDS`` values per block."""
    headers = (
        _sliding_byte_windows(data, _HEADER.itemsize)[starts].view(_HEADER).ravel()
    )
    values = np.zeros((len(starts), BLOCK_IDS), np.uint32)
    for width, indices in _group_indices_by_value(headers["width"]):
        values[indices] = _unpack(
            _sliding_byte_windows(data, width * _BYTES_PER_BIT)[
                starts[indices] + _HEADER.itemsize
            ],
            width,
        )
    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    record_starts = _exception_offsets(headers, starts, block_indices)
    records = np.zeros((len(block_indices), 8), np.uint8)
    for size, indices in _group_indices_by_value(
        _part_sizes(headers)[1][block_indices]
    ):
        records[indices, :size] = _sliding_byte_windows(data, size)[
            record_starts[indices]
        ]
    high_bits = (records.view("<u8").ravel() >> 8).astype(np.uint32)
    values[block_indices, records[:, 0]] |= high_bits << headers["width"][block_indices]
    return (values + headers["minimum"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _group_indices_by_value(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Returns each distinct positive value with the indices where it occurs. Expects small integers."""
    return [
        (int(value), np.flatnonzero(values == value))
        for value in np.flatnonzero(np.bincount(values))
        if value
    ]


def _sliding_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Returns a view whose n-th row is the ``size`` bytes starting at offset n."""
    return np.lib.stride_tricks.sliding_window_view(
        data, size, writeable=data.flags.writeable
    )


def _part_sizes(headers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns the byte sizes of the packed section and of one exception record, for each block."""
    return (
        headers["width"].astype(np.int64) * _BYTES_PER_BIT,
        headers["patch_bytes"].astype(np.int64) + 1,
    )


def _exception_offsets(
    headers: np.ndarray, starts: np.ndarray, block_indices: np.ndarray
) -> np.ndarray:
    packed_bytes, record_bytes = _part_sizes(headers)
    record_indices = (
        np.arange(len(block_indices))
        - lengths_to_offsets(headers["exceptions"])[block_indices]
    )
    return (starts + _HEADER.itemsize + packed_bytes)[
        block_indices
    ] + record_indices * record_bytes[block_indices]


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-packs blocks. Every 32 values fill ``width`` words, so each group's n-th value has the same bit offset."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T) & np.uint32(
        (1 << width) - 1
    )
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * width, _WORD_BITS)
        words[word_index] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word_index + 1] |= lane >> _WORD_BITS - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane_index in range(_WORD_BITS):
        word_index, shift = divmod(lane_index * width, _WORD_BITS)
        lanes[lane_index] = words[word_index] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane_index] |= words[word_index + 1] << _WORD_BITS - shift
    return (lanes & np.uint32((1 << width) - 1)).T.reshape(len(packed), BLOCK_IDS)
