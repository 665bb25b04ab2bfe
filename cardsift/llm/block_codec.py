"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit ids (Zukowski et al., ICDE 2006).

Each block holds 128 ids; the last block is padded by repeating its final id. All values are little-endian::

    base        u32   minimum id in the block, subtracted from every id to give its delta
    width       u8    bits per id, enough for the chosen percentile of the deltas
    exceptions  u8    number of deltas that do not fit in that width
    high_bytes  u8    bytes used for the high bits of each exception
    packed      16 * width bytes: the low bits of every delta, least significant first
    positions   one u8 per exception
    highs       high_bytes bytes per exception
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

IDS_PER_BLOCK = 128
_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(ids: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array of ids, returning the encoded bytes and the byte offset of each block."""
    blocks = np.pad(ids, (0, -len(ids) % IDS_PER_BLOCK), mode="edge").reshape(
        -1, IDS_PER_BLOCK
    )
    sorted_blocks = np.sort(blocks, axis=1)
    base, percentile_id, max_id = (
        sorted_blocks[:, rank]
        for rank in (0, math.ceil(IDS_PER_BLOCK * percentile / 100) - 1, -1)
    )
    header = np.empty(len(blocks), _HEADER_DTYPE)
    header["base"], header["width"] = base, _bit_length(percentile_id - base)
    header["high_bytes"] = (_bit_length(max_id - base) - header["width"] + 7) // 8

    deltas = blocks - base[:, None]
    high_bits = (deltas >> header["width"].astype(np.uint32)[:, None]).ravel()
    exception_indices = np.flatnonzero(high_bits != 0)
    header["exceptions"] = np.bincount(
        exception_indices // IDS_PER_BLOCK, minlength=len(blocks)
    )
    sizes = _packed_end(header) + header["exceptions"].astype(np.int64) * (
        1 + header["high_bytes"]
    )
    starts = np.cumsum(sizes) - sizes

    data = np.zeros(sizes.sum(), np.uint8)
    _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts] = header.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width, block_indices in _blocks_by_width(header):
        _sliding_windows(data, IDS_PER_BLOCK * width // 8)[
            starts[block_indices] + _HEADER_DTYPE.itemsize
        ] = _pack(deltas[block_indices], width)
    _, position_offsets, high_offsets, high_bytes = _exception_layout(header, starts)
    data[position_offsets] = exception_indices % IDS_PER_BLOCK
    for byte in range(header["high_bytes"].max()):
        has_byte = high_bytes > byte
        data[high_offsets[has_byte] + byte] = (
            high_bits[exception_indices[has_byte]] >> 8 * byte
        )
    return data.tobytes(), starts


def decode_blocks(encoded: bytes, starts: np.ndarray) -> np.ndarray:
    """Decode only the blocks at the byte offsets in ``starts``. The returned ids include any padding."""
    data = np.frombuffer(encoded, np.uint8)
    starts = starts.astype(np.int64)
    header = (
        _sliding_windows(data, _HEADER_DTYPE.itemsize)[starts]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    blocks = np.zeros((len(starts), IDS_PER_BLOCK), "<u4")
    for width, block_indices in _blocks_by_width(header):
        blocks[block_indices] = _unpack(
            _sliding_windows(data, IDS_PER_BLOCK * width // 8)[
                starts[block_indices] + _HEADER_DTYPE.itemsize
            ],
            width,
        )

    exception_blocks, position_offsets, high_offsets, high_bytes = _exception_layout(
        header, starts
    )
    high_bits = np.zeros(len(exception_blocks), np.uint32)
    for byte in range(header["high_bytes"].max()):
        has_byte = high_bytes > byte
        high_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.uint32) << 8 * byte
        )
    blocks.ravel()[exception_blocks * IDS_PER_BLOCK + data[position_offsets]] |= (
        high_bits << header["width"][exception_blocks]
    )
    blocks += header["base"][:, None]
    return blocks.ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _sliding_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Return a view whose row ``i`` is ``data[i : i + length]``."""
    return sliding_window_view(data, length, writeable=data.flags.writeable)


def _packed_end(header: np.ndarray) -> np.ndarray:
    return (
        _HEADER_DTYPE.itemsize + header["width"].astype(np.int64) * IDS_PER_BLOCK // 8
    )


def _blocks_by_width(header: np.ndarray) -> list[tuple[int, np.ndarray]]:
    return [
        (int(width), np.flatnonzero(header["width"] == width))
        for width in np.unique(header["width"])
        if width
    ]


def _exception_layout(header: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, the byte offsets of its position and high bits, and its high byte count."""
    counts = header["exceptions"].astype(np.int64)
    section_offsets = starts + _packed_end(header)
    rank = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    high_bytes = np.repeat(header["high_bytes"], counts)
    position_offsets = np.repeat(section_offsets, counts) + rank
    high_offsets = np.repeat(section_offsets + counts, counts) + rank * high_bytes
    return (
        np.repeat(np.arange(len(header)), counts),
        position_offsets,
        high_offsets,
        high_bytes,
    )


def _bit_offsets(width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit word index and the bit offset within that word at which each id in a block starts."""
    word_index, bit_offset = np.divmod(np.arange(IDS_PER_BLOCK) * width, 64)
    return word_index, bit_offset.astype(np.uint64)


def _pack(deltas: np.ndarray, width: int) -> np.ndarray:
    word_index, bit_offset = _bit_offsets(width)
    low_bits = (deltas & (1 << width) - 1).astype("<u8")
    first_in_word = np.flatnonzero(np.diff(word_index, prepend=-1))
    last_in_word = first_in_word[1:] - 1
    carry_bits = low_bits[:, last_in_word] >> 64 - bit_offset[last_in_word]
    low_bits <<= bit_offset
    words = np.bitwise_or.reduceat(low_bits, first_in_word, axis=1)
    words[:, 1:] |= carry_bits
    return words.view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    word_index, bit_offset = _bit_offsets(width)
    words = packed.view("<u8")
    values = words.take(word_index, axis=1) >> bit_offset
    values |= words.take(word_index + 1, axis=1, mode="clip") << 64 - bit_offset
    return values.astype(np.uint32) & (1 << width) - 1
