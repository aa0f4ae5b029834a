"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, in blocks of 256.

Each block stores its values as deltas from the block minimum, using the bit width needed for a
given percentile of them. Bits that overflow this width go to the block's exception list. All
numbers are little-endian, and an encoded segment consists of:

========= =======================================================================================
header    ``PFOR``; the value, bit plane and exception counts (4 bytes each); the bytes per
          exception (1 byte)
index     per block: its bit plane offset, its exception offset, its minimum (4 bytes each)
planes    per block and bit of its width, lowest first: 32 bytes with that bit of all its values
positions per exception: its position in the block (1 byte)
overflow  per exception: the bits above the block's width
========= =======================================================================================
"""

import math
import struct

import numpy as np

from holdfast.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

BLOCK_SIZE = 256

_MAGIC = b"PFOR"
_HEADER_FORMAT = "<4sIIIB"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_ENTRY_DTYPE = np.dtype([("plane", "<u4"), ("exception", "<u4"), ("minimum", "<u4")])
_PLANE_BYTES = BLOCK_SIZE // 8


def encode(values: np.ndarray, percentile: float = 0.95) -> bytes:
    """Encode one segment. At least ``percentile`` of each block's values fit its bit width."""
    padding = (0, -len(values) % BLOCK_SIZE)
    blocks = np.pad(values.astype(np.uint32), padding, "edge").reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    rank = max(math.ceil(percentile * BLOCK_SIZE) - 1, 0)
    widths = np.frexp(np.partition(deltas, rank, axis=1)[:, rank])[1].astype(np.uint32)

    n_bits = int(widths.max(initial=0))
    planes = np.empty((len(blocks), n_bits, _PLANE_BYTES), np.uint8)
    for bit in range(n_bits):
        if bit % 8 == 0:
            byte = (deltas >> bit).astype(np.uint8)
        plane = np.packbits(byte & (1 << bit % 8), bitorder="little")
        planes[:, bit] = plane.reshape(-1, _PLANE_BYTES)
    planes = planes[np.arange(n_bits) < widths[:, None]]

    high_bits = (deltas >> widths[:, None]).ravel()
    exceptions = np.flatnonzero(high_bits != 0)
    overflow = high_bits[exceptions]
    overflow = overflow.astype(
        np.min_scalar_type(overflow.max(initial=0)).newbyteorder("<")
    )

    index = np.empty(len(blocks), _ENTRY_DTYPE)
    index["plane"], index["minimum"] = lengths_to_offsets(widths)[:-1], minimums
    index["exception"] = np.searchsorted(
        exceptions, np.arange(len(blocks)) * BLOCK_SIZE
    )
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(values),
        len(planes),
        len(exceptions),
        overflow.itemsize,
    )
    sections = index, planes, (exceptions % BLOCK_SIZE).astype(np.uint8), overflow
    return b"".join([header, *(section.tobytes() for section in sections)])


def decode(segment: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode the values in ``[start, stop)``, unpacking only the blocks that contain them."""
    magic, n_values, n_planes, n_exceptions, overflow_bytes = struct.unpack_from(
        _HEADER_FORMAT, segment
    )
    index_bytes = -(-n_values // BLOCK_SIZE) * _ENTRY_DTYPE.itemsize
    section_sizes = [
        index_bytes,
        n_planes * _PLANE_BYTES,
        n_exceptions,
        n_exceptions * overflow_bytes,
    ]
    if magic != _MAGIC or len(segment) != _HEADER_BYTES + sum(section_sizes):
        raise ValueError("Not a whole segment of patched frame-of-reference blocks")
    body = np.frombuffer(segment, np.uint8, offset=_HEADER_BYTES)
    index, planes, positions, overflow = np.split(body, np.cumsum(section_sizes[:-1]))
    index = index.view(_ENTRY_DTYPE)
    planes = planes.reshape(-1, _PLANE_BYTES)

    start, stop, _ = slice(start, stop).indices(n_values)
    stop = max(start, stop)
    start_block = start // BLOCK_SIZE
    stop_block = -(-stop // BLOCK_SIZE)
    plane_offsets = np.append(index["plane"], n_planes)[start_block : stop_block + 1]
    exception_offsets = np.append(index["exception"], n_exceptions)[
        start_block : stop_block + 1
    ]
    widths = np.diff(plane_offsets).astype(np.uint32)

    deltas = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
    n_bits = int(widths.max(initial=0))
    for shift in range(0, n_bits, 8):
        byte = np.zeros(deltas.size, np.uint8)
        for bit in range(shift, min(shift + 8, n_bits)):
            plane = (
                planes.take(plane_offsets[:-1] + bit, axis=0, mode="clip")
                * (bit < widths)[:, None]
            )
            byte |= np.unpackbits(plane, bitorder="little") * np.uint8(1 << bit % 8)
        deltas |= byte.reshape(-1, BLOCK_SIZE).astype(np.uint32) << shift

    patch_blocks = lengths_to_segment_ids(np.diff(exception_offsets))
    patch_slice = slice(exception_offsets[0], exception_offsets[-1])
    high_bits = overflow.view(f"<u{overflow_bytes}")[patch_slice].astype(np.uint32)
    deltas[patch_blocks, positions[patch_slice]] |= high_bits << widths[patch_blocks]
    deltas += index["minimum"][start_block:stop_block, None]
    return deltas.ravel()[
        start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE
    ]
