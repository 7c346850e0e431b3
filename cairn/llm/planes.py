"""Bit-plane shuffling of integers: fixed-size blocks, transposed and compressed.

A block of 32-bit ids is transposed so that all first bytes (or all lowest
bits) stand together, then all second bytes, and so on. High planes are almost
constant, so zstandard packs each plane far better than the interleaved ids.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

#: Ids in a block; only the last block of a file is shorter.
BLOCK_IDS = 1 << 16

_HEAD = struct.Struct("<BI")


def encode_block(ids: np.ndarray, bits: bool = False, level: int = 3) -> bytes:
    """One block: plane kind, id count, sizes of the compressed planes, planes."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    planes = ids.view(np.uint8).reshape(-1, 4).T
    if bits:
        rows = np.unpackbits(np.ascontiguousarray(planes), axis=1, bitorder="little")
        planes = np.concatenate([np.packbits(rows[p].reshape(-1, 8)[:, b], bitorder="little")[None]
                                 for p in range(4) for b in range(8)])
    pack = zstandard.ZstdCompressor(level=level)
    packed = [pack.compress(np.ascontiguousarray(p).tobytes()) for p in planes]
    sizes = struct.pack(f"<{len(packed)}I", *map(len, packed))
    return _HEAD.pack(bits, len(ids)) + sizes + b"".join(packed)


def decode_block(block: bytes) -> np.ndarray:
    """The ids of ``encode_block``."""
    bits, n = _HEAD.unpack_from(block)
    count = 32 if bits else 4
    sizes = struct.unpack_from(f"<{count}I", block, _HEAD.size)
    at, planes, unpack = _HEAD.size + 4 * count, [], zstandard.ZstdDecompressor()
    for size in sizes:
        planes.append(np.frombuffer(unpack.decompress(block[at:at + size]), np.uint8))
        at += size
    if bits:
        rows = [np.unpackbits(p, count=n, bitorder="little") for p in planes]
        planes = [np.packbits(np.stack(rows[8 * p:8 * p + 8], axis=1), axis=1, bitorder="little")[:, 0]
                  for p in range(4)]
    return np.stack(planes, axis=1).reshape(-1).view("<u4") if n else np.zeros(0, np.uint32)
