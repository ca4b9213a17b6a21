"""A minimal PNG writer for building test images (8-bit RGB, no interlacing)."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def _chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)


def encode_png(rgb: np.ndarray, row_filter: int = 0) -> bytes:
    """Encode an ``H x W x 3`` uint8 array; ``row_filter`` 0 (none), 1 (sub) or 2 (up)."""
    h, w, _ = rgb.shape
    rows = rgb.reshape(h, w * 3).astype(np.int64)
    raw = bytearray()
    prior = np.zeros(w * 3, dtype=np.int64)
    for y in range(h):
        line = rows[y]
        if row_filter == 1:
            shifted = np.concatenate([np.zeros(3, dtype=np.int64), line[:-3]])
            data = (line - shifted) % 256
        elif row_filter == 2:
            data = (line - prior) % 256
        else:
            data = line
        raw.append(row_filter)
        raw.extend(data.astype(np.uint8).tobytes())
        prior = line
    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(bytes(raw))) + _chunk(b"IEND", b"")
