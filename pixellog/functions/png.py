"""Minimal RGB PNG encoding with NumPy and zlib.

Two forms are offered. :func:`encode_png` encodes one array as a complete
file (one tile). :func:`deflate_band` compresses a horizontal band of an
image into a deflate segment that ends on a byte boundary, and
:func:`assemble_png` joins the segments of all bands into one valid PNG.
Bands can therefore be compressed in parallel on the executors while the
final file is only concatenated.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Final, empty deflate block (fixed Huffman codes): ends a stream whose
# earlier segments were all sync-flushed.
FINAL_EMPTY_BLOCK = b"\x03\x00"
# zlib stream header for deflate with a 32 KiB window and default level.
ZLIB_HEADER = b"\x78\x9c"
ADLER_BASE = 65521
LEVEL = 6


def _chunk(tag: bytes, data: bytes) -> bytes:
    crc = zlib.crc32(tag + data) & 0xFFFFFFFF
    return struct.pack(">I", len(data)) + tag + data + struct.pack(">I", crc)


def _header(width: int, height: int) -> bytes:
    # 8 bits per channel, color type 2 (RGB), default compression and filter,
    # no interlace.
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", ihdr)


def scanlines(rgb: np.ndarray) -> bytes:
    """Raw PNG scanlines of an ``(h, w, 3)`` uint8 array, filter type 0."""
    h, w, _ = rgb.shape
    raw = np.zeros((h, 1 + 3 * w), dtype=np.uint8)
    raw[:, 1:] = rgb.reshape(h, 3 * w)
    return raw.tobytes()


def encode_png(rgb: np.ndarray) -> bytes:
    """A complete PNG file of an ``(h, w, 3)`` uint8 array."""
    h, w, _ = rgb.shape
    data = zlib.compress(scanlines(rgb), LEVEL)
    return _header(w, h) + _chunk(b"IDAT", data) + _chunk(b"IEND", b"")


def deflate_band(rgb: np.ndarray) -> tuple[bytes, int, int]:
    """Compress one band: ``(segment, adler32 of its scanlines, their length)``."""
    raw = scanlines(rgb)
    comp = zlib.compressobj(LEVEL, zlib.DEFLATED, -15)
    segment = comp.compress(raw) + comp.flush(zlib.Z_SYNC_FLUSH)
    return segment, zlib.adler32(raw) & 0xFFFFFFFF, len(raw)


def adler32_combine(adler1: int, adler2: int, len2: int) -> int:
    """Adler-32 of the concatenation of two byte strings from their checksums."""
    rem = len2 % ADLER_BASE
    sum1 = adler1 & 0xFFFF
    sum2 = (rem * sum1) % ADLER_BASE
    sum1 = (sum1 + (adler2 & 0xFFFF) + ADLER_BASE - 1) % ADLER_BASE
    sum2 = (sum2 + ((adler1 >> 16) & 0xFFFF) + ((adler2 >> 16) & 0xFFFF) + ADLER_BASE - rem) % ADLER_BASE
    return (sum2 << 16) | sum1


def assemble_png(width: int, height: int, bands: list[tuple[bytes, int, int]]) -> bytes:
    """One PNG from band segments given top to bottom."""
    adler = 1
    for _, band_adler, band_len in bands:
        adler = adler32_combine(adler, band_adler, band_len)
    stream = (
        ZLIB_HEADER
        + b"".join(segment for segment, _, _ in bands)
        + FINAL_EMPTY_BLOCK
        + struct.pack(">I", adler)
    )
    return _header(width, height) + _chunk(b"IDAT", stream) + _chunk(b"IEND", b"")


def decode_png(data: bytes) -> np.ndarray:
    """Decode an 8-bit RGB, non-interlaced PNG written by this module."""
    assert data[:8] == SIGNATURE, "not a PNG"
    pos = 8
    width = height = 0
    idat = []
    while pos < len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        tag = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        pos += 12 + length
        if tag == b"IHDR":
            width, height = struct.unpack(">II", body[:8])
            if body[8] != 8 or body[9] != 2 or body[12] != 0:
                raise ValueError("only 8-bit RGB, non-interlaced PNG is supported")
        elif tag == b"IDAT":
            idat.append(body)
        elif tag == b"IEND":
            break
    raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    rows = raw.reshape(height, 1 + 3 * width)
    if np.any(rows[:, 0] != 0):
        raise ValueError("only filter type 0 is supported")
    return rows[:, 1:].reshape(height, width, 3).copy()
