"""A small PNG decoder used inside Spark tasks (no imaging library is needed).

Handles every colour type and bit depth, interlaced images and all five
scanline filters, and returns an 8-bit RGB array.  Anything else raises
``PngError`` rather than being guessed at.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Samples per pixel and allowed bits per sample of each PNG colour type.
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}

# First row, first column, row step and column step of the passes of an interlaced image.
_PASSES = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]


class PngError(ValueError):
    """The bytes are not a PNG this decoder supports."""


def _chunks(data: bytes):
    pos = len(PNG_SIGNATURE)
    while pos + 8 <= len(data):
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        body = data[pos + 8:pos + 8 + length]
        if len(body) != length:
            raise PngError("truncated chunk")
        yield kind, body
        pos += 12 + length
        if kind == b"IEND":
            return


def _paeth_row(line: np.ndarray, prior: np.ndarray, bpp: int) -> np.ndarray:
    out, up = bytearray(bpp) + line.tobytes(), bytes(bpp) + prior.tobytes()
    for i in range(bpp, len(out)):
        a, b, c = out[i - bpp], up[i], up[i - bpp]
        pa, pb, pc = abs(b - c), abs(a - c), abs(a + b - 2 * c)
        out[i] = (out[i] + (a if pa <= pb and pa <= pc else b if pb <= pc else c)) & 0xFF
    return np.frombuffer(out, np.uint8)[bpp:]


def _average_row(line: np.ndarray, prior: np.ndarray, bpp: int) -> np.ndarray:
    out, up = bytearray(bpp) + line.tobytes(), prior.tobytes()
    for i in range(bpp, len(out)):
        out[i] = (out[i] + ((out[i - bpp] + up[i - bpp]) >> 1)) & 0xFF
    return np.frombuffer(out, np.uint8)[bpp:]


def _unfilter(raw: bytes, height: int, row_bytes: int, bpp: int) -> np.ndarray:
    need = height * (row_bytes + 1)
    if len(raw) < need:
        raise PngError("image data too short")
    rows = np.frombuffer(raw[:need], dtype=np.uint8).reshape(height, row_bytes + 1)
    out = np.zeros((height, row_bytes), dtype=np.uint8)
    prior = np.zeros(row_bytes, dtype=np.uint8)
    for r in range(height):
        kind, line = rows[r, 0], rows[r, 1:]
        if kind == 0:
            cur = line
        elif kind == 1:
            # Sub: each byte adds the byte one pixel to the left; a running sum per channel.
            padded = np.zeros(((row_bytes + bpp - 1) // bpp) * bpp, dtype=np.int64)
            padded[:row_bytes] = line
            cur = (np.cumsum(padded.reshape(-1, bpp), axis=0) & 0xFF).reshape(-1)[:row_bytes]
            cur = cur.astype(np.uint8)
        elif kind == 2:
            cur = ((line.astype(np.int32) + prior) & 0xFF).astype(np.uint8)
        elif kind == 3:
            cur = _average_row(line, prior, bpp)
        elif kind == 4:
            cur = _paeth_row(line, prior, bpp)
        else:
            raise PngError(f"unknown filter {kind}")
        out[r] = cur
        prior = cur
    return out


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Unfiltered rows as samples (height, width, channels)."""
    if depth == 16:
        rows = rows.reshape(len(rows), -1, 2).astype(np.uint16) @ np.array([256, 1], np.uint16)
    elif depth < 8:
        bits = np.unpackbits(rows, axis=1).reshape(len(rows), -1, depth)
        rows = bits @ (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return rows[:, :width * channels].reshape(len(rows), width, channels)


def decode_png_rgb(data: bytes) -> np.ndarray:
    """Decode PNG bytes to a ``(height, width, 3)`` uint8 RGB array.

    Grey is copied to all three channels, alpha is dropped and samples of other
    depths are scaled to 8 bits.
    """
    if not data or not bytes(data[:8]) == PNG_SIGNATURE:
        raise PngError("not a PNG")
    header = palette = None
    idat = []
    for kind, body in _chunks(bytes(data)):
        if kind == b"IHDR" and len(body) == 13:
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE" and len(body) % 3 == 0:
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None or not idat:
        raise PngError("missing header or image data")
    width, height, depth, colour, _, _, interlace = header
    if not width or not height or depth not in _DEPTHS.get(colour, ()) or interlace > 1:
        raise PngError("invalid size, bit depth, interlace or colour type")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as exc:
        raise PngError("corrupt image data") from exc

    channels = _CHANNELS[colour]
    passes = [(y, x, dy, dx) for y, x, dy, dx in (_PASSES if interlace else [(0, 0, 1, 1)]) if y < height and x < width]
    sizes = [(-(-(height - y) // dy), -(-(width - x) // dx)) for y, x, dy, dx in passes]
    row_bytes = [-(-w * channels * depth // 8) for _, w in sizes]
    if len(raw) < sum(h * (size + 1) for (h, _), size in zip(sizes, row_bytes)):
        raise PngError("image data too short")
    px, at = np.empty((height, width, channels), np.uint16), 0
    for (y, x, dy, dx), (h, w), size in zip(passes, sizes, row_bytes):
        rows = _unfilter(raw[at:at + h * (size + 1)], h, size, max(1, channels * depth // 8))
        px[y::dy, x::dx] = _samples(rows, w, channels, depth)
        at += h * (size + 1)

    if colour == 3:
        if palette is None or not len(palette):
            raise PngError("palette image without palette")
        return palette[np.minimum(px[:, :, 0], len(palette) - 1)]
    full = (1 << depth) - 1
    px = ((px.astype(np.uint32) * 255 + full // 2) // full).astype(np.uint8)
    return np.repeat(px[:, :, :1], 3, axis=2) if channels < 3 else px[:, :, :3].copy()


def resize_nearest_hwc(img: np.ndarray, out_h: int, out_w: int) -> np.ndarray:
    """Nearest-neighbour resize: output row i reads source row
    floor((i + 0.5) * H / out_h), column j reads floor((j + 0.5) * W / out_w)."""
    h, w = img.shape[:2]
    rows = ((2 * np.arange(out_h) + 1) * h) // (2 * out_h)
    cols = ((2 * np.arange(out_w) + 1) * w) // (2 * out_w)
    return img[rows][:, cols]
