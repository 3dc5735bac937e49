"""PNG files of every kind, written here by a plain encoder, decode to what they hold."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from corpuslens.functions.png import PngError, decode_png_rgb

KINDS = [(0, 1, 1), (0, 1, 2), (0, 1, 4), (0, 1, 8), (0, 1, 16), (2, 3, 8), (2, 3, 16), (3, 1, 1), (3, 1, 2), (3, 1, 4), (3, 1, 8),
         (4, 2, 8), (4, 2, 16), (6, 4, 8), (6, 4, 16)]
PASSES = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]


def chunk(kind: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))


def png(width, height, depth, colour, interlace, rows: bytes, palette=b"") -> bytes:
    header = chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace))
    return b"\x89PNG\r\n\x1a\n" + header + (chunk(b"PLTE", palette) if palette else b"") + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


def packed(samples: np.ndarray, depth: int) -> bytes:
    """Rows of samples without filters."""
    out = b""
    for row in samples.reshape(len(samples), -1):
        bits = "".join(format(int(v), f"0{depth}b") for v in row)
        bits += "0" * (-len(bits) % 8)
        out += b"\0" + int(bits, 2).to_bytes(len(bits) // 8, "big")
    return out


@pytest.mark.parametrize("interlace", [0, 1])
@pytest.mark.parametrize("colour, channels, depth", KINDS)
def test_every_colour_type_depth_and_interlace(colour, channels, depth, interlace):
    make = np.random.default_rng(depth)
    samples = make.integers(0, 1 << depth, (11, 13, channels))
    parts = [samples[y::dy, x::dx] for y, x, dy, dx in (PASSES if interlace else [(0, 0, 1, 1)])]
    palette = make.integers(0, 256, ((1 << depth) if colour == 3 else 0, 3), dtype=np.uint8)
    found = decode_png_rgb(png(13, 11, depth, colour, interlace, b"".join(packed(p, depth) for p in parts), palette.tobytes()))
    scaled = np.round(samples * 255 / ((1 << depth) - 1))
    expected = palette[samples[..., 0]] if colour == 3 else np.repeat(scaled[..., :1], 3, 2) if channels < 3 else scaled[..., :3]
    assert (found == expected).all()


def test_broken_files_are_named_as_such():
    good = png(2, 2, 8, 0, 0, packed(np.ones((2, 2, 1), int), 8))
    short_header = good[:8] + chunk(b"IHDR", b"\0\0") + good[33:]
    for broken in (b"", b"no image", good[:40], short_header, png(0, 0, 8, 0, 0, b""), png(9, 9, 8, 0, 0, b"\0"), png(2, 2, 3, 0, 0, b"\0" * 9)):
        with pytest.raises(PngError):
            decode_png_rgb(broken)
