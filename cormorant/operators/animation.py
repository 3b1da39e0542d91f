"""Animated GIF files from small pictures of few colours.

Each picture is compressed by itself in the task that holds it, so only compressed frames are grouped into files.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a pixel, which make room for four colours.
PIXEL_BITS = 2
_MOST_CODES = 4096


def compress(pixels: bytes) -> bytes:
    """Colour numbers as the variable-width codes that GIF files hold."""
    clear, end = 1 << PIXEL_BITS, (1 << PIXEL_BITS) + 1
    known, following, width = {}, end + 1, PIXEL_BITS + 1
    packed, filled = clear, width
    out, run = bytearray(), pixels[0]
    for pixel in pixels[1:]:
        longer = known.get((run, pixel))
        if longer is not None:
            run = longer
            continue
        packed |= run << filled
        filled += width
        if following < _MOST_CODES:
            known[run, pixel] = following
            width += following == 1 << width
            following += 1
        else:
            packed |= clear << filled
            filled += width
            known, following, width = {}, end + 1, PIXEL_BITS + 1
        out += (packed & (1 << filled // 8 * 8) - 1).to_bytes(filled // 8, "little")
        packed >>= filled // 8 * 8
        filled %= 8
        run = pixel
    packed |= run << filled
    filled += width
    width += following == 1 << width and following < _MOST_CODES
    packed |= end << filled
    filled += width
    return bytes(out + packed.to_bytes(-(-filled // 8), "little"))


def frame_block(pixels: np.ndarray, hundredths: int) -> bytes:
    """One picture of an animation, shown for so many hundredths of a second."""
    height, width = pixels.shape
    codes = compress(pixels.astype(np.uint8).tobytes())
    parts = [codes[first : first + 255] for first in range(0, len(codes), 255)]
    control = b"\x21\xf9\x04" + struct.pack("<BHBB", 4, hundredths, 0, 0)
    place = b"\x2c" + struct.pack("<HHHHB", 0, 0, width, height, 0)
    return control + place + bytes([PIXEL_BITS]) + b"".join(bytes([len(part)]) + part for part in parts) + b"\x00"


def frame_blocks(spots: Column, side: int, hundredths: int) -> Column:
    """A square picture for each array<struct<place:int,color:int>>; places count row by row, and the rest has colour 0."""

    @F.arrow_udf("binary")
    def draw(column: pa.Array) -> pa.Array:
        blocks = []
        for spots in column:
            pixels = np.zeros(side * side, dtype=np.uint8)
            if spots.is_valid and len(spots):
                drawn = spots.values
                pixels[drawn.field("place").to_numpy()] = drawn.field("color").to_numpy()
            blocks.append(frame_block(pixels.reshape(side, side), hundredths))
        return pa.array(blocks, pa.binary())

    return draw(spots)


def animations(blocks: DataFrame, key: str, order: str, side: int, colors: bytes) -> DataFrame:
    """One endless animation per ``key``, of its ``block`` values by ``order``: key, content. ``colors`` holds R, G and B of each."""
    header = b"GIF89a" + struct.pack("<HHBBB", side, side, 0xF0 | PIXEL_BITS - 1, 0, 0) + colors.ljust(3 << PIXEL_BITS, b"\x00")
    header += b"\x21\xff\x0bNETSCAPE2.0\x03\x01\x00\x00\x00"

    @F.arrow_udf("binary")
    def join(column: pa.Array) -> pa.Array:
        return pa.array([header + b"".join(block.as_py() for block in frames.values.field("block")) + b"\x3b" for frames in column], pa.binary())

    return blocks.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order, "block"))).alias("frames")).select(key, join(F.col("frames")).alias("content"))
