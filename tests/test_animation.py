"""Flock pictures: pixels against a plain calculation, and GIF files read back by a decoder of their own."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from cormorant.operators.animation import compress
from cormorant.plans.flock import bird_pixels, clean_snapshots, write_flock_animations


def decompress(codes: bytes, bits: int = 2) -> bytes:
    clear, end = 1 << bits, (1 << bits) + 1
    packed, out, place, width, last = int.from_bytes(codes, "little"), bytearray(), 0, bits + 1, None
    known = {}
    while True:
        code = packed >> place & (1 << width) - 1
        place += width
        if code == end:
            return bytes(out)
        if code == clear:
            known = {n: bytes([n]) for n in range(clear)} | {clear: b"", end: b""}
            width, last = bits + 1, None
            continue
        text = known[code] if code in known else last + last[:1]
        out += text
        if last is not None and len(known) < 4096:
            known[len(known)] = last + text[:1]
            width += len(known) == 1 << width and width < 12
        last = text


def pictures(gif: bytes) -> list[np.ndarray]:
    assert gif[:6] == b"GIF89a" and gif[-1:] == b"\x3b"
    place, found = 13 + 12 + 19, []
    while gif[place] != 0x3B:
        assert gif[place : place + 3] == b"\x21\xf9\x04" and gif[place + 4 : place + 6] == b"\x0a\x00"
        width, height = (int.from_bytes(gif[place + at : place + at + 2], "little") for at in (13, 15))
        place, codes = place + 19, b""
        while size := gif[place]:
            codes += gif[place + 1 : place + 1 + size]
            place += size + 1
        place += 1
        found.append(np.frombuffer(decompress(codes), dtype=np.uint8).reshape(height, width))
    return found


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6, 7, 8, 30, 1000, 60_000])
def test_compressed_pixels_come_back(size):
    rng = np.random.default_rng(size)
    for pixels in (rng.integers(0, 4, size), np.zeros(size), rng.random(size) < 0.02):
        pixels = pixels.astype(np.uint8).tobytes()
        assert decompress(compress(pixels)) == pixels


def test_snapshots_become_pictures(spark, tmp_path):
    rng = np.random.default_rng(2)
    birds = [(run, frame, bird, (rng.normal(0, 250, 3) + [0, 0, 450]).tolist()) for run in (1, 2) for frame in (0, 1, 10) for bird in range(40)]
    birds += birds[:30] + [(1, 2, 0, None), (1, 2, 1, [9e9, 0.0, 0.0]), (1, 2, 2, [1.0, 2.0]), (1, 0, 99, [math.nan, 0.0, 0.0])]
    rows = spark.createDataFrame([(*bird, None, None) for bird in birds], "run_id long, frame int, bird_id long, pos array<double>, vel array<double>, recorded_at timestamp")

    expected = defaultdict(set)
    for run, frame, bird, pos in birds:
        if pos is not None and len(pos) == 3 and all(map(math.isfinite, pos)):
            x, y, z = pos
            across, up = -(x + y) / math.sqrt(2), (x - y) / math.sqrt(8) + (z - 450) * math.sqrt(3) / 2
            place = math.floor((720 - up) / 4.8), math.floor((across + 720) / 4.8)
            if 0 <= min(place) and max(place) < 300:
                expected[run, frame, *place].add(bird)
    pixels = bird_pixels(clean_snapshots(rows)).cache()
    assert {tuple(row) for row in pixels.collect()} == {(*key, len(found), 0 in found) for key, found in expected.items()}

    write_flock_animations(rows, pixels, str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["run_1.gif", "run_2.gif"]
    for run, numbers in ((1, [0, 1, 2, 10]), (2, [0, 1, 10])):
        shown = pictures((tmp_path / f"run_{run}.gif").read_bytes())
        assert len(shown) == len(numbers)
        for number, picture in zip(numbers, shown):
            drawn = {(int(y), int(x), int(picture[y, x])) for y, x in np.argwhere(picture)}
            assert drawn == {(y, x, 2 if 0 in found else 1) for (r, f, y, x), found in expected.items() if (r, f) == (run, number)}
