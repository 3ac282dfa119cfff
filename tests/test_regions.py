"""Connected regions equal a breadth-first search over the same cells."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict, deque

import numpy as np

from pixellog.functions.png import decode_png
from pixellog.operators import regions
from pixellog.operators.regions import (
    artwork_builders,
    dominant_color_regions,
    label_components,
    region_cells,
    region_outlines,
)
from pixellog.plans import images, jobs
from pixellog.sinks.files import read_bytes
from tests.conftest import sf_dir


def brute_regions(cells, width):
    """Regions by breadth-first search: {region_id: (color, n, min_x, max_x, min_y, max_y)}."""
    color = {(x, y): c for x, y, c in cells}
    seen, out = set(), {}
    for start in sorted(color, key=lambda p: (p[1], p[0])):
        if start in seen:
            continue
        comp, queue = [start], deque([start])
        seen.add(start)
        while queue:
            x, y = queue.popleft()
            for nxt in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if nxt in color and nxt not in seen and color[nxt] == color[start]:
                    seen.add(nxt)
                    queue.append(nxt)
                    comp.append(nxt)
        rid = min(y * width + x for x, y in comp)
        xs = [p[0] for p in comp]
        ys = [p[1] for p in comp]
        out[rid] = (color[start], len(comp), min(xs), max(xs), min(ys), max(ys))
    return out


def test_label_components_random_grids():
    rng = np.random.default_rng(3)
    for _ in range(100):
        w, h = rng.integers(1, 10, size=2)
        cells = [(x, y) for x in range(w) for y in range(h) if rng.random() < 0.7]
        codes = rng.integers(0, 3, size=len(cells))
        xs = np.array([c[0] for c in cells], dtype=np.int64)
        ys = np.array([c[1] for c in cells], dtype=np.int64)
        got = label_components(xs, ys, codes, int(w))
        want = brute_regions([(x, y, int(c)) for (x, y), c in zip(cells, codes)], int(w))
        for (x, y), g in zip(cells, got):
            assert g in want


def test_regions_cross_many_tiles(spark):
    # A spiral of one color and random noise on a 40 x 30 canvas with 4 x 4
    # tiles, so most regions span several tiles.
    rng = np.random.default_rng(11)
    width, height = 40, 30
    grid = rng.choice(["#AAAAAA", "#BBBBBB", "#aaaaaa"], size=(height, width))
    for x in range(2, 38):
        grid[2, x] = grid[27, x] = "#000000"
    for y in range(2, 28):
        grid[y, 2] = grid[y, 37] = "#000000"
    cells = [(x, y, str(grid[y, x])) for y in range(height) for x in range(width) if rng.random() < 0.9]
    df = spark.createDataFrame(cells, "x INT, y INT, color STRING")
    got = {
        r["region_id"]: (r["color"], r["n_cells"], r["min_x"], r["max_x"], r["min_y"], r["max_y"])
        for r in dominant_color_regions(df, width=width, height=height, tile=4).collect()
    }
    assert got == brute_regions(cells, width)


def test_regions_of_the_log(spark):
    data_dir = sf_dir("sf0.001")
    cells = [
        (r["x"], r["y"], r["color"])
        for r in jobs.dominant_color_cells(spark, data_dir).collect()
        if 0 <= r["x"] < 2000 and 0 <= r["y"] < 2000
    ]
    got = {
        r["region_id"]: (r["color"], r["n_cells"], r["min_x"], r["max_x"], r["min_y"], r["max_y"])
        for r in jobs.dominant_color_regions(spark, data_dir).collect()
    }
    assert got == brute_regions(cells, 2000)


def brute_cells(cells, width):
    """Region of each cell, from the regions' own cells."""
    labels = {}
    for x, y, color in sorted(cells, key=lambda c: (c[1], c[0])):
        if (x, y) in labels:
            continue
        queue, labels[x, y] = [(x, y)], y * width + x
        of = {(a, b): c for a, b, c in cells}
        while queue:
            a, b = queue.pop()
            for near in ((a + 1, b), (a - 1, b), (a, b + 1), (a, b - 1)):
                if near not in labels and of.get(near) == color:
                    labels[near] = y * width + x
                    queue.append(near)
    return labels


def test_outlines_and_builders(spark):
    rng = np.random.default_rng(8)
    colors = ["#AAAAAA", "#aaaaaa"]
    cells = [(x, y, colors[int(x > 7 + rng.integers(0, 2))]) for x in range(16) for y in range(12) if rng.random() < 0.95]
    labelled = region_cells(spark.createDataFrame(cells, "x int, y int, color string"), 16, 12, tile=4)
    want = brute_cells(cells, 16)
    assert {(r["x"], r["y"]): r["region_id"] for r in labelled.collect()} == want
    outline = {
        (x, y, region)
        for (x, y), region in want.items()
        if any(want.get(near) != region for near in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)))
    }
    assert {tuple(r) for r in region_outlines(labelled).collect()} == outline and len(outline) < len(cells)

    # Made-up placements: some in other colors or off the painted cells, which build nothing.
    start = dt.datetime(2026, 6, 12, 13)
    placed = [
        (start + dt.timedelta(seconds=int(rng.integers(0, 9999))), f"u{rng.integers(0, 4)}", colors[rng.integers(0, 2)], int(rng.integers(0, 18)), int(rng.integers(0, 12)))
        for _ in range(3000)
    ]
    placed += [(start, "", color, x, y) for x, y, color in cells]
    color_of = {(x, y): color for x, y, color in cells}
    per_region = defaultdict(list)
    for ts, user, color, x, y in placed:
        if color_of.get((x, y)) == color:
            per_region[want[x, y]].append((ts, user))
    rows = artwork_builders(spark.createDataFrame(placed, "ts timestamp_ntz, user_id string, color string, x int, y int"), labelled)
    got = {r["region_id"]: tuple(r)[2:] for r in rows.collect()}
    sizes = Counter(want.values())
    for region, built in per_region.items():
        users = Counter(user for _, user in built)
        top, count = min(users.items(), key=lambda item: (-item[1], item[0]))
        times = [ts for ts, _ in built]
        assert got[region] == (sizes[region], len(built), len(users), top, count, min(times), max(times))
    assert set(got) == set(sizes)


def test_region_image_and_builders_of_a_log(spark, out_dir):
    data_dir = sf_dir("odd")
    regions = {r["region_id"]: r for r in jobs.dominant_color_regions(spark, data_dir).collect()}
    built = jobs.artwork_builders(spark, data_dir).collect()
    assert {(r["region_id"], r["color"], r["n_cells"]) for r in built} == {(i, r["color"], r["n_cells"]) for i, r in regions.items()}
    assert all(r["modification_count"] >= r["n_cells"] and r["top_user_count"] <= r["modification_count"] for r in built)
    outline = images.dominant_color_regions_image(spark, data_dir, out_dir).collect()
    assert {r["region_id"] for r in outline} == set(regions)
    image = decode_png(read_bytes(f"{out_dir}/{images.REGIONS_PNG}"))
    black = {(int(x), int(y)) for y, x in np.argwhere((image == 0).all(axis=2))}
    assert black == {(r["x"], r["y"]) for r in outline} and image.shape == (2000, 2000, 3)
    assert int((image == 255).all(axis=2).sum()) + len(black) == 2000 * 2000


def test_builders_are_the_same_for_small_and_large_canvases(spark, monkeypatch):
    start = dt.datetime(2022, 4, 1)
    placed = [(x % 5, x % 3, "#FF0000" if x % 4 else "#00FF00", f"u{x % 7}", start + dt.timedelta(seconds=x)) for x in range(90)]
    placements = spark.createDataFrame(placed, "x int, y int, color string, user_id string, ts timestamp")
    cells = spark.createDataFrame([(x, y, "#FF0000", x // 2) for x in range(5) for y in range(3)], "x int, y int, color string, region_id long")
    small = regions.built_placements(placements, cells)
    monkeypatch.setattr(regions, "BROADCAST_LIMIT_BYTES", -1)
    large = regions.built_placements(placements, cells)
    assert small.columns == large.columns
    want = Counter((x // 2, user) for x, _, color, user, _ in placed if color == "#FF0000")
    assert {(row["region_id"], row["user_id"]): row["modification_count"] for row in small.collect()} == want
    assert sorted(small.collect()) == sorted(large.collect())
