"""Nearest place and containing area, with lookup tables that are broadcast and ones that are too large for it.

Places, shapes and points are made up for the test.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from statemood.operators.geo import area_cells, containing_area, nearest_place

POINTS = "tweet_id bigint, lat double, lon double"


def nearest(places: list[tuple], lat: float, lon: float) -> tuple[float, int]:
    return min(((lat - y) ** 2 + (lon - x) ** 2, i) for i, y, x, *_ in places)


@pytest.fixture(scope="module")
def gazetteer():
    """Crowded towns, some with places at one spot, and a few places far from everything."""
    rng = random.Random(3)
    places = []
    for _ in range(12):
        y, x, size = rng.uniform(-50, 60), rng.uniform(-170, 170), 10 ** rng.uniform(-3, 0.5)
        places += [(y + rng.gauss(0, size), x + rng.gauss(0, size)) for _ in range(60)]
    places += [places[5]] * 3 + [(0.0, 0.0), (0.0, 2.0), (89.0, 179.0)]
    return [(i, y, x, "US" if i % 2 else "CA", f"area {i % 7}") for i, (y, x) in enumerate(places)]


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_nearest_place_as_by_looking_at_all(spark, gazetteer, broadcast_bytes):
    rng = random.Random(8)
    spots = [(y + rng.gauss(0, 10 ** rng.uniform(-4, 1)), x + rng.gauss(0, 10 ** rng.uniform(-4, 1)))
             for _, y, x, *_ in rng.sample(gazetteer, 300)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)] + [(0.0, 1.0), (700.0, -900.0)] + spots[:20]
    points = [(i, *spot) for i, spot in enumerate(spots)]
    table = spark.createDataFrame([*points, (-1, None, 1.0), (-2, 1.0, None), (-3, None, None)], POINTS).repartition(4)
    places = spark.createDataFrame(gazetteer, "place_id bigint, lat double, lon double, cc string, admin1 string")
    located = nearest_place(table, places, broadcast_bytes=broadcast_bytes)
    assert sorted(located.columns) == sorted([*table.columns, "cc", "admin1", "place_id", "dist_deg"])
    found = {r["tweet_id"]: r for r in located.collect()}
    assert len(found) == len(points) + 3 and all(found[i]["place_id"] is found[i]["cc"] is None for i in (-1, -2, -3))
    for i, y, x in points:
        squared, place = nearest(gazetteer, y, x)
        assert found[i]["dist_deg"] == pytest.approx(math.sqrt(squared))
        assert (found[i]["place_id"], found[i]["cc"], found[i]["admin1"]) == (place, *gazetteer[place][3:])
    assert nearest_place(table, places.limit(0), broadcast_bytes=broadcast_bytes).where("place_id is not null").isEmpty()


def star(rng: random.Random, x: float, y: float, size: float, corners: int) -> list[list[float]]:
    """A closed ring with jagged sides."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
    ring = [[x + math.cos(t) * size * rng.uniform(0.3, 1), y + math.sin(t) * size * rng.uniform(0.3, 1)] for t in turns]
    return [*ring, ring[0]]


def inside(rings: list, x: float, y: float) -> bool:
    """The even-odd rule over all edges."""
    edges = [(*a, *b) for ring in rings for a, b in zip(ring, ring[1:], strict=False)]
    return sum((y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1) for x1, y1, x2, y2 in edges) % 2 == 1


@pytest.fixture(scope="module")
def shapes():
    """Area number, part and rings: overlapping stars with holes, boxes with round corners, a thin and a degenerate part."""
    rng = random.Random(6)
    out = []
    for area in range(8):
        x, y = rng.uniform(-20, 20), rng.uniform(-20, 20)
        out.append((area, 0, [star(rng, x, y, 9, 200), star(rng, x, y, 2, 12)]))
    box = lambda w, s, e, n: [[w, s], [e, s], [e, n], [w, n], [w, s]]
    out += [(8, 0, [box(-30.0, -30.0, 30.0, -24.0), box(-10.0, -28.0, 0.0, -26.0)]), (8, 1, [box(-30.0, 24.0, -22.0, 24.001)]),
            (9, 0, [box(24.0, 20.0, 26.0, 22.0)]), (10, 0, [[[1.0, 1.0]]])]
    return out


@pytest.mark.parametrize("broadcast_bytes", [10**8, 0])
def test_areas_as_by_all_edges(spark, shapes, broadcast_bytes):
    rng = random.Random(2)
    points = [(i, rng.uniform(-32, 32), rng.uniform(-32, 32)) for i in range(1500)]
    points += [(2000 + i, y + 0.0005, x + 0.5) for i, (y, x) in enumerate([(24.0, -25.0), (-27.0, -5.0), (21.0, 24.5), (50.0, 50.0)])]
    parts = spark.createDataFrame(shapes, "id_1 int, part int, rings array<array<array<double>>>")
    lons, lats = (F.transform(F.flatten("rings"), get) for get in (lambda p: F.get(p, 0), lambda p: F.get(p, 1)))
    parts = parts.withColumns({"min_lon": F.array_min(lons), "max_lon": F.array_max(lons),
                               "min_lat": F.array_min(lats), "max_lat": F.array_max(lats)})
    table = spark.createDataFrame([*points, (-1, None, None)], POINTS)
    found = {r["tweet_id"]: r["id_1"] for r in containing_area(table, parts, broadcast_bytes=broadcast_bytes).collect()}
    for i, y, x in points:
        assert found[i] == min((area for area, _, rings in shapes if inside(rings, x, y)), default=None)
    assert found[-1] is None
    most = area_cells(parts).select(F.explode("_parts").alias("p")).agg(F.max(F.size("p.edges"))).first()[0]
    assert most < 120  # a star has over 200 edges
