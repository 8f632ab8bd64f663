"""Spatial joins: nearest gazetteer place and point-in-polygon.

Catalyst has no spatial index, so both joins are grid-cell *equi*-joins.  With
tables of places or shapes that are small enough to broadcast, they keep the
large side (posts) narrow: no shuffle of posts, no exploded pairs.

Nearest place
    For a cell size ``s`` every cell carries the array of places in its 3x3
    block of neighbours.  A point looks up its own cell (a broadcast hash
    join), takes the closest candidate, and accepts it when that distance is
    below ``s``: any place closer than ``s`` lies in the 3x3 block, so the
    answer is exact.  Points left over retry at coarser sizes (the join key is
    NULL for points already resolved, so they do no work there).  Dense metro areas
    are handled by the fine levels, sparse areas and offshore points by the coarse
    ones.  Far from all places, a point first compares its distances to the boxes
    around groups of places, and then looks only into those that can hold the nearest.

    A gazetteer too large for that is searched with shuffles, once for each
    distinct point: see :func:`_nearest_by_search`.

Point in polygon
    Shapes are cut up by the grid.  A cell holds the edges that pass through it and,
    for each part, whether its lower left corner is inside; a point is inside as
    well if the way to it from the corner crosses an even number of edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell sizes in degrees, finest first.
NEAREST_LEVELS = (0.125, 0.5, 2.0, 8.0)
# The most that the candidate tables of one level may take to be broadcast, and what a place takes there.
BROADCAST_BYTES = 100_000_000
PLACE_BYTES = 9 * 32
# Accept a candidate only when it is safely inside the 3x3 block.
_GUARD = 0.999999
BLOCK = [(dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]


def _block_around(cy: Column, cx: Column) -> Column:
    """The cells of the 3x3 block around a cell."""
    return F.array(*[F.struct((cy + dy).alias("_cy"), (cx + dx).alias("_cx")) for dy, dx in BLOCK])


def _cell_candidates(places: DataFrame, size: float) -> DataFrame:
    """cell (cy, cx) -> places in its 3x3 neighbourhood, as (lat, lon, place_id) structs."""
    cells = _block_around(F.floor(F.col("lat") / size), F.floor(F.col("lon") / size))
    return (places.select(F.inline(cells), F.struct("lat", "lon", "place_id").alias("c"))
            .groupBy("_cy", "_cx").agg(F.collect_list("c").alias("_cands")))


def _boxed_places(places: DataFrame, size: float) -> DataFrame:
    """One row with all places in groups by cell, each with the box that they fill."""
    boxes = places.groupBy(F.floor(F.col("lat") / size), F.floor(F.col("lon") / size)).agg(
        F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"), F.max("lon").alias("east"),
        F.collect_list(F.struct("lat", "lon", "place_id")).alias("places"))
    return boxes.agg(F.collect_list(F.struct("south", "north", "west", "east", "places")).alias("_boxes"))


def _in_reach(boxes: Column, lat: Column, lon: Column) -> Column:
    """The places of all boxes that are no farther than the far side of another."""
    def squared(dy: Column, dx: Column) -> Column:
        return dy * dy + dx * dx
    most = F.array_min(F.transform(boxes, lambda b: squared(
        F.greatest(F.abs(lat - b["south"]), F.abs(lat - b["north"])), F.greatest(F.abs(lon - b["west"]), F.abs(lon - b["east"])))))
    near = F.filter(boxes, lambda b: _GUARD * squared(
        F.greatest(b["south"] - lat, lat - b["north"], F.lit(0.0)), F.greatest(b["west"] - lon, lon - b["east"], F.lit(0.0))) <= most)
    return F.flatten(F.transform(near, lambda b: b["places"]))


def _closest(cands: Column, lat: Column, lon: Column) -> Column:
    """Smallest (squared distance, place_id) over a candidate array."""
    return F.array_min(F.transform(cands, lambda c: F.struct(
        ((lat - c["lat"]) * (lat - c["lat"]) + (lon - c["lon"]) * (lon - c["lon"])).alias("d2"),
        c["place_id"].alias("place_id"))))


def _with_place(points: DataFrame, places: DataFrame, best: str) -> DataFrame:
    """Replace the struct ``best`` by the place's columns and distance."""
    attrs = places.select(F.col("place_id").alias("_pid"), "cc", "admin1")
    return (points.join(attrs, F.col(f"{best}.place_id") == F.col("_pid"), "left")
            .withColumn("place_id", F.col(f"{best}.place_id")).withColumn("dist_deg", F.sqrt(F.col(f"{best}.d2")))
            .drop(best, "_pid"))


def _where_located(points: DataFrame, lat: str, lon: str, locate) -> DataFrame:
    """Apply ``locate`` to the points with coordinates alone: the others would meet in one task of its shuffle."""
    here = F.col(lat).isNotNull() & F.col(lon).isNotNull()
    return locate(points.where(here)).unionByName(points.where(~here), allowMissingColumns=True)


def nearest_place(points: DataFrame, places: DataFrame, lat: str = "lat", lon: str = "lon",
                  levels: tuple[float, ...] = NEAREST_LEVELS, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Append ``place_id, cc, admin1, dist_deg`` of each point's nearest place.

    Distance is Euclidean on raw degrees over (lat, lon) with no cut-off and no
    country filter; equal distances go to the lowest ``place_id``.  Points with
    a NULL coordinate get NULLs.  A stream needs a gazetteer that can be broadcast.
    """
    gaz = places.select("place_id", "lat", "lon").where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull())
    if gaz.count() * PLACE_BYTES > broadcast_bytes:
        return _nearest_by_search(points, places, gaz, lat, lon)
    out = points.withColumn("_best", F.lit(None).cast("struct<d2:double,place_id:bigint>"))
    plat, plon = F.col(lat), F.col(lon)
    open_ = F.col("_best").isNull() & plat.isNotNull() & plon.isNotNull()
    for size in levels:
        cy, cx = F.floor(plat / size), F.floor(plon / size)
        out = (out.withColumns({"_cy": F.when(open_, cy), "_cx": F.when(open_, cx)})
               .join(F.broadcast(_cell_candidates(gaz, size)), ["_cy", "_cx"], "left"))
        # The closest candidate is materialised once; it is read twice below.
        out = out.withColumn("_found", _closest(F.col("_cands"), plat, plon))
        found = F.col("_found")
        accept = found["d2"] < F.lit((size * _GUARD) ** 2)
        out = (out.withColumn("_best", F.coalesce(F.col("_best"), F.when(accept, found)))
               .drop("_cy", "_cx", "_cands", "_found"))
    out = out.join(F.broadcast(_boxed_places(gaz, levels[-1])), open_, "left")
    out = out.withColumn("_best", F.coalesce("_best", _closest(_in_reach(F.col("_boxes"), plat, plon), plat, plon))).drop("_boxes")
    return _with_place(out, F.broadcast(places), "_best")


# Cell sizes of the search: the finest, and how much larger the cells of each level are than those of the one before.
FINEST_CELL, LEVEL_STEP = 0.02, 3


def _nearest_by_search(points: DataFrame, places: DataFrame, gaz: DataFrame, lat: str, lon: str) -> DataFrame:
    """The nearest place for gazetteers of any size, through a tree of occupied cells.

    Cells of a level are ``LEVEL_STEP`` times as large as those of the level below.
    For each distinct point, the finest level with a place in the 3x3 block
    around it bounds how far its nearest place can be.  Then the point is compared with
    the places of only those cells of the next level that this distance reaches.
    Finer cells around the point are empty, so these are few where places are dense.
    """
    spots = (points.select(F.col(lat).cast("double").alias("_lat"), F.col(lon).cast("double").alias("_lon"))
             .where("_lat is not null and _lon is not null").distinct())
    extent = [F.max(F.greatest(F.abs(y), F.abs(x))) for y, x in (("lat", "lon"), ("_lat", "_lon"))]
    reach = max(gaz.agg(extent[0]).first()[0] or 0.0, spots.agg(extent[1]).first()[0] or 0.0)
    sizes = [FINEST_CELL]
    while sizes[-1] <= reach:  # at the last level, every block holds all places
        sizes.append(sizes[-1] * LEVEL_STEP)
    sizes.append(sizes[-1] * LEVEL_STEP)
    by_level = F.posexplode(F.array(*map(F.lit, sizes))).alias("level", "size")
    cell = lambda y, x: [F.floor(F.col(y) / F.col("size")).alias("_cy"), F.floor(F.col(x) / F.col("size")).alias("_cx")]

    held = gaz.select("*", by_level).select("level", "place_id", "lat", "lon", *cell("lat", "lon"))
    near_places = (held.select("level", "_cy", "_cx").distinct()
                   .select("level", F.inline(_block_around(F.col("_cy"), F.col("_cx")))).distinct())
    level = (spots.select("*", by_level).select("_lat", "_lon", "level", "size", *cell("_lat", "_lon"))
             .join(near_places, ["level", "_cy", "_cx"], "left_semi")
             .groupBy("_lat", "_lon").agg(F.min("level").alias("found")))

    bound = 8.000001 * F.pow(F.get(F.array(*map(F.lit, sizes)), F.col("found")), F.lit(2))  # two diagonals of a cell, squared
    asked = level.select("_lat", "_lon", bound.alias("bound"), (F.col("found") + 1).alias("level"),
                         F.get(F.array(*map(F.lit, sizes)), F.col("found") + 1).alias("size"))
    asked = asked.select("*", F.inline(_block_around(*[F.floor(F.col(c) / F.col("size")) for c in ("_lat", "_lon")])))
    gap = lambda c, at: F.greatest(F.col(at) * F.col("size") - F.col(c), F.col(c) - (F.col(at) + 1) * F.col("size"), F.lit(0.0))
    asked = asked.where(gap("_lat", "_cy") * gap("_lat", "_cy") + gap("_lon", "_cx") * gap("_lon", "_cx") <= F.col("bound"))
    dy, dx = F.col("_lat") - F.col("lat"), F.col("_lon") - F.col("lon")
    best = (asked.join(held, ["level", "_cy", "_cx"]).select("_lat", "_lon", (dy * dy + dx * dx).alias("d2"), "place_id")
            .groupBy("_lat", "_lon").agg(F.min(F.struct("d2", "place_id")).alias("_best")))

    found = _with_place(best, places, "_best")
    same = (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon"))
    return _where_located(points, lat, lon, lambda located: located.join(found, same, "left").drop("_lat", "_lon"))


# ---------------------------------------------------------------- polygons

POLYGON_CELL = 2.0
# What an edge takes in the table of cells.
EDGE_BYTES = 48
# Where in a cell its reference point lies, as parts of its sides: off any round coordinate, so that no edge goes through it.
REFERENCE_Y, REFERENCE_X = 0.7071067811865476, 0.6180339887498949


def _at(a: Column, a1: Column, b1: Column, a2: Column, b2: Column) -> Column:
    """The second coordinate of the line through (a1, b1) and (a2, b2) where its first is ``a``."""
    return b1 + (a - a1) * (b2 - b1) / (a2 - a1)


def _edges(parts: DataFrame) -> DataFrame:
    """``id_1, part, x1, y1, x2, y2`` for every edge of every ring."""
    def of_ring(ring: Column) -> Column:
        start = lambda i, c: F.get(F.get(ring, i), c)
        return F.transform(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), lambda end, i: F.struct(
            start(i, 0).alias("x1"), start(i, 1).alias("y1"), F.get(end, 0).alias("x2"), F.get(end, 1).alias("y2")))
    return parts.select("id_1", "part", F.inline(F.flatten(F.transform("rings", of_ring))))


def area_cells(parts: DataFrame, size: float = POLYGON_CELL) -> DataFrame:
    """Area shapes cut up by a grid: ``_cy, _cx, _parts``, with the parts that reach into each cell.

    A part brings the edges that pass through the cell, and whether the cell's
    reference point is ``inside`` it.  However detailed a shape is, a cell holds only its own edges.
    """
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    span = lambda low, high: F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))
    rows = _edges(parts).withColumn("_cy", span(F.least(y1, y2), F.greatest(y1, y2)))

    # The columns that an edge passes in its row of cells, with a margin for rounding.
    low, high = F.greatest(F.least(y1, y2), F.col("_cy") * size), F.least(F.greatest(y1, y2), (F.col("_cy") + 1) * size)
    ends = [F.when(y1 == y2, x).otherwise(_at(y, y1, x1, y2, x2)) for y, x in ((low, x1), (high, x2))]
    margin = 1e-9 * size
    edges = (rows.withColumn("_cx", span(F.least(*ends) - margin, F.greatest(*ends) + margin))
             .groupBy("id_1", "part", "_cy", "_cx").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")))

    # A reference point is inside if an odd number of edges crosses its row to the right of it.
    height = (F.col("_cy") + REFERENCE_Y) * size
    crossings = (rows.where((y1 > height) != (y2 > height)).groupBy("id_1", "part", "_cy")
                 .agg(F.collect_list(_at(height, y1, x1, y2, x2)).alias("crossings")))
    place = (F.col("_cx") + REFERENCE_X) * size
    right = F.coalesce(F.size(F.filter("crossings", lambda x: x > place)), F.lit(0))
    cells = (parts.select("id_1", "part", "min_lon", "max_lon", span(F.col("min_lat"), F.col("max_lat")).alias("_cy"))
             .join(crossings, ["id_1", "part", "_cy"], "left").withColumn("_cx", span(F.col("min_lon"), F.col("max_lon")))
             .select("id_1", "part", "_cy", "_cx", (F.greatest(right, F.lit(0)) % 2 == 1).alias("inside")))
    return (cells.join(edges, ["id_1", "part", "_cy", "_cx"], "left").where(F.col("inside") | F.col("edges").isNotNull())
            .groupBy("_cy", "_cx").agg(F.collect_list(F.struct("id_1", "inside", "edges")).alias("_parts")))


def _is_inside(part: Column, x: Column, y: Column, size: float) -> Column:
    """Even-odd rule: the way from the cell's reference point, first up or down and then sideways, crosses edges of the cell alone."""
    from_x, from_y = (F.floor(x / size) + REFERENCE_X) * size, (F.floor(y / size) + REFERENCE_Y) * size

    def crosses(e: Column) -> Column:
        upright = F.when((e["x1"] > from_x) != (e["x2"] > from_x), _at(from_x, e["x1"], e["y1"], e["x2"], e["y2"]))
        level = F.when((e["y1"] > y) != (e["y2"] > y), _at(y, e["y1"], e["x1"], e["y2"], e["x2"]))
        return (F.coalesce(((upright > y) != (upright > from_y)).cast("int"), F.lit(0))
                + F.coalesce(((level > x) != (level > from_x)).cast("int"), F.lit(0)))
    crossed = F.aggregate(F.coalesce(part["edges"], F.array()), F.lit(0), lambda n, e: n + crosses(e))
    return (crossed + part["inside"].cast("int")) % 2 == 1


def containing_area(points: DataFrame, parts: DataFrame, lat: str = "lat", lon: str = "lon",
                    cell: float = POLYGON_CELL, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Append ``id_1`` of the lowest-numbered area with a part containing the point.

    ``parts`` is the output of :func:`statemood.sources.boundaries.polygon_parts`.
    Points in no area get NULL.  The table of cells is broadcast if all edges
    fit ``broadcast_bytes``; else points meet their cells in a shuffle.
    """
    x, y = F.col(lon), F.col(lat)
    cells = area_cells(parts, cell)
    edges = parts.agg(F.sum(F.size(F.flatten("rings")))).first()[0] or 0

    def locate(located: DataFrame) -> DataFrame:
        hits = F.filter("_parts", lambda part: _is_inside(part, x, y, cell))
        return (located.withColumns({"_cy": F.floor(y / cell), "_cx": F.floor(x / cell)})
                .join(F.broadcast(cells) if small else cells, ["_cy", "_cx"], "left")
                .withColumn("id_1", F.array_min(F.transform(hits, lambda part: part["id_1"])))
                .drop("_cy", "_cx", "_parts"))
    small = edges * EDGE_BYTES <= broadcast_bytes
    return locate(points) if small else _where_located(points, lat, lon, locate)
