"""Area shapes from stored GeoJSON coordinates.

``coordinates`` holds JSON text whose depth depends on the geometry type:
rings of ``[lon, lat]`` points for a Polygon (depth 3) and a list of such
polygons for a MultiPolygon (depth 4).  ``from_json`` returns NULL when the
depth does not match the schema, so the type decides which schema applies.
Every part and every ring (holes included) is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.functions.text import whole_json
from statemood.session import fresh_path

RINGS = "array<array<array<double>>>"
PARTS = "array<array<array<array<double>>>>"


def area_code(varname: Column) -> Column:
    """The alias of a pipe-separated list that is exactly two capital letters."""
    aliases = F.transform(F.split(varname, r"\|"), lambda a: F.trim(a))
    return F.get(F.filter(aliases, lambda a: a.rlike("^[A-Z]{2}$")), 0)


def _parts() -> Column:
    """The parts of a shape, each a list of rings; null if the coordinates are not nested as ``geom_type`` demands."""
    rings = F.from_json("coordinates", RINGS)
    return (F.when((F.col("geom_type") == "Polygon") & rings.isNotNull(), F.array(rings))
            .when(F.col("geom_type") == "MultiPolygon", F.from_json("coordinates", PARTS)))


def polygon_parts(areas: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (id_1, part): name, code, rings, n_rings and bounding box, after the columns named in ``extra``."""
    exploded = areas.select(*extra, "id_1", F.col("name_1").alias("name"),
                            area_code(F.col("varname_1")).alias("code"),
                            F.posexplode(_parts()).alias("part", "rings"))
    points = F.flatten(F.col("rings"))
    return exploded.select(
        *extra, "id_1", "part", "name", "code", "rings",
        F.size("rings").alias("n_rings"),
        F.array_min(F.transform(points, lambda p: F.get(p, 0))).alias("min_lon"),
        F.array_max(F.transform(points, lambda p: F.get(p, 0))).alias("max_lon"),
        F.array_min(F.transform(points, lambda p: F.get(p, 1))).alias("min_lat"),
        F.array_max(F.transform(points, lambda p: F.get(p, 1))).alias("max_lat"))


#: Where a feature holds the columns of an area, and their types.
FEATURE_FIELDS = {
    "pid": ("properties.pid", "bigint"), "id_1": ("properties.id_1", "int"), "name_1": ("properties.name_1", "string"),
    "varname_1": ("properties.varname_1", "string"), "geom_type": ("geometry.type", "string"),
    "coordinates": ("geometry.coordinates", "string"),
}


def read_boundary_file(spark: SparkSession, path: str, rejected_path: str | None = None) -> DataFrame:
    """Area shapes from a text file, or a folder of them, with one GeoJSON feature a line.

    Returns the rows of :func:`polygon_parts` with the feature's ``pid``.  Lines that
    give no shape are written as a table ``line`` to ``rejected_path`` (default: a
    fresh folder in the session's scratch space): what is not valid JSON, and features
    whose geometry is null, of another type, or not nested as its type demands.
    Blank lines are skipped.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line").where(F.trim("line") != "")
    features = lines.withColumn("_f", whole_json(F.col("line"))).select(
        "line", *[F.try_variant_get("_f", f"$.r.{at}", kind).alias(name) for name, (at, kind) in FEATURE_FIELDS.items()])
    (features.where(F.coalesce(F.size(_parts()), F.lit(0)) <= 0).select("line")
     .write.mode("overwrite").parquet(rejected_path or fresh_path(spark, "rejected_features")))
    return polygon_parts(features, ("pid",))
