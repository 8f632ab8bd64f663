"""Raw feed lines: parse JSON records with a declared schema and classify them.

A line is a post (an object with an integer ``id`` and a ``created_at``
string), a delete notice (``{"delete": {"status": {"id", "user_id"}}}``), a
rate-limit notice (``{"limit": ...}``) or bad.  Bad is everything else: what is
not valid JSON from its first to its last character, what names a field twice,
and objects that are none of these.  One bad line never fails a job, and an
optional field of an unexpected kind is null without making its post bad.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.functions.text import whole_json

NUMBER = "BIGINT|DECIMAL.*|DOUBLE|FLOAT"
#: The fields read from a record: where each stands, the JSON kinds it may have, and its type here.
RECORD_SCHEMA = {
    "id": ("id", "BIGINT", "bigint"),
    "created_at": ("created_at", "STRING", "string"),
    "text": ("text", "STRING", "string"),
    "user_id": ("user.id", "BIGINT", "bigint"),
    "lon": ("coordinates.coordinates[0]", NUMBER, "double"),
    "lat": ("coordinates.coordinates[1]", NUMBER, "double"),
    "beyond_point": ("coordinates.coordinates[2]", ".*", "string"),
    "lang": ("lang", "STRING", "string"),
    "delete": ("delete", "OBJECT.*", "string"),
    "deleted_id": ("delete.status.id", "BIGINT", "bigint"),
    "limit": ("limit", "(?!VOID).*", "string"),
}

# created_at as the feed writes it, e.g. "Sun Mar 01 01:19:24 +0000 2026"; the
# weekday is dropped before parsing since it carries no information.
CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def parse_created_at(c):
    """Parse the feed's ``created_at`` text to a UTC timestamp (NULL if malformed)."""
    return F.try_to_timestamp(F.substring(c, 5, 64), F.lit(CREATED_AT_PATTERN))


def record_field(record: Column, name: str) -> Column:
    """A field of ``RECORD_SCHEMA``, null if it is missing or of another kind."""
    path, kinds, target = RECORD_SCHEMA[name]
    kind = F.schema_of_variant(F.try_variant_get(record, f"$.r.{path}", "variant"))
    return F.when(kind.rlike(f"^({kinds})$"), F.try_variant_get(record, f"$.r.{path}", target))


# The fields that tell of what kind a line is.
KIND_FIELDS = ("id", "created_at", "delete", "limit")


def _with_record(lines: DataFrame, line_col: str, names: Iterable[str]) -> DataFrame:
    """Parse every line; adds the struct ``_f`` of the named record fields."""
    # Inside the lambda the record is a value, so a line is parsed once for all fields.
    fields = F.transform(F.array(whole_json(F.col(line_col))),
                         lambda record: F.struct(*[record_field(record, name).alias(name) for name in names]))
    return lines.withColumn("_f", F.explode(fields))


def _kind(r: Column) -> Column:
    return (F.when(r["id"].isNotNull() & r["created_at"].isNotNull(), F.lit("post"))
            .when(r["delete"].isNotNull(), F.lit("delete"))
            .when(r["limit"].isNotNull(), F.lit("limit"))
            .otherwise(F.lit("bad")))


def bad_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that :func:`classify_lines` calls bad, found without reading the other fields of their records."""
    return _with_record(lines, line_col, KIND_FIELDS).where(_kind(F.col("_f")) == "bad").select(*lines.columns)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line; adds ``kind`` ('post', 'delete', 'limit', 'bad') and record fields."""
    parsed = _with_record(lines, line_col, RECORD_SCHEMA)
    r = F.col("_f")
    has_pt = r["lon"].isNotNull() & r["lat"].isNotNull() & r["beyond_point"].isNull()
    return parsed.select(
        *lines.columns, _kind(r).alias("kind"),
        r["id"].alias("tweet_id"), r["user_id"].alias("user_id"),
        parse_created_at(r["created_at"]).alias("created_at"),
        r["text"].alias("text"),
        F.when(has_pt, r["lon"]).alias("lon"), F.when(has_pt, r["lat"]).alias("lat"),
        r["lang"].alias("lang"), r["deleted_id"].alias("deleted_id"),
    )


POST_COLUMNS = ["offset", "arrived_at", "tweet_id", "user_id", "created_at", "text", "lon", "lat", "lang"]


def write_by_kind(classified: DataFrame, path: str, line_col: str = "line") -> None:
    """Write classified lines in one pass, each kind to its own table.

    ``kind=post`` holds the posts, ``kind=delete`` the delete notices and
    ``kind=bad`` the quarantined lines, which alone keep their text.  Limit
    notices are not written.
    """
    text = F.when(F.col("kind") == "bad", F.col(line_col))
    (classified.where("kind <> 'limit'").withColumn(line_col, text)
     .write.mode("overwrite").partitionBy("kind").parquet(path))
