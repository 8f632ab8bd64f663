"""Shapes and draws in the form in which maps and samplers deliver them.

All features and draws are made up for the test.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from statemood.operators import chains
from statemood.session import fresh_path
from statemood.sources.boundaries import read_boundary_file

BOX = [[[0, 0], [2.5, 0], [2.5, 1e-7], [0, 1], [0, 0]]]


def feature(pid: int, kind: str | None, coordinates, **others) -> str:
    geometry = kind and {"type": kind, "coordinates": coordinates}
    return json.dumps({"type": "Feature", "properties": {"pid": pid, "id_1": pid + 1, "name_1": "Örland, D.", "varname_1": "x|ÖD|OD"},
                       "geometry": geometry} | others, ensure_ascii=pid % 2 == 0)


def test_features_become_parts_or_are_reported(spark):
    good = [feature(1, "Polygon", BOX), feature(2, "MultiPolygon", [BOX, [*BOX, *BOX]], bbox=[0, 1]), ""]
    bad = [feature(3, "Polygon", [BOX]), feature(4, "MultiPolygon", BOX), feature(5, None, None), feature(6, "Point", [1, 2]),
           good[0][:-20], good[0] + good[0], "[]", feature(7, "Polygon", None)]
    path, rejected = fresh_path(spark, "features"), fresh_path(spark, "rejected")
    spark.createDataFrame([(line,) for line in good + bad], "value string").repartition(3).write.text(path)
    rows = {(r["pid"], r["part"]): r for r in read_boundary_file(spark, path, rejected).collect()}
    assert set(rows) == {(1, 0), (2, 0), (2, 1)}
    assert all((r["name"], r["code"], r["id_1"]) == ("Örland, D.", "OD", r["pid"] + 1) for r in rows.values())
    assert rows[1, 0]["rings"] == BOX and rows[2, 1]["n_rings"] == 2 and rows[1, 0]["max_lon"] == 2.5
    assert sorted(r["line"] for r in spark.read.parquet(rejected).collect()) == sorted(bad)


def test_wide_draws_keep_every_name(spark):
    names = ["mu", "MU", "theta[1,2]", "a.b", "two words", "`tick`"]
    rows = [(1, chain, i, *[float(100 * chain + 10 * i + k) if (k + i) % 4 else None for k in range(len(names))])
            for chain in (1, 2) for i in (1, 2, 3)]
    plain = ", ".join(f"p{k} double" for k in range(len(names)))
    wide = spark.createDataFrame(rows, f"fit_id bigint, chain int, iter bigint, {plain}").toDF("fit_id", "chain", "iter", *names)
    expected = {(1, names[k], r[1], r[2], r[3 + k]) for r in rows for k in range(len(names)) if r[3 + k] is not None}
    assert {tuple(r) for r in chains.long_draws(wide).collect()} == expected
    trace = chains.all_traces(chains.long_draws(wide)).where(F.col("param") == "MU").orderBy("pos").collect()
    assert [(r["chain"], r["iter"], r["pos"]) for r in trace] == [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 4)]
    assert chains.long_draws(wide.select("iter", "fit_id", "chain")).count() == 0
