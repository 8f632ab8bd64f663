"""Outside factors: pairwise-complete correlations and predictive mean matching.

Both work on the per-state table (one row per state joined to its factors),
but are written as DataFrame jobs so they accept a factor table of any size:

* :func:`correlation_matrix` is one aggregate holding ``covar_samp`` and
  ``var_samp`` for every ordered pair of variables, over the rows where both
  are present, then an ``inline`` into long form.
* :func:`impute_pmm` runs chained predictive mean matching.  Per incomplete
  column and sweep, only the small Gram matrix ``X'X, X'y`` reaches the
  driver; predictions are Column expressions; donors are the observed rows
  with the nearest predictions, looked up in ranges of predictions that hold
  about ``RANGE_ROWS`` observed rows each; a seeded hash picks one of the five.
  The table is written after each column, so the plan stays bounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.functions.special import f_sf
from statemood.operators.groups import seeded_uniform
from statemood.session import saved


def correlation_matrix(df: DataFrame, variables: list[str]) -> DataFrame:
    """``var_a, var_b, n, r`` for every ordered pair, pairwise-complete.

    ``r`` is NULL when either variable is constant over the shared rows or
    fewer than two rows are shared; the diagonal is exactly 1 otherwise.
    """
    aggs = []
    for a in variables:
        for b in variables:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            va, vb = F.var_samp(xa), F.var_samp(xb)
            r = F.try_divide(F.covar_samp(xa, xb), F.sqrt(va * vb))
            if a == b:
                r = F.when(va > 0, F.lit(1.0))
            r = F.when((va > 0) & (vb > 0), r)
            aggs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"),
                                 F.count_if(both).cast("bigint").alias("n"), r.alias("r")))
    return df.agg(F.array(*aggs).alias("_m")).select(F.inline("_m"))


REGRESSION = "term string, n bigint, coefficient double, std_error double, t_value double, p_value double, r_squared double"


def least_squares(df: DataFrame, target: str, variables: list[str]) -> DataFrame:
    """Regress ``target`` on a constant and all ``variables`` together: one row per term, ``intercept`` first.

    Uses the ``n`` rows that have every value.  Two aggregates reduce the table to
    means and centred products, so only a matrix of the variables reaches the driver.
    All but ``term`` and ``n`` is NULL if there are no more rows than terms, or if the
    variables are linearly dependent; tests and ``r_squared`` are if the target never varies.
    """
    names = [target, *variables]
    rows = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(names)]).dropna()
    *means, n = rows.agg(*[F.avg(c) for c in rows.columns], F.count(F.lit(1))).first()
    terms, freedom = ["intercept", *variables], n - len(names)
    nothing = df.sparkSession.createDataFrame([(term, n, *[None] * 5) for term in terms], REGRESSION)
    if freedom <= 0:
        return nothing
    centred = [F.col(c) - F.lit(mean) for c, mean in zip(rows.columns, means, strict=True)]
    products = np.array(rows.agg(*[F.sum(a * b).alias(f"p{i}_{j}") for i, a in enumerate(centred) for j, b in enumerate(centred)]).first(),
                        float).reshape(len(names), len(names))
    spread = np.sqrt(np.diag(products)[1:])
    if not spread.all() or np.linalg.cond(products[1:, 1:] / np.outer(spread, spread)) > 1e12:
        return nothing
    inverse = np.linalg.inv(products[1:, 1:] / np.outer(spread, spread)) / np.outer(spread, spread)
    slopes, centre, total = inverse @ products[1:, 0], np.array(means[1:]), products[0, 0]
    left = max(total - slopes @ products[1:, 0], 0.0)
    coefficients = [means[0] - centre @ slopes, *slopes]
    errors = np.sqrt(left / freedom * np.append(1 / n + centre @ inverse @ centre, np.diag(inverse)))
    found = []
    for term, coefficient, error in zip(terms, coefficients, errors, strict=True):
        t = coefficient / error if total > 0 and error > 0 else None
        found.append((term, n, float(coefficient), float(error), None if t is None else float(t),
                      None if t is None else f_sf(t * t, 1, freedom), float(1 - left / total) if total > 0 else None))
    return df.sparkSession.createDataFrame(found, REGRESSION)


def _ridge_solve(gram: np.ndarray, xty: np.ndarray, ridge: float = 1e-5) -> np.ndarray:
    reg = gram + ridge * np.diag(np.maximum(np.diag(gram), 1e-12))
    return np.linalg.solve(reg, xty)


RANGE_ROWS, MOST_RANGES = 10_000, 5_000


def _nearest_donors(key: str, donors: int):
    """For one range: the value that each row with a missing cell takes from the observed rows in and next to the range."""
    def pick(observed: pd.DataFrame, missing: pd.DataFrame) -> pd.DataFrame:
        observed = observed.sort_values(["at", "key"])
        at, value = observed["at"].to_numpy(), observed["value"].to_numpy()
        fills = []
        for place, draw in zip(missing["at"], missing["draw"], strict=True):
            first = np.searchsorted(at, place, side="right")
            near = np.arange(max(first - donors, 0), min(first + donors, len(at)))
            near = near[np.argsort(abs(at[near] - place), kind="stable")][:donors]
            fills.append(value[near[int(draw * len(near))]])
        return pd.DataFrame({key: missing["key"], "_fill": fills})
    return pick


def _donor_fill(cur: DataFrame, key: str, col: str, pred: str, observed: str, n_observed: int,
                donors: int, seed: int, sweep: int) -> DataFrame:
    """Replace missing ``col`` cells by the observed value of a nearby-prediction donor.

    The ranges end at quantiles of the observed predictions, so each holds more rows than
    ``donors``, and the nearest ones lie in a row's own range or the next on either side.
    """
    bounds = []
    ranges = min(n_observed // RANGE_ROWS, MOST_RANGES)
    if ranges > 1:
        shares = [i / ranges for i in range(1, ranges)]
        bounds = sorted(set(cur.where(observed).agg(F.percentile_approx(pred, shares, 20 * ranges)).first()[0]))
    place = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda b: b < F.col(pred))) if bounds else F.lit(0)
    own = [F.col(key).alias("key"), F.col(pred).alias("at")]
    near = F.array(place - 1, place, place + 1) if bounds else F.array(place)
    given = cur.where(observed).select(*own, F.col(col).alias("value"), F.explode(near).alias("range"))
    draw = seeded_uniform(seed, F.col(key).cast("string"), F.lit(col), F.lit(sweep))
    missing = cur.where(~F.col(observed)).select(*own, draw.alias("draw"), place.alias("range"))
    fills = given.groupBy("range").cogroup(missing.groupBy("range")).applyInPandas(
        _nearest_donors(key, donors), T.StructType([cur.schema[key], T.StructField("_fill", T.DoubleType())]))
    return (cur.join(fills, key, "left")
            .withColumn(col, F.when(F.col(observed), F.col(col)).otherwise(F.col("_fill")))
            .drop("_fill"))


def impute_pmm(df: DataFrame, key: str, columns: list[str], sweeps: int = 5, donors: int = 5,
               seed: int = 2024) -> DataFrame:
    """Fill NULL cells of ``columns`` by chained predictive mean matching.

    Observed cells are never changed and every fill is an observed value of
    its own column; the same seed gives the same output.
    """
    base = df.select(key, *[F.col(c).cast("double").alias(c) for c in columns])
    flags = {c: f"_obs_{c}" for c in columns}
    means = base.agg(*[F.avg(c).alias(c) for c in columns]).first()
    missing = base.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns], F.count(F.lit(1)).alias("_rows")).first()
    rows = missing["_rows"]
    incomplete = [c for c in columns if missing[c] > 0 and means[c] is not None]
    cur = base.withColumns({flags[c]: F.col(c).isNotNull() for c in columns})
    cur = cur.withColumns({c: F.coalesce(F.col(c), F.lit(means[c])) for c in incomplete})
    for sweep in range(sweeps):
        for col in incomplete:
            others = [c for c in columns if c != col and means[c] is not None]
            feats = [F.lit(1.0)] + [F.coalesce(F.col(c), F.lit(means[c])) for c in others]
            obs = cur.where(F.col(flags[col]))
            gram_cells = [F.sum(a * b) for a in feats for b in feats] + [F.sum(a * F.col(col)) for a in feats]
            row = obs.agg(*[g.alias(f"g{i}") for i, g in enumerate(gram_cells)]).first()
            p = len(feats)
            vals = np.array([row[f"g{i}"] or 0.0 for i in range(len(gram_cells))])
            beta = _ridge_solve(vals[:p * p].reshape(p, p), vals[p * p:])
            pred = sum((F.lit(float(b)) * f for b, f in zip(beta, feats)), F.lit(0.0))
            cur = cur.withColumn("_pred", pred)
            cur = _donor_fill(cur, key, col, "_pred", flags[col], rows - missing[col], donors, seed, sweep).drop("_pred")
            cur = saved(cur, "imputed")
    return cur.select(key, *columns)
