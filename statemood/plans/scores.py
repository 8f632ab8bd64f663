"""Jobs over the (state, score) fact table and the tables that describe states.

Each function takes a session and the folder holding the tables and returns
a DataFrame; parameters have the defaults the analysis uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.operators import bayes, charts, distribution, factors, groups, inference, neighbours, pooling
from statemood.operators.order_stats import hdi, quantile_columns
from statemood.session import fresh_path, scratch_root
from statemood.sources.csv_io import CORRUPT, check_scores, corrupt_rows, read_factors, read_scores, write_scores
from statemood.sources.boundaries import polygon_parts
from statemood.sources.tables import FACTOR_COLUMNS, read_table

KEY, VALUE = "state", "score"
SCORE_BREAKS = (-1.0, -0.75, -0.5, -0.25, 0.0, 0.25, 0.5, 0.75, 1.0)


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "state_scores")


def happiest_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by mean score, happiest first, with row and scored counts."""
    out = groups.happiest(_scores(spark, tables_dir), KEY, VALUE)
    return out.select(KEY, "avg_score", "n", "n_scored", "rank")


def rank_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States in ascending order of mean score, each with its position on a bar chart's axis."""
    means = groups.group_means(_scores(spark, tables_dir), KEY, VALUE)
    return groups.rank_asc(means, "avg_score", KEY, "level").select(KEY, "avg_score", "level")


def distinct_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct state names, compared exactly."""
    return groups.distinct_groups(_scores(spark, tables_dir), KEY)


def group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per state and its position by count ascending."""
    return groups.group_counts(_scores(spark, tables_dir), KEY).select(KEY, "n", "order")


def profile_state_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column: type, rows, missing, distinct, min, quartiles, mean, max."""
    df = _scores(spark, tables_dir)
    counts = df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col(KEY).isNull()).alias("_ms"),
                    F.count_if(F.col(VALUE).isNull()).alias("_mv"),
                    F.count_distinct(KEY).alias("_ds"), F.count_distinct(VALUE).alias("_dv"),
                    F.min(VALUE).alias("min"), F.max(VALUE).alias("max"), F.avg(VALUE).alias("mean"))
    qs = quantile_columns(df, [], VALUE, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    row = counts.join(qs, F.lit(True), "left")
    null = F.lit(None).cast("double")
    state_row = row.select(F.lit(KEY).alias("column"), F.lit("string").alias("dtype"), "n_rows",
                           F.col("_ms").alias("n_missing"), F.col("_ds").alias("n_distinct"),
                           null.alias("min"), null.alias("q1"), null.alias("median"), null.alias("q3"),
                           null.alias("mean"), null.alias("max"))
    score_row = row.select(F.lit(VALUE).alias("column"), F.lit("double").alias("dtype"), "n_rows",
                           F.col("_mv").alias("n_missing"), F.col("_dv").alias("n_distinct"),
                           "min", "q1", "median", "q3", "mean", "max")
    return state_row.unionByName(score_row)


def profile_quality_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per factor column: rows, missing, min, quartiles, mean, max."""
    qf = read_table(spark, tables_dir, "quality_factors")
    long = qf.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v"))
                                        for c in FACTOR_COLUMNS])))
    stats = long.groupBy("column").agg(F.count(F.lit(1)).alias("n_rows"),
                                       F.count_if(F.col("v").isNull()).alias("n_missing"),
                                       F.min("v").alias("min"), F.max("v").alias("max"),
                                       F.avg("v").alias("mean"))
    qs = quantile_columns(long, ["column"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return stats.join(qs, "column", "left").select("column", "n_rows", "n_missing", "min", "q1",
                                                   "median", "q3", "mean", "max")


def groups_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States with at least one missing score."""
    return groups.groups_with_nulls(_scores(spark, tables_dir), KEY, VALUE)


def top_state_names(df: DataFrame, k: int = 2) -> list[str]:
    """The ``k`` most frequent states (ties by name), in title case."""
    rows = (df.groupBy(KEY).count().orderBy(F.desc("count"), F.asc(KEY)).limit(k).collect())
    return [r[KEY].title() for r in rows]


def filter_group(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> DataFrame:
    """Rows of the chosen states (default: the two most frequent), case and space ignored."""
    df = _scores(spark, tables_dir)
    return groups.filter_group(df, names if names is not None else top_state_names(df), KEY)


def group_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: count, mean and sample sd of non-null scores."""
    return groups.group_moments(_scores(spark, tables_dir), KEY, VALUE)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 40_000, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) score rows drawn without replacement for a seed."""
    return groups.sample_rows(_scores(spark, tables_dir), n, seed)


def encode_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alphabetical 1-based level of each state."""
    return groups.encode_levels(_scores(spark, tables_dir), KEY)


def bootstrap_means(spark: SparkSession, tables_dir: str, replicates: int = 200, seed: int = 7) -> DataFrame:
    """Bootstrap mean and standard error of each state's mean score."""
    return groups.bootstrap_means(_scores(spark, tables_dir), KEY, VALUE, replicates, seed)


def attach_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's two-letter code by name; unknown names get NULL."""
    states = groups.distinct_groups(_scores(spark, tables_dir), KEY)
    return charts.attach_codes(states, read_table(spark, tables_dir, "admin_areas"), KEY) \
        .select(KEY, "region", "code")


def kruskal_wallis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tie-corrected Kruskal-Wallis test across states."""
    return inference.kruskal_wallis(_scores(spark, tables_dir), KEY, VALUE)


def kruskal_pairwise(spark: SparkSession, tables_dir: str, alpha: float = 0.05) -> DataFrame:
    """Mean-rank multiple comparison for every pair of states."""
    return inference.kruskal_pairwise(_scores(spark, tables_dir), KEY, VALUE, alpha)


def filter_pairs(spark: SparkSession, tables_dir: str, pattern: str = "^NEW ") -> DataFrame:
    """Pairwise comparisons whose state names match a pattern."""
    return inference.filter_pairs(kruskal_pairwise(spark, tables_dir), pattern)


def compare_states(spark: SparkSession, tables_dir: str, target: str | None = None,
                   alpha: float = 0.05, side_path: str | None = None) -> DataFrame:
    """Pairs involving ``target`` (default: the most frequent state) after Kruskal-Wallis.

    The test over all states (H, df, p) is written as a side table to
    ``side_path`` (default: a fresh folder in the session's scratch space).
    """
    df = _scores(spark, tables_dir)
    name = target if target is not None else top_state_names(df, 1)[0]
    test = inference.kruskal_wallis(df, KEY, VALUE)
    test.write.mode("overwrite").parquet(side_path or fresh_path(spark, "kruskal_wallis"))
    pairs = inference.kruskal_pairwise(df, KEY, VALUE, alpha, with_ranks=True)
    t = name.strip().upper()
    return pairs.where((groups.fold_name(F.col("state_a")) == t) | (groups.fold_name(F.col("state_b")) == t))


def anova_oneway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA F test of equal mean score."""
    return inference.anova_oneway(_scores(spark, tables_dir), KEY, VALUE)


def tukey_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tukey-Kramer pairwise comparison of state means."""
    return inference.tukey_pairwise(_scores(spark, tables_dir), KEY, VALUE)


def score_hdi_by_state(spark: SparkSession, tables_dir: str, mass: float = 0.95) -> DataFrame:
    """95% HDI of each state's raw scores."""
    df = _scores(spark, tables_dir)
    h = hdi(df, [KEY], VALUE, mass).select(KEY, "hdi_low", "hdi_high")
    sizes = df.groupBy(KEY).agg(F.count(VALUE).alias("n"))
    return sizes.join(h, KEY, "left").select(KEY, "n", "hdi_low", "hdi_high")


def _with_all_states(df: DataFrame, out: DataFrame, cols: list[str]) -> DataFrame:
    states = df.select(KEY).distinct()
    return states.join(out, KEY, "left").select(KEY, *cols)


def state_positive_share(spark: SparkSession, tables_dir: str, comp_val: float = 0.0) -> DataFrame:
    """Share of each state's scores above ``comp_val``, and its complement."""
    df = _scores(spark, tables_dir)
    out = distribution.comparison_share(df, [KEY], VALUE, comp_val)
    res = _with_all_states(df, out.select(KEY, "n", F.col("p_gt").alias("share_gt"),
                                          F.col("p_le").alias("share_le")), ["n", "share_gt", "share_le"])
    return res.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))


def score_rope_by_state(spark: SparkSession, tables_dir: str, rope_low: float = -0.05,
                        rope_high: float = 0.05) -> DataFrame:
    """Shares of each state's scores below, inside and above the ROPE."""
    return distribution.rope_shares(_scores(spark, tables_dir), [KEY], VALUE, rope_low, rope_high)


def score_histogram_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density histogram of each state's scores, bins from its 95% HDI width."""
    return distribution.histogram(_scores(spark, tables_dir), [KEY], VALUE)


def histogram_given_breaks(spark: SparkSession, tables_dir: str,
                           breaks: tuple[float, ...] = SCORE_BREAKS) -> DataFrame:
    """Density histogram of each state's scores over the same breaks, so that states compare bin by bin."""
    return distribution.histogram_over(_scores(spark, tables_dir), [KEY], VALUE, list(breaks))


def score_density_mode_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median and density mode of each state's scores."""
    df = _scores(spark, tables_dir)
    ct = distribution.central_tendency(df, [KEY], VALUE)
    res = _with_all_states(df, ct, ["n", "mean", "median", "mode"])
    return res.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))


def approx_state_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles and quartiles per state within 1/accuracy rank error.

    ``percentile_approx`` keeps a bounded sketch per state, so even a state
    with billions of rows needs constant memory per task.
    """
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    df = _scores(spark, tables_dir).where(F.col(VALUE).isNotNull())
    agg = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"),
                              F.percentile_approx(VALUE, probs, accuracy).alias("_q"))
    return agg.select(KEY, "n", F.posexplode("_q").alias("_i", "value")).select(
        KEY, F.get(F.lit(probs), F.col("_i")).alias("p"), "n", "value")


def export_state_scores(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        overwrite: bool = False) -> DataFrame:
    """Write the score rows as a quoted CSV folder and return them read back.

    Rows that fail to parse on the way back are reported, not dropped.
    """
    path = out_path or fresh_path(spark, "export_state_scores")
    write_scores(_scores(spark, tables_dir), path, overwrite=overwrite)
    check_scores(spark, path)
    return read_scores(spark, path).select(KEY, VALUE)


def read_quality_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factor table with declared types; blanks stay NULL."""
    return read_table(spark, tables_dir, "quality_factors").select("code", *FACTOR_COLUMNS)


def impute_pmm(spark: SparkSession, tables_dir: str, seed: int = 2024) -> DataFrame:
    """Factor table with missing cells filled by chained predictive mean matching."""
    qf = read_quality_factors(spark, tables_dir)
    return factors.impute_pmm(qf, "code", FACTOR_COLUMNS, seed=seed)


def _state_factor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    means = groups.group_means(_scores(spark, tables_dir), KEY, VALUE)
    coded = charts.attach_codes(means, read_table(spark, tables_dir, "admin_areas"), KEY)
    qf = read_quality_factors(spark, tables_dir)
    return coded.where(F.col("code").isNotNull()).join(qf, "code", "inner")


def state_factor_table(spark: SparkSession, tables_dir: str, factors_path: str,
                       rejected_path: str | None = None) -> DataFrame:
    """Each state's mean score with the factors that a CSV file gives for its code.

    Rows of the file that do not fit the schema are written as a table to
    ``rejected_path`` (default: a fresh folder in the session's scratch space).
    """
    found = read_factors(spark, factors_path)
    corrupt_rows(found).write.mode("overwrite").parquet(rejected_path or fresh_path(spark, "rejected_factors"))
    means = groups.group_means(_scores(spark, tables_dir), KEY, VALUE)
    coded = charts.attach_codes(means, read_table(spark, tables_dir, "admin_areas"), KEY)
    return coded.join(found.where(F.col(CORRUPT).isNull()), "code").select(
        KEY, "code", "n", "avg_score", *FACTOR_COLUMNS)


def spatial_autocorrelation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether neighbouring states have similar mean scores: Moran's I beside each state's neighbours."""
    named = _scores(spark, tables_dir).select(groups.fold_name(F.col(KEY)).alias(KEY), VALUE)
    means = groups.group_means(named, KEY, VALUE).where("avg_score is not null").select(KEY, "avg_score")
    pairs = neighbours.neighbouring_areas(polygon_parts(read_table(spark, tables_dir, "admin_areas")))
    return neighbours.morans_i(means, pairs, KEY, "avg_score")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of mean score and the six factors."""
    rows = _state_factor_rows(spark, tables_dir)
    return factors.correlation_matrix(rows, ["avg_score"] + FACTOR_COLUMNS).select("var_a", "var_b", "n", "r")


def factor_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which factors go with a state's mean score when all are weighed together, since several measure the same thing."""
    found = factors.least_squares(_state_factor_rows(spark, tables_dir), "avg_score", FACTOR_COLUMNS)
    return found.withColumnRenamed("n", "n_states")


def explain_state_happiness(spark: SparkSession, tables_dir: str, seed: int = 2024) -> DataFrame:
    """Correlations of mean score and factors after imputing missing factor cells."""
    scratch_root(spark)
    # One row per state from here on: imputing must not read the scores again.
    rows = _state_factor_rows(spark, tables_dir).select("code", "avg_score", *FACTOR_COLUMNS).checkpoint()
    filled = factors.impute_pmm(rows.select("code", *FACTOR_COLUMNS), "code", FACTOR_COLUMNS, seed=seed)
    full = filled.join(rows.select("code", "avg_score"), "code")
    n = full.count()
    corr = factors.correlation_matrix(full, ["avg_score"] + FACTOR_COLUMNS)
    return corr.select("var_a", "var_b", "r", F.lit(n).cast("bigint").alias("n"))


def choropleth_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map rows: region, code, mean value, hover text and colour-scale position."""
    means = groups.group_means(_scores(spark, tables_dir), KEY, VALUE)
    coded = charts.attach_codes(means, read_table(spark, tables_dir, "admin_areas"), KEY)
    return charts.choropleth_table(coded, KEY)


def choropleth_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine quantile colour classes of the states' mean scores."""
    means = groups.group_means(_scores(spark, tables_dir), KEY, VALUE)
    map_input = means.select(F.lower(KEY).alias("region"), F.col("avg_score").alias("value"))
    return charts.choropleth_classes(map_input)


def posterior_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal-model posterior mean, sd and median of each state's mu and sigma."""
    summary = bayes.normal_posterior(_scores(spark, tables_dir), KEY, VALUE)
    return bayes.posterior_long(summary, KEY)


def state_posterior_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posterior of each state's mean score: mean, sd, median, mode, 95% HDI, P(mu > 0)."""
    s = bayes.normal_posterior(_scores(spark, tables_dir), KEY, VALUE)
    return s.select(KEY, "n", F.col("mu_mean").alias("post_mean"), F.col("mu_sd").alias("post_sd"),
                    F.col("mu_median").alias("post_median"), F.col("mu_mode").alias("post_mode"),
                    "hdi_low", "hdi_high", "p_gt_zero")


def sampled_posterior_normal(spark: SparkSession, tables_dir: str, n: int = 40_000, seed: int = 42) -> DataFrame:
    """Normal-model posterior of the overall mean from exactly n rows drawn without replacement."""
    drawn = groups.sample_rows(_scores(spark, tables_dir), n, seed).withColumn("_one", F.lit("all"))
    s = bayes.normal_posterior(drawn, "_one", VALUE)
    return s.select("n", F.col("mu_mean").alias("post_mean"), F.col("mu_sd").alias("post_sd"),
                    "hdi_low", "hdi_high")


def state_rank_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each state's expected rank and its chance of being the happiest, from the posteriors of the means."""
    return bayes.rank_certainty(_scores(spark, tables_dir), KEY, VALUE)


def posterior_student_t(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student-t model posterior mean, sd and median of each state's mu and sigma."""
    return bayes.student_t_posterior(_scores(spark, tables_dir), KEY, VALUE)


def posterior_grid_student_t(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted (mu, sigma) grid of each state's Student-t posterior, for plotting and reuse."""
    return bayes.student_t_grid(_scores(spark, tables_dir), KEY, VALUE)


def pooled_state_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by means that are estimated together, so that those from few posts are pulled towards the rest."""
    return pooling.pooled_means(_scores(spark, tables_dir), KEY, VALUE)


def robust_state_report(spark: SparkSession, tables_dir: str, mass: float = 0.95,
                        rope_low: float = -0.01, rope_high: float = 0.01) -> DataFrame:
    """Each state's mean score as the Student-t model sees it: most probable value, interval, and shares around zero."""
    report = bayes.student_t_report(_scores(spark, tables_dir), KEY, VALUE, mass, 0.0, (rope_low, rope_high))
    return report.withColumnRenamed("p_gt", "p_gt_zero")


def posterior_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weighted (state, mu, sigma, weight) grid of the normal model."""
    return bayes.normal_grid(_scores(spark, tables_dir), KEY, VALUE)




# DuckDB SQL stating the result of the queries above, where SQL can state it.

RANKED_MEANS_SQL = """
WITH g AS (SELECT state, avg(score) AS avg_score FROM state_scores GROUP BY state)
SELECT state, avg_score, CAST(row_number() OVER (ORDER BY avg_score NULLS LAST, state NULLS FIRST) AS INTEGER) AS level
FROM g
"""

SCORES_PER_BIN_SQL = """
WITH b AS (SELECT CAST(i AS INTEGER) AS bin, -1.25 + i / 4.0::DOUBLE AS lo, -1 + i / 4.0::DOUBLE AS hi FROM range(1, 9) r(i)),
g AS (SELECT state, count(*) AS n FROM state_scores WHERE score IS NOT NULL GROUP BY state),
c AS (SELECT state, bin, count(*) AS c FROM state_scores JOIN b ON (score > lo OR (bin = 1 AND score = lo)) AND score <= hi
      GROUP BY state, bin)
SELECT g.state, b.bin, b.lo, b.hi, coalesce(c, 0) AS count, coalesce(c, 0) / (n * (hi - lo)) AS density
FROM g CROSS JOIN b LEFT JOIN c ON c.state IS NOT DISTINCT FROM g.state AND c.bin = b.bin
"""

HAPPIEST_STATES_SQL = """
WITH g AS (
  SELECT state, avg(score) AS avg_score, count(*) AS n, count(score) AS n_scored
  FROM state_scores GROUP BY state)
SELECT state, avg_score, n, n_scored,
       CAST(row_number() OVER (ORDER BY avg_score DESC NULLS LAST, state) AS INTEGER) AS rank
FROM g
"""

DISTINCT_STATES_SQL = "SELECT DISTINCT state FROM state_scores"

GROUP_COUNTS_SQL = """
SELECT state, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*), state) AS INTEGER) AS "order"
FROM state_scores GROUP BY state
"""

GROUPS_WITH_NULLS_SQL = """
SELECT state, count(*) FILTER (WHERE score IS NULL) AS n_null, count(*) AS n
FROM state_scores GROUP BY state HAVING count(*) FILTER (WHERE score IS NULL) > 0
"""

GROUP_MOMENTS_SQL = """
SELECT state, count(score) AS n, avg(score) AS mean,
       CASE WHEN count(score) >= 2 THEN stddev_samp(score) END AS sd
FROM state_scores GROUP BY state
"""

ENCODE_LEVELS_SQL = """
SELECT state, CAST(row_number() OVER (ORDER BY state) AS INTEGER) AS level
FROM (SELECT DISTINCT state FROM state_scores)
"""

# The rows of the two most frequent states (ties by name), matched after folding.
TOP_TWO_STATES_ROWS_SQL = """
WITH top AS (
  SELECT upper(trim(state)) AS k FROM state_scores GROUP BY state
  ORDER BY count(*) DESC, state LIMIT 2)
SELECT state, score FROM state_scores WHERE upper(trim(state)) IN (SELECT k FROM top)
"""

ATTACH_CODES_SQL = """
WITH codes AS (
  SELECT upper(trim(name_1)) AS k,
         list_filter(list_transform(string_split(varname_1, '|'), lambda x: trim(x)),
                     lambda x: regexp_full_match(x, '[A-Z]{2}'))[1] AS code
  FROM admin_areas)
SELECT s.state, lower(s.state) AS region, c.code
FROM (SELECT DISTINCT state FROM state_scores) s LEFT JOIN codes c ON upper(trim(s.state)) = c.k
"""

POSITIVE_SHARE_SQL = """
SELECT state, count(score) AS n,
       CASE WHEN count(score) > 0 THEN count(*) FILTER (WHERE score > 0) / count(score) END AS share_gt,
       CASE WHEN count(score) > 0 THEN 1 - count(*) FILTER (WHERE score > 0) / count(score) END AS share_le
FROM state_scores GROUP BY state
"""

ROPE_SHARES_BY_STATE_SQL = """
SELECT state, count(*) AS n,
       count(*) FILTER (WHERE score <= -0.05) / count(*) AS p_below,
       count(*) FILTER (WHERE score > -0.05 AND score < 0.05) / count(*) AS p_inside,
       count(*) FILTER (WHERE score >= 0.05) / count(*) AS p_above
FROM state_scores WHERE score IS NOT NULL GROUP BY state
"""

# Plain sort and self-join: the first i minimising x[i+k] - x[i].
HDI_BY_STATE_SQL = """
WITH s AS (
  SELECT state, score AS x, row_number() OVER (PARTITION BY state ORDER BY score) AS i,
         count(*) OVER (PARTITION BY state) AS n
  FROM state_scores WHERE score IS NOT NULL),
k AS (SELECT state, count(score) AS n, CAST(ceil(0.95 * count(score)) AS BIGINT) AS k
      FROM state_scores GROUP BY state),
c AS (
  SELECT a.state, a.i, a.x AS lo, b.x AS hi
  FROM s a JOIN k USING (state) JOIN s b ON b.state = a.state AND b.i = a.i + k.k
  WHERE a.i <= k.n - k.k),
best AS (SELECT state, arg_min(lo, (hi - lo, i)) AS hdi_low, arg_min(hi, (hi - lo, i)) AS hdi_high
         FROM c GROUP BY state)
SELECT k.state, k.n, best.hdi_low, best.hdi_high FROM k LEFT JOIN best USING (state)
"""

PROFILE_SCORES_SQL = """
SELECT 'state' AS "column", 'string' AS dtype, count(*) AS n_rows,
       count(*) FILTER (WHERE state IS NULL) AS n_missing, count(DISTINCT state) AS n_distinct,
       NULL::DOUBLE AS min, NULL::DOUBLE AS q1, NULL::DOUBLE AS median, NULL::DOUBLE AS q3,
       NULL::DOUBLE AS mean, NULL::DOUBLE AS max
FROM state_scores
UNION ALL
SELECT 'score', 'double', count(*), count(*) FILTER (WHERE score IS NULL), count(DISTINCT score),
       min(score), quantile_cont(score, 0.25), quantile_cont(score, 0.5), quantile_cont(score, 0.75),
       avg(score), max(score)
FROM state_scores
"""

PROFILE_FACTORS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_missing,
       min({c}) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, avg({c}) AS mean, max({c}) AS max FROM quality_factors"""
    for c in FACTOR_COLUMNS)

READ_FACTORS_SQL = "SELECT code, " + ", ".join(FACTOR_COLUMNS) + " FROM quality_factors"

EXPORT_ROWS_SQL = "SELECT state, score FROM state_scores"

_CORR_VARS = ["avg_score"] + FACTOR_COLUMNS
CORRELATION_MATRIX_SQL = """
WITH codes AS (
  SELECT upper(trim(name_1)) AS k,
         list_filter(list_transform(string_split(varname_1, '|'), lambda x: trim(x)),
                     lambda x: regexp_full_match(x, '[A-Z]{2}'))[1] AS code
  FROM admin_areas),
m AS (SELECT state, avg(score) AS avg_score FROM state_scores GROUP BY state),
r AS (SELECT m.avg_score, q.* FROM m JOIN codes c ON upper(trim(m.state)) = c.k
      JOIN quality_factors q ON q.code = c.code)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS var_a, '{b}' AS var_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN var_samp({a}) FILTER (WHERE {b} IS NOT NULL) > 0
             AND var_samp({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS r FROM r"""
    for a in _CORR_VARS for b in _CORR_VARS)

CHOROPLETH_CLASSES_SQL = """
WITH v AS (SELECT lower(state) AS region, avg(score) AS value FROM state_scores GROUP BY state),
b AS (SELECT quantile_cont(value, [1/9, 2/9, 3/9, 4/9, 5/9, 6/9, 7/9, 8/9]) AS br
      FROM v WHERE value IS NOT NULL)
SELECT region, value, CAST(1 + len(list_filter(br, lambda x: x <= value)) AS INTEGER) AS class
FROM v, b WHERE value IS NOT NULL
"""
