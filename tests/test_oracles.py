"""Queries against SQL stating their results, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from statemood.plans import draws, feed, scores, tweets
from tests.oracle import check

CASES = [
    (scores.happiest_states, scores.HAPPIEST_STATES_SQL),
    (scores.distinct_groups, scores.DISTINCT_STATES_SQL),
    (scores.group_counts, scores.GROUP_COUNTS_SQL),
    (scores.rank_groups, scores.RANKED_MEANS_SQL),
    (scores.histogram_given_breaks, scores.SCORES_PER_BIN_SQL),
    (scores.groups_with_nulls, scores.GROUPS_WITH_NULLS_SQL),
    (scores.group_moments, scores.GROUP_MOMENTS_SQL),
    (scores.encode_levels, scores.ENCODE_LEVELS_SQL),
    (scores.filter_group, scores.TOP_TWO_STATES_ROWS_SQL),
    (scores.attach_codes, scores.ATTACH_CODES_SQL),
    (scores.state_positive_share, scores.POSITIVE_SHARE_SQL),
    (scores.score_rope_by_state, scores.ROPE_SHARES_BY_STATE_SQL),
    (scores.score_hdi_by_state, scores.HDI_BY_STATE_SQL),
    (scores.profile_state_scores, scores.PROFILE_SCORES_SQL),
    (scores.profile_quality_factors, scores.PROFILE_FACTORS_SQL),
    (scores.read_quality_factors, scores.READ_FACTORS_SQL),
    (scores.export_state_scores, scores.EXPORT_ROWS_SQL),
    (scores.correlation_matrix, scores.CORRELATION_MATRIX_SQL),
    (scores.choropleth_classes, scores.CHOROPLETH_CLASSES_SQL),
    (tweets.filter_geotagged_posts, tweets.GEOTAGGED_POSTS_SQL),
    (tweets.nearest_place_of_posts, tweets.NEAREST_PLACE_SQL),
    (tweets.dedupe_posts, tweets.DEDUPE_TWEETS_SQL),
    (tweets.load_boundaries, tweets.AREA_PARTS_SQL),
    (tweets.area_of_posts, tweets.CONTAINING_AREA_SQL),
    (tweets.geocoder_agreement, tweets.GEOCODER_AGREEMENT_SQL),
    (draws.chain_trace, draws.CHAIN_TRACE_SQL),
    (draws.hdi, draws.HDI_SQL),
    (draws.comparison_share, draws.COMPARISON_SHARE_SQL),
    (draws.rope_shares, draws.ROPE_SHARES_SQL),
    (draws.autocorrelation, draws.AUTOCORRELATION_SQL),
    (feed.ingest_tweet_lines, feed.INGEST_POSTS_SQL),
    (feed.stream_quarantine, feed.QUARANTINE_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, medium, query, sql):
    check(query(spark, medium), sql, medium, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("query,sql", CASES[:19], ids=[q.__name__ for q, _ in CASES[:19]])
def test_matches_sql_on_odd_rows(spark, query, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    check(query(spark, odd), sql, odd, rel=1e-9, abs_tol=1e-9)
