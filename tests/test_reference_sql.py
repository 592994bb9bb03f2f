"""Each query with reference SQL returns exactly what the SQL states."""

import pytest

import frames
from murmur import catalog, reference_sql

TABLES = ["chat_envelopes", "chat_events", "raw_messages", "sentiment_lexicon", "sentiment_modifiers",
          "channel_watchlist", "rated_messages"]

EXACT = [
    "topic_source", "chat_record", "channel_filter", "channel_audience_overlap", "chatter_retention", "audience_flow", "topic_profile", "late_arrival_report", "offset_gap_report",
    "redelivery_report", "channel_daily_volume", "top_channels_by_volume", "channel_daily_rank",
    "channel_first_last_seen", "hour_over_hour_change", "watchlist_coverage", "message_length_profile",
    "volume_anomaly_detection", "spam_burst_detection", "chat_sessions", "window_consistency_check",
    "copypasta_detection", "rater_majority_label", "rater_agreement", "lexicon_validation", "mention_counts",
    "unknown_token_top_k", "sentiment_shift_drivers", "lexicon_coverage", "sentiment_score", "sentiment_udf_column", "sentiment_labels",
    "channel_hourly_sentiment", "hourly_volume", "sentiment_moving_average", "channel_hour_extremes",
    "channel_sentiment_trend", "scorer_label_agreement", "lexicon_calibration",
]


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("name", EXACT)
def test_query_matches_reference_sql(spark, folder, name):
    con = frames.duck_connection(folder, TABLES)
    df = getattr(catalog, name)(spark, folder)
    got = frames.spark_rows(df, 5)
    want = frames.duck_rows(con, reference_sql.load(name), df.columns, 5)
    assert got == want, frames.diff(got, want)


def test_token_frequency_matches_reference_up_to_case_mapping(spark, small_dir):
    """Spark lower-cases with full Unicode case mapping (a dotted capital I
    becomes two code points); DuckDB uses the simple mapping. Tokens whose
    lower case is the same under both must agree exactly."""
    from pyspark.sql import functions as F

    from murmur.operators import tokens

    dotted = "\u0130"
    con = frames.duck_connection(small_dir, [t for t in TABLES if t != "raw_messages"])
    con.execute(
        f"CREATE VIEW raw_messages AS SELECT * FROM read_parquet('{small_dir}/raw_messages.parquet') "
        f"WHERE message IS NULL OR NOT contains(message, '{dotted}')"
    )
    raw = catalog.raw(spark, small_dir).where(F.col("message").isNull() | ~F.col("message").contains(dotted))
    df = tokens.token_frequency(raw)
    got = frames.spark_rows(df)
    want = frames.duck_rows(con, reference_sql.load("token_frequency"), df.columns)
    assert got == want, frames.diff(got, want)


@pytest.mark.parametrize("name,exact_sql,key_cols,col", [
    ("approx_distinct_messages", "exact_distinct_messages", 2, "est_distinct"),
    ("approx_channel_cardinality", "exact_channel_cardinality", 1, "est_channels"),
])
def test_distinct_estimates_within_tolerance(spark, mid_dir, name, exact_sql, key_cols, col):
    con = frames.duck_connection(mid_dir, TABLES)
    df = getattr(catalog, name)(spark, mid_dir)
    got = frames.spark_rows(df)
    want = frames.duck_rows(con, reference_sql.load(exact_sql), df.columns)
    assert len(got) == len(want)
    i = df.columns.index(col)
    for g, w in zip(got, want):
        assert g[:key_cols] == w[:key_cols]
        assert abs(g[i] - w[i]) <= 0.05 * w[i] + 2


@pytest.mark.parametrize("name,sql", [
    ("topic_publish", "published_pairs"),
    ("parquet_write", "raw_rows"),
    ("parquet_stream_sink", "raw_rows"),
    ("object_store_io", "raw_rows"),
    ("hour_partitioned_write", "raw_rows_with_hour_keys"),
    ("scoring_job", "sentiment_udf_column"),
])
def test_round_trips_match_reference_sql(spark, odd_dir, name, sql):
    con = frames.duck_connection(odd_dir, TABLES)
    df = getattr(catalog, name)(spark, odd_dir)
    got = frames.spark_rows(df, 5)
    want = frames.duck_rows(con, reference_sql.load(sql), df.columns, 5)
    assert got == want, frames.diff(got, want)
