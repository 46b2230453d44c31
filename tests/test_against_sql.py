"""Each report, dimension and fact whose result plain SQL can state is compared, row for row,
with that SQL run by DuckDB over the same tables (the smallest scale and the odd-rows copy)."""

from __future__ import annotations

import pytest

from inputs import duck, table_dirs
from frames import assert_same_rows
from starlathe.plans import arrival_reports, arrivals, catalogue, charts, listening, music_star, quality

CASES = {
    "top_played_songs": (listening.top_played_songs, listening.TOP_PLAYED_SONGS_SQL),
    "top_artists_by_listeners": (listening.top_artists_by_listeners, listening.TOP_ARTISTS_BY_LISTENERS_SQL),
    "plays_by_hour_and_level": (listening.plays_by_hour_and_level, listening.PLAYS_BY_HOUR_AND_LEVEL_SQL),
    "daily_active_users": (listening.daily_active_users, listening.DAILY_ACTIVE_USERS_SQL),
    "session_summary": (listening.session_summary, listening.SESSION_SUMMARY_SQL),
    "weekly_listener_retention": (listening.weekly_listener_retention, listening.WEEKLY_LISTENER_RETENTION_SQL),
    "session_gap_summary": (listening.session_gap_summary, listening.SESSION_GAP_SUMMARY_SQL),
    "paid_conversion_by_cohort": (listening.paid_conversion_by_cohort, listening.PAID_CONVERSION_BY_COHORT_SQL),
    "user_level_history": (listening.user_level_history, listening.USER_LEVEL_HISTORY_SQL),
    "free_to_paid_upgrades": (listening.free_to_paid_upgrades, listening.FREE_TO_PAID_UPGRADES_SQL),
    "song_match_rate_daily": (catalogue.song_match_rate_daily, catalogue.SONG_MATCH_RATE_DAILY_SQL),
    "artist_catalogue_coverage": (catalogue.artist_catalogue_coverage, catalogue.ARTIST_CATALOGUE_COVERAGE_SQL),
    "ambiguous_song_matches": (catalogue.ambiguous_song_matches, catalogue.AMBIGUOUS_SONG_MATCHES_SQL),
    "arrivals_by_port_month": (arrival_reports.arrivals_by_port_month, arrival_reports.ARRIVALS_BY_PORT_MONTH_SQL),
    "arrivals_by_country_visa": (arrival_reports.arrivals_by_country_visa, arrival_reports.ARRIVALS_BY_COUNTRY_VISA_SQL),
    "visitors_present_daily": (arrival_reports.visitors_present_daily, arrival_reports.VISITORS_PRESENT_DAILY_SQL),
    "play_match_repair": (catalogue.play_match_repair, catalogue.PLAY_MATCH_REPAIR_SQL),
    "weekly_song_chart": (charts.weekly_song_chart, charts.WEEKLY_SONG_CHART_SQL),
    "port_dimension": (arrivals.port_dimension, arrivals.PORT_DIMENSION_SQL),
    "country_dimension": (arrivals.country_dimension, arrivals.COUNTRY_DIMENSION_SQL),
    "arrivals_by_state_population": (
        arrival_reports.arrivals_by_state_population, arrival_reports.ARRIVALS_BY_STATE_POPULATION_SQL
    ),
    "port_city_coverage": (arrival_reports.port_city_coverage, arrival_reports.PORT_CITY_COVERAGE_SQL),
    "arrivals_by_airline_mode": (arrival_reports.arrivals_by_airline_mode, arrival_reports.ARRIVALS_BY_AIRLINE_MODE_SQL),
    "arrivals_overstay_report": (arrival_reports.arrivals_overstay_report, arrival_reports.ARRIVALS_OVERSTAY_REPORT_SQL),
    "airports_by_region": (arrival_reports.airports_by_region, arrival_reports.AIRPORTS_BY_REGION_SQL),
    "stay_length_by_visa": (arrival_reports.stay_length_by_visa, arrival_reports.STAY_LENGTH_BY_VISA_SQL),
    "table_row_counts": (quality.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    "duplicate_key_report": (quality.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    "required_column_report": (quality.required_column_report, quality.REQUIRED_COLUMN_REPORT_SQL),
    "column_null_counts": (quality.column_null_counts, quality.COLUMN_NULL_COUNTS_SQL),
    "duplicate_row_count": (quality.duplicate_row_count, quality.DUPLICATE_ROW_COUNT_SQL),
    "numeric_column_summary": (quality.numeric_column_summary, quality.NUMERIC_COLUMN_SUMMARY_SQL),
    "songs_distinct": (music_star.songs_distinct, music_star.SONGS_DISTINCT_SQL),
    "artists_distinct": (music_star.artists_distinct, music_star.ARTISTS_DISTINCT_SQL),
    "users_distinct": (music_star.users_distinct, music_star.USERS_DISTINCT_SQL),
    "users_upserted": (music_star.users_upserted, music_star.USERS_UPSERTED_SQL),
    "time_from_log": (music_star.time_from_log, music_star.TIME_FROM_LOG_SQL),
    "time_from_fact": (music_star.time_from_fact, music_star.TIME_FROM_FACT_SQL),
    "users_latest": (music_star.users_latest, music_star.USERS_LATEST_SQL),
    "plays_hashed": (music_star.plays_hashed, music_star.PLAYS_HASHED_SQL),
}


# Queries whose SQL assumes that all rows of a city agree on its attributes, as the tables
# promise.  The odd-rows copy breaks that promise, and the city dimension may then take any one
# of the given values, so the summed population is open there.
NEEDS_AGREEING_CITY_ROWS = {"arrivals_by_state_population"}


@pytest.mark.parametrize("where", list(table_dirs()))
@pytest.mark.parametrize("name", list(CASES))
def test_matches_sql(spark, name, where):
    if where == "odd" and name in NEEDS_AGREEING_CITY_ROWS:
        pytest.skip("city rows disagree in this copy; the population is one of several allowed sums")
    folder = table_dirs()[where]
    build, sql = CASES[name]
    actual = build(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same_rows(actual, expected)
