"""Each job against its DuckDB statement over the same raw tables."""

from __future__ import annotations

import pytest

from sqlcheck import assert_matches_sql, data_dir
from starloom.jobs import listening, music, travel

CASES = [
    (music.top_artist, music.TOP_ARTIST_SQL),
    (music.plays_by_gender, music.PLAYS_BY_GENDER_SQL),
    (music.paid_plays, music.PAID_PLAYS_SQL),
    (music.paid_plays_by_location, music.PAID_PLAYS_BY_LOCATION_SQL),
    (music.dim_songs, music.DIM_SONGS_SQL),
    (music.dim_artists, music.DIM_ARTISTS_SQL),
    (music.dim_users, music.DIM_USERS_SQL),
    (music.dim_time, music.DIM_TIME_SQL),
    (music.songplays_distinct, music.SONGPLAYS_DISTINCT_SQL),
    (music.songplays_lookup, music.SONGPLAYS_LOOKUP_SQL),
    (music.songplays_hashed, music.SONGPLAYS_HASHED_SQL),
    (music.table_row_counts, music.TABLE_ROW_COUNTS_SQL),
    (music.nonempty_gate, music.NONEMPTY_GATE_SQL),
    (music.required_null_check, music.REQUIRED_NULL_CHECK_SQL),
    (music.duplicate_key_report, music.DUPLICATE_KEY_REPORT_SQL),
    (music.fact_profile_counts, music.FACT_PROFILE_COUNTS_SQL),
    (travel.parse_port_codes, travel.PORT_CODES_SQL),
    (travel.parse_field_descriptions, travel.FIELD_DESCRIPTIONS_SQL),
    (travel.parse_value_formats, travel.VALUE_FORMATS_SQL),
    (travel.city_demographics_wide, travel.CITY_WIDE_SQL),
    (travel.dim_state_demographics, travel.STATE_DEMOGRAPHICS_SQL),
    (travel.dim_airports, travel.AIRPORTS_SQL),
    (travel.clean_arrivals, travel.CLEAN_ARRIVALS_SQL),
    (travel.arrival_partitions, travel.ARRIVAL_PARTITIONS_SQL),
    (travel.clean_temperature, travel.CLEAN_TEMPERATURE_SQL),
    (travel.dim_temperature, travel.DIM_TEMPERATURE_SQL),
    (travel.fact_arrivals, travel.FACT_ARRIVALS_SQL),
    (travel.arrivals_by_state_month, travel.ARRIVALS_BY_STATE_MONTH_SQL),
    (travel.arrivals_by_port_temperature, travel.ARRIVALS_BY_PORT_TEMPERATURE_SQL),
    (travel.arrivals_by_state_demographics, travel.ARRIVALS_BY_STATE_DEMOGRAPHICS_SQL),
    (travel.visa_mode_mix, travel.VISA_MODE_MIX_SQL),
    (travel.length_of_stay_by_country, travel.LENGTH_OF_STAY_SQL),
    (travel.orphan_keys, travel.ORPHAN_KEYS_SQL),
    (travel.fact_reference_check, travel.FACT_REFERENCE_CHECK_SQL),
    (travel.decode_arrival_labels, travel.DECODE_ARRIVAL_LABELS_SQL),
    (listening.daily_active_users, listening.DAILY_ACTIVE_USERS_SQL),
    (listening.hourly_play_profile, listening.HOURLY_PLAY_PROFILE_SQL),
    (listening.session_summary, listening.SESSION_SUMMARY_SQL),
    (listening.user_level_history, listening.USER_LEVEL_HISTORY_SQL),
    (listening.top_songs_by_location, listening.TOP_SONGS_BY_LOCATION_SQL),
    (listening.artist_play_share, listening.ARTIST_PLAY_SHARE_SQL),
    (listening.unmatched_play_report, listening.UNMATCHED_PLAY_REPORT_SQL),
    (listening.late_arrival_files, listening.LATE_ARRIVAL_FILES_SQL),
    (listening.plays_by_session, listening.PLAYS_BY_SESSION_SQL),
    (listening.plays_by_user_session, listening.PLAYS_BY_USER_SESSION_SQL),
    (listening.listeners_by_song, listening.LISTENERS_BY_SONG_SQL),
    (listening.song_at_session_item, listening.SONG_AT_SESSION_ITEM_SQL),
    (listening.session_playlist, listening.SESSION_PLAYLIST_SQL),
    (listening.song_listeners, listening.SONG_LISTENERS_SQL),
    (listening.dim_users_latest, listening.DIM_USERS_LATEST_SQL),
    (listening.upsert_session_plays, listening.UPSERT_SESSION_PLAYS_SQL),
    (listening.listener_retention, listening.LISTENER_RETENTION_SQL),
    (listening.resolve_played_songs, listening.RESOLVE_PLAYED_SONGS_SQL),
    (travel.admission_overstays, travel.ADMISSION_OVERSTAYS_SQL),
    (travel.arrivals_by_airport, travel.ARRIVALS_BY_AIRPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    tables = data_dir(scale)
    assert_matches_sql(job(spark, tables), sql, tables)
