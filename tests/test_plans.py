"""Physical plans: filters reach the scan; no row-at-a-time Python, no cartesian products."""

from __future__ import annotations

import pytest

from sqlcheck import data_dir
from starloom.jobs import listening, music, travel
from starloom.plans import music as stars


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [music.top_artist, music.songplays_hashed, music.paid_plays, music.dim_users,
        travel.clean_arrivals, travel.dim_temperature, travel.visa_mode_mix,
        listening.daily_active_users, listening.session_summary, listening.top_songs_by_location,
        listening.artist_play_share, listening.unmatched_play_report, listening.dim_users_latest]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{banned} in plan of {job.__name__}"


def test_play_filter_reaches_scan(spark):
    plan = _plan(music.paid_plays(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "play_log.parquet" in line][0]
    pushed = scan.split("PushedFilters:", 1)[1]
    assert "EqualTo(page,NextSong)" in pushed and "EqualTo(level,paid)" in pushed


def test_arrivals_scan_is_pruned(spark):
    plan = _plan(travel.clean_arrivals(spark, data_dir("sf0.001")))
    scan = [line for line in plan.splitlines() if "arrivals.parquet" in line][0]
    for dropped in ("occup", "entdepa", "insnum", "dtadfile"):
        assert dropped not in scan


def test_songs_without_artist_or_title_count_as_songs(spark):
    from starloom.plans.listening import session_summary
    rows = [(i, song, artist) for i, (song, artist) in enumerate(
        [("a", "x"), ("a", "x"), ("a", None), (None, "x"), (None, None)])]
    log = spark.createDataFrame(rows, "itemInSession int, song string, artist string").selectExpr(
        "*", "'7' as userId", "1 as sessionId", "1541000000000 + itemInSession as ts",
        "'NextSong' as page", "1.0D as length", "'free' as level", "'f' as log_file")
    assert session_summary(log).first().distinct_songs == 4


def test_checks_of_arrival_codes_read_no_arrivals_again(spark):
    """The arrivals are counted once; what the checks then read is that count."""
    for job in (travel.orphan_keys, travel.fact_reference_check):
        checks = job(spark, data_dir("sf0.001"))
        assert not [f for f in checks.inputFiles() if "arrivals.parquet" in f]


def _catalogue(spark, *rows):
    return spark.createDataFrame(rows, "song_id string, artist_id string, title string, artist_name string")


def _log(spark, *songs):
    """Plays of one listener at one moment, made up for the tests."""
    return spark.createDataFrame(
        [("NextSong", 1000, "7", "free", 1, "Here", "Browser", song, "Band") for song in songs],
        "page string, ts long, userId string, level string, sessionId int, location string, "
        "userAgent string, song string, artist string")


def test_repeated_plays_go_before_the_catalogue_join(spark):
    rows = stars.songplay_candidates(_log(spark, "One", "One"), _catalogue(
        spark, ("S1", "A1", "One", "Band"), ("S2", "A2", "One", "Band"), ("S2", "A2", "One", "Band")),
        stars.WAREHOUSE)
    assert sorted(r.song_id for r in rows.collect()) == ["S1", "S2"]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Aggregate")


def test_song_with_two_titles_gives_a_moment_one_row(spark):
    rows = stars.songplay_candidates(_log(spark, "One", "Uno"), _catalogue(
        spark, ("S1", "A1", "One", "Band"), ("S1", "A1", "Uno", "Band")), stars.WAREHOUSE)
    assert [r.song_id for r in rows.collect()] == ["S1"]
