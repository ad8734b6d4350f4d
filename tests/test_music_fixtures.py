"""The four fact styles and the warehouse questions on the edge fixtures."""

from __future__ import annotations

from pyspark.sql import functions as F

import fixtures
from starloom.plans import music


def _facts(spark):
    return fixtures.play_log(spark), fixtures.catalog(spark)


def test_relational_fact_keeps_every_play_with_one_match(spark):
    log, cat = _facts(spark)
    fact = music.songplays(log, cat, music.RELATIONAL)
    rows = fact.collect()
    assert len(rows) == 5
    assert sum(r.song_id is not None for r in rows) == 3
    assert sorted(r.songplay_id for r in rows) == [1, 2, 3, 4, 5]
    first = fact.where(F.col("session_id") == 139).orderBy("start_time").first()
    assert first.song_id == "SO1"  # lowest (song_id, artist_id) among the matches


def test_warehouse_fact_is_distinct_and_dense(spark):
    log, cat = _facts(spark)
    rows = music.songplays(log, cat, music.WAREHOUSE).collect()
    assert len(rows) == 4
    assert sorted(r.songplay_id for r in rows) == [0, 1, 2, 3]


def test_warehouse_ids_repeat_on_rerun(spark):
    log, cat = _facts(spark)
    a = {tuple(r) for r in music.songplays(log, cat, music.WAREHOUSE).collect()}
    b = {tuple(r) for r in music.songplays(log.repartition(3), cat, music.WAREHOUSE).collect()}
    assert a == b


def test_lake_fact_keeps_repeats_with_unique_ids(spark):
    log, cat = _facts(spark)
    rows = music.songplays(log, cat, music.LAKE).collect()
    assert len(rows) == 5
    assert len({r.songplay_id for r in rows}) == 5
    assert {(r.year, r.month) for r in rows} == {(2018, 11), (2018, 12)}


def test_pipeline_fact_hashes_session_and_second(spark):
    log, cat = _facts(spark)
    rows = music.songplays(log, cat, music.PIPELINE).collect()
    assert len(rows) == 6
    assert sum(r.song_id is not None for r in rows) == 4
    assert len({r.songplay_id for r in rows}) == 3
    ids = {r.songplay_id for r in rows if r.session_id == 139}
    assert ids == {"7c122907c0ab33d1ffb8ba9511af6bd1"}


def test_time_dimension_calendar(spark):
    log, cat = _facts(spark)
    times = music.dim_time(music.plays(log)).collect()
    assert len(times) == 4
    by_day = {(r.year, r.month, r.day): r for r in times}
    new_year_eve = by_day[(2018, 12, 31)]
    assert new_year_eve.week == 1 and new_year_eve.year == 2018
    sunday = by_day[(2018, 11, 4)]
    assert sunday.weekday == 0


def test_warehouse_questions(spark):
    log, cat = _facts(spark)
    fact = music.songplay_candidates(log, cat, music.WAREHOUSE)
    top = music.top_artist(fact, music.dim_artists(cat)).collect()
    assert [(r.name, r.plays) for r in top] == [("Ann", 4)]
    by_gender = {r.gender: r.plays for r in music.plays_by_gender(fact, music.dim_users(log)).collect()}
    assert by_gender == {"F": 6, "M": 1}
    assert [r.plays for r in music.paid_plays(fact).collect()] == [2]
    none_paid = fact.where(F.col("level") != "paid")
    assert music.paid_plays(none_paid).count() == 0


def test_first_epoch_millis_kept(spark):
    log, _ = _facts(spark)
    first = music.plays(log).orderBy("ts").first()
    assert str(first.start_time) == "2018-11-01 20:57:10.796000"


def test_fact_rows_are_counted_without_being_built(spark):
    """Every loading style: counts by any column equal those of the built fact."""
    song = dict(artist_id="AR1", artist_name="Ann", artist_location=None, duration=200.2)
    # SO1 has two titles, so plays of both may bring the same row.
    cat = fixtures.catalog(spark, [dict(song, song_id=f"SO{n % 5}", title="Alpha") for n in range(10)]
                  + [dict(song, song_id="SO1", title="Beta"), dict(song, song_id=None, title="Beta")])
    log = fixtures.play_log(spark, [fixtures.event(1541105830796 + n // 4, "NextSong", "1" if n % 3 else None, "F",
                                                   "paid" if n % 2 else "free", 139, n,
                                                   ["Alpha", "Beta", "Gamma"][n % 3], "Ann", 200.0) for n in range(24)])
    for profile in (music.WAREHOUSE, music.RELATIONAL, music.LAKE, music.PIPELINE):
        fact = music.songplay_candidates(log, cat, profile)
        for by in (["level"], ["song_id"], ["start_time", "artist_id"], ["session_id", "user_agent"]):
            want = sorted(map(str, fact.groupBy(*by).count().collect()))
            got = music.songplay_counts(log, cat, profile, by).withColumnRenamed("rows", "count")
            assert sorted(map(str, got.collect())) == want

    plan = music.songplay_counts(log, cat, music.LAKE, ["level"])._jdf.queryExecution().optimizedPlan()
    join = plan.toString().split("Join Inner")[1]
    assert join.count("Aggregate") == 2  # both sides are counted before they meet
