"""Loads that write tables: replays, backfills, reruns, raw-file readers."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

import fixtures
from starloom.jobs import loads as job_loads
from starloom.operators.sinks import read_back
from starloom.sources import files
from starloom.streaming import loads


def _landing(workdir, rows):
    """Writes log rows as JSON lines into day folders (made-up rows from the fixtures)."""
    root = os.path.join(workdir, "log_data")
    for row in rows:
        day = row["log_file"].rsplit("/", 1)[-1][:10]
        y, m, d = day.split("-")
        folder = os.path.join(root, f"year={y}", f"month={m}", f"day={d}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-0.json"), "a", encoding="utf-8") as fh:
            fh.write(json.dumps(row) + "\n")
    return root


def _rows():
    return [
        fixtures.event(1541105830796, "NextSong", "1", "F", "free", 139, 0, "Alpha", "Ann",
                       200.12345),
        fixtures.event(1541105830900, "NextSong", "1", "F", "paid", 139, 1, "Beta", "Bob", 99.5),
        fixtures.event(1541332800000, "NextSong", "2", "M", "paid", 7, 0, "Gamma", "Cy", 50.0,
                       log_file="log_data/2018/11/2018-11-04-events.json"),
        # a late row of Nov 1st stored in Nov 4th's file
        fixtures.event(1541105900000, "NextSong", "2", "M", "paid", 7, 1, "Beta", "Bob", 99.5,
                       log_file="log_data/2018/11/2018-11-04-events.json"),
    ]


def test_replayed_batch_is_not_doubled(spark, workdir):
    catalog = fixtures.catalog(spark)
    log = fixtures.play_log(spark)
    lookup = loads.song_lookup(catalog)
    fact = os.path.join(workdir, "fact")
    writer = loads.fact_batch_writer(lookup, fact)
    writer(log, 0)
    once = sorted(tuple(r) for r in loads.read_incremental_fact(spark, fact).collect())
    writer(log, 0)
    twice = sorted(tuple(r) for r in loads.read_incremental_fact(spark, fact).collect())
    assert once == twice and len(once) == 5


def test_incremental_stream_resumes_without_loss(spark, workdir):
    root = _landing(workdir, _rows())
    catalog = fixtures.catalog(spark)
    fact, ckpt = os.path.join(workdir, "fact"), os.path.join(workdir, "ckpt")
    loads.start_incremental_play_load(spark, root, catalog, fact, ckpt,
                                      max_files_per_trigger=1).awaitTermination()
    # a second run over the same files finds nothing new
    loads.start_incremental_play_load(spark, root, catalog, fact, ckpt).awaitTermination()
    rows = loads.read_incremental_fact(spark, fact).collect()
    assert len(rows) == 4
    assert {r.song_id for r in rows} == {"SO1", "SO3", None}


def test_backfill_replaces_one_day_only(spark, workdir):
    root = _landing(workdir, _rows())
    catalog = fixtures.catalog(spark)
    fact = os.path.join(workdir, "fact")
    loads.backfill_play_day(spark, root, catalog, fact, dt.date(2018, 11, 1))
    day4 = loads.backfill_play_day(spark, root, catalog, fact, dt.date(2018, 11, 4)).collect()
    again = loads.backfill_play_day(spark, root, catalog, fact, dt.date(2018, 11, 4)).collect()
    assert sorted(map(tuple, day4)) == sorted(map(tuple, again))
    assert len(day4) == 2  # the late Nov 1st row belongs to its file's day
    everything = read_back(spark, fact, loads.BACKFILL_FACT).collect()
    assert sorted(str(r.log_date) for r in everything) == ["2018-11-01", "2018-11-01",
                                                            "2018-11-04", "2018-11-04"]


def test_first_record_per_file(spark, workdir):
    folder = os.path.join(workdir, "songs")
    os.makedirs(folder)
    for i in range(3):
        with open(os.path.join(folder, f"s{i}.json"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps({"song_id": f"S{i}", "title": f"T{i}", "year": i}) + "\n")
            fh.write(json.dumps({"song_id": "IGNORED", "title": "x", "year": 0}) + "\n")
    from starloom.sources.schemas import SONG_CATALOG
    got = sorted(r.song_id for r in files.first_record_per_file(spark, folder, SONG_CATALOG)
                 .collect())
    assert got == ["S0", "S1", "S2"]


def test_staging_fails_on_bad_user_id(spark, workdir):
    rows = _rows()
    rows[0]["userId"] = "x7"  # made-up malformed ID to trip the strict cast
    root = _landing(workdir, rows)
    try:
        job_loads.stage_play_log(spark, root, os.path.join(workdir, "staging"))
    except Exception as err:
        assert "x7" in str(err) or "CAST" in str(err).upper()
    else:
        raise AssertionError("a malformed user ID must fail the staging load")


def test_lake_rerun_overwrites(spark, workdir):
    root = _landing(workdir, _rows())
    songs = os.path.join(workdir, "song_data")
    fixtures.catalog(spark).write.json(songs)
    out = os.path.join(workdir, "lake")
    first, _ = job_loads.lake_star_build(spark, root, songs, out)
    n1 = first.count()
    second, _ = job_loads.lake_star_build(spark, root, songs, out)
    assert second.count() == n1 == 4


def test_stage_json_paths_and_positions(spark, workdir):
    folder = os.path.join(workdir, "events")
    os.makedirs(folder)
    with open(os.path.join(folder, "e.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"userId": "26", "ts": 1541105830796, "song": "Alpha"}) + "\n")
        fh.write(json.dumps({"userId": "", "ts": 1541105830900}) + "\n")
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("user_id", T.IntegerType()),
                           T.StructField("start_time", T.TimestampType()),
                           T.StructField("song", T.StringType())])
    rows = files.stage_json_paths(spark, folder, schema,
                                  ["$['userId']", "$['ts']", "$['song']"]).collect()
    got = sorted((str(r.start_time), r.user_id, r.song) for r in rows)
    assert got == [("2018-11-01 20:57:10.796000", 26, "Alpha"),
                   ("2018-11-01 20:57:10.900000", None, None)]
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert files.project_positions(df, [2, 0], ["x", "y"]).columns == ["x", "y"]


def _raw_inputs(workdir):
    root = _landing(workdir, _rows())
    songs = os.path.join(workdir, "song_data")
    return root, songs


def test_warehouse_rerun_leaves_same_tables(spark, workdir):
    root, songs = _raw_inputs(workdir)
    fixtures.catalog(spark).write.json(songs)
    out = os.path.join(workdir, "warehouse")
    first, star = job_loads.warehouse_star_load(spark, root, songs, out)
    ids = sorted(r.songplay_id for r in first.collect())
    assert ids == list(range(len(ids)))
    before = {n: sorted(map(tuple, read_back(spark, p).collect()), key=repr)
              for n, p in star.paths.items()}
    job_loads.warehouse_star_load(spark, root, songs, out)
    after = {n: sorted(map(tuple, read_back(spark, p).collect()), key=repr)
             for n, p in star.paths.items()}
    assert before == after


def test_scheduled_load_appends_and_gates(spark, workdir):
    root, songs = _raw_inputs(workdir)
    fixtures.catalog(spark).write.json(songs)
    out = os.path.join(workdir, "hourly")
    fact, star = job_loads.hourly_star_load(spark, root, songs, out, wait_seconds=0.0)
    once = fact.count()
    fact, _ = job_loads.hourly_star_load(spark, root, songs, out, wait_seconds=0.0)
    assert fact.count() == 2 * once
    assert {r.table_name for r in star.report.collect()} == {
        "songplays", "users", "songs", "artists", "time"}


def test_backfill_empties_a_day_whose_files_hold_no_plays_any_more(spark, workdir):
    root, fact = _landing(workdir, _rows()), os.path.join(workdir, "fact")
    catalog, day = fixtures.catalog(spark), dt.date(2018, 11, 4)
    assert loads.backfill_play_day(spark, root, catalog, fact, day).count() == 2
    quiet = [{**r, "page": "Home"} for r in _rows()]
    later = _landing(os.path.join(workdir, "later"), quiet)
    assert loads.backfill_play_day(spark, later, catalog, fact, day).count() == 0


def test_a_retried_load_appends_once(spark, workdir, monkeypatch):
    root, songs = _raw_inputs(workdir)
    fixtures.catalog(spark).write.json(songs)
    clean, _ = job_loads.hourly_star_load(spark, root, songs, f"{workdir}/clean", wait_seconds=0.0)
    users, failures = job_loads.music.dim_users, iter([OSError("made up for the test")])

    def fails_once(log):
        for failure in failures:
            raise failure
        return users(log)

    monkeypatch.setattr(job_loads.music, "dim_users", fails_once)
    retried, _ = job_loads.hourly_star_load(spark, root, songs, f"{workdir}/retried", wait_seconds=0.0)
    assert retried.count() == clean.count() > 0


def test_a_second_relational_load_continues_the_serial_ids(spark, workdir):
    root, songs = _raw_inputs(workdir)
    fixtures.catalog(spark).write.json(songs)
    for _ in range(2):
        fact, _ = job_loads.relational_star_load(spark, root, songs, f"{workdir}/rows", database="serial_ids")
    ids = sorted(r.songplay_id for r in fact.collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > 1
    for name in ("users", "songs", "artists", "time"):
        rows = read_back(spark, f"{workdir}/rows/{name}")
        assert rows.count() == rows.distinct().count() > 0


def test_a_table_can_be_loaded_after_an_interrupted_load(spark, workdir):
    from starloom.operators.sinks import VersionedTable
    table = VersionedTable(spark, f"{workdir}/versions")
    table.commit(spark.range(1))
    os.makedirs(f"{workdir}/versions/v=2")  # what a stopped load leaves
    assert table.read().count() == 1
    table.commit(spark.range(3))
    assert table.read().count() == 3


def test_a_long_run_keeps_its_lock(spark, workdir):
    lock = f"{workdir}/_running"

    def second_run():
        return job_loads.run_exclusive(spark, lock, lambda: "ran", stale_after_seconds=2.0)

    def long_run():
        time.sleep(4)
        with pytest.raises(job_loads.RunLockedError):
            second_run()
        return "done"

    assert job_loads.run_exclusive(spark, lock, long_run, attempts=1, stale_after_seconds=2.0) == "done"
    assert not os.path.exists(lock) and second_run() == "ran"


def test_backfill_reads_other_folder_layouts(spark, workdir):
    root, fact = _landing(workdir, _rows()), os.path.join(workdir, "fact")
    os.makedirs(f"{workdir}/plain/2018/11")
    os.symlink(f"{root}/year=2018/month=11/day=04", f"{workdir}/plain/2018/11/04")
    day = loads.backfill_play_day(spark, f"{workdir}/plain", fixtures.catalog(spark), fact, dt.date(2018, 11, 4),
                                  "{root}/{y:04d}/{m:02d}/{d:02d}")
    assert day.count() == 2
