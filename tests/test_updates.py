"""Loads that repeat: deliveries in any order, retries and interruptions."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest

import fixtures
from starloom.jobs import updates
from starloom.operators.sinks import append_new, read_back, write_counted

NOVEMBER, DECEMBER = dt.date(2018, 11, 1), dt.date(2018, 12, 1)


def files_of(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_new_records_join_their_own_day_once(spark, workdir):
    path, kind = f"{workdir}/fact", "id bigint, text string, y string, d string"

    def deliver(*rows):
        before = files_of(path)
        append_new(spark.createDataFrame(rows, kind), path, ["id"], ["y", "d"])
        after = files_of(path)
        assert before.items() <= after.items()  # nothing is written again
        return {f.split("/y=")[1].rsplit("/", 1)[0] for f in after.keys() - before.keys()}

    assert deliver((1, "a", "16", "01"), (1, "a", "16", "01"), (2, "b", "16", "02"), (None, "n", "16", "02")) == {
        "16/d=01", "16/d=02"}
    assert deliver((2, "b", "16", "02"), (None, "n", "16", "02"), (3, "late", "16", "01"), (4, "d", None, "03")) == {
        "16/d=01", "__HIVE_DEFAULT_PARTITION__/d=03"}
    assert deliver((3, "late", "16", "01"), (4, "d", None, "03")) == set()
    rows = read_back(spark, path, spark.createDataFrame([], kind).schema).collect()
    assert sorted((r.id or 0, r.d) for r in rows) == [(0, "02"), (1, "01"), (2, "02"), (3, "01"), (4, "03")]


def test_rows_are_counted_while_they_are_written(spark, workdir):
    assert write_counted(spark.range(70_000), f"{workdir}/many") == 70_000
    assert write_counted(spark.range(9).where("id > 10"), f"{workdir}/none") == 0


@pytest.fixture()
def landing(spark, workdir):
    """Two months of made-up log files and a catalogue."""
    rows = [r.asDict() for r in fixtures.play_log(spark).collect()]
    rows.append(fixtures.event(1546214400999, "NextSong", "1", "F", "free", 9, 1, "Alpha", "Ann", 200.12345,
                               log_file="log_data/2018/12/2018-12-31-events.json"))
    for at, row in enumerate(rows):
        year, month, day = row["log_file"].rsplit("/", 1)[-1][:10].split("-")
        folder = f"{workdir}/log/year={year}/month={month}/day={day}"
        os.makedirs(folder, exist_ok=True)
        with open(f"{folder}/{at}.json", "w", encoding="utf-8") as file:
            file.write(json.dumps(row))
    fixtures.catalog(spark).write.json(f"{workdir}/songs")
    return f"{workdir}/log", f"{workdir}/songs"


def tables_of(spark, out, drop=()):
    return {t: sorted(map(str, read_back(spark, f"{out}/{t}").drop(*drop).collect())) for t in updates.STAR}


def test_catching_up_appends_and_replaces_as_chosen(spark, workdir, landing):
    out = f"{workdir}/star"
    runs = updates.scheduled_catchup_load(spark, *landing, out, dt.date(2018, 10, 3), dt.date(2019, 1, 2))
    done = {(r.load_month, r.table_name): (r.rows_loaded, r.rows_after) for r in runs.collect()}
    assert {m for m, _ in done} == {"2018-11", "2018-12"}  # the other months have no folders
    # The ambiguous title has one row for each match.
    assert done["2018-11", "songplays"] == (5, 5) and done["2018-12", "songplays"] == (3, 8)
    assert done["2018-11", "users"] == (3, 3) and done["2018-12", "users"] == (2, 5)
    assert done["2018-12", "songs"] == (3, 3) and done["2018-12", "time"] == (3, 3)
    first = tables_of(spark, out)
    updates.scheduled_catchup_load(spark, *landing, out, NOVEMBER, NOVEMBER)
    assert tables_of(spark, out) == first
    other = updates.scheduled_catchup_load(spark, *landing, f"{workdir}/other", NOVEMBER, DECEMBER, append=["songs"])
    done = {(r.load_month, r.table_name): r.rows_after for r in other.collect()}
    assert done["2018-12", "songs"] == 6 and done["2018-12", "users"] == 2


def test_an_interrupted_run_can_be_repeated(spark, workdir, landing, monkeypatch):
    jobs = {"catchup": updates.scheduled_catchup_load,
            "rows": lambda *a: updates.monthly_relational_load(*a, database=f"interrupted_{a[3][-4:]}")}
    for name, job in jobs.items():
        job(spark, *landing, f"{workdir}/{name}/good", NOVEMBER, DECEMBER)
        out = f"{workdir}/{name}/torn"
        with monkeypatch.context() as patch:
            patch.setattr(updates.music, "time_dimension", lambda *a: 1 / 0)  # made up for the test
            with pytest.raises(ZeroDivisionError):
                job(spark, *landing, out, NOVEMBER, DECEMBER)
        job(spark, *landing, out, NOVEMBER, DECEMBER)
        assert tables_of(spark, out) == tables_of(spark, f"{workdir}/{name}/good")


def test_monthly_loads_continue_ids_and_double_no_dimension(spark, workdir, landing):
    out = f"{workdir}/rows"

    def load(end):
        fact = updates.monthly_relational_load(spark, *landing, out, NOVEMBER, end, "by_month_test")
        return sorted(map(tuple, fact.collect()))

    first = load(NOVEMBER)
    both = load(DECEMBER)
    assert both[:len(first)] == first
    assert [r[0] for r in both] == list(range(1, 7)) and [r[1] for r in both] == ["2018-11"] * 4 + ["2018-12"] * 2
    assert load(DECEMBER) == both
    assert spark.table("by_month_test.songplays").count() == 6
    dimensions = tables_of(spark, out, ["load_month"])
    assert all(len(rows) == len(set(rows)) for rows in dimensions.values())
    assert len(dimensions["users"]) == 3 and len(dimensions["songs"]) == 3
