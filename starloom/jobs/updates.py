"""Loads that repeat: deliveries of arrivals, and the play star month by month.

Every load can be run again, finished or not the first time, and leaves the
same tables.  Arrivals are told apart by their record number.  The music loads
give each month a part of its own (``load_month=YYYY-MM``) in every table they
append to, which a retry of that month replaces.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Collection, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality
from ..operators.sinks import (append_new, path_exists, read_back, write_counted, write_overwrite)
from ..plans import music, travel
from ..session import apply_job_settings
from ..sources import files, schemas
from .loads import STAR, stage_play_log, stage_song_catalog, staged_log_as_raw
from .travel import TravelStar, dimension_checks

STAR_SCHEMAS = {"songplays": schemas.SONGPLAYS, "users": schemas.USERS, "songs": schemas.SONGS,
                "artists": schemas.ARTISTS, "time": schemas.TIME}
#: The scheduled load names a play by a hash.
HASHED_PLAYS = T.StructType([T.StructField("songplay_id", T.StringType()), *schemas.SONGPLAYS.fields[1:]])
MONTH = T.StructField("load_month", T.StringType())


# --- arrivals -------------------------------------------------------------------

@dataclass
class DeliveryReports:
    """Whether the fact has rows, and which of its codes the dimensions lack."""

    not_empty: DataFrame
    integrity: DataFrame


def add_arrivals(spark: SparkSession, delivery: DataFrame, port_codes: DataFrame,
                 star: TravelStar) -> DeliveryReports:
    """Adds a delivery of raw arrival records to the fact of a travel star.

    The dimensions must be written already.  A record joins the partition of
    its arrival day, however late it was filed; one whose number the fact has
    already is a copy and is left out.  Days without new records stay as they
    are.
    """
    apply_job_settings(spark)
    states, airports, temperature = (read_back(spark, p) for p in (
        star.dim_state_demographics, star.dim_airports, star.dim_temperature))
    rows = travel.fact_arrivals(travel.arrival_partitions(travel.clean_arrivals(delivery, port_codes)),
                                states, airports, temperature)
    append_new(rows, star.fact_arrivals, ["cic_id"], travel.PARTITION_COLUMNS)
    fact = star.tables(spark)["fact_arrivals"]
    return DeliveryReports(
        quality.check_not_empty({"fact_arrivals": fact}),
        quality.check_references(dimension_checks(fact, states, airports, temperature)))


# --- music, month by month --------------------------------------------------------

def months(start: dt.date, end: dt.date) -> Iterator[dt.date]:
    """First days of the months from that of ``start`` to that of ``end``."""
    month = start.replace(day=1)
    while month <= end:
        yield month
        month = (month + dt.timedelta(days=31)).replace(day=1)


def month_folders(spark: SparkSession, log_root: str, month: dt.date,
                  template: str = files.DAY_FOLDERS) -> list[str]:
    """The day folders of a month that are there."""
    last = month.replace(day=calendar.monthrange(month.year, month.month)[1])
    return [f for f in files.day_folders(log_root, month.replace(day=1), last, template)
            if path_exists(spark, f)]


def _parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All months of a table, none if it was never written."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], T.StructType([*schema.fields, MONTH]))
    return read_back(spark, path, T.StructType([*schema.fields, MONTH]))


def catch_up_month(spark: SparkSession, log_folders: list[str], song_path: str, out_dir: str,
                   month: dt.date, append: Collection[str] = ("users",)) -> None:
    """One run of the scheduled load: a month's log folders and the whole catalogue.

    Staging is cleared and loaded again.  The month's plays are appended to
    ``songplays``; of the dimensions, those named in ``append`` get the
    month's rows as well, the others are replaced.  ``time`` always covers
    every play of the fact.  The run notes in the table ``runs`` how many rows
    it wrote to each table and how many the table then had.
    """
    name, out = f"{month:%Y-%m}", out_dir.rstrip("/")
    log = staged_log_as_raw(stage_play_log(spark, log_folders, f"{out}/staging_events"))
    songs = stage_song_catalog(spark, song_path, f"{out}/staging_songs")
    written = {}

    def write(table: str, rows: DataFrame, appended: bool) -> None:
        path = f"{out}/{table}"
        loaded = write_counted(rows, f"{path}/load_month={name}" if appended else path)
        written[table] = (loaded, read_back(spark, path).count())

    write("songplays", music.songplays(log, songs, music.PIPELINE), True)
    fact = _parts(spark, f"{out}/songplays", HASHED_PLAYS)
    for table, rows in (("users", music.dim_users(log)), ("songs", music.dim_songs(songs)),
                        ("artists", music.dim_artists(songs))):
        write(table, rows, table in append)
    write("time", music.time_dimension(log, fact, music.PIPELINE), False)
    run = spark.createDataFrame([(t, *written[t]) for t in STAR],
                                "table_name string, rows_loaded bigint, rows_after bigint")
    write_overwrite(run, f"{out}/runs/load_month={name}")


def scheduled_catchup_load(spark: SparkSession, log_root: str, song_path: str, out_dir: str,
                           start: dt.date, end: dt.date, append: Collection[str] = ("users",),
                           template: str = files.DAY_FOLDERS) -> DataFrame:
    """Runs the scheduled load for each month from ``start`` to ``end``, oldest first.

    A month without day folders has no run.  Returns what each run did:
    ``load_month, table_name, rows_loaded, rows_after``.
    """
    apply_job_settings(spark)
    for month in months(start, end):
        folders = month_folders(spark, log_root, month, template)
        if folders:
            catch_up_month(spark, folders, song_path, out_dir, month, append)
    runs = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_loaded", T.LongType()),
                         T.StructField("rows_after", T.LongType())])
    return _parts(spark, f"{out_dir.rstrip('/')}/runs", runs).select(
        "load_month", "table_name", "rows_loaded", "rows_after")


def create_star(spark: SparkSession, out_dir: str, database: str) -> None:
    """Catalog tables of the star with a part for each month, where they are absent."""
    out = out_dir.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out}/_db'")
    for name, schema in STAR_SCHEMAS.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*schema.fields, MONTH])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
                  f"PARTITIONED BY (load_month) LOCATION '{out}/{name}'")


def relational_month(spark: SparkSession, log_folders: list[str], song_path: str, out_dir: str,
                     month: dt.date, database: str) -> None:
    """Appends a month of plays to the row-store star.

    Serial play IDs go on from the months before.  Dimensions get the rows
    that no other month brought; NULLs count as equal there.
    """
    create_star(spark, out_dir, database)
    out, name = out_dir.rstrip("/"), f"{month:%Y-%m}"
    log = files.read_play_log(spark, log_folders)
    songs = files.read_song_catalog(spark, song_path)
    tables = {t: _parts(spark, f"{out}/{t}", schema) for t, schema in STAR_SCHEMAS.items()}
    before = tables["songplays"].where(F.col("load_month") < name).count()
    plays = music.songplays(log, songs, music.RELATIONAL)
    rows = {"songplays": plays.withColumn("songplay_id", F.col("songplay_id") + before)}
    dimensions = {"users": music.dim_users(log), "songs": music.dim_songs(songs),
                  "artists": music.dim_artists(songs),
                  "time": music.time_dimension(log, plays, music.RELATIONAL)}
    for table, found in dimensions.items():
        others = tables[table].where(F.col("load_month") != name).select(*found.columns)
        rows[table] = found.subtract(others)
    for table, new in rows.items():
        typed = new.select(*(F.col(f.name).cast(f.dataType) for f in STAR_SCHEMAS[table].fields))
        write_overwrite(typed, f"{out}/{table}/load_month={name}")
        spark.sql(f"ALTER TABLE {database}.{table} ADD IF NOT EXISTS PARTITION (load_month = '{name}')")
        spark.catalog.refreshTable(f"{database}.{table}")


def monthly_relational_load(spark: SparkSession, log_root: str, song_path: str, out_dir: str,
                            start: dt.date, end: dt.date, database: str = "music_by_month",
                            template: str = files.DAY_FOLDERS) -> DataFrame:
    """Loads the log month by month, oldest first, and returns the play fact.

    A play belongs to the month of the folder that holds its file.  A month
    that was loaded before is loaded again with the same IDs, provided that
    the months before it are unchanged.
    """
    apply_job_settings(spark)
    for month in months(start, end):
        folders = month_folders(spark, log_root, month, template)
        if folders:
            relational_month(spark, folders, song_path, out_dir, month, database)
    fact = _parts(spark, f"{out_dir.rstrip('/')}/songplays", schemas.SONGPLAYS)
    return fact.select("songplay_id", "load_month", *(c for c in schemas.SONGPLAYS.names if c != "songplay_id"))
