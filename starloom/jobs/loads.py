"""Whole load jobs from raw files to written tables.

Each job reads raw files under the paths it is given, writes its tables
under ``out_dir`` and returns the main table read back from storage:

* :func:`stage_play_log`, :func:`stage_song_catalog` -- typed staging loads;
* :func:`warehouse_star_load` -- staging, distinct fact with dense IDs,
  four dimensions, row-count report;
* :func:`relational_star_load` -- one fact row per play with a first-match
  lookup and serial IDs, into catalog tables created when absent;
* :func:`lake_star_build` -- partitioned Parquet tables a rerun overwrites;
* :func:`hourly_star_load` -- scheduled append of the hashed-key fact with
  a non-empty gate, one run at a time, retried on failure;
* :func:`keyed_session_tables` -- event extract and three query tables;
* :func:`travel_star_build` -- the travel star with its checks.
"""

from __future__ import annotations

import threading
import time
import uuid
import warnings
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import TypeVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import quality
from ..operators.sinks import (append_rows, read_back, write_clustered, write_csv_quoted,
                               write_overwrite)
from ..plans import keyed, music, travel
from ..session import apply_job_settings
from ..sources import codebooks, files, schemas
from .travel import PARTITIONED_ARRIVALS

R = TypeVar("R")


# --- staging ------------------------------------------------------------------

def stage_play_log(spark: SparkSession, log_path: str | list[str], staging_path: str) -> DataFrame:
    """Clears the events staging table and bulk-loads every log file into it."""
    apply_job_settings(spark)
    write_overwrite(files.stage_events(spark, log_path), staging_path)
    return read_back(spark, staging_path, schemas.STAGING_EVENTS)


def stage_song_catalog(spark: SparkSession, song_path: str, staging_path: str) -> DataFrame:
    """Clears the songs staging table and loads every song file (declared schema)."""
    apply_job_settings(spark)
    write_overwrite(files.stage_songs(spark, song_path), staging_path)
    return read_back(spark, staging_path, schemas.SONG_CATALOG)


def staged_log_as_raw(staged: DataFrame) -> DataFrame:
    """The staged events under the raw log's column names and types."""
    return staged.select(
        "artist", "auth", F.col("firstname").alias("firstName"), "gender",
        F.col("iteminsession").alias("itemInSession"), F.col("lastname").alias("lastName"),
        "length", "level", "location", "method", "page", "registration",
        F.col("sessionid").alias("sessionId"), "song", "status",
        F.unix_millis("ts").alias("ts"), F.col("useragent").alias("userAgent"),
        F.col("userid").cast("string").alias("userId"))


# --- music stars ----------------------------------------------------------------

@dataclass
class StarTables:
    """Where a music star was written, and its row-count report."""

    paths: dict[str, str]
    report: DataFrame | None = None
    extra: dict[str, DataFrame] = field(default_factory=dict)


def _star_paths(out_dir: str, names: list[str]) -> dict[str, str]:
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in names}


STAR = ["songplays", "users", "songs", "artists", "time"]

# The lake fact carries its partition columns.
LAKE_FACT = T.StructType(schemas.SONGPLAYS.fields + [T.StructField("year", T.IntegerType()),
                                                     T.StructField("month", T.IntegerType())])


def warehouse_star_load(spark: SparkSession, log_path: str, song_path: str,
                        out_dir: str, refuse_nulls: bool = False) -> tuple[DataFrame, StarTables]:
    """Staged warehouse load; a rerun on the same input leaves the same tables.

    The staging tables are written once and every star table is built from
    them, so the raw files are parsed a single time.  With ``refuse_nulls``
    the star is checked before anything is written to it, and the load stops
    when a required (NOT NULL) column holds NULL.
    """
    paths = _star_paths(out_dir, ["staging_events", "staging_songs", *STAR])
    staged_events = stage_play_log(spark, log_path, paths["staging_events"])
    staged_songs = stage_song_catalog(spark, song_path, paths["staging_songs"])
    log = staged_log_as_raw(staged_events)
    if refuse_nulls:
        candidates = music.songplay_candidates(log, staged_songs, music.WAREHOUSE)
        star = {"songplays": candidates, "users": music.dim_users(log),
                "songs": music.dim_songs(staged_songs), "artists": music.dim_artists(staged_songs),
                "time": music.dim_time(candidates)}
        quality.refuse_nulls(quality.null_counts(
            {name: (star[name], cols) for name, cols in schemas.STAR_REQUIRED.items()}))
    write_overwrite(music.songplays(log, staged_songs, music.WAREHOUSE), paths["songplays"])
    fact = read_back(spark, paths["songplays"], schemas.SONGPLAYS)
    write_overwrite(music.dim_users(log), paths["users"])
    write_overwrite(music.dim_songs(staged_songs), paths["songs"])
    write_overwrite(music.dim_artists(staged_songs), paths["artists"])
    write_overwrite(music.time_dimension(log, fact, music.WAREHOUSE), paths["time"])
    written = {n: read_back(spark, p) for n, p in paths.items()}
    report = quality.row_count_report(written)
    return fact, StarTables(paths, report)


def relational_star_load(spark: SparkSession, log_path: str, song_path: str, out_dir: str,
                         database: str = "music", jdbc_url: str | None = None,
                         jdbc_properties: dict[str, str] | None = None
                         ) -> tuple[DataFrame, StarTables]:
    """Row-store style load: every play once, first-match song lookup, serial IDs.

    Catalog tables are created when absent and loaded by appending: all plays,
    with serial IDs that go on from the largest one there, and the dimension
    rows that are not there yet.  With ``jdbc_url`` the five tables are also
    published to a relational database.
    """
    apply_job_settings(spark)
    log = files.read_play_log(spark, log_path)
    songs = files.read_song_catalog(spark, song_path)
    paths = _star_paths(out_dir, STAR)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out_dir.rstrip('/')}/_db'")
    specs = {"songplays": schemas.SONGPLAYS, "users": schemas.USERS, "songs": schemas.SONGS,
             "artists": schemas.ARTISTS, "time": schemas.TIME}
    for name, spec in specs.items():
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING parquet "
                  f"LOCATION '{paths[name]}'")
    tables = {
        "users": music.dim_users(log),
        "songs": music.dim_songs(songs),
        "artists": music.dim_artists(songs),
        "songplays": music.songplays(log, songs, music.RELATIONAL),
    }
    spark.catalog.refreshTable(f"{database}.songplays")
    last = spark.table(f"{database}.songplays").agg(F.max("songplay_id")).first()[0]
    tables["songplays"] = tables["songplays"].withColumn(
        "songplay_id", (F.col("songplay_id") + F.lit(last or 0)).cast(schemas.SONGPLAYS["songplay_id"].dataType))
    tables["time"] = music.time_dimension(log, tables["songplays"], music.RELATIONAL)
    for name, df in tables.items():
        if name != "songplays":
            spark.catalog.refreshTable(f"{database}.{name}")
            df = df.subtract(spark.table(f"{database}.{name}").select(*df.columns))
        append_rows(df, paths[name], specs[name])
    if jdbc_url:
        for name in tables:
            files.write_jdbc(read_back(spark, paths[name]), jdbc_url, name, "append",
                             jdbc_properties)
    fact = read_back(spark, paths["songplays"], schemas.SONGPLAYS)
    return fact, StarTables(paths)


def lake_star_build(spark: SparkSession, log_path: str, song_path: str,
                    out_dir: str) -> tuple[DataFrame, StarTables]:
    """Partitioned Parquet star; every table is overwritten on a rerun.

    Songs are laid out by year and artist, the fact and time by year and
    month.  The time dimension covers every play, as the lake job does.
    """
    apply_job_settings(spark)
    log = files.read_play_log(spark, log_path)
    songs = files.read_song_catalog(spark, song_path)
    paths = _star_paths(out_dir, STAR)
    write_overwrite(music.dim_songs(songs), paths["songs"], ["year", "artist_id"])
    write_overwrite(music.dim_artists(songs), paths["artists"])
    write_overwrite(music.dim_users(log), paths["users"])
    fact = music.songplays(log, songs, music.LAKE)
    write_overwrite(music.time_dimension(log, fact, music.LAKE), paths["time"], ["year", "month"])
    write_overwrite(fact, paths["songplays"], ["year", "month"])
    return read_back(spark, paths["songplays"], LAKE_FACT), StarTables(paths)


class RunLockedError(RuntimeError):
    """Another run of the same job holds the lock."""


@contextmanager
def run_lock(spark: SparkSession, lock_path: str, stale_after_seconds: float) -> Iterator[None]:
    """Holds a lock file on the shared file system until the block ends.

    The file names its owner, who renews it all the while and removes no other
    owner's.  A lock that nobody has renewed for ``stale_after_seconds`` was
    left by a run that died, and is taken over.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(lock_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    owner, ended = uuid.uuid4().hex, threading.Event()

    def sign() -> None:
        file = fs.create(path, True)
        file.writeUTF(owner)
        file.close()

    def owned() -> bool:
        if not fs.exists(path):
            return False
        file = fs.open(path)
        try:
            return file.readUTF() == owner
        finally:
            file.close()

    def renew() -> None:
        while not ended.wait(stale_after_seconds / 4):
            try:
                if owned():
                    sign()
            except Py4JError as error:  # the next turn may reach the storage again
                warnings.warn(f"{lock_path} was not renewed: {error}")

    if not fs.createNewFile(path):
        age = time.time() - fs.getFileStatus(path).getModificationTime() / 1000.0
        if age < stale_after_seconds or not fs.delete(path, False) or not fs.createNewFile(path):
            raise RunLockedError(f"another run holds {lock_path}")
    sign()
    renewal = threading.Thread(target=renew, daemon=True)
    renewal.start()
    try:
        yield
    finally:
        ended.set()
        renewal.join()
        if owned():
            fs.delete(path, False)


def run_exclusive(spark: SparkSession, lock_path: str, job: Callable[[], R],
                  attempts: int = 3, wait_seconds: float = 300.0,
                  stale_after_seconds: float = 6 * 3600.0) -> R:
    """Runs ``job`` while holding a lock file, retrying failed attempts.

    A second run started meanwhile fails at once instead of loading the same
    data twice.
    """
    with run_lock(spark, lock_path, stale_after_seconds):
        for attempt in range(1, attempts + 1):
            try:
                return job()
            except quality.EmptyTableError:
                raise
            except Exception:
                if attempt == attempts:
                    raise
                time.sleep(wait_seconds)
        raise AssertionError("unreachable")


def hourly_star_load(spark: SparkSession, log_path: str, song_path: str, out_dir: str,
                     attempts: int = 3, wait_seconds: float = 300.0
                     ) -> tuple[DataFrame, StarTables]:
    """Scheduled load: stage, append the hashed fact, load dimensions, gate.

    Tables are created when absent; staging is cleared and reloaded; the
    fact is appended (a second run over the same files appends again, as
    a scheduled append does); dimensions are replaced; the load fails
    naming the first empty star table.  Each run has a part of the fact to
    itself, which a retry replaces, so a failed attempt leaves no rows twice.
    """
    run_id = uuid.uuid4().hex
    paths = _star_paths(out_dir, ["staging_events", "staging_songs", *STAR])

    def load() -> tuple[DataFrame, StarTables]:
        staged_events = stage_play_log(spark, log_path, paths["staging_events"])
        staged_songs = stage_song_catalog(spark, song_path, paths["staging_songs"])
        log = staged_log_as_raw(staged_events)
        fact = music.songplays(log, staged_songs, music.PIPELINE)
        write_overwrite(fact, f"{paths['songplays']}/load_id={run_id}")
        written_fact = read_back(spark, paths["songplays"]).drop("load_id")
        write_overwrite(music.dim_users(log), paths["users"])
        write_overwrite(music.dim_songs(staged_songs), paths["songs"])
        write_overwrite(music.dim_artists(staged_songs), paths["artists"])
        write_overwrite(music.time_dimension(log, written_fact, music.PIPELINE), paths["time"])
        star = {n: read_back(spark, paths[n]) for n in STAR}
        report = quality.require_not_empty(star)
        return written_fact, StarTables(paths, report)

    return run_exclusive(spark, f"{out_dir.rstrip('/')}/_running", load, attempts, wait_seconds)


# --- keyed tables ----------------------------------------------------------------

EVENT_CSV = schemas.all_strings(
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId")


def read_event_csv(spark: SparkSession, events_path: str) -> DataFrame:
    """Every event CSV file at any depth, typed, with its source file."""
    raw = files.scan_csv(spark, events_path, schema=EVENT_CSV, pattern=files.CSV_FILES)
    typed = raw.select(
        "artist", "auth", "firstName", "gender",
        F.col("itemInSession").cast("int").alias("itemInSession"), "lastName",
        F.col("length").cast("double").alias("length"), "level", "location", "method", "page",
        F.col("registration").cast("double").alias("registration"),
        F.col("sessionId").cast("int").alias("sessionId"), "song",
        F.col("status").cast("int").alias("status"), F.col("ts").cast("bigint").alias("ts"),
        "userId")
    return files.with_source_file(typed)


def event_csv_extract(spark: SparkSession, events_path: str, out_path: str) -> DataFrame:
    """Merges event files into the eleven-column extract, written as quoted CSV."""
    apply_job_settings(spark)
    write_csv_quoted(keyed.event_extract(read_event_csv(spark, events_path)), out_path)
    extract_schema = schemas.all_strings(*keyed.EXTRACT_COLUMNS)
    back = files.scan_csv(spark, out_path, schema=extract_schema)
    return back.select(*[F.col(c).cast(t).alias(c) if t else F.col(c) for c, t in [
        ("artist", None), ("firstName", None), ("gender", None), ("itemInSession", "int"),
        ("lastName", None), ("length", "double"), ("level", None), ("location", None),
        ("sessionId", "int"), ("song", None), ("userId", None)]])


@dataclass
class KeyedTables:
    extract: str
    plays_by_session: str
    plays_by_user_session: str
    listeners_by_song: str
    lookups: dict[str, DataFrame] = field(default_factory=dict)


def keyed_session_tables(spark: SparkSession, events_path: str, out_dir: str,
                         session_item: tuple[int, int] = (338, 4),
                         user_session: tuple[int, int] | None = None,
                         title: str | None = None) -> tuple[DataFrame, KeyedTables]:
    """Event extract plus three query tables, each clustered for its lookup."""
    out = out_dir.rstrip("/")
    paths = KeyedTables(f"{out}/extract", f"{out}/plays_by_session",
                        f"{out}/plays_by_user_session", f"{out}/listeners_by_song")
    events = read_event_csv(spark, events_path)
    write_csv_quoted(keyed.event_extract(events), paths.extract)
    write_clustered(keyed.plays_by_session(events), paths.plays_by_session,
                    ["session_id"], ["item_in_session"])
    write_clustered(keyed.plays_by_user_session(events), paths.plays_by_user_session,
                    ["user_id", "session_id"], ["item_in_session"])
    write_clustered(keyed.listeners_by_song(events), paths.listeners_by_song,
                    ["song"], ["user_id"])
    by_session = read_back(spark, paths.plays_by_session)
    by_user = read_back(spark, paths.plays_by_user_session)
    by_song = read_back(spark, paths.listeners_by_song)
    paths.lookups = {
        "song_at_session_item": keyed.song_at_session_item(by_session, *session_item),
        "session_playlist": keyed.session_playlist(by_user, *(user_session or ())),
        "song_listeners": keyed.song_listeners(
            by_song, title if title is not None else keyed.most_listened_title(by_song)),
    }
    return by_user, paths


# --- travel star ------------------------------------------------------------------

@dataclass
class TravelInputs:
    arrivals: str          # Parquet extracts
    port_codes: str        # 'CODE'='LABEL' text file
    labels: str            # label description text file
    demographics: str      # ';'-separated CSV
    airports: str          # CSV
    temperature: str       # CSV


@dataclass
class TravelReports:
    not_empty: DataFrame
    integrity: DataFrame
    dictionary: DataFrame


def travel_star_build(spark: SparkSession, inputs: TravelInputs, out_dir: str
                      ) -> tuple[DataFrame, TravelReports]:
    """Reads raw travel files, writes the three dimensions and the day-partitioned
    fact, reads them back, and reports non-empty tables, key integrity and a
    data dictionary."""
    apply_job_settings(spark)
    out = out_dir.rstrip("/")
    codes = codebooks.parse_port_codes(codebooks.read_text_lines(spark, inputs.port_codes))
    label_lines = codebooks.read_text_lines(spark, inputs.labels)
    demographics = files.scan_csv(spark, inputs.demographics, ";", schemas.DEMOGRAPHICS)
    airports = files.scan_csv(spark, inputs.airports, ",", schemas.AIRPORTS)
    temperature = files.scan_csv(spark, inputs.temperature, ",", schemas.TEMPERATURE)
    arrivals = files.scan_parquet(spark, inputs.arrivals, schemas.ARRIVALS)

    paths = {n: f"{out}/{n}" for n in ["dim_state_demographics", "dim_airports",
                                       "dim_temperature", "fact_arrivals"]}
    write_overwrite(travel.dim_state_demographics(travel.city_demographics_wide(demographics)),
                    paths["dim_state_demographics"])
    write_overwrite(travel.dim_airports(airports), paths["dim_airports"])
    write_overwrite(travel.dim_temperature(travel.clean_temperature(temperature), codes),
                    paths["dim_temperature"])
    states = read_back(spark, paths["dim_state_demographics"])
    ports = read_back(spark, paths["dim_airports"])
    temps = read_back(spark, paths["dim_temperature"])
    fact = travel.fact_arrivals(travel.arrival_partitions(travel.clean_arrivals(arrivals, codes)),
                                states, ports, temps)
    write_overwrite(fact, paths["fact_arrivals"], travel.PARTITION_COLUMNS)
    written = read_back(spark, paths["fact_arrivals"], PARTITIONED_ARRIVALS)
    tables = {"fact_arrivals": written, "dim_state_demographics": states,
              "dim_airports": ports, "dim_temperature": temps}
    reports = TravelReports(
        not_empty=quality.check_not_empty(tables),
        integrity=quality.check_references([
            ("state", written, "cod_state", states, "State_code"),
            ("airport", written, "cod_port", ports, "local_code"),
            ("temperature", written, "cod_port", temps, "cod_port")]),
        dictionary=quality.data_dictionary(spark, tables,
                                           codebooks.parse_field_descriptions(label_lines)))
    return written, reports
