"""Small hand-built inputs with the awkward cases the models must handle.

All names, IDs and values here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.schemas import PLAY_LOG, SONG_CATALOG

PLAY_LOG_TABLE = T.StructType(PLAY_LOG.fields + [T.StructField("log_file", T.StringType())])


def catalog(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    rows = rows if rows is not None else [
        dict(song_id="SO1", title="Alpha", artist_id="AR1", artist_name="Ann",
             artist_location="Oslo", duration=200.12345),
        dict(song_id="SO2", title="Alpha", artist_id="AR1", artist_name="Ann",
             artist_location=None, duration=200.4),
        dict(song_id="SO3", title="Beta", artist_id="AR2", artist_name="Bob",
             artist_location="", duration=99.5),
    ]
    base = dict(num_songs=1, artist_latitude=None, artist_longitude=None, year=0)
    return spark.createDataFrame([{**base, **r} for r in rows], SONG_CATALOG)


def event(ts, page, user, gender, level, session, item, song=None, artist=None, length=None,
          log_file="log_data/2018/11/2018-11-01-events.json", location="Town, ST"):
    return dict(artist=artist, auth="Logged In" if user else "Logged Out",
                firstName=f"First{user}" if user else None, gender=gender, itemInSession=item,
                lastName=f"Last{user}" if user else None, length=length, level=level,
                location=location if user else None, method="PUT", page=page,
                registration=1.5e12 if user else None, sessionId=session, song=song,
                status=200, ts=ts, userAgent="Agent" if user else None, userId=user,
                log_file=log_file)


def play_log(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    rows = rows if rows is not None else [
        # ambiguous title: two catalogue rows share title and artist
        event(1541105830796, "NextSong", "1", "F", "free", 139, 0, "Alpha", "Ann", 200.12345),
        # same second as the first play; the user's level changed
        event(1541105830900, "NextSong", "1", "F", "paid", 139, 1, "Beta", "Bob", 99.5),
        # exact copy of the previous row
        event(1541105830900, "NextSong", "1", "F", "paid", 139, 1, "Beta", "Bob", 99.5),
        # unmatched song, played on a Sunday
        event(1541332800000, "NextSong", "2", "M", "paid", 7, 0, "Gamma", "Cy", 50.0),
        # known song with another length, in ISO week 1 of 2019 while the year is 2018
        event(1546214400000, "NextSong", "2", "M", "paid", 8, 0, "Beta", "Bob", 120.0,
              log_file="log_data/2018/12/2018-12-31-events.json"),
        # not a play, logged out
        event(1546214401000, "Home", "", None, "free", 9, 0,
              log_file="log_data/2018/12/2018-12-31-events.json"),
    ]
    return spark.createDataFrame([tuple(r[f.name] for f in PLAY_LOG_TABLE.fields) for r in rows],
                                 PLAY_LOG_TABLE)
