"""The music star: play fact, users, songs, artists and time dimensions.

Four loading styles build the same star with different results.  They differ
only in a handful of choices -- join type and keys, whether the fact is made
distinct, how IDs are generated, time precision -- captured by
:class:`FactProfile`, so one set of operators serves all four.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (calendar_parts, epoch_millis, epoch_whole_seconds,
                                 hash_id, round_half_up, unique_id, user_id_int)
from ..operators.ids import sequential_id
from ..operators.joins import join_first_match

PLAY_PAGE = "NextSong"

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]


def plays(play_log: DataFrame, whole_seconds: bool = False) -> DataFrame:
    """Play rows (page exactly 'NextSong') with decoded ``start_time`` and ``user_id``."""
    start = epoch_whole_seconds("ts") if whole_seconds else epoch_millis("ts")
    return (play_log.where(F.col("page") == PLAY_PAGE)
            .withColumns({"start_time": start, "user_id": user_id_int("userId")}))


# --- dimensions ---------------------------------------------------------

def dim_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song attributes; a song ID with two attribute sets keeps both."""
    return (catalog.where(F.col("song_id").isNotNull())
            .select("song_id", "title", "artist_id", "year", "duration")
            .distinct())


def dim_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist attributes; an artist whose records disagree repeats."""
    return (catalog.where(F.col("artist_id").isNotNull())
            .select("artist_id",
                    F.col("artist_name").alias("name"),
                    F.col("artist_location").alias("location"),
                    F.col("artist_latitude").alias("latitude"),
                    F.col("artist_longitude").alias("longitude"))
            .distinct())


def dim_users(play_log: DataFrame) -> DataFrame:
    """Distinct user attributes seen on plays; a level change adds a row."""
    return (plays(play_log).where(F.col("user_id").isNotNull())
            .select("user_id",
                    F.col("firstName").alias("first_name"),
                    F.col("lastName").alias("last_name"),
                    "gender", "level")
            .distinct())


def dim_time(start_times: DataFrame, weekday: str = "sunday0") -> DataFrame:
    """Calendar parts of every distinct ``start_time`` (UTC)."""
    distinct_times = start_times.select("start_time").where(
        F.col("start_time").isNotNull()).distinct()
    return calendar_parts(distinct_times, "start_time", weekday).select(*TIME_COLUMNS)


# --- facts ----------------------------------------------------------------

@dataclass(frozen=True)
class FactProfile:
    """How a loading style builds the play fact.

    join:            'inner' (matched plays only), 'left' (every play, all
                     matches) or 'first_match' (every play, one match).
    duration_scale:  also match on duration rounded half-up to this many
                     places; None matches on title and artist only.
    distinct:        drop repeated fact rows before IDs are assigned.
    ids:             'dense0' (0..n-1), 'serial1' (1..n), 'unique' (sparse
                     64-bit) or 'md5' (hash of session and second).
    whole_seconds:   truncate start_time to the second.
    month_columns:   add year and month of start_time (partition columns).
    time_source:     'fact' (the time dimension covers the fact's start
                     times) or 'plays' (every play's start time).
    weekday:         numbering of the time dimension's weekday (see
                     ``functions.columns.weekday_number``).
    """

    join: str = "inner"
    duration_scale: int | None = None
    distinct: bool = True
    ids: str = "dense0"
    whole_seconds: bool = False
    month_columns: bool = False
    time_source: str = "fact"
    weekday: str = "sunday0"


WAREHOUSE = FactProfile(join="inner", distinct=True, ids="dense0")
RELATIONAL = FactProfile(join="first_match", duration_scale=5, distinct=False, ids="serial1",
                         time_source="plays")
LAKE = FactProfile(join="inner", distinct=False, ids="unique", month_columns=True,
                   time_source="plays")
PIPELINE = FactProfile(join="left", duration_scale=0, distinct=False, ids="md5",
                       whole_seconds=True)


def time_dimension(play_log: DataFrame, fact: DataFrame, profile: FactProfile) -> DataFrame:
    """The time dimension of a loading style: from the fact or from every play."""
    source = fact if profile.time_source == "fact" else plays(play_log, profile.whole_seconds)
    return dim_time(source, profile.weekday)


def _catalog_keys(catalog: DataFrame, scale: int | None) -> DataFrame:
    cols = [F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
            "song_id", "artist_id"]
    if scale is not None:
        cols.append(round_half_up("duration", scale).alias("_duration"))
    return catalog.select(*cols)


def match_songs(play_rows: DataFrame, catalog: DataFrame, profile: FactProfile) -> DataFrame:
    """Attaches ``song_id`` and ``artist_id`` to plays under the profile's join."""
    scale = profile.duration_scale
    if profile.join == "first_match":
        left_keys = [F.col("song"), F.col("artist")]
        right_keys = [F.col("title"), F.col("artist_name")]
        if scale is not None:
            left_keys.append(round_half_up("length", scale))
            right_keys.append(round_half_up("duration", scale))
        return join_first_match(play_rows, catalog, left_keys, right_keys,
                                ["song_id", "artist_id"])
    songs = _catalog_keys(catalog, scale)
    cond = (play_rows["song"] == songs["_title"]) & (play_rows["artist"] == songs["_artist"])
    if scale is not None:
        cond = cond & (round_half_up(play_rows["length"], scale) == songs["_duration"])
    how = "inner" if profile.join == "inner" else "left"
    joined = play_rows.join(songs, cond, how)
    return joined.drop("_title", "_artist", "_duration")


def songplay_candidates(play_log: DataFrame, catalog: DataFrame,
                        profile: FactProfile) -> DataFrame:
    """The fact's rows before IDs are assigned."""
    rows = plays(play_log, profile.whole_seconds)
    if not profile.distinct:
        return _fact_rows(match_songs(rows, catalog, profile))
    if profile.join != "inner" or profile.duration_scale is not None:
        return _fact_rows(match_songs(rows, catalog, profile)).distinct()
    # A popular title meets many catalogue songs, so repeats go before the
    # join.  It brings none back, unless a song has several titles or artist
    # names.  Copies of a play name one song: one shuffle serves both steps.
    songs = _named_songs(catalog)
    dealt = (rows.select("start_time", "user_id", "level", "sessionId", "location", "userAgent",
                         "song", "artist").repartition("song", "artist"))
    return _fact_rows(match_songs(dealt.distinct(), songs.where("_one"), profile)).unionByName(
        _fact_rows(match_songs(dealt, songs.where("not _one"), profile)).distinct())


def _named_songs(catalog: DataFrame) -> DataFrame:
    """Each song once for each title and artist name; ``_one`` if it has a single one."""
    names = (catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
             .groupBy("song_id", "artist_id")
             .agg(F.collect_set(F.struct("title", "artist_name")).alias("_names")))
    return (names.withColumn("_name", F.explode("_names"))
            .select("song_id", "artist_id", "_name.*", (F.size("_names") == 1).alias("_one")))


def songplay_counts(play_log: DataFrame, catalog: DataFrame, profile: FactProfile,
                    by: Sequence[str]) -> DataFrame:
    """How many rows the fact has for each value of ``by``, in the column ``rows``.

    The rows themselves are not built: a popular title has as many of them as
    plays times catalogue songs.  Plays and songs are counted for each title
    and artist name, and only these counts meet.
    """
    count = F.count(F.lit(1))
    by_name = profile.join == "inner" and profile.duration_scale is None
    if profile.join == "first_match" or (profile.distinct and not by_name):
        return songplay_candidates(play_log, catalog, profile).groupBy(*by).agg(count.alias("rows"))
    rows, songs, parts = plays(play_log, profile.whole_seconds), catalog, []
    if profile.distinct:
        named = _named_songs(catalog)
        rows = rows.select("start_time", "user_id", "level", "sessionId", "location", "userAgent",
                           "song", "artist")
        # Songs with several names may bring a fact row twice, so these are built.
        several = _fact_rows(match_songs(rows, named.where("not _one"), profile)).distinct()
        parts = [several.groupBy(*by).agg(count.alias("rows"))]
        rows, songs = rows.distinct(), named.where("_one")
    rows = rows.withColumnsRenamed({"sessionId": "session_id", "userAgent": "user_agent"})
    of_song = [c for c in by if c in ("song_id", "artist_id")]
    keys, names = ["song", "artist"], ["title", "artist_name"]
    if profile.duration_scale is not None:
        rows = rows.withColumn("_length", round_half_up("length", profile.duration_scale))
        songs = songs.withColumn("_duration", round_half_up("duration", profile.duration_scale))
        keys, names = [*keys, "_length"], [*names, "_duration"]
    played = rows.groupBy(*keys, *(c for c in by if c not in of_song)).agg(count.alias("_plays"))
    listed = songs.groupBy(*names, *of_song).agg(count.alias("_songs"))
    same = [F.col(k) == F.col(n) for k, n in zip(keys, names)]
    parts.append(played.join(listed, same, profile.join).select(
        *by, (F.col("_plays") * F.coalesce("_songs", F.lit(1))).alias("rows")))
    return reduce(DataFrame.unionByName, parts).groupBy(*by).agg(F.sum("rows").alias("rows"))


def _fact_rows(matched: DataFrame) -> DataFrame:
    return matched.select("start_time", "user_id", "level", "song_id", "artist_id",
                          F.col("sessionId").alias("session_id"), "location",
                          F.col("userAgent").alias("user_agent"))


def songplays(play_log: DataFrame, catalog: DataFrame, profile: FactProfile) -> DataFrame:
    """The play fact of one loading style, with its ``songplay_id``."""
    rows = songplay_candidates(play_log, catalog, profile)
    # Dense IDs follow the order of the row's own columns, so rerunning on the
    # same input reproduces the same IDs.
    if profile.ids == "dense0":
        fact = sequential_id(rows, "songplay_id", start=0, order=FACT_COLUMNS[1:])
    elif profile.ids == "serial1":
        fact = sequential_id(rows, "songplay_id", start=1, order=FACT_COLUMNS[1:])
    elif profile.ids == "unique":
        fact = rows.withColumn("songplay_id", unique_id())
    elif profile.ids == "md5":
        fact = rows.withColumn("songplay_id", hash_id("session_id", "start_time"))
    else:
        raise ValueError(f"unknown id style {profile.ids!r}")
    fact = fact.select(*FACT_COLUMNS)
    if profile.month_columns:
        fact = fact.withColumns({"year": F.year("start_time"), "month": F.month("start_time")})
    return fact


# --- warehouse questions --------------------------------------------------
# Each takes the fact itself or, with ``rows``, the fact counted by the columns
# that the question reads; ``rows`` then names the column with the counts.

def _rows(rows: str | None) -> Column:
    return F.sum(rows) if rows else F.count(F.lit(1))


def top_artist(fact: DataFrame, artists: DataFrame, k: int = 1, rows: str | None = None) -> DataFrame:
    """Most played artist names; an artist ID with several rows counts per row.

    Ties on the count are broken by name so the answer repeats.
    """
    per_id = fact.groupBy("artist_id").agg(_rows(rows).alias("_plays"))
    counts = per_id.join(artists, "artist_id").groupBy("name").agg(F.sum("_plays").alias("plays"))
    return counts.orderBy(F.desc("plays"), F.asc("name")).limit(k)


def plays_by_gender(fact: DataFrame, users: DataFrame, rows: str | None = None) -> DataFrame:
    """Joined rows per gender; a user with several dimension rows counts per row."""
    per_user = fact.groupBy("user_id").agg(_rows(rows).alias("_plays"))
    return (per_user.join(users.select("user_id", "gender"), "user_id")
            .groupBy("gender").agg(F.sum("_plays").alias("plays")))


def paid_plays(fact: DataFrame, rows: str | None = None) -> DataFrame:
    """Number of paid-level plays; no row at all when there are none."""
    return (fact.where(F.col("level") == "paid").groupBy("level")
            .agg(_rows(rows).alias("plays")).select("plays"))


def paid_plays_by_location(fact: DataFrame, rows: str | None = None) -> DataFrame:
    """Paid-level plays per location (NULL is its own group)."""
    return (fact.where(F.col("level") == "paid").groupBy("location")
            .agg(_rows(rows).alias("plays")))
