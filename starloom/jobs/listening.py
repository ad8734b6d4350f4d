"""Listening analytics and query-shaped tables over the raw ``play_log``.

Each job takes ``(spark, tables_dir)``; the SQL constants state the same
results in DuckDB SQL over the raw tables for the test-suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import log_file_date
from ..operators.sinks import VersionedTable, read_back, write_clustered
from ..plans import keyed, listening
from ..session import scratch_path
from ..sources.tables import Tables

def unique_events_sql(where: str, columns: list[str]) -> str:
    """Copies of one event resolved as in ``plans.listening.unique_events``."""
    values = [c for c in columns if c not in ("sessionId", "itemInSession")]
    pick = ", ".join(f"{c} DESC NULLS LAST" for c in ["ts", "log_file", *values])
    return (f"SELECT DISTINCT ON (sessionId, itemInSession) {', '.join(columns)} "
            f"FROM play_log WHERE {where} ORDER BY sessionId, itemInSession, {pick}")


LISTENER_SQL = "CASE WHEN trim(userId) <> '' THEN userId END"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day,
       count(DISTINCT {LISTENER_SQL}) AS active_users,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       count(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays
FROM ({unique_events_sql("TRUE", listening.DAILY_COLUMNS)}) GROUP BY 1"""

HOURLY_PLAY_PROFILE_SQL = f"""
SELECT CAST(dayofweek(make_timestamp(ts * 1000)) AS INTEGER) AS weekday,
       CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
       count(*) AS plays, count(DISTINCT {LISTENER_SQL}) AS listeners
FROM ({unique_events_sql("page = 'NextSong'", listening.HOURLY_COLUMNS)})
GROUP BY 1, 2"""

SESSION_SUMMARY_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at,
       count(DISTINCT itemInSession) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       sum(length) FILTER (WHERE page = 'NextSong') AS listened_seconds,
       count(DISTINCT (song, artist)) FILTER (WHERE page = 'NextSong') AS distinct_songs
FROM ({unique_events_sql("trim(userId) <> ''", listening.SESSION_COLUMNS)})
GROUP BY 1, 2"""

USER_LEVEL_HISTORY_SQL = f"""
WITH e AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, ts, itemInSession, level
           FROM ({unique_events_sql("trim(userId) <> ''", listening.LEVEL_COLUMNS)})),
r AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(level) OVER w IS DISTINCT FROM level
                     THEN 1 ELSE 0 END AS new_run
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, itemInSession)),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY user_id ORDER BY ts, itemInSession
                                   ROWS UNBOUNDED PRECEDING) AS run FROM r)
SELECT user_id, level, make_timestamp(min(ts) * 1000) AS valid_from,
       make_timestamp(max(ts) * 1000) AS valid_to, count(*) AS events
FROM g GROUP BY user_id, run, level"""

LISTENER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT userId AS u,
                  CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
           FROM play_log WHERE trim(userId) <> ''),
c AS (SELECT u, min(week) AS cohort_week FROM w GROUP BY u),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT cohort_week, cohort_size, CAST(unnest(range(
             CAST(((SELECT max(week) FROM w) - cohort_week) // 7 AS INTEGER) + 1)) AS INTEGER)
             AS weeks_later FROM s),
a AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later,
             count(*) AS n FROM c JOIN w USING (u) GROUP BY 1, 2)
SELECT cohort_week, weeks_later, cohort_size, coalesce(n, 0) AS active_users,
       coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_week, weeks_later)"""

RESOLVE_PLAYED_SONGS_SQL = """
WITH p AS (SELECT song, artist, length, count(*) AS plays FROM play_log
           WHERE page = 'NextSong' GROUP BY ALL)
SELECT DISTINCT ON (song, artist, length) song, artist, length, plays, song_id, artist_id,
       title = song AND artist_name = artist AS exact_text
FROM p LEFT JOIN song_catalog ON lower(trim(title, ' ')) = lower(trim(song, ' '))
                             AND lower(trim(artist_name, ' ')) = lower(trim(artist, ' '))
ORDER BY song, artist, length, round(abs(duration - length), 5), song_id"""

TOP_SONGS_BY_LOCATION_SQL = f"""
WITH e AS ({unique_events_sql("page = 'NextSong' AND location IS NOT NULL",
                              listening.LOCATION_COLUMNS)}),
c AS (SELECT location, song, artist, count(*) AS plays FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY plays DESC,
                                   song ASC NULLS FIRST, artist ASC NULLS FIRST) AS rank FROM c)
SELECT location, CAST(rank AS INTEGER) AS rank, song, artist, plays FROM r WHERE rank <= 3"""

ARTIST_PLAY_SHARE_SQL = f"""
WITH e AS ({unique_events_sql("page = 'NextSong'", listening.ARTIST_COLUMNS)})
SELECT artist, count(*) AS plays, count(DISTINCT {LISTENER_SQL}) AS listeners,
       count(*) / (SELECT count(*) FROM e) AS share
FROM e GROUP BY artist"""

UNMATCHED_PLAY_REPORT_SQL = f"""
SELECT song, artist, count(*) AS plays, count(DISTINCT {LISTENER_SQL}) AS listeners
FROM play_log p
WHERE page = 'NextSong' AND NOT EXISTS (
  SELECT 1 FROM song_catalog s WHERE s.title = p.song AND s.artist_name = p.artist)
GROUP BY song, artist"""

LATE_ARRIVAL_FILES_SQL = r"""
SELECT log_file, count(*) AS late_rows, make_timestamp(min(ts) * 1000) AS earliest_ts,
       CAST(max(d) AS INTEGER) AS max_days_late
FROM (SELECT log_file, ts,
             TRY_CAST(regexp_extract(log_file, '(\d{4}-\d{2}-\d{2})', 1) AS DATE)
               - CAST(make_timestamp(ts * 1000) AS DATE) AS d
      FROM play_log)
WHERE d > 0 GROUP BY log_file"""


def _latest_sql(keys: str, key_cols: str, values: list[str], source: str) -> str:
    """Latest row per key by (ts, log_file), ties broken by the values."""
    exprs = [v.rsplit(" AS ", 1) for v in values]
    packed = ", ".join(["o1 := ts", "o2 := log_file"]
                       + [f"v{i} := {e[0]}" for i, e in enumerate(exprs)])
    outs = ", ".join(f"m.v{i} AS {e[-1]}" for i, e in enumerate(exprs))
    return (f"SELECT {key_cols}, {outs} FROM (SELECT {keys}, max(struct_pack({packed})) AS m "
            f"FROM ({source}) GROUP BY ALL)")


_ARTIST_ROWS = "SELECT * FROM play_log WHERE artist IS NOT NULL AND artist <> ''"
_USER_ROWS = _ARTIST_ROWS + " AND trim(userId) <> ''"
_LENGTH = "CAST(length AS DECIMAL(10,5)) AS length"

PLAYS_BY_SESSION_SQL = _latest_sql(
    "sessionId AS session_id, itemInSession AS item_in_session", "session_id, item_in_session",
    ["artist", "song", _LENGTH], _ARTIST_ROWS)

PLAYS_BY_USER_SESSION_SQL = _latest_sql(
    "TRY_CAST(userId AS INTEGER) AS user_id, sessionId AS session_id, "
    "itemInSession AS item_in_session", "user_id, session_id, item_in_session",
    ["artist", "song", "firstName AS first_name", "lastName AS last_name", "gender", _LENGTH,
     "level", "location"], _USER_ROWS)

LISTENERS_BY_SONG_SQL = _latest_sql(
    "song, TRY_CAST(userId AS INTEGER) AS user_id", "song, user_id",
    ["firstName AS first_name", "lastName AS last_name"], _USER_ROWS)

DIM_USERS_LATEST_SQL = """
SELECT user_id, m.a AS first_name, m.b AS last_name, m.c AS gender, m.d AS level
FROM (SELECT TRY_CAST(userId AS INTEGER) AS user_id,
             max(struct_pack(o1 := ts, o2 := itemInSession, a := firstName, b := lastName,
                             c := gender, d := level)) AS m
      FROM play_log WHERE trim(userId) <> '' GROUP BY 1)"""

# Lookup parameters used when none are given.
SESSION_ITEM = (338, 4)

SONG_AT_SESSION_ITEM_SQL = f"""
SELECT artist, song, length FROM ({PLAYS_BY_SESSION_SQL})
WHERE session_id = {SESSION_ITEM[0]} AND item_in_session = {SESSION_ITEM[1]}"""

SESSION_PLAYLIST_SQL = f"""
WITH t AS ({PLAYS_BY_USER_SESSION_SQL}),
longest AS (SELECT user_id, session_id FROM t GROUP BY ALL
            ORDER BY count(*) DESC, user_id, session_id LIMIT 1)
SELECT item_in_session, artist, song, first_name, last_name FROM t
JOIN longest USING (user_id, session_id) ORDER BY item_in_session"""

SONG_LISTENERS_SQL = f"""
WITH t AS ({LISTENERS_BY_SONG_SQL}),
top AS (SELECT song FROM t WHERE song IS NOT NULL GROUP BY song ORDER BY count(*) DESC, song LIMIT 1)
SELECT user_id, first_name, last_name FROM t WHERE song = (SELECT song FROM top)"""

_BATCH_A = ("SELECT * FROM play_log WHERE artist IS NOT NULL AND artist <> '' AND "
            "TRY_CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) "
            "< DATE '2018-12-01'")
_BATCH_B = ("SELECT * FROM play_log WHERE artist IS NOT NULL AND artist <> '' AND NOT ("
            "TRY_CAST(regexp_extract(log_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) "
            "< DATE '2018-12-01') IS TRUE")

UPSERT_SESSION_PLAYS_SQL = f"""
WITH a AS ({_latest_sql("sessionId AS session_id, itemInSession AS item_in_session",
                        "session_id, item_in_session", ["artist", "song", _LENGTH], _BATCH_A)}),
b AS ({_latest_sql("sessionId AS session_id, itemInSession AS item_in_session",
                   "session_id, item_in_session", ["artist", "song", _LENGTH], _BATCH_B)})
SELECT * FROM b
UNION ALL
SELECT * FROM a WHERE NOT EXISTS (
  SELECT 1 FROM b WHERE b.session_id = a.session_id AND b.item_in_session = a.item_in_session)"""

# Split date of the two batches applied by upsert_session_plays.
UPSERT_SPLIT = "2018-12-01"


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active listeners, plays and paid plays per UTC day."""
    return listening.daily_active_users(Tables(spark, tables_dir).play_log)


def hourly_play_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and listeners per weekday and hour."""
    return listening.hourly_play_profile(Tables(spark, tables_dir).play_log)


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per listening session."""
    return listening.session_summary(Tables(spark, tables_dir).play_log)


def user_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's runs of constant subscription level."""
    return listening.user_level_history(Tables(spark, tables_dir).play_log)


def top_songs_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three most played songs per listener location."""
    return listening.top_songs_by_location(Tables(spark, tables_dir).play_log)


def artist_play_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and share of all plays per artist."""
    return listening.artist_play_share(Tables(spark, tables_dir).play_log)


def unmatched_play_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played (song, artist) pairs with no exact catalogue match."""
    t = Tables(spark, tables_dir)
    return listening.unmatched_plays(t.play_log, t.song_catalog)


def late_arrival_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files holding rows of earlier days."""
    return listening.late_arrival_files(Tables(spark, tables_dir).play_log)


def approx_listeners_per_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct listeners per artist."""
    return listening.approx_listeners_per_artist(Tables(spark, tables_dir).play_log)


def approx_session_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of plays per session."""
    return listening.approx_session_length_quantiles(Tables(spark, tables_dir).play_log)


def approx_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most played songs with their counts."""
    return listening.top_songs(Tables(spark, tables_dir).play_log, 20)


def sample_plays_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One percent of plays sampled within every level."""
    return listening.sample_plays_by_level(Tables(spark, tables_dir).play_log)


# --- query-shaped tables ------------------------------------------------------

def _stored(spark: SparkSession, df: DataFrame, name: str, cluster_by: list[str],
            sort_by: list[str], out_dir: str | None) -> DataFrame:
    path = out_dir or scratch_path(spark, name)
    write_clustered(df, path, cluster_by, sort_by)
    return read_back(spark, path)


def plays_by_session(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Session-item table, stored clustered by session."""
    table = keyed.plays_by_session(Tables(spark, tables_dir).play_log)
    return _stored(spark, table, "plays_by_session", ["session_id"], ["item_in_session"], out_dir)


def plays_by_user_session(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """User-session table, stored clustered by (user, session), sorted by item."""
    table = keyed.plays_by_user_session(Tables(spark, tables_dir).play_log)
    return _stored(spark, table, "plays_by_user_session", ["user_id", "session_id"],
                   ["item_in_session"], out_dir)


def listeners_by_song(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Song-listener table, stored clustered by song, sorted by user."""
    table = keyed.listeners_by_song(Tables(spark, tables_dir).play_log)
    return _stored(spark, table, "listeners_by_song", ["song"], ["user_id"], out_dir)


def song_at_session_item(spark: SparkSession, tables_dir: str,
                         session_id: int = SESSION_ITEM[0], item: int = SESSION_ITEM[1]) -> DataFrame:
    """Artist, song and length at one position of one session."""
    return keyed.song_at_session_item(
        keyed.plays_by_session(Tables(spark, tables_dir).play_log), session_id, item)


def session_playlist(spark: SparkSession, tables_dir: str, user_id: int | None = None,
                     session_id: int | None = None) -> DataFrame:
    """A listener's session as an ordered playlist; by default the longest session."""
    return keyed.session_playlist(
        keyed.plays_by_user_session(Tables(spark, tables_dir).play_log), user_id, session_id)


def song_listeners(spark: SparkSession, tables_dir: str, title: str | None = None) -> DataFrame:
    """Listeners of one title; by default the title with the most listeners."""
    by_song = keyed.listeners_by_song(Tables(spark, tables_dir).play_log)
    wanted = title if title is not None else keyed.most_listened_title(by_song)
    return keyed.song_listeners(by_song, wanted)


def dim_users_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user with the latest-seen attributes."""
    return keyed.dim_users_latest(Tables(spark, tables_dir).play_log)


def upsert_session_plays(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         split: str = UPSERT_SPLIT) -> DataFrame:
    """Builds the session table from earlier log files, then applies the later
    files twice as an upsert; each load commits a complete new version."""
    events = Tables(spark, tables_dir).play_log
    early = log_file_date("log_file") < F.lit(split).cast("date")
    table = VersionedTable(spark, out_dir or scratch_path(spark, "session_plays"))
    table.commit(keyed.plays_by_session(events.where(early)))
    later = events.where(~early | early.isNull())
    for _ in range(2):
        current = table.read(keyed.SESSION_TABLE)
        table.commit(keyed.upsert_session_plays(current, later))
    return table.read(keyed.SESSION_TABLE)


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly retention of listeners by the week they first appeared in."""
    return listening.listener_retention(Tables(spark, tables_dir).play_log)


def resolve_played_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue song behind each played title, also where the spelling differs."""
    t = Tables(spark, tables_dir)
    return listening.resolve_played_songs(t.play_log, t.song_catalog)
