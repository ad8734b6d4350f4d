"""Music star jobs over a folder of raw tables (``play_log``, ``song_catalog``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  The SQL
constants state the same results in DuckDB SQL over the raw tables; the
test-suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.sinks import read_back, write_overwrite
from ..plans import music
from ..session import scratch_path
from ..sources.schemas import STAR_KEYS, STAR_REQUIRED
from ..sources.tables import Tables
from .loads import LAKE_FACT

# Shared DuckDB building blocks: plays with decoded time and user, and the
# warehouse fact's distinct candidates (inner match on title and artist).
PLAYS_SQL = """
plays AS (
  SELECT *, make_timestamp(ts * 1000) AS start_time,
         CASE WHEN trim(userId) <> '' THEN TRY_CAST(userId AS INTEGER) END AS user_id
  FROM play_log WHERE page = 'NextSong')"""

WAREHOUSE_FACT_SQL = PLAYS_SQL + """,
fact AS (
  SELECT DISTINCT p.start_time, p.user_id, p.level, s.song_id, s.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM plays p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name)"""

# Dense fact IDs follow the ascending order of all fact columns, NULLs first.
ORDER_ALL = ", ".join(f"{c} NULLS FIRST" for c in [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location",
    "user_agent"])

DIM_SONGS_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration
FROM song_catalog WHERE song_id IS NOT NULL"""

DIM_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_catalog WHERE artist_id IS NOT NULL"""

DIM_USERS_SQL = "WITH" + PLAYS_SQL + """
SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM plays WHERE user_id IS NOT NULL"""

DIM_TIME_SQL = "WITH" + WAREHOUSE_FACT_SQL + """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM fact WHERE start_time IS NOT NULL)"""

SONGPLAYS_DISTINCT_SQL = "WITH" + WAREHOUSE_FACT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY """ + ORDER_ALL + """) - 1 AS BIGINT) AS songplay_id, *
FROM fact"""

SONGPLAYS_LOOKUP_SQL = "WITH" + PLAYS_SQL + """,
lookup AS (
  SELECT title, artist_name, round(CAST(duration AS DECIMAL(18,6)), 5) AS d,
         min(struct_pack(song_id := song_id, artist_id := artist_id)) AS pick
  FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL
       AND duration IS NOT NULL
  GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY """ + ORDER_ALL + """) AS BIGINT) AS songplay_id,
       * FROM (
SELECT p.start_time, p.user_id, p.level,
       l.pick.song_id AS song_id, l.pick.artist_id AS artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN lookup l
  ON p.song = l.title AND p.artist = l.artist_name
 AND round(CAST(p.length AS DECIMAL(18,6)), 5) = l.d)"""

SONGPLAYS_HASHED_SQL = """
WITH plays AS (
  SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time,
         CASE WHEN trim(userId) <> '' THEN TRY_CAST(userId AS INTEGER) END AS user_id
  FROM play_log WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S'))
         AS songplay_id,
       p.start_time, p.user_id, p.level, s.song_id, s.artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM plays p LEFT JOIN song_catalog s
  ON p.song = s.title AND p.artist = s.artist_name
 AND round(CAST(p.length AS DECIMAL(18,6)), 0) = round(CAST(s.duration AS DECIMAL(18,6)), 0)"""

TOP_ARTIST_SQL = "WITH" + WAREHOUSE_FACT_SQL + """,
artists AS (""" + DIM_ARTISTS_SQL + """)
SELECT a.name, count(*) AS plays FROM fact f JOIN artists a USING (artist_id)
GROUP BY a.name ORDER BY plays DESC, a.name LIMIT 1"""

PLAYS_BY_GENDER_SQL = "WITH" + WAREHOUSE_FACT_SQL + """,
users AS (SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level
          FROM plays WHERE user_id IS NOT NULL)
SELECT u.gender, count(*) AS plays FROM fact f JOIN users u USING (user_id) GROUP BY u.gender"""

PAID_PLAYS_SQL = "WITH" + WAREHOUSE_FACT_SQL + """
SELECT count(*) AS plays FROM fact WHERE level = 'paid' GROUP BY level"""

PAID_PLAYS_BY_LOCATION_SQL = "WITH" + WAREHOUSE_FACT_SQL + """
SELECT location, count(*) AS plays FROM fact WHERE level = 'paid' GROUP BY location"""


def dim_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song dimension: distinct song attributes of the catalogue."""
    return music.dim_songs(Tables(spark, tables_dir).song_catalog)


def dim_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist dimension: distinct artist attributes; an ID may repeat."""
    return music.dim_artists(Tables(spark, tables_dir).song_catalog)


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User dimension: distinct user attributes seen on plays."""
    return music.dim_users(Tables(spark, tables_dir).play_log)


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time dimension over the distinct start times of the warehouse fact."""
    t = Tables(spark, tables_dir)
    return music.dim_time(_warehouse_counts(t, "start_time"))


def songplays_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse fact: matched plays, distinct, numbered from zero."""
    t = Tables(spark, tables_dir)
    return music.songplays(t.play_log, t.song_catalog, music.WAREHOUSE)


def songplays_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relational fact: one row per play with its first matching song, serial IDs."""
    t = Tables(spark, tables_dir)
    return music.songplays(t.play_log, t.song_catalog, music.RELATIONAL)


def songplays_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled-load fact: every play at whole seconds, MD5 keys, left match."""
    t = Tables(spark, tables_dir)
    return music.songplays(t.play_log, t.song_catalog, music.PIPELINE)


def _warehouse_counts(t: Tables, *by: str) -> DataFrame:
    # The questions only count rows, so the fact is neither built nor numbered.
    return music.songplay_counts(t.play_log, t.song_catalog, music.WAREHOUSE, by)


def top_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most played artist name on the warehouse fact."""
    t = Tables(spark, tables_dir)
    return music.top_artist(_warehouse_counts(t, "artist_id"), music.dim_artists(t.song_catalog),
                            rows="rows")


def plays_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse plays per listener gender, multiplied by repeated user rows."""
    t = Tables(spark, tables_dir)
    return music.plays_by_gender(_warehouse_counts(t, "user_id"), music.dim_users(t.play_log),
                                 rows="rows")


def paid_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of paid-level plays in the warehouse fact."""
    return music.paid_plays(_warehouse_counts(Tables(spark, tables_dir), "level"), rows="rows")


def paid_plays_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid-level plays per listener location in the warehouse fact."""
    return music.paid_plays_by_location(
        _warehouse_counts(Tables(spark, tables_dir), "level", "location"), rows="rows")


# --- quality reports of the warehouse star ------------------------------------

TABLE_ROW_COUNTS_SQL = "WITH" + WAREHOUSE_FACT_SQL + """
SELECT 'staging_events' AS table_name, (SELECT count(*) FROM play_log) AS row_count
UNION ALL SELECT 'staging_songs', (SELECT count(*) FROM song_catalog)
UNION ALL SELECT 'songplays', (SELECT count(*) FROM fact)
UNION ALL SELECT 'users', (SELECT count(*) FROM (""" + DIM_USERS_SQL.replace("WITH", "WITH ", 1) + """))
UNION ALL SELECT 'songs', (SELECT count(*) FROM (""" + DIM_SONGS_SQL + """))
UNION ALL SELECT 'artists', (SELECT count(*) FROM (""" + DIM_ARTISTS_SQL + """))
UNION ALL SELECT 'time', (SELECT count(DISTINCT start_time) FROM fact)"""

NONEMPTY_GATE_SQL = """
SELECT table_name, row_count > 0 AS has_rows FROM (""" + TABLE_ROW_COUNTS_SQL + """)
WHERE table_name NOT LIKE 'staging%'"""

REQUIRED_NULL_CHECK_SQL = "WITH" + WAREHOUSE_FACT_SQL + """,
users AS (SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level
          FROM plays WHERE user_id IS NOT NULL),
songs AS (""" + DIM_SONGS_SQL + """),
artists AS (""" + DIM_ARTISTS_SQL + """)
SELECT * FROM (VALUES
  ('songplays', 'start_time', (SELECT count(*) - count(start_time) FROM fact)),
  ('songplays', 'user_id', (SELECT count(*) - count(user_id) FROM fact)),
  ('songplays', 'song_id', (SELECT count(*) - count(song_id) FROM fact)),
  ('songplays', 'artist_id', (SELECT count(*) - count(artist_id) FROM fact)),
  ('users', 'user_id', (SELECT count(*) - count(user_id) FROM users)),
  ('users', 'first_name', (SELECT count(*) - count(first_name) FROM users)),
  ('users', 'last_name', (SELECT count(*) - count(last_name) FROM users)),
  ('users', 'gender', (SELECT count(*) - count(gender) FROM users)),
  ('users', 'level', (SELECT count(*) - count(level) FROM users)),
  ('songs', 'song_id', (SELECT count(*) - count(song_id) FROM songs)),
  ('songs', 'title', (SELECT count(*) - count(title) FROM songs)),
  ('songs', 'artist_id', (SELECT count(*) - count(artist_id) FROM songs)),
  ('songs', 'year', (SELECT count(*) - count(year) FROM songs)),
  ('artists', 'artist_id', (SELECT count(*) - count(artist_id) FROM artists)),
  ('artists', 'name', (SELECT count(*) - count(name) FROM artists)),
  ('time', 'start_time', 0), ('time', 'hour', 0), ('time', 'day', 0), ('time', 'week', 0),
  ('time', 'month', 0), ('time', 'year', 0), ('time', 'weekday', 0)
) AS r(table_name, column_name, null_count)"""

DUPLICATE_KEY_REPORT_SQL = "WITH" + WAREHOUSE_FACT_SQL + """,
users AS (SELECT DISTINCT user_id, firstName AS first_name, lastName AS last_name, gender, level
          FROM plays WHERE user_id IS NOT NULL),
songs AS (""" + DIM_SONGS_SQL + """),
artists AS (""" + DIM_ARTISTS_SQL + """)
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS copies
FROM users GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'songs', song_id, count(*) FROM songs GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'artists', artist_id, count(*) FROM artists GROUP BY 2 HAVING count(*) > 1"""


def warehouse_dimensions(t: Tables) -> dict[str, DataFrame]:
    """The four dimensions of the warehouse star."""
    return {
        "users": music.dim_users(t.play_log),
        "songs": music.dim_songs(t.song_catalog),
        "artists": music.dim_artists(t.song_catalog),
        "time": music.dim_time(_warehouse_counts(t, "start_time")),
    }


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the two staging tables and five star tables."""
    t = Tables(spark, tables_dir)
    return quality.row_count_report({"staging_events": t.play_log, "staging_songs": t.song_catalog,
                                     "songplays": _warehouse_counts(t, "level"),
                                     **warehouse_dimensions(t)}, counted={"songplays": "rows"})


def nonempty_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Has-rows report of the star tables; raises naming the first empty one."""
    t = Tables(spark, tables_dir)
    return quality.require_not_empty({"songplays": _warehouse_counts(t, "level"),
                                      **warehouse_dimensions(t)})


def required_null_check(spark: SparkSession, tables_dir: str, refuse: bool = False) -> DataFrame:
    """NULL counts of the required star columns; ``refuse`` raises on any NULL."""
    t = Tables(spark, tables_dir)
    star = warehouse_dimensions(t)
    # The fact is counted by what comes from plays and by what comes from songs.
    required = STAR_REQUIRED["songplays"]
    of_song = [c for c in required if c in ("song_id", "artist_id")]
    of_play = [c for c in required if c not in of_song]
    report = quality.null_counts({"songplays": (_warehouse_counts(t, *of_play), of_play)}, "rows")
    report = report.unionByName(
        quality.null_counts({"songplays": (_warehouse_counts(t, *of_song), of_song)}, "rows"))
    report = report.unionByName(quality.null_counts(
        {name: (table, STAR_REQUIRED[name]) for name, table in star.items()}))
    if refuse:
        quality.refuse_nulls(report)
    return report


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values repeated in the warehouse dimensions."""
    star = warehouse_dimensions(Tables(spark, tables_dir))
    return quality.duplicate_keys({name: (star[name], key) for name, key in STAR_KEYS.items()})


def songplays_partitioned(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Lake fact written partitioned by year and month (overwriting), read back."""
    t = Tables(spark, tables_dir)
    path = out_dir or scratch_path(spark, "songplays")
    write_overwrite(music.songplays(t.play_log, t.song_catalog, music.LAKE), path,
                    ["year", "month"])
    return read_back(spark, path, LAKE_FACT)


# --- the four loading styles side by side ---------------------------------------------

FACT_PROFILE_COUNTS_SQL = "WITH" + PLAYS_SQL + """,
lookup AS (
  SELECT title, artist_name, round(CAST(duration AS DECIMAL(18,6)), 5) AS d,
         min(struct_pack(song_id := song_id, artist_id := artist_id)) AS pick
  FROM song_catalog WHERE title IS NOT NULL AND artist_name IS NOT NULL AND duration IS NOT NULL
  GROUP BY ALL),
warehouse AS (
  SELECT DISTINCT p.start_time, p.user_id, p.level, s.song_id, s.artist_id, p.sessionId,
         p.location, p.userAgent
  FROM plays p JOIN song_catalog s ON p.song = s.title AND p.artist = s.artist_name),
relational AS (
  SELECT l.pick.song_id AS song_id FROM plays p LEFT JOIN lookup l
    ON p.song = l.title AND p.artist = l.artist_name
   AND round(CAST(p.length AS DECIMAL(18,6)), 5) = l.d),
lake AS (
  SELECT s.song_id FROM plays p JOIN song_catalog s
    ON p.song = s.title AND p.artist = s.artist_name),
scheduled AS (
  SELECT s.song_id FROM plays p LEFT JOIN song_catalog s
    ON p.song = s.title AND p.artist = s.artist_name
   AND round(CAST(p.length AS DECIMAL(18,6)), 0) = round(CAST(s.duration AS DECIMAL(18,6)), 0))
SELECT 'warehouse' AS profile, count(*) AS fact_rows, count(song_id) AS matched_rows
FROM warehouse
UNION ALL SELECT 'relational', count(*), count(song_id) FROM relational
UNION ALL SELECT 'lake', count(*), count(song_id) FROM lake
UNION ALL SELECT 'scheduled', count(*), count(song_id) FROM scheduled"""


def fact_profile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and matched rows of the play fact under each of the four loading
    styles, built from the same log and catalogue, to show how the choices
    of join, keys and de-duplication change the fact."""
    t = Tables(spark, tables_dir)
    counts = {name: music.songplay_counts(t.play_log, t.song_catalog, profile, ["song_id"])
              for name, profile in [("warehouse", music.WAREHOUSE),
                                    ("relational", music.RELATIONAL),
                                    ("lake", music.LAKE), ("scheduled", music.PIPELINE)]}
    matched = F.when(F.col("song_id").isNotNull(), F.col("rows"))
    parts = [rows.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("fact_rows"),
                      F.coalesce(F.sum(matched), F.lit(0)).alias("matched_rows"))
             .select(F.lit(name).alias("profile"), "fact_rows", "matched_rows")
             for name, rows in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
