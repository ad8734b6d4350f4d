"""Declared schemas of the raw inputs and of the written star tables.

Declaring schemas avoids an inference pass over the input and fixes column
types, so a mistyped field becomes NULL (lenient readers) or fails the load
(strict staging) instead of silently changing the table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One line of the listening log: a user action; a play is page 'NextSong'.
PLAY_LOG = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionId", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.LongType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("userId", T.StringType()),
])

# One song record of the catalogue; song and artist attributes together.
SONG_CATALOG = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# Typed staging table of the log: lower-case names, decoded time and user.
STAGING_EVENTS = T.StructType([
    T.StructField("artist", T.StringType()),
    T.StructField("auth", T.StringType()),
    T.StructField("firstname", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("iteminsession", T.IntegerType()),
    T.StructField("lastname", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("registration", T.DoubleType()),
    T.StructField("sessionid", T.IntegerType()),
    T.StructField("song", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("useragent", T.StringType()),
    T.StructField("userid", T.IntegerType()),
])

# Arrival extracts: numeric fields arrive as doubles.
ARRIVALS = T.StructType([
    T.StructField("cicid", T.DoubleType()),
    T.StructField("i94yr", T.DoubleType()),
    T.StructField("i94mon", T.DoubleType()),
    T.StructField("i94cit", T.DoubleType()),
    T.StructField("i94res", T.DoubleType()),
    T.StructField("i94port", T.StringType()),
    T.StructField("arrdate", T.DoubleType()),
    T.StructField("i94mode", T.DoubleType()),
    T.StructField("i94addr", T.StringType()),
    T.StructField("depdate", T.DoubleType()),
    T.StructField("i94bir", T.DoubleType()),
    T.StructField("i94visa", T.DoubleType()),
    T.StructField("count", T.DoubleType()),
    T.StructField("dtadfile", T.StringType()),
    T.StructField("visapost", T.StringType()),
    T.StructField("occup", T.StringType()),
    T.StructField("entdepa", T.StringType()),
    T.StructField("entdepd", T.StringType()),
    T.StructField("entdepu", T.StringType()),
    T.StructField("matflag", T.StringType()),
    T.StructField("biryear", T.DoubleType()),
    T.StructField("dtaddto", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("insnum", T.StringType()),
    T.StructField("airline", T.StringType()),
    T.StructField("admnum", T.DoubleType()),
    T.StructField("fltno", T.StringType()),
    T.StructField("visatype", T.StringType()),
])


def all_strings(*names: str) -> T.StructType:
    """A schema of nullable text columns, for CSV read as text."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# CSV lookup files are read with every field as text.
TEMPERATURE = all_strings("dt", "AverageTemperature", "AverageTemperatureUncertainty",
                          "City", "Country", "Latitude", "Longitude")
DEMOGRAPHICS = all_strings("City", "State", "Median_Age", "Male_Population",
                           "Female_Population", "Total_Population",
                           "Number_of_Veterans", "Foreign_born",
                           "Average_Household_Size", "State_Code", "Race", "Count")
AIRPORTS = all_strings("ident", "type", "name", "elevation_ft", "continent",
                       "iso_country", "iso_region", "municipality", "gps_code",
                       "iata_code", "local_code", "coordinates")

# Star tables of the music model.
SONGPLAYS = T.StructType([
    T.StructField("songplay_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])
USERS = T.StructType([
    T.StructField("user_id", T.IntegerType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])
SONGS = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
])
ARTISTS = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
TIME = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])

# Required (NOT NULL) columns of the warehouse star, checked before loading.
STAR_REQUIRED = {
    "songplays": ["start_time", "user_id", "song_id", "artist_id"],
    "users": ["user_id", "first_name", "last_name", "gender", "level"],
    "songs": ["song_id", "title", "artist_id", "year"],
    "artists": ["artist_id", "name"],
    "time": ["start_time", "hour", "day", "week", "month", "year", "weekday"],
}

# Primary keys the warehouse declares but does not enforce.
STAR_KEYS = {
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}
