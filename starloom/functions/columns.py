"""Column expressions shared by the models.

All of these compile to built-in Catalyst expressions, so they stay inside
whole-stage code generation; none starts a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- time -----------------------------------------------------------------

def epoch_millis(ts: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp, keeping the millisecond fraction."""
    return F.timestamp_millis(_col(ts))


def epoch_whole_seconds(ts: ColumnOrName) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second."""
    return F.timestamp_seconds(F.floor(_col(ts) / 1000))


def weekday_number(t: ColumnOrName, convention: str = "sunday0") -> Column:
    """Day of week under one of three numbering conventions.

    ``monday0``: Monday=0 .. Sunday=6; ``sunday0``: Sunday=0 .. Saturday=6;
    ``sunday1``: Sunday=1 .. Saturday=7.
    """
    dow = F.dayofweek(_col(t))  # Sunday=1 .. Saturday=7
    if convention == "sunday1":
        return dow
    if convention == "sunday0":
        return dow - 1
    if convention == "monday0":
        return (dow + 5) % 7
    raise ValueError(f"unknown weekday convention {convention!r}")


def calendar_parts(df: DataFrame, t: str, weekday: str = "sunday0") -> DataFrame:
    """Adds hour, day, ISO week, month, calendar year and weekday of ``t``."""
    c = F.col(t)
    return df.withColumns({
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": weekday_number(c, weekday),
    })


def days_to_date(days: ColumnOrName, epoch: str = "1960-01-01") -> Column:
    """A day count (possibly a double) added to an epoch date; NULL stays NULL."""
    return F.date_add(F.lit(epoch).cast(T.DateType()), _col(days).try_cast(T.IntegerType()))


def split_date(df: DataFrame, d: str, prefix: str) -> DataFrame:
    """Adds zero-padded year, month and day text columns of date ``d``."""
    c = F.col(d)
    return df.withColumns({
        f"{prefix}_year": F.date_format(c, "yyyy"),
        f"{prefix}_month": F.date_format(c, "MM"),
        f"{prefix}_day": F.date_format(c, "dd"),
    })


def log_file_date(path: ColumnOrName) -> Column:
    """The YYYY-MM-DD date embedded in a log file name, as a DATE."""
    return F.try_to_date(F.regexp_extract(_col(path), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


# --- keys and numbers -----------------------------------------------------

def user_id_int(user_id: ColumnOrName, strict: bool = False) -> Column:
    """User ID text to an integer; empty or blank text gives NULL.

    ``strict`` makes other non-integer text fail the query (staging loads);
    otherwise it becomes NULL.
    """
    c = _col(user_id)
    cast = c.cast(T.IntegerType()) if strict else c.try_cast(T.IntegerType())
    return F.when(F.trim(c) != "", cast)


def cast_value(c: ColumnOrName, data_type, strict: bool = False) -> Column:
    """Cast that raises on bad input when ``strict``, else yields NULL."""
    return _col(c).cast(data_type) if strict else _col(c).try_cast(data_type)


def to_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """Rounds half-up to ``scale`` places as a decimal; overflow gives NULL."""
    return _col(c).try_cast(T.DecimalType(precision, scale))


def round_half_up(c: ColumnOrName, scale: int) -> Column:
    """Half-up rounding of a double to ``scale`` places (Spark's ``round``)."""
    return F.round(_col(c), scale)


def hash_id(session: ColumnOrName, start_time: ColumnOrName) -> Column:
    """MD5 of the session ID followed by the whole-second start time.

    Plays of one session in the same second share the value.
    """
    return F.md5(F.concat(_col(session).cast(T.StringType()),
                          F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss")))


def unique_id() -> Column:
    """A unique, sparse 64-bit ID whose values depend on the partitioning."""
    return F.monotonically_increasing_id()


# --- text -------------------------------------------------------------------

def blank_to_null(s: ColumnOrName) -> Column:
    """Empty or all-whitespace text becomes NULL; other text is kept as is."""
    c = _col(s)
    return F.when(c.rlike(r"\S"), c)


def truncate_to_width(s: ColumnOrName, width: int) -> Column:
    """Cuts text to at most ``width`` UTF-8 bytes without splitting a character."""
    c = _col(s)
    raw = c.cast(T.BinaryType())
    candidates = [F.try_validate_utf8(F.substring(raw, 1, n).cast(T.StringType()))
                  for n in range(width, max(width - 3, 0) - 1, -1)]
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*candidates))


def region_suffix(s: ColumnOrName) -> Column:
    """Two characters from position 4: 'US-CA' gives 'CA', 'US-U-A' gives 'U-'."""
    return F.substring(_col(s), 4, 2)


def contains_ignore_case(label: ColumnOrName, s: ColumnOrName) -> Column:
    """Plain substring test after lower-casing both sides."""
    return F.lower(_col(label)).contains(F.lower(_col(s)))


def not_sentinel(c: ColumnOrName, text: str) -> Column:
    """True when the value is present and is not the sentinel text."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(text))
