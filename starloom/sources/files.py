"""Readers for raw files: JSON lines, header CSV, Parquet, day folders, JDBC.

Readers declare their schema wherever the input is known, so no inference
pass runs over the data and column types do not drift between loads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import blank_to_null, epoch_millis, truncate_to_width, user_id_int
from .schemas import PLAY_LOG, SONG_CATALOG, STAGING_EVENTS

# The log with the name of the file each line came from.
PLAY_LOG_FILES = T.StructType(PLAY_LOG.fields + [T.StructField("log_file", T.StringType())])


#: Names of raw files, which may be compressed.
JSON_FILES = "*.{json,json.gz}"
CSV_FILES = "*.{csv,csv.gz}"


def _any_depth(reader, pattern: str | None):
    reader = reader.option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", pattern) if pattern else reader


def scan_json(spark: SparkSession, path: str | Sequence[str], pattern: str | None = JSON_FILES
              ) -> DataFrame:
    """JSON lines at any depth below ``path``, schema inferred."""
    return _any_depth(spark.read, pattern).json(path)


def scan_json_typed(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                    pattern: str | None = JSON_FILES) -> DataFrame:
    """JSON lines at any depth read against ``schema``; a mistyped field is NULL."""
    return _any_depth(spark.read.schema(schema), pattern).json(path)


def scan_csv(spark: SparkSession, path: str | Sequence[str], delimiter: str = ",",
             schema: T.StructType | None = None, pattern: str | None = None) -> DataFrame:
    """Header CSV with every column as text (or typed by ``schema``).

    Quotes inside quoted fields are doubled (RFC 4180); white space is kept.
    """
    reader = (spark.read.option("header", True).option("sep", delimiter).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return _any_depth(reader, pattern).csv(path)


def scan_parquet(spark: SparkSession, path: str | Sequence[str],
                 schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*([path] if isinstance(path, str) else path))


def with_source_file(df: DataFrame, column: str = "log_file") -> DataFrame:
    """Fills ``column`` from the path of each row's file where the data lacks it."""
    source = F.col("_metadata.file_path")
    if column in df.columns:
        return df.withColumn(column, F.coalesce(F.col(column), source))
    return df.withColumn(column, source)


def read_play_log(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw log lines at any depth, typed, each with the file it came from."""
    return with_source_file(scan_json_typed(spark, path, PLAY_LOG_FILES))


def read_song_catalog(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Raw song records at any depth, typed by the declared catalogue schema."""
    return scan_json_typed(spark, path, SONG_CATALOG)


#: Where the files of a day lie, unless a caller says otherwise.
DAY_FOLDERS = "{root}/year={y:04d}/month={m:02d}/day={d:02d}"


def day_folders(root: str, start: dt.date, end: dt.date | None = None,
                template: str = DAY_FOLDERS) -> list[str]:
    """Folder paths of each day from ``start`` to ``end`` (inclusive)."""
    end = end or start
    days = (end - start).days + 1
    return [template.format(root=root.rstrip("/"), y=d.year, m=d.month, d=d.day)
            for d in (start + dt.timedelta(n) for n in range(days))]


def scan_date_prefix(spark: SparkSession, root: str, start: dt.date | None = None,
                     end: dt.date | None = None, schema: T.StructType = PLAY_LOG_FILES,
                     template: str = DAY_FOLDERS
                     ) -> DataFrame:
    """Reads only the day folders of a date range, or everything under ``root``.

    Only the listed folders are opened, so a backfill of one day never lists
    or scans the rest of the landing zone.
    """
    if start is None:
        return with_source_file(scan_json_typed(spark, root, schema))
    return with_source_file(spark.read.schema(schema).json(day_folders(root, start, end, template)))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of files, one row per line (no line numbers)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


# --- typed staging ----------------------------------------------------------

def _raw_fields(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Each JSON line as a map of lower-cased field name to its text."""
    lines = _any_depth(spark.read, JSON_FILES).text(path)
    fields = F.from_json("value", "map<string,string>")
    return lines.select(F.transform_keys(fields, lambda k, v: F.lower(k)).alias("f"))


def _text(name: str) -> Column:
    return blank_to_null(F.col("f").getItem(name))


def stage_events(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Log lines matched to the staging columns by name, ignoring case.

    Missing fields become NULL and extra fields are ignored; empty or blank
    text is NULL; ``ts`` is decoded from epoch milliseconds; a ``userId``
    that is neither blank nor an integer fails the load.
    """
    raw = _raw_fields(spark, path)
    cols = []
    for field in STAGING_EVENTS.fields:
        name = field.name
        if name == "ts":
            millis = _text("ts").cast(T.DecimalType(20, 3)).cast(T.LongType())
            cols.append(epoch_millis(millis).alias("ts"))
        elif name == "userid":
            cols.append(user_id_int(_text("userid"), strict=True).alias("userid"))
        elif isinstance(field.dataType, T.StringType):
            cols.append(F.col("f").getItem(name).alias(name))
        elif isinstance(field.dataType, T.IntegerType):
            cols.append(_text(name).cast(T.DecimalType(20, 3)).cast(T.IntegerType()).alias(name))
        else:
            cols.append(_text(name).cast(field.dataType).alias(name))
    return raw.select(*cols)


def stage_songs(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Song records read against the declared catalogue schema."""
    return read_song_catalog(spark, path).select(*SONG_CATALOG.names)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Rows of a relational table, split into parallel range reads when a
    numeric ``partition_column`` and its bounds are given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None) -> None:
    """Publishes a DataFrame to a relational table, one connection per partition."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def first_record_per_file(spark: SparkSession, path: str, schema: T.StructType,
                          pattern: str | None = JSON_FILES) -> DataFrame:
    """The first JSON record of every file below ``path``.

    For inputs that hold one record per file by convention: any further
    records in a file are ignored.
    """
    whole = _any_depth(spark.read, pattern).text(path, wholetext=True)
    first = F.substring_index(F.col("value"), "\n", 1)
    return whole.select(F.from_json(first, schema).alias("r")).select("r.*")


def stage_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
              widths: dict[str, int] | None = None) -> DataFrame:
    """Comma CSV loaded by position into ``schema``, skipping one header line.

    Blank text becomes NULL, text is cut to the column widths in bytes, and
    values are cast strictly, so a malformed number fails the load.
    """
    names = [f"_c{i}" for i in range(len(schema.fields))]
    raw = scan_csv(spark, path, ",", T.StructType([T.StructField(n, T.StringType())
                                                   for n in names]))
    cols = []
    for name, field in zip(names, schema.fields):
        value = blank_to_null(F.col(name))
        if widths and field.name in widths:
            value = truncate_to_width(value, widths[field.name])
        cols.append(value.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def stage_json_paths(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                     json_paths: Sequence[str]) -> DataFrame:
    """JSON lines loaded through an ordered list of JSON paths, one per column.

    ``json_paths[i]`` (e.g. ``"$['userId']"``) feeds ``schema.fields[i]``;
    the value's text is cast strictly to the column type, and timestamp
    columns are decoded from epoch milliseconds.
    """
    if len(json_paths) != len(schema.fields):
        raise ValueError("one JSON path is needed per column")
    lines = _any_depth(spark.read, JSON_FILES).text(path)
    cols = []
    for field, json_path in zip(schema.fields, json_paths):
        text = blank_to_null(F.get_json_object("value", json_path))
        if isinstance(field.dataType, T.TimestampType):
            value = epoch_millis(text.cast(T.DecimalType(20, 3)).cast(T.LongType()))
        else:
            value = text.cast(field.dataType)
        cols.append(value.alias(field.name))
    return lines.select(*cols)


def project_positions(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Keeps the columns at ``positions`` (0-based) under new ``names``."""
    return df.select(*[F.col(f"`{df.columns[p]}`").alias(n) for p, n in zip(positions, names)])
