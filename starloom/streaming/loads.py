"""Incremental loads of the play fact from a landing folder of log files.

* :func:`start_incremental_play_load` reads new log files as a stream and
  appends each play once to a day-partitioned fact.  Progress (which files
  were read) lives in the checkpoint; each micro-batch replaces its own
  ``(day, batch_id)`` partitions, so replaying a batch after a failure
  rewrites the same rows instead of adding them twice.
* :func:`backfill_play_day` reloads one day's log files into a fact
  partitioned by log day, replacing that day only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import epoch_millis, user_id_int
from ..operators.sinks import read_back, replace_partitions, write_overwrite
from ..plans.music import PLAY_PAGE
from ..session import apply_job_settings
from ..sources import files

INCREMENTAL_FACT = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.IntegerType()),
    T.StructField("item_in_session", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("batch_id", T.LongType()),
])

FACT_COLUMNS = ["start_time", "day", "user_id", "level", "song_id", "artist_id", "session_id",
                "item_in_session", "location", "user_agent"]


def song_lookup(catalog: DataFrame) -> DataFrame:
    """One row per (title, artist name): the lowest (song_id, artist_id)."""
    return (catalog.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
            .groupBy(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"))
            .agg(F.min(F.struct("song_id", "artist_id")).alias("_pick")))


def fact_rows(log: DataFrame, lookup: DataFrame) -> DataFrame:
    """Plays of ``log`` with their first matching song (NULL IDs when none)."""
    plays = log.where(F.col("page") == PLAY_PAGE)
    joined = plays.join(lookup, (plays["song"] == lookup["_title"])
                        & (plays["artist"] == lookup["_artist"]), "left")
    start = epoch_millis("ts")
    return joined.select(
        start.alias("start_time"), F.to_date(start).alias("day"),
        user_id_int("userId").alias("user_id"), "level",
        F.col("_pick.song_id").alias("song_id"), F.col("_pick.artist_id").alias("artist_id"),
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "location", F.col("userAgent").alias("user_agent"))


def fact_batch_writer(lookup: DataFrame, fact_path: str):
    """The micro-batch sink: writes a batch's plays into its own partitions.

    Replaying a batch id replaces the same ``(day, batch_id)`` partitions
    with the same rows, so a batch retried after a failure is never doubled.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        rows = fact_rows(batch, lookup).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        replace_partitions(rows, fact_path, ["day", "batch_id"])
    return load_batch


def start_incremental_play_load(spark: SparkSession, log_root: str, catalog: DataFrame,
                                fact_path: str, checkpoint: str,
                                max_files_per_trigger: int | None = None,
                                available_now: bool = True,
                                processing_time: str | None = None) -> StreamingQuery:
    """Starts the stream from ``log_root`` into ``fact_path``.

    The song lookup is reduced once and written next to the checkpoint, so
    every micro-batch joins against a stored table instead of recomputing it.
    """
    apply_job_settings(spark)
    lookup_path = f"{checkpoint.rstrip('/')}/_song_lookup"
    write_overwrite(song_lookup(catalog), lookup_path)
    lookup = read_back(spark, lookup_path)

    reader = spark.readStream.schema(files.PLAY_LOG_FILES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = files.with_source_file(reader.json(log_root))
    writer = (stream.writeStream.foreachBatch(fact_batch_writer(lookup, fact_path))
              .option("checkpointLocation", checkpoint))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_incremental_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The loaded fact, without the batch bookkeeping column."""
    return read_back(spark, fact_path, INCREMENTAL_FACT).select(*FACT_COLUMNS)


BACKFILL_FACT = T.StructType([
    T.StructField("start_time", T.TimestampType()),
    T.StructField("user_id", T.IntegerType()),
    T.StructField("level", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("session_id", T.IntegerType()),
    T.StructField("item_in_session", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("log_date", T.DateType()),
])


def backfill_play_day(spark: SparkSession, log_root: str, catalog: DataFrame, fact_path: str,
                      day: dt.date, folders: str = files.DAY_FOLDERS) -> DataFrame:
    """Reloads the plays stored in ``day``'s log files; other days stay as they are.

    Only that day's folder is read, and only that day's partition is
    replaced.  Late rows of earlier days that sit in the day's files belong
    to the day.  Running it twice leaves the same partition.  ``folders`` says
    where a day's files lie, as in ``{root}/{y:04d}/{m:02d}/{d:02d}``.
    """
    apply_job_settings(spark)
    log = files.scan_date_prefix(spark, log_root, day, template=folders)
    rows = fact_rows(log, song_lookup(catalog)).drop("day").withColumn(
        "log_date", F.lit(day).cast("date"))
    # Written straight to the day's folder, so a day without plays is emptied too.
    write_overwrite(rows.drop("log_date"), f"{fact_path.rstrip('/')}/log_date={day}")
    written = read_back(spark, fact_path, BACKFILL_FACT)
    return written.where(F.col("log_date") == F.lit(day).cast("date")).select(
        "log_date", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "item_in_session", "location", "user_agent")
