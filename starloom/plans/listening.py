"""Listening analytics over the raw play log.

Unless stated otherwise a play is a log row whose page is exactly
'NextSong', and rows sharing ``(sessionId, itemInSession)`` -- copies of one
event -- count once.  Aggregations use partial (map-side) aggregation, so a
hot user, artist or location costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import epoch_millis, log_file_date, user_id_int, weekday_number
from ..operators.dedupe import latest_per_key
from ..operators.sequence import constant_runs
from ..operators.sketches import approx_distinct
from .music import PLAY_PAGE

EVENT_KEY = ["sessionId", "itemInSession"]


# Columns each analysis reads; events are de-duplicated on these alone, so
# wide columns such as user agents never enter the shuffle.
EVENT_ORDER = ["ts", "log_file"]
DAILY_COLUMNS = [*EVENT_KEY, *EVENT_ORDER, "userId", "page", "level"]
HOURLY_COLUMNS = [*EVENT_KEY, *EVENT_ORDER, "userId"]
SESSION_COLUMNS = [*EVENT_KEY, *EVENT_ORDER, "userId", "page", "length", "song", "artist"]
LEVEL_COLUMNS = [*EVENT_KEY, *EVENT_ORDER, "userId", "level"]
LOCATION_COLUMNS = [*EVENT_KEY, *EVENT_ORDER, "location", "song", "artist"]
ARTIST_COLUMNS = [*EVENT_KEY, *EVENT_ORDER, "artist", "userId"]
SONG_COLUMNS = [*EVENT_KEY, *EVENT_ORDER, "song", "artist"]


def unique_events(play_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Log rows with copies of one event (same session and item) removed.

    Only ``columns`` are kept (all when not given).  Copies are expected to be
    identical; should they differ, the copy with the greatest (ts, log_file),
    then the greatest remaining values, is kept, so the choice never depends
    on partitioning.
    """
    rows = play_log.select(*columns) if columns else play_log
    values = [c for c in rows.columns if c not in EVENT_KEY]
    return latest_per_key(rows, EVENT_KEY, EVENT_ORDER, values)


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def listener() -> Column:
    """userId when present and not blank, else NULL (so distinct counts skip it)."""
    return F.when(F.trim(F.col("userId")) != "", F.col("userId"))


def daily_active_users(play_log: DataFrame) -> DataFrame:
    """Per UTC day: distinct active listeners (any page), plays and paid plays."""
    events = unique_events(play_log, DAILY_COLUMNS).withColumn(
        "day", F.to_date(epoch_millis("ts")))
    return events.groupBy("day").agg(
        F.count_distinct(listener()).alias("active_users"),
        F.count_if(is_play()).alias("plays"),
        F.count_if(is_play() & (F.col("level") == "paid")).alias("paid_plays"))


def hourly_play_profile(play_log: DataFrame) -> DataFrame:
    """Plays and distinct listeners per weekday (0 = Sunday) and UTC hour."""
    t = epoch_millis("ts")
    plays = unique_events(play_log.where(is_play()), HOURLY_COLUMNS)
    return plays.groupBy(weekday_number(t, "sunday0").alias("weekday"),
                         F.hour(t).alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners"))


def session_summary(play_log: DataFrame) -> DataFrame:
    """One row per (user, session): span, events, plays, seconds and songs listened."""
    rows = unique_events(play_log.where(F.trim(F.col("userId")) != ""), SESSION_COLUMNS)
    play = is_play()
    return rows.groupBy(user_id_int("userId").alias("user_id"),
                        F.col("sessionId").alias("session_id")).agg(
        epoch_millis(F.min("ts")).alias("started_at"),
        epoch_millis(F.max("ts")).alias("ended_at"),
        F.count_distinct("itemInSession").alias("events"),
        F.count_if(play).alias("plays"),
        F.sum(F.when(play, F.col("length"))).alias("listened_seconds"),
        F.count_distinct(F.when(play, F.struct("song", "artist"))).alias("distinct_songs"))


def user_level_history(play_log: DataFrame) -> DataFrame:
    """Each listener's maximal runs of constant level, ordered by time then item.

    Runs are found by a range-partitioned scan (see ``constant_runs``), so a
    listener with a large share of the log is spread over many tasks.
    """
    rows = unique_events(play_log.where(F.trim(F.col("userId")) != ""), LEVEL_COLUMNS).select(
        user_id_int("userId").alias("user_id"), "ts", "itemInSession", "level")
    runs = constant_runs(rows, ["user_id"], ["ts", "itemInSession"], "level")
    return runs.select("user_id", "level",
                       epoch_millis("start_ts").alias("valid_from"),
                       epoch_millis("end_ts").alias("valid_to"),
                       F.col("rows").alias("events"))


def top_songs_by_location(play_log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most played (song, artist) pairs per location.

    Plays are counted per (location, song, artist) first; the ranking window
    then runs over those counts, whose size per location is bounded by the
    number of distinct songs, not by plays.
    """
    plays = unique_events(play_log.where(is_play() & F.col("location").isNotNull()),
                          LOCATION_COLUMNS)
    counts = plays.groupBy("location", "song", "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("location").orderBy(F.desc("plays"), F.asc("song"), F.asc("artist"))
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "location", F.col("rank").cast("int"), "song", "artist", "plays")


def artist_play_share(play_log: DataFrame) -> DataFrame:
    """Plays, listeners and share of all plays per artist text.

    The total is a scalar subquery, evaluated once and inlined, so no join
    or unpartitioned window is needed to divide by it.
    """
    plays = unique_events(play_log.where(is_play()), ARTIST_COLUMNS)
    total = plays.agg(F.count(F.lit(1))).scalar()
    per_artist = plays.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners"))
    return per_artist.select("artist", "plays", "listeners",
                             (F.col("plays") / total).alias("share"))


def unmatched_plays(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """(song, artist) pairs played but absent from the catalogue (exact text).

    Plays are aggregated per pair before the anti-join, so only one row per
    distinct pair meets the catalogue.
    """
    per_pair = play_log.where(is_play()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners"))
    titles = catalog.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a")).distinct()
    return per_pair.join(titles, (per_pair["song"] == titles["_t"])
                         & (per_pair["artist"] == titles["_a"]), "left_anti")


def late_arrival_files(play_log: DataFrame) -> DataFrame:
    """Per log file: rows whose file date is after their UTC event date."""
    rows = play_log.select("log_file", "ts",
                           F.datediff(log_file_date("log_file"),
                                      F.to_date(epoch_millis("ts"))).alias("_late_days"))
    late = rows.where(F.col("_late_days") > 0)
    return late.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("late_rows"),
        epoch_millis(F.min("ts")).alias("earliest_ts"),
        F.max("_late_days").cast("int").alias("max_days_late"))


def listener_retention(play_log: DataFrame) -> DataFrame:
    """Per week in which listeners first appeared and each week since: how many are active.

    Weeks start on Monday (UTC).  Every listener is reduced to the set of own
    active weeks before anything is joined.
    """
    week = F.date_trunc("week", epoch_millis("ts")).cast("date")
    per_user = (play_log.where(listener().isNotNull()).groupBy("userId")
                .agg(F.min(week).alias("cohort_week"), F.collect_set(week).alias("_weeks")))
    active = (per_user.select("cohort_week", F.explode("_weeks").alias("_week"))
              .groupBy("cohort_week", "_week").agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = active.where(F.col("cohort_week") == F.col("_week")).select(
        "cohort_week", F.col("active_users").alias("cohort_size"))
    last = active.agg(F.max("_week")).scalar()
    grid = cohorts.withColumn("_week", F.explode(F.sequence(
        "cohort_week", last, F.expr("interval 7 days"))))
    counted = grid.join(active, ["cohort_week", "_week"], "left").fillna(0, ["active_users"])
    return counted.select(
        "cohort_week", (F.date_diff("_week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def resolve_played_songs(play_log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalogue song behind each played (song, artist, length).

    Title and artist match regardless of case and outer spaces.  Of several
    records the one with the nearest duration counts, then the lowest
    ``song_id``.  Plays are counted before the join, so a popular song meets
    the catalogue once.
    """
    def plain(column: str) -> Column:
        return F.lower(F.trim(F.col(column)))

    played = (play_log.where(is_play()).groupBy("song", "artist", "length")
              .agg(F.count(F.lit(1)).alias("plays")))
    records = catalog.select("song_id", "artist_id", "title", "artist_name", "duration",
                             plain("title").alias("_title"), plain("artist_name").alias("_name"))
    off = F.coalesce(F.round(F.abs(F.col("duration") - F.col("length")), 5), F.lit(0.0))
    exact = (F.col("title") == F.col("song")) & (F.col("artist_name") == F.col("artist"))
    fit = F.when(F.col("song_id").isNotNull(),
                 F.struct(off.alias("off"), "song_id", "artist_id", exact.alias("exact_text")))
    return (played.join(records, (plain("song") == F.col("_title"))
                        & (plain("artist") == F.col("_name")), "left")
            .groupBy("song", "artist", "length", "plays").agg(F.min(fit).alias("_fit"))
            .select("song", "artist", "length", "plays", "_fit.song_id", "_fit.artist_id",
                    "_fit.exact_text"))


# --- approximate answers ----------------------------------------------------

def approx_listeners_per_artist(play_log: DataFrame) -> DataFrame:
    """Estimated distinct listeners per artist text."""
    plays = play_log.where(is_play() & (F.trim(F.col("userId")) != ""))
    return plays.groupBy("artist").agg(approx_distinct("userId").alias("listeners"))


def approx_session_length_quantiles(play_log: DataFrame,
                                    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of plays per (listener, session).

    ``percentile_approx`` keeps a mergeable sketch per partition; with
    ``accuracy`` a the rank error is at most n / a.
    """
    per_session = (unique_events(play_log.where(is_play() & (F.trim(F.col("userId")) != "")),
                                 HOURLY_COLUMNS)
                   .groupBy("userId", "sessionId").agg(F.count(F.lit(1)).alias("x")))
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = per_session.agg(F.percentile_approx("x", qs, accuracy).alias("_v"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value")))
                      .alias("_p")).select(F.col("_p.q").cast("double").alias("q"),
                                           F.col("_p.value").cast("bigint").alias("value"))


def top_songs(play_log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most played (song, artist) pairs with their play counts.

    Counting is a partially aggregated group-by, so the counts are exact
    (well inside any error bound) and the top-k is a bounded heap per
    partition.
    """
    counts = play_log.where(is_play()).groupBy("song", "artist").agg(
        F.count(F.lit(1)).alias("plays"))
    return counts.orderBy(F.desc("plays"), F.asc("song"), F.asc("artist")).limit(k)


def sample_plays_by_level(play_log: DataFrame, fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    """A Bernoulli sample of ``fraction`` of the plays within every level.

    Each play is kept independently with the same probability, so every
    level -- including ones not known in advance -- is sampled at the same
    rate without listing the levels first.
    """
    plays = play_log.where(is_play())
    return plays.where(F.rand(seed) < fraction).select(
        "level", "sessionId", "itemInSession", "ts", "userId", "song", "artist")


def level_upgrades(play_log: DataFrame) -> DataFrame:
    """Moves from level 'free' to 'paid' in each listener's rows (by time, then item).

    One row per upgrade: ``user_id``, ``upgraded_at`` (the first paid row)
    and ``free_since`` (the first row of the free run before it).  Built on
    the skew-safe run scan; the final window runs over runs, not rows.
    """
    rows = play_log.where(F.trim(F.col("userId")) != "").select(
        user_id_int("userId").alias("user_id"), "ts", "itemInSession", "level")
    runs = constant_runs(rows, ["user_id"], ["ts", "itemInSession"], "level")
    w = Window.partitionBy("user_id").orderBy("start_ts", "start_itemInSession")
    ordered = runs.select("user_id", "level", "start_ts",
                          F.lag("level").over(w).alias("_prev_level"),
                          F.lag("start_ts").over(w).alias("_prev_start"))
    return ordered.where((F.col("level") == "paid") & (F.col("_prev_level") == "free")).select(
        "user_id", epoch_millis("start_ts").alias("upgraded_at"),
        epoch_millis("_prev_start").alias("free_since"))
