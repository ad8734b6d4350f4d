"""Graph analytics over the play log: artist communities and song flow ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import connected_components, dense_ids, pagerank
from ..operators.sequence import consecutive_pairs
from ..plans.listening import SONG_COLUMNS, is_play, unique_events
from ..sources.tables import Tables


def artist_communities(play_log: DataFrame) -> DataFrame:
    """Artists grouped into components connected through shared listeners.

    Nodes are artist texts and listener IDs (tagged so the two never
    collide, with artists sorting first); a play links its listener to its
    artist.  Each artist's component is named by its smallest artist text.
    """
    plays = play_log.where(is_play() & F.col("artist").isNotNull())
    artist_node = F.concat(F.lit("a:"), F.col("artist"))
    listened = (plays.where(F.trim(F.col("userId")) != "")
                .select(F.concat(F.lit("u:"), F.col("userId")).alias("src"),
                        artist_node.alias("dst")))
    # Every artist also links to itself, so artists without a listener are nodes.
    own = plays.select(artist_node.alias("src"), artist_node.alias("dst"))
    components = connected_components(listened.unionByName(own).distinct())
    tagged = components.select(F.substring("node", 1, 2).alias("_kind"),
                               F.expr("substring(node, 3)").alias("name"),
                               F.expr("substring(component, 3)").alias("component"))
    sizes = tagged.groupBy("component").agg(
        F.count_if(F.col("_kind") == "a:").alias("artists_in_component"),
        F.count_if(F.col("_kind") == "u:").alias("listeners_in_component"))
    return (tagged.where(F.col("_kind") == "a:").join(sizes, "component")
            .select(F.col("name").alias("artist"), "component", "artists_in_component",
                    "listeners_in_component"))


def song_transition_rank(play_log: DataFrame, damping: float = 0.85,
                         tolerance: float = 1e-9) -> DataFrame:
    """PageRank of (song, artist) pairs over song-to-next-song transitions.

    Transitions come from consecutive plays of a session (by item), found
    with a range-partitioned scan so a long session is not one task.  Pairs
    are numbered densely first, so the iterations join on integers.
    """
    plays = unique_events(play_log.where(is_play()), SONG_COLUMNS)
    steps = consecutive_pairs(plays, ["sessionId"], ["itemInSession"], ["song", "artist"])
    nodes = dense_ids(plays.where(F.col("song").isNotNull() & F.col("artist").isNotNull()),
                      ["song", "artist"])
    src = nodes.select(F.col("node").alias("src"), F.col("song").alias("_s1"),
                       F.col("artist").alias("_a1"))
    dst = nodes.select(F.col("node").alias("dst"), F.col("song").alias("_s2"),
                       F.col("artist").alias("_a2"))
    edges = (steps.join(src, (steps["song"] == src["_s1"]) & (steps["artist"] == src["_a1"]))
             .join(dst, (F.col("next_song") == dst["_s2"]) & (F.col("next_artist") == dst["_a2"]))
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranks = pagerank(edges, nodes.select("node"), damping, tolerance)
    return ranks.join(nodes, "node").select("song", "artist", "rank")


def listener_artist_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist communities connected through shared listeners."""
    return artist_communities(Tables(spark, tables_dir).play_log)


def song_transition_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song ranks from the damped random walk over session transitions."""
    return song_transition_rank(Tables(spark, tables_dir).play_log)
