"""Graph views of listening: shared session ids between users, and the
song-to-next-song transition graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.operators.filters import has_text
from tunelake.operators.graph import linked_components, pagerank
from tunelake.plans.sessions import transitions
from tunelake.sources.tables import listen_events


def user_session_components(activity: DataFrame) -> DataFrame:
    """Users linked by using the same session id, grouped into connected
    components; each user gets the least user id of its component and its size."""
    rows = activity.where(has_text("userId"))
    users = rows.select(F.col("userId").alias("node"))
    links = rows.where(F.col("sessionId").isNotNull()).select(
        F.col("userId").alias("node"), F.col("sessionId").alias("group")
    )
    comps = linked_components(links, users)
    return comps.select(F.col("node").alias("user_id"), "component", "size")


def song_transition_pagerank(activity: DataFrame) -> DataFrame:
    """PageRank of songs over within-session transitions, weighted by count."""
    edges = transitions(activity).groupBy(
        F.col("from_song").alias("src"), F.col("to_song").alias("dst")
    ).agg(F.count("*").alias("weight"))
    return pagerank(edges).select(F.col("node").alias("song"), "rank")


def user_session_components_at(spark: SparkSession, root: str) -> DataFrame:
    """user_session_components over the lake's listen_events."""
    return user_session_components(listen_events(spark, root))


def song_transition_pagerank_at(spark: SparkSession, root: str) -> DataFrame:
    """song_transition_pagerank over the lake's listen_events."""
    return song_transition_pagerank(listen_events(spark, root))
