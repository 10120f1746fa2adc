"""Declared input schemas and the layout of the five output tables.

The activity log and the song catalog arrive as JSON. They are always read
with these declared schemas: inference widens ints, reorders columns and
drops all-null fields, so it is only offered as a separate scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Activity-log fields, in declared order.
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("userAgent", T.StringType()),
    T.StructField("sessionId", T.LongType()),
    T.StructField("itemInSession", T.IntegerType()),
    T.StructField("userId", T.StringType()),
    T.StructField("firstName", T.StringType()),
    T.StructField("lastName", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("song", T.StringType()),
    T.StructField("artist", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("page", T.StringType()),
])

# Song-catalog fields, in declared order.
CATALOG_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
])

ACTIVITY_COLUMNS = ACTIVITY_SCHEMA.fieldNames()
CATALOG_COLUMNS = CATALOG_SCHEMA.fieldNames()

# Output tables: source column -> output column, in output order.
ARTISTS_MAPPING = {
    "artist_id": "artist_id",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}
SONGS_MAPPING = {
    "song_id": "song_id",
    "title": "title",
    "year": "year",
    "duration": "duration",
    "artist_id": "artist_id",
}
USERS_MAPPING = {
    "userId": "user_id",
    "firstName": "first_name",
    "lastName": "last_name",
    "gender": "gender",
    "level": "level",
}
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
SONGPLAYS_COLUMNS = [
    "songplay_id", "level", "location", "user_agent", "session_id", "user_id",
    "song_id", "artist_id", "start_time", "year", "month",
]

# Output schemas, used to read written tables back with their declared types.
SONGS_SCHEMA = T.StructType([
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("artist_id", T.StringType()),
])
ARTISTS_SCHEMA = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])
USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("level", T.StringType()),
])
TIME_SCHEMA = T.StructType([
    T.StructField("start_time", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("weekday", T.IntegerType()),
])
SONGPLAYS_SCHEMA = T.StructType([
    T.StructField("songplay_id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

# Partition columns of each written table; an empty list means unpartitioned.
PARTITION_LAYOUT = {
    "artists": [],
    "songs": ["year", "artist_id"],
    "users": [],
    "time": ["year", "month"],
    "songplays": ["year", "month"],
}

# How rows are clustered before each partitioned write: few large partition
# values are rebalanced, many small ones hash-partitioned (see sources.parquet).
PARTITION_SPREAD = {
    "songs": "hash",
    "time": "rebalance",
    "songplays": "rebalance",
}

OUTPUT_SCHEMAS = {
    "artists": ARTISTS_SCHEMA,
    "songs": SONGS_SCHEMA,
    "users": USERS_SCHEMA,
    "time": TIME_SCHEMA,
    "songplays": SONGPLAYS_SCHEMA,
}

# The page value that marks a played song.
PLAY_PAGE = "NextSong"
