"""Declared schemas of the stored tables, the lookup and the landed payloads."""

from pyspark.sql import types as T

DIVISION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("players", T.ArrayType(T.StringType())),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
])

DIVISION_STATS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("division", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("trophy", T.IntegerType()),
    T.StructField("ranking", T.IntegerType()),
])

GAMES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("white_username", T.StringType()),
    T.StructField("white_rating", T.IntegerType()),
    T.StructField("white_result", T.StringType()),
    T.StructField("black_username", T.StringType()),
    T.StructField("black_rating", T.IntegerType()),
    T.StructField("black_result", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("time_class", T.StringType()),
    T.StructField("rules", T.StringType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("opening", T.StringType()),
    T.StructField("opening_code", T.StringType()),
])

OPENING = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

# Landed payloads: the fetched address, the fetch time and the raw body.
PAYLOAD = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "division": DIVISION,
    "division_stats": DIVISION_STATS,
    "games": GAMES,
    "opening": OPENING,
    "division_payloads": PAYLOAD,
    "standings_pages": PAYLOAD,
    "game_archives": PAYLOAD,
}

# Polls as appended to division_stats, before ids are assigned.
POLL_COLUMNS = ["ts", "division", "username", "trophy", "ranking"]
GAME_COLUMNS = [f.name for f in GAMES.fields]
DIVISION_COLUMNS = [f.name for f in DIVISION.fields]
