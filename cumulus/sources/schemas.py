"""Declared schemas of the raw inputs and of the stored models."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOX_SCORE_COUNTS = [
    "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
    "ast", "stl", "blk", "TO", "pf", "pts", "plus_minus",
]


STRING, INT, BIGINT, FLOAT = StringType(), IntegerType(), LongType(), FloatType()
DOUBLE, DATE, BOOL, BINARY = DoubleType(), DateType(), BooleanType(), BinaryType()
ID = DecimalType(38, 0)
TS_NTZ = TimestampNTZType()


def schema(*columns: tuple[str, DataType]) -> StructType:
    """A schema of nullable columns in the given order."""
    return StructType([StructField(n, t, True) for n, t in columns])


ACTOR_FILMS = schema(
    ("actor", STRING), ("actorid", STRING), ("film", STRING), ("year", INT),
    ("votes", INT), ("rating", FLOAT), ("filmid", STRING),
)
GAMES = schema(
    ("game_id", BIGINT), ("game_date_est", DATE), ("season", INT), ("home_team_id", BIGINT),
    ("visitor_team_id", BIGINT), ("pts_home", INT), ("pts_away", INT), ("home_team_wins", INT),
)
GAME_DETAILS = schema(
    ("game_id", BIGINT), ("team_id", BIGINT), ("team_abbreviation", STRING),
    ("player_id", BIGINT), ("player_name", STRING), ("start_position", STRING),
    ("comment", STRING), ("min", STRING), *[(c, INT) for c in BOX_SCORE_COUNTS],
)
TEAMS = schema(
    ("team_id", BIGINT), ("abbreviation", STRING), ("nickname", STRING), ("city", STRING),
    ("arena", STRING), ("yearfounded", INT),
)
DEVICES = schema(
    ("device_id", ID), ("browser_type", STRING), ("browser_version_major", INT),
    ("browser_version_minor", INT), ("browser_version_patch", INT), ("device_type", STRING),
    ("os_type", STRING),
)
WEB_EVENTS = schema(
    ("url", STRING), ("referrer", STRING), ("user_id", ID), ("device_id", ID),
    ("host", STRING), ("event_time", STRING),
)

SOURCES = {
    "actor_films": ACTOR_FILMS,
    "games": GAMES,
    "game_details": GAME_DETAILS,
    "teams": TEAMS,
    "devices": DEVICES,
    "web_events": WEB_EVENTS,
}

# Stored models.
FILM_STATS = StructType([StructField(c, t, True) for c, t in
                         [("film", STRING), ("votes", INT), ("rating", FLOAT), ("filmid", STRING)]])
DATES = ArrayType(DATE, True)
COUNTS = ArrayType(BIGINT, True)
ACTORS = schema(
    ("actor", STRING), ("actorid", STRING), ("films", ArrayType(FILM_STATS, True)),
    ("quality_class", STRING), ("is_active", BOOL), ("current_year", INT),
)
ACTORS_HISTORY_SCD = schema(
    ("actor", STRING), ("actorid", STRING), ("quality_class", STRING), ("is_active", BOOL),
    ("start_year", INT), ("end_year", INT),
)
USERS_CUMULATED = schema(("user_id", ID), ("dates_active", DATES), ("date", DATE))
USER_DEVICES_CUMULATED = schema(
    ("user_id", ID), ("browser_type", STRING), ("device_activity_datelist", DATES),
    ("date", DATE),
)
USER_DEVICE_TYPES_CUMULATED = schema(
    ("user_id", ID), ("device_type", STRING), ("device_activity_datelist", DATES),
    ("date", DATE),
)
HOST_ACTIVITY_DATELIST = schema(("host", STRING), ("host_activity_datelist", DATES),
                                ("date", DATE))
USER_ARRAY_METRICS = schema(
    ("user_id", ID), ("month_start", DATE), ("metric_name", STRING), ("metric_array", COUNTS),
)
HOST_ACTIVITY_REDUCED = schema(
    ("host", STRING), ("month_start", DATE), ("metric_name", STRING), ("metric_array", COUNTS),
)
LATE_USER_HITS = schema(
    ("user_id", ID), ("day", DATE), ("hits_before", BIGINT), ("hits_after", BIGINT), ("batch", STRING))
LATE_HOST_HITS = schema(
    ("host", STRING), ("day", DATE), ("hits_before", BIGINT), ("hits_after", BIGINT), ("batch", STRING))
LATE_RUNS = schema(
    ("actorid", STRING), ("start_year", INT), ("end_year", INT), ("quality_class", STRING), ("is_active", BOOL),
    ("change", STRING), ("batch", STRING))
USERS_TO_ERASE = schema(("user_id", ID), ("request", STRING))
ERASURES = schema(
    ("table_name", STRING), ("part", STRING), ("rows_erased", BIGINT), ("rows_left", BIGINT), ("request", STRING))
USER_NUMBERS = schema(("user_id", ID), ("number", BIGINT), ("first_day", DATE))
DAILY_VISITORS = schema(("host", STRING), ("bucket", BIGINT), ("users", BINARY), ("day", DATE))
HOST_AUDIENCES = schema(("host", STRING), ("users", BINARY))
VERTICES = schema(("identifier", STRING), ("type", STRING), ("properties", STRING))
EDGES = schema(
    ("subject_identifier", STRING), ("subject_type", STRING), ("object_identifier", STRING),
    ("object_type", STRING), ("edge_type", STRING), ("properties", STRING),
)
EDGE_KEY = ["subject_identifier", "subject_type", "object_identifier", "object_type", "edge_type"]
FCT_GAME_DETAILS = schema(
    ("dim_game_id", BIGINT), ("dim_game_date", DATE), ("dim_season", INT),
    ("dim_team_id", BIGINT), ("dim_player_id", BIGINT), ("dim_player_name", STRING),
    ("dim_start_position", STRING), ("dim_is_playing_at_home", BOOL),
    ("dim_did_not_play", BOOL), ("dim_did_not_dress", BOOL), ("dim_not_with_team", BOOL),
    ("m_minutes", DOUBLE),
    *[(f"m_{'turnovers' if c == 'TO' else c}", INT) for c in BOX_SCORE_COUNTS],
)
TYPED_WEB_EVENTS = schema(
    ("url", STRING), ("referrer", STRING), ("user_id", ID), ("device_id", ID),
    ("host", STRING), ("event_time", TS_NTZ), ("event_date", DATE),
)
UNREADABLE_WEB_EVENTS = StructType([*WEB_EVENTS.fields, StructField("reason", STRING)])

# Allowed values of the enumerated columns.
QUALITY_CLASSES = ["star", "good", "average", "bad"]
VERTEX_TYPES = ["player", "team", "game"]
EDGE_TYPES = ["plays_against", "shares_team", "plays_in", "plays_on"]
START_POSITIONS = ["F", "C", "G"]
