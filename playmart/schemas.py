"""Table specifications of the warehouse.

Each :class:`TableSpec` holds a table's columns in order, the columns that must
not be null, the bucket (distribution) key and the sort key. String length
limits are part of the column types (``VARCHAR(n)``), which Spark enforces when
rows are inserted into a table declared with them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 18 fields of one activity-log record, in staging-column order.
LOG_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId",
)

# The ten fields of one catalog file, in staging-column order.
SONG_COLUMNS = (
    "num_songs", "artist_id", "artist_latitude", "artist_longitude", "artist_location",
    "artist_name", "song_id", "title", "duration", "year",
)

# Scale of the catalog's duration column after typing: whole seconds.
DURATION_TYPE = T.DecimalType(18, 0)


@dataclass(frozen=True)
class TableSpec:
    """Layout and write rules of one warehouse table."""

    name: str
    ddl: str
    not_null: tuple[str, ...] = ()
    bucket_key: str | None = None
    sort_key: str | None = None
    length_limits: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        """The Spark schema, with ``VARCHAR(n)`` read back as plain strings."""
        return T.StructType([T.StructField(name, _type_of(text)) for name, text in _split_ddl(self.ddl)])

    @property
    def table_ddl(self) -> str:
        """Column list for ``CREATE TABLE``, keeping ``VARCHAR(n)`` limits."""
        return self.ddl

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType


_SIMPLE_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def _split_ddl(ddl: str) -> list[tuple[str, str]]:
    """Split ``"a INT, b DECIMAL(18,0)"`` into (name, type) pairs."""
    parts, depth, current = [], 0, ""
    for ch in ddl:
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
        else:
            current += ch
    parts.append(current)
    pairs = []
    for part in parts:
        name, text = part.strip().split(" ", 1)
        pairs.append((name, text.strip().upper()))
    return pairs


def _type_of(text: str) -> T.DataType:
    if text in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[text]
    if text.startswith("VARCHAR("):
        return T.StringType()
    if text.startswith("DECIMAL("):
        precision, scale = text[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    raise ValueError(f"unsupported column type {text}")


EVENTS_STAGING = TableSpec(
    name="events_staging",
    ddl=("artist STRING, auth STRING, firstName STRING, gender STRING, itemInSession INT, "
         "lastName STRING, length DOUBLE, level STRING, location STRING, method STRING, page STRING, "
         "registration BIGINT, sessionId INT, song STRING, status INT, ts BIGINT, userAgent STRING, "
         "userId INT"),
)

SONGS_STAGING = TableSpec(
    name="songs_staging",
    ddl=("num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
         "artist_location STRING, artist_name STRING, song_id STRING, title STRING, "
         "duration DECIMAL(18,0), year INT"),
    bucket_key="song_id",
    sort_key="song_id",
)

SONGPLAYS = TableSpec(
    name="songplays",
    ddl=("songplay_id BIGINT, start_time TIMESTAMP_NTZ, user_id INT, level STRING, song_id STRING, "
         "artist_id STRING, session_id INT, location STRING, user_agent STRING"),
    not_null=("start_time",),
    bucket_key="song_id",
    sort_key="songplay_id",
)

USERS = TableSpec(
    name="users",
    ddl="user_id INT, first_name STRING, last_name STRING, gender VARCHAR(1), level STRING",
    sort_key="user_id",
    length_limits={"gender": 1},
)

SONGS = TableSpec(
    name="songs",
    ddl="song_id STRING, title STRING, artist_id STRING, year INT, duration DECIMAL(18,0)",
    not_null=("title", "duration"),
    bucket_key="song_id",
    sort_key="song_id",
)

ARTISTS = TableSpec(
    name="artists",
    ddl="artist_id STRING, name VARCHAR(500), location STRING, latitude DOUBLE, longitude DOUBLE",
    not_null=("name",),
    sort_key="artist_id",
    length_limits={"name": 500},
)

TIME = TableSpec(
    name="time",
    ddl="start_time TIMESTAMP_NTZ, hour INT, day INT, week INT, month INT, year INT, weekday INT",
    sort_key="start_time",
)

LOAD_ERRORS = TableSpec(
    name="load_errors",
    ddl=("load_time TIMESTAMP_NTZ, table_name STRING, file_path STRING, line_no BIGINT, "
         "column_name STRING, raw_value STRING, raw_record STRING, reason STRING"),
)

LOG_QUARANTINE = TableSpec(
    name="events_quarantine",
    ddl="load_time TIMESTAMP_NTZ, file_path STRING, line_no BIGINT, raw_record STRING, reasons ARRAY<STRING>",
)

SONG_QUARANTINE = TableSpec(
    name="songs_quarantine",
    ddl="load_time TIMESTAMP_NTZ, file_path STRING, raw_record STRING, reasons ARRAY<STRING>",
)

STAR_QUARANTINE = TableSpec(
    name="star_quarantine",
    ddl="load_time TIMESTAMP_NTZ, table_name STRING, rules ARRAY<STRING>, row_json STRING",
)

# Staging tables first, then the star in build order.
STAGING_TABLES = (EVENTS_STAGING, SONGS_STAGING)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SIDE_TABLES = (LOAD_ERRORS, LOG_QUARANTINE, SONG_QUARANTINE, STAR_QUARANTINE)

SPECS = {spec.name: spec for spec in ALL_TABLES + SIDE_TABLES}
