"""The five star-schema builds.

All builds take staging-typed DataFrames (see :mod:`playmart.operators.staging`)
and return lazy plans. Every build removes duplicates over its whole projected
row with ``distinct()``, which Spark plans as a partial aggregate before the
shuffle and a final one after it, so repeated rows, however many copies a hot
key has, collapse on the map side first. Only the numbered fact drops them after
the shuffle, in the ranges that number it. NULLs compare equal in ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import timeparts
from playmart.functions.text import normalise_key
from playmart.operators.keys import with_dense_ids

PLAY_PAGE = "NextSong"

# The eight fact columns after the ID, in table order; also the numbering order.
FACT_COLUMNS = [
    "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
]


def plays(events: DataFrame) -> DataFrame:
    """Log rows that are song plays (page exactly ``NextSong``)."""
    return events.where(F.col("page") == PLAY_PAGE)


def matched_plays(events: DataFrame, catalog: DataFrame, normalised: bool = False) -> DataFrame:
    """Each play paired with every catalog row of the same artist name and title.

    Matching is exact by default. With ``normalised`` both sides are compared
    after Unicode NFC, lower-casing and white-space collapsing. NULL keys never
    match; several catalog rows for one key fan out. The join strategy is left
    to Catalyst and adaptive execution: the catalog is broadcast only when its
    measured size is under the session's broadcast threshold, otherwise the
    join is a sort-merge join whose hot keys AQE splits.
    """
    p = plays(events).select(
        "artist", "song", "ts", "userId", "level", "sessionId", "location", "userAgent",
    )
    c = catalog.select("artist_name", "title", "song_id", "artist_id")
    if normalised:
        c = normalised_matches(p, c)
    return p.join(c, (p["artist"] == c["artist_name"]) & (p["song"] == c["title"]), "inner")


def normalised_matches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog under the spellings that plays use: artist_name, title, song_id, artist_id.

    Only distinct names are normalised, so the Python step grows with the
    number of spellings and not with the plays.
    """
    def keyed(pairs: DataFrame, artist: str, title: str) -> DataFrame:
        return pairs.distinct().select("*", normalise_key(F.col(artist)).alias("_artist"), normalise_key(F.col(title)).alias("_title"))

    spellings = keyed(plays.select(F.col("artist").alias("artist_name"), F.col("song").alias("title")), "artist_name", "title")
    known = keyed(catalog, "artist_name", "title").drop("artist_name", "title").distinct()
    return spellings.join(known, ["_artist", "_title"]).select("artist_name", "title", "song_id", "artist_id")


def fact_columns() -> list[Column]:
    """The eight fact columns of a play joined to the catalog."""
    return [
        timeparts.start_time(F.col("ts")).alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    ]


def songplay_rows(events: DataFrame, catalog: DataFrame, normalised: bool = False) -> DataFrame:
    """The distinct fact rows, without their IDs."""
    return matched_plays(events, catalog, normalised).select(*fact_columns()).distinct()


def number_songplays(rows: DataFrame, start: int = 0, partitions: int | None = None, once: bool = False) -> DataFrame:
    """Give fact rows dense IDs from ``start`` in the order of the eight fact columns, with ``once`` to distinct rows only."""
    return with_dense_ids(rows, "songplay_id", FACT_COLUMNS, start=start, partitions=partitions, once=once)


def songplays(events: DataFrame, catalog: DataFrame, start: int = 0, normalised: bool = False,
              partitions: int | None = None) -> DataFrame:
    """The play fact: matched, de-duplicated and numbered plays."""
    return number_songplays(matched_plays(events, catalog, normalised).select(*fact_columns()), start, partitions, once=True)


def users(events: DataFrame) -> DataFrame:
    """Every distinct user profile and level of events (any page) with a user ID."""
    return (
        events.where(F.col("userId").isNotNull())
        .select(
            F.col("userId").alias("user_id"),
            F.col("firstName").alias("first_name"),
            F.col("lastName").alias("last_name"),
            "gender",
            "level",
        )
        .distinct()
    )


def songs(catalog: DataFrame) -> DataFrame:
    """Every distinct song version of the catalog with a song ID, played or not."""
    return (
        catalog.where(F.col("song_id").isNotNull())
        .select("song_id", "title", "artist_id", "year", "duration")
        .distinct()
    )


def artists(catalog: DataFrame) -> DataFrame:
    """Every distinct artist variant of the catalog with an artist ID."""
    return (
        catalog.where(F.col("artist_id").isNotNull())
        .select(
            "artist_id",
            F.col("artist_name").alias("name"),
            F.col("artist_location").alias("location"),
            F.col("artist_latitude").alias("latitude"),
            F.col("artist_longitude").alias("longitude"),
        )
        .distinct()
    )


def time(fact: DataFrame) -> DataFrame:
    """One row per distinct fact start time, with its calendar parts."""
    starts = fact.select("start_time").distinct()
    return starts.select("start_time", *timeparts.calendar_parts(F.col("start_time")))


# Reference SQL (DuckDB dialect) over the input tables ``listen_events`` and
# ``song_catalog``: the typed log, the catalog with whole-second durations and
# the distinct fact rows. The builds' own SQL checks extend these.
TYPED_EVENTS_SQL = r"""
typed_events AS (
  SELECT * EXCLUDE (userId, registration),
    CASE WHEN regexp_replace(userId, '^\s+|\s+$', '', 'g') = '' THEN NULL
         ELSE TRY_CAST(TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)) AS INTEGER)
    END AS userId,
    CAST(registration AS BIGINT) AS registration
  FROM listen_events)"""

TYPED_CATALOG_SQL = r"""
typed_catalog AS (
  SELECT * EXCLUDE (duration),
    CAST(trunc(CAST(duration AS DECIMAL(38,18))) AS DECIMAL(18,0)) AS duration
  FROM song_catalog)"""

FACT_ROWS_SQL = r"""
fact_rows AS (
  SELECT DISTINCT
    make_timestamp((e.ts // 1000) * 1000000) AS start_time,
    e.userId AS user_id, e.level, c.song_id, c.artist_id, e.sessionId AS session_id,
    e.location, e.userAgent AS user_agent
  FROM typed_events e JOIN song_catalog c ON e.artist = c.artist_name AND e.song = c.title
  WHERE e.page = 'NextSong')"""

STAR_CTES_SQL = "WITH " + ",".join([TYPED_EVENTS_SQL, TYPED_CATALOG_SQL, FACT_ROWS_SQL])

SONGPLAYS_SQL = STAR_CTES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY start_time NULLS FIRST, user_id NULLS FIRST, level NULLS FIRST,
         song_id NULLS FIRST, artist_id NULLS FIRST, session_id NULLS FIRST, location NULLS FIRST,
         user_agent NULLS FIRST) - 1 AS BIGINT) AS songplay_id, *
FROM fact_rows"""

USERS_SQL = STAR_CTES_SQL + r"""
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM typed_events WHERE userId IS NOT NULL"""

SONGS_SQL = STAR_CTES_SQL + r"""
SELECT DISTINCT song_id, title, artist_id, year, duration FROM typed_catalog WHERE song_id IS NOT NULL"""

ARTISTS_SQL = STAR_CTES_SQL + r"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
  artist_latitude AS latitude, artist_longitude AS longitude
FROM typed_catalog WHERE artist_id IS NOT NULL"""

TIME_SQL = STAR_CTES_SQL + r"""
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
  CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
  CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM (SELECT DISTINCT start_time FROM fact_rows)"""
