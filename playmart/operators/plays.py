"""Analyses of the song-play fact.

Every function takes fact rows with the columns of ``songplays`` (the ID is
not needed) and, where stated, dimension or catalog frames. Rankings use
``orderBy(...).limit(k)``, which Spark plans as a per-partition top-k and a
final merge (``TakeOrderedAndProject``), never a full sort. "Top per group"
picks use a ``min`` over a struct (negated count first, then the tie-break
key), an aggregate with partial aggregation, instead of a window per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import text, timeparts
from playmart.operators.star import STAR_CTES_SQL


def _count() -> F.Column:
    return F.count(F.lit(1))


def _ranked(top: DataFrame, order: list[F.Column]) -> DataFrame:
    """Number the rows of a small, already limited frame 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_songs(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` songs with most fact rows, ties by song_id; rank 1..k."""
    counts = fact.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(_count().alias("play_count"))
    order = [F.desc("play_count"), F.asc("song_id")]
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "song_id", "play_count")


def top_artists(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` artists with most fact rows, with their distinct listeners."""
    counts = fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        _count().alias("play_count"), F.count_distinct("user_id").alias("listeners"))
    order = [F.desc("play_count"), F.asc("artist_id")]
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "artist_id", "play_count", "listeners")


def plays_by_hour(fact: DataFrame) -> DataFrame:
    return fact.groupBy(F.hour("start_time").alias("hour")).agg(_count().alias("play_count"))


def plays_by_weekday(fact: DataFrame) -> DataFrame:
    return fact.groupBy(timeparts.weekday(F.col("start_time")).alias("weekday")).agg(
        _count().alias("play_count"), F.count_distinct("user_id").alias("listeners"))


def _top_per_group(counts: DataFrame, group: str, item: str, count: str) -> DataFrame:
    """Per ``group``, the ``item`` with the greatest ``count``, ties by the smallest item."""
    best = counts.groupBy(group).agg(F.min(F.struct((-F.col(count)).alias("k"), F.col(item).alias("i"))).alias("_b"))
    return best.select(group, F.col("_b.i").alias(item), (-F.col("_b.k")).alias(count))


def artist_top_song(fact: DataFrame) -> DataFrame:
    """Each artist's most played song."""
    counts = fact.where(F.col("artist_id").isNotNull() & F.col("song_id").isNotNull()).groupBy(
        "artist_id", "song_id").agg(_count().alias("play_count"))
    return _top_per_group(counts, "artist_id", "song_id", "play_count")


def user_top_song(fact: DataFrame) -> DataFrame:
    """Each user's most played song."""
    counts = fact.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull()).groupBy(
        "user_id", "song_id").agg(_count().alias("play_count"))
    return _top_per_group(counts, "user_id", "song_id", "play_count")


def plays_by_decade(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays by release decade; the year of a song is its greatest catalog year."""
    years = catalog.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(F.max("year").alias("year"))
    per_song = fact.groupBy("song_id").agg(_count().alias("_n"))
    joined = per_song.join(years, "song_id", "left")
    decade = F.when((F.col("year").isNotNull()) & (F.col("year") != 0) & F.col("song_id").isNotNull(),
                    F.col("year") - F.pmod(F.col("year"), F.lit(10)))
    return joined.groupBy(decade.cast("int").alias("decade")).agg(F.sum("_n").cast("bigint").alias("play_count"))


def plays_by_state(fact: DataFrame) -> DataFrame:
    return fact.groupBy(text.state_of(F.col("location")).alias("state")).agg(
        _count().alias("play_count"), F.count_distinct("user_id").alias("listeners"))


def plays_by_platform(fact: DataFrame) -> DataFrame:
    return fact.groupBy(text.platform_of(F.col("user_agent")).alias("platform")).agg(_count().alias("play_count"))


def level_hour_rollup(fact: DataFrame) -> DataFrame:
    """Plays by (level, hour), per level, per hour and overall (a cube with grouping_id)."""
    return fact.withColumn("hour", F.hour("start_time")).cube("level", "hour").agg(
        F.grouping_id().cast("int").alias("grouping_id"), _count().alias("play_count")
    ).select("level", "hour", "grouping_id", "play_count")


def _catalog_song_ids(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("song_id").isNotNull()).select("song_id").distinct()


def _played_song_ids(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("song_id").isNotNull()).select("song_id").distinct()


def unplayed_songs(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    return _catalog_song_ids(catalog).join(_played_song_ids(fact), "song_id", "left_anti")


def catalog_coverage(fact: DataFrame, catalog: DataFrame) -> DataFrame:
    ids = _catalog_song_ids(catalog).join(
        _played_song_ids(fact).withColumn("_played", F.lit(1)), "song_id", "left")
    return ids.agg(_count().alias("catalog_songs"), F.count("_played").alias("played_songs")).select(
        "catalog_songs", "played_songs",
        F.when(F.col("catalog_songs") > 0, F.col("played_songs") / F.col("catalog_songs")).alias("coverage"))


def single_gender(users: DataFrame) -> DataFrame:
    """Per user_id, the one distinct non-null gender, or NULL when there are none or several."""
    g = users.where(F.col("gender").isNotNull()).groupBy("user_id").agg(
        F.min("gender").alias("_lo"), F.max("gender").alias("_hi"))
    return g.select("user_id", F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("gender"))


def plays_by_gender_level(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Plays and listeners by gender (from the user dimension, one per user) and level."""
    joined = fact.join(single_gender(users), "user_id", "left")
    return joined.groupBy("gender", "level").agg(
        _count().alias("plays"), F.count_distinct("user_id").alias("listeners"))


def artist_reach_by_state(fact: DataFrame) -> DataFrame:
    """Per artist: number of listener states, and the state with most plays."""
    rows = fact.where(F.col("artist_id").isNotNull()).withColumn("state", text.state_of(F.col("location")))
    counts = rows.where(F.col("state").isNotNull()).groupBy("artist_id", "state").agg(_count().alias("n"))
    top = _top_per_group(counts, "artist_id", "state", "n")
    states = counts.groupBy("artist_id").agg(_count().alias("states"))
    return states.join(top, "artist_id").select(
        "artist_id", "states", F.col("state").alias("top_state"), F.col("n").alias("top_state_plays"))


def top_songs_named(fact: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The top songs with a display title and artist name, one row per song."""
    top = top_songs(fact, k)
    titles = songs.groupBy("song_id").agg(F.min("title").alias("title"))
    song_artist = fact.join(top.select("song_id"), "song_id", "left_semi").where(
        F.col("artist_id").isNotNull()).groupBy("song_id").agg(F.min("artist_id").alias("artist_id"))
    names = artists.groupBy("artist_id").agg(F.min("name").alias("artist_name"))
    return (top.join(titles, "song_id", "left").join(song_artist, "song_id", "left")
            .join(names, "artist_id", "left")
            .select("rank", "song_id", "play_count", "title", "artist_id", "artist_name"))


def approx_distinct_listeners(fact: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Per song: an estimate of distinct listeners and the exact play count.

    A HyperLogLog sketch grows with a song's listeners up to its full size of
    ``2 ** lg_buckets`` bytes, so songs with few listeners stay cheap. At 14 its
    standard error is 0.8 percent, so that an error of 5 percent is out of the
    question however many songs there are.
    """
    rows = fact.where(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy("song_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_buckets))).cast("double").alias("listeners_estimate"),
        _count().alias("plays"))


def heavy_hitter_songs(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Songs with about ``share`` of all plays or more, from one pass in bounded memory.

    A frequent-items sketch tracks ``100 / share`` songs, which bounds the error
    of a count to less than a tenth of ``share``. Songs count from 0.85 times ``share`` on:
    none above it can be missing, and none below half of it gets in.
    """
    top = fact.where(F.col("song_id").isNotNull()).agg(
        F.expr(f"approx_top_k(song_id, {math.ceil(2 / share)}, {math.ceil(100 / share)})").alias("_top"), _count().alias("_plays"))
    return top.select(F.explode("_top").alias("_song"), "_plays").where(
        F.col("_song.count") >= F.lit(0.85 * share) * F.col("_plays")
    ).select(F.col("_song.item").alias("song_id"), F.col("_song.count").cast("double").alias("plays_estimate"))


# Reference SQL (DuckDB dialect) over ``listen_events`` and ``song_catalog``;
# ``fact_rows`` is the distinct play-fact CTE of the star build.
_CTES = STAR_CTES_SQL

TOP_SONGS_SQL = _CTES + """
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, song_id) AS INTEGER) AS rank, song_id, play_count
FROM (SELECT song_id, count(*) AS play_count FROM fact_rows WHERE song_id IS NOT NULL GROUP BY song_id)
ORDER BY play_count DESC, song_id LIMIT 10"""

TOP_ARTISTS_SQL = _CTES + """
SELECT CAST(row_number() OVER (ORDER BY play_count DESC, artist_id) AS INTEGER) AS rank, artist_id, play_count,
  listeners
FROM (SELECT artist_id, count(*) AS play_count, count(DISTINCT user_id) AS listeners FROM fact_rows
      WHERE artist_id IS NOT NULL GROUP BY artist_id)
ORDER BY play_count DESC, artist_id LIMIT 10"""

PLAYS_BY_HOUR_SQL = _CTES + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS play_count FROM fact_rows GROUP BY 1"""

PLAYS_BY_WEEKDAY_SQL = _CTES + """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, count(*) AS play_count,
  count(DISTINCT user_id) AS listeners
FROM fact_rows GROUP BY 1"""

ARTIST_TOP_SONG_SQL = _CTES + """
SELECT artist_id, arg_min(song_id, (-play_count, song_id)) AS song_id, max(play_count) AS play_count
FROM (SELECT artist_id, song_id, count(*) AS play_count FROM fact_rows
      WHERE artist_id IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2)
GROUP BY artist_id"""

USER_TOP_SONG_SQL = _CTES + """
SELECT user_id, arg_min(song_id, (-play_count, song_id)) AS song_id, max(play_count) AS play_count
FROM (SELECT user_id, song_id, count(*) AS play_count FROM fact_rows
      WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY 1, 2)
GROUP BY user_id"""

PLAYS_BY_DECADE_SQL = _CTES + """
SELECT CAST(CASE WHEN y.year IS NULL OR y.year = 0 THEN NULL ELSE y.year - y.year % 10 END AS INTEGER)
  AS decade, count(*) AS play_count
FROM fact_rows f LEFT JOIN (SELECT song_id, max(year) AS year FROM song_catalog
  WHERE song_id IS NOT NULL GROUP BY 1) y ON f.song_id = y.song_id
GROUP BY 1"""

_STATE_SQL = ("CASE WHEN strpos(location, ', ') > 0 THEN "
              "regexp_replace(string_split(location, ', ')[-1], '^\\s+|\\s+$', '', 'g') END")

PLAYS_BY_STATE_SQL = _CTES + f"""
SELECT {_STATE_SQL} AS state, count(*) AS play_count, count(DISTINCT user_id) AS listeners
FROM fact_rows GROUP BY 1"""

PLAYS_BY_PLATFORM_SQL = _CTES + """
SELECT CASE WHEN user_agent IS NULL THEN NULL
  WHEN user_agent LIKE '%iPhone%' OR user_agent LIKE '%iPad%' THEN 'iOS'
  WHEN user_agent LIKE '%Android%' THEN 'Android'
  WHEN user_agent LIKE '%Windows NT%' THEN 'Windows'
  WHEN user_agent LIKE '%Macintosh%' THEN 'Mac'
  WHEN user_agent LIKE '%Linux%' THEN 'Linux'
  ELSE 'Other' END AS platform, count(*) AS play_count
FROM fact_rows GROUP BY 1"""

LEVEL_HOUR_ROLLUP_SQL = _CTES + """
SELECT level, CAST(hour(start_time) AS INTEGER) AS hour,
  CAST(grouping(level, hour(start_time)) AS INTEGER) AS grouping_id, count(*) AS play_count
FROM fact_rows GROUP BY GROUPING SETS ((level, hour(start_time)), (level), (hour(start_time)), ())"""

CATALOG_COVERAGE_SQL = _CTES + """
SELECT count(*) AS catalog_songs, count(p.song_id) AS played_songs,
  CASE WHEN count(*) > 0 THEN count(p.song_id) / count(*) END AS coverage
FROM (SELECT DISTINCT song_id FROM song_catalog WHERE song_id IS NOT NULL) c
LEFT JOIN (SELECT DISTINCT song_id FROM fact_rows) p ON c.song_id = p.song_id"""

UNPLAYED_SONGS_SQL = _CTES + """
SELECT DISTINCT song_id FROM song_catalog WHERE song_id IS NOT NULL
  AND song_id NOT IN (SELECT song_id FROM fact_rows WHERE song_id IS NOT NULL)"""

PLAYS_BY_GENDER_LEVEL_SQL = _CTES + """,
genders AS (SELECT userId AS user_id, CASE WHEN count(DISTINCT gender) = 1 THEN min(gender) END AS gender
  FROM typed_events WHERE userId IS NOT NULL AND gender IS NOT NULL GROUP BY 1)
SELECT g.gender, f.level, count(*) AS plays, count(DISTINCT f.user_id) AS listeners
FROM fact_rows f LEFT JOIN genders g ON f.user_id = g.user_id GROUP BY 1, 2"""

ARTIST_REACH_BY_STATE_SQL = _CTES + f""",
counts AS (SELECT artist_id, {_STATE_SQL} AS state, count(*) AS n FROM fact_rows
  WHERE artist_id IS NOT NULL GROUP BY 1, 2 HAVING state IS NOT NULL)
SELECT artist_id, count(*) AS states, arg_min(state, (-n, state)) AS top_state, max(n) AS top_state_plays
FROM counts GROUP BY artist_id"""

TOP_SONGS_NAMED_SQL = _CTES + """,
top AS (SELECT song_id, count(*) AS play_count FROM fact_rows WHERE song_id IS NOT NULL GROUP BY 1
  ORDER BY play_count DESC, song_id LIMIT 10),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY play_count DESC, song_id) AS INTEGER) AS rank, * FROM top),
titles AS (SELECT song_id, min(title) AS title FROM typed_catalog WHERE song_id IS NOT NULL GROUP BY 1),
song_artist AS (SELECT song_id, min(artist_id) AS artist_id FROM fact_rows WHERE artist_id IS NOT NULL GROUP BY 1),
names AS (SELECT artist_id, min(artist_name) AS artist_name FROM typed_catalog WHERE artist_id IS NOT NULL
  GROUP BY 1)
SELECT r.rank, r.song_id, r.play_count, t.title, a.artist_id, n.artist_name
FROM ranked r LEFT JOIN titles t ON r.song_id = t.song_id LEFT JOIN song_artist a ON r.song_id = a.song_id
LEFT JOIN names n ON a.artist_id = n.artist_id"""

APPROX_DISTINCT_LISTENERS_SQL = _CTES + """
SELECT song_id, CAST(count(DISTINCT user_id) AS DOUBLE) AS listeners_estimate, count(*) AS plays
FROM fact_rows WHERE song_id IS NOT NULL AND user_id IS NOT NULL GROUP BY 1"""

HEAVY_HITTER_SONGS_SQL = _CTES + """
SELECT song_id, CAST(n AS DOUBLE) AS plays_estimate FROM (
  SELECT song_id, count(*) AS n, sum(count(*)) OVER () AS total FROM fact_rows
  WHERE song_id IS NOT NULL GROUP BY 1) WHERE n >= 0.01 * total"""
