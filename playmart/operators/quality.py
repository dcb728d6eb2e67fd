"""Data-quality reports over the raw inputs: matching, conflicts, lateness,
duplicates, schema drift, profile conflicts and key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import timeparts, typing as ty
from playmart.functions.text import row_digest
from playmart.operators.activity import with_date
from playmart.operators.star import plays
from playmart.sources.json_load import parse_record

LOG_DAY = r"(\d{4}-\d{2}-\d{2})"


def _count() -> F.Column:
    return F.count(F.lit(1))


def catalog_keys(catalog: DataFrame) -> DataFrame:
    """Distinct (artist_name, title) match keys of the catalog, nulls excluded."""
    return catalog.select("artist_name", "title").where(
        F.col("artist_name").isNotNull() & F.col("title").isNotNull()).distinct()


def flag_matched(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays with ``matched``: whether some catalog row has the same artist and title.

    Joins against the distinct keys, so a play counts once however many
    catalog rows share its key.
    """
    keys = catalog_keys(catalog).withColumn("_m", F.lit(True))
    p = plays(events)
    joined = p.join(keys, (p["artist"] == keys["artist_name"]) & (p["song"] == keys["title"]), "left")
    return joined.withColumn("matched", F.coalesce(F.col("_m"), F.lit(False))).drop("artist_name", "title", "_m")


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(artist, song) pairs of plays with no exact catalog match, with plays and users."""
    keys = catalog_keys(catalog)
    p = plays(events)
    missing = p.join(keys, (p["artist"] == keys["artist_name"]) & (p["song"] == keys["title"]), "left_anti")
    return missing.groupBy("artist", "song").agg(
        _count().alias("plays"), F.count_distinct(ty.user_id(F.col("userId"))).alias("users"))


def match_rate_daily(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per date: plays, plays with an exact catalog match, and their share."""
    out = with_date(flag_matched(events, catalog)).groupBy("date").agg(
        _count().alias("plays"), F.count(F.when(F.col("matched"), 1)).alias("matched_plays"))
    return out.withColumn("match_rate", F.col("matched_plays") / F.col("plays"))


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Song IDs with more than one version (title, artist_id, year, duration)."""
    versions = catalog.where(F.col("song_id").isNotNull()).select(
        "song_id", "title", "artist_id", "year", "duration").distinct()
    return versions.groupBy("song_id").agg(
        _count().alias("versions"), F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
    ).where(F.col("versions") > 1)


def artist_variants(catalog: DataFrame) -> DataFrame:
    """Artist IDs whose name, location or coordinates differ between catalog rows."""
    rows = catalog.where(F.col("artist_id").isNotNull())
    variants = rows.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                           "artist_longitude").distinct()
    per = variants.groupBy("artist_id").agg(
        _count().alias("variants"), F.count_distinct("artist_name").alias("names"))
    songs = rows.groupBy("artist_id").agg(F.count_distinct("song_id").alias("songs"))
    return per.where(F.col("variants") > 1).join(songs, "artist_id")


def file_day(source_file: F.Column) -> F.Column:
    """The date written as YYYY-MM-DD in a log file's name."""
    return F.to_date(F.regexp_extract(source_file, LOG_DAY, 1))


def late_events_report(events: DataFrame) -> DataFrame:
    """Rows and users by lag: days from the event's date to its file's date."""
    lag = F.datediff(file_day(F.col("source_file")), timeparts.utc_date(F.col("ts")))
    return events.groupBy(lag.cast("int").alias("lag_days")).agg(
        _count().alias("rows"), F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("users"))


def duplicate_events_report(events: DataFrame) -> DataFrame:
    """Per date: all rows, distinct rows over every column, and the difference.

    Copies are counted by a digest of the row, so that no task holds whole rows.
    """
    copies = with_date(events).groupBy("date", row_digest(events).alias("_row")).agg(_count().alias("rows"))
    totals = copies.groupBy("date").agg(F.sum("rows").alias("rows"), _count().alias("distinct_rows"))
    return totals.withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per event, keeping the copy with the smallest source_file."""
    keys = [c for c in events.columns if c != "source_file"]
    return events.groupBy(*keys).agg(F.min("source_file").alias("source_file")).select(*events.columns)


def user_profile_conflicts(events: DataFrame) -> DataFrame:
    """User IDs with more than one (first name, last name, gender, registration)."""
    ue = events.withColumn("user_id", ty.user_id(F.col("userId"))).where(F.col("user_id").isNotNull())
    profiles = ue.select("user_id", "firstName", "lastName", "gender", "registration").distinct()
    per = profiles.groupBy("user_id").agg(_count().alias("profiles")).where(F.col("profiles") > 1)
    locations = ue.groupBy("user_id").agg(F.count_distinct("location").alias("locations"))
    return per.join(locations, "user_id")


def hot_key_report(events: DataFrame, k: int = 10) -> DataFrame:
    """The heaviest user IDs (all rows) and songs (plays) with their share of rows.

    Counting is a partial-then-final aggregate and the top ``k`` a bounded
    top-k; only each kind's total row count, one scalar, reaches the driver.
    """
    kinds = (
        ("user", events, F.col("userId")),
        ("song", plays(events), F.concat_ws(" - ", F.coalesce("artist", F.lit("")), F.coalesce("song", F.lit("")))),
    )
    out = None
    for kind, rows, key in kinds:
        counts = rows.groupBy(key.alias("key")).agg(_count().alias("rows"))
        total = rows.count()
        order = [F.desc("rows"), F.asc("key")]
        top = counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        frame = top.select(
            F.lit(kind).alias("kind"), F.col("rank").cast("int"), "key", "rows",
            (F.col("rows") / F.lit(total if total else None).cast("double")).alias("share"))
        out = frame if out is None else out.unionByName(frame)
    return out


def known_keys(paths: list[str]) -> list[str]:
    """Field names of ``$['name']`` or ``$.name`` mapping paths."""
    names = []
    for p in paths:
        if p.startswith("$['") and p.endswith("']"):
            names.append(p[3:-2])
        elif p.startswith("$."):
            names.append(p[2:])
    return names


def schema_drift_report(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Per JSON key, known or seen: records carrying it and records without it."""
    blank, well_formed, variant = parse_record(F.col("line"))
    records = lines.select(well_formed.alias("ok"), variant.alias("v")).where(F.col("ok"))
    keys = records.select(F.explode(F.map_keys(F.try_variant_get("v", "$", "map<string,variant>"))).alias("key_name"))
    present = keys.groupBy("key_name").agg(_count().alias("present_lines"))
    total = records.count()
    known = lines.sparkSession.createDataFrame([(k,) for k in known_keys(paths)], "key_name string")
    return (present.join(known.withColumn("known", F.lit(True)), "key_name", "full_outer")
            .select("key_name", F.coalesce("known", F.lit(False)).alias("known"),
                    F.coalesce("present_lines", F.lit(0)).cast("bigint").alias("present_lines"))
            .withColumn("absent_lines", (F.lit(total) - F.col("present_lines")).cast("bigint")))


def length_mismatch_plays(events: DataFrame, catalog: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per song_id: matched pairs, pairs whose length and duration disagree, largest gap."""
    p = plays(events).where(F.col("length").isNotNull()).select("artist", "song", "length")
    c = catalog.select("artist_name", "title", "song_id", "duration")
    pairs = p.join(c, (p["artist"] == c["artist_name"]) & (p["song"] == c["title"]))
    diff = F.abs(F.col("length") - F.col("duration"))
    return pairs.groupBy("song_id").agg(
        _count().alias("pairs"),
        F.count(F.when(F.col("duration").isNull() | (diff > tolerance), 1)).alias("mismatched"),
        F.max(diff).alias("max_diff"))



# Reference SQL (DuckDB dialect) over ``listen_events`` and ``song_catalog``.
_UID = "TRY_CAST(NULLIF(regexp_replace(userId, '^\\s+|\\s+$', '', 'g'), '') AS INTEGER)"
_DATE = "CAST(make_timestamp(ts * 1000) AS DATE)"
_KEYS = "(SELECT DISTINCT artist_name, title FROM song_catalog WHERE artist_name IS NOT NULL AND title IS NOT NULL)"

UNMATCHED_PLAYS_SQL = f"""
SELECT artist, song, count(*) AS plays, count(DISTINCT {_UID}) AS users
FROM listen_events e WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM {_KEYS} k WHERE k.artist_name = e.artist AND k.title = e.song)
GROUP BY 1, 2"""

MATCH_RATE_DAILY_SQL = f"""
SELECT date, count(*) AS plays, count(*) FILTER (WHERE m) AS matched_plays,
  count(*) FILTER (WHERE m) / count(*) AS match_rate
FROM (SELECT {_DATE} AS date, EXISTS (SELECT 1 FROM {_KEYS} k WHERE k.artist_name = e.artist
        AND k.title = e.song) AS m FROM listen_events e WHERE page = 'NextSong')
GROUP BY 1"""

CATALOG_CONFLICTS_SQL = """
SELECT song_id, count(*) AS versions, min(duration) AS min_duration, max(duration) AS max_duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog WHERE song_id IS NOT NULL)
GROUP BY 1 HAVING count(*) > 1"""

ARTIST_VARIANTS_SQL = """
SELECT v.artist_id, v.variants, v.names, s.songs FROM
 (SELECT artist_id, count(*) AS variants, count(DISTINCT artist_name) AS names FROM
   (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalog
    WHERE artist_id IS NOT NULL) GROUP BY 1 HAVING count(*) > 1) v
 JOIN (SELECT artist_id, count(DISTINCT song_id) AS songs FROM song_catalog GROUP BY 1) s USING (artist_id)"""

LATE_EVENTS_REPORT_SQL = f"""
SELECT CAST(CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) - {_DATE} AS INTEGER)
  AS lag_days, count(*) AS rows, count(DISTINCT NULLIF(userId, '')) AS users
FROM listen_events GROUP BY 1"""

DUPLICATE_EVENTS_REPORT_SQL = f"""
SELECT a.date, a.rows, b.distinct_rows, a.rows - b.distinct_rows AS duplicate_rows
FROM (SELECT {_DATE} AS date, count(*) AS rows FROM listen_events GROUP BY 1) a
JOIN (SELECT {_DATE} AS date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listen_events) GROUP BY 1) b
USING (date)"""

DEDUP_EVENTS_SQL = """
SELECT * EXCLUDE (source_file), min(source_file) AS source_file FROM listen_events
GROUP BY ALL"""

USER_PROFILE_CONFLICTS_SQL = f"""
WITH u AS (SELECT *, {_UID} AS user_id FROM listen_events WHERE {_UID} IS NOT NULL)
SELECT p.user_id, p.profiles, l.locations FROM
 (SELECT user_id, count(*) AS profiles FROM (SELECT DISTINCT user_id, firstName, lastName, gender, registration
   FROM u) GROUP BY 1 HAVING count(*) > 1) p
 JOIN (SELECT user_id, count(DISTINCT location) AS locations FROM u GROUP BY 1) l USING (user_id)"""

HOT_KEY_REPORT_SQL = """
WITH k AS (
  SELECT 'user' AS kind, userId AS key, count(*) AS rows, sum(count(*)) OVER () AS total FROM listen_events
  GROUP BY userId
  UNION ALL
  SELECT 'song', concat_ws(' - ', coalesce(artist, ''), coalesce(song, '')), count(*), sum(count(*)) OVER ()
  FROM listen_events WHERE page = 'NextSong' GROUP BY 2)
SELECT kind, CAST(rank AS INTEGER) AS rank, key, rows, share FROM (
  SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY rows DESC, key) AS rank, key, rows,
    rows / total AS share FROM k) WHERE rank <= 10"""

LENGTH_MISMATCH_PLAYS_SQL = """
SELECT c.song_id, count(*) AS pairs,
  count(*) FILTER (WHERE c.duration IS NULL OR abs(e.length - c.duration) > 1.0) AS mismatched,
  max(abs(e.length - c.duration)) AS max_diff
FROM listen_events e JOIN song_catalog c ON e.artist = c.artist_name AND e.song = c.title
WHERE e.page = 'NextSong' AND e.length IS NOT NULL GROUP BY 1"""
