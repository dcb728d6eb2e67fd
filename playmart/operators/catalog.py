"""A one-row-per-song table merged from catalog batches.

Each batch offers candidate rows (song_id, title, artist_id, year, duration)
from one source. For every song the winner is chosen by a maximum over
(source priority, duration, year, title, artist_id), NULLs lowest, so newer
files beat the original catalog and merging is order-independent within a
priority. A merge is an update of matching songs and an insert of new ones,
computed as a grouped maximum over the current table and the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalise_key
from playmart.functions.typing import truncate_decimal
from playmart.operators.components import connected_components

# Priority of each source: a higher one replaces a lower one.
SOURCE_PRIORITY = {"catalog": 0, "files": 1}
COLUMNS = ["song_id", "title", "artist_id", "year", "duration", "source"]
LATEST_SONGS_DDL = "song_id STRING, title STRING, artist_id STRING, year INT, duration DECIMAL(18,0), source STRING"


def song_candidates(rows: DataFrame, source: str) -> DataFrame:
    """Rows with a song ID, title and duration, tagged with their source."""
    return rows.select(
        "song_id", "title", "artist_id", "year",
        truncate_decimal(F.col("duration")).alias("duration"),
    ).where(F.col("song_id").isNotNull() & F.col("title").isNotNull() & F.col("duration").isNotNull()).withColumn(
        "source", F.lit(source))


def merge_songs(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge candidate rows into the song table: one row per song_id."""
    both = batch if current is None else current.select(*COLUMNS).unionByName(batch.select(*COLUMNS))
    priority = F.create_map(*[x for k, v in SOURCE_PRIORITY.items() for x in (F.lit(k), F.lit(v))])
    best = both.groupBy("song_id").agg(F.max(F.struct(
        priority[F.col("source")].alias("p"), "duration", "year", "title", "artist_id", "source")).alias("_b"))
    return best.select("song_id", "_b.title", "_b.artist_id", "_b.year", "_b.duration", "_b.source")


def artist_identity_groups(catalog: DataFrame) -> DataFrame:
    """Artist IDs that share a normalised name, directly or through others: artist_id, group_id, group_size.

    Every ID of a name is linked to the least one only, so a name that many
    IDs share gives one link each and not all pairs. ``group_id`` is the least
    ID of the group; an ID linked to no other is a group of its own.
    """
    ids = catalog.where(F.col("artist_id").isNotNull())
    spellings = ids.select("artist_name").distinct().select("artist_name", normalise_key(F.col("artist_name")).alias("_name"))
    named = ids.select("artist_id", "artist_name").distinct().join(spellings.where("_name != ''"), "artist_name").select("artist_id", "_name").distinct()
    least = named.groupBy("_name").agg(F.min("artist_id").alias("_least"))
    links = named.join(least, "_name").select("artist_id", "_least").distinct()
    groups = connected_components(links).withColumnsRenamed({"node": "artist_id", "component": "group_id"})
    members = ids.select("artist_id").distinct().join(groups, "artist_id", "left").select(
        "artist_id", F.coalesce("group_id", "artist_id").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("artist_id", "group_id", "group_size")
