"""The star tables kept up to date while log events and catalog files stream in.

A play and its song may arrive in any order and any time apart, so every play waits
for songs to come, and every song for plays. They wait in a stored table, not in the
executors' memory: each micro-batch joins its plays with all songs so far and its new
songs with all earlier plays, and drops the matches that the fact already holds. A
hot song's plays are spread over several join keys, each with a copy of the song, so
that no task holds them all.

Each micro-batch writes a table partition named after its batch ID and replaces
it if the batch is replayed after a failure. Fact IDs continue after the rows of
earlier batches in a fixed order, so a replay gives each row the same ID again.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart import schemas as S
from playmart.operators import constraints, staging, star
from playmart.session import reliable_checkpoint
from playmart.sources import json_load

FILES_SCHEMA = "file_path string, content string"
#: Join keys over which the plays of one song are spread.
SPREAD = 8
#: What a play and a song keep while they wait for each other.
PLAY_FIELDS = {"artist": "STRING", "song": "STRING", "ts": "BIGINT", "userId": "INT", "level": "STRING", "sessionId": "INT", "location": "STRING", "userAgent": "STRING"}
SONG_FIELDS = {"artist_name": "STRING", "title": "STRING", "song_id": "STRING", "artist_id": "STRING"}


def read_catalog_landing(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Raw catalog files (file_path, content) landing in ``landing``, as a stream."""
    reader = spark.readStream.schema(FILES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def create_tables(spark: SparkSession, database: str) -> None:
    """The five star tables, each with one for the rows it refused, that of unreadable files, and the plays and songs that wait; all partitioned by micro-batch.

    Queries run side by side, and no two of them may write into one table at a time.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    tables = {spec.name: spec.ddl for spec in S.STAR_TABLES}
    tables |= {f"refused_{spec.name}": "rules ARRAY<STRING>, row_json STRING" for spec in S.STAR_TABLES}
    tables["songs_quarantine"] = "file_path STRING, raw_record STRING, reasons ARRAY<STRING>"
    tables["waiting"] = ", ".join(f"{kind} STRUCT<{', '.join(map(': '.join, fields.items()))}>" for kind, fields in (("play", PLAY_FIELDS), ("song", SONG_FIELDS)))
    for name, columns in tables.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id)")


def stored(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The rows that finished batches have written to a star table."""
    return spark.table(f"`{database}`.`{name}`").select(*S.SPECS[name].columns)


def refused(spark: SparkSession, database: str) -> DataFrame:
    """The rows that broke a write rule of a star table: table_name, rules, row_json."""
    parts = [spark.table(f"`{database}`.`refused_{spec.name}`").select(F.lit(spec.name).alias("table_name"), "rules", "row_json") for spec in S.STAR_TABLES]
    return reduce(DataFrame.union, parts)


def arrivals(events: DataFrame, files: DataFrame) -> DataFrame:
    """Streamed plays and streamed songs that can be matched, as one stream: ``play`` or ``song``, the other NULL."""
    plays = star.plays(staging.typed_events(events)).where("artist IS NOT NULL AND song IS NOT NULL")
    songs = json_load.good_records(json_load.parse_song_files(files), S.SONG_COLUMNS, ["file_path"]).where("artist_name IS NOT NULL AND title IS NOT NULL")
    return plays.select(F.struct(*PLAY_FIELDS).alias("play")).unionByName(songs.select(F.struct(*SONG_FIELDS).alias("song")), allowMissingColumns=True)


def matches(plays: DataFrame, songs: DataFrame, spread: int = SPREAD) -> DataFrame:
    """Every match of a play and a song, as a row of the fact without its ID."""
    plays = plays.withColumn("part", F.pmod(F.xxhash64("ts", "userId", "sessionId"), F.lit(spread)).cast("int"))
    songs = songs.withColumn("song_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return plays.join(songs, F.expr("artist = artist_name AND song = title AND part = song_part")).select(*star.fact_columns())


class BatchWriter:
    """Stores what micro-batches bring; storing a batch again replaces its rows."""

    def __init__(self, database: str, spread: int = SPREAD):
        self.database = database
        self.spread = spread

    def _replace(self, name: str, rows: DataFrame, batch_id: int) -> None:
        rows.sparkSession.sql(f"INSERT OVERWRITE `{self.database}`.`{name}` PARTITION (batch_id = {batch_id}) SELECT * FROM {{rows}}", rows=rows)

    def _earlier(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        return rows.sparkSession.table(f"`{self.database}`.`{name}`").where(F.col("batch_id") < batch_id)

    def _sound(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """The rows that keep the table's write rules; the others are kept as refused."""
        broken = constraints.broken_rules(name)
        refused_rows = rows.where(F.size(broken) > 0).select(broken.alias("rules"), F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}).alias("row_json"))
        self._replace(f"refused_{name}", refused_rows, batch_id)
        return rows.where(F.size(broken) == 0)

    def add_new(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Store those distinct rows that no earlier batch has stored.

        The stored table is only searched for the batch's rows, which are few,
        so it is scanned but not moved.
        """
        rows = reliable_checkpoint(rows.select(*S.SPECS[name].columns).distinct())
        same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in rows.columns])
        known = self._earlier(rows, name, batch_id).select(*rows.columns).alias("old").join(rows.alias("new"), same, "left_semi")
        # A table cannot be overwritten by a query that reads it.
        new = reliable_checkpoint(rows.subtract(known))
        self._replace(name, self._sound(name, new, batch_id), batch_id)

    def match(self, arrived: DataFrame, batch_id: int) -> None:
        """Let new plays and songs wait for later ones, and store the fact rows that they bring about."""
        self._replace("waiting", arrived, batch_id)
        waiting = arrived.sparkSession.table(f"`{self.database}`.waiting")
        earlier, now = waiting.where(F.col("batch_id") < batch_id), waiting.where(F.col("batch_id") == batch_id)
        plays, old_plays = (rows.where("play IS NOT NULL").select("play.*") for rows in (now, earlier))
        songs, old_songs = (rows.where("song IS NOT NULL").select("song.*").distinct() for rows in (now, earlier))
        new_songs = reliable_checkpoint(songs.subtract(old_songs))
        found = matches(plays, old_songs.union(new_songs), self.spread)
        if not new_songs.isEmpty():
            found = found.union(matches(old_plays, new_songs, self.spread))
        self.facts(found, batch_id)

    def facts(self, rows: DataFrame, batch_id: int) -> None:
        """Number and store those distinct fact rows that no earlier batch has stored or refused, and the start times that they bring."""
        earlier = self._earlier(rows, "songplays", batch_id).select(*star.FACT_COLUMNS)
        refused_rows = self._earlier(rows, "refused_songplays", batch_id).select(F.from_json("row_json", earlier.schema).alias("row")).select("row.*")
        rows = reliable_checkpoint(rows.select(*star.FACT_COLUMNS).subtract(earlier.union(refused_rows)))
        sound = self._sound("songplays", rows, batch_id)
        self._replace("songplays", star.number_songplays(sound, earlier.count()).select(*S.SONGPLAYS.columns), batch_id)
        self.add_new("time", star.time(sound), batch_id)

    def users(self, events: DataFrame, batch_id: int) -> None:
        self.add_new("users", star.users(staging.typed_events(events)), batch_id)

    def catalog(self, files: DataFrame, batch_id: int) -> None:
        """Store new songs and artists, and set unreadable files aside."""
        parsed = json_load.parse_song_files(files).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._replace("songs_quarantine", json_load.bad_records(parsed, ["file_path"]), batch_id)
            good = json_load.good_records(parsed, S.SONG_COLUMNS, ["file_path"])
            self.add_new("songs", star.songs(good), batch_id)
            self.add_new("artists", star.artists(good), batch_id)
        finally:
            parsed.unpersist()


def start(events: DataFrame, files: DataFrame, database: str, checkpoint: str, spread: int = SPREAD) -> list[StreamingQuery]:
    """Start the queries that bring what has landed into the star tables of ``database``.

    ``events`` are decoded log rows, ``files`` raw catalog files (file_path,
    content). Started again with the same ``checkpoint``, they go on where they
    stopped. ``spread`` is the number of join keys for the plays of one song.
    """
    create_tables(events.sparkSession, database)
    writer = BatchWriter(database, spread)
    work = {"facts": (arrivals(events, files), writer.match), "users": (events, writer.users), "catalog": (files, writer.catalog)}
    return [
        rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
        for name, (rows, write) in work.items()
    ]
