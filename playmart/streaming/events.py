"""Streaming jobs over the decoded activity log.

- ``dedup``: drops repeated deliveries of an event (equal in every column but
  ``source_file``) with the state store's ``dropDuplicates`` and appends each
  event once to a Parquet sink, whose commit log makes the output
  exactly-once.
- ``plays_per_minute``: per one-minute event-time window, plays (events once)
  and distinct listeners, each an exact streaming count after its own
  de-duplication. No watermark is set, so no late row is ever dropped; the
  state holds the windows and the keys seen.
- ``trending``: counts per quarter hour and (artist, song). The sliding
  one-hour windows (every 15 minutes) and their top three are summed from four
  quarters when the result table is read, so the state holds each count once.
- ``sessions``: per-user session windows with a 30-minute inactivity gap;
  late events merge sessions exactly as a batch run over everything would.

Events are told apart by a digest of their columns, so that neither the state
nor the rows sent to it hold the columns that a job does not use.

Aggregations run in ``complete`` mode into a ``foreachBatch`` sink that
replaces the result table on every trigger, so a replayed trigger rewrites
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions import timeparts, typing as ty

LOG_SCHEMA = (
    "artist string, auth string, firstName string, gender string, itemInSession int, lastName string, "
    "length double, level string, location string, method string, page string, registration double, "
    "sessionId int, song string, status int, ts bigint, userAgent string, userId string, source_file string"
)
EVENT_COLUMNS = [c.split(" ")[0] for c in LOG_SCHEMA.split(", ") if not c.startswith("source_file")]
# Inactivity gap of a session: a gap of more than 30 minutes starts a new one, as events that lie just this far apart still share a window.
SESSION_GAP = "1800000 milliseconds"


def read_landing(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The decoded log files landing in ``landing``, as a stream."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("event_time", timeparts.millis_timestamp(F.col("ts")))


def _once(stream: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every event, once however often it was delivered."""
    values = [F.col(c) + F.lit(0.0) if kind == "double" else F.col(c) for c, kind in stream.select(EVENT_COLUMNS).dtypes]  # -0.0 is 0.0
    event = F.unhex(F.sha2(F.to_json(F.struct(*[v.alias(c) for v, c in zip(values, EVENT_COLUMNS)])), 256))
    return stream.select(event.alias("_event"), *columns).dropDuplicates(["_event"]).drop("_event")


def dedup(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append every event once to the Parquet folder ``sink``."""
    once = _once(stream, *stream.columns)
    return (once.writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _replace_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _complete(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.outputMode("complete").foreachBatch(_replace_table(path))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _plays(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("page") == "NextSong")


def plays_per_minute(stream: DataFrame, out: str, checkpoint: str) -> list[StreamingQuery]:
    """Start the two counting queries; their results land under ``out``."""
    plays = _plays(stream).withColumn(
        "window_start", timeparts.millis_timestamp(F.col("ts") - F.pmod(F.col("ts"), F.lit(60_000))))
    counted = _once(plays, "window_start").groupBy("window_start").agg(F.count(F.lit(1)).alias("plays"))
    listeners = plays.where(F.col("userId") != "").dropDuplicates(["window_start", "userId"]).groupBy(
        "window_start").agg(F.count(F.lit(1)).alias("listeners"))
    return [
        _complete(counted, f"{out}/plays", f"{checkpoint}/plays"),
        _complete(listeners, f"{out}/listeners", f"{checkpoint}/listeners"),
    ]


def plays_per_minute_result(spark: SparkSession, out: str) -> DataFrame:
    plays = spark.read.parquet(f"{out}/plays")
    listeners = spark.read.parquet(f"{out}/listeners")
    return plays.join(listeners, "window_start", "left").select(
        "window_start", "plays", F.coalesce("listeners", F.lit(0)).cast("bigint").alias("listeners"))


QUARTER_MS = 15 * 60 * 1000
WINDOWS_PER_PLAY = 4  # one-hour windows starting every quarter hour


def trending(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start the song counts per quarter hour, in epoch milliseconds so no time zone can shift them."""
    plays = _plays(stream).where(F.col("artist").isNotNull() & F.col("song").isNotNull()).withColumn(
        "quarter", F.col("ts") - F.pmod(F.col("ts"), F.lit(QUARTER_MS)))
    counts = _once(plays, "quarter", "artist", "song").groupBy("quarter", "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    return _complete(counts, out, checkpoint)


def trending_result(spark: SparkSession, out: str, k: int = 3) -> DataFrame:
    """Top ``k`` (artist, song) per one-hour window by plays, ties by artist then song.

    The four windows that hold a quarter start with it and with the three before it.
    """
    starts = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_PER_PLAY - 1)),
                         lambda n: F.col("quarter") - n.cast("long") * F.lit(QUARTER_MS))
    counts = spark.read.parquet(out).select(F.explode(starts).alias("_start"), "artist", "song", "plays").groupBy(
        "_start", "artist", "song").agg(F.sum("plays").alias("plays"))
    order = Window.partitionBy("_start").orderBy(F.desc("plays"), "artist", "song")
    return counts.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        timeparts.millis_timestamp(F.col("_start")).alias("window_start"), "rank", "artist", "song", "plays")


def sessions(stream: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Start per-user sessionisation with a 30-minute inactivity gap."""
    users = _event_time(stream.withColumn("user_id", ty.user_id(F.col("userId"))).where(
        F.col("user_id").isNotNull()))
    per = _once(users, "user_id", "event_time", "ts", "page").groupBy(
        "user_id", F.session_window("event_time", SESSION_GAP).alias("s")
    ).agg(
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"), F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
    ).select(
        "user_id", timeparts.millis_timestamp(F.col("_lo")).alias("session_start"),
        timeparts.millis_timestamp(F.col("_hi")).alias("session_end"), "events", "plays")
    return _complete(per, out, checkpoint)


def await_all(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish, raising any failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
