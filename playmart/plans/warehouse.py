"""The stored warehouse: seven tables, their loads and the refresh jobs.

A :class:`Warehouse` owns one catalog database. Tables are Parquet tables
created from the specs in :mod:`playmart.schemas`:

- ``songs_staging``, ``songplays`` and ``songs`` are bucketed on ``song_id``
  (co-located, so joins between them need no shuffle) and sorted inside each
  bucket; the other sorted tables are range-partitioned and sorted on write.
- ``NOT NULL`` columns are checked in the write projection with
  ``raise_error``, because Parquet tables accept but ignore ``NOT NULL``;
  ``VARCHAR(n)`` columns are checked by Spark itself on insert.
- Appends never merge: loading the same input twice doubles every table, and
  fact IDs continue after the stored maximum.

Loads of the staging tables type every value and record the values that fail
in ``load_errors`` before anything is written; a strict load then refuses the
whole input, a quarantining load writes the good records and sets the bad
ones aside.

A full refresh records each committed step in ``load_steps``. Resuming a run
skips committed steps and rewrites the table of an uncommitted step from
scratch, so a run stopped at any point finishes as if it had never stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import schemas as S
from playmart.operators import constraints, staging, star
from playmart.plans.reports import count_changes, snapshot_counts, table_counts
from playmart.session import reliable_checkpoint
from playmart.sources import json_folders, json_load

STEP_LOG = "load_steps"

# The steps of a full refresh, in order.
REFRESH_STEPS = ("reset", "stage_events", "stage_songs", "songplays", "users", "songs", "artists", "time")


class LoadReport:
    """The outcome of one raw load: its load time and the parsed records."""

    def __init__(self, load_time: dt.datetime, parsed: DataFrame, keys: list[str], columns):
        self.load_time = load_time
        self.parsed = parsed
        self.keys = keys
        self.columns = columns

    def good(self) -> DataFrame:
        """Records loaded: key columns plus the typed staging columns."""
        return json_load.good_records(self.parsed, self.columns, self.keys)

    def faulty(self) -> DataFrame:
        """Records with an error, with the line of the file that they stand on."""
        found = self.parsed.where(F.size("errors") > 0)
        return json_folders.with_line_numbers(found, self.parsed) if "row_at" in self.parsed.columns else found

    def errors(self) -> DataFrame:
        """One row per error, for ``load_errors``."""
        return json_load.record_errors(self.faulty(), self.keys)


class LoadError(RuntimeError):
    """A strict load found values that cannot be loaded; see ``load_errors``."""

    def __init__(self, table: str, load_time: dt.datetime, count: int, report: LoadReport | None = None):
        super().__init__(f"{count} load errors for {table} at {load_time.isoformat()}; see load_errors")
        self.table = table
        self.load_time = load_time
        self.count = count
        self.report = report


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _ntz(value: dt.datetime):
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


# Bucket count of the song_id-bucketed tables unless a warehouse sets its own;
# size it so one bucket of the fact stays a comfortable task at the data's scale.
DEFAULT_BUCKETS = 32
FILES_PER_BUCKET = 8
# Users to erase whose IDs every task can hold.
SENT_USERS = 5_000_000


class Warehouse:
    """Tables of one database, with the loads and builds that fill them."""

    def __init__(self, spark: SparkSession, database: str, buckets: int = DEFAULT_BUCKETS,
                 location: str | None = None):
        self.spark = spark
        self.database = database
        self.buckets = buckets
        self.location = location

    # ----------------------------------------------------------------- tables
    def table_name(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.table_name(name))

    def _create(self, spec: S.TableSpec) -> None:
        clauses = ""
        if spec.bucket_key:
            sort = f" SORTED BY ({spec.sort_key})" if spec.sort_key else ""
            clauses = f" CLUSTERED BY ({spec.bucket_key}){sort} INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(spec.name)} ({spec.table_ddl}) USING parquet{clauses}"
        )

    def create_database(self) -> None:
        where = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")
        for spec in S.SIDE_TABLES:
            self._create(spec)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(STEP_LOG)} "
            "(run_id STRING, step STRING, committed_at TIMESTAMP_NTZ) USING parquet"
        )

    def create(self) -> None:
        """Create the seven tables, leaving existing ones alone."""
        self.create_database()
        for spec in S.ALL_TABLES:
            self._create(spec)

    def drop(self) -> None:
        """Drop the seven tables if they exist."""
        for spec in S.ALL_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(spec.name)}")

    def reset(self) -> None:
        """Drop and recreate the seven tables, leaving them empty."""
        self.create_database()
        self.drop()
        self.create()

    # ------------------------------------------------------------------ writes
    def _checked(self, spec: S.TableSpec, df: DataFrame) -> DataFrame:
        cols = []
        for name in spec.columns:
            col = F.col(name).cast(spec.type_of(name))
            if name in spec.not_null:
                message = f"NULL in NOT NULL column {spec.name}.{name}"
                col = F.when(col.isNull(), F.raise_error(F.lit(message))).otherwise(col)
            cols.append(col.alias(name))
        return df.select(*cols)

    def append(self, name: str, df: DataFrame, overwrite: bool = False) -> None:
        """Insert rows into a table by column position, checking its write rules.

        The fact, by far the largest bucketed table, is not moved: its rows come in
        stretches of IDs, and at most as many tasks as there are buckets write
        what they hold, one file for each bucket. Of the other bucketed tables,
        the rows of a bucket are brought to at most ``FILES_PER_BUCKET`` tasks,
        spread by their content: each writes one file, and a hot key is shared
        by all of its bucket's tasks. Other sorted
        tables are range-partitioned on the sort key (range count sized by
        adaptive execution) and sorted within partitions, which keeps their
        files ordered and their sizes balanced.
        """
        spec = S.SPECS[name]
        out = self._checked(spec, df)
        if spec is S.SONGPLAYS:
            out = out.coalesce(self.buckets)
        elif spec.bucket_key is not None:
            bucket = F.pmod(F.hash(spec.bucket_key), F.lit(self.buckets))
            out = out.repartition(bucket, F.pmod(F.xxhash64(*spec.columns), F.lit(FILES_PER_BUCKET)))
        elif spec.sort_key is not None:
            key = F.col(spec.sort_key).asc_nulls_first()
            out = out.repartitionByRange(key).sortWithinPartitions(key)
        out.write.insertInto(self.table_name(name), overwrite=overwrite)

    def max_songplay_id(self) -> int:
        value = self.table("songplays").agg(F.max("songplay_id")).first()[0]
        return -1 if value is None else int(value)

    # ------------------------------------------------------------- load errors
    def _record_errors(self, table: str, errors: DataFrame, load_time: dt.datetime) -> int:
        cols = {c: F.col(c) if c in errors.columns else F.lit(None) for c in S.LOAD_ERRORS.columns}
        cols["load_time"] = _ntz(load_time)
        cols["table_name"] = F.lit(table)
        self.append("load_errors", errors.select(*[v.alias(k) for k, v in cols.items()]))
        return self.errors_of(table, load_time).count()

    def errors_of(self, table: str, load_time: dt.datetime) -> DataFrame:
        return self.table("load_errors").where(
            (F.col("load_time") == _ntz(load_time)) & (F.col("table_name") == table)
        )

    # ----------------------------------------------------------------- staging
    def stage_events(self, events: DataFrame, overwrite: bool = False) -> dt.datetime:
        """Append the decoded log to ``events_staging``; refuse it if any value fails typing."""
        load_time = _now()
        failures = staging.event_typing_failures(events)
        count = self._record_errors("events_staging", failures, load_time)
        if count:
            raise LoadError("events_staging", load_time, count)
        self.append("events_staging", staging.typed_events(events), overwrite)
        return load_time

    def stage_songs(self, catalog: DataFrame, overwrite: bool = False) -> None:
        """Append the decoded catalog to ``songs_staging``."""
        self.append("songs_staging", staging.typed_songs(catalog), overwrite)

    def load_log_json(self, lines: DataFrame, mapping: DataFrame, strict: bool = True) -> "LoadReport":
        """Load raw log lines through the path mapping.

        Strict: all errors go to ``load_errors`` and any error refuses the
        load. Otherwise bad lines go to ``events_quarantine`` with their
        reasons and the good lines are appended.
        """
        paths = json_load.read_path_mapping(mapping)
        parsed = json_load.parse_log_lines(lines, paths)
        return self._load_parsed("events_staging", "events_quarantine", parsed, S.LOG_COLUMNS,
                                 ["file_path", "line_no"], strict)

    def load_song_json(self, files: DataFrame, strict: bool = True, keys: list[str] | None = None) -> "LoadReport":
        """Load raw catalog files by field name, strictly or with quarantine.

        ``keys`` are the columns that name a record, ``file_path`` among them.
        """
        parsed = json_load.parse_song_files(files)
        return self._load_parsed("songs_staging", "songs_quarantine", parsed, S.SONG_COLUMNS,
                                 keys or ["file_path"], strict)

    def _load_parsed(self, table: str, quarantine: str, parsed: DataFrame, columns, keys, strict: bool):
        """Parse once, then derive errors and good rows from the materialised parse.

        The parse is checkpointed because the error check and the write are
        two jobs, and because Catalyst would otherwise inline the parsed
        columns into each pushed-down filter and parse every record again.
        """
        load_time = _now()
        parsed = reliable_checkpoint(parsed)
        report = LoadReport(load_time, parsed, keys, columns)
        if strict:
            count = self._record_errors(table, report.errors(), load_time)
            if count:
                raise LoadError(table, load_time, count, report)
        else:
            bad = json_load.bad_records(report.faulty(), keys).withColumn("load_time", _ntz(load_time))
            self.append(quarantine, bad)
        self.append(table, report.good().select(*columns))
        return report

    # ------------------------------------------------------------------ builds
    def _events(self, events: DataFrame | None) -> DataFrame:
        return self.table("events_staging") if events is None else events

    def _catalog(self, catalog: DataFrame | None) -> DataFrame:
        return self.table("songs_staging") if catalog is None else catalog

    def _sound(self, name: str, rows: DataFrame, set_aside: bool) -> DataFrame:
        """The rows to write; with ``set_aside``, those that break a write rule go to ``star_quarantine``."""
        if not set_aside:
            return rows
        rows = reliable_checkpoint(rows.withColumn("_broken", constraints.broken_rules(name)))
        values = [c for c in rows.columns if c != "_broken"]
        self.append("star_quarantine", rows.where(F.size("_broken") > 0).select(
            _ntz(_now()).alias("load_time"), F.lit(name).alias("table_name"), F.col("_broken").alias("rules"),
            F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("row_json")))
        return rows.where(F.size("_broken") == 0).drop("_broken")

    def build_songplays(self, overwrite: bool = False, events: DataFrame | None = None,
                        catalog: DataFrame | None = None, set_aside: bool = False) -> None:
        """Append the play fact, numbering it after the stored maximum ID.

        ``events`` and ``catalog`` default to the staging tables; any frames
        in the staging schemas can be given instead.
        """
        start = 0 if overwrite else self.max_songplay_id() + 1
        events, catalog = self._events(events), self._catalog(catalog)
        if set_aside:
            rows = star.number_songplays(self._sound("songplays", star.songplay_rows(events, catalog), set_aside), start)
        else:
            rows = star.songplays(events, catalog, start)
        self.append("songplays", rows, overwrite)

    def build_users(self, overwrite: bool = False, events: DataFrame | None = None, set_aside: bool = False) -> None:
        self.append("users", self._sound("users", star.users(self._events(events)), set_aside), overwrite)

    def build_songs(self, overwrite: bool = False, catalog: DataFrame | None = None, set_aside: bool = False) -> None:
        self.append("songs", self._sound("songs", star.songs(self._catalog(catalog)), set_aside), overwrite)

    def build_artists(self, overwrite: bool = False, catalog: DataFrame | None = None, set_aside: bool = False) -> None:
        self.append("artists", self._sound("artists", star.artists(self._catalog(catalog)), set_aside), overwrite)

    def build_time(self, overwrite: bool = False) -> None:
        """The time dimension, read from the stored fact table."""
        self.append("time", star.time(self.table("songplays")), overwrite)

    def append_log(self, events: DataFrame) -> int:
        """Stage newly arrived decoded log rows and append their star rows.

        The new plays are matched against the stored ``songs_staging``; fact
        IDs continue after the stored maximum, users and time rows of the new
        rows are appended, none of them de-duplicated against earlier loads.
        Songs and artists staged since the last build are appended too.
        Returns the first new fact ID.
        """
        self.stage_events(events)
        typed = staging.typed_events(events)
        first = self.max_songplay_id() + 1
        self.build_songplays(events=typed)
        self.build_users(events=typed)
        catalog = self.table("songs_staging")
        self.append("songs", star.songs(catalog).subtract(self.table("songs")))
        self.append("artists", star.artists(catalog).subtract(self.table("artists")))
        self.append("time", star.time(self.table("songplays").where(F.col("songplay_id") >= first)))
        return first

    def append_late_plays(self, rows: DataFrame) -> int:
        """Append fact rows found after the build, and the start times that ``time`` lacks; returns the first new ID."""
        first = self.max_songplay_id() + 1
        self.append("songplays", star.number_songplays(rows.select(*star.FACT_COLUMNS), first))
        times = star.time(self.table("songplays").where(F.col("songplay_id") >= first))
        self.append("time", times.join(self.table("time").select("start_time"), "start_time", "left_anti"))
        return first

    def _replace_rows(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite a table as ``change`` of its rows, in its layout.

        The old table steps aside under another name until the new one is
        whole, so that :meth:`undo_rewrites` can bring it back.
        """
        old = f"{name}_rewrite"
        self.spark.sql(f"ALTER TABLE {self.table_name(name)} RENAME TO {self.table_name(old)}")
        self._create(S.SPECS[name])
        self.append(name, change(self.table(old)), overwrite=True)
        self.spark.sql(f"DROP TABLE {self.table_name(old)}")

    def undo_rewrites(self) -> list[str]:
        """Bring back the tables that a stopped run was rewriting, and name them."""
        left = [t.name for t in S.ALL_TABLES if self.spark.catalog.tableExists(self.table_name(f"{t.name}_rewrite"))]
        for name in left:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(name)}")
            self.spark.sql(f"ALTER TABLE {self.table_name(f'{name}_rewrite')} RENAME TO {self.table_name(name)}")
        return left

    def erase_users(self, user_ids: DataFrame) -> DataFrame:
        """Erase users (column ``user_id``) from every table that names them.

        Start times that only their plays had leave ``time``. Returns
        (table_name, rows_before, rows_removed, rows_after) of the seven
        tables; raises if a row of an erased user is left. If a run stops
        half-way, the next one first restores what that was rewriting.
        """
        self.undo_rewrites()
        ids = reliable_checkpoint(user_ids.select("user_id").where("user_id IS NOT NULL").distinct())
        if ids.count() <= SENT_USERS:
            ids = F.broadcast(ids)  # Spark expects more of them, and would move every table to find their rows
        before = snapshot_counts(self.spark, {t.name: self.table(t.name) for t in S.ALL_TABLES})
        owners = {"events_staging": "userId", "songplays": "user_id", "users": "user_id"}
        for name, column in owners.items():
            erased = ids.select(F.col("user_id").alias("_erased"))
            self._replace_rows(name, lambda rows: rows.join(erased, F.col(column) == F.col("_erased"), "left_anti"))
        played = self.table("songplays").select("start_time").distinct()
        self._replace_rows("time", lambda rows: rows.join(played, "start_time", "left_semi"))
        for name, column in owners.items():
            rows = self.table(name)
            if not rows.join(ids, rows[column] == ids["user_id"], "left_semi").isEmpty():
                raise RuntimeError(f"{name} still holds rows of erased users")
        return count_changes(before, self.counts()).select(
            "table_name", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after")

    def layout(self) -> DataFrame:
        """Bucket and sort columns, bucket count and file count of each table."""
        rows = []
        for spec in S.ALL_TABLES:
            info = {r["col_name"]: r["data_type"]
                    for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(spec.name)}").collect()}
            files = len(self.table(spec.name).inputFiles())
            buckets = info.get("Num Buckets")
            rows.append((spec.name, info.get("Bucket Columns"), info.get("Sort Columns"),
                         int(buckets) if buckets else None, files))
        return self.spark.createDataFrame(
            rows, "table_name string, bucket_columns string, sort_columns string, num_buckets int, files int")

    def stage(self, events: DataFrame, catalog: DataFrame) -> None:
        """Append the log, then the catalog, to staging."""
        self.stage_events(events)
        self.stage_songs(catalog)

    def build(self, set_aside: bool = False) -> None:
        """Append songplays, users, songs, artists and time, in that order.

        A row that breaks a write rule fails the build, or goes to
        ``star_quarantine`` with ``set_aside``.
        """
        self.build_songplays(set_aside=set_aside)
        self.build_users(set_aside=set_aside)
        self.build_songs(set_aside=set_aside)
        self.build_artists(set_aside=set_aside)
        self.build_time()

    def load(self, events: DataFrame, catalog: DataFrame) -> None:
        """Stage both inputs and build the star, appending to what is stored."""
        self.stage(events, catalog)
        self.build()

    def load_folders(self, logs: str, mapping: str, catalog_lines: str | None = None, catalog_files: str | None = None) -> None:
        """Load folders of raw JSON and build the star, setting bad records and rows aside.

        ``logs`` and ``catalog_lines`` hold one record a line, ``catalog_files``
        one a file; ``mapping`` is the log's mapping file.
        """
        self.load_log_json(json_folders.log_records(self.spark, logs), json_folders.mapping_file(self.spark, mapping), strict=False)
        for folder, whole_files in ((catalog_lines, False), (catalog_files, True)):
            if folder:
                self.load_song_json(json_folders.json_records(self.spark, folder, whole_files), strict=False)
        self.build(set_aside=True)

    # ------------------------------------------------------------ full refresh
    def committed_steps(self, run_id: str) -> set[str]:
        rows = self.table(STEP_LOG).where(F.col("run_id") == run_id).select("step").distinct().collect()
        return {r["step"] for r in rows}

    def _commit(self, run_id: str, step: str) -> None:
        row = self.spark.createDataFrame([(run_id, step)], "run_id string, step string")
        self.append_step(row.withColumn("committed_at", _ntz(_now())))

    def append_step(self, rows: DataFrame) -> None:
        rows.select("run_id", "step", "committed_at").write.insertInto(self.table_name(STEP_LOG))

    def full_refresh(self, events: DataFrame, catalog: DataFrame, run_id: str | None = None,
                     stop_after: str | None = None) -> str:
        """Reset, stage both inputs and build the star; resumable by ``run_id``.

        Every step after the reset overwrites its table, so a step redone
        after a stop starts from scratch. ``stop_after`` ends the run after
        the named step, leaving the rest for a later call with the same run ID.
        """
        self.create_database()
        run_id = run_id or uuid.uuid4().hex
        done = self.committed_steps(run_id)
        actions = {
            "reset": self.reset,
            "stage_events": lambda: self.stage_events(events, overwrite=True),
            "stage_songs": lambda: self.stage_songs(catalog, overwrite=True),
            "songplays": lambda: self.build_songplays(overwrite=True),
            "users": lambda: self.build_users(overwrite=True),
            "songs": lambda: self.build_songs(overwrite=True),
            "artists": lambda: self.build_artists(overwrite=True),
            "time": lambda: self.build_time(overwrite=True),
        }
        for step in REFRESH_STEPS:
            if step not in done:
                actions[step]()
                self._commit(run_id, step)
            if step == stop_after:
                break
        return run_id

    # ----------------------------------------------------------------- reports
    def counts(self, tables: tuple[S.TableSpec, ...] = S.ALL_TABLES) -> DataFrame:
        """(table_name, row_count) of the given tables, one row each."""
        return table_counts({spec.name: self.table(spec.name) for spec in tables})
