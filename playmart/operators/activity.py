"""User-activity analyses over the decoded activity log (``listen_events``).

Conventions shared by these analyses:

- *events once*: rows equal in every column except ``source_file`` are one
  event delivered twice and count once (``distinct`` with a partial
  aggregate, so copies collapse before the shuffle);
- *users*: rows whose ``userId``, typed as on staging, is not NULL;
- dates are UTC calendar dates of ``ts``; timestamps are zone-less and keep
  milliseconds.

Per-user orderings (sessions, level runs, upgrades, streaks) use the
skew-proof ordered scan of :mod:`playmart.operators.ordered`, never a window
partitioned by user. Everything else is grouping with partial aggregation.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import timeparts, typing as ty
from playmart.operators import ordered

PLAY = "NextSong"
GAP_MILLIS = 30 * 60 * 1000
DAY_MILLIS = 24 * 60 * 60 * 1000


def events_once(events: DataFrame) -> DataFrame:
    """One row per event: copies that differ only in ``source_file`` collapse."""
    return events.drop("source_file").distinct()


def user_events(events: DataFrame) -> DataFrame:
    """Rows with a valid user ID, as ``user_id`` int."""
    return events.withColumn("user_id", ty.user_id(F.col("userId"))).where(F.col("user_id").isNotNull())


def with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", timeparts.utc_date(F.col("ts")))


def months(events: DataFrame) -> list[DataFrame]:
    """The events month by month (UTC, by ``ts``), in time order; each is a range filter that reaches the scan."""
    starts = [r["m"] for r in events.select(F.trunc(_ms("ts").cast("date"), "month").alias("m")).distinct().orderBy("m").collect()]
    parts = []
    for start in starts:
        end = dt.date(start.year + start.month // 12, start.month % 12 + 1, 1)
        low, high = ((day - dt.date(1970, 1, 1)).days * DAY_MILLIS for day in (start, end))
        parts.append(events.where((F.col("ts") >= low) & (F.col("ts") < high)))
    return parts


def _is_play() -> F.Column:
    return F.col("page") == PLAY


def _ms(col: str) -> F.Column:
    return timeparts.millis_timestamp(F.col(col))


def _ms_max(col: str) -> F.Column:
    return timeparts.millis_timestamp(F.max(col))


# ---------------------------------------------------------------- daily counts
def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC date: distinct active users and distinct listeners (users with a play)."""
    return with_date(user_events(events)).groupBy("date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(_is_play(), F.col("user_id"))).alias("listeners"),
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Per UTC year and month: distinct active users and distinct users seen at level paid."""
    ts = _ms("ts")
    return user_events(events).groupBy(F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_users"),
    )


def level_share_daily(events: DataFrame) -> DataFrame:
    """Per date: plays at level free and paid, and the paid share."""
    plays = with_date(events_once(events).where(_is_play()))
    out = plays.groupBy("date").agg(
        F.count(F.when(F.col("level") == "free", 1)).alias("free_plays"),
        F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"),
    )
    total = F.col("free_plays") + F.col("paid_plays")
    return out.withColumn("paid_share", F.when(total > 0, F.col("paid_plays") / total))


def listening_time_daily(events: DataFrame) -> DataFrame:
    """Per user and date: plays and summed play length in seconds."""
    plays = with_date(user_events(events_once(events).where(_is_play())))
    return plays.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
    )


def error_rate_daily(events: DataFrame) -> DataFrame:
    """Per date: events, 404 errors, 307 redirects and the error rate."""
    out = with_date(events).groupBy("date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("status") == 404, 1)).alias("errors"),
        F.count(F.when(F.col("status") == 307, 1)).alias("redirects"),
    )
    return out.withColumn("error_rate", F.col("errors") / F.col("events"))


def _non_empty_user() -> F.Column:
    return F.when(F.col("userId") != "", F.col("userId"))


def page_counts_daily(events: DataFrame) -> DataFrame:
    """Per date and page: events and distinct non-empty user IDs."""
    return with_date(events_once(events)).groupBy("date", "page").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(_non_empty_user()).alias("users"),
    )


def ad_load_free_users(events: DataFrame) -> DataFrame:
    """Per date: adverts shown to free listeners per hundred free plays."""
    free = with_date(events_once(events).where(F.col("level") == "free"))
    out = free.groupBy("date").agg(
        F.count(F.when(F.col("page") == "Roll Advert", 1)).alias("adverts"),
        F.count(F.when(_is_play(), 1)).alias("free_plays"),
    ).where((F.col("adverts") > 0) | (F.col("free_plays") > 0))
    return out.withColumn(
        "ads_per_100_plays", F.when(F.col("free_plays") > 0, 100.0 * F.col("adverts") / F.col("free_plays")))


# ------------------------------------------------------------------- sessions
def session_summary(events: DataFrame) -> DataFrame:
    """One row per app session (sessionId, raw userId text): when, how long, how much played."""
    return events_once(events).groupBy(
        F.col("sessionId").alias("session_id"), F.col("userId").alias("user_id")
    ).agg(
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_is_play(), 1)).alias("plays"),
        F.coalesce(F.sum(F.when(_is_play(), F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
    ).select(
        "session_id", "user_id",
        _ms("_lo").alias("start_time"), _ms("_hi").alias("end_time"),
        "events", "plays", "listen_seconds",
        ((F.col("_hi") - F.col("_lo")) / 1000.0).alias("duration_seconds"),
    )


def inactivity_sessions(events: DataFrame, gap_millis: int = GAP_MILLIS) -> DataFrame:
    """Sessions re-derived per user: a gap of more than ``gap_millis`` starts a new one.

    Events are ordered by (user, ts) in one balanced ordered scan; a session
    starts where the previous event belongs to another user or lies more
    than the gap before. Each event's session is the last start at or before
    it, found by a running maximum; sessions are then plain groups.
    """
    rows = user_events(events_once(events)).select("user_id", "ts", "page")
    numbered = ordered.number_rows(rows, ["user_id", "ts"])
    linked = ordered.with_previous(numbered, ["user_id", "ts"])
    starts = linked.withColumn("_start", F.col("prev_user_id").isNull()
                               | (F.col("prev_user_id") != F.col("user_id"))
                               | (F.col("ts") - F.col("prev_ts") > F.lit(gap_millis)))
    tagged = ordered.last_marked_position(starts, "_start", "_session")
    return tagged.groupBy("user_id", "_session").agg(
        F.min("ts").alias("_lo"), F.max("ts").alias("_hi"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(_is_play(), 1)).alias("plays"),
    ).select(
        "user_id", _ms("_lo").alias("session_start"), _ms("_hi").alias("session_end"), "events", "plays",
    )


def played_session_durations(events: DataFrame) -> DataFrame:
    """duration_seconds of every session with at least one play."""
    return session_summary(events).where(F.col("plays") >= 1).select("duration_seconds")


def exact_percentiles(values: DataFrame, column: str, percents: dict[str, float]) -> DataFrame:
    """Nearest-rank percentiles without gathering the values in one task.

    For percent p the answer is the value at rank ceil(p/100 * n) in ascending
    order. Equal values are counted first, so a value that most rows share is
    one row of the ordered scan; the answer is the least value whose running
    count reaches the rank. One row: ``sessions`` (n) and one column per name
    in ``percents``; all NULL when there are no values.
    """
    counts = ordered.number_rows(values.groupBy(column).agg(F.count(F.lit(1)).alias("_rows")), [column])
    n = counts.agg(F.sum("_rows")).first()[0] or 0
    reached = ordered.running_total(counts, "_rows", "_upto")
    return reached.agg(
        F.lit(n).cast("bigint").alias("sessions"),
        *[F.min(F.when(F.col("_upto") >= max(1, math.ceil(p / 100.0 * n)), F.col(column))).cast("double").alias(name)
          for name, p in percents.items()],
    )


def session_length_percentiles(events: DataFrame) -> DataFrame:
    """Exact p50, p90 and p99 of the durations of sessions with plays."""
    return exact_percentiles(played_session_durations(events), "duration_seconds",
                             {"p50": 50.0, "p90": 90.0, "p99": 99.0})


def approx_session_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """q50, q90 and q99 of played-session durations from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, with rank error about 1/``accuracy`` of the count.
    """
    d = played_session_durations(events)
    q = F.percentile_approx("duration_seconds", [0.5, 0.9, 0.99], accuracy)
    return d.agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q")).select(
        "sessions",
        F.col("_q")[0].cast("double").alias("q50"),
        F.col("_q")[1].cast("double").alias("q90"),
        F.col("_q")[2].cast("double").alias("q99"),
    )


END_OF_TIME = 2**63 - 1


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Per UTC date on which a play starts: the most sessions playing at one instant, and when first.

    A play of at least one whole second runs from its ``ts`` for its length in
    whole seconds. Every play adds 1 at its start and takes 1 off at its end.
    Since these sum to zero within a session, one running total over all rows
    in (session, time) order gives each session's own number of running plays,
    and so the instants at which it begins and ceases to play; a second one
    over those instants gives the sessions playing. Both are ordered scans, so
    neither a busy session nor a busy day is held by one task. A zero change at
    midnight carries what still runs into the day.
    """
    sound = ~F.isnan("length") & (F.abs("length") < float("inf")) & (F.col("length") >= 1)
    plays = events.where(_is_play() & sound).select(
        "sessionId", "ts",
        F.coalesce(F.try_add("ts", F.try_multiply(F.floor("length"), F.lit(1000))), F.lit(END_OF_TIME)).alias("_end"))
    changes = plays.select("sessionId", F.explode(F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).alias("by")), F.struct(F.col("_end").alias("at"), F.lit(-1).alias("by")),
    )).alias("_c")).groupBy("sessionId", F.col("_c.at").alias("at")).agg(F.sum("_c.by").alias("by"))
    running = ordered.running_total(ordered.number_rows(changes, ["sessionId", "at"]), "by", "_plays")
    turns = running.select("at", (
        (F.col("_plays") > 0).cast("long") - (F.col("_plays") - F.col("by") > 0).cast("long")).alias("by")).where("by != 0")
    midnight = F.col("ts") - F.pmod("ts", F.lit(DAY_MILLIS))
    days = plays.select(midnight.alias("at"), F.lit(0).cast("long").alias("by"), F.lit(True).alias("_day")).distinct()
    steps = turns.withColumn("_day", F.lit(False)).unionByName(days).groupBy("at").agg(F.sum("by").alias("by"), F.max("_day").alias("_day"))
    playing = ordered.running_total(ordered.number_rows(steps, ["at"]), "by", "_sessions")
    return (
        playing.groupBy((F.col("at") - F.pmod("at", F.lit(DAY_MILLIS))).alias("_midnight"))
        .agg(F.max(F.struct("_sessions", (-F.col("at")).alias("_before"))).alias("_peak"), F.max("_day").alias("_day"))
        .where("_day")
        .select(timeparts.utc_date(F.col("_midnight")).alias("date"), F.col("_peak._sessions").alias("peak_sessions"),
                timeparts.millis_timestamp(-F.col("_peak._before")).alias("peak_at"))
    )


# ------------------------------------------------------------ active days
def user_days(events: DataFrame) -> DataFrame:
    """Distinct (user_id, date) pairs of active users."""
    return with_date(user_events(events)).select("user_id", "date").distinct()


def active_day_streaks(events: DataFrame) -> DataFrame:
    """Per user: longest run of consecutive active days, its first date, active day count.

    Gaps and islands without a per-user window: active days are numbered in
    (user, date) order, and within a run of consecutive days of one user the
    day number minus the position is constant, so each run is one group.
    """
    days = user_days(events)
    numbered = ordered.number_rows(days, ["user_id", "date"])
    runs = numbered.withColumn(
        "_island", F.datediff("date", F.lit("1970-01-01").cast("date")).cast("long") - F.col(ordered.POSITION)
    ).groupBy("user_id", "_island").agg(F.count(F.lit(1)).alias("_len"), F.min("date").alias("_first"))
    best = runs.groupBy("user_id").agg(
        F.min(F.struct((-F.col("_len")).alias("k"), F.col("_first").alias("d"))).alias("_best"),
        F.sum("_len").alias("active_days"),
    )
    return best.select(
        "user_id",
        (-F.col("_best.k")).cast("int").alias("longest_streak"),
        F.col("_best.d").alias("streak_start"),
        F.col("active_days").cast("int").alias("active_days"),
    )


def rolling_7day_active_users(events: DataFrame, days: int = 7) -> DataFrame:
    """Per active date D: distinct users active on any date from D - 6 through D."""
    ud = user_days(events)
    active_dates = ud.select("date").distinct()
    spread = ud.select(
        "user_id", F.explode(F.sequence(F.col("date"), F.date_add("date", days - 1))).alias("date"))
    counts = spread.distinct().groupBy("date").agg(F.count(F.lit(1)).alias("active_users_7d"))
    return counts.join(active_dates, "date", "left_semi")


def _first_dates(ud: DataFrame) -> DataFrame:
    return ud.groupBy("user_id").agg(F.min("date").alias("first_date"))


def new_vs_returning_daily(events: DataFrame) -> DataFrame:
    """Per date: active users seen for the first time, and returning ones."""
    ud = user_days(events)
    tagged = ud.join(_first_dates(ud), "user_id")
    return tagged.groupBy("date").agg(
        F.count(F.when(F.col("date") == F.col("first_date"), 1)).alias("new_users"),
        F.count(F.when(F.col("date") > F.col("first_date"), 1)).alias("returning_users"),
    )


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Users by first ISO week (Monday) and how many are active each later week."""
    weeks = user_days(events).select("user_id", timeparts.iso_week_monday(F.col("date")).alias("week")).distinct()
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohorts, "user_id").groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    return active.join(F.broadcast(sizes), "cohort_week")


# --------------------------------------------------------------- levels
def _level_scan(events: DataFrame) -> DataFrame:
    """Users' events in (user, ts, level) order with the previous event's user and level."""
    rows = user_events(events).select("user_id", "ts", "level")
    numbered = ordered.number_rows(rows, ["user_id", "ts", "level"], once=True)
    return ordered.with_previous(numbered, ["user_id", "level"])


def upgrade_conversions(events: DataFrame) -> DataFrame:
    """Every event at level paid whose previous event (same user) was at level free."""
    scan = _level_scan(events)
    hit = (F.col("prev_user_id") == F.col("user_id")) & (F.col("prev_level") == "free") & (F.col("level") == "paid")
    return scan.where(hit).select("user_id", _ms("ts").alias("upgraded_at")).distinct()


def level_periods(events: DataFrame) -> DataFrame:
    """Validity periods of each user's level: maximal runs of equal level in time order."""
    scan = _level_scan(events)
    starts = scan.where(
        F.col("prev_user_id").isNull() | (F.col("prev_user_id") != F.col("user_id"))
        | ~F.col("prev_level").eqNullSafe(F.col("level"))
    ).select("user_id", "ts", "level")
    numbered = ordered.number_rows(starts, ["user_id", "ts", "level"])
    linked = ordered.with_next(numbered, ["user_id", "ts"])
    same_user = F.col("next_user_id") == F.col("user_id")
    return linked.select(
        "user_id", "level",
        _ms("ts").alias("valid_from"),
        F.when(same_user, _ms("next_ts")).alias("valid_to"),
        (~F.coalesce(same_user, F.lit(False))).alias("is_current"),
    )


LEVEL_HISTORY_DDL = (
    "user_id INT, level STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN, last_seen TIMESTAMP_NTZ"
)


def merge_level_periods(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of log rows into the stored level periods (``LEVEL_HISTORY_DDL``).

    A user's open period goes on if the batch begins at the same level, else it
    closes where the batch's first period begins. Closed periods stay as they
    are. Only one row per user is joined, so a busy user costs no more than any
    other. Batches must follow each other in time: an event of a user that is
    not later than the user's last one is an error.
    """
    periods = level_periods(batch)
    seen = user_events(batch).groupBy("user_id").agg(_ms_max("ts").alias("_seen"))
    first = periods.groupBy("user_id").agg(F.min(F.struct("valid_from", "level", "valid_to")).alias("_first")).join(seen, "user_id")
    opened = current.where("is_current").select(
        "user_id", F.struct("level", "valid_from", "last_seen").alias("_open"))
    known = first.join(opened, "user_id", "full_outer")
    late = F.col("_first.valid_from") <= F.col("_open.last_seen")
    same = F.col("_open.level").eqNullSafe(F.col("_first.level"))
    next_start = F.when(F.col("_first").isNull(), None).when(same, F.col("_first.valid_to")).otherwise(F.col("_first.valid_from"))
    went_on = known.where(F.col("_open").isNotNull()).select(
        "user_id", F.col("_open.level").alias("level"),
        F.when(late, F.raise_error(F.lit("a batch holds events older than the stored level history"))).otherwise(
            F.col("_open.valid_from")).alias("valid_from"),
        next_start.alias("valid_to"), next_start.isNull().alias("is_current"),
        F.coalesce("_seen", "_open.last_seen").alias("last_seen"))
    continued = known.where(F.col("_open").isNotNull() & F.col("_first").isNotNull() & same).select(
        "user_id", F.col("_first.valid_from").alias("valid_from"), F.col("_first.level").alias("level"))
    added = (
        periods.join(continued.withColumn("_in", F.lit(True)), ["user_id", "valid_from", "level"], "left")
        .where("_in IS NULL").join(seen, "user_id")
        .select("user_id", "level", "valid_from", "valid_to", "is_current", F.col("_seen").alias("last_seen")))
    return current.where("NOT is_current").unionByName(went_on).unionByName(added)


def cancelled_users(events: DataFrame) -> DataFrame:
    """The distinct ``user_id`` of users who confirmed a cancellation."""
    return user_events(events.where(F.col("page") == "Cancellation Confirmation")).select("user_id").distinct()


def churned_users(events: DataFrame) -> DataFrame:
    """Users with a cancellation: when, at which level, and their active days until then."""
    ue = user_events(events)
    first = ue.where(F.col("page") == "Cancellation Confirmation").groupBy("user_id").agg(
        F.min("ts").alias("churn_ts"))
    levels = ue.where(F.col("page") == "Cancellation Confirmation").join(first, "user_id").where(
        F.col("ts") == F.col("churn_ts")).groupBy("user_id").agg(F.max("level").alias("level_at_churn"))
    days = with_date(ue).join(first, "user_id").where(F.col("ts") <= F.col("churn_ts")).groupBy("user_id").agg(
        F.count_distinct("date").cast("int").alias("days_active"))
    return first.join(levels, "user_id").join(days, "user_id").select(
        "user_id", _ms("churn_ts").alias("churned_at"), "level_at_churn", "days_active")


def latest_profiles(events: DataFrame) -> DataFrame:
    """Each user's profile and level at their latest event, with that time in ms."""
    latest = user_events(events).groupBy("user_id").agg(
        F.max(F.struct("ts", "level", "firstName", "lastName", "gender")).alias("_m"))
    return latest.select(
        "user_id",
        F.col("_m.firstName").alias("first_name"),
        F.col("_m.lastName").alias("last_name"),
        F.col("_m.gender").alias("gender"),
        F.col("_m.level").alias("level"),
        F.col("_m.ts").alias("last_ts"),
    )


def merge_latest_profiles(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of log rows into a one-row-per-user latest-profile table.

    Matching users take the batch's row when it is later (greatest ts, then
    level, first name, last name, gender); new users are inserted. Because
    the choice is a maximum, any split of the log into batches merges to the
    same table.
    """
    fresh = latest_profiles(batch)
    if current is None:
        merged = fresh
    else:
        both = current.select(*fresh.columns).unionByName(fresh)
        merged = both.groupBy("user_id").agg(
            F.max(F.struct(F.col("last_ts").alias("ts"), "level", F.col("first_name").alias("firstName"),
                           F.col("last_name").alias("lastName"), "gender")).alias("_m")
        ).select(
            "user_id", F.col("_m.firstName").alias("first_name"), F.col("_m.lastName").alias("last_name"),
            F.col("_m.gender").alias("gender"), F.col("_m.level").alias("level"), F.col("_m.ts").alias("last_ts"),
        )
    return merged


LATEST_PROFILES_DDL = "user_id INT, first_name STRING, last_name STRING, gender STRING, level STRING, last_ts BIGINT"


def users_latest_view(profiles: DataFrame) -> DataFrame:
    return profiles.select("user_id", "first_name", "last_name", "gender", "level",
                           _ms("last_ts").alias("last_seen"))


def time_to_first_play(events: DataFrame) -> DataFrame:
    """Per user with a registration and a play: hours from registering to the first play."""
    ue = user_events(events)
    reg = ue.groupBy("user_id").agg(F.min("registration").alias("_reg")).where(F.col("_reg").isNotNull())
    first = ue.where(_is_play()).groupBy("user_id").agg(F.min("ts").alias("_first"))
    reg_ms = ty.whole_double(F.col("_reg").cast("double"))[0]
    return reg.join(first, "user_id").select(
        "user_id",
        timeparts.millis_timestamp(reg_ms).alias("registered_at"),
        _ms("_first").alias("first_play_at"),
        ((F.col("_first") - F.col("_reg")) / 3_600_000.0).alias("hours_to_first_play"),
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Users who viewed the upgrade page, then submitted an upgrade, then played at level paid."""
    ue = user_events(events).select("user_id", "ts", "page", "level")
    viewed = ue.where(F.col("page") == "Upgrade").groupBy("user_id").agg(F.min("ts").alias("t1"))
    submitted = ue.where(F.col("page") == "Submit Upgrade").join(viewed, "user_id").where(
        F.col("ts") >= F.col("t1")).groupBy("user_id").agg(F.min("ts").alias("t2"))
    paid = ue.where(F.col("level") == "paid").join(submitted, "user_id").where(
        F.col("ts") > F.col("t2")).select("user_id").distinct()
    parts = [
        viewed.agg(F.count(F.lit(1)).alias("users")).select(F.lit(1).alias("step"), F.lit("viewed").alias("step_name"), "users"),
        submitted.agg(F.count(F.lit(1)).alias("users")).select(F.lit(2).alias("step"), F.lit("submitted").alias("step_name"), "users"),
        paid.agg(F.count(F.lit(1)).alias("users")).select(F.lit(3).alias("step"), F.lit("paid").alias("step_name"), "users"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])



# Reference SQL (DuckDB dialect) over ``listen_events``.
_UID = "TRY_CAST(NULLIF(regexp_replace(userId, '^\\s+|\\s+$', '', 'g'), '') AS INTEGER)"
_ONCE = "(SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events)"
_DATE = "CAST(make_timestamp(ts * 1000) AS DATE)"
_MS = "make_timestamp({} * 1000)"
_USERS = f"(SELECT *, {_UID} AS user_id, {_DATE} AS date FROM listen_events WHERE {_UID} IS NOT NULL)"
_USERS_ONCE = f"(SELECT *, {_UID} AS user_id, {_DATE} AS date FROM {_ONCE} WHERE {_UID} IS NOT NULL)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT date, count(DISTINCT user_id) AS active_users,
  count(DISTINCT CASE WHEN page = 'NextSong' THEN user_id END) AS listeners
FROM {_USERS} GROUP BY date"""

MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  count(DISTINCT user_id) AS active_users, count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_users
FROM {_USERS} GROUP BY 1, 2"""

LEVEL_SHARE_DAILY_SQL = f"""
SELECT date, free_plays, paid_plays,
  CASE WHEN free_plays + paid_plays > 0 THEN paid_plays / (free_plays + paid_plays) END AS paid_share
FROM (SELECT {_DATE} AS date, count(*) FILTER (WHERE level = 'free') AS free_plays,
        count(*) FILTER (WHERE level = 'paid') AS paid_plays
      FROM {_ONCE} WHERE page = 'NextSong' GROUP BY 1)"""

LISTENING_TIME_DAILY_SQL = f"""
SELECT user_id, date, count(*) AS plays, coalesce(sum(length), 0.0) AS listen_seconds
FROM {_USERS_ONCE} WHERE page = 'NextSong' GROUP BY 1, 2"""

ERROR_RATE_DAILY_SQL = f"""
SELECT {_DATE} AS date, count(*) AS events, count(*) FILTER (WHERE status = 404) AS errors,
  count(*) FILTER (WHERE status = 307) AS redirects, count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM listen_events GROUP BY 1"""

PAGE_COUNTS_DAILY_SQL = f"""
SELECT {_DATE} AS date, page, count(*) AS events, count(DISTINCT NULLIF(userId, '')) AS users
FROM {_ONCE} GROUP BY 1, 2"""

AD_LOAD_FREE_USERS_SQL = f"""
SELECT date, adverts, free_plays,
  CASE WHEN free_plays > 0 THEN 100.0 * adverts / free_plays END AS ads_per_100_plays
FROM (SELECT {_DATE} AS date, count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
        count(*) FILTER (WHERE page = 'NextSong') AS free_plays
      FROM {_ONCE} WHERE level = 'free' GROUP BY 1)
WHERE adverts > 0 OR free_plays > 0"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId AS session_id, userId AS user_id, {_MS.format('min(ts)')} AS start_time,
  {_MS.format('max(ts)')} AS end_time, count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays,
  coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
  (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM {_ONCE} GROUP BY 1, 2"""

INACTIVITY_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, ts, page, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
           FROM {_USERS_ONCE}),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT user_id, {_MS.format('min(ts)')} AS session_start, {_MS.format('max(ts)')} AS session_end,
  count(*) AS events, count(*) FILTER (WHERE page = 'NextSong') AS plays
FROM s GROUP BY user_id, sid"""

SESSION_LENGTH_PERCENTILES_SQL = f"""
WITH d AS (SELECT (max(ts) - min(ts)) / 1000.0 AS v FROM {_ONCE} GROUP BY sessionId, userId
           HAVING count(*) FILTER (WHERE page = 'NextSong') >= 1),
r AS (SELECT v, row_number() OVER (ORDER BY v) AS k, count(*) OVER () AS n FROM d)
SELECT count(*) AS sessions,
  max(v) FILTER (WHERE k = greatest(1, ceil(0.50 * n))) AS p50,
  max(v) FILTER (WHERE k = greatest(1, ceil(0.90 * n))) AS p90,
  max(v) FILTER (WHERE k = greatest(1, ceil(0.99 * n))) AS p99
FROM r"""

ACTIVE_DAY_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, date FROM {_USERS}),
g AS (SELECT user_id, date, date - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date) AS INTEGER) AS grp
      FROM d),
runs AS (SELECT user_id, count(*) AS len, min(date) AS first FROM g GROUP BY user_id, grp)
SELECT user_id, CAST(max(len) AS INTEGER) AS longest_streak, arg_min(first, (-len, first)) AS streak_start,
  CAST(sum(len) AS INTEGER) AS active_days
FROM runs GROUP BY user_id"""

ROLLING_7DAY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, date FROM {_USERS})
SELECT a.date, count(DISTINCT d.user_id) AS active_users_7d
FROM (SELECT DISTINCT date FROM d) a JOIN d ON d.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', date) AS DATE) AS week FROM {_USERS}),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset,
  count(*) AS active_users, any_value(s.cohort_size) AS cohort_size
FROM w JOIN c USING (user_id) JOIN sizes s ON s.cohort_week = c.cohort_week GROUP BY 1, 2"""

NEW_VS_RETURNING_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, date FROM {_USERS}),
f AS (SELECT user_id, min(date) AS first_date FROM d GROUP BY 1)
SELECT date, count(*) FILTER (WHERE date = first_date) AS new_users,
  count(*) FILTER (WHERE date > first_date) AS returning_users
FROM d JOIN f USING (user_id) GROUP BY date"""

UPGRADE_CONVERSIONS_SQL = f"""
SELECT DISTINCT user_id, {_MS.format('ts')} AS upgraded_at FROM (
  SELECT user_id, ts, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev
  FROM {_USERS_ONCE}) WHERE level = 'paid' AND prev = 'free'"""

USERS_LEVEL_HISTORY_SQL = f"""
WITH e AS (SELECT user_id, ts, level, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev
           FROM {_USERS_ONCE}),
s AS (SELECT user_id, ts, level FROM e WHERE prev IS NULL OR prev IS DISTINCT FROM level)
SELECT user_id, level, {_MS.format('ts')} AS valid_from,
  {_MS.format('lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level)')} AS valid_to,
  lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level) IS NULL AS is_current
FROM s"""

CHURNED_USERS_SQL = f"""
WITH u AS {_USERS},
c AS (SELECT user_id, min(ts) AS churn_ts FROM u WHERE page = 'Cancellation Confirmation' GROUP BY 1)
SELECT c.user_id, {_MS.format('c.churn_ts')} AS churned_at,
  (SELECT max(level) FROM u WHERE u.user_id = c.user_id AND u.page = 'Cancellation Confirmation'
     AND u.ts = c.churn_ts) AS level_at_churn,
  CAST((SELECT count(DISTINCT date) FROM u WHERE u.user_id = c.user_id AND u.ts <= c.churn_ts) AS INTEGER)
    AS days_active
FROM c"""

UPSERT_USERS_LATEST_SQL = f"""
SELECT user_id, m.firstName AS first_name, m.lastName AS last_name, m.gender AS gender, m.level AS level,
  {_MS.format('m.ts')} AS last_seen
FROM (SELECT user_id, max(struct_pack(ts := ts, level := level, firstName := firstName, lastName := lastName,
        gender := gender)) AS m FROM {_USERS} GROUP BY 1)"""

TIME_TO_FIRST_PLAY_SQL = f"""
WITH u AS {_USERS},
r AS (SELECT user_id, min(registration) AS reg FROM u GROUP BY 1 HAVING min(registration) IS NOT NULL),
p AS (SELECT user_id, min(ts) AS first FROM u WHERE page = 'NextSong' GROUP BY 1)
SELECT user_id, {_MS.format('CAST(reg AS BIGINT)')} AS registered_at, {_MS.format('first')} AS first_play_at,
  (first - reg) / 3600000.0 AS hours_to_first_play
FROM r JOIN p USING (user_id)"""

UPGRADE_FUNNEL_SQL = f"""
WITH u AS {_USERS},
v AS (SELECT user_id, min(ts) AS t1 FROM u WHERE page = 'Upgrade' GROUP BY 1),
s AS (SELECT u.user_id, min(u.ts) AS t2 FROM u JOIN v USING (user_id) WHERE u.page = 'Submit Upgrade'
      AND u.ts >= v.t1 GROUP BY 1),
p AS (SELECT DISTINCT u.user_id FROM u JOIN s USING (user_id) WHERE u.level = 'paid' AND u.ts > s.t2)
SELECT 1 AS step, 'viewed' AS step_name, (SELECT count(*) FROM v) AS users
UNION ALL SELECT 2, 'submitted', (SELECT count(*) FROM s)
UNION ALL SELECT 3, 'paid', (SELECT count(*) FROM p)"""


PEAK_CONCURRENT_SESSIONS_SQL = """
WITH plays AS (
  SELECT sessionId AS session, ts AS begins, ts + 1000 * CAST(trunc(length) AS BIGINT) AS ends
  FROM listen_events WHERE page = 'NextSong' AND isfinite(length) AND length >= 1),
instants AS (
  SELECT begins AS moment FROM plays UNION SELECT begins - begins % 86400000 FROM plays),
playing AS (
  SELECT i.moment, count(DISTINCT p.session) AS sessions
  FROM instants i LEFT JOIN plays p ON p.begins <= i.moment AND i.moment < p.ends GROUP BY i.moment)
SELECT CAST(make_timestamp(moment * 1000) AS DATE) AS date, max(sessions) AS peak_sessions,
  make_timestamp(1000 * arg_min(moment, (-sessions, moment))) AS peak_at
FROM playing GROUP BY 1"""
