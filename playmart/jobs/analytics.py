"""Analysis jobs over the decoded inputs and the play fact built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.jobs.warehouse import new_merged_table
from playmart.operators import activity, catalog, graph, models, plays, quality, staging, star
from playmart.sources import tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.listen_events(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.song_catalog(spark, data_dir)


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct play-fact rows (no IDs), built from the typed inputs."""
    return star.songplay_rows(staging.typed_events(_events(spark, data_dir)),
                              staging.typed_songs(_catalog(spark, data_dir)))


# ------------------------------------------------------------ fact analyses
def top_songs(spark, data_dir):
    return plays.top_songs(fact_rows(spark, data_dir))


def top_artists(spark, data_dir):
    return plays.top_artists(fact_rows(spark, data_dir))


def plays_by_hour(spark, data_dir):
    return plays.plays_by_hour(fact_rows(spark, data_dir))


def plays_by_weekday(spark, data_dir):
    return plays.plays_by_weekday(fact_rows(spark, data_dir))


def artist_top_song(spark, data_dir):
    return plays.artist_top_song(fact_rows(spark, data_dir))


def user_top_song(spark, data_dir):
    return plays.user_top_song(fact_rows(spark, data_dir))


def plays_by_decade(spark, data_dir):
    return plays.plays_by_decade(fact_rows(spark, data_dir), _catalog(spark, data_dir))


def plays_by_state(spark, data_dir):
    return plays.plays_by_state(fact_rows(spark, data_dir))


def plays_by_platform(spark, data_dir):
    return plays.plays_by_platform(fact_rows(spark, data_dir))


def level_hour_rollup(spark, data_dir):
    return plays.level_hour_rollup(fact_rows(spark, data_dir))


def catalog_coverage(spark, data_dir):
    return plays.catalog_coverage(fact_rows(spark, data_dir), _catalog(spark, data_dir))


def unplayed_songs(spark, data_dir):
    return plays.unplayed_songs(fact_rows(spark, data_dir), _catalog(spark, data_dir))


def plays_by_gender_level(spark, data_dir):
    users = star.users(staging.typed_events(_events(spark, data_dir)))
    return plays.plays_by_gender_level(fact_rows(spark, data_dir), users)


def artist_reach_by_state(spark, data_dir):
    return plays.artist_reach_by_state(fact_rows(spark, data_dir))


def top_songs_named(spark, data_dir):
    catalog = staging.typed_songs(_catalog(spark, data_dir))
    return plays.top_songs_named(fact_rows(spark, data_dir), star.songs(catalog), star.artists(catalog))


def approx_distinct_listeners(spark, data_dir):
    return plays.approx_distinct_listeners(fact_rows(spark, data_dir))


def heavy_hitter_songs(spark, data_dir):
    return plays.heavy_hitter_songs(fact_rows(spark, data_dir))


def songplays_normalized_match(spark, data_dir):
    """The play fact matched on normalised artist and title, numbered as usual."""
    events = staging.typed_events(_events(spark, data_dir))
    catalog = staging.typed_songs(_catalog(spark, data_dir))
    return star.songplays(events, catalog, normalised=True)


def song_recommendations(spark, data_dir):
    return models.song_recommendations(fact_rows(spark, data_dir))


# ------------------------------------------------------------- log analyses
def daily_active_users(spark, data_dir):
    return activity.daily_active_users(_events(spark, data_dir))


def monthly_active_users(spark, data_dir):
    return activity.monthly_active_users(_events(spark, data_dir))


def level_share_daily(spark, data_dir):
    return activity.level_share_daily(_events(spark, data_dir))


def listening_time_daily(spark, data_dir):
    return activity.listening_time_daily(_events(spark, data_dir))


def error_rate_daily(spark, data_dir):
    return activity.error_rate_daily(_events(spark, data_dir))


def page_counts_daily(spark, data_dir):
    return activity.page_counts_daily(_events(spark, data_dir))


def ad_load_free_users(spark, data_dir):
    return activity.ad_load_free_users(_events(spark, data_dir))


def session_summary(spark, data_dir):
    return activity.session_summary(_events(spark, data_dir))


def inactivity_sessions(spark, data_dir):
    return activity.inactivity_sessions(_events(spark, data_dir))


def session_length_percentiles(spark, data_dir):
    return activity.session_length_percentiles(_events(spark, data_dir))


def approx_session_quantiles(spark, data_dir):
    return activity.approx_session_quantiles(_events(spark, data_dir))


def active_day_streaks(spark, data_dir):
    return activity.active_day_streaks(_events(spark, data_dir))


def rolling_7day_active_users(spark, data_dir):
    return activity.rolling_7day_active_users(_events(spark, data_dir))


def weekly_retention_cohorts(spark, data_dir):
    return activity.weekly_retention_cohorts(_events(spark, data_dir))


def new_vs_returning_daily(spark, data_dir):
    return activity.new_vs_returning_daily(_events(spark, data_dir))


def upgrade_conversions(spark, data_dir):
    return activity.upgrade_conversions(_events(spark, data_dir))


def users_level_history(spark, data_dir):
    """The stored level periods after merging the log month by month."""
    history = new_merged_table(spark, "users_level_history", activity.LEVEL_HISTORY_DDL)
    for month in activity.months(_events(spark, data_dir)):
        history.merge(lambda stored: activity.merge_level_periods(stored, month))
    return history.read().drop("last_seen")


def peak_concurrent_sessions(spark, data_dir):
    return activity.peak_concurrent_sessions(_events(spark, data_dir))


def churned_users(spark, data_dir):
    return activity.churned_users(_events(spark, data_dir))


def upsert_users_latest(spark, data_dir):
    """The stored user table after merging the log month by month."""
    users = new_merged_table(spark, "users_latest", activity.LATEST_PROFILES_DDL)
    for month in activity.months(_events(spark, data_dir)):
        users.merge(lambda stored: activity.merge_latest_profiles(stored, month))
    return activity.users_latest_view(users.read())


def time_to_first_play(spark, data_dir):
    return activity.time_to_first_play(_events(spark, data_dir))


def upgrade_funnel(spark, data_dir):
    return activity.upgrade_funnel(_events(spark, data_dir))


def song_transitions(spark, data_dir):
    return graph.song_transitions(_events(spark, data_dir))


def song_transition_rank(spark, data_dir):
    return graph.song_transition_rank(_events(spark, data_dir))


def churn_prediction(spark, data_dir):
    return models.churn_prediction(_events(spark, data_dir))


# ----------------------------------------------------------- quality reports
def unmatched_plays(spark, data_dir):
    return quality.unmatched_plays(_events(spark, data_dir), _catalog(spark, data_dir))


def match_rate_daily(spark, data_dir):
    return quality.match_rate_daily(_events(spark, data_dir), _catalog(spark, data_dir))


def catalog_conflicts(spark, data_dir):
    return quality.catalog_conflicts(_catalog(spark, data_dir))


def artist_identity_groups(spark, data_dir):
    return catalog.artist_identity_groups(_catalog(spark, data_dir))


def artist_variants(spark, data_dir):
    return quality.artist_variants(_catalog(spark, data_dir))


def late_events_report(spark, data_dir):
    return quality.late_events_report(_events(spark, data_dir))


def duplicate_events_report(spark, data_dir):
    return quality.duplicate_events_report(_events(spark, data_dir))


def dedup_events(spark, data_dir):
    return quality.dedup_events(_events(spark, data_dir))


def user_profile_conflicts(spark, data_dir):
    return quality.user_profile_conflicts(_events(spark, data_dir))


def hot_key_report(spark, data_dir):
    return quality.hot_key_report(_events(spark, data_dir))


def length_mismatch_plays(spark, data_dir):
    return quality.length_mismatch_plays(_events(spark, data_dir), _catalog(spark, data_dir))
