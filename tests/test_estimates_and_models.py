"""Estimates within their bounds, laws of the normalised match, and model quality."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fixtures import GOLDEN_CATALOG, GOLDEN_LOG, catalog_frame, log_frame, log_row
from playmart.jobs import analytics
from playmart.operators import activity, models, staging, star


def test_distinct_listener_estimates_within_five_percent(spark, sf001):
    est = analytics.approx_distinct_listeners(spark, sf001)
    fact = analytics.fact_rows(spark, sf001).where(F.col("song_id").isNotNull() & F.col("user_id").isNotNull())
    exact = fact.groupBy("song_id").agg(F.count_distinct("user_id").alias("n"))
    rows = est.join(exact, "song_id").collect()
    assert rows and all(abs(r.listeners_estimate - r.n) <= 0.05 * r.n for r in rows)


def test_session_quantiles_rank_error(spark, sf001):
    got = analytics.approx_session_quantiles(spark, sf001).first()
    durations = sorted(r[0] for r in activity.played_session_durations(
        spark.read.parquet(f"{sf001}/listen_events.parquet")).collect())
    n = len(durations)
    assert got.sessions == n
    for p, value in ((0.5, got.q50), (0.9, got.q90), (0.99, got.q99)):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(durations) if v == value]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_heavy_hitters_bounds(spark, sf001):
    got = {r.song_id: r.plays_estimate for r in analytics.heavy_hitter_songs(spark, sf001).collect()}
    fact = analytics.fact_rows(spark, sf001).where(F.col("song_id").isNotNull())
    counts = {r.song_id: r["count"] for r in fact.groupBy("song_id").count().collect()}
    total = sum(counts.values())
    assert all(s in got for s, c in counts.items() if c >= 0.01 * total)
    assert all(counts[s] >= 0.005 * total and abs(v - counts[s]) <= 0.001 * total for s, v in got.items())


def test_normalised_match_recovers_case_space_and_accents(spark):
    # Made-up plays whose spelling differs from the catalog only by case, blanks or accent encoding.
    catalog = staging.typed_songs(catalog_frame(spark, GOLDEN_CATALOG + [
        (1, "AR5", None, None, None, "Björk", "SO5", "Jóga", 10.0, 1)]))
    extra = [log_row("NextSong", "  NOVA ", "alpha", "4", "free", 50, 1000),
             log_row("NextSong", "Björk", "Jóga", "4", "free", 50, 2000)]
    events = staging.typed_events(log_frame(spark, GOLDEN_LOG + extra))
    exact = {tuple(r) for r in star.songplay_rows(events, catalog).collect()}
    loose = {tuple(r)[1:] for r in star.songplays(events, catalog, normalised=True).collect()}
    assert exact <= loose
    assert {r[3] for r in loose if r[1] == 4} == {"SO1", "SO5"}


def test_churn_model_beats_the_base_rate_on_held_out_users(spark, sf001):
    features = models.churn_features(spark.read.parquet(f"{sf001}/listen_events.parquet"))
    train, test = features.randomSplit([0.7, 0.3], seed=11)
    model = models.fit_churn_model(train)
    scored = models.churn_scores(model, test).collect()
    assert scored
    correct = sum((r.churn_score >= 0.5) == r.churned for r in scored)
    base = max(sum(r.churned for r in scored), sum(not r.churned for r in scored))
    assert correct >= base


def test_recommendations_skip_played_songs(spark, sf001):
    fact = analytics.fact_rows(spark, sf001)
    recs = models.song_recommendations(fact, k=5)
    played = models.play_counts(fact).select("user_id", "song_id")
    assert recs.join(played, ["user_id", "song_id"]).count() == 0
    assert recs.groupBy("user_id").count().where("count > 5").count() == 0


def test_blocks_give_the_best_unplayed_songs(spark, monkeypatch):
    """Over several blocks of users and songs, scores equal those of all pairs; factors and plays are made up."""
    monkeypatch.setattr(models, "USER_BLOCK", 7)
    monkeypatch.setattr(models, "SONG_BLOCK", 40)
    random = np.random.default_rng(5)
    factors = [random.normal(size=(n, 4)).astype(np.float32) for n in (20, 150)]
    users, songs = [spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(f)], "id int, features array<float>") for f in factors]
    played = {(u, int(s)) for u in range(20) for s in random.integers(0, 150, 3 + 10 * u)}
    got = models.best_unplayed(users, songs, spark.createDataFrame(list(played), "user_id int, song_index int"), k=5).collect()
    scores = factors[0] @ factors[1].T
    for u in range(20):
        mine = sorted((-r.score, r.song_index) for r in got if r.user_id == u)[:5]
        want = sorted((-float(scores[u, s]), s) for s in range(150) if (u, s) not in played)[:5]
        assert [s for _, s in mine] == [s for _, s in want]
        assert [x for x, _ in mine] == pytest.approx([x for x, _ in want], rel=1e-5)
