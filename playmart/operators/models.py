"""Learned models over the activity log, trained and scored with Spark ML.

- Churn risk: per-user activity features (counts per app page, plays, active
  days, sessions, share of paid events) feed a logistic regression whose label
  is whether the user cancelled. The cancellation pages themselves are not
  features.
- Recommendations: implicit-feedback matrix factorisation (ALS) on per-user,
  per-song play counts of the fact; each user gets the best-scored songs they
  have not played. All users are scored against all songs, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import timeparts
from playmart.operators.activity import user_events
from playmart.operators.keys import with_dense_ids
from playmart.session import reliable_checkpoint

CHURN_PAGE = "Cancellation Confirmation"
# App pages counted as churn features, one column each.
FEATURE_PAGES = (
    "NextSong", "Home", "Thumbs Up", "Thumbs Down", "Add to Playlist", "Add Friend", "Roll Advert",
    "Logout", "Help", "Settings", "Error", "Upgrade", "Downgrade", "Submit Upgrade", "Submit Downgrade",
)


def churn_features(events: DataFrame) -> DataFrame:
    """One row per user: activity features and the churn label."""
    ue = user_events(events)
    page_counts = [F.count(F.when(F.col("page") == p, 1)).cast("double").alias(f"page_{i}")
                   for i, p in enumerate(FEATURE_PAGES)]
    return ue.groupBy("user_id").agg(
        *page_counts,
        F.count(F.lit(1)).cast("double").alias("events"),
        F.count_distinct(timeparts.utc_date(F.col("ts"))).cast("double").alias("active_days"),
        F.count_distinct("sessionId").cast("double").alias("sessions"),
        F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
        F.max(F.when(F.col("page") == CHURN_PAGE, 1.0).otherwise(0.0)).alias("label"),
    )


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c not in ("user_id", "label")]


def fit_churn_model(features: DataFrame):
    """Fit standardisation plus logistic regression on labelled user features."""
    assembler = VectorAssembler(inputCols=feature_columns(features), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(features)


def churn_scores(model, features: DataFrame) -> DataFrame:
    """(user_id, churn_score, churned) with churn_score the predicted probability of cancelling."""
    scored = model.transform(features)
    return scored.select(
        "user_id",
        vector_to_array("probability")[1].alias("churn_score"),
        (F.col("label") == 1.0).alias("churned"),
    )


def churn_prediction(events: DataFrame) -> DataFrame:
    features = reliable_checkpoint(churn_features(events))
    return churn_scores(fit_churn_model(features), features)


def play_counts(fact: DataFrame) -> DataFrame:
    """Per (user_id, song_id) with both known: the number of fact rows."""
    return fact.where(F.col("user_id").isNotNull() & F.col("song_id").isNotNull()).groupBy(
        "user_id", "song_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))


#: Users and songs whose factors meet in one task, and the songs of them that are scored at a time.
USER_BLOCK, SONG_BLOCK, SONGS_AT_A_TIME = 1 << 13, 1 << 17, 1 << 12


def _packed(factors: DataFrame, block: int, prefix: str) -> DataFrame:
    """Rows of (id, features, played) as a few rows of flat arrays, each of about ``block`` IDs."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some = [b for b in batches if b.num_rows]
        if not some:
            return
        table = pa.Table.from_batches(some)
        features, played = table["features"].combine_chunks(), table["played"].combine_chunks()
        parts = (table["id"].to_numpy().astype(np.int32), features.flatten().to_numpy().astype(np.float32),
                 pc.list_value_length(played).to_numpy().astype(np.int32), played.flatten().to_numpy().astype(np.int32))
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], names=names)

    names = [f"{prefix}_{c}" for c in ("ids", "features", "lengths", "played")]
    blocks = -(-factors.count() // block) or 1
    return reliable_checkpoint(factors.repartition(blocks, "id").mapInArrow(pack, ", ".join(f"{c} binary" for c in names)))


def _best_of_block(users: np.ndarray, songs: np.ndarray, rows: np.ndarray, columns: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best scores of each user and their songs, without the pairs (``rows``, ``columns``), which are sorted by column.

    Songs come by falling length of their factors. No score exceeds the product
    of both lengths, so a user is done once that is below the k-th best score.
    """
    best = np.full((len(users), k), -np.inf, np.float32)
    found = np.zeros((len(users), k), np.int64)
    lengths, longest = np.linalg.norm(users, axis=1) * 1.0001, np.linalg.norm(songs, axis=1)
    for at in range(0, len(songs), SONGS_AT_A_TIME):
        open_users = np.flatnonzero(lengths * longest[at] >= best[:, -1])
        if not len(open_users):
            break
        scores = users[open_users] @ songs[at:at + SONGS_AT_A_TIME].T
        line = np.full(len(users), -1)
        line[open_users] = np.arange(len(open_users))
        some = slice(*np.searchsorted(columns, (at, at + SONGS_AT_A_TIME)))
        lines, taken = line[rows[some]], columns[some] - at
        scores[lines[lines >= 0], taken[lines >= 0]] = -np.inf
        higher = np.flatnonzero(scores.max(axis=1) > best[open_users, -1])
        better = open_users[higher]
        both = np.concatenate([best[better], scores[higher]], axis=1)
        top = np.argpartition(-both, k - 1, axis=1)[:, :k]
        top = np.take_along_axis(top, np.argsort(-np.take_along_axis(both, top, axis=1), axis=1, kind="stable"), axis=1)
        found[better] = np.where(top < k, np.take_along_axis(found[better], np.minimum(top, k - 1), axis=1), top - k + at)
        best[better] = np.take_along_axis(both, top, axis=1)
    return best, found


def best_unplayed(users: DataFrame, songs: DataFrame, ratings: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best-scored songs of every block of songs, without those played: user_id, song_index, score.

    ``users`` and ``songs`` hold factors (id, features); a score is their inner
    product. Every block of users meets every block of songs, in a task of its own.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                user_ids, song_ids = (np.frombuffer(row[c], np.int32) for c in ("user_ids", "song_ids"))
                user_factors, song_factors = (np.frombuffer(row[f"{c}_features"], np.float32).reshape(len(ids), -1)
                                              for c, ids in (("user", user_ids), ("song", song_ids)))
                order = np.argsort(-np.linalg.norm(song_factors, axis=1), kind="stable")
                song_ids, song_factors = song_ids[order], song_factors[order]
                by_id = np.argsort(song_ids)
                played, owner = np.frombuffer(row["user_played"], np.int32), np.repeat(np.arange(len(user_ids)), np.frombuffer(row["user_lengths"], np.int32))
                place = by_id[np.minimum(np.searchsorted(song_ids, played, sorter=by_id), len(song_ids) - 1)]
                here = song_ids[place] == played
                place, owner = place[here], owner[here]
                for at in range(0, len(user_ids), 1024):
                    mine = np.flatnonzero((owner >= at) & (owner < at + 1024))
                    mine = mine[np.argsort(place[mine], kind="stable")]
                    best, found = _best_of_block(user_factors[at:at + 1024], song_factors, owner[mine] - at, place[mine], k)
                    who, rank = np.nonzero(best > -np.inf)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(user_ids[at + who]), pa.array(song_ids[found[who, rank]]), pa.array(best[who, rank].astype(np.float64))],
                        names=["user_id", "song_index", "score"])

    # A user's list is at most as long as the catalogue.
    played = ratings.groupBy(F.col("user_id").alias("id")).agg(F.collect_list("song_index").alias("played"))
    user_blocks = _packed(users.join(played, "id").select("id", "features", "played"), USER_BLOCK, "user")
    song_blocks = _packed(songs.select("id", "features", F.array().cast("array<int>").alias("played")), SONG_BLOCK, "song")
    pairs = user_blocks.crossJoin(song_blocks.select("song_ids", "song_features"))
    return pairs.mapInArrow(score, "user_id int, song_index int, score double")


def song_recommendations(fact: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Top ``k`` unplayed songs per user: (user_id, rank, song_id, score)."""
    counts = play_counts(fact)
    songs = reliable_checkpoint(with_dense_ids(counts.select("song_id").distinct(), "song_index", ["song_id"]))
    ratings = reliable_checkpoint(counts.join(songs, "song_id").select(
        "user_id", F.col("song_index").cast("int").alias("song_index"), "plays"))
    als = ALS(userCol="user_id", itemCol="song_index", ratingCol="plays", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(ratings)
    fresh = best_unplayed(model.userFactors, model.itemFactors, ratings, k)
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "song_index")
    top = fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return top.join(songs, "song_index").select("user_id", F.col("rank").cast("int"), "song_id", "score")
