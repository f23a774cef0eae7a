"""Forecast of a fantasy player's points for the next match.

Features of a gameweek row are computed only from the player's earlier rows (fantasy
points, minutes and influence-creativity-threat index of the previous five gameweeks)
and from their real match statistics of the previous five appearances (rating,
shots, minutes), found through the id map and the exact kick-off instant. A linear
model (Spark MLlib, trained on the executors) is fitted on earlier gameweeks and
scored on the latest ones held out by kick-off time; the forecast for the next match
uses the five most recent rows of every player.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import epoch_to_timestamp
from matchday.plans.identity import stage_fantasy_gameweeks
from matchday.plans.matches import current_fixtures
from matchday.plans.players import current_player_match_stats

HISTORY = 5
FEATURES = ["pts_avg", "min_avg", "ict_avg", "rating_avg", "shots_avg", "match_min_avg", "history"]


@dataclass
class Forecast:
    forecasts: DataFrame  # fantasy_id, last_kickoff, history, forecast_points
    holdout: DataFrame  # one row: rows, model_rmse, baseline_rmse
    model: object


def gameweek_history(fantasy_gameweeks: DataFrame, id_map: DataFrame, player_match_stats: DataFrame,
                     fixtures: DataFrame) -> DataFrame:
    """One row per fantasy player and kick-off with the recorded points and the real
    match statistics of that appearance (null when none attaches)."""
    typed = stage_fantasy_gameweeks(fantasy_gameweeks).rows.where(
        F.col("fantasy_id").isNotNull() & F.col("kickoff").isNotNull()
    )
    fantasy = typed.groupBy("fantasy_id", "kickoff").agg(
        F.max("total_points").alias("points"), F.max("minutes").alias("minutes"),
        F.max("ict_index").cast("double").alias("ict"),
    )
    real = current_player_match_stats(
        player_match_stats.select("fixture_id", "player_id", "updateAt", "rating", "shots_total", "minutes_played")
    ).join(current_fixtures(fixtures, "event_timestamp").select("fixture_id", "event_timestamp"), "fixture_id").join(
        id_map.where(F.col("fantasy_id").isNotNull()).select(F.col("player_original_id").alias("player_id"), "fantasy_id"),
        "player_id",
    ).select(
        "fantasy_id", epoch_to_timestamp("event_timestamp").alias("kickoff"),
        F.col("rating").try_cast("double").alias("rating"), F.col("shots_total").cast("double").alias("shots"),
        F.col("minutes_played").cast("double").alias("match_minutes"),
    ).groupBy("fantasy_id", "kickoff").agg(
        F.avg("rating").alias("rating"), F.avg("shots").alias("shots"), F.avg("match_minutes").alias("match_minutes")
    )
    return fantasy.join(real, ["fantasy_id", "kickoff"], "left")


def _features(history: DataFrame, frame_end: int) -> DataFrame:
    w = Window.partitionBy("fantasy_id").orderBy("kickoff").rowsBetween(frame_end - HISTORY + 1, frame_end)
    return history.select(
        "fantasy_id", "kickoff", F.col("points").cast("double").alias("label"),
        F.avg(F.col("points").cast("double")).over(w).alias("pts_avg"),
        F.avg(F.col("minutes").cast("double")).over(w).alias("min_avg"),
        F.avg("ict").over(w).alias("ict_avg"),
        F.avg("rating").over(w).alias("rating_avg"),
        F.avg("shots").over(w).alias("shots_avg"),
        F.avg("match_minutes").over(w).alias("match_min_avg"),
        F.count("points").over(w).cast("double").alias("history"),
    )


def fantasy_points_forecast(fantasy_gameweeks: DataFrame, id_map: DataFrame, player_match_stats: DataFrame,
                            fixtures: DataFrame, holdout_share: float = 0.2) -> Forecast:
    """Train on earlier gameweeks, report held-out error against a baseline (the
    player's average of the previous five), and forecast every player's next match."""
    history = gameweek_history(fantasy_gameweeks, id_map, player_match_stats, fixtures)
    rows = _features(history, -1).where((F.col("history") > 0) & F.col("label").isNotNull())
    # The split point is one scalar: the kick-off below which (1 - holdout_share) of
    # the rows fall.
    kick_micros = F.unix_micros(F.col("kickoff").cast("timestamp"))
    cutoff = rows.select(F.percentile_approx(kick_micros, 1.0 - holdout_share)).first()[0]
    marked = rows.withColumn("holdout", kick_micros > F.lit(cutoff))
    train = marked.where(~F.col("holdout"))
    test = marked.where(F.col("holdout"))
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=[f"{c}_i" for c in FEATURES], strategy="mean"),
        VectorAssembler(inputCols=[f"{c}_i" for c in FEATURES], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    holdout = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.coalesce(F.col("pts_avg"), F.lit(0.0)) - F.col("label")) ** 2)).alias("baseline_rmse"),
    )
    latest = _features(history, 0)
    last = Window.partitionBy("fantasy_id").orderBy(F.col("kickoff").desc())
    current = latest.withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1).drop("_n")
    forecasts = model.transform(current).select(
        "fantasy_id", F.col("kickoff").alias("last_kickoff"), F.col("history").cast("bigint").alias("history"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_points"),
    )
    return Forecast(forecasts, holdout, model)
