"""Model queries for collision probability, orbital regimes and atmospheric drag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.jobs import models
from orbitscreen.operators import (
    avoidance,
    collision_model,
    drag,
    regimes,
    scoring,
    weather,
)
from orbitscreen.operators.proximity import symmetrize_pairs
from orbitscreen.operators.screening import meetings
from orbitscreen.runtime import materialize, run_concurrently, new_scratch_path
from orbitscreen.sources import tables
from orbitscreen.sources.files import FileSystem
from orbitscreen.sources.inputs import read_bronze, read_input, read_positions
from orbitscreen.sources.warehouse import Warehouse


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the collision model's five input features for every conjunction."""
    return scoring.build_pair_features(read_positions(spark, data_dir))


def gaussian_collision_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank the threats per object and night using miss distance only."""
    return scoring.rank_threats(meetings(read_positions(spark, data_dir)))


def covariance_collision_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each past encounter's collision probability from its position covariance and object size."""
    return scoring.compute_covariance_pc(read_input(spark, data_dir, "past_encounters"))


def collision_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on earlier encounters, then return predictions for the last 90 days as a holdout set."""
    training, holdout = collision_model.split_by_time(
        materialize(_load_training_examples(spark, data_dir))
    )
    model = models.train_model(training, new_scratch_path(spark, "model"))
    return collision_model.with_pc(holdout, model).select(
        "encounter_id", "confirmed", "pc"
    )


def collision_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all past encounters, save and reload it, and return the stored score for every conjunction."""
    warehouse = Warehouse.scratch(spark)
    model_path = new_scratch_path(spark, "model")
    model = models.train_model(
        materialize(_load_training_examples(spark, data_dir)), model_path
    )
    models.score_conjunctions(
        warehouse,
        read_positions(spark, data_dir),
        None if model is None else model_path,
    )
    return warehouse.read(tables.COLLISION_SCORES)


def scored_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each critical pair's manoeuvre recommendation with its predicted collision probability.

    Loads the model from ``collision_model`` under ``data_dir`` if it exists; otherwise trains a new one.
    """
    model_path = f"{data_dir}/collision_model"

    def load_or_train():
        if FileSystem(spark, data_dir).exists(model_path):
            return models.load_model(model_path)
        return collision_model.fit(
            materialize(_load_training_examples(spark, data_dir))
        )

    def find_pairs() -> DataFrame:
        return symmetrize_pairs(
            materialize(
                avoidance.critical_pairs(
                    read_positions(spark, data_dir), scoring.ELEMENT_COLUMNS
                )
            )
        )

    model, pairs = run_concurrently(spark, load_or_train, find_pairs)
    recommendations = avoidance.recommendations(
        avoidance.compute_advice(avoidance.nearest_per_pair(pairs))
    )
    return collision_model.with_pair_pc(recommendations, pairs, model)


def collision_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a quarterly walk-forward backtest of the model's ranking against a miss distance baseline."""
    return collision_model.run_backtest(_load_training_examples(spark, data_dir))


def orbit_regime_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster objects into eight orbital regimes based on their orbital elements."""
    return regimes.cluster_orbit_regimes(read_positions(spark, data_dir))


def altitude_decay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the altitude decay rate of each object in low Earth orbit."""
    return drag.compute_decay_rates(
        drag.compute_nightly_altitudes(read_bronze(spark, data_dir))
    )


def solar_drag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate mean altitude loss in low Earth orbit with solar flux at lags of 0 to 7 days."""
    return drag.compute_flux_correlation(*_load_losses_and_flux(spark, data_dir))


def drag_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of daily altitude loss on the previous day's log flux for each low-orbit shell."""
    return drag.fit_flux_response(*_load_losses_and_flux(spark, data_dir))


def _load_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return collision_model.build_encounter_features(
        read_input(spark, data_dir, "past_encounters")
    )


def _load_losses_and_flux(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    losses = drag.compute_daily_altitude_losses(
        drag.compute_nightly_altitudes(read_bronze(spark, data_dir))
    )
    return losses, weather.daily_flux(read_input(spark, data_dir, "xray_readings"))
