"""Train the collision model and score conjunctions with the saved model."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from orbitscreen.functions.scales import RISK_LEVELS
from orbitscreen.jobs.scope import Dates, select_nights
from orbitscreen.operators import collision_model, scoring
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse


def train_model(
    training_df: DataFrame, model_dir: str
) -> GBTClassificationModel | None:
    """Fit the model and save it to ``model_dir``, which must not exist. Return None unless both labels are present."""
    model = collision_model.fit(training_df)
    if model is not None:
        model.save(model_dir)
    return model


def load_model(model_dir: str | None) -> GBTClassificationModel | None:
    return GBTClassificationModel.load(model_dir) if model_dir else None


def score_conjunctions(
    warehouse: Warehouse,
    positions_df: DataFrame,
    model_dir: str | None,
    dates: Dates | None = None,
) -> None:
    """Write each conjunction's collision probability for the given dates, or null if no ``model_dir`` is given."""
    positions_df, dates = select_nights(positions_df, dates)
    scored_df = collision_model.with_pc(
        scoring.build_pair_features(positions_df), load_model(model_dir)
    )
    warehouse.replace(
        tables.COLLISION_SCORES,
        scored_df.withColumn("risk_level", RISK_LEVELS.label("distance_km")),
        dates,
    )
