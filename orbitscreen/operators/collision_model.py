"""Gradient-boosted tree classifier, trained on past encounters, that predicts which close passes are dangerous."""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    trunc,
)

from orbitscreen.functions.numeric import finite_or_null
from orbitscreen.functions.scales import ALTITUDE_BANDS
from orbitscreen.operators.ordering import magnitude_slice, with_total_before
from orbitscreen.operators.scoring import FEATURES, extract_features, with_features
from orbitscreen.operators.screening import PAIR_KEYS
from orbitscreen.runtime import materialize, run_concurrently
from orbitscreen.sources.warehouse import empty_dataframe

HOLDOUT_DAYS = 90

# Training makes dozens of passes over the data, each with per-task overhead. Small partitions are only used to
# keep a few cores busy, and more partitions are added only once those are full.
EXAMPLES_PER_TASK = 5_000
SMALL_INPUT_TASKS = 12
EXAMPLES_PER_FULL_TASK = 250_000
MAX_TASKS = 4_000

# Use a few shallow trees: there are only five features, and each level of each tree costs a pass over the data.
GBT_PARAMS = {
    "maxIter": 12,
    "maxDepth": 3,
    "stepSize": 0.3,
    "minInstancesPerNode": 20,
    "maxBins": 32,
    "seed": 1,
}

# Features are never negative, so a tree can separate this sentinel from all real values.
MISSING_FEATURE_VALUE = -1.0

_IS_LABELLED = "confirmed IN (0, 1)"
_BACKTEST_SCHEMA = """quarter_start DATE, train_rows BIGINT, test_rows BIGINT, test_positives BIGINT,
    distance_auc DOUBLE, model_auc DOUBLE"""


def build_encounter_features(encounters: DataFrame) -> DataFrame:
    """Return deduplicated past encounters with their label and the same features as ``scoring.build_pair_features``."""
    features = with_features(encounters).withColumnRenamed("miss_km", "distance_km")
    return features.select(
        "encounter_id", "run_date", "confirmed", *FEATURES
    ).distinct()


def fit(examples: DataFrame) -> GBTClassificationModel | None:
    """Train on the labelled examples, or return None if either class is missing. Reads ``examples`` twice."""
    labelled = examples.filter(_IS_LABELLED)
    row_count, has_both_labels = labelled.selectExpr(
        "count(*)", "min(confirmed) < max(confirmed)"
    ).first()
    return _fit_classifier(labelled, row_count) if has_both_labels else None


def with_pc(df: DataFrame, model: GBTClassificationModel | None) -> DataFrame:
    """Add the predicted probability ``pc`` to a DataFrame of features. It is null if there is no model."""
    if model is None:
        return df.withColumn("pc", lit(None).cast("double"))
    predictions = model.transform(df.withColumn("features", _feature_vector()))
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("pc")
    )


def with_pair_pc(
    df: DataFrame, pairs: DataFrame, model: GBTClassificationModel | None
) -> DataFrame:
    """Score the ordered position ``pairs`` and left-join the maximum ``pc`` per pair key onto ``df``."""
    if model is None:
        return with_pc(df, None)
    return df.join(
        with_pc(extract_features(pairs), model)
        .groupBy(PAIR_KEYS)
        .agg(F.max("pc").alias("pc")),
        PAIR_KEYS,
        "left",
    )


def split_by_time(
    examples: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set and a holdout set covering the latest ``holdout_days`` calendar days."""
    latest_date = examples.selectExpr("max(run_date)").first()[0] or date.max
    is_holdout = col("run_date") > lit(latest_date - timedelta(holdout_days))
    return examples.filter(~is_holdout), examples.filter(is_holdout)


def run_backtest(examples: DataFrame) -> DataFrame:
    """For each quarter, compare the AUC of a model trained on all earlier quarters with a distance-only baseline."""
    spark = examples.sparkSession
    labelled = materialize(
        examples.filter(_IS_LABELLED).withColumn(
            "quarter_start", trunc("run_date", "quarter")
        )
    )
    quarter_counts = (
        labelled.groupBy("quarter_start").agg(count("*"), F.sum("confirmed")).collect()
    )

    def score_quarter(quarter: date, train_rows: int) -> DataFrame:
        model = _fit_classifier(
            labelled.filter(col("quarter_start") < quarter), train_rows
        )
        predictions = with_pc(labelled.filter(col("quarter_start") == quarter), model)
        return predictions.withColumn("train_rows", lit(train_rows).cast("long"))

    folds, prior_rows, prior_positives = [], 0, 0
    for quarter, row_count, positive_count in sorted(quarter_counts):
        if 0 < positive_count < row_count and 0 < prior_positives < prior_rows:
            folds.append(partial(score_quarter, quarter, prior_rows))
        prior_rows = prior_rows + row_count
        prior_positives = prior_positives + positive_count
    if not folds:
        return empty_dataframe(spark, _BACKTEST_SCHEMA)

    rankings = reduce(
        DataFrame.unionByName, run_concurrently(spark, *folds)
    ).selectExpr(
        "*", "stack(2, 'distance', distance_km, 'model', -pc) AS (ranking, place)"
    )
    auc_scores = area_under_roc(
        rankings, ["quarter_start", "train_rows", "ranking"], "place"
    )
    return auc_scores.groupBy("quarter_start", "train_rows").agg(
        expr("max(ones + zeros) AS test_rows"),
        expr("max(ones) AS test_positives"),
        *(
            expr(f"max(auc) FILTER (WHERE ranking = '{name}') AS {name}_auc")
            for name in ("distance", "model")
        ),
    )


def area_under_roc(labelled: DataFrame, keys: list[str], rank_col: str) -> DataFrame:
    """Compute the exact ROC AUC per group. Lower ``rank_col`` values predict positives, and ties count as half."""
    label_counts = labelled.groupBy(*keys, rank_col).agg(
        expr("sum(confirmed) AS ones"), expr("sum(1 - confirmed) AS zeros")
    )
    cumulative = with_total_before(
        materialize(label_counts),
        keys,
        [rank_col],
        magnitude_slice(rank_col),
        col("ones"),
    )
    return cumulative.groupBy(keys).agg(
        expr(
            "try_divide(sum(zeros * (total_before + ones / 2)), double(sum(ones)) * sum(zeros)) AS auc"
        ),
        expr("sum(ones) AS ones"),
        expr("sum(zeros) AS zeros"),
    )


def _fit_classifier(labelled: DataFrame, row_count: int) -> GBTClassificationModel:
    small_task_count = min(math.ceil(row_count / EXAMPLES_PER_TASK), SMALL_INPUT_TASKS)
    full_task_count = min(math.ceil(row_count / EXAMPLES_PER_FULL_TASK), MAX_TASKS)
    # GBT samples split candidates by row position, so partition and sort deterministically for reproducibility.
    partitioned = labelled.repartition(
        max(small_task_count, full_task_count), "encounter_id"
    )
    examples = partitioned.sortWithinPartitions("encounter_id").select(
        _feature_vector().alias("features"),
        col("confirmed").cast("double").alias("label"),
    )
    return GBTClassifier(**GBT_PARAMS).fit(examples)


def _feature_vector() -> Column:
    band_index = array_position(
        lit(list(ALTITUDE_BANDS.labels)), col("altitude_band")
    ).cast("double")
    values = (band_index if name == "altitude_band" else col(name) for name in FEATURES)
    return array_to_vector(
        array(
            *(
                coalesce(finite_or_null(value), lit(MISSING_FEATURE_VALUE))
                for value in values
            )
        )
    )
