"""Cluster objects into orbital regimes by their elements, as an alternative to fixed altitude bands."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from orbitscreen.functions.numeric import bounded_mean, is_finite
from orbitscreen.operators.elements import filter_identified_rows
from orbitscreen.runtime import materialize

NUM_REGIMES = 8
FEATURE_COLUMNS = ("mean_motion", "inclination", "eccentricity")


def cluster_orbit_regimes(
    positions: DataFrame, num_regimes: int = NUM_REGIMES
) -> DataFrame:
    """Average each object's elements and assign a ``regime`` by running k-means on the standardised values."""
    valid_rows = filter_identified_rows(positions).filter(is_finite(*FEATURE_COLUMNS))
    objects = valid_rows.groupBy("satellite_number").agg(
        *(bounded_mean(name).alias(name) for name in FEATURE_COLUMNS)
    )
    # Initial centroids are sampled by row position, so sort to make them independent of input order.
    objects = materialize(objects.sortWithinPartitions("satellite_number"))
    stats_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), NULL))"
        for name in FEATURE_COLUMNS
    )
    feature_stats = objects.selectExpr(*stats_exprs).first()
    if not any(stddev for _, stddev in feature_stats):
        return objects.withColumn("regime", lit(0))

    scaled = (
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, feature_stats)
        if stddev
    )
    training_data = objects.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(
        k=num_regimes, seed=1, tol=0.005, maxIter=50, predictionCol="regime"
    ).fit(training_data)
    return model.transform(training_data).drop("features")
