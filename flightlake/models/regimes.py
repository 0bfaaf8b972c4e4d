"""Clustering of reports into flight regimes, such as climb or cruise."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    rint,
    stddev_pop,
)

from flightlake.functions.numbers import clamp, is_finite
from flightlake.models.fitting import SEED, fit_clusters, vector
from flightlake.schema import STATE_KEY
from flightlake.storage import checkpointed

REGIME_FEATURES = ("velocity", "baro_altitude", "vertical_rate")
REGIME_STEPS_PER_STDDEV = 32


def cluster_flight_regimes(
    df: DataFrame, num_regimes: int = 5, seed: int = SEED
) -> DataFrame:
    """Cluster airborne reports by standardized speed, altitude and vertical rate.

    Regimes are numbered in ascending order of centroid altitude.
    """
    is_valid = ~col("on_ground")
    for name in REGIME_FEATURES:
        is_valid &= is_finite(name)
    airborne_df = df.filter(is_valid).select(*STATE_KEY, *REGIME_FEATURES)

    # Clamp only to prevent overflow when extreme values are squared.
    features = [clamp(name, -1e100, 1e100) for name in REGIME_FEATURES]
    means, stddevs = airborne_df.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if means[0] is None:
        return airborne_df.withColumn("regime", lit(0))
    z_scores = [
        (value - mean) / (stddev or 1.0)
        for value, mean, stddev in zip(features, means, stddevs)
    ]

    steps = REGIME_STEPS_PER_STDDEV
    quantized_features = (
        (rint(z_score * steps) / steps).alias(name)
        for name, z_score in zip(REGIME_FEATURES, z_scores)
    )
    binned_df = checkpointed(
        airborne_df.groupBy(*quantized_features).agg(count("*").alias("weight"))
    )
    model = fit_clusters(
        binned_df,
        REGIME_FEATURES,
        binned_df.count(),
        num_regimes,
        precision=0.25 / steps,
        seed=seed,
    )

    altitudes = [
        centroid[REGIME_FEATURES.index("baro_altitude")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_altitude = sorted(range(len(altitudes)), key=altitudes.__getitem__)
    regime = (
        (array_position(lit(clusters_by_altitude), col("cluster")) - 1)
        .cast("int")
        .alias("regime")
    )
    return model.transform(airborne_df.withColumn("features", vector(z_scores))).select(
        *airborne_df.columns, regime
    )
