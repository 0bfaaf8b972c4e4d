"""Approximate aggregations using bounded-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from flightlake.functions.clock import utc_day
from flightlake.functions.numbers import is_finite
from flightlake.records.states import is_airborne

# 2**13 hashes: 64 KB at most, exact below 8,192 aircraft, and a standard error of 1.1% above.
SKETCH_BITS = 13

QUANTILES = {"velocity_p50": 0.5, "velocity_p90": 0.9, "velocity_p99": 0.99}
QUANTILE_ACCURACY = 2000

FREQUENCY_SHARDS = 32


def build_aircraft_sketches(states: DataFrame) -> DataFrame:
    """Compute the report count and a theta sketch of distinct aircraft per country and UTC day.

    A theta sketch retains the smallest hashes, so unlike a HyperLogLog running estimate it depends
    only on the set of aircraft.
    """
    return states.groupBy(
        "origin_country", utc_day("fetch_time").alias("fetch_day")
    ).agg(
        count("*").alias("reports"),
        theta_sketch_agg(xxhash64("icao24"), SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per country and day, plus a per-country rollup with a null `fetch_day`."""
    country_totals = sketches.groupBy("origin_country").agg(
        F.sum("reports").alias("reports"),
        theta_union_agg("sketch", SKETCH_BITS).alias("sketch"),
    )
    return sketches.unionByName(country_totals, allowMissingColumns=True).select(
        "origin_country",
        "fetch_day",
        "reports",
        theta_sketch_estimate("sketch").alias("aircraft"),
    )


def estimate_speed_quantiles(states: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 airborne speeds per country, with a rank error of at most 0.05%."""
    percentiles = percentile_approx(
        "velocity", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        states.filter(is_airborne() & is_finite("velocity"))
        .groupBy("origin_country")
        .agg(
            count("*").alias("reports"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_aircraft(states: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find heavy hitters: all addresses in at least a `min_support` fraction of rows, and none below half of that.

    The frequent-items sketch is sized to keep the error below a quarter of `min_support`. Addresses are
    sharded by hash across several sketches, so that no single task merges them all.
    """
    top_k = expr(
        f"approx_top_k(icao24, {math.ceil(2 / min_support)}, {math.ceil(11 / min_support)})"
    )
    return (
        states.groupBy(pmod(xxhash64("icao24"), lit(FREQUENCY_SHARDS)))
        .agg(top_k.alias("leaders"))
        .select(inline("leaders").alias("icao24", "reports"))
        .withColumn("total_rows", states.select(count("*")).scalar())
        .filter(col("reports") >= 0.75 * min_support * col("total_rows"))
    )
