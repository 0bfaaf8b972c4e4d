"""Forecast hourly active aircraft per country for one day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from flightlake.analytics.countries import count_hourly_aircraft
from flightlake.functions.clock import DAY, HOUR, start_of_utc_day, utc_day
from flightlake.storage import checkpointed


def forecast_hourly_traffic(states: DataFrame, day: date) -> DataFrame:
    """Return the hourly `forecast` for `day` based on earlier days, alongside the actual `aircraft` count.

    A small country's hourly mean is mostly noise. Each mean is therefore shrunk towards the global
    daily profile, scaled to the country, by the fraction of its deviation from that profile
    that is explained by day-to-day variance (James-Stein shrinkage).
    """
    observed = states.filter(
        col("fetch_time") < start_of_utc_day(day + timedelta(days=1))
    )
    counts = checkpointed(count_hourly_aircraft(observed)).withColumn(
        "is_past", col("hour_start") < start_of_utc_day(day)
    )
    num_days = max(
        1,
        counts.filter("is_past").agg(count_distinct(utc_day("hour_start"))).first()[0],
    )

    by_country = Window.partitionBy("origin_country")
    mean = col("mean")
    pooled = col("pooled")
    # Variance can't be estimated from a single day, so assume Poisson counts (variance equals mean).
    variance_of_mean = (
        (col("mean_square") - mean**2) / (num_days - 1) if num_days > 1 else mean
    )
    noise_ratio = try_divide(
        F.sum(variance_of_mean).over(by_country),
        F.sum((mean - pooled) ** 2).over(by_country),
    )
    shrinkage = least(F.abs(noise_ratio), lit(1.0))
    return (
        _aggregate_by_hour_of_day(counts, num_days)
        .withColumn("rhythm", F.sum(mean).over(Window.partitionBy("second")))
        .withColumn(
            "pooled",
            F.sum(mean).over(by_country)
            * col("rhythm")
            / F.sum("rhythm").over(by_country),
        )
        .select(
            "origin_country",
            timestamp_seconds(
                col("second") + int(start_of_utc_day(day).timestamp())
            ).alias("hour_start"),
            "aircraft",
            ((1 - shrinkage) * mean + shrinkage * pooled).alias("forecast"),
        )
    )


def _aggregate_by_hour_of_day(counts: DataFrame, num_days: int) -> DataFrame:
    """Return 24 rows per country with history: hourly `mean` and `mean_square`, and the forecast day's `aircraft`."""
    is_past = col("is_past")
    aircraft = col("aircraft")
    hour_offsets = explode(sequence(lit(0), lit(DAY - HOUR), lit(HOUR)))
    hour_spine = (
        counts.filter(is_past)
        .select("origin_country", is_past)
        .distinct()
        .withColumn("second", hour_offsets)
    )
    past_aircraft = when(is_past, aircraft).otherwise(0)
    return (
        counts.withColumn("second", pmod(unix_seconds("hour_start"), lit(DAY)))
        .unionByName(
            hour_spine.withColumn("aircraft", lit(0)), allowMissingColumns=True
        )
        .groupBy("origin_country", "second")
        .agg(
            bool_or(is_past).alias("has_past"),
            F.sum(aircraft - past_aircraft).alias("aircraft"),
            (F.sum(past_aircraft) / num_days).alias("mean"),
            (F.sum(past_aircraft**2) / num_days).alias("mean_square"),
        )
        .filter("has_past")
    )
