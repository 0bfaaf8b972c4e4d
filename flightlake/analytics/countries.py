"""Traffic by country of registration. Countries are grouped by exact match, with null as its own group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    row_number,
    struct,
    unix_seconds,
)

from flightlake.functions.aggregates import (
    mean_of_totals,
    merge_totals,
    partial_totals,
    velocity_stats,
)
from flightlake.functions.clock import (
    DAY,
    HOUR,
    WINDOW,
    period_start,
    plus_seconds,
    utc_day,
)
from flightlake.functions.geo import NARROW_BOX, WIDE_BOX, drawable
from flightlake.functions.numbers import finite, is_finite
from flightlake.operators.ranking import with_rank
from flightlake.records.states import is_airborne
from flightlake.storage import checkpointed


def compute_country_stats(states: DataFrame) -> DataFrame:
    """Compute the report count and mean and maximum speed per country, ranked by report count."""
    return _rank_countries(
        states.groupBy("origin_country").agg(*velocity_stats()), "total_flights"
    )


def compute_last_hour_stats(
    states: DataFrame, as_of: Column | None = None
) -> DataFrame:
    """Compute ranked report counts and mean speed per country since one hour before `as_of` (default: now).

    A literal `as_of` enables predicate pushdown, so the scan skips older row groups.
    """
    cutoff = plus_seconds(current_timestamp() if as_of is None else as_of, -HOUR)
    recent_by_country = states.filter(col("fetch_time") >= cutoff).groupBy(
        "origin_country"
    )
    totals = recent_by_country.agg(
        count("*").alias("flight_count"), avg("velocity").alias("avg_velocity")
    )
    return _rank_countries(totals, "flight_count")


def window_stats(states: DataFrame) -> DataFrame:
    """Compute the report count, distinct aircraft count and mean speed per five-minute window and country."""
    start = period_start("fetch_time", WINDOW).alias("window_start")
    totals = states.groupBy(start, "origin_country").agg(
        count("*").alias("flight_count"),
        count_distinct("icao24").alias("aircraft"),
        avg("velocity").alias("avg_velocity"),
    )
    end = plus_seconds("window_start", WINDOW).alias("window_end")
    return totals.select("window_start", end, *totals.columns[1:])


def build_daily_report(states: DataFrame) -> DataFrame:
    """Aggregate traffic by day and country, with subtotals for each and a grand total.

    Reports are pre-aggregated by day, country and aircraft to reduce the input to the cube's four grouping sets.
    """
    per_aircraft = states.groupBy(
        utc_day("fetch_time").alias("fetch_day"), "origin_country", "icao24"
    ).agg(
        count_if(is_airborne()).alias("airborne_reports"),
        *partial_totals(finite("velocity")),
    )
    level = get(
        lit(["day_country", "day", "country", "all"]), grouping_id().cast("int")
    )
    totals = per_aircraft.cube("fetch_day", "origin_country").agg(
        level.alias("report_level"),
        F.sum("airborne_reports").alias("airborne_reports"),
        count_distinct("icao24").alias("aircraft"),
        *merge_totals(),
    )
    return totals.select(
        "report_level",
        "fetch_day",
        "origin_country",
        col("total_flights").alias("reports"),
        "airborne_reports",
        "aircraft",
        mean_of_totals(),
        "max_velocity",
    )


def count_hourly_aircraft(states: DataFrame) -> DataFrame:
    """Count distinct aircraft per UTC hour and country, omitting hours in which a country has no reports."""
    hour = period_start("fetch_time", HOUR).alias("hour_start")
    return states.groupBy(hour, "origin_country").agg(
        count_distinct("icao24").alias("aircraft")
    )


def fill_missing_hours(counts: DataFrame, hours: Column) -> DataFrame:
    """Zero-fill the output of `count_hourly_aircraft` so each country has a row for every hour in the `hours` array."""
    countries = counts.select("origin_country").distinct().withColumn("hours", hours)
    zeros = countries.select(
        explode("hours").alias("hour_start"), "origin_country", lit(0).alias("aircraft")
    )
    return (
        counts.unionByName(zeros)
        .groupBy("hour_start", "origin_country")
        .agg(F.sum("aircraft").alias("aircraft"))
    )


def compute_hourly_trend(states: DataFrame) -> DataFrame:
    """Return aircraft counts per country and polled hour, with the count 24 hours earlier and the trailing mean."""
    counts = checkpointed(count_hourly_aircraft(states))
    # Safe to collect: the array has at most 8,784 entries per year.
    polled_hours = counts.select(collect_set("hour_start")).scalar()
    country_window = Window.partitionBy("origin_country").orderBy(
        unix_seconds("hour_start")
    )
    return fill_missing_hours(counts, polled_hours).withColumns(
        {
            "day_before": F.max("aircraft").over(
                country_window.rangeBetween(-DAY, -DAY)
            ),
            "trailing_mean": avg("aircraft").over(
                country_window.rangeBetween(-DAY, -HOUR)
            ),
        }
    )


def get_fastest_aircraft(states: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` fastest aircraft per country, with the first poll at which each reached its maximum speed."""
    negated_velocity = (-col("velocity")).alias("slowness")
    max_speeds = (
        states.filter(is_finite("velocity"))
        .groupBy("origin_country", "icao24")
        .agg(
            F.max("velocity").alias("max_velocity"),
            F.min(struct(negated_velocity, "fetch_time"))["fetch_time"].alias(
                "reached_at"
            ),
        )
    )
    # Spark applies the top-N limit within each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("origin_country").orderBy(desc("max_velocity"), "icao24")
    )
    ranked = max_speeds.select(
        "origin_country",
        rank.alias("speed_rank"),
        "icao24",
        "max_velocity",
        "reached_at",
    )
    return ranked.filter(col("speed_rank") <= top_n)


def count_reports_by_box(states: DataFrame) -> DataFrame:
    """Count reports per country: total, drawable on a map, and within each collection bounding box."""
    return states.groupBy("origin_country").agg(
        count("*").alias("reports"),
        count_if(drawable()).alias("drawable"),
        count_if(WIDE_BOX.holds_position()).alias("in_wide"),
        count_if(NARROW_BOX.holds_position()).alias("in_narrow"),
    )


def _rank_countries(totals: DataFrame, count_column: str) -> DataFrame:
    ranked = with_rank(
        totals, "country_rank", col(count_column), asc_nulls_last("origin_country")
    )
    return ranked.select(
        "origin_country", col("country_rank").cast("int"), *totals.columns[1:]
    )
