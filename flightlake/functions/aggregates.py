"""Row count, mean velocity and maximum velocity, computed directly or as mergeable partial aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, try_divide

from flightlake.functions.columns import ColumnOrName

PARTIAL_TOTALS_SCHEMA = "total_flights bigint, velocity_count bigint, velocity_sum double, max_velocity double"


def velocity_stats(velocity: ColumnOrName = "velocity") -> list[Column]:
    """Return aggregates for the total row count and for mean and max velocity, which skip nulls and propagate NaN."""
    return [
        count("*").alias("total_flights"),
        avg(velocity).alias("avg_velocity"),
        F.max(velocity).alias("max_velocity"),
    ]


def partial_totals(velocity: ColumnOrName = "velocity") -> list[Column]:
    """Return partial aggregates, storing the velocity sum and count because means cannot be merged directly."""
    return [
        count("*").alias("total_flights"),
        count(velocity).alias("velocity_count"),
        F.sum(velocity).alias("velocity_sum"),
        F.max(velocity).alias("max_velocity"),
    ]


def merge_totals() -> list[Column]:
    """Return aggregates that merge `partial_totals` rows into one row with the same schema."""
    sums = [
        F.sum(name).alias(name)
        for name in ("total_flights", "velocity_count", "velocity_sum")
    ]
    return [*sums, F.max("max_velocity").alias("max_velocity")]


def mean_of_totals() -> Column:
    """Compute `avg_velocity` from a row of totals, or null if the velocity count is zero."""
    return try_divide("velocity_sum", "velocity_count").alias("avg_velocity")
