"""Forecasting models for an aircraft's future position and its probability of landing."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    first,
    lit,
    log2,
    pmod,
    radians,
    rint,
    struct,
)

from flightlake.analytics.tracks import MAX_SPEED, POSITION_COLUMNS, TRACK_TIMELINE
from flightlake.functions.clock import MINUTE
from flightlake.functions.geo import (
    bearing_to,
    destination,
    great_circle_km,
    has_valid_coordinates,
    wrap_degrees,
)
from flightlake.functions.numbers import clamp, finite, is_finite
from flightlake.models.fitting import (
    ForestModel,
    Model,
    gridded,
    load_numbers,
    save_numbers,
    vector,
)
from flightlake.models.readings import quantize_features
from flightlake.storage import checkpointed

LANDING_HORIZON = 10 * MINUTE

# Position forecast horizon and the tolerance for matching an observed fix to it, both in seconds.
POSITION_HORIZON = 5 * MINUTE
HORIZON_TOLERANCE = 15

# Training excludes track deviations beyond MAX_OFF_TRACK (degrees). Vertical rates are capped at MAX_CLIMB (m/s).
MAX_OFF_TRACK = 30
MAX_CLIMB = 30


class LandingModel(ForestModel):
    """Predicts the probability that an aircraft address reports from the ground within ten minutes.

    The recent report counts help identify addresses shared by many aircraft, where at least one is
    almost always about to be on the ground.
    """

    depth = 6
    tree_count = 12

    @staticmethod
    def examples(df: DataFrame) -> DataFrame:
        """Return airborne rows with the `lands_soon` label and aggregates over a lookback window."""
        lookback_window = TRACK_TIMELINE.frame(-LANDING_HORIZON, -1)
        examples = TRACK_TIMELINE.nearby(
            df,
            behind=LANDING_HORIZON,
            ahead=LANDING_HORIZON,
            lands_soon=count_if("on_ground").over(
                TRACK_TIMELINE.frame(1, LANDING_HORIZON)
            )
            > 0,
            recent_reports=count("*").over(lookback_window),
            recent_ground_reports=count_if("on_ground").over(lookback_window),
            recent_top=F.max(finite("baro_altitude")).over(lookback_window),
        )
        return examples.filter(~col("on_ground"))

    @staticmethod
    def features() -> dict[str, Column]:
        altitude = coalesce(finite("baro_altitude"), finite("geo_altitude"))
        return {
            **quantize_features("vertical_rate"),
            "altitude": gridded(altitude, 250, 0, 16_000),
            "altitude_at_horizon": gridded(
                altitude + _vertical_rate_or_zero() * LANDING_HORIZON,
                250,
                -8_000,
                16_000,
            ),
            "descended": gridded(col("recent_top") - altitude, 1000, -1000, 8_000),
            "reports": gridded(log2(col("recent_reports") + 1), 1, 3, 10),
            "ground_reports": gridded(log2(col("recent_ground_reports") + 1), 1, 0, 10),
        }

    @staticmethod
    def label() -> Column:
        return col("lands_soon").cast("int")

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the landing probability as a `score` column."""
        return (
            self.estimate(examples)
            .withColumn("score", clamp("estimate", 0.0, 1.0))
            .drop("estimate")
        )


@dataclass(frozen=True)
class PositionModel(Model):
    """Predicts position by dead reckoning along the current track, with a learned distance correction.

    Aircraft accelerate while climbing and decelerate while descending, so the residual from the
    constant-speed distance (km) is regressed on speed, climb rate and descent rate.
    """

    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    @staticmethod
    def examples(df: DataFrame) -> DataFrame:
        """Return airborne fixes with finite speed and track, adding `target`: the fix five minutes later, or null."""
        min_offset = POSITION_HORIZON - HORIZON_TOLERANCE
        max_offset = POSITION_HORIZON + HORIZON_TOLERANCE
        target = first(struct("time_position", *POSITION_COLUMNS)).over(
            TRACK_TIMELINE.frame(min_offset, max_offset)
        )
        labelled_df = TRACK_TIMELINE.nearby(
            df.filter(has_valid_coordinates()), ahead=max_offset, target=target
        )
        return labelled_df.filter(
            ~col("on_ground") & is_finite("velocity") & is_finite("true_track")
        )

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        track_deviation = wrap_degrees(
            bearing_to("target.latitude", "target.longitude")
            - pmod("true_track", lit(360))
        )
        along_track_km = great_circle_km(
            *POSITION_COLUMNS, "target.latitude", "target.longitude"
        ) * cos(radians(track_deviation))
        # Exclude position outliers, speed spikes and fixes from other aircraft sharing the address.
        is_plausible = (F.abs(track_deviation) < MAX_OFF_TRACK) & (
            F.abs(along_track_km - _constant_speed_distance_km())
            < _constant_speed_distance_km() / 2
        )
        features = _motion_features()
        binned_df = checkpointed(
            examples.filter(is_plausible)
            .groupBy(*(rint(value).alias(name) for name, value in features.items()))
            .agg(
                count("*").alias("weight"),
                avg(along_track_km - _constant_speed_distance_km()).alias("label"),
            )
        )
        if binned_df.filter(col("label") != 0).isEmpty():
            return cls()
        regression = LinearRegression(
            weightCol="weight", fitIntercept=False, solver="normal"
        )
        model = regression.fit(binned_df.withColumn("features", vector(list(features))))
        return cls(tuple(map(float, model.coefficients)))

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add the `predicted_latitude` and `predicted_longitude` columns."""
        corrections_km = (
            value * weight
            for value, weight in zip(
                _motion_features().values(), self.weights, strict=True
            )
        )
        latitude, longitude = destination("true_track", "ahead_km")
        prediction_columns = {
            "predicted_latitude": latitude,
            "predicted_longitude": longitude,
        }
        return (
            examples.withColumn(
                "ahead_km", sum(corrections_km, _constant_speed_distance_km())
            )
            .withColumns(prediction_columns)
            .drop("ahead_km")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        save_numbers(spark, folder, self.weights)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(tuple(load_numbers(spark, folder)))


def _vertical_rate_or_zero() -> Column:
    return coalesce(finite("vertical_rate"), lit(0.0))


def _constant_speed_distance_km() -> Column:
    return clamp("velocity", 0, MAX_SPEED) * (POSITION_HORIZON / 1000)


def _motion_features() -> dict[str, Column]:
    return {
        "speed": clamp("velocity", 0, MAX_SPEED),
        "climb": clamp(_vertical_rate_or_zero(), 0, MAX_CLIMB),
        "descent": clamp(-_vertical_rate_or_zero(), 0, MAX_CLIMB),
    }
