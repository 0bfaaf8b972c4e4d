"""Models that impute a report's ground flag or speed from its other readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, rint

from flightlake.analytics.tracks import MAX_SPEED
from flightlake.functions.numbers import clamp, finite
from flightlake.models.fitting import ForestModel, gridded

# (step, min, max) of the quantization grid for each reading.
_QUANTIZATION_GRIDS = {
    "velocity": (5, 0, MAX_SPEED),
    "baro_altitude": (100, -500, 16_000),
    "geo_altitude": (200, -600, 16_000),
    "vertical_rate": (1, -30.5, 30.5),
}


def quantize_features(*names: str) -> dict[str, Column]:
    """Return a quantized feature column for each named reading."""
    return {f"{name}_step": gridded(name, *_QUANTIZATION_GRIDS[name]) for name in names}


class GroundModel(ForestModel):
    """Classifies reports as on-ground or airborne from speed, altitudes and vertical rate."""

    depth = 4

    @staticmethod
    def features() -> dict[str, Column]:
        return quantize_features(*_QUANTIZATION_GRIDS)

    @staticmethod
    def label() -> Column:
        return col("on_ground").cast("int")

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a `predicted` column. Thresholding at the on-ground base rate weights both classes equally."""
        exceeds_threshold = col("estimate") > min(self.overall_mean, 0.5)
        return (
            self.estimate(examples)
            .withColumn("predicted", exceeds_threshold)
            .drop("estimate")
        )


class SpeedModel(ForestModel):
    """Estimates speed from altitudes, vertical rate and the ground flag."""

    depth = 5

    @staticmethod
    def features() -> dict[str, Column]:
        ground_flag = gridded(col("on_ground").cast("double"), 1, 0, 1)
        return {
            **quantize_features("baro_altitude", "geo_altitude", "vertical_rate"),
            "grounded": ground_flag,
        }

    @staticmethod
    def label() -> Column:
        """Return the rounded speed, clamped to a plausible range so that outliers don't inflate the means."""
        return rint(clamp(finite("velocity"), 0, MAX_SPEED)).cast("int")

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a `predicted_velocity` column."""
        return self.estimate(examples).withColumnRenamed(
            "estimate", "predicted_velocity"
        )


def impute_missing_readings(
    states: DataFrame, ground_model: GroundModel, speed_model: SpeedModel
) -> DataFrame:
    """Return only the reports missing a ground flag or finite speed, with those values imputed and flagged.

    The ground flag is imputed first because it is a feature of the speed model.
    """
    missing_indicators = {
        "on_ground_filled": col("on_ground").isNull(),
        "velocity_filled": finite("velocity").isNull(),
    }
    incomplete_df = states.withColumns(missing_indicators).filter(
        col("on_ground_filled") | col("velocity_filled")
    )
    ground_imputed_df = ground_model.predict(incomplete_df).withColumn(
        "on_ground", coalesce("on_ground", "predicted")
    )
    imputed_df = speed_model.predict(ground_imputed_df).withColumn(
        "velocity", coalesce(finite("velocity"), "predicted_velocity")
    )
    return imputed_df.select(*incomplete_df.columns)
