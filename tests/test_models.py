"""Tests for the models. Accuracy is evaluated on holdout data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from flightlake.models.outlook import LandingModel, PositionModel
from flightlake.models.readings import GroundModel, SpeedModel, impute_missing_readings
from flightlake.plans import sql
from flightlake.schema import ARCHIVE_ROW_SCHEMA
from flightlake.sources.tables import read_table
from tests.awkward import MIDNIGHT, epoch_to_datetime
from tests.compare import assert_same_rows

HOLDOUT_FILTER = f"time_position >= {MIDNIGHT}"


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def haversine_km(lat_a, lon_a, lat_b, lon_b):
    lat_a, lon_a, lat_b, lon_b = map(np.radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


@pytest.mark.parametrize("kind", [GroundModel, SpeedModel])
def test_predictions_are_independent_of_training_data_partitioning(
    spark, sample_dir, kind
):
    flights_df = read_table(spark, sample_dir, "flights_raw")
    assert_same_rows(
        kind.fit(flights_df).predict(flights_df),
        kind.fit(flights_df.repartition(5)).predict(flights_df),
    )


@pytest.mark.parametrize("kind", [GroundModel, LandingModel, PositionModel])
def test_save_and_load_preserve_predictions(spark, tiny_dir, folder, kind):
    examples_df = kind.examples(read_table(spark, tiny_dir, "flights_raw"))
    model = kind.fit(examples_df)
    model.save(spark, folder)
    assert_same_rows(
        kind.load(spark, folder).predict(examples_df), model.predict(examples_df)
    )


def test_imputation_recovers_masked_readings(spark, sample_dir):
    flights_df = read_table(spark, sample_dir, "flights_raw")
    train_df = flights_df.where(f"NOT {HOLDOUT_FILTER}")
    holdout_df = flights_df.where(f"{HOLDOUT_FILTER} AND velocity IS NOT NULL")
    null_columns = {
        "on_ground": lit(None).cast("boolean"),
        "velocity": lit(None).cast("double"),
    }
    masked_df = holdout_df.withColumns(
        {"true_flag": col("on_ground"), "true_speed": col("velocity"), **null_columns}
    )
    result = frame(
        impute_missing_readings(
            masked_df, GroundModel.fit(train_df), SpeedModel.fit(train_df)
        )
    )
    assert (result.on_ground == result.true_flag).mean() >= 0.9
    baseline_mae = (result.true_speed - result.true_speed.median()).abs().mean()
    assert (result.velocity - result.true_speed).abs().mean() <= 0.65 * baseline_mae


def make_flight(icao24, start, end, perturbation=0.0, speed=200.0, turn_rate=0.0):
    """Build a synthetic one-hour flight between two (latitude, longitude) points."""
    return [
        {
            "icao24": icao24,
            "time_position": MIDNIGHT + 60 * minute,
            "latitude": start[0] + (end[0] - start[0]) * minute / 60 + perturbation,
            "longitude": (start[1] + (end[1] - start[1]) * minute / 60 + 180) % 360
            - 180,
            "baro_altitude": min(minute, 60 - minute, 20) * 500.0 + perturbation * 1000,
            "velocity": speed + perturbation * 50,
            "true_track": (90 + turn_rate * minute) % 360,
            "fetch_time": epoch_to_datetime(MIDNIGHT + 60 * minute),
        }
        for minute in range(61)
    ]
