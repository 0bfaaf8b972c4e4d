"""Positions, bounding boxes and distances on a spherical Earth."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, atan2, col, cos, floor, radians, sin, sqrt, when

from flightlake.functions.columns import ColumnOrName, as_column
from flightlake.functions.numbers import clamp, is_finite

EARTH_RADIUS_KM = 6371.0


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive minimum and maximum bounds for latitude and longitude."""

    lamin: float
    lamax: float
    lomin: float
    lomax: float

    def holds_position(
        self, latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
    ) -> Column:
        """Check whether the row's latitude and longitude are within the bounding box."""
        latitude = as_column(latitude)
        longitude = as_column(longitude)
        return latitude.between(self.lamin, self.lamax) & longitude.between(
            self.lomin, self.lomax
        )


# Collection areas over Europe: WIDE_BOX for the collector and NARROW_BOX for the CSV export.
WIDE_BOX = BoundingBox(lamin=35.0, lamax=70.0, lomin=-10.0, lomax=40.0)
NARROW_BOX = BoundingBox(lamin=35.0, lamax=60.0, lomin=-10.0, lomax=30.0)

GLOBE = BoundingBox(lamin=-90.0, lamax=90.0, lomin=-180.0, lomax=180.0)


def has_valid_coordinates() -> Column:
    """Check whether latitude and longitude are non-null and in range."""
    return GLOBE.holds_position()


def drawable(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Check whether both coordinates are finite and nonzero. The map treats a zero coordinate as missing."""
    is_nonzero = (col(latitude) != 0) & (col(longitude) != 0)
    return is_nonzero & is_finite(latitude) & is_finite(longitude)


def grid_cell(degrees: ColumnOrName, cells_per_degree: float = 1) -> Column:
    """Return the grid cell index of a coordinate, rounding toward negative infinity."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def extent(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> list[Column]:
    """Return aggregates for the bounding box of a group's positions."""
    return [
        F.min(latitude).alias("lamin"),
        F.max(latitude).alias("lamax"),
        F.min(longitude).alias("lomin"),
        F.max(longitude).alias("lomax"),
    ]


def merge_extents() -> list[Column]:
    """Return aggregates that merge a group's bounding boxes into one."""
    return [
        F.min("lamin").alias("lamin"),
        F.max("lamax").alias("lamax"),
        F.min("lomin").alias("lomin"),
        F.max("lomax").alias("lomax"),
    ]


def great_circle_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the haversine distance in kilometres between two positions given in degrees."""
    lat_term = sin(radians(as_column(lat_b) - as_column(lat_a)) / 2)
    lon_term = sin(radians(as_column(lon_b) - as_column(lon_a)) / 2)
    haversine = lat_term**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term**2
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def earth_xyz(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates in km, which are continuous at the poles and the antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)


def wrap_degrees(angle: Column) -> Column:
    """Normalize an angle to [-180, 180]. The input must be at most 360 degrees outside that range."""
    return (
        when(angle > 180, angle - 360).when(angle < -180, angle + 360).otherwise(angle)
    )


def destination(
    bearing: ColumnOrName, distance_km: ColumnOrName
) -> tuple[Column, Column]:
    """Compute the destination latitude and longitude along a great circle from the row's position."""
    lat = radians("latitude")
    bearing_rad = radians(bearing)
    arc = as_column(distance_km) / EARTH_RADIUS_KM
    sin_dest_lat = sin(lat) * cos(arc) + cos(lat) * sin(arc) * cos(bearing_rad)
    delta_lon = atan2(
        sin(bearing_rad) * sin(arc) * cos(lat), cos(arc) - sin(lat) * sin_dest_lat
    )
    return (
        F.degrees(asin(clamp(sin_dest_lat, -1.0, 1.0))),
        wrap_degrees(col("longitude") + F.degrees(delta_lon)),
    )


def bearing_to(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Compute the initial bearing, in [-180, 180] degrees, from the row's position to the given position."""
    origin_lat = radians("latitude")
    dest_lat = radians(latitude)
    delta_lon = radians(as_column(longitude) - col("longitude"))
    north_component = cos(origin_lat) * sin(dest_lat) - sin(origin_lat) * cos(
        dest_lat
    ) * cos(delta_lon)
    return F.degrees(atan2(sin(delta_lon) * cos(dest_lat), north_component))
