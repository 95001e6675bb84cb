"""Great-circle distance using the haversine formula."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from fitmill.functions.numbers import all_finite
from fitmill.functions.sqltext import double, identifier

# The duration models use two conventions: the Earth's radius rounded to whole kilometres, and the
# mean radius with a small offset under the square root.
ROUNDED_RADIUS_KM = 6371.0
MEAN_RADIUS_KM = 6371.0088
MEAN_RADIUS_OFFSET = 1e-15


def great_circle_km(
    coordinates: Sequence[str], radius_km: float, offset: float = 0.0
) -> Column:
    """Return the distance between two points given as (longitude, latitude, longitude, latitude).

    The result is null if a coordinate is null or infinite, or if `offset` pushes antipodal points
    outside the arcsine's domain. Otherwise it is NaN if a coordinate is NaN.
    """
    lon1, lat1, lon2, lat2 = quoted_columns = [identifier(name) for name in coordinates]
    haversine = f"""
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"""
    half_angle = f"asin(sqrt(greatest({haversine} + {double(offset)}, 0D)))"
    none_infinite = " AND ".join(
        f"abs({column}) <> double('inf')" for column in quoted_columns
    )
    return when(
        all_finite(coordinates),
        expr(f"nanvl({double(2 * radius_km)} * {half_angle}, NULL)"),
    ).when(expr(none_infinite), float("nan"))


def plain_km(coordinates: Sequence[str]) -> Column:
    """Return the distance using a radius of 6371 km. Identical points give 0."""
    return great_circle_km(coordinates, ROUNDED_RADIUS_KM)


def mean_radius_distance_km(coordinates: Sequence[str]) -> Column:
    """Return the distance using the Earth's mean radius. Identical points give about 0.4 metres."""
    return great_circle_km(coordinates, MEAN_RADIUS_KM, MEAN_RADIUS_OFFSET)
