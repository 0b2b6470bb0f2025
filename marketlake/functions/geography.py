"""Brazilian state and region lookups, bounding box checks and distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions import ColumnOrName, as_column
from marketlake.functions.labels import map_code_to_label

# The 27 federative units of Brazil, by official region.
REGION_STATES = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
STATES = tuple(state for states in REGION_STATES.values() for state in states)

# Brazil's bounding box in degrees. Bounds are inclusive.
LATITUDE_RANGE = (-33.7, 5.2)
LONGITUDE_RANGE = (-73.9, -34.8)

EARTH_RADIUS_KM = 6371.0


def normalize_state(state: ColumnOrName) -> Column:
    """Trim and uppercase a state code. Return null if it is not a valid state."""
    code = F.upper(F.trim(state))
    return F.when(code.isin(*STATES), code)


def region_of(state: ColumnOrName) -> Column:
    """Return the region for a state code, or null if the code is unknown."""
    return map_code_to_label(state, REGION_STATES)


def is_inside_country(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Return whether a point is within Brazil's bounding box."""
    return as_column(lat).between(*LATITUDE_RANGE) & as_column(lng).between(
        *LONGITUDE_RANGE
    )


def distance_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km between two points given in degrees, or null if any coordinate is null."""
    sin_half_dlat = F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2)
    sin_half_dlng = F.sin((F.radians(lng_b) - F.radians(lng_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
        * sin_half_dlng
        * sin_half_dlng
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
