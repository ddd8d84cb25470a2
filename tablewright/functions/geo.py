"""Coordinates of position reports: text degrees to numbers and a status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .patterns import DECIMAL_TEXT_PATTERN
from .text import col_of, edge_trim

# Bounding box of usable positions, in degrees (inclusive).
LON_RANGE = (73.0, 136.0)
LAT_RANGE = (3.0, 54.0)


def degrees_text(c: str | Column) -> Column:
    """The trimmed text when it reads as a decimal number, else NULL."""
    t = edge_trim(col_of(c))
    return F.when(t.rlike(DECIMAL_TEXT_PATTERN), t)


def degrees(c: str | Column) -> Column:
    return degrees_text(c).cast("double")


def position_status(lon: str | Column, lat: str | Column) -> Column:
    """missing, not_numeric, zero, out_of_range or ok; the first match wins."""
    lon, lat = col_of(lon), col_of(lat)
    lon_t, lat_t = edge_trim(lon), edge_trim(lat)
    lon_d, lat_d = degrees(lon), degrees(lat)
    return (
        F.when(lon.isNull() | lat.isNull() | (lon_t == "") | (lat_t == ""), "missing")
        .when(lon_d.isNull() | lat_d.isNull(), "not_numeric")
        .when((lon_d == 0) & (lat_d == 0), "zero")
        .when(
            ~lon_d.between(*LON_RANGE) | ~lat_d.between(*LAT_RANGE),
            "out_of_range",
        )
        .otherwise("ok")
    )


def usable_position(lon: str | Column, lat: str | Column) -> Column:
    """Whether the position's status is ok, in fewer steps: only numbers are in
    range, and zero is not."""
    return F.coalesce(degrees(lon).between(*LON_RANGE) & degrees(lat).between(*LAT_RANGE), F.lit(False))


def grid_cell(c: str | Column) -> Column:
    """The 0.01-degree cell of a position: its degrees times 100, cut at the
    second decimal of the text, which is exact for any number of digits.
    Usable positions are positive, so cutting rounds down."""
    return F.floor(F.regexp_extract(degrees_text(c), r"\A[+]?[0-9]*(?:[.][0-9]{0,2})?", 0).try_cast("decimal(38,2)") * 100).cast("int")


#: Mean radius of the Earth.
EARTH_KM = 6371


def distance_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column) -> Column:
    """The great-circle distance of two positions in degrees."""
    across = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(across + along), F.lit(1.0)))
