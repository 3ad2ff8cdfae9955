"""The location list that drives the daily fetch.

Coordinates arrive as text.  They are trimmed and read as plain decimal
numbers (a leading sign and trailing zeros are fine); anything else — a
comma decimal, an empty string, words, a degree sign — reads as NULL.  A
listing is valid when both numbers are present and within the globe's
ranges.  Names are kept exactly: case, accents and white space distinguish
cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import decimal_text_to_double


def location_list(locations: DataFrame) -> DataFrame:
    """One row per listing: id, name, numeric coordinates and a validity flag."""
    lat = decimal_text_to_double("lat")
    lon = decimal_text_to_double("lon")
    typed = locations.select("location_id", "name", lat.alias("latitude"),
                             lon.alias("longitude"))
    valid = (F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return typed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def split_locations(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fetchable listings, quarantined listings with invalid coordinates)."""
    typed = location_list(locations)
    return typed.where(F.col("valid")), typed.where(~F.col("valid"))


# The same typing in SQL over a table named ``locations``.
LOCATION_LIST_SQL = r"""
WITH t AS (
    SELECT location_id, name,
           CASE WHEN regexp_full_match(trim(lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(trim(lat) AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(trim(lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(trim(lon) AS DOUBLE) END AS longitude
    FROM locations)
SELECT location_id, name, latitude, longitude,
       coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS valid
FROM t
"""
