"""Establishments of the same activity close to each other.

Positions are laid on a grid whose cells are as wide as the distance asked
for, so all neighbours of a position are in its cell or the eight around it,
and one equality join finds them.  Establishments at one position are counted
before the join, which keeps malls and office towers from pairing up with
themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regsnap.operators.analytics import LAT_BOX, coordinate_class

EARTH_RADIUS = 6_371_000.0


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two positions in degrees."""
    up, across = F.sin(F.radians(lat1 - lat2) / 2), F.sin(F.radians(lon1 - lon2) / 2)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * across * across))


def nearby_competitors(open_now: DataFrame, metres: float = 500.0) -> DataFrame:
    """For each establishment with a usable position and an activity: how many
    others of that activity are within ``metres``, and the nearest of them.

    ``open_now`` has one row per ``id`` with ``codigo_act``, ``latitud`` and ``longitud``."""
    usable = coordinate_class(F.col("latitud"), F.col("longitud")) == "ok"
    points = open_now.where(usable & F.col("codigo_act").isNotNull()).select(
        "id", F.regexp_replace("codigo_act", r"\.0$", "").alias("codigo_act"),
        F.col("latitud").cast("double").alias("lat"), F.col("longitud").cast("double").alias("lon"))
    here = Window.partitionBy("codigo_act", "lat", "lon").orderBy("id")
    least = F.first("id").over(here)
    points = points.withColumn("same_place", F.when(F.col("id") == least, F.lead("id").over(here)).otherwise(least))

    # a cell has to be as high and as wide as the distance, also in the north, where degrees of longitude are shortest
    high = math.degrees(metres / EARTH_RADIUS) * 1.001
    wide = high / math.cos(math.radians(LAT_BOX[1]))
    places = (points.groupBy("codigo_act", "lat", "lon").agg(F.count("*").alias("n"), F.min("id").alias("least"))
              .withColumn("y", F.floor(F.col("lat") / high)).withColumn("x", F.floor(F.col("lon") / wide)))
    around = F.array(*[F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    others = places.select("codigo_act", F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), "n", "least", F.explode(around).alias("cell")).select(
        "codigo_act", "lat2", "lon2", "n", "least", "cell.x", "cell.y")
    distance = great_circle(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    elsewhere = (F.col("lat") != F.col("lat2")) | (F.col("lon") != F.col("lon2"))
    near = (places.drop("n", "least").join(others, ["codigo_act", "x", "y"]).where(elsewhere).withColumn("m", distance)
            .where(F.col("m") <= metres).groupBy("codigo_act", "lat", "lon")
            .agg(F.sum("n").alias("others"), F.min(F.struct("m", "least")).alias("nearest")))
    found = points.join(places.select("codigo_act", "lat", "lon", "n"), ["codigo_act", "lat", "lon"]).join(near, ["codigo_act", "lat", "lon"], "left")
    return found.select(
        "id", "codigo_act", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).cast("long").alias("competitors"),
        F.coalesce("same_place", "nearest.least").alias("nearest_id"),
        F.when(F.col("same_place").isNotNull(), 0.0).otherwise(F.col("nearest.m")).alias("nearest_m"))
