"""Each site's nearest sites on the globe, and comparisons with them.

Sites are points on a unit sphere, sorted into cubic cells of LEVELS sizes, each
twice as wide as the one before.  A site starts at the smallest cell that holds
enough sites: they lie within the cell's diagonal, which the next size exceeds, so
the nearest ones all lie in the 27 cells of that size around it.  One equality
join finds them, in dense and in empty regions alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The largest cell, 4 wide, holds the whole sphere; the smallest is about 100 m wide.
LEVELS = 18
_CELL = ["level", "x", "y", "z"]


def _width(level: Column) -> Column:
    return F.lit(4.0) / F.pow(F.lit(2.0), F.lit(LEVELS) - level)


def _haversine(a: str, b: str) -> Column:
    """Grows with the great-circle distance between two sites, 0 for the same place."""
    at = lambda side, name: F.radians(F.col(f"{side}.{name}"))
    up, across = F.sin((at(a, "latitude") - at(b, "latitude")) / 2), F.sin((at(a, "longitude") - at(b, "longitude")) / 2)
    return up * up + F.cos(at(a, "latitude")) * F.cos(at(b, "latitude")) * across * across


def nearest_sites(sites: DataFrame, k: int) -> DataFrame:
    """location and neighbour: for every site (location, latitude, longitude) its k
    nearest others, equal distances in order of name; all others if there are fewer.

    Names are distinct and coordinates not null.  Of the sites at one place only the
    first k + 1 by name can be anyone's neighbours, so a crowded place costs no more
    than others.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    # Offset by 1, so that the largest cell isn't cut at 0.
    placed = sites.select(
        "location", "latitude", "longitude",
        (F.cos(lat) * F.cos(lon) + 1).alias("px"), (F.cos(lat) * F.sin(lon) + 1).alias("py"), (F.sin(lat) + 1).alias("pz"),
    )
    by_name = Window.partitionBy("latitude", "longitude").orderBy("location")
    able = placed.withColumn("_n", F.row_number().over(by_name)).where(F.col("_n") <= k + 1).drop("_n")
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    cells = able.select("*", level).select("*", *[F.floor(F.col(f"p{c}") / _width(F.col("level"))).alias(c) for c in "xyz"])
    full = cells.groupBy(*_CELL).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > k) | (F.col("level") == LEVELS))
    points = able.select("latitude", "longitude", "px", "py", "pz").distinct()
    own = points.join(cells.join(full, _CELL).groupBy("latitude", "longitude").agg(F.min("level").alias("level")), ["latitude", "longitude"])
    around = own.withColumn("level", F.least(F.col("level") + 1, F.lit(LEVELS)))
    for c in "xyz":
        here = F.floor(F.col(f"p{c}") / _width(F.col("level")))
        around = around.withColumn(c, F.explode(F.sequence(here - 1, here + 1)))
    met = around.alias("a").join(cells.alias("b"), _CELL).select("a.latitude", "a.longitude", F.col("b.location").alias("neighbour"), _haversine("a", "b").alias("distance"))
    # One more than asked for, as a site's own place lists the site itself.
    first = Window.partitionBy("latitude", "longitude").orderBy("distance", "neighbour")
    listed = met.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k + 1)
    pairs = sites.select("location", "latitude", "longitude").join(listed, ["latitude", "longitude"]).where("location != neighbour")
    rank = F.row_number().over(Window.partitionBy("location").orderBy("distance", "neighbour"))
    return pairs.withColumn("_n", rank).where(F.col("_n") <= k).select("location", "neighbour")


def placed_sites(locations: DataFrame, monthly: DataFrame) -> DataFrame:
    """Catalog sites with a single entry, both coordinates and monthly averages.
    `locations` is the clean catalog with its number of entries."""
    sites = locations.where("entries = 1 and latitude is not null and longitude is not null")
    return sites.join(monthly.select("location").distinct(), "location", "left_semi").select("location", "latitude", "longitude")


def neighbour_comparison(monthly: DataFrame, locations: DataFrame, k: int = 5) -> DataFrame:
    """Monthly averages of placed sites beside the mean of their k nearest sites' averages."""
    sites = placed_sites(locations, monthly)
    theirs = monthly.select("month", "pollutant", F.col("location").alias("neighbour"), F.col("avg").alias("_theirs"))
    around = nearest_sites(sites, k).join(theirs, "neighbour").groupBy("month", "location", "pollutant")
    around = around.agg(F.count("_theirs").cast("int").alias("neighbours"), F.avg("_theirs").alias("neighbour_avg"))
    own = monthly.join(sites.select("location"), "location", "left_semi")
    mean = F.col("neighbour_avg")
    return own.join(around, ["month", "location", "pollutant"], "left").select(
        "month", "location", "pollutant", "avg", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), mean, F.when(mean != 0, F.col("avg") / mean).alias("ratio")
    )
