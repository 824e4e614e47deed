"""Landed speeds profiled file by file, and how each month's differ from all earlier ones.

A landed file's speeds are kept as a mergeable quantile sketch.  Months and
everything landed up to a month are merged from those, so a new file is read once and old files never again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions import race

SKETCH_SIZE = 4000  # rank error of about 0.15 %
GRID = 200  # quantiles by which a month is compared with earlier ones
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def file_profiles(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file its month (UTC), result rows, speeds and the sketch of its finite speeds."""
    speed = race.decimal_double("athlete_average_speed")
    finite = F.when(~F.isnan(speed) & (F.abs(speed) < float("inf")), speed)
    profiles = rows.select("file_name", finite.alias("speed")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("results"), F.count("speed").alias("speeds"),
        F.kll_sketch_agg_double("speed", F.lit(SKETCH_SIZE)).alias("sketch"))
    month = F.trunc(F.to_date("arrived_at"), "month").alias("month")
    return files.select("file_name", month).join(profiles, "file_name", "left").fillna(0, ["results", "speeds"])


def new_files(files: DataFrame, profiles: DataFrame) -> DataFrame:
    """Landed files that have no profile yet."""
    return files.join(profiles.select("file_name"), "file_name", "left_anti")


def even_quantiles(sketch: str) -> Column:
    """``GRID`` values, each standing for an equal share of the sketch's values."""
    return F.kll_sketch_get_quantile_double(sketch, F.array(*(F.lit((i + 0.5) / GRID) for i in range(GRID))))


def largest_gap(one: str, other: str) -> Column:
    """The largest difference between the shares of two columns' even quantiles up to any value.

    Such a share is within half of ``1 / GRID`` of that of the values themselves.
    """
    def up_to(side: str, x: Column) -> Column:
        return F.size(F.filter(side, lambda value: value <= x))

    return F.array_max(F.transform(F.array_distinct(F.concat(one, other)), lambda x: F.abs(up_to(one, x) - up_to(other, x)))) / GRID


def landing_drift(profiles: DataFrame) -> DataFrame:
    """Per month in which files landed: quantiles of all speeds landed so far, and the month's drift from those before it."""
    months = profiles.groupBy("month").agg(
        F.sum("results").alias("results"), F.sum("speeds").alias("speeds"),
        F.kll_merge_agg_double(F.when(F.col("speeds") > 0, F.col("sketch")), F.lit(SKETCH_SIZE)).alias("sketch"))
    # One row a month, so this order over all of them stays small.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = months.withColumn("total", F.sum("speeds").over(so_far)).withColumn(
        "landed", F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).over(so_far))
    earlier = running.withColumn("before", F.lag("landed").over(Window.orderBy("month")))
    quantiles = (F.when(F.col("total") > 0, F.kll_sketch_get_quantile_double("landed", F.lit(q))).alias(name)
                 for name, q in QUANTILES.items())
    both = (F.col("speeds") > 0) & (F.col("total") > F.col("speeds"))
    compared = earlier.select("month", "results", "speeds", *quantiles, F.when(both, even_quantiles("sketch")).alias("own"),
                              F.when(both, even_quantiles("before")).alias("earlier"))
    return compared.withColumn("drift", largest_gap("own", "earlier")).drop("own", "earlier")
