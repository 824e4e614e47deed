"""How slow each distance race is for the same runners.

The log of each result's hours per kilometre is explained by a constant, an
athlete and a race.  The effects minimise the squared errors plus the squares of all effects.
Given the other two, an athlete's best effect is a shrunk mean, so athletes drop out
and a linear system over the races is left, solved by conjugate gradients.
One step reads the results once: what a race effect changes, less what athletes take up of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions import race
from stridelake.session import run_folder

# Bound on the length of the remaining gradient.  Effects are at most about twice as far off.
TOLERANCE = 1e-4


def timed_distance_results(silver: DataFrame) -> DataFrame:
    """Results of known athletes with a length in kilometres and ``hours``, both above zero."""
    timed = silver.withColumn("hours", race.performance_hours("athlete_performance"))
    return timed.where("athlete_id IS NOT NULL AND event_distance_km > 0 AND hours > 0")


def log_pace() -> Column:
    """The natural logarithm of hours per kilometre."""
    return F.log(F.col("hours") / F.col("event_distance_km").cast("double"))


def left_by_athletes(cells: DataFrame, value: Column) -> DataFrame:
    """Per race the sum of ``value`` (a total over each cell's results) less the athletes' shrunk means."""
    valued = cells.select("athlete_id", "race", "n", value.alias("value"))
    means = valued.groupBy("athlete_id").agg((F.sum("value") / (F.sum("n") + 1)).alias("mean"))
    return valued.join(means, "athlete_id").groupBy("race").agg(F.sum(F.col("value") - F.col("n") * F.col("mean")).alias("left"))


def race_difficulty(silver: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per race (event_id and event_distance_km): its results and its time per kilometre relative to the average race."""
    spark, folder = silver.sparkSession, run_folder(silver.sparkSession, "race-difficulty")

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    key = ["event_id", "event_distance_km"]
    results = timed_distance_results(silver).groupBy("athlete_id", *key).agg(
        F.count("*").alias("n"), F.sum(log_pace()).alias("total"))
    results = stored(results, "results")
    races = stored(results.groupBy(*key).agg(F.sum("n").alias("results"))
                   .withColumn("race", F.monotonically_increasing_id()), "races")
    cells = stored(results.join(races.drop("results"), key).select("athlete_id", "race", "n", "total"), "cells")

    # Per race: effect, gradient and direction of the search.  The constant has the same three here.
    gradient = F.col("left")
    state = stored(races.select("race", "results").join(left_by_athletes(cells, F.col("total")), "race")
                   .select("race", "results", F.lit(0.0).alias("effect"), gradient.alias("gradient"),
                           (gradient / (F.col("results") + 1)).alias("direction")), "state-0")
    count, base_gradient, size = state.agg(
        F.sum("results"), F.sum("gradient"), F.sum(F.col("gradient") ** 2 / (F.col("results") + 1))).first()
    if not count:
        return races.select(*key, "results", F.lit(1.0).alias("difficulty"))
    base_direction = base_gradient / count
    size += base_gradient * base_direction
    step = 0
    while True:
        step += 1
        moved = cells.join(state.select("race", "direction"), "race")
        change = left_by_athletes(moved, F.col("n") * (F.col("direction") + F.lit(base_direction)))
        # The constant is not held back by a square of its own.
        state = stored(state.join(change, "race").withColumn("change", F.col("left") + F.col("direction")), f"state-{step}")
        g, c, weight = F.col("gradient"), F.col("change"), F.col("results") + 1
        base_change, along, gg, gc, cc, scaled_gg, scaled_gc, scaled_cc = state.agg(
            F.sum("left"), F.sum(F.col("direction") * c), *map(F.sum, (g * g, g * c, c * c)),
            *map(F.sum, (g * g / weight, g * c / weight, c * c / weight))).first()
        length = size / (along + base_direction * base_change)
        base_gradient -= length * base_change
        squares = gg - 2 * length * gc + length ** 2 * cc + base_gradient ** 2
        new_size = scaled_gg - 2 * length * scaled_gc + length ** 2 * scaled_cc + base_gradient ** 2 / count
        turn, size = new_size / size, new_size
        base_direction = base_gradient / count + turn * base_direction
        gradient = g - F.lit(length) * c
        state = state.select("race", "results", (F.col("effect") + F.lit(length) * F.col("direction")).alias("effect"),
                             gradient.alias("gradient"), (gradient / weight + F.lit(turn) * F.col("direction")).alias("direction"))
        if max(squares, 0.0) ** 0.5 <= tolerance:
            break
    return races.join(state.select("race", "effect"), "race").select(*key, "results", F.exp("effect").alias("difficulty"))
