"""Finishing times of coming distance races, forecast from earlier results.

Runners take more time per kilometre over longer races, by about the same power
of the distance.  That power comes from comparing each athlete's own results; an
athlete's level and a course's are shrunk means of what it leaves unexplained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.difficulty import log_pace, timed_distance_results

DEFAULT_YEAR = 2024
# Results without an effect that a mean is held to have besides its own.
ATHLETE_WEIGHT = 0.3
COURSE_WEIGHT = 5.0
COURSE = ["event_name", "event_distance_km"]


def finish_time_forecast(silver: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Actual, baseline and predicted hours of every result from ``year`` on; only earlier ones are learnt from.

    The baseline is the distance over the athlete's mean speed so far, NULL for newcomers.
    A newcomer is forecast at the average level, and so is a course without earlier results.
    """
    results = timed_distance_results(silver).select(
        "event_id", "athlete_id", "athlete_performance", "year_of_event", F.coalesce("event_name", F.lit("")).alias("event_name"),
        "event_distance_km", "hours", log_pace().alias("pace"), F.log(F.col("event_distance_km").cast("double")).alias("length"))
    past = results.where(F.col("year_of_event") < year)

    sums = past.groupBy("athlete_id").agg(
        F.count("*").alias("n"), F.sum("pace").alias("pace"), F.sum("length").alias("length"),
        F.sum(F.col("pace") * F.col("length")).alias("both"), F.sum(F.col("length") ** 2).alias("square"),
        F.avg(F.col("event_distance_km").cast("double") / F.col("hours")).alias("speed"))
    within, spread, n, pace, length = sums.agg(
        F.sum(F.col("both") - F.col("pace") * F.col("length") / F.col("n")),
        F.sum(F.col("square") - F.col("length") ** 2 / F.col("n")), F.sum("n"), F.sum("pace"), F.sum("length")).first()
    # Nobody has run two distances yet if the spread is no more than rounding errors.
    power = within / spread if spread and spread > 1e-9 * n else 0.0
    average = (pace - power * length) / n if n else None

    def unexplained(pace: str = "pace", length: str = "length", n: float | str = 1.0):
        count = F.col(n) if isinstance(n, str) else F.lit(n)
        return F.col(pace) - F.lit(power) * F.col(length) - F.lit(average).cast("double") * count

    athletes = sums.select("athlete_id", "speed", (unexplained(n="n") / (F.col("n") + ATHLETE_WEIGHT)).alias("level"))
    courses = (past.join(athletes, "athlete_id").groupBy(*COURSE)
               .agg((F.sum(unexplained() - F.col("level")) / (F.count("*") + COURSE_WEIGHT)).alias("course")))
    coming = (results.where((F.col("year_of_event") < year).isNull() | (F.col("year_of_event") >= year))
              .join(athletes, "athlete_id", "left").join(courses, COURSE, "left"))
    distance = F.col("event_distance_km").cast("double")
    predicted = distance * F.exp(F.lit(average).cast("double") + F.lit(power) * F.col("length")
                                 + F.coalesce("level", F.lit(0.0)) + F.coalesce("course", F.lit(0.0)))
    return coming.select("event_id", "athlete_id", "athlete_performance", "hours",
                         (distance / F.col("speed")).alias("baseline_hours"), predicted.alias("predicted_hours"))
