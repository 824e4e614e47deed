"""What athletes' entries say about each other: races on the same days, and birth years from age categories."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.model import GOLD_SQL_CTE, dim_athlete
from stridelake.operators.races import RACE, with_race_dates

BIN_DAYS = 7


def overlapping_race_entries(results: DataFrame) -> DataFrame:
    """Every two results of one athlete in different races that have a day in common.

    ``results`` is silver with the raw ``event_dates``.  Of two such races the later one starts on a
    day of the other.  So a result is looked up by the week of its start among the weeks that others
    cover, and an athlete's results are never all paired up.
    """
    dated = (with_race_dates(results).where("athlete_id IS NOT NULL AND start_date <= end_date")
             .select("athlete_id", "athlete_performance", *RACE))
    week = F.floor(F.unix_date("start_date") / BIN_DAYS)
    last_week = F.floor(F.unix_date("end_date") / BIN_DAYS)
    running = dated.select("athlete_id", F.explode(F.sequence(week, last_week)).alias("week"), F.struct(*dated.columns).alias("a"))
    starting = dated.select("athlete_id", week.alias("week"), F.struct(*dated.columns).alias("b"))
    same_race = reduce(and_, (F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in RACE))
    a, b = (F.struct(f"{side}.event_id", f"{side}.athlete_performance") for side in "ab")
    started = (F.col("a.start_date") < F.col("b.start_date")) | ((F.col("a.start_date") == F.col("b.start_date")) & (a < b))
    pairs = running.join(starting, ["athlete_id", "week"]).where(started & (F.col("b.start_date") <= F.col("a.end_date")) & ~same_race)
    first, second = F.least(a, b), F.greatest(a, b)
    return pairs.select("athlete_id", first["event_id"].alias("event_id"), first["athlete_performance"].alias("athlete_performance"),
                        second["event_id"].alias("other_event_id"), second["athlete_performance"].alias("other_performance"),
                        F.col("b.start_date").alias("shared_from"), F.least("a.end_date", "b.end_date").alias("shared_to"))


# Youngest and oldest age of each class behind the letter of an age category.
AGE_CLASSES = {"U23": (0, 22), "H": (23, 34), **{str(age): (age, age + 4) for age in range(35, 80, 5)}, "80": (80, 100)}
WIDEST_GUESS = 4  # years between the first and last candidate of a birth year that is still given


def athlete_birth_years(silver: DataFrame) -> DataFrame:
    """Each athlete's birth year by the age categories raced in.

    The candidates are the years that fit most of the athlete's results.  The
    stated year stands if it is one; otherwise the middle candidate is taken if they lie close together.
    """
    classes = F.create_map(*(F.lit(x) for name, ages in AGE_CLASSES.items() for x in (name, F.array(*map(F.lit, ages)))))
    ages = F.when(F.substring("athlete_age_category", 1, 1).isin("M", "W"),
                  F.try_element_at(classes, F.expr("substring(athlete_age_category, 2)")))
    rows = (silver.where("athlete_id IS NOT NULL").groupBy("athlete_id", "year_of_event", ages.alias("ages"))
            .agg(F.count(F.lit(1)).alias("n")).where("ages IS NOT NULL")
            # All that follows is per athlete, so the many possible birth years are never shuffled.
            .repartition("athlete_id"))
    born = F.explode(F.sequence(F.col("year_of_event") - F.col("ages")[1], F.col("year_of_event") - F.col("ages")[0]))
    fits = rows.select("athlete_id", born.alias("born"), "n").groupBy("athlete_id", "born").agg(F.sum("n").alias("n"))
    # An athlete has a few hundred possible birth years at most.
    best = (fits.groupBy("athlete_id", "n").agg(F.sort_array(F.collect_list("born")).alias("years"))
            .groupBy("athlete_id").agg(F.max(F.struct(F.col("n").alias("fitting_rows"), "years")).alias("best")))
    totals = rows.groupBy("athlete_id").agg(F.sum("n").alias("class_rows"))
    stated = dim_athlete(silver).select("athlete_id", F.col("athlete_year_of_birth").alias("stated_year"))
    known = (totals.join(best, "athlete_id").join(stated, "athlete_id")
             .select("athlete_id", "class_rows", "best.fitting_rows", F.array_min("best.years").alias("born_from"),
                     F.array_max("best.years").alias("born_to"), "stated_year", "best.years"))
    middle = F.element_at("years", F.ceil(F.size("years") / 2).cast("int"))
    year = (F.when(F.array_contains("years", F.col("stated_year")), F.col("stated_year"))
            .when(F.col("born_to") - F.col("born_from") <= WIDEST_GUESS, middle))
    return known.withColumn("birth_year", year).drop("years")


# --- reference SQL (DuckDB, over the landed tables as views) ----------------

ATHLETE_BIRTH_YEARS_SQL = "WITH " + GOLD_SQL_CTE + """,
classes(class, lo, hi) AS (VALUES ('U23', 0, 22), ('H', 23, 34), ('35', 35, 39), ('40', 40, 44), ('45', 45, 49),
    ('50', 50, 54), ('55', 55, 59), ('60', 60, 64), ('65', 65, 69), ('70', 70, 74), ('75', 75, 79), ('80', 80, 100)),
classed AS (SELECT athlete_id, year_of_event AS y, lo, hi FROM silver
            JOIN classes ON athlete_age_category IN ('M' || class, 'W' || class) WHERE athlete_id IS NOT NULL),
fits AS (SELECT athlete_id, b, count(*) AS n
         FROM (SELECT athlete_id, unnest(range(y - hi, y - lo + 1)) AS b FROM classed) GROUP BY ALL),
best AS (SELECT *, max(n) OVER (PARTITION BY athlete_id) AS most FROM fits),
found AS (SELECT athlete_id, any_value(most) AS fitting_rows, min(b) AS born_from, max(b) AS born_to,
                 list(b ORDER BY b) AS years FROM best WHERE n = most GROUP BY athlete_id)
SELECT athlete_id, (SELECT count(*) FROM classed c WHERE c.athlete_id = f.athlete_id) AS class_rows, fitting_rows,
       born_from, born_to, athlete_year_of_birth AS stated_year,
       CASE WHEN list_contains(years, athlete_year_of_birth) THEN athlete_year_of_birth
            WHEN born_to - born_from <= 4 THEN years[(len(years) + 1) // 2] END AS birth_year
FROM found f JOIN dim_athlete USING (athlete_id)"""
