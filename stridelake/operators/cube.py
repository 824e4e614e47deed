"""Dashboard totals for every combination of the dashboard's filters."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.operators.model import GOLD_SQL_CTE

FILTERS = ("host_country_code", "year_of_event", "event_unit_type", "athlete_gender", "athlete_country_code")


def numbered_values(silver: DataFrame, filters: tuple[str, ...] = FILTERS) -> dict[str, DataFrame]:
    """For each filter its values, NULL included, numbered from 1: ``value`` and ``code``."""
    # A filter has few values, so one task numbers them.
    return {c: silver.select(F.col(c).alias("value")).distinct().withColumn("code", F.row_number().over(Window.orderBy("value")).cast("bigint"))
            for c in filters}


def dashboard_cube(silver: DataFrame) -> DataFrame:
    """Results, events, athletes and mean age per combination of values of each subset of the filters.

    ``filters`` names the subset, so a NULL value and a filter left out stay apart.  Events and athletes are
    counted once at every level.

    A combination of values is one number, the *cell*, with some bits for each filter; these are 0 when
    the filter is left out.  The cells of an athlete or event are gathered in one place first and widened to all subsets there, so
    each counts once in a cell and only counts per cell are shuffled, not an athlete 32 times over.
    """
    values = numbered_values(silver)
    sizes = silver.agg(*(F.count_distinct(c).alias(c) for c in FILTERS)).first()
    shifts, width = {}, 0
    for c in FILTERS:
        shifts[c] = width, (sizes[c] + 1).bit_length()
        width += shifts[c][1]
    if width > 63:
        raise ValueError(f"the dashboard's filters have too many values: {sizes.asDict()}")

    coded = silver.select(*FILTERS, "event_id", "athlete_id", "athlete_year_of_birth").withColumn("cell", F.lit(0).cast("bigint"))
    for c, (shift, _) in shifts.items():
        codes = F.broadcast(values[c].select(F.col("value").alias("_value"), F.col("code").alias("_code")))
        coded = (coded.join(codes, F.col(c).eqNullSafe(F.col("_value")))
                 .withColumn("cell", F.col("cell") + F.shiftleft("_code", shift)).drop("_value", "_code"))

    masks = [sum(((1 << bits) - 1) << shift for shift, bits in subset)
             for n in range(len(FILTERS) + 1) for subset in combinations(shifts.values(), n)]

    def widened(cell: Column) -> Column:
        return F.array(*(cell.bitwiseAND(F.lit(mask).cast("bigint")) for mask in masks))

    age = F.col("year_of_event").cast("bigint") - F.col("athlete_year_of_birth").cast("bigint")
    sums = coded.groupBy("cell").agg(F.count(F.lit(1)).alias("results"), F.sum(age).alias("age_sum"), F.count(age).alias("ages"))
    parts = sums.withColumn("cell", F.explode(widened(F.col("cell"))))
    for column, name in (("event_id", "events"), ("athlete_id", "athletes")):
        cells = coded.where(F.col(column).isNotNull()).groupBy(column).agg(F.collect_set("cell").alias("cells"))
        once = cells.select(F.explode(F.array_distinct(F.flatten(F.transform("cells", widened)))).alias("cell"))
        parts = parts.unionByName(once.groupBy("cell").agg(F.count(F.lit(1)).alias(name)), allowMissingColumns=True)
    measures = ("results", "events", "athletes", "age_sum", "ages")
    cube = parts.groupBy("cell").agg(*(F.sum(c).alias(c) for c in measures))

    used = []
    for c, (shift, bits) in shifts.items():
        code = F.shiftright("cell", shift).bitwiseAND(F.lit((1 << bits) - 1).cast("bigint"))
        used.append(F.when(code > 0, F.lit(c)))
        cube = cube.join(F.broadcast(values[c].select(F.col("value").alias(c), F.col("code").alias("_code"))), code == F.col("_code"), "left").drop("_code")
    return cube.select(F.concat_ws(",", *used).alias("filters"), *FILTERS, "results", F.coalesce("events", F.lit(0)).alias("events"),
                       F.coalesce("athletes", F.lit(0)).alias("athletes"),
                       F.when(F.col("ages") > 0, F.col("age_sum") / F.col("ages")).alias("avg_age"))


# --- reference SQL (DuckDB, over the landed tables as views) ----------------

DASHBOARD_CUBE_SQL = "WITH " + GOLD_SQL_CTE + f"""
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({c}) = 0 THEN '{c}' END" for c in FILTERS)}) AS filters,
       {", ".join(FILTERS)}, count(*) AS results, count(DISTINCT event_id) AS events, count(DISTINCT athlete_id) AS athletes,
       avg(CAST(year_of_event AS BIGINT) - CAST(athlete_year_of_birth AS BIGINT)) AS avg_age
FROM silver GROUP BY CUBE ({", ".join(FILTERS)})"""
