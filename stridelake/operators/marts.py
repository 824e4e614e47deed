"""The six serving marts and the new-race report, over the star schema.

Marts filter on the *dimension's* attributes (the surviving event row), so a
result is served where its event key's dimension row puts it.  Stored marts
are unordered; ordering is a presentation concern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators.model import GOLD_SQL_CTE

DEFAULT_HOST = "SWE"
DEFAULT_NEW_SINCE_YEAR = 2024

DISTANCE_RACE_COLUMNS = (
    "result_id", "athlete_performance", "event_name", "event_unit_type", "event_start_date",
    "event_end_date", "year_of_event", "event_number_of_finishers", "athlete_id", "athlete_gender",
    "athlete_country_code", "country_name", "athlete_age_category", "athlete_year_of_birth",
)

TIMED_RACE_COLUMNS = (
    "result_id", "athlete_performance", "event_name", "year_of_event", "event_number_of_finishers",
    "event_start_date", "event_end_date", "athlete_year_of_birth", "athlete_gender",
    "athlete_country_code", "athlete_age_category", "country_name",
)

HOST_RACE_COLUMNS = (
    "result_id", "athlete_performance", "event_name", "event_unit_type", "event_distance_km",
    "host_country_code", "year_of_event", "event_number_of_finishers", "athlete_id",
    "event_start_date", "event_end_date", "athlete_gender", "athlete_country_code", "country_name",
    "athlete_age_category", "athlete_year_of_birth",
)


def athlete_age(year: str = "year_of_event", born: str = "athlete_year_of_birth"):
    """Event year minus birth year (NULL when either is NULL or on overflow)."""
    return F.try_subtract(F.col(year), F.col(born))


def mart_distance_races(star: DataFrame) -> DataFrame:
    """Results of kilometre and mile races."""
    return star.filter(F.col("event_unit_type").isin("km", "mi")).select(*DISTANCE_RACE_COLUMNS)


def mart_timed_races(star: DataFrame) -> DataFrame:
    """Results of timed (hours) races."""
    return star.filter(F.col("event_unit_type") == "h").select(*TIMED_RACE_COLUMNS)


def mart_host_races(star: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Results of races hosted in ``host`` (exact code)."""
    return star.filter(F.col("host_country_code") == host).select(*HOST_RACE_COLUMNS)


def mart_gender_popularity(star: DataFrame) -> DataFrame:
    """Finishers and mean age per unit, event name (all years), gender and country."""
    keys = ["event_unit_type", "event_name", "athlete_gender", "athlete_country_code", "country_name"]
    age = F.col("year_of_event").cast("bigint") - F.col("athlete_year_of_birth").cast("bigint")
    return (star.filter(F.col("athlete_gender").isNotNull())
                .groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("total_finishers"), F.avg(age).alias("avg_age")))


def mart_top_countries(star: DataFrame) -> DataFrame:
    """Finishers per athlete country, unit and event name (all years); no limit."""
    keys = ["athlete_country_code", "event_unit_type", "event_name", "country_name"]
    return (star.filter(F.col("athlete_country_code").isNotNull())
                .groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("total_finishers")))


def mart_events_calendar(fact: DataFrame, events: DataFrame, dates: DataFrame) -> DataFrame:
    """Distinct events that have results, with host, dates and start-day calendar.

    The fact only proves that an event has results, so it is reduced to its
    distinct event keys first (partially aggregated before the shuffle),
    which keeps the join small however many results an event has.
    """
    with_results = fact.select("event_id").distinct()
    e = events.alias("e")
    joined = (with_results.alias("f")
              .join(e, F.col("f.event_id") == F.col("e.event_id"), "left")
              .join(F.broadcast(dates).alias("d"), F.col("e.event_start_date") == F.col("d.date"), "left"))
    return joined.select("e.event_name", "e.host_country_code", "e.event_start_date", "e.event_end_date",
                         "d.year", "d.quarter", "d.month", "d.month_name", "d.weekday_name").distinct()


def new_events_since(host_races: DataFrame, year: int = DEFAULT_NEW_SINCE_YEAR) -> DataFrame:
    """Race names in the host mart with no edition before ``year``, sorted."""
    earliest = host_races.groupBy("event_name").agg(F.min("year_of_event").alias("_first_year"))
    return (earliest.filter(~F.coalesce(F.col("_first_year") < year, F.lit(False)))
                    .select("event_name").orderBy("event_name"))


# --- reference SQL (DuckDB, over the landed tables as views) ----------------

MART_DISTANCE_RACES_SQL = ("WITH " + GOLD_SQL_CTE + "\nSELECT " + ", ".join(DISTANCE_RACE_COLUMNS)
                           + " FROM star WHERE event_unit_type IN ('km', 'mi')")
MART_TIMED_RACES_SQL = ("WITH " + GOLD_SQL_CTE + "\nSELECT " + ", ".join(TIMED_RACE_COLUMNS)
                        + " FROM star WHERE event_unit_type = 'h'")
MART_HOST_RACES_SQL = ("WITH " + GOLD_SQL_CTE + "\nSELECT " + ", ".join(HOST_RACE_COLUMNS)
                       + f" FROM star WHERE host_country_code = '{DEFAULT_HOST}'")
MART_GENDER_POPULARITY_SQL = "WITH " + GOLD_SQL_CTE + """
SELECT event_unit_type, event_name, athlete_gender, athlete_country_code, country_name,
       count(*) AS total_finishers,
       avg(CAST(year_of_event AS BIGINT) - CAST(athlete_year_of_birth AS BIGINT)) AS avg_age
FROM star WHERE athlete_gender IS NOT NULL
GROUP BY ALL"""
MART_TOP_COUNTRIES_SQL = "WITH " + GOLD_SQL_CTE + """
SELECT athlete_country_code, event_unit_type, event_name, country_name, count(*) AS total_finishers
FROM star WHERE athlete_country_code IS NOT NULL
GROUP BY ALL"""
MART_EVENTS_CALENDAR_SQL = "WITH " + GOLD_SQL_CTE + """
SELECT DISTINCT e.event_name, e.host_country_code, e.event_start_date, e.event_end_date,
       d.year, d.quarter, d.month, d.month_name, d.weekday_name
FROM fct_results f
LEFT JOIN dim_events e ON f.event_id = e.event_id
LEFT JOIN dim_date d ON e.event_start_date = d.date"""
NEW_EVENTS_SINCE_SQL = "WITH " + GOLD_SQL_CTE + f"""
SELECT DISTINCT event_name FROM star
WHERE host_country_code = '{DEFAULT_HOST}'
  AND event_name NOT IN (SELECT event_name FROM star
                         WHERE host_country_code = '{DEFAULT_HOST}' AND year_of_event < {DEFAULT_NEW_SINCE_YEAR})
ORDER BY event_name"""
