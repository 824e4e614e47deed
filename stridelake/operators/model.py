"""The gold star schema: results fact, event/athlete/country/date dimensions
and the joins the marts are built on.

Dimensions keep one *whole* silver row per key, chosen by a defined order,
using ``min(struct(...))`` per key: Spark aggregates partially before the
shuffle, so a very large event (or the single group of anonymous results)
is reduced map-side instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.functions import race
from stridelake.operators.cleaning import SILVER_SQL_CTE

FACT_COLUMNS = ("result_id", "event_id", "athlete_id", "athlete_performance", "athlete_average_speed")

EVENT_COLUMNS = (
    "event_id",
    "event_unit_type",
    "event_name",
    "event_start_date",
    "event_end_date",
    "year_of_event",
    "event_number_of_finishers",
    "event_distance_value",
    "event_distance_km",
    "host_country_code",
)

ATHLETE_COLUMNS = (
    "athlete_id",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_country_code",
    "athlete_age_category",
)

COUNTRY_COLUMNS = ("country_code", "country_name", "continent")

# Calendar range of the date dimension (inclusive).
CALENDAR_START = dt.date(1900, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

STAR_COLUMNS = (
    "result_id",
    "athlete_performance",
    "athlete_average_speed",
    "event_id",
    "event_unit_type",
    "event_name",
    "event_start_date",
    "event_end_date",
    "year_of_event",
    "event_number_of_finishers",
    "event_distance_value",
    "event_distance_km",
    "host_country_code",
    "athlete_id",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_country_code",
    "athlete_age_category",
    "country_name",
    "continent",
)


def result_id(event_id: Column | str = "event_id", athlete_id: Column | str = "athlete_id",
              performance: Column | str = "athlete_performance") -> Column:
    """The result key: SHA-256 of event, athlete and performance joined by '_'."""
    return race.sha256_key(event_id, athlete_id, performance)


def fct_results(silver: DataFrame) -> DataFrame:
    """One fact row per silver row: the hashed result key and the measures."""
    return silver.select(result_id().alias("result_id"), "event_id", "athlete_id",
                         "athlete_performance", "athlete_average_speed")


def first_row_per_key(rows: DataFrame, key: str, latest: tuple[str, ...], ordering: tuple[str, ...],
                      columns: tuple[str, ...]) -> DataFrame:
    """One whole row per ``key`` (NULL keys form one group): the greatest by the integers
    ``latest``, then the smallest by the columns ``ordering``, NULLs last."""
    order = [f for c in latest for f in (F.col(c).isNull().alias(f"_no_{c}"), (-F.col(c).cast("bigint")).alias(f"_minus_{c}"))]
    order += [f for c in ordering for f in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    # The columns of the order are the row's own, so they are sorted and shuffled once.
    payload = [F.col(c) for c in columns if c != key and c not in ordering]
    picked = rows.groupBy(key).agg(F.min(F.struct(*order, *payload)).alias("_first"))
    return picked.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in columns])


def dim_events(silver: DataFrame) -> DataFrame:
    """One row per event key, taken whole from its first silver row in
    ascending order of the other event columns (NULLs last)."""
    # An event's rows are mostly alike, so they collapse before the ordered minimum, which has to sort them.
    # Spark leaves out a plain distinct() below a minimum; reading the count keeps the step.
    alike = silver.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).where("_n > 0")
    return first_row_per_key(alike, "event_id", (), EVENT_COLUMNS[1:], EVENT_COLUMNS)


def dim_athlete(silver: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per athlete, from the latest race; ties by the other athlete
    columns ascending (NULLs last).  Anonymous results form one NULL-keyed row.
    ``extra`` columns are kept beside the dimension's own."""
    return first_row_per_key(silver, "athlete_id", ("year_of_event",), ATHLETE_COLUMNS[1:], (*ATHLETE_COLUMNS, *extra))


def dim_country(countries: DataFrame) -> DataFrame:
    """The country lookup, unchanged (duplicates kept)."""
    return countries.select(*COUNTRY_COLUMNS)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    days = (end - start).days + 1
    d = F.col("date")
    return (spark.range(days)
            .select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
            .select("date",
                    F.year(d).alias("year"),
                    F.month(d).alias("month"),
                    F.dayofmonth(d).alias("day_of_month"),
                    F.quarter(d).alias("quarter"),
                    (F.weekday(d) + 1).alias("weekday_number"),
                    F.date_format(d, "EEEE").alias("weekday_name"),
                    F.date_format(d, "MMMM").alias("month_name"),
                    F.date_format(d, "yyyyMMdd").cast("int").alias("date_id")))


# Prefix of the join keys given to rows without an athlete id.  Athlete ids
# are decimal text, so a key starting with a NUL character matches nothing.
_NO_ATHLETE = "\u0000"


def athlete_join_key(athlete_id: Column, unique: Column) -> Column:
    """The athlete id, or a unique key that matches no athlete when it is NULL.

    Anonymous results can be a large share of all rows; with a NULL join key
    they would all hash to one partition of the athlete join although none of
    them can match.  A per-row key spreads them evenly.
    """
    return F.coalesce(athlete_id, F.concat(F.lit(_NO_ATHLETE), unique))


def star_join(fact: DataFrame, events: DataFrame, athletes: DataFrame, countries: DataFrame) -> DataFrame:
    """Every fact row left-joined to its event, athlete and athlete's country.

    A NULL athlete id never matches; a country code listed twice repeats the
    row.  Join strategies are left to Spark's size-checked planning: the
    lookup broadcasts while it is small, the event and athlete dimensions
    (which grow with the data) shuffle-join when large, and adaptive
    execution splits a skewed event key.  Results without an athlete join on
    a unique non-matching key, so they do not pile up in one partition.  The result key follows from
    three other columns, so it is derived behind the joins and not shuffled through them.
    """
    unique = F.concat_ws("_", "event_id", "athlete_performance")
    f = fact.drop("result_id").withColumn("_athlete_key", athlete_join_key(F.col("athlete_id"), unique)).alias("f")
    e = events.alias("e")
    a = athletes.alias("a")
    c = countries.alias("c")
    joined = (f.join(e, F.col("f.event_id") == F.col("e.event_id"), "left")
               .join(a, F.col("f._athlete_key") == F.col("a.athlete_id"), "left")
               .join(c, F.col("a.athlete_country_code") == F.col("c.country_code"), "left"))
    cols = []
    for name in STAR_COLUMNS:
        if name == "result_id":
            cols.append(result_id("f.event_id", "f.athlete_id", "f.athlete_performance").alias(name))
        elif name in ("athlete_performance", "athlete_average_speed"):
            cols.append(F.col(f"f.{name}"))
        elif name in EVENT_COLUMNS:
            cols.append(F.col(f"e.{name}"))
        elif name in ATHLETE_COLUMNS:
            cols.append(F.col(f"a.{name}"))
        else:
            cols.append(F.col(f"c.{name}"))
    return joined.select(*cols)


def calendar_join(fact: DataFrame, events: DataFrame, dates: DataFrame) -> DataFrame:
    """Every fact row with its event and the calendar day the event starts on.

    The calendar has a fixed number of rows (one per day of its range), so
    it is broadcast; the event join is planned by size.
    """
    f = fact.alias("f")
    e = events.alias("e")
    d = F.broadcast(dates).alias("d")
    joined = (f.join(e, F.col("f.event_id") == F.col("e.event_id"), "left")
               .join(d, F.col("e.event_start_date") == F.col("d.date"), "left"))
    return joined.select("f.result_id", "f.event_id", "e.event_name", "e.event_start_date",
                         "d.year", "d.quarter", "d.month", "d.month_name", "d.weekday_name", "d.date_id")


# --- reference SQL (DuckDB, over the landed tables as views) ----------------

GOLD_SQL_CTE = SILVER_SQL_CTE + f""",
fct_results AS (
    SELECT sha256(concat_ws('_', event_id, athlete_id, athlete_performance)) AS result_id,
           event_id, athlete_id, athlete_performance, athlete_average_speed
    FROM silver
),
dim_events AS (
    SELECT {", ".join(EVENT_COLUMNS)} FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id
            ORDER BY {", ".join(c + " ASC NULLS LAST" for c in EVENT_COLUMNS[1:])}) AS pick
        FROM silver) WHERE pick = 1
),
dim_athlete AS (
    SELECT {", ".join(ATHLETE_COLUMNS)} FROM (
        SELECT *, row_number() OVER (
            PARTITION BY athlete_id
            ORDER BY year_of_event DESC NULLS LAST,
                     {", ".join(c + " ASC NULLS LAST" for c in ATHLETE_COLUMNS[1:])}) AS pick
        FROM silver) WHERE pick = 1
),
dim_country AS (SELECT country_code, country_name, continent FROM country_map),
dim_date AS (
    SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
           CAST(day(d) AS INTEGER) AS day_of_month, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(isodow(d) AS INTEGER) AS weekday_number, dayname(d) AS weekday_name,
           monthname(d) AS month_name, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id
    FROM (SELECT CAST(range AS DATE) AS d
          FROM range(DATE '{CALENDAR_START.isoformat()}', DATE '{CALENDAR_END.isoformat()}' + INTERVAL 1 DAY,
                     INTERVAL 1 DAY))
),
star AS (
    SELECT f.result_id, f.athlete_performance, f.athlete_average_speed, e.event_id, e.event_unit_type,
           e.event_name, e.event_start_date, e.event_end_date, e.year_of_event, e.event_number_of_finishers,
           e.event_distance_value, e.event_distance_km, e.host_country_code, a.athlete_id,
           a.athlete_year_of_birth, a.athlete_gender, a.athlete_country_code, a.athlete_age_category,
           c.country_name, c.continent
    FROM fct_results f
    LEFT JOIN dim_events e ON f.event_id = e.event_id
    LEFT JOIN dim_athlete a ON f.athlete_id = a.athlete_id
    LEFT JOIN dim_country c ON a.athlete_country_code = c.country_code
)"""

FCT_RESULTS_SQL = "WITH " + GOLD_SQL_CTE + "\nSELECT * FROM fct_results"
DIM_EVENTS_SQL = "WITH " + GOLD_SQL_CTE + "\nSELECT * FROM dim_events"
DIM_ATHLETE_SQL = "WITH " + GOLD_SQL_CTE + "\nSELECT * FROM dim_athlete"
DIM_COUNTRY_SQL = "SELECT country_code, country_name, continent FROM country_map"
DIM_DATE_SQL = "WITH " + GOLD_SQL_CTE + "\nSELECT * FROM dim_date"
STAR_JOIN_SQL = "WITH " + GOLD_SQL_CTE + "\nSELECT * FROM star"
CALENDAR_JOIN_SQL = "WITH " + GOLD_SQL_CTE + """
SELECT f.result_id, f.event_id, e.event_name, e.event_start_date, d.year, d.quarter, d.month,
       d.month_name, d.weekday_name, d.date_id
FROM fct_results f
LEFT JOIN dim_events e ON f.event_id = e.event_id
LEFT JOIN dim_date d ON e.event_start_date = d.date"""
