"""Analytics over silver: derived measures, summaries, sketches and reviews.

All of them are grouped aggregations or narrow projections over silver, so
they partially aggregate before shuffling; none collects a group into one
task.  Top-k per group uses ``row_number`` over a window filtered to the top
ranks, which Spark plans with a partial group limit before the shuffle.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.functions import race
from stridelake.functions import race_sql as _q
from stridelake.operators.model import GOLD_SQL_CTE

KEY_COLUMNS = ("event_id", "athlete_id", "athlete_performance")
DEFAULT_TOP_EVENTS = 3
# Relative standard deviation asked of the distinct-count sketch.  The
# reported estimate is then within a few standard deviations of 1%.
DISTINCT_SKETCH_LG_SIZE = 14
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Average speeds (km/h) outside this range are not humanly plausible over
# ultra distances; the bound is far above the road records for 50-100 km.
MAX_PLAUSIBLE_KMH = 25.0
MIN_PLAUSIBLE_KMH = 1.0
# A result this many times faster (or slower) than its race's median is
# flagged for review.
RELATIVE_OUTLIER_FACTOR = 3.0


def athlete_age(year: Column | str = "year_of_event", born: Column | str = "athlete_year_of_birth") -> Column:
    """Event year minus birth year, NULL when either is NULL (or on overflow)."""
    y = F.col(year) if isinstance(year, str) else year
    b = F.col(born) if isinstance(born, str) else born
    return F.try_subtract(y, b)


def with_athlete_age(silver: DataFrame) -> DataFrame:
    """Key columns and ``athlete_age`` (no range check) for every silver row."""
    return silver.select(*KEY_COLUMNS, athlete_age().alias("athlete_age"))


def derive_average_speed(silver: DataFrame) -> DataFrame:
    """Hours and km/h for each result of a kilometre or mile race."""
    distance_races = silver.filter(F.col("event_unit_type").isin("km", "mi"))
    hours = race.performance_hours("athlete_performance")
    return (distance_races.select(*KEY_COLUMNS, "event_distance_km", hours.alias("hours"))
            .select(*KEY_COLUMNS, "hours",
                    race.average_speed_kmh(F.col("event_distance_km"), F.col("hours")).alias("speed_kmh")))


def derive_age_category(silver: DataFrame) -> DataFrame:
    """The age-category label from gender and age at the event year."""
    return silver.select(*KEY_COLUMNS,
                         race.age_category_label(F.col("athlete_gender"), athlete_age()).alias("age_label"))


def host_year_summary(silver: DataFrame) -> DataFrame:
    """Events, results, athletes, share of women and mean age per host and year."""
    gender = F.col("athlete_gender")
    women = F.count_if(gender == "W")
    gendered = F.count_if(gender.isin("M", "W"))
    return (silver.groupBy("host_country_code", "year_of_event")
                  .agg(F.count_distinct("event_id").alias("events"),
                       F.count(F.lit(1)).alias("results"),
                       F.count_distinct("athlete_id").alias("athletes"),
                       F.when(gendered > 0, women / gendered).alias("women_share"),
                       F.avg(athlete_age().cast("double")).alias("avg_age")))


def athlete_career_summary(silver: DataFrame) -> DataFrame:
    """Results, events, first and last year and country codes per athlete."""
    return (silver.filter(F.col("athlete_id").isNotNull())
                  .groupBy("athlete_id")
                  .agg(F.count(F.lit(1)).alias("results"),
                       F.count_distinct("event_id").alias("events"),
                       F.min("year_of_event").alias("first_year"),
                       F.max("year_of_event").alias("last_year"),
                       F.count_distinct("athlete_country_code").alias("countries")))


def athlete_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """Athletes whose results disagree on birth year, gender or country."""
    counted = (silver.filter(F.col("athlete_id").isNotNull())
                     .groupBy("athlete_id")
                     .agg(F.count_distinct("athlete_year_of_birth").alias("birth_years"),
                          F.count_distinct("athlete_gender").alias("genders"),
                          F.count_distinct("athlete_country_code").alias("countries"),
                          F.count(F.lit(1)).alias("results")))
    return counted.filter((F.col("birth_years") > 1) | (F.col("genders") > 1) | (F.col("countries") > 1))


def top_events_per_year(silver: DataFrame, events: DataFrame, k: int = DEFAULT_TOP_EVENTS) -> DataFrame:
    """The ``k`` events of each year with the most results, ranked, with names."""
    per_event = silver.groupBy("year_of_event", "event_id").agg(F.count(F.lit(1)).alias("results"))
    rank = F.row_number().over(Window.partitionBy("year_of_event")
                               .orderBy(F.col("results").desc(), F.col("event_id").asc()))
    top = per_event.withColumn("rank", rank).filter(F.col("rank") <= k)
    names = events.select("event_id", "event_name")
    return (top.join(names, "event_id", "left")
               .select("year_of_event", "rank", "event_id", "event_name", "results"))


def event_series_summary(silver: DataFrame) -> DataFrame:
    """Per clean event name across years: editions, years, results, largest edition."""
    editions = (silver.groupBy("event_name", "event_id")
                      .agg(F.count(F.lit(1)).alias("n"), F.min("year_of_event").alias("lo"),
                           F.max("year_of_event").alias("hi")))
    return (editions.groupBy("event_name")
                    .agg(F.count(F.lit(1)).alias("editions"), F.min("lo").alias("first_year"),
                         F.max("hi").alias("last_year"), F.sum("n").alias("results"),
                         F.max("n").alias("largest_edition")))


def finishers_count_mismatch(events: DataFrame, fact: DataFrame) -> DataFrame:
    """Events whose reported finisher count differs from the results loaded."""
    loaded = fact.groupBy("event_id").agg(F.count(F.lit(1)).alias("loaded"))
    reported = race.whole_number("event_number_of_finishers")
    joined = (events.select("event_id", "event_name", "year_of_event", reported.alias("reported"))
                    .join(loaded, "event_id", "left")
                    .withColumn("loaded", F.coalesce(F.col("loaded"), F.lit(0)).cast("bigint")))
    return (joined.filter(F.col("reported").isNull() | (F.col("reported") != F.col("loaded")))
                  .select("event_id", "event_name", "year_of_event", "reported", "loaded",
                          (F.col("loaded") - F.col("reported")).alias("difference")))


def approx_distinct_athletes_by_country(silver: DataFrame, lg_size: int = DISTINCT_SKETCH_LG_SIZE) -> DataFrame:
    """A HyperLogLog estimate of distinct athletes per country, with exact row counts."""
    return (silver.groupBy("athlete_country_code")
                  .agg(F.hll_sketch_estimate(F.hll_sketch_agg("athlete_id", F.lit(lg_size))).cast("double").alias("athletes_estimate"),
                       F.count(F.lit(1)).alias("results")))


def approx_finish_time_quantiles(speeds: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Sketch-based median and 90th percentile of finishing hours per event."""
    timed = speeds.filter(F.col("hours").isNotNull())
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (timed.groupBy("event_id")
                 .agg(F.count(F.lit(1)).alias("results"), q.alias("_q"))
                 .select("event_id", "results", F.col("_q")[0].alias("p50_hours"),
                         F.col("_q")[1].alias("p90_hours")))


def raw_performance_hours(performance: Column | str) -> Column:
    """Hours of a raw time, whatever the case of its unit and the spaces around it."""
    text = F.trim(F.lower(F.col(performance) if isinstance(performance, str) else performance))
    return race.performance_hours(F.regexp_replace(text, r"\s*h\z", ""))


def raw_performance_km(performance: Column | str) -> Column:
    """Kilometres of a raw distance given in km or miles."""
    text = F.trim(F.lower(F.col(performance) if isinstance(performance, str) else performance))
    number = F.regexp_extract(text, r"^(\d+(?:\.\d+)?)\s*(?:km|mi)", 1).try_cast("double")
    return F.when(text.contains("km"), number).when(text.contains("mi"), number * race.KM_PER_MILE)


def performance_outliers(results: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH,
                         min_kmh: float = MIN_PLAUSIBLE_KMH,
                         factor: float = RELATIVE_OUTLIER_FACTOR) -> DataFrame:
    """Results whose implied average speed is implausible, for review.

    ``results`` is silver with ``raw_performance``, the performance as landed:
    a time, which gives the speed over the race distance, or in timed races a
    distance in km or miles, over the race's hours.  A result is
    flagged when its speed is above ``max_kmh`` or below ``min_kmh``, when its
    time is zero or unreadable, or when it is ``factor`` times faster or slower
    than the median speed of its event.  One row per flagged result with the reason.
    """
    hours = raw_performance_hours("raw_performance")
    speed = (F.when(F.col("event_unit_type").isin("km", "mi"),
                    race.average_speed_kmh(F.col("event_distance_km"), hours))
              .when(F.col("event_unit_type") == "h",
                    race.average_speed_kmh(raw_performance_km("raw_performance"), F.col("event_distance_value").cast("double"))))
    scored = results.select(*KEY_COLUMNS, "event_name", "year_of_event", "event_unit_type",
                            hours.alias("hours"), speed.alias("speed_kmh"))
    medians = (scored.filter(F.col("speed_kmh").isNotNull())
                     .groupBy("event_id")
                     .agg(F.percentile_approx("speed_kmh", 0.5, QUANTILE_ACCURACY).alias("event_median_kmh"))
                     .withColumnRenamed("event_id", "_event"))
    s = F.col("speed_kmh")
    m = F.col("event_median_kmh")
    distance_race = F.col("event_unit_type").isin("km", "mi")
    reason = (F.when(distance_race & F.col("hours").isNull(), F.lit("unreadable_time"))
               .when(distance_race & (F.col("hours") == 0), F.lit("zero_time"))
               .when(s > max_kmh, F.lit("too_fast"))
               .when(s < min_kmh, F.lit("too_slow"))
               .when((m > 0) & (s > m * factor), F.lit("fast_for_event"))
               .when((m > 0) & (s * factor < m), F.lit("slow_for_event")))
    # A plain equality would filter NULL keys on one side only, and Spark would then deduplicate the results once for each side.
    return (scored.join(medians, F.col("event_id").eqNullSafe(F.col("_event")), "left")
                  .withColumn("reason", reason)
                  .filter(F.col("reason").isNotNull())
                  .select(*KEY_COLUMNS, "event_name", "year_of_event", "event_unit_type", "hours",
                          "speed_kmh", "event_median_kmh", "reason"))


def course_records(silver: DataFrame) -> DataFrame:
    """The fastest finish per race series (clean name) and distance, ties kept.

    Distance races only; finishing time as in ``derive_average_speed``.  The
    best time per (series, distance) is a partial aggregate, and the results
    at that time are found by joining back on the group key (adaptive
    execution splits a hot series), so no group is sorted in one task.
    """
    timed = (silver.filter(F.col("event_unit_type").isin("km", "mi"))
                   .select("event_name", "event_distance_km", "year_of_event", "event_id", "athlete_id",
                           "athlete_performance", race.performance_hours("athlete_performance").alias("hours"))
                   .filter(F.col("hours").isNotNull() & (F.col("hours") > 0)
                           & F.col("event_name").isNotNull() & F.col("event_distance_km").isNotNull()))
    keys = ["event_name", "event_distance_km"]
    best = timed.groupBy(*keys).agg(F.min("hours").alias("record_hours"))
    return (timed.join(best, keys)
                 .filter(F.col("hours") == F.col("record_hours"))
                 .select(*keys, "record_hours", "athlete_id", "athlete_performance", "year_of_event", "event_id"))


def athlete_progression(silver: DataFrame) -> DataFrame:
    """Per athlete and race series: the change in best finishing time between
    consecutive editions the athlete finished.

    An athlete's best time per (series, distance, year) comes from a grouped
    aggregate; consecutive editions are then paired with ``lag`` over the
    athlete's own editions of that series, which are few per group.
    Anonymous results are left out.
    """
    timed = (silver.filter(F.col("athlete_id").isNotNull() & F.col("event_unit_type").isin("km", "mi"))
                   .select("athlete_id", "event_name", "event_distance_km", "year_of_event",
                           race.performance_hours("athlete_performance").alias("hours"))
                   .filter(F.col("hours").isNotNull()))
    keys = ["athlete_id", "event_name", "event_distance_km"]
    per_year = timed.groupBy(*keys, "year_of_event").agg(F.min("hours").alias("hours"))
    order = Window.partitionBy(*keys).orderBy("year_of_event")
    paired = (per_year.withColumn("previous_year", F.lag("year_of_event").over(order))
                      .withColumn("previous_hours", F.lag("hours").over(order)))
    return (paired.filter(F.col("previous_year").isNotNull())
                  .select(*keys, "previous_year", "year_of_event", "previous_hours", "hours",
                          (F.col("hours") - F.col("previous_hours")).alias("change_hours")))


# Accented Latin letters and the plain letters they are compared as when
# grouping race names into series: every small letter that decomposes into a
# plain one and marks, and those with a stroke, which do not decompose.
_DECOMPOSED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in (*range(0xE0, 0x250), *range(0x1E00, 0x1F00))
               if chr(c).islower()}
FOLDED_LETTERS = {a: b for a, b in _DECOMPOSED.items() if a != b} | {"ø": "o", "ł": "l", "đ": "d", "ħ": "h", "ŧ": "t"}

# Words that vary between editions of one race series without naming a
# different race.
SERIES_NOISE_WORDS = ("the", "ultra", "ultramarathon", "marathon", "race", "run", "trail", "edition")


def series_key(name: Column | str) -> Column:
    """A spelling-insensitive key for a race name.

    Lower-cased, accents folded, punctuation removed, ordinal and year
    tokens and filler words dropped, and the remaining words sorted, so
    'Grönås Ultra 2019' and 'gronas  ultra' share a key.  Letters of all
    scripts count.  A name without any other word keeps its filler words, and
    one without letters or digits keeps its own text.
    """
    n = F.col(name) if isinstance(name, str) else name
    folded = F.translate(F.lower(n), "".join(FOLDED_LETTERS), "".join(FOLDED_LETTERS.values()))
    tokens = F.array_remove(F.split(F.regexp_replace(folded, r"\p{M}+", ""), r"[^\p{L}\p{N}]+"), "")
    noise = F.array(*[F.lit(w) for w in SERIES_NOISE_WORDS])
    kept = F.filter(tokens, lambda t: ~t.rlike(r"^(\d+(st|nd|rd|th)?|[12]\d{3})\z") & ~F.array_contains(noise, t))
    return F.when(F.size(kept) > 0, F.array_join(F.array_sort(F.array_distinct(kept)), " ")).when(
        F.size(tokens) > 0, F.array_join(tokens, " ")).otherwise(n)


def event_name_harmonisation(silver: DataFrame) -> DataFrame:
    """Group spellings of one race series across years and countries.

    One row per distinct (clean event name, host code) with its series key,
    the number of spellings sharing that key, and the silver results and
    editions under that spelling.
    """
    per_name = (silver.groupBy("event_name", "host_country_code")
                      .agg(F.count(F.lit(1)).alias("results"),
                           F.count_distinct("event_id").alias("editions"))
                      .withColumn("series_key", series_key("event_name")))
    spellings = per_name.groupBy("series_key").agg(F.count(F.lit(1)).alias("spellings"))
    return (per_name.join(spellings, "series_key", "left")
                    .select("series_key", "event_name", "host_country_code", "spellings", "editions",
                            "results"))


# --- reference SQL (DuckDB, over the landed tables as views) ----------------

_W = "WITH " + GOLD_SQL_CTE + "\n"
_KEYS = ", ".join(KEY_COLUMNS)

ATHLETE_AGE_SQL = _W + f"SELECT {_KEYS}, year_of_event - athlete_year_of_birth AS athlete_age FROM silver"

DERIVE_AVERAGE_SPEED_SQL = _W + f"""
SELECT {_KEYS}, h AS hours,
       round(CASE WHEN h <> 0 THEN CAST(event_distance_km AS DOUBLE) / h END, 2) AS speed_kmh
FROM (SELECT *, {_q.hours('athlete_performance')} AS h FROM silver WHERE event_unit_type IN ('km', 'mi'))"""

DERIVE_AGE_CATEGORY_SQL = _W + f"""
SELECT {_KEYS}, {_q.age_label('athlete_gender', '(year_of_event - athlete_year_of_birth)')} AS age_label FROM silver"""

HOST_YEAR_SUMMARY_SQL = _W + """
SELECT host_country_code, year_of_event, count(DISTINCT event_id) AS events, count(*) AS results,
       count(DISTINCT athlete_id) AS athletes,
       CASE WHEN count(*) FILTER (WHERE athlete_gender IN ('M', 'W')) > 0
            THEN count(*) FILTER (WHERE athlete_gender = 'W')
                 / count(*) FILTER (WHERE athlete_gender IN ('M', 'W')) END AS women_share,
       avg(CAST(year_of_event - athlete_year_of_birth AS DOUBLE)) AS avg_age
FROM silver GROUP BY 1, 2"""

ATHLETE_CAREER_SUMMARY_SQL = _W + """
SELECT athlete_id, count(*) AS results, count(DISTINCT event_id) AS events, min(year_of_event) AS first_year,
       max(year_of_event) AS last_year, count(DISTINCT athlete_country_code) AS countries
FROM silver WHERE athlete_id IS NOT NULL GROUP BY 1"""

ATHLETE_ATTRIBUTE_CONFLICTS_SQL = _W + """
SELECT * FROM (
    SELECT athlete_id, count(DISTINCT athlete_year_of_birth) AS birth_years, count(DISTINCT athlete_gender) AS genders,
           count(DISTINCT athlete_country_code) AS countries, count(*) AS results
    FROM silver WHERE athlete_id IS NOT NULL GROUP BY 1)
WHERE birth_years > 1 OR genders > 1 OR countries > 1"""

TOP_EVENTS_PER_YEAR_SQL = _W + f"""
SELECT t.year_of_event, CAST(t.rank AS INTEGER) AS rank, t.event_id, e.event_name, t.results FROM (
    SELECT year_of_event, event_id, count(*) AS results,
           row_number() OVER (PARTITION BY year_of_event ORDER BY count(*) DESC, event_id) AS rank
    FROM silver GROUP BY 1, 2) t
LEFT JOIN dim_events e ON t.event_id = e.event_id
WHERE t.rank <= {DEFAULT_TOP_EVENTS}"""

EVENT_SERIES_SUMMARY_SQL = _W + """
SELECT event_name, count(*) AS editions, min(lo) AS first_year, max(hi) AS last_year, sum(n) AS results,
       max(n) AS largest_edition
FROM (SELECT event_name, event_id, count(*) AS n, min(year_of_event) AS lo, max(year_of_event) AS hi
      FROM silver GROUP BY 1, 2)
GROUP BY 1"""

FINISHERS_COUNT_MISMATCH_SQL = _W + f"""
SELECT event_id, event_name, year_of_event, reported, loaded, loaded - reported AS difference FROM (
    SELECT e.event_id, e.event_name, e.year_of_event, {_q.whole_number('e.event_number_of_finishers')} AS reported,
           coalesce(l.n, 0) AS loaded
    FROM dim_events e LEFT JOIN (SELECT event_id, count(*) AS n FROM fct_results GROUP BY 1) l
         ON e.event_id = l.event_id)
WHERE reported IS NULL OR reported <> loaded"""
