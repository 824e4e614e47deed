"""Cleaning: raw result rows to the silver results table.

The flow, in order:

1. keep *valid* rows -- the race unit is kilometres or miles and the raw
   performance is a time (contains ':'), or the unit is hours and the
   performance is a distance (contains 'km' or 'mi');
2. derive the clean event name, host code, unit, distances, dates, the
   stripped performance and the event key;
3. keep the first landed copy of each result (event, athlete, performance);
4. cast years and drop editions without a year or before 1900;
5. standardise the athlete country, dropping placeholder codes.

Deduplication is an aggregation (``min`` of a struct that starts with the
landing order), not a window: copies are collapsed map-side before the
shuffle, so a result delivered many times, or a file repeated wholesale,
never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.functions import race
from stridelake.functions import race_sql as _q

RESULT_KEY = ("event_id", "athlete_id", "athlete_performance")
LANDING_ORDER = ("arrived_at", "file_name", "line_no")
# What steps 4 and 5 read, whichever columns are wanted.
FINISH_COLUMNS = ("year_of_event", "athlete_year_of_birth", "athlete_country")

SILVER_COLUMNS = (
    "year_of_event",
    "event_name",
    "event_number_of_finishers",
    "athlete_performance",
    "athlete_country_code",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_average_speed",
    "athlete_id",
    "host_country_code",
    "event_unit_type",
    "event_distance_value",
    "event_distance_km",
    "event_start_date",
    "event_end_date",
    "event_id",
    "bib",
)

# Silver stages a raw row can end in, in flow order.
REJECTION_STAGES = ("unit", "performance", "duplicate", "year", "country", "kept")

MIN_EVENT_YEAR = 1900


def nulls_last(col: Column) -> list[Column]:
    """Struct fields that sort ``col`` ascending with NULLs last."""
    return [col.isNull(), col]


def with_arrival(rows: DataFrame, files: DataFrame | None) -> DataFrame:
    """Attach each row's file arrival time from the file list.

    ``files`` has one row per file.  The join is left to Spark: it is
    broadcast only while the file list is under the broadcast threshold and
    becomes a shuffle join (with adaptive skew splitting) beyond it.  With
    ``files=None`` the rows must already carry ``arrived_at`` (bronze rows do).
    """
    if files is None:
        return rows
    return rows.drop("arrived_at").join(files.select("file_name", "arrived_at"), "file_name", "left")


def with_validity(rows: DataFrame) -> DataFrame:
    """Add ``event_unit_type`` and the boolean ``is_valid`` (step 1)."""
    unit = race.event_unit_type("event_distance_length")
    return (rows.withColumn("event_unit_type", unit)
                .withColumn("is_valid", race.is_valid_performance(F.col("event_unit_type"),
                                                                  "athlete_performance")))


def rejection_reason(unit: Column) -> Column:
    """'unit' for multi-day and unknown races, else 'performance'."""
    return F.when(unit.isin("d", race.UNKNOWN_UNIT), F.lit("unit")).otherwise(F.lit("performance"))


def derive_event_columns(rows: DataFrame) -> DataFrame:
    """Step 2: parse the raw name, length, dates and performance; key the event.

    Expects the raw columns and ``event_unit_type``.  The raw ``event_name``
    is replaced by the clean name; ``year_of_event`` stays text until step 4,
    so the event key hashes the year exactly as written.
    """
    number = race.distance_number("event_distance_length")
    start, end = race.event_dates("event_dates")
    return (rows
            .withColumns({
                "host_country_code": race.host_country_code("event_name"),
                "event_name": race.clean_event_name("event_name"),
                "event_distance_value": race.event_distance_value(number),
                "event_distance_km": race.event_distance_km(number, F.col("event_unit_type")),
                "event_start_date": start,
                "event_end_date": end,
                "athlete_performance": race.strip_performance_unit("athlete_performance"),
            })
            .withColumn("event_id", race.sha256_key("event_name", "year_of_event")))


def keyed_valid_rows(rows: DataFrame) -> DataFrame:
    """Valid raw rows with the step-2 columns, before deduplication."""
    return derive_event_columns(with_validity(rows).filter("is_valid").drop("is_valid"))


def first_landed(rows: DataFrame, key: tuple[str, ...] = RESULT_KEY, order: tuple[str, ...] = LANDING_ORDER,
                 keep_copies: bool = False, last: bool = False) -> DataFrame:
    """One row per key (NULLs equal): the first (or ``last``) in landing order, NULL arrival last.

    Implemented as ``min(struct(order..., payload...))`` per key, which Spark
    runs as a partial aggregate before the shuffle and a final one after it.
    """
    payload = [c for c in rows.columns if c not in key and c not in order]
    ordering = [f for c in order for f in nulls_last(F.col(c))]
    order_names = [f"_o{i}" for i in range(len(ordering))]
    packed = F.struct(*[o.alias(n) for o, n in zip(ordering, order_names)], *[F.col(c) for c in payload])
    aggs = [(F.max if last else F.min)(packed).alias("_first")]
    if keep_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = rows.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_first.{n}").alias(c) for n, c in zip((*order_names[1::2], *payload), (*order, *payload))]
    if keep_copies:
        cols.append(F.col("copies"))
    return out.select(*cols)


def first_results(rows: DataFrame, last: bool = False, columns: tuple[str, ...] = SILVER_COLUMNS) -> DataFrame:
    """The first (or ``last``) landed copy of each valid result, with what silver's ``columns`` are made from.

    Every column is sorted and shuffled with its result, and Spark cannot leave out unused ones by
    itself here, so a job that needs few columns should name them.  Until duplicates are gone the event key is the
    text that it hashes, which takes far less of the shuffle than the hashes do and starts with the event name.
    """
    keyed = keyed_valid_rows(rows).withColumns({"event_id": F.concat_ws("_", "event_name", "year_of_event"),
                                                "_name_length": F.length("event_name")})
    kept = {*RESULT_KEY, *LANDING_ORDER, *FINISH_COLUMNS, "_name_length", *columns} - {"event_name"}
    first = first_landed(keyed.select(*(c for c in keyed.columns if c in kept)), last=last)
    return first.withColumns({"event_name": F.left("event_id", "_name_length"),
                              "event_id": race.sha256_key("event_id")}).drop("_name_length")


def cast_and_filter_years(rows: DataFrame, min_year: int = MIN_EVENT_YEAR) -> DataFrame:
    """Step 4: integer years; drop editions without a year or before ``min_year``."""
    return (rows.withColumns({"year_of_event": race.year_int("year_of_event"),
                              "athlete_year_of_birth": race.year_int("athlete_year_of_birth")})
                .filter(F.col("year_of_event") >= min_year))


def standardize_countries(rows: DataFrame, column: str = "athlete_country") -> DataFrame:
    """Step 5: normalised, alias-mapped ``athlete_country_code``; rejects dropped."""
    norm = race.normalized_country(column)
    return (rows.withColumn("_norm_country", norm)
                .filter(race.country_kept(F.col("_norm_country")))
                .withColumn("athlete_country_code", race.replace_country_alias(F.col("_norm_country")))
                .drop("_norm_country", column))


def silver_results(rows: DataFrame, files: DataFrame | None, extra: tuple[str, ...] = (), last: bool = False,
                   columns: tuple[str, ...] = SILVER_COLUMNS) -> DataFrame:
    """Raw result rows plus the file list to the silver results table (batch).

    ``rows`` needs file_name, line_no, the 13 raw value columns and bib, and
    brings the ``extra`` columns that are to be kept beside silver's own.  With ``last``
    the last landed copy of a result is kept instead of the first.  ``columns`` are those of
    silver's own that are wanted; the rows are the same whichever they are.
    """
    wanted = (*columns, *extra)
    return finish_silver(first_results(with_arrival(rows, files), last, wanted), extra, columns)


DEDUP_COLUMNS = ("event_id", "athlete_id", "athlete_performance", "arrived_at", "file_name", "line_no",
                 "year_of_event", "event_name", "host_country_code", "event_unit_type", "event_distance_value",
                 "event_distance_km", "event_start_date", "event_end_date", "event_number_of_finishers",
                 "athlete_club", "athlete_country", "athlete_year_of_birth", "athlete_gender",
                 "athlete_age_category", "athlete_average_speed", "bib")


def dedup_results(rows: DataFrame, files: DataFrame | None) -> DataFrame:
    """The first landed copy of every result, before the year and country steps.

    One row per (event, athlete, performance), NULLs equal, with its landing
    position and the values as they stand after parsing (years still text,
    raw athlete country).
    """
    keyed = keyed_valid_rows(with_arrival(rows, files))
    return first_landed(keyed).select(*DEDUP_COLUMNS)


def finish_silver(deduped: DataFrame, extra: tuple[str, ...] = (), columns: tuple[str, ...] = SILVER_COLUMNS) -> DataFrame:
    """Steps 4 and 5 on rows that are already deduplicated."""
    return standardize_countries(cast_and_filter_years(deduped)).select(*columns, *extra)


def quarantine_invalid_rows(rows: DataFrame) -> DataFrame:
    """Raw rows the flow rejects in step 1, with the unit and the reason."""
    flagged = with_validity(rows).filter(~F.col("is_valid"))
    return flagged.select("file_name", "line_no", "event_unit_type",
                          rejection_reason(F.col("event_unit_type")).alias("reason"))


def silver_rejection_counts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """How many raw rows each stage removes, and how many reach silver.

    Always six rows.  The counts add up to the number of raw rows.
    """
    flagged = with_validity(with_arrival(rows, files))
    invalid = (flagged.filter(~F.col("is_valid"))
               .groupBy(rejection_reason(F.col("event_unit_type")).alias("stage"))
               .agg(F.count(F.lit(1)).alias("rows")))
    keyed = derive_event_columns(flagged.filter("is_valid").drop("is_valid"))
    deduped = first_landed(keyed.drop("athlete_club"), keep_copies=True)
    year = race.year_int("year_of_event")
    norm = race.normalized_country("athlete_country")
    fate = (F.when(~(F.coalesce(year >= MIN_EVENT_YEAR, F.lit(False))), F.lit("year"))
            .when(~race.country_kept(norm), F.lit("country"))
            .otherwise(F.lit("kept")))
    # Each surviving row counts for its own stage, its further copies as duplicates.
    valid = (deduped.groupBy(fate.alias("stage")).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("copies") - 1).alias("extra"))
             .select(F.inline(F.array(F.struct("stage", "rows"),
                                      F.struct(F.lit("duplicate").alias("stage"), F.col("extra").alias("rows"))))))
    counted = invalid.unionByName(valid).groupBy("stage").agg(F.sum("rows").alias("rows"))
    spark = rows.sparkSession
    stages = spark.createDataFrame([(i, s) for i, s in enumerate(REJECTION_STAGES)],
                                   "stage_order int, stage string")
    return (stages.join(counted, "stage", "left")
            .select("stage", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    "stage_order")
            .orderBy("stage_order").drop("stage_order"))


# --- per-value views of the single cleaning rules ---------------------------

def _distinct(rows: DataFrame, column: str, alias: str) -> DataFrame:
    return rows.select(F.col(column).alias(alias)).distinct()


def split_event_name(rows: DataFrame) -> DataFrame:
    """Each distinct raw event name with its clean name and host code."""
    names = _distinct(rows, "event_name", "raw_event_name")
    return names.select("raw_event_name",
                        race.clean_event_name("raw_event_name").alias("event_name"),
                        race.host_country_code("raw_event_name").alias("host_country_code"))


def classify_event_unit(rows: DataFrame) -> DataFrame:
    """Each distinct raw race length with its unit."""
    lengths = _distinct(rows, "event_distance_length", "raw_distance")
    return lengths.select("raw_distance", race.event_unit_type("raw_distance").alias("event_unit_type"))


def normalize_distance(rows: DataFrame) -> DataFrame:
    """Each distinct raw race length with its unit, value and kilometres."""
    lengths = _distinct(rows, "event_distance_length", "raw_distance")
    unit = race.event_unit_type("raw_distance")
    number = race.distance_number("raw_distance")
    return lengths.select("raw_distance", unit.alias("event_unit_type"),
                          race.event_distance_value(number).alias("event_distance_value"),
                          race.event_distance_km(number, unit).alias("event_distance_km"))


def parse_event_dates(rows: DataFrame) -> DataFrame:
    """Each distinct raw date text with its start and end date."""
    dates = _distinct(rows, "event_dates", "raw_dates")
    start, end = race.event_dates("raw_dates")
    return dates.select("raw_dates", start.alias("event_start_date"), end.alias("event_end_date"))


def strip_performance_unit(rows: DataFrame) -> DataFrame:
    """Each distinct raw performance with its unit removed."""
    perf = _distinct(rows, "athlete_performance", "raw_performance")
    return perf.select("raw_performance",
                       race.strip_performance_unit("raw_performance").alias("athlete_performance"))


def event_key(rows: DataFrame) -> DataFrame:
    """Each distinct (clean name, raw year text) pair with its event key."""
    pairs = rows.select(race.clean_event_name("event_name").alias("event_name"),
                        F.col("year_of_event").alias("year_text")).distinct()
    return pairs.select("event_name", "year_text",
                        race.sha256_key("event_name", "year_text").alias("event_id"))


def cast_years(rows: DataFrame) -> DataFrame:
    """Each distinct non-NULL year text of both year columns, cast to int."""
    texts = None
    for column in ("year_of_event", "athlete_year_of_birth"):
        part = rows.select(F.lit(column).alias("source_column"), F.col(column).alias("raw_text"))
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.filter(F.col("raw_text").isNotNull()).distinct()
    return texts.select("source_column", "raw_text", race.year_int("raw_text").alias("year"))


def standardize_country_values(rows: DataFrame) -> DataFrame:
    """Each distinct raw athlete country with its code and whether it is kept."""
    values = _distinct(rows, "athlete_country", "raw_country")
    norm = race.normalized_country("raw_country")
    kept = race.country_kept(norm)
    return values.select("raw_country",
                         F.when(kept, race.replace_country_alias(norm)).alias("athlete_country_code"),
                         F.coalesce(kept, F.lit(False)).alias("kept"))


# --- reference SQL (DuckDB, over the landed tables as views) ----------------

VALID_ROWS_SQL_CTE = f"""
flagged AS (
    SELECT r.*, f.arrived_at, {_q.unit('r.event_distance_length')} AS event_unit_type
    FROM result_rows r LEFT JOIN landing_files f ON r.file_name = f.file_name
),
keyed AS (
    SELECT file_name, line_no, arrived_at, year_of_event, event_number_of_finishers,
           athlete_club, athlete_country, athlete_year_of_birth, athlete_gender,
           athlete_age_category, athlete_average_speed, athlete_id, bib, event_unit_type,
           {_q.clean_name('event_name')} AS event_name,
           {_q.host('event_name')} AS host_country_code,
           {_q.dist_value(_q.dist_number('event_distance_length'))} AS event_distance_value,
           {_q.dist_km(_q.dist_number('event_distance_length'), 'event_unit_type')} AS event_distance_km,
           {_q.start_date('event_dates')} AS event_start_date,
           {_q.end_date('event_dates')} AS event_end_date,
           {_q.strip_perf('athlete_performance')} AS athlete_performance,
           {_q.sha_key(_q.clean_name('event_name'), 'year_of_event')} AS event_id
    FROM flagged
    WHERE {_q.valid('event_unit_type', 'athlete_performance')}
)"""

SILVER_SQL_CTE = VALID_ROWS_SQL_CTE + f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_id, athlete_id, athlete_performance
                                 ORDER BY arrived_at ASC NULLS LAST, file_name, line_no) AS copy_no,
           count(*) OVER (PARTITION BY event_id, athlete_id, athlete_performance) AS copies
    FROM keyed
),
deduped AS (
    SELECT *, {_q.year_int('year_of_event')} AS year_int, {_q.year_int('athlete_year_of_birth')} AS birth_int,
           {_q.norm_country('athlete_country')} AS norm_country
    FROM ranked WHERE copy_no = 1
),
silver AS (
    SELECT year_int AS year_of_event, event_name, event_number_of_finishers, athlete_performance,
           {_q.country_alias('norm_country')} AS athlete_country_code,
           birth_int AS athlete_year_of_birth, athlete_gender, athlete_age_category,
           athlete_average_speed, athlete_id, host_country_code, event_unit_type,
           event_distance_value, event_distance_km, event_start_date, event_end_date, event_id, bib
    FROM deduped
    WHERE year_int >= {MIN_EVENT_YEAR} AND {_q.country_kept('norm_country')}
)"""

SILVER_RESULTS_SQL = "WITH " + SILVER_SQL_CTE + "\nSELECT * FROM silver"

DEDUP_RESULTS_SQL = "WITH " + SILVER_SQL_CTE + "\nSELECT " + ", ".join(DEDUP_COLUMNS) + " FROM ranked WHERE copy_no = 1"

QUARANTINE_INVALID_ROWS_SQL = f"""
WITH flagged AS (
    SELECT file_name, line_no, athlete_performance, {_q.unit('event_distance_length')} AS event_unit_type
    FROM result_rows
)
SELECT file_name, line_no, event_unit_type, {_q.reason('event_unit_type')} AS reason
FROM flagged WHERE NOT {_q.valid('event_unit_type', 'athlete_performance')}"""

SILVER_REJECTION_COUNTS_SQL = "WITH " + SILVER_SQL_CTE + f""",
invalid AS (
    SELECT {_q.reason('event_unit_type')} AS stage, count(*) AS n FROM flagged
    WHERE NOT {_q.valid('event_unit_type', 'athlete_performance')} GROUP BY 1
),
fates AS (
    SELECT CASE WHEN NOT coalesce(year_int >= {MIN_EVENT_YEAR}, false) THEN 'year'
                WHEN NOT {_q.country_kept('norm_country')} THEN 'country' ELSE 'kept' END AS stage,
           count(*) AS n
    FROM deduped GROUP BY 1
),
dups AS (SELECT 'duplicate' AS stage, count(*) AS n FROM ranked WHERE copy_no > 1),
counted AS (SELECT * FROM invalid UNION ALL SELECT * FROM fates UNION ALL SELECT * FROM dups),
stages(stage) AS (VALUES {", ".join(f"('{s}')" for s in REJECTION_STAGES)})
SELECT s.stage, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS rows
FROM stages s LEFT JOIN counted c ON s.stage = c.stage GROUP BY s.stage"""

SPLIT_EVENT_NAME_SQL = f"""
SELECT raw_event_name, {_q.clean_name('raw_event_name')} AS event_name, {_q.host('raw_event_name')} AS host_country_code
FROM (SELECT DISTINCT event_name AS raw_event_name FROM result_rows)"""

CLASSIFY_EVENT_UNIT_SQL = f"""
SELECT raw_distance, {_q.unit('raw_distance')} AS event_unit_type
FROM (SELECT DISTINCT event_distance_length AS raw_distance FROM result_rows)"""

NORMALIZE_DISTANCE_SQL = f"""
SELECT raw_distance, {_q.unit('raw_distance')} AS event_unit_type,
       {_q.dist_value(_q.dist_number('raw_distance'))} AS event_distance_value,
       {_q.dist_km(_q.dist_number('raw_distance'), _q.unit('raw_distance'))} AS event_distance_km
FROM (SELECT DISTINCT event_distance_length AS raw_distance FROM result_rows)"""

PARSE_EVENT_DATES_SQL = f"""
SELECT raw_dates, {_q.start_date('raw_dates')} AS event_start_date, {_q.end_date('raw_dates')} AS event_end_date
FROM (SELECT DISTINCT event_dates AS raw_dates FROM result_rows)"""

STRIP_PERFORMANCE_UNIT_SQL = f"""
SELECT raw_performance, {_q.strip_perf('raw_performance')} AS athlete_performance
FROM (SELECT DISTINCT athlete_performance AS raw_performance FROM result_rows)"""

EVENT_KEY_SQL = f"""
SELECT event_name, year_text, {_q.sha_key('event_name', 'year_text')} AS event_id
FROM (SELECT DISTINCT {_q.clean_name('event_name')} AS event_name, year_of_event AS year_text FROM result_rows)"""

CAST_YEARS_SQL = f"""
SELECT source_column, raw_text, {_q.year_int('raw_text')} AS year
FROM (SELECT DISTINCT 'year_of_event' AS source_column, year_of_event AS raw_text FROM result_rows
      WHERE year_of_event IS NOT NULL
      UNION
      SELECT DISTINCT 'athlete_year_of_birth', athlete_year_of_birth FROM result_rows
      WHERE athlete_year_of_birth IS NOT NULL)"""

STANDARDIZE_COUNTRIES_SQL = f"""
SELECT raw_country,
       CASE WHEN {_q.country_kept(_q.norm_country('raw_country'))}
            THEN {_q.country_alias(_q.norm_country('raw_country'))} END AS athlete_country_code,
       {_q.country_kept(_q.norm_country('raw_country'))} AS kept
FROM (SELECT DISTINCT athlete_country AS raw_country FROM result_rows)"""
