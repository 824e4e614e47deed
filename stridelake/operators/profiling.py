"""Profiling of the raw results: shape, NULLs, summary statistics and value lists.

Profiling runs on a *typed raw view*: the 13 raw value columns with the
year, finisher count and athlete id read as whole numbers and the birth year
and speed read as decimals (NULL where the text is not such a number).
Every profile is one aggregate pass, un-pivoted with ``explode`` of a fixed
array of structs rather than one query per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.functions import race
from stridelake.functions import race_sql as _q
from stridelake.sources.tables import RAW_VALUE_COLUMNS

WHOLE_NUMBER_COLUMNS = ("year_of_event", "event_number_of_finishers", "athlete_id")
DECIMAL_COLUMNS = ("athlete_year_of_birth", "athlete_average_speed")
PROFILE_UNKNOWN_UNIT = "Unknown"
DEFAULT_PREVIEW_ROWS = 10
DEFAULT_TOP_COUNTRIES = 10
DEFAULT_PERFORMANCE_SAMPLE = 100


def column_type(name: str) -> str:
    if name in WHOLE_NUMBER_COLUMNS:
        return "bigint"
    if name in DECIMAL_COLUMNS:
        return "double"
    return "string"


def typed_raw_view(rows: DataFrame) -> DataFrame:
    """The 13 raw columns with numeric columns read as numbers."""
    cols = []
    for name in RAW_VALUE_COLUMNS:
        kind = column_type(name)
        if kind == "bigint":
            cols.append(race.whole_number(name).alias(name))
        elif kind == "double":
            cols.append(race.decimal_double(name).alias(name))
        else:
            cols.append(F.col(name))
    return rows.select(*cols)


def profile_shape(rows: DataFrame) -> DataFrame:
    """One row per view column: position, name, type, table rows and columns."""
    n_cols = len(RAW_VALUE_COLUMNS)
    columns = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                 F.lit(column_type(c)).alias("data_type"))
                        for i, c in enumerate(RAW_VALUE_COLUMNS)])
    counted = rows.agg(F.count(F.lit(1)).alias("table_rows"))
    return (counted.select(F.explode(columns).alias("c"), "table_rows")
                   .select("c.position", "c.column_name", "c.data_type", "table_rows",
                           F.lit(n_cols).alias("table_columns")))


def profile_null_counts(rows: DataFrame) -> DataFrame:
    """NULLs in every typed view column, in one pass."""
    view = typed_raw_view(rows)
    return view.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_VALUE_COLUMNS])


def profile_describe(rows: DataFrame) -> DataFrame:
    """Count, mean, sample stddev and extremes of every typed view column."""
    view = typed_raw_view(rows)
    aggs = []
    for c in RAW_VALUE_COLUMNS:
        numeric = column_type(c) != "string"
        value = F.col(c).cast("double") if numeric else race.decimal_double(c)
        aggs += [F.count(F.col(c)).alias(f"{c}__n"), F.avg(value).alias(f"{c}__mean"),
                 F.stddev_samp(value).alias(f"{c}__sd")]
        if numeric:
            aggs += [F.min(value).alias(f"{c}__minv"), F.max(value).alias(f"{c}__maxv"),
                     F.lit(None).cast("string").alias(f"{c}__mint"),
                     F.lit(None).cast("string").alias(f"{c}__maxt")]
        else:
            aggs += [F.lit(None).cast("double").alias(f"{c}__minv"),
                     F.lit(None).cast("double").alias(f"{c}__maxv"),
                     F.min(c).alias(f"{c}__mint"), F.max(c).alias(f"{c}__maxt")]
    stats = view.agg(*aggs)
    per_column = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("value_count"),
        F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
        F.col(f"{c}__minv").alias("min_value"), F.col(f"{c}__maxv").alias("max_value"),
        F.col(f"{c}__mint").alias("min_text"), F.col(f"{c}__maxt").alias("max_text"))
        for c in RAW_VALUE_COLUMNS])
    return stats.select(F.explode(per_column).alias("s")).select("s.*")


def profile_distinct_events(rows: DataFrame) -> DataFrame:
    """Distinct raw event names, NULL counted as one name."""
    return rows.agg(F.count_distinct(F.struct("event_name")).alias("distinct_events"))


def raw_athlete_age(rows: DataFrame) -> DataFrame:
    """Event year minus birth year over the typed view, as double."""
    view = typed_raw_view(rows)
    return view.select((F.col("year_of_event").cast("double") - F.col("athlete_year_of_birth")).alias("athlete_age"))


def profile_age_distribution(rows: DataFrame) -> DataFrame:
    """Rows per raw athlete age, ascending with NULL first."""
    ages = raw_athlete_age(rows)
    return (ages.groupBy("athlete_age").agg(F.count(F.lit(1)).alias("count"))
                .orderBy(F.col("athlete_age").asc_nulls_first()))


def profile_age_stats(rows: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of the raw athlete age."""
    age = F.col("athlete_age")
    return raw_athlete_age(rows).agg(F.count(age).alias("count"), F.avg(age).alias("mean"),
                                     F.stddev_samp(age).alias("stddev"), F.min(age).alias("min"),
                                     F.max(age).alias("max"))


def profile_top_countries(rows: DataFrame, n: int = DEFAULT_TOP_COUNTRIES) -> DataFrame:
    """The ``n`` raw athlete country values with the most rows."""
    counted = rows.groupBy("athlete_country").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy(F.col("count").desc(), F.col("athlete_country").asc_nulls_last()).limit(n)


def profile_performance_sample(rows: DataFrame, n: int = DEFAULT_PERFORMANCE_SAMPLE) -> DataFrame:
    """The ``n`` smallest distinct raw performance texts, NULL first."""
    return (rows.select("athlete_performance").distinct()
                .orderBy(F.col("athlete_performance").asc_nulls_first()).limit(n))


def profile_distance_values(rows: DataFrame) -> DataFrame:
    """All distinct raw race-length texts, sorted, NULL first."""
    return (rows.select("event_distance_length").distinct()
                .orderBy(F.col("event_distance_length").asc_nulls_first()))


def profile_unit_counts(rows: DataFrame) -> DataFrame:
    """Rows per race unit, with the profiling fallback label."""
    unit = race.event_unit_type("event_distance_length", fallback=PROFILE_UNKNOWN_UNIT)
    return (rows.groupBy(unit.alias("event_unit_type")).agg(F.count(F.lit(1)).alias("count"))
                .orderBy("event_unit_type"))


def table_preview(rows: DataFrame, n: int = DEFAULT_PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows by (file_name, line_no), all columns unchanged."""
    return rows.orderBy("file_name", "line_no").limit(n)


# --- reference SQL (DuckDB, over the landed tables as views) ----------------

def _typed_sql() -> str:
    cols = []
    for name in RAW_VALUE_COLUMNS:
        kind = column_type(name)
        if kind == "bigint":
            cols.append(f"{_q.whole_number(name)} AS {name}")
        elif kind == "double":
            cols.append(f"{_q.decimal_double(name)} AS {name}")
        else:
            cols.append(name)
    return "typed AS (SELECT " + ", ".join(cols) + " FROM result_rows)"


_T = "WITH " + _typed_sql() + "\n"

PROFILE_SHAPE_SQL = ("SELECT c.position, c.column_name, c.data_type, n.table_rows, "
                     f"{len(RAW_VALUE_COLUMNS)} AS table_columns FROM (VALUES "
                     + ", ".join(f"({i + 1}, '{c}', '{column_type(c)}')" for i, c in enumerate(RAW_VALUE_COLUMNS))
                     + ") c(position, column_name, data_type), (SELECT count(*) AS table_rows FROM result_rows) n")

PROFILE_NULL_COUNTS_SQL = _T + "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_VALUE_COLUMNS) + " FROM typed"


def _describe_sql(c: str) -> str:
    if column_type(c) != "string":
        return (f"SELECT '{c}' AS column_name, count({c}) AS value_count, avg({c}) AS mean, "
                f"stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min_value, "
                f"CAST(max({c}) AS DOUBLE) AS max_value, CAST(NULL AS VARCHAR) AS min_text, "
                f"CAST(NULL AS VARCHAR) AS max_text FROM typed")
    v = _q.decimal_double(c)
    return (f"SELECT '{c}', count({c}), avg({v}), stddev_samp({v}), NULL, NULL, min({c}), max({c}) FROM typed")


PROFILE_DESCRIBE_SQL = _T + "\nUNION ALL ".join(_describe_sql(c) for c in RAW_VALUE_COLUMNS)

PROFILE_DISTINCT_EVENTS_SQL = "SELECT count(DISTINCT struct_pack(event_name)) AS distinct_events FROM result_rows"

PROFILE_AGE_DISTRIBUTION_SQL = _T + """
SELECT CAST(year_of_event AS DOUBLE) - athlete_year_of_birth AS athlete_age, count(*) AS count
FROM typed GROUP BY 1 ORDER BY 1 ASC NULLS FIRST"""

PROFILE_AGE_STATS_SQL = _T + """
SELECT count(a) AS count, avg(a) AS mean, stddev_samp(a) AS stddev, min(a) AS min, max(a) AS max
FROM (SELECT CAST(year_of_event AS DOUBLE) - athlete_year_of_birth AS a FROM typed)"""

PROFILE_TOP_COUNTRIES_SQL = f"""
SELECT athlete_country, count(*) AS count FROM result_rows GROUP BY 1
ORDER BY count DESC, athlete_country ASC NULLS LAST LIMIT {DEFAULT_TOP_COUNTRIES}"""

PROFILE_PERFORMANCE_SAMPLE_SQL = f"""
SELECT DISTINCT athlete_performance FROM result_rows ORDER BY 1 ASC NULLS FIRST LIMIT {DEFAULT_PERFORMANCE_SAMPLE}"""

PROFILE_DISTANCE_VALUES_SQL = "SELECT DISTINCT event_distance_length FROM result_rows ORDER BY 1 ASC NULLS FIRST"

PROFILE_UNIT_COUNTS_SQL = f"""
SELECT {_q.unit('event_distance_length', PROFILE_UNKNOWN_UNIT)} AS event_unit_type, count(*) AS count
FROM result_rows GROUP BY 1 ORDER BY 1"""

TABLE_PREVIEW_SQL = f"SELECT * FROM result_rows ORDER BY file_name, line_no LIMIT {DEFAULT_PREVIEW_ROWS}"
