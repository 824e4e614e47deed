"""Data-quality checks over the layers, returned as DataFrames.

Each check answers one question with a single aggregate per table (no
repeated scans), and is written so that it reports something on broken
input: a repeated key, a NULL key or a missing event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.operators import model
from stridelake.operators.marts import DEFAULT_HOST
from stridelake.operators.model import GOLD_SQL_CTE

DEFAULT_EDITIONS_NAME = "Comet Valley Ultra"
DEFAULT_TRACE_RAW_NAME = "Comet Valley Ultra (RSA)"
DEFAULT_TOP = 10
DEFAULT_LATEST_YEARS = 10
MILE_SPOT_CHECKS = 5


def _label_rows(parts: list[tuple[str, DataFrame]], label: str) -> DataFrame:
    out = None
    for name, df in parts:
        part = df.select(F.lit(name).alias(label), *df.columns)
        out = part if out is None else out.unionByName(part)
    return out


def key_repetition(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows, and rows minus distinct keys (a NULL key value counts as one value)."""
    distinct_key = F.count_distinct(F.struct(*[F.col(k) for k in key]))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  (F.count(F.lit(1)) - distinct_key).alias("duplicate_keys"))


def check_key_uniqueness(events: DataFrame, athletes: DataFrame, fact: DataFrame,
                         valid_rows: DataFrame) -> DataFrame:
    """Key repetition in the dimensions, the fact and the raw valid rows."""
    return _label_rows([
        ("dim_events", key_repetition(events, ("event_id",))),
        ("dim_athlete", key_repetition(athletes, ("athlete_id",))),
        ("fct_results", key_repetition(fact, ("result_id",))),
        ("valid_rows", key_repetition(valid_rows, ("event_id", "athlete_id", "athlete_performance"))),
    ], "checked_set")


def check_mile_conversion(events: DataFrame, n: int = MILE_SPOT_CHECKS) -> DataFrame:
    """The ``n`` mile events with the smallest keys, value beside kilometres."""
    return (events.filter(F.col("event_unit_type") == "mi")
                  .select("event_id", "event_name", "event_distance_value", "event_distance_km")
                  .orderBy("event_id").limit(n))


def null_counts(df: DataFrame, columns: tuple[str, ...], table: str) -> DataFrame:
    """One row per column: NULLs in it, from a single aggregate over ``df``."""
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in columns])
    return (counted.select(F.explode(pairs).alias("p"))
                   .select(F.lit(table).alias("table_name"), "p.column_name", "p.null_count"))


def check_key_nulls(events: DataFrame, fact: DataFrame) -> DataFrame:
    """NULLs in the key columns of the event dimension and the fact."""
    return (null_counts(events, ("event_id", "event_name", "event_unit_type", "host_country_code"), "dim_events")
            .unionByName(null_counts(fact, ("event_id", "result_id", "athlete_id"), "fct_results")))


def check_event_editions(events: DataFrame, name: str = DEFAULT_EDITIONS_NAME) -> DataFrame:
    """Editions of one named race by year, with their keys and row counts."""
    return (events.filter(F.col("event_name") == name)
                  .groupBy("event_name", "year_of_event", "event_id")
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .orderBy("year_of_event", "event_id"))


def _top_repeats(df: DataFrame, keys: tuple[str, ...], count_name: str, n: int) -> DataFrame:
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).filter(F.col(count_name) > 1)
    return counted.orderBy(F.col(count_name).desc(), *[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def check_repeat_entries(fact: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` (event, athlete) pairs with the most results, when more than one."""
    return _top_repeats(fact, ("event_id", "athlete_id"), "amount", n)


def check_duplicate_keys(valid_rows: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """The ``n`` most repeated result keys among valid rows before deduplication."""
    return _top_repeats(valid_rows, ("event_id", "athlete_id", "athlete_performance"), "amount", n)


def check_duplicate_result_ids(valid_rows: DataFrame, n: int = DEFAULT_TOP) -> DataFrame:
    """Up to ``n`` result keys computed more than once over valid rows."""
    keyed = valid_rows.select(model.result_id().alias("result_id"))
    return _top_repeats(keyed, ("result_id",), "number_of_rows", n)


def _latest(df: DataFrame, year: str, n: int) -> DataFrame:
    return df.orderBy(F.col(year).desc_nulls_last()).limit(n)


def reconcile_events_per_year(silver: DataFrame, events: DataFrame,
                              n: int = DEFAULT_LATEST_YEARS) -> DataFrame:
    """Distinct events per year in silver against rows per year in the event dimension."""
    s = silver.groupBy("year_of_event").agg(F.count_distinct("event_id").alias("silver_events"))
    g = events.groupBy("year_of_event").agg(F.count(F.lit(1)).alias("gold_events"))
    joined = s.join(g, "year_of_event", "full")
    out = joined.select("year_of_event",
                        F.coalesce("silver_events", F.lit(0)).alias("silver_events"),
                        F.coalesce("gold_events", F.lit(0)).alias("gold_events"))
    return _latest(out, "year_of_event", n)


def _distinct_names(df: DataFrame, label: str) -> DataFrame:
    return df.agg(F.lit(label).alias("source"), F.count_distinct("event_name").alias("event_names"))


def reconcile_host_events(silver: DataFrame, host_races: DataFrame, events: DataFrame,
                          host: str) -> DataFrame:
    """Distinct event names of one host in silver, the host mart and the dimension."""
    by_host = F.col("host_country_code") == host
    return (_distinct_names(silver.filter(by_host), "silver")
            .unionByName(_distinct_names(host_races, "mart"))
            .unionByName(_distinct_names(events.filter(by_host), "dim_events")))


def _row_count(df: DataFrame, label: str, column: str = "layer") -> DataFrame:
    return df.agg(F.lit(label).alias(column), F.count(F.lit(1)).alias("rows"))


def layer_row_counts(rows: DataFrame, odd: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Rows in bronze (every landed non-header line), silver and the fact."""
    bronze = rows.select("file_name").unionByName(odd.select("file_name"))
    return (_row_count(bronze, "bronze")
            .unionByName(_row_count(silver, "silver"))
            .unionByName(_row_count(fact, "fct_results")))


def trace_event(rows: DataFrame, silver: DataFrame, events: DataFrame,
                raw_name: str = DEFAULT_TRACE_RAW_NAME, name: str = DEFAULT_EDITIONS_NAME) -> DataFrame:
    """Rows of one race in bronze (by raw name), silver and the event dimension."""
    return (_row_count(rows.filter(F.col("event_name") == raw_name), "bronze")
            .unionByName(_row_count(silver.filter(F.col("event_name") == name), "silver"))
            .unionByName(_row_count(events.filter(F.col("event_name") == name), "dim_events")))


def host_row_counts(silver: DataFrame, events: DataFrame, host: str) -> DataFrame:
    """Results and events of one host country, as one row."""
    by_host = F.col("host_country_code") == host
    counts = (_row_count(silver.filter(by_host), "results", "what")
              .unionByName(_row_count(events.filter(by_host), "events", "what")))
    return counts.agg(*[F.sum(F.when(F.col("what") == w, F.col("rows"))).cast("bigint").alias(w)
                        for w in ("results", "events")])


def host_events_per_year(host_races: DataFrame, n: int = DEFAULT_LATEST_YEARS) -> DataFrame:
    """Distinct event names per year in the host mart, latest ``n`` years."""
    per_year = host_races.groupBy("year_of_event").agg(F.count_distinct("event_name").alias("events"))
    return _latest(per_year, "year_of_event", n)


# --- reference SQL (DuckDB, over the landed tables as views) ----------------

_W = "WITH " + GOLD_SQL_CTE + "\n"

CHECK_KEY_UNIQUENESS_SQL = _W + """
SELECT 'dim_events' AS checked_set, count(*) AS rows, count(*) - count(DISTINCT struct_pack(event_id)) AS duplicate_keys
FROM dim_events
UNION ALL SELECT 'dim_athlete', count(*), count(*) - count(DISTINCT struct_pack(athlete_id)) FROM dim_athlete
UNION ALL SELECT 'fct_results', count(*), count(*) - count(DISTINCT struct_pack(result_id)) FROM fct_results
UNION ALL SELECT 'valid_rows', count(*),
       count(*) - count(DISTINCT struct_pack(event_id, athlete_id, athlete_performance)) FROM keyed"""

CHECK_MILE_CONVERSION_SQL = _W + f"""
SELECT event_id, event_name, event_distance_value, event_distance_km FROM dim_events
WHERE event_unit_type = 'mi' ORDER BY event_id LIMIT {MILE_SPOT_CHECKS}"""

CHECK_KEY_NULLS_SQL = _W + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}\n"
    for t, cols in (("dim_events", ("event_id", "event_name", "event_unit_type", "host_country_code")),
                    ("fct_results", ("event_id", "result_id", "athlete_id")))
    for c in cols)

CHECK_EVENT_EDITIONS_SQL = _W + f"""
SELECT event_name, year_of_event, event_id, count(*) AS rows FROM dim_events
WHERE event_name = '{DEFAULT_EDITIONS_NAME}' GROUP BY ALL ORDER BY year_of_event, event_id"""

CHECK_REPEAT_ENTRIES_SQL = _W + f"""
SELECT event_id, athlete_id, count(*) AS amount FROM fct_results GROUP BY ALL HAVING count(*) > 1
ORDER BY amount DESC, event_id ASC NULLS LAST, athlete_id ASC NULLS LAST LIMIT {DEFAULT_TOP}"""

CHECK_DUPLICATE_KEYS_SQL = _W + f"""
SELECT event_id, athlete_id, athlete_performance, count(*) AS amount FROM keyed GROUP BY ALL HAVING count(*) > 1
ORDER BY amount DESC, event_id ASC NULLS LAST, athlete_id ASC NULLS LAST, athlete_performance ASC NULLS LAST
LIMIT {DEFAULT_TOP}"""

CHECK_DUPLICATE_RESULT_IDS_SQL = _W + f"""
SELECT sha256(concat_ws('_', event_id, athlete_id, athlete_performance)) AS result_id, count(*) AS number_of_rows
FROM keyed GROUP BY 1 HAVING count(*) > 1 ORDER BY number_of_rows DESC, result_id LIMIT {DEFAULT_TOP}"""

RECONCILE_EVENTS_PER_YEAR_SQL = _W + f"""
SELECT coalesce(s.year_of_event, g.year_of_event) AS year_of_event,
       coalesce(s.n, 0) AS silver_events, coalesce(g.n, 0) AS gold_events
FROM (SELECT year_of_event, count(DISTINCT event_id) AS n FROM silver GROUP BY 1) s
FULL JOIN (SELECT year_of_event, count(*) AS n FROM dim_events GROUP BY 1) g ON s.year_of_event = g.year_of_event
ORDER BY 1 DESC NULLS LAST LIMIT {DEFAULT_LATEST_YEARS}"""

RECONCILE_HOST_EVENTS_SQL = _W + f"""
SELECT 'silver' AS source, count(DISTINCT event_name) AS event_names FROM silver WHERE host_country_code = '{DEFAULT_HOST}'
UNION ALL SELECT 'mart', count(DISTINCT event_name) FROM star WHERE host_country_code = '{DEFAULT_HOST}'
UNION ALL SELECT 'dim_events', count(DISTINCT event_name) FROM dim_events WHERE host_country_code = '{DEFAULT_HOST}'"""

LAYER_ROW_COUNTS_SQL = _W + """
SELECT 'bronze' AS layer, (SELECT count(*) FROM result_rows) + (SELECT count(*) FROM odd_lines) AS rows
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'fct_results', count(*) FROM fct_results"""

TRACE_EVENT_SQL = _W + f"""
SELECT 'bronze' AS layer, count(*) AS rows FROM result_rows WHERE event_name = '{DEFAULT_TRACE_RAW_NAME}'
UNION ALL SELECT 'silver', count(*) FROM silver WHERE event_name = '{DEFAULT_EDITIONS_NAME}'
UNION ALL SELECT 'dim_events', count(*) FROM dim_events WHERE event_name = '{DEFAULT_EDITIONS_NAME}'"""

HOST_ROW_COUNTS_SQL = _W + f"""
SELECT (SELECT count(*) FROM silver WHERE host_country_code = '{DEFAULT_HOST}') AS results,
       (SELECT count(*) FROM dim_events WHERE host_country_code = '{DEFAULT_HOST}') AS events"""

HOST_EVENTS_PER_YEAR_SQL = _W + f"""
SELECT year_of_event, count(DISTINCT event_name) AS events FROM star WHERE host_country_code = '{DEFAULT_HOST}'
GROUP BY 1 ORDER BY 1 DESC NULLS LAST LIMIT {DEFAULT_LATEST_YEARS}"""
