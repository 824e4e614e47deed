"""Jobs over a folder of landed tables: one function per report.

Each function takes a session and the folder holding ``result_rows``,
``landing_files``, ``odd_lines`` and ``country_map`` as Parquet, and returns
a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stridelake.operators import (
    analytics, builds, cleaning, cube, difficulty, drift, entries, forecast, landing, mart_feed, marts, model, profiling, quality,
    races, related,
)
from stridelake.plans.layers import Layers
from stridelake.session import path_exists, run_folder

DEFAULT_SINCE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


# --- silver -----------------------------------------------------------------

def silver_results(spark: SparkSession, root: str) -> DataFrame:
    """The silver results table, cleaned and deduplicated."""
    return Layers(spark, root).silver


def dedup_results(spark: SparkSession, root: str) -> DataFrame:
    """First landed copy of every valid result, before the year and country steps."""
    layers = Layers(spark, root)
    return cleaning.dedup_results(layers.rows, layers.files)


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows rejected for an unusable unit or a mismatched performance."""
    return cleaning.quarantine_invalid_rows(Layers(spark, root).rows)


def silver_rejection_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by each cleaning stage, and rows kept."""
    layers = Layers(spark, root)
    return cleaning.silver_rejection_counts(layers.rows, layers.files)


def split_event_name(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.split_event_name(Layers(spark, root).rows)


def classify_event_unit(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.classify_event_unit(Layers(spark, root).rows)


def normalize_distance(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_distance(Layers(spark, root).rows)


def parse_event_dates(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_event_dates(Layers(spark, root).rows)


def strip_performance_unit(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.strip_performance_unit(Layers(spark, root).rows)


def event_key(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.event_key(Layers(spark, root).rows)


def cast_years(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cast_years(Layers(spark, root).rows)


def standardize_countries(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.standardize_country_values(Layers(spark, root).rows)


# --- gold -------------------------------------------------------------------

def fct_results(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).fact


def dim_events(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).events


def dim_athlete(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, columns=(*model.ATHLETE_COLUMNS, "year_of_event")).athletes


def dim_country(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root).country_dim


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension (its size is fixed by the calendar range)."""
    return Layers(spark, root).dates


def star_join(spark: SparkSession, root: str) -> DataFrame:
    return Layers(spark, root, share_silver=True).star


def calendar_join(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return model.calendar_join(layers.fact, layers.events, layers.dates)


def mart_distance_races(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_distance_races(Layers(spark, root, share_silver=True).star)


def mart_timed_races(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_timed_races(Layers(spark, root, share_silver=True).star)


def mart_host_races(spark: SparkSession, root: str, host: str = marts.DEFAULT_HOST) -> DataFrame:
    return marts.mart_host_races(Layers(spark, root, share_silver=True).star, host)


def mart_gender_popularity(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_gender_popularity(Layers(spark, root, share_silver=True).star)


def mart_top_countries(spark: SparkSession, root: str) -> DataFrame:
    return marts.mart_top_countries(Layers(spark, root, share_silver=True).star)


def mart_events_calendar(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return marts.mart_events_calendar(layers.fact, layers.events, layers.dates)


def new_events_since(spark: SparkSession, root: str, host: str = marts.DEFAULT_HOST,
                     year: int = marts.DEFAULT_NEW_SINCE_YEAR) -> DataFrame:
    host_races = marts.mart_host_races(Layers(spark, root, share_silver=True).star, host)
    return marts.new_events_since(host_races, year)


# --- quality checks ---------------------------------------------------------

def check_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return quality.check_key_uniqueness(layers.events, layers.athletes, layers.fact, layers.valid_rows)


def check_mile_conversion(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_mile_conversion(Layers(spark, root).events)


def check_key_nulls(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return quality.check_key_nulls(layers.events, layers.fact)


def check_event_editions(spark: SparkSession, root: str,
                         name: str = quality.DEFAULT_EDITIONS_NAME) -> DataFrame:
    return quality.check_event_editions(Layers(spark, root).events, name)


def check_repeat_entries(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_repeat_entries(Layers(spark, root).fact)


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicate_keys(Layers(spark, root).valid_rows)


def check_duplicate_result_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicate_result_ids(Layers(spark, root).valid_rows)


def reconcile_events_per_year(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return quality.reconcile_events_per_year(layers.silver, layers.events)


def reconcile_host_events(spark: SparkSession, root: str, host: str = marts.DEFAULT_HOST) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return quality.reconcile_host_events(layers.silver, marts.mart_host_races(layers.star, host),
                                         layers.events, host)


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return quality.layer_row_counts(layers.rows, layers.odd, layers.silver, layers.fact)


def trace_event(spark: SparkSession, root: str, raw_name: str = quality.DEFAULT_TRACE_RAW_NAME,
                name: str = quality.DEFAULT_EDITIONS_NAME) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return quality.trace_event(layers.rows, layers.silver, layers.events, raw_name, name)


def host_row_counts(spark: SparkSession, root: str, host: str = marts.DEFAULT_HOST) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return quality.host_row_counts(layers.silver, layers.events, host)


def host_events_per_year(spark: SparkSession, root: str, host: str = marts.DEFAULT_HOST) -> DataFrame:
    return quality.host_events_per_year(marts.mart_host_races(Layers(spark, root, share_silver=True).star, host))


# --- profiling of the raw results ---------------------------------------------

def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_shape(Layers(spark, root).rows)


def profile_null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_null_counts(Layers(spark, root).rows)


def profile_describe(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_describe(Layers(spark, root).rows)


def profile_distinct_events(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_distinct_events(Layers(spark, root).rows)


def profile_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_age_distribution(Layers(spark, root).rows)


def profile_age_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_age_stats(Layers(spark, root).rows)


def profile_top_countries(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_top_countries(Layers(spark, root).rows)


def profile_performance_sample(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_performance_sample(Layers(spark, root).rows)


def profile_distance_values(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_distance_values(Layers(spark, root).rows)


def profile_unit_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.profile_unit_counts(Layers(spark, root).rows)


def table_preview(spark: SparkSession, root: str, n: int = profiling.DEFAULT_PREVIEW_ROWS) -> DataFrame:
    return profiling.table_preview(Layers(spark, root).rows, n)


# --- analytics over silver ----------------------------------------------------

def athlete_age(spark: SparkSession, root: str) -> DataFrame:
    return analytics.with_athlete_age(Layers(spark, root).silver)


def derive_average_speed(spark: SparkSession, root: str) -> DataFrame:
    return analytics.derive_average_speed(Layers(spark, root).silver)


def derive_age_category(spark: SparkSession, root: str) -> DataFrame:
    return analytics.derive_age_category(Layers(spark, root).silver)


def host_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.host_year_summary(Layers(spark, root).silver)


def athlete_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.athlete_career_summary(Layers(spark, root).silver)


def athlete_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.athlete_attribute_conflicts(Layers(spark, root).silver)


def top_events_per_year(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return analytics.top_events_per_year(layers.silver, layers.events)


def event_series_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.event_series_summary(Layers(spark, root).silver)


def finishers_count_mismatch(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root, share_silver=True)
    return analytics.finishers_count_mismatch(layers.events, layers.fact)


def approx_distinct_athletes_by_country(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_athletes_by_country(Layers(spark, root).silver)


def approx_finish_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    speeds = analytics.derive_average_speed(Layers(spark, root).silver)
    return analytics.approx_finish_time_quantiles(speeds)


def course_records(spark: SparkSession, root: str) -> DataFrame:
    return analytics.course_records(Layers(spark, root).silver)


def athlete_progression(spark: SparkSession, root: str) -> DataFrame:
    return analytics.athlete_progression(Layers(spark, root).silver)


def performance_outliers(spark: SparkSession, root: str) -> DataFrame:
    columns = (*cleaning.RESULT_KEY, "event_name", "year_of_event", "event_unit_type", "event_distance_value", "event_distance_km")
    return analytics.performance_outliers(Layers(spark, root, columns=columns).silver_with_raw())


def event_name_harmonisation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.event_name_harmonisation(Layers(spark, root).silver)


# --- races and returning athletes -----------------------------------------------

def dim_races(spark: SparkSession, root: str) -> DataFrame:
    """Races that share an event key kept apart, with their dates as written."""
    layers = Layers(spark, root)
    return races.dim_races(layers.stored(layers.silver_with_raw("event_dates")))


def race_placings(spark: SparkSession, root: str) -> DataFrame:
    """Every result's place in its race, overall, by gender and by age category."""
    columns = (*cleaning.RESULT_KEY, *races.COURSE[1:], "athlete_gender", "athlete_age_category")
    layers = Layers(spark, root, columns=columns)
    return races.race_placings(layers.stored(layers.silver_with_raw("event_dates")))


def athlete_country_history(spark: SparkSession, root: str) -> DataFrame:
    return races.athlete_country_history(Layers(spark, root).silver)


def returning_runners(spark: SparkSession, root: str) -> DataFrame:
    return races.returning_runners(Layers(spark, root).silver)


def race_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """How slow each distance race is for the same runners, for comparing results across races."""
    columns = (*cleaning.RESULT_KEY, "event_distance_km")
    return difficulty.race_difficulty(Layers(spark, root, columns=columns).silver)


def related_races(spark: SparkSession, root: str) -> DataFrame:
    """For each race series the ten others that share most of its runners, for cross-promotion."""
    return related.related_races(Layers(spark, root, share_silver=True, columns=("athlete_id", "event_name")).silver)


def finish_time_forecast(spark: SparkSession, root: str, year: int = forecast.DEFAULT_YEAR) -> DataFrame:
    """Finishing times of distance races from a year on, forecast from earlier results, for start waves and cut-offs."""
    return forecast.finish_time_forecast(Layers(spark, root, share_silver=True).silver, year)


def overlapping_race_entries(spark: SparkSession, root: str) -> DataFrame:
    """Athletes with results in two races on the same days, a sign of mixed-up athlete numbers or wrong dates."""
    columns = (*cleaning.RESULT_KEY, *races.COURSE[1:], "event_dates")
    return entries.overlapping_race_entries(Layers(spark, root, share_silver=True, columns=columns).silver)


def athlete_birth_years(spark: SparkSession, root: str) -> DataFrame:
    """Missing and wrong birth years recovered from the age categories that athletes raced in."""
    columns = (*model.ATHLETE_COLUMNS, "year_of_event")
    return entries.athlete_birth_years(Layers(spark, root, share_silver=True, columns=columns).silver)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's totals for every combination of its filters."""
    return cube.dashboard_cube(Layers(spark, root, share_silver=True).silver)


# --- what changes between loads and builds ---------------------------------------

def mart_change_feed(spark: SparkSession, root: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """The rows of the two count marts that change through files which arrived from ``since`` on.

    The marts' totals are brought from the state before to the one after by the changes alone.
    """
    layers = Layers(spark, root)
    silver, new = layers.silver_around(since)

    def with_stored_dimensions(state: mart_feed.GoldState) -> mart_feed.GoldState:
        return dataclasses.replace(state, events=layers.stored(state.events, "events"), athletes=layers.stored(state.athletes, "athletes"))

    before = with_stored_dimensions(mart_feed.GoldState.of(silver, layers.country_dim))
    after = with_stored_dimensions(before.with_results(new))
    totals = layers.stored(mart_feed.mart_totals(before), "mart-totals")
    moved = layers.stored(mart_feed.moved_results(before, after), "moved-results")
    changes = mart_feed.total_changes(before, after, new, moved)
    return mart_feed.mart_change_feed(layers.stored(mart_feed.apply_changes(totals, changes), "mart-totals"))


def silver_build_diff(spark: SparkSession, root: str) -> DataFrame:
    """How silver differs when the last landed copy of each result is kept instead of the first."""
    layers = Layers(spark, root, share_silver=True)
    last = layers.stored(cleaning.silver_results(layers.rows, layers.files, last=True))
    return builds.build_differences(layers.silver, last, cleaning.RESULT_KEY)


# --- landing-folder monitoring ------------------------------------------------

def snake_case_columns(spark: SparkSession, root: str) -> DataFrame:
    return landing.snake_case_columns(Layers(spark, root).files)


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return landing.landing_file_inventory(layers.files, layers.rows, layers.odd)


def header_layout_groups(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return landing.header_layout_groups(layers.files, layers.rows)


def late_arriving_results(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return landing.late_arriving_results(layers.files, layers.rows)


def repeated_lines_by_file(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return landing.repeated_lines_by_file(layers.files, layers.rows)


def update_file_profiles(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Add the files that landed since the last run to the profiles stored in ``folder``; all profiles."""
    layers = Layers(spark, root)
    files = layers.files
    if path_exists(spark, folder):
        files = drift.new_files(files, spark.read.parquet(folder))
    rows = layers.rows.join(files.select("file_name"), "file_name", "left_semi")
    drift.file_profiles(rows, files).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def landing_drift(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Each month's landed speeds against all landed before, to notice a broken export.

    With a lasting ``folder`` for the profiles, a later run profiles only new files.
    """
    return drift.landing_drift(update_file_profiles(spark, root, folder or run_folder(spark, "file-profiles")))
