"""Physical plans: no Python in the hot path, no cartesian products,
pruned scans and pushed filters, partial aggregation before shuffles."""

from __future__ import annotations

import re

import pytest

from stridelake.operators import entries, model
from stridelake.plans import reports
from stridelake.sources import tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = ("silver_results", "star_join", "mart_gender_popularity", "mart_events_calendar", "check_key_uniqueness",
        "late_arriving_results", "repeated_lines_by_file", "profile_describe", "top_events_per_year",
        "host_year_summary", "performance_outliers")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_pairwise_operators(spark, name):
    text = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in text, (name, node)


def test_profile_reads_only_the_needed_column(spark):
    text = plan_text(reports.profile_top_countries(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<athlete_country:string>" in text


def test_raw_name_filter_reaches_the_scan(spark):
    text = plan_text(reports.trace_event(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,Comet Valley Ultra (RSA))]" in text


def test_deduplication_aggregates_before_the_shuffle(spark):
    text = plan_text(reports.silver_results(spark, data_dir("sf0.001")))
    partial = text.index("partial_min")
    assert text.rfind("Exchange hashpartitioning(event_id", 0, partial) != -1


def test_calendar_is_the_only_forced_broadcast(spark):
    text = plan_text(reports.calendar_join(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text


def test_shared_silver_is_deduplicated_once(spark):
    """Jobs that read silver through several layers read a stored copy."""
    for name in ("star_join", "reconcile_events_per_year", "layer_row_counts", "top_events_per_year"):
        assert "partial_min(struct(_o0, (arrived_at" not in plan_text(getattr(reports, name)(spark, data_dir("sf0.001"))), name
    assert plan_text(reports.silver_rejection_counts(spark, data_dir("sf0.001"))).count("partial_min(") == 1


def test_event_keys_are_hashed_behind_the_deduplication(spark):
    text = plan_text(reports.silver_results(spark, data_dir("sf0.001")))
    assert 0 < text.rfind("sha2(") < text.index("Exchange hashpartitioning(event_id")


def test_result_keys_are_derived_behind_the_star_joins(spark):
    text = plan_text(reports.star_join(spark, data_dir("sf0.001")))
    assert 0 < text.index("AS result_id") < text.index("Join")


def test_deduplication_carries_only_the_columns_that_a_report_needs(spark):
    def carried(name: str) -> str:
        lines = plan_text(getattr(reports, name)(spark, data_dir("sf0.001"))).splitlines()
        partial = max(i for i, line in enumerate(lines) if "partial_min(struct(_o0, isnull(arrived_at" in line)
        sort, project = lines[partial + 1:partial + 3]
        assert "Sort [event_id" in sort and "Project [" in project
        return project

    wide = carried("silver_results")
    assert "event_start_date" in wide and "event_dates" not in wide and "event_distance_length" not in wide
    for name, unused in (("dim_athlete", ("event_start_date", "athlete_average_speed", "host_country_code", "bib")),
                         ("performance_outliers", ("event_start_date", "athlete_average_speed", "athlete_gender"))):
        assert "athlete_country" in carried(name)
        assert [c for c in unused if c in carried(name)] == [], name


def test_possible_birth_years_are_not_shuffled(spark):
    silver = spark.createDataFrame([("1", 2020, "M40", 1978, "M", "SWE")], "athlete_id string, year_of_event int, athlete_age_category string, "
                                   "athlete_year_of_birth int, athlete_gender string, athlete_country_code string")
    text = plan_text(entries.athlete_birth_years(silver.repartition(2)))
    assert "explode(" in text and "Exchange hashpartitioning(athlete_id#" in text
    assert not re.search(r"Exchange hashpartitioning\(athlete_id#\d+, born#", text)


def test_alike_event_rows_collapse_before_they_are_sorted(spark):
    text = plan_text(model.dim_events(spark.createDataFrame([], ", ".join(f"{c} string" for c in model.EVENT_COLUMNS))))
    assert "HashAggregate" in text.split("Exchange")[-1] and "Sort" not in text.split("Exchange")[-1]


def test_outliers_deduplicate_the_raw_rows_once(spark, tmp_path):
    values = {c: None for c in (*tables.RAW_VALUE_COLUMNS, tables.EXTRA_COLUMN)}
    # Results made up for this test.
    values |= {"year_of_event": "2020", "event_name": "Made-up Run (SWE)", "event_distance_length": "50km", "athlete_country": "SWE"}
    made_up = [values | {"file_name": "a.csv", "line_no": i, "athlete_id": str(i), "athlete_performance": time}
               for i, time in enumerate(["5:00:00 h", "5:10:00 h", "0:30:00 h"])]
    schema = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in values)
    spark.createDataFrame(made_up, schema).write.parquet(f"{tmp_path}/result_rows.parquet")
    spark.sql("SELECT 'a.csv' AS file_name, timestamp'2021-01-01' AS arrived_at").write.parquet(f"{tmp_path}/landing_files.parquet")
    outliers = reports.performance_outliers(spark, str(tmp_path))
    assert [(r.athlete_id, r.reason) for r in outliers.collect()] == [("2", "too_fast")]
    assert plan_text(outliers).split("Initial Plan")[0].count("partial_min(") == 1
