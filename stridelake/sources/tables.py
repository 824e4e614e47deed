"""Readers for the landed-data tables kept as Parquet.

The landing folder's content is also kept in table form: ``result_rows`` (each
parsed result line, raw text, named in snake_case), ``odd_lines`` (lines that
did not parse under their file's header), ``landing_files`` (one row per file
with its arrival time and header line) and ``country_map`` (the country
lookup).  Each reader selects the columns it needs, so Parquet column pruning
and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The 13 raw value columns of a result line, in the standard file layout,
# under their snake_case names.
RAW_VALUE_COLUMNS = (
    "year_of_event",
    "event_dates",
    "event_name",
    "event_distance_length",
    "event_number_of_finishers",
    "athlete_performance",
    "athlete_club",
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_average_speed",
    "athlete_id",
)

# The same 13 columns as their header names appear in the standard layout.
RAW_HEADER_NAMES = (
    "Year of event",
    "Event dates",
    "Event name",
    "Event distance/length",
    "Event number of finishers",
    "Athlete performance",
    "Athlete club",
    "Athlete country",
    "Athlete year of birth",
    "Athlete gender",
    "Athlete age category",
    "Athlete average speed",
    "Athlete ID",
)

# The optional trailing column of the extended layout.
EXTRA_HEADER_NAME = "Bib"
EXTRA_COLUMN = "bib"

STANDARD_HEADER = ",".join(RAW_HEADER_NAMES)
EXTENDED_HEADER = STANDARD_HEADER + "," + EXTRA_HEADER_NAME


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def result_rows(spark: SparkSession, root: str) -> DataFrame:
    """Parsed result lines: file_name, line_no, the 13 raw columns and bib."""
    return read_table(spark, root, "result_rows")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files: file_name, arrived_at, header."""
    return read_table(spark, root, "landing_files")


def odd_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that did not parse under their file's header: file_name, line_no, line."""
    return read_table(spark, root, "odd_lines")


def country_map(spark: SparkSession, root: str) -> DataFrame:
    """The country lookup: country_code, country_name, continent."""
    return read_table(spark, root, "country_map")
