"""Lazily built layers over a folder of landed tables.

``Layers(spark, root)`` gives the silver table, the star schema and the
joined star as DataFrames built on demand.

A job that reads silver through several layers at once (the fact and two
dimensions under the star join) would otherwise deduplicate the raw rows
once per branch.  With ``share_silver=True`` silver is computed once, written
as Parquet into the session's shared folder and read from there by every
layer, each with only the columns it needs.

Deduplication shuffles every column of silver, so a job that needs few of them names them in ``columns``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import cleaning, model
from stridelake.session import run_folder
from stridelake.sources import tables


class Layers:
    """The medallion layers computed from the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, share_silver: bool = False,
                 columns: tuple[str, ...] = cleaning.SILVER_COLUMNS):
        self.spark = spark
        self.root = root
        self.share_silver = share_silver
        self.columns = columns

    @cached_property
    def rows(self) -> DataFrame:
        return tables.result_rows(self.spark, self.root)

    @cached_property
    def files(self) -> DataFrame:
        return tables.landing_files(self.spark, self.root)

    @cached_property
    def odd(self) -> DataFrame:
        return tables.odd_lines(self.spark, self.root)

    @cached_property
    def countries(self) -> DataFrame:
        return tables.country_map(self.spark, self.root)

    @cached_property
    def silver(self) -> DataFrame:
        silver = cleaning.silver_results(self.rows, self.files, columns=self.columns)
        if not self.share_silver:
            return silver
        return self.stored(silver)

    def stored(self, table: DataFrame, name: str = "silver") -> DataFrame:
        """``table`` written once into the shared folder and read from there."""
        path = run_folder(self.spark, name)
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def silver_around(self, since: dt.datetime) -> tuple[DataFrame, DataFrame]:
        """Silver as the files that arrived before ``since`` give it, and the rows that later files add."""
        silver = self.stored(cleaning.silver_results(self.rows, self.files, extra=("arrived_at",), columns=self.columns))
        early = F.coalesce(F.col("arrived_at") < F.lit(since), F.lit(False))
        return silver.where(early).drop("arrived_at"), silver.where(~early).drop("arrived_at")

    def silver_with_raw(self, *raw: str) -> DataFrame:
        """Silver with the ``raw_performance`` as landed and other ``raw`` columns of each kept row."""
        rows = self.rows.withColumn("raw_performance", F.col("athlete_performance"))
        return cleaning.silver_results(rows, self.files, extra=("raw_performance", *raw), columns=self.columns)

    @cached_property
    def valid_rows(self) -> DataFrame:
        """Valid raw rows with event key and stripped performance, before deduplication."""
        return cleaning.keyed_valid_rows(self.rows)

    @cached_property
    def fact(self) -> DataFrame:
        return model.fct_results(self.silver)

    @cached_property
    def events(self) -> DataFrame:
        return model.dim_events(self.silver)

    @cached_property
    def athletes(self) -> DataFrame:
        return model.dim_athlete(self.silver)

    @cached_property
    def country_dim(self) -> DataFrame:
        return model.dim_country(self.countries)

    @cached_property
    def dates(self) -> DataFrame:
        return model.dim_date(self.spark)

    @cached_property
    def star(self) -> DataFrame:
        return model.star_join(self.fact, self.events, self.athletes, self.country_dim)
