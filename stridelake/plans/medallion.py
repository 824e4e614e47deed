"""The medallion refresh: landed files to bronze, silver, gold and the marts.

One run, in dependency order:

1. bronze  -- new landed files only (file stream, ``availableNow``), plus the
   malformed-line quarantine;
2. bronze countries -- the lookup CSV, replaced;
3. silver  -- new bronze rows cleaned and deduplicated against every result
   loaded before (streaming state), appended; rows the cleaning rejects are
   appended to ``silver.silver_rejected_rows`` with their reason;
4. fact    -- new silver rows keyed, appended;
5. the dimensions and marts -- recomputed beside the current ones and then
   published with the fact as one release (see ``releases``).

Appended layers are incremental and exactly-once through their stream
checkpoints, so a run with no new file changes none of them.  Each table
lives in a folder of its layer schema under the warehouse root and is
registered as ``<layer>.<name>`` in the session catalog.  Catalog tables switch
one after another, each without a gap; ``Warehouse.releases`` reads all gold tables of one release.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.operators import cleaning, marts, model, races
from stridelake.plans.releases import FACT, GoldReleases, Release
from stridelake.session import path_exists
from stridelake.sources import countries as country_source
from stridelake.streaming.bronze import start_bronze_stream, start_empty_bronze
from stridelake.streaming.silver import read_stored_results, start_fact_stream, start_rejects_stream, start_silver_stream

# Every table the refresh writes, with its layer and what it holds, in dependency order.
DESCRIPTIONS = {
    ("bronze", "bronze_results"): "Every landed result line with its file, line number, arrival and load time.",
    ("bronze", "bronze_countries"): "The country lookup as last loaded.",
    ("silver", "silver_results"): "Valid results, cleaned, one row per event, athlete and performance.",
    ("gold", "fct_results"): "One row per result with its hashed key, event, athlete and measures.",
    ("gold", "dim_events"): "One row per event: name, host, dates, unit and distance.",
    ("gold", "dim_athlete"): "One row per athlete, from the latest race.",
    ("gold", "dim_country"): "Country codes with name and continent.",
    ("gold", "dim_date"): "The calendar from 1900 to 2030.",
    ("gold", "mart_distance_races"): "Results of races over kilometres and miles, with event, athlete and country.",
    ("gold", "mart_timed_races"): "Results of races over hours, with event, athlete and country.",
    ("gold", "mart_host_races"): "Results of races held in one country.",
    ("gold", "mart_gender_popularity"): "Finishers and mean age by unit, event name, gender and country.",
    ("gold", "mart_top_countries"): "Finishers by athlete country, unit and event name.",
    ("gold", "mart_events_calendar"): "Events with results and the calendar of their first day.",
    ("bronze", "bronze_malformed_lines"): "Landed lines that do not fit their file's header.",
    ("silver", "silver_rejected_rows"): "Result rows that the cleaning rejects, with the reason.",
    ("gold", "dim_races"): "One row per race, also where races share an event key, with its dates as written.",
    ("gold", "athlete_country_history"): "The periods in which each athlete raced under one country.",
}
TABLES = tuple(DESCRIPTIONS)[:14]

QUARANTINE = ("bronze", "bronze_malformed_lines")
REJECTS = ("silver", "silver_rejected_rows")


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the layers under one root (a shared, durable folder).

    ``schema_prefix`` goes before the catalog's layer schemas, so that several
    warehouses can share a catalog.  ``erasures`` is the folder of the list of erased athletes, by
    default under the root; a warehouse that is built anew from the landing folder must be given the old one.
    """

    root: str
    schema_prefix: str = ""
    erasures: str = ""

    def table(self, name: str) -> str:
        """Folder of a bronze or silver table or of the fact; ``releases`` reads the other gold tables."""
        layer = {n: s for s, n in DESCRIPTIONS if s != "gold" or n == FACT}[name]
        return os.path.join(self.root, layer, name)

    def releases(self, spark: SparkSession) -> GoldReleases:
        return GoldReleases(spark, os.path.join(self.root, "gold"))

    def checkpoint(self, stream: str) -> str:
        return os.path.join(self.root, "_checkpoints", stream)

    def erased_athletes(self) -> str:
        return self.erasures or os.path.join(self.root, "_erased_athletes")

    def work(self, name: str) -> str:
        """A working table of the refresh, replaced each run and not published."""
        return os.path.join(self.root, "_work", name)


def _register(spark: SparkSession, warehouse: Warehouse, layer: str, name: str, release: Release) -> None:
    """Add the table to the catalog if it is new there, else let readers see its new files."""
    table = f"{warehouse.schema_prefix}{layer}.{name}"
    released = layer == "gold" and name != FACT
    path = warehouse.releases(spark).table_dir(release.slot, name) if released else warehouse.table(name)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {warehouse.schema_prefix}{layer}")
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, path=path, source="parquet", description=DESCRIPTIONS[layer, name])
    elif released:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    if "batch" in spark.table(table).columns:
        spark.catalog.recoverPartitions(table)
        if name == FACT:
            for batch in warehouse.releases(spark).fact_batches():
                if batch > release.last_batch:
                    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (batch={batch})")
    spark.catalog.refreshTable(table)


def restore_previous_release(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Put all gold tables back to the release before the current one; (table_name, rows) afterwards.

    Bronze and silver stay, so the next refresh publishes their rows again.
    """
    release = warehouse.releases(spark).restore_previous()
    for layer, name in DESCRIPTIONS:
        if layer == "gold":
            _register(spark, warehouse, layer, name, release)
    return table_sizes(spark, warehouse)


def _replace(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _run(*queries) -> None:
    """Wait for streams that run side by side; if one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
            if query.exception():
                raise query.exception()
    finally:
        for query in queries:
            query.stop()


def _side_by_side(spark: SparkSession, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run independent steps at once, so that one's last tasks and file listings leave no core idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def refresh(spark: SparkSession, landing_dir: str, countries_csv: str, warehouse: Warehouse,
            arrivals: DataFrame | None = None, host: str = marts.DEFAULT_HOST, first_release: bool = False) -> DataFrame:
    """Run one refresh and return (table_name, rows) for every written table.

    With ``first_release`` no earlier release can be put back afterwards.
    """
    w = warehouse
    erased = spark.read.parquet(w.erased_athletes()) if path_exists(spark, w.erased_athletes()) else None
    _run(start_bronze_stream(spark, landing_dir, w.table("bronze_results"), w.table("bronze_malformed_lines"),
                             w.checkpoint("bronze"), arrivals=arrivals, erased=erased))
    if not path_exists(spark, w.table("bronze_results")):
        start_empty_bronze(spark, w.table("bronze_results"), w.table("bronze_malformed_lines"))
    _replace(country_source.read_countries_csv(spark, countries_csv), w.table("bronze_countries"))

    _run(start_silver_stream(spark, w.table("bronze_results"), w.table("silver_results"), w.checkpoint("silver")),
         start_rejects_stream(spark, w.table("bronze_results"), w.table("silver_rejected_rows"),
                              w.checkpoint("silver_rejected_rows")))
    _run(start_fact_stream(spark, w.table("silver_results"), w.table("fct_results"), w.checkpoint("fct")))

    releases = w.releases(spark)
    slot = releases.free_slot()
    last_batch = releases.fact_batches()[-1]

    def write(name: str, df: DataFrame) -> DataFrame:
        path = releases.table_dir(slot, name)
        _replace(df, path)
        return spark.read.parquet(path)

    silver = spark.read.parquet(w.table("silver_results"))
    # Silver does not keep the dates as written; the stored results do.
    landed = read_stored_results(spark, w.table("bronze_results"), w.checkpoint("silver"))
    events, athletes, country_dim, dates, *_ = _side_by_side(
        spark,
        lambda: write("dim_events", model.dim_events(silver)),
        lambda: write("dim_athlete", model.dim_athlete(silver)),
        lambda: write("dim_country", model.dim_country(spark.read.parquet(w.table("bronze_countries")))),
        lambda: write("dim_date", model.dim_date(spark)),
        lambda: write("athlete_country_history", races.athlete_country_history(silver)),
        lambda: write("dim_races", races.dim_races(cleaning.finish_silver(landed, extra=("event_dates",)))))

    fact = spark.read.parquet(w.table("fct_results"))
    # The five star-based marts read one stored copy of the joined star, so
    # the fact is shuffled through the dimension joins once per refresh.
    _replace(model.star_join(fact, events, athletes, country_dim), w.work("star"))
    star = spark.read.parquet(w.work("star"))
    _side_by_side(
        spark,
        lambda: write("mart_distance_races", marts.mart_distance_races(star)),
        lambda: write("mart_timed_races", marts.mart_timed_races(star)),
        lambda: write("mart_host_races", marts.mart_host_races(star, host)),
        lambda: write("mart_gender_popularity", marts.mart_gender_popularity(star)),
        lambda: write("mart_top_countries", marts.mart_top_countries(star)),
        lambda: write("mart_events_calendar", marts.mart_events_calendar(fact, events, dates)))

    release = releases.publish(slot, last_batch, first_release)
    for layer, name in DESCRIPTIONS:
        _register(spark, w, layer, name, release)
    return table_sizes(spark, w)


def table_sizes(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """(table_name, rows) for every refresh table, read back from storage as readers find it."""
    releases = warehouse.releases(spark)
    release = releases.current()
    counts = None
    for layer, name in TABLES:
        table = releases.read(name, release) if layer == "gold" else spark.read.parquet(warehouse.table(name))
        part = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts
