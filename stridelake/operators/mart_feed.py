"""The two count marts kept up to date by what new results change.

A mart's state is its count per group with the sum and number of its ages.
New results change more than their own groups: when they give an event or an
athlete another dimension row, all results of that event or athlete move.  So
the results with a changed dimension row are taken out of their old groups and
counted anew with the new results; nothing else is recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators import model

TOP, GENDER = "mart_top_countries", "mart_gender_popularity"
GROUP = ("mart", "event_unit_type", "event_name", "athlete_gender", "athlete_country_code", "country_name")
TOTALS = ("finishers", "age_sum", "ages")
# What the results fact is made from.
RESULT_COLUMNS = ("event_id", "athlete_id", "athlete_performance", "athlete_average_speed")


@dataclass(frozen=True)
class GoldState:
    """Silver with its dimensions; ``athletes`` also has the year each row was taken from."""

    silver: DataFrame
    events: DataFrame
    athletes: DataFrame
    countries: DataFrame

    @classmethod
    def of(cls, silver: DataFrame, countries: DataFrame) -> GoldState:
        return cls(silver, model.dim_events(silver), model.dim_athlete(silver, ("year_of_event",)), countries)

    def with_results(self, new: DataFrame) -> GoldState:
        """The state after ``new`` silver rows, with dimensions merged from the present ones."""
        athlete_rows = [t.select(*model.ATHLETE_COLUMNS, "year_of_event") for t in (self.athletes, new)]
        return GoldState(self.silver.unionByName(new),
                         model.dim_events(self.events.unionByName(new.select(*model.EVENT_COLUMNS))),
                         model.dim_athlete(athlete_rows[0].unionByName(athlete_rows[1]), ("year_of_event",)), self.countries)


def mart_totals(state: GoldState) -> DataFrame:
    """Finishers, sum of ages and number of ages per group of both marts."""
    star = model.star_join(model.fct_results(state.silver), state.events, state.athletes, state.countries)
    age = F.col("year_of_event").cast("bigint") - F.col("athlete_year_of_birth").cast("bigint")
    per_mart = F.array(F.when(F.col("athlete_country_code").isNotNull(), F.lit(TOP)),
                       F.when(F.col("athlete_gender").isNotNull(), F.lit(GENDER)))
    # Both marts come from the same counts, so the results are shuffled once.
    counts = star.groupBy(*GROUP[1:]).agg(F.count(F.lit(1)).alias("finishers"), F.sum(age).alias("age_sum"),
                                          F.count(age).alias("ages"))
    gender = F.when(F.col("mart") == GENDER, F.col("athlete_gender")).alias("athlete_gender")
    return (counts.withColumn("mart", F.explode(F.array_compact(per_mart)))
            .select(*(gender if c == "athlete_gender" else F.col(c) for c in GROUP), *TOTALS)
            .groupBy(*GROUP).agg(*(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in TOTALS)))


def changed_keys(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys of ``before`` whose row is another one in ``after``."""
    return before.exceptAll(after.select(*before.columns)).select(key).where(F.col(key).isNotNull())


def moved_results(before: GoldState, after: GoldState) -> DataFrame:
    """The keys of the results of ``before`` whose event or athlete has another dimension row in ``after``."""
    # The year an athlete's row is from is no attribute of the athlete.
    athletes = changed_keys(before.athletes.select(*model.ATHLETE_COLUMNS), after.athletes, "athlete_id")
    events = changed_keys(before.events, after.events, "event_id")
    return (before.silver.join(events.withColumn("_event", F.lit(True)), "event_id", "left")
            .join(athletes.withColumn("_athlete", F.lit(True)), "athlete_id", "left")
            .where("_event OR _athlete").select(*RESULT_COLUMNS))


def total_changes(before: GoldState, after: GoldState, new: DataFrame, moved: DataFrame | None = None) -> DataFrame:
    """What to add to each group's totals when ``new`` silver rows turn ``before`` into ``after``.

    ``moved`` are the ``moved_results``, which are read twice, so a large job stores them first.
    """
    moved = moved_results(before, after) if moved is None else moved
    out = mart_totals(replace(before, silver=moved)).select(*GROUP, *((-F.col(c)).alias(c) for c in TOTALS))
    return out.unionByName(mart_totals(replace(after, silver=moved.unionByName(new.select(*RESULT_COLUMNS)))))


def apply_changes(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Each group's totals before and after the changes."""
    sides = totals.withColumn("_old", F.lit(True)).unionByName(changes.withColumn("_old", F.lit(False)))
    return sides.groupBy(*GROUP).agg(
        *(F.sum(F.when(F.col("_old"), F.col(c)).otherwise(0)).alias(f"{c}_before") for c in TOTALS),
        *(F.sum(c).alias(f"{c}_after") for c in TOTALS))


def totals_after(applied: DataFrame) -> DataFrame:
    return applied.where("finishers_after > 0").select(*GROUP, *(F.col(f"{c}_after").alias(c) for c in TOTALS))


def mart_change_feed(applied: DataFrame) -> DataFrame:
    """The groups whose finishers or exact mean age differ; NULL where a group is absent."""
    def mean(side: str) -> Column:
        return F.when((F.col("mart") == GENDER) & (F.col(f"ages_{side}") > 0), F.col(f"age_sum_{side}") / F.col(f"ages_{side}"))

    def product(ages: str, number: str) -> Column:
        return F.col(ages).cast("decimal(19,0)") * F.col(number).cast("decimal(19,0)")

    # Means are compared as fractions; without ages on one side they differ when the other has some.
    aged = (F.col("ages_before") > 0) != (F.col("ages_after") > 0)
    other_mean = aged | (product("age_sum_before", "ages_after") != product("age_sum_after", "ages_before"))
    differs = (F.col("finishers_before") != F.col("finishers_after")) | ((F.col("mart") == GENDER) & other_mean)
    return applied.where(differs).select(
        *GROUP, *(F.nullif(F.col(f"finishers_{s}"), F.lit(0)).alias(f"finishers_{s}") for s in ("before", "after")),
        *(mean(s).alias(f"avg_age_{s}") for s in ("before", "after")))


def stored_mart(totals: DataFrame, mart: str) -> DataFrame:
    """One of the two marts, as ``marts`` defines it, from its totals."""
    rows = totals.where(F.col("mart") == mart).withColumnRenamed("finishers", "total_finishers")
    if mart == TOP:
        return rows.select("athlete_country_code", "event_unit_type", "event_name", "country_name", "total_finishers")
    mean = F.when(F.col("ages") > 0, F.col("age_sum") / F.col("ages"))
    return rows.select(*GROUP[1:], "total_finishers", mean.alias("avg_age"))
