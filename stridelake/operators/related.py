"""Race series that share their runners.

Series are compared through the athletes they have in common.  An athlete's
series are dealt into small groups, and every two groups meet in a row of their own, so
the series of a very active athlete are paired up by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP = 64  # series of an athlete in one group, about


def related_races(silver: DataFrame, top: int = 10) -> DataFrame:
    """For each race series (event name) the ``top`` others with the most similar set of athletes.

    ``similarity`` is the share of athletes of either series that ran both; ties go to the smaller name.
    """
    entries = silver.where("athlete_id IS NOT NULL AND event_name != ''").select("athlete_id", "event_name").distinct()
    athletes = entries.groupBy("athlete_id").agg(F.count("*").alias("n")).where("n > 1")
    groups = F.ceil(F.col("n") / GROUP)
    dealt = (entries.join(athletes, "athlete_id")
             .select("athlete_id", "event_name", groups.alias("groups"), F.pmod(F.xxhash64("event_name"), groups).alias("group"))
             .groupBy("athlete_id", "groups", "group").agg(F.collect_list("event_name").alias("names")))
    # Each group goes to all groups from its own on.
    sent = dealt.select("athlete_id", F.col("names").alias("others"), F.col("group").alias("sender"),
                        F.explode(F.sequence("group", F.col("groups") - 1)).alias("group"))
    pairs = (dealt.join(sent, ["athlete_id", "group"])
             .select("group", "sender", "others", F.explode("names").alias("a"))
             .select("group", "sender", "a", F.explode("others").alias("b")).where("group != sender OR a < b"))
    shared = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("shared_athletes"))
    sizes = entries.groupBy("event_name").agg(F.count("*").alias("size"))
    measured = (shared.join(sizes.withColumnsRenamed({"event_name": "a", "size": "size_a"}), "a")
                .join(sizes.withColumnsRenamed({"event_name": "b", "size": "size_b"}), "b"))
    similarity = F.col("shared_athletes") / (F.col("size_a") + F.col("size_b") - F.col("shared_athletes"))
    either = F.explode(F.array(F.struct(F.col("a").alias("event_name"), F.col("b").alias("related_name")),
                               F.struct(F.col("b").alias("event_name"), F.col("a").alias("related_name"))))
    both = measured.select(either.alias("pair"), "shared_athletes", similarity.alias("similarity")).select(
        "pair.*", "shared_athletes", "similarity")
    rank = F.row_number().over(Window.partitionBy("event_name").orderBy(F.desc("similarity"), "related_name"))
    return both.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "event_name", "rank", "related_name", "shared_athletes", "similarity")
