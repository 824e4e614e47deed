"""Analytics without a fixed SQL answer, checked against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stridelake.operators import analytics
from stridelake.plans import reports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def silver(spark):
    return reports.silver_results(spark, data_dir("sf0.01"))


def test_distinct_athlete_estimate_within_five_percent(spark, silver):
    got = {r.athlete_country_code: (r.athletes_estimate, r.results)
           for r in analytics.approx_distinct_athletes_by_country(silver).collect()}
    exact = {r.athlete_country_code: (r.n, r.results) for r in silver.groupBy("athlete_country_code").agg(
        F.count_distinct("athlete_id").alias("n"), F.count(F.lit(1)).alias("results")).collect()}
    assert got.keys() == exact.keys()
    for code, (estimate, results) in got.items():
        n, rows = exact[code]
        assert results == rows
        assert abs(estimate - n) <= 0.05 * n, (code, estimate, n)


def _rank_ok(values: list[float], estimate: float, q: float) -> bool:
    ordered = sorted(values)
    n = len(ordered)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == estimate]
    return bool(ranks) and any(abs(r - q * n) <= max(1.0, 0.01 * n) for r in ranks)


def test_finish_time_quantiles_within_rank_error(spark, silver):
    speeds = analytics.derive_average_speed(silver)
    got = {r.event_id: r for r in analytics.approx_finish_time_quantiles(speeds).collect()}
    hours = defaultdict(list)
    for r in speeds.filter(F.col("hours").isNotNull()).select("event_id", "hours").collect():
        hours[r.event_id].append(r.hours)
    assert got.keys() == hours.keys()
    for event_id, values in hours.items():
        row = got[event_id]
        assert row.results == len(values)
        assert _rank_ok(values, row.p50_hours, 0.5)
        assert _rank_ok(values, row.p90_hours, 0.9)


def test_quantiles_on_a_skewed_group(spark):
    rng = random.Random(7)
    # Made-up finishing times: one event holds most rows, plus ties.
    rows = [("hot", float(rng.randint(1, 400))) for _ in range(30000)] + [("small", 5.0), ("small", 5.0), ("one", 2.5)]
    df = spark.createDataFrame(rows, "event_id string, hours double").repartition(8)
    got = {r.event_id: r for r in analytics.approx_finish_time_quantiles(df).collect()}
    by_event = defaultdict(list)
    for e, h in rows:
        by_event[e].append(h)
    for e, values in by_event.items():
        assert _rank_ok(values, got[e].p50_hours, 0.5)
        assert _rank_ok(values, got[e].p90_hours, 0.9)


def test_performance_outliers_read_the_raw_performance(spark):
    # Results invented for the test: event, unit, length in km, value, raw performance and the reason to expect.
    cases = [("km", 50.0, 50.0, "7:00:00 H ", None), ("km", 50.0, 50.0, "07:00:00", None), ("km", 50.0, 50.0, "0:10:00 h", "too_fast"),
             ("km", 50.0, 50.0, "0:00:00 h", "zero_time"), ("km", 50.0, 50.0, "1:2:3 x", "unreadable_time"),
             ("km", 50.0, 50.0, "9d 00:00:00 h", "too_slow"), ("h", None, 24.0, "150 mi", None), ("h", None, 24.0, "900.0 KM", "too_fast")]
    rows = [(str(i), str(i), p, "e", 2020, unit, km, value, p) for i, (unit, km, value, p, _) in enumerate(cases)]
    table = spark.createDataFrame(rows, "event_id string, athlete_id string, athlete_performance string, event_name string, "
                                        "year_of_event int, event_unit_type string, event_distance_km double, "
                                        "event_distance_value double, raw_performance string")
    assert {r.event_id: r.reason for r in analytics.performance_outliers(table).collect()} == {
        str(i): c[-1] for i, c in enumerate(cases) if c[-1]}
    everything = analytics.performance_outliers(table, max_kmh=0.1).where("event_id = 6").first()
    assert everything.speed_kmh == 10.06


def test_series_key_groups_spellings(spark):
    # Race names invented for the test.
    names = ["Grönås Ultra", "gronas  ultra 2019", "The Grönås Ultra Race", "Other Trail", "10th Other Trail",
             "Kallberg 100", None, "Kroměříž Trail", "KROMERIZ", "Ultra Trail", "!!", "Белые ночи", "Άθλος", "東京"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = {r.n: r.k for r in df.select("n", analytics.series_key("n").alias("k")).collect()}
    assert keys["Grönås Ultra"] == keys["gronas  ultra 2019"] == keys["The Grönås Ultra Race"] == "gronas"
    assert keys["Other Trail"] == keys["10th Other Trail"] == "other"
    assert keys["Kallberg 100"] == "kallberg"
    assert keys[None] is None
    assert keys["Kroměříž Trail"] == keys["KROMERIZ"] == "kromeriz"
    assert keys["Ultra Trail"] == "ultra trail" and keys["!!"] == "!!"
    assert len({keys["Белые ночи"], keys["Άθλος"], keys["東京"]}) == 3


def test_small_distinct_counts_are_exact(spark):
    """Made-up athletes: 19 in each of 3,000 countries."""
    rows = spark.range(57_000).selectExpr("CAST(id DIV 19 AS STRING) AS athlete_country_code", "CAST(id AS STRING) AS athlete_id")
    found = analytics.approx_distinct_athletes_by_country(rows)
    assert found.where("athletes_estimate != 19").count() == 0 and found.count() == 3000


def test_harmonisation_covers_every_name(spark, silver):
    out = analytics.event_name_harmonisation(silver)
    names = {(r.event_name, r.host_country_code) for r in
             silver.select("event_name", "host_country_code").distinct().collect()}
    rows = out.collect()
    assert {(r.event_name, r.host_country_code) for r in rows} == names
    assert sum(r.results for r in rows) == silver.count()
    spellings = defaultdict(int)
    for r in rows:
        spellings[r.series_key] += 1
    assert all(r.spellings == spellings[r.series_key] for r in rows)



def _hours(text):
    import re
    m = re.fullmatch(r"(\d+):(\d{2}):(\d{2})", text or "")
    if m:
        return int(m[1]) + int(m[2]) / 60 + int(m[3]) / 3600
    m = re.fullmatch(r"(\d+)d (\d{2}):(\d{2}):(\d{2})", text or "")
    if m:
        return 24 * int(m[1]) + int(m[2]) + int(m[3]) / 60 + int(m[4]) / 3600
    return None


def test_course_records_match_brute_force(spark, silver):
    got = sorted((r.event_name, r.event_distance_km, r.athlete_id, r.athlete_performance, r.year_of_event)
                 for r in analytics.course_records(silver).collect())
    best = {}
    rows = []
    for r in silver.filter(F.col("event_unit_type").isin("km", "mi")).collect():
        h = _hours(r.athlete_performance)
        if h is None or h <= 0 or r.event_name is None or r.event_distance_km is None:
            continue
        key = (r.event_name, r.event_distance_km)
        rows.append((key, h, r))
        best[key] = min(best.get(key, h), h)
    expected = sorted((k[0], k[1], r.athlete_id, r.athlete_performance, r.year_of_event)
                      for k, h, r in rows if h == best[k])
    assert got == expected and got


def test_athlete_progression_matches_brute_force(spark, silver):
    got = {(r.athlete_id, r.event_name, r.event_distance_km, r.previous_year, r.year_of_event): r.change_hours
           for r in analytics.athlete_progression(silver).collect()}
    best = {}
    for r in silver.filter(F.col("athlete_id").isNotNull() & F.col("event_unit_type").isin("km", "mi")).collect():
        h = _hours(r.athlete_performance)
        if h is None:
            continue
        key = (r.athlete_id, r.event_name, r.event_distance_km, r.year_of_event)
        best[key] = min(best.get(key, h), h)
    by_group = defaultdict(list)
    for (a, n, d, y), h in best.items():
        by_group[(a, n, d)].append((y, h))
    expected = {}
    for (a, n, d), seq in by_group.items():
        seq.sort()
        for (y0, h0), (y1, h1) in zip(seq, seq[1:]):
            expected[(a, n, d, y0, y1)] = h1 - h0
    assert got.keys() == expected.keys() and got
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
