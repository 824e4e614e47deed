"""The cleaning rules on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stridelake.functions import race
from stridelake.operators import cleaning, marts, model
from stridelake.sources.tables import RAW_VALUE_COLUMNS


def one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def evaluate(spark, values, expr):
    df = one_column(spark, values).select("v", expr.alias("out"))
    return {r.v: r.out for r in df.collect()}


def test_event_name_and_host(spark):
    names = ["Ridge (Night) Trail (ESP)", "Loop (swe)", "Run (ESP", "No Host Run", None, " Spaced  (SWE)"]
    clean = evaluate(spark, names, race.clean_event_name("v"))
    host = evaluate(spark, names, race.host_country_code("v"))
    assert clean == {"Ridge (Night) Trail (ESP)": "Ridge", "Loop (swe)": "Loop", "Run (ESP": "Run",
                     "No Host Run": "", None: None, " Spaced  (SWE)": "Spaced"}
    assert host == {"Ridge (Night) Trail (ESP)": "NIGHT", "Loop (swe)": "SWE", "Run (ESP": "",
                    "No Host Run": "", None: None, " Spaced  (SWE)": "SWE"}


def test_event_unit(spark):
    got = evaluate(spark, ["90min", "100k", "50 KM", "80km/3000Hm", "6d", "24h", "100mi", None],
                   race.event_unit_type("v"))
    assert got == {"90min": "mi", "100k": "unknown", "50 KM": "km", "80km/3000Hm": "km", "6d": "d",
                   "24h": "h", "100mi": "mi", None: "unknown"}


def test_distances_keep_float_rounding(spark):
    df = one_column(spark, ["42.35km", "42,2km", "100mi", "24h", "50 KM", "abc", "99999999999999km"])
    unit = race.event_unit_type("v")
    number = race.distance_number("v")
    rows = {r.v: (r.value, r.km) for r in df.select(
        "v", race.event_distance_value(number).alias("value"),
        race.event_distance_km(number, unit).alias("km")).collect()}
    assert rows["42.35km"] == (Decimal("42.3"), Decimal("42.3"))
    assert rows["42,2km"] == (Decimal("42.0"), Decimal("42.0"))
    assert rows["100mi"] == (Decimal("100.0"), Decimal("160.9"))
    assert rows["24h"] == (Decimal("24.0"), None)
    assert rows["abc"] == (None, None)
    assert rows["99999999999999km"] == (None, None)


def test_event_dates_keep_month_crossing_mistakes(spark):
    df = one_column(spark, ["08.12.2018", "10.-12.09.2021", "30.04.-01.05.2021", "31.12.2019-01.01.2020",
                            "10-12.09.2021", "00.00.2020", "8.6.2018", "2018-12-08", "123.05.2020", None])
    start, end = race.event_dates("v")
    got = {r.v: (r.s, r.e) for r in df.select("v", start.alias("s"), end.alias("e")).collect()}
    d = dt.date
    assert got["08.12.2018"] == (d(2018, 12, 8), d(2018, 12, 8))
    assert got["10.-12.09.2021"] == (d(2021, 9, 10), d(2021, 9, 12))
    assert got["30.04.-01.05.2021"] == (d(2021, 4, 30), d(2021, 4, 1))
    assert got["31.12.2019-01.01.2020"] == (d(2020, 12, 31), d(2020, 12, 1))
    assert got["10-12.09.2021"] == (None, d(2021, 9, 12))
    assert got["123.05.2020"] == (d(2020, 5, 12), d(2020, 5, 12))
    for bad in ("00.00.2020", "8.6.2018", "2018-12-08", None):
        assert got[bad] == (None, None)


def test_strip_performance_unit(spark):
    got = evaluate(spark, ["9:30:00 h", "201.500 km", "100 mi", "12 KM", "7:00:00 h ", "8:00:00\th", None],
                   race.strip_performance_unit("v"))
    assert got == {"9:30:00 h": "9:30:00", "201.500 km": "201.500", "100 mi": "100", "12 KM": "12 KM",
                   "7:00:00 h ": "7:00:00 h", "8:00:00\th": "8:00:00", None: None}


def test_rules_run_without_patterns_and_date_formats(spark):
    rows = one_column(spark, ["a"])
    plan = rows.select(race.host_country_code("v"), race.clean_event_name("v"), race.strip_performance_unit("v"),
                       race.event_dates("v")[0])._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower() and "regexp_replace" not in plan.lower()


def test_year_casts_truncate_and_never_fail(spark):
    got = evaluate(spark, ["1978.0", "1978", "1193.0", "1978.9", "abc", " 1980 ", "-0.5", ".5",
                           "99999999999", "NaN", "", None], race.year_int("v"))
    assert got == {"1978.0": 1978, "1978": 1978, "1193.0": 1193, "1978.9": 1978, "abc": None, " 1980 ": 1980,
                   "-0.5": 0, ".5": 0, "99999999999": None, "NaN": None, "": None, None: None}


def test_countries(spark):
    df = one_column(spark, [" swe ", "sve", "   ", "XXX", "act", None, "DAN", "ire", "GRB", "MAD", "nor"])
    norm = race.normalized_country("v")
    kept = race.country_kept(norm)
    got = {r.v: (r.code, r.kept) for r in df.select(
        "v", F.when(kept, race.replace_country_alias(norm)).alias("code"),
        F.coalesce(kept, F.lit(False)).alias("kept")).collect()}
    assert got == {" swe ": ("SWE", True), "sve": ("SWE", True), "   ": ("", True), "XXX": (None, False),
                   "act": (None, False), None: (None, False), "DAN": ("DEN", True), "ire": ("IRL", True),
                   "GRB": ("GBR", True), "MAD": ("MDG", True), "nor": ("NOR", True)}


def test_hours_speed_and_age_label(spark):
    hours = evaluate(spark, ["9:30:00", "1d 02:03:04", "24:00", "09:00:00", "0:00:00", "9:30:00 h", None],
                     race.performance_hours("v"))
    assert hours["9:30:00"] == pytest.approx(9.5)
    assert hours["1d 02:03:04"] == pytest.approx(26 + 3 / 60 + 4 / 3600)
    assert hours["09:00:00"] == pytest.approx(9.0)
    assert hours["0:00:00"] == 0.0
    assert hours["24:00"] is None and hours["9:30:00 h"] is None and hours[None] is None
    speeds = spark.createDataFrame([(Decimal("100.0"), 32.0), (Decimal("50.0"), 0.0), (None, 1.0)],
                                   "km decimal(10,1), h double")
    got = [r.s for r in speeds.select(race.average_speed_kmh(F.col("km"), F.col("h")).alias("s")).collect()]
    assert got == [3.13, None, None]
    ages = spark.createDataFrame([("M", 35), ("W", 20), ("M", 70), ("W", 90), (None, 40), ("M", None), ("M", -3)],
                                 "g string, a int")
    labels = [r.l for r in ages.select(race.age_category_label(F.col("g"), F.col("a")).alias("l")).collect()]
    assert labels == ["M40", "W23", "M70", "W70", None, None, "M23"]


def test_event_key_hashes_name_and_year_text(spark):
    df = spark.createDataFrame([("Fjord Ultra", "2021"), ("", "2020"), (None, "2020")], "n string, y string")
    got = [r.k for r in df.select(race.sha256_key("n", "y").alias("k")).collect()]
    expected = [hashlib.sha256(t.encode()).hexdigest() for t in ("Fjord Ultra_2021", "_2020", "2020")]
    assert got == expected


# A hand-traced set of raw results, invented for the test.  Dropped lines:
# 2 (a copy of 1), 4 (placeholder country), 6 (a time in a timed race),
# 8 (multi-day race), 9 (before 1900) and 12 (unknown unit).
GOLDEN_LINES = [
    ("2021", "10.-12.09.2021", "Fjord Ultra (SWE)", "100km", "3", "9:30:00 h", "Alpha", "SWE", "1980.0", "M", "M40", "10.526", "1"),
    ("2021", "10.-12.09.2021", "Fjord Ultra (SWE)", "100km", "3", "9:30:00 h", "Beta", "SWE", "1980.0", "M", "M40", "10.526", "1"),
    ("2021", "10.-12.09.2021", "Fjord Ultra (SWE)", "100km", "3", "10:00:00 h", None, "sve", "1990.0", "W", "W35", "10.0", "2"),
    ("2021", "10.-12.09.2021", "Fjord Ultra (SWE)", "100km", "3", "11:00:00 h", None, "XXX", "1985.0", "M", "M40", "9.091", "3"),
    ("2024", "15.06.2024", "Lake Loop (swe)", "24h", "2", "201.500 km", None, "DAN", None, "W", None, "8.396", "4"),
    ("2024", "15.06.2024", "Lake Loop (swe)", "24h", "2", "23:59:00 h", None, "SWE", "1970.0", "M", "M55", None, "5"),
    ("2018", "08.12.2018", "Canyon Run (USA)", "100mi", "1", "1d 02:03:04 h", None, "IRE", "1975.0", None, "M45", "6.178", "6"),
    ("2019", "01.-07.03.2019", "Six Days (FRA)", "6d", "1", "700.000 km", None, "FRA", "1960.0", "M", "M60", "4.861", "7"),
    ("1898", "01.05.1898", "Old Road (GBR)", "50mi", "1", "7:00:00 h", None, "GRB", "1870.0", "M", "M35", "11.495", "8"),
    ("2021", "30.04.-01.05.2021", "Ridge (Night) Trail (ESP)", "50mi", "1", "8:00:00 h", None, "NOR", "1988.0", "W", "W35", "10.058", "9"),
    ("2020", "00.00.2020", "No Host Run", "50km", "1", "5:00:00 h", None, "SWE", "1980.0", "M", "M40", "10.0", "1"),
    ("2022", "05.05.2022", "Short Code (SWE)", "100k", "1", "9:00:00 h", None, "SWE", "1980.0", "M", "M45", "11.111", "10"),
    ("2024", "14.09.2024", "Fjord Ultra (SWE)", "100km", "1", "09:00:00", None, "SWE", "1980", "M", "M40", "11.11", "1"),
]

GOLDEN_COUNTRIES = [("SWE", "Sweden", "Europe"), ("DEN", "Denmark", "Europe"), ("IRL", "Ireland", "Europe"),
                    ("GBR", "Great Britain", "Europe")]


@pytest.fixture(scope="module")
def golden(spark):
    schema = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in RAW_VALUE_COLUMNS) + ", bib string"
    rows = spark.createDataFrame([("golden.csv", i + 2, *line, None) for i, line in enumerate(GOLDEN_LINES)], schema)
    files = spark.createDataFrame([("golden.csv", dt.datetime(2024, 1, 1), "header")],
                                  "file_name string, arrived_at timestamp, header string")
    countries = spark.createDataFrame(GOLDEN_COUNTRIES, "country_code string, country_name string, continent string")
    silver = cleaning.silver_results(rows, files)
    fact = model.fct_results(silver)
    events = model.dim_events(silver)
    athletes = model.dim_athlete(silver)
    star = model.star_join(fact, events, athletes, model.dim_country(countries))
    return {"rows": rows, "files": files, "silver": silver, "fact": fact, "events": events,
            "athletes": athletes, "star": star, "dates": model.dim_date(spark)}


def test_golden_silver(golden):
    got = sorted((r.event_name, r.host_country_code, r.event_unit_type, r.event_distance_value, r.event_distance_km,
                  r.event_start_date, r.event_end_date, r.athlete_performance, r.athlete_country_code,
                  r.athlete_year_of_birth) for r in golden["silver"].collect())
    d, D = dt.date, Decimal
    expected = sorted([
        ("Fjord Ultra", "SWE", "km", D("100.0"), D("100.0"), d(2021, 9, 10), d(2021, 9, 12), "9:30:00", "SWE", 1980),
        ("Fjord Ultra", "SWE", "km", D("100.0"), D("100.0"), d(2021, 9, 10), d(2021, 9, 12), "10:00:00", "SWE", 1990),
        ("Lake Loop", "SWE", "h", D("24.0"), None, d(2024, 6, 15), d(2024, 6, 15), "201.500", "DEN", None),
        ("Canyon Run", "USA", "mi", D("100.0"), D("160.9"), d(2018, 12, 8), d(2018, 12, 8), "1d 02:03:04", "IRL", 1975),
        ("Ridge", "NIGHT", "mi", D("50.0"), D("80.5"), d(2021, 4, 30), d(2021, 4, 1), "8:00:00", "NOR", 1988),
        ("", "", "km", D("50.0"), D("50.0"), None, None, "5:00:00", "SWE", 1980),
        ("Fjord Ultra", "SWE", "km", D("100.0"), D("100.0"), d(2024, 9, 14), d(2024, 9, 14), "09:00:00", "SWE", 1980),
    ], key=repr)
    assert sorted(got, key=repr) == expected
    assert golden["silver"].columns == list(cleaning.SILVER_COLUMNS)


def test_golden_first_copy_survives(golden):
    kept = golden["silver"].filter(F.col("athlete_performance") == "9:30:00").collect()
    assert len(kept) == 1
    counts = dict(tuple(r) for r in cleaning.silver_rejection_counts(golden["rows"], golden["files"]).collect())
    assert counts == {"unit": 2, "performance": 1, "duplicate": 1, "year": 1, "country": 1, "kept": 7}


def test_golden_gold_layer(golden):
    assert golden["fact"].select("result_id").distinct().count() == 7
    assert golden["events"].count() == 6
    assert sorted(r.athlete_id for r in golden["athletes"].collect()) == ["1", "2", "4", "6", "9"]
    names = {r.event_id: r.event_name for r in golden["events"].collect()}
    assert names[hashlib.sha256(b"Fjord Ultra_2021").hexdigest()] == "Fjord Ultra"
    assert names[hashlib.sha256(b"_2020").hexdigest()] == ""
    latest = golden["athletes"].filter(F.col("athlete_id") == "1").first()
    assert (latest.athlete_year_of_birth, latest.athlete_age_category) == (1980, "M40")


def test_golden_marts(golden):
    star = golden["star"]
    distance = marts.mart_distance_races(star).collect()
    assert len(distance) == 6
    assert [r.country_name for r in distance if r.athlete_id == "9"] == [None]
    assert marts.mart_timed_races(star).count() == 1
    assert marts.mart_host_races(star).count() == 4
    popularity = {(r.event_unit_type, r.event_name, r.athlete_gender, r.athlete_country_code): (r.total_finishers, r.avg_age)
                  for r in marts.mart_gender_popularity(star).collect()}
    assert len(popularity) == 5
    assert popularity[("km", "Fjord Ultra", "M", "SWE")] == (2, 42.5)
    assert popularity[("h", "Lake Loop", "W", "DEN")] == (1, None)
    top = {(r.athlete_country_code, r.event_unit_type, r.event_name): r.total_finishers
           for r in marts.mart_top_countries(star).collect()}
    assert len(top) == 5 and top[("SWE", "km", "Fjord Ultra")] == 3
    calendar = marts.mart_events_calendar(golden["fact"], golden["events"], golden["dates"]).collect()
    assert len(calendar) == 6
    assert [r.year for r in calendar if r.event_name == ""] == [None]
    assert [r.event_name for r in marts.new_events_since(marts.mart_host_races(star)).collect()] == ["Lake Loop"]


def test_calendar(spark):
    dates = model.dim_date(spark)
    assert dates.count() == 47847
    first = dates.orderBy("date").first()
    last = dates.orderBy(F.col("date").desc()).first()
    assert (first.date, first.weekday_number, first.weekday_name, first.month_name, first.date_id) == (
        dt.date(1900, 1, 1), 1, "Monday", "January", 19000101)
    assert last.date == dt.date(2030, 12, 31) and last.quarter == 4
