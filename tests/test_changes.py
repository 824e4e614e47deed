"""Changes between loads and builds, overlapping entries and releases, against full recomputation or brute force."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from stridelake.operators import  mart_feed, marts, model
from stridelake.operators.entries import overlapping_race_entries
from stridelake.plans import reports
from stridelake.plans.layers import Layers
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir

TABLES = ["sf0.001", "odd"]


# --- marts ----------------------------------------------------------------------

def full_marts(layers, silver):
    star = model.star_join(model.fct_results(silver), model.dim_events(silver), model.dim_athlete(silver), layers.country_dim)
    return {mart_feed.TOP: marts.mart_top_countries(star), mart_feed.GENDER: marts.mart_gender_popularity(star)}


@pytest.mark.parametrize("scale", TABLES)
@pytest.mark.parametrize("share", [0.3, 0.9])
def test_marts_kept_by_changes_equal_recomputed_ones(spark, scale, share):
    layers = Layers(spark, data_dir(scale))
    arrivals = sorted(r.arrived_at for r in layers.files.collect())
    since = arrivals[int(len(arrivals) * share)].astimezone(dt.timezone.utc)
    silver, new = layers.silver_around(since)
    before = mart_feed.GoldState.of(silver, layers.country_dim)
    after = before.with_results(new)
    applied = layers.stored(mart_feed.apply_changes(
        mart_feed.mart_totals(before), mart_feed.total_changes(before, after, new)), "totals")
    old, current = full_marts(layers, silver), full_marts(layers, silver.unionByName(new))
    expected = {}
    for mart in (mart_feed.TOP, mart_feed.GENDER):
        found = mart_feed.stored_mart(mart_feed.totals_after(applied), mart)
        assert_same_rows(spark_rows(found.select(*current[mart].columns)), spark_rows(current[mart]))
        for side, table in enumerate((old[mart], current[mart])):
            for row in table.collect():
                group = (mart, *(row[c] if c in table.columns else None for c in mart_feed.GROUP[1:]))
                expected.setdefault(group, [(None, None)] * 2)[side] = (row.total_finishers, getattr(row, "avg_age", None))
    feed = {tuple(r[:6]): [(r.finishers_before, r.avg_age_before), (r.finishers_after, r.avg_age_after)]
            for r in reports.mart_change_feed(spark, data_dir(scale), since).collect()}
    assert feed and feed == {group: sides for group, sides in expected.items() if sides[0] != sides[1]}


def test_no_new_files_change_nothing(spark, small_root):
    assert reports.mart_change_feed(spark, small_root, dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)).count() == 0


# --- builds ---------------------------------------------------------------------

def brute_differences(old, new, key):
    columns = [c for c in old.columns if c not in key]
    sides = [{tuple(r[k] for k in key): r for r in build.collect()} for build in (old, new)]
    found = set()
    for k in sides[0].keys() | sides[1].keys():
        a, b = (side.get(k) for side in sides)
        names = [c for c in columns if a and b and a[c] != b[c]]
        if not (a and b):
            found.add((*k, "removed" if a else "added", None))
        elif names:
            found.add((*k, "changed", ",".join(names)))
    return found


# --- entries --------------------------------------------------------------------


# --- landed speeds ----------------------------------------------------------------


# --- releases -------------------------------------------------------------------


def test_results_move_with_their_athlete_and_event(spark):
    columns = ", ".join(f"{c} {'int' if c.startswith('year') or c.endswith('birth') else 'string'}"
                        for c in dict.fromkeys((*mart_feed.RESULT_COLUMNS, *model.EVENT_COLUMNS, *model.ATHLETE_COLUMNS)))

    def results(*rows):  # made up for this test
        return spark.createDataFrame([{"event_id": e, "event_name": name, "athlete_id": a, "athlete_country_code": country,
                                       "year_of_event": year, "athlete_performance": "1"} for e, name, a, country, year in rows], columns)

    silver = results(("e1", "b", "1", "SWE", 2000), ("e1", "b", "2", "SWE", 2000), ("e2", "b", "3", "SWE", 2000), ("e3", "b", None, None, 2000))
    new = results(("e4", "b", "1", "NOR", 2001), ("e2", "a", "4", "SWE", 2000))
    before = mart_feed.GoldState.of(silver, spark.createDataFrame([], "country_code string, country_name string, continent string"))
    moved = mart_feed.moved_results(before, before.with_results(new))
    assert {(r.event_id, r.athlete_id) for r in moved.collect()} == {("e1", "1"), ("e2", "3")}
