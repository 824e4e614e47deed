"""Race difficulty, related series and forecasts against direct solutions, also on tables with NULLs and repeats."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stridelake.operators import related
from stridelake.operators.difficulty import race_difficulty, timed_distance_results
from stridelake.operators.forecast import finish_time_forecast
from stridelake.plans.layers import Layers
from tests.conftest import data_dir

TABLES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLES)
def silver(spark, request):
    return Layers(spark, data_dir(request.param), share_silver=True).silver


def test_difficulty_equals_a_direct_solution(silver):
    # The direct solution takes a matrix over all effects, so it gets one year's results.
    some = silver.where("year_of_event = 2022")
    rows = [(r.athlete_id, (r.event_id, r.event_distance_km), np.log(r.hours / float(r.event_distance_km)))
            for r in timed_distance_results(some).collect()]
    places: dict = {}
    for athlete, race, _ in rows:
        places.setdefault(("athlete", athlete), len(places) + 1)
        places.setdefault(("race", race), len(places) + 1)
    design = np.zeros((len(rows), len(places) + 1))
    design[:, 0] = 1
    for i, (athlete, race, _) in enumerate(rows):
        design[i, [places["athlete", athlete], places["race", race]]] = 1
    held = np.eye(len(places) + 1)
    held[0, 0] = 0
    effects = np.linalg.solve(design.T @ design + held, design.T @ np.array([y for *_, y in rows]))
    found = {(r.event_id, r.event_distance_km): r.difficulty for r in race_difficulty(some).collect()}
    assert len(rows) > 50 and found.keys() == {race for _, race, _ in rows}
    for race, difficulty in found.items():
        assert difficulty == pytest.approx(np.exp(effects[places["race", race]]), rel=5e-4)


def test_difficulty_without_results(silver):
    assert race_difficulty(silver.where("false")).count() == 0


def brute_related(entries: set) -> set:
    athletes = defaultdict(set)
    for athlete, name in entries:
        athletes[name].add(athlete)
    found = set()
    for name, own in athletes.items():
        scored = [(-len(own & other) / len(own | other), related_name, len(own & other))
                  for related_name, other in athletes.items() if related_name != name and own & other]
        found |= {(name, rank, r, n, -s) for rank, (s, r, n) in enumerate(sorted(scored)[:10], 1)}
    return found


@pytest.mark.parametrize("group", [2, related.GROUP])
def test_related_races_equal_brute_force(silver, monkeypatch, group):
    monkeypatch.setattr(related, "GROUP", group)
    found = [tuple(r) for r in related.related_races(silver).collect()]
    entries = {(r.athlete_id, r.event_name) for r in silver.collect() if r.athlete_id is not None and r.event_name}
    assert len(found) == len(set(found)) and set(found) == brute_related(entries)


def test_forecast_beats_the_baseline_and_learns_from_the_past_alone(silver):
    rows = finish_time_forecast(silver).collect()
    coming = timed_distance_results(silver).where("year_of_event >= 2024")
    assert len(rows) == coming.count() and all(r.predicted_hours > 0 for r in rows)
    known = [r for r in rows if r.baseline_hours is not None]
    errors = [np.mean([abs(np.log(getattr(r, name) / r.hours)) for r in known]) for name in ("predicted_hours", "baseline_hours")]
    assert known and errors[0] <= 0.9 * errors[1]
    # The same forecasts after all coming results are replaced by an invented one.
    later = F.when(F.col("year_of_event") < 2024, F.col("athlete_performance")).otherwise("9:59:59")
    changed = finish_time_forecast(silver.withColumn("athlete_performance", later)).collect()
    key = {(r.event_id, r.athlete_id): r.predicted_hours for r in changed}
    assert all(r.predicted_hours == pytest.approx(key[r.event_id, r.athlete_id], rel=1e-9) or
               sum(q.event_id == r.event_id and q.athlete_id == r.athlete_id for q in rows) > 1 for r in rows)


def test_forecast_without_a_past(silver):
    rows = finish_time_forecast(silver, 1800).collect()
    assert rows and all(r.predicted_hours is None and r.baseline_hours is None for r in rows)
