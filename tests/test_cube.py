"""The dashboard cube on a few silver rows: distinct counts at every level, without shuffling each row once per level."""

from __future__ import annotations

from itertools import combinations

from stridelake.operators import cube
from tests.test_plans import plan_text

COLUMNS = (*cube.FILTERS, "event_id", "athlete_id", "athlete_year_of_birth")
SCHEMA = ("host_country_code string, year_of_event int, event_unit_type string, athlete_gender string, athlete_country_code string, "
          "event_id string, athlete_id string, athlete_year_of_birth int")
ROWS = [
    ("SWE", 2020, "km", "M", "SWE", "e1", "1", 1980),
    ("SWE", 2021, "km", "M", "SWE", "e2", "1", 1980),
    ("SWE", 2021, "km", "M", "NOR", "e2", "1", None),
    (None, 2021, "h", None, "NOR", "e3", None, 1990),
    ("", 2021, "h", "W", "NOR", "e3", "2", 1990),
]


def test_each_athlete_counts_once_at_every_level(spark):
    found = cube.dashboard_cube(spark.createDataFrame(ROWS, SCHEMA))
    wanted = set()
    rows = [dict(zip(COLUMNS, r)) for r in ROWS]
    for n in range(len(cube.FILTERS) + 1):
        for subset in combinations(cube.FILTERS, n):
            for key in {tuple(r[c] for c in subset) for r in rows}:
                group = [r for r in rows if tuple(r[c] for c in subset) == key]
                ages = [r["year_of_event"] - r["athlete_year_of_birth"] for r in group if r["athlete_year_of_birth"]]
                values = dict(zip(subset, key))
                wanted.add((",".join(subset), *(values.get(c) for c in cube.FILTERS), len(group), len({r["event_id"] for r in group}),
                            len({r["athlete_id"] for r in group} - {None}), sum(ages) / len(ages) if ages else None))
    rows_found = [tuple(r) for r in found.collect()]
    assert len(rows_found) == len(wanted) and set(rows_found) == wanted
    # An Expand would repeat each athlete for all 32 subsets before a shuffle.
    assert "Expand" not in plan_text(found)
