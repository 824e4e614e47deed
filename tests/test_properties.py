"""Properties: cleaning never fails on any text, and results do not depend
on input order or partitioning."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stridelake.operators import cleaning, model
from stridelake.sources.tables import RAW_VALUE_COLUMNS

SCHEMA = "file_name string, line_no int, " + ", ".join(f"{c} string" for c in RAW_VALUE_COLUMNS) + ", bib string"

# Texts mixing the shapes the cleaning rules look for with arbitrary ones.
SHAPES = st.sampled_from(["", " ", "km", "mi", "h", "d", "(", ")", ":", ".", "-", "1978.0", "2021",
                          "10.-12.09.2021", "Run (SWE)", "9:30:00 h", "201.5 km", "XXX", " swe ", "NaN",
                          "99999999999", "\t", "ö", '"', ","])
TEXT = st.one_of(st.none(), SHAPES, st.text(max_size=12),
                 st.lists(SHAPES, min_size=1, max_size=4).map("".join))


def frames(spark, lines):
    rows = spark.createDataFrame([("f%d.csv" % (i % 3), i + 2, *vals, None) for i, vals in enumerate(lines)], SCHEMA)
    files = spark.createDataFrame([(f"f{i}.csv", dt.datetime(2024, 1, 1 + i), "h") for i in range(3)],
                                  "file_name string, arrived_at timestamp, header string")
    return rows, files


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[TEXT] * len(RAW_VALUE_COLUMNS)), min_size=1, max_size=25))
def test_cleaning_never_raises(spark, lines):
    rows, files = frames(spark, lines)
    silver = cleaning.silver_results(rows, files)
    silver.collect()
    model.dim_events(silver).collect()
    model.dim_athlete(silver).collect()
    counts = dict(tuple(r) for r in cleaning.silver_rejection_counts(rows, files).collect())
    assert sum(counts.values()) == len(lines)


def test_silver_ignores_order_and_partitioning(spark):
    rng = random.Random(3)
    base = [("2021", "01.06.2021", f"Race {rng.randint(0, 4)} (SWE)", rng.choice(["50km", "100mi", "24h"]),
             "10", rng.choice(["9:30:00 h", "10:00:00 h", "150.000 km"]), rng.choice([None, "Club"]),
             rng.choice(["SWE", "nor", "XXX"]), "1980.0", rng.choice(["M", "W"]), "M40", "10.0",
             str(rng.randint(1, 30))) for _ in range(300)]
    a_rows, files = frames(spark, base + base[:100])
    shuffled = a_rows.collect()
    rng.shuffle(shuffled)
    b_rows = spark.createDataFrame(shuffled, SCHEMA).repartition(7)
    a = cleaning.silver_results(a_rows, files)
    b = cleaning.silver_results(b_rows, files)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    ea, eb = model.dim_events(a), model.dim_events(b)
    assert Counter(map(tuple, ea.collect())) == Counter(map(tuple, eb.collect()))


FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab ,"\'xö-.:()0123456789\t')), max_size=10)
