"""The silver stream's table of stored results, and derived tables after replayed source batches."""

from __future__ import annotations

import glob
import os
import tempfile
import threading

import pytest

from stridelake.plans import medallion
from stridelake.sources import tables


def test_independent_refresh_steps_run_at_once(spark):
    meeting = threading.Barrier(2, timeout=30)  # breaks if one step waits for the other to end

    def step(n: int):
        meeting.wait()
        return spark.range(n)

    assert [df.count() for df in medallion._side_by_side(spark, lambda: step(3), lambda: step(5))] == [3, 5]
    with pytest.raises(ZeroDivisionError):
        medallion._side_by_side(spark, lambda: spark.range(1), lambda: 1 / 0)
