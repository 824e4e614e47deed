"""The command line lists and runs reports."""

from __future__ import annotations

from stridelake.__main__ import main, report_names
from stridelake.plans import reports


def test_every_report_is_listed():
    names = report_names()
    assert "silver_results" in names and "mart_top_countries" in names
    assert all(callable(getattr(reports, n)) for n in names)


def test_report_command_writes_parquet(spark, small_root, tmp_path):
    out = str(tmp_path / "out")
    assert main(["report", "mart_top_countries", "--tables", small_root, "--out", out]) == 0
    assert spark.read.parquet(out).count() == reports.mart_top_countries(spark, small_root).count()
