"""Declared checks on rows that break them, and null counts taken while writing.  All rows are made up."""

from __future__ import annotations

from table_rows import rows
from leaguelens.plans import jobs, models
from leaguelens.session import new_work_dir


def test_nulls_counted_while_writing_equal_the_report(spark, data_root):
    folder = f"{data_root}/odd"
    written = jobs.refresh_league_models(spark, folder, new_work_dir(spark, "test-refresh"))
    assert rows(written.collect()) == rows(models.quality_report(spark, folder).collect())
