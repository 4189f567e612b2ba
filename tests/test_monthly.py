"""Tables parted by month: what is read, what is written again, and what a broken write leaves.  All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from table_rows import duck, rows
from leaguelens.plans import jobs
from leaguelens.session import new_work_dir
from leaguelens.sources.tables import LeagueStore

MARCH, APRIL = dt.datetime(2026, 3, 31, 23, 59, 59), dt.datetime(2026, 4, 1)


def polls(spark, *rows):
    return spark.createDataFrame([(i, ts, "7", "ann", i, None) for i, ts in rows], "id bigint, ts timestamp_ntz, division string, username string, trophy int, ranking int")


def test_months_hold_every_row_once(spark, data_root):
    folder, target = f"{data_root}/odd", new_work_dir(spark, "test-compact")
    first = jobs.compact_league_store(spark, folder, target).collect()
    expected = []
    for name, time in (("division_stats", "ts"), ("games", "end_time")):
        expected += duck(folder).sql(f"SELECT '{name}', date_trunc('month', {time})::DATE, count(*), min({time}), max({time}) FROM {name} GROUP BY 2").fetchall()
        stored = LeagueStore(spark, target, seed=folder).read(name)
        assert rows(stored.collect()) == rows(duck(folder).sql(f"SELECT * FROM {name}").fetchall())
    assert rows(first) == rows(expected)
    pieces = LeagueStore(spark, target, seed=folder).monthly("games").pieces()
    assert rows(jobs.compact_league_store(spark, folder, target).collect()) == rows(first)
    assert LeagueStore(spark, target, seed=folder).monthly("games").pieces() == pieces


def test_only_months_with_new_rows_are_written_and_read(spark):
    store = LeagueStore(spark, new_work_dir(spark, "test-months"))
    store.append("division_stats", polls(spark, (1, MARCH), (2, APRIL)))
    store.append("division_stats", polls(spark, (3, APRIL)))
    store.compact("division_stats")
    versions = {(p.month.month, p.version) for p in store.monthly("division_stats").pieces()}
    assert versions == {(3, 1), (4, 4)}
    april = store.read("division_stats", APRIL, APRIL)
    assert sorted(r.id for r in april.collect()) == [2, 3] and all("month=2026-04-01" in f for f in april.inputFiles())
    assert sorted(r.id for r in store.read("division_stats").collect()) == [1, 2, 3]


def test_a_broken_write_changes_nothing(spark):
    store = LeagueStore(spark, new_work_dir(spark, "test-broken"))
    store.append("division_stats", polls(spark, (1, MARCH)))
    with pytest.raises(Exception, match="broken on purpose"):
        store.append("division_stats", polls(spark, (2, MARCH)).selectExpr("raise_error('broken on purpose') AS id", "ts", "division", "username", "trophy", "ranking"))
    assert [r.id for r in store.read("division_stats").collect()] == [1]
    store.append("division_stats", polls(spark, (3, MARCH)))
    assert sorted(r.id for r in store.read("division_stats").collect()) == [1, 3]
