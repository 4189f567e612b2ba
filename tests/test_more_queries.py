"""Queries without reference SQL, checked against plain-Python versions or exact counterparts."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import payload_model as M
import pytest
from table_rows import rows
from leaguelens.plans import jobs, models


def fetch(folder, sql):
    con = duckdb.connect()
    for t in ("division", "division_stats", "games", "opening", "division_payloads", "game_archives"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


def archived_games(folder):
    games, _ = M.game_rows(fetch(folder, "SELECT url, fetched_at, body FROM game_archives"))
    return games


def python_roster(folder):
    divisions = fetch(folder, "SELECT id, players, is_active FROM division")
    decoded, _ = M.division_rows(fetch(folder, "SELECT url, fetched_at, body FROM division_payloads"))
    out = set()
    for did, players, active in divisions:
        if not active:
            continue
        names = [p for p in (players or []) if p is not None]
        names += [r[2] for r in sorted((r for r in decoded if r[3] == did), key=lambda r: (r[1], r[2]))]
        kept = {}
        for n in names:
            kept[n.casefold()] = n
        out |= {(did, n) for n in kept.values()}
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_roster(spark, folder):
    assert {tuple(r) for r in models.roster(spark, folder).collect()} == python_roster(folder)


def test_opening_tags(spark, folder):
    first = {}
    for g in sorted(archived_games(folder), key=lambda g: (g[1], g[0])):
        first.setdefault(g[3], (g[3], g[16], g[15]))
    assert rows(models.opening_tags(spark, folder).collect()) == rows(first.values())


def test_assign_games(spark, folder):
    weeks = {r[0]: (r[1], r[2]) for r in fetch(folder, "SELECT id, start_time, end_time FROM division")}
    members = defaultdict(list)
    for did, name in python_roster(folder):
        members[name.casefold()].append((did, name))
    expected = {}
    for g in archived_games(folder):
        for did, name in members.get(g[2].casefold(), []):
            start, end = weeks[did]
            if start <= g[14] <= end:
                expected[(g[3], did, name)] = g[14]
    got = {(r.id, r.division, r.username): r.end_time for r in models.assign_games(spark, folder).collect()}
    assert got == expected


def test_late_archive_games(spark, folder):
    first_of_url = dict(fetch(folder, "SELECT url, min(fetched_at) FROM game_archives GROUP BY url"))
    first_of_game = {}
    for g in archived_games(folder):
        url, fetched = g[0], g[1]
        key = (url, g[3])
        if key not in first_of_game or fetched < first_of_game[key][0]:
            first_of_game[key] = (fetched, g[14])
    expected = [
        (url, gid, first_of_url[url], seen, end)
        for (url, gid), (seen, end) in first_of_game.items() if seen > first_of_url[url]
    ]
    assert rows(models.late_archive_games(spark, folder).collect()) == rows(expected)


def test_roster_case_conflicts(spark, folder):
    expected = []
    for did, players in fetch(folder, "SELECT id, players FROM division WHERE players IS NOT NULL"):
        groups = defaultdict(list)
        for p in players:
            if p is not None:
                groups[p.casefold()].append(p)
        expected += [(did, k, sorted(set(v)), len(v)) for k, v in groups.items() if len(v) >= 2]
    assert rows(models.roster_case_conflicts(spark, folder).collect()) == rows(expected)


def test_approximate_counts_are_close(spark, folder):
    players = defaultdict(set)
    day_rows = defaultdict(int)
    for ts, user in fetch(folder, "SELECT ts + INTERVAL 1 HOUR, username FROM division_stats"):
        day_rows[ts.date()] += 1
        if user is not None:
            players[ts.date()].add(user.casefold())
    for r in models.approx_daily_active_players(spark, folder).collect():
        assert r.n_rows == day_rows[r.day]
        assert abs(r.n_players - len(players[r.day])) <= 0.05 * len(players[r.day])
    pg = models.player_games(spark, folder).collect()
    opponents = defaultdict(set)
    for g in pg:
        other = g.black_username if g.user_color == "white" else g.white_username
        if other is not None:
            opponents[g.username].add(other.casefold())
    for r in models.approx_distinct_opponents(spark, folder).collect():
        exact = len(opponents[r.username])
        assert abs(r.n_opponents - exact) <= 0.05 * exact


def test_approximate_quantiles_are_close(spark, folder):
    snaps = models.active_snapshots(spark, folder).collect()
    latest = {}
    for s in snaps:
        latest[s.division] = max(latest.get(s.division, s.ts), s.ts)
    by_div = defaultdict(list)
    for s in snaps:
        if s.ts == latest[s.division]:
            by_div[s.division].append(s.trophy)
    for r in models.approx_trophy_quantiles(spark, folder).collect():
        values = sorted(by_div[r.division])
        n = len(values)
        assert r.n_players == n
        for q, got in ((0.5, r.p50), (0.75, r.p75), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_repeated_repair_adds_one_round(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rounds = jobs.fill_gaps_until_stable(spark, folder)
    assert {r.round for r in rounds.select("round").distinct().collect()} == {1}
    once = models.fill_gaps(spark, folder)
    assert rows(rounds.drop("round").collect()) == rows(once.collect())


def test_streams_equal_batch_loads(spark, data_root):
    folder = f"{data_root}/odd"
    assert rows(jobs.stream_games(spark, folder).collect()) == rows(jobs.load_games(spark, folder).collect())
    assert rows(jobs.stream_division_upserts(spark, folder).collect()) == rows(jobs.load_divisions(spark, folder).collect())


def test_publishing_and_seed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    report = jobs.refresh_league_models(spark, folder).collect()
    assert len(report) == 66
    for view in ("active_stats_rounded_time", "division_stats_overview", "division_games", "win_streaks"):
        assert spark.table(view).count() >= 0
    seed = jobs.load_opening_seed(spark, folder)
    assert rows(seed.collect()) == rows(fetch(folder, "SELECT code, name FROM opening"))
    assert spark.table("opening").count() == seed.count()
