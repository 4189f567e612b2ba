"""Loads, replays, upserts, exports and streams, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import glob

import duckdb
import payload_model as M
from table_rows import rows
from leaguelens.plans import jobs
from leaguelens.session import new_work_dir
from leaguelens.sources.tables import LeagueStore, LeagueTables
from leaguelens.streaming import jobs as SJ


def _fetch(folder, sql):
    con = duckdb.connect()
    for t in ("division", "division_stats", "games", "division_payloads", "standings_pages", "game_archives"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _expected_polls(folder):
    pages = _fetch(folder, "SELECT url, fetched_at, body FROM standings_pages")
    entries, _ = M.standing_rows(pages)
    active = {r[0] for r in _fetch(folder, "SELECT id FROM division WHERE is_active")}
    stored = set(_fetch(folder, "SELECT division, username, ts FROM division_stats"))
    keys = {(div, user, fetched) for _, fetched, _, div, user, _, _ in entries if div in active}
    return keys - stored


def _expected_divisions(folder):
    payloads = _fetch(folder, "SELECT url, fetched_at, body FROM division_payloads")
    decoded, _ = M.division_rows(payloads)
    bodies = {(u, f): b for u, f, b in payloads}
    best = {}
    for row in decoded:
        url, fetched, _, did, level, desc, start, end, active = row
        key = (fetched, bodies[(url, fetched)])
        if did not in best or key > best[did][0]:
            best[did] = (key, (level, desc, active, start, end))
    stored = {r[0]: r for r in _fetch(folder, "SELECT id, level, description, players, is_active, start_time, end_time FROM division")}
    out = []
    for did in set(stored) | set(best):
        players = stored[did][3] if did in stored else None
        if did in best:
            level, desc, active, start, end = best[did][1]
        else:
            _, level, desc, _, active, start, end = stored[did]
        out.append((did, level, desc, players, active, start, end))
    return out


def _fold(s):
    return s.casefold() if s is not None else None


def _expected_games(folder):
    """New games by the documented rules, one archive and game at a time."""
    divisions = _fetch(folder, "SELECT id, players, is_active, start_time, end_time FROM division")
    payloads = _fetch(folder, "SELECT url, fetched_at, body FROM division_payloads")
    decoded_div, _ = M.division_rows(payloads)
    archives = _fetch(folder, "SELECT url, fetched_at, body FROM game_archives")
    games, _ = M.game_rows(archives)
    stored = {r[0] for r in _fetch(folder, "SELECT id FROM games")}
    candidates = {}
    for did, players, active, start, end in divisions:
        if not active:
            continue
        names = [p for p in (players or []) if p is not None]
        names += [r[2] for r in sorted((r for r in decoded_div if r[3] == did), key=lambda r: r[1])]
        roster = {_fold(n) for n in names}
        months = set()
        y, m = start.year, start.month
        while (y, m) <= (end.year, end.month):
            months.add((y, m))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        for g in games:
            url, fetched, user = g[0], g[1], g[2]
            ym = tuple(int(x) for x in url.rstrip("/").split("/")[-2:])
            if _fold(user) in roster and ym in months and start <= g[14] <= end:
                row = (g[3], user, did, g[5], g[6], g[7], g[8], g[9], g[10], g[4], g[11], g[12], g[13], g[14], g[15], g[16])
                key = (fetched, user, did)
                if g[3] not in candidates or key < candidates[g[3]][0]:
                    candidates[g[3]] = (key, row)
    return [row for gid, (_, row) in candidates.items() if gid not in stored]


def test_stream_restart_loses_and_repeats_nothing(spark, data_root):
    folder = f"{data_root}/odd"
    landing = new_work_dir(spark, "test-landing")
    pages = LeagueTables(spark, folder).standings_pages.orderBy("fetched_at")
    first, second = pages.randomSplit([0.5, 0.5], seed=7)
    store = LeagueStore(spark, new_work_dir(spark, "test-stream"), seed=folder)
    checkpoint = f"{store.root}/_checkpoints/standings"
    first.write.parquet(f"{landing}/part1")
    SJ.stream_standings(spark, f"{landing}/*", store, checkpoint).awaitTermination()
    second.write.parquet(f"{landing}/part2")
    SJ.stream_standings(spark, f"{landing}/*", store, checkpoint).awaitTermination()
    SJ.stream_standings(spark, f"{landing}/*", store, checkpoint).awaitTermination()
    got = {(r.division, r.username, r.ts) for r in store.read_appended("division_stats").collect()}
    assert got == _expected_polls(folder)
    assert store.read_appended("division_stats").count() == len(got)


def test_stream_poll_counts_match_batch(spark, data_root):
    folder = f"{data_root}/odd"
    got = jobs.stream_poll_counts(spark, folder).collect()
    expected = SJ.poll_count_updates(LeagueTables(spark, folder).standings_pages).collect()
    assert rows(got) == rows(expected)
    assert sum(r.n_pages for r in got) == LeagueTables(spark, folder).standings_pages.count()
