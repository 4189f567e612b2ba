"""Reports over archived games and the whole league run, checked against plain-Python versions."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from decimal import Decimal

import payload_model as M
import pytest
from table_rows import duck, rows
from leaguelens.plans import models


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def player_games(folder):
    """``(player, is_white, game, pgn)`` of each player's archived games, the copy fetched last."""
    last = {}
    for row in duck(folder).sql("SELECT url, fetched_at, body FROM game_archives ORDER BY fetched_at").fetchall():
        games, _ = M.game_rows([row])
        pgns = {g["uuid"]: g.get("pgn") for g in json.loads(row[2])["games"]} if games else {}
        for g in games:
            last[g[2].casefold(), g[3]] = (g, pgns[g[3]])
    for (player, _), (g, pgn) in last.items():
        sides = [(g[5] or "").casefold(), (g[8] or "").casefold()]
        if player in sides:
            yield player, sides[0] == player, g, pgn


def test_rival_openings(spark, folder):
    names = dict(duck(folder).sql("SELECT code, min(name) FROM opening GROUP BY code").fetchall())
    found = defaultdict(list)
    for player, white, g, _ in player_games(folder):
        if g[13] == "chess":
            own, other, rating = (g[7], g[10], g[9]) if white else (g[10], g[7], g[6])
            result = "win" if own == "win" else "loss" if other == "win" else "draw"
            found[player, "white" if white else "black", names.get(g[16])].append((result, rating))
    expected = []
    for key, games in found.items():
        results = [r for r, _ in games]
        expected.append((*key, len(games), *(results.count(r) for r in ("win", "draw", "loss")), sum(r for _, r in games) / len(games)))
    assert rows(models.rival_openings(spark, folder).collect()) == rows(expected)


def test_wins_per_hour(spark, folder):
    found = defaultdict(lambda: [0, 0, Decimal(0)])
    for player, white, g, pgn in player_games(folder):
        clocks = [int(h) * 3600 + int(m) * 60 + Decimal(s) for h, m, s in re.findall(r"\[%clk (\d+):(\d+):([\d.]+)\]", pgn or "")]
        control = re.fullmatch(r"(\d+)(?:\+(\d+))?", g[11] or "")
        if control and len(clocks) > 1:
            base, increment = int(control[1]), int(control[2] or 0)
            total = found[player, g[11]]
            total[0] += 1
            total[1] += (g[7] if white else g[10]) == "win"
            total[2] += sum(base + increment * len(side) - side[-1] for side in (clocks[::2], clocks[1::2]))
    expected = []
    for key, (n, wins, seconds) in found.items():
        hours = float(seconds) / 3600
        expected.append((*key, n, wins, hours, wins / hours if hours else None))
    assert rows(models.wins_per_hour(spark, folder).collect()) == rows(expected)


def test_promotion_zones(spark, folder):
    sizes = {}
    for row in duck(folder).sql("SELECT url, fetched_at, body FROM division_payloads ORDER BY fetched_at, body").fetchall():
        for d in M.division_rows([row])[0]:
            division = json.loads(row[2])["division"]
            sizes[d[3]] = [M.int_value(M._text(division.get(k))) or 0 for k in ("promotionZone", "demotionZone")]
    polls = defaultdict(list)
    for s in models.active_snapshots(spark, folder).collect():
        polls[s.division].append(s)
    expected = []
    for division, snaps in polls.items():
        latest = max(s.ts for s in snaps)
        now = [s for s in snaps if s.ts == latest]
        promoted, demoted = sizes.get(division, (0, 0))
        lowest = max(s.ranking for s in now)
        expected += [(division, s.username, "promotion", s.ts, s.trophy, s.ranking) for s in now if s.ranking <= promoted]
        expected += [(division, s.username, "demotion", s.ts, s.trophy, s.ranking) for s in now if s.ranking > lowest - demoted]
    assert rows(models.promotion_zones(spark, folder).collect()) == rows(expected)
