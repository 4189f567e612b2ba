"""Worked examples on small tables built here, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leaguelens import schemas
from leaguelens.functions import casefold, html_unescape, int_valued
from leaguelens.operators import games as G
from leaguelens.operators import standings as S
from leaguelens.sources import payloads as P

DAY = dt.datetime(2022, 2, 10)


def t(h, m, s=0):
    return DAY.replace(hour=h, minute=m, second=s)


def divisions(spark, rows=None):
    rows = rows or [("1", "gold", "Gold - 2022 Week 6", None, True, dt.datetime(2022, 2, 5, 20), dt.datetime(2022, 2, 12, 19, 59, 59))]
    return spark.createDataFrame(rows, schemas.DIVISION)


def stats(spark, rows):
    return spark.createDataFrame(
        [(i + 1, ts, div, user, trophy, rank) for i, (ts, div, user, trophy, rank) in enumerate(rows)],
        schemas.DIVISION_STATS,
    )


def test_snapshot_rounding_zone_and_minute_dedup(spark):
    d = divisions(spark, [
        ("1", "gold", "x", None, True, t(0, 0), t(23, 0)),
        ("2", "gold", "x", None, False, t(0, 0), t(23, 0)),
    ])
    s = stats(spark, [
        (t(10, 7, 45), "1", "a", 10, 1),
        (dt.datetime(2022, 7, 1, 12, 0, 59), "1", "a", 11, 1),
        (t(10, 7, 5), "1", "b", 1, 2),
        (t(10, 7, 45), "1", "b", 2, 2),
        (t(10, 7, 45), "2", "c", 1, 1),
        (t(10, 7, 45), None, "d", 1, 1),
        (t(10, 7, 45), "9", "e", 1, 1),
    ])
    got = sorted(tuple(r) for r in S.active_snapshots(s, d).collect())
    assert got == sorted([
        (t(11, 7), "1", "a", 1, 10),
        (t(11, 7), "1", "b", 2, 2),
        (dt.datetime(2022, 7, 1, 13, 0), "1", "a", 1, 11),
    ])


def test_overview_offsets_downtime_and_flag(spark):
    s = stats(spark, [
        (t(10, 0), "1", "a", 100, 21), (t(10, 5), "1", "a", 100, 21), (t(10, 10), "1", "a", 100, 21),
        (t(10, 15), "1", "a", 100, 21), (t(10, 20), "1", "a", 110, 21), (t(11, 0), "1", "a", 130, 20),
        (t(10, 0), "1", "b", 5, 30),
    ])
    snaps = S.active_snapshots(s, divisions(spark))
    allrows = {(r.username, r.ts): r for r in S.standings_overview_all(snaps).collect()}
    last = allrows[("a", t(12, 0))]
    assert (last.downtime, last.delta_60min, last.downtime_1d, last.is_most_recent) == (0, 30, 5, 1)
    assert allrows[("a", t(11, 15))].downtime == 5
    assert allrows[("a", t(11, 10))].downtime == 0
    assert allrows[("b", t(11, 0))].is_most_recent == 0
    top = S.standings_overview(snaps).collect()
    assert [(r.username, r.ts) for r in top] == [("a", t(12, 0))]
    watched = S.standings_overview(snaps, watchlist=["a"]).collect()
    assert len(watched) == 6


def test_rolling_downtime_is_row_based(spark):
    start = dt.datetime(2022, 2, 6)
    s = stats(spark, [(start + dt.timedelta(minutes=5 * i), "1", "a", 7, 1) for i in range(600)])
    rows = S.standings_overview_all(S.active_snapshots(s, divisions(spark))).orderBy("ts").collect()
    last = rows[-1]
    assert (last.downtime_1d, last.downtime_2d) == (1445, 2885)
    assert (last.delta_60min, last.delta_1d, last.delta_2d) == (0, 0, 0)


def _games(spark, results, username="ann"):
    rows = []
    for i, res in enumerate(results):
        opp = {"win": "resigned", "loss": "win", "draw": "agreed"}[res]
        mine = {"win": "win", "loss": "checkmated", "draw": "agreed"}[res]
        rows.append((f"g{i}", username, "1", username, 1500, mine, "bo", 1400, opp, "u", "180", "blitz", "chess",
                     t(10, 0) + dt.timedelta(minutes=i), None, None))
    return spark.createDataFrame(rows, schemas.GAMES)


def test_win_streak_counting(spark):
    seq = ["win", "win", "loss", "win", "win", "win", "draw", "loss", "win"]
    pg = G.player_games(_games(spark, seq), spark.createDataFrame([], schemas.OPENING))
    def start(i):
        return t(11, 0) + dt.timedelta(minutes=i)

    got = sorted((r.streak, r.streak_start) for r in G.win_streaks(pg, divisions(spark)).collect())
    assert got == [(2, start(0)), (2, start(7)), (4, start(2))]
    got = sorted((r.streak, r.streak_start) for r in G.win_streaks(pg, divisions(spark), wins_only=True).collect())
    assert got == [(2, start(0)), (3, start(3))]


def test_durations_keep_exact_limit(spark):
    ends = [t(10, 0), t(10, 5), t(10, 25), t(10, 45, 1)]
    rows = [(f"g{i}", "ann", "1", "ann", 1, "win", "bo", 1, "resigned", "u", "1", "blitz", "chess", e, None, None)
            for i, e in enumerate(ends)]
    pg = G.player_games(spark.createDataFrame(rows, schemas.GAMES), spark.createDataFrame([], schemas.OPENING))
    got = [r.duration for r in G.game_durations(pg).orderBy("end_time").collect()]
    assert got == [None, 300.0, 1200.0, None]


def test_player_side_and_opening_lookup(spark):
    base = ("ann", 1500, "win", "bo", 1400, "resigned", "u", "1", "blitz")
    rows = [
        ("1", "ann", "1", *base, "chess", t(10, 0), None, "B20"),
        ("2", "bo", "1", *base, "chess", t(10, 0), None, None),
        ("3", "Ann", "1", *base, "chess", t(10, 0), None, "B20"),
        ("4", "ann", "1", *base, "chess960", t(10, 0), None, "B20"),
    ]
    games = spark.createDataFrame(rows, schemas.GAMES)
    op = spark.createDataFrame([("B20", "Line B20")], schemas.OPENING)
    got = {r.id: (r.user_color, r.user_rating, r.opponent_rating, r.opening_short) for r in G.player_games(games, op).collect()}
    assert got == {
        "1": ("white", 1500, 1400, "Line B20"), "2": ("black", 1400, 1500, None),
        "3": ("black", 1400, 1500, "Line B20"), "4": ("white", 1500, 1400, None),
    }
    folded = {r.id: r.user_color for r in G.player_games(games, op, ignore_case=True).collect()}
    assert folded["3"] == "white"


def test_division_decoding_example(spark):
    body = ('{"division": {"name": "D4711", "endTime": 1644695999, "year": 2022, "week": 6, '
            '"inProgress": true, "league": {"code": "gold", "name": "Gold"}}}')
    df = spark.createDataFrame([
        ("https://h/search/ann", t(1, 0), body),
        ("https://h/search/bo", t(1, 0), '{"division": null}'),
        ("https://h/search/cy", t(1, 0), "{}"),
        ("https://h/search/di", t(1, 0), '{"division": {"name": "D1"'),
        ("https://h/search/ed", t(1, 0), '{"division": {"name": "D1", "endTime": 1, "year": 1, "week": 1, "inProgress": true}}'),
    ], schemas.PAYLOAD)
    (r,) = P.decode_divisions(df).collect()
    assert (r.id, r.description, r.start_time, r.end_time, r.username) == (
        "4711", "Gold - 2022 Week 6", dt.datetime(2022, 2, 5, 20), dt.datetime(2022, 2, 12, 19, 59, 59), "ann")
    assert sorted(x.url.rsplit("/", 1)[1] for x in P.division_rejects(df).collect()) == ["di", "ed"]


def test_pgn_tags(spark):
    pgn = '[Event "x"]\n[ECO "B20"]\n[ECOUrl "https://h/openings/Some-Line-2.Nf3"]\n1. e4'
    df = spark.createDataFrame([(pgn,), ('[ECO ""]\n',), ("1. e4",), (None,)], "pgn string")
    got = [(r[0], r[1]) for r in df.select(P.opening_code(F.col("pgn")), P.opening_name(F.col("pgn"))).collect()]
    assert got == [("B20", "Some Line 2.Nf3"), ("", None), (None, None), (None, None)]


def test_entities_and_integers(spark):
    df = spark.createDataFrame([("a&quot;b&#34;c&#x27;d&middot;e&amp;lt;&bogus;",), (None,), ("plain",)], "s string")
    got = [r[0] for r in df.select(html_unescape(F.col("s"))).collect()]
    assert got == ["a\"b\"c'd·e&lt;&bogus;", None, "plain"]
    nums = spark.createDataFrame([("12",), (" 7 ",), ("12.0",), ("12.5",), ("x",), (None,), ("99999999999",)], "s string")
    assert [r[0] for r in nums.select(int_valued(F.col("s"))).collect()] == [12, 7, 12, None, None, None, None]


def test_casefold_matches_python_for_names(spark):
    names = ["Ann", "STRASSE", "Straße", "ÉLAN", "Ωmega", "sly_Bear1994104"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    assert [r[0] for r in df.select(casefold(F.col("s"))).collect()] == [n.casefold() for n in names]


def test_opening_csv_seed_keeps_names(spark, tmp_path):
    from leaguelens.sources.tables import read_opening_csv

    path = tmp_path / "opening.csv"
    path.write_bytes(b'code,name\r\nA00,Plain Line\r\nB20,"Line, with comma"\r\nC30,King\'s Pawn-Gambit\r\n')
    got = [tuple(r) for r in read_opening_csv(spark, str(path)).collect()]
    assert got == [("A00", "Plain Line"), ("B20", "Line, with comma"), ("C30", "King's Pawn-Gambit")]
