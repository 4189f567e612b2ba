"""Payload and export cases that ordinary test tables do not hold; all values are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leaguelens.functions import html_unescape, int_valued
from leaguelens.plans import jobs
from leaguelens.sources import payloads as P

DIVISION = '{"division": {"name": "D7", "endTime": 1772913599, "year": 2026, "week": 9, "inProgress": true, "league": {"code": "a", "name": "A"}}}'
PAGE = '<div id="leagues-division" data-json="{&quot;divisionData&quot;:{&quot;standings&quot;:[]}}"></div>'


def payloads(spark, *bodies):
    at = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(f"https://x.test/{i}", at, b) for i, b in enumerate(bodies)], "url string, fetched_at timestamp_ntz, body string")


def test_only_whole_json_bodies_are_decoded(spark):
    landed = payloads(spark, DIVISION, DIVISION + " <html>oops", DIVISION.replace('"', "'"), '{"division": null} xx', '{"division": null}', "{}", DIVISION + "," + DIVISION)
    assert [r.url[-1] for r in P.decode_divisions(landed).collect()] == ["0"]
    assert sorted(r.url[-1] for r in P.division_rejects(landed).collect()) == ["1", "2", "3", "6"]


@pytest.mark.parametrize("rest", ["]} <html>oops", ']}', '],"checksum":1}', '],"checksum":1} x', "]}]}"])
def test_bodies_that_close_the_parsers_list_are_rejected(spark, rest):
    standings = '{"divisionData":{"standings":[{"username":"ann","stats":{"trophyCount":"3","ranking":1}}]}}'
    page = lambda data: f'<div id="leagues-division" data-json="{data.replace(chr(34), "&quot;")}"></div>'
    games = '{"games":[{"uuid":"g","end_time":1772913599,"white":{"rating":1},"black":{"rating":2}}]}'
    kinds = (
        (P.decode_divisions, P.division_rejects, DIVISION, DIVISION + rest), (P.decode_standings, P.standings_rejects, page(standings), page(standings + rest)),
        (P.decode_games, P.archive_rejects, games, games + rest))
    for decode, rejects, good, bad in kinds:
        landed = payloads(spark, good, bad)
        assert [r.url[-1] for r in decode(landed).collect()] == ["0"]
        assert [r.url[-1] for r in rejects(landed).collect()] == ["1"]


def test_elements_are_found_as_a_browser_finds_them(spark):
    landed = payloads(spark, PAGE, f"<!-- {PAGE} -->", PAGE.replace("id=", "ID="), f"<script>var x = '{PAGE}'</script>", "<p title='<!--'>" + PAGE)
    assert sorted(r.url[-1] for r in P.standings_rejects(landed).collect()) == ["1", "3"]


@pytest.mark.parametrize("written, text", [("it&#146;s", "it’s"), ("&quot x", '" x'), ("&eacute;&nosuch;", "\xe9&nosuch;"), ("a&amp;quot;", "a&quot;"), ("&copy=1", "&copy=1")])
def test_character_references(spark, written, text):
    assert spark.range(1).select(html_unescape(F.lit(written))).first()[0] == text


@pytest.mark.parametrize("written, value", [("12", 12), ("12.0", 12), ("1.2e1", 12), ("12.0000001", None), ("12.00000000000000000000001", None), ("x", None)])
def test_integers_have_no_fraction(spark, written, value):
    assert spark.range(1).select(int_valued(F.lit(written))).first()[0] == value


def test_all_repeated_opening_codes_are_reported(spark, tmp_path):
    codes = [(f"Z{i:02}", "made up") for i in range(25)]
    spark.createDataFrame(codes * 2, "code string, name string").write.parquet(str(tmp_path / "opening.parquet"))
    with pytest.raises(ValueError, match="listed in") as error:
        jobs.load_opening_seed(spark, str(tmp_path))
    assert spark.read.parquet(str(error.value).rsplit(" ", 1)[-1]).count() == 25


def test_parts_of_a_load_run_alone_and_report_what_they_added(spark, data_root):
    both = {r.table: r.rows_added for r in jobs.load_league_data(spark, f"{data_root}/sf0.001").collect()}
    alone = {r.table: r.rows_added for r in jobs.load_league_data(spark, f"{data_root}/sf0.001", only="games").collect()}
    assert alone == {k: both[k] for k in ("division", "games")}
