"""Payload decoders agree row by row with a plain-Python model of the same rules."""

from __future__ import annotations

import duckdb
import payload_model as M
import pytest
from table_rows import rows

from leaguelens.plans import models


def landed(folder, table):
    return duckdb.connect().sql(f"SELECT url, fetched_at, body FROM read_parquet('{folder}/{table}.parquet')").fetchall()


CASES = [
    ("decode_divisions", M.division_rows, "division_payloads"),
    ("decode_standings", M.standing_rows, "standings_pages"),
    ("decode_games", M.game_rows, "game_archives"),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,model,table", CASES)
def test_decoder_matches_model(spark, data_root, dataset, name, model, table):
    folder = f"{data_root}/{dataset}"
    expected, _ = model(landed(folder, table))
    assert rows(getattr(models, name)(spark, folder).collect()) == rows(expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rejects_match_model(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    expected = []
    for _, model, table in CASES:
        expected += model(landed(folder, table))[1]
    assert rows(models.payload_rejects(spark, folder).collect()) == rows(expected)
