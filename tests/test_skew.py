"""Windows cut into days must give exactly what one window per player gives."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from table_rows import rows

from leaguelens.operators.games import player_games
from leaguelens.operators.skew import chunked_previous, chunked_running_sum
from leaguelens.sources.tables import LeagueTables

KEYS = ["username", "division"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_chunked_windows_match_plain_windows(spark, data_root, dataset):
    t = LeagueTables(spark, f"{data_root}/{dataset}")
    games = player_games(t.games, t.opening).select(*KEYS, "id", "end_time", "user_rating")
    by_day = games.withColumn("day", F.to_date("end_time"))
    order = Window.partitionBy(*KEYS).orderBy("end_time", "id")

    previous = chunked_previous(by_day, KEYS, "day", ["end_time", "id"], "end_time", "seen").drop("day")
    assert rows(previous.select(*games.columns, "seen").collect()) == rows(games.withColumn("seen", F.lag("end_time").over(order)).collect())

    summed = chunked_running_sum(by_day, KEYS, "day", ["end_time", "id"], F.col("user_rating"), "sum").drop("day")
    running = F.sum("user_rating").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    assert rows(summed.select(*games.columns, "sum").collect()) == rows(games.withColumn("sum", running).collect())
