"""Numbering, week joins and stored rosters that must not depend on how large a group is.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F
from table_rows import rows
from leaguelens.operators import standings
from leaguelens.operators.games import player_games, win_streaks


def test_latest_polls_of_one_division_are_found_by_several_tasks(spark):
    start = dt.datetime(2026, 3, 1)
    divisions = spark.createDataFrame([("big", True), ("over", False)], "id string, is_active boolean")
    polls = spark.range(6_000).select(
        "id", F.timestamp_add("MINUTE", F.col("id") % 3_000, F.lit(start)).cast("timestamp_ntz").alias("ts"), F.lit("big").alias("division"),
        F.concat(F.lit("p"), F.floor(F.col("id") / 3_000)).alias("username"), F.col("id").cast("int").alias("trophy"), F.lit(1).alias("ranking"))
    polls = polls.unionByName(polls.limit(5).withColumn("division", F.lit("over"))).unionByName(polls.limit(5).withColumn("ts", F.lit(None).cast("timestamp_ntz")))
    every = standings.active_snapshots(polls, divisions)
    age = F.timestamp_diff("MINUTE", F.col("ts"), F.lit(every.agg(F.max("ts")).first()[0]))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        at_times = standings.latest_snapshots(polls, divisions, minutes_before=(0, *range(60, 90)))
        last_day = standings.recent_snapshots(polls, divisions, minutes=24 * 60)
        for found, expected in ((at_times, (age == 0) | age.between(60, 89)), (last_day, age <= 24 * 60)):
            assert found.select(F.spark_partition_id()).distinct().count() > 1
            assert rows(found.collect()) == rows(every.filter(expected).collect())
    finally:
        for k in settings:
            spark.conf.unset(k)
