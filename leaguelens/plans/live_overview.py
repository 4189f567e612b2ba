"""The dashboard overview, kept current from the polls that each load adds.

The store holds the overview's rows and how far they go.  A refresh computes only
what new polls change: the new rows of the players in them and, after a late poll,
their rows from then on.  That takes a player's last 577 polls, as the longest
downtime sum covers so many.  Which rows are of a division's latest poll is told
when the overview is read, so no old row changes for that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens import schemas
from leaguelens.functions import floor_to_minute, minutes_since_epoch, to_local
from leaguelens.operators import standings as S
from leaguelens.operators.skew import null_safe_join
from leaguelens.session import checkpoint_root
from leaguelens.sources.monthly import MonthlyTable
from leaguelens.sources.tables import LeagueStore

_KEY = ["division", "username", "ts"]
_ROWS = T.StructType([
    *[f for f in schemas.DIVISION_STATS.fields if f.name != "id"],
    *[T.StructField(c, T.IntegerType()) for c in ("downtime", "delta_60min", "delta_1d", "delta_2d")],
    *[T.StructField(c, T.LongType()) for c in ("downtime_1d", "downtime_2d")],
])
# Polls that a row depends on: two days of them, and a quarter of an hour before those.
_POLLS_BEFORE = 2 * S.POLLS_PER_DAY + 15
# Pieces of one month that are merged when there are more.
_MANY_PIECES = 50


def _rows(store: LeagueStore) -> MonthlyTable:
    return MonthlyTable(store.spark, f"{store.root}/overview", _ROWS, "ts")


def _as_divisions(ids: DataFrame) -> DataFrame:
    return ids.select(F.col("division").alias("id"), F.lit(True).alias("is_active"))


def changed_rows(store: LeagueStore, progress: DataFrame, new: DataFrame) -> DataFrame:
    """The overview rows of all players that the polls ``new`` add or change, from as few stored polls as that takes."""
    earliest = new.agg(F.min("ts")).first()[0]
    if earliest is None:
        return store.spark.createDataFrame([], _ROWS)
    starts = new.groupBy("division", "username").agg(F.min(minutes_since_epoch(floor_to_minute(F.col("ts")))).alias("_from")).checkpoint()
    days = 3
    while True:
        since = earliest - dt.timedelta(days=days)
        polls = store.read("division_stats", since).filter(F.col("ts") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))
        polls = null_safe_join(S.active_polls(polls, _as_divisions(progress)), starts.drop("_from"), ["division", "username"])
        seen = null_safe_join(S.latest_in_minute(polls), starts, ["division", "username"]).checkpoint()
        before = seen.groupBy("division", "username").agg(F.count_if(F.col("_m") < F.col("_from")).alias("n")).filter(F.col("n") < _POLLS_BEFORE)
        # Players with fewer polls need more days, unless their division has none before.
        if before.join(progress.filter(F.col("first_poll") < F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")), "division", "left_semi").isEmpty():
            break
        days *= 2
    return S.overview_windows(seen).filter(F.col("_m") >= F.col("_from")).select(*_ROWS.fieldNames())


def refresh_overview(store: LeagueStore, top_n: int = 20) -> DataFrame:
    """``standings_overview`` of the store's active divisions, after taking in the polls added since the last refresh.

    A refresh that breaks off is made good by the next one.  ``top_n`` must stay the
    same over the life of a store.
    """
    checkpoint_root(store.spark)
    table, progress = _rows(store), store.read_state("overview_progress")
    through = progress.agg(F.max("through")).first()[0] or 0
    active = S.active_division_ids(store.read("division")).select(F.col("_active_id").alias("division")).distinct()
    fresh = active.join(progress, "division", "left_anti").checkpoint()

    new = store.read_appended("division_stats").filter(F.col("id") > F.lit(through)).join(progress, "division", "left_semi")
    changed = changed_rows(store, progress, new).checkpoint()
    added, polls = S.rank_filter(changed, top_n), new.select("division", "ts", "id")
    if not fresh.isEmpty():
        every = store.read("division_stats").join(fresh, "division", "left_semi")
        rows = S.overview_from_polls(every, _as_divisions(fresh)).select(*_ROWS.fieldNames())
        added, polls = added.unionByName(S.rank_filter(rows, top_n)), polls.unionByName(every.select("division", "ts", "id"))
        # A division without polls counts as seen, too.
        polls = polls.unionByName(fresh, allowMissingColumns=True)
    added = added.checkpoint()

    first, last = added.unionByName(changed).agg(F.min("ts"), F.max("ts")).first()
    if first is not None:
        touched = table.between(first, last)
        held = table.read(touched)
        kept = null_safe_join(held, changed.select(*_KEY), _KEY, "left_anti").join(fresh, "division", "left_anti")
        if touched and kept.count() < held.count():
            table.write(kept.unionByName(added), "overview", touched)
        else:
            table.write(added, "overview")
        if len(touched) > _MANY_PIECES:
            table.fold("overview")
    # How far the rows go is noted last, so a refresh that breaks off is done again.
    polls = polls.groupBy("division").agg(F.min("ts").alias("first_poll"), F.max("ts").alias("last_poll"), F.max("id").alias("through"))
    progress = progress.unionByName(polls).groupBy("division").agg(F.min("first_poll").alias("first_poll"), F.max("last_poll").alias("last_poll"), F.max("through").alias("through")).checkpoint()
    store.replace_state("overview_progress", progress)

    latest = progress.select("division", to_local(floor_to_minute(F.col("last_poll"))).alias("_latest"))
    rows = table.read(table.pieces()).join(active, "division", "left_semi").join(latest, "division")
    return rows.withColumn("is_most_recent", (F.col("ts") == F.col("_latest")).cast("int")).select(*S.OVERVIEW_COLUMNS)
