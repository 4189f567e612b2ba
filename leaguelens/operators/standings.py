"""Standings models: active snapshots, the overview and what is derived from them.

Snapshots are partitioned by ``(division, username)`` throughout: one player's
polls in one division are bounded by the length of a league week, as an
aggregation first leaves at most one row per minute, also for players without a
name, while a single division can be very large.  Per-division values (latest
poll time, first and last sample) are computed with partial aggregation and
joined back.  The only windows over a whole division run over its distinct
poll times (one row per poll), never over its player rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import (
    LOCAL_ZONE,
    casefold,
    floor_to_minute,
    minutes_since_epoch,
    to_local,
    to_utc,
)
from leaguelens.operators.skew import null_safe_join

SNAPSHOT_COLUMNS = ["ts", "division", "username", "ranking", "trophy"]
OVERVIEW_COLUMNS = SNAPSHOT_COLUMNS + [
    "is_most_recent", "downtime", "delta_60min", "delta_1d", "delta_2d", "downtime_1d", "downtime_2d",
]

# Polls are taken every 5 minutes, so a day holds 288 polls.
POLLS_PER_DAY = 288


def active_division_ids(divisions: DataFrame) -> DataFrame:
    """Ids of divisions flagged active, as a one-column DataFrame ``_active_id``."""
    return divisions.filter(F.col("is_active") == F.lit(True)).select(F.col("id").alias("_active_id"))


def keep_active(df: DataFrame, divisions: DataFrame, column: str = "division") -> DataFrame:
    """Rows whose ``column`` is the id of an active division (a semi join).

    NULL and unknown divisions are dropped; the division table never multiplies rows.
    """
    active = active_division_ids(divisions)
    return df.join(active, F.col(column) == F.col("_active_id"), "left_semi")


def active_polls(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """Raw polls of active divisions with ``_minute`` (UTC, floored) and its number ``_m``."""
    s = keep_active(
        stats.select("id", "ts", "division", "username", "trophy", "ranking"), divisions
    )
    s = s.withColumn("_minute", floor_to_minute(F.col("ts")))
    return s.withColumn("_m", minutes_since_epoch(F.col("_minute")))


def latest_in_minute(polls: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """One row per ``(division, username, minute)``: the latest raw poll, then the larger id.

    An aggregation by minute, so repeated polls of one player are combined before
    the shuffle and never meet in one task.  ``_m`` is the whole UTC minute.
    """
    g = polls.groupBy("division", "username", "_m").agg(
        F.max_by(F.struct("trophy", "ranking", "_minute"), F.struct("ts", "id")).alias("_v")
    )
    return g.select(
        to_local(F.col("_v._minute"), zone).alias("ts"),
        "division", "username", F.col("_v.ranking").alias("ranking"), F.col("_v.trophy").alias("trophy"), "_m",
    )


def active_snapshots(stats: DataFrame, divisions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Standings polls of active divisions, floored to the minute, in local time.

    One sample per ``(division, username, minute)``: the latest raw poll.
    """
    return latest_in_minute(active_polls(stats, divisions), zone).select(*SNAPSHOT_COLUMNS)


def latest_snapshots(
    stats: DataFrame, divisions: DataFrame, zone: str = LOCAL_ZONE, minutes_before: tuple[int, ...] = (0,)
) -> DataFrame:
    """``active_snapshots`` of each division's latest poll and of the polls so many minutes before it.

    Raw polls of other minutes are dropped before anything is grouped by player.  They
    meet the wanted minutes by division and minute, so no task gets a whole division.
    """
    wanted = F.explode(F.array(*[F.col("_last_m") - n for n in sorted(set(minutes_before))]))
    minutes = _last_minutes(stats, divisions).select("division", wanted.alias("_m"))
    near = active_polls(stats, divisions).join(minutes, ["division", "_m"], "left_semi")
    return latest_in_minute(near, zone).select(*SNAPSHOT_COLUMNS)


def recent_snapshots(stats: DataFrame, divisions: DataFrame, minutes: int, zone: str = LOCAL_ZONE) -> DataFrame:
    """``active_snapshots`` of at most so many minutes before each division's latest poll.

    Raw polls meet the hours that this time touches, so no task gets a whole division.
    """
    hour = lambda minute: F.floor(minute / 60)
    touched = F.explode(F.sequence(hour(F.col("_last_m") - minutes), hour(F.col("_last_m"))))
    hours = _last_minutes(stats, divisions).select("division", "_last_m", touched.alias("_hour"))
    polls = active_polls(stats, divisions).withColumn("_hour", hour(F.col("_m"))).join(hours, ["division", "_hour"])
    return latest_in_minute(polls.filter(F.col("_last_m") - F.col("_m") <= minutes), zone).select(*SNAPSHOT_COLUMNS)


def _last_minutes(stats: DataFrame, divisions: DataFrame) -> DataFrame:
    """The minute of each active division's latest poll (``division, _last_m``)."""
    latest = keep_active(stats.select("division", "ts"), divisions).groupBy("division").agg(F.max("ts").alias("_last"))
    return latest.select("division", minutes_since_epoch(floor_to_minute(F.col("_last"))).alias("_last_m"))


def poll_times(stats: DataFrame, divisions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Distinct snapshot times (``division, ts``, local) of active divisions, from the raw polls.

    Collapsing repeats within a minute never removes a minute, so these are the
    distinct times of ``active_snapshots``; a partially aggregated distinct
    gets them without shuffling the player rows.
    """
    raw = keep_active(stats.select("division", "ts"), divisions)
    return raw.select("division", to_local(floor_to_minute(F.col("ts")), zone).alias("ts")).distinct()


def _with_key(snapshots: DataFrame) -> DataFrame:
    if "_m" in snapshots.columns:
        return snapshots
    return snapshots.withColumn("_m", minutes_since_epoch(F.col("ts")))


def overview_windows(snapshots: DataFrame) -> DataFrame:
    """Per-player lookups and downtime sums, before the latest-poll flag.

    The exact-offset lookups are one-point range frames over the minute key, so
    each finds the sample exactly that many minutes earlier or nothing.  The
    rolling downtime sums over 289 and 577 rows are a running sum minus its
    value 289 (577) rows earlier, which costs one pass instead of a sliding
    re-aggregation per row.
    """
    s = _with_key(snapshots)
    w = Window.partitionBy("division", "username").orderBy("_m")

    def ago(minutes: int) -> Column:
        return F.max("trophy").over(w.rangeBetween(-minutes, -minutes))

    s = s.withColumns({
        "_t5": ago(5), "_t15": ago(15), "_t60": ago(60),
        "_t1d": ago(24 * 60), "_t2d": ago(2 * 24 * 60),
    })
    trophy = F.col("trophy")
    s = s.withColumns({
        "downtime": F.when((F.col("_t5") == trophy) & (F.col("_t15") == trophy), F.lit(5))
        .otherwise(F.lit(0)).cast("int"),
        "delta_60min": (trophy - F.col("_t60")).cast("int"),
        "delta_1d": (trophy - F.col("_t1d")).cast("int"),
        "delta_2d": (trophy - F.col("_t2d")).cast("int"),
    })
    s = s.withColumn(
        "_cum", F.sum("downtime").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    s = s.withColumns({
        "downtime_1d": (F.col("_cum") - F.coalesce(F.lag("_cum", POLLS_PER_DAY + 1).over(w), F.lit(0))).cast("bigint"),
        "downtime_2d": (F.col("_cum") - F.coalesce(F.lag("_cum", 2 * POLLS_PER_DAY + 1).over(w), F.lit(0))).cast("bigint"),
    })
    return s.drop("_t5", "_t15", "_t60", "_t1d", "_t2d", "_cum")


def overview_from_polls(
    stats: DataFrame, divisions: DataFrame, zone: str = LOCAL_ZONE, players: DataFrame | None = None
) -> DataFrame:
    """``standings_overview_all`` straight from raw polls.

    With ``players`` (``division, username``), only their rows are computed, from
    all their history.
    """
    polls = active_polls(stats, divisions)
    if players is not None:
        polls = null_safe_join(polls, players.distinct(), ["division", "username"])
    return standings_overview_all(latest_in_minute(polls, zone), latest_active_poll(stats, divisions, zone))


def latest_poll(snapshots: DataFrame) -> DataFrame:
    """Latest snapshot time of each division over all its players (``division, _latest``)."""
    return snapshots.groupBy("division").agg(F.max("ts").alias("_latest"))


def latest_active_poll(stats: DataFrame, divisions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """``latest_poll`` of the active snapshots, straight from the raw polls.

    Flooring to the minute is monotonic and collapsing repeats keeps every
    minute, so the latest snapshot time is the floored latest raw poll.  This
    is a partially aggregated max, with no window or sort over the rows.
    """
    raw = keep_active(stats.select("division", "ts"), divisions)
    latest = raw.groupBy("division").agg(F.max("ts").alias("_raw"))
    return latest.select("division", to_local(floor_to_minute(F.col("_raw")), zone).alias("_latest"))


def standings_overview_all(snapshots: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The overview for every snapshot row: flag, deltas, downtime and its rolling sums.

    ``latest`` (``division, _latest``) may be given when it is cheaper to get
    than from the snapshots themselves.
    """
    s = overview_windows(snapshots)
    s = s.join(latest if latest is not None else latest_poll(snapshots), "division", "inner")
    s = s.withColumn("is_most_recent", F.when(F.col("ts") == F.col("_latest"), 1).otherwise(0).cast("int"))
    return s.select(*OVERVIEW_COLUMNS)


def rank_filter(overview: DataFrame, top_n: int = 20, watchlist: Iterable[str] = ()) -> DataFrame:
    """Rows ranked ``top_n`` or better, or of a watched player; applied after all windows."""
    cond = F.col("ranking") <= F.lit(top_n)
    names = list(watchlist)
    if names:
        cond = cond | F.col("username").isin(names)
    return overview.filter(cond)


def standings_overview(
    snapshots: DataFrame, top_n: int = 20, watchlist: Iterable[str] = (), latest: DataFrame | None = None
) -> DataFrame:
    """The dashboard overview: all values computed per player, then the rank filter."""
    return rank_filter(standings_overview_all(snapshots, latest), top_n, watchlist)


def current_leaders(overview: DataFrame) -> DataFrame:
    """Overview rows of each division's latest poll."""
    return overview.filter(F.col("is_most_recent") == 1)


def rank_movement(snapshots: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Places gained in the last hour by each player of a division's latest poll.

    One pass over the snapshots: rows at the latest poll and exactly an hour
    before are kept by joining the small per-division latest time, then each
    player's two rankings are pivoted by a grouped aggregate.
    """
    latest = latest if latest is not None else latest_poll(snapshots)
    hour_ago = F.col("_latest") - F.expr("INTERVAL '60' MINUTE")
    rows = snapshots.join(latest, "division").filter((F.col("ts") == F.col("_latest")) | (F.col("ts") == hour_ago))
    now = F.col("ts") == F.col("_latest")
    g = rows.groupBy("division", "username").agg(
        F.max(F.when(now, F.col("ts"))).alias("ts"),
        F.max(F.when(now, F.col("ranking"))).alias("ranking"),
        F.max(F.when(~now, F.col("ranking"))).alias("ranking_60min"),
        F.count_if(now).alias("_present"),
    )
    return g.filter(F.col("_present") > 0).select(
        "division", "username", "ts", "ranking", "ranking_60min",
        (F.col("ranking_60min") - F.col("ranking")).cast("int").alias("moved"),
    )


def lead_changes(snapshots: DataFrame) -> DataFrame:
    """Times when the first-ranked player of a division changes.

    Leaders are reduced to one row per poll first, so the window runs over
    poll times only, whose number per division is bounded by the week.
    """
    leaders = (
        snapshots.filter(F.col("ranking") == 1)
        .groupBy("division", "ts")
        .agg(F.min("username").alias("leader"))
    )
    w = Window.partitionBy("division").orderBy("ts")
    leaders = leaders.withColumns({
        "previous_leader": F.lag("leader").over(w),
        "_n": F.row_number().over(w),
    })
    changed = (F.col("_n") == 1) | ~F.col("leader").eqNullSafe(F.col("previous_leader"))
    return leaders.filter(changed).select("division", "ts", "leader", "previous_leader")


def final_standings(stats: DataFrame) -> DataFrame:
    """Each division's standings at its greatest raw poll time (UTC), one row per player."""
    latest = stats.groupBy("division").agg(F.max("ts").alias("_latest"))
    last = stats.join(latest, "division").filter(F.col("ts") == F.col("_latest"))
    return last.groupBy("division", "username").agg(
        F.max("ts").alias("ts"),
        F.max_by("trophy", "id").alias("trophy"),
        F.max_by("ranking", "id").alias("ranking"),
    ).select("division", "username", "ts", "trophy", "ranking")


def division_lifecycle(divisions: DataFrame, stats: DataFrame, games: DataFrame) -> DataFrame:
    """First and last poll and game of every division, and who won it once its week is over.

    A week is over when the polls of any division go beyond it.
    """
    polls = stats.groupBy("division").agg(F.min("ts").alias("first_poll"), F.max("ts").alias("last_poll"))
    played = games.groupBy("division").agg(F.min("end_time").alias("first_game"), F.max("end_time").alias("last_game"))
    best = F.min_by(F.struct("username", "trophy"), F.struct("ranking", F.col("username").isNull(), "username"))
    winners = final_standings(stats).groupBy("division").agg(best.alias("_winner"))
    over = F.col("_week_end") < stats.select(F.max("ts")).scalar()
    d = divisions.select(F.col("id").alias("division"), F.col("end_time").alias("_week_end"))
    d = d.join(polls, "division", "left").join(played, "division", "left").join(winners, "division", "left")
    return d.select(
        "division", "first_poll", "last_poll", "first_game", "last_game",
        F.when(over, F.col("_winner.username")).alias("winner"), F.when(over, F.col("_winner.trophy")).alias("winner_trophy"),
    )


def promotion_zones(latest: DataFrame, sizes: DataFrame) -> DataFrame:
    """Players of each division's latest poll who would be promoted or demoted; in a small division, both.

    ``sizes`` holds ``division, promotion, demotion``; divisions without a row there are left out.
    """
    lowest = latest.groupBy("division").agg(F.max("ranking").cast("bigint").alias("_lowest"))
    s = latest.join(lowest, "division").join(sizes, "division")
    zones = F.array_compact(F.array(
        F.when(F.col("ranking") <= F.col("promotion"), F.lit("promotion")),
        F.when(F.col("ranking") > F.col("_lowest") - F.col("demotion"), F.lit("demotion")),
    ))
    return s.select("division", "username", F.explode(zones).alias("zone"), "ts", "trophy", "ranking")


def title_race(last_day: DataFrame, divisions: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Distance to the lead, and the score and place each player is heading for at the last day's pace.

    ``last_day`` holds the snapshots of the 24 hours up to each division's latest
    poll.  Players seen only once have no pace and no projection.
    """
    ends = divisions.select(F.col("id").alias("division"), F.col("end_time").alias("_week_end"))
    players = last_day.groupBy("division", "username").agg(
        F.max_by(F.struct("ts", "trophy", "ranking"), "ts").alias("_now"), F.min_by(F.struct("ts", "trophy"), "ts").alias("_then"))
    s = players.join(latest_poll(last_day), "division").filter(F.col("_now.ts") == F.col("_latest")).join(ends, "division")
    left = F.greatest(F.lit(0), F.timestamp_diff("MINUTE", to_utc(F.col("_latest"), zone), F.col("_week_end")))
    s = s.select(
        "division", "username", "_now.ts", "_now.trophy", "_now.ranking", left.cast("bigint").alias("minutes_left"),
        (F.col("_now.trophy") - F.col("_then.trophy")).cast("bigint").alias("_gain"),
        F.nullif(F.timestamp_diff("MINUTE", F.col("_then.ts"), F.col("_now.ts")), F.lit(0)).alias("_covered"),
    )
    gained = F.col("_gain") * F.col("minutes_left")
    s = s.withColumn("projected_trophy", F.col("trophy") + F.call_function("div", gained - F.pmod(gained, F.col("_covered")), F.col("_covered")))
    # Places are counted over distinct scores, which are far fewer than a division's players.
    scores = s.filter("projected_trophy IS NOT NULL").groupBy("division", "projected_trophy").agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy("division").orderBy(F.desc("projected_trophy")).rowsBetween(Window.unboundedPreceding, -1)
    scores = scores.withColumn("projected_ranking", F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).drop("_n")
    lead = s.groupBy("division").agg(F.max("trophy").alias("_lead"))
    return s.join(lead, "division").join(scores, ["division", "projected_trophy"], "left").select(
        "division", "username", "ts", "trophy", "ranking", (F.col("_lead") - F.col("trophy")).cast("int").alias("behind"),
        "minutes_left", "projected_trophy", "projected_ranking",
    )


def player_league_history(final: DataFrame, divisions: DataFrame) -> DataFrame:
    """Final standings per player across weeks, names folded to follow case changes."""
    d = divisions.select(F.col("id").alias("division"), "level", "start_time")
    return final.join(d, "division", "inner").select(
        casefold(F.col("username")).alias("player"), "division", "level", "start_time", "trophy", "ranking",
    )


def level_summary(final: DataFrame, divisions: DataFrame) -> DataFrame:
    """Per league level: divisions, players and winning scores at the last poll."""
    d = divisions.select(F.col("id").alias("division"), "level")
    per_div = final.join(d, "division", "inner").groupBy("level", "division").agg(
        F.count(F.lit(1)).alias("_players"), F.max("trophy").alias("_top"),
    )
    return per_div.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_divisions"),
        F.sum("_players").cast("bigint").alias("n_players"),
        F.max("_top").alias("top_trophy"),
        F.avg("_top").cast("double").alias("avg_winner_trophy"),
    )


def daily_score_gain(snapshots: DataFrame) -> DataFrame:
    """Trophies gained per player, division and local day."""
    s = snapshots.withColumn("day", F.to_date("ts"))
    return s.groupBy("division", "username", "day").agg(
        F.min_by("trophy", "ts").alias("first_trophy"),
        F.max_by("trophy", "ts").alias("last_trophy"),
        F.count(F.lit(1)).alias("n_snapshots"),
    ).select(
        "division", "username", "day", "first_trophy", "last_trophy",
        (F.col("last_trophy") - F.col("first_trophy")).cast("int").alias("gain"), "n_snapshots",
    )


def division_poll_bounds(polls: DataFrame) -> DataFrame:
    """First and last snapshot time and distinct snapshot times per division.

    ``polls`` holds snapshot times (``division, ts``); repeats are counted once.
    """
    polls = polls.select("division", "ts").distinct()
    return polls.groupBy("division").agg(
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"), F.count(F.lit(1)).alias("n_polls"),
    )


def downtime_periods(overview: DataFrame) -> DataFrame:
    """Maximal runs of consecutive overview rows flagged as downtime, per player.

    A run starts at a downtime row whose previous row (by time) is not one, and
    runs are numbered by a running count of starts.
    """
    w = Window.partitionBy("division", "username").orderBy("ts")
    is_down = F.col("downtime") == 5
    s = overview.select("division", "username", "ts", "downtime").withColumn("_prev", F.lag("downtime").over(w))
    start = F.when(is_down & ~F.coalesce(F.col("_prev") == 5, F.lit(False)), 1).otherwise(0)
    s = s.withColumn("_start", start).withColumn("_island", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = s.filter(is_down).groupBy("division", "username", "_island").agg(
        F.min("ts").alias("period_start"), F.max("ts").alias("period_end"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return runs.select(
        "division", "username", "period_start", "period_end", "n_rows",
        (F.col("n_rows") * 5).cast("bigint").alias("minutes"),
    )


def poll_coverage(stats: DataFrame) -> DataFrame:
    """Poller health per division over raw UTC polls.

    Rows are first reduced per poll and per player with partial aggregation, so
    no distinct aggregate expands the raw rows.
    """
    polls = stats.groupBy("division", "ts").agg(F.count(F.lit(1)).alias("_rows"))
    per_div = polls.groupBy("division").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_polls"),
        F.count_if(F.minute("ts") % 5 != 0).alias("off_grid_polls"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    players = (
        stats.filter(F.col("username").isNotNull())
        .groupBy("division", "username").agg(F.count(F.lit(1)).alias("_r"))
        .groupBy("division").agg(F.count(F.lit(1)).alias("n_players"))
    )
    out = per_div.join(players, "division", "left")
    return out.select(
        "division", "n_rows", F.coalesce("n_players", F.lit(0)).cast("bigint").alias("n_players"),
        "n_polls", "off_grid_polls", "first_ts", "last_ts",
    )


def duplicate_polls(stats: DataFrame) -> DataFrame:
    """Natural-key repeats: several rows for one division, player and UTC poll minute."""
    s = stats.withColumn("minute", floor_to_minute(F.col("ts")))
    g = s.groupBy("division", "username", "minute").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("trophy").alias("distinct_trophies"),
    )
    return g.filter(F.col("n_rows") >= 2)


def stale_active_divisions(divisions: DataFrame, stats: DataFrame) -> DataFrame:
    """Divisions still flagged active after their week ended, by the data's last poll."""
    data_end = stats.select(F.max("ts")).scalar()
    d = divisions.filter((F.col("is_active") == F.lit(True)) & (F.col("end_time") < data_end))
    return d.select("id", "end_time", F.timestamp_diff("HOUR", F.col("end_time"), data_end).cast("bigint").alias("hours_over"))


def approx_trophy_quantiles(
    snapshots: DataFrame, accuracy: int = 10000, latest: DataFrame | None = None
) -> DataFrame:
    """Median and upper trophy quantiles of each division's latest poll, approximately."""
    latest = latest if latest is not None else latest_poll(snapshots)
    last = snapshots.join(latest, "division").filter(F.col("ts") == F.col("_latest"))
    q = last.groupBy("division").agg(
        F.max("ts").alias("ts"),
        F.count(F.lit(1)).alias("n_players"),
        F.percentile_approx("trophy", [0.5, 0.75, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "division", "ts", "n_players",
        F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p75"),
        F.col("_q")[2].cast("int").alias("p90"),
    )


def approx_daily_active_players(stats: DataFrame, zone: str = LOCAL_ZONE, rsd: float = 0.01) -> DataFrame:
    """Polled rows and approximately distinct players per local day."""
    s = stats.withColumn("day", F.to_date(to_local(F.col("ts"), zone)))
    return s.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(casefold(F.col("username")), rsd).cast("double").alias("n_players"),
    )

