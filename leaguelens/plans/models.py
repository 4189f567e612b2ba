"""Read-only league models as jobs of ``(spark, folder)``.

Each job reads the tables it needs from ``folder`` (``{folder}/{table}.parquet``)
and returns a lazy DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.operators import games as G
from leaguelens.operators import quality as Q
from leaguelens.operators import repair as R
from leaguelens.operators import roster as Ro
from leaguelens.operators import standings as S
from leaguelens.session import checkpoint_root, configure
from leaguelens.sources import payloads as P
from leaguelens.sources.tables import LeagueTables


def _tables(spark: SparkSession, folder: str) -> LeagueTables:
    configure(spark)
    return LeagueTables(spark, folder)


# Standings -----------------------------------------------------------------

def active_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.active_snapshots(t.division_stats, t.division)


def standings_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.rank_filter(S.overview_from_polls(t.division_stats, t.division))


def standings_overview_all(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.overview_from_polls(t.division_stats, t.division)


def current_leaders(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    leaders = S.latest_snapshots(t.division_stats, t.division).filter("ranking <= 20").select("division", "username")
    overview = S.overview_from_polls(t.division_stats, t.division, players=leaders)
    return S.current_leaders(S.rank_filter(overview))


def rank_movement(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.rank_movement(S.latest_snapshots(t.division_stats, t.division, minutes_before=(0, 60)), S.latest_active_poll(t.division_stats, t.division))


def lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    return S.lead_changes(active_snapshots(spark, folder))


def final_standings(spark: SparkSession, folder: str) -> DataFrame:
    return S.final_standings(_tables(spark, folder).division_stats)


def division_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.division_lifecycle(t.division, t.division_stats, t.games)


def promotion_zones(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.promotion_zones(S.latest_snapshots(t.division_stats, t.division), P.zone_sizes(t.division_payloads))


def title_race(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.title_race(S.recent_snapshots(t.division_stats, t.division, minutes=24 * 60), t.division)


def player_league_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.player_league_history(S.final_standings(t.division_stats), t.division)


def level_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.level_summary(S.final_standings(t.division_stats), t.division)


def daily_score_gain(spark: SparkSession, folder: str) -> DataFrame:
    return S.daily_score_gain(active_snapshots(spark, folder))


def division_poll_bounds(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.division_poll_bounds(S.poll_times(t.division_stats, t.division))


def downtime_periods(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.downtime_periods(S.overview_from_polls(t.division_stats, t.division))


def poll_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return S.poll_coverage(_tables(spark, folder).division_stats)


def duplicate_polls(spark: SparkSession, folder: str) -> DataFrame:
    return S.duplicate_polls(_tables(spark, folder).division_stats)


def stale_active_divisions(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.stale_active_divisions(t.division, t.division_stats)


def approx_trophy_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    latest = S.latest_active_poll(t.division_stats, t.division)
    return S.approx_trophy_quantiles(S.latest_snapshots(t.division_stats, t.division), latest=latest)


def approx_daily_active_players(spark: SparkSession, folder: str) -> DataFrame:
    return S.approx_daily_active_players(_tables(spark, folder).division_stats)


# Games ---------------------------------------------------------------------

def player_games(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return G.player_games(t.games, t.opening)


def player_games_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return G.player_games(t.games, t.opening, ignore_case=True)


def win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return G.win_streaks(G.player_games(t.games, t.opening), t.division)


def win_streaks_wins_only(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return G.win_streaks(G.player_games(t.games, t.opening), t.division, wins_only=True)


def longest_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return G.longest_win_streaks(win_streaks(spark, folder))


def game_durations(spark: SparkSession, folder: str) -> DataFrame:
    return G.game_durations(player_games(spark, folder))


def game_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return G.game_sessions(player_games(spark, folder))


def player_week_summary(spark: SparkSession, folder: str) -> DataFrame:
    return G.player_week_summary(player_games(spark, folder))


def rating_progression(spark: SparkSession, folder: str) -> DataFrame:
    return G.rating_progression(player_games(spark, folder))


def opening_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return G.opening_popularity(player_games(spark, folder))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return G.hourly_activity(_tables(spark, folder).games)


def approx_distinct_opponents(spark: SparkSession, folder: str) -> DataFrame:
    return G.approx_distinct_opponents(player_games(spark, folder))


def side_mismatch_games(spark: SparkSession, folder: str) -> DataFrame:
    return G.side_mismatch_games(_tables(spark, folder).games)


def unknown_opening_codes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return G.unknown_opening_codes(t.games, t.opening)


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return G.head_to_head(_tables(spark, folder).games)


def score_per_game(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return G.score_per_game(S.active_snapshots(t.division_stats, t.division), t.games)


# Gap repair ----------------------------------------------------------------

def missing_polls(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.missing_slots(R.runs_between_polls(S.poll_times(t.division_stats, t.division)))


def fill_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.fill_gaps_from_polls(t.division_stats, t.division)


def _polls_with_repairs(t: LeagueTables) -> DataFrame:
    """Stored polls plus the interpolated ones, as rows of the polls table.

    A repaired row fills a minute where its division has no poll, so it never
    collides with a stored row, and treating it as one more poll gives the
    repaired snapshots in a single collapse-and-window pass.  The repairs are
    checkpointed, so counting and reading them does not repeat the repair.
    """
    checkpoint_root(t.spark)
    repairs = R.fill_gaps_from_polls(t.division_stats, t.division).checkpoint()
    as_polls = repairs.select(
        F.lit(None).cast("bigint").alias("id"), "ts", "division", "username", "trophy", "ranking"
    )
    return t.division_stats.unionByName(as_polls)


def repaired_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return S.active_snapshots(_polls_with_repairs(t), t.division)


def standings_overview_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """The overview over repaired snapshots."""
    t = _tables(spark, folder)
    return S.rank_filter(S.overview_from_polls(_polls_with_repairs(t), t.division))


# Landed payloads -------------------------------------------------------------

def decode_divisions(spark: SparkSession, folder: str) -> DataFrame:
    return P.decode_divisions(_tables(spark, folder).division_payloads)


def decode_standings(spark: SparkSession, folder: str) -> DataFrame:
    return P.decode_standings(_tables(spark, folder).standings_pages)


def decode_games(spark: SparkSession, folder: str) -> DataFrame:
    return P.decode_games(_tables(spark, folder).game_archives)


def payload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return P.payload_rejects(t.division_payloads, t.standings_pages, t.game_archives)


def rival_openings(spark: SparkSession, folder: str) -> DataFrame:
    return G.rival_openings(decode_games(spark, folder), _tables(spark, folder).opening)


def wins_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    return G.wins_per_hour(P.decode_games(_tables(spark, folder).game_archives, clocks=True))


def opening_tags(spark: SparkSession, folder: str) -> DataFrame:
    return P.opening_tags(decode_games(spark, folder))


def roster(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Ro.roster(t.division, P.decode_divisions(t.division_payloads))


def archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Ro.archive_manifest(roster(spark, folder), t.division)


def assign_games(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Ro.assign_games(P.decode_games(t.game_archives), roster(spark, folder), t.division)


def late_archive_games(spark: SparkSession, folder: str) -> DataFrame:
    return Ro.late_archive_games(decode_games(spark, folder), _tables(spark, folder).game_archives)


def roster_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Ro.roster_case_conflicts(_tables(spark, folder).division)


# Data quality ----------------------------------------------------------------

def check_division_stats(spark: SparkSession, folder: str) -> DataFrame:
    return Q.relation_checks(_tables(spark, folder).division_stats, Q.DIVISION_STATS_CHECKS)


def check_division(spark: SparkSession, folder: str) -> DataFrame:
    return Q.relation_checks(_tables(spark, folder).division, Q.DIVISION_CHECKS)


def check_games(spark: SparkSession, folder: str) -> DataFrame:
    return Q.relation_checks(_tables(spark, folder).games, Q.GAMES_CHECKS)


def check_standings_overview(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Q.relation_checks(standings_overview(spark, folder), Q.OVERVIEW_CHECKS, t.division)


def check_player_games(spark: SparkSession, folder: str) -> DataFrame:
    return Q.relation_checks(player_games(spark, folder), Q.PLAYER_GAMES_CHECKS)


def check_win_streaks(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Q.relation_checks(win_streaks(spark, folder), Q.WIN_STREAK_CHECKS, t.division)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """All declared checks over the base tables and the derived relations."""
    t = _tables(spark, folder)
    return (
        Q.run_checks(t.division_stats, Q.DIVISION_STATS_CHECKS)
        .unionByName(Q.run_checks(t.division, Q.DIVISION_CHECKS))
        .unionByName(Q.run_checks(t.games, Q.GAMES_CHECKS))
        .unionByName(Q.run_checks(standings_overview(spark, folder), Q.OVERVIEW_CHECKS, t.division))
        .unionByName(Q.run_checks(player_games(spark, folder), Q.PLAYER_GAMES_CHECKS))
        .unionByName(Q.run_checks(win_streaks(spark, folder), Q.WIN_STREAK_CHECKS, t.division))
    )


def orphan_division_refs(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Q.orphan_division_refs(t.division_stats, t.games, t.division)
