"""Game models: each game from the tracked player's side, and what is derived from it.

Per-player windows are cut into days, so no player's games have to fit one task;
what earlier days carry over is joined from one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import LOCAL_ZONE, casefold, seconds_between, to_local
from leaguelens.operators.skew import chunked_previous, chunked_running_sum
from leaguelens.operators.standings import keep_active

PLAYER_GAME_COLUMNS = [
    "id", "division", "username", "white_username", "white_rating", "white_result",
    "black_username", "black_rating", "black_result", "url", "time_control", "time_class",
    "rules", "end_time", "user_color", "user_rating", "user_result", "opponent_rating",
    "opponent_result", "opening", "opening_code", "opening_short",
]
STREAK_COLUMNS = ["username", "division", "streak", "streak_start"]

# Longest break, in seconds, that still counts as playing on.
MAX_GAP_SECONDS = 20 * 60


def opening_lookup(openings: DataFrame) -> DataFrame:
    """Code to short name, one row per code.

    The lookup is a small reference table (one row per opening code).  No
    broadcast is forced: the planner broadcasts it when its measured size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    Keeping one name per code guarantees a join never multiplies rows.
    """
    return openings.groupBy("code").agg(F.min("name").alias("opening_short"))


def player_games(
    games: DataFrame, openings: DataFrame, zone: str = LOCAL_ZONE, ignore_case: bool = False
) -> DataFrame:
    """Every game seen from the tracked player's side, with the short opening name.

    The player is white when ``white_username`` equals ``username`` (exactly, or
    after case folding with ``ignore_case``); otherwise, also when the white name
    is NULL, black.  The opening name is looked up only for standard chess.
    """
    if ignore_case:
        is_white = casefold(F.col("white_username")) == casefold(F.col("username"))
    else:
        is_white = F.col("white_username") == F.col("username")

    def side(white: str, black: str) -> Column:
        return F.when(is_white, F.col(white)).otherwise(F.col(black))

    g = games.select(
        "id", "division", "username", "white_username", "white_rating", "white_result",
        "black_username", "black_rating", "black_result", "url", "time_control", "time_class",
        "rules", to_local(F.col("end_time"), zone).alias("end_time"),
        F.when(is_white, F.lit("white")).otherwise(F.lit("black")).alias("user_color"),
        side("white_rating", "black_rating").cast("int").alias("user_rating"),
        side("white_result", "black_result").alias("user_result"),
        side("black_rating", "white_rating").cast("int").alias("opponent_rating"),
        side("black_result", "white_result").alias("opponent_result"),
        "opening", "opening_code",
    )
    lookup = opening_lookup(openings)
    joined = g.join(
        lookup, (g.opening_code == lookup.code) & (g.rules == F.lit("chess")), "left"
    )
    return joined.select(*PLAYER_GAME_COLUMNS)


PLAYER_KEYS = ["username", "division"]


def _day(c: str = "end_time") -> Column:
    return F.to_date(F.col(c))


def _non_win() -> Column:
    return F.when(F.col("user_result") != F.lit("win"), F.lit(1))


def _numbered_runs(pg: DataFrame) -> DataFrame:
    """Run number per game: non-wins at or before its end time; NULL before the first.

    Games ending at the same time share a number.
    """
    counted = chunked_running_sum(
        pg.withColumn("_day", _day()), PLAYER_KEYS, "_day", ["end_time"], _non_win(), "_count", ties_share=True
    )
    return counted.withColumn("_run", F.when(F.col("_count") > 0, F.col("_count"))).drop("_day", "_count")


def win_streaks(player_games_df: DataFrame, divisions: DataFrame, wins_only: bool = False) -> DataFrame:
    """Runs of games per player in active divisions, longer than one row.

    By default a run is opened by a non-win and counts it, so ``streak`` is the
    wins after it plus one.  With ``wins_only`` only wins are counted, and a run
    needs at least two.
    """
    pg = keep_active(player_games_df.select("username", "division", "end_time", "user_result"), divisions)
    runs = _numbered_runs(pg)
    if wins_only:
        runs = runs.filter(F.col("user_result") == F.lit("win"))
    g = runs.groupBy("username", "division", "_run").agg(
        F.count(F.lit(1)).alias("streak"), F.min("end_time").alias("streak_start"),
    )
    return g.filter(F.col("streak") > 1).select(*STREAK_COLUMNS)


def longest_win_streaks(streaks: DataFrame) -> DataFrame:
    """Every run that reaches its division's record length."""
    best = streaks.groupBy("division").agg(F.max("streak").alias("_best"))
    return (
        streaks.join(best, "division")
        .filter(F.col("streak") == F.col("_best"))
        .select(*STREAK_COLUMNS)
    )


def _with_previous_end(pg: DataFrame) -> DataFrame:
    """``_prev_end``: end time of the player's previous game in the division (by end time, then id)."""
    by_day = pg.withColumn("_day", _day())
    return chunked_previous(by_day, PLAYER_KEYS, "_day", ["end_time", "id"], "end_time", "_prev_end").drop("_day")


def game_durations(player_games_df: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Seconds since the player's previous game in the division ended.

    NULL for the first game and after a break longer than ``max_gap_seconds``.
    Ties in end time are ordered by game id.
    """
    out = _with_previous_end(player_games_df)
    gap = seconds_between(F.col("_prev_end"), F.col("end_time"))
    out = out.withColumn("duration", F.when(gap <= F.lit(float(max_gap_seconds)), gap))
    return out.select(*PLAYER_GAME_COLUMNS, "duration")


def game_sessions(player_games_df: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Playing sessions: games at most ``max_gap_seconds`` apart belong together."""
    s = player_games_df.select("username", "division", "end_time", "id", "user_result")
    s = _with_previous_end(s)
    gap = seconds_between(F.col("_prev_end"), F.col("end_time"))
    s = s.withColumn("_new", F.when(gap.isNull() | (gap > F.lit(float(max_gap_seconds))), 1).otherwise(0))
    s = chunked_running_sum(s.withColumn("_day", _day()), PLAYER_KEYS, "_day", ["end_time", "id"], F.col("_new"), "_session")
    return s.groupBy("username", "division", "_session").agg(
        F.min("end_time").alias("session_start"),
        F.max("end_time").alias("session_end"),
        F.count(F.lit(1)).alias("n_games"),
        F.count_if(F.col("user_result") == F.lit("win")).alias("wins"),
    ).drop("_session")


def player_week_summary(player_games_df: DataFrame) -> DataFrame:
    """Games, wins, draws and losses per player and division, from the player's side."""
    user_win = F.coalesce(F.col("user_result") == F.lit("win"), F.lit(False))
    opp_win = F.coalesce(F.col("opponent_result") == F.lit("win"), F.lit(False))
    return player_games_df.groupBy("username", "division").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(user_win).alias("wins"),
        F.count_if(~user_win & ~opp_win).alias("draws"),
        F.count_if(opp_win).alias("losses"),
        F.min("end_time").alias("first_end"),
        F.max("end_time").alias("last_end"),
    )


def rating_progression(player_games_df: DataFrame) -> DataFrame:
    """Rating at the first and last game, range and change, per player and time class."""
    order = F.struct("end_time", "id")
    g = player_games_df.groupBy("username", "time_class").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.min_by("user_rating", order).alias("first_rating"),
        F.max_by("user_rating", order).alias("last_rating"),
        F.min("user_rating").alias("min_rating"),
        F.max("user_rating").alias("max_rating"),
    )
    return g.withColumn("change", (F.col("last_rating") - F.col("first_rating")).cast("int"))


def opening_popularity(player_games_df: DataFrame) -> DataFrame:
    """Games, players and win rate per short opening name, standard games only."""
    pg = player_games_df.filter(F.col("opening_short").isNotNull())
    return pg.groupBy("opening_short").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.countDistinct("username").alias("n_players"),
        F.avg(F.when(F.col("user_result") == F.lit("win"), 1.0).otherwise(0.0)).alias("win_rate"),
    )


def hourly_activity(games: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Stored games per time class and local hour of day."""
    g = games.withColumn("hour", F.hour(to_local(F.col("end_time"), zone)).cast("int"))
    return g.groupBy("time_class", "hour").agg(F.count("id").alias("n_games"))


def approx_distinct_opponents(player_games_df: DataFrame) -> DataFrame:
    """Games and distinct opponents (names folded) per player.

    Counted exactly with two chained aggregations, per player and opponent and
    then per player, which are both partially aggregated.  This needs no
    per-player sketch, whose fixed size would dominate memory for millions of
    players with few opponents each.
    """
    opponent = F.when(F.col("user_color") == F.lit("white"), F.col("black_username")).otherwise(
        F.col("white_username")
    )
    pairs = player_games_df.groupBy("username", casefold(opponent).alias("_opponent")).agg(
        F.count(F.lit(1)).alias("_games")
    )
    return pairs.groupBy("username").agg(
        F.sum("_games").cast("bigint").alias("n_games"),
        F.count("_opponent").cast("double").alias("n_opponents"),
    )


def side_mismatch_games(games: DataFrame) -> DataFrame:
    """Games whose tracked name equals neither side exactly."""
    u = F.col("username")
    exact = F.coalesce(u == F.col("white_username"), F.lit(False)) | F.coalesce(
        u == F.col("black_username"), F.lit(False)
    )
    folded = F.coalesce(casefold(u) == casefold(F.col("white_username")), F.lit(False)) | F.coalesce(
        casefold(u) == casefold(F.col("black_username")), F.lit(False)
    )
    return games.filter(~exact).select(
        "id", "username", "white_username", "black_username", folded.alias("matches_ignoring_case"),
    )


def unknown_opening_codes(games: DataFrame, openings: DataFrame) -> DataFrame:
    """Opening codes of standard games missing from the lookup, with their game counts."""
    g = games.filter((F.col("rules") == F.lit("chess")) & F.col("opening_code").isNotNull())
    known = openings.select(F.col("code")).distinct()
    missing = g.join(known, g.opening_code == known.code, "left_anti")
    return missing.groupBy("opening_code").agg(F.count(F.lit(1)).alias("n_games"))


def head_to_head(games: DataFrame) -> DataFrame:
    """Results between pairs of tracked players, each stored game once.

    A name is tracked when, folded, it is some game's tracked username.  Both
    side names are checked against that set with semi joins.
    """
    tracked = games.select(casefold(F.col("username")).alias("_name")).distinct()
    g = games.select(
        "id", "white_result", "black_result",
        casefold(F.col("white_username")).alias("_w"), casefold(F.col("black_username")).alias("_b"),
    )
    g = g.join(tracked, g._w == tracked._name, "left_semi")
    g = g.join(tracked, g._b == tracked._name, "left_semi")
    g = g.filter(F.col("_w") != F.col("_b"))
    a_is_white = F.col("_w") < F.col("_b")
    g = g.select(
        "id",
        F.least("_w", "_b").alias("player_a"),
        F.greatest("_w", "_b").alias("player_b"),
        F.when(a_is_white, F.col("white_result")).otherwise(F.col("black_result")).alias("_a_res"),
        F.when(a_is_white, F.col("black_result")).otherwise(F.col("white_result")).alias("_b_res"),
    )
    a_win = F.coalesce(F.col("_a_res") == F.lit("win"), F.lit(False))
    b_win = F.coalesce(F.col("_b_res") == F.lit("win"), F.lit(False))
    return g.groupBy("player_a", "player_b").agg(
        F.count("id").alias("n_games"),
        F.count_if(a_win).alias("a_wins"),
        F.count_if(b_win).alias("b_wins"),
        F.count_if(~a_win & ~b_win).alias("draws"),
    )


def score_per_game(snapshots: DataFrame, games: DataFrame) -> DataFrame:
    """League points gained per game played, matching standings and games by folded name."""
    gain = snapshots.groupBy("division", "username").agg(
        (F.max_by("trophy", "ts") - F.min_by("trophy", "ts")).cast("int").alias("gain"),
    ).withColumn("_name", casefold(F.col("username")))
    played = (
        games.filter(F.col("division").isNotNull())
        .select("division", casefold(F.col("username")).alias("_name"))
        .groupBy("division", "_name").agg(F.count(F.lit(1)).alias("_games"))
    )
    out = gain.join(played, ["division", "_name"], "left")
    n = F.coalesce(F.col("_games"), F.lit(0)).cast("bigint")
    return out.select(
        "division", "username", "gain", n.alias("games"),
        F.when(n > 0, F.col("gain").cast("double") / n).alias("points_per_game"),
    )


def archived_player_games(decoded: DataFrame, *fields: str) -> DataFrame:
    """``player, id, color, result, opponent_result, opponent_rating`` and ``fields`` of each archived game.

    A game counts once for each player whose archives hold it, by the copy fetched
    last.  Names are compared after case folding; games without the player on
    either side are dropped.
    """
    kept = ["white_username", "white_rating", "white_result", "black_username", "black_rating", "black_result", *fields]
    last = decoded.groupBy(casefold(F.col("username")).alias("player"), "id").agg(F.max_by(F.struct(*kept), "fetched_at").alias("_g"))
    g = last.select("player", "id", "_g.*")
    color = F.when(casefold(F.col("white_username")) == F.col("player"), "white").when(casefold(F.col("black_username")) == F.col("player"), "black")
    g = g.withColumn("color", color).filter("color IS NOT NULL")
    side = lambda own, other: F.when(F.col("color") == "white", F.col(own)).otherwise(F.col(other))
    return g.select(
        "player", "id", "color", side("white_result", "black_result").alias("result"), side("black_result", "white_result").alias("opponent_result"),
        side("black_rating", "white_rating").alias("opponent_rating"), *fields)


def rival_openings(decoded: DataFrame, openings: DataFrame) -> DataFrame:
    """What each archived player plays with either colour in standard chess, and how it goes."""
    g = archived_player_games(decoded, "rules", "opening_code").filter(F.col("rules") == "chess")
    g = g.join(opening_lookup(openings), F.col("opening_code") == F.col("code"), "left")
    won = F.coalesce(F.col("result") == "win", F.lit(False))
    lost = ~won & F.coalesce(F.col("opponent_result") == "win", F.lit(False))
    return g.groupBy("player", "color", "opening_short").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(won).alias("wins"), F.count_if(~won & ~lost).alias("draws"),
        F.count_if(lost).alias("losses"), F.avg("opponent_rating").alias("opponent_rating"),
    )


def wins_per_hour(decoded: DataFrame) -> DataFrame:
    """Wins per hour of both sides' thinking time, per archived player and time control.

    ``decoded`` carries ``clocks``.  A side uses its base time and increments less
    what its last clock shows; games without a clock for both sides, or with
    another form of time control, are left out.
    """
    g = archived_player_games(decoded, "time_control", "clocks")
    g = g.filter(F.col("time_control").rlike(r"^[0-9]{1,9}(\+[0-9]{1,9})?$") & (F.col("clocks.n") >= 2))
    parts = F.split("time_control", r"\+")
    base, increment = parts[0].cast("bigint"), F.coalesce(F.get(parts, 1).cast("bigint"), F.lit(0))
    g = g.withColumn("_used", (2 * base + increment * F.col("clocks.n")).cast("decimal(20,6)") - F.col("clocks.left"))
    g = g.groupBy("player", "time_control").agg(
        F.count(F.lit(1)).alias("n_games"), F.count_if(F.col("result") == "win").alias("wins"),
        (F.sum("_used").cast("double") / 3600).alias("hours"),
    )
    return g.withColumn("wins_per_hour", F.when(F.col("hours") != 0, F.col("wins") / F.col("hours")))
