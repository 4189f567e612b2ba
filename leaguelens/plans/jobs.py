"""Jobs that write: loads, repairs, exports and publishing, as jobs of ``(spark, folder)``.

``folder`` holds the landed payloads and the stored tables as they were; it is
only read.  Each run writes into a fresh store under the shared folder named by
``spark.checkpoint.dir``, seeded with the tables of ``folder``, and returns what
it wrote.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.operators import repair as R
from leaguelens.operators import standings as S
from leaguelens.plans import export as X
from leaguelens.plans import load as L
from leaguelens.schemas import TABLES
from leaguelens.session import checkpoint_root, configure, new_work_dir
from leaguelens.sources.tables import LeagueStore, LeagueTables
from leaguelens.streaming import jobs as SJ


def _store(spark: SparkSession, folder: str, purpose: str) -> tuple[LeagueStore, LeagueTables]:
    configure(spark)
    return LeagueStore(spark, new_work_dir(spark, purpose), seed=folder), LeagueTables(spark, folder)


def load_divisions(spark: SparkSession, folder: str) -> DataFrame:
    store, t = _store(spark, folder, "load-divisions")
    return L.load_divisions(store, t.division_payloads)


def load_standings(spark: SparkSession, folder: str) -> DataFrame:
    store, t = _store(spark, folder, "load-standings")
    return L.load_standings(store, t.standings_pages)


def load_games(spark: SparkSession, folder: str) -> DataFrame:
    store, t = _store(spark, folder, "load-games")
    return L.load_games(store, t.game_archives, t.division_payloads)


def load_league_data(spark: SparkSession, folder: str, only: str | None = None) -> DataFrame:
    """The whole load run; ``only`` names ``standings`` or ``games`` to run that part alone after the divisions."""
    store, t = _store(spark, folder, "load")
    return L.load_league_data(store, t.division_payloads, t.standings_pages, t.game_archives, only)


def compact_league_store(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Keep polls and games by UTC month, so that later loads and queries open only the months they need.

    The store at ``target``, a new folder by default, takes in the polls and games
    of ``folder`` on the first run; later runs merge what was loaded into it since.
    Returns what each month of either table holds.
    """
    configure(spark)
    store = LeagueStore(spark, target or new_work_dir(spark, "compact"), seed=folder)
    months = [store.compact(name).select(F.lit(name).alias("relation"), "month", "n_rows", "first_time", "last_time") for name in store.APPEND_ONLY]
    return months[0].unionByName(months[1])


BASE_RELATIONS = ("division", "division_stats", "games")
DERIVED_RELATIONS = ("active_stats_rounded_time", "division_stats_overview", "division_games", "win_streaks")


def full_league_run(spark: SparkSession, folder: str, target: str | None = None, only: str | None = None) -> DataFrame:
    """Load everything landed, rebuild, check and publish the models, and replace the dashboard export.

    Everything is written under ``target``, a new folder by default, and a later
    run on the same ``target`` goes on from there.  ``only`` is as for
    ``load_league_data``.  Returns each relation's rows and how many were added.
    Every session of the catalog finds the relations by name, and any CSV reader the
    export at ``{target}/standings_extract``.
    """
    configure(spark)
    target = (target or new_work_dir(spark, "league")).rstrip("/")
    store, t = LeagueStore(spark, f"{target}/store", seed=folder), LeagueTables(spark, folder)
    before = {name: store.read(name).count() for name in BASE_RELATIONS}
    L.load_league_data(store, t.division_payloads, t.standings_pages, t.game_archives, only)
    store.merge_loads("games")
    X.publish_next(*(store.read(name) for name in BASE_RELATIONS), t.opening, f"{target}/models")
    open_league_run(spark, folder, target)
    X.write_extract(X.standings_extract(spark.table("division_stats_overview")), f"{target}/standings_extract")
    counts = [(name, spark.table(name).count()) for name in (*BASE_RELATIONS, *DERIVED_RELATIONS)]
    report = [(name, n, n - before[name] if name in before else None) for name, n in counts]
    return spark.createDataFrame(report, "relation string, n_rows bigint, n_added bigint")


def open_league_run(spark: SparkSession, folder: str, target: str) -> None:
    """Name the relations of the last ``full_league_run`` on ``target`` in this catalog.

    The run does this itself; an application without a shared metastore calls it once.
    """
    store = LeagueStore(spark, f"{target}/store", seed=folder)
    for name in BASE_RELATIONS:
        columns = ", ".join(TABLES[name].fieldNames())
        parts = [X.files_query(path, columns) + (f" WHERE {rows}" if rows else "") for path, rows in store.files(name)]
        X.name_in_catalog(spark, name, " UNION ALL ".join(parts))
    X.open_published(spark, X.current_models_path(spark, f"{target}/models"))


def repair_standings_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missed polls of active divisions and append the new rows to the polls table."""
    store, _ = _store(spark, folder, "repair")
    rows = R.fill_gaps_from_polls(store.read("division_stats"), store.read("division"))
    return L.append_polls(store, rows).select(*R.REPAIR_COLUMNS)


def fill_gaps_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat gap repair on the snapshots plus all rows added so far until a round adds nothing."""
    configure(spark)
    checkpoint_root(spark)
    t = LeagueTables(spark, folder)
    snaps = S.active_snapshots(t.division_stats, t.division).checkpoint()
    added = None
    for n in count(1):
        base = snaps if added is None else R.repaired_snapshots(snaps, added.drop("round"))
        rows = R.fill_gaps(base).withColumn("round", F.lit(n))
        if added is not None:
            rows = rows.join(added.select("division", "ts", "username"), ["division", "ts", "username"], "left_anti")
        rows = rows.checkpoint()
        if rows.isEmpty():
            break
        added = rows if added is None else added.unionByName(rows).checkpoint()
    if added is None:
        return spark.createDataFrame([], "division string, ts timestamp_ntz, username string, trophy int, ranking int, round int")
    return added


def export_standings_extract(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the dashboard extract as CSV with a header and return what was written.

    A second export to the same ``target`` takes the place of the first.
    """
    configure(spark)
    t = LeagueTables(spark, folder)
    path = target or new_work_dir(spark, "extract") + "/standings_extract"
    overview = S.rank_filter(S.overview_from_polls(t.division_stats, t.division))
    X.write_extract(X.standings_extract(overview), path)
    return X.read_extract(spark, path)


def refresh_league_models(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the derived relations as Parquet tables and views, then report the checks.

    ``plans.export.open_published`` gives the relations under ``target``, a new
    folder, their names again in another session.
    """
    configure(spark)
    t = LeagueTables(spark, folder)
    path = target or new_work_dir(spark, "models")
    return X.refresh_league_models(t.division, t.division_stats, t.games, t.opening, path)


def load_opening_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the opening lookup as a named table; repeated codes fail the load."""
    configure(spark)
    t = LeagueTables(spark, folder)
    repeated = t.opening.groupBy("code").count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        report = new_work_dir(spark, "seed") + "/repeated_codes.parquet"
        repeated.write.parquet(report)
        raise ValueError(f"opening codes appear more than once; all of them are listed in {report}")
    return X.publish({"opening": t.opening.select("code", "name")}, new_work_dir(spark, "seed"))["opening"]


# Streams ---------------------------------------------------------------------
# Each job runs its stream once over every file that has landed (an
# ``availableNow`` trigger) and returns what the stream wrote.

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_standings(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _store(spark, folder, "stream-standings")
    _run(SJ.stream_standings(spark, f"{folder}/standings_pages.parquet", store, f"{store.root}/_checkpoints/standings"))
    return store.read_appended("division_stats").select("ts", "division", "username", "trophy", "ranking")


def stream_games(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _store(spark, folder, "stream-games")
    _run(SJ.stream_games(
        spark, f"{folder}/game_archives.parquet", store, f"{folder}/division_payloads.parquet",
        f"{store.root}/_checkpoints/games",
    ))
    return store.read_appended("games")


def stream_division_upserts(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _store(spark, folder, "stream-divisions")
    _run(SJ.stream_division_upserts(
        spark, f"{folder}/division_payloads.parquet", store, f"{store.root}/_checkpoints/divisions"
    ))
    return store.read("division")


def stream_extract(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _store(spark, folder, "stream-extract")
    path = f"{store.root}/standings_extract"
    _run(SJ.stream_extract(spark, f"{folder}/standings_pages.parquet", store, path, f"{store.root}/_checkpoints/extract"))
    return X.read_extract(spark, path)


def stream_poll_counts(spark: SparkSession, folder: str) -> DataFrame:
    store, _ = _store(spark, folder, "stream-poll-counts")
    _run(SJ.stream_poll_counts(spark, f"{folder}/standings_pages.parquet", store, f"{store.root}/_checkpoints/poll-counts"))
    return store.read_state("poll_counts")
