"""Streaming loaders: standings, games, division upserts, extract refresh and poll counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguelens import schemas
from leaguelens.plans import export as X
from leaguelens.plans import load as L
from leaguelens.plans.live_overview import refresh_overview
from leaguelens.sources import payloads as P
from leaguelens.sources.files import is_file
from leaguelens.sources.tables import LeagueStore


def payload_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed payload files under ``path`` as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.PAYLOAD)
    if is_file(spark, path):
        # A file stream needs a folder or a pattern; a one-file pattern watches that file.
        path = f"{path[:-1]}[{path[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(stream: DataFrame, handle, checkpoint: str, once: bool, interval: str) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def stream_standings(
    spark: SparkSession, pages_path: str, store: LeagueStore, checkpoint: str,
    once: bool = True, interval: str = "5 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append new polls from standings pages as they land."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        L.load_standings(store, batch)

    return _start(payload_stream(spark, pages_path, max_files_per_trigger), handle, checkpoint, once, interval)


def stream_games(
    spark: SparkSession, archives_path: str, store: LeagueStore, division_payloads_path: str, checkpoint: str,
    once: bool = True, interval: str = "1 hour", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Insert games from landed and re-delivered archives.

    Divisions and stored games are read again for every batch, and search
    responses that landed since the last one are added to the stored rosters.
    """
    def handle(batch: DataFrame, _epoch: int) -> None:
        L.load_games_of(store, batch, L.requested_players(store, division_payloads_path))

    return _start(payload_stream(spark, archives_path, max_files_per_trigger), handle, checkpoint, once, interval)


def stream_division_upserts(
    spark: SparkSession, payloads_path: str, store: LeagueStore, checkpoint: str,
    once: bool = True, interval: str = "1 hour", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert divisions from search responses as they land; older payloads never win."""
    def handle(batch: DataFrame, _epoch: int) -> None:
        L.load_divisions(store, batch)

    return _start(payload_stream(spark, payloads_path, max_files_per_trigger), handle, checkpoint, once, interval)


def stream_extract(
    spark: SparkSession, pages_path: str, store: LeagueStore, extract_path: str, checkpoint: str,
    once: bool = True, interval: str = "15 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load pages as they land and replace the dashboard extract after every batch.

    The store keeps the overview, and each batch computes only what its polls
    change, also when pages come late or again.
    """
    def handle(batch: DataFrame, _epoch: int) -> None:
        L.load_standings(store, batch)
        X.write_extract(X.standings_extract(refresh_overview(store)), extract_path)

    return _start(payload_stream(spark, pages_path, max_files_per_trigger), handle, checkpoint, once, interval)


def poll_count_updates(pages: DataFrame) -> DataFrame:
    """Landed pages, decoded pages and entries per division and UTC hour of fetching."""
    p = P.page_entry_counts(pages)
    hour = F.make_timestamp_ntz(
        F.year("fetched_at"), F.month("fetched_at"), F.dayofmonth("fetched_at"),
        F.hour("fetched_at"), F.lit(0), F.lit(0),
    )
    p = p.select(P.last_path_segment(F.col("url")).alias("division"), hour.alias("window_start"), "_decoded", "_n_entries")
    return p.groupBy("division", "window_start").agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.sum("_decoded").cast("bigint").alias("n_decoded"),
        F.sum("_n_entries").cast("bigint").alias("n_entries"),
    )


def stream_poll_counts(
    spark: SparkSession, pages_path: str, store: LeagueStore, checkpoint: str,
    once: bool = True, interval: str = "5 minutes", max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-division, per-hour page counts current.

    Each batch is counted on its own and merged into the stored counts by key,
    so late pages add to their own hour and the state is the small counts table.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        if store.has_state_version("poll_counts", epoch + 1):
            return
        merged = (
            store.read_state("poll_counts").unionByName(poll_count_updates(batch))
            .groupBy("division", "window_start").agg(
                F.sum("n_pages").cast("bigint").alias("n_pages"),
                F.sum("n_decoded").cast("bigint").alias("n_decoded"),
                F.sum("n_entries").cast("bigint").alias("n_entries"),
            )
        )
        store.replace_state("poll_counts", merged.checkpoint(), version=epoch + 1)

    return _start(payload_stream(spark, pages_path, max_files_per_trigger), handle, checkpoint, once, interval)
