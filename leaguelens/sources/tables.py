"""Reading the league tables and keeping a writable store of them.

``LeagueTables`` reads the tables of one folder, each ``{folder}/{name}.parquet``,
with the declared schemas, so that a scan never infers types and Catalyst can
prune columns and push filters into the Parquet reader.

``LeagueStore`` is the writable side: appended polls and games, and new
versions of the division table, live under a root folder.  A store can start
from a read-only seed folder; reading a table then gives the seed rows plus
everything appended since.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens import schemas
from leaguelens.sources.files import list_children, path_exists
from leaguelens.sources.monthly import MonthlyTable


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet at ``path`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(path)


def read_opening_csv(spark: SparkSession, path: str) -> DataFrame:
    """The opening lookup from a CSV seed: a header line, then quoted ``code,name`` rows.

    Names are read exactly as written (quotes removed, commas and apostrophes
    kept, no trimming); CRLF line ends are accepted.
    """
    return (
        spark.read.schema(schemas.OPENING)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


class LeagueTables:
    """The tables of one folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), name)

    @cached_property
    def division(self) -> DataFrame:
        return self.read("division")

    @cached_property
    def division_stats(self) -> DataFrame:
        return self.read("division_stats")

    @cached_property
    def games(self) -> DataFrame:
        return self.read("games")

    @cached_property
    def opening(self) -> DataFrame:
        return self.read("opening")

    @cached_property
    def division_payloads(self) -> DataFrame:
        return self.read("division_payloads")

    @cached_property
    def standings_pages(self) -> DataFrame:
        return self.read("standings_pages")

    @cached_property
    def game_archives(self) -> DataFrame:
        return self.read("game_archives")


def first_games(candidates: DataFrame) -> DataFrame:
    """One row per game id: the earliest fetch, then the smallest name, then division."""
    fields = [c for c in candidates.columns if c != "id"]
    best = F.min_by(F.struct(*fields), F.struct("fetched_at", "username", "division"))
    return candidates.groupBy("id").agg(best.alias("_g")).select("id", "_g.*")


class LeagueStore:
    """Writable league tables under ``root``, optionally on top of a read-only ``seed`` folder.

    Append-only tables (``division_stats``, ``games``) are the seed table plus
    what was loaded since, parted by UTC month.  ``compact`` takes the seed in
    too and merges what was loaded, month by month.  The division table is
    replaced as a whole: each upsert writes ``{root}/division.versions/v{n}``
    and readers take the highest version, falling back to the seed.
    """

    # Append-only tables and the column that tells a row's month.
    APPEND_ONLY = {"division_stats": "ts", "games": "end_time"}

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed.rstrip("/") if seed else None

    def _seed_path(self, name: str) -> str | None:
        if self.seed is None:
            return None
        p = f"{self.seed}/{name}.parquet"
        return p if path_exists(self.spark, p) else None

    def _versions(self, name: str) -> list[int]:
        names = list_children(self.spark, f"{self.root}/{name}.versions")
        return sorted(int(n[1:]) for n in names if n.startswith("v") and n[1:].isdigit())

    def monthly(self, name: str) -> MonthlyTable:
        """What this store holds of an append-only table, parted by month."""
        fields = schemas.TABLES[name].fields
        if name == "games":
            fields = [*fields, T.StructField("fetched_at", T.TimestampNTZType())]
        return MonthlyTable(self.spark, f"{self.root}/{name}", T.StructType(fields), self.APPEND_ONLY[name])

    def read(self, name: str, first: dt.datetime | None = None, last: dt.datetime | None = None) -> DataFrame:
        """Current content of table ``name``; of an append-only one, on request only the months from ``first`` to ``last``."""
        if name in self.APPEND_ONLY:
            return self.read_seed(name, first, last).unionByName(self.read_appended(name, first, last))
        versions = self._versions(name)
        if versions:
            return read_table(self.spark, f"{self.root}/{name}.versions/v{versions[-1]:06d}", name)
        path = self._seed_path(name)
        if path is None and name != "division":
            raise FileNotFoundError(f"table {name} is in neither the store nor its seed")
        return self.read_seed(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table; they count once the whole write is done."""
        if name not in self.APPEND_ONLY:
            raise ValueError(f"{name} is not append-only")
        self.monthly(name).write(df, "loaded")

    def read_seed(self, name: str, first: dt.datetime | None = None, last: dt.datetime | None = None) -> DataFrame:
        """Table ``name`` as it was before this store; empty without a seed."""
        schema = schemas.TABLES[name]
        if name in self.APPEND_ONLY:
            table = self.monthly(name)
            taken_in = [p for p in table.between(first, last) if p.origin == "seed"]
            if taken_in or any(p.origin == "seed" for p in table.pieces()):
                return table.read(taken_in).select(*schema.fieldNames())
        path = self._seed_path(name)
        if path is None:
            return self.spark.createDataFrame([], schema)
        rows = read_table(self.spark, path, name)
        # Whole months, as above; the reader skips row groups outside them.
        time = F.col(self.APPEND_ONLY[name]) if name in self.APPEND_ONLY else None
        if first is not None:
            rows = rows.filter(time.isNull() | (time >= F.lit(f"{first:%Y-%m}-01").cast("timestamp_ntz")))
        if last is not None:
            end = (last.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
            rows = rows.filter(time.isNull() | (time < F.lit(f"{end:%Y-%m-%d}").cast("timestamp_ntz")))
        return rows

    def read_game_log(self, first: dt.datetime | None = None, last: dt.datetime | None = None) -> DataFrame:
        """Every game row loaded into this store, with the fetch time of its archive.

        A better candidate for a stored game is appended, not written over it, and
        readers take the best row of each id.
        """
        table = self.monthly("games")
        return table.read(p for p in table.between(first, last) if p.origin == "loaded")

    def read_appended(self, name: str, first: dt.datetime | None = None, last: dt.datetime | None = None) -> DataFrame:
        """Only the rows loaded into this store, without the seed rows.

        Games of months that were loaded in one go, or merged, are read as they are.
        """
        table = self.monthly(name)
        loaded = [p for p in table.between(first, last) if p.origin == "loaded"]
        months = [p.month for p in loaded]
        single = [p for p in loaded if name != "games" or months.count(p.month) == 1]
        rows = table.read(single)
        if len(single) < len(loaded):
            rows = rows.unionByName(first_games(table.read(p for p in loaded if months.count(p.month) > 1)).select(*rows.columns))
        return rows.select(*schemas.TABLES[name].fieldNames())

    def merge_loads(self, name: str) -> None:
        """Write each month that several loads added to as one piece, with one row for each game."""
        self.monthly(name).fold("loaded", first_games if name == "games" else lambda rows: rows)

    def files(self, name: str) -> list[tuple[str, str | None]]:
        """Folders that hold table ``name`` now, each with an SQL condition on its rows; for games, after ``merge_loads``."""
        seed = self._seed_path(name)
        if name not in self.APPEND_ONLY:
            versions = self._versions(name)
            return [(f"{self.root}/{name}.versions/v{versions[-1]:06d}" if versions else seed, None)]
        table = self.monthly(name)
        taken_in = any(p.origin == "seed" for p in table.pieces())
        found = [] if taken_in or seed is None else [(seed, None)]
        return found + [(table.root, c) for c in [table.condition()] if c]

    def compact(self, name: str) -> DataFrame:
        """Keep an append-only table by month only, each month's loads merged; return what each month holds.

        A month is written again only if it was loaded into more than once since.
        ``month, n_rows, first_time, last_time``.
        """
        table = self.monthly(name)
        if all(p.origin != "seed" for p in table.pieces()):
            seed = self.read_seed(name)
            missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema.fields if f.name not in seed.columns]
            table.write(seed.select("*", *missing), "seed")
        self.merge_loads(name)
        pieces = self.spark.createDataFrame([(p.month, p.n_rows, p.first_time, p.last_time) for p in table.pieces()], "month date, n bigint, first timestamp_ntz, last timestamp_ntz")
        return pieces.groupBy("month").agg(F.sum("n").alias("n_rows"), F.min("first").alias("first_time"), F.max("last").alias("last_time"))

    def replace(self, name: str, df: DataFrame) -> int:
        """Write a new version of a replaced table and return its number."""
        versions = self._versions(name)
        n = (versions[-1] + 1) if versions else 1
        df.select(*schemas.TABLES[name].fieldNames()).write.mode("errorifexists").parquet(
            f"{self.root}/{name}.versions/v{n:06d}"
        )
        return n

    # Bookkeeping tables that only the store's writers read.
    STATE_SCHEMAS = {
        "division_winners": (
            "id string, level string, description string, start_time timestamp_ntz, "
            "end_time timestamp_ntz, is_active boolean, fetched_at timestamp_ntz, body string"
        ),
        "next_id": "next_id bigint",
        "requested_players": "id string, username string, fetched_at timestamp_ntz",
        "response_files": "file string",
        "overview_progress": "division string, first_poll timestamp_ntz, last_poll timestamp_ntz, through bigint",
        "poll_counts": (
            "division string, window_start timestamp_ntz, n_pages bigint, n_decoded bigint, n_entries bigint"
        ),
    }

    def read_state(self, name: str) -> DataFrame:
        schema = self.STATE_SCHEMAS[name]
        versions = self._versions(name)
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}.versions/v{versions[-1]:06d}")

    def replace_state(self, name: str, df: DataFrame, version: int | None = None) -> None:
        """Write a new version of a bookkeeping table; a given ``version`` makes replays no-ops."""
        versions = self._versions(name)
        if version is not None and version in versions:
            return
        n = version if version is not None else ((versions[-1] + 1) if versions else 1)
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}.versions/v{n:06d}")

    def has_state_version(self, name: str, version: int) -> bool:
        return version in self._versions(name)

    def quarantine(self, rejects: DataFrame) -> None:
        """Keep undecodable payload rows (``kind, url, fetched_at``) for inspection, each once however often it is loaded."""
        known = self.rejects().toDF("_kind", "_url", "_at")
        same = F.col("kind").eqNullSafe(F.col("_kind")) & F.col("url").eqNullSafe(F.col("_url")) & F.col("fetched_at").eqNullSafe(F.col("_at"))
        rejects = rejects.join(known, same, "left_anti")
        rejects.write.mode("append").parquet(f"{self.root}/payload_rejects.parquet")

    def rejects(self) -> DataFrame:
        p = f"{self.root}/payload_rejects.parquet"
        schema = "kind string, url string, fetched_at timestamp_ntz"
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(p)
