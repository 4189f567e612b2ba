"""Reading test tables with DuckDB and comparing rows without regard to order."""

from __future__ import annotations

TABLES = ["division", "division_stats", "games", "opening", "division_payloads", "standings_pages", "game_archives"]


def duck(folder: str):
    """A DuckDB connection with the tables of ``folder`` as views named after them."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows(df_rows, digits: int = 6) -> list:
    """Rows as sortable tuples, floats rounded and lists made hashable."""

    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, list):
            return tuple(v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in df_rows), key=repr)
