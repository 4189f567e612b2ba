"""Readers for stored tables and landed payloads, and the decoders of payloads."""

from leaguelens.sources.tables import LeagueStore, LeagueTables, read_table

__all__ = ["LeagueStore", "LeagueTables", "read_table"]
