"""League analytics on Spark.

Builds clean tables from landed leaderboard snapshots and match archives and
derives score changes over time, player downtime, each player's view of their
games, win streaks, game durations, gap repairs, data-quality reports and
dashboard extracts.  Every operator takes and returns Spark DataFrames; only
the store, plan and streaming modules read or write files.
"""

__all__ = ["session", "schemas", "functions", "sources", "operators", "plans", "streaming"]
