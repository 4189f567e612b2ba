"""Running sums and previous values that spread one long group over many tasks.

A window partitioned by a key puts every row of one key value in one task, and
a single group can be huge: NULL names form one group, and a bot can play
without end.  Here a group is cut into chunks along its order, each chunk is
windowed on its own, and what earlier chunks carry over is joined back from one
row per chunk.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _match(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    return left.join(renamed, _match(keys), how).drop(*[f"_right_{k}" for k in keys])


def chunked_running_sum(
    df: DataFrame, keys: list[str], chunk: str, order: list[str], value: Column, out: str, ties_share: bool = False
) -> DataFrame:
    """Running sum of ``value`` per ``keys`` in ``order``, split by the ordered ``chunk`` column.

    Each chunk sums locally; the totals of earlier chunks (one row per chunk)
    are added with a join.  ``chunk`` must never decrease along ``order``.
    With ``ties_share`` rows equal in ``order`` get the same sum, as in a
    default window frame; ties then must fall in one chunk.
    """
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    frame = w if ties_share else w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v = F.coalesce(value, F.lit(0))
    df = df.withColumns({"_v": v}).withColumn("_local", F.sum("_v").over(frame))
    totals = df.groupBy(*keys, chunk).agg(F.sum("_v").alias("_total"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, chunk, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    df = null_safe_join(df, totals, keys + [chunk])
    return df.withColumn(out, F.col("_base") + F.col("_local")).drop("_v", "_local", "_base")


def chunked_previous(
    df: DataFrame, keys: list[str], chunk: str, order: list[str], value: str, out: str
) -> DataFrame:
    """``value`` of the previous row per ``keys`` in ``order``, split by the ordered ``chunk`` column.

    The first row of a chunk takes the last value of the nearest earlier chunk,
    found over one row per chunk.
    """
    w = Window.partitionBy(*keys, chunk).orderBy(*order)
    df = df.withColumns({"_prev_local": F.lag(value).over(w), "_pos": F.row_number().over(w)})
    # The greatest value is also the last one where it leads the order, and Spark can hash-aggregate it.
    last = F.max(value) if value == order[0] else F.max_by(value, F.struct(*order))
    lasts = df.groupBy(*keys, chunk).agg(last.alias("_last"))
    prior = Window.partitionBy(*keys).orderBy(chunk)
    lasts = lasts.select(*keys, chunk, F.lag("_last").over(prior).alias("_prev_chunk"))
    df = null_safe_join(df, lasts, keys + [chunk])
    prev = F.when(F.col("_pos") == 1, F.col("_prev_chunk")).otherwise(F.col("_prev_local"))
    return df.withColumn(out, prev).drop("_prev_local", "_pos", "_prev_chunk")
