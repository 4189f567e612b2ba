"""Token counts of the documents in flat token files without an index.

A flat file is ids of fixed width, each document closed by an end id.  Files are
cut into blocks of equal size that tasks scan on their own; a document that
crosses blocks is stitched by a running sum over the blocks' summaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ids that one task step reads.
BLOCK_IDS = 4_000_000


def count_tokens(files: DataFrame, end_id: int, width: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """``(path, ordinal, start, n_tokens)`` for every document of ``files``, rows of ``(path, size)``.

    ``size`` is in bytes and ``width`` the bytes of one little-endian unsigned
    id.  ``ordinal`` counts documents in a file from 0, ``start`` is the first
    id's position and ``n_tokens`` leaves out the end id.  Ids after the last end
    id are a document of their own; an empty file has none, two end ids in a row
    enclose an empty one.  Files with a null path or size are skipped, repeated
    rows count once.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    ids = np.frombuffer(file.read_at(min(block_ids * width, row["size"] - row["at"] * width), row["at"] * width), f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + row["at"]
                total = row["size"] // width
                if row["at"] + block_ids >= total and (not len(ends) or ends[-1] != total - 1):
                    ends = np.append(ends, total)
                yield pa.RecordBatch.from_pylist([{"path": row["path"], "at": row["at"], "ends": ends}], schema=pa.schema([("path", pa.string()), ("at", pa.int64()), ("ends", pa.list_(pa.int64()))]))

    files = files.select("path", F.col("size").cast("long")).filter(f"path IS NOT NULL AND size >= {width}").distinct()
    blocks = files.withColumn("at", F.explode(F.expr(f"sequence(0L, size div {width} - 1, {block_ids}L)"))).repartition("path", "at")
    ends = blocks.mapInArrow(scan, "path string, at long, ends array<long>")
    earlier = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumns({
        "documents": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)), "open": F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier) + 1, F.lit(0))})
    spans = F.transform("ends", lambda e, i: F.struct((F.col("documents") + i).alias("ordinal"), F.when(i == 0, F.col("open")).otherwise(F.get("ends", i - 1) + 1).alias("start"), e.alias("end")))
    found = ends.select("path", F.explode(spans).alias("d"))
    return found.select("path", "d.ordinal", "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"))
