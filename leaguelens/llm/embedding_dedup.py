"""Near-duplicate embeddings: spherical k-means cells and blocked cosine products.

Centres are trained on a bounded sample and every vector is assigned to its
closest one, its home.  A vector also visits each cell whose centre is almost as
close, so partners on the other side of a cell border still meet.  Inside a cell
home vectors are multiplied with homes and visitors in blocks of bounded size.
Each block returns link counts and a spanning forest of its links, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.components import connected_components
from leaguelens.llm.storage import materialize

# Rows the centres are trained on, at most; vectors for each cell, on average; cells, at most.
TRAINING_ROWS, CELL_ROWS, MAX_CELLS = 16_384, 400, 1024
# Linked vectors differ towards a centre by about sin(link angle) / sqrt(dimensions).  A vector
# visits cells whose centre is at most this many times as much less similar than its home's.
VISIT_SPREADS = 4
# Rows of either side of one block.
BLOCK_ROWS = 2048

_ASSIGNED = "vec_id long, label string, weight long, vector binary, cell int, home int, visits binary"


def unit_rows(column: pa.Array) -> np.ndarray:
    """Float lists of one length as unit rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    # Scaled by a power of two first, which is exact, so no square is too large or small.
    x = np.ldexp(x, -np.frexp(np.abs(x).max(axis=1, keepdims=True))[1])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 12, seed: int = 0) -> np.ndarray:
    """Unit centres of at most ``cells`` groups of the unit rows ``x``."""
    centres = x[np.random.default_rng(seed).permutation(len(x))[:cells]].copy()
    for _ in range(rounds):
        home = (x @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, home, x)
        length = np.linalg.norm(total, axis=1)
        centres = np.where(length[:, None] > 0, total / np.maximum(length, 1e-300)[:, None], centres)
    return centres


def _train(vectors: DataFrame, dimensions: int) -> np.ndarray:
    rows = vectors.filter(F.size("embedding") == dimensions)
    cells = int(min(MAX_CELLS, max(1, rows.count() // CELL_ROWS)))
    if cells == 1:
        return np.eye(1, dimensions)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).select("embedding").toArrow()
    return spherical_kmeans(unit_rows(sample.column("embedding")), cells)


def cells_of(near: np.ndarray, dimensions: int, threshold: float, exact: bool) -> np.ndarray:
    """Which cells each vector belongs to, from its cosines with all centres.

    Of two linked vectors, let the first be no farther from its home's centre than
    the second from its own.  The first one's centre is then at most one link angle
    farther from the second than the second's own, so visiting all cells within
    that angle (``exact``) loses no link.
    """
    if exact:
        angle = np.arccos(np.clip(near, -1, 1))
        return angle <= angle.min(axis=1, keepdims=True) + np.arccos(threshold) + 1e-7
    return near >= near.max(axis=1, keepdims=True) - VISIT_SPREADS * np.sqrt((1 - threshold**2) / dimensions)


def _assign(vectors: DataFrame, centres: np.ndarray, threshold: float, exact: bool) -> DataFrame:
    """One row for each vector and cell it belongs to; ``visits`` is the bit set of its cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                x = unit_rows(part.column("embedding"))
                near = x @ centres.T
                home = near.argmax(axis=1)
                visits = cells_of(near, x.shape[1], threshold, exact)
                row, cell = np.nonzero(visits)
                of = pa.array(row)
                bits = np.packbits(visits, axis=1)
                yield pa.RecordBatch.from_arrays([
                    *(part.column(c).take(of) for c in ("vec_id", "label", "weight")),
                    pa.array([r.tobytes() for r in x], pa.binary()).take(of), pa.array(cell.astype(np.int32)),
                    pa.array(home[row].astype(np.int32)), pa.array([r.tobytes() for r in bits], pa.binary()).take(of),
                ], names=["vec_id", "label", "weight", "vector", "cell", "home", "visits"])

    return vectors.select("vec_id", "label", "weight", "embedding").mapInArrow(run, _ASSIGNED)


def _link(table: pa.Table, threshold: float) -> pa.Table:
    """Links of one block: a count for each vector and the links that connect them."""
    ids, weight, home, cell = (table.column(c).to_numpy() for c in ("vec_id", "weight", "home", "cell"))
    x, visits = (np.frombuffer(b"".join(table.column(c).to_pylist()), t).reshape(len(ids), -1) for c, t in (("vector", np.float64), ("visits", np.uint8)))
    host, guest = (np.flatnonzero(table.column(c).to_numpy(zero_copy_only=False)) for c in ("hosts", "guests"))
    counts, leader = np.zeros(len(ids), np.int64), np.arange(len(ids))
    edges = []
    here = int(cell[0])
    for at in range(0, len(host), 256):
        rows = host[at : at + 256]
        i, j = np.nonzero(x[rows] @ x[guest].T >= threshold)
        i, j = rows[i], guest[j]
        # Of two homes in this cell, the smaller id counts.  A pair from two homes
        # that meets in both is counted in the smaller one.
        both = (visits[i, home[j] >> 3] >> (7 - (home[j] & 7))) & 1
        mine = np.where(home[j] == here, ids[i] < ids[j], (both == 0) | (here < home[j]))
        i, j = i[mine], j[mine]
        np.add.at(counts, i, weight[j])
        np.add.at(counts, j, weight[i])
        for a, b in np.unique(np.stack([leader[i], leader[j]], axis=1), axis=0):
            a, b = _root(leader, a), _root(leader, b)
            if a != b:
                leader[max(a, b)] = min(a, b)
                edges.append((ids[a], ids[b]))
        while len(i) and (leader[leader] != leader).any():
            leader = leader[leader]
    found = np.flatnonzero(counts)
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({
        "vec_id": np.concatenate([ids[found], a]), "n": np.concatenate([counts[found], np.zeros(len(a), np.int64)]),
        "other": pa.array(np.concatenate([np.zeros(len(found), np.int64), b]), mask=np.arange(len(found) + len(a)) < len(found)),
    })


def _root(leader: np.ndarray, x: int) -> int:
    while leader[x] != x:
        x = leader[x]
    return int(x)


def near_duplicates(vectors: DataFrame, threshold: float = 0.93, exact: bool = False) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors``.

    Two vectors with the same label, not null, and the same length are linked
    when their cosine reaches ``threshold``, in double precision.
    ``component_id`` is the smallest id reachable over links and ``kept`` marks
    the vector that carries it.  A rare link across cell borders can be missed;
    with ``exact`` none is, at the cost of comparing many more vectors.  Only columns ``vec_id``, ``embedding`` and
    ``label`` are read.  Vectors that are null, empty, all zero or hold a null or
    non-finite component, and rows without an id, link with nothing and are
    kept; rows that repeat an id get the same answer each.  Vectors with equal
    components are merged first and counted by weight.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
    usable = usable.withColumn("embedding", F.transform("embedding", lambda v: v + F.lit(0.0))).dropDuplicates(["vec_id"])
    usable = materialize(usable.withColumns({"k1": F.xxhash64("label", "embedding"), "k2": F.hash("embedding", "label")}), "vectors")
    classes = usable.groupBy("k1", "k2").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
    classes = materialize(classes, "vectors")
    distinct = usable.join(classes.withColumnRenamed("first_id", "vec_id").drop("k1", "k2"), "vec_id")

    parts = []
    for (dimensions,) in usable.select(F.size("embedding")).distinct().collect():
        own = distinct.filter(F.size("embedding") == dimensions)
        parts.append(_links(own, _train(usable, dimensions), threshold, exact).withColumn("dimensions", F.lit(dimensions)))
    answer = rows.select("vec_id")
    if not parts:
        return answer.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = materialize(found, "vectors")
    linked = connected_components(found.filter("other IS NOT NULL"), "vec_id", "other")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    classes = classes.join(counts, classes.first_id == counts.vec_id, "left").drop("vec_id")
    classes = classes.join(linked, F.col("first_id") == F.col("id"), "left")
    classes = classes.select(
        "k1", "k2", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    members = usable.select("vec_id", "k1", "k2").join(classes, ["k1", "k2"]).drop("k1", "k2")
    answer = answer.join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return answer.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _links(distinct: DataFrame, centres: np.ndarray, threshold: float, exact: bool) -> DataFrame:
    """Link counts and connecting links of all cells, each cut into blocks of bounded size."""
    placed = materialize(_assign(distinct, centres, threshold, exact), "vectors")
    at_home = F.col("cell") == F.col("home")
    sizes = placed.groupBy("label", "cell").agg(F.count_if(at_home).alias("homes"), F.count("*").alias("all"))
    sizes = sizes.select("label", "cell", F.ceil(F.col("homes") / BLOCK_ROWS).alias("n_hosts"), F.ceil(F.col("all") / BLOCK_ROWS).alias("n_guests"))
    placed = placed.join(sizes.filter("n_hosts > 0"), ["label", "cell"])
    placed = placed.withColumns({"host": F.expr("pmod(xxhash64(vec_id), n_hosts)"), "guest": F.expr("pmod(hash(vec_id), n_guests)")})
    # A home row stands in its host block against every guest block, and every row
    # is a guest of each host block; one copy may be both.
    blocks = F.array_distinct(F.concat(
        F.when(at_home, F.transform(F.sequence(F.lit(0), F.col("n_guests") - 1), lambda g: F.struct(F.col("host").alias("h"), g.cast("long").alias("g")))).otherwise(F.array()),
        F.transform(F.sequence(F.lit(0), F.col("n_hosts") - 1), lambda h: F.struct(h.cast("long").alias("h"), F.col("guest").cast("long").alias("g"))),
    ))
    placed = placed.withColumn("block", F.explode(blocks)).select(
        "label", "vec_id", "weight", "vector", "cell", "home", "visits", "block.h", "block.g",
        (at_home & (F.col("host") == F.col("block.h"))).alias("hosts"), (F.col("guest") == F.col("block.g")).alias("guests"))
    return placed.groupBy("label", "cell", "h", "g").applyInArrow(lambda table: _link(table, threshold), "vec_id long, n long, other long")
