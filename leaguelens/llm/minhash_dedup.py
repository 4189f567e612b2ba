"""Near-duplicate documents by MinHash with tensored band keys.

Every document gets ``2 * HALVES`` small collections of ``DEPTH`` minhashes.
Combining each collection of the first half with each of the second gives
``HALVES ** 2`` table keys from ``2 * HALVES * DEPTH`` minhashes, about the
square root of what independent tables would compute.  Two documents with a
similarity of 0.8 share a key with probability 0.9994.

Documents sharing a key are chained, chains whose sketches clearly differ are
cut, and what stays together is compared on full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.components import connected_components
from leaguelens.llm.shingles import mix, shingle_sets
from leaguelens.llm.storage import materialize

HALVES, DEPTH = 8, 2
MINHASHES = 2 * HALVES * DEPTH
# Of the minhashes, how many must agree for a chained pair to stay together: at a
# similarity of 0.8 one pair in ten thousand falls below.
SKETCH_AGREES = 17
# Shingles that one comparing task holds.
GROUP_SHINGLES = 1_500_000
# Id buckets that tell tasks which texts are compared, at most 8 MB of numbers.
ID_BUCKETS = 1 << 21
# Copies of one set that one task joins, and the buckets that tell which sets have more.
COPIES, COPY_BUCKETS = 1000, 1 << 18

_SIGNATURE = "own_id long, doc_id long, n_shingles long, set_a long, set_b long, first array<long>, second array<long>, sketch binary"


def signature(texts: pa.Array, shingle_words: int) -> dict[str, pa.Array]:
    """Set size, set identity, minhash collections and sketch of each text."""
    seeds = mix(np.arange(1, MINHASHES + 1, dtype=np.uint64))
    sets = shingle_sets(texts, shingle_words)
    sizes = np.array([len(s) for s in sets], np.int64)
    full = np.flatnonzero(sizes)
    low = np.zeros((len(sets), MINHASHES), np.uint64)
    ids = np.zeros((len(sets), 2), np.uint64)
    if len(full):
        flat = np.concatenate([sets[i] for i in full])
        at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        for k, seed in enumerate(seeds):
            low[full, k] = np.minimum.reduceat((flat ^ seed) * (seed | np.uint64(1)), at)
        ids[full, 0] = np.add.reduceat(flat, at)
        ids[full, 1] = np.add.reduceat(mix(flat ^ seeds[0]), at)
    parts = mix(low[:, 0::DEPTH])
    for k in range(1, DEPTH):
        parts = mix(parts * np.uint64(31) + low[:, k::DEPTH])
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(p.reshape(-1).view(np.int64)), HALVES).cast(pa.list_(pa.int64()))
             for p in (np.ascontiguousarray(parts[:, :HALVES]), np.ascontiguousarray(parts[:, HALVES:]))]
    sketch = (mix(low) >> np.uint64(56)).astype(np.uint8)
    return {
        "n_shingles": pa.array(sizes), "set_a": pa.array(ids[:, 0].view(np.int64)), "set_b": pa.array(ids[:, 1].view(np.int64)),
        "first": lists[0], "second": lists[1], "sketch": pa.array([row.tobytes() for row in sketch], pa.binary()),
    }


def _signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                columns = {c: part.column(c) for c in ("own_id", "doc_id")} | signature(part.column("text"), shingle_words)
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.select("own_id", "doc_id", "text").mapInArrow(run, _SIGNATURE)


def _chained(distinct: DataFrame) -> DataFrame:
    """Pairs of neighbours in the key tables whose sketches agree enough."""
    keyed = distinct.select("doc_id", F.posexplode("first").alias("i", "x"), "second")
    keyed = keyed.select("doc_id", "i", "x", F.posexplode("second").alias("j", "y"))
    keyed = keyed.select("doc_id", F.xxhash64("i", "j", "x", "y").alias("key"))
    # Each key has its own order, so a document meets other neighbours in every table.
    order = Window.partitionBy("key").orderBy(F.xxhash64("key", "doc_id"), "doc_id")
    pairs = keyed.select(F.col("doc_id").alias("a"), F.lag("doc_id").over(order).alias("b")).filter("b IS NOT NULL")
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    sketches = distinct.select(F.col("doc_id").alias("a"), F.col("sketch").alias("of_a"))
    pairs = pairs.join(sketches, "a").join(sketches.toDF("b", "of_b"), "b")

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, MINHASHES) for c in ("of_a", "of_b"))
            yield batch.select(["a", "b"]).filter(pa.array((x == y).sum(axis=1) >= SKETCH_AGREES))

    return pairs.select("a", "b", "of_a", "of_b").mapInArrow(alike, "a long, b long")


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links between ``sets``, as pairs of positions.

    Two sets are linked when ``100 * |both| >= percent * |either|``.  Shared
    shingles are counted through posting lists, so sets with nothing in common
    cost nothing.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_code = np.argsort(codes, kind="stable")
    posting, ends = owner[by_code], np.cumsum(np.bincount(codes, minlength=len(values)))
    parent = np.arange(len(sets))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    forest, at = [], 0
    frequency = np.diff(ends, prepend=0)
    for i, size in enumerate(sizes):
        mine = codes[at : at + size]
        at += size
        mine = mine[frequency[mine] > 1]
        if not len(mine):
            continue
        lengths = frequency[mine]
        skipped = np.repeat(ends[mine] - np.cumsum(lengths), lengths)
        met = posting[skipped + np.arange(len(skipped))]
        if len(met) > len(sets):
            shared = np.bincount(met, minlength=len(sets))
            others = np.flatnonzero(shared)
            shared = shared[others]
        else:
            others, shared = np.unique(met, return_counts=True)
        linked = others[(others < i) & (100 * shared >= percent * (size + sizes[others] - shared))]
        for r in np.unique(parent[linked]):
            r, own = root(r), root(i)
            if r != own:
                parent[own] = r
                forest.append((i, int(r)))
        parent[linked] = parent[i] = root(i)
    return forest


def _compare(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Verified links inside each group ``(part, p, q)`` of documents, a spanning forest of each."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        pairs = np.array(links_within(shingle_sets(table.column("text"), shingle_words), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return texts.groupBy("part", "p", "q").applyInArrow(run, "a long, b long")


def _own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``own_id``: the ``doc_id``, or another number where a different text has that id already."""
    same = F.xxhash64("text")
    shared = docs.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("shared_id")).agg(F.min(same).alias("first_text"), F.max(same).alias("last_text"))
    shared = materialize(shared.filter("first_text != last_text").drop("last_text"), "minhash")
    # The upper quarter of all numbers, so ids that were given come first.
    other = F.xxhash64("doc_id", same).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    docs = docs.join(shared, F.col("doc_id") == F.col("shared_id"), "left")
    return docs.withColumn("own_id", F.when(F.col("first_text") != same, other).otherwise(F.col("doc_id"))).drop("shared_id", "first_text")


def _merge_copies(filled: DataFrame) -> DataFrame:
    """``(own_id, first_id)``: the smallest id with the same set, for every id.

    Sets with many copies are joined in slices, so no task gets all copies of one.
    """
    classes = materialize(filled.groupBy("set_a", "set_b").agg(F.min("own_id").alias("first_id"), F.count("*").alias("n")), "minhash")
    bucket = F.pmod("set_a", F.lit(COPY_BUCKETS)).cast("int")
    # One row for each bucket at most, however many sets there are.
    large = classes.filter(F.col("n") > COPIES).groupBy(bucket.alias("bucket")).agg(F.ceil(F.max("n") / COPIES).alias("slices"))

    def sliced(rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(large), bucket == F.col("bucket"), "left").withColumn("slices", F.coalesce("slices", F.lit(1)))

    rows = sliced(filled.select("own_id", "set_a", "set_b")).withColumn("slice", F.pmod(F.xxhash64("own_id"), "slices"))
    heads = sliced(classes).withColumn("slice", F.explode(F.expr("sequence(0L, slices - 1)")))
    return rows.join(heads.select("set_a", "set_b", "slice", "first_id"), ["set_a", "set_b", "slice"]).select("own_id", "first_id").distinct()


def _components(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``(own_id, doc_id, n_shingles, component)`` for each row of ``docs``; ``component`` is the smallest ``own_id`` reachable."""
    signed = materialize(_signatures(docs, shingle_words), "minhash")
    filled = signed.filter("n_shingles > 0 AND own_id IS NOT NULL")
    members = materialize(_merge_copies(filled), "minhash")
    heads = members.filter("own_id = first_id").select("own_id")
    distinct = filled.join(heads, "own_id", "left_semi").dropDuplicates(["own_id"]).drop("doc_id").withColumnRenamed("own_id", "doc_id")

    near = connected_components(_chained(distinct))
    near = near.unionByName(near.select(F.col("component").alias("id"), "component")).distinct()
    near = near.join(distinct.select(F.col("doc_id").alias("id"), "n_shingles"), "id")
    near = materialize(near, "minhash")
    weights = near.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    weights = weights.withColumn("blocks", F.ceil(F.col("weight") / F.lit(GROUP_SHINGLES / 2)))
    packs = weights.filter("blocks <= 2").agg(F.sum("weight")).first()[0] or 0
    packs = int(2 * packs // GROUP_SHINGLES + 1)
    # Components that fit one task are packed together; larger ones are cut into
    # blocks, and every two blocks meet in one task.
    near = near.join(weights, "component").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    small = near.filter("blocks <= 2").select("id", F.lit(None).cast("long").alias("part"), F.expr(f"pmod(xxhash64(component), {packs})").alias("p"), F.lit(0).cast("long").alias("q"))
    large = near.filter("blocks > 2").withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).filter("other != block")
    large = large.select("id", F.col("component").alias("part"), F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q"))
    # Texts without a partner are dropped before the shuffle: a bounded set of id
    # buckets goes to every task, and only texts in those buckets are sent on.
    bucket = lambda key: F.pmod(F.xxhash64(key), F.lit(ID_BUCKETS)).cast("int")
    needed = near.select(bucket(F.col("id")).alias("bucket")).distinct()
    texts = docs.select(F.col("own_id").alias("doc_id"), "text")
    texts = texts.join(F.broadcast(needed), bucket(F.col("doc_id")) == F.col("bucket"), "left_semi")
    texts = texts.join(small.unionByName(large), F.col("doc_id") == F.col("id")).drop("id")
    linked = connected_components(_compare(texts, shingle_words, percent))

    found = members.join(linked, F.col("first_id") == F.col("id"), "left")
    found = found.select("own_id", F.coalesce("component", "first_id").alias("component"))
    answer = signed.select("own_id", "doc_id", "n_shingles").join(found, "own_id", "left")
    return answer.withColumn("component", F.coalesce("component", "own_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for each row of ``docs``.

    Documents are linked when their sets of distinct ``shingle_words``-word
    shingles have a Jaccard similarity of at least ``percent`` hundredths;
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    the document that carries it.  Only columns ``doc_id`` and ``text`` are
    read.  Null and blank texts have empty sets and link with nothing; rows
    without an id get a null component and are kept.  Repeated rows get the same
    answer each; different texts with one id are compared apart.  Equal sets are
    merged before any comparison, so exact copies cost one row.
    """
    owned = _own_ids(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    answer = _components(owned, shingle_words, percent)
    # A text that shares its id may have the smallest one of its component.
    shared = answer.filter("own_id != doc_id").groupBy(F.col("component").alias("of")).agg(F.min("doc_id").alias("least"))
    answer = answer.join(shared, F.col("component") == F.col("of"), "left").select("doc_id", "n_shingles", F.least("component", "least").alias("component_id"))
    return answer.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that ``near_duplicates`` does not keep, and without repeated rows.

    Different texts with the same id are different documents.  Rows without an id
    all stay, as do all columns, whatever their names.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.struct("*").alias("row"))
    owned = _own_ids(whole)
    kept = _components(owned.drop("row"), shingle_words, percent).filter("own_id = component").select("own_id").distinct()
    named = owned.join(kept, "own_id", "left_semi").dropDuplicates(["own_id"])
    return named.select("row.*").unionByName(docs.filter("doc_id IS NULL"))
