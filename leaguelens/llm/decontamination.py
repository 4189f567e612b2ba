"""Benchmark decontamination on text templates.

Texts are canonicalised to templates: numbers, names and units after a number
become typed placeholders.  Windows of template words are joined by hash, so a
question whose figures or names were replaced still meets its original.  Such a
match counts only where most replaced values are consistent: one value becomes
one other throughout.  Windows of the plain words in lower case are joined too,
so exact copies are found in any case and however many numbers they hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.shingles import mix
from leaguelens.llm.storage import materialize, without

# Words of a window, how many of them are ordinary words at least where others may
# differ, and the fewest words of an item that is looked for inside sentences.
WINDOW, LITERALS, SHORTEST = 8, 4, 3
# Share of an item's windows that a document must hold, or else how many of its words in a row.
COVERAGE, RUN = 0.5, 13
# Share of replacements that must remain when every old value has one new value.
CONSISTENT = 0.5
# Slots of the filter that spares the shuffle of windows no benchmark has.
FILTER_BITS = 22

UNITS = frozenset(
    "mm cm m km in ft yd mi miles mile inches feet meters metres kilometers g kg mg t lb lbs oz pounds grams kilograms tons "
    "ml l liters litres gallons s sec min h hr hours minutes seconds days weeks months years percent dollars euros cents degrees kmh mph hz w kw v".split())

_WORD, _NUMBER, _NAME, _UNIT = range(4)
_PLACEHOLDERS = mix(np.arange(11, 15, dtype=np.uint64))


def _describe(word: str) -> tuple[str, int, bool]:
    """The word without outer marks in lower case, its kind, and whether it ends a sentence."""
    core = word.strip(".,;:!?\"'()[]{}*#&%$|<>-")
    digits = core.lstrip("$€£+-").replace(",", "").replace(".", "", 1).replace("/", "", 1)
    if digits.isdecimal():
        kind = _NUMBER
    elif core.lower() in UNITS:
        kind = _UNIT
    else:
        kind = _NAME if core[:1].isupper() and core[1:].islower() else _WORD
    return core.lower(), kind, word.rstrip("\"')").endswith((".", "!", "?", ":"))


def template(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template hashes, value hashes, slot marks and sentence starts of all words, and where each text starts.

    A capitalised word is a name unless it opens a sentence; a unit is a slot
    only after a number.
    """
    texts = pc.ascii_trim_whitespace(pc.fill_null(texts, ""))
    words = pc.ascii_split_whitespace(texts)
    starts = np.asarray(words.offsets).astype(np.int64) - words.offsets[0].as_py()
    coded = words.flatten().dictionary_encode()
    known = [_describe(w) for w in coded.dictionary.to_pylist()]
    at = np.asarray(coded.indices)
    real = np.array([bool(k[0]) for k in known], bool)[at] if len(at) else np.empty(0, bool)
    # Words of marks only are skipped, so inserted bars or bullets don't break a match.
    before = np.concatenate([[0], np.cumsum(real)])
    ends = np.array([k[2] for k in known], bool)[at] if len(at) else real
    opens = np.concatenate([[True], ends[:-1]]) if len(at) else real
    opens[starts[:-1][starts[:-1] < len(at)]] = True
    at, opens, starts = at[real], opens[real], before[starts]
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool), opens, starts
    values = pd.util.hash_array(np.array([k[0] for k in known], object), categorize=False)[at]
    kind = np.array([k[1] for k in known], np.int8)[at]
    after_number = np.concatenate([[False], kind[:-1] == _NUMBER])
    slot = (kind == _NUMBER) | ((kind == _NAME) & ~opens) | ((kind == _UNIT) & after_number)
    return np.where(slot, _PLACEHOLDERS[kind], values), values, slot, opens, starts


def windows(words: tuple[np.ndarray, ...], size: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> dict[str, pa.Array]:
    """Windows of ``size`` words of a ``template``: row of the text, position, hash, slot values, and whether values may differ.

    Every window comes with its plain words and no slots, and once more as a
    template if it has slots and enough ordinary words.  Hashes not ``wanted``
    are left out.
    """
    hashes, values, slot, opens, starts = words
    n = max(0, len(hashes) - size + 1)
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    inside = owner[:n] == owner[size - 1 :]
    if size < SHORTEST:
        # One or two words are a copy only where they are a whole sentence.
        closes = np.append(opens, True)
        closes[starts] = True
        inside &= opens[:n] & closes[size:]
    slots = np.concatenate([[0], np.cumsum(slot)])
    slots = slots[size:] - slots[:n] if n else slots[:0]
    loose = slots <= size - min(LITERALS, size)
    found, rolled = [], []
    for seed, parts, chosen in ((size, values, inside), (size + WINDOW, hashes, inside & loose & (slots > 0))):
        hashed = np.full(n, seed, np.uint64)
        for k in range(size):
            hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + parts[k : k + n]
        hashed = mix(hashed)
        if wanted is not None:
            chosen = chosen & wanted(hashed)
        found.append(np.flatnonzero(chosen))
        rolled.append(hashed[found[-1]])
    held = [[]] * len(found[0]) + [values[i : i + size][slot[i : i + size]].view(np.int64) for i in found[1]]
    at = np.concatenate(found)
    return {
        "row": pa.array(owner[at]), "pos": pa.array(at - starts[owner[at]]), "hash": pa.array(np.concatenate(rolled).view(np.int64)),
        "slots": pa.array(held, pa.list_(pa.int64())), "loose": pa.array(loose[at]),
    }


def _scan(rows: DataFrame, key: str, sizes: list[int], wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                words = template(part.column("text"))
                for size in sizes:
                    found = windows(words, size, wanted)
                    ids = part.column(key).take(found.pop("row"))
                    yield pa.RecordBatch.from_arrays([ids, pa.array([size] * len(ids), pa.int32()), *found.values()], names=[key, "size", *found])

    rows = rows.select(F.col(key).cast("long"), F.col("text").cast("string")).filter(F.col(key).isNotNull())
    return rows.mapInArrow(run, f"{key} long, size int, pos long, hash long, slots array<long>, loose boolean")


def _lengths(items: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.diff(template(batch.column("text"))[-1])
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(np.minimum(words, WINDOW).astype(np.int32))], names=["item_id", "size"])

    return items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "item_id long, size int")


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``(doc_id, item_id, matched_windows, coverage, reparameterised)``: each benchmark item found in each document.

    A document holds an item when it has at least ``coverage`` of the item's
    windows, unchanged or with consistent new values, or 13 of its words in a row.
    Windows with few ordinary words must be unchanged; coverage is the larger of
    the shares with and without them.  ``reparameterised`` tells that some value
    differs from the item's.  Items of fewer than eight words are compared as one
    window, those of one or two words only with whole sentences; null and blank
    texts match nothing.  Rows without an id are not compared.  Only ``doc_id`` and
    ``text``, ``item_id`` and ``text`` are read.  Repeated rows count once.
    """
    lengths = _lengths(benchmark).filter("item_id IS NOT NULL AND size > 0").distinct()
    sizes = sorted(r.size_ for r in lengths.select(F.col("size").alias("size_")).distinct().collect())
    items = materialize(_scan(benchmark, "item_id", sizes).join(lengths, ["item_id", "size"]).distinct(), "benchmark")
    # At most 2 ** FILTER_BITS numbers, however large the benchmark.
    slots = items.select(F.col("hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).cast("int").alias("at")).distinct().toArrow().column("at").to_numpy()
    filled = np.zeros(1 << FILTER_BITS, bool)
    filled[slots] = True
    bits = np.packbits(filled)

    def wanted(hashes: np.ndarray) -> np.ndarray:
        at = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
        return (bits[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)

    found = _scan(docs, "doc_id", sizes, wanted).distinct()
    theirs = items.select("size", "hash", "item_id", F.col("pos").alias("item_pos"), F.col("slots").alias("item_slots"))
    pairs = found.join(theirs, ["size", "hash"]).withColumn("shift", F.col("pos") - F.col("item_pos"))
    # One alignment of a document with an item has each window of the item at most once.
    place = F.struct(F.col("item_pos").alias("at"), "loose")
    aligned = pairs.groupBy("doc_id", "item_id", "shift").agg(
        F.collect_set(F.when(F.col("item_slots") == F.col("slots"), place)).alias("same"), F.collect_set(place).alias("places"),
        F.array_distinct(F.flatten(F.collect_list(F.arrays_zip(F.col("item_slots").alias("a"), F.col("slots").alias("b"))))).alias("swaps"))
    olds = F.size(F.array_distinct(F.transform("swaps", lambda s: s["a"])))
    aligned = aligned.withColumn("consistent", olds >= CONSISTENT * F.size("swaps")).withColumn("same", F.array_sort("same"))
    steps = RUN - WINDOW
    in_a_row = F.exists(F.transform("same", lambda p, i: F.get("same", i + steps)["at"] - p["at"] == steps), lambda x: F.coalesce(x, F.lit(False)))
    aligned = aligned.select(
        "doc_id", "item_id", in_a_row.alias("in_a_row"), (F.col("consistent") & F.exists("swaps", lambda s: s["a"] != s["b"])).alias("changed"),
        F.explode(F.when(F.col("consistent"), F.col("places")).otherwise(F.col("same"))).alias("place"))
    count = lambda at, loose: [F.count_distinct(at), F.count_distinct(F.when(loose, at))]
    matched, loose_matched = count(F.col("place.at"), F.col("place.loose"))
    windows_, loose_windows = count(F.col("pos"), F.col("loose"))
    held = aligned.groupBy("doc_id", "item_id").agg(
        matched.alias("matched_windows"), loose_matched.alias("loose_matched"), F.max("changed").alias("reparameterised"), F.max("in_a_row").alias("in_a_row"))
    totals = items.groupBy("item_id").agg(windows_.alias("windows"), loose_windows.alias("loose_windows"))
    shares = F.greatest(F.col("matched_windows") / F.col("windows"), F.when(F.col("loose_windows") > 0, F.col("loose_matched") / F.col("loose_windows")))
    held = held.join(totals, "item_id").withColumn("coverage", shares).filter((F.col("coverage") >= coverage) | F.col("in_a_row"))
    return held.select("doc_id", "item_id", "matched_windows", "coverage", "reparameterised")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    return without(docs, find_contamination(docs, benchmark))
