"""Draws documents that resemble a target corpus, by importance resampling over hashed word features.

Features are runs of consecutive words, hashed into buckets.  A bucket that is
more common in the target than in the documents raises the weight of a document
that has it.  Words never reach over a line break, so texts are cut into lines:
the features of a line that occurs many times are worked out once and multiplied
by its occurrences, and runs that cross a line break are added on their own.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.storage import materialize

# Documents of which equal lines are found before features are worked out.
SLICE_DOCUMENTS = 2_000

# What each byte of a text counts as: digits, letters without regard to case and
# everything beyond ASCII belong to words, other bytes part them.
_FOLDED = np.frombuffer(bytes(
    b if b >= 128 or chr(b) in string.digits + string.ascii_lowercase else ord(chr(b).lower()) if chr(b) in string.ascii_uppercase else ord(" ")
    for b in range(256)), np.uint8)


@dataclass
class Features:
    """Buckets of all features of some texts.

    The features of line ``i`` of the distinct lines are
    ``inside[inside_of == i]``, and text ``d`` holds the lines
    ``lines[line_of == d]``.  ``across`` are the features that cross a line
    break, ``across_of`` their texts.
    """

    n_texts: int
    n_lines: int
    inside: np.ndarray
    inside_of: np.ndarray
    lines: np.ndarray
    line_of: np.ndarray
    across: np.ndarray
    across_of: np.ndarray

    def counts(self, buckets: int) -> np.ndarray:
        """Occurrences of each bucket in all texts."""
        times = np.bincount(self.lines, minlength=self.n_lines)
        inside = np.bincount(self.inside, times[self.inside_of], buckets)
        return inside.astype(np.int64) + np.bincount(self.across, minlength=buckets)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum of ``values`` (whole numbers by bucket) over its features."""
        of_line = np.bincount(self.inside_of, values[self.inside], self.n_lines)
        total = np.bincount(self.line_of, of_line[self.lines], self.n_texts)
        return (total + np.bincount(self.across_of, values[self.across], self.n_texts)).astype(np.int64)


def _spread(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``length[i]`` numbers for each ``i``, in a row."""
    ends = np.cumsum(length)
    return np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


def _words(lines: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of ``lines``, the words of all lines as positions there, and each line's number of words."""
    _, offsets, data = lines.buffers()
    folded = _FOLDED[np.frombuffer(data, np.uint8)] if data else np.empty(0, np.uint8)
    plain = pa.StringArray.from_buffers(len(lines), offsets, pa.py_buffer(folded), offset=lines.offset)
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(plain))
    coded = split.flatten().dictionary_encode()
    codes, size = np.asarray(coded.indices).astype(np.int64), np.diff(np.asarray(split.offsets)).astype(np.int64)
    # A line without words is split into one empty word.
    real = np.asarray(pc.not_equal(coded.dictionary, ""), bool)[codes]
    size[np.repeat(np.arange(len(size)), size)[~real]] = 0
    return coded.dictionary, codes[real], size


def _buckets(words: pa.Array, runs: list[np.ndarray], buckets: int) -> np.ndarray:
    """The bucket of each run of words; ``runs`` holds the first words of all runs, then the second ones, and so on."""
    if len(runs) == 1:
        features, at = words, runs[0]
    else:
        coded = pc.binary_join_element_wise(*[words.take(pa.array(r)) for r in runs], " ").dictionary_encode()
        features, at = coded.dictionary, np.asarray(coded.indices)
    sums = np.fromiter(map(zlib.crc32, features.cast(pa.binary()).to_pylist()), np.int64, len(features))
    return (sums % buckets)[at]


def text_features(texts: pa.Array, longest: int, buckets: int) -> Features:
    """Features of up to ``longest`` words of every text; null texts have none."""
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    coded = split.flatten().dictionary_encode()
    lines, per_text = np.asarray(coded.indices).astype(np.int64), np.diff(np.asarray(split.offsets))
    line_of = np.repeat(np.arange(len(texts)), per_text)
    words, codes, size = _words(coded.dictionary)
    owner = np.repeat(np.arange(len(size)), size)
    inside, inside_of, across, across_of = [], [], [], []
    if longest > 1:
        all_codes = codes[_spread((np.cumsum(size) - size)[lines], size[lines])]
        place = np.repeat(np.arange(len(lines)), size[lines])
    for n in range(1, longest + 1):
        count = max(0, len(codes) - n + 1)
        at = np.flatnonzero(owner[:count] == owner[n - 1 :])
        inside.append(_buckets(words, [codes[at + k] for k in range(n)], buckets))
        inside_of.append(owner[at])
        if n > 1:
            first, last = place[: max(0, len(place) - n + 1)], place[n - 1 :]
            at = np.flatnonzero((first != last) & (line_of[first] == line_of[last]))
            across.append(_buckets(words, [all_codes[at + k] for k in range(n)], buckets))
            across_of.append(line_of[place[at]])
    none = [np.empty(0, np.int64)]
    return Features(len(texts), len(size), np.concatenate(inside), np.concatenate(inside_of), lines, line_of,
                    np.concatenate(across or none), np.concatenate(across_of or none))


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCUMENTS):
                total += text_features(batch.column("text").slice(at, SLICE_DOCUMENTS), longest, buckets).counts(buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long")
    # One row for each bucket at most, however many documents there are.
    found = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log odds of each bucket in the target against the source, in thousandths, rounded down."""
    buckets = len(source)
    s, t = float(source.sum()) + buckets, float(target.sum()) + buckets
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, min_words: int = 20, buckets: int = 10_000, seed: int = 0,
) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for each row of ``docs``.

    ``weight`` is the mean gain of the document's features and ``score`` adds
    noise drawn from ``seed`` and the id, so that taking the highest scores draws
    documents without replacement in proportion to their importance.  ``rank``
    numbers the drawn ones, ``percent`` hundredths of those with ``min_words``
    words; ties go to the smaller id, and ``rank`` is null for the others.

    Only ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target`` are read.
    Null and blank texts have no features and weight 0.  Repeated rows count
    each; rows without an id share their noise and come last among ties.  An
    empty ``target`` or ``docs`` is allowed.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ones = np.ones(buckets, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCUMENTS):
                part = batch.slice(at, SLICE_DOCUMENTS)
                found = text_features(part.column("text"), longest, buckets)
                n = found.sums(ones)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), pa.array(found.sums(gains) // np.maximum(n, 1))], names=["doc_id", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = texts.mapInArrow(run, "doc_id long, n_features long, weight long")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0)))
    scored = materialize(scored.withColumn("score", F.col("weight") + noise), "resampling")
    # n words have n features of one word, n - 1 of two, and so on.
    fewest = sum(max(0, min_words - k) for k in range(longest))
    long_enough = F.col("n_features") >= fewest
    # Scores are whole numbers in a narrow range, so counting them finds the lowest
    # drawn one and every rank's start without sorting all documents.
    counts = scored.filter(long_enough).groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(counts.select("score", "n", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("above")), "resampling")
    size = (counts.agg(F.sum("n")).first()[0] or 0) * percent // 100
    lowest = counts.filter(F.col("above") < size).agg(F.min("score")).first()[0]
    in_reach = long_enough & (F.col("score") >= lowest) if lowest is not None else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    reached = scored.filter(in_reach).join(counts.select("score", "above"), "score").withColumn("place", F.col("above") + place)
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = reached.select(*columns, F.when(F.col("place") <= size, F.col("place")).alias("rank"))
    return drawn.unionByName(scored.filter(~in_reach).select(*columns, F.lit(None).cast("long").alias("rank")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, **options: int) -> DataFrame:
    """The rows of ``docs`` that ``importance_ranks`` draws, with all their columns.

    Rows that share an id stay or go together.
    """
    drawn = importance_ranks(docs, target, percent, **options).filter("rank IS NOT NULL")
    return docs.join(drawn.select(F.col("doc_id").alias("_drawn_id")).distinct(), F.col("doc_id") == F.col("_drawn_id"), "left_semi")
